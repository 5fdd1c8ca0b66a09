"""Batches that pass a gate, history that gets thinner, and bars that late updates change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.oracle import assert_same
from tidemark.plans import ticks_gate, ticks_history, ticks_patterns
from tidemark.plans.ticks_common import TICK_SCHEMA
from tidemark.session import unique_name, workspace

UTC = dt.timezone.utc
CASES = [
    (ticks_patterns.restated_bars_report, ticks_patterns.RESTATED_BARS_SQL),
    (ticks_gate.gated_publish, ticks_gate.GATED_PUBLISH_SQL),
    (ticks_history.thin_history, ticks_history.THIN_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = tables_dir(scale)
    assert assert_same(job(spark, d), sql, d) > 0


def tick(key, seq, batch, price=1.0, updated=None, symbol="A-B"):
    at = dt.datetime(2024, 3, batch, 12, tzinfo=UTC)
    return key, symbol, "X", price, None, updated or at, at, batch, seq


def test_a_batch_decided_anew_moves_between_the_tables(spark):
    gate = ticks_gate.GatedTicks(spark, unique_name("gate"), workspace(spark, "gate"), limit=0.5)

    def load(*rows):
        gate.load(spark.createDataFrame(rows, TICK_SCHEMA))
        return (sorted((r.ID, r.SEQ) for r in spark.table(gate.table.name).collect()),
                sorted(r.SEQ for r in spark.table(gate.held).collect()),
                [(r.BATCH_NO, r.published, r.visible_ids) for r in gate.decisions().orderBy("BATCH_NO").collect()])

    good, bad = [tick(1, 1, 1), tick(2, 2, 1)], [tick(1, 3, 2), tick(3, 4, 2, price=None), tick(4, 5, 2, price=0.0)]
    assert load(*good, *good) == ([(1, 1), (2, 2)], [], [(1, True, 2)])
    assert load(*bad) == ([(1, 1), (2, 2)], [3, 4, 5], [(1, True, 2), (2, False, 2)])
    # The second batch is sent again with its faults mended, then with them back.
    mended = [tick(1, 3, 2), tick(3, 4, 2), tick(4, 5, 2)]
    assert load(*mended) == ([(1, 3), (2, 2), (3, 4), (4, 5)], [], [(1, True, 2), (2, True, 4)])
    assert load(*bad) == ([(1, 1), (2, 2)], [3, 4, 5], [(1, True, 2), (2, False, 2)])


def test_thinning_writes_only_dates_with_spare_updates(spark):
    history = ticks_history.history_table(spark, unique_name("thin"), workspace(spark, "thin"))
    ticks_history.add_updates(history, spark.createDataFrame(
        [tick(1, 10 * day + n, day, updated=dt.datetime(2024, 3, day, n, tzinfo=UTC)) for day in (1, 2, 3) for n in (1, 2)], TICK_SCHEMA))

    def thin(day):
        ticks_history.thin(history, dt.date(2024, 3, day))
        rows = history.read().select("SEQ", F.col(ticks_history.DAY).cast("string"), F.input_file_name()).collect()
        return sorted(r[0] for r in rows), {r[1]: r[2].rpartition("/")[0] for r in rows}

    first, places = thin(2)
    assert first == [12, 21, 22, 31, 32]
    second, moved = thin(3)
    assert second == [12, 22, 31, 32]
    assert [d for d in places if places[d] != moved[d]] == ["2024-03-02"]
    # A late update that is its entry's last of an old date takes the place of the one kept.
    ticks_history.add_updates(history, spark.createDataFrame(
        [tick(1, 13, 4, updated=dt.datetime(2024, 3, 1, 3, tzinfo=UTC))], TICK_SCHEMA))
    third, last = thin(3)
    assert third == [13, 22, 31, 32]
    assert [d for d in moved if moved[d] != last[d]] == ["2024-03-01"]


def test_a_late_update_restates_only_what_it_changes(spark):
    day = dt.datetime(2024, 3, 1, tzinfo=UTC)
    hour = lambda h: day + dt.timedelta(hours=h)
    rows = [tick(1, 1, 1, 10.0, hour(10)), tick(1, 2, 1, 12.0, hour(20)), tick(1, 3, 2, 11.0, hour(15)),
            tick(1, 4, 3, 9.0, hour(23), symbol=" a-b"), tick(1, 5, 3, 5.0, hour(30), symbol="A-B")]
    got = ticks_patterns.restated_bars(spark.createDataFrame(rows, TICK_SCHEMA)).orderBy("trade_date").collect()
    assert [tuple(r)[1:] for r in got] == [(dt.date(2024, 3, 1), 3, 10.0, 12.0, 9.0, 9.0, 12.0),
                                           (dt.date(2024, 3, 2), 3, 5.0, 5.0, 5.0, 5.0, None)]
