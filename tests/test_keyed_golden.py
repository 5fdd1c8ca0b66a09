"""Edge cases of keyed merging on small hand-made rows: ties, nulls, late rows,
partition moves, retention, and equality of the different write paths."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.operators import history
from tidemark.operators.cow import CopyOnWriteTable
from tidemark.operators.keyed import latest_per_key, record_key, tag_records
from tidemark.operators.mor import MergeOnReadTable
from tidemark.spec import TableSpec, commit_time_ordering, event_time_ordering

SCHEMA = "SEQ bigint, _commit_seq bigint, ID bigint, SYMBOL string, PRICE double, LAST_UPDATED timestamp"


def t(h, m):
    return dt.datetime(2024, 1, 1, h, m)


# (SEQ, commit, ID, SYMBOL, PRICE, LAST_UPDATED): one row per edge case.
GOLDEN = [
    (1, 1, 1, "AAA", 10.0, t(10, 0)),   # superseded in its own batch
    (2, 1, 1, "AAA", 11.0, t(10, 5)),   # wins its batch
    (3, 1, 2, "BBB", 20.0, t(10, 0)),   # plain insert
    (4, 1, 3, "CCC", 30.0, t(10, 0)),   # plain insert
    (5, 2, 1, "AAA", 9.0, t(9, 0)),     # late row
    (6, 2, 2, "BBB", 21.0, t(10, 10)),  # plain update
    (7, 2, 4, "DDD", 40.0, t(10, 10)),  # loses a tie in its batch
    (8, 2, 4, "DDD", 41.0, t(10, 10)),  # wins that tie on SEQ
    (0, 3, 2, "BBB", 22.0, t(10, 10)),  # wins a tie across commits despite a lower SEQ
    (9, 3, 3, "CCC", 31.0, None),       # null ordering value
    (10, 3, 4, "EEE", None, t(10, 20)), # null payload, new partition
]
EVENT = event_time_ordering("LAST_UPDATED", "_commit_seq", ("SEQ",))


@pytest.fixture
def golden(spark):
    return spark.createDataFrame(GOLDEN, SCHEMA)


def seqs(df):
    return sorted(r.SEQ for r in df.select("SEQ").collect())


def make_mor(spark, tmp_path, df, name, **kw):
    spec = TableSpec(name=name, path=str(tmp_path / name), key="ID", ordering=EVENT, **kw)
    table = MergeOnReadTable(spark, spec)
    table.create(df.schema)
    table.record(df)
    return table


def test_as_of_each_commit(spark, tmp_path, golden):
    table = make_mor(spark, tmp_path, golden, "golden_asof")
    assert seqs(table.snapshot(as_of=1)) == [2, 3, 4]
    assert seqs(table.snapshot(as_of=2)) == [2, 4, 6, 8]
    assert seqs(table.snapshot(as_of=3)) == [0, 2, 4, 10]
    assert seqs(spark.table(table.rt_name)) == [0, 2, 4, 10]
    assert seqs(table.incremental(1, 3)) == [0, 10]


def test_whole_winning_row_keeps_its_nulls(spark, tmp_path, golden):
    table = make_mor(spark, tmp_path, golden, "golden_nulls")
    row = table.snapshot().where("ID = 4").first()
    assert row.SEQ == 10 and row.PRICE is None and row.SYMBOL == "EEE"


def test_commit_time_mode(golden):
    order = commit_time_ordering("LAST_UPDATED", "_commit_seq", ("SEQ",))
    assert seqs(latest_per_key(golden, ["ID"], order)) == [0, 5, 9, 10]


def test_partitioned_identity(spark, tmp_path, golden):
    spec = TableSpec(name="golden_sym", path=str(tmp_path / "sym"), key="ID", ordering=EVENT, partition_by="SYMBOL")
    cow = CopyOnWriteTable(spark, spec)
    for c in (1, 2, 3):
        cow.upsert(golden.where(F.col("_commit_seq") == c))
    assert seqs(cow.read()) == [0, 2, 4, 8, 10]
    assert spark.sql("SHOW PARTITIONS golden_sym").count() == 5


def test_retention_keep_two(spark, tmp_path, golden):
    table = make_mor(spark, tmp_path, golden, "golden_ret")
    assert table.retain(2) == 2
    assert seqs(table.changes()) == [0, 2, 4, 6, 8, 9, 10]
    assert seqs(table.snapshot(as_of=2)) == [2, 4, 6, 8]
    assert seqs(table.snapshot()) == [0, 2, 4, 10]


def test_null_key_fails_every_keyed_write(spark, tmp_path, golden):
    bad = golden.unionByName(spark.createDataFrame([(11, 2, None, "ZZZ", 1.0, t(11, 0))], SCHEMA))
    table = make_mor(spark, tmp_path, golden.where("_commit_seq = 1"), "golden_nullkey")
    with pytest.raises(Exception, match="null ID"):
        table.record(bad.where("_commit_seq = 2"))
    cow = CopyOnWriteTable(spark, TableSpec(name="golden_nullkey_cow", path=str(tmp_path / "c"), key="ID", ordering=EVENT))
    with pytest.raises(Exception, match="null ID"):
        cow.upsert(bad)
    with pytest.raises(Exception, match="null ID"):
        record_key(bad, "ID").collect()


def test_tagging_all_commits_equals_replaying_tags(spark, golden):
    per_commit = history.per_commit_rows(golden, ["ID"], "_commit_seq", EVENT)
    tagged = {(r._commit_seq, r.ID): r.tag for r in history.tag_commits(per_commit, ["ID"], "_commit_seq", EVENT).collect()}
    replayed = {}
    for c in (1, 2, 3):
        stored = latest_per_key(golden.where(F.col("_commit_seq") < c), ["ID"], EVENT)
        for r in tag_records(golden.where(F.col("_commit_seq") == c), stored, ["ID"], EVENT).collect():
            replayed[(c, r.ID)] = r.tag
    assert tagged == replayed
    assert replayed[(2, 1)] == "stale" and replayed[(2, 2)] == "update" and replayed[(2, 4)] == "insert"
    assert replayed[(3, 2)] == "update" and replayed[(3, 3)] == "stale"


def test_drop_tables_reports_each_name(spark, tmp_path, golden):
    golden.write.parquet(str(tmp_path / "g"))
    catalog.register_table(spark, "golden_tbl", str(tmp_path / "g"), golden.schema)
    spark.sql("CREATE OR REPLACE VIEW golden_view AS SELECT 1 AS x")
    out = {r.name: r.action for r in catalog.drop_tables(spark, ["golden_tbl", "golden_view", "golden_missing"]).collect()}
    assert out == {"golden_tbl": "dropped", "golden_view": "dropped", "golden_missing": "absent"}
    assert not spark.catalog.tableExists("golden_tbl") and not spark.catalog.tableExists("golden_view")


rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 4),                                   # commit
        st.integers(1, 5),                                   # ID
        st.one_of(st.none(), st.integers(0, 3)),             # event minute, sometimes null
        st.floats(-5, 50, allow_nan=False),                  # price
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_write_paths_agree(spark, tmp_path_factory, rows):
    data = [
        (seq, c, k, f"S{k}", p, None if m is None else t(10, m)) for seq, (c, k, m, p) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    expected = {}
    for seq, c, k, _, _, lu in data:
        rank = (lu is not None, lu or dt.datetime.min, c, seq)
        if k not in expected or rank > expected[k][0]:
            expected[k] = (rank, seq)
    want = sorted(v[1] for v in expected.values())
    base = tmp_path_factory.mktemp("prop")
    name = f"prop_{base.name}".replace("-", "_")
    mor = make_mor(spark, base, df, name + "_mor")
    assert seqs(mor.snapshot()) == want
    cow = CopyOnWriteTable(spark, TableSpec(name=name + "_cow", path=str(base / "cow"), key="ID", ordering=EVENT, buckets=3))
    for c in sorted({r[1] for r in data}):
        cow.upsert(df.where(F.col("_commit_seq") == c))
    assert seqs(cow.read()) == want
    assert seqs(latest_per_key(df.coalesce(1), ["ID"], EVENT)) == want


def test_broadcast_and_full_merge_agree(spark, tmp_path, golden):
    spec = TableSpec(name="golden_paths", path=str(tmp_path / "paths"), key="ID", ordering=EVENT, partition_by="SYMBOL")
    table = MergeOnReadTable(spark, spec)
    table.reload(golden.where("_commit_seq = 1"))
    table.record(golden.where("_commit_seq > 1"))
    picked = sorted(tuple(r) for r in table.snapshot().collect())
    view_picked = sorted(tuple(r) for r in spark.table(table.rt_name).collect())
    table.broadcast_keys = 0
    table.publish_views()
    full = sorted(tuple(r) for r in table.snapshot().collect())
    view_full = sorted(tuple(r) for r in spark.table(table.rt_name).collect())
    assert picked == full == view_picked == view_full
    assert sorted(r[0] for r in picked) == [0, 2, 4, 8, 10]


def test_replaying_a_cow_upsert_changes_nothing(spark, tmp_path, golden):
    spec = TableSpec(name="golden_cow_replay", path=str(tmp_path / "replay"), key="ID", ordering=EVENT, buckets=2)
    cow = CopyOnWriteTable(spark, spec)
    for c in (1, 2, 3):
        cow.upsert(golden.where(F.col("_commit_seq") == c))
    before = sorted(tuple(r) for r in cow.read().collect())
    cow.upsert(golden.where(F.col("_commit_seq") == 2))
    assert sorted(tuple(r) for r in cow.read().collect()) == before


def test_results_do_not_depend_on_input_partitioning(spark):
    from tests.conftest import tables_dir
    from tidemark.plans.ticks_common import snapshot

    t = spark.read.parquet(f"{tables_dir('odd')}/crypto_ticks.parquet")
    one = sorted(tuple(r) for r in snapshot(t.coalesce(1)).collect())
    many = sorted(tuple(r) for r in snapshot(t.repartition(13)).collect())
    by_key = sorted(tuple(r) for r in snapshot(t.repartition(5, "ID")).collect())
    assert one == many == by_key
