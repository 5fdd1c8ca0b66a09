"""Plan shape: one shuffle for the latest row per key with a map-side step,
pruned commits for history reads, pruned columns and pushed filters at scans."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from tidemark.operators.mor import MergeOnReadTable
from tidemark.plans.ticks_common import snapshot, tick_spec
from tests.conftest import tables_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def ticks(spark):
    return spark.read.parquet(f"{tables_dir('sf0.01')}/crypto_ticks.parquet")


def test_latest_per_key_has_one_exchange_and_a_partial_aggregate(spark):
    plan = plan_of(snapshot(ticks(spark)))
    assert len(re.findall(r"hashpartitioning\(ID#\d+L", plan)) == 1
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_as_of_reads_prune_later_commits(spark, tmp_path):
    t = ticks(spark)
    table = MergeOnReadTable(spark, tick_spec("plan_asof", str(tmp_path)))
    table.create(t.schema)
    table.record(t)
    plan = plan_of(table.snapshot(as_of=15))
    assert re.search(r"PartitionFilters: \[[^\n]*BATCH_NO#\d+L <= 15", plan)


def test_exact_median_never_windows_raw_rows_by_key(spark):
    from tidemark.operators.order_stats import lower_median_rank, ranked, value_at_rank

    t = ticks(spark).where(F.col("PRICE") > 0).select("ID", "PRICE")
    rows, segments = ranked(t, ["ID"], "PRICE")
    med = value_at_rank(rows, segments, ["ID"], "PRICE", lower_median_rank())
    plan = plan_of(med)
    # the only windows run over per-(partition, key) segment counts
    windows = re.findall(r"^\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)$", plan, re.M)
    assert windows
    for args in windows:
        assert "_count" in args
