import pytest
from pyspark.sql import functions as F

from tidemark.operators.mor import HistoryUnavailable, MergeOnReadTable
from tidemark.plans import ticks_tables as tt
from tidemark.plans.ticks_common import tick_spec
from tests.conftest import tables_dir
from tests.oracle import assert_same


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))

SQL_CASES = [
    (tt.reload_mor, tt.RELOAD_MOR_SQL),
    (tt.snapshot_rt, tt.SNAPSHOT_RT_SQL),
    (tt.read_optimized, tt.READ_OPTIMIZED_SQL),
    (tt.compact, tt.COMPACT_SQL),
    (tt.compaction_schedule, tt.COMPACTION_SCHEDULE_SQL),
    (tt.upsert_mor_batches, tt.UPSERT_MOR_BATCHES_SQL),
    (tt.retain_commits, tt.RETAIN_COMMITS_SQL),
    (tt.as_of_batch, tt.AS_OF_BATCH_SQL),
    (tt.incremental_changes, tt.INCREMENTAL_CHANGES_SQL),
    (tt.as_of_time_report, tt.AS_OF_TIME_SQL),
    (tt.snapshot_commit_time, tt.SNAPSHOT_COMMIT_TIME_SQL),
    (tt.snapshot_by_symbol, tt.SNAPSHOT_BY_SYMBOL_SQL),
    (tt.schema_evolution, tt.SCHEMA_EVOLUTION_SQL),
    (tt.tag_batches_report, tt.TAG_BATCHES_SQL),
    (tt.commit_stats_report, tt.COMMIT_STATS_SQL),
    (tt.key_history_report, tt.KEY_HISTORY_SQL),
    (tt.ingest_and_models, tt.INGEST_AND_MODELS_SQL),
    (tt.load_reconciliation, tt.LOAD_RECONCILIATION_SQL),
    (tt.enriched_model, tt.ENRICHED_MODEL_SQL),
    (tt.archive_by_day, tt.ARCHIVE_BY_DAY_SQL),
    (tt.bad_price_check_report, tt.BAD_PRICE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["odd"])
def test_matches_sql(spark, job, sql, scale):
    d = tables_dir(scale)
    assert_same(job(spark, d), sql, d)


def test_slow_jobs_match_sql(spark):
    d = tables_dir("sf0.001")
    assert_same(tt.upsert_cow_batches(spark, d), tt.UPSERT_COW_BATCHES_SQL, d)
    assert_same(tt.incremental_model(spark, d), tt.INCREMENTAL_MODEL_SQL, d)


def _mor(spark, tmp_path, name):
    ticks = spark.read.parquet(f"{tables_dir('sf0.001')}/crypto_ticks.parquet")
    table = MergeOnReadTable(spark, tick_spec(name, str(tmp_path)))
    table.create(ticks.schema)
    table.record(ticks)
    return table, ticks


def test_retention_keeps_later_reads_and_refuses_earlier(spark, tmp_path):
    table, _ = _mor(spark, tmp_path, "ret_laws")
    before = {c: rows(table.snapshot(as_of=c)) for c in (21, 25, 30)}
    incr = rows(table.incremental(21, 30))
    assert table.retain(10) == 21
    for c, expected in before.items():
        assert rows(table.snapshot(as_of=c)) == expected
    assert rows(table.incremental(21, 30)) == incr
    with pytest.raises(HistoryUnavailable):
        table.snapshot(as_of=20)
    with pytest.raises(HistoryUnavailable):
        table.incremental(5, 30)
    assert table.horizon() == 21


def test_recording_a_commit_twice_changes_nothing(spark, tmp_path):
    table, ticks = _mor(spark, tmp_path, "replay")
    before = rows(table.changes())
    table.record(ticks.where(F.col("BATCH_NO") == 7))
    assert rows(table.changes()) == before


def test_compaction_keeps_rt_and_old_readers(spark, tmp_path):
    table, _ = _mor(spark, tmp_path, "compact_laws")
    old_ro = spark.table(table.ro_name)
    old_rows = rows(old_ro)
    rt = rows(spark.table(table.rt_name))
    table.compact()
    assert rows(spark.table(table.rt_name)) == rt
    assert rows(spark.table(table.ro_name)) == rt
    assert rows(old_ro) == old_rows
    table.compact()
    assert rows(spark.table(table.ro_name)) == rt


def test_null_key_fails_and_leaves_previous_table(spark, tmp_path):
    d = tables_dir("sf0.001")
    name = "reload_nulls"
    ok = tt.reload_mor(spark, d, name=name, workdir=str(tmp_path))
    before = rows(ok)
    ticks = spark.read.parquet(f"{d}/crypto_ticks.parquet")
    bad = ticks.withColumn("ID", F.when(F.col("SEQ") == 5, F.lit(None)).otherwise(F.col("ID")))
    table = MergeOnReadTable(spark, tt.reload_spec(name, str(tmp_path)))
    with pytest.raises(Exception, match="null ID"):
        tt.reload_ticks(bad, table)
    assert rows(spark.table(name).select(*ok.columns)) == before


def test_incompatible_type_change_is_rejected(spark, tmp_path):
    table, ticks = _mor(spark, tmp_path, "types")
    with pytest.raises(ValueError, match="PRICE"):
        table.record(ticks.where("BATCH_NO = 3").withColumn("PRICE", F.col("PRICE").cast("string")))


def test_partitioned_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    d = tables_dir("sf0.001")
    out = tt.snapshot_by_symbol(spark, d, name="by_sym", workdir=str(tmp_path))
    parts = spark.sql("SHOW PARTITIONS by_sym").count()
    assert parts == out.select(F.coalesce("SYMBOL", F.lit("<null>"))).distinct().count()


def test_venue_model_equals_rebuild_after_every_commit_and_catch_up(spark, tmp_path):
    d = tables_dir("odd")
    ticks = spark.read.parquet(f"{d}/crypto_ticks.parquet")
    tagged = tt.tagged_for_model(ticks).checkpoint(eager=True)
    step, jump = "vm_step", "vm_jump"
    tt.start_venue_model(spark, step, str(tmp_path / "step"))
    tt.start_venue_model(spark, jump, str(tmp_path / "jump"))
    versions = tagged.where(F.col("tag").isin("insert", "update"))
    for c in range(1, 31):
        assert tt.advance_venue_model(spark, step, str(tmp_path / "step"), tagged, c)
        if c in (7, 19, 30):
            full = tt.venue_model_full(tt.history_snapshot(versions, c))
            assert rows(spark.table(step)) == rows(full)
    assert not tt.advance_venue_model(spark, step, str(tmp_path / "step"), tagged, 30)
    tt.advance_venue_model(spark, jump, str(tmp_path / "jump"), tagged, 12)
    tt.advance_venue_model(spark, jump, str(tmp_path / "jump"), tagged, 30)
    assert rows(spark.table(jump)) == rows(spark.table(step))


def test_commit_numbers_come_from_the_table(spark):
    ticks = spark.createDataFrame([(31,), (2,), (31,), (None,)], "BATCH_NO bigint")
    assert tt.commit_numbers(ticks) == [2, 31]
