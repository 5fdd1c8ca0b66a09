"""Keyed tick tables: loads, upserts, merge-on-read faces, history and models.

The operational tick table is loaded into keyed tables whose identity is the
quote entry ``ID``. Commits are the arrival batches (``BATCH_NO``); the
current row of an entry is the winner by event time (see ``ticks_common``).

Each job takes ``(spark, tables_dir)`` plus optional ``name`` (catalog name)
and ``workdir`` (storage folder); without them it uses a fresh folder under
the shared root and a unique name. Jobs return the table they publish, read
back through the catalog.
"""

from __future__ import annotations

import re
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark import catalog
from tidemark.functions.columns import utc_date
from tidemark.operators import history
from tidemark.operators.cow import CopyOnWriteTable
from tidemark.operators.keyed import distinct_rows
from tidemark.operators.mor import MergeOnReadTable
from tidemark.operators.order_stats import lower_median_rank, ranked, spread_to_segments, value_at_rank
from tidemark.plans.models import build_models, materialize_model
from tidemark.plans.ticks_common import (
    COMMIT,
    COMMIT_TIME,
    EVENT_TIME,
    KEY,
    TICK_COLUMNS,
    WINNERS_SQL,
    as_tick_columns,
    snapshot,
    tick_spec,
)
from tidemark.session import fresh_path, unique_name, workspace
from tidemark.sources.files import partitioned_write, write_new
from tidemark.sources.tables import read_instruments, read_ticks
from tidemark.spec import TableSpec

UTC = dt.timezone.utc

def commit_numbers(ticks: DataFrame) -> list[int]:
    """The commits in the table, in order; one number per batch reaches the driver."""
    return sorted(r[0] for r in ticks.select(COMMIT).distinct().dropna().collect())



def _place(spark: SparkSession, job: str, name: str | None, workdir: str | None) -> tuple[str, str]:
    return name or unique_name(job), workdir or workspace(spark, job)


def winners_sql(where: str = "TRUE") -> str:
    return WINNERS_SQL.format(where=where)


# ------------------------------------------------------------------ full reload (merge-on-read)
def reload_spec(name: str, path: str, retain: int | None = 10) -> TableSpec:
    """A tick table whose commits are loads: the arrival batch is an ordinary column."""
    return TableSpec(name=name, path=path, key=KEY, ordering=EVENT_TIME, commit_col="_commit_seq", retain_commits=retain)


def reload_ticks(ticks: DataFrame, table: MergeOnReadTable, retain: int | None = 10) -> DataFrame:
    """Reload the whole operational table as one commit of a merge-on-read table.

    Fails on a null ID before any catalog name moves. Returns the real-time face.
    """
    table.reload(ticks, commit=1, retain=retain)
    return as_tick_columns(table.spark.table(table.rt_name))


def reload_mor(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    name, path = _place(spark, "crypto_ticks_mor", name, workdir)
    table = MergeOnReadTable(spark, reload_spec(name, path))
    return reload_ticks(read_ticks(spark, tables_dir), table)


RELOAD_MOR_SQL = winners_sql()


# ------------------------------------------------------------------ merge-on-read by arrival batch
def _batch_mor(spark, tables_dir, job, name, workdir) -> tuple[MergeOnReadTable, DataFrame]:
    name, path = _place(spark, job, name, workdir)
    return MergeOnReadTable(spark, tick_spec(name, path)), read_ticks(spark, tables_dir)


def load_then_record(table: MergeOnReadTable, ticks: DataFrame, first: int = 1) -> None:
    """Base from the first batch, every later batch recorded as its own commit."""
    table.reload(ticks.where(F.col(COMMIT) <= first))
    table.record(ticks.where(F.col(COMMIT) > first))


def snapshot_rt(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Real-time face: base from batch 1 merged with commits 2 to 30 (view ``name_rt`` and bare ``name``)."""
    table, ticks = _batch_mor(spark, tables_dir, "ticks_rt", name, workdir)
    load_then_record(table, ticks)
    return as_tick_columns(spark.table(table.name))


SNAPSHOT_RT_SQL = winners_sql()


def read_optimized(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Read-optimized face before any compaction: the batch-1 base only (view ``name_ro``)."""
    table, ticks = _batch_mor(spark, tables_dir, "ticks_ro", name, workdir)
    load_then_record(table, ticks)
    return as_tick_columns(spark.table(table.ro_name))


READ_OPTIMIZED_SQL = winners_sql("BATCH_NO = 1")


def compact(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Fold commits 2 to 30 into a new base; the read-optimized face then equals the real-time one."""
    table, ticks = _batch_mor(spark, tables_dir, "ticks_compact", name, workdir)
    load_then_record(table, ticks)
    table.compact()
    return as_tick_columns(spark.table(table.ro_name))


COMPACT_SQL = winners_sql()


def compaction_schedule(
    spark: SparkSession, tables_dir: str, every: int = 7, name: str | None = None, workdir: str | None = None
) -> DataFrame:
    """Every commit into an empty base with a compaction after every ``every`` commits.

    Commits between compactions are recorded together: each is still its own
    partition, so the stored state equals recording them one at a time.
    Returns, per ID of the real-time face, its SEQ there and in the base.
    """
    table, ticks = _batch_mor(spark, tables_dir, "ticks_schedule", name, workdir)
    table.create(ticks.schema)
    start, latest = 1, max(commit_numbers(ticks), default=0)
    while start <= latest:
        end = min(start + every - 1, latest)
        table.record(ticks.where(F.col(COMMIT).between(start, end)))
        if end % every == 0:
            table.compact()
        start = end + 1
    rt = spark.table(table.rt_name).select(KEY, F.col("SEQ").alias("rt_seq"))
    ro = spark.table(table.ro_name).select(KEY, F.col("SEQ").alias("ro_seq"))
    return rt.join(ro, on=KEY, how="left").select(KEY, "ro_seq", "rt_seq")


COMPACTION_SCHEDULE_SQL = f"""
WITH rt AS ({winners_sql()}), ro AS ({winners_sql("BATCH_NO <= 28")})
SELECT rt.ID, ro.SEQ AS ro_seq, rt.SEQ AS rt_seq FROM rt LEFT JOIN ro ON rt.ID = ro.ID
"""


def withdraw_batch(
    spark: SparkSession, tables_dir: str, commit: int = 29, name: str | None = None, workdir: str | None = None
) -> DataFrame:
    """The current table after a faulty batch has been taken back out of its history and its compacted base.

    ``restored`` marks the rows that had been replaced by the batch and are back.
    """
    table, ticks = _batch_mor(spark, tables_dir, "ticks_withdraw", name, workdir)
    table.create(ticks.schema)
    table.record(ticks)
    table.compact()
    held = table.withdraw(commit).select(KEY, F.lit(True).alias("held"))
    current = spark.table(table.name).join(held, KEY, "left")
    return current.select(*TICK_COLUMNS, F.coalesce("held", F.lit(False)).alias("restored"))


WITHDRAW_BATCH_SQL = f"""
WITH everything AS ({winners_sql()}), rest AS ({winners_sql("BATCH_NO <> 29")})
SELECT rest.*, everything.BATCH_NO = 29 AS restored FROM rest JOIN everything ON rest.ID = everything.ID
"""


def upsert_mor_batches(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """The change table after recording every arrival batch as one commit."""
    table, ticks = _batch_mor(spark, tables_dir, "ticks_changes", name, workdir)
    table.create(ticks.schema)
    table.record(ticks)
    return as_tick_columns(table.changes())


PER_COMMIT_SQL = """
SELECT ID, SYMBOL, VENUE, PRICE, VOLUME, LAST_UPDATED, INGESTED_AT, BATCH_NO, SEQ
FROM (SELECT *, row_number() OVER (PARTITION BY ID, BATCH_NO ORDER BY LAST_UPDATED DESC NULLS LAST, SEQ DESC) AS rn
      FROM crypto_ticks) t
WHERE rn = 1
"""
UPSERT_MOR_BATCHES_SQL = PER_COMMIT_SQL


def retain_commits(
    spark: SparkSession, tables_dir: str, keep: int = 10, name: str | None = None, workdir: str | None = None
) -> DataFrame:
    """The change table after keep-latest-``keep``-commits retention (horizon kept as a table property)."""
    table, ticks = _batch_mor(spark, tables_dir, "ticks_retain", name, workdir)
    table.create(ticks.schema)
    table.record(ticks)
    table.retain(keep)
    return as_tick_columns(table.changes())


RETAIN_COMMITS_SQL = f"""
WITH pc AS ({PER_COMMIT_SQL}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID
        ORDER BY LAST_UPDATED DESC NULLS LAST, BATCH_NO DESC, SEQ DESC) AS rn FROM pc WHERE BATCH_NO <= 21) t WHERE rn = 1)
SELECT ID, SYMBOL, VENUE, PRICE, VOLUME, LAST_UPDATED, INGESTED_AT, BATCH_NO, SEQ FROM w
UNION ALL SELECT * FROM pc WHERE BATCH_NO > 21
"""


def as_of_batch(spark: SparkSession, tables_dir: str, commit: int = 15, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """The table as it stood after ``commit``; later commit partitions are pruned from the scan."""
    table, ticks = _batch_mor(spark, tables_dir, "ticks_as_of", name, workdir)
    table.create(ticks.schema)
    table.record(ticks)
    return as_tick_columns(table.snapshot(as_of=commit))


AS_OF_BATCH_SQL = winners_sql("BATCH_NO <= 15")


def incremental_changes(
    spark: SparkSession, tables_dir: str, begin: int = 10, end: int = 20, name: str | None = None, workdir: str | None = None
) -> DataFrame:
    """Rows whose current value came from commits ``(begin, end]``, as of ``end``."""
    table, ticks = _batch_mor(spark, tables_dir, "ticks_incr", name, workdir)
    table.create(ticks.schema)
    table.record(ticks)
    return as_tick_columns(table.incremental(begin, end))


INCREMENTAL_CHANGES_SQL = f"SELECT * FROM ({winners_sql('BATCH_NO <= 20')}) s WHERE BATCH_NO > 10"

AS_OF_TIME = dt.datetime(2024, 3, 17, 12, 0, tzinfo=UTC)


def as_of_time(ticks: DataFrame, at: dt.datetime = AS_OF_TIME) -> DataFrame:
    """The table as of an arrival instant: only updates that had arrived by ``at`` count.

    The arrival filter is pushed into the Parquet scan.
    """
    return snapshot(ticks.where(F.col("INGESTED_AT") <= F.lit(at)))


def as_of_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_of_time(read_ticks(spark, tables_dir))


AS_OF_TIME_SQL = winners_sql("INGESTED_AT <= TIMESTAMPTZ '2024-03-17 12:00:00+00'")


def snapshot_commit_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per ID when the latest commit wins regardless of event time."""
    return snapshot(read_ticks(spark, tables_dir), COMMIT_TIME)


SNAPSHOT_COMMIT_TIME_SQL = """
SELECT ID, SYMBOL, VENUE, PRICE, VOLUME, LAST_UPDATED, INGESTED_AT, BATCH_NO, SEQ
FROM (SELECT *, row_number() OVER (PARTITION BY ID
        ORDER BY BATCH_NO DESC, LAST_UPDATED DESC NULLS LAST, SEQ DESC) AS rn FROM crypto_ticks) t
WHERE rn = 1
"""


# ------------------------------------------------------------------ copy-on-write
def upsert_cow_batches(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Upsert all batches in order, one write each, into a copy-on-write table.

    Each write goes to a fresh location before the catalog switches to it.
    """
    name, path = _place(spark, "ticks_cow", name, workdir)
    table = CopyOnWriteTable(spark, tick_spec(name, path))
    ticks = read_ticks(spark, tables_dir)
    for b in commit_numbers(ticks):
        table.upsert(ticks.where(F.col(COMMIT) == b))
    return as_tick_columns(table.read())


UPSERT_COW_BATCHES_SQL = winners_sql()


def symbol_partition(c: str = "SYMBOL"):
    """Partition value of a symbol: null and the empty string are one partition, read back as null."""
    return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))


def snapshot_by_symbol(
    spark: SparkSession, tables_dir: str, split_at: int = 15, name: str | None = None, workdir: str | None = None
) -> DataFrame:
    """Current rows of a copy-on-write table partitioned by SYMBOL; identity is (ID, SYMBOL).

    Loaded in two upserts; the second rewrites only the SYMBOL partitions it touches.
    """
    name, path = _place(spark, "ticks_by_symbol", name, workdir)
    table = CopyOnWriteTable(spark, tick_spec(name, path, partition_by="SYMBOL"))
    ticks = read_ticks(spark, tables_dir).withColumn("SYMBOL", symbol_partition())
    table.upsert(ticks.where(F.col(COMMIT) <= split_at))
    table.upsert(ticks.where(F.col(COMMIT) > split_at))
    return as_tick_columns(table.read())


SNAPSHOT_BY_SYMBOL_SQL = """
SELECT ID, SYMBOL, VENUE, PRICE, VOLUME, LAST_UPDATED, INGESTED_AT, BATCH_NO, SEQ
FROM (SELECT * EXCLUDE (SYMBOL), NULLIF(SYMBOL, '') AS SYMBOL,
             row_number() OVER (PARTITION BY ID, NULLIF(SYMBOL, '')
               ORDER BY LAST_UPDATED DESC NULLS LAST, BATCH_NO DESC, SEQ DESC) AS rn FROM crypto_ticks) t
WHERE rn = 1
"""


def schema_evolution(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Batches 1 to 10 committed without VOLUME, 11 to 30 with it; the catalog schema gains VOLUME."""
    table, ticks = _batch_mor(spark, tables_dir, "ticks_evolve", name, workdir)
    early = ticks.where(F.col(COMMIT) <= 10).drop("VOLUME")
    table.create(early.schema)
    table.record(early)
    table.record(ticks.where(F.col(COMMIT) > 10))
    return as_tick_columns(spark.table(table.rt_name))


SCHEMA_EVOLUTION_SQL = f"""
SELECT ID, SYMBOL, VENUE, PRICE, CASE WHEN BATCH_NO <= 10 THEN NULL ELSE VOLUME END AS VOLUME,
       LAST_UPDATED, INGESTED_AT, BATCH_NO, SEQ FROM ({winners_sql()}) s
"""


# ------------------------------------------------------------------ history from commits
def _tagged(ticks: DataFrame, carry=()) -> DataFrame:
    commits = history.per_commit_rows(distinct_rows(ticks), [KEY], COMMIT, EVENT_TIME)
    return history.tag_commits(commits, [KEY], COMMIT, EVENT_TIME, carry=carry)


def tag_batches(ticks: DataFrame) -> DataFrame:
    """Every batch's row per ID tagged insert, update or stale against the table stored before it."""
    return _tagged(ticks).select(COMMIT, KEY, "SEQ", "tag")


def tag_batches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_batches(read_ticks(spark, tables_dir))


TAG_BATCHES_SQL = f"""
WITH pc AS ({PER_COMMIT_SQL})
SELECT a.BATCH_NO, a.ID, a.SEQ,
  CASE WHEN NOT EXISTS (SELECT 1 FROM pc b WHERE b.ID = a.ID AND b.BATCH_NO < a.BATCH_NO) THEN 'insert'
       WHEN NOT EXISTS (SELECT 1 FROM pc b WHERE b.ID = a.ID AND b.BATCH_NO < a.BATCH_NO
                          AND ((a.LAST_UPDATED IS NULL AND b.LAST_UPDATED IS NOT NULL)
                               OR b.LAST_UPDATED > a.LAST_UPDATED)) THEN 'update'
       ELSE 'stale' END AS tag
FROM pc a
"""


def commit_stats(ticks: DataFrame) -> DataFrame:
    """Per arrival batch: rows, updates, entries, inserted/updated/stale, late updates and event-time range."""
    upd = distinct_rows(ticks)
    late = F.col("LAST_UPDATED") < F.col("INGESTED_AT") - F.expr("INTERVAL 1 HOUR")
    per_batch = ticks.groupBy(COMMIT).agg(F.count(F.lit(1)).alias("rows"))
    upd_stats = upd.groupBy(COMMIT).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(late).alias("late"),
        F.min("LAST_UPDATED").alias("min_event"),
        F.max("LAST_UPDATED").alias("max_event"),
    )
    tags = tag_batches(ticks).groupBy(COMMIT).agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("tag") == "insert").alias("inserted"),
        F.count_if(F.col("tag") == "update").alias("updated"),
        F.count_if(F.col("tag") == "stale").alias("stale"),
    )
    return per_batch.join(upd_stats, on=COMMIT).join(tags, on=COMMIT).select(
        COMMIT, "rows", "updates", "ids", "inserted", "updated", "stale", "late", "min_event", "max_event"
    )


def commit_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_stats(read_ticks(spark, tables_dir))


COMMIT_STATS_SQL = f"""
WITH t AS ({TAG_BATCHES_SQL}),
tg AS (SELECT BATCH_NO, count(*) AS ids, count_if(tag = 'insert') AS inserted, count_if(tag = 'update') AS updated,
              count_if(tag = 'stale') AS stale FROM t GROUP BY BATCH_NO),
r AS (SELECT BATCH_NO, count(*) AS rows FROM crypto_ticks GROUP BY BATCH_NO),
u AS (SELECT BATCH_NO, count(*) AS updates, count_if(LAST_UPDATED < INGESTED_AT - INTERVAL 1 HOUR) AS late,
             min(LAST_UPDATED) AS min_event, max(LAST_UPDATED) AS max_event
      FROM (SELECT DISTINCT * FROM crypto_ticks) d GROUP BY BATCH_NO)
SELECT r.BATCH_NO, rows, updates, ids, inserted, updated, stale, late, min_event, max_event
FROM r JOIN u USING (BATCH_NO) JOIN tg USING (BATCH_NO)
"""


def commit_sizes(ticks: DataFrame) -> DataFrame:
    """Per commit: rows recorded, entries seen for the first time, and entries whose current row it changed."""
    return tag_batches(ticks).groupBy(COMMIT).agg(
        F.count(F.lit(1)).alias("recorded"),
        F.count_if(F.col("tag") == "insert").alias("first_seen"),
        F.count_if(F.col("tag") == "update").alias("changed"),
    )


def commit_sizes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_sizes(read_ticks(spark, tables_dir))


COMMIT_SIZES_SQL = """
WITH r AS (SELECT ID, BATCH_NO, max(LAST_UPDATED) AS newest FROM crypto_ticks GROUP BY ID, BATCH_NO),
s AS (SELECT *, row_number() OVER w AS nth, max(newest) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
      FROM r WINDOW w AS (PARTITION BY ID ORDER BY BATCH_NO))
SELECT BATCH_NO, count(*) AS recorded, count_if(nth = 1) AS first_seen,
       count_if(nth > 1 AND (stored IS NULL OR coalesce(newest >= stored, false))) AS changed
FROM s GROUP BY BATCH_NO
"""


def key_history(ticks: DataFrame) -> DataFrame:
    """Each stored version of each ID with the commit range in which it was current."""
    versions = history.version_history(_tagged(ticks), [KEY], COMMIT)
    return versions.select(KEY, COMMIT, "SEQ", "PRICE", "LAST_UPDATED", F.col("next_commit").alias("next_batch"))


def key_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_history(read_ticks(spark, tables_dir))


KEY_HISTORY_SQL = f"""
WITH pc AS ({PER_COMMIT_SQL}), t AS ({TAG_BATCHES_SQL}),
v AS (SELECT pc.* FROM pc JOIN t ON pc.ID = t.ID AND pc.BATCH_NO = t.BATCH_NO WHERE t.tag IN ('insert', 'update'))
SELECT ID, BATCH_NO, SEQ, PRICE, LAST_UPDATED, lead(BATCH_NO) OVER (PARTITION BY ID ORDER BY BATCH_NO) AS next_batch
FROM v
"""


# ------------------------------------------------------------------ incremental per-venue model
def model_commit(spark: SparkSession, name: str) -> int:
    """The last commit a model has consumed.

    It is part of the name of the model's folder, so the catalog moves to new
    contents and their mark in one step and a stopped run can be repeated.
    """
    return int(re.search(r"/c(\d+)-[0-9a-f]+/?$", catalog.table_location(spark, name))[1])



def venue_model_full(snap: DataFrame) -> DataFrame:
    """Per-venue model over a snapshot: entries, priced entries, latest event time."""
    return snap.groupBy("VENUE").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("PRICE").alias("priced"),
        F.max("LAST_UPDATED").alias("latest_event"),
    )


def advance_venue_model(
    spark: SparkSession, model_name: str, model_path: str, tagged: DataFrame, target: int
) -> bool:
    """Bring the stored per-venue model from its last consumed commit up to ``target``.

    Only the changes of commits ``(last, target]`` are read. ``tagged`` holds
    per-commit rows tagged against the stored table, with the replaced row's
    VENUE, PRICE and LAST_UPDATED as ``prev_*``. New stored rows add to their
    venue and replaced rows subtract from theirs, so counts are exact deltas.
    A venue's latest event time only rises while its rows are replaced within
    the venue (a winner is never older than the row it replaces). It can fall
    only when a stored row leaves the venue; such venues whose latest event
    may have left with it are recomputed from the stored rows as of
    ``target``, limited to the entries that ever held a row there. Only
    their venue codes reach the driver. Returns False and changes nothing
    when ``target`` was already consumed.
    """
    last = model_commit(spark, model_name)
    if target <= last:
        return False
    in_range = (F.col(COMMIT) > last) & (F.col(COMMIT) <= target)
    changed = tagged.where(in_range & F.col("tag").isin("insert", "update"))
    plus = changed.select(
        "VENUE", F.lit(1).alias("d_entries"), F.when(F.col("PRICE").isNotNull(), 1).otherwise(0).alias("d_priced"),
        F.col("LAST_UPDATED").alias("ev"),
    )
    minus = changed.where(F.col("tag") == "update").select(
        F.col("prev_VENUE").alias("VENUE"), F.lit(-1).alias("d_entries"),
        F.when(F.col("prev_PRICE").isNotNull(), -1).otherwise(0).alias("d_priced"),
        F.lit(None).cast("timestamp").alias("ev"),
    )
    delta = plus.unionByName(minus).groupBy("VENUE").agg(
        F.sum("d_entries").alias("d_entries"), F.sum("d_priced").alias("d_priced"), F.max("ev").alias("ev")
    )
    gone = (
        changed.where((F.col("tag") == "update") & ~F.col("prev_VENUE").eqNullSafe(F.col("VENUE")))
        .groupBy(F.col("prev_VENUE").alias("VENUE")).agg(F.max("prev_LAST_UPDATED").alias("gone_ev"))
    )
    merged = spark.table(model_name).join(delta, on="VENUE", how="full_outer").select(
        "VENUE",
        (F.coalesce("entries", F.lit(0)) + F.coalesce("d_entries", F.lit(0))).alias("entries"),
        (F.coalesce("priced", F.lit(0)) + F.coalesce("d_priced", F.lit(0))).alias("priced"),
        F.greatest("latest_event", "ev").alias("latest_event"),
        F.col("latest_event").alias("_before"),
        "ev",
    )
    suspects = merged.join(gone, on="VENUE")
    if target == last + 1:
        # One commit adds at most one row per entry, so a venue keeps its latest event
        # unless the row that left could have held it and no added row reaches it.
        suspects = suspects.where(
            F.col("gone_ev").isNotNull()
            & (F.col("gone_ev") >= F.coalesce("_before", F.col("gone_ev")))
            & (F.col("ev").isNull() | (F.col("ev") < F.col("gone_ev")))
        )
    redo_venues = [r[0] for r in suspects.select("VENUE").collect()]
    model = merged.drop("_before", "ev")
    if redo_venues:
        versions = tagged.where((F.col(COMMIT) <= target) & F.col("tag").isin("insert", "update"))
        touched_ids = versions.where(F.col("VENUE").isin(redo_venues)).select(KEY).distinct()
        stored = history_snapshot(versions.join(touched_ids, on=KEY, how="left_semi"), target)
        redo = venue_model_full(stored.where(F.col("VENUE").isin(redo_venues)))
        model = model.where(~F.col("VENUE").isin(redo_venues)).unionByName(redo)
    model = model.where(F.col("entries") > 0)
    location = fresh_path(model_path, f"c{target:06d}")
    write_new(model, location)
    catalog.register_table(spark, model_name, location, model.schema)
    return True


def tagged_for_model(ticks: DataFrame) -> DataFrame:
    """Per-commit rows tagged with the replaced row's venue, price and event time."""
    return _tagged(ticks, carry=["VENUE", "PRICE", "LAST_UPDATED"])


def start_venue_model(spark: SparkSession, name: str, path: str) -> None:
    """An empty model that has consumed no commit."""
    empty = spark.createDataFrame([], "VENUE string, entries bigint, priced bigint, latest_event timestamp")
    first = fresh_path(path, "c000000")
    write_new(empty, first)
    catalog.register_table(spark, name, first, empty.schema)


def incremental_model(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Maintain the per-venue model commit by commit, each step reading only that commit's changes.

    The tagged commit rows are checkpointed once, so every step reads them
    from the shared checkpoint folder instead of re-deriving them.
    """
    name, path = _place(spark, "venue_model", name, workdir)
    ticks = read_ticks(spark, tables_dir)
    tagged = tagged_for_model(ticks).checkpoint(eager=True)
    start_venue_model(spark, name, path)
    for c in commit_numbers(ticks):
        advance_venue_model(spark, name, path, tagged, c)
    return spark.table(name)


def history_snapshot(versions: DataFrame, commit: int) -> DataFrame:
    """Stored rows as of ``commit`` from the version rows (inserts and updates)."""
    return snapshot(as_tick_columns(versions.where(F.col(COMMIT) <= commit)))


INCREMENTAL_MODEL_SQL = f"""
SELECT VENUE, count(*) AS entries, count(PRICE) AS priced, max(LAST_UPDATED) AS latest_event
FROM ({winners_sql()}) s GROUP BY VENUE
"""


# ------------------------------------------------------------------ reload followed by models
def symbol_model_sql(table: str) -> str:
    return (
        f"SELECT SYMBOL, count(*) AS entries, min(PRICE) AS min_price, max(PRICE) AS max_price "
        f"FROM {table} GROUP BY SYMBOL"
    )


def ingest_then_models(
    spark: SparkSession, source: DataFrame, table: MergeOnReadTable, models: dict[str, str], path: str
) -> dict[str, DataFrame]:
    """Reload ``source`` into the keyed table, then build ``models`` over it in order.

    Any failure stops the run: a failed reload builds no model, and a failed
    model builds none after it.
    """
    reload_ticks(source, table)
    return build_models(spark, models, path)


def ingest_and_models(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Full reload, then a per-symbol model on the registered snapshot, stopping at the first failure."""
    name, path = _place(spark, "ticks_ingest", name, workdir)
    table = MergeOnReadTable(spark, reload_spec(name, f"{path}/table"))
    model = f"{name}_by_symbol"
    built = ingest_then_models(spark, read_ticks(spark, tables_dir), table, {model: symbol_model_sql(table.name)}, f"{path}/models")
    return built[model]


INGEST_AND_MODELS_SQL = f"""
SELECT SYMBOL, count(*) AS entries, min(PRICE) AS min_price, max(PRICE) AS max_price
FROM ({winners_sql()}) s GROUP BY SYMBOL
"""


def load_reconciliation(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Run the full reload, then reconcile source and target per venue."""
    name, path = _place(spark, "ticks_recon", name, workdir)
    table = MergeOnReadTable(spark, reload_spec(name, path))
    source = read_ticks(spark, tables_dir)
    target = reload_ticks(source, table)
    return reconcile(source, target)


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per source venue: rows, updates and entries read; entries loaded, missing and extra.

    Source keys are made distinct (a partial aggregate) before any join, so
    a hot entry never meets the target in one task.
    """
    src_ids = source.select("VENUE", KEY).distinct()
    per_venue = source.groupBy("VENUE").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_distinct("SEQ").alias("source_updates"),
        F.count_distinct(KEY).alias("source_ids"),
    )
    tgt = target.groupBy("VENUE").agg(F.count(F.lit(1)).alias("target_rows"))
    missing = (
        src_ids.join(target.select(KEY), on=KEY, how="left_anti").groupBy("VENUE").agg(F.count(F.lit(1)).alias("missing_ids"))
    )
    extra = (
        target.select("VENUE", KEY).join(source.select(KEY).distinct(), on=KEY, how="left_anti")
        .groupBy("VENUE").agg(F.count(F.lit(1)).alias("extra_ids"))
    )
    out = per_venue.join(tgt, "VENUE", "left").join(missing, "VENUE", "left").join(extra, "VENUE", "left")
    return out.select(
        "VENUE", "source_rows", "source_updates", "source_ids",
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.coalesce("missing_ids", F.lit(0)).alias("missing_ids"),
        F.coalesce("extra_ids", F.lit(0)).alias("extra_ids"),
    )


LOAD_RECONCILIATION_SQL = f"""
WITH tgt AS ({winners_sql()}),
s AS (SELECT VENUE, count(*) AS source_rows, count(DISTINCT SEQ) AS source_updates, count(DISTINCT ID) AS source_ids
      FROM crypto_ticks GROUP BY VENUE),
t AS (SELECT VENUE, count(*) AS target_rows FROM tgt GROUP BY VENUE),
m AS (SELECT VENUE, count(*) AS missing_ids FROM (SELECT DISTINCT VENUE, ID FROM crypto_ticks) x
      WHERE ID NOT IN (SELECT ID FROM tgt) GROUP BY VENUE),
e AS (SELECT VENUE, count(*) AS extra_ids FROM tgt WHERE ID NOT IN (SELECT ID FROM crypto_ticks) GROUP BY VENUE)
SELECT s.VENUE, source_rows, source_updates, source_ids, coalesce(target_rows, 0) AS target_rows,
       coalesce(missing_ids, 0) AS missing_ids, coalesce(extra_ids, 0) AS extra_ids
FROM s LEFT JOIN t USING (VENUE) LEFT JOIN m USING (VENUE) LEFT JOIN e USING (VENUE)
"""


def enriched_model(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Model joining the current snapshot to listed instruments on the cleaned symbol, saved as a named table."""
    from tidemark.functions.columns import clean_symbol

    name, path = _place(spark, "ticks_enriched", name, workdir)
    snap = snapshot(read_ticks(spark, tables_dir)).withColumn("symbol", clean_symbol("SYMBOL"))
    inst = read_instruments(spark, tables_dir).select("symbol", "base_asset", "quote_asset", "display_name", "status")
    model = snap.join(inst, on="symbol", how="left").select(
        KEY, "symbol", "VENUE", "PRICE", "LAST_UPDATED", "base_asset", "quote_asset", "display_name", "status"
    )
    return materialize_model(spark, name, model, kind="table", path=path)


ENRICHED_MODEL_SQL = f"""
SELECT s.ID, upper(trim(s.SYMBOL)) AS symbol, s.VENUE, s.PRICE, s.LAST_UPDATED,
       i.base_asset, i.quote_asset, i.display_name, i.status
FROM ({winners_sql()}) s LEFT JOIN instruments i ON i.symbol = upper(trim(s.SYMBOL))
"""


# ------------------------------------------------------------------ archive and quarantine
def archive_by_day(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Every distinct update archived under its UTC event date (``trade_date=...`` folders).

    Re-running replaces exactly the dates it writes, with the same rows.
    """
    name, path = _place(spark, "ticks_archive", name, workdir)
    rows = distinct_rows(read_ticks(spark, tables_dir)).withColumn("trade_date", utc_date("LAST_UPDATED"))
    partitioned_write(rows, path, "trade_date", dynamic=True)
    catalog.register_table(spark, name, path, rows.schema, partition_by="trade_date")
    return spark.table(name).select(*TICK_COLUMNS, "trade_date")


ARCHIVE_BY_DAY_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', LAST_UPDATED) AS DATE) AS trade_date FROM crypto_ticks
"""


def bad_price_check(ticks: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Updates whose price is missing, not positive, or over ten times the entry's lower median price.

    The median is exact and computed without gathering an entry's prices in
    one task (see ``operators.order_stats``); the outlier test is joined
    through the same (partition, entry) segments.
    """
    upd = distinct_rows(ticks, ["SEQ", KEY, "PRICE"])
    basic = upd.where(F.col("PRICE").isNull() | (F.col("PRICE") <= 0)).select(
        "SEQ", KEY, "PRICE", F.when(F.col("PRICE").isNull(), "null_price").otherwise("non_positive").alias("reason")
    )
    rows, segments = ranked(upd.where(F.col("PRICE") > 0), [KEY], "PRICE", tie=["SEQ"])
    medians = value_at_rank(rows, segments, [KEY], "PRICE", lower_median_rank()).select(
        KEY, F.col("PRICE").alias("_median")
    )
    outliers = (
        spread_to_segments(rows, segments, medians, [KEY])
        .where(F.col("PRICE") > F.lit(10) * F.col("_median"))
        .select("SEQ", KEY, "PRICE", F.lit("outlier").alias("reason"))
    )
    flagged = basic.unionByName(outliers)
    if quarantine_path:
        write_new(flagged, quarantine_path)
        return ticks.sparkSession.read.parquet(quarantine_path)
    return flagged


def bad_price_check_report(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    name, path = _place(spark, "ticks_quarantine", name, workdir)
    location = fresh_path(path, "flagged")
    out = bad_price_check(read_ticks(spark, tables_dir), quarantine_path=location)
    catalog.register_table(spark, name, location, out.schema)
    return spark.table(name)


BAD_PRICE_CHECK_SQL = """
WITH u AS (SELECT DISTINCT SEQ, ID, PRICE FROM crypto_ticks),
p AS (SELECT ID, PRICE, row_number() OVER (PARTITION BY ID ORDER BY PRICE) AS r, count(*) OVER (PARTITION BY ID) AS n
      FROM u WHERE PRICE > 0),
m AS (SELECT ID, PRICE AS med FROM p WHERE r = CAST(ceil(n / 2.0) AS BIGINT))
SELECT u.SEQ, u.ID, u.PRICE,
       CASE WHEN u.PRICE IS NULL THEN 'null_price' WHEN u.PRICE <= 0 THEN 'non_positive' ELSE 'outlier' END AS reason
FROM u LEFT JOIN m ON u.ID = m.ID
WHERE u.PRICE IS NULL OR u.PRICE <= 0 OR u.PRICE > 10 * m.med
"""
