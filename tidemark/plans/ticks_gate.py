"""A gate between arrival and readers: a batch with too many faulty updates is held back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark import catalog
from tidemark.operators.keyed import distinct_rows
from tidemark.operators.mor import MergeOnReadTable
from tidemark.plans.ticks_common import COMMIT, KEY, TICK_COLUMNS, TICK_SCHEMA, tick_spec
from tidemark.session import fresh_path, unique_name, workspace
from tidemark.sources.files import write_new
from tidemark.sources.tables import read_ticks

AUDIT_COLUMNS = f"updates bigint, bad bigint, published boolean, {COMMIT} bigint"


class GatedTicks:
    """Table ``<name>`` for readers, ``<name>_held`` with the batches held back and ``<name>_audit`` with every decision."""

    def __init__(self, spark: SparkSession, name: str, path: str, limit: float = 0.01):
        self.spark, self.path, self.limit = spark, path, limit
        self.table = MergeOnReadTable(spark, tick_spec(name, f"{path}/published"))
        self.held, self.audit = f"{name}_held", f"{name}_audit"
        if not self.table.exists():
            for side, columns in ((self.held, TICK_SCHEMA), (self.audit, AUDIT_COLUMNS)):
                empty, place = spark.createDataFrame([], columns), fresh_path(path, "empty")
                write_new(empty, place, partition_by=COMMIT)
                catalog.register_table(spark, side, place, empty.schema, partition_by=COMMIT)
            self.table.create(TICK_SCHEMA)

    def _store(self, side: str, rows: DataFrame) -> None:
        place = fresh_path(self.path, side)
        write_new(rows, place, partition_by=COMMIT)
        catalog.serve_partitions(self.spark, side, COMMIT, place)

    def load(self, ticks: DataFrame) -> None:
        """Audit whole batches and publish those whose share of faulty updates is at most ``limit``.

        A fault is a missing symbol, price or event time, or a price that is
        not positive. Decisions and held batches are stored before anything is
        published. A batch that comes again is decided anew, and leaves the
        table that it was in if the decision changes.
        """
        updates = distinct_rows(ticks, TICK_COLUMNS)
        sound = F.col("SYMBOL").isNotNull() & F.col("LAST_UPDATED").isNotNull() & F.coalesce(F.col("PRICE") > 0, F.lit(False))
        counts = updates.groupBy(COMMIT).agg(F.count("*").alias("updates"), F.count_if(~sound).alias("bad"))
        place = fresh_path(self.path, "decisions")
        write_new(counts.withColumn("published", F.col("bad") / F.col("updates") <= self.limit), place)
        decisions = self.spark.read.parquet(place)
        self._store(self.audit, decisions)
        passed = decisions.where("published").select(COMMIT)
        self._store(self.held, updates.join(passed, COMMIT, "left_anti"))
        # One row per batch.
        decided = {r[COMMIT]: r.published for r in decisions.collect()}
        for batch in set(self.table.commits()).intersection(b for b, published in decided.items() if not published):
            self.table.withdraw(batch)
        self.table.record(updates.join(passed, COMMIT, "left_semi").select(*TICK_COLUMNS))
        released = {f"{COMMIT}={b}" for b, published in decided.items() if published}
        catalog.drop_partitions(self.spark, self.held, COMMIT, released & catalog.partition_folders(self.spark, self.held))

    def decisions(self) -> DataFrame:
        """Every batch with its decision and the number of entries that readers see after it."""
        first = self.table.changes().groupBy(KEY).agg(F.min(COMMIT).alias(COMMIT))
        new = first.groupBy(COMMIT).agg(F.count("*").alias("new"))
        # One row per batch, so a single task can add them up.
        so_far = Window.orderBy(COMMIT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return self.spark.table(self.audit).join(new, COMMIT, "left").select(
            COMMIT, "updates", "bad", "published", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("visible_ids"))


def gated_publish(spark: SparkSession, tables_dir: str, limit: float = 0.01, name: str | None = None,
                  workdir: str | None = None) -> DataFrame:
    """Pass all arrived batches through the gate; one row per batch with the decision."""
    gate = GatedTicks(spark, name or unique_name("ticks_gated"), workdir or workspace(spark, "ticks_gated"), limit)
    gate.load(read_ticks(spark, tables_dir))
    return gate.decisions()


GATED_PUBLISH_SQL = """
WITH updates AS (SELECT DISTINCT * FROM crypto_ticks),
audit AS (SELECT BATCH_NO, count(*) AS updates,
                 count(*) FILTER (SYMBOL IS NULL OR PRICE IS NULL OR LAST_UPDATED IS NULL OR PRICE <= 0) AS bad
          FROM updates GROUP BY BATCH_NO),
decided AS (SELECT *, bad / updates <= 0.01 AS published FROM audit)
SELECT d.BATCH_NO, d.updates, d.bad, d.published,
       (SELECT count(DISTINCT ID) FROM updates u JOIN decided p ON u.BATCH_NO = p.BATCH_NO
        WHERE p.published AND p.BATCH_NO <= d.BATCH_NO) AS visible_ids
FROM decided d
"""
