"""Repair of the current tick table where it shows a price that cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark import catalog
from tidemark.operators.key_ranges import KeyRangeTable
from tidemark.operators.keyed import distinct_rows
from tidemark.plans.ticks_common import EVENT_TIME, KEY, TICK_COLUMNS, snapshot, tick_spec
from tidemark.plans.ticks_tables import bad_price_check
from tidemark.session import fresh_path, unique_name, workspace
from tidemark.sources.files import write_new
from tidemark.sources.tables import read_ticks


def repair_current(table: KeyRangeTable, ticks: DataFrame, quarantine: str, path: str) -> DataFrame:
    """Put each entry's last usable update in the place of a stored row whose price is missing, not positive or an outlier.

    An entry without any usable update keeps its row. Only files that may hold
    a repaired entry are rewritten. The rows found, with the update that
    replaces each (``good``, null if there is none), go to the table
    ``quarantine`` first, so a run that stops there can be repeated. Returns
    that table. Repairing again finds only entries that cannot be repaired.
    """
    spark = ticks.sparkSession
    unusable = bad_price_check(ticks, fresh_path(path, "unusable")).select("SEQ")
    shown = table.read().join(unusable, "SEQ", "left_semi").select(F.struct(*TICK_COLUMNS).alias("bad"), F.col(KEY))
    updates = distinct_rows(ticks, TICK_COLUMNS).join(shown.select(KEY), KEY, "left_semi").join(unusable, "SEQ", "left_anti")
    usable = snapshot(updates, EVENT_TIME).select(F.struct(*TICK_COLUMNS).alias("good"), F.col(KEY))
    found = shown.join(usable, KEY, "left").select(KEY, "bad", "good")
    location = fresh_path(path, "replaced")
    write_new(found, location)
    catalog.register_table(spark, quarantine, location, found.schema)
    repairs = spark.table(quarantine).where(F.col("good").isNotNull()).select("good.*")
    if not repairs.isEmpty():
        table.replace_rows(repairs)
    return spark.table(quarantine)


def repair_prices(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None,
                  range_rows: int = 5_000_000) -> DataFrame:
    """Load the current tick table and repair it; one row per entry that showed an unusable price."""
    name, path = name or unique_name("ticks_repaired"), workdir or workspace(spark, "ticks_repaired")
    ticks = read_ticks(spark, tables_dir)
    table = KeyRangeTable(spark, tick_spec(name, f"{path}/table"), range_rows)
    table.overwrite(ticks)
    found = repair_current(table, ticks, f"{name}_replaced", path)
    return found.select(KEY, F.col("bad.SEQ").alias("bad_seq"), F.col("bad.PRICE").alias("bad_price"),
                        F.col("good.SEQ").alias("good_seq"), F.col("good.PRICE").alias("good_price"))


REPAIR_PRICES_SQL = """
WITH u AS (SELECT DISTINCT * FROM crypto_ticks),
p AS (SELECT ID, PRICE, row_number() OVER (PARTITION BY ID ORDER BY PRICE) AS r, count(*) OVER (PARTITION BY ID) AS n
      FROM u WHERE PRICE > 0),
m AS (SELECT ID, PRICE AS med FROM p WHERE r = CAST(ceil(n / 2.0) AS BIGINT)),
t AS (SELECT u.*, coalesce(PRICE > 0 AND PRICE <= 10 * med, false) AS usable FROM u LEFT JOIN m ON u.ID = m.ID),
o AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY LAST_UPDATED DESC NULLS LAST, BATCH_NO DESC, SEQ DESC) AS rn,
             row_number() OVER (PARTITION BY ID, usable ORDER BY LAST_UPDATED DESC NULLS LAST, BATCH_NO DESC, SEQ DESC) AS un
      FROM t)
SELECT b.ID, b.SEQ AS bad_seq, b.PRICE AS bad_price, g.SEQ AS good_seq, g.PRICE AS good_price
FROM o b LEFT JOIN o g ON g.ID = b.ID AND g.usable AND g.un = 1
WHERE b.rn = 1 AND NOT b.usable
"""
