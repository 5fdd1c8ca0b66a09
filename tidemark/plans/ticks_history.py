"""A stored tick history that gets thinner as it ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.columns import utc_date
from tidemark.operators.cow import CopyOnWriteTable
from tidemark.operators.keyed import distinct_rows, latest_per_key
from tidemark.plans.ticks_common import COMMIT, EVENT_TIME, KEY, TICK_COLUMNS
from tidemark.session import unique_name, workspace
from tidemark.sources.tables import read_ticks
from tidemark.spec import TableSpec

DAY = "event_day"


def history_table(spark: SparkSession, name: str, path: str) -> CopyOnWriteTable:
    """Every update by its UTC event date; updates without an event time have a partition of their own."""
    return CopyOnWriteTable(spark, TableSpec(name=name, path=path, key="SEQ", ordering=(COMMIT,), partition_by=DAY))


def add_updates(history: CopyOnWriteTable, ticks: DataFrame) -> None:
    """Add arrived updates, each once; only the dates that they belong to are rewritten."""
    history.upsert(distinct_rows(ticks, TICK_COLUMNS).withColumn(DAY, utc_date("LAST_UPDATED")))


def thin(history: CopyOnWriteTable, before: dt.date) -> None:
    """Of the dates before ``before``, keep each entry's last update per date only.

    Old dates are read for their keys and ranks. Rewritten are those that hold
    spare updates: dates that have become old since the last run, or that got
    late updates. Files of this run that held the spare updates are removed.
    """
    old = history.read().where(F.col(DAY) < F.lit(before)).select(DAY, KEY, *EVENT_TIME)
    kept = latest_per_key(old, [KEY, DAY], EVENT_TIME)
    history.delete(old.join(kept, [DAY, "SEQ"], "left_anti"))
    history.remove_old_files()


def thin_history(
    spark: SparkSession,
    tables_dir: str,
    days: int = 7,
    first_day: dt.date = dt.date(2024, 3, 1),
    loads: tuple[int, ...] = (10, 20, 30),
    name: str | None = None,
    workdir: str | None = None,
) -> DataFrame:
    """Load the batches in several steps, thinning after each what is then over ``days`` days old; returns what is left.

    ``loads`` names the last batch of each step. Batch 1 arrives on
    ``first_day``, and batch b is complete b days later.
    """
    history = history_table(spark, name or unique_name("ticks_history"), workdir or workspace(spark, "ticks_history"))
    ticks, done = read_ticks(spark, tables_dir), 0
    for last in loads:
        add_updates(history, ticks.where((F.col(COMMIT) > done) & (F.col(COMMIT) <= last)))
        thin(history, first_day + dt.timedelta(days=last - days))
        done = last
    return history.read().select(*TICK_COLUMNS)


THIN_HISTORY_SQL = """
WITH updates AS (SELECT DISTINCT * FROM crypto_ticks),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ID, CAST(timezone('UTC', LAST_UPDATED) AS DATE)
                                        ORDER BY LAST_UPDATED DESC, BATCH_NO DESC, SEQ DESC) AS rn FROM updates)
SELECT * EXCLUDE (rn) FROM ranked
WHERE LAST_UPDATED IS NULL OR LAST_UPDATED >= TIMESTAMPTZ '2024-03-24 00:00:00+00' OR rn = 1
"""
