"""Shape of the operational tick table and the rule that picks its current row.

The record key is ``ID`` (a quote entry), the ordering field ``LAST_UPDATED``
(event time). Commits are the arrival batches numbered by ``BATCH_NO``. Among
rival versions of an entry the winner has the greatest ``LAST_UPDATED`` (null
lowest), then the greatest ``BATCH_NO``, then the greatest ``SEQ``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from tidemark.operators.keyed import latest_per_key
from tidemark.spec import TableSpec, commit_time_ordering, event_time_ordering

# The nine documented columns of the tick table, in table order, with their types.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("SYMBOL", T.StringType()),
        T.StructField("VENUE", T.StringType()),
        T.StructField("PRICE", T.DoubleType()),
        T.StructField("VOLUME", T.DoubleType()),
        T.StructField("LAST_UPDATED", T.TimestampType()),
        T.StructField("INGESTED_AT", T.TimestampType()),
        T.StructField("BATCH_NO", T.LongType()),
        T.StructField("SEQ", T.LongType()),
    ]
)
TICK_COLUMNS = TICK_SCHEMA.fieldNames()

KEY = "ID"
COMMIT = "BATCH_NO"
EVENT_TIME = event_time_ordering("LAST_UPDATED", COMMIT, ("SEQ",))
COMMIT_TIME = commit_time_ordering("LAST_UPDATED", COMMIT, ("SEQ",))

# Oracle building block: the winning row per ID among rows passing a filter.
WINNERS_SQL = """
SELECT ID, SYMBOL, VENUE, PRICE, VOLUME, LAST_UPDATED, INGESTED_AT, BATCH_NO, SEQ
FROM (SELECT *, row_number() OVER (PARTITION BY ID
        ORDER BY LAST_UPDATED DESC NULLS LAST, BATCH_NO DESC, SEQ DESC) AS rn
      FROM crypto_ticks WHERE {where}) t
WHERE rn = 1
"""


def tick_spec(name: str, path: str, **kw) -> TableSpec:
    """A keyed tick table whose commits are the arrival batches."""
    return TableSpec(name=name, path=path, key=KEY, ordering=EVENT_TIME, commit_col=COMMIT, **kw)


def snapshot(ticks: DataFrame, ordering=EVENT_TIME) -> DataFrame:
    """The winning row per ID over the given updates."""
    return latest_per_key(ticks, [KEY], ordering, columns=TICK_COLUMNS)


def as_tick_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) for c in TICK_COLUMNS])
