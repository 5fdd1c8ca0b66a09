"""Alerts on price jumps, raised while updates arrive.

An entry's current price is the one with the latest event time among the
updates that have arrived; an update with an older event time is late and
changes nothing. An alert is raised when an update replaces the current price
by one that differs by more than a given share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import catalog
from tidemark.functions.columns import MICROS_PER_DAY
from tidemark.operators.keyed import distinct_rows, with_keys
from tidemark.operators.mor import MergeOnReadTable
from tidemark.session import fresh_path
from tidemark.sources.files import write_new
from tidemark.spec import TableSpec
from tidemark.streaming.keyed_stream import claim_checkpoint

PRICE_COLUMNS = ["ID", "PRICE", "LAST_UPDATED", "INGESTED_AT", "SEQ"]
RANK = ("LAST_UPDATED", "INGESTED_AT", "SEQ")
MICROS_PER_HOUR = MICROS_PER_DAY // 24
ALERT_SCHEMA = T.StructType([
    T.StructField("SEQ", T.LongType()), T.StructField("ID", T.LongType()), T.StructField("PRICE", T.DoubleType()),
    T.StructField("previous", T.DoubleType()), T.StructField("change", T.DoubleType()),
    T.StructField("LAST_UPDATED", T.TimestampType()), T.StructField("alert_batch", T.LongType())])


def usable_prices(ticks: DataFrame) -> DataFrame:
    """Distinct updates that can become an entry's current price."""
    return distinct_rows(ticks.where((F.col("PRICE") > 0) & F.col("LAST_UPDATED").isNotNull()), PRICE_COLUMNS)


def price_jumps(updates: DataFrame, current: DataFrame, threshold: float) -> DataFrame:
    """Updates that replaced an entry's current price by one more than ``threshold`` away, as a share of it.

    ``current`` holds the entries' current updates before these arrived. An
    entry's updates are put in order within each hour of arrival only; what an
    hour needs to know of earlier ones is the update that was then current.
    """
    hour = F.floor(F.unix_micros("INGESTED_AT") / MICROS_PER_HOUR)
    known = F.struct(*RANK, "PRICE")
    rows = updates.select("ID", hour.alias("hour"), known.alias("new"))
    # Current prices from before take part as an hour before all others.
    ends = rows.groupBy("ID", "hour").agg(F.max("new").alias("end")).unionByName(
        with_keys(current, updates.select("ID"), ["ID"]).select("ID", F.lit(None).cast("long").alias("hour"), known.alias("end")))
    passed = Window.partitionBy("ID").orderBy(F.col("hour").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("ID", "hour", F.max("end").over(passed).alias("carried")).where(F.col("hour").isNotNull())
    arrived = (Window.partitionBy("ID", "hour").orderBy("new.INGESTED_AT", "new.SEQ")
               .rowsBetween(Window.unboundedPreceding, -1))
    replaced = rows.join(carried, ["ID", "hour"]).withColumn(
        "old", F.greatest(F.max("new").over(arrived), F.col("carried")))
    change = F.col("new.PRICE") / F.col("old.PRICE") - 1
    return replaced.where((F.col("new.LAST_UPDATED") >= F.col("old.LAST_UPDATED")) & (F.abs(change) > threshold)).select(
        "new.SEQ", "ID", "new.PRICE", F.col("old.PRICE").alias("previous"), change.alias("change"), "new.LAST_UPDATED")


def price_table(spark, name: str, path: str) -> MergeOnReadTable:
    """The table of current prices that an alert stream keeps."""
    table = MergeOnReadTable(spark, TableSpec(name=name, path=path, key="ID", ordering=RANK))
    if not table.exists():
        types = {"ID": T.LongType(), "PRICE": T.DoubleType(), "SEQ": T.LongType()}
        table.create(T.StructType([T.StructField(c, types.get(c, T.TimestampType())) for c in PRICE_COLUMNS]))
    return table


def stream_price_alerts(
    stream: DataFrame,
    prices: MergeOnReadTable,
    alerts: str,
    alerts_path: str,
    checkpoint: str,
    threshold: float = 0.05,
    compact_after: int = 50,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise alerts in the table ``alerts`` while keeping ``prices`` current from a stream of updates in order of arrival.

    Each micro-batch is one commit of ``prices`` and one partition
    (``alert_batch``) of ``alerts``. One that is repeated after a failure
    starts from the prices before it and replaces its own partition, so no
    alert is lost or doubled. After ``compact_after`` commits, they are
    folded into the base of ``prices``, and history older than the last
    two is dropped.
    """
    spark = prices.spark
    claim_checkpoint(prices, checkpoint)
    if not catalog.table_exists(spark, alerts):
        empty = fresh_path(alerts_path, "alerts")
        write_new(spark.createDataFrame([], ALERT_SCHEMA), empty, partition_by="alert_batch")
        catalog.register_table(spark, alerts, empty, ALERT_SCHEMA, partition_by="alert_batch")

    def follow(batch: DataFrame, batch_id: int) -> None:
        updates = usable_prices(batch).persist()
        try:
            found = price_jumps(updates, prices.snapshot(as_of=batch_id), threshold)
            path = fresh_path(alerts_path, "alerts")
            write_new(found.withColumn("alert_batch", F.lit(batch_id).cast("long")), path, partition_by="alert_batch")
            catalog.serve_partitions(spark, alerts, "alert_batch", path)
            prices.record(updates, commit=batch_id + 1)
        finally:
            updates.unpersist()
        if prices.latest_commit() - prices.base_commit() >= compact_after:
            prices.compact()
            prices.retain(2)

    writer = stream.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Every update against the one that was current when it arrived.
PRICE_ALERTS_SQL = """
WITH updates AS (SELECT DISTINCT SEQ, ID, PRICE, LAST_UPDATED, INGESTED_AT FROM crypto_ticks
                 WHERE PRICE > 0 AND LAST_UPDATED IS NOT NULL),
met AS (SELECT *, max({'t': LAST_UPDATED, 'a': INGESTED_AT, 's': SEQ, 'p': PRICE}) OVER (
                    PARTITION BY ID ORDER BY INGESTED_AT, SEQ ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old
        FROM updates)
SELECT SEQ, ID, PRICE, old.p AS previous, PRICE / old.p - 1 AS change, LAST_UPDATED
FROM met WHERE LAST_UPDATED >= old.t AND abs(PRICE / old.p - 1) > 0.05
"""
