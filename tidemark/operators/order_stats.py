"""Exact order statistics per key, without gathering a key's values in one task.

A value at a given rank inside each key group (for example the lower median)
is usually computed with a window partitioned by the key, which sends a hot
key's whole group to a single task. Here the rows are instead range-partitioned
on ``(key, value)``: Spark samples boundaries on the pair, so a hot key is
split over many partitions. A row's position inside its partition plus the
count of the same key in earlier partitions gives its exact rank in the key.
Only a small table of (partition, key) segments is windowed by key, and it has
at most one row per partition for any key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.session import shared_root

POS = "_rank_pos"
PART = "_rank_part"


def ranked(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None,
           tie: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Sort rows by (keys, value) over range partitions and describe each key's segments.

    Returns ``(rows, segments)``. ``rows`` is ``df`` plus ``_rank_part`` (its
    partition) and ``_rank_pos`` (a unique position, increasing in sort order
    within a partition); it is checkpointed so the positions stay fixed if a
    task is re-run. ``segments`` has one row per (partition, key) with
    ``_count``, ``_local0`` (local position of its first row), ``_first`` (the
    key-wide rank of its first row, 1-based) and ``_n`` (the key's count).

    Columns in ``tie`` order equal values, so that many rows with one key and
    value still spread over several partitions.
    """
    shared_root(df.sparkSession)
    sort_cols = [F.col(k) for k in [*keys, value, *tie]]
    n_parts = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        df.repartitionByRange(n_parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(PART, F.spark_partition_id())
        .withColumn(POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col(POS) - F.shiftleft(F.col(PART).cast("long"), 33)
    seg = rows.groupBy(PART, *keys).agg(F.count(F.lit(1)).alias("_count"), F.min(local).alias("_local0"))
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_first", F.coalesce(F.sum("_count").over(earlier), F.lit(0)) + F.lit(1)).withColumn(
        "_n", F.sum("_count").over(Window.partitionBy(*keys))
    )
    return rows, seg


def value_at_rank(rows: DataFrame, segments: DataFrame, keys: Sequence[str], value: str, rank: Column) -> DataFrame:
    """Per key: the keys, ``_n`` and the ``value`` at ``rank`` (an expression of ``_n``).

    The rank is located in its segment, turned into a row position, and the
    one row at that position is joined back on the unique position.
    """
    target = (
        segments.withColumn("_target", rank.cast("long"))
        .where((F.col("_target") >= F.col("_first")) & (F.col("_target") < F.col("_first") + F.col("_count")))
        .select(
            (F.shiftleft(F.col(PART).cast("long"), 33) + F.col("_local0") + F.col("_target") - F.col("_first")).alias(POS),
            "_n",
        )
    )
    return rows.join(target, on=POS).select(*keys, "_n", value)


def spread_to_segments(rows: DataFrame, segments: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach per-key values to every row, joining through the segments.

    The join key is (partition, key), so a hot key's rows stay spread over
    the partitions that hold them instead of meeting in one task.
    """
    seg_values = segments.select(PART, *keys).join(per_key, on=list(keys))
    return rows.join(seg_values, on=[PART, *keys])


def lower_median_rank() -> Column:
    """Rank ``ceil(n / 2)``: the lower median."""
    return F.ceil(F.col("_n") / F.lit(2))
