"""Groups of rows that are compared within themselves, dealt out so that no task holds the comparisons of a large group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_groups(members: DataFrame, group: str, limit: int) -> DataFrame:
    """Add ``part`` and ``asks`` so that each (group, part) can be compared apart.

    Every part of a group holds all of its rows, and each row asks (is compared
    with the others) in exactly one part. A group of up to ``limit`` rows has a
    single part; a larger one has a part for every ``limit`` rows, so the
    comparisons of a group that dominates the table are shared by many tasks.
    ``members`` is read twice and should be a written table.
    """
    large = (members.groupBy(group).count().filter(F.col("count") > limit)
             .select(group, F.ceil(F.col("count") / limit).cast("int").alias("parts")))
    dealt = members.join(large, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64(*members.columns), F.col("parts")).cast("int")
    return (dealt.withColumn("own", own)
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("asks", F.col("part") == F.col("own")).drop("parts", "own"))


def deal_pairs(members: DataFrame, group: str, limit: int) -> DataFrame:
    """Add ``block``, ``low`` and ``high`` so that each (group, low, high) can be compared apart.

    The rows of a group are dealt into blocks of about ``limit``. Every two
    blocks meet in one part, named by their numbers, and every block meets
    itself in one. So no part holds more than two blocks, however large the
    group is. ``members`` is read twice and should be a written table.
    """
    large = (members.groupBy(group).count().filter(F.col("count") > limit)
             .select(group, F.ceil(F.col("count") / limit).cast("int").alias("parts")))
    dealt = members.join(large, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return (dealt.withColumn("block", F.pmod(F.xxhash64(*members.columns), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("parts", "other"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches sorted by ``keys``, recut so that no group spans two tables, with the bounds of the groups in each."""
    held: list[pa.RecordBatch] = []

    def cut(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        values = np.column_stack([rows[key].to_numpy() for key in keys])
        return rows, np.concatenate([[0], np.flatnonzero(np.any(values[1:] != values[:-1], axis=1)) + 1, [len(values)]])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows, bounds = cut(pa.Table.from_batches(held))
            if len(bounds) > 2:
                yield rows.slice(0, bounds[-2]), bounds[:-1]
                held = rows.slice(bounds[-2]).to_batches()
    if held:
        yield cut(pa.Table.from_batches(held))
