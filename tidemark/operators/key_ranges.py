"""Copy-on-write table with a stored index of its keys.

Files are laid out in ranges of the key. A range is a partition whose value is
the least key that it takes, so the catalog's list of partitions is the index:
looking up a batch's keys in it tells which files may hold them, and an upsert
or deletion reads and rewrites no others. New keys mostly lie together, at the
end, where hash buckets would spread them over the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark import catalog
from tidemark.operators.cow import CopyOnWriteTable
from tidemark.operators.keyed import latest_per_key
from tidemark.operators.ranges import range_start
from tidemark.spec import TableSpec

FROM_KEY = "_from_key"
# Start of the first range, below every key.
LEAST = -(2**63)


class KeyRangeTable(CopyOnWriteTable):
    """Keyed table in ranges of about ``range_rows`` rows; a range that outgrows twice that is split when it is rewritten.

    The key must be an integer. A range switches to its new files in one step; a reader that opens the table while a
    range is being split can meet rows of it twice.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, range_rows: int = 5_000_000):
        if spec.partition_by or spec.buckets:
            raise ValueError("a table in key ranges has no other layout")
        super().__init__(spark, spec)
        self.range_rows = range_rows

    @property
    def layout_col(self) -> str:
        return FROM_KEY

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(FROM_KEY)

    def starts(self) -> list[int]:
        """The index: the least key that each range takes."""
        return sorted({LEAST} | {int(catalog.partition_value(f)) for f in catalog.partition_folders(self.spark, self.name)})

    def _in_ranges(self, df: DataFrame, starts: list[int]) -> DataFrame:
        return df.withColumn(FROM_KEY, range_start(F.col(self.spec.key).cast("long"), starts, "bigint"))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self._in_ranges(df, self.starts())

    def _cut(self, keys: DataFrame, rows: int) -> list[int]:
        """Least keys of ranges that share out ``keys``, as Spark's range partitioning samples them."""
        spread = keys.select(F.col(self.spec.key).cast("long").alias("key")).repartitionByRange(
            max(1, math.ceil(rows / self.range_rows)), "key")
        return sorted(r.first for r in spread.groupBy(F.spark_partition_id()).agg(F.min("key").alias("first")).collect())

    def overwrite(self, df: DataFrame) -> None:
        """Replace all contents with the latest row per key of ``df``, in new ranges."""
        rows = self._prepare(df)
        keys = df.select(self.spec.key).distinct()
        self._replace(self._in_ranges(rows, [LEAST] + self._cut(keys, keys.count())[1:]))

    def upsert(self, batch: DataFrame) -> None:
        """Merge a batch, reading and writing only the ranges that its keys fall into."""
        if not self.exists():
            self.overwrite(batch)
            return
        starts = self.starts()
        incoming = self._prepare(batch)
        touched = self.spark.table(self.name).where(self._partitions_of(self._in_ranges(batch, starts)))
        stored = touched.drop(FROM_KEY)
        keys = self._in_ranges(stored.select(self.spec.key).union(batch.select(self.spec.key)).distinct(), starts)
        for start, rows in keys.groupBy(FROM_KEY).count().where(F.col("count") > 2 * self.range_rows).collect():
            # The first part of a split range keeps its place in the index.
            starts += self._cut(keys.where(F.col(FROM_KEY) == start), rows)[1:]
        merged = latest_per_key(stored.unionByName(incoming, allowMissingColumns=True), self.spec.identity, self.spec.ordering)
        self._replace_partitions(self._in_ranges(merged, sorted(starts)))

    def replace_rows(self, rows: DataFrame) -> None:
        """Put ``rows``, one per key, in the place of the stored rows of their keys, however they rank.

        ``rows`` is read more than once and must not come from this table.
        """
        rows = self._laid_out(rows)
        touched = self.spark.table(self.name).where(self._partitions_of(rows))
        self._replace_partitions(touched.join(rows.select(self.spec.key), self.spec.key, "left_anti").unionByName(rows))
