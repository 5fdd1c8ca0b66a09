"""Copy-on-write keyed table: updates are merged when written, so the stored
files always hold the current row per identity.

Unpartitioned tables are rewritten whole into a fresh location and the catalog
then switches to it, so the previous version stays readable until the write
succeeds. The merge is one aggregate over stored rows and the batch: the
whole table is rewritten anyway, so picking out untouched rows would cost an
extra pass over the batch for little gain. A table laid out in partitions (a
partition column, or hash buckets of the key) rewrites only the partitions the
batch touches. They too go to a fresh folder, and each partition then switches
to its new files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark import catalog
from tidemark.operators.keyed import latest_per_key, require_keys, with_keys
from tidemark.sources.files import delete_folder, write_new
from tidemark.spec import TableSpec

BUCKET = "_bucket"


class CopyOnWriteTable:
    def __init__(self, spark: SparkSession, spec: TableSpec):
        if not spec.ordering:
            raise ValueError("a keyed table needs an ordering")
        self.spark = spark
        self.spec = spec
        self.name = spec.qualified()
        # Folders that this object wrote, and the one that serves each partition (or the whole table) now.
        self._written: set[str] = set()
        self._serving: dict[str, str] = {}

    @property
    def layout_col(self) -> str | None:
        if self.spec.partition_by:
            return self.spec.partition_by
        return BUCKET if self.spec.buckets else None

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if self.spec.buckets and not self.spec.partition_by:
            return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(self.spec.key)), F.lit(self.spec.buckets)).cast("int"))
        return df

    def exists(self) -> bool:
        return catalog.table_exists(self.spark, self.name)

    def read(self) -> DataFrame:
        df = self.spark.table(self.name)
        return df.drop(BUCKET) if BUCKET in df.columns else df

    def _prepare(self, batch: DataFrame) -> DataFrame:
        batch = require_keys(batch, [self.spec.key], f"upsert into {self.name}")
        return latest_per_key(batch, self.spec.identity, self.spec.ordering)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all contents with the latest row per identity of ``df``."""
        self._replace(self._laid_out(self._prepare(df)))

    def _fresh(self, rows: DataFrame) -> str:
        path = f"{self.spec.path}/v-{uuid.uuid4().hex[:12]}"
        write_new(rows, path, partition_by=self.layout_col)
        return path

    def _replace(self, rows: DataFrame) -> None:
        path = self._fresh(rows)
        catalog.register_table(self.spark, self.name, path, rows.schema, partition_by=self.layout_col)
        self._serving = catalog.written_partitions(self.spark, path) if self.layout_col else {"": path}
        self._written |= set(self._serving.values())

    def _replace_partitions(self, rows: DataFrame) -> set[str]:
        """Switch the partitions that ``rows`` hold to these rows; returns their folder names."""
        served = catalog.serve_partitions(self.spark, self.name, self.layout_col, self._fresh(rows))
        self._serving |= served
        self._written |= set(served.values())
        return set(served)

    def _partitions_of(self, rows: DataFrame) -> Column:
        """Condition that picks the stored partitions which ``rows`` touch.

        Their values, no more than the catalog lists anyway, make a filter with
        which Spark leaves all other partitions unread.
        """
        part = F.col(self.layout_col)
        values = [r[0] for r in rows.select(part).distinct().collect()]
        picked = part.isin([v for v in values if v is not None])
        return picked | part.isNull() if None in values else picked

    def upsert(self, batch: DataFrame) -> None:
        """Merge a batch: each identity keeps whichever of its stored and incoming rows ranks greatest."""
        if not self.exists():
            self.overwrite(batch)
            return
        stored, part = self.spark.table(self.name), self.layout_col
        incoming = self._laid_out(self._prepare(batch))
        if part is not None:
            stored = stored.where(self._partitions_of(self._laid_out(batch)))
        merged = latest_per_key(
            stored.unionByName(incoming, allowMissingColumns=True),
            self.spec.identity + ([BUCKET] if part == BUCKET else []),
            self.spec.ordering,
        )
        if part is None:
            self._replace(merged)
        else:
            self._replace_partitions(merged)

    def delete(self, doomed: DataFrame) -> None:
        """Delete the rows whose identity occurs in ``doomed``; a partition left empty goes from the catalog.

        ``doomed`` is read twice and may come from this table. Only partitions
        that hold such rows are rewritten. Earlier files stay for readers that
        have opened them, until ``remove_old_files``.
        """
        stored, part, keys = self.spark.table(self.name), self.layout_col, self.spec.identity
        if part is None:
            self._replace(with_keys(stored, doomed, keys, "left_anti"))
            return
        touched = stored.where(self._partitions_of(self._laid_out(doomed)))
        values = {r[0] for r in touched.select(F.col(part).cast("string")).distinct().collect()}
        before = {f for f in catalog.partition_folders(self.spark, self.name) if catalog.partition_value(f) in values}
        emptied = before - self._replace_partitions(with_keys(touched, doomed, keys, "left_anti"))
        catalog.drop_partitions(self.spark, self.name, part, emptied)
        for folder in emptied:
            self._serving.pop(folder, None)

    def remove_old_files(self) -> None:
        """Remove the folders that this object wrote and that no longer serve the table.

        Readers that opened the table before lose their rows. Folders written
        by other runs are left to the storage's owner.
        """
        for folder in self._written - set(self._serving.values()):
            delete_folder(self.spark, folder)
        self._written = set(self._serving.values())
