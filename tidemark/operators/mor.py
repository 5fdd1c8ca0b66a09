"""Merge-on-read keyed table.

Layout, all plain Parquet registered in the session catalog:

* ``<name>_changes``: every retained commit, partitioned by the commit column,
  one row per identity per commit. A commit is one partition, so recording it
  again replaces only that partition.
* ``<name>_base``: the snapshot at the first load or the last compaction.
  Its highest commit is kept as the table property ``tidemark.base_commit``.
* Views ``<name>_ro`` (base only: cheap, possibly stale), ``<name>_rt`` (base
  merged with the newer changes: current) and ``<name>`` (same as ``_rt``).
  The views are republished after every commit.

Every write goes to a fresh folder and the catalog then switches to it, for
commits partition by partition. So readers of the previous files keep their
rows, and a failure leaves the table as it was. The retention horizon is the table property
``tidemark.horizon``; history reads below it raise.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidemark import catalog
from tidemark.catalog import quote
from tidemark.operators.keyed import latest_per_key, merge_changes, require_keys, with_keys
from tidemark.sources.files import partitioned_write, write_new
from tidemark.spec import TableSpec

BASE_COMMIT = "tidemark.base_commit"
HORIZON = "tidemark.horizon"
RETAIN = "tidemark.retain_commits"


class HistoryUnavailable(ValueError):
    """A history read reaches below the retention horizon."""


def _commit_numbers(folders: Iterable[str]) -> list[int]:
    """Commits among partition folders, in order; rows without a commit have none."""
    return sorted(int(value) for value in map(catalog.partition_value, folders) if value is not None)


class MergeOnReadTable:
    def __init__(self, spark: SparkSession, spec: TableSpec):
        if not spec.ordering:
            raise ValueError("a keyed table needs an ordering")
        self.spark = spark
        self.spec = spec
        self.base_name = spec.qualified("_base")
        self.changes_name = spec.qualified("_changes")
        self.rt_name = spec.qualified("_rt")
        self.ro_name = spec.qualified("_ro")
        self.name = spec.qualified()

    # ------------------------------------------------------------------ state
    def exists(self) -> bool:
        return catalog.table_exists(self.spark, self.changes_name)

    def _new_path(self, what: str) -> str:
        return f"{self.spec.path}/{what}/{uuid.uuid4().hex[:12]}"

    @property
    def columns(self) -> list[str]:
        return self.spark.table(self.changes_name).columns

    def base_commit(self) -> int:
        v = catalog.table_property(self.spark, self.base_name, BASE_COMMIT)
        return int(v) if v is not None else 0

    def horizon(self) -> int:
        v = catalog.table_property(self.spark, self.changes_name, HORIZON)
        return int(v) if v is not None else 0

    def commits(self) -> list[int]:
        """Commit numbers present, from catalog metadata only."""
        return _commit_numbers(catalog.partition_folders(self.spark, self.changes_name))

    def latest_commit(self) -> int:
        c = self.commits()
        return c[-1] if c else 0

    # ------------------------------------------------------------------ writes
    def _with_commit(self, df: DataFrame, commit: int | None) -> DataFrame:
        c = self.spec.commit_col
        if c in df.columns:
            return df if commit is None else df.withColumn(c, F.lit(commit).cast(df.schema[c].dataType))
        if commit is None:
            raise ValueError(f"batch has no {c} column and no commit was given")
        return df.withColumn(c, F.lit(commit).cast("bigint"))

    def _dedupe(self, rows: DataFrame) -> DataFrame:
        keys = self.spec.identity + [self.spec.commit_col]
        return latest_per_key(require_keys(rows, self.spec.identity, f"commit of {self.name}"), keys, self.spec.ordering)

    def create(self, schema: T.StructType, base_commit: int = 0, retain: int | None = None) -> None:
        """An empty table: an empty base and no commits."""
        schema = self._full_schema(schema)
        empty = self.spark.createDataFrame([], schema)
        changes_path = self._new_path("changes")
        partitioned_write(empty, changes_path, self.spec.commit_col)
        base_path = self._new_path("base")
        write_new(empty, base_path)
        self._publish(schema, base_path, changes_path, base_commit, horizon=0, retain=retain)

    def _full_schema(self, schema: T.StructType) -> T.StructType:
        if self.spec.commit_col in schema.fieldNames():
            return schema
        return T.StructType(list(schema.fields) + [T.StructField(self.spec.commit_col, T.LongType())])

    def reload(self, df: DataFrame, commit: int = 1, retain: int | None = None) -> None:
        """Full load as one commit, replacing all earlier contents and history.

        The commit is written to a fresh change table and the base is written
        from it; the catalog names move only after both writes succeed.
        """
        c = self.spec.commit_col
        rows = df.withColumn(c, F.lit(commit).cast("bigint")) if c not in df.columns else df
        rows = self._dedupe(rows)
        changes_path = self._new_path("changes")
        partitioned_write(rows, changes_path, c)
        schema = self._full_schema(df.schema)
        written = self.spark.read.schema(self._catalog_schema(schema)).parquet(changes_path)
        if c in df.columns:
            base = latest_per_key(written, self.spec.identity, self.spec.ordering, columns=schema.fieldNames())
        else:
            # One commit holds one row per identity already: it is the base as it stands.
            base = written.select(*schema.fieldNames())
        base_path = self._new_path("base")
        write_new(base, base_path)
        last = commit if c not in df.columns else None
        self._publish(schema, base_path, changes_path, base_commit=last, horizon=0, retain=retain)
        if last is None:
            catalog.set_properties(self.spark, self.base_name, {BASE_COMMIT: self.latest_commit()})
            self.publish_views()

    def _catalog_schema(self, schema: T.StructType) -> T.StructType:
        c = self.spec.commit_col
        return T.StructType([f for f in schema.fields if f.name != c] + [schema[c]])

    def _publish(self, schema, base_path, changes_path, base_commit, horizon, retain) -> None:
        c = self.spec.commit_col
        catalog.register_table(self.spark, self.changes_name, changes_path, schema, partition_by=c)
        props = {HORIZON: horizon}
        if retain is not None:
            props[RETAIN] = retain
        catalog.set_properties(self.spark, self.changes_name, props)
        catalog.register_table(self.spark, self.base_name, base_path, schema)
        if base_commit is not None:
            catalog.set_properties(self.spark, self.base_name, {BASE_COMMIT: base_commit})
        self.publish_views()

    def _evolve(self, batch_schema: T.StructType) -> None:
        current = self.spark.table(self.changes_name).schema
        _, added = catalog.evolve_schema(current, batch_schema)
        if added:
            catalog.add_columns(self.spark, self.changes_name, added)
            catalog.add_columns(self.spark, self.base_name, added)
            self.publish_views()

    def record(self, batch: DataFrame, commit: int | None = None) -> None:
        """Record one commit (or, when the batch carries the commit column, its commits).

        The batch is reduced to one row per identity per commit and replaces
        exactly those commit partitions. A given ``commit`` holds for every row,
        whatever the batch says. Commits that arrive after the base has passed
        them change the base as well, so their rows are not hidden by it. A null
        key fails the commit, and nothing is recorded if any commit lies below
        the retention horizon.
        """
        c, h = self.spec.commit_col, self.horizon()
        rows = self._with_commit(batch, commit) if commit is not None or c not in batch.columns else batch
        path = self._new_path("changes")
        write_new(self._dedupe(rows), path, partition_by=c)
        numbers = _commit_numbers(catalog.written_partitions(self.spark, path))
        if numbers and numbers[0] < h:
            raise HistoryUnavailable(f"commit {numbers[0]} is below the retention horizon {h}")
        self._evolve(rows.schema)
        known, passed = set(self.commits()), self.base_commit()
        catalog.serve_partitions(self.spark, self.changes_name, c, path)
        late = [n for n in numbers if n <= passed]
        if known.intersection(late):
            self._rebuild_base(late)
        elif late:
            base = self.read_optimized()
            self._switch_base(self._merge(base, self.changes().where(F.col(c).isin(late)), base.columns))
        self.publish_views()
        keep = catalog.table_property(self.spark, self.changes_name, RETAIN)
        if keep is not None:
            self.retain(int(keep))

    def _switch_base(self, rows: DataFrame) -> None:
        """Write a new base for the same commits and publish it."""
        path, passed = self._new_path("base"), self.base_commit()
        write_new(rows, path)
        catalog.register_table(self.spark, self.base_name, path, rows.schema, properties={BASE_COMMIT: passed})

    def _rebuild_base(self, commits: list[int], without: int | None = None) -> None:
        """Find anew the base rows of every identity that ``commits`` hold or held; all others stay as they are.

        ``without`` names a commit that no longer counts.
        """
        c, keys, base = F.col(self.spec.commit_col), self.spec.identity, self.read_optimized()
        stored = self.changes().where(c <= self.base_commit())
        if without is not None:
            stored = stored.where(c != without)
        touched = base.where(c.isin(commits)).select(*keys).union(stored.where(c.isin(commits)).select(*keys))
        again = latest_per_key(with_keys(stored, touched, keys), keys, self.spec.ordering, columns=base.columns)
        self._switch_base(with_keys(base, touched, keys, "left_anti").unionByName(again))

    def withdraw(self, commit: int) -> DataFrame:
        """Take a recorded commit back, also out of a base that has passed it.

        Rows that it had replaced return, from the other recorded commits. The
        result has the identity of every row that the commit had made current.
        A commit that is not recorded changes nothing. One at or below the
        retention horizon is refused, since what it replaced is gone.
        """
        c, h = self.spec.commit_col, self.horizon()
        recorded = commit in self.commits()
        if recorded and h and commit <= h:
            raise HistoryUnavailable(f"commit {commit} is not above the retention horizon {h}")
        path = self._new_path("withdrawn")
        held = self.snapshot().where((F.col(c) == commit) & F.lit(recorded)).select(*self.spec.identity)
        write_new(held, path)
        if recorded:
            if commit <= self.base_commit():
                self._rebuild_base([commit], without=commit)
            catalog.drop_partitions(self.spark, self.changes_name, c, [f"{c}={commit}"])
            self.publish_views()
        return self.spark.read.schema(held.schema).parquet(path)

    # ------------------------------------------------------------------ reads
    def changes(self) -> DataFrame:
        return self.spark.table(self.changes_name)

    def read_optimized(self) -> DataFrame:
        return self.spark.table(self.base_name)

    def snapshot(self, as_of: int | None = None) -> DataFrame:
        """The current row per identity; with ``as_of``, as it stood after that commit.

        With the base at or below ``as_of`` only the newer commits are merged
        into it; otherwise the change table is read up to ``as_of`` (partition
        pruning keeps later commits unread).
        """
        c = self.spec.commit_col
        cols = self.columns
        bc = self.base_commit()
        if as_of is not None and as_of < self.horizon():
            raise HistoryUnavailable(f"commit {as_of} is below the retention horizon {self.horizon()}")
        if as_of is None or as_of >= bc:
            changes = self.changes().where(F.col(c) > F.lit(bc))
            if as_of is not None:
                changes = changes.where(F.col(c) <= F.lit(as_of))
            return self._merge(self.read_optimized().select(*cols), changes.select(*cols), cols)
        rows = self.changes().where(F.col(c) <= F.lit(as_of)).select(*cols)
        return latest_per_key(rows, self.spec.identity, self.spec.ordering, columns=cols)

    def _merge(self, base: DataFrame, changes: DataFrame, cols: list[str]) -> DataFrame:
        """Merge newer commits into the base; rows they do not touch stay as they are."""
        return merge_changes(base, changes, self.spec.identity, self.spec.ordering, cols)

    def incremental(self, begin: int, end: int) -> DataFrame:
        """Rows of the snapshot as of ``end`` whose commit lies in ``(begin, end]``."""
        h = self.horizon()
        if begin < h:
            raise HistoryUnavailable(f"begin {begin} is below the retention horizon {h}")
        return self.snapshot(as_of=end).where(F.col(self.spec.commit_col) > F.lit(begin))

    # ------------------------------------------------------------------ maintenance
    def compact(self) -> None:
        """Fold every commit into a new base; afterwards ``_ro`` equals ``_rt``."""
        latest = self.latest_commit()
        if latest <= self.base_commit():
            return
        snap = self.snapshot()
        path = self._new_path("base")
        write_new(snap, path)
        schema = self.spark.table(self.base_name).schema
        catalog.register_table(self.spark, self.base_name, path, schema)
        catalog.set_properties(self.spark, self.base_name, {BASE_COMMIT: latest})
        self.publish_views()

    def retain(self, keep: int) -> int:
        """Keep-latest-commits retention; returns the horizon ``h = latest - keep + 1``.

        Keeps, per identity, the winner as of ``h`` and every row of later
        commits. Reads at or after ``h`` are unchanged; earlier ones raise.
        Only the former are written; the partitions of later commits stay as
        they are.
        """
        h = self.latest_commit() - keep + 1
        if h <= max(self.horizon(), 1):
            return self.horizon()
        c, path = self.spec.commit_col, self._new_path("changes")
        passed = self.changes().where(F.col(c) <= F.lit(h))
        write_new(latest_per_key(passed, self.spec.identity, self.spec.ordering, columns=self.columns), path, partition_by=c)
        catalog.set_properties(self.spark, self.changes_name, {HORIZON: h})
        served = catalog.serve_partitions(self.spark, self.changes_name, c, path)
        folders = catalog.partition_folders(self.spark, self.changes_name)
        gone = [f for f in folders - served.keys() if _commit_numbers([f]) and _commit_numbers([f])[0] <= h]
        catalog.drop_partitions(self.spark, self.changes_name, c, gone)
        self.publish_views()
        return h

    def publish_views(self) -> None:
        cols = self.spark.table(self.changes_name).columns
        c = self.spec.commit_col
        sel = ", ".join(quote(x) for x in cols)
        payload = ", ".join(quote(x) for x in cols)
        order = ", ".join(quote(x) for x in self.spec.ordering)
        ident = ", ".join(quote(x) for x in self.spec.identity)
        bc = self.base_commit() if catalog.table_exists(self.spark, self.base_name) else 0
        outer = ", ".join(f"w.{quote(x)} AS {quote(x)}" for x in cols)
        newer = f"SELECT {sel} FROM {self.changes_name} WHERE {quote(c)} > {bc}"
        if self.latest_commit() <= bc:
            # Nothing above the base: the real-time face is the base itself.
            rt_sql = f"SELECT {sel} FROM {self.base_name}"
        else:
            on = " AND ".join(f"b.{quote(k)} <=> t.{quote(k)}" for k in self.spec.identity)
            keys = f"SELECT DISTINCT {ident} FROM ({newer}) n"
            rt_sql = (
                f"SELECT {', '.join('b.' + quote(x) for x in cols)} "
                f"FROM {self.base_name} b LEFT ANTI JOIN ({keys}) t ON {on} "
                f"UNION ALL "
                f"SELECT {outer} FROM (SELECT max_by(struct({payload}), struct({order})) AS w FROM ("
                f"SELECT {', '.join('b.' + quote(x) for x in cols)} "
                f"FROM {self.base_name} b LEFT SEMI JOIN ({keys}) t ON {on} "
                f"UNION ALL {newer}) u GROUP BY {ident}) g"
            )
        catalog.create_or_replace_view(self.spark, self.rt_name, rt_sql)
        catalog.create_or_replace_view(self.spark, self.ro_name, f"SELECT {sel} FROM {self.base_name}")
        catalog.create_or_replace_view(self.spark, self.name, f"SELECT * FROM {self.rt_name}")
