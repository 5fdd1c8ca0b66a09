"""Keyed-row operators: the latest row per key and everything built from it.

The central computation is *latest row per identity*. It is written as a
``max_by(struct(row), struct(ordering))`` aggregate rather than a
``row_number`` window: the aggregate is combined map-side, so a hot key that
holds a large share of all rows is reduced to one row per input partition
before the shuffle, and no task ever sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def ordering_struct(ordering: Sequence[str]) -> Column:
    """Struct of the ranking columns; struct comparison ranks null lowest."""
    return F.struct(*[F.col(c) for c in ordering])


def require_keys(df: DataFrame, keys: Sequence[str], context: str = "keyed write") -> DataFrame:
    """Fail the job when any key value is null.

    Grouping would otherwise fold every null key into one silent row.
    """
    for k in keys:
        df = df.withColumn(
            k,
            F.when(F.col(k).isNull(), F.raise_error(F.lit(f"null {k} in {context}"))).otherwise(F.col(k)),
        )
    return df


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose key is null (the cleaning step before a keyed write)."""
    return df.filter(F.col(column).isNotNull())


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ordering: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the whole row that ranks greatest by ``ordering``.

    If every ordering column ties, which row wins is unspecified.
    """
    columns = list(columns or df.columns)
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering_struct(ordering))
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(winner.alias("_winner"))
        .select(*[F.col("_winner")[c].alias(c) for c in columns])
    )


def precombine(df: DataFrame, keys: Sequence[str], ordering: Sequence[str], context: str = "keyed write") -> DataFrame:
    """Deduplicate a batch before it is written: null keys fail, then one row per key."""
    return latest_per_key(require_keys(df, keys, context), keys, ordering)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all by default).

    For a feed whose redelivered copies are equal in every column, the
    distinct projection is one row per update. It plans as a hash aggregate
    with a map-side combine, so copies are removed before the shuffle.
    """
    if columns:
        df = df.select(*columns)
    return df.distinct()


def tag_records(batch: DataFrame, stored: DataFrame, keys: Sequence[str], ordering: Sequence[str]) -> DataFrame:
    """Tag each key of an incoming batch against the stored table.

    The batch is first reduced to one row per key. ``insert``: the key is new.
    ``update``: the batch row ranks above the stored row. ``stale``: it does not.
    ``stored`` holds one row per key (a snapshot); only its key and ordering
    columns are read.
    """
    b = latest_per_key(batch, keys, ordering)
    s = stored.select(*keys, ordering_struct(ordering).alias("_stored_order"))
    mine = ordering_struct(ordering)
    tag = (
        F.when(F.col("_stored_order").isNull(), F.lit("insert"))
        .when(mine > F.col("_stored_order"), F.lit("update"))
        .otherwise(F.lit("stale"))
    )
    return b.join(s, on=list(keys), how="left").withColumn("tag", tag).drop("_stored_order")


def insert_rows(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert: add the batch with no key lookup, so duplicate keys survive."""
    return current.unionByName(batch, allowMissingColumns=True)


def merge_into(current: DataFrame, batch: DataFrame, keys: Sequence[str], ordering: Sequence[str]) -> DataFrame:
    """Upsert as a query: the latest row per key over the stored rows and the batch."""
    return latest_per_key(current.unionByName(batch, allowMissingColumns=True), keys, ordering)


def with_keys(df: DataFrame, picked: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key occurs in ``picked``, or with ``left_anti`` the others; a null equals a null."""
    named = picked.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_t_{k}"))
    return df.join(named, match, how)


def merge_changes(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], ordering: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """The latest row per key over a stored table (one row per key) and newer rows.

    Stored rows of keys without changes pass through as they are; the others
    are merged. Spark picks the join from the measured size of the touched keys.
    """
    columns = list(columns or stored.columns)
    untouched = with_keys(stored, changes, keys, "left_anti").select(*columns)
    hit = with_keys(stored, changes, keys)
    merged = latest_per_key(hit.unionByName(changes, allowMissingColumns=True), keys, ordering, columns)
    return untouched.unionByName(merged)


def stamp_ingest_time(df: DataFrame, name: str, at=None) -> DataFrame:
    """Add the load time, one value on every row (a fixed ``at`` makes reruns repeatable)."""
    return df.withColumn(name, F.lit(at).cast("timestamp") if at is not None else F.current_timestamp())


def constant_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add a literal column, used as a constant partition value."""
    return df.withColumn(name, F.lit(value))


def record_key(df: DataFrame, key: str, partition_by: str | None = None) -> DataFrame:
    """Derive ``_record_key`` and ``_partition_path`` from one key field and at most one partition field.

    A null key fails the job.
    """
    df = require_keys(df, [key], "record key")
    part = (
        F.concat(F.lit(f"{partition_by}="), F.coalesce(F.col(partition_by).cast("string"), F.lit("")))
        if partition_by
        else F.lit("")
    )
    return df.withColumn("_record_key", F.col(key).cast("string")).withColumn("_partition_path", part)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows of a table; give ``order_by`` for a repeatable choice.

    ``limit`` lets Spark stop the scan early; with an ordering it plans a
    per-partition top-k followed by a merge, never a global sort.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
