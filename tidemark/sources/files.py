"""File sinks and readers for Parquet tables and JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def table_overwrite(df: DataFrame, path: str, compression: str = "snappy", partition_by: str | Sequence[str] | None = None) -> None:
    """Replace everything at ``path`` with ``df``.

    Never point ``path`` at a table that ``df`` reads: write a fresh location
    and switch the catalog to it instead.
    """
    w = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)


def write_new(df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None, compression: str = "snappy") -> None:
    """Write ``df`` to a location that must not exist yet; nothing is ever replaced or deleted.

    Jobs write every new version of a table this way (to a fresh folder) and
    then switch the catalog to it. Partitioned output is rebalanced on the
    partition columns first (see ``partitioned_write``).
    """
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        w = df.hint("rebalance", *cols).write.mode("errorifexists").option("compression", compression).partitionBy(*cols)
    else:
        w = df.write.mode("errorifexists").option("compression", compression)
    w.parquet(path)


def partitioned_write(
    df: DataFrame,
    path: str,
    partition_by: str | None,
    dynamic: bool = True,
    compression: str = "snappy",
    rebalance: bool = True,
) -> None:
    """Lay rows out in ``col=value`` folders, replacing only the partitions present in ``df``.

    With ``rebalance`` the rows are first grouped by the partition column
    with Spark's rebalance hint: adaptive execution gives each partition
    value a few tasks of a sensible size (splitting a hot value over several),
    so the write makes a few files per partition instead of one per task and
    partition. With no partition column the write replaces the whole table.
    """
    if not partition_by:
        table_overwrite(df, path, compression)
        return
    if rebalance:
        df = df.hint("rebalance", partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .option("compression", compression)
        .partitionBy(partition_by)
        .parquet(path)
    )


def append_write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with everything in it, on whatever storage it lies. For folders that the caller has written itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_parallelism(df: DataFrame, n: int, key: str | None = None) -> DataFrame:
    """Fix the number of write tasks (and so of files) of an insert or upsert."""
    return df.repartition(n, key) if key else df.repartition(n)


def write_in_turns(df: DataFrame, path: str, n: int, key: str | None = None, turn_bytes: int = 256 << 20,
                   file_records: int = 1_000_000) -> None:
    """Write ``df`` to the new location ``path`` with ``n`` tasks at a time, none of which takes a large table's whole share.

    The rows are staged beside ``path`` by as many tasks as compute them. Then
    ``n`` tasks at a time write staged files of about ``turn_bytes`` together,
    until all are written. The staged files, of at most ``file_records`` rows
    each, are removed afterwards.
    """
    spark, staged = df.sparkSession, f"{path.rstrip('/')}-staged"
    df.write.mode("errorifexists").option("maxRecordsPerFile", file_records).parquet(staged)
    folder = spark._jvm.org.apache.hadoop.fs.Path(staged)
    turns, size = [[]], 0
    for file in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder):
        if file.getPath().getName().startswith("part-"):
            if turns[-1] and size + file.getLen() > turn_bytes:
                turns, size = [*turns, []], 0
            turns[-1].append(file.getPath().toString())
            size += file.getLen()
    for files in turns:
        append_write(write_parallelism(spark.read.schema(df.schema).parquet(*files), n, key), path)
    delete_folder(spark, staged)


def json_scan_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Line-delimited JSON with the schema inferred from the data."""
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def json_scan_typed(spark: SparkSession, path: str, schema: T.StructType | str, multiline: bool = True) -> DataFrame:
    """JSON read against a declared schema, with no inference pass.

    ``multiline`` reads whole files (one row per top-level array element);
    such files cannot be split, so land many moderate files rather than one huge one.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def with_columns_of(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns become typed nulls, types are cast."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
