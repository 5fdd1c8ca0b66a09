"""Intermediate tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import workspace


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    This cuts lineage: a lost executor costs the tasks it ran, not the steps
    before the written table.
    """
    path = f"{workspace(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
