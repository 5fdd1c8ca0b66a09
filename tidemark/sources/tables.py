"""Readers for the input tables of the keyed ingestion workload.

Every job takes the folder that holds the tables (``<name>.parquet``), so the
same job runs over any copy of them. Scans are plain Parquet reads: filters
and column selections written later in a job reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICKS = "crypto_ticks"
POST_FILES = "post_files"
INSTRUMENTS = "instruments"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operational price-update table, as a full read returns it (copies included)."""
    return read_table(spark, tables_dir, TICKS)


def read_post_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed post files, one row per file with its whole text in ``content``."""
    return read_table(spark, tables_dir, POST_FILES)


def read_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed instruments (a small lookup table)."""
    return read_table(spark, tables_dir, INSTRUMENTS)
