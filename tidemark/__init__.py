"""tidemark: keyed data ingestion and analytics on Apache Spark.

Latest-row-per-key upserts (copy-on-write and merge-on-read), history reads,
compaction and retention over plain Parquet tables in the Spark catalog,
with JDBC and JSON sources, streaming landing, SQL models and data tests.
"""

__version__ = "0.1.0"
