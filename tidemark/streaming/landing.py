"""Streams over landed data: raw files landed exactly once, and keyed post and
tick tables kept current as files arrive.

Landed post files arrive as rows of the landing feed (``file_id``,
``landed_at``, ``format``, ``content``); the file source picks up each new
landing file once and the checkpoint remembers which were processed, so a
stopped stream resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import catalog
from tidemark.operators.mor import MergeOnReadTable
from tidemark.sources.files import partitioned_write
from tidemark.sources.post_files import DECLARED_POST_SCHEMA, FULL_POST_SCHEMA, RAW, landed_records, parse_records
from tidemark.spec import TableSpec
from tidemark.streaming.keyed_stream import stream_upsert

POST_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("format", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)
LANDED_POST_COLUMNS = ["file_id", "position", "userId", "id", "title", "body"]


def landing_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``landing`` as a stream, oldest first."""
    r = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(landing)


def typed_posts(files: DataFrame) -> DataFrame:
    """Declared-type records of landed files; malformed lines are not kept, null ids are."""
    p = parse_records(landed_records(files), DECLARED_POST_SCHEMA)
    return p.where(~F.col("malformed")).select(*LANDED_POST_COLUMNS)


def stream_ingest_posts(
    spark: SparkSession,
    landing: str,
    target: str,
    target_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land each post file once into a typed raw table (file sink with a checkpoint).

    The file sink commits each micro-batch to its own log, so readers see
    every processed file exactly once even across failures and restarts.
    The table is registered in the catalog on first run.
    """
    q = (
        typed_posts(landing_stream(spark, landing, POST_FILE_SCHEMA, files_per_trigger))
        .writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not catalog.table_exists(spark, target):
        schema = T.StructType(
            [T.StructField("file_id", T.LongType()), T.StructField("position", T.LongType())]
            + list(DECLARED_POST_SCHEMA.fields)
        )
        catalog.register_table(spark, target, target_path, T.StructType([schema[c] for c in LANDED_POST_COLUMNS]))
    else:
        spark.catalog.refreshTable(target)
    return q


POST_ORDER = ("landed_at", "file_id", "position")


def post_table(spark: SparkSession, name: str, path: str) -> MergeOnReadTable:
    """Keyed post table: the most recently landed version of each id wins."""
    table = MergeOnReadTable(spark, TableSpec(name=name, path=path, key="id", ordering=POST_ORDER))
    if not table.exists():
        schema = T.StructType(
            list(FULL_POST_SCHEMA.fields)
            + [T.StructField("file_id", T.LongType()), T.StructField("landed_at", T.TimestampType()),
               T.StructField("position", T.LongType())]
        )
        table.create(schema)
    return table


def stream_upsert_posts(
    spark: SparkSession,
    landing: str,
    table: MergeOnReadTable,
    quarantine_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a keyed post table current from landed files; malformed records go to a quarantine.

    The quarantine is partitioned by micro-batch and overwritten per batch,
    so a replayed batch does not duplicate it.
    """

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        p = parse_records(landed_records(batch), FULL_POST_SCHEMA)
        bad = p.where(F.col("malformed")).select("file_id", "position", RAW, F.lit(batch_id).alias("_batch"))
        partitioned_write(bad, quarantine_path, "_batch", dynamic=True)
        ok = p.where(~F.col("malformed") & F.col("id").isNotNull())
        return ok.select(*FULL_POST_SCHEMA.fieldNames(), "file_id", "landed_at", "position")

    q = stream_upsert(landing_stream(spark, landing, POST_FILE_SCHEMA, files_per_trigger), table, checkpoint, prepare)
    q.awaitTermination()
    return q


def stream_upsert_ticks(
    spark: SparkSession,
    landing: str,
    table: MergeOnReadTable,
    schema: T.StructType,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a keyed tick table current from landed tick files."""
    q = stream_upsert(landing_stream(spark, landing, schema, files_per_trigger), table, checkpoint)
    q.awaitTermination()
    return q


def stream_ingest_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    target_path: str,
    checkpoint: str,
    multiline: bool = False,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land newly arrived raw JSON files as Parquet, each file once.

    The declared schema avoids an inference pass; the checkpoint records
    which files were processed, so a stopped stream resumes where it left
    off. Runs what has arrived and stops.
    """
    r = spark.readStream.schema(schema).option("multiLine", multiline)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    q = (
        r.json(path).writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
