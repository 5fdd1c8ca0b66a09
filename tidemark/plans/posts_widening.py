"""Loads of landed posts whose ids outgrow the stored type: the column widens, earlier files stay as written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tidemark import catalog
from tidemark.plans.posts import POST_RECORDS_SQL
from tidemark.session import fresh_path, unique_name, workspace
from tidemark.sources.files import write_new
from tidemark.sources.post_files import DECLARED_POST_SCHEMA, RAW, int_range, landed_records, parse_records
from tidemark.sources.tables import read_post_files

NUMBERS = ("id", "userId")
TEXTS = ("title", "body")
LANDING = ("landed_at", "file_id")


def strict_posts(files: DataFrame) -> DataFrame:
    """Records with 64-bit ids and ``loadable``: one JSON object whose fields have the types of a post.

    ``id`` must be an integer written without fraction or exponent, ``userId``
    one too, null or missing, and the texts strings, null or missing. A record
    that names a field twice is not loadable.
    """
    records = parse_records(landed_records(files), T.StructType([])).withColumn("post", F.try_parse_json(RAW))

    def kind(field: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.variant_get("post", f"$.{field}", "variant")), F.lit("VOID"))

    fits = ~F.col("malformed") & F.col("post").isNotNull() & (kind("id") == "BIGINT") & kind("userId").isin("BIGINT", "VOID")
    for field in TEXTS:
        fits &= kind(field).isin("STRING", "VOID")
    values = [F.try_variant_get("post", f"$.{f}", "bigint" if f in NUMBERS else "string").alias(f) for f in DECLARED_POST_SCHEMA.fieldNames()]
    return records.select("file_id", "landed_at", "position", RAW, *values, fits.alias("loadable"))


def load_widening(spark: SparkSession, files: DataFrame, name: str, path: str) -> DataFrame:
    """Append landed files in landing order to the table ``name``, widening its id columns from the first file that needs it.

    The table starts with 32-bit ids. Files are written in at most three runs,
    each with the types of its time, and the catalog moves to the widest types
    after each. Records that are not posts go to ``<name>_rejected``. Returns
    one row per file: records loaded and rejected, and the types after it.
    """
    location, staged = fresh_path(path, "table"), fresh_path(path, "records")
    write_new(strict_posts(files), staged)
    records = spark.read.parquet(staged)
    loaded = records.where("loadable")
    landing = F.struct(*LANDING)
    first_wide = loaded.agg(*[F.min(F.when(~int_range(c), landing)).alias(c) for c in NUMBERS]).first()

    def is_wide(column: str) -> Column:
        if first_wide[column] is None:
            return F.lit(False)
        at = loaded.where(~int_range(column)).agg(F.min(landing).alias("at"))
        return landing >= at.scalar()

    typed = loaded.select(*[is_wide(c).alias(f"{c}_wide") for c in NUMBERS], *DECLARED_POST_SCHEMA.fieldNames())
    order = sorted((c for c in NUMBERS if first_wide[c] is not None), key=lambda c: first_wide[c])
    for step in range(len(order) + 1):
        wide = order[:step]
        run = typed.where(" AND ".join(f"{c}_wide = {str(c in wide).lower()}" for c in NUMBERS))
        catalog.append_widening(spark, name, location, run.select(
            *[F.col(f.name).cast("bigint" if f.name in wide else f.dataType).alias(f.name) for f in DECLARED_POST_SCHEMA]))
    rejected = records.where(~F.col("loadable")).select("file_id", "position", RAW)
    quarantine = fresh_path(path, "rejected")
    write_new(rejected, quarantine)
    catalog.register_table(spark, f"{name}_rejected", quarantine, rejected.schema)
    counts = records.groupBy("file_id").agg(F.count_if("loadable").alias("loaded"), F.count_if(~F.col("loadable")).alias("rejected"))
    return files.select(*LANDING).join(counts, "file_id", "left").select(
        "file_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "rejected")],
        *[F.when(is_wide(c), "bigint").otherwise("int").alias(f"{c}_type") for c in NUMBERS])


def widen_types(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Load all landed files; one row per file with its counts and the stored types after it."""
    return load_widening(spark, read_post_files(spark, tables_dir), name or unique_name("posts_widened"),
                         workdir or workspace(spark, "posts_widened"))


WIDEN_TYPES_SQL = "WITH " + POST_RECORDS_SQL + """,
objects_only AS (SELECT *, CASE WHEN NOT malformed THEN raw END AS object FROM posts),
checked AS (
  SELECT *, NOT malformed AND id IS NOT NULL
            AND (userId IS NOT NULL OR coalesce(json_type(object, '$.userId'), 'NULL') = 'NULL')
            AND coalesce(json_type(object, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(object, '$.body'), 'NULL') IN ('VARCHAR', 'NULL') AS loadable
  FROM objects_only),
per_file AS (
  SELECT f.file_id, f.landed_at, count_if(coalesce(loadable, false)) AS loaded, count(c.file_id) - count_if(coalesce(loadable, false)) AS rejected,
         coalesce(bool_or(loadable AND id NOT BETWEEN -2147483648 AND 2147483647), false) AS wide_id,
         coalesce(bool_or(loadable AND userId NOT BETWEEN -2147483648 AND 2147483647), false) AS wide_user
  FROM post_files f LEFT JOIN checked c ON c.file_id = f.file_id GROUP BY f.file_id, f.landed_at)
SELECT file_id, loaded, rejected,
       CASE WHEN bool_or(wide_id) OVER landed THEN 'bigint' ELSE 'int' END AS id_type,
       CASE WHEN bool_or(wide_user) OVER landed THEN 'bigint' ELSE 'int' END AS userId_type
FROM per_file WINDOW landed AS (ORDER BY landed_at, file_id)
"""
