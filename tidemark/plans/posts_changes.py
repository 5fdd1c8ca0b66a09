"""How posts change as files land: a feed of every change, a table that follows the landing date, and the fields found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark import catalog
from tidemark.functions.columns import utc_date
from tidemark.operators.keyed import latest_per_key, record_key
from tidemark.plans.posts import LANDING_ORDER, POST_COLUMNS, POST_RECORDS_SQL, SOURCE_COLUMNS
from tidemark.session import fresh_path, unique_name, workspace
from tidemark.sources.files import partitioned_write
from tidemark.sources.post_files import DECLARED_POST_SCHEMA, RAW, landed_records, parse_records, valid_posts
from tidemark.sources.tables import read_post_files

VERSION = ["userId", "title", "body", "tags", "meta"]


# ---------------------------------------------------------------- change feed
def change_feed(files: DataFrame) -> DataFrame:
    """Every change that a landed file makes to a stored post, with the post before and after it.

    A file's last record of an id counts. Versions of an id are put in order
    within each landing date, and each date starts from the last version of
    the one before, so an id that is sent all the time does not land in one task.
    """
    landed = latest_per_key(valid_posts(files), ["file_id", "id"], LANDING_ORDER).select(
        "file_id", "landed_at", "id", utc_date("landed_at").alias("date"), F.struct(*VERSION).alias("after"))
    last = landed.groupBy("id", "date").agg(
        F.max_by(F.struct("after"), F.struct("landed_at", "file_id")).alias("last"))
    earlier = last.select("id", "date", F.lag("last").over(Window.partitionBy("id").orderBy("date")).alias("earlier"))
    within = Window.partitionBy("id", "date").orderBy("landed_at", "file_id")
    met = F.coalesce(F.lag(F.struct("after")).over(within), F.col("earlier"))["after"]
    changes = landed.join(earlier, ["id", "date"]).withColumn("before", met)
    op = F.when(F.col("before").isNull(), "insert").otherwise("update")
    return changes.where(~F.col("before").eqNullSafe(F.col("after"))).select("file_id", "id", op.alias("op"), "before", "after")


def change_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_feed(read_post_files(spark, tables_dir))


CHANGE_FEED_SQL = "WITH " + POST_RECORDS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_id, id ORDER BY position DESC) AS rn
           FROM posts WHERE NOT malformed AND id IS NOT NULL),
versions AS (SELECT file_id, landed_at, id,
                    {'userId': userId, 'title': title, 'body': body, 'tags': tags, 'meta': meta} AS after
             FROM ranked WHERE rn = 1),
steps AS (SELECT *, lag(after) OVER (PARTITION BY id ORDER BY landed_at, file_id) AS before FROM versions)
SELECT file_id, id, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS op, before, after
FROM steps WHERE before IS DISTINCT FROM after
"""


# ---------------------------------------------------------------- posts by landing date
def upsert_by_landing_day(spark: SparkSession, files: DataFrame, name: str, path: str) -> DataFrame:
    """Apply landed files to a table of current posts laid out in ``landed_day=<date>`` folders.

    Each row keeps its record key and partition path. A post that is sent again
    leaves the date it was under. The table is written to a new folder and the
    catalog then switches to it, so readers keep the table they opened.
    """
    rows = valid_posts(files).select(*POST_COLUMNS, *SOURCE_COLUMNS, "position")
    if catalog.table_exists(spark, name):
        rows = spark.table(name).select(*rows.columns).unionByName(rows)
    current = latest_per_key(rows, ["id"], LANDING_ORDER).withColumn("landed_day", utc_date("landed_at"))
    keyed = record_key(current, "id", "landed_day")
    location = fresh_path(path, "data")
    partitioned_write(keyed, location, "landed_day")
    catalog.register_table(spark, name, location, keyed.schema, partition_by="landed_day")
    return spark.table(name).select("_record_key", "_partition_path", *POST_COLUMNS, "landed_day")


def keyed_by_day(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Current posts of all landed files, by landing date."""
    return upsert_by_landing_day(spark, read_post_files(spark, tables_dir), name or unique_name("posts_by_day"),
                                 workdir or workspace(spark, "posts_by_day"))


KEYED_BY_DAY_SQL = "WITH " + POST_RECORDS_SQL + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_id DESC, position DESC) AS rn,
         CAST(timezone('UTC', landed_at) AS DATE) AS landed_day
  FROM posts WHERE NOT malformed AND id IS NOT NULL)
SELECT CAST(id AS VARCHAR) AS _record_key, 'landed_day=' || CAST(landed_day AS VARCHAR) AS _partition_path,
       id, userId, title, body, tags, meta, landed_day
FROM ordered WHERE rn = 1
"""


# ---------------------------------------------------------------- fields found
def schema_drift(files: DataFrame) -> DataFrame:
    """Every field and JSON type that landed records hold, since when, and whether the declared schema covers it.

    Fields inside an object are named by their path; arrays are not opened.
    Counts are combined per file first, so a field that all records have is
    never gathered. Each level of nesting is one more pass over the files.
    """
    spark = files.sparkSession
    records = parse_records(landed_records(files), DECLARED_POST_SCHEMA).where(~F.col("malformed"))
    objects = records.select("file_id", "landed_at", F.lit("").alias("prefix"), RAW, F.lit("$").alias("path"),
                             F.try_parse_json(RAW).alias("object"))
    levels = None
    while levels is None or not objects.isEmpty():
        kind, path = F.schema_of_variant("value"), F.concat("path", F.lit("['"), "key", F.lit("']"))
        # An integer too long for a decimal is read as a double, so its text decides.
        long_integer = (kind == "DOUBLE") & F.call_function("get_json_object", F.col(RAW), path).rlike(r"^-?\d+$")
        level = objects.lateralJoin(spark.tvf.variant_explode(F.col("object").outer())).select(
            "file_id", "landed_at", F.concat("prefix", "key").alias("field"), "value", RAW, path.alias("path"),
            F.when(kind.rlike(r"^BIGINT|^DECIMAL\((19|[23]\d),0\)") | long_integer, "integer").when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "fraction")
            .when(kind == "VOID", "null").otherwise(F.lower(F.regexp_extract(kind, "^[A-Z]+", 0))).alias("type"))
        found = level.select("file_id", "landed_at", "field", "type")
        levels = found if levels is None else levels.unionByName(found)
        objects = level.where("type = 'object'").select(
            "file_id", "landed_at", F.concat("field", F.lit(".")).alias("prefix"), RAW, "path", F.col("value").alias("object"))
    landing = F.struct("landed_at", "file_id")
    declared = F.concat_ws(" ", "field", "type").isin(
        [f"{f.name} {t}" for f in DECLARED_POST_SCHEMA
         for t in ("null", "string" if f.dataType.typeName() == "string" else "integer")])
    return (levels.groupBy("field", "type", "file_id", "landed_at").agg(F.count("*").alias("n"))
            .groupBy("field", "type").agg(F.sum("n").alias("records"), F.min_by("file_id", landing).alias("first_file"),
                                          F.max_by("file_id", landing).alias("last_file"))
            .withColumn("declared", declared))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_drift(read_post_files(spark, tables_dir))


SCHEMA_DRIFT_SQL = "WITH " + POST_RECORDS_SQL + """,
outer_fields AS (SELECT file_id, landed_at, raw, unnest(json_keys(raw)) AS field FROM posts WHERE NOT malformed),
inner_fields AS (SELECT file_id, landed_at, raw, unnest(json_keys(raw, '$.meta')) AS field
                 FROM posts WHERE NOT malformed AND json_type(raw, '$.meta') = 'OBJECT'),
found AS (SELECT file_id, landed_at, field, json_type(raw, '$."' || field || '"') AS kind FROM outer_fields
          UNION ALL
          SELECT file_id, landed_at, 'meta.' || field, json_type(raw, '$.meta."' || field || '"') FROM inner_fields),
typed AS (SELECT *, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                              WHEN 'DOUBLE' THEN 'fraction' ELSE lower(kind) END AS type FROM found)
SELECT field, type, count(*) AS records, arg_min(file_id, (landed_at, file_id)) AS first_file,
       arg_max(file_id, (landed_at, file_id)) AS last_file,
       (field IN ('userId', 'id') AND type IN ('integer', 'null'))
       OR (field IN ('title', 'body') AND type IN ('string', 'null')) AS declared
FROM typed GROUP BY field, type
"""
