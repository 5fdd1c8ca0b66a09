"""Jobs over landed post files: audits, data tests, typed and inferred loads,
keyed upserts, schema evolution, a quarantine and per-user models.

Every job starts from ``landed_records`` (one row per record with its file
and position) and parses with built-in JSON expressions. Keyed work is the
same latest-row-per-key aggregate as for ticks, keyed by post ``id``; the most
recently landed version wins (``landed_at``, then ``file_id``, then position).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tidemark import catalog
from tidemark.functions.columns import strip_whitespace
from tidemark.operators.cow import CopyOnWriteTable
from tidemark.operators.keyed import constant_column, filter_not_null, latest_per_key, stamp_ingest_time
from tidemark.session import fresh_path, unique_name, workspace
from tidemark.sources.files import json_scan_inferred, json_scan_typed, with_columns_of, write_in_turns, write_new
from tidemark.sources.post_files import (
    DECLARED_POST_SCHEMA,
    FULL_POST_SCHEMA,
    RAW,
    big_id,
    int_range,
    landed_records,
    parse_records,
    valid_posts,
)
from tidemark.sources.tables import read_post_files
from tidemark.spec import TableSpec

UTC = dt.timezone.utc
LANDING_ORDER = ("landed_at", "file_id", "position")
POST_COLUMNS = FULL_POST_SCHEMA.fieldNames()
SOURCE_COLUMNS = ["file_id", "landed_at"]


def _place(spark: SparkSession, job: str, name: str | None, workdir: str | None) -> tuple[str, str]:
    return name or unique_name(job), workdir or workspace(spark, job)


# ------------------------------------------------------------------ audits and checks
def file_audit(files: DataFrame) -> DataFrame:
    """Per landed file: records, malformed, missing ids, loadable and distinct ids."""
    p = parse_records(landed_records(files), FULL_POST_SCHEMA)
    ok = ~F.col("malformed")
    per_file = p.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("malformed")).alias("malformed"),
        F.count_if(ok & F.col("id").isNull() & big_id().isNull()).alias("null_ids"),
        F.count_distinct(F.when(ok, F.col("id"))).alias("distinct_ids"),
    )
    out = files.select("file_id").join(per_file, on="file_id", how="left").fillna(
        0, subset=["records", "malformed", "null_ids", "distinct_ids"]
    )
    return out.select(
        "file_id", "records", "malformed", "null_ids",
        (F.col("records") - F.col("malformed") - F.col("null_ids")).alias("loadable"), "distinct_ids",
    )


def file_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_audit(read_post_files(spark, tables_dir))


def validate_posts(files: DataFrame) -> DataFrame:
    """Parse, key and field checks over all records; one row per check."""
    p = parse_records(landed_records(files), FULL_POST_SCHEMA).withColumn("key", F.coalesce(F.col("id").cast("string"), big_id()))
    ok = ~F.col("malformed")
    keyed = ok & F.col("key").isNotNull()
    a = p.agg(
        F.count_if(F.col("malformed")).alias("parse"),
        F.count_if(ok & F.col("key").isNull()).alias("id_not_null"),
        F.count_if(keyed & ~F.coalesce(int_range("id"), F.lit(False))).alias("id_int_range"),
        (F.count_if(keyed) - F.count_distinct(F.when(keyed, F.col("key")))).alias("id_unique"),
        F.count_if(ok & F.col("userId").isNull()).alias("userId_not_null"),
        F.count_if(ok & F.col("title").isNull()).alias("title_not_null"),
        F.count_if(ok & F.col("body").isNull()).alias("body_not_null"),
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in a.columns)
    rows = a.select(F.expr(f"stack({len(a.columns)}, {pairs}) AS (check, failed)"))
    return rows.select("check", F.col("failed").cast("long").alias("failed"), (F.col("failed") == 0).alias("passed"))


def validate_posts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_posts(read_post_files(spark, tables_dir))


def quarantine_reason() -> F.Column:
    return (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(big_id().isNotNull(), F.lit("id_out_of_range"))
        .when(F.col("id").isNull(), F.lit("null_id"))
        .when(~int_range("id"), F.lit("id_out_of_range"))
    )


def split_quarantine(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable records, bad records with file, position, reason and raw text)."""
    p = parse_records(landed_records(files), FULL_POST_SCHEMA).withColumn("reason", quarantine_reason())
    bad = p.where(F.col("reason").isNotNull()).select("file_id", "position", "reason", RAW)
    good = p.where(F.col("reason").isNull()).select("file_id", "landed_at", "position", *POST_COLUMNS)
    return good, bad


def quarantine_malformed(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Write loadable records to a clean table and bad ones to a quarantine table; return the quarantine."""
    name, path = _place(spark, "posts_quarantine", name, workdir)
    good, bad = split_quarantine(read_post_files(spark, tables_dir))
    clean, quarantine = fresh_path(path, "clean"), fresh_path(path, "quarantine")
    write_new(good, clean)
    write_new(bad, quarantine)
    catalog.register_table(spark, f"{name}_clean", clean, good.schema)
    catalog.register_table(spark, name, quarantine, bad.schema)
    return spark.table(name)


# ------------------------------------------------------------------ typed insert
def insert_typed(
    spark: SparkSession,
    tables_dir: str,
    name: str | None = None,
    workdir: str | None = None,
    at: dt.datetime | None = None,
    parallelism: int = 2,
) -> DataFrame:
    """Typed load of every record against the declared schema, duplicates kept.

    Malformed lines are dropped; records whose typed ``id`` is null are
    rejected and their count is kept as the table property
    ``tidemark.rejected_null_id``. The load replaces earlier contents.
    """
    name, path = _place(spark, "posts_typed", name, workdir)
    at = at or dt.datetime.now(tz=UTC)
    p = parse_records(landed_records(read_post_files(spark, tables_dir)), DECLARED_POST_SCHEMA).where(~F.col("malformed"))
    rejected = p.where(F.col("id").isNull()).count()
    rows = stamp_ingest_time(p.where(F.col("id").isNotNull()).select(*DECLARED_POST_SCHEMA.fieldNames()), "ingest_time", at)
    location = fresh_path(path, "data")
    write_in_turns(rows, location, parallelism, "id")
    catalog.register_table(spark, name, location, rows.schema, properties={"tidemark.rejected_null_id": rejected})
    return spark.table(name)


# ------------------------------------------------------------------ inferred loads
def infer_post_schema(spark: SparkSession, records: DataFrame, staging: str, sampling_ratio: float = 1.0) -> T.StructType:
    """Infer the schema of well-formed records the way a JSON reader would.

    The record texts are staged as JSON Lines and read back with inference,
    so the types are what Spark's JSON reader decides from the data. A
    ``sampling_ratio`` below 1 infers from a sample of the staged records
    (cheaper on large loads, but a rare field may then be missed).
    """
    staged = fresh_path(staging, "records")
    records.select(RAW).write.mode("errorifexists").text(staged)
    return json_scan_inferred(spark, staged, sampling_ratio).schema


def known_types(inferred: T.StructType) -> T.StructType:
    """The inferred fields, those of a post with the types a post has.

    What a load happens to hold (a fractional id, ``tags`` that are always
    null, a part of ``meta``) so changes no other record of it.
    """
    posts = {f.name: f for f in FULL_POST_SCHEMA.fields}
    return T.StructType([posts.get(f.name, f) for f in inferred.fields if not f.name.startswith("_")])


def canonical_posts(parsed: DataFrame, inferred: T.StructType) -> DataFrame:
    """Post fields with 64-bit integer ids, absent fields as typed nulls."""
    cols = []
    for f in FULL_POST_SCHEMA.fields:
        if f.name in inferred.fieldNames():
            c = F.col(f.name)
            cols.append((c.try_cast(f.dataType) if f.name in ("id", "userId") else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return parsed.select(*[c for c in parsed.columns if c not in inferred.fieldNames()], *cols)


def inferred_posts(spark: SparkSession, files: DataFrame, staging: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Well-formed records of landed files parsed with the schema inferred from them."""
    recs = parse_records(landed_records(files), T.StructType([])).where(~F.col("malformed")).drop("malformed")
    inferred = infer_post_schema(spark, recs, staging, sampling_ratio)
    fields = known_types(inferred)
    return canonical_posts(parse_records(recs, fields).drop("malformed"), fields)


def upsert_cow(
    spark: SparkSession,
    tables_dir: str,
    name: str | None = None,
    workdir: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Inferred load of every file, upserted by id into a copy-on-write table
    partitioned by a constant ``partition_col``; replaces earlier contents."""
    name, path = _place(spark, "posts_cow", name, workdir)
    at = at or dt.datetime.now(tz=UTC)
    posts = inferred_posts(spark, read_post_files(spark, tables_dir), f"{path}/staging")
    posts = posts.where(F.col("id").isNotNull())
    posts = constant_column(stamp_ingest_time(posts, "created_at", at), "partition_col", "default_partition")
    spec = TableSpec(
        name=name, path=f"{path}/table", key="id",
        ordering=("created_at",) + LANDING_ORDER, partition_by="partition_col",
    )
    table = CopyOnWriteTable(spark, spec)
    table.overwrite(posts.select(*POST_COLUMNS, "created_at", "partition_col", *SOURCE_COLUMNS, "position"))
    return table.read().select(*POST_COLUMNS, "created_at", "partition_col")


def posts_table_spec(name: str, path: str, buckets: int = 16) -> TableSpec:
    """Keyed post table: latest landed version wins; files laid out in hash buckets of ``id``."""
    return TableSpec(name=name, path=path, key="id", ordering=LANDING_ORDER, buckets=buckets)


def upsert_incremental(
    spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None, split: str = "2024-03-13"
) -> DataFrame:
    """Upsert files in landing order (two loads split at ``split``) so each id holds its latest landed version.

    The table is laid out in hash buckets of ``id``; the second load rewrites
    only the buckets holding ids it changes.
    """
    name, path = _place(spark, "posts_upsert", name, workdir)
    files = read_post_files(spark, tables_dir)
    table = CopyOnWriteTable(spark, posts_table_spec(name, path))
    cut = F.lit(dt.datetime.fromisoformat(split).replace(tzinfo=UTC))
    for part in (files.where(F.col("landed_at") < cut), files.where(F.col("landed_at") >= cut)):
        table.upsert(valid_posts(part).select(*POST_COLUMNS, *SOURCE_COLUMNS, "position"))
    return table.read().select(*POST_COLUMNS, *SOURCE_COLUMNS)


def current_posts(files: DataFrame) -> DataFrame:
    """The latest landed version of every post id."""
    return latest_per_key(valid_posts(files), ["id"], LANDING_ORDER)


def per_user_model(files: DataFrame) -> DataFrame:
    """Per user over current posts: posts, titled posts, mean body length in code points."""
    cur = current_posts(files).where(F.col("userId").isNotNull())
    titled = F.col("title").isNotNull() & (strip_whitespace("title") != "")
    return cur.groupBy("userId").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(titled).alias("titled"),
        F.avg(F.length("body")).alias("avg_body_chars"),
    )


def per_user_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_user_model(read_post_files(spark, tables_dir))


def top_users(files: DataFrame, top: int = 10) -> DataFrame:
    """Users with the most distinct posts; a per-partition top-k and a merge, no global sort."""
    v = valid_posts(files).where(F.col("userId").isNotNull()).select("userId", "id").distinct()
    per_user = v.groupBy("userId").agg(F.count(F.lit(1)).alias("posts"))
    best = per_user.orderBy(F.col("posts").desc(), F.col("userId").asc()).limit(top)
    w = Window.orderBy(F.col("posts").desc(), F.col("userId").asc())
    return best.select(F.row_number().over(w).alias("rank"), "userId", "posts")


def top_users_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users(read_post_files(spark, tables_dir))


# ------------------------------------------------------------------ schema evolution
def append_posts(spark: SparkSession, name: str, location: str, files: DataFrame, staging: str) -> None:
    """Append one load of files, widening the table schema with fields the load adds.

    Types are inferred from the load's well-formed records; ``id`` and
    ``userId`` are stored as 64-bit integers, and records whose ``id`` is
    missing, null or outside 64 bits are left out.
    """
    recs = parse_records(landed_records(files), T.StructType([])).where(~F.col("malformed")).drop("malformed")
    inferred = infer_post_schema(spark, recs, staging)
    fields = known_types(inferred)
    parsed = parse_records(recs, fields).drop("malformed")
    base = ["id", "userId", "title", "body"]
    cols = [F.col("file_id"), F.col("position")]
    for c in base + [f for f in fields.fieldNames() if f not in base]:
        if c not in fields.fieldNames():
            cols.append(F.lit(None).cast("bigint" if c in ("id", "userId") else "string").alias(c))
        elif c in ("id", "userId"):
            cols.append(F.col(c).try_cast("bigint").alias(c))
        else:
            cols.append(F.col(c))
    typed = parsed.select(*cols).where(F.col("id").isNotNull())
    if catalog.table_exists(spark, name):
        _, added = catalog.evolve_schema(spark.table(name).schema, typed.schema)
        catalog.add_columns(spark, name, added)
        typed.write.mode("append").parquet(location)
        spark.catalog.refreshTable(name)
    else:
        typed.write.mode("append").parquet(location)
        catalog.register_table(spark, name, location, typed.schema)


def schema_evolution(
    spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None, split: str = "2024-03-13"
) -> DataFrame:
    """Two appends split at ``split``; the second adds ``tags`` and ``meta`` to the catalog schema."""
    name, path = _place(spark, "posts_evolve", name, workdir)
    files = read_post_files(spark, tables_dir)
    cut = F.lit(dt.datetime.fromisoformat(split).replace(tzinfo=UTC))
    append_posts(spark, name, f"{path}/data", files.where(F.col("landed_at") < cut), f"{path}/staging1")
    append_posts(spark, name, f"{path}/data", files.where(F.col("landed_at") >= cut), f"{path}/staging2")
    out = with_columns_of(spark.table(name), T.StructType(
        [T.StructField("file_id", T.LongType()), T.StructField("position", T.LongType())] + list(FULL_POST_SCHEMA.fields)
    ))
    return out.select("file_id", "position", "id", "userId", "title", "body", "tags", "meta")


# ------------------------------------------------------------------ loads straight from JSON files
def upsert_posts_from_json(
    spark: SparkSession,
    path: str,
    name: str,
    workdir: str,
    at: dt.datetime | None = None,
    tiebreak: tuple[str, ...] = ("title",),
) -> DataFrame:
    """Load line-delimited JSON posts with inferred types into a copy-on-write table.

    Records without ``id`` are dropped; ``created_at`` is the load time and
    ``partition_col`` a constant partition. Rows of one ``id`` rank by load
    time, then by ``tiebreak`` (the load time is equal on every row, so the
    tiebreak decides). The load replaces earlier contents.
    """
    at = at or dt.datetime.now(tz=UTC)
    df = filter_not_null(json_scan_inferred(spark, path), "id")
    df = constant_column(stamp_ingest_time(df, "created_at", at), "partition_col", "default_partition")
    spec = TableSpec(name=name, path=workdir, key="id", ordering=("created_at", *tiebreak), partition_by="partition_col")
    table = CopyOnWriteTable(spark, spec)
    table.overwrite(df)
    return table.read()


def insert_posts_from_json(
    spark: SparkSession,
    path: str,
    name: str,
    workdir: str,
    at: dt.datetime | None = None,
    parallelism: int = 2,
    multiline: bool = True,
) -> DataFrame:
    """Load JSON post files against the declared schema and insert every record, duplicates kept.

    Whole-file (array) JSON is read with ``multiline``; a value that does not
    fit its declared type reads as null. The load replaces earlier contents.
    """
    at = at or dt.datetime.now(tz=UTC)
    rows = stamp_ingest_time(json_scan_typed(spark, path, DECLARED_POST_SCHEMA, multiline=multiline), "ingest_time", at)
    location = fresh_path(workdir, "data")
    write_in_turns(rows, location, parallelism, "id")
    catalog.register_table(spark, name, location, rows.schema)
    return spark.table(name)


# ------------------------------------------------------------------ re-sent posts
def resend_delays(files: DataFrame) -> DataFrame:
    """Posts landed more than once: how many versions, and how late the last came after the first.

    One row per post id with at least two valid records (a file landed twice
    counts again). ``delay_seconds`` runs from the first landing to the last.
    """
    v = valid_posts(files)
    g = v.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("file_id").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    delay = (F.unix_micros("last_landed") - F.unix_micros("first_landed")) / F.lit(1_000_000.0)
    return g.where(F.col("versions") >= 2).withColumn("delay_seconds", delay)


def resend_delays_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resend_delays(read_post_files(spark, tables_dir))


# ------------------------------------------------------------------ the same results in SQL
# Records of landed files, parsed: one row per non-blank line or array element,
# with ``malformed`` and the post fields (64-bit integer ids; null when a value
# is not an integer within 64 bits).
POST_RECORDS_SQL = r"""
lines AS (
  SELECT file_id, landed_at,
         unnest(generate_series(1, len(regexp_split_to_array(content, '\r?\n')))) AS position,
         unnest(regexp_split_to_array(content, '\r?\n')) AS raw
  FROM post_files WHERE format = 'json_lines'),
elements AS (
  SELECT file_id, landed_at,
         unnest(generate_series(1, len(json_extract(content, '$[*]')))) AS position,
         CAST(unnest(json_extract(content, '$[*]')) AS VARCHAR) AS raw
  FROM post_files WHERE format = 'json_array'),
records AS (
  SELECT * FROM lines WHERE NOT regexp_matches(raw, '^\s*$')
  UNION ALL SELECT * FROM elements),
valid AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS vj FROM records),
objects AS (
  SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS j FROM valid),
posts AS (
  SELECT file_id, landed_at, position, raw, j IS NULL AS malformed,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(j, '$.userId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.userId') AS BIGINT) END AS userId,
    json_extract_string(j, '$.title') AS title,
    json_extract_string(j, '$.body') AS body,
    CAST(json_extract(j, '$.tags') AS VARCHAR[]) AS tags,
    json_transform(json_extract(j, '$.meta'), '{"edited":"BOOLEAN","lang":"VARCHAR"}') AS meta
  FROM objects)
"""

FILE_AUDIT_SQL = "WITH " + POST_RECORDS_SQL + """,
per_file AS (
  SELECT file_id, count(*) AS records, count_if(malformed) AS malformed,
         count_if(NOT malformed AND id IS NULL) AS null_ids,
         count(DISTINCT CASE WHEN NOT malformed THEN id END) AS distinct_ids
  FROM posts GROUP BY file_id)
SELECT f.file_id, coalesce(records, 0) AS records, coalesce(malformed, 0) AS malformed,
       coalesce(null_ids, 0) AS null_ids,
       coalesce(records, 0) - coalesce(malformed, 0) - coalesce(null_ids, 0) AS loadable,
       coalesce(distinct_ids, 0) AS distinct_ids
FROM post_files f LEFT JOIN per_file p ON p.file_id = f.file_id
"""

VALIDATE_POSTS_SQL = "WITH " + POST_RECORDS_SQL + """,
checks AS (
  SELECT 'parse' AS "check", count_if(malformed) AS failed FROM posts
  UNION ALL SELECT 'id_not_null', count_if(NOT malformed AND id IS NULL) FROM posts
  UNION ALL SELECT 'id_int_range', count_if(NOT malformed AND id NOT BETWEEN -2147483648 AND 2147483647) FROM posts
  UNION ALL SELECT 'id_unique', count_if(NOT malformed AND id IS NOT NULL)
                                - count(DISTINCT CASE WHEN NOT malformed THEN id END) FROM posts
  UNION ALL SELECT 'userId_not_null', count_if(NOT malformed AND userId IS NULL) FROM posts
  UNION ALL SELECT 'title_not_null', count_if(NOT malformed AND title IS NULL) FROM posts
  UNION ALL SELECT 'body_not_null', count_if(NOT malformed AND body IS NULL) FROM posts)
SELECT "check", CAST(failed AS BIGINT) AS failed, failed = 0 AS passed FROM checks
"""

TOP_USERS_SQL = "WITH " + POST_RECORDS_SQL + """,
per_user AS (
  SELECT userId, count(DISTINCT id) AS posts FROM posts
  WHERE NOT malformed AND id IS NOT NULL AND userId IS NOT NULL GROUP BY userId),
ranked AS (SELECT row_number() OVER (ORDER BY posts DESC, userId ASC) AS rank, userId, posts FROM per_user)
SELECT CAST(rank AS INTEGER) AS rank, userId, posts FROM ranked WHERE rank <= 10
"""

CURRENT_POSTS_SQL = "WITH " + POST_RECORDS_SQL + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_id DESC, position DESC) AS rn
  FROM posts WHERE NOT malformed AND id IS NOT NULL)
SELECT id, userId, title, body, tags, meta, file_id, landed_at FROM ordered WHERE rn = 1
"""

PER_USER_MODEL_SQL = f"""
WITH cur AS ({CURRENT_POSTS_SQL})
SELECT userId, count(*) AS posts,
       count_if(title IS NOT NULL AND regexp_replace(title, '^\\s+|\\s+$', '', 'g') <> '') AS titled,
       avg(length(body)) AS avg_body_chars
FROM cur WHERE userId IS NOT NULL GROUP BY userId
"""

SCHEMA_EVOLUTION_SQL = "WITH " + POST_RECORDS_SQL + """
SELECT file_id, position, id, userId, title, body, tags, meta FROM posts
WHERE NOT malformed AND id IS NOT NULL
"""

RESEND_DELAYS_SQL = "WITH " + POST_RECORDS_SQL + """
SELECT id, count(*) AS versions, count(DISTINCT file_id) AS files, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, (epoch_us(max(landed_at)) - epoch_us(min(landed_at))) / 1e6 AS delay_seconds
FROM posts WHERE NOT malformed AND id IS NOT NULL
GROUP BY id HAVING count(*) >= 2
"""
