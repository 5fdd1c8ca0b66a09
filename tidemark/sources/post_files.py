"""Records of landed post files.

A landed file is one row: its ``content`` is either JSON Lines (one object
per line) or one JSON array of objects. Records are produced with built-in
expressions only: lines by ``split`` + ``posexplode``, array elements by
parsing the array as ``array<string>`` (each element keeps its JSON text) +
``posexplode``. A file is bounded in size, so exploding it in one task is
fine, and the records are then spread by the shuffles that follow.

A record is *malformed* when its text is not one valid JSON object. Field
type problems (an ``id`` too large for ``INT``, a string where a number is
declared) are not malformed: that field alone reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tidemark.functions.columns import is_blank

RAW = "raw"
CORRUPT = "_corrupt_record"

# The declared post schema (typed loads).
DECLARED_POST_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Every field a post may carry, with 64-bit integers.
FULL_POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField(
            "meta", T.StructType([T.StructField("edited", T.BooleanType()), T.StructField("lang", T.StringType())])
        ),
    ]
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def landed_records(files: DataFrame) -> DataFrame:
    """One row per record: ``file_id``, ``landed_at``, ``position`` (1-based) and ``raw`` text.

    Lines are numbered as they stand in the file, blank lines included, but
    blank lines are not records. An array file that cannot be parsed is one
    record, its whole content, which is then malformed.
    """
    lines = (
        files.where(F.col("format") == "json_lines")
        .select("file_id", "landed_at", F.posexplode(F.split(F.col("content"), r"\r?\n")).alias("pos", RAW))
        .where(~is_blank(RAW))
    )
    array = F.coalesce(F.from_json(F.col("content"), "array<string>"), F.array("content"))
    elements = files.where(F.col("format") == "json_array").select(
        "file_id", "landed_at", F.posexplode(array).alias("pos", RAW)
    )
    return lines.unionByName(elements).select(
        "file_id", "landed_at", (F.col("pos") + F.lit(1)).cast("long").alias("position"), RAW
    )


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the fields of ``schema`` parsed from ``raw`` and a ``malformed`` flag.

    A record is well formed if it is one JSON object and nothing else. Read as
    the content of an array, it must therefore be exactly one element.
    """
    parsed = F.from_json(F.col(RAW), with_corrupt_field(schema), {"columnNameOfCorruptRecord": CORRUPT})
    out = records.withColumn("_p", parsed)
    alone = F.from_json(F.concat(F.lit("["), F.col(RAW), F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    malformed = (
        F.when(F.json_object_keys(F.col(RAW)).isNull(), F.lit(True))
        .otherwise(~F.coalesce((F.size(alone) == 1) & F.ltrim(alone[0]).startswith("{"), F.lit(False)))
    )
    return out.select(
        *[c for c in records.columns],
        *[F.col("_p")[f.name].alias(f.name) for f in schema.fields],
        malformed.alias("malformed"),
    )


def valid_posts(files: DataFrame, schema: T.StructType = FULL_POST_SCHEMA) -> DataFrame:
    """Well-formed records with a non-null ``id``, parsed with ``schema``."""
    p = parse_records(landed_records(files), schema)
    return p.where(~F.col("malformed") & F.col("id").isNotNull()).drop("malformed")


def big_id() -> Column:
    """Text of a parsed record's ``id`` if it is an integer beyond 64 bits, else null."""
    text = F.get_json_object(F.col(RAW), "$.id")
    return F.when(F.col("id").isNull() & text.rlike(r"^-?\d{19,}$") & text.try_cast("long").isNull(), text)


def int_range(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.between(INT_MIN, INT_MAX)
