"""Removes lines that recur across documents, through a sorted table of line hashes.

Only hashes and positions are shuffled and sorted. What comes back per
document is a compressed bitmap of the lines to keep, which is then applied to
the text where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize, table

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Names a document row: its id, and the hash of its text for rows that share an id.
ROW = ["row_id", "row_hash"]


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with ASCII letters in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def with_row_name(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.withColumns({"row_id": F.col(id_col), "row_hash": F.xxhash64(text_col)})


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(row_id, row_hash, keep)`` for every document that loses lines.

    ``keep`` maps a word number ``w`` to 64 bits; bit ``b`` tells whether line
    ``64 * w + b`` stays. Words that are absent keep all of their lines.

    Line hashes are range-partitioned and sorted by hash, document and
    position. A line repeated all over the corpus so spans several partitions
    and gives one partial count in each.
    """
    lines = with_row_name(docs, id_col, text_col).select(*ROW, F.posexplode(lines_of(F.col(text_col))).alias("pos", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).filter("key <> ''")
    order = ["hash", "check", *ROW, "pos"]
    found = materialize(
        keyed.select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), *ROW, "pos")
        .repartitionByRange(*order).sortWithinPartitions(*order), "line-hashes")
    per_doc = found.groupBy("hash", "check", *ROW).agg(F.min("pos").alias("pos"))
    repeated = per_doc.groupBy("hash", "check").agg(
        F.count("*").alias("docs"), F.min(F.struct(*ROW, "pos")).alias("first")).filter(F.col("docs") >= min_docs)
    dropped = found.join(repeated.select("hash", "check", *["first"] * keep_first), ["hash", "check"])
    if keep_first:
        dropped = dropped.filter(~F.struct(*ROW, "pos").eqNullSafe(F.col("first")))
    words = dropped.groupBy(*ROW, F.expr("pos div 64").alias("word")).agg(
        F.expr("~bit_or(shiftleft(1L, cast(pos % 64 as int)))").alias("bits"))
    return words.groupBy(*ROW).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from the text, and ``n_lines`` and ``n_dropped`` added.

    A line is repeated if it occurs in at least ``min_docs`` documents, however
    often in each; blanks at its ends and the case of ASCII letters do not
    count. All its occurrences go, or all but the first by document id and
    position with ``keep_first``. Blank lines stay.

    A null text becomes an empty one, which is one empty line. Rows equal in id
    and text count as one document. Columns named like a result are replaced.
    """
    keep = keep_bitmaps(docs, min_docs, keep_first, id_col, text_col).withColumnsRenamed(
        {"row_id": "kept_id", "row_hash": "kept_hash"})
    named = with_row_name(docs, id_col, text_col)
    joined = named.join(keep, named["row_id"].eqNullSafe(keep["kept_id"]) & (named["row_hash"] == keep["kept_hash"]), "left")
    lines = joined.withColumn("lines", lines_of(F.col(text_col)))
    stays = F.expr("filter(lines, (l, i) -> shiftright(coalesce(keep[cast(i div 64 as bigint)], -1L), i % 64) & 1L = 1L)")
    kept = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(stays)
    return (lines.withColumn("kept", kept)
            .withColumns({"n_lines": F.size("lines").cast("long"),
                          "n_dropped": (F.size("lines") - F.size("kept")).cast("long"),
                          text_col: F.array_join("kept", "\n")})
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them recur in ten documents or more, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur in ten or more of them; ``n_chars`` follows the new text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
