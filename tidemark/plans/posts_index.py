"""A word index of the current posts, kept right as files land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark import catalog
from tidemark.operators.mor import MergeOnReadTable
from tidemark.plans.posts import LANDING_ORDER, POST_RECORDS_SQL
from tidemark.session import fresh_path, unique_name, workspace
from tidemark.sources.files import write_new
from tidemark.sources.post_files import valid_posts
from tidemark.sources.tables import read_post_files
from tidemark.spec import TableSpec

# Letters, combining marks and numbers of any script.
WORD = r"([\p{L}\p{M}\p{N}]+)"
COMMIT = "_commit_seq"
VERSION = "landed_at timestamp, file_id bigint, position bigint"


def _words(text: str, part: str) -> Column:
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD))
    return F.transform(found, lambda word: F.struct(word.alias("word"), F.lit(part).alias("part")))


def _entries(posts: DataFrame) -> DataFrame:
    """An entry per word of each post's latest version, and one with an empty word that tells which version it is."""
    # Rows stay where their id has sent them, so the words of a post are counted without moving them.
    latest = posts.groupBy("id").agg(F.max_by(F.struct("title", "body", *LANDING_ORDER), F.struct(*LANDING_ORDER)).alias("post"))
    marker = F.array(F.struct(F.lit("").alias("word"), F.lit("").alias("part")))
    words = latest.select("id", "post.*").select(
        "id", *LANDING_ORDER, F.explode(F.concat(_words("title", "title"), _words("body", "body"), marker)).alias("w"))
    counted = words.groupBy("id", *LANDING_ORDER, F.col("w.word").alias("word")).agg(
        F.count_if(F.col("w.part") == "title").alias("in_title"), F.count_if(F.col("w.part") == "body").alias("in_body"))
    return counted.select("word", "id", "in_title", "in_body", *[F.when(F.col("word") == "", F.col(c)).alias(c) for c in LANDING_ORDER])


class WordIndex:
    """View ``<name>_words`` with an entry per word and post, over the table ``<name>``.

    The table holds what each load has found, as a partition of its own. The
    keyed table ``<name>_posts`` tells which load holds a post's current
    version; the view leaves out the entries of all others.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark, self.name, self.path, self.view = spark, name, path, f"{name}_words"
        self.posts = MergeOnReadTable(spark, TableSpec(
            name=f"{name}_posts", path=f"{path}/posts", key="id", ordering=(*LANDING_ORDER, COMMIT), commit_col=COMMIT))
        if not self.posts.exists():
            entries = spark.createDataFrame([], f"word string, id bigint, in_title bigint, in_body bigint, {VERSION}, {COMMIT} bigint")
            place = fresh_path(path, "entries")
            write_new(entries, place, partition_by=COMMIT)
            catalog.register_table(spark, name, place, entries.schema, partition_by=COMMIT)
            self.posts.create(spark.createDataFrame([], f"id bigint, {VERSION}").schema)
            catalog.create_or_replace_view(
                spark, self.view, f"SELECT w.word, w.id, w.in_title, w.in_body FROM {name} w JOIN {self.posts.name} p "
                f"ON w.id = p.id AND w.{COMMIT} = p.{COMMIT} WHERE w.word <> ''")

    def load(self, files: DataFrame) -> None:
        """Index the posts of landed files, in one commit that holds only entries of those posts.

        Nothing stored is read or written again. Versions older than the one
        indexed change nothing, so files may come in any order and more than once.
        """
        commit, place = self.posts.latest_commit() + 1, fresh_path(self.path, "entries")
        found = f"{place}/{COMMIT}={commit}"
        write_new(_entries(valid_posts(files)), found)
        catalog.serve_partitions(self.spark, self.name, COMMIT, place)
        # Readers meet the new entries once the posts name this commit.
        versions = self.spark.read.parquet(found).where("word = ''").select("id", *LANDING_ORDER)
        self.posts.record(versions, commit=commit)

    def read(self) -> DataFrame:
        return self.spark.table(self.view)


def word_index(spark: SparkSession, tables_dir: str, days: int = 10, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Index all landed files, those of ``days`` days at a time."""
    index = WordIndex(spark, name or unique_name("posts_index"), workdir or workspace(spark, "posts_index"))
    files = read_post_files(spark, tables_dir)
    start, end = files.agg(F.unix_micros(F.min("landed_at")), F.unix_micros(F.max("landed_at"))).first()
    step = dt.timedelta(days=days) // dt.timedelta(microseconds=1)
    for low in range(start, end + 1, step) if start is not None else ():
        index.load(files.where(F.unix_micros("landed_at").between(low, low + step - 1)))
    return index.read()


WORD_INDEX_SQL = "WITH " + POST_RECORDS_SQL + r""",
current AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_id DESC, position DESC) AS rn
            FROM posts WHERE NOT malformed AND id IS NOT NULL),
words AS (
  SELECT id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+')) AS word, 1 AS t, 0 AS b FROM current WHERE rn = 1
  UNION ALL
  SELECT id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{M}\p{N}]+')) AS word, 0 AS t, 1 AS b FROM current WHERE rn = 1)
SELECT word, id, CAST(sum(t) AS BIGINT) AS in_title, CAST(sum(b) AS BIGINT) AS in_body FROM words GROUP BY word, id
"""
