"""A stored history of posts from which a user's posts can be erased for good.

Two tables are kept: every landed version of every post, by landing date, and
the current post per id. An erasure is recorded in a third table before any row
goes, so an interrupted erasure can be run again, and a later load of the same
files brings nothing back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark import catalog
from tidemark.functions.columns import utc_date
from tidemark.operators.cow import CopyOnWriteTable
from tidemark.operators.keyed import with_keys
from tidemark.plans.posts import LANDING_ORDER, POST_COLUMNS, POST_RECORDS_SQL
from tidemark.session import unique_name, workspace
from tidemark.sources.files import append_write, write_new
from tidemark.sources.post_files import valid_posts
from tidemark.sources.tables import read_post_files
from tidemark.spec import TableSpec

#: A user whose posts are erased, or an erased post with the place of its last erased version.
MARKS = "user bigint, post bigint, landed_at timestamp, file_id bigint, position bigint"
VERSION_COLUMNS = ["file_id", "position", *POST_COLUMNS, "landed_at"]


class PostHistory:
    """Tables ``<name>_versions``, ``<name>`` (current posts) and ``<name>_erased``."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 16):
        self.spark = spark
        self.versions = CopyOnWriteTable(spark, TableSpec(
            name=f"{name}_versions", path=f"{path}/versions", key="version", ordering=LANDING_ORDER, partition_by="landed_day"))
        self.current = CopyOnWriteTable(spark, TableSpec(
            name=name, path=f"{path}/current", key="id", ordering=LANDING_ORDER, buckets=buckets))
        self.marks_name, self.marks_path = f"{name}_erased", f"{path}/erased"
        if not catalog.table_exists(spark, self.marks_name):
            empty = spark.createDataFrame([], MARKS)
            write_new(empty, self.marks_path)
            catalog.register_table(spark, self.marks_name, self.marks_path, empty.schema)

    def _allowed(self, rows: DataFrame) -> DataFrame:
        """Rows that no erasure covers: other users' versions, and of erased posts only later ones."""
        marks = self.spark.table(self.marks_name)
        users = marks.where("user IS NOT NULL").select(F.col("user").alias("erased_user")).distinct()
        last = marks.where("post IS NOT NULL").groupBy(F.col("post").alias("erased_post")).agg(
            F.max(F.struct(*LANDING_ORDER)).alias("until"))
        kept = rows.join(users, F.col("userId") == F.col("erased_user"), "left_anti")
        return kept.join(last, (F.col("id") == F.col("erased_post")) & (F.struct(*LANDING_ORDER) <= F.col("until")), "left_anti")

    def load(self, files: DataFrame) -> None:
        """Store all well-formed posts of landed files. Files that are loaded already change nothing."""
        rows = self._allowed(valid_posts(files).select(*VERSION_COLUMNS))
        self.versions.upsert(rows.withColumns(
            {"version": F.concat_ws(":", "file_id", "position"), "landed_day": utc_date("landed_at")}))
        self.current.upsert(rows)

    def erase_user(self, user: int) -> None:
        """Erase every version by ``user``, and every version of the posts that are the user's now.

        Only the partitions that hold such rows are rewritten. Files of this
        run that held them are removed; a run that erases from tables written
        earlier leaves their old files to the storage's owner.
        """
        own = self.current.read().where(F.col("userId") == user)
        marks = own.select(F.lit(None).cast("long").alias("user"), F.col("id").alias("post"), *LANDING_ORDER)
        asked = self.spark.createDataFrame([(user, None, None, None, None)], MARKS)
        append_write(marks.select("user", "post", "landed_at", "file_id", "position").unionByName(asked), self.marks_path)
        self.spark.catalog.refreshTable(self.marks_name)
        versions = self.versions.read()
        posts = self.spark.table(self.marks_name).where("post IS NOT NULL").select(F.col("post").alias("id"))
        self.versions.delete(versions.where(F.col("userId") == user).unionByName(with_keys(versions, posts, ["id"])))
        self.current.delete(own)
        for table in (self.versions, self.current):
            table.remove_old_files()

    def history(self) -> DataFrame:
        """Every stored version; ``current`` marks the one that each id shows."""
        shown = self.current.read().select("file_id", "position", F.lit(True).alias("shown"))
        return self.versions.read().join(shown, ["file_id", "position"], "left").select(
            "file_id", "position", *POST_COLUMNS, F.coalesce("shown", F.lit(False)).alias("current"))


def erase_user(spark: SparkSession, tables_dir: str, user: int = 1000, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """The history of all landed posts after a user's erasure request."""
    posts = PostHistory(spark, name or unique_name("posts_history"), workdir or workspace(spark, "posts_history"))
    posts.load(read_post_files(spark, tables_dir))
    posts.erase_user(user)
    return posts.history()


ERASE_USER_SQL = "WITH " + POST_RECORDS_SQL + """,
versions AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_id DESC, position DESC) = 1 AS current
             FROM posts WHERE NOT malformed AND id IS NOT NULL),
gone AS (SELECT id FROM versions WHERE current AND userId = 1000)
SELECT file_id, position, id, userId, title, body, tags, meta, current
FROM versions WHERE userId IS DISTINCT FROM 1000 AND id NOT IN (SELECT id FROM gone)
"""
