"""Withdrawing a batch, erasing a user, and what readers see while partitions are rewritten."""

from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.oracle import assert_same
from tidemark import catalog
from tidemark.operators.cow import CopyOnWriteTable
from tidemark.operators.mor import HistoryUnavailable, MergeOnReadTable
from tidemark.plans import posts_erasure, ticks_tables
from tidemark.session import unique_name, workspace
from tidemark.sources.tables import read_post_files
from tidemark.spec import TableSpec

SCHEMA = "k bigint, v string, at bigint, c bigint"


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def table(spark):
    spec = TableSpec(name=unique_name("withdrawn"), path=workspace(spark, "withdrawn"), key="k", ordering=("at", "c"), commit_col="c")
    made = MergeOnReadTable(spark, spec)
    made.create(spark.createDataFrame([], SCHEMA).schema)
    made.record(spark.createDataFrame(
        [(1, "a", 1, 1), (2, "b", 1, 1), (1, "a2", 2, 2), (3, "c", 2, 2), (2, "b3", 3, 3), (1, "old", 0, 3)], SCHEMA))
    return made


@pytest.mark.parametrize("compacted", [False, True])
def test_withdrawing_a_commit_and_recording_it_again(spark, table, compacted):
    if compacted:
        table.compact()
    before, batch = contents(spark.table(table.name)), spark.createDataFrame([(1, "a2", 2, 2), (3, "c", 2, 2)], SCHEMA)
    held = table.withdraw(2)
    assert contents(held) == [(1,), (3,)]
    for face in [table.name, table.rt_name] + [table.ro_name] * compacted:
        assert contents(spark.table(face)) == [(1, "a", 1, 1), (2, "b3", 3, 3)]
    assert table.commits() == [1, 3] and table.withdraw(2).count() == table.withdraw(9).count() == 0
    table.record(batch)
    assert contents(spark.table(table.name)) == before


def test_a_late_commit_with_fewer_rows_takes_its_old_ones_out_of_the_base(spark, table):
    table.compact()
    table.record(spark.createDataFrame([(3, "c", 2, 2)], SCHEMA))
    assert contents(spark.table(table.name)) == [(1, "a", 1, 1), (2, "b3", 3, 3), (3, "c", 2, 2)]


def test_a_batch_with_a_commit_below_the_horizon_is_refused(spark, table):
    table.retain(2)
    before, later = contents(spark.table(table.name)), catalog.partition_folders(spark, table.changes_name)
    with pytest.raises(HistoryUnavailable):
        table.record(spark.createDataFrame([(7, "x", 9, 1), (8, "y", 9, 4)], SCHEMA))
    with pytest.raises(HistoryUnavailable):
        table.withdraw(2)
    assert contents(spark.table(table.name)) == before and catalog.partition_folders(spark, table.changes_name) == later


def test_retention_leaves_later_commits_where_they_are(spark, table):
    def files(commit):
        return table.changes().where(F.col("c") == commit).inputFiles()

    last = [f for f in files(3) if "c=3" in f]
    table.retain(2)
    assert table.horizon() == 2 and [f for f in files(3) if "c=3" in f] == last


def test_readers_keep_what_they_opened_while_partitions_are_rewritten(spark):
    spec = TableSpec(name=unique_name("parts"), path=workspace(spark, "parts"), key="k", ordering=("at",), partition_by="v")
    cow = CopyOnWriteTable(spark, spec)
    cow.upsert(spark.createDataFrame([(1, "a/b='x'", 1, 1), (2, "q", 1, 1), (3, None, 1, 1)], SCHEMA))
    opened = cow.read().inputFiles()
    untouched = {f for f in opened if "v=q" in f or "DEFAULT" in f}
    cow.upsert(spark.createDataFrame([(1, "a/b='x'", 2, 2), (4, "new", 1, 1)], SCHEMA))
    assert spark.read.parquet(*map(unquote, opened)).count() == 3
    assert untouched <= set(cow.read().inputFiles())
    assert contents(cow.read().select("k", "v", "at", "c")) == sorted(
        [(1, "a/b='x'", 2, 2), (2, "q", 1, 1), (3, None, 1, 1), (4, "new", 1, 1)], key=str)
    cow.upsert(spark.createDataFrame([(3, None, 5, 5)], SCHEMA))
    cow.delete(cow.read().where("k in (2, 3)"))
    assert contents(cow.read().select("k")) == [(1,), (4,)]
    cow.remove_old_files()
    assert contents(cow.read().select("k")) == [(1,), (4,)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, scale):
    d = tables_dir(scale)
    assert_same(ticks_tables.withdraw_batch(spark, d), ticks_tables.WITHDRAW_BATCH_SQL, d)
    assert_same(posts_erasure.erase_user(spark, d), posts_erasure.ERASE_USER_SQL, d)


def test_no_stored_file_holds_an_erased_post_and_a_reload_brings_none_back(spark):
    files, path = read_post_files(spark, tables_dir("sf0.001")), workspace(spark, "erased")
    posts = posts_erasure.PostHistory(spark, unique_name("erased"), path)
    posts.load(files.where("file_id % 2 = 0"))
    posts.load(files)
    posts.erase_user(1000)
    left = contents(posts.history())
    assert left and all(row[3] != 1000 for row in left)
    for stored in ("versions", "current"):
        everything = spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/{stored}")
        assert everything.where("userId = 1000").count() == 0
        assert {r[0] for r in everything.select("id").distinct().collect()} == {row[2] for row in left}
    posts.load(files)
    assert contents(posts.history()) == left
