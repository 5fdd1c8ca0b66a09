"""What has to survive a second commit, a late batch, a new catalog entry and another time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.operators.mor import MergeOnReadTable
from tidemark.session import unique_name, workspace
from tidemark.sources.post_files import parse_records
from tidemark.spec import TableSpec

SCHEMA = "k bigint, v string, at bigint, c bigint"


@pytest.fixture
def table(spark):
    spec = TableSpec(name=unique_name("durable"), path=workspace(spark, "durable"), key="k", ordering=("at", "c"), commit_col="c")
    made = MergeOnReadTable(spark, spec)
    made.create(spark.createDataFrame([], SCHEMA).schema)
    return made


def values(table):
    return {r["k"]: r["v"] for r in table.spark.table(table.rt_name).collect()}


def test_given_commit_holds_for_all_rows(spark, table):
    table.record(spark.createDataFrame([(1, "a", 1, 7), (2, "b", 1, 8), (3, "c", 1, 9)], SCHEMA), commit=4)
    assert values(table) == {1: "a", 2: "b", 3: "c"}
    assert table.commits() == [4]


def test_commit_behind_the_base_shows(spark, table):
    table.record(spark.createDataFrame([(1, "new", 5, 3)], SCHEMA))
    table.compact()
    late = spark.createDataFrame([(1, "old", 1, 2), (2, "late", 1, 2)], SCHEMA)
    for _ in range(2):
        table.record(late)
        assert values(table) == {1: "new", 2: "late"}


def test_retention_policy_outlives_its_first_use(spark):
    spec = TableSpec(name=unique_name("retained"), path=workspace(spark, "retained"), key="k", ordering=("at", "c"), commit_col="c")
    table = MergeOnReadTable(spark, spec)
    table.create(spark.createDataFrame([], SCHEMA).schema, retain=2)
    for commit in range(1, 6):
        table.record(spark.createDataFrame([(commit, "x", commit, commit)], SCHEMA))
    assert table.commits()[-1] == 5 and table.horizon() == 4
    assert values(table) == dict.fromkeys(range(1, 6), "x")


def test_properties_stay_with_a_replaced_entry(spark):
    name, path = unique_name("kept"), workspace(spark, "kept")
    first = spark.createDataFrame([(1,)], "a bigint")
    for number, rows in enumerate((first, first.groupBy().agg(F.count("*").alias("a")), first.withColumn("b", F.lit(1)))):
        rows.write.parquet(f"{path}/{number}")
        catalog.register_table(spark, name, f"{path}/{number}", rows.schema, properties={} if number else {"tidemark.mark": 3})
        assert catalog.table_property(spark, name, "tidemark.mark") == "3"


def test_malformed_records(spark):
    # Deliberately broken lines, made up for this test.
    bad = ['{"id": 1} trailing', '{"id": 2}{"id": 3}', "{'id': 4}", '{"id": 5}, {"id": 6}', "[1]", "7", '{"id":', "", None]
    good = ['{"id": 1}', ' {"id": 2, "x": {"y": [1]}} ', '{"id": null}', "{}"]
    rows = spark.createDataFrame([(r,) for r in bad + good], "raw string")
    schema = spark.createDataFrame([], "id bigint").schema
    assert [r["malformed"] for r in parse_records(rows, schema).collect()] == [True] * len(bad) + [False] * len(good)
