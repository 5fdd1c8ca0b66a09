"""Columns that widen while earlier files stay as written."""

import datetime as dt
import glob

import pytest
from pyspark.sql import types as T

from tests.conftest import tables_dir
from tests.oracle import assert_same
from tidemark import catalog
from tidemark.plans import posts_widening


def test_int_ids_followed_by_bigint_ids_load_into_one_table(spark, tmp_path):
    path = str(tmp_path / "t")
    catalog.append_widening(spark, "wide", path, spark.createDataFrame([(1, 0.5)], "id int, x float"))
    before = set(glob.glob(path + "/*.parquet"))
    catalog.append_widening(spark, "wide", path, spark.createDataFrame([(2**40, 0.1, "a")], "id bigint, x double, note string"))
    catalog.append_widening(spark, "wide", path, spark.createDataFrame([(3,)], "id smallint"))
    assert spark.table("wide").schema.simpleString() == "struct<id:bigint,x:double,note:string>"
    rows = {tuple(r) for r in spark.table("wide").collect()}
    assert rows == {(1, 0.5, None), (2**40, 0.1, "a"), (3, None, None)}
    assert before <= set(glob.glob(path + "/*.parquet"))
    with pytest.raises(catalog.SchemaEvolutionError):
        catalog.append_widening(spark, "wide", path, spark.createDataFrame([("x",)], "id string"))
    assert spark.table("wide").count() == 3


def landed(spark, contents):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, start + dt.timedelta(days=i), "json_lines", c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, landed_at timestamp, format string, content string")


def test_types_widen_from_the_first_file_that_needs_it(spark, tmp_path):
    files = landed(spark, [
        '{"id": 1, "userId": 7, "title": "a"}\n{"id": 1.0}\n{"id": "2"}\n{"id": 3, "title": 5}\n{"id": 4',
        '{"id": 5, "userId": 3000000000}\n{"id": 99999999999999999999}',
        "\n",
        '{"id": -2147483649, "userId": null, "extra": 1}\n{"userId": 1}\n{"id": 1e3}',
        '{"id": 6, "body": "b"}',
    ])
    log = posts_widening.load_widening(spark, files, "wide_posts", str(tmp_path)).orderBy("file_id").collect()
    assert [tuple(r) for r in log] == [
        (1, 1, 4, "int", "int"), (2, 1, 1, "int", "bigint"), (3, 0, 0, "int", "bigint"),
        (4, 1, 2, "bigint", "bigint"), (5, 1, 0, "bigint", "bigint")]
    table = spark.table("wide_posts")
    assert {(r.id, r.userId, r.title, r.body) for r in table.collect()} == {
        (1, 7, "a", None), (5, 3000000000, None, None), (-2147483649, None, None, None), (6, None, None, "b")}
    assert [f.dataType for f in table.schema][:2] == [T.LongType(), T.LongType()]
    assert spark.table("wide_posts_rejected").count() == 7


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_log_matches_sql(spark, scale):
    d = tables_dir(scale)
    name = "widened_" + scale.replace(".", "_")
    log = posts_widening.widen_types(spark, d, name)
    assert_same(log, posts_widening.WIDEN_TYPES_SQL, d)
    assert spark.table(name).count() == log.groupBy().sum("loaded").first()[0]
