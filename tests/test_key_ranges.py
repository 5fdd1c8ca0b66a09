"""Balanced ranges, the key-range table and the repair that uses it."""

import glob
import random

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.oracle import assert_same
from tidemark.operators.key_ranges import FROM_KEY, KeyRangeTable
from tidemark.plans import ticks_repair
from tidemark.plans.ticks_common import tick_spec
from tidemark.sources.tables import read_ticks
from tidemark.spec import TableSpec


def spec(name, path):
    return TableSpec(name=name, path=str(path), key="id", ordering=("v",))


def files_of(spark, name):
    return {r[0] for r in spark.table(name).select(F.col("_metadata.file_path")).distinct().collect()}


def test_an_upsert_leaves_files_without_its_keys_alone(spark, tmp_path):
    table = KeyRangeTable(spark, spec("kr_small", tmp_path / "t"), range_rows=100)
    table.overwrite(spark.range(1000).selectExpr("id", "0 AS v"))
    assert len(table.starts()) == 10
    before = files_of(spark, "kr_small")
    table.upsert(spark.createDataFrame([(500, 1), (500, 2), (501, -1)], "id long, v int"))
    after = files_of(spark, "kr_small")
    assert len(before - after) == 1 and len(before & after) == len(before) - 1
    assert {r.id: r.v for r in table.read().where("id IN (500, 501, 502)").collect()} == {500: 2, 501: 0, 502: 0}
    assert table.read().count() == 1000
    table.delete(spark.createDataFrame([(999,)], "id long"))
    assert table.read().count() == 999


def test_ranges_split_as_they_grow_and_match_a_plain_dictionary(spark, tmp_path):
    table, expected, rng = KeyRangeTable(spark, spec("kr_grow", tmp_path / "t"), range_rows=50), {}, random.Random(3)
    for step in range(4):
        rows = [(rng.randrange(-50, 100 * (step + 1)), step * 1000 + i) for i in range(150)]
        table.upsert(spark.createDataFrame(rows, "id long, v int"))
        for k, v in rows:
            expected[k] = max(v, expected.get(k, v))
    assert {r.id: r.v for r in table.read().collect()} == expected
    assert table.read().count() == len(expected)
    sizes = [r["count"] for r in spark.table("kr_grow").groupBy(FROM_KEY).count().collect()]
    assert len(sizes) > 2 and max(sizes) <= 100


def test_an_empty_table_takes_rows(spark, tmp_path):
    table = KeyRangeTable(spark, spec("kr_empty", tmp_path / "t"))
    empty = spark.createDataFrame([], "id long, v int")
    table.overwrite(empty)
    assert table.read().count() == 0
    table.upsert(empty)
    table.upsert(spark.createDataFrame([(4, 1)], "id long, v int"))
    assert [tuple(r) for r in table.read().collect()] == [(4, 1)]


def test_repair_matches_sql_and_changes_nothing_when_repeated(spark, tmp_path):
    for scale in ("sf0.01", "odd"):
        d = tables_dir(scale)
        name = "repaired_" + scale.replace(".", "_")
        found = ticks_repair.repair_prices(spark, d, name, str(tmp_path / name), range_rows=10)
        assert_same(found, ticks_repair.REPAIR_PRICES_SQL, d)
        stuck = found.where("good_seq IS NULL").count()
        table = KeyRangeTable(spark, tick_spec(name, str(tmp_path / name / "table")), range_rows=10)
        before = files_of(spark, name)
        again = ticks_repair.repair_current(table, read_ticks(spark, d), f"{name}_again", str(tmp_path / name))
        assert again.count() == stuck and files_of(spark, name) == before
        assert len(glob.glob(str(tmp_path / name / "table" / "v-*"))) == 2
