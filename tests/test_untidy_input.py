"""Input that is not as tidy as the feeds promise. All posts here are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators.cow import CopyOnWriteTable
from tidemark.plans import posts
from tidemark.spec import TableSpec

LANDED = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def landed(spark, *contents):
    rows = [(i, LANDED, "json_array" if c.startswith("[") else "json_lines", c) for i, c in enumerate(contents, 1)]
    return spark.createDataFrame(rows, "file_id long, landed_at timestamp, format string, content string")


def test_quarantine_keeps_broken_arrays_and_tells_big_ids_from_missing_ones(spark):
    files = landed(spark, '[{"id": 1}, {"id"', '{"id": 99999999999999999999}\n{"id": null}\n{"id": 3000000000}\n{"id": 5}')
    good, bad = posts.split_quarantine(files)
    assert sorted((r.file_id, r.position, r.reason) for r in bad.collect()) == [
        (1, 1, "malformed"), (2, 1, "id_out_of_range"), (2, 2, "null_id"), (2, 3, "id_out_of_range")]
    assert [r.id for r in good.collect()] == [5]
    failed = {r.check: r.failed for r in posts.validate_posts(files).collect()}
    assert (failed["parse"], failed["id_not_null"], failed["id_int_range"], failed["id_unique"]) == (1, 1, 2, 0)


def test_inferred_load_survives_partial_meta_null_tags_and_a_fractional_id(spark, tmp_path):
    files = landed(spark, '{"id": 9007199254740993, "meta": {"lang": "en"}, "tags": null}\n{"id": 2.5, "title": "half"}')
    rows = posts.inferred_posts(spark, files, str(tmp_path)).where(F.col("id").isNotNull()).collect()
    assert [(r.id, r.meta.lang, r.meta.edited, r.tags) for r in rows] == [(9007199254740993, "en", None, None)]


def test_upsert_leaves_the_files_of_other_partitions_alone(spark, tmp_path):
    spec = TableSpec(name="kept_files", path=str(tmp_path), key="id", ordering=("at",), partition_by="part")
    table = CopyOnWriteTable(spark, spec)
    columns = "id long, at long, part string"
    table.overwrite(spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, None)], columns))

    def files(value):
        return {f for folder, _, names in os.walk(tmp_path) if f"part={value}" in folder for f in names if f.endswith(".parquet")}

    before = files("b")
    table.upsert(spark.createDataFrame([(1, 2, "a"), (4, 2, None)], columns))
    assert files("b") == before and before
    assert sorted((r.id, r.at) for r in table.read().collect()) == [(1, 2), (2, 1), (3, 1), (4, 2)]
