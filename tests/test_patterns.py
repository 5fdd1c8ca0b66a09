"""Patterns over time and changes of posts: each job against its SQL, and small cases worked out by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.oracle import assert_same
from tidemark.plans import posts, posts_changes, ticks_patterns, ticks_tables
from tidemark.sources.tables import read_post_files

CASES = [
    (ticks_patterns.silent_periods_report, ticks_patterns.SILENT_PERIODS_SQL),
    (ticks_patterns.venue_deviation_report, ticks_patterns.VENUE_DEVIATION_SQL),
    (ticks_patterns.return_correlation_report, ticks_patterns.RETURN_CORRELATION_SQL),
    (ticks_tables.commit_sizes_report, ticks_tables.COMMIT_SIZES_SQL),
    (posts_changes.change_feed_report, posts_changes.CHANGE_FEED_SQL),
    (posts_changes.keyed_by_day, posts_changes.KEYED_BY_DAY_SQL),
    (posts_changes.schema_drift_report, posts_changes.SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = tables_dir(scale)
    assert assert_same(job(spark, d), sql, d) > 0


def test_reference_price_ignores_ties_and_the_own_venue(spark):
    at = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    rows = [("a-b", "X", 100.0, at, 1), ("A-B ", "Y", 110.0, at + dt.timedelta(hours=3), 2),
            ("A-B", "X", 120.0, at + dt.timedelta(hours=3), 3), ("A-B", "Y", 90.0, at + dt.timedelta(hours=3, seconds=1), 4)]
    ticks = spark.createDataFrame(rows, "SYMBOL string, VENUE string, PRICE double, LAST_UPDATED timestamp, SEQ long")
    got = {r.VENUE: r for r in ticks_patterns.venue_deviation(ticks).collect()}
    assert set(got) == {"Y"} and got["Y"].compared == 2
    assert got["Y"].mean_deviation == pytest.approx((110 / 100 + 90 / 120) / 2 - 1)


def test_posts_move_to_the_day_they_were_sent_again(spark, tmp_path):
    files = read_post_files(spark, tables_dir("sf0.001"))
    cut = F.lit("2024-03-13").cast("timestamp")
    for part in (files.where(F.col("landed_at") < cut), files.where(F.col("landed_at") >= cut)):
        table = posts_changes.upsert_by_landing_day(spark, part, "posts_moved", str(tmp_path))
    assert_same(table, posts_changes.KEYED_BY_DAY_SQL, tables_dir("sf0.001"))


def test_fields_are_named_by_path_with_their_json_type(spark):
    line = '{"id": 1, "x": 1.0, "y": 12345678901234567890, "title": null, "a": {"b": {"c": [1]}}}'
    files = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), "json_lines", line + '\n{"id": "1"}\n{"id": ')],
                                  "file_id long, landed_at timestamp, format string, content string")
    got = {(r.field, r.type): r.declared for r in posts_changes.schema_drift(files).collect()}
    assert got == {("id", "integer"): True, ("id", "string"): False, ("x", "fraction"): False, ("y", "integer"): False,
                   ("title", "null"): True, ("a", "object"): False, ("a.b", "object"): False, ("a.b.c", "array"): False}


def test_very_long_integers_are_integers_and_not_missing_ids(spark):
    number = "9" * 43
    content = f'{{"id": {number}, "meta": {{"n": {number}, "x": 1.5, "e": 1e5}}}}\n{{"id": null}}\n{{"id": 7}}'
    files = spark.createDataFrame(
        [(1, "p", dt.datetime(2024, 3, 1), "json_lines", content)], "file_id long, path string, landed_at timestamp, format string, content string")
    found = {(r["field"], r["type"]) for r in posts_changes.schema_drift(files).collect()}
    assert found == {("id", "integer"), ("id", "null"), ("meta", "object"), ("meta.n", "integer"), ("meta.x", "fraction"), ("meta.e", "fraction")}
    assert posts.file_audit(files).first()["null_ids"] == 1


def test_more_updates_are_compared_by_more_tasks(spark):
    ticks = spark.range(1000).selectExpr(
        "id AS SEQ", "if(id < 0, '', 'AB-USD') AS SYMBOL", "concat('V', id % 2) AS VENUE", "double(1 + id % 2) AS PRICE",
        "timestamp_seconds(1700000000 + 600 * id) AS LAST_UPDATED")
    compared = ticks_patterns.venue_deviation(ticks, task_rows=20)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(symbol#\d+, hour#\d+L?, 51\)", plan)
    assert sorted(tuple(r) for r in compared.collect()) == [("AB-USD", "V0", 500 - 1, -0.5, 0.5), ("AB-USD", "V1", 500, 1.0, 1.0)]
