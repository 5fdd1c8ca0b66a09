"""The word index of current posts and the weekly return of users."""

import datetime as dt
import json

import pytest

from tests.conftest import tables_dir
from tests.oracle import assert_same
from tidemark.plans import posts_cohorts, posts_index
from tidemark.session import unique_name, workspace

UTC = dt.timezone.utc
FILE = "file_id long, path string, landed_at timestamp, format string, content string"
CASES = [
    (posts_cohorts.user_cohorts_report, posts_cohorts.USER_COHORTS_SQL),
    (posts_index.word_index, posts_index.WORD_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = tables_dir(scale)
    assert assert_same(job(spark, d), sql, d) > 0


def landed(spark, number, day, *posts):
    content = "\n".join(json.dumps(p) for p in posts)
    return spark.createDataFrame([(number, f"{number}.json", dt.datetime(2024, 3, day, tzinfo=UTC), "json_lines", content)], FILE)


def test_index_follows_edits_in_any_order(spark):
    files = [landed(spark, 1, 1, {"id": 1, "title": "Old old news", "body": "Été 2024"}, {"id": 2, "title": None, "body": "calm"}),
             landed(spark, 2, 2, {"id": 1, "title": "News", "body": None}, {"id": 2, "title": "", "body": "..."}),
             landed(spark, 3, 3, {"id": 3, "title": "x_y", "body": "X-news"})]
    expected = [("news", 1, 1, 0), ("news", 3, 0, 1), ("x", 3, 1, 1), ("y", 3, 1, 0)]
    for order in ((0, 1, 2), (2, 1, 0, 1)):
        index = posts_index.WordIndex(spark, unique_name("words"), workspace(spark, "words"))
        for n in order:
            index.load(files[n])
        assert sorted(tuple(r) for r in index.read().collect()) == expected
    index = posts_index.WordIndex(spark, unique_name("words"), workspace(spark, "words"))
    index.load(files[0])
    assert ("été", 1, 0, 1) in [tuple(r) for r in index.read().collect()]


def test_an_edit_stores_only_its_own_words(spark):
    name = unique_name("words")
    index = posts_index.WordIndex(spark, name, workspace(spark, "words"))
    index.load(landed(spark, 1, 1, {"id": 1, "title": "one two three", "body": "four"}, {"id": 2, "title": "five", "body": None}))
    index.load(landed(spark, 2, 2, {"id": 1, "title": "six", "body": None}))
    assert [r.word for r in spark.table(name).where("_commit_seq = 2 and word <> ''").collect()] == ["six"]
    assert sorted(tuple(r) for r in index.read().collect()) == [("five", 2, 1, 0), ("six", 1, 1, 0)]


def test_cohorts_count_first_versions_and_fill_quiet_weeks(spark):
    post = lambda i, user: {"id": i, "userId": user}
    files = landed(spark, 1, 4, post(1, 7), post(2, 8), post(3, None)).unionAll(
        landed(spark, 2, 12, post(1, 9), post(4, 5))).unionAll(landed(spark, 3, 24, post(5, 7), post(6, 7)))
    got = sorted(tuple(r) for r in posts_cohorts.user_cohorts(files).collect())
    week = [dt.date(2024, 3, d) for d in (4, 11, 18)]
    assert got == [(week[0], week[0], 2, 2), (week[0], week[1], 2, 0), (week[0], week[2], 2, 1),
                   (week[1], week[1], 1, 1), (week[1], week[2], 1, 0)]
