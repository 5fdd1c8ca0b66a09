"""How many users come back to post, by the week in which they first posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.columns import utc_date
from tidemark.plans.posts import LANDING_ORDER, POST_RECORDS_SQL
from tidemark.sources.post_files import valid_posts
from tidemark.sources.tables import read_post_files


def user_cohorts(files: DataFrame) -> DataFrame:
    """Users who first posted in each week, and how many of them posted in every week from then on.

    A post counts once, when its first version landed, for the user it then
    had. Weeks are named by their Monday in UTC.
    """
    order = F.struct(*LANDING_ORDER)
    first = valid_posts(files).groupBy("id").agg(F.min_by(F.struct("userId", "landed_at"), order).alias("first"))
    week = F.trunc(utc_date("first.landed_at"), "week")
    active = first.where(F.col("first.userId").isNotNull()).select(F.col("first.userId").alias("userId"), week.alias("week")).distinct()
    joined = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    counts = active.join(joined, "userId").groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    sizes = counts.where(F.col("week") == F.col("cohort_week")).select("cohort_week", F.col("active").alias("users"))
    # One row, so joining it to the cohorts adds none.
    last = counts.agg(F.max("week").alias("last"))
    weeks = sizes.join(last).select(
        "cohort_week", F.explode(F.expr("sequence(cohort_week, last, interval 7 days)")).alias("week"), "users")
    return weeks.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week", "week", "users", F.coalesce("active", F.lit(0)).alias("active"))


def user_cohorts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_cohorts(read_post_files(spark, tables_dir))


USER_COHORTS_SQL = "WITH " + POST_RECORDS_SQL + """,
ranked AS (SELECT id, userId, landed_at, row_number() OVER (PARTITION BY id ORDER BY landed_at, file_id, position) AS rn
           FROM posts WHERE NOT malformed AND id IS NOT NULL),
active AS (SELECT DISTINCT userId, CAST(date_trunc('week', timezone('UTC', landed_at)) AS DATE) AS week
           FROM ranked WHERE rn = 1 AND userId IS NOT NULL),
joined AS (SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId),
weeks AS (SELECT unnest(generate_series((SELECT min(week) FROM active), (SELECT max(week) FROM active), INTERVAL 7 DAY)) AS week)
SELECT j.cohort_week, CAST(w.week AS DATE) AS week, count(DISTINCT j.userId) AS users, count(DISTINCT a.userId) AS active
FROM joined j JOIN weeks w ON w.week >= j.cohort_week LEFT JOIN active a ON a.userId = j.userId AND a.week = w.week
GROUP BY ALL
"""
