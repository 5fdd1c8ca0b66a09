"""A project of models over the tick feed, from distinct updates up to a scorecard of venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.plans.models import build_models, model_levels
from tidemark.session import unique_name, workspace
from tidemark.sources.tables import INSTRUMENTS, TICKS, table_path

# SQL of each model. {ticks} and {instruments} are the input tables, {p} is the prefix of the project's table names.
# The order does not matter: each model is built after those it reads.
VENUE_MODELS = {
    "scorecard": """
        SELECT a.VENUE, count(q.ID) AS quotes
        FROM (SELECT DISTINCT VENUE FROM {p}activity) a LEFT JOIN {p}quotes q ON q.VENUE = a.VENUE
        GROUP BY a.VENUE""",
    "quotes": """
        SELECT c.* FROM {p}current c LEFT SEMI JOIN {instruments} i ON upper(trim(c.SYMBOL)) = i.symbol
        WHERE c.PRICE > 0""",
    "activity": "SELECT VENUE, BATCH_NO, count(*) AS updates FROM {p}updates GROUP BY VENUE, BATCH_NO",
    "current": """
        SELECT latest.* FROM (
          SELECT max_by(struct(u.*), struct(LAST_UPDATED, BATCH_NO, SEQ)) AS latest FROM {p}updates u GROUP BY ID)""",
    "updates": "SELECT DISTINCT * FROM {ticks}",
}


def build_venue_models(spark: SparkSession, tables_dir: str, name: str | None = None, workdir: str | None = None) -> DataFrame:
    """Build all models as tables named ``<name>_<model>``; one row per model with its level and number of rows."""
    prefix = (name or unique_name("venues")) + "_"
    inputs = {t: f"parquet.`{table_path(tables_dir, source)}`" for t, source in (("ticks", TICKS), ("instruments", INSTRUMENTS))}
    project = {prefix + model: sql.format(p=prefix, **inputs) for model, sql in VENUE_MODELS.items()}
    levels = model_levels(spark, project)
    built = build_models(spark, project, workdir or workspace(spark, "venue_models"))
    report = None
    for table, saved in built.items():
        row = saved.agg(F.lit(table.removeprefix(prefix)).alias("model"), F.lit(levels[table]).alias("level"), F.count("*").alias("rows"))
        report = row if report is None else report.unionByName(row)
    return report


VENUE_MODELS_SQL = """
WITH updates AS (SELECT DISTINCT * FROM crypto_ticks),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY LAST_UPDATED DESC NULLS LAST, BATCH_NO DESC, SEQ DESC) AS rn
           FROM updates),
quotes AS (SELECT * FROM ranked WHERE rn = 1 AND PRICE > 0 AND upper(trim(SYMBOL)) IN (SELECT symbol FROM instruments))
SELECT 'updates' AS model, 1 AS level, count(*) AS rows FROM updates
UNION ALL SELECT 'current', 2, count(*) FROM ranked WHERE rn = 1
UNION ALL SELECT 'activity', 2, count(DISTINCT (VENUE, BATCH_NO)) FROM updates
UNION ALL SELECT 'quotes', 3, count(*) FROM quotes
UNION ALL SELECT 'scorecard', 4, count(DISTINCT VENUE) FROM updates
"""
