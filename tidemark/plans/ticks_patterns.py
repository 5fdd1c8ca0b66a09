"""Patterns in the tick feed over time: silences of an entry, venues that quote
out of line, instruments that move together, and daily bars that late updates changed.

A busy entry or symbol can hold a large share of all updates, so its updates
are never ordered in one task. Each job cuts them by hour or date, orders the
rows inside a cut, and carries a short summary from one cut to the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.functions.columns import MICROS_PER_DAY, clean_symbol, utc_date
from tidemark.operators.keyed import distinct_rows
from tidemark.sources.tables import read_instruments, read_ticks

MICROS_PER_HOUR = MICROS_PER_DAY // 24


def _micros_between(start: str, end: str) -> Column:
    return F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))


# ---------------------------------------------------------------- silent periods
def silent_periods(ticks: DataFrame) -> DataFrame:
    """Periods of over 24 hours in which an entry sent nothing, and the updates from them that came late.

    Two arrivals that far apart lie on different dates, so the first and last
    arrival of each date are enough to find every silence. An update counts as
    recovered if its event time lies inside the silence and it arrived more
    than an hour after that.
    """
    dates = ticks.groupBy("ID", utc_date("INGESTED_AT").alias("date")).agg(
        F.min("INGESTED_AT").alias("first"), F.max("INGESTED_AT").alias("last"))
    following = F.lead("first").over(Window.partitionBy("ID").orderBy("date"))
    silences = dates.select("ID", F.col("last").alias("silent_from"), following.alias("silent_to")).where(
        _micros_between("silent_from", "silent_to") > MICROS_PER_DAY)
    late = distinct_rows(ticks.where(_micros_between("LAST_UPDATED", "INGESTED_AT") > MICROS_PER_HOUR).select(
        "ID", "SEQ", "LAST_UPDATED", utc_date("LAST_UPDATED").alias("date")))
    by_date = silences.withColumn("date", F.explode(F.sequence(utc_date("silent_from"), utc_date("silent_to"))))
    inside = (F.col("LAST_UPDATED") > F.col("silent_from")) & (F.col("LAST_UPDATED") < F.col("silent_to"))
    recovered = late.join(by_date, ["ID", "date"]).where(inside).groupBy("ID", "silent_from").agg(
        F.count(F.lit(1)).alias("recovered"))
    return silences.join(recovered, ["ID", "silent_from"], "left").select(
        "ID", "silent_from", "silent_to", F.coalesce("recovered", F.lit(0)).cast("long").alias("recovered"))


def silent_periods_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silent_periods(read_ticks(spark, tables_dir))


SILENT_PERIODS_SQL = """
WITH arrivals AS (SELECT DISTINCT ID, INGESTED_AT FROM crypto_ticks),
gaps AS (SELECT ID, INGESTED_AT AS silent_from,
                lead(INGESTED_AT) OVER (PARTITION BY ID ORDER BY INGESTED_AT) AS silent_to FROM arrivals),
silences AS (SELECT * FROM gaps WHERE epoch_us(silent_to) - epoch_us(silent_from) > 86400000000),
late AS (SELECT DISTINCT ID, SEQ, LAST_UPDATED FROM crypto_ticks
         WHERE epoch_us(INGESTED_AT) - epoch_us(LAST_UPDATED) > 3600000000)
SELECT s.ID, silent_from, silent_to, count(l.SEQ) AS recovered
FROM silences s LEFT JOIN late l ON l.ID = s.ID AND l.LAST_UPDATED > silent_from AND l.LAST_UPDATED < silent_to
GROUP BY s.ID, silent_from, silent_to
"""


# ---------------------------------------------------------------- venue deviation
def _from_other_venue(last: Column, other: Column, venue: Column) -> Column:
    """The last quote of any venue but ``venue``, given the last quote and the last one of another venue than that."""
    return F.when(last["VENUE"] != venue, last).otherwise(other)


def _with_other(quotes: DataFrame, *group: str) -> DataFrame:
    """Add ``other``: the last quote before each one, within its group, that is from another venue."""
    order = Window.partitionBy(*group).orderBy("quote")
    before = F.lag("quote").over(order)
    changed = quotes.withColumn("changed", F.when(before["VENUE"] != F.col("quote")["VENUE"], before))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changed.withColumn("other", F.last("changed", ignorenulls=True).over(so_far)).drop("changed")


def venue_deviation(ticks: DataFrame, task_rows: int = 500_000) -> DataFrame:
    """How far each venue's prices lie from the last price that another venue showed for the symbol.

    Quotes are ordered within each hour of a symbol. What an hour needs to
    know of earlier ones is the last quote and the last one from another venue.
    The hours are dealt to so many tasks that each orders about ``task_rows``.
    """
    priced = ticks.where(F.col("SYMBOL").isNotNull() & F.col("LAST_UPDATED").isNotNull() & (F.col("PRICE") > 0))
    hour = F.floor(F.unix_micros("LAST_UPDATED") / MICROS_PER_HOUR)
    tasks = max(int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions")), ticks.count() // task_rows + 1)
    quotes = distinct_rows(priced.select(clean_symbol("SYMBOL").alias("symbol"), hour.alias("hour"),
                                         F.struct("LAST_UPDATED", "SEQ", "VENUE", "PRICE").alias("quote"))
                           .repartition(tasks, "symbol", "hour"))
    closing = quotes.groupBy("symbol", "hour", F.col("quote.VENUE").alias("venue")).agg(F.max("quote").alias("quote"))
    ends = _with_other(closing, "symbol").groupBy("symbol", "hour").agg(F.max(F.struct("quote", "other")).alias("end"))
    carried = ends.select("symbol", "hour", F.lag("end").over(Window.partitionBy("symbol").orderBy("hour")).alias("carried"))

    venue = F.col("quote.VENUE")
    known = _with_other(quotes.join(carried, ["symbol", "hour"]), "symbol", "hour").withColumn(
        "other", F.coalesce("other", _from_other_venue(F.col("carried.quote"), F.col("carried.other"), venue)))
    earlier = (Window.partitionBy("symbol", "hour").orderBy(F.unix_micros(F.col("quote.LAST_UPDATED")))
               .rangeBetween(Window.unboundedPreceding, -1))
    met = known.withColumn("met", F.coalesce(F.max(F.struct("quote", "other")).over(earlier), F.col("carried")))
    reference = _from_other_venue(F.col("met.quote"), F.col("met.other"), venue)
    compared = met.select("symbol", venue.alias("VENUE"), (F.col("quote.PRICE") / reference["PRICE"] - 1).alias("deviation"))
    return compared.where(F.col("deviation").isNotNull()).groupBy("symbol", "VENUE").agg(
        F.count(F.lit(1)).alias("compared"), F.avg("deviation").alias("mean_deviation"),
        F.max(F.abs("deviation")).alias("max_deviation"))


def venue_deviation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return venue_deviation(read_ticks(spark, tables_dir))


VENUE_DEVIATION_SQL = """
WITH u AS (SELECT DISTINCT SEQ, upper(trim(SYMBOL)) AS symbol, VENUE, PRICE, LAST_UPDATED FROM crypto_ticks
           WHERE SYMBOL IS NOT NULL AND LAST_UPDATED IS NOT NULL AND PRICE > 0),
pairs AS (SELECT a.SEQ, a.symbol, a.VENUE, a.PRICE,
                 arg_max(b.PRICE, {'at': b.LAST_UPDATED, 'seq': b.SEQ}) AS reference
          FROM u a JOIN u b ON a.symbol = b.symbol AND a.VENUE <> b.VENUE AND b.LAST_UPDATED < a.LAST_UPDATED
          GROUP BY a.SEQ, a.symbol, a.VENUE, a.PRICE)
SELECT symbol, VENUE, count(*) AS compared, avg(PRICE / reference - 1) AS mean_deviation,
       max(abs(PRICE / reference - 1)) AS max_deviation
FROM pairs GROUP BY symbol, VENUE
"""


# ---------------------------------------------------------------- return correlation
def daily_returns(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Change of each symbol's closing price from date to date; a renamed symbol goes on under its new name.

    A date without updates keeps the close before it, up to the last date of the table.
    """
    priced = ticks.where(F.col("SYMBOL").isNotNull() & F.col("LAST_UPDATED").isNotNull() & (F.col("PRICE") > 0))
    closes = priced.groupBy(clean_symbol("SYMBOL").alias("symbol"), utc_date("LAST_UPDATED").alias("date")).agg(
        F.max(F.struct("LAST_UPDATED", "SEQ", "PRICE")).alias("close"))
    named = (closes.join(instruments.select("symbol", "renamed_to"), "symbol", "left")
             .groupBy(F.coalesce("renamed_to", "symbol").alias("symbol"), "date").agg(F.max("close")["PRICE"].alias("close")))
    last = closes.agg(F.max("date")).first()[0]
    calendar = named.groupBy("symbol").agg(F.min("date").alias("first")).select(
        "symbol", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("date"))
    by_date = Window.partitionBy("symbol").orderBy("date")
    filled = calendar.join(named, ["symbol", "date"], "left").withColumn("close", F.last("close", ignorenulls=True).over(by_date))
    change = F.col("close") / F.lag("close").over(by_date) - 1
    return filled.select("symbol", "date", change.alias("return")).where(F.col("return").isNotNull())


def return_correlation(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Pearson correlation of daily returns for every two symbols with two or more dates in common.

    The result has a row per pair of symbols, whose number the list of
    instruments bounds, not the number of updates. Null if either symbol's
    returns on the common dates are all equal.
    """
    returns = daily_returns(ticks, instruments)
    a = returns.select("date", F.col("symbol").alias("symbol_a"), F.col("return").alias("a"))
    b = returns.select("date", F.col("symbol").alias("symbol_b"), F.col("return").alias("b"))
    both = a.join(b, "date").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("a", "b").alias("together"),
        (F.stddev_pop("a") * F.stddev_pop("b")).alias("apart"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("moves"))
    correlation = F.when(F.col("moves"), F.col("together") / F.nullif(F.col("apart"), F.lit(0.0)))
    return both.where("days >= 2").select("symbol_a", "symbol_b", "days", correlation.alias("correlation"))


def return_correlation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_correlation(read_ticks(spark, tables_dir), read_instruments(spark, tables_dir))


RETURN_CORRELATION_SQL = """
WITH u AS (SELECT coalesce(i.renamed_to, upper(trim(t.SYMBOL))) AS symbol, PRICE, LAST_UPDATED, SEQ,
                  CAST(timezone('UTC', LAST_UPDATED) AS DATE) AS date
           FROM crypto_ticks t LEFT JOIN instruments i ON i.symbol = upper(trim(t.SYMBOL))
           WHERE t.SYMBOL IS NOT NULL AND LAST_UPDATED IS NOT NULL AND PRICE > 0),
closes AS (SELECT symbol, date, first(PRICE ORDER BY LAST_UPDATED DESC, SEQ DESC) AS close FROM u GROUP BY symbol, date),
calendar AS (SELECT symbol, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP),
                    CAST((SELECT max(date) FROM u) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
             FROM closes GROUP BY symbol),
filled AS (SELECT c.symbol, c.date, (SELECT first(k.close ORDER BY k.date DESC) FROM closes k
                                     WHERE k.symbol = c.symbol AND k.date <= c.date) AS close FROM calendar c),
changes AS (SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r FROM filled),
r AS (SELECT * FROM changes WHERE r IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- restated bars
def restated_bars(ticks: DataFrame, first_day: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Daily price bars that a batch created or changed after their day was over, as they were from then on.

    Batch 1 arrives on ``first_day`` and each later one a day after the one
    before. A batch is reduced to its own bar of each date first, so a bar's
    history is one row per batch that touched it.
    """
    priced = ticks.where(F.col("SYMBOL").isNotNull() & F.col("LAST_UPDATED").isNotNull() & (F.col("PRICE") > 0))
    update = F.struct("LAST_UPDATED", "SEQ", "PRICE")
    added = priced.groupBy(clean_symbol("SYMBOL").alias("symbol"), utc_date("LAST_UPDATED").alias("trade_date"), "BATCH_NO").agg(
        F.min(update).alias("open"), F.max("PRICE").alias("high"), F.min("PRICE").alias("low"), F.max(update).alias("close"))
    batches = Window.partitionBy("symbol", "trade_date").orderBy("BATCH_NO")
    so_far = batches.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = added.select(
        "symbol", "trade_date", "BATCH_NO",
        F.struct(F.min("open").over(so_far)["PRICE"].alias("open"), F.max("high").over(so_far).alias("high"),
                 F.min("low").over(so_far).alias("low"), F.max("close").over(so_far)["PRICE"].alias("close")).alias("bar"))
    arrived = F.date_add(F.lit(first_day), (F.col("BATCH_NO") - 1).cast("int"))
    compared = bars.withColumn("before", F.lag("bar").over(batches))
    return compared.where((arrived > F.col("trade_date")) & ~F.col("bar").eqNullSafe(F.col("before"))).select(
        "symbol", "trade_date", "BATCH_NO", "bar.*", F.col("before.close").alias("previous_close"))


def restated_bars_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restated_bars(read_ticks(spark, tables_dir))


# Every bar is worked out anew after each batch that touches it.
RESTATED_BARS_SQL = """
WITH updates AS (SELECT DISTINCT upper(trim(SYMBOL)) AS symbol, CAST(timezone('UTC', LAST_UPDATED) AS DATE) AS trade_date,
                        BATCH_NO, LAST_UPDATED, SEQ, PRICE
                 FROM crypto_ticks WHERE SYMBOL IS NOT NULL AND LAST_UPDATED IS NOT NULL AND PRICE > 0),
touched AS (SELECT DISTINCT symbol, trade_date, BATCH_NO FROM updates),
bars AS (SELECT t.symbol, t.trade_date, t.BATCH_NO, max(u.PRICE) AS high, min(u.PRICE) AS low,
                min({'t': u.LAST_UPDATED, 's': u.SEQ, 'p': u.PRICE}).p AS open,
                max({'t': u.LAST_UPDATED, 's': u.SEQ, 'p': u.PRICE}).p AS close
         FROM touched t JOIN updates u ON u.symbol = t.symbol AND u.trade_date = t.trade_date AND u.BATCH_NO <= t.BATCH_NO
         GROUP BY ALL),
compared AS (SELECT *, lag({'o': open, 'h': high, 'l': low, 'c': close}) OVER (
                         PARTITION BY symbol, trade_date ORDER BY BATCH_NO) AS before FROM bars)
SELECT symbol, trade_date, BATCH_NO, open, high, low, close, before.c AS previous_close
FROM compared
WHERE DATE '2024-03-01' + CAST(BATCH_NO - 1 AS INTEGER) > trade_date
  AND {'o': open, 'h': high, 'l': low, 'c': close} IS DISTINCT FROM before
"""
