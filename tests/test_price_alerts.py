"""The database stream and the price alerts, against an SQLite file and plain loops."""

import datetime as dt
import random
import sqlite3
import uuid
from contextlib import closing

from pyspark.sql import types as T

from tidemark.session import workspace
from tidemark.sources.database_stream import database_stream
from tidemark.streaming.price_alerts import price_table, stream_price_alerts

START = dt.datetime(2024, 3, 1)
SCHEMA = T.StructType([T.StructField("SEQ", T.LongType()), T.StructField("ID", T.LongType()), T.StructField("PRICE", T.DoubleType()),
                       T.StructField("LAST_UPDATED", T.TimestampType()), T.StructField("INGESTED_AT", T.TimestampType())])


def insert(database, rows):
    with closing(sqlite3.connect(database)) as connection, connection:
        connection.execute(f"CREATE TABLE IF NOT EXISTS ticks ({', '.join(SCHEMA.fieldNames())})")
        connection.executemany("INSERT INTO ticks VALUES (?, ?, ?, ?, ?)", rows)


def stored(minutes):
    """Odd minutes as text and even ones as microseconds, the two forms a timestamp column may take."""
    if minutes is None:
        return None
    at = START + dt.timedelta(minutes=minutes)
    return str(at) if minutes % 2 else int((at - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6


def arrival(minutes):
    return stored(2 * minutes)


def expected(updates, threshold):
    current, seen, alerts = {}, set(), []
    for seq, key, price, updated, _ in sorted(updates, key=lambda u: (u[4], u[0])):
        if seq in seen or updated is None or not price or price <= 0:
            continue
        seen.add(seq)
        before = current.get(key)
        if before and updated < before[0]:
            continue
        if before and abs(price / before[1] - 1) > threshold:
            alerts.append((seq, key, price, before[1]))
        current[key] = updated, price
    return sorted(alerts)


def test_alerts_do_not_depend_on_stops_repeats_or_compaction(spark):
    rng = random.Random(7)
    updates = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 0.0, 1.0, 1.04, 1.2, 2.0]),
                rng.choice([None, *range(max(0, i // 3 - 20), i // 3 + 2)]), i // 3) for i in range(600)]
    folder = workspace(spark, "alert_test")
    database, name = f"{folder}/ticks.db", f"alerts_{uuid.uuid4().hex[:8]}"
    prices = price_table(spark, f"prices_{uuid.uuid4().hex[:8]}", f"{folder}/prices")

    def run():
        stream = database_stream(spark, SCHEMA, "sqlite3", {"database": database}, "ticks", "INGESTED_AT", fetchsize=7)
        stream_price_alerts(stream, prices, name, f"{folder}/alerts", f"{folder}/checkpoint", 0.05, compact_after=2).awaitTermination()

    insert(database, [])
    run()
    for wave in (updates[:30], updates[30:300], updates[300:450], updates[450:]):
        # Every update is delivered twice.
        insert(database, [(s, k, p, stored(u), arrival(a)) for s, k, p, u, a in wave + wave])
        run()
        run()
    got = sorted((r.SEQ, r.ID, r.PRICE, r.previous) for r in spark.table(name).collect())
    assert got == expected(updates, 0.05) and len(got) > 50


def test_a_followed_column_of_text_is_read_in_one_range(spark):
    folder = workspace(spark, "text_stream")
    database, out = f"{folder}/ticks.db", f"{folder}/out"
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        insert(database, [(1, 2, 3.0, f"{day} 00:00:00", f"{day} 00:00:00"), (2, 2, None, None, f"{day} 00:00:00")])
        stream = database_stream(spark, SCHEMA, "sqlite3", {"database": database}, "ticks", "INGESTED_AT")
        stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{folder}/checkpoint").trigger(
            availableNow=True).start().awaitTermination()
    rows = spark.read.parquet(out).selectExpr("SEQ", "PRICE", "string(INGESTED_AT) AS at").orderBy("at", "SEQ").collect()
    assert [tuple(r) for r in rows] == [
        (s, p, f"2024-03-0{d} 00:00:00") for d in (1, 2, 3) for s, p in ((1, 3.0), (2, None))]
