"""Streaming upserts and landing: restarts, replays and refused checkpoints."""

import datetime as dt

import pytest

from tidemark.operators.keyed import latest_per_key
from tidemark.operators.mor import MergeOnReadTable
from tidemark.spec import TableSpec
from tidemark.streaming import landing as streams
from tidemark.streaming.keyed_stream import CheckpointMismatch

SCHEMA = "ID bigint, PRICE double, LAST_UPDATED timestamp, BATCH_NO bigint, SEQ bigint"
ORDER = ("LAST_UPDATED", "BATCH_NO", "SEQ")


def t(m):
    return dt.datetime(2024, 3, 1, 10, m)


# Made-up tick updates: a late row (SEQ 4), an event-time tie (SEQ 5, 6) and a null event time (SEQ 7).
WAVES = [
    [(1, 10.0, t(1), 1, 1), (2, 20.0, t(2), 1, 2), (1, 11.0, t(3), 1, 3)],
    [(1, 9.0, t(0), 2, 4), (2, 21.0, t(5), 2, 5), (2, 22.0, t(5), 2, 6)],
    [(3, 30.0, None, 3, 7), (3, 31.0, t(9), 3, 8), (1, 12.0, t(3), 3, 9)],
]


def table_for(spark, tmp_path, name):
    spec = TableSpec(name=name, path=str(tmp_path / "table"), key="ID", ordering=ORDER)
    table = MergeOnReadTable(spark, spec)
    table.create(spark.createDataFrame([], SCHEMA).schema)
    return table


def seqs(df):
    return sorted(r.SEQ for r in df.select("SEQ").collect())


def test_stream_upsert_survives_restarts_and_equals_batch(spark, tmp_path):
    table = table_for(spark, tmp_path, "stream_t1")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    everything = []
    for wave in WAVES:
        everything += wave
        spark.createDataFrame(wave, SCHEMA).write.mode("append").parquet(landing)
        streams.stream_upsert_ticks(spark, landing, table, schema, ckpt, files_per_trigger=1)
    expected = latest_per_key(spark.createDataFrame(everything, SCHEMA), ["ID"], ORDER)
    assert seqs(spark.table(table.rt_name)) == seqs(expected) == [6, 8, 9]
    commits = table.commits()
    # nothing new: a restart is a no-op
    streams.stream_upsert_ticks(spark, landing, table, schema, ckpt, files_per_trigger=1)
    assert table.commits() == commits


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    table = table_for(spark, tmp_path, "stream_t2")
    batch = spark.createDataFrame(WAVES[0], SCHEMA)
    table.record(batch, commit=1)
    before = sorted(tuple(r) for r in table.changes().collect())
    table.record(batch, commit=1)
    assert sorted(tuple(r) for r in table.changes().collect()) == before


def test_fresh_checkpoint_is_refused_on_a_filled_table(spark, tmp_path):
    table = table_for(spark, tmp_path, "stream_t3")
    landing = str(tmp_path / "landing")
    schema = spark.createDataFrame([], SCHEMA).schema
    spark.createDataFrame(WAVES[0], SCHEMA).write.parquet(landing)
    streams.stream_upsert_ticks(spark, landing, table, schema, str(tmp_path / "ckpt1"))
    with pytest.raises(CheckpointMismatch):
        streams.stream_upsert_ticks(spark, landing, table, schema, str(tmp_path / "ckpt2"))


def test_null_id_fails_the_stream(spark, tmp_path):
    table = table_for(spark, tmp_path, "stream_t4")
    landing = str(tmp_path / "landing")
    schema = spark.createDataFrame([], SCHEMA).schema
    spark.createDataFrame([(None, 1.0, t(1), 1, 1)], SCHEMA).write.parquet(landing)
    with pytest.raises(Exception, match="null ID"):
        streams.stream_upsert_ticks(spark, landing, table, schema, str(tmp_path / "ckpt"))


def test_post_landing_is_exactly_once_across_restarts(spark, tmp_path):
    # Made-up landed files for the test: one with a truncated line, one array.
    files = [
        (1, "landing/a.jsonl", dt.datetime(2024, 3, 1), "json_lines", '{"id": 1, "title": "a"}\n{"id": 2, "ti\n'),
        (2, "landing/b.json", dt.datetime(2024, 3, 2), "json_array", '[{"id": 3}, {"id": null, "userId": 5}]'),
        (3, "landing/c.jsonl", dt.datetime(2024, 3, 3), "json_lines", '{"id": 1, "title": "again"}\n'),
    ]
    schema = "file_id bigint, path string, landed_at timestamp, format string, content string"
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "raw"), str(tmp_path / "ckpt")
    for f in files[:2]:
        spark.createDataFrame([f], schema).write.mode("append").parquet(landing)
    streams.stream_ingest_posts(spark, landing, "landed_posts", target, ckpt, files_per_trigger=1)
    spark.createDataFrame([files[2]], schema).write.mode("append").parquet(landing)
    streams.stream_ingest_posts(spark, landing, "landed_posts", target, ckpt, files_per_trigger=1)
    streams.stream_ingest_posts(spark, landing, "landed_posts", target, ckpt, files_per_trigger=1)
    got = sorted((r.file_id, r.position, r.id) for r in spark.table("landed_posts").collect())
    assert got == [(1, 1, 1), (2, 1, 3), (2, 2, None), (3, 1, 1)]


def test_raw_json_landing_takes_each_file_once(spark, tmp_path):
    import json

    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType())])
    raw, out, ckpt = tmp_path / "raw", str(tmp_path / "out"), str(tmp_path / "ckpt")
    raw.mkdir()
    # Made-up landed files for the test.
    (raw / "a.json").write_text(json.dumps({"id": 1, "title": "a"}) + "\n" + json.dumps({"id": 2, "title": "b"}) + "\n")
    streams.stream_ingest_json(spark, str(raw), schema, out, ckpt)
    (raw / "b.json").write_text(json.dumps({"id": 3, "title": "c"}) + "\n")
    streams.stream_ingest_json(spark, str(raw), schema, out, ckpt)
    streams.stream_ingest_json(spark, str(raw), schema, out, ckpt)
    assert sorted((r.id, r.title) for r in spark.read.parquet(out).collect()) == [(1, "a"), (2, "b"), (3, "c")]
