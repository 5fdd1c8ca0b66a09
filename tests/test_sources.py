"""Sources and sinks: JSON readers, Parquet writes, and JDBC round trips."""

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F
from tidemark.sources import files as fs
from tidemark.sources.post_files import DECLARED_POST_SCHEMA, landed_records, parse_records

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


# Made-up posts for the test, including a null id and a duplicate id.
POSTS = [
    {"userId": 1, "id": 10, "title": "a", "body": "x"},
    {"userId": 2, "id": None, "title": "b", "body": "y"},
    {"userId": 3, "id": 10, "title": "c", "body": "z"},
    {"userId": 4, "id": 3000000000, "title": "big", "body": "w"},
]


def test_json_readers(spark, tmp_path):
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "a.json").write_text("\n".join(json.dumps(p) for p in POSTS) + "\n")
    inferred = fs.json_scan_inferred(spark, str(lines))
    assert dict(inferred.dtypes)["id"] == "bigint"
    assert inferred.count() == 4
    pretty = tmp_path / "pretty"
    pretty.mkdir()
    (pretty / "a.json").write_text(json.dumps(POSTS, indent=2))
    typed = fs.json_scan_typed(spark, str(pretty), DECLARED_POST_SCHEMA)
    rows = [tuple(r) for r in typed.collect()]
    assert rows == [(1, 10, "a", "x"), (2, None, "b", "y"), (3, 10, "c", "z"), (4, None, "big", "w")]


def test_landed_records_split_lines_and_arrays(spark):
    content_lines = '{"id": 1}\n\n  \n{"id": 2, "title": "t"}\n{"id": 3, "ti\n'
    content_array = json.dumps([{"id": 4}, {"id": 5, "userId": 99999999999}], indent=2)
    files = spark.createDataFrame(
        [(1, "p1", dt.datetime(2024, 3, 1), "json_lines", content_lines),
         (2, "p2", dt.datetime(2024, 3, 2), "json_array", content_array)],
        "file_id bigint, path string, landed_at timestamp, format string, content string",
    )
    recs = parse_records(landed_records(files), DECLARED_POST_SCHEMA).orderBy("file_id", "position").collect()
    assert [(r.file_id, r.position, r.id, r.malformed) for r in recs] == [
        (1, 1, 1, False), (1, 4, 2, False), (1, 5, None, True), (2, 1, 4, False), (2, 2, 5, False)
    ]
    assert recs[-1].userId is None


def test_partitioned_write_replaces_only_written_partitions(spark, tmp_path):
    path = str(tmp_path / "p")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, part string")
    fs.partitioned_write(df, path, "part")
    fs.partitioned_write(spark.createDataFrame([(3, "a")], "v int, part string"), path, "part")
    got = sorted((r.v, r.part) for r in spark.read.parquet(path).collect())
    assert got == [(2, "b"), (3, "a")]


def test_write_parallelism_sets_files(spark, tmp_path):
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    assert fs.write_parallelism(df, 2, "k").rdd.getNumPartitions() == 2


def test_post_loads_from_json_files(spark, tmp_path):
    from tidemark.plans import posts

    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "a.json").write_text("\n".join(json.dumps(p) for p in POSTS) + "\n")
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    cow = posts.upsert_posts_from_json(spark, str(lines), "json_cow", str(tmp_path / "cow"), at=at)
    got = sorted((r.id, r.title) for r in cow.collect())
    # id 10 appears twice; the tiebreak keeps the greater title
    assert got == [(10, "c"), (3000000000, "big")]
    assert {r.partition_col for r in cow.collect()} == {"default_partition"}
    pretty = tmp_path / "pretty"
    pretty.mkdir()
    (pretty / "a.json").write_text(json.dumps(POSTS, indent=2))
    ins = posts.insert_posts_from_json(spark, str(pretty), "json_ins", str(tmp_path / "ins"), at=at)
    assert sorted((r.id, r.title) for r in ins.collect() if r.id is not None) == [(10, "a"), (10, "c")]
    assert ins.count() == 4 and dict(ins.dtypes)["ingest_time"] == "timestamp"


def test_a_large_insert_is_written_in_turns(spark, tmp_path):
    rows, path = spark.range(1000, numPartitions=4), f"{tmp_path}/rows"
    fs.write_in_turns(rows, path, 2, "id", turn_bytes=1, file_records=100)
    written = spark.read.parquet(path)
    assert sorted(r.id for r in written.collect()) == list(range(1000))
    assert max(r["count"] for r in written.groupBy(F.input_file_name()).count().collect()) <= 100
    assert [p.name for p in tmp_path.iterdir()] == ["rows"]
