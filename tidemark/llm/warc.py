"""Writes web pages to WARC archives and reads archives back in parallel.

Every record is a gzip member of its own. An archive can so be read from any
byte on: a task looks for the marks of a gzip header in its range, takes a
place for a record only if it unpacks to a WARC header and ends with the right
checksum, and owns the records that start inside its range.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize, table
from tidemark.session import workspace

MAGIC = b"\x1f\x8b\x08"
GZIP = 31
READ_BYTES = 1 << 14
BREAK = b"\r\n"
RECORD_ID = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def header(lines: list[tuple[str, object]], first: str) -> bytes:
    written = [first] + [f"{name}: {re.sub(r'[\r\n]+', ' ', str(value))}" for name, value in lines if value is not None]
    return "\r\n".join(written).encode() + 2 * BREAK


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the response with the same payload."""
    block = header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    again = refers_to is not None
    block += b"" if again else payload
    named = "" if page_id is None else page_id
    head = header([
        ("WARC-Type", "revisit" if again else "response"), ("WARC-Record-ID", f"<{RECORD_ID}{named}>"), ("WARC-Date", date),
        ("WARC-Target-URI", url), ("WARC-Payload-Digest", "sha1:" + b32encode(sha1(payload).digest()).decode()),
        ("WARC-Profile", REVISIT if again else None), ("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>" if again else None),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))], "WARC/1.1")
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(head + block + 2 * BREAK) + packer.flush()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write an archive per task under ``path``; returns ``(file, size)`` of each.

    Of the records with equal payloads of at least ``least_bytes``, the one
    with the smallest id is the response and the others revisit it; smaller
    payloads are all written in full. A null payload is empty. Rows that repeat
    an id are the same page and written alike; without an id a row is a
    response. No rows give no archive.

    Each attempt of a task writes a file of its own, and only files of finished
    tasks are listed, so a lost executor leaves no half archive in the result.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    firsts = (rows.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1").select("digest", "first"))
    dealt = rows.join(firsts, "digest", "left").select("id", "url", "payload", F.expr("nullif(first, id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(path)
        name, out, size = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(column for column in batch.columns)):
                page_id = page_id.as_py()
                member = record(page_id, url.as_py(), payload.as_py(), None if page_id is None else refers_to.as_py(), date)
                out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(member)
                size += len(member)
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{path}/{name}"]), pa.array([size])], ["file", "size"])

    return materialize(dealt.mapInArrow(write, "file string, size long"), "archives")


def unpack(source: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at ``at`` and where the member ends, or None if there is none."""
    source.seek(at)
    packer, parts, read = zlib.decompressobj(GZIP), [], 0
    try:
        while not packer.eof:
            data = source.read(READ_BYTES)
            if not data:
                return None
            read += len(data)
            parts.append(packer.decompress(data))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), at + read - len(packer.unused_data)


def next_magic(source: io.BufferedReader, at: int, end: int) -> int | None:
    """First place from ``at`` and before ``end`` with the marks of a gzip header."""
    while at < end:
        source.seek(at)
        data = source.read(min(1 << 20, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found >= 0:
            return at + found
        at += 1 << 20
    return None


def records(source: io.BufferedReader, start: int, end: int) -> Iterator[bytes]:
    """All records whose member starts from ``start`` and before ``end``."""
    at = next_magic(source, start, end)
    while at is not None:
        found = unpack(source, at)
        if found:
            yield found[0]
        at = next_magic(source, found[1] if found else at + 1, end)


def fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def page_number(record_id: str | None) -> int | None:
    digits = re.fullmatch(f"<{RECORD_ID}(-?[0-9]+)>", record_id or "")
    return int(digits[1]) if digits else None


PAGE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(archives: DataFrame, split_bytes: int = 64 << 20, with_payload: bool = False, most_tasks: int = 20_000) -> DataFrame:
    """Pages in the archives of a table ``(file, size)``, read in ranges of ``split_bytes``, each by a task of its own.

    Beyond ``most_tasks`` ranges a task reads several.

    Size and digest are those of the full payload, counted anew for responses
    and as recorded for revisits. A range needs no record to start in it; bytes
    that belong to no record are skipped.
    """
    ranges = archives.select("file", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L), {split_bytes}L)")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(column.to_pylist() for column in batch.columns)):
                store, place = FileSystem.from_uri(file)
                rows = []
                with io.BufferedReader(store.open_input_file(place), 1 << 18) as source:
                    for found in records(source, start, start + split_bytes):
                        rows.append(parsed(found)[:6 + with_payload])
                        if len(rows) == 1000:
                            yield batch_of(rows)
                            rows = []
                yield batch_of(rows)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()][:6 + with_payload]
    names = [column.split()[0] for column in PAGE.split(", ")] + ["payload"] * with_payload

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)], names)

    # A number keeps Spark from merging the ranges, whose rows are tiny, into few tasks.
    tasks = min(ranges.count(), most_tasks) or 1
    return ranges.repartition(tasks).mapInArrow(read, PAGE + ", payload binary" * with_payload)


def parsed(found: bytes) -> tuple:
    head, _, rest = found.partition(2 * BREAK)
    warc = fields(head)
    http_head, _, payload = rest[:int(warc["content-length"])].partition(2 * BREAK)
    digest, size = warc["warc-payload-digest"].removeprefix("sha1:"), int(fields(http_head)["content-length"])
    if warc["warc-type"] == "response":
        digest, size = b32encode(sha1(payload).digest()).decode(), len(payload)
    return (page_number(warc["warc-record-id"]), warc.get("warc-target-uri"), size, digest, warc["warc-type"],
            page_number(warc.get("warc-refers-to")), payload)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read from the archives what is recorded of each."""
    archives = write_archives(table(spark, tables_dir, "pages"), workspace(spark, "warc"))
    return read_archives(archives).drop("url")
