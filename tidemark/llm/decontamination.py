"""Finds passages of benchmark items in documents by winnowed fingerprints.

Of every ``spread`` consecutive ``gram``-word hashes the least is a
fingerprint. Two texts that share ``gram + spread - 1`` words in a row share a
fingerprint in there, so looking up a few fingerprints finds every shared
window; the match is then extended word by word to decide which words it hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize, table
from tidemark.llm.words import WordHasher, Words, runs, word_chunks

#: ASCII letters (folded to lower case), digits and all bytes of other characters form words.
ALPHANUMERIC = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 0
                     for c in range(256))
NEVER = np.iinfo(np.uint64).max


def winnow(grams: np.ndarray, texts: np.ndarray, spread: int) -> np.ndarray:
    """Positions whose hash is the least of some ``spread`` consecutive ones of one text."""
    if len(grams) < spread:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, spread)
    whole = np.flatnonzero(texts[:len(windows)] == texts[spread - 1:spread - 1 + len(windows)])
    chosen = np.zeros(len(grams), bool)
    for start in range(0, len(whole), 1 << 17):
        some = whole[start:start + (1 << 17)]
        chosen[some + windows[some].argmin(axis=1)] = True
    return np.flatnonzero(chosen)


def postings(keys: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (position in ``keys``, position in the sorted ``index``) of equal values."""
    low, high = np.searchsorted(index, keys, "left"), np.searchsorted(index, keys, "right")
    count = high - low
    found = np.repeat(np.arange(len(keys)), count)
    within = np.arange(len(found)) - np.repeat(np.cumsum(count) - count, count)
    return found, low[found] + within


@dataclass
class Passages:
    """Fingerprints of a bounded block of benchmark items, with the words to extend a match over."""

    ids: list[int | None]
    words: Words
    window: int
    gram: int

    def __post_init__(self):
        texts, hashes = self.words.texts, self.words.hashes
        lengths = np.diff(self.words.bounds)
        grams = runs(hashes, self.gram)
        places = winnow(np.where(texts[:len(grams)] == texts[self.gram - 1:], grams, NEVER),
                        texts[:len(grams)], self.window - self.gram + 1) if len(grams) else np.empty(0, np.int64)
        places = places[texts[places] == texts[np.minimum(places + self.gram - 1, len(texts) - 1)]]
        order = np.argsort(grams[places])
        self.places, self.keys = places[order], grams[places][order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.keys >> np.uint64(44)] = True
        self.short = {}
        for size in np.unique(lengths[(lengths > 0) & (lengths < self.window)]).tolist():
            items = np.flatnonzero(lengths == size)
            keys = runs(hashes, size)[self.words.bounds[items]]
            order = np.argsort(keys)
            self.short[size] = items[order], keys[order]

    def hits(self, docs: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and item of every stretch of ``docs`` that holds whole windows."""
        texts, hashes, spans = docs.texts, docs.hashes, []
        grams = runs(hashes, self.gram)
        likely = np.flatnonzero(self.filter[grams >> np.uint64(44)])
        at, entry = postings(grams[likely], self.keys)
        at, place = likely[at], self.places[entry]
        keep = texts[at] == texts[at + self.gram - 1]
        at, place = at[keep], place[keep]
        items = self.words.texts
        reach = self.window - self.gram

        def extended(step: int, start: int) -> np.ndarray:
            length, open_ = np.zeros(len(at), np.int64), np.ones(len(at), bool)
            for i in range(reach):
                d, p = at + start + step * i, place + start + step * i
                inside = (d >= 0) & (d < len(hashes)) & (p >= 0) & (p < len(items))
                d, p = np.where(inside, d, 0), np.where(inside, p, 0)
                open_ &= inside & (texts[d] == texts[at]) & (items[p] == items[place])
                open_ &= hashes[d] == self.words.hashes[p]
                length += open_
            return length

        if len(at):
            before, after = extended(-1, -1), extended(1, self.gram)
            whole = before + self.gram + after >= self.window
            spans.append(((at - before)[whole], (at + self.gram + after)[whole], items[place][whole]))
        for size, (short_items, keys) in self.short.items():
            at, entry = postings(runs(hashes, size), keys)
            keep = texts[at] == texts[at + size - 1]
            spans.append((at[keep], at[keep] + size, short_items[entry[keep]]))
        return tuple(map(np.concatenate, zip(*spans))) if spans else (np.empty(0, np.int64),) * 3


def item_pieces(items: DataFrame, window: int, piece_words: int) -> DataFrame:
    """Items with the long ones cut into pieces, which together have every ``window`` consecutive words of an item."""
    words = F.regexp_extract_all("text", F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"), F.lit(1))
    starts = F.sequence(F.lit(1), F.size("words") - (window - 1), F.lit(piece_words - window + 1))
    pieces = F.transform(starts, lambda start: F.array_join(F.slice("words", start, piece_words), " "))
    # More words than this need at least twice as many characters.
    long = F.length("text") > 2 * piece_words
    cut = items.filter(long).withColumn("words", words).select(
        "id", F.explode(F.when(F.size("words") > piece_words, pieces).otherwise(F.array("text"))).alias("text"))
    return items.filter(~long).unionByName(cut)


def item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deal items into blocks of at most ``block_bytes`` of text, but at least one share of the hashed items."""
    size = F.sum(F.octet_length("text"))
    shares = 16 * (items.agg(size).first()[0] or 0) // block_bytes + 1
    share = F.pmod(F.xxhash64("id", "text"), F.lit(shares))
    blocks, room = [[]], block_bytes
    # One row per share, and a share is about a sixteenth of a block.
    for number, held in items.groupBy(share.alias("share")).agg(size).orderBy("share").collect():
        if held > room and blocks[-1]:
            blocks.append([])
            room = block_bytes
        blocks[-1].append(number)
        room -= held
    return [items.filter(share.isin(numbers)) for numbers in blocks]


def contamination(docs: DataFrame, items: DataFrame, item_id: str = "item_id", id_col: str = "doc_id",
                  text_col: str = "text", window: int = 13, gram: int = 8, block_bytes: int = 32 << 20,
                  piece_words: int = 100_000) -> DataFrame:
    """Which words of each document lie in passages of benchmark items.

    Returns every column of ``docs`` with ``n_words``, ``hits`` (stretches of
    hit words, apart and in order, end exclusive) and ``items`` (ids of the
    items with a passage in the document).

    A passage is any ``window`` consecutive words of an item, or the whole item
    if it has fewer. Items are taken in blocks of about ``block_bytes`` of text,
    long ones in pieces of ``piece_words`` words. Each block is sent to the
    workers, which pass over the documents once per block. The documents are
    written between two passes, so a worker holds one block at a time.

    A null or empty text has no words. Items without words or without an id
    match nothing. Columns of ``docs`` named like a result are replaced.
    """
    named = items.select(F.col(item_id).cast("long").alias("id"), F.col("text")).dropna().distinct()
    rows = docs.drop("n_words", "hits", "items").withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<struct<start:long,end:long>>"),
         "items": F.array().cast("array<long>")})
    context = docs.sparkSession.sparkContext
    for number, part in enumerate(item_blocks(item_pieces(named, window, piece_words), block_bytes)):
        rows = materialize(rows, "decontamination") if number else rows
        block = part.orderBy("id", "text").collect()
        sent = context.broadcast(([r["id"] for r in block], [r["text"] for r in block], window, gram))
        rows = rows.mapInArrow(lambda batches, sent=sent: scan(batches, sent.value, text_col), rows.schema)
    return rows


def scan(batches: Iterator[pa.RecordBatch], sent: tuple, text_col: str) -> Iterator[pa.RecordBatch]:
    """Add the hits of one block of items to those that the rows already carry."""
    ids, texts, window, gram = sent
    hasher = WordHasher(ALPHANUMERIC)
    parts = list(word_chunks(pa.array(texts, pa.string()), hasher, b" "))
    bounds = np.concatenate([[0]] + [np.diff(p.bounds) for p in parts]).cumsum()
    hashes = np.concatenate([p.hashes for p in parts]) if parts else np.empty(0, np.uint64)
    passages = Passages(ids, Words(0, bounds, hashes), window, gram)
    for batch in batches:
        hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
        counts = np.zeros(batch.num_rows, np.int64)
        for words in word_chunks(batch.column(text_col), hasher, b" "):
            counts[words.first_row:words.first_row + len(words.bounds) - 1] = np.diff(words.bounds)
            start, end, item = passages.hits(words)
            text = words.texts[start] if len(start) else start
            for i in np.unique(text):
                row, own, base = words.first_row + int(i), text == i, words.bounds[i]
                old = [(h["start"], h["end"]) for h in hits[row]]
                spans = old + list(zip((start[own] - base).tolist(), (end[own] - base).tolist()))
                hits[row] = merged(spans)
                items[row] = sorted({*items[row], *(ids[k] for k in np.unique(item[own]))})
        columns = {"n_words": pa.array(counts), "hits": pa.array(hits, batch.schema.field("hits").type),
                   "items": pa.array(items, batch.schema.field("items").type)}
        yield pa.RecordBatch.from_arrays([columns.get(n, batch.column(n)) for n in batch.schema.names],
                                         schema=batch.schema)


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(set(spans)):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


N_HIT = "aggregate(hits, 0L, (n, h) -> n + h.end - h.start)"
#: At least a twentieth of the words are hit.
CONTAMINATED = f"{N_HIT} > 0 and 20 * {N_HIT} >= n_words"


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit words and benchmark items of every document, and whether it counts as contaminated."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, table(spark, tables_dir, "benchmark"))
    return found.selectExpr(
        "doc_id", "n_words", f"{N_HIT} as n_hit", "cast(size(items) as long) as n_items",
        "sha2(array_join(array_sort(transform(items, i -> cast(i as string))), ','), 256) as items_sha256",
        f"{CONTAMINATED} as contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words lie in benchmark passages."""
    found = contamination(docs, table(spark, tables_dir, "benchmark"))
    return found.filter(f"not ({CONTAMINATED})").select(docs.columns)
