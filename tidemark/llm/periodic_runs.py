"""Finds stretches of words that repeat with a period, and collapses each to its first period.

Generated loops, repeated menus and stuttering transcripts say the same few
words again and again. Such a run of period ``q`` shows as two suffixes of the
text that start ``q`` words apart and share more than ``q`` words. Suffixes
that share many words are united first, as Kruskal's algorithm does with the
edges of a tree. Each class keeps its positions in order, and two positions
that become neighbours in a class no further apart than the words they share
are the seed of a run. So every run is found once, with its smallest period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def group_starts(new: np.ndarray) -> np.ndarray:
    """For each place in a sorted array, the place where its group starts; ``new`` marks the first of each."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def shared_suffixes(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share ``least`` words or more: both positions and the number of words.

    The last id, and any that ends a text, must be unique. Suffixes are ranked
    by their first 1, 2, 4, ... words, and only those that are still tied are
    ranked again. The ranks of all lengths tell afterwards how much two share.
    """
    at = np.argsort(ids, kind="stable")
    start = group_starts(np.append(True, ids[at][1:] != ids[at][:-1]))
    rank = np.empty(len(ids), np.int64)
    rank[at] = start
    ranks, candidates = [], at[:0]
    while True:
        tied = start[1:] == start[:-1]
        at = at[np.append(tied, False) | np.append(False, tied)]
        if not len(at):
            break
        ranks.append(rank.astype(np.int32))
        width = 1 << len(ranks) - 1
        if width <= least:
            candidates = at
        first, then = rank[at], rank[at + width]
        order = np.lexsort((then, first))
        at, first, then = at[order], first[order], then[order]
        group = np.append(True, first[1:] != first[:-1])
        start = group_starts(group | np.append(True, then[1:] != then[:-1]))
        rank[at] = first + start - group_starts(group)
    candidates = candidates[np.argsort(rank[candidates])]
    left, right = candidates[:-1], candidates[1:]
    shared = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        shared += (ranks[level][left + shared] == ranks[level][right + shared]) * np.int64(1 << level)
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(start, distance, shared)`` of positions that become neighbours no further apart than the words they share."""
    classes: dict[int, list[int]] = {}
    order = np.argsort(-shared, kind="stable")
    for a, b, common in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()):
        few, many = sorted((classes.get(a) or [a], classes.get(b) or [b]), key=len)
        for i, place in enumerate(few):
            near = bisect(many, place)
            before, after = many[near - 1] if near else -inf, many[near] if near < len(many) else inf
            if place - before <= common and (not i or few[i - 1] < before):
                yield before, place - before, common
            if after - place <= common and (i + 1 == len(few) or after < few[i + 1]):
                yield place, after - place, common
        for place in few:
            insort(many, place)
            classes[place] = many
        classes[a] = classes[b] = many


def find_runs(texts: list[list[bytes]], min_length: int, min_periods: int) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs in each list of words, by start and period."""
    # A run of period q holds two suffixes, q apart, that share all of its words but q.
    least = min(max(min_length - q, (min_periods - 1) * q) for q in range(1, min_length + 1))
    ids, starts = [0], []
    for words in texts:
        starts.append(len(ids))
        first: dict[bytes, int] = {}
        ids += map(first.setdefault, words, range(len(ids), len(ids) + len(words)))
        ids.append(len(ids))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    whole = np.array(ids, np.int64)
    for start, period, shared in seeds(*shared_suffixes(whole, least)):
        if ids[start - 1] != ids[start - 1 + period] and period + shared >= max(min_length, min_periods * period):
            text = bisect(starts, start) - 1
            found[text].append((start - starts[text], period + shared, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words but for those that a run repeats, joined by single spaces."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` per document.

    ``runs`` lists ``(start, length, period)`` in words, by start and period,
    for every stretch of at least ``min_length`` words and ``min_periods``
    periods that no neighbouring word extends. ``collapsed`` is the text with
    only the first period of each run, its words joined by single spaces.

    Words are divided by ASCII white space and compared as bytes, so a text need
    not be valid UTF-8. A null or empty text has no runs and an empty
    ``collapsed``. Rows that repeat an id each get a row; other columns are left
    out. A text is held whole by the task that reads it.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, size = 0, [], 0
            for i, text in enumerate(batch.column(1), 1):
                raw = text.as_py() or b""
                held.append(raw.split())
                size += len(raw)
                if size >= CHUNK_BYTES or i == batch.num_rows:
                    runs = find_runs(held, min_length, min_periods)
                    kept = pa.array([collapsed(*pair) for pair in zip(held, runs)], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(held)), pa.array(runs, pa.list_(RUN)), kept],
                                                     ["id", "runs", "collapsed"])
                    first, held, size = i, [], 0

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(
        found, "id long, runs array<struct<start long, length long, period long>>, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    longest = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, run) ->
        if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    rows = collapse_runs(docs).withColumn("most", longest)
    return rows.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.expr(r"sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), ''), 256)").alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
