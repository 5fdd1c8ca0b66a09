"""Scores texts by a bigram language model whose counts live in a log-frequency Bloom filter.

An n-gram seen ``c`` times is put into the filter once for each level from 1 to
``1 + log(c)``. To read a count back, levels are probed upwards until one is
missing. N-grams are counted and merged in shards. The filter grows with their
number, so that its error does not; workers get it as files, each with a block
of shards, and hold one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import whole_groups
from tidemark.llm.storage import materialize, table
from tidemark.llm.words import ODD, WordHasher, Words, scramble, word_chunks

#: Everything but blanks forms words; ASCII capitals are folded. Zero separates words, so a zero byte becomes 255, which UTF-8 lacks.
NOT_BLANK = bytes(0 if c in b" \t\n\x0b\x0c\r" else 255 if c == 0 else c + 32 if 65 <= c <= 90 else c for c in range(256))
END = np.uint64(0x5851F42D4C957F2D)
BASE, PROBES = 2.0, 4
#: Fewest leading bits of a key that name its shard.
LEAST_SHARD_BITS = 8
FLUSH_TOKENS = 2_000_000


def token_sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text with an end behind them, and the text that each token is from."""
    texts = len(words.bounds) - 1
    tokens = np.full(len(words.hashes) + texts, END)
    tokens[np.arange(len(words.hashes)) + words.texts] = words.hashes
    return tokens, np.repeat(np.arange(texts), np.diff(words.bounds) + 1)


def bigrams(tokens: np.ndarray) -> np.ndarray:
    """Each token joined to the one before; the end of a text comes before the first token of the next."""
    return scramble(np.concatenate([[END], tokens[:-1]]) * np.uint64(ODD) + tokens)


class CountFilter:
    """The log-frequency Bloom filter, in shards by the leading bits of a key.

    Its files hold some shards each. As many as fit ``block_bytes``, but at
    least one, are in memory at a time.
    """

    def __init__(self, files: list[str], shard_bits: int, shard_size: int, block_bytes: int):
        self.shards, self.shift = 1 << shard_bits, np.uint64(64 - shard_bits)
        self.shard_size, self.loaded = np.uint64(shard_size), None
        self.blocks, room = [], 0
        for name in files:
            count = pq.read_metadata(SparkFiles.get(name)).num_rows
            room -= count * shard_size // 8
            if room < 0:
                self.blocks.append([])
                room = block_bytes - count * shard_size // 8
            if count:
                self.blocks[-1].append((name, count))

    def load(self, block: list[tuple[str, int]]) -> None:
        """Hold the shards of a block instead of those held before; ``rows`` tells where each is, or -1."""
        if block is not self.loaded:
            self.bits, at = None, 0
            self.rows = np.full(self.shards, -1)
            bits = np.empty((sum(count for _, count in block), int(self.shard_size) // 8), np.uint8)
            for name, _ in block:
                # Read a few rows at a time, so that the block is in memory only once.
                for batch in pq.ParquetFile(SparkFiles.get(name), buffer_size=1 << 20).iter_batches(batch_size=4):
                    for shard, own in zip(*(column.to_pylist() for column in batch.columns)):
                        self.rows[shard], bits[at] = at, np.frombuffer(own, np.uint8)
                        at += 1
            self.bits, self.loaded = bits.ravel(), block

    @staticmethod
    def levels(counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(np.log(counts) / np.log(BASE)).astype(np.int64)

    @staticmethod
    def places(keys: np.ndarray, level: int, size: np.uint64) -> Iterator[np.ndarray]:
        """Bits of the keys at a level, within their shard."""
        mixed = scramble(keys + np.uint64(level * ODD % (1 << 64)))
        first, step = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
        for i in range(PROBES):
            yield (first + np.uint64(i) * step) % size

    @classmethod
    def shard(cls, keys: np.ndarray, levels: np.ndarray, size: int) -> bytes:
        """The bits of one shard, for all of its keys."""
        bits = np.zeros(size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in cls.places(keys[levels >= level], level, np.uint64(size)):
                bits[place] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def find_levels(self, asked: list[np.ndarray]) -> list[np.ndarray]:
        """Level of every key in each array, 0 for a key that was never put in; every block is loaded once for all of them."""
        found = [np.zeros(len(keys), np.uint8) for keys in asked]
        for block in self.blocks:
            self.load(block)
            for keys, level in zip(asked, found):
                rows = self.rows[keys >> self.shift]
                open_, number = np.flatnonzero(rows >= 0), 0
                while len(open_):
                    some, number = keys[open_], number + 1
                    start = rows[open_].astype(np.uint64) * self.shard_size
                    there = np.ones(len(some), bool)
                    for place in self.places(some, number, self.shard_size):
                        at = start + place
                        there &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    open_ = open_[there]
                    level[open_] = number
        return found

    @staticmethod
    def counts(levels: np.ndarray) -> np.ndarray:
        """Middle of the range of counts that each level stands for."""
        power = BASE ** levels.astype(np.float64)
        return np.where(levels > 0, (power / BASE + power - 1) / 2, 0)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_texts(batches: Iterator[pa.RecordBatch], shard_bits: int) -> Iterator[pa.RecordBatch]:
    """Word and bigram counts of many texts at a time, a row for each shard that has any."""
    hasher, held, size = WordHasher(NOT_BLANK), [], 0
    shift = np.uint64(64 - shard_bits)

    def shards() -> pa.RecordBatch:
        counted = [np.unique(grams, return_counts=True)
                   for grams in (np.concatenate(held), np.concatenate([bigrams(tokens) for tokens in held]))]
        used = np.unique(np.concatenate([keys >> shift for keys, _ in counted]))
        columns = []
        for keys, counts in counted:
            cuts = np.searchsorted(keys >> shift, used[1:])
            for values in (keys, counts.astype(np.uint32)):
                columns.append(pa.array([part.tobytes() for part in np.split(values, cuts)], pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), *columns], PARTS)

    for batch in batches:
        for words in word_chunks(batch.column(0), hasher, b" "):
            held.append(token_sequence(words)[0])
            size += len(held[-1])
            if size >= FLUSH_TOKENS:
                yield shards()
                held, size = [], 0
    if held:
        yield shards()


PARTS = ["shard", "words", "word_counts", "pairs", "pair_counts"]


def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its words with their counts, and its bigrams with their levels."""

    def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind)

    for rows, bounds in whole_groups(batches, ["shard"]):
        for start, end in zip(bounds[:-1], bounds[1:]):
            group = rows.slice(start, end - start)
            words, counts = summed(joined(group["words"], np.uint64), joined(group["word_counts"], np.uint32).astype(np.int64))
            pairs, both = summed(joined(group["pairs"], np.uint64), joined(group["pair_counts"], np.uint32).astype(np.int64))
            levels = CountFilter.levels(both).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [group["shard"].combine_chunks()[:1], *[pa.array([v.tobytes()], pa.binary()) for v in (words, counts, pairs, levels)],
                 pa.array([int(levels.sum()) + int(CountFilter.levels(counts).sum())])], [*PARTS, "entries"])


def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words, np.int64)), pa.array(np.frombuffer(counts, np.int64))],
                                             ["word", "count"])


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 1 << 26,
                bits_per_entry: int = 10, common_words: int = 500_000, weight: float = 1.0, shard_text: int = 16 << 20) -> DataFrame:
    """``id, training, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs``.

    Learns from the rows where ``training`` holds (null counts as false).
    ``base_score`` is the log10 probability of the text by exact word counts
    with half a count added; ``score`` is that by the bigram model. Its
    probability of a word mixes the bigram's share with the word's own
    frequency, which counts as ``weight`` occurrences; all counts are read from
    the filter.

    Args:
        block_bytes: about how much of the filter a task holds at a time. A
            larger filter is read in several blocks; the scores do not depend on it.
        bits_per_entry: least bits of the filter for each level of an n-gram.
        common_words: how many of the most frequent words are sent to the
            workers with exact counts. The others are joined by word; none of
            them is frequent enough to burden one task.
        shard_text: about how many bytes of training text stand behind one shard
            of the counts. Shards are merged one at a time, so this bounds the
            memory of a task while the number of shards grows with the corpus.

    A null or empty text has one token, its end. Rows that repeat an id each
    get a row. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text"))
    kinds = "shard long, words binary, word_counts binary, pairs binary, pair_counts binary"
    learned = rows.filter("training").select("text")
    text_bytes = learned.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shard_bits = max(LEAST_SHARD_BITS, (text_bytes // shard_text).bit_length())
    merged = materialize(learned.mapInArrow(lambda batches: count_texts(batches, shard_bits), kinds).repartition("shard")
                         .sortWithinPartitions("shard").mapInArrow(merge_counts, kinds + ", entries long"), "ngram-counts")
    entries = merged.agg(F.sum("entries")).first()[0] or 0
    size = max(1 << 8 + shard_bits, 1 << (entries * bits_per_entry).bit_length()) >> shard_bits

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words, counts, pairs, levels in zip(*(column.to_pylist() for column in batch.columns)):
                keys = np.concatenate([np.frombuffer(words, np.uint64), np.frombuffer(pairs, np.uint64)])
                every = np.concatenate([CountFilter.levels(np.frombuffer(counts, np.int64)), np.frombuffer(levels, np.uint8)])
                yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([CountFilter.shard(keys, every, size)])], ["shard", "bits"])

    files = materialize(merged.select(PARTS).mapInArrow(fill, "shard long, bits binary"), "ngram-filter").inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    names = [file.rsplit("/", 1)[-1] for file in files]

    words = materialize(merged.select("words", "word_counts").mapInArrow(count_rows, "word long, count long"), "word-counts")
    scale = F.floor(4 * F.log2("count")).alias("scale")
    totals = words.groupBy(scale).agg(F.count("*").alias("words"), F.sum("count").alias("tokens"), F.min("count").alias("least")).collect()
    tokens, distinct = sum(r["tokens"] for r in totals), sum(r["words"] for r in totals)
    least, room = 1 << 62, common_words
    for row in sorted(totals, key=lambda r: -r["scale"]):
        room -= row["words"]
        if room < 0:
            break
        least = row["least"]
    common = words.filter(F.col("count") >= least).toArrow()
    known, counts = common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()
    order = np.argsort(known)
    model = spark.sparkContext.broadcast(((names, shard_bits, size, block_bytes), known[order], counts[order], tokens + 0.5 * (distinct + 1), weight))
    scored = materialize(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        lambda batches: scores(batches, model.value),
        "id long, training boolean, row long, n_tokens long, known long, base double, score double, rare array<long>"), "text-scores")
    odds = F.log10((F.coalesce("count", F.lit(0)) + 0.5) / (tokens + 0.5 * (distinct + 1)))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words.filter(F.col("count") < least), "word", "left")
            .groupBy("row").agg(F.sum(odds).alias("rare_base"), F.count("count").alias("rare_known")))
    return scored.join(rare, "row", "left").select(
        "id", "training", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score")


def scores(batches: Iterator[pa.RecordBatch], model: tuple) -> Iterator[pa.RecordBatch]:
    """Both scores of each text; words without an exact count here are returned in ``rare``."""
    filed, known, counts, mass, weight = model
    seen, hasher = CountFilter(*filed), WordHasher(NOT_BLANK)
    # A single block is never loaded again, so there is no need to gather texts for it.
    enough = FLUSH_TOKENS if len(seen.blocks) > 1 else 1

    def asked(words: Words) -> tuple[np.ndarray, ...]:
        tokens, _ = token_sequence(words)
        keys, where = np.unique(tokens, return_inverse=True)
        return np.diff(words.bounds) + 1, keys, where.astype(np.int32), bigrams(tokens)

    def scored(held: list[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
        levels = seen.find_levels([keys for _, keys, _, _ in held] + [pairs for *_, pairs in held])
        for (lengths, keys, where, _), own, both in zip(held, levels, levels[len(held):]):
            number = len(lengths)
            texts = np.repeat(np.arange(number), lengths)
            at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
            exact = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            base = np.where(exact, np.log10(((counts[at] if len(known) else 0) + 0.5) / mass), 0)
            word_count = seen.counts(own)[where]
            # The last token is an end, which also comes before the first.
            before = np.roll(word_count, 1)
            chance = (seen.counts(both) + weight * (word_count + 0.5) / mass) / (before + weight)
            rare = ~exact[where]
            yield (np.bincount(texts, minlength=number), np.bincount(texts, exact[where], number).astype(np.int64),
                   np.bincount(texts, base[where], number), np.bincount(texts, np.log10(np.minimum(chance, 1)), number),
                   np.bincount(texts[rare], minlength=number), keys[where[rare]].view(np.int64))

    for batch in batches:
        parts, held, size = [], [], 0
        for words in word_chunks(batch.column("text"), hasher, b" "):
            held.append(asked(words))
            size += len(held[-1][-1])
            if size >= enough:
                parts += scored(held)
                held, size = [], 0
        parts += scored(held)
        columns = [np.concatenate(part) for part in zip(*parts)]
        offsets = np.concatenate([[0], np.cumsum(columns[4])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("training"), batch.column("row"), *map(pa.array, columns[:4]),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(columns[5]))],
            ["id", "training", "row", "n_tokens", "known", "base", "score", "rare"])


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 1, F.lit(False))


def score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from those that are not held out."""
    return score_texts(table(spark, tables_dir, "documents"), ~held_out()).select(
        F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
