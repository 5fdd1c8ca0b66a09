"""Aligns the tokens that two tokenizers make of the same texts, to carry scores or embeddings from one vocabulary to another.

Both token sequences spell the same bytes. Wherever a token of each ends at the
same byte, the text can be cut. A cut near the middle is looked up by bisection
and both halves are cut again, until a part has no shared end inside; its
tokens form one group. How often two tokens overlap across the corpus then
tells which partner a token usually has.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.storage import materialize, table

#: How byte-level vocabularies of this family divide a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens aligned at a time (few enough for a processor's cache), and pairs of ids that a task holds at a time.
SLICE_TOKENS, BLOCK_PAIRS = 1 << 17, 8_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Encodes a text, and knows the bytes of every token."""

    encode: Callable[[str], list[int]]
    spelled: list[bytes]

    @property
    def width(self) -> str:
        """Type code of the integers that hold an id: two bytes where they suffice."""
        return "H" if len(self.spelled) <= 1 << 16 else "I"

    def tokens(self, text: str, spells: bytes) -> list[int]:
        """Ids of ``text``, or none if they do not spell the expected bytes."""
        ids = self.encode(text)
        return ids if b"".join(map(self.spelled.__getitem__, ids)) == spells else []


@cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level vocabulary whose ids follow the order of its merges, from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable characters of Latin-1 stand for their own byte, the other bytes for characters from 256 on, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["vocab"].items() if not token.startswith("<|")}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelled[rank] = token
    return Vocabulary(encoding.encode_ordinary, spelled)


@cache
def word_pieces(path: str) -> Vocabulary:
    """A vocabulary of word pieces that puts a space before the text and falls back to bytes."""
    model = SentencePieceProcessor(model_file=path)
    spelled = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
               for i in range(model.get_piece_size())]
    return Vocabulary(model.encode, spelled)


def encoded(docs: DataFrame, first: str, second: str, id_col: str, text_col: str) -> DataFrame:
    """``(id, first, second)``: each text's ids in both vocabularies as packed integers.

    A text has none in either if they do not spell it after a space.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = byte_level(first), word_pieces(second)
        for batch in batches:
            packed = []
            for text in batch.column(1):
                text = text.as_py() or ""
                spells = f" {text}".encode()
                pair = (one.tokens(f" {text}", spells), two.tokens(text, spells)) if text else ([], [])
                packed.append([array(v.width, ids if all(pair) else []).tobytes() for v, ids in zip((one, two), pair)])
            firsts, seconds = zip(*packed) if packed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(firsts, pa.binary()), pa.array(seconds, pa.binary())], ["id", "first", "second"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, "id long, first binary, second binary")


class Side:
    """Tokens of some texts in one vocabulary: ids, the end byte of each, and where each text starts."""

    def __init__(self, packed: pa.Array, width: str, lengths: np.ndarray):
        offsets = byte_offsets(packed)
        whole = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.ids, self.bounds = whole.view(width), (offsets - offsets[0]) // np.dtype(width).itemsize
        self.ends = np.cumsum(lengths[self.ids])


def byte_offsets(packed: pa.Array) -> np.ndarray:
    """Where each value of a binary column starts in its buffer, and where the last one ends."""
    return np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1].astype(np.int64)


def sides(batches: Iterator[pa.RecordBatch], first: str, second: str, most: int = SLICE_TOKENS) -> Iterator[tuple[pa.Array, Side, Side]]:
    """Row ids and both sides of about ``most`` tokens at a time, or of one longer text."""
    both = [(v.width, np.array([len(token) for token in v.spelled], np.int64)) for v in (byte_level(first), word_pieces(second))]
    for batch in filter(lambda b: b.num_rows, batches):
        part = byte_offsets(batch.column(1))[:-1] // (most * np.dtype(both[0][0]).itemsize)
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            rows = batch.slice(start, end - start)
            yield rows.column(0), *(Side(rows.column(i + 1), *side) for i, side in enumerate(both))


def shared_cuts(a: Side, b: Side) -> np.ndarray:
    """Tokens of ``a`` that end where one of ``b`` does, in order; all texts are divided at the same time."""
    low, high = a.bounds[:-1], a.bounds[1:] - 1
    whole = high >= low
    low, high = low[whole], high[whole]
    cuts = [high]
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        left = np.flatnonzero(low < high)
        for step in count():
            # The middle first, then by turns one further to either side.
            at = middle[left] + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (at >= low[left]) & (at < high[left])
            ends = a.ends[np.where(inside, at, 0)]
            shared = inside & (b.ends[np.searchsorted(b.ends, ends)] == ends)
            cut[left[shared]] = at[shared]
            left = left[~shared & ((high - low)[left] > step)]
            if not len(left):
                break
        found = cut >= 0
        low, cut, high = low[found], cut[found], high[found]
        cuts.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
    return np.sort(np.concatenate(cuts))


def links(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that share a byte, as positions in both sides.

    Between two neighbouring ends of either side lies one token of each, and no
    other place has the same two.
    """
    ends = np.concatenate([a.ends, b.ends])
    order = np.argsort(ends, kind="stable")
    ends, from_a = ends[order], order < len(a.ends)
    first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1])) if len(ends) else order
    before = (np.cumsum(from_a) - from_a)[first]
    return before, first - before


def pair_counts(tokens: DataFrame, first: str, second: str) -> DataFrame:
    """``(first, second, docs)``: the number of rows in which two ids are linked."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(word_pieces(second).spelled)
        span = size * len(byte_level(first).spelled)
        for _, a, b in sides(batches, first, second):
            at, to = links(a, b)
            row = np.searchsorted(a.bounds, at, "right")
            once = np.unique(row * span + a.ids[at].astype(np.int64) * size + b.ids[to]) % span
            pairs, docs = np.unique(once, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs // size), pa.array(pairs % size), pa.array(docs)], ["first", "second", "docs"])

    return tokens.mapInArrow(counted, "first long, second long, docs long").groupBy("first", "second").agg(F.sum("docs").alias("docs"))


def written_groups(a: Side, b: Side, cuts: np.ndarray, names: list[str]) -> list[str]:
    """Groups of each text as ``a1,a2|b1;a3|b2,b3``; ``names`` holds all ids before a comma, then a bar, then a semicolon."""
    ends = np.searchsorted(b.ends, a.ends[cuts])
    a_group, b_group = np.searchsorted(cuts, np.arange(len(a.ids))), np.searchsorted(ends, np.arange(len(b.ids)))
    kinds = len(names) // 3
    merged = np.empty(len(a.ids) + len(b.ids), np.int64)
    a_mark, b_mark = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    a_mark[cuts], b_mark[ends] = 1, 2
    merged[np.arange(len(a.ids)) + np.append(0, ends + 1)[a_group]] = a_mark * kinds + a.ids
    merged[np.arange(len(b.ids)) + (cuts + 1)[b_group]] = b_mark * kinds + b.ids
    bounds = (a.bounds + b.bounds).tolist()
    return ["".join(map(names.__getitem__, merged[start:end].tolist()))[:-1] for start, end in zip(bounds, bounds[1:])]


def read_pairs(file: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a written table's file in order, the rows that link each, and the most that link any pair of its first id."""
    store, place = FileSystem.from_uri(file)
    rows = pq.read_table(place, filesystem=store)
    first, docs = rows["first"].to_numpy(), rows["docs"].to_numpy()
    pairs = first * size + rows["second"].to_numpy()
    order = np.argsort(pairs)
    pairs, docs, first = pairs[order], docs[order], first[order]
    new = np.append(True, first[1:] != first[:-1])
    return pairs, docs, np.maximum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1]


def align(docs: DataFrame, first: str | None = None, second: str | None = None, id_col: str = "doc_id",
          text_col: str = "text", block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Token groups of every text, and how usual its token pairs are across all texts.

    Returns ``id, n_first, n_second, n_groups, n_links, n_best, count_sum,
    groups``. ``groups`` names the ids of both vocabularies, ``a1,a2|b1;a3|b2``.
    A link is a pair of tokens that share a byte. Its count is the number of
    rows in which the same two ids are linked; ``count_sum`` adds these up, and
    ``n_best`` counts the links whose first id has no partner with a higher one.

    Args:
        first: JSON file of a byte-level tokenizer, by default
            ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
        second: model file of a word-piece tokenizer, by default
            ``piece_bpe_32k.model`` there.
        block_pairs: about how many counted pairs a task holds at a time. There
            are never more pairs than ids of one vocabulary times ids of the other.

    Special tokens in a text are plain text. Null and empty texts, and texts
    that a tokenizer changes, have no tokens: zeros and empty ``groups``. Rows
    that repeat an id each get a row. An empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    first, second = first or os.path.join(folder, "byte_bpe_50k.json"), second or os.path.join(folder, "piece_bpe_32k.model")
    tokens = materialize(encoded(docs, first, second, id_col, text_col), "tokens")
    counts = materialize(pair_counts(tokens, first, second), "pair-counts")
    # An id of the first vocabulary lies in one block with all its partners.
    blocks = -(-counts.count() // block_pairs) or 1
    files = materialize(counts.repartitionByRange(blocks, "first"), "pair-blocks").inputFiles()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(word_pieces(second).spelled)
        most = max(size, len(byte_level(first).spelled))
        names = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
        read = lru_cache(1)(read_pairs)
        # With several blocks more texts look up each one that is read.
        for ids, a, b in sides(batches, first, second, SLICE_TOKENS * len(files)):
            cuts = shared_cuts(a, b)
            at, to = links(a, b)
            row = np.searchsorted(a.bounds, at, "right") - 1
            wanted, place = np.unique(a.ids[at].astype(np.int64) * size + b.ids[to], return_inverse=True)
            usual, best = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
            for file in files if len(wanted) else ():
                pairs, counted, highest = read(file, size)
                near = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
                known = pairs[near] == wanted
                usual[known], best[known] = counted[near[known]], (counted == highest)[near[known]]
            per_row = [np.diff(a.bounds), np.diff(b.bounds), np.diff(np.searchsorted(cuts, a.bounds)),
                       *(np.bincount(row, weight, len(ids)) for weight in (None, best[place], usual[place]))]
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(values.astype(np.int64)) for values in per_row), pa.array(written_groups(a, b, cuts, names), pa.string())],
                ["id", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return tokens.mapInArrow(aligned, "id long, n_first long, n_second long, n_groups long, n_links long, n_best long, "
                                      "count_sum long, groups string")


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, with a digest of the groups."""
    found = align(table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(F.col("id").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups",
                        "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
