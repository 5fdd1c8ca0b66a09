"""Packs tokenized documents into training sequences of a fixed length by the sum-of-squares rule.

Texts are tokenized once into a narrow table of pieces (position, length,
checksum). The pieces are dealt into groups of a bounded size, and each group
is packed by itself: a piece goes where the squared counts of open sequences
per remaining gap become smallest, which keeps many different gaps open and so
finds a close fit for what comes next.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.storage import materialize, table

#: Memory for the words whose ids a task keeps, and what an entry takes beside its own bytes.
CACHE_BYTES, ENTRY_BYTES = 96 << 20, 200
#: Marks that may follow a word and are a token run of their own; an apostrophe can belong to the word.
MARKS = string.punctuation.replace("'", "").encode()
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
ID_BYTES = 4


class WordEncoder:
    """Token ids of texts for tokenizers that drop white space and case and encode each word apart.

    Words repeat, so their ids are kept: some for words as written, more for
    bare lower-case words, which marks and capitals multiply. Bare words of
    Latin letters go straight to the vocabulary's merges; all others take the
    tokenizer's whole path.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.written: dict[bytes, bytes] = {}
        self.bare: dict[bytes, bytes] = {}
        self.room = CACHE_BYTES
        self.letters = {}
        for char in filter(str.isalpha, map(chr, range(256))):
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(char))
            self.letters[ord(char)] = "".join(piece for piece, _ in pieces)

    def keep(self, cache: dict[bytes, bytes], word: bytes, ids: bytes) -> None:
        """Remember a word's ids while there is room."""
        if self.room > 0:
            cache[word] = ids
            self.room -= len(word) + len(ids) + ENTRY_BYTES

    def merged(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.merges.tokenize(piece)]).tobytes()

    def word(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        key = stem.translate(LOWER)
        ids = self.bare.get(key)
        if ids is None:
            text = key.decode()
            if not text.isalpha() or max(text) >= "Ā":
                return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
            ids = self.merged(text.translate(self.letters))
            self.keep(self.bare, key, ids)
        tail = word[len(stem):]
        if not tail:
            return ids
        marks = self.written.get(tail)
        if marks is None:
            marks = self.merged(tail.decode())
            self.keep(self.written, tail, marks)
        return ids + marks

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        words, written = text.encode().split(), self.written
        found = list(map(written.get, words))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = ids = self.word(words[i])
                    self.keep(written, words[i], ids)
        return b"".join(found)


PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_col: str, text_col: str,
                     with_ids: bool) -> DataFrame:
    """Every document as pieces of at most ``length`` ids, its end id included."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = WordEncoder(tokenizer).encode, np.array([end_id], "<u4").tobytes(), length * ID_BYTES
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for number, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((key, number, at // ID_BYTES, len(part) // ID_BYTES, crc32(part)) + (part,) * with_ids)
            names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * len(names), kinds)], names)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order.

    Placing a piece of length ``n`` in a gap ``g`` turns one open sequence of
    gap ``g`` into one of gap ``g - n``. That changes the sum of squared counts
    by ``2 * (count[g - n] - count[g]) + 2``; opening a sequence changes it by
    ``2 * count[capacity - n] + 1``. Full sequences are not counted. On a tie
    the smallest gap wins, and an open sequence wins over a new one.
    """
    count = np.zeros(capacity + 1, np.int64)
    opened: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        gaps = count[n:]
        change = np.where(gaps > 0, 2 * (count[:capacity + 1 - n] - gaps) + 2, np.iinfo(np.int64).max)
        if gaps[0]:
            change[0] = 1 - 2 * gaps[0]
        best = int(change.argmin())
        if change[best] <= 2 * count[capacity - n] + 1:
            gap = best + n
            number = opened[gap].pop()
            count[gap] -= 1
        else:
            gap, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > n:
            opened[gap - n].append(number)
            count[gap - n] += 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text", group_pieces: int = 200_000, with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``length`` token ids.

    Returns ``id, piece, start, length, ids_crc32, sequence_id, offset`` per
    piece, and the token ids themselves (little-endian, 32 bits) if
    ``with_ids``. Only documents longer than a sequence are cut, each piece but
    the last being full. The sequences of one group number from a start of its
    own, so ids are unique but not consecutive.

    Args:
        tokenizer: file of a tokenizer that encodes words apart; by default
            ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
        end_id: id put behind each document.
        group_pieces: pieces packed together in one task, and so the bound on its memory.

    A null or empty text is its end id alone. Repeated ids and rows are placed
    each; a null id stays null. An empty table gives an empty result.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(tokenized_pieces(docs, tokenizer, length, end_id, id_col, text_col, with_ids), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1

    columns = [*pieces.columns, "sequence_id", "offset"]

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        sequence, group["offset"] = sum_of_squares(group["length"].to_numpy(), length)
        group["sequence_id"] = group.pop("deal") * group_pieces * 2 + sequence
        return group[columns]

    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("deal").applyInPandas(
        place, PIECES + ", ids binary" * with_ids + ", sequence_id long, offset long")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return packed_documents(spark, table(spark, tables_dir, "documents"), tables_dir)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack(docs).withColumnRenamed("id", "doc_id")
