"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. Three letters in a row
are bound to one vector by multiplying their vectors, each rotated by its place
in the trigram. The trigram vectors of a text add up to its profile, the
profiles of labelled texts to their language's prototype, and a text has the
language whose prototype forms the smallest angle with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.storage import table

UNKNOWN = "und"
SYMBOLS = 128
CODE_POINTS = 0x110000
#: Trigram vectors that a task keeps (a kilobyte each at the usual length), and trigrams bound at a time.
KEPT, BLOCK = 32_768, 4096


@cache
def letter_symbols() -> np.ndarray:
    """Symbol of every code point: 1 to 127 for letters, whatever their case, and 0 for anything else."""
    points = np.zeros(CODE_POINTS, np.int32)
    for point in range(CODE_POINTS):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            points[point] = low - 96 if low < 123 else 27 + low % 100
    return points


class Profiles:
    """Profiles of texts; the vectors of trigrams met before are kept, up to ``KEPT`` of them."""

    def __init__(self, dimensions: int):
        letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
        self.places = [np.roll(letters, 2 - place, axis=1) for place in range(3)]
        self.row = np.full(SYMBOLS ** 3, -1, np.int32)
        self.vectors = np.empty((KEPT, dimensions), np.int8)
        self.used = 0

    def _vectors(self, codes: np.ndarray) -> np.ndarray:
        """Vectors of at most ``KEPT`` different trigrams. If there is no room for the new ones, the others are forgotten."""
        new = codes[self.row[codes] < 0]
        if self.used + len(new) > KEPT:
            self.row[:], self.used, new = -1, 0, codes
        if len(new):
            self._bind(new)
        return self.vectors[self.row[codes]].astype(np.float32)

    def _bind(self, codes: np.ndarray) -> None:
        first, second, third = self.places
        bound = first[codes // SYMBOLS ** 2] * second[codes // SYMBOLS % SYMBOLS] * third[codes % SYMBOLS]
        self.row[codes] = np.arange(self.used, self.used + len(codes))
        self.vectors[self.used:self.used + len(codes)] = bound
        self.used += len(codes)

    def profile(self, text: str | None) -> np.ndarray | None:
        """Unit vector of the text's trigrams of letters and word ends, or None without a letter."""
        symbols = letter_symbols()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
        if not symbols.any():
            return None
        symbols = np.concatenate([[0], symbols, [0]]).astype(np.int32)
        codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        codes = np.sort(codes[symbols[1:-1] > 0])
        cut = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        counts = np.diff(np.append(cut, len(codes))).astype(np.float32)
        codes = codes[cut]
        total = sum(counts[i:i + BLOCK] @ self._vectors(codes[i:i + BLOCK]) for i in range(0, len(codes), BLOCK))
        size = np.linalg.norm(total)
        return total / size if size else total


def prototypes(labelled: DataFrame, lang_col: str, text_col: str, per_language: int, dimensions: int) -> dict[str, np.ndarray]:
    """The prototype of each language: its texts' profiles added up, less what all languages share."""
    counts = labelled.groupBy(lang_col).count()
    share = F.least(F.lit(1.0), F.lit(float(per_language)) / F.col("count"))
    draw = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(counts), lang_col).filter(draw < share).select(lang_col, text_col)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        profiles = Profiles(dimensions)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = profiles.profile(text.as_py())
                if own is not None:
                    total[lang] = total.get(lang, 0) + own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()),
             pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))], ["lang", "profile"])

    sums = (sample.mapInArrow(added, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("values")).collect())
    units = {}
    for row in sorted(sums, key=lambda r: r["lang"]):
        vector = np.array([v["value"] for v in row["values"]])
        units[row["lang"]] = vector / np.linalg.norm(vector)
    shared = np.mean(list(units.values()), axis=0) if len(units) > 1 else 0
    return {lang: (vector - shared) / np.linalg.norm(vector - shared) for lang, vector in units.items()}


def identify(docs: DataFrame, labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
             per_language: int = 2000, dimensions: int = 1024) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added.

    Args:
        labelled: texts with known languages. Rows without a language teach nothing.
        per_language: about how many texts of each language are learned from,
            drawn evenly from all of them by a hash of the text.
        dimensions: length of the vectors.

    ``score`` is the cosine between a text and its language, from 0 to 1. A
    null text, or one without a letter, has the language ``und`` and the score
    0, and so have all texts if nothing was labelled. Columns named like a
    result are replaced.
    """
    known = prototypes(labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()), lang_col, text_col,
                       per_language, dimensions)
    names, matrix = list(known), np.array(list(known.values()), np.float32).reshape(len(known), dimensions)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew by each task, so that nothing outlives it in a worker that is used again.
        profiles = Profiles(dimensions)
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(text_col):
                own = profiles.profile(text.as_py()) if names else None
                near = matrix @ own if own is not None else None
                langs.append(UNKNOWN if near is None else names[int(near.argmax())])
                scores.append(0.0 if near is None else float(min(1, max(0, near.max()))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    rows = docs.drop("lang_pred", "score")
    added = T.StructType().add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predicted, T.StructType(rows.schema.fields + added.fields))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of the id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify(rows, docs.filter(~held_out()).select("lang", "text")).drop("text")


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are written in some language; those without a letter go.

    A missing ``lang`` is filled with the predicted one. Where no document has
    a language to learn from, it stays missing.
    """
    found = identify(docs, docs.filter(~held_out()).select("lang", "text"))
    kept = found.filter((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return kept.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(docs.columns)
