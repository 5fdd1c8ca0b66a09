"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint condenses the word shingles of a text to 64 bits; near copies
differ in a few of them. Equal fingerprints are one entry from the start, so a
text with a million copies is compared once. Two fingerprints within the
radius agree on all but ``radius`` of any set of bit blocks, so each one is
filed under every choice of the blocks that must then agree. All entries under
one choice form a shard; each shard has its BK-tree, sent to the tasks that
ask it, and every link within the radius is found in at least one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.blocks import deal_groups, whole_groups
from tidemark.llm.components import connected_components, local_components
from tidemark.llm.storage import materialize, table

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BITS = 64
QUERY_ROWS = 2048


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles, repeats included; zero for a text without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    count = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, grams), repeat(seed)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 65_536):
        bits = np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``(id, fingerprint)`` for every row of ``docs``, the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), width) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(hashed, "id long, fingerprint long")


def bk_links(prints: np.ndarray, asks: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions within ``radius`` bits, asked from the positions in ``asks`` through one BK-tree.

    A node's children are keyed by their distance to it. All entries of a
    subtree lie at that distance from the node, so a search at distance ``d``
    only follows the edges ``d - radius`` to ``d + radius``.
    """
    for start in range(0, len(asks), QUERY_ROWS):
        stack = [(np.arange(len(prints)), asks[start:start + QUERY_ROWS])]
        while stack:
            tree, queries = stack.pop()
            gap = np.bitwise_count(prints[queries] ^ prints[tree[0]]).astype(np.int16)
            near = queries[gap <= radius]
            yield np.full(len(near), tree[0]), near
            rest = tree[1:]
            if not len(rest):
                continue
            edge = np.bitwise_count(prints[rest] ^ prints[tree[0]])
            for key in np.unique(edge):
                follow = queries[np.abs(gap - int(key)) <= radius]
                if len(follow):
                    stack.append((rest[edge == key], follow))


def shard_stars(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links found in each shard, as one link from every linked entry to the least entry it reaches there."""

    def stars(prints: np.ndarray, asks: np.ndarray) -> pa.RecordBatch:
        parent = np.arange(len(prints))
        for a, b in bk_links(prints, np.flatnonzero(asks), radius):
            if np.any(a != b):
                parent = local_components(parent, a, b)
        linked = np.flatnonzero(parent != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[linked].view(np.int64)), pa.array(prints[parent[linked]].view(np.int64))], ["a", "b"])

    for rows, bounds in whole_groups(batches, ["shard", "part"]):
        prints, asks = rows["fingerprint"].to_numpy().view(np.uint64), rows["asks"].to_numpy()
        several = np.flatnonzero(np.diff(bounds) > 1)
        found = [stars(prints[bounds[i]:bounds[i + 1]], asks[bounds[i]:bounds[i + 1]]) for i in several]
        if found:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    radius: int = 3, blocks: int = 5, shard_rows: int = 20_000) -> DataFrame:
    """``(id, fingerprint, component)`` per document; linked documents share a component, its smallest id.

    Args:
        width: words in a shingle. A text with fewer words is one shingle.
        radius: bits in which linked fingerprints may differ.
        blocks: bit blocks; ``blocks - radius`` of them name a shard. More blocks make smaller shards and more of them.
        shard_rows: entries of a shard that ask in one task; larger shards are shared out.

    Null and empty texts have the fingerprint zero and are linked like any
    other. Rows that repeat an id each get a row. A row without an id gets the
    smallest id linked to it, or null. An empty table gives an empty result.
    """
    prints = materialize(with_fingerprints(docs, id_col, text_col, width), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    size = -(-BITS // blocks)
    masks = [((1 << size) - 1) << (i * size) & (1 << BITS) - 1 for i in range(blocks)]
    shards = []
    for number, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen)
        kept = F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask))
        shards.append(F.xxhash64(F.lit(number), kept))
    members = materialize(classes.select("fingerprint", F.explode(F.array(*shards)).alias("shard")), "shards")
    dealt = deal_groups(members, "shard", shard_rows).select("shard", "part", "fingerprint", "asks")
    stars = (dealt.repartition("shard", "part").sortWithinPartitions("shard", "part")
             .mapInArrow(lambda batches: shard_stars(batches, radius), "a long, b long"))
    groups = connected_components(stars)
    joined = classes.join(groups, classes["fingerprint"] == groups["id"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    smallest = joined.groupBy("group").agg(F.min("least").alias("component"))
    named = joined.join(smallest, "group").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without their near duplicates: of each group the document with the smallest id stays.

    Documents without an id cannot be told apart and stay.
    """
    dropped = near_duplicates(docs).filter("id > component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
