"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to eight dimensions by a random matrix and rounded
to the nearest point of the E8 lattice, whose cells are close to round and so
keep near vectors together better than a grid. A vector is filed in its own
cell and in the neighbouring cells that it lies closest to, for several
matrices. Vectors that share a cell are compared by their exact cosine. Equal
vectors are one entry from the start, so a vector with a million copies is
compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import deal_pairs, whole_groups
from tidemark.llm.components import connected_components, local_components
from tidemark.llm.storage import materialize, table

ASK_ROWS = 2048


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    pairs = []
    for places in combinations(range(8), 2):
        for signs in product((-1.0, 1.0), repeat=2):
            vector = np.zeros(8)
            vector[list(places)] = signs
            pairs.append(vector)
    halves = [np.array(s) for s in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(pairs + halves)


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: whole numbers with an even sum, or the same moved by a half everywhere."""

    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        off = y - point
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(point.sum(axis=1) % 2)
        point[rows, worst[rows]] += np.where(off[rows, worst[rows]] < 0, -1, 1)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cells(units: np.ndarray, tables: int, probes: int, cell: float) -> np.ndarray:
    """Hashes of the cells that each unit vector is filed in, a column for each."""
    steps, out = lattice_neighbours(), []
    for number in range(tables):
        draw = np.random.default_rng([number, units.shape[1]])
        at = units @ draw.standard_normal((units.shape[1], 8)) / cell
        point = nearest_lattice_point(at)
        closest = np.argpartition(-(at - point) @ steps.T, probes, axis=1)[:, :probes] if probes else np.empty((len(at), 0), int)
        weights = draw.integers(1, 1 << 62, 8) * 2 + 1
        for place in [point, *(point + steps[closest[:, i]] for i in range(probes))]:
            out.append(((2 * place).astype(np.int64) * weights).sum(axis=1) + number)
    return np.column_stack(out)


def units_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                 tables: int = 8, probes: int = 3, cell: float = 1.2, group_rows: int = 4096) -> DataFrame:
    """``(id, n_links, component)`` per row: vectors linked to it, and the smallest id it reaches by links.

    Args:
        cosine: least cosine of linked vectors, in double precision.
        tables, probes, cell: random matrices, neighbouring cells tried in each, and size of the cells. More
            tables and probes find more of the links near the threshold.
        group_rows: rows in a block of a cell or component; a task compares two blocks of a larger one at a time.

    Links are counted over all rows of a component, so none between its vectors
    is missed. Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing, nor do vectors of different length. Rows equal
    in id and vector are one vector for links. An empty table gives an empty
    result.
    """
    usable = F.expr("coalesce(forall(vector, x -> x is not null and abs(x) < double('inf')) and exists(vector, x -> x <> 0), false)")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).withColumn(
        "usable", usable & F.col("id").isNotNull())
    same = {"hash": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}
    distinct = materialize(rows.filter("usable").groupBy("vector").agg(
        F.min("id").alias("id"), F.count_distinct("id").alias("copies")), "distinct-vectors")
    valid = distinct.select("id", "vector")

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                found = cells(units_of(batch.column(1).take(pa.array(own))), tables, probes, cell)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[own], found.shape[1])), pa.array(found.ravel())], ["id", "cell"])

    members = materialize(valid.mapInArrow(filed, "id long, cell long").distinct(), "cells")
    shared = members.groupBy("cell").count().filter("count > 1").select("cell")
    dealt = deal_pairs(members.join(shared, "cell", "left_semi"), "cell", group_rows)

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, near in compared(batches, "cell", cosine):
            ids = group["id"].to_numpy()
            parent = np.arange(len(ids))
            for asking, asked, links in near:
                a, b = np.nonzero(links)
                parent = local_components(parent, asking[a], asked[b])
            linked = np.flatnonzero(parent != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[parent[linked]])], ["a", "b"])

    links = (dealt.join(valid, "id").repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
             .select("cell", "low", "high", "block", "id", "vector").mapInArrow(stars, "a long, b long"))
    grouped = materialize(distinct.join(connected_components(links), "id", "left"), "linked-vectors")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, near in compared(batches, "component", cosine):
            ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
            number = np.zeros(len(ids), np.int64)
            across = group["low"][0] != group["high"][0]
            for asking, asked, links in near:
                links &= ids[asking][:, None] != ids[asked]
                number[asking] += links @ copies[asked]
                if across:
                    number[asked] += copies[asking] @ links
            yield pa.RecordBatch.from_arrays([pa.array(ids), group["row"].combine_chunks(), pa.array(number)], ["id", "row", "n_links"])

    together = deal_pairs(grouped.filter("component is not null").select(
        "component", "id", same["hash"].alias("row"), "copies", "vector"), "component", group_rows)
    counted = (together.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
               .select("component", "low", "high", "block", "id", "row", "copies", "vector")
               .mapInArrow(counts, "id long, row long, n_links long")
               .groupBy("id", "row").agg(F.sum("n_links").alias("n_links")).groupBy("id").agg(F.max("n_links").alias("n_links")))
    found = grouped.join(counted, "id", "left").select(
        F.coalesce("component", "id").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), *[c.alias(n) for n, c in same.items()])
    named = rows.select("id", *[F.when(F.col("usable"), c).alias(n) for n, c in same.items()])
    return named.join(found, list(same), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def compared(batches: Iterator[pa.RecordBatch], group: str,
             cosine: float) -> Iterator[tuple[pa.Table, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """The rows of each part, with some positions of one block, those of the other, and which of them are near each other."""

    def near(units: np.ndarray, asks: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        others = units[asked].T
        for start in range(0, len(asks), ASK_ROWS):
            asking = asks[start:start + ASK_ROWS]
            yield asking, asked, units[asking] @ others >= cosine

    for rows, bounds in whole_groups(batches, [group, "low", "high"]):
        low, high, block = (rows[name].to_numpy() for name in ("low", "high", "block"))
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                part = rows.slice(start, end - start)
                yield part, near(units_of(part["vector"].combine_chunks()), np.flatnonzero(block[start:end] == low[start]),
                                 np.flatnonzero(block[start:end] == high[start]))


def near_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding; of each component the vector with the smallest id is kept."""
    found = near_vectors(table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
