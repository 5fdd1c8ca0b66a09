"""Connected components of a link table, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize


def local_components(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge links ``a[i]``-``b[i]`` into ``parent``, where each position points to its component's smallest position."""
    while True:
        low = np.minimum(parent[a], parent[b])
        before = parent.copy()
        for side in (a, b):
            np.minimum.at(parent, before[side], low)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        if np.array_equal(parent, before):
            return parent


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Alternates two steps until nothing changes. The large step ties every
    neighbour above an id to that id's smallest neighbour, the small step does
    the same for the neighbours below. Both keep components whole and shorten
    paths, so long chains end after a few rounds. Each round is a written table.
    An empty link table gives an empty result; links of an id to itself and
    null ids are ignored.
    """

    def downward(df: DataFrame, a: str, b: str) -> DataFrame:
        return (df.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .filter("u <> v").distinct())

    def star(edges: DataFrame, others: DataFrame) -> DataFrame:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        return others.join(least, "u")

    edges = materialize(downward(links.dropna(subset=["a", "b"]), "a", "b"), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        large = downward(star(both, both.filter("v > u")).select("v", F.least("u", "m").alias("m")), "v", "m")
        small = star(large, large)
        edges = materialize(downward(small.select("v", "m").union(small.select("u", "m")), "v", "m"), "links")
