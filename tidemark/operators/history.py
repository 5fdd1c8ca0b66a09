"""History of a keyed table computed from its commits in one pass.

Replaying commits one by one against the stored table gives, for every
identity and commit, a tag (insert, update or stale) and the stored row after
the commit. Both follow from the per-commit rows alone: the stored row before
commit ``c`` is the greatest of the identity's rows in earlier commits. A
window over each identity's per-commit rows, ordered by commit, computes that
running maximum. The window holds at most one row per commit per identity, so
even the hottest key is a short partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.operators.keyed import latest_per_key, ordering_struct


def per_commit_rows(df: DataFrame, keys: Sequence[str], commit_col: str, ordering: Sequence[str]) -> DataFrame:
    """One row per identity per commit: what a merge-on-read commit records."""
    return latest_per_key(df, list(keys) + [commit_col], ordering)


def tag_commits(
    commits: DataFrame,
    keys: Sequence[str],
    commit_col: str,
    ordering: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tag every per-commit row against the stored row before its commit.

    ``commits`` holds one row per identity per commit. Adds ``tag`` and, for
    each column in ``carry``, ``prev_<column>`` from the stored row the commit
    met (null for an insert).
    """
    before = Window.partitionBy(*keys).orderBy(commit_col).rowsBetween(Window.unboundedPreceding, -1)
    mine = ordering_struct(ordering)
    out = commits.withColumn("_prev", F.max(mine).over(before))
    if carry:
        out = out.withColumn(
            "_prev_row", F.max_by(F.struct(*[F.col(c) for c in carry]), mine).over(before)
        )
        for c in carry:
            out = out.withColumn(f"prev_{c}", F.col("_prev_row")[c])
        out = out.drop("_prev_row")
    tag = (
        F.when(F.col("_prev").isNull(), F.lit("insert"))
        .when(mine > F.col("_prev"), F.lit("update"))
        .otherwise(F.lit("stale"))
    )
    return out.withColumn("tag", tag).drop("_prev")


def version_history(tagged: DataFrame, keys: Sequence[str], commit_col: str) -> DataFrame:
    """Rows that became the stored row (inserts and updates), each with ``next_commit``:
    the next commit at which the identity's stored row changed, null while current."""
    versions = tagged.where(F.col("tag").isin("insert", "update"))
    nxt = Window.partitionBy(*keys).orderBy(commit_col)
    return versions.withColumn("next_commit", F.lead(F.col(commit_col)).over(nxt))
