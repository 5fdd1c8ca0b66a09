"""Description of a keyed table: its key, how rival versions of a row are ranked,
which column numbers the commits, and how files are laid out."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class TableSpec:
    """A keyed table.

    ``key``           record key column; a null key fails every keyed write.
    ``ordering``      columns that rank versions of one identity, greatest first.
                      Struct ordering is used, so a null ranks lowest.
    ``commit_col``    column numbering commits; the change table is partitioned by it.
                      It may be a data column (an arrival batch number) or a
                      column the table adds (``_commit_seq``).
    ``partition_by``  optional partition column; identity is then (key, partition).
    ``buckets``       optional number of hash buckets of the key used as file layout
                      for copy-on-write tables, so an upsert rewrites only the
                      buckets it touches.
    ``retain_commits`` keep-latest-commits retention applied after each commit.
    """

    name: str
    path: str
    key: str
    ordering: tuple[str, ...] = ()
    commit_col: str = "_commit_seq"
    partition_by: str | None = None
    buckets: int | None = None
    retain_commits: int | None = None
    database: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def identity(self) -> list[str]:
        return [self.key] + ([self.partition_by] if self.partition_by else [])

    def qualified(self, suffix: str = "") -> str:
        base = f"{self.name}{suffix}"
        return f"{self.database}.{base}" if self.database else base

    def with_(self, **changes) -> "TableSpec":
        return replace(self, **changes)


def event_time_ordering(order_by: str | None, commit_col: str | None, tiebreak=()) -> tuple[str, ...]:
    """Event-time merge: the greatest ordering value wins, then the later commit, then the tiebreak."""
    return tuple(c for c in (order_by, commit_col, *tiebreak) if c)


def commit_time_ordering(order_by: str | None, commit_col: str | None, tiebreak=()) -> tuple[str, ...]:
    """Commit-time merge: the latest commit always wins, event time only breaks ties within it."""
    return tuple(c for c in (commit_col, order_by, *tiebreak) if c)
