"""Streaming upserts into a keyed merge-on-read table.

Each micro-batch is recorded as one commit numbered ``batch_id + 1`` with
``foreachBatch``. A micro-batch replayed after a failure has the same
``batch_id`` and so overwrites its own commit partition: replays change
nothing. The keyed table is the only state, so no watermark is needed; late
rows simply lose on the table's ordering.

A checkpoint belongs to one table: the table records the checkpoint that
writes it, and a different (fresh) checkpoint is refused once the table
holds data, because its batch ids would restart and overwrite commits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark import catalog
from tidemark.operators.mor import MergeOnReadTable

STREAM_CHECKPOINT = "tidemark.stream.checkpoint"


class CheckpointMismatch(RuntimeError):
    """A stream would write a table that another checkpoint already filled."""


def claim_checkpoint(table: MergeOnReadTable, checkpoint: str) -> None:
    spark = table.spark
    owner = catalog.table_property(spark, table.changes_name, STREAM_CHECKPOINT)
    if owner is None:
        if table.commits():
            raise CheckpointMismatch(f"{table.name} already holds data; a fresh checkpoint would restart its commits")
        catalog.set_properties(spark, table.changes_name, {STREAM_CHECKPOINT: checkpoint})
    elif owner != checkpoint:
        raise CheckpointMismatch(f"{table.name} is written by checkpoint {owner}, not {checkpoint}")


def stream_upsert(
    stream: DataFrame,
    table: MergeOnReadTable,
    checkpoint: str,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table`` current from ``stream``; each micro-batch becomes one commit.

    ``prepare`` turns a micro-batch into the rows to record (for example
    parsing and quarantining); it is given the batch id so side outputs can
    be written idempotently. With ``available_now`` the query processes what
    has arrived and stops; call again with the same checkpoint to resume.
    """
    claim_checkpoint(table, checkpoint)

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch, batch_id) if prepare else batch
        table.record(rows, commit=batch_id + 1)

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
