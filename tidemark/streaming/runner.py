"""Running pipelines as micro-batch streams.

A pipeline is a function ``(batch_df, epoch_id) -> None`` handed to
``foreachBatch``. Several outputs run in declared order on the same persisted
batch, so a ledger write can come strictly after the outputs it vouches for.
Every output writes idempotently on the epoch id: Spark re-runs a failed
epoch with the same id and the same input, and the rerun replaces the earlier
attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

Output = Callable[[DataFrame, int], None]


class StreamFailed(RuntimeError):
    """A bounded stream stopped with an error; its checkpoint is kept for a resume."""


def ordered_outputs(*outputs: Output) -> Output:
    """One batch function calling ``outputs`` in order on a persisted batch."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            for output in outputs:
                output(batch, epoch_id)
        finally:
            batch.unpersist()

    return run


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one epoch's rows to ``path/epoch=<id>``, replacing an earlier attempt."""
    rows = df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch", *partition_by)
        .parquet(path)
    )


def run_stream(
    stream: DataFrame,
    process: Output,
    checkpoint: str,
    interval: str | None = None,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``process`` on every micro-batch of ``stream``.

    ``interval`` sets processing-time batches (``"1 second"``, ``"5
    seconds"``); ``available_now`` instead consumes what is there now, in as
    many batches as the source's rate limits ask, and returns when done.
    Progress is kept in ``checkpoint``: started again with the same folder the
    query resumes after its last finished batch.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        await_bounded(query)
    return query


def await_bounded(query: StreamingQuery) -> None:
    """Wait for a bounded query to finish; raise ``StreamFailed`` if it failed."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        raise StreamFailed(str(error).splitlines()[0]) from error
    if query.exception() is not None:
        raise StreamFailed(str(query.exception()).splitlines()[0])


def replay_checkpoint(root: str, run_id: int) -> str:
    """A fresh checkpoint folder for one run, so a replay ignores saved
    progress without deleting any earlier checkpoint."""
    return f"{root.rstrip('/')}/run={run_id}"


def replay_stream(stream: DataFrame, process: Output, checkpoint_root: str, run_id: int, **kwargs) -> StreamingQuery:
    """Reprocess from the start position under a new checkpoint for ``run_id``."""
    return run_stream(stream, process, replay_checkpoint(checkpoint_root, run_id), **kwargs)
