"""The offset ledger job.

Consumes a record log in micro-batches. For each batch, in this order:

1. its records are landed, and its word frequencies per 5-second event-time
   batch are written: for records that came before only what their repeat
   changes, so that the sums count each record once, whatever was delivered
   again or late;
2. the micro-batch's offset range per partition (``batch_id`` is the epoch
   id), committed to the ledger store under ``(run_id, epoch)`` -- one merge
   per micro-batch, written last, so a stored offset never runs ahead of the
   words it vouches for. A batch of older offsets is counted like any other and
   doesn't move a stored offset back.

The query's checkpoint decides where a restart resumes; the ledger only
reports progress. A batch that fails after its word counts and before its
ledger write is re-run with the same epoch id and the same records, and all
outputs replace their earlier attempt, so each record is counted once.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import decode_utf8
from tidemark.operators.offsets import PARTITION_KEY, offset_ranges, parsed_ledger
from tidemark.operators.records import with_batch_id
from tidemark.sources.ledger import LedgerStore
from tidemark.sources.storage import shared_root
from tidemark.streaming.deliveries import record_deliveries
from tidemark.streaming.jobs import changed_words, written_word_counts
from tidemark.streaming.runner import run_stream, write_epoch

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised on purpose inside a batch to exercise recovery."""


@dataclass
class LedgerJob:
    """Configuration and outputs of one run of the ledger job under ``root``.

    ``root`` holds ``records/``, ``word_counts/``, the ledger store (``commits/``,
    ``snapshots/``), ``rejects/`` and ``checkpoint/``. ``fail_before_ledger``
    (epoch -> bool) makes a batch fail after its word counts and before its
    ledger write, ``fail_after_ledger`` after the ledger write but before the
    batch is marked done, to exercise recovery.
    """

    spark: SparkSession
    root: str
    ledger: DataFrame
    run_id: int = 1
    base_commits: DataFrame | None = None
    interval: str = "5 seconds"
    batch_seconds: int = 5
    fail_before_ledger: Callable[[int], bool] | None = None
    fail_after_ledger: Callable[[int], bool] | None = None
    checkpoint: str | None = None
    store: LedgerStore = field(init=False)
    _pos: dict[tuple[str, int], int] | None = field(init=False, default=None)
    _pos_epoch: int = field(init=False, default=-1)

    def __post_init__(self) -> None:
        shared_root(self.spark)
        self.root = self.root.rstrip("/")
        self.store = LedgerStore(self.spark, f"{self.root}/ledger", self.ledger, self.base_commits)
        self.checkpoint = self.checkpoint or f"{self.root}/checkpoint"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/word_counts"

    def report_rejects(self) -> int:
        """Write stored offsets that fail to parse to a new folder under
        ``rejects/``; return how many."""
        bad = parsed_ledger(self.ledger).where(F.col("error").isNotNull())
        path = f"{self.root}/rejects/at={uuid.uuid4().hex}"
        bad.write.mode("errorifexists").parquet(path)
        n = self.spark.read.parquet(path).count()
        if n:
            log.warning("%d stored offsets do not parse and are ignored", n)
        return n

    def _positions(self, epoch_id: int) -> dict[tuple[str, int], int]:
        """This run's until offset per partition from epochs before ``epoch_id``.

        One entry per partition, kept on the driver the way a log source keeps
        its offsets: rebuilt from the commit history only when the job
        (re)starts, then advanced by each ledger write.
        """
        if self._pos is None or self._pos_epoch != epoch_id:
            pos: dict[tuple[str, int], int] = {}
            if epoch_id > 0:
                own = self.store.own_commits(with_epoch=True).where(
                    (F.col("run_id") == self.run_id) & (F.col("epoch") < epoch_id)
                )
                rows = own.groupBy(*PARTITION_KEY).agg(F.max("until_offset").alias("u")).collect()
                pos = {(r.topic, r.partition): r.u for r in rows}
            self._pos, self._pos_epoch = pos, epoch_id
        return self._pos

    def _commit(self, recs: DataFrame, epoch_id: int) -> None:
        """Store the epoch's range per partition; an until offset never falls below an earlier epoch's."""
        pos = dict(self._positions(epoch_id))
        ranges = offset_ranges(recs.withColumn("batch_id", F.lit(epoch_id).cast("bigint")))
        if pos:
            known = self.spark.createDataFrame([(*k, u) for k, u in pos.items()], "topic string, partition int, _before bigint")
            ranges = ranges.join(known, PARTITION_KEY, "left")
            ranges = ranges.withColumn("until_offset", F.greatest("until_offset", "_before")).drop("_before")
        ranges.persist()
        try:
            self.store.commit(ranges, self.run_id)
            pos |= {(r.topic, r.partition): r.until_offset for r in ranges.collect()}
        finally:
            ranges.unpersist()
        self._pos, self._pos_epoch = pos, epoch_id + 1

    def process(self) -> Callable[[DataFrame, int], None]:
        """Word counts, then the ledger, for each micro-batch."""
        records = record_deliveries(f"{self.root}/records")

        def run(batch: DataFrame, epoch_id: int) -> None:
            changes, _ = records.take(batch, epoch_id)
            values = with_batch_id(changes, self.batch_seconds).withColumn("value", decode_utf8("value"))
            write_epoch(changed_words(values, "value", ["batch_id"]), self.counts_path, epoch_id)
            if self.fail_before_ledger is not None and self.fail_before_ledger(epoch_id):
                raise InjectedFailure(f"batch {epoch_id} stopped before its ledger write")
            self._commit(records.landed(self.spark).where(F.col("epoch") == epoch_id), epoch_id)
            if self.fail_after_ledger is not None and self.fail_after_ledger(epoch_id):
                raise InjectedFailure(f"batch {epoch_id} stopped after its ledger write")

        return run

    def run(self, stream: DataFrame, available_now: bool = True) -> None:
        """Run (or resume) the job on ``stream`` until it is consumed."""
        run_stream(stream, self.process(), self.checkpoint, interval=self.interval, available_now=available_now)

    def word_counts(self) -> DataFrame:
        """``batch_id, word, n``: the sums of what each micro-batch wrote."""
        return written_word_counts(self.spark, self.counts_path, T.StructType([T.StructField("batch_id", T.LongType())]))

    def final_ledger(self) -> DataFrame:
        """The ledger after this run's commits, published as a new snapshot."""
        path = self.store.publish(self.store.current().select(*PARTITION_KEY, "offset"))
        return self.spark.read.schema("topic string, partition int, offset long").parquet(path)

    def run_commits(self) -> DataFrame:
        """This run's commits."""
        return self.store.own_commits().where(F.col("run_id") == self.run_id)
