"""The offset ledger: reading stored offsets and keeping a commit history.

``LedgerStore`` keeps the ledger as Parquet in a shared folder:

* ``commits/`` -- one partition per ``(run_id, batch_id)``, written with
  dynamic partition overwrite, so a retried batch replaces its own earlier
  attempt and nothing else. A commit becomes visible only when Spark commits
  the write job, so a failed batch leaves no partial commit behind.
* ``snapshots/`` -- compacted ledgers, each in a new folder; a folder is
  complete once its ``_SUCCESS`` marker exists and the newest complete one is
  current. Old snapshots are never modified.

The current ledger is the stored base ledger with every commit applied in
``(run_id, batch_id)`` order, last write wins.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.offsets import parse_offset
from tidemark.operators.offsets import apply_commits
from tidemark.sources.storage import list_dirs, path_exists
from tidemark.sources.tables import COMMIT_LOG


def read_offsets(ledger: DataFrame, topic: str | None = None, partition: int | None = None) -> DataFrame:
    """Stored rows, optionally for one topic and/or partition, offsets parsed.

    Returns ``topic, partition, raw, offset, valid``; the topic matches
    exactly (case and quotes matter). Repeated rows are kept.
    """
    df = ledger
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    if partition is not None:
        df = df.where(F.col("partition") == F.lit(partition))
    return df.select(
        "topic",
        "partition",
        F.col("offset").alias("raw"),
        parse_offset("offset").alias("offset"),
        parse_offset("offset").isNotNull().alias("valid"),
    )


class LedgerStore:
    """A ledger kept as a commit history plus compacted snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base_ledger: DataFrame, base_commits: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_ledger = base_ledger
        self.base_commits = base_commits

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def commit(self, ranges: DataFrame, run_id: int) -> None:
        """Store one micro-batch's ranges as commits of ``run_id``.

        ``ranges`` has ``batch_id, topic, partition, from_offset,
        until_offset`` and optionally ``epoch``, the micro-batch that produced
        them (default: ``batch_id``). Commits are stored per ``(run_id,
        epoch)``, so rewriting the same epoch replaces its earlier attempt and
        leaves every other commit alone.
        """
        if "epoch" not in ranges.columns:
            ranges = ranges.withColumn("epoch", F.col("batch_id"))
        rows = ranges.select(
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.col("batch_id").cast("bigint"),
            "topic",
            "partition",
            "from_offset",
            "until_offset",
            F.current_timestamp().alias("committed_at"),
            F.col("epoch").cast("bigint"),
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", "epoch")
            .parquet(self.commits_path)
        )

    def own_commits(self, with_epoch: bool = False) -> DataFrame:
        """Commits written through this store (with their ``epoch`` if asked)."""
        cols = [F.col(f.name).cast(f.dataType) for f in COMMIT_LOG.fields]
        if not path_exists(self.spark, self.commits_path):
            empty = self.spark.createDataFrame([], COMMIT_LOG)
            return empty.withColumn("epoch", F.lit(None).cast("bigint")) if with_epoch else empty
        stored = self.spark.read.schema(f"{COMMIT_LOG.toDDL()}, epoch long").parquet(self.commits_path)
        return stored.select(*cols, *([F.col("epoch").cast("bigint")] if with_epoch else []))

    def history(self) -> DataFrame:
        """Earlier runs' commits (if given) and this store's commits."""
        own = self.own_commits()
        return own if self.base_commits is None else self.base_commits.select(*own.columns).unionByName(own)

    def current(self) -> DataFrame:
        """The ledger with all commits applied: ``topic, partition, offset, action``."""
        return apply_commits(self.base_ledger, self.history())

    def publish(self, ledger: DataFrame) -> str:
        """Write ``ledger`` as a new snapshot folder and return its path."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.root}/snapshots/v={stamp}-{uuid.uuid4().hex[:8]}"
        ledger.write.mode("errorifexists").parquet(path)
        return path

    def latest_snapshot(self) -> DataFrame | None:
        """The newest complete snapshot, or None."""
        folder = f"{self.root}/snapshots"
        done = [d for d in list_dirs(self.spark, folder) if path_exists(self.spark, f"{folder}/{d}/_SUCCESS")]
        return self.spark.read.parquet(f"{folder}/{done[-1]}") if done else None


def merge_statement(table: str, staging: str) -> str:
    """The one ``MERGE`` that applies a staged batch to the offsets table.

    Every value comes from the staging table; ``partition`` and ``offset``
    are quoted because they are reserved words in SQL.
    """
    return (
        f'MERGE INTO {table} t USING {staging} s '
        f'ON (t.topic = s.topic AND t."partition" = s."partition") '
        f'WHEN MATCHED THEN UPDATE SET "offset" = s."offset" '
        f'WHEN NOT MATCHED THEN INSERT (topic, "partition", "offset") VALUES (s.topic, s."partition", s."offset")'
    )


def jdbc_merge_batch(
    ranges: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_id: int,
    staging_prefix: str | None = None,
) -> None:
    """Store one batch's until offsets in a database table with one merge.

    The batch's rows (``topic, partition, offset``, one per key) are written
    by Spark's JDBC writer to a staging table named for the batch; a single
    ``MERGE`` statement then updates existing keys and inserts new ones inside
    one transaction, reading the values from the staging table, so no value
    is ever part of the SQL text. Offsets may go down: last write wins. The
    statement runs on the driver through the JVM's ``DriverManager`` (a
    classic session, not Spark Connect). Databases without ``MERGE`` need
    their own upsert form (``INSERT ... ON DUPLICATE KEY UPDATE`` with a
    unique key on ``(topic, partition)``).
    """
    staging = f"{staging_prefix or table + '_stage'}_{int(batch_id)}"
    rows = ranges.groupBy("topic", "partition").agg(F.max("until_offset").alias("offset"))
    props = dict(properties)
    props.setdefault("createTableColumnTypes", "topic VARCHAR(512)")
    rows.write.jdbc(url, staging, mode="overwrite", properties=props)
    merge = merge_statement(table, staging)
    jvm = ranges.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in properties.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.prepareStatement(merge)
        try:
            stmt.executeUpdate()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def next_run_id(commits: DataFrame) -> int:
    """One more than the largest run id in a commit history (1 for none)."""
    top = commits.agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1


__all__ = ["LedgerStore", "jdbc_merge_batch", "merge_statement", "next_run_id", "read_offsets"]
