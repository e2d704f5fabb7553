"""Queries over the stored ledger, the commit history and the log's offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import offsets as ops
from tidemark.operators.records import canonical_records, record_coordinates, record_times, with_batch_id
from tidemark.sources.ledger import LedgerStore, read_offsets as read_stored
from tidemark.sources.sinks import materialize, write_table
from tidemark.sources.storage import new_work_dir
from tidemark.sources.tables import read_table

KEY = ops.PARTITION_KEY


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_ledger")


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "commit_log")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def _ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = with_batch_id(record_times(_raw(spark, tables_dir)))
    return ops.offset_ranges(recs)


# -- stored ledger ---------------------------------------------------------------


def read_offsets(spark: SparkSession, tables_dir: str, topic: str | None = None, partition: int | None = None) -> DataFrame:
    """Stored offsets, optionally for one topic and/or partition, parsed."""
    return read_stored(_ledger(spark, tables_dir), topic, partition)


def parse_offset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored row with its parsed offset or the reason it does not parse.

    Rows with an error are written to ``out_dir/quarantine``.
    """
    out = out_dir or new_work_dir(spark, "parse_offset")
    parsed = materialize(ops.parsed_ledger(_ledger(spark, tables_dir)), f"{out}/parsed")
    materialize(parsed.where(F.col("error").isNotNull()), f"{out}/quarantine")
    return parsed


def ledger_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored row with the first reason it cannot be trusted, or null.

    Reasons in order: ``unparseable``, ``duplicate_key``,
    ``unknown_partition``, ``ahead_of_log``. Clean and quarantined rows are
    written to ``out_dir/clean`` and ``out_dir/quarantine``.
    """
    parsed = ops.parsed_ledger(_ledger(spark, tables_dir))
    counts = parsed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows"))
    ends = ops.log_ends(_raw(spark, tables_dir).select("topic", "partition", "offset"))
    joined = parsed.join(counts, KEY).join(ends, KEY, "left")
    reason = (
        F.when(F.col("offset").isNull(), F.lit("unparseable"))
        .when(F.col("_rows") > 1, F.lit("duplicate_key"))
        .when(F.col("end_offset").isNull(), F.lit("unknown_partition"))
        .when(F.col("offset") > F.col("end_offset"), F.lit("ahead_of_log"))
    )
    out = out_dir or new_work_dir(spark, "ledger_validation")
    checked = materialize(joined.select(*KEY, "raw", "offset", reason.alias("reason")), f"{out}/checked")
    materialize(checked.where(F.col("reason").isNull()), f"{out}/clean")
    materialize(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return checked


# -- ranges and ledger updates from the log ------------------------------------------


def offset_ranges(spark: SparkSession, tables_dir: str, known: bool = False) -> DataFrame:
    """Half-open offset range per batch and partition with records.

    With ``known``, partitions of the stored ledger that are idle in a batch
    get an empty range at their last until offset.
    """
    ranges = _ranges(spark, tables_dir)
    if known:
        ranges = ranges.unionByName(ops.idle_ranges(ranges, _ledger(spark, tables_dir)))
    return ranges.select("batch_id", *KEY, "from_offset", "until_offset")


def offset_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges per batch and partition with their ``==>>`` report line."""
    return ops.range_report(_ranges(spark, tables_dir))


def offset_range_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The range report of every batch, also written as text lines to ``out_dir/text``."""
    from tidemark.sources.sinks import write_text

    out = out_dir or new_work_dir(spark, "offset_range_report_job")
    rows = materialize(offset_range_report(spark, tables_dir), f"{out}/rows")
    write_text(rows, f"{out}/text", "line")
    return rows


def ledger_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each batch's upsert did per partition, with the update log line."""
    return ops.batch_updates(_ranges(spark, tables_dir), _ledger(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: how far the stored ledger trails the end of the log."""
    stored = ops.stored_offsets(_ledger(spark, tables_dir)).select(*KEY, F.col("offset").alias("stored_offset"))
    coords = record_coordinates(_raw(spark, tables_dir))
    return ops.lag_against(coords, stored, "stored_offset", "pending")



def upsert_offsets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored ledger with all committed ranges applied, last write wins.

    The new ledger is published as one new snapshot folder; the previous
    ledger is never modified, so a failed write leaves it as it was.
    """
    store = LedgerStore(spark, out_dir or new_work_dir(spark, "upsert_offsets"), _ledger(spark, tables_dir), _commits(spark, tables_dir))
    path = store.publish(store.current())
    return spark.read.parquet(path).select(*KEY, "offset", "action")


def ledger_from_commit_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each partition's offset from its latest commit, written as one snapshot."""
    out = out_dir or new_work_dir(spark, "ledger_from_commit_log")
    store = LedgerStore(spark, out, _ledger(spark, tables_dir), _commits(spark, tables_dir))
    path = store.publish(ops.latest_commits(_commits(spark, tables_dir)))
    return spark.read.parquet(path).select(*KEY, "offset", "run_id", "batch_id", "committed_at")


def offset_changes(spark: SparkSession, tables_dir: str, run_id: int | None = None, batch_id: int | None = None) -> DataFrame:
    """For one committed batch: old offset, new offset and insert or update per partition.

    Defaults to the last batch of the last run.
    """
    commits = _commits(spark, tables_dir)
    run = F.lit(run_id) if run_id is not None else commits.agg(F.max("run_id")).scalar()
    in_run = commits.where(F.col("run_id") == run)
    batch = F.lit(batch_id) if batch_id is not None else in_run.agg(F.max("batch_id")).scalar()
    ranges = in_run.where(F.col("batch_id") == batch)
    return ops.offset_changes(ranges, _ledger(spark, tables_dir))


def commit_continuity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each run, consecutive commits of a partition that do not meet."""
    return ops.continuity_breaks(_commits(spark, tables_dir)).select(
        "run_id", *KEY, "prev_batch_id", "batch_id", "prev_until", "next_from", "kind"
    )


def offset_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a partition's offset backwards."""
    return ops.rewinds(_commits(spark, tables_dir)).select(
        *KEY, "run_id", "batch_id", "previous_offset", "new_offset", "drop"
    )


def reprocessed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: offsets covered by commits, covered twice or more, deepest cover."""
    return ops.coverage(_commits(spark, tables_dir))


def commit_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: records beyond the latest committed offset."""
    committed = ops.latest_commits(_commits(spark, tables_dir)).select(*KEY, F.col("offset").alias("committed_offset"))
    coords = record_coordinates(_raw(spark, tables_dir))
    out = ops.lag_against(coords, committed, "committed_offset", "uncommitted")
    return out.select(*KEY, "end_offset", "committed_offset", "uncommitted", "lag")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: batches, time span, partitions touched, offsets committed, reruns."""
    dc = ops.distinct_commits(_commits(spark, tables_dir))
    return dc.groupBy("run_id").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
        F.count_distinct("topic", "partition").alias("partitions"),
        F.sum(F.col("until_offset") - F.col("from_offset")).cast("bigint").alias("offsets"),
        F.count_if(F.col("writes") > 1).alias("recommitted"),
    )


def stale_partitions(spark: SparkSession, tables_dir: str, limit: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Log partitions whose latest commit is older than ``limit`` before their last record."""
    last_rec = _raw(spark, tables_dir).groupBy(*KEY).agg(F.max("timestamp").alias("last_record_ts"))
    last_commit = _commits(spark, tables_dir).groupBy(*KEY).agg(F.max("committed_at").alias("last_commit_ts"))
    joined = last_rec.join(last_commit, KEY, "left")
    behind_us = F.unix_micros("last_record_ts") - F.unix_micros("last_commit_ts")
    limit_us = int(limit.total_seconds() * 1_000_000)
    stale = joined.where(F.col("last_commit_ts").isNull() | (behind_us > limit_us))
    seconds = F.floor(behind_us / F.lit(1_000_000)).cast("bigint")
    return stale.select(*KEY, "last_record_ts", "last_commit_ts", seconds.alias("behind_seconds"))


def ledger_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit: how far its offset trailed the log's end when it was written.

    ``log_end_offset`` is the largest offset appended at or before
    ``committed_at`` plus one; ``lag`` is that minus the committed offset,
    so lag building up across batches or runs shows a consumer falling
    behind.
    """
    recs = record_times(_raw(spark, tables_dir))
    commits = ops.distinct_commits(_commits(spark, tables_dir)).select(
        "run_id", "batch_id", *KEY, "until_offset", "committed_at"
    )
    joined = ops.log_end_as_of(recs, commits, "committed_at")
    return joined.select(
        "run_id",
        "batch_id",
        *KEY,
        "committed_at",
        F.col("until_offset").alias("committed_offset"),
        "log_end_offset",
        (F.col("log_end_offset") - F.col("until_offset")).alias("lag"),
    )


def delivery_audit_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Did the ledger job's runs commit every record of the log, how often and how soon?

    One row per log partition. Records that no run committed are written, whole
    and once each, to the table ``out_dir/uncommitted`` for reprocessing. Delays
    run from a record's first append to the first commit that covers it, in seconds.
    """
    out = out_dir or new_work_dir(spark, "delivery_audit_job")
    raw = _raw(spark, tables_dir)
    appended = raw.groupBy(*KEY, "offset").agg(F.min("timestamp").alias("timestamp"))
    checked = ops.deliveries(appended, _commits(spark, tables_dir))
    missed = checked.where(~F.col("covered")).select(*KEY, "offset")
    write_table(canonical_records(raw.join(missed, [*KEY, "offset"], "left_semi")), f"{out}/uncommitted")
    delay = F.unix_micros("first_commit") - F.unix_micros("timestamp")
    return checked.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("covered")).alias("uncommitted"),
        F.count_if("recommitted").alias("recommitted"),
        (F.avg(delay) / 1_000_000).alias("mean_delay_s"),
        (F.max(delay) / 1_000_000).alias("max_delay_s"),
    )
