"""Streaming jobs run over the archived tables.

Each query replays a table as a file stream (the replayable stand-in for a
socket feed or a log subscription), runs the job with ``availableNow`` until
the input is consumed, and returns what the job landed. A table of several
files is read in micro-batches of ``batch_files`` files at most. Checkpoints
and outputs go to a fresh folder under the session's checkpoint root, or under
``root`` when given; a second run on the same ``root`` goes on from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8
from tidemark.functions.time import batch_start, producer_time, timestamp_literal
from tidemark.operators.offsets import PARTITION_KEY, stored_offsets
from tidemark.operators.records import canonical_records, decode_records, trace_line, with_batch_id
from tidemark.operators.sequences import floor_micros, rising_words, sessions
from tidemark.operators.state import live_rows
from tidemark.operators.text import word_count
from tidemark.sources.ledger import next_run_id
from tidemark.sources.sinks import materialize
from tidemark.sources.records import stream_archive
from tidemark.sources.storage import new_work_dir, path_exists
from tidemark.sources.tables import MESSAGE_CHUNKS, read_table, stream_table, table_path
from tidemark.sources.text import stream_lines_files
from tidemark.streaming import jobs
from tidemark.streaming.deliveries import settle_lines
from tidemark.streaming.ledger_job import LedgerJob
from tidemark.streaming.messages import reassembly_outputs, read_messages
from tidemark.streaming.report import read_report, reported
from tidemark.streaming.runner import StreamFailed, replay_checkpoint, run_stream


#: Files of a table that one micro-batch reads, at most.
BATCH_FILES = 1000


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or new_work_dir(spark, job)


# -- socket lines --------------------------------------------------------------------


def socket_word_count_job(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    interval: str = "1 second",
    bounded: bool = True,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Word counts per source and one-second batch of a line stream, no carry-over.

    Writes each micro-batch's counts and prints the first 10. Every line is
    counted once, also if it is sent again later.
    """
    root = _root(spark, "socket_word_count_job", root)
    lines = stream_lines_files(spark, table_path(tables_dir, "socket_lines"), batch_files)
    run_stream(lines, jobs.socket_word_count_outputs(f"{root}/counts"), f"{root}/checkpoint", interval=interval, available_now=bounded)
    return jobs.read_socket_word_counts(spark, f"{root}/counts")


def stream_lines(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    interval: str = "1 second",
    bounded: bool = True,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Land every received line once with the one-second batch that carried it."""
    root = _root(spark, "stream_lines", root)
    lines = stream_lines_files(spark, table_path(tables_dir, "socket_lines"), batch_files)
    run_stream(lines, jobs.land_outputs(f"{root}/lines"), f"{root}/checkpoint", interval=interval, available_now=bounded)
    landed = settle_lines(jobs.landed(spark, f"{root}/lines", lines.schema))
    return landed.select("line_id", "source", "received_at", batch_start("received_at").alias("batch_start"), "line")


# -- record log ------------------------------------------------------------------------


def _archive(spark: SparkSession, tables_dir: str, topics: list[str] | None = None, batch_files: int = BATCH_FILES) -> DataFrame:
    return stream_archive(spark, table_path(tables_dir, "topic_records"), topics, batch_files)


def stream_records(
    spark: SparkSession, tables_dir: str, topics: list[str] | None = None, root: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Every record of ``topics`` (default all) once, decoded, from the earliest offset."""
    root = _root(spark, "stream_records", root)
    stream = _archive(spark, tables_dir, topics, batch_files)
    run_stream(stream, jobs.land_outputs(f"{root}/records"), f"{root}/checkpoint", available_now=True)
    return decode_records(canonical_records(jobs.landed(spark, f"{root}/records", stream.schema), keep=("key", "value", "timestamp")))


def topic_tail_job(
    spark: SparkSession,
    tables_dir: str,
    topics: list[str] | None = None,
    start: dt.datetime | str = "2026-03-02T03:00:00Z",
    root: str | None = None,
    interval: str = "1 second",
    bounded: bool = True,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """A live tail from ``start``: decoded key and value plus the trace line.

    ``start`` stands for the launch time of a subscription at ``latest``.
    Prints the first 10 key/value pairs of each micro-batch.
    """
    root = _root(spark, "topic_tail_job", root)
    stream = _archive(spark, tables_dir, topics, batch_files).where(F.col("timestamp") >= timestamp_literal(start))
    run_stream(stream, jobs.topic_tail_outputs(f"{root}/tail"), f"{root}/checkpoint", interval=interval, available_now=bounded)
    records = decode_records(canonical_records(jobs.landed(spark, f"{root}/tail", stream.schema), keep=("key", "value")))
    return records.select("topic", "partition", "offset", "key", "value", trace_line().alias("trace"))


def resume_from_ledger(spark: SparkSession, tables_dir: str, root: str | None = None, batch_files: int = BATCH_FILES) -> DataFrame:
    """Stream the log from the offsets stored in the ledger, per partition.

    The ledger is read (and its unparseable offsets reported) before the
    stream starts. A restart on the same ``root`` keeps the start offsets of the
    first run. Only coordinates are landed, so a record counts once however
    often it is delivered.
    """
    root = _root(spark, "resume_from_ledger", root)
    if path_exists(spark, f"{root}/starts/_SUCCESS"):
        starts = spark.read.parquet(f"{root}/starts")
    else:
        ledger = read_table(spark, tables_dir, "offset_ledger")
        LedgerJob(spark, root, ledger).report_rejects()
        starts = stored_offsets(ledger).select(*PARTITION_KEY, F.col("offset").alias("start_offset"))
        starts = materialize(starts, f"{root}/starts")
    stream = _archive(spark, tables_dir, batch_files=batch_files).select(*PARTITION_KEY, "offset")
    run_stream(stream, jobs.land_outputs(f"{root}/read"), f"{root}/checkpoint", available_now=True)
    wanted = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return (
        jobs.landed(spark, f"{root}/read", stream.schema)
        .distinct()
        .join(starts, PARTITION_KEY, "left")
        .groupBy(*PARTITION_KEY, "start_offset")
        .agg(F.count_if(wanted).alias("records_read"), F.min(F.when(wanted, F.col("offset"))).alias("first_offset_read"))
    )


# -- offset ledger job -------------------------------------------------------------------


def _ledger_job(spark: SparkSession, tables_dir: str, root: str | None, job: str, **kwargs) -> LedgerJob:
    ledger = read_table(spark, tables_dir, "offset_ledger")
    return LedgerJob(spark, _root(spark, job, root), ledger, **kwargs)


def offset_ledger_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Consume the log from the earliest offset, count words per batch, store offsets.

    Returns the final ledger: one row per partition of the log or the stored
    ledger.
    """
    job = _ledger_job(spark, tables_dir, root, "offset_ledger_job")
    job.report_rejects()
    job.run(_archive(spark, tables_dir, batch_files=batch_files))
    return job.final_ledger()


def ledger_batch_word_counts(
    spark: SparkSession, tables_dir: str, root: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """The ledger job's word counts per 5-second batch, written before each ledger update."""
    job = _ledger_job(spark, tables_dir, root, "ledger_batch_word_counts")
    job.run(_archive(spark, tables_dir, batch_files=batch_files))
    return job.word_counts()


def stream_report_job(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    interval: dt.timedelta = dt.timedelta(seconds=5),
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """What each micro-batch of the ledger job read per partition, and whether it kept to its ``interval``."""
    job = _ledger_job(spark, tables_dir, root, "stream_report_job")
    stream = _archive(spark, tables_dir, batch_files=batch_files)
    run_stream(stream, reported(job.process(), f"{job.root}/report"), job.checkpoint, available_now=True)
    return read_report(spark, f"{job.root}/report", interval)


def offset_ledger_resume_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, fail_epoch: int = 0, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Fail the ledger job inside a batch, restart it from its checkpoint, finish.

    The failing batch stops after its word counts and before its ledger
    write; the restarted query re-runs it with the same epoch id and records.
    The final ledger equals that of an uninterrupted run.
    """
    root = _root(spark, "offset_ledger_resume_job", root)
    ledger = read_table(spark, tables_dir, "offset_ledger")
    failing = LedgerJob(spark, root, ledger, fail_before_ledger=lambda e: e == fail_epoch)
    failing.report_rejects()
    try:
        failing.run(_archive(spark, tables_dir, batch_files=batch_files))
    except StreamFailed:
        pass
    resumed = LedgerJob(spark, root, ledger)
    resumed.run(_archive(spark, tables_dir, batch_files=batch_files))
    return resumed.final_ledger()


def offset_ledger_replay_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Rerun the ledger job from the earliest offset under a new run id.

    The run id is one more than the largest in the commit history; the run
    gets a new checkpoint folder, so saved progress is ignored without
    deleting it, and earlier runs' commits stay readable beside the new ones.
    Returns the new run's offset per log partition.
    """
    root = _root(spark, "offset_ledger_replay_job", root)
    commits = read_table(spark, tables_dir, "commit_log")
    run_id = next_run_id(commits)
    ledger = read_table(spark, tables_dir, "offset_ledger")
    job = LedgerJob(
        spark, root, ledger, run_id=run_id, base_commits=commits, checkpoint=replay_checkpoint(f"{root}/checkpoints", run_id)
    )
    job.run(_archive(spark, tables_dir, batch_files=batch_files))
    mine = job.run_commits()
    latest = mine.groupBy(*PARTITION_KEY).agg(
        F.max_by("until_offset", F.struct("batch_id", "until_offset")).alias("offset")
    )
    return latest.select(F.lit(run_id).cast("bigint").alias("run_id"), *PARTITION_KEY, "offset")


# -- keyed state and messages -------------------------------------------------------------


def compact_topic(
    spark: SparkSession, tables_dir: str, topic: str = "account-state", root: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """The keyed state topic as a table: latest value per key, tombstones deleting.

    Each micro-batch is merged into the table, rewriting only the buckets of
    its keys.
    """
    root = _root(spark, "compact_topic", root)
    table = jobs.state_table(f"{root}/table")
    run_stream(_archive(spark, tables_dir, [topic], batch_files), jobs.compaction_outputs(table), f"{root}/checkpoint", available_now=True)
    return live_rows(table.read(spark))


def reassemble_complete_messages(
    spark: SparkSession, tables_dir: str, root: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Each message once, when all its chunks have arrived, however late the last one is."""
    root = _root(spark, "reassemble_complete_messages", root)
    chunks = stream_table(spark, table_path(tables_dir, "message_chunks"), MESSAGE_CHUNKS, batch_files)
    run_stream(chunks, reassembly_outputs(root), f"{root}/checkpoint", available_now=True)
    return read_messages(spark, root)


def exactly_once_outputs(
    spark: SparkSession, tables_dir: str, root: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Audit of the ledger job: does it count every record of the log once?

    One row per 5-second batch: the tokens the job counted, the tokens in the
    log itself, and whether they agree; ``ledger_ok`` tells whether every log
    partition's stored offset is its largest offset plus one. Run it on the
    ``root`` of an earlier run to audit that run, crashes included.
    """
    root = _root(spark, "exactly_once_outputs", root)
    job = LedgerJob(spark, root, read_table(spark, tables_dir, "offset_ledger"))
    job.run(_archive(spark, tables_dir, batch_files=batch_files))
    raw = read_table(spark, tables_dir, "topic_records")
    recs = with_batch_id(canonical_records(raw, keep=("value", "timestamp"))).withColumn("value", decode_utf8("value"))

    def tokens(counts: DataFrame, name: str) -> DataFrame:
        return counts.groupBy("batch_id").agg(F.sum("n").cast("bigint").alias(name))

    both = tokens(job.word_counts(), "tokens_counted").join(
        tokens(word_count(recs, "value", by=["batch_id"]), "tokens_expected"), "batch_id", "full_outer"
    )
    ends = raw.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("_end"))
    behind = ends.join(job.final_ledger(), PARTITION_KEY, "left").where(~F.col("offset").eqNullSafe(F.col("_end")))
    return both.na.fill(0, ["tokens_counted", "tokens_expected"]).select(
        "batch_id",
        "tokens_counted",
        "tokens_expected",
        (F.col("tokens_counted") == F.col("tokens_expected")).alias("consistent"),
        behind.agg(F.count(F.lit(1)) == 0).scalar().alias("ledger_ok"),
    )


# -- events by their own time ---------------------------------------------------------------


def trending_words_job(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    window: dt.timedelta = dt.timedelta(minutes=10),
    k: int = 20,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Per ten minutes of all line feeds, the words whose share rose most against the ten minutes before."""
    root = _root(spark, "trending_words_job", root)
    lines = stream_lines_files(spark, table_path(tables_dir, "socket_lines"), batch_files)
    run_stream(lines, jobs.land_outputs(f"{root}/lines"), f"{root}/checkpoint", available_now=True)
    start = F.timestamp_micros(floor_micros("received_at", int(window / dt.timedelta(microseconds=1))))
    landed = settle_lines(jobs.landed(spark, f"{root}/lines", lines.schema)).withColumn("at", start)
    return rising_words(word_count(landed, "line", by=["at"]), window, k)


def _landed_events(spark: SparkSession, tables_dir: str, root: str, topic: str, batch_files: int) -> DataFrame:
    """The records of ``topic`` read as a stream, each once, decoded."""
    stream = _archive(spark, tables_dir, [topic], batch_files)
    run_stream(stream, jobs.land_outputs(f"{root}/events"), f"{root}/checkpoint", available_now=True)
    return decode_records(canonical_records(jobs.landed(spark, f"{root}/events", stream.schema), keep=("key", "value")))


def account_sessions_job(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "app-events",
    gap: dt.timedelta = dt.timedelta(minutes=30),
    root: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Each account's sessions of activity, by the time the events happened.

    Late events extend or join the sessions they belong to. Events without
    a key or a time of their own are left out.
    """
    events = _landed_events(spark, tables_dir, _root(spark, "account_sessions_job", root), topic, batch_files)
    timed = events.select("key", producer_time("value").alias("at")).where(F.col("key").isNotNull() & F.col("at").isNotNull())
    return sessions(timed, gap)


def error_rate_job(
    spark: SparkSession, tables_dir: str, topic: str = "app-events", root: str | None = None, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Events, errors and their share per component and minute of the events' own time.

    A late event counts in its own minute: each micro-batch writes what it adds
    to the minutes of its events, those written before included.
    """
    root = _root(spark, "error_rate_job", root)
    run_stream(_archive(spark, tables_dir, [topic], batch_files), jobs.error_count_outputs(f"{root}/minutes"), f"{root}/checkpoint", available_now=True)
    return jobs.read_error_rates(spark, f"{root}/minutes")
