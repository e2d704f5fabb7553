"""Summaries, indexes and checksums kept beside the record log, and the questions they answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.comparison import batch_checksums, compare_batches, compare_hours, differing_records
from tidemark.operators.records import canonical_records
from tidemark.operators.summaries import hourly_summaries, range_stats
from tidemark.operators.time_index import hourly_starts, time_index
from tidemark.sources.sinks import materialize, materialize_once
from tidemark.sources.storage import new_work_dir
from tidemark.sources.tables import read_table


def log_range_stats_job(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | str = "2026-03-02T01:00:00Z",
    until: dt.datetime | str = "2026-03-02T05:00:00Z",
    out_dir: str | None = None,
) -> DataFrame:
    """Records, words, different words and value sizes per topic in a range of full hours.

    The log is read once, for the hourly summaries in ``out_dir/hours``. Every
    range is answered from them; a later run with the same ``out_dir`` doesn't read the log.
    """
    records = canonical_records(read_table(spark, tables_dir, "topic_records"), keep=("value", "timestamp"))
    hours = materialize_once(hourly_summaries(records), f"{out_dir or new_work_dir(spark, 'log_range_stats_job')}/hours")
    return range_stats(hours, start, until)


def time_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per partition and full hour, the offset from which a consumer must read to miss nothing logged since.

    Written first is ``out_dir/blocks``, an index from time to offset; the hourly starts
    come from it alone, and ``offsets_since`` answers any other point in time.
    """
    raw = read_table(spark, tables_dir, "topic_records")
    return hourly_starts(materialize_once(time_index(raw), f"{out_dir or new_work_dir(spark, 'time_index_job')}/blocks"))


def compare_logs(original: DataFrame, copy: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Every record that a copy of the log lacks, has in addition or has changed: ``topic, partition, offset, difference``.

    Both logs have one row per record. ``out_dir/batches`` and ``out_dir/hours`` tell for
    each 5-second batch and hour whether they agree; records are compared only in
    batches that don't. The same check shows whether a replay gave what the first run did.
    """
    out = out_dir or new_work_dir(original.sparkSession, "compare_logs")
    batches = materialize(compare_batches(batch_checksums(original), batch_checksums(copy)), f"{out}/batches")
    materialize(compare_hours(batches), f"{out}/hours")
    return differing_records(original, copy, batches)
