"""Queries over lines received from text feeds (the ``socket_lines`` table).

A batch is one source and one second of arrival time (``batch_start``), the
micro-batch a one-second socket stream would have produced. Rows repeating a
``line_id`` are copies of one line and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import split_words as tokens_of
from tidemark.functions.time import batch_start
from tidemark.operators.stitching import joined_feed, resent_lines
from tidemark.operators.tables import top_k_per_group
from tidemark.operators.text import lines_containing, word_count
from tidemark.sources.sinks import materialize
from tidemark.sources.storage import new_work_dir
from tidemark.sources.tables import read_table

BATCH = ["source", "batch_start"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; copies collapse (a hash aggregate on all columns)."""
    return lines.distinct()


def _batched(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = distinct_lines(read_table(spark, tables_dir, "socket_lines"))
    return lines.withColumn("batch_start", batch_start("received_at"))


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token list of every received line, repeats kept."""
    return read_table(spark, tables_dir, "socket_lines").select("line_id", tokens_of("line").alias("words"))


def socket_needle_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line-count job per one-second batch: lines, lines with ``a``, with ``b``."""
    return _batched(spark, tables_dir).groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("lines"), *lines_containing("line", ["a", "b"])
    )


def batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies per source and one-second batch, never carried over."""
    return word_count(_batched(spark, tables_dir), "line", by=BATCH)


def top_words_per_batch(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each batch, ties by word."""
    counts = batch_word_counts(spark, tables_dir)
    order = [F.col("n").desc(), F.col("word").asc()]
    top = top_k_per_group(counts, BATCH, order, k)
    return top.select(*BATCH, F.col("rank").cast("int"), "word", "n")


def socket_word_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-stream word frequencies per source, with the seconds each word occurs in.

    Per-second counts first, then their sum: the check that batch counts add
    up to the totals.
    """
    per_second = word_count(_batched(spark, tables_dir), "line", by=BATCH)
    return per_second.groupBy("source", "word").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("batches")
    )


__all__ = [
    "feed_silences",
    "batch_word_counts",
    "distinct_lines",
    "socket_needle_counts_per_batch",
    "socket_word_count_totals",
    "split_words",
    "top_words_per_batch",
]


def feed_silences(spark: SparkSession, tables_dir: str, limit_seconds: int = 60) -> DataFrame:
    """Per feed, the stretches longer than ``limit_seconds`` with no line received.

    One row per pair of consecutive arrival times of a source further apart
    than the limit: ``silent_from`` (the last line before), ``silent_until``
    (the next line) and ``seconds`` between them, rounded down. Arrivals are
    ordered within hourly buckets, and one summary row per source and hour
    links the buckets, so the busiest feed is never ordered whole in one task.
    """
    times = distinct_lines(read_table(spark, tables_dir, "socket_lines")).select("source", "received_at").distinct()
    times = times.withColumn("_h", F.date_trunc("hour", "received_at"))
    w_in = Window.partitionBy("source", "_h").orderBy("received_at")
    inner = times.select(
        "source", F.lag("received_at").over(w_in).alias("silent_from"), F.col("received_at").alias("silent_until")
    ).where(F.col("silent_from").isNotNull())
    hours = times.groupBy("source", "_h").agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    w_h = Window.partitionBy("source").orderBy("_h")
    border = hours.select(
        "source", F.lag("_last").over(w_h).alias("silent_from"), F.col("_first").alias("silent_until")
    ).where(F.col("silent_from").isNotNull())
    gaps = inner.unionByName(border)
    micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return gaps.where(micros > limit_seconds * 1_000_000).select(
        "source", "silent_from", "silent_until", F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("seconds")
    )


def stitch_feed(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Join the stretches of feeds that reconnect and send earlier lines again: ``source, stretch, received, resent``.

    ``lines`` has ``source, stretch, position, line`` and no line ids. ``out_dir/feed`` holds the
    joined feeds, each line with its position; lines that repeat for other reasons stay.
    """
    out = out_dir or new_work_dir(lines.sparkSession, "stitch_feed")
    stretches = materialize(resent_lines(lines), f"{out}/stretches")
    materialize(joined_feed(lines, stretches), f"{out}/feed")
    return stretches
