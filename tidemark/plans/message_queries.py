"""Queries over chunked messages (the ``message_chunks`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import messages
from tidemark.sources.sinks import materialize
from tidemark.sources.storage import new_work_dir
from tidemark.sources.tables import read_table


def ordered_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's chunks joined in order with no separator."""
    return messages.reassemble(read_table(spark, tables_dir, "message_chunks"))


def incomplete_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages missing chunks, with the missing numbers; written to a quarantine table."""
    status = messages.completeness(read_table(spark, tables_dir, "message_chunks"))
    missing = status.where(F.size("missing_chunks") > 0)
    return materialize(missing, out_dir or new_work_dir(spark, "incomplete_messages"))


def chunk_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: first chunk time, completion time and the delay between."""
    return messages.arrival_delays(read_table(spark, tables_dir, "message_chunks"))


def chunk_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of first arrival: completed messages, and approximate median,
    90th and 99th percentile and exact maximum of their completion delay."""
    from tidemark.operators.sketches import quantiles

    delays = messages.arrival_delays(read_table(spark, tables_dir, "message_chunks")).where(F.col("delay_ms").isNotNull())
    hourly = delays.groupBy(F.date_trunc("hour", "first_sent_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        quantiles("delay_ms", [0.5, 0.9, 0.99]).alias("_q"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    return hourly.select(
        "hour",
        "messages",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])],
        "max_delay_ms",
    )
