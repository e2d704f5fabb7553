"""Chunked messages: retransmissions, completeness and reassembly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.tables import ordered_concat


def first_chunks(chunks: DataFrame) -> DataFrame:
    """One row per ``(message_id, chunk_no)``: the first arrival by sent_at, then text.

    Also carries the message's ``chunk_count`` as sent with that chunk.
    """
    first = F.min(F.struct("sent_at", F.col("chunk").isNull().alias("_null"), "chunk", "chunk_count"))
    return chunks.groupBy("message_id", "chunk_no").agg(first.alias("_f")).select(
        "message_id",
        "chunk_no",
        F.col("_f.sent_at").alias("sent_at"),
        F.col("_f.chunk").alias("chunk"),
        F.col("_f.chunk_count").alias("chunk_count"),
    )


def reassemble(chunks: DataFrame) -> DataFrame:
    """Per message: distinct chunk numbers present and their texts joined in order."""
    ordered = F.array_sort(F.collect_list(F.struct("chunk_no", "chunk")))
    per = first_chunks(chunks).groupBy("message_id").agg(F.count(F.lit(1)).alias("chunks"), ordered.alias("_parts"))
    return per.select("message_id", "chunks", F.array_join("_parts.chunk", "").alias("text"))


def completeness(chunks: DataFrame) -> DataFrame:
    """Per message: expected chunks, distinct received numbers in range, missing numbers.

    ``expected`` is the largest ``chunk_count`` among the message's rows; the
    missing numbers are those of ``0 .. expected - 1`` that never arrived.
    """
    per = chunks.groupBy("message_id").agg(
        F.max("chunk_count").alias("expected"), F.collect_set("chunk_no").alias("_seen")
    )
    in_range = F.filter("_seen", lambda n: (n >= 0) & (n < F.col("expected")))
    wanted = F.when(F.col("expected") > 0, F.sequence(F.lit(0), F.col("expected") - 1)).otherwise(F.array().cast("array<int>"))
    return per.select(
        "message_id",
        F.col("expected").cast("int"),
        F.size(in_range).cast("int").alias("received"),
        F.array_sort(F.array_except(wanted, F.col("_seen"))).alias("missing_chunks"),
    )


def complete_messages(chunks: DataFrame) -> DataFrame:
    """Messages with every chunk: ``message_id, text, completed_at``.

    ``completed_at`` is the latest first arrival among the chunk numbers, the
    moment the last missing chunk arrived.
    """
    firsts = first_chunks(chunks)
    status = completeness(chunks).where(F.size("missing_chunks") == 0).select("message_id", "expected")
    in_range = firsts.join(status, "message_id").where(F.col("chunk_no") < F.col("expected"))
    text = ordered_concat(in_range, ["message_id"], "chunk", ["chunk_no"], name="text")
    done = in_range.groupBy("message_id").agg(F.max("sent_at").alias("completed_at"))
    return text.join(done, "message_id").select("message_id", "text", "completed_at")


def arrival_delays(chunks: DataFrame) -> DataFrame:
    """Per message: when its first chunk was sent, when it became complete and
    the delay between in whole milliseconds, rounded down (null while
    incomplete)."""
    firsts = first_chunks(chunks)
    status = completeness(chunks).select("message_id", "expected", (F.size("missing_chunks") == 0).alias("complete"))
    in_range = firsts.join(status, "message_id").where(F.col("chunk_no") < F.col("expected"))
    done = in_range.groupBy("message_id").agg(F.max("sent_at").alias("_last"))
    first = chunks.groupBy("message_id").agg(F.min("sent_at").alias("first_sent_at"))
    out = status.join(first, "message_id").join(done, "message_id", "left")
    completed = F.when(F.col("complete"), F.col("_last"))
    return out.select(
        "message_id",
        "expected",
        "first_sent_at",
        completed.alias("completed_at"),
        F.floor((F.unix_micros(completed) - F.unix_micros("first_sent_at")) / F.lit(1000)).cast("bigint").alias("delay_ms"),
    )
