"""Keyed state from a record log: compaction and point-in-time snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8

# Order that decides the latest record of a key.
LATEST = ["timestamp", "partition", "offset"]


def latest_per_key(records: DataFrame) -> DataFrame:
    """Per non-null key, its latest record by timestamp, then partition, then offset.

    Keys and values are decoded; a null value (a tombstone) is kept as null so
    the caller decides whether it deletes. ``max_by`` reduces per task before
    the shuffle, so a hot key costs one candidate per task.
    """
    decoded = records.where(F.col("key").isNotNull()).select(
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), *LATEST
    )
    winner = F.max_by(F.struct("value", *LATEST), F.struct(*LATEST))
    out = decoded.groupBy("key").agg(winner.alias("_w"))
    return out.select(
        "key",
        F.col("_w.value").alias("value"),
        F.col("_w.timestamp").alias("updated_at"),
        F.col("_w.partition").alias("partition"),
        F.col("_w.offset").alias("offset"),
    )


def live_rows(table: DataFrame) -> DataFrame:
    """Rows of a compacted table whose latest value is not a tombstone."""
    return table.where(F.col("value").isNotNull())


def field_value(value: Column | str, field: str) -> Column:
    """The text after the first ``field=`` up to the next space, null when absent."""
    v = F.col(value) if isinstance(value, str) else value
    pattern = f"{field}=([^ ]*)"
    return F.when(v.rlike(pattern), F.regexp_extract(v, pattern, 1))


def labelled_piece(value: Column | str, label: str) -> Column:
    """What follows ``label=`` in the first space-separated piece that starts so, null without one."""
    v = F.col(value) if isinstance(value, str) else value
    pattern = f"(?:\\A| ){label}=([^ ]*)"
    return F.when(v.rlike(pattern), F.regexp_extract(v, pattern, 1))


def change_events(records: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Each keyed record as a change of the compacted table.

    ``records`` has ``key, value, timestamp, partition, offset`` (decoded,
    non-null keys). Per key, in (timestamp, partition, offset) order, a
    record is an ``insert`` when the key was absent or deleted before it and
    its value is not null, an ``update`` when the key was live, a ``delete``
    when its value is null and the key was live, and ``none`` otherwise.

    The previous record of a key is found within fixed time buckets, and the
    state at the end of the key's previous non-empty bucket comes from one
    summary row per key and bucket. A key holding a third of the log is so
    ordered a bucket at a time, never whole in one task.
    """
    b = F.date_trunc("minute", F.col("timestamp")) if bucket == "1 minute" else F.window("timestamp", bucket).start
    rows = records.withColumn("_b", b).withColumn("_live", F.col("value").isNotNull())
    order = ["timestamp", "partition", "offset"]
    w_in = Window.partitionBy("key", "_b").orderBy(*order)
    rows = rows.withColumn("_prev_live", F.lag("_live").over(w_in))
    ends = rows.groupBy("key", "_b").agg(F.max_by("_live", F.struct(*order)).alias("_end_live"))
    w_b = Window.partitionBy("key").orderBy("_b")
    carried = ends.select("key", "_b", F.lag("_end_live").over(w_b).alias("_carry"))
    joined = rows.join(carried, ["key", "_b"])
    before = F.coalesce(F.col("_prev_live"), F.col("_carry"), F.lit(False))
    kind = (
        F.when(F.col("_live") & ~before, F.lit("insert"))
        .when(F.col("_live"), F.lit("update"))
        .when(before, F.lit("delete"))
        .otherwise(F.lit("none"))
    )
    return joined.select("key", "value", *order, kind.alias("change"))
