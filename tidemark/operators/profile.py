"""Profiles of a record log: deliveries, conflicts, gaps, skew, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8, utf8_valid
from tidemark.operators.records import COORDINATE

# Offsets are cut into ranges of this many positions for gap finding, so no
# task ever orders a whole partition of the log.
GAP_BUCKET = 1 << 20


def delivery_counts(raw: DataFrame) -> DataFrame:
    """Rows per record coordinate: ``topic, partition, offset, deliveries``."""
    return raw.groupBy(*COORDINATE).agg(F.count(F.lit(1)).alias("deliveries"))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Per partition: rows, distinct offsets, repeats and offsets seen twice or more."""
    per = delivery_counts(raw)
    agg = per.groupBy("topic", "partition").agg(
        F.sum("deliveries").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("deliveries") > 1).alias("repeated_offsets"),
    )
    return agg.select(
        "topic", "partition", "rows", "records", (F.col("rows") - F.col("records")).alias("repeats"), "repeated_offsets"
    )


def conflicting_coordinates(raw: DataFrame) -> DataFrame:
    """Coordinates delivered with different key, value or timestamp bytes.

    ``versions`` counts distinct ``(key, value, timestamp)``; two nulls are
    equal, null differs from any bytes. ``deliveries`` counts rows.
    """
    version = F.struct("key", "value", "timestamp")
    agg = raw.groupBy(*COORDINATE).agg(
        F.count_distinct(version).alias("versions"), F.count(F.lit(1)).alias("deliveries")
    )
    return agg.where(F.col("versions") > 1)


def invalid_utf8(raw: DataFrame) -> DataFrame:
    """Coordinates where any delivery has a key or value that is not UTF-8.

    ``value_text`` is decoded from the delivery with the least value bytes,
    null last.
    """
    bad_key = F.col("key").isNotNull() & ~utf8_valid("key")
    bad_value = F.col("value").isNotNull() & ~utf8_valid("value")
    agg = raw.repartition(*COORDINATE).groupBy(*COORDINATE).agg(
        F.bool_or(bad_key).alias("bad_key"),
        F.bool_or(bad_value).alias("bad_value"),
        F.min(F.struct(F.col("value").isNull().alias("n"), F.col("value").alias("v"))).alias("_least"),
    )
    return agg.where(F.col("bad_key") | F.col("bad_value")).select(
        *COORDINATE, "bad_key", "bad_value", decode_utf8("_least.v").alias("value_text")
    )


def topic_partition_stats(records: DataFrame) -> DataFrame:
    """Per partition profile of canonical records."""
    size = F.octet_length("value")
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(size == 0).alias("empty_values"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def partition_skew(coordinates: DataFrame) -> DataFrame:
    """Per topic: partitions, records, largest partition, mean and max/mean."""
    per = coordinates.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("n").cast("bigint").alias("records"), F.max("n").alias("max_records")
    )
    mean = F.col("records") / F.col("partitions")
    return agg.select(
        "topic", "partitions", "records", "max_records", mean.alias("mean_records"), (F.col("max_records") / mean).alias("skew")
    )


def offset_gaps(coordinates: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets inside each partition's retained range.

    Offsets are cut into fixed ranges. Gaps inside a range come from ordering
    that range alone; gaps across range borders come from one summary row
    (least and greatest offset) per range. Every gap is found exactly once and
    no task orders more than one range of one partition.
    """
    pts = coordinates.select("topic", "partition", "offset").withColumn(
        "_b", F.floor(F.col("offset") / F.lit(bucket)).cast("bigint")
    )
    w_in = Window.partitionBy("topic", "partition", "_b").orderBy("offset")
    inner = pts.withColumn("_prev", F.lag("offset").over(w_in)).where(F.col("offset") - F.col("_prev") > 1)
    inner = inner.select("topic", "partition", (F.col("_prev") + 1).alias("gap_from"), F.col("offset").alias("gap_until"))
    ranges = pts.groupBy("topic", "partition", "_b").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    w_b = Window.partitionBy("topic", "partition").orderBy("_b")
    border = ranges.withColumn("_prev_hi", F.lag("_hi").over(w_b)).where(F.col("_lo") - F.col("_prev_hi") > 1)
    border = border.select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_from"), F.col("_lo").alias("gap_until"))
    gaps = inner.unionByName(border)
    return gaps.withColumn("missing", F.col("gap_until") - F.col("gap_from"))


def hot_keys(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's records.

    A record's key is the least key among its deliveries, null last; null
    keys form one group. Counts are reduced per task before the shuffle, so a
    key holding a third of the log costs one row per task.
    """
    least = raw.repartition(*COORDINATE).groupBy(*COORDINATE).agg(
        F.min(F.struct(F.col("key").isNull().alias("n"), F.col("key").alias("k"))).alias("_k")
    )
    keyed = least.select("topic", "partition", decode_utf8("_k.k").alias("key"))
    per_part = keyed.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_part.groupBy("topic", "key").agg(
        F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("partitions")
    )
    totals = per_part.groupBy("topic").agg(F.sum("n").alias("_total"))
    joined = per_key.join(totals, "topic")
    fraction = F.col("records") / F.col("_total")
    return joined.where(fraction >= F.lit(share)).select(
        "topic", "key", "records", fraction.alias("fraction"), "partitions"
    )
