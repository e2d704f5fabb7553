"""Compare two logs from the top down: checksums first, whole records only where they differ."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import batch_id, batch_time
from tidemark.operators.records import COORDINATE

CONTENT = ["key", "value", "timestamp"]
BATCH = ["hour", "batch_id"]
#: Differing batches up to this number are named in the filter of the scan, so that it skips the records of others.
NAMED_BATCHES = 200


def _placed(records: DataFrame, seconds: int) -> DataFrame:
    return records.select(*COORDINATE, *CONTENT, F.date_trunc("hour", "timestamp").alias("hour"), batch_id("timestamp", seconds).alias("batch_id"))


def batch_checksums(records: DataFrame, seconds: int = 5) -> DataFrame:
    """``hour, batch_id, records, checksum`` of a log with one row per record.

    A checksum combines two 64-bit hashes of each record by exclusive or, so the order of
    records doesn't matter and every task sends one row per batch to the shuffle. Null and
    empty keys or values differ.
    """
    whole = [*COORDINATE, F.col("key").isNull(), "key", F.col("value").isNull(), "value", "timestamp"]
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *whole)).alias(f"hash_{seed}") for seed in (1, 2)]
    return _placed(records, seconds).groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("records"), F.struct(*hashes).alias("checksum")
    )


def compare_batches(original: DataFrame, copy: DataFrame) -> DataFrame:
    """``hour, batch_id, original_records, copy_records, agrees`` for every batch of either log, from their checksums."""
    sides = original.select(*BATCH, "records", "checksum").alias("o").join(copy.alias("c"), BATCH, "full_outer")
    return sides.select(
        *BATCH,
        F.coalesce("o.records", F.lit(0)).alias("original_records"),
        F.coalesce("c.records", F.lit(0)).alias("copy_records"),
        (F.col("o.records").eqNullSafe(F.col("c.records")) & F.col("o.checksum").eqNullSafe(F.col("c.checksum"))).alias("agrees"),
    )


def compare_hours(batches: DataFrame) -> DataFrame:
    """``hour, original_records, copy_records, differing_batches, agrees``, from ``compare_batches``."""
    return batches.groupBy("hour").agg(
        F.sum("original_records").alias("original_records"),
        F.sum("copy_records").alias("copy_records"),
        F.count_if(~F.col("agrees")).alias("differing_batches"),
        F.bool_and("agrees").alias("agrees"),
    )


def differing_records(original: DataFrame, copy: DataFrame, batches: DataFrame, seconds: int = 5) -> DataFrame:
    """``topic, partition, offset, difference`` of each record that is missing from the copy, extra in it or changed.

    Both logs have one row per record. Records are taken only from the ``batches`` that
    don't agree. A record whose timestamp changed makes the batches of both
    timestamps differ, so both of its rows are found. Rows are matched by digests, and
    no payload is shuffled.
    """
    differ = batches.where(~F.col("agrees")).select(*BATCH)
    few = [r.batch_id for r in differ.limit(NAMED_BATCHES + 1).collect()]

    def suspects(log: DataFrame, name: str) -> DataFrame:
        if len(few) <= NAMED_BATCHES:
            times = [(F.col("timestamp") >= batch_time(b, seconds)) & (F.col("timestamp") < batch_time(b + 1, seconds)) for b in few]
            log = log.where(reduce(or_, times, F.lit(False)))
        inside = _placed(log, seconds).join(differ, BATCH, "left_semi")
        content = F.struct(F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"), "timestamp")
        return inside.select(*COORDINATE, content.alias(name))

    both = suspects(original, "_original").join(suspects(copy, "_copy"), COORDINATE, "full_outer")
    difference = (
        F.when(F.col("_copy").isNull(), "missing").when(F.col("_original").isNull(), "extra").when(~F.col("_original").eqNullSafe(F.col("_copy")), "changed")
    )
    # Structs with null fields are compared field by field, nulls being equal.
    return both.select(*COORDINATE, difference.alias("difference")).where("difference IS NOT NULL")
