"""A sparse index from time to offset, for consumers that start at a point in time.

Offsets of a partition are cut into blocks. The index has one row per block and full
hour with records in it. Timestamps need not rise with offsets: the start offset for a
time is the least one of any record at or after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import timestamp_literal

#: Offsets of a block. A lookup reads at most one block of each partition.
BLOCK = 1 << 14
PARTITION = ["topic", "partition"]
#: Blocks up to this number are named in the filter of the scan, so that it skips other row groups.
NAMED_BLOCKS = 200


def time_index(raw: DataFrame, block: int = BLOCK) -> DataFrame:
    """``topic, partition, block, hour, records, first_offset, following, latest, last_offset``.

    A record delivered more than once counts at its earliest timestamp. ``following`` counts the
    block's records from ``first_offset`` on, of whatever hour. The log's coordinates
    and timestamps are shuffled once, by block, so a busy partition is spread over many tasks.
    """
    placed = raw.select(*PARTITION, _block("offset", block), "offset", "timestamp").repartition(*PARTITION, "block")
    records = placed.groupBy(*PARTITION, "block", "offset").agg(F.min("timestamp").alias("timestamp"))
    backwards = Window.partitionBy(*PARTITION, "block").orderBy(F.col("offset").desc())
    ranked = records.withColumn("_following", F.row_number().over(backwards).cast("bigint"))
    return ranked.groupBy(*PARTITION, "block", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("_following").alias("following"),
        F.max("timestamp").alias("latest"),
        F.max("offset").alias("last_offset"),
    )


def _block(offset: str, block: int):
    return F.floor(F.col(offset) / F.lit(block)).cast("bigint").alias("block")


def hourly_starts(index: DataFrame) -> DataFrame:
    """Per partition and full hour of the log: ``topic, partition, mark, start_offset, to_read, older``.

    ``to_read`` counts the records from ``start_offset`` on, ``older`` those of them before the
    mark. Marks run from the hour of the log's first record to that of its last.
    A partition without a record since the mark starts behind its last offset.
    Only the index is read.
    """
    first, last = index.agg(F.min("hour")).scalar(), index.agg(F.max("hour")).scalar()
    hours = index.groupBy(*PARTITION, "hour").agg(
        F.min(F.struct("first_offset", "block", "following")).alias("_start"),
        F.sum("records").alias("_records"),
    )
    since = Window.partitionBy(*PARTITION).orderBy(F.col("hour").desc())
    # An hour's answer holds for every mark after the hour with records before it.
    step = F.expr("INTERVAL 1 HOUR")
    answers = hours.withColumn("_first", first).select(
        *PARTITION,
        "hour",
        F.coalesce(F.lead("hour").over(since) + step, "_first").alias("_from"),
        F.min("_start").over(since).alias("_start"),
        F.sum("_records").over(since).alias("_newer"),
    ).withColumn("mark", F.explode(F.sequence("_from", "hour", step)))
    blocks = index.groupBy(*PARTITION, "block").agg(F.sum("records").alias("_in_block"))
    later = Window.partitionBy(*PARTITION).orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = blocks.select(*PARTITION, "block", F.coalesce(F.sum("_in_block").over(later), F.lit(0)).alias("_later"))
    to_read = F.col("_start.following") + F.col("_later")
    found = answers.withColumn("block", F.col("_start.block")).join(later_blocks, [*PARTITION, "block"]).select(
        *PARTITION, "mark", F.col("_start.first_offset").alias("start_offset"), to_read.alias("to_read"), (to_read - F.col("_newer")).alias("older")
    )
    read_up = index.groupBy(*PARTITION).agg(F.max("last_offset").alias("_end"), F.max("hour").alias("_until")).withColumn("_last", last)
    behind = read_up.where(F.col("_until") < F.col("_last")).select(
        *PARTITION,
        F.explode(F.sequence(F.col("_until") + step, "_last", step)).alias("mark"),
        (F.col("_end") + 1).alias("start_offset"),
        F.lit(0).cast("bigint").alias("to_read"),
        F.lit(0).cast("bigint").alias("older"),
    )
    return found.unionByName(behind)


def offsets_since(index: DataFrame, raw: DataFrame, at: dt.datetime | str, block: int = BLOCK) -> DataFrame:
    """Per partition, the offset from which to read to miss no record at or after ``at``: ``topic, partition, start_offset``.

    ``index`` is the ``time_index`` of ``raw`` with the same ``block``. Hours after that of ``at`` are
    answered by the index. Within its hour, only the first block that reaches ``at`` is read.
    """
    time = timestamp_literal(at)
    reaching = F.when((F.col("hour") == F.date_trunc("hour", time)) & (F.col("latest") >= time), F.col("block"))
    known = index.groupBy(*PARTITION).agg(
        F.min(F.when(F.col("hour") > time, F.col("first_offset"))).alias("_after"),
        F.min(reaching).alias("block"),
        (F.max("last_offset") + 1).alias("_end"),
    )
    wanted = known.where("block IS NOT NULL").select(*PARTITION, "block")
    few = wanted.limit(NAMED_BLOCKS + 1).collect()
    rows = raw.select(*PARTITION, "offset", "timestamp")
    if len(few) <= NAMED_BLOCKS:
        named = F.lit(False)
        for r in few:
            inside = F.col("offset").between(r.block * block, (r.block + 1) * block - 1)
            named = named | ((F.col("topic") == r.topic) & (F.col("partition") == r.partition) & inside)
        rows = rows.where(named)
    # Repeats count at their earliest time, so they are settled before the comparison.
    near = rows.withColumn("block", _block("offset", block)).join(wanted, [*PARTITION, "block"], "left_semi")
    settled = near.groupBy(*PARTITION, "offset").agg(F.min("timestamp").alias("timestamp")).where(F.col("timestamp") >= time)
    read = settled.groupBy(*PARTITION).agg(F.min("offset").alias("_read"))
    return known.join(read, PARTITION, "left").select(
        *PARTITION, F.coalesce(F.least("_read", "_after"), "_end").alias("start_offset")
    )
