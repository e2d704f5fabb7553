"""Upkeep of an archived record log: old records, deleted accounts, more partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.offsets import parse_offset
from tidemark.operators.records import COORDINATE, canonical_records, record_coordinates
from tidemark.operators.state import LATEST

PARTITION = ["topic", "partition"]


def retention_starts(raw: DataFrame, ledger: DataFrame, keep: dt.timedelta) -> DataFrame:
    """Where each partition of the log may start: ``start_offset``, and the ``committed`` offset.

    A record is needed if the consumer has yet to read it, or if it is at most
    ``keep`` older than the log's last one. The first needed record is the start;
    without one it is the end of the partition. Where the ledger has several offsets
    for a partition the smallest counts; where it has none that parses,
    ``committed`` is null and every record is needed.
    """
    committed = ledger.groupBy(*PARTITION).agg(F.min(parse_offset("offset")).alias("committed"))
    ends = raw.groupBy(*PARTITION).agg(F.max("offset").alias("last"), F.max("timestamp").alias("newest"))
    newest = F.max("newest").over(Window.partitionBy())  # over one row per partition of the log
    bounds = ends.join(committed, PARTITION, "left").withColumn("oldest", newest - F.lit(keep))
    needed = F.col("committed").isNull() | (F.col("offset") >= F.col("committed")) | (F.col("timestamp") >= F.col("oldest"))
    first = F.min(F.when(needed, F.col("offset")))
    return (
        raw.select(*COORDINATE, "timestamp")
        .join(bounds, PARTITION)
        .groupBy(*PARTITION)
        .agg(F.coalesce(first, F.max("last") + 1).alias("start_offset"), F.max("committed").alias("committed"))
    )


def deleted_accounts(states: DataFrame) -> DataFrame:
    """Raw ``key`` of every account whose last record in ``states`` has no value."""
    records = canonical_records(states, keep=("key", "value", "timestamp")).where("key is not null")
    gone = F.max_by(F.col("value").isNull(), F.struct(*LATEST))
    return records.groupBy("key").agg(gone.alias("gone")).where("gone").select("key")


def records_of(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Coordinate and ``key`` of the rows that belong to ``accounts``, each pair once."""
    return raw.select(*COORDINATE, "key").join(accounts, "key", "left_semi").distinct()


def blank_records(raw: DataFrame, records: DataFrame) -> DataFrame:
    """All rows of ``raw``; those at the coordinates ``records`` have neither key nor value."""
    marks = record_coordinates(records).withColumn("_blank", F.lit(True))
    kept = {c: F.when(F.col("_blank").isNull(), F.col(c)) for c in ("key", "value")}
    return raw.join(marks, COORDINATE, "left").withColumns(kept).select(raw.columns)


def spread_by_key(records: DataFrame, partitions: int) -> DataFrame:
    """``records`` with ``new_partition``, the same for all records of a key, in order of time.

    It is the key's CRC-32 modulo ``partitions``, or for records without a key the
    old partition modulo ``partitions``. Rows are sorted over all tasks, so a
    partition that a frequent key makes large is spread over several of them.
    """
    new = F.coalesce(F.crc32("key"), F.col("partition").cast("long")) % partitions
    order = ["new_partition", *LATEST]
    return records.withColumn("new_partition", new.cast("int")).repartitionByRange(*order).sortWithinPartitions(*order)


def numbered_by_file(written: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``written`` with ``name``, each row's place in its ``group`` from 0, by ``order``.

    ``written`` is a Parquet table read back that was sorted by ``group`` and
    ``order`` over all its files. Only one row per file and group is gathered; no
    group is sorted or counted in a single task.
    """
    rows = written.withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    parts = rows.groupBy(group, "_file").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_from")
    )
    before = Window.partitionBy(group).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(starts, [group, "_file"]).withColumn(name, F.col("_row") + F.col("_shift")).drop("_file", "_row", "_shift")
