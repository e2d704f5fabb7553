"""Jobs that rewrite the archived record log (``topic_records``) and report what changed.

Each writes a new log below ``out_dir`` and leaves the old one as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import upkeep
from tidemark.operators.records import canonical_records, record_coordinates
from tidemark.operators.state import LATEST
from tidemark.sources.sinks import materialize
from tidemark.sources.storage import new_work_dir
from tidemark.sources.tables import read_table


def log_retention_job(
    spark: SparkSession, tables_dir: str, keep: dt.timedelta = dt.timedelta(hours=2), out_dir: str | None = None
) -> DataFrame:
    """Delete old records, but none that the consumer has yet to read; return each partition's new start.

    ``out_dir/log`` holds the log that remains. ``out_dir/uncommitted`` lists the
    partitions of which nothing could be deleted, because no stored offset parses.
    """
    out = out_dir or new_work_dir(spark, "log_retention_job")
    raw = read_table(spark, tables_dir, "topic_records")
    starts = upkeep.retention_starts(raw, read_table(spark, tables_dir, "offset_ledger"), keep)
    starts = materialize(starts, f"{out}/starts")
    materialize(starts.where("committed is null").select(*upkeep.PARTITION), f"{out}/uncommitted")
    bounds = starts.drop("committed")
    materialize(raw.join(bounds, upkeep.PARTITION).where("offset >= start_offset").select(raw.columns), f"{out}/log")
    kept = F.col("offset") >= F.col("start_offset")
    return (
        record_coordinates(raw)
        .join(bounds, upkeep.PARTITION)
        .groupBy(*upkeep.PARTITION, "start_offset")
        .agg(F.count_if(~kept).alias("deleted"), F.count_if(kept).alias("kept"))
        .select(*upkeep.PARTITION, "start_offset", "deleted", "kept")
    )


def account_erasure_job(
    spark: SparkSession, tables_dir: str, topic: str = "account-state", out_dir: str | None = None
) -> DataFrame:
    """Blank key and value of deleted accounts' records in every topic, and count them per partition.

    An account is deleted if its last record on ``topic`` has no value. Offsets and
    the number of rows stay the same. ``out_dir/log`` holds the new log, which is
    checked: an account's key left in it is an error.
    """
    out = out_dir or new_work_dir(spark, "account_erasure_job")
    raw = read_table(spark, tables_dir, "topic_records")
    accounts = materialize(upkeep.deleted_accounts(raw.where(F.col("topic") == topic)), f"{out}/accounts")
    found = materialize(upkeep.records_of(raw, accounts), f"{out}/erased")
    written = materialize(upkeep.blank_records(raw, found), f"{out}/log")
    if not written.join(accounts, "key", "left_semi").isEmpty() or written.count() != raw.count():
        raise RuntimeError(f"the log under {out} still names a deleted account, or lacks rows")
    erased = record_coordinates(found).groupBy(*upkeep.PARTITION).agg(F.count(F.lit(1)).alias("erased"))
    keys = found.select(*upkeep.PARTITION, "key").distinct().groupBy(*upkeep.PARTITION).agg(F.count(F.lit(1)).alias("accounts"))
    records = record_coordinates(raw).groupBy(*upkeep.PARTITION).agg(F.count(F.lit(1)).alias("records"))
    return (
        records.join(erased, upkeep.PARTITION, "left")
        .join(keys, upkeep.PARTITION, "left")
        .select(*upkeep.PARTITION, "records", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("erased", "accounts")))
    )


def topic_repartition_job(
    spark: SparkSession, tables_dir: str, topic: str = "app-events", partitions: int = 32, out_dir: str | None = None
) -> DataFrame:
    """Copy a topic to ``partitions`` partitions by key, and map each old offset to its new one.

    ``out_dir/records`` holds each record once, arranged by new partition and time.
    """
    out = out_dir or new_work_dir(spark, "topic_repartition_job")
    raw = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == topic)
    records = canonical_records(raw, keep=("key", "value", "timestamp"))
    copied = materialize(upkeep.spread_by_key(records, partitions), f"{out}/records")
    places = upkeep.numbered_by_file(copied, "new_partition", LATEST, "new_offset")
    return places.select("partition", "offset", "new_partition", "new_offset")
