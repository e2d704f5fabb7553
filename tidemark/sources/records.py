"""Record-log sources: a live log subscription or an archived log replayed as a
stream, and the choice of start position.

Both forms deliver the same columns (``topic, partition, offset, key, value,
timestamp, timestampType``) with key and value as bytes, so every transform
runs unchanged on either. Offsets are tracked by the query's checkpoint; no
offset is ever committed back to the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import RAW_RECORDS, stream_table


def log_options(
    bootstrap_servers: str,
    topics: list[str],
    starting: str = "earliest",
    group_prefix: str | None = None,
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's log source subscribed to ``topics``.

    ``starting`` is ``earliest``, ``latest`` or a JSON offset map. The source
    keeps its offsets in the checkpoint and commits none to the broker, so no
    auto-commit setting is passed (Spark rejects it).
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def stream_log(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to a live log with options from ``log_options``."""
    df = spark.readStream.format("kafka").options(**options).load()
    return df.select(*[F.col(f.name) for f in RAW_RECORDS.fields])


def stream_archive(
    spark: SparkSession, path: str, topics: list[str] | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay an archived log (Parquet files) as a stream with an explicit schema.

    ``path`` is a folder of files or one file. ``topics`` keeps only those
    topics, matched exactly.
    """
    df = stream_table(spark, path, RAW_RECORDS, max_files_per_trigger)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def end_offsets_before(records: DataFrame, launch: Column) -> DataFrame:
    """Per partition, the largest offset appended before ``launch``.

    One row per partition, a table that grows with the number of partitions
    only.
    """
    return records.where(F.col("timestamp") < launch).groupBy("topic", "partition").agg(
        F.max("offset").alias("_start_after")
    )


def start_position(records: DataFrame, start: str, launch: Column | None = None) -> DataFrame:
    """Records a stream with no saved progress reads: ``earliest`` or ``latest``."""
    return start_filter(records, start, launch)


def start_filter(records: DataFrame, start: str, launch: Column | None = None, ends: DataFrame | None = None) -> DataFrame:
    """Apply a start position to records read without saved progress.

    ``earliest`` keeps everything. ``latest`` keeps, per partition, only
    records after the largest offset appended before ``launch``; a partition
    with nothing before ``launch`` is read whole. ``ends`` may give those
    offsets precomputed (for a stream, from the archive at launch).
    """
    if start == "earliest":
        return records
    if start != "latest":
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    if ends is None:
        if launch is None:
            raise ValueError("latest needs a launch time")
        ends = end_offsets_before(records, launch)
    joined = records.join(ends, ["topic", "partition"], "left")
    keep = F.col("_start_after").isNull() | (F.col("offset") > F.col("_start_after"))
    return joined.where(keep).drop("_start_after")
