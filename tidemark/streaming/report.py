"""A report of the micro-batches of a record stream: what each one read and how long it took."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.streaming.deliveries import read_epochs
from tidemark.streaming.runner import Output, write_epoch

REPORT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)


def reported(process: Output, out: str) -> Output:
    """``process``, followed by a report of each micro-batch in ``out``.

    The time runs from the start of the micro-batch until its outputs are
    written. Rows are counted as they were read, repeats included; only their
    coordinates are read for it.
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        started = time.monotonic()
        process(batch, epoch_id)
        duration = int(1000 * (time.monotonic() - started))
        ranges = batch.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("rows"), F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
        )
        write_epoch(ranges.withColumn("duration_ms", F.lit(duration).cast("long")), out, epoch_id)

    return run


def read_report(spark: SparkSession, out: str, interval: dt.timedelta) -> DataFrame:
    """One row per micro-batch and partition in it; ``on_time`` compares its duration with ``interval``."""
    on_time = F.col("duration_ms") <= interval // dt.timedelta(milliseconds=1)
    rows = read_epochs(spark, out, REPORT).withColumnRenamed("epoch", "batch_id")
    return rows.select("batch_id", *REPORT.names, on_time.alias("on_time"))
