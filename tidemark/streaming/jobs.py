"""Streaming jobs over lines, records and chunked messages.

Input is landed as it arrives: each micro-batch is written under its epoch id,
replacing its own earlier attempt, and nothing is dropped, however late it
comes. Counts are written with each micro-batch, too, as what it changes: a line
or record that comes again with other content takes back what it counted for.
Their sums don't depend on how the input was cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import decode_utf8
from tidemark.functions.time import batch_start, producer_time
from tidemark.operators.records import canonical_records, decode_records, with_batch_id
from tidemark.operators.state import latest_per_key
from tidemark.operators.tables import head_per_batch, sum_small_groups
from tidemark.operators.text import explode_words
from tidemark.sources.sinks import console_preview
from tidemark.streaming.deliveries import line_deliveries, read_epochs, record_deliveries
from tidemark.streaming.keyed_table import KeyedTable
from tidemark.streaming.runner import Output, ordered_outputs, write_epoch

SOCKET_BATCH = ["source", "batch_start"]


def land_outputs(out: str) -> Output:
    """Write each micro-batch as it came."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, out, epoch_id)

    return run


def landed(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """All landed rows, repeats included; none if nothing arrived."""
    return read_epochs(spark, out, schema).drop("epoch")


# -- counts kept up to date ---------------------------------------------------------


def changed_words(changes: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """``*by, word, n``: what rows that are added and taken back (``change``) do to their groups' word counts."""
    words = explode_words(changes, col, keep=[*by, "change"])
    return sum_small_groups(words, [*by, "word"], F.col("change").cast("long"), name="n").where("n <> 0")


def written_word_counts(spark: SparkSession, out: str, by: T.StructType) -> DataFrame:
    """Word counts per group: the sums of all changes written to ``out``."""
    schema = T.StructType([*by.fields, T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    return sum_small_groups(read_epochs(spark, out, schema), [*by.names, "word"], "n", name="n").where("n <> 0")


def socket_word_count_outputs(out: str, preview_rows: int = 10) -> Output:
    """Per micro-batch: write its word counts per source and second to ``out``, and print the first of them.

    Lines are landed beside ``out``, so that one that is sent again counts once.
    """
    lines = line_deliveries(f"{out}-lines")

    def run(batch: DataFrame, epoch_id: int) -> None:
        changes, _ = lines.take(batch, epoch_id)
        changes = changes.withColumn("batch_start", batch_start("received_at"))
        write_epoch(changed_words(changes, "line", SOCKET_BATCH), out, epoch_id)
        if preview_rows:
            counts = read_epochs(batch.sparkSession, out, SOCKET_COUNTS).where(F.col("epoch") == epoch_id).drop("epoch")
            console_preview(counts.orderBy(*SOCKET_BATCH, F.col("n").desc(), "word"), preview_rows, f"batch {epoch_id}")

    return run


SOCKET_GROUP = T.StructType([T.StructField("source", T.StringType()), T.StructField("batch_start", T.TimestampType())])
SOCKET_COUNTS = T.StructType([*SOCKET_GROUP.fields, T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def read_socket_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per source, second and word: ``n`` over all lines so far, each counted once."""
    return written_word_counts(spark, out, SOCKET_GROUP)


# After its time, an event names its level and its component.
EVENT_HEAD = r"\A[^ ]+ ([A-Za-z]+) ([^ :]+):"
MINUTES = T.StructType(
    [
        T.StructField("minute", T.TimestampType()),
        T.StructField("component", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("errors", T.LongType()),
    ]
)


def error_count_outputs(out: str) -> Output:
    """Per micro-batch: write the events and errors that it adds to each component and minute, late ones included."""
    events = record_deliveries(f"{out}-events")

    def run(batch: DataFrame, epoch_id: int) -> None:
        changes, _ = events.take(batch, epoch_id)
        value = decode_utf8("value")
        parsed = changes.where(value.rlike(EVENT_HEAD)).select(
            F.date_trunc("minute", producer_time(value)).alias("minute"),
            F.regexp_extract(value, EVENT_HEAD, 2).alias("component"),
            F.col("change").cast("long").alias("change"),
            (F.lower(F.regexp_extract(value, EVENT_HEAD, 1)) == "error").cast("long").alias("error"),
        )
        counts = parsed.where(F.col("minute").isNotNull()).groupBy("minute", "component")
        write_epoch(counts.agg(F.sum("change").alias("events"), F.sum(F.col("change") * F.col("error")).alias("errors")), out, epoch_id)

    return run


def read_error_rates(spark: SparkSession, out: str) -> DataFrame:
    """Events, errors and their share per component and minute, over all events so far."""
    counts = read_epochs(spark, out, MINUTES).groupBy("minute", "component").agg(F.sum("events").alias("events"), F.sum("errors").alias("errors"))
    return counts.where("events > 0").withColumn("error_share", F.col("errors") / F.col("events"))


# -- keyed state ----------------------------------------------------------------------

STATES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def state_table(root: str, buckets: int = 16) -> KeyedTable:
    """The latest state of every key; deleted keys stay as rows without a value, so that older records can't revive them."""
    return KeyedTable(root, STATES, "key", buckets)


def compaction_outputs(table: KeyedTable) -> Output:
    """Per micro-batch: merge its records into ``table``.

    Where a record comes again and its new content wins, the keys that it named
    before are looked up again in the landed records.
    """
    records = record_deliveries(f"{table.root}/records")

    def run(batch: DataFrame, epoch_id: int) -> None:
        changes, corrected = records.take(batch, epoch_id)
        new = latest_per_key(changes.where("change = 1"))
        stale = None
        if corrected:
            keys = changes.where("change = -1 AND key IS NOT NULL").select("key").distinct()
            stale = latest_per_key(records.rows(batch.sparkSession).join(keys, "key", "left_semi"))
            gone = keys.select(decode_utf8("key").alias("key")).distinct()
            new = new.join(gone, "key", "left_anti").unionByName(stale)

        def newest(old: DataFrame, new: DataFrame) -> DataFrame:
            if stale is not None:
                old = old.join(gone, "key", "left_anti")
            order = F.struct("updated_at", "partition", "offset")
            best = old.unionByName(new).groupBy("key").agg(F.max_by(F.struct(*STATES.names[1:]), order).alias("_s"))
            return best.select("key", "_s.*")

        table.merge(new, newest, epoch_id)

    return run


# -- records ------------------------------------------------------------


def topic_tail_outputs(out: str, preview_rows: int = 10) -> Output:
    """Per micro-batch: a preview of its keys and values, then its records are landed."""

    def preview(batch: DataFrame, epoch_id: int) -> None:
        if preview_rows:
            console_preview(decode_records(batch.select("key", "value").limit(preview_rows)), preview_rows, f"batch {epoch_id}")

    return ordered_outputs(preview, land_outputs(out))


def head_preview_outputs(n: int = 10, out: str | None = None, batch_seconds: int = 5) -> Output:
    """Console preview: print the first ``n`` records of each 5-second batch.

    Records of a micro-batch are ranked per event-time batch in topic,
    partition and offset order and printed untruncated, one block per batch.
    Under a 5-second trigger a micro-batch holds about one batch, so each
    trigger prints about ``n`` rows. With ``out`` the ranked rows are also
    written per epoch.
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        recs = decode_records(with_batch_id(canonical_records(batch, keep=("key", "value", "timestamp")), batch_seconds))
        top = head_per_batch(recs, ["topic", "partition", "offset"], n).select(
            "batch_id", F.col("rank").cast("int"), "topic", "partition", "offset", "key", "value"
        ).persist()
        try:
            for (b,) in top.select("batch_id").distinct().orderBy("batch_id").collect():
                rows = top.where(F.col("batch_id") == b).orderBy("rank")
                console_preview(rows.drop("batch_id"), n, f"batch {b}")
            if out:
                write_epoch(top, out, epoch_id)
        finally:
            top.unpersist()

    return run
