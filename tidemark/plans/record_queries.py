"""Queries over an archived record log (the ``topic_records`` table).

The archive holds one row per fetched record and can hold a record more than
once. Unless a query says otherwise, a record is one ``(topic, partition,
offset)`` resolved by ``canonical_records``; batches are the 5-second
event-time periods of ``batch_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8, split_words
from tidemark.functions.time import producer_time, timestamp_literal
from tidemark.operators import profile, sketches
from tidemark.operators.records import (
    COORDINATE,
    canonical_records,
    decode_records as decode,
    key_values as project_key_values,
    record_coordinates,
    record_states,
    record_times,
    record_trace as trace_rows,
    value_bytes,
    with_batch_id,
)
from tidemark.operators.sequences import regular_series, traffic_spikes
from tidemark.operators.tables import head_per_batch as head_rows, last_per_key as last_value_per_key
from tidemark.operators.text import count_needles_by, explode_words as explode_tokens, needle_list, word_count
from tidemark.sources.sinks import materialize, materialize_once
from tidemark.sources.storage import new_work_dir
from tidemark.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def _records(spark: SparkSession, tables_dir: str, keep=("key", "value", "timestamp")) -> DataFrame:
    return canonical_records(_raw(spark, tables_dir), keep=keep)


def _batched_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical records with ``batch_id`` and the value decoded as text."""
    recs = _records(spark, tables_dir, keep=("value", "timestamp"))
    return with_batch_id(recs).withColumn("value", decode_utf8("value"))


# -- decoding and projections -------------------------------------------------


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived row with key and value decoded, plus UTF-8 validity flags."""
    raw = _raw(spark, tables_dir).select("topic", "partition", "offset", "key", "value", "timestamp")
    return decode(raw, validity=True)


def key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded ``(key, value)`` of every archived row, repeats kept."""
    return project_key_values(decode(_raw(spark, tables_dir).select("key", "value")))


def record_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One provenance line ``topic--offset--offset`` per record."""
    return trace_rows(record_coordinates(_raw(spark, tables_dir)))


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each record value, with its position."""
    recs = _records(spark, tables_dir, keep=("value",)).withColumn("value", decode_utf8("value"))
    return explode_tokens(recs, "value", keep=COORDINATE, with_pos=True).select(
        *COORDINATE, F.col("pos").cast("int"), "word"
    )


# -- re-deliveries and data quality ------------------------------------------


def dedup_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per record coordinate with its delivery count, stored by topic.

    The result is written as a Parquet table partitioned by topic (a fresh
    folder under the checkpoint root by default) and read back.
    """
    dedup = canonical_records(_raw(spark, tables_dir), keep=("key", "value", "timestamp"), with_deliveries=True).select(
        *COORDINATE, "key", "value", "timestamp", "deliveries"
    )
    out = out_dir or new_work_dir(spark, "dedup_records")
    stored = materialize(dedup, out, partition_by=["topic"])
    return stored.select(*COORDINATE, "key", "value", "timestamp", "deliveries")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: rows, records, repeats and offsets delivered more than once."""
    return profile.duplicate_deliveries(_raw(spark, tables_dir))


def conflicting_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coordinates delivered with differing contents; their rows are quarantined.

    The raw rows of every conflicting coordinate are written, bytes intact, to
    ``out_dir/quarantine``.
    """
    raw = _raw(spark, tables_dir)
    out = out_dir or new_work_dir(spark, "conflicting_records")
    found = materialize(profile.conflicting_coordinates(raw), f"{out}/conflicts")
    quarantine = raw.join(found.select(*COORDINATE), COORDINATE, "left_semi")
    materialize(quarantine, f"{out}/quarantine")
    return found.select(*COORDINATE, "versions", "deliveries")


def invalid_utf8_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coordinates with a key or value that is not UTF-8; their raw rows are quarantined."""
    raw = _raw(spark, tables_dir)
    out = out_dir or new_work_dir(spark, "invalid_utf8_records")
    found = materialize(profile.invalid_utf8(raw), f"{out}/invalid")
    materialize(raw.join(found.select(*COORDINATE), COORDINATE, "left_semi"), f"{out}/quarantine")
    return found


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-open runs of missing offsets inside each partition's range."""
    return profile.offset_gaps(record_coordinates(_raw(spark, tables_dir)))


# -- profiles -----------------------------------------------------------------


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records, offsets, time range, keys, nulls and bytes."""
    return profile.topic_partition_stats(_records(spark, tables_dir))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: how unevenly records spread over partitions."""
    return profile.partition_skew(record_coordinates(_raw(spark, tables_dir)))


def hot_keys(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's records."""
    return profile.hot_keys(_raw(spark, tables_dir), share)


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and decoded key: records and total value bytes."""
    recs = _records(spark, tables_dir, keep=("key", "value"))
    keyed = recs.select("topic", decode_utf8("key").alias("key"), value_bytes().alias("_bytes"))
    return keyed.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_bytes").cast("bigint").alias("value_bytes")
    )


def batch_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, value bytes and partitions per 5-second batch and topic."""
    recs = with_batch_id(_records(spark, tables_dir, keep=("value", "timestamp")))
    return recs.groupBy("batch_id", "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(value_bytes()).cast("bigint").alias("value_bytes"),
        F.count_distinct("partition").alias("partitions"),
    )


# -- words --------------------------------------------------------------------


def word_count_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of record values per topic over the whole log."""
    recs = _records(spark, tables_dir, keep=("value",)).withColumn("value", decode_utf8("value"))
    return word_count(recs, "value", by=["topic"])


def batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies within each 5-second batch, never accumulated."""
    return word_count(_batched_text(spark, tables_dir), "value", by=["batch_id"])


def _batch_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, word`` with one null-word row for each record without tokens."""
    recs = _batched_text(spark, tables_dir)
    return recs.select("batch_id", F.explode_outer(split_words("value")).alias("word"))


def distinct_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tokens and distinct tokens per batch with records."""
    per_word = _batch_tokens(spark, tables_dir).groupBy("batch_id", "word").agg(F.count("word").alias("n"))
    return per_word.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count("word").alias("distinct_words")
    )


def approx_distinct_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tokens and estimated distinct tokens per batch (theta sketch)."""
    return _batch_tokens(spark, tables_dir).groupBy("batch_id").agg(
        F.count("word").alias("tokens"), sketches.approx_distinct("word").alias("distinct_words")
    )


def approx_distinct_keys_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct offsets and estimated distinct non-null keys per partition."""
    raw = _raw(spark, tables_dir)
    keys = raw.groupBy("topic", "partition").agg(sketches.approx_distinct("key", binary=True).alias("distinct_keys"))
    records = record_coordinates(raw).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    return records.join(keys, ["topic", "partition"]).select("topic", "partition", "records", "distinct_keys")


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Words holding at least ``share`` of all value tokens, with their counts."""
    recs = _records(spark, tables_dir, keep=("value",)).withColumn("value", decode_utf8("value"))
    tokens = explode_tokens(recs, "value")
    return sketches.heavy_hitters(tokens, "word", share)


def approx_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and word, a count that never under-counts, with the batch's tokens."""
    tokens = explode_tokens(_batched_text(spark, tables_dir), "value", keep=["batch_id"])
    return sketches.frequencies_with_totals(tokens, ["batch_id"]).select("batch_id", "word", "est_n", "tokens")


def record_needle_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and needle, the records whose value contains the needle."""
    needles = needle_list(read_table(spark, tables_dir, "needles"))
    counts = count_needles_by(_batched_text(spark, tables_dir), "value", needles, by=["batch_id"], name="records")
    return counts.select("batch_id", "needle_id", "records")


# -- sizes and delays -----------------------------------------------------------


def value_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: approximate quartiles and 99th percentile of value bytes, exact max."""
    sized = _records(spark, tables_dir, keep=("value",)).select("topic", F.octet_length("value").cast("bigint").alias("size"))
    agg = sized.where(F.col("size").isNotNull()).groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        sketches.quantiles("size", [0.25, 0.5, 0.75, 0.99]).alias("_q"),
        F.max("size").alias("max_bytes"),
    )
    return agg.select(
        "topic",
        "records",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
        "max_bytes",
    )


def _producer_delays(spark: SparkSession, tables_dir: str, topic: str = "app-events") -> DataFrame:
    raw = _raw(spark, tables_dir).where(F.col("topic") == topic)
    recs = canonical_records(raw, keep=("value", "timestamp")).withColumn("value", decode_utf8("value"))
    timed = recs.select("partition", "offset", "timestamp", producer_time("value").alias("produced_at")).where(
        F.col("produced_at").isNotNull()
    )
    return timed.withColumn("delay_ms", F.unix_millis("timestamp") - F.unix_millis("produced_at"))


def late_events(spark: SparkSession, tables_dir: str, limit: dt.timedelta = dt.timedelta(seconds=60)) -> DataFrame:
    """App events whose producer time lags the append time by more than ``limit``."""
    delays = _producer_delays(spark, tables_dir)
    limit_ms = int(limit.total_seconds() * 1000)
    return delays.where(F.col("delay_ms") > limit_ms).select(
        "partition", "offset", "produced_at", F.col("timestamp").alias("appended_at"), F.col("delay_ms").alias("lag_ms")
    )


def producer_delay_quantiles(spark: SparkSession, tables_dir: str, late_ms: int = 60_000) -> DataFrame:
    """Per partition: exact count, late count and max delay, approximate p50/p90/p99."""
    delays = _producer_delays(spark, tables_dir)
    agg = delays.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay_ms") > late_ms).alias("late"),
        sketches.quantiles("delay_ms", [0.5, 0.9, 0.99]).alias("_q"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    return agg.select(
        "partition",
        "records",
        "late",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])],
        "max_delay_ms",
    )


# -- batches ------------------------------------------------------------------


def last_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and non-null key, the value of the key's last record in the batch."""
    recs = with_batch_id(_records(spark, tables_dir))
    keyed = recs.where(F.col("key").isNotNull()).select(
        "batch_id", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "partition", "offset", "topic"
    )
    return last_value_per_key(keyed, ["batch_id", "key"], "value", ["partition", "offset", "topic"])


def head_per_batch(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records of each batch in topic, partition, offset order.

    Only the rows that stay are decoded.
    """
    top = decode(head_rows(with_batch_id(_records(spark, tables_dir)), COORDINATE, n))
    return top.select("batch_id", F.col("rank").cast("int"), *COORDINATE, "key", "value")


def start_position(
    spark: SparkSession, tables_dir: str, start: str = "earliest", launch: dt.datetime | str = "2026-03-02T03:00:00Z"
) -> DataFrame:
    """Where a stream with no saved progress begins, per partition.

    ``earliest`` reads every record. ``latest`` reads, per partition, only the
    records after the last one appended before ``launch``.
    """
    from tidemark.sources.records import start_filter

    recs = record_times(_raw(spark, tables_dir))
    read = start_filter(recs, start, timestamp_literal(launch) if start == "latest" else None)
    parts = recs.select("topic", "partition").distinct()
    got = read.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("records_read"))
    return parts.join(got, ["topic", "partition"], "left").select(
        "topic", "partition", "first_offset", F.coalesce("records_read", F.lit(0)).cast("bigint").alias("records_read")
    )


# -- text sinks -----------------------------------------------------------------

KEY_VALUE_LINE = "Key = %s, Value = %s"


def write_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record as a ``Key = K, Value = V`` line to a folder of text files.

    Nulls print as ``null``; line breaks inside a key or value are kept. The
    rows are computed once into ``out_dir/rows``, the text folder
    ``out_dir/text`` is written from them, and they are returned with their
    coordinates.
    """
    from tidemark.functions.text import format_line
    from tidemark.sources.sinks import write_text

    recs = decode(_records(spark, tables_dir, keep=("key", "value")))
    lines = recs.select(*COORDINATE, format_line(KEY_VALUE_LINE, "key", "value").alias("line"))
    out = out_dir or new_work_dir(spark, "write_lines")
    rows = materialize(lines, f"{out}/rows")
    write_text(rows, f"{out}/text", "line")
    return rows


def record_size_outliers(spark: SparkSession, tables_dir: str, q: float = 0.99) -> DataFrame:
    """Records whose value is larger than their topic's ``q`` quantile of sizes.

    The per-topic threshold is an approximate quantile, joined back to the
    records; ``ratio`` tells how far above it a value is. Thresholds, one row per
    topic, go to every task, so that a topic's records are never brought together.
    """
    sized = _records(spark, tables_dir, keep=("value",)).select(
        *COORDINATE, F.octet_length("value").cast("bigint").alias("bytes")
    ).where(F.col("bytes").isNotNull())
    limits = sized.groupBy("topic").agg(sketches.quantiles("bytes", [q])[0].cast("bigint").alias("threshold"))
    joined = sized.join(F.broadcast(limits), "topic").where(F.col("bytes") > F.col("threshold"))
    return joined.select(*COORDINATE, "bytes", "threshold", (F.col("bytes") / F.col("threshold")).alias("ratio"))


# -- monitoring -----------------------------------------------------------------

# A sensor value: the temperature and the device that measured it.
READING = r"\Atemp (-?[0-9]+\.[0-9]+) unit=C dev=([^ ]+)\z"


def sensor_series_job(
    spark: SparkSession, tables_dir: str, topic: str = "sensor-readings", step: dt.timedelta = dt.timedelta(minutes=15)
) -> DataFrame:
    """Each device's current temperature at every quarter hour, whenever it was measured."""
    raw = _raw(spark, tables_dir).where(F.col("topic") == topic)
    values = canonical_records(raw, keep=("value", "timestamp")).withColumn("value", decode_utf8("value"))
    readings = values.where(F.col("value").rlike(READING)).select(
        F.regexp_extract("value", READING, 2).alias("device"),
        F.regexp_extract("value", READING, 1).cast("double").alias("temperature"),
        "timestamp",
        "partition",
        "offset",
    )
    return regular_series(readings, step)


def traffic_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes in which a topic received more than twice its average traffic of the hour before."""
    appended = _raw(spark, tables_dir).groupBy(*COORDINATE).agg(F.min("timestamp").alias("timestamp"))
    return traffic_spikes(appended)


# -- archive ---------------------------------------------------------------------


def log_archive_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the log by topic and hour, set bad records aside, and return the manifest.

    ``out_dir/archive`` holds each sound record once, bytes unchanged.
    ``out_dir/quarantine`` holds every row of the others with the ``reason`` (see
    ``record_states``). The manifest counts both per topic and hour; the
    written tables are counted again and must agree with it. A second run on the
    same ``out_dir`` keeps the finished tables and checks them against the log.
    """
    out = out_dir or new_work_dir(spark, "log_archive_job")
    raw = _raw(spark, tables_dir)
    states = record_states(raw)
    sound = F.col("reason").isNull()
    manifest = materialize(
        states.groupBy("topic", "hour").agg(
            F.count_if(sound).alias("archived"),
            F.count_if(~sound).alias("quarantined"),
            F.coalesce(F.sum(F.when(sound, F.col("bytes"))), F.lit(0)).alias("bytes"),
        ),
        f"{new_work_dir(spark, 'log_archive_manifest')}/manifest",
    )
    bad = states.where(~sound).select(*COORDINATE, "hour", "reason")
    whole = raw.join(bad.select(*COORDINATE), COORDINATE, "left_anti").withColumn("hour", F.date_trunc("hour", "timestamp"))
    archive = materialize_once(whole.dropDuplicates(COORDINATE), f"{out}/archive", ["topic", "hour"])
    quarantine = materialize_once(raw.join(bad, COORDINATE), f"{out}/quarantine", ["topic", "hour"])
    written = (
        archive.select("topic", "hour", F.lit(1).alias("a"), F.lit(0).alias("q"), (value_bytes("key") + value_bytes("value")).alias("b"))
        .unionByName(quarantine.select(*COORDINATE, "hour").distinct().select("topic", "hour", F.lit(0).alias("a"), F.lit(1).alias("q"), F.lit(0).alias("b")))
        .groupBy("topic", "hour")
        .agg(F.sum("a").alias("archived"), F.sum("q").alias("quarantined"), F.sum("b").alias("bytes"))
    )
    if not manifest.exceptAll(written).isEmpty() or not written.exceptAll(manifest).isEmpty():
        raise RuntimeError(f"the tables under {out} do not agree with the log they were written from")
    return manifest
