"""Keyed account state read from the log's ``account-state`` topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import timestamp_literal
from tidemark.operators.records import canonical_records, decode_records
from tidemark.operators.sequences import value_periods, with_state
from tidemark.operators.state import field_value, labelled_piece, latest_per_key, live_rows
from tidemark.sources.sinks import materialize
from tidemark.sources.storage import new_work_dir
from tidemark.sources.tables import read_table

STATE_TOPIC = "account-state"


def _state_records(spark: SparkSession, tables_dir: str, topic: str = STATE_TOPIC) -> DataFrame:
    raw = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == topic)
    return canonical_records(raw, keep=("key", "value", "timestamp"))


def table_snapshot_as_of(
    spark: SparkSession, tables_dir: str, at: dt.datetime | str = "2026-03-02T03:00:00Z"
) -> DataFrame:
    """The keyed state as it stood at ``at``: live keys, value, status, update time."""
    recs = _state_records(spark, tables_dir).where(F.col("timestamp") <= timestamp_literal(at))
    live = live_rows(latest_per_key(recs))
    return live.select("key", "value", field_value("value", "status").alias("status"), "updated_at")


def key_churn_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second batch of the keyed state topic: keys inserted, updated, deleted.

    The change feed of the compacted table: an insert makes an absent or
    deleted key live, an update replaces a live value, a delete is a
    tombstone for a live key. Batches with state records but no change show
    zeros.
    """
    from tidemark.functions.text import decode_utf8
    from tidemark.functions.time import batch_id
    from tidemark.operators.state import change_events

    recs = _state_records(spark, tables_dir).where(F.col("key").isNotNull())
    decoded = recs.select(
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "timestamp", "partition", "offset"
    )
    changes = change_events(decoded).withColumn("batch_id", batch_id("timestamp"))
    return changes.groupBy("batch_id").agg(
        F.count_if(F.col("change") == "insert").alias("inserted"),
        F.count_if(F.col("change") == "update").alias("updated"),
        F.count_if(F.col("change") == "delete").alias("deleted"),
    )


def account_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every value an account had, from when until when, written to the table ``out_dir/history``.

    ``valid_to`` is exclusive, and null while the value lasts. Deleted stretches have no row.
    """
    records = decode_records(_state_records(spark, tables_dir).where(F.col("key").isNotNull()))
    out = out_dir or new_work_dir(spark, "account_history_job")
    return materialize(value_periods(records), f"{out}/history")


def enrich_events_job(spark: SparkSession, tables_dir: str, event_topic: str = "app-events") -> DataFrame:
    """Each app event with the status and plan its account had when the event was logged.

    They are null for events without a key, and where the account was deleted
    or not yet known.
    """
    events = decode_records(_state_records(spark, tables_dir, event_topic))
    states = decode_records(_state_records(spark, tables_dir))
    found = with_state(events, states).withColumn("_value", F.col("state.value"))
    return found.select(
        "partition",
        "offset",
        "key",
        "timestamp",
        F.when(F.col("_value").isNotNull(), F.col("state.timestamp")).alias("state_at"),
        labelled_piece("_value", "status").alias("status"),
        labelled_piece("_value", "plan").alias("plan"),
    )
