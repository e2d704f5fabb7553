"""Record-log transforms: re-delivery resolution, decoding, projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8, format_line, utf8_valid
from tidemark.functions.time import batch_id
from tidemark.sources.sinks import materialize
from tidemark.sources.storage import new_work_dir

COORDINATE = ["topic", "partition", "offset"]


def canonical_records(raw: DataFrame, keep: Sequence[str] | None = None, with_deliveries: bool = False) -> DataFrame:
    """One row per record coordinate ``(topic, partition, offset)``.

    An archive can hold a record more than once. Exact repeats collapse; where
    repeats differ, the row with the least value in byte order wins, a null
    value ranking after every non-null one, then the least key likewise, then
    the earliest timestamp. All returned columns come from that one row, bytes
    unchanged. ``keep`` names the columns wanted besides the coordinate
    (default: all); only the prefix of the order that decides them is
    carried through the aggregate, so a query that needs only values never
    reads timestamps and one that needs no payload never sorts it. With
    ``with_deliveries`` the number of input rows per coordinate is added as
    ``deliveries``.

    One shuffle on the coordinate. The coordinate is unique up to a few
    re-deliveries, so no group is ever large, whatever the key skew.
    """
    keep = [c for c in raw.columns if c not in COORDINATE] if keep is None else list(keep)
    if not keep and not with_deliveries:
        return record_coordinates(raw)
    if not keep:
        return raw.groupBy(*COORDINATE).agg(F.count(F.lit(1)).alias("deliveries"))
    order = [F.col("value").isNull().alias("_v_null"), F.col("value").alias("value")]
    if set(keep) - {"value"}:
        order += [F.col("key").isNull().alias("_k_null"), F.col("key").alias("key")]
    if set(keep) - {"value", "key"}:
        order.append(F.col("timestamp").alias("timestamp"))
        order += [F.col(c).alias(c) for c in keep if c not in ("value", "key", "timestamp")]
    aggs = [F.min(F.struct(*order)).alias("_r")]
    if with_deliveries:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    # Hash-partition on the coordinate first: the aggregate then runs whole
    # after that one exchange, with no map-side partial step, which could not
    # shrink rows whose coordinates are nearly all distinct.
    out = raw.repartition(*COORDINATE).groupBy(*COORDINATE).agg(*aggs)
    cols = [F.col(c) for c in COORDINATE] + [F.col(f"_r.{c}").alias(c) for c in keep]
    if with_deliveries:
        cols.append(F.col("deliveries"))
    return out.select(*cols)


def record_coordinates(raw: DataFrame) -> DataFrame:
    """Distinct ``(topic, partition, offset)``: the records, contents ignored."""
    return raw.select(*COORDINATE).distinct()


def record_times(raw: DataFrame) -> DataFrame:
    """One row per record with the ``timestamp`` that ``canonical_records`` gives it.

    Payload decides only between rows of a record whose timestamps differ. Such
    records are rare: their coordinates are stored first, and payload is read and
    shuffled for them alone.
    """
    times = raw.groupBy(*COORDINATE).agg(F.min("timestamp").alias("timestamp"), F.max("timestamp").alias("_latest"))
    disputed = materialize(
        times.where("timestamp < _latest").select(*COORDINATE), f"{new_work_dir(raw.sparkSession, 'record_times')}/disputed"
    )
    settled = canonical_records(raw.join(disputed, COORDINATE, "left_semi"), keep=("timestamp",))
    return times.where("timestamp <=> _latest").drop("_latest").unionByName(settled)


def record_states(raw: DataFrame) -> DataFrame:
    """One row per record: when it came, its size, and what is wrong with it.

    Returns the coordinate, ``hour`` (of its earliest row), ``bytes`` (key and value)
    and ``reason``: ``invalid`` if a key or value is not well-formed UTF-8, ``conflict``
    if its rows differ, else null. Rows are compared by digest, so no payload is
    shuffled.
    """
    damaged = ~(F.coalesce(utf8_valid("key"), F.lit(True)) & F.coalesce(utf8_valid("value"), F.lit(True)))
    content = F.struct(F.sha2("key", 256).alias("k"), F.sha2("value", 256).alias("v"), "timestamp")
    rows = raw.select(*COORDINATE, "timestamp", (value_bytes("key") + value_bytes("value")).alias("bytes"), damaged.alias("_damaged"), content.alias("_c"))
    reason = F.when(F.max("_damaged"), "invalid").when(F.min("_c") != F.max("_c"), "conflict")
    return rows.groupBy(*COORDINATE).agg(
        F.date_trunc("hour", F.min("timestamp")).alias("hour"), F.max("bytes").alias("bytes"), reason.alias("reason")
    )


def with_batch_id(df: DataFrame, seconds: int = 5, ts: str = "timestamp") -> DataFrame:
    """Add ``batch_id``, the event-time micro-batch of each record."""
    return df.withColumn("batch_id", batch_id(ts, seconds))


def decode_records(df: DataFrame, validity: bool = False) -> DataFrame:
    """Decode ``key`` and ``value`` bytes as UTF-8, keeping nulls.

    Invalid sequences become U+FFFD. With ``validity`` the columns
    ``key_valid`` and ``value_valid`` tell whether the bytes were well formed.
    """
    extra = []
    if validity:
        extra = [utf8_valid("key").alias("key_valid"), utf8_valid("value").alias("value_valid")]
    ordered = []
    for c in df.columns:
        if c == "key":
            ordered.append(decode_utf8("key").alias("key"))
        elif c == "value":
            ordered.append(decode_utf8("value").alias("value"))
        else:
            ordered.append(F.col(c))
    return df.select(*ordered, *extra)


def key_values(records: DataFrame) -> DataFrame:
    """Project records to their ``(key, value)`` pair."""
    return records.select("key", "value")


def trace_line(topic: str = "topic", offset: str = "offset") -> "F.Column":
    """Provenance line ``topic--offset--offset``: the offset printed twice."""
    return format_line("%s--%s--%s", topic, offset, offset)


def record_trace(records: DataFrame) -> DataFrame:
    """One provenance row per record: topic, partition, offset and ``trace``."""
    return records.select("topic", "partition", "offset", trace_line().alias("trace"))


def value_bytes(col: str = "value") -> "F.Column":
    """Length of a binary value in bytes, 0 for null."""
    return F.coalesce(F.octet_length(F.col(col)), F.lit(0)).cast("bigint")
