"""Ordered work per key that never needs a whole key in one task.

Rows of a key are ordered within buckets (a minute, a block of offsets). One
summary row per key and bucket carries what later buckets need to know, so a key
that holds a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_micros(ts: Column | str, width: int) -> Column:
    """Microseconds since 1970 of the latest multiple of ``width`` at or before ``ts``."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(width))


def with_nearest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str, bucket: Column, ahead: bool = False
) -> DataFrame:
    """Add ``name``: the non-null ``value`` of the nearest earlier row of the same key.

    ``order`` must be a total order of a key's rows and ``bucket`` must never
    decrease along it. With ``ahead`` the nearest later row counts. Null when
    there is none. Rows with a null key are dropped.
    """
    by = [F.col(c).desc() if ahead else F.col(c).asc() for c in order]
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc() if ahead else F.col("_bucket"))
    rows = rows.withColumn("_value", value).withColumn("_bucket", bucket)
    pick = F.min_by if ahead else F.max_by
    ends = rows.groupBy(*keys, "_bucket").agg(
        pick("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_end")
    )
    carried = ends.select(
        *keys, "_bucket", F.last("_end", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried")
    )
    near = rows.withColumn("_near", F.last("_value", ignorenulls=True).over(inside))
    return near.join(carried, [*keys, "_bucket"]).withColumn(name, F.coalesce("_near", "_carried")).drop(
        "_value", "_bucket", "_near", "_carried"
    )


def value_periods(changes: DataFrame) -> DataFrame:
    """The periods in which a key kept one value: ``key, value, valid_from, valid_to``.

    ``changes`` has ``key, value, timestamp, partition, offset`` with non-null
    keys; null values delete. Of changes at the same time the one with the
    greatest partition, then offset, counts. Setting the value a key already has
    starts no period, deleted stretches have none, and ``valid_to`` is null while
    a period lasts.
    """
    minute = F.date_trunc("minute", "timestamp")
    settled = changes.groupBy("key", "timestamp").agg(
        F.max_by(F.struct("value"), F.struct("partition", "offset")).alias("_set")
    )
    seen = with_nearest(settled, ["key"], ["timestamp"], F.col("_set"), "_before", minute)
    turns = seen.where(~F.col("_set").eqNullSafe(F.col("_before"))).select("key", "_set", "timestamp")
    ended = with_nearest(turns, ["key"], ["timestamp"], F.col("timestamp"), "valid_to", minute, ahead=True)
    return ended.where(F.col("_set.value").isNotNull()).select(
        "key", F.col("_set.value").alias("value"), F.col("timestamp").alias("valid_from"), "valid_to"
    )


def with_state(events: DataFrame, states: DataFrame) -> DataFrame:
    """Each event with the state its key had then: ``partition, offset, key, timestamp, state``.

    Both have ``key, timestamp, partition, offset``; ``states`` also has ``value``. ``state``
    holds the ``timestamp`` and ``value`` of the latest state at or before the
    event (ties: greatest partition, then offset), and is null without one and
    for events without a key.
    """
    order = ["timestamp", "is_event", "partition", "offset"]
    state = F.struct("timestamp", "value")
    known = states.where(F.col("key").isNotNull()).select("key", *_as_order(0), state.alias("_set"))
    asked = events.select("key", *_as_order(1), F.lit(None).cast(known.schema["_set"].dataType).alias("_set"))
    both = known.unionByName(asked.where(F.col("key").isNotNull()))
    minute = F.date_trunc("minute", "timestamp")
    found = with_nearest(both, ["key"], order, F.col("_set"), "state", minute).where("is_event = 1")
    columns = ["partition", "offset", "key", "timestamp"]
    return found.select(*columns, "state").unionByName(
        asked.where(F.col("key").isNull()).select(*columns, F.col("_set").alias("state"))
    )


def _as_order(is_event: int) -> list[Column]:
    return [F.col("timestamp"), F.lit(is_event).alias("is_event"), F.col("partition"), F.col("offset")]


def sessions(events: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Sessions of activity: ``key, session_start, session_end, events``.

    ``events`` has ``key`` and ``at``. An event more than ``gap`` after its key's event
    before starts a new session. Events of one stretch as long as the gap are
    always in one session, so they are counted together before anything is
    ordered.
    """
    width = max(int(gap / dt.timedelta(microseconds=1)), 1)
    stretches = events.groupBy("key", floor_micros("at", width).alias("_stretch")).agg(
        F.min("at").alias("_first"), F.max("at").alias("_last"), F.count(F.lit(1)).alias("_events")
    )
    by_time = Window.partitionBy("key").orderBy("_stretch")
    idle = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_time))
    starts = stretches.withColumn("_starts", F.when(idle <= width, 0).otherwise(1))
    numbered = starts.withColumn("_session", F.sum("_starts").over(by_time))
    return numbered.groupBy("key", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_events").alias("events")
    ).drop("_session")


def regular_series(readings: DataFrame, step: dt.timedelta) -> DataFrame:
    """Each device's latest reading at every full ``step``: ``device, mark, temperature, read_at``.

    ``readings`` has ``device, temperature, timestamp, partition, offset``. A series runs from
    the device's first reading to the latest one of any device; readings are
    carried forward however old they are.
    """
    width = int(step / dt.timedelta(microseconds=1))
    up = floor_micros(F.timestamp_micros(F.unix_micros("timestamp") + (width - 1)), width)
    latest = readings.groupBy("device", up.alias("_mark")).agg(
        F.max_by(F.struct("temperature", "timestamp"), F.struct("timestamp", "partition", "offset")).alias("_r")
    )
    end = latest.agg(floor_micros(F.max("_r.timestamp"), width)).scalar()
    told = latest.withColumn("_end", end).where(F.col("_mark") <= F.col("_end"))
    following = F.lead("_mark").over(Window.partitionBy("device").orderBy("_mark"))
    marks = F.sequence("_mark", F.coalesce(following - width, "_end"), F.lit(width))
    return told.withColumn("_marks", marks).select("device", F.explode("_marks").alias("_at"), "_r").select(
        "device", F.timestamp_micros("_at").alias("mark"), "_r.temperature", F.col("_r.timestamp").alias("read_at")
    )


def traffic_spikes(records: DataFrame, factor: int = 2) -> DataFrame:
    """Minutes with more than ``factor`` times the average of the hour before: ``topic, minute, records, previous``.

    ``records`` has ``topic`` and ``timestamp``. ``previous`` counts the 60 minutes before;
    minutes without records count as 0. A topic's first hour is not judged.
    """
    counts = records.groupBy("topic", floor_micros("timestamp", 60 * MICROS).alias("_minute")).agg(
        F.count(F.lit(1)).alias("records")
    )
    topic = Window.partitionBy("topic").orderBy((F.col("_minute") / (60 * MICROS)).cast("bigint"))
    judged = counts.select(
        "topic",
        F.timestamp_micros("_minute").alias("minute"),
        "records",
        F.coalesce(F.sum("records").over(topic.rangeBetween(-60, -1)), F.lit(0)).alias("previous"),
        (F.col("_minute") - F.min("_minute").over(topic)).alias("_age"),
    )
    spike = (F.col("_age") >= 3600 * MICROS) & (60 * F.col("records") > factor * F.col("previous"))
    return judged.where(spike).drop("_age")


def rising_words(words: DataFrame, window: dt.timedelta, k: int) -> DataFrame:
    """Per window the ``k`` words whose share rose most: ``window_start, rank, word, n, previous, rise``.

    ``words`` has ``word, at, n``. A share is a word's part of all words of its window;
    it is compared with that of the window before, as exact fractions. Ties go to
    the lesser word. The first window with words has nothing to compare with.
    """
    width = int(window / dt.timedelta(microseconds=1))
    counts = words.groupBy(floor_micros("at", width).alias("_w"), "word").agg(F.sum("n").alias("n"))
    # A window's counts appear again, as the ones before, in the window after it.
    current = counts.select("_w", "word", "n", F.lit(0).cast("bigint").alias("previous"))
    shifted = counts.select((F.col("_w") + width).alias("_w"), "word", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("previous"))
    both = current.unionByName(shifted).groupBy("_w", "word").agg(F.sum("n").alias("n"), F.sum("previous").alias("previous"))
    totals = both.groupBy("_w").agg(F.sum("n").alias("_all"), F.sum("previous").alias("_all_before"))
    first = counts.agg(F.min("_w")).scalar()
    exact = F.col("n").cast("decimal(19,0)") * F.greatest("_all_before", F.lit(1)).cast("decimal(19,0)") - F.col(
        "previous"
    ).cast("decimal(19,0)") * F.col("_all").cast("decimal(19,0)")
    rising = both.where("n > 0").join(totals, "_w").where(F.col("_w") > first).withColumn("_rise", exact).where("_rise > 0")
    best = Window.partitionBy("_w").orderBy(F.col("_rise").desc(), F.col("word"))
    share_before = F.col("previous") / F.greatest("_all_before", F.lit(1))
    return rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.timestamp_micros("_w").alias("window_start"),
        "rank",
        "word",
        "n",
        "previous",
        (F.col("n") / F.col("_all") - share_before).alias("rise"),
    )
