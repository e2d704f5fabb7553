"""Batch numbering on event time.

A record log replayed from an archive has no arrival clock, so micro-batches
are numbered from the record's own timestamp: batch ``b`` holds the records
whose timestamp falls in ``[origin + b * width, origin + (b + 1) * width)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of the log's day; batch 0 begins here.
LOG_ORIGIN = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(round(t.timestamp() * 1_000_000))


def batch_id(ts: Column | str, seconds: int = 5, origin: dt.datetime = LOG_ORIGIN) -> Column:
    """Number of whole ``seconds``-long periods from ``origin`` to ``ts``.

    Integer arithmetic on microseconds, floored, so timestamps before the
    origin get negative ids rather than being folded into batch 0.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = seconds * 1_000_000
    delta = F.unix_micros(ts) - F.lit(_micros(origin))
    return ((delta - F.pmod(delta, F.lit(width))) / F.lit(width)).cast("bigint")


def batch_time(batch: int, seconds: int = 5, origin: dt.datetime = LOG_ORIGIN) -> Column:
    """The time at which batch number ``batch`` begins."""
    return timestamp_literal(origin + dt.timedelta(seconds=batch * seconds))


def batch_start(ts: Column | str, unit: str = "second") -> Column:
    """Start of the arrival interval (one second by default) holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc(unit, ts)


def timestamp_literal(t: dt.datetime | str) -> Column:
    """A UTC timestamp literal from a datetime or an ISO-8601 string."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    return F.timestamp_micros(F.lit(_micros(t)))


# The producer's own UTC time at the head of an event, then a space.
PRODUCER_TIME = r"\A(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z) "
PRODUCER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def producer_time(value: Column | str) -> Column:
    """The time an event's text starts with, null if it starts with none or an impossible one."""
    head = F.regexp_extract(value, PRODUCER_TIME, 1)
    return F.when(head != "", F.try_to_timestamp(head, F.lit(PRODUCER_TIME_FORMAT)))
