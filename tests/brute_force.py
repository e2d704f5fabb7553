"""Plain-Python statements of the rules the queries follow, used as a
brute-force check on small tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ORIGIN = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
BOM = b"\xef\xbb\xbf"


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def decode(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def valid(b: bytes | None) -> bool | None:
    if b is None:
        return None
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def lines_of(content: bytes) -> list[str]:
    data = bytes(content)
    if data.startswith(BOM):
        data = data[3:]
    parts = re.split(r"\r\n|\r|\n", data.decode("utf-8", errors="replace"))
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def tokens(line: str | None) -> list[str]:
    if line is None:
        return []
    if line == "":
        return [""]
    r = line.rstrip(" ")
    return [] if r == "" else r.split(" ")


def file_lines(tables_dir: str) -> list[tuple[int, int, str]]:
    out = []
    for f in table(tables_dir, "text_files"):
        for i, line in enumerate(lines_of(f["content"])):
            out.append((f["file_id"], i, line))
    return out


def _utc(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def batch_of(ts: dt.datetime, seconds: int = 5) -> int:
    delta = _utc(ts) - ORIGIN
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return micros // (seconds * 1_000_000)


def canonical(tables_dir: str) -> list[dict]:
    """One record per coordinate: least value (null last), then least key, then time."""
    groups: dict[tuple, list[dict]] = defaultdict(list)
    for r in table(tables_dir, "topic_records"):
        groups[(r["topic"], r["partition"], r["offset"])].append(r)

    def rank(r):
        v, k = r["value"], r["key"]
        return (v is None, v or b"", k is None, k or b"", _utc(r["timestamp"]))

    return [min(rows, key=rank) | {"deliveries": len(rows)} for rows in groups.values()]


def word_counts(texts) -> Counter:
    c: Counter = Counter()
    for t in texts:
        c.update(tokens(t))
    return c


def naive(t: dt.datetime | None) -> dt.datetime | None:
    if t is None:
        return None
    return _utc(t).astimezone(dt.timezone.utc).replace(tzinfo=None)
