"""Ledger, commit history and deliveries against a plain-Python reading of the same tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from tests import brute_force as ref
from tests.oracle import rows_of
from tidemark.plans import ledger_queries as lq
from tidemark.plans import message_queries as mq
from tidemark.plans import record_queries as rq
from tidemark.plans import socket_queries as sq


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def same(df, expected):
    got, want = rows_of(df.collect()), rows_of(expected)
    assert [(g, w) for g, w in zip(got, want) if g != w][:3] == []
    assert len(got) == len(want)


def parsed(text):
    """The number that a stored offset stands for, or None."""
    number = re.fullmatch(r" *(-?[0-9]+) *", text or "")
    return int(number[1]) if number and -(2**63) <= int(number[1]) < 2**63 else None


def stored(tables):
    """Per partition of the ledger the largest offset that parses, or None."""
    found = {}
    for r in ref.table(tables, "offset_ledger"):
        at, offset = (r["topic"], r["partition"]), parsed(r["offset"])
        known = found.setdefault(at, offset)
        if offset is not None and (known is None or offset > known):
            found[at] = offset
    return found


def commits(tables):
    """``(run, batch, topic, partition)`` in the order in which they apply: range and commit times."""
    found = {}
    for c in ref.table(tables, "commit_log"):
        at = c["run_id"], c["batch_id"], c["topic"], c["partition"]
        found.setdefault(at, (c["from_offset"], c["until_offset"], set()))[2].add(ref.naive(c["committed_at"]))
    return dict(sorted(found.items()))


def log(tables):
    """Per partition its rows' offsets."""
    parts = defaultdict(list)
    for r in ref.table(tables, "topic_records"):
        parts[r["topic"], r["partition"]].append(r["offset"])
    return parts


def lag_rows(tables, offsets):
    """Per partition of the log: its end, the offset it was read to, what lies behind that, and the records left."""
    for at, rows in log(tables).items():
        end, offset = max(rows) + 1, offsets.get(at)
        yield at, end, offset, None if offset is None else end - offset, len({o for o in rows if offset is None or o >= offset})


def test_stored_offsets(spark, tables):
    ledger, parts = ref.table(tables, "offset_ledger"), log(tables)
    seen = Counter((r["topic"], r["partition"]) for r in ledger)
    read, errors, reasons = [], [], []
    for r in ledger:
        at, raw = (r["topic"], r["partition"]), r["offset"]
        offset = parsed(raw)
        kind = "null" if raw is None else "empty" if not raw.strip(" ") else "malformed"
        reason = "unparseable" if offset is None else "duplicate_key" if seen[at] > 1 else "unknown_partition" if at not in parts else None
        if reason is None and offset > max(parts[at]) + 1:
            reason = "ahead_of_log"
        read.append((*at, raw, offset, offset is not None))
        errors.append((*at, raw, offset, kind if offset is None else None))
        reasons.append((*at, raw, offset, reason))
    assert {"unparseable", "duplicate_key", "unknown_partition", "ahead_of_log", None} == {r[4] for r in reasons}
    same(lq.read_offsets(spark, tables), read)
    same(lq.read_offsets(spark, tables, topic=read[0][0], partition=read[0][1]), [r for r in read if r[:2] == read[0][:2]])
    same(lq.parse_offset(spark, tables), errors)
    same(lq.ledger_validation(spark, tables), reasons)


def test_lag(spark, tables):
    same(lq.consumer_lag(spark, tables), [(*at, end, offset, lag, left) for at, end, offset, lag, left in lag_rows(tables, stored(tables))])
    latest = {at: until for (_, _, *at), (_, until, _) in commits(tables).items() for at in [tuple(at)]}
    same(lq.commit_lag(spark, tables), [(*at, end, offset, left, lag) for at, end, offset, lag, left in lag_rows(tables, latest)])


def test_updates_of_the_ledger(spark, tables):
    old, latest = stored(tables), {}
    for (run, batch, *at), (_, until, times) in commits(tables).items():
        latest[tuple(at)] = (until, run, batch, max(times))
    same(lq.ledger_from_commit_log(spark, tables), [(*at, *row) for at, row in latest.items()])
    updated = [(*at, row[0], "update" if at in old else "insert") for at, row in latest.items()]
    same(lq.upsert_offsets(spark, tables), updated + [(*at, offset, "keep") for at, offset in old.items() if at not in latest])
    last = max(commits(tables))[:2]
    for asked, (run, batch) in (({}, last), ({"run_id": 1, "batch_id": 3}, (1, 3))):
        ranges = {tuple(at): until for (r, b, *at), (_, until, _) in commits(tables).items() if (r, b) == (run, batch)}
        expected = [(*at, old.get(at), until, "update" if at in old else "insert") for at, until in ranges.items()]
        same(lq.offset_changes(spark, tables, **asked), expected)


def test_breaks_in_the_commit_history(spark, tables):
    in_run, overall, breaks, rewinds = {}, {}, [], []
    for (run, batch, topic, partition), (start, until, _) in commits(tables).items():
        before = in_run.get((run, topic, partition))
        if before and before[1] != start:
            breaks.append((run, topic, partition, before[0], batch, before[1], start, "gap" if start > before[1] else "overlap"))
        in_run[run, topic, partition] = batch, until
        known = overall.get((topic, partition))
        if known is not None and until < known:
            rewinds.append((topic, partition, run, batch, known, until, known - until))
        overall[topic, partition] = until
    assert breaks and rewinds
    same(lq.commit_continuity_check(spark, tables), breaks)
    same(lq.offset_rewinds(spark, tables), rewinds)


def test_runs(spark, tables):
    runs = defaultdict(list)
    for (run, batch, *at), (start, until, times) in commits(tables).items():
        runs[run].append((batch, tuple(at), until - start, times))
    expected = []
    for run, rows in runs.items():
        latest = [max(times) for *_, times in rows]
        again = sum(len(times) > 1 for *_, times in rows)
        expected.append((run, len({r[0] for r in rows}), min(latest), max(latest), len({r[1] for r in rows}), sum(r[2] for r in rows), again))
    same(lq.run_summary(spark, tables), expected)


@pytest.mark.parametrize("minutes", [0, 10])
def test_stale_partitions(spark, tables, minutes):
    limit, last, done = dt.timedelta(minutes=minutes), {}, {}
    for name, column, found in (("topic_records", "timestamp", last), ("commit_log", "committed_at", done)):
        for r in ref.table(tables, name):
            at, t = (r["topic"], r["partition"]), ref.naive(r[column])
            found[at] = max(found.get(at, t), t)
    late = {at: t - done[at] if at in done else None for at, t in last.items()}
    expected = [(*at, last[at], done.get(at), by and by // dt.timedelta(seconds=1)) for at, by in late.items() if by is None or by > limit]
    same(lq.stale_partitions(spark, tables, limit), expected)


def test_repeated_deliveries(spark, tables):
    same(
        rq.duplicate_deliveries(spark, tables),
        [(*at, len(rows), len(set(rows)), len(rows) - len(set(rows)), sum(n > 1 for n in Counter(rows).values())) for at, rows in log(tables).items()],
    )
    versions = defaultdict(list)
    for r in ref.table(tables, "topic_records"):
        versions[r["topic"], r["partition"], r["offset"]].append((r["key"], r["value"], r["timestamp"]))
    expected = [(*at, len(set(rows)), len(rows)) for at, rows in versions.items() if len(set(rows)) > 1]
    assert expected
    same(rq.conflicting_records(spark, tables), expected)


def test_throughput_and_ranges_of_batches(spark, tables):
    volumes, ranges = defaultdict(list), defaultdict(list)
    for r in ref.canonical(tables):
        batch = ref.batch_of(r["timestamp"])
        volumes[batch, r["topic"]].append((len(r["value"] or b""), r["partition"]))
        ranges[batch, r["topic"], r["partition"]].append(r["offset"])
    same(rq.batch_throughput(spark, tables), [(*at, len(v), sum(n for n, _ in v), len({p for _, p in v})) for at, v in volumes.items()])
    lines = [(b, t, p, min(o), max(o) + 1, f"==>>{t} {p} {min(o)} {max(o) + 1}") for (b, t, p), o in ranges.items()]
    same(lq.offset_range_report_job(spark, tables), lines)


def test_distinct_keys(spark, tables):
    keys = defaultdict(set)
    for r in ref.table(tables, "topic_records"):
        keys[r["topic"], r["partition"]].add(r["key"])
    exact, parts = {at: len(k - {None}) for at, k in keys.items()}, log(tables)
    got = rq.approx_distinct_keys_per_partition(spark, tables).collect()
    assert {(r.topic, r.partition): r.records for r in got} == {at: len(set(rows)) for at, rows in parts.items()}
    for r in got:
        n = exact[r.topic, r.partition]
        assert abs(r.distinct_keys - n) <= (0.05 * n if n >= 100 else 0)


@pytest.mark.parametrize("hour", [None, 3, 0, 30])
def test_start_positions(spark, tables, hour):
    launch = hour is not None and dt.datetime(2026, 3, 2) + dt.timedelta(hours=hour)
    parts = defaultdict(dict)
    for r in ref.canonical(tables):
        parts[r["topic"], r["partition"]][r["offset"]] = ref.naive(r["timestamp"])
    expected = []
    for at, offsets in parts.items():
        read_to = max((o for o, t in offsets.items() if launch and t < launch), default=-1)
        read = [o for o in offsets if o > read_to]
        expected.append((*at, min(read, default=None), len(read)))
    asked = {"start": "latest", "launch": launch.replace(tzinfo=dt.timezone.utc)} if launch else {}
    same(rq.start_position(spark, tables, **asked), expected)


def test_lines_with_letters_per_batch(spark, tables):
    batches = defaultdict(list)
    for r in {r["line_id"]: r for r in ref.table(tables, "socket_lines")}.values():
        batches[r["source"], ref.naive(r["received_at"]).replace(microsecond=0)].append(r["line"])
    expected = [(*at, len(lines), sum("a" in x for x in lines), sum("b" in x for x in lines)) for at, lines in batches.items()]
    same(sq.socket_needle_counts_per_batch(spark, tables), expected)


def test_feed_silences(spark, tables):
    times = defaultdict(set)
    for r in ref.table(tables, "socket_lines"):
        times[r["source"]].add(ref.naive(r["received_at"]))
    for limit in (60, 5):
        expected = []
        for source, at in times.items():
            ordered = sorted(at)
            gaps = [(a, b, (b - a) / dt.timedelta(seconds=1)) for a, b in zip(ordered, ordered[1:])]
            expected += [(source, a, b, int(s)) for a, b, s in gaps if s > limit]
        same(sq.feed_silences(spark, tables, limit), expected)


def test_incomplete_messages(spark, tables):
    sizes, chunks = defaultdict(int), defaultdict(set)
    for r in ref.table(tables, "message_chunks"):
        sizes[r["message_id"]] = max(sizes[r["message_id"]], r["chunk_count"])
        chunks[r["message_id"]].add(r["chunk_no"])
    missing = {m: [i for i in range(n) if i not in chunks[m]] for m, n in sizes.items()}
    same(mq.incomplete_messages(spark, tables), [(m, sizes[m], sizes[m] - len(gone), gone) for m, gone in missing.items() if gone])
