"""Summaries, indexes and comparisons of the log against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests import brute_force as ref
from tests.oracle import rows_of
from tidemark.operators import stitching
from tidemark.operators.comparison import batch_checksums, compare_batches, differing_records
from tidemark.operators.summaries import range_stats
from tidemark.operators.time_index import hourly_starts, offsets_since, time_index
from tidemark.plans import index_queries
from tidemark.sources.tables import read_table

HOUR = dt.timedelta(hours=1)
DAY = dt.datetime(2026, 3, 2)
RECORDS = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def utc(t):
    return t.replace(tzinfo=dt.timezone.utc)


def check_range(rows, tables, start, until):
    topics = defaultdict(list)
    for r in ref.canonical(tables):
        if start <= ref.naive(r["timestamp"]) < until:
            topics[r["topic"]].append(r["value"])
    assert sorted(r.topic for r in rows) == sorted(topics)
    for r in rows:
        words = ref.word_counts(ref.decode(v) for v in topics[r.topic])
        sizes = sorted(len(v) for v in topics[r.topic] if v is not None)
        assert (r.records, r.words) == (len(topics[r.topic]), words.total())
        assert abs(r.distinct_words - len(words)) <= 0.05 * len(words)
        for q, size in ((0.5, r.p50_bytes), (0.99, r.p99_bytes)):
            assert (size in sizes) if sizes else size is None
            if sizes:
                assert bisect_left(sizes, size) - 0.01 * len(sizes) <= q * len(sizes) <= bisect_right(sizes, size) + 0.01 * len(sizes)


def test_range_stats(spark, tables, tmp_dir):
    got = index_queries.log_range_stats_job(spark, tables, out_dir=tmp_dir).collect()
    assert got
    check_range(got, tables, DAY + HOUR, DAY + 5 * HOUR)
    hours = spark.read.parquet(f"{tmp_dir}/hours")
    for start, until in ((0, 1), (2, 6), (0, 24), (7, 7)):
        check_range(range_stats(hours, utc(DAY + start * HOUR), utc(DAY + until * HOUR)).collect(), tables, DAY + start * HOUR, DAY + until * HOUR)
    with pytest.raises(ValueError):
        range_stats(hours, "2026-03-02T01:30:00Z", "2026-03-02T05:00:00Z")


def test_a_range_without_values_has_no_sizes(spark, tmp_dir):
    # Made-up log: one topic has only nulls, one an empty value.
    at = utc(DAY + 90 * dt.timedelta(minutes=1))
    rows = [("nulls", 0, 0, None, None, at), ("nulls", 0, 1, None, None, at), ("empty", 0, 0, None, b"", at), ("later", 0, 0, None, b"a", at + 9 * HOUR)]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{tmp_dir}/topic_records.parquet")
    got = index_queries.log_range_stats_job(spark, tmp_dir)
    assert rows_of(got.collect()) == rows_of([("nulls", 2, 0, 0.0, None, None), ("empty", 1, 1, 1.0, 0, 0)])


def earliest(tables):
    parts = defaultdict(dict)
    for r in ref.table(tables, "topic_records"):
        offsets, t = parts[r["topic"], r["partition"]], ref.naive(r["timestamp"])
        offsets[r["offset"]] = min(offsets.get(r["offset"], t), t)
    return parts


def starts_at(parts, mark):
    for part, offsets in parts.items():
        start = min((o for o, t in offsets.items() if t >= mark), default=max(offsets) + 1)
        rest = [t for o, t in offsets.items() if o >= start]
        yield (*part, mark, start, len(rest), sum(t < mark for t in rest))


def hour_marks(parts):
    times = [t for offsets in parts.values() for t in offsets.values()]
    mark = min(times).replace(minute=0, second=0, microsecond=0)
    while mark <= max(times):
        yield mark
        mark += HOUR


def test_hourly_starts(spark, tables, tmp_dir):
    parts = earliest(tables)
    expected = [row for mark in hour_marks(parts) for row in starts_at(parts, mark)]
    assert rows_of(index_queries.time_index_job(spark, tables, tmp_dir).collect()) == rows_of(expected)
    assert os.path.isdir(f"{tmp_dir}/blocks")


@pytest.mark.parametrize("block", [3, 1 << 14])
def test_starts_at_any_time(spark, tables, tmp_dir, block):
    parts, raw = earliest(tables), read_table(spark, tables, "topic_records")
    time_index(raw, block).write.parquet(f"{tmp_dir}/index")
    index = spark.read.parquet(f"{tmp_dir}/index")
    assert rows_of(hourly_starts(index).collect()) == rows_of([r for m in hour_marks(parts) for r in starts_at(parts, m)])
    exact = next(iter(next(iter(parts.values())).values()))
    for at in (DAY - HOUR, exact, DAY + 2.51 * HOUR, DAY + 3 * HOUR, DAY + 99 * HOUR):
        expected = [(topic, part, start) for topic, part, _, start, _, _ in starts_at(parts, at)]
        assert rows_of(offsets_since(index, raw, utc(at), block).collect()) == rows_of(expected)


def test_a_lookup_reads_one_block(spark, tmp_dir):
    # Made-up log: offsets 0 to 99, one a minute, but offset 5 is late by a day.
    rows = [("t", 0, i, None, None, utc(DAY + i * HOUR / 60 + (24 * HOUR if i == 5 else 0 * HOUR))) for i in range(100)]
    raw = spark.createDataFrame(rows, RECORDS)
    index = time_index(raw.where("offset != 5"), 10)
    found = offsets_since(index, raw, utc(DAY + HOUR / 2), 10)
    assert found.collect()[0].start_offset == 30
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "(offset#" in plan and ">= 30)" in plan and "<= 39)" in plan
    assert offsets_since(time_index(raw, 10), raw, utc(DAY + HOUR / 2), 10).collect()[0].start_offset == 5


def test_comparison_reads_only_batches_that_differ(spark):
    # Made-up logs: a null key became empty, a record moved in time, one is gone, one is new.
    at = [utc(DAY + i * HOUR) for i in range(6)]
    rows = [("t", 0, i, None, b"v", at[i]) for i in range(5)]
    changed = [("t", 0, 0, b"", b"v", at[0]), ("t", 0, 1, None, b"v", at[5]), *rows[2:4], ("t", 1, 0, None, b"v", at[4])]
    original, copy = spark.createDataFrame(rows, RECORDS), spark.createDataFrame(changed, RECORDS)
    batches = compare_batches(batch_checksums(original), batch_checksums(copy))
    assert {r.hour.hour: r.agrees for r in batches.collect()} == {0: False, 1: False, 2: True, 3: True, 4: False, 5: False}
    found = differing_records(original, copy, batches)
    expected = [("t", 0, 0, "changed"), ("t", 0, 1, "changed"), ("t", 0, 4, "missing"), ("t", 1, 0, "extra")]
    assert rows_of(found.collect()) == rows_of(expected)
    assert "2026-03-02 01:00:05" in found._jdf.queryExecution().optimizedPlan().toString()
    same = compare_batches(batch_checksums(original), batch_checksums(original.repartition(3)))
    assert same.where("NOT agrees").isEmpty() and differing_records(original, original, same).isEmpty()


@pytest.mark.parametrize("block", [2, 1 << 16])
def test_resent_lines(spark, monkeypatch, block):
    monkeypatch.setattr(stitching, "BLOCK", block)
    # Made-up stretches of one letter a line; the numbers have a gap.
    stretches = {0: "abcde", 1: "cdeab", 2: "abx", 5: "abxabx", 6: "abxabxa", 7: "   ", 8: "    ", 9: "A", 10: "zzaaaa", 11: "aaaaaaa"}
    lines = [("s", n, i, None if line == "z" else line) for n, text in stretches.items() for i, line in enumerate(text)]
    lines += [("other", 1, i, line) for i, line in enumerate("cde")]
    rows = spark.createDataFrame(lines, "source string, stretch bigint, position bigint, line string")
    resent = stitching.resent_lines(rows)
    want = {0: 0, 1: 3, 2: 0, 5: 3, 6: 6, 7: 0, 8: 3, 9: 0, 10: 0, 11: 4}
    assert {r.stretch: r.resent for r in resent.where("source = 's'").collect()} == want
    feed = stitching.joined_feed(rows, resent).where("source = 's'").orderBy("position").collect()
    assert [r.position for r in feed] == list(range(len(feed)))
    assert "".join(r.line or "z" for r in feed) == "".join(text[want[n] :] for n, text in stretches.items())
