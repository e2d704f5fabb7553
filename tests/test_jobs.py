"""Jobs over events, states, sensors and feeds against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from tests.oracle import rows_of
from tidemark.operators.sequences import sessions, value_periods
from tidemark.operators.search import candidate_files, piece_index, search_lines
from tidemark.operators.text import file_lines
from tidemark.plans import ledger_queries, record_queries, state_queries, stream_queries, text_queries
from tidemark.sources.tables import TEXT_FILES

MINUTE = dt.timedelta(minutes=1)
EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def floor(t, width):
    return t - (t - EPOCH) % width


def records(tables, topic):
    """Records of a topic in time order, decoded."""
    rows = [
        (ref.naive(r["timestamp"]), r["partition"], r["offset"], ref.decode(r["key"]), ref.decode(r["value"]))
        for r in ref.canonical(tables)
        if r["topic"] == topic
    ]
    return sorted(rows, key=lambda r: r[:3])


def event_time(value):
    head = re.match(r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})Z ", value or "")
    try:
        return head and dt.datetime.fromisoformat(head[1])
    except ValueError:
        return None


def appended(tables):
    first = {}
    for r in ref.table(tables, "topic_records"):
        at, t = (r["topic"], r["partition"], r["offset"]), ref.naive(r["timestamp"])
        first[at] = min(first.get(at, t), t)
    return first


def same(df, expected):
    got, want = rows_of(df.collect()), rows_of(expected)
    assert len(got) == len(want)
    assert [(g, w) for g, w in zip(got, want) if g != w][:3] == []


def test_account_history(spark, tables):
    settings = defaultdict(dict)
    for t, _, _, key, value in records(tables, "account-state"):
        if key is not None:
            settings[key][t] = value
    expected = []
    for key, by_time in settings.items():
        current = None
        for t, value in by_time.items():
            if value != current:
                if current is not None:
                    expected[-1][3] = t
                if value is not None:
                    expected.append([key, value, t, None])
                current = value
    assert expected
    same(state_queries.account_history_job(spark, tables), expected)


def test_a_key_has_one_value_at_a_time(spark):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("k", v, at + m * MINUTE, 0, i) for i, (v, m) in enumerate([(None, 0), ("a", 1), ("a", 5), ("b", 9), ("c", 9), (None, 12), ("c", 30)])]
    got = value_periods(spark.createDataFrame(rows, "key string, value string, timestamp timestamp, partition int, offset bigint"))
    start = ref.naive(at)
    same(got, [("k", "a", start + MINUTE, start + 9 * MINUTE), ("k", "c", start + 9 * MINUTE, start + 12 * MINUTE), ("k", "c", start + 30 * MINUTE, None)])


def test_enriched_events(spark, tables):
    log = [(r[0], 0, *r[1:]) for r in records(tables, "account-state")] + [(r[0], 1, *r[1:]) for r in records(tables, "app-events")]
    state, expected = {}, []

    def piece(value, label):
        return next((p[len(label) :] for p in value.split(" ") if p.startswith(label)), None)

    for t, is_event, partition, offset, key, value in sorted(log, key=lambda r: r[:4]):
        if not is_event:
            state[key] = (t, value)
            continue
        since, known = state.get(key, (None, None)) if key is not None else (None, None)
        found = (None, None, None) if known is None else (since, piece(known, "status="), piece(known, "plan="))
        expected.append((partition, offset, key, t, *found))
    assert any(r[4] for r in expected)
    same(state_queries.enrich_events_job(spark, tables), expected)


def test_sensor_series(spark, tables):
    step = 15 * MINUTE
    readings = defaultdict(list)
    for t, _, _, _, value in records(tables, "sensor-readings"):
        m = re.fullmatch(r"temp (-?[0-9]+\.[0-9]+) unit=C dev=([^ ]+)", value or "")
        if m:
            readings[m[2]].append((t, float(m[1])))
    end = max(r[-1][0] for r in readings.values())
    expected = []
    for device, rows in readings.items():
        mark = -((EPOCH - rows[0][0]) // step) * step + EPOCH
        while mark <= end:
            read_at, value = [r for r in rows if r[0] <= mark][-1]
            expected.append((device, mark, value, read_at))
            mark += step
    assert expected
    same(record_queries.sensor_series_job(spark, tables), expected)


def test_traffic_spikes(spark, tables):
    counts = defaultdict(Counter)
    for (topic, _, _), t in appended(tables).items():
        counts[topic][floor(t, MINUTE)] += 1
    expected = []
    for topic, per_minute in counts.items():
        for minute, n in per_minute.items():
            before = sum(per_minute[minute - i * MINUTE] for i in range(1, 61) if minute - i * MINUTE in per_minute)
            if minute >= min(per_minute) + 60 * MINUTE and 30 * n > before:
                expected.append((topic, minute, n, before))
    assert expected
    same(record_queries.traffic_spikes_job(spark, tables), expected)


def test_delivery_audit(spark, tables, tmp_dir):
    commits = defaultdict(list)
    for c in ref.table(tables, "commit_log"):
        commits[c["topic"], c["partition"]].append((c["from_offset"], c["until_offset"], c["run_id"], ref.naive(c["committed_at"])))
    parts, missed = defaultdict(list), []
    for (topic, partition, offset), t in appended(tables).items():
        over = [(run, at) for lo, hi, run, at in commits[topic, partition] if lo <= offset < hi]
        delay = (min(at for _, at in over) - t).total_seconds() if over else None
        parts[topic, partition].append((len({run for run, _ in over}), delay))
        if not over:
            missed.append((topic, partition, offset))
    expected = []
    for part, found in parts.items():
        delays = [d for _, d in found if d is not None]
        mean, most = (sum(delays) / len(delays), max(delays)) if delays else (None, None)
        expected.append((*part, len(found), sum(n == 0 for n, _ in found), sum(n > 1 for n, _ in found), mean and round(mean, 5), most))
    got = ledger_queries.delivery_audit_job(spark, tables, tmp_dir)
    same(got.withColumn("mean_delay_s", F.round("mean_delay_s", 5)), expected)
    same(spark.read.parquet(f"{tmp_dir}/uncommitted").select("topic", "partition", "offset"), missed)


def test_log_archive(spark, tables, tmp_dir):
    rows = defaultdict(list)
    for r in ref.table(tables, "topic_records"):
        rows[r["topic"], r["partition"], r["offset"]].append((r["key"], r["value"], ref.naive(r["timestamp"])))
    hours, bad_rows = defaultdict(lambda: [0, 0, 0]), 0
    for (topic, _, _), found in rows.items():
        hour = hours[topic, floor(min(t for _, _, t in found), 60 * MINUTE)]
        if len(set(found)) > 1 or any(ref.valid(b) is False for k, v, _ in found for b in (k, v)):
            hour[1] += 1
            bad_rows += len(found)
        else:
            hour[0] += 1
            hour[2] += sum(len(b or b"") for b in found[0][:2])
    expected = [(*at, *counts) for at, counts in hours.items()]
    for _ in range(2):
        same(record_queries.log_archive_job(spark, tables, tmp_dir), expected)
        assert spark.read.parquet(f"{tmp_dir}/quarantine").count() == bad_rows
        assert spark.read.parquet(f"{tmp_dir}/archive").count() == sum(r[2] for r in expected)


def test_account_sessions(spark, tables):
    times = defaultdict(list)
    for _, _, _, key, value in records(tables, "app-events"):
        if key is not None and event_time(value):
            times[key].append(event_time(value))
    expected = []
    for key, at in times.items():
        at.sort()
        starts = [0] + [i for i in range(1, len(at)) if at[i] - at[i - 1] > 30 * MINUTE] + [len(at)]
        expected += [(key, at[a], at[b - 1], b - a) for a, b in zip(starts, starts[1:])]
    same(stream_queries.account_sessions_job(spark, tables), expected)


def test_a_pause_of_exactly_the_gap_joins(spark):
    at = dt.datetime(2026, 3, 2, 0, 7, tzinfo=dt.timezone.utc)
    rows = [("k", at), ("k", at + 30 * MINUTE), ("k", at + 60 * MINUTE + dt.timedelta(microseconds=1)), ("k", at)]
    got = sessions(spark.createDataFrame(rows, "key string, at timestamp"), 30 * MINUTE)
    assert sorted(r.events for r in got.collect()) == [1, 3]


def test_error_rates(spark, tables):
    events, errors = Counter(), Counter()
    for _, _, _, _, value in records(tables, "app-events"):
        head = re.match(r"[^ ]+ ([A-Za-z]+) ([^ :]+):", value or "")
        if head and event_time(value):
            at = floor(event_time(value), MINUTE), head[2]
            events[at] += 1
            errors[at] += head[1].lower() == "error"
    assert sum(errors.values())
    same(stream_queries.error_rate_job(spark, tables), [(*at, n, errors[at], errors[at] / n) for at, n in events.items()])


def test_trending_words(spark, tables):
    lines = {r["line_id"]: r for r in ref.table(tables, "socket_lines")}
    windows = defaultdict(Counter)
    for r in lines.values():
        windows[floor(ref.naive(r["received_at"]), 10 * MINUTE)].update(ref.tokens(r["line"]))
    expected = []
    for start in sorted(w for w in windows if windows[w])[1:]:
        now, before = windows[start], windows.get(start - 10 * MINUTE, Counter())
        all_now, all_before = sum(now.values()), sum(before.values()) or 1
        rise = {w: Fraction(n, all_now) - Fraction(before[w], all_before) for w, n in now.items()}
        best = sorted((w for w in rise if rise[w] > 0), key=lambda w: (-rise[w], w.encode()))[:20]
        expected += [(start, i + 1, w, now[w], before[w], float(rise[w])) for i, w in enumerate(best)]
    same(stream_queries.trending_words_job(spark, tables), expected)


def test_word_index(spark, tables, tmp_dir):
    counts, lines = Counter(), defaultdict(set)
    for file_id, line_no, line in ref.file_lines(tables):
        for word in ref.tokens(line):
            counts[word, file_id] += 1
            lines[word, file_id].add(line_no)
    same(text_queries.word_index_job(spark, tables, tmp_dir), [(*at, n, sorted(lines[at])) for at, n in counts.items()])
    assert os.path.isdir(f"{tmp_dir}/index")


def test_substring_index(spark, tables, tmp_dir):
    counts = Counter()
    for file_id, _, line in ref.file_lines(tables):
        counts.update({(line[i : i + 3], file_id) for i in range(len(line) - 2)})
    index = text_queries.substring_index_job(spark, tables, tmp_dir)
    same(index, [(*at, n) for at, n in counts.items()])
    for needle in ("the ", "a", "", "zq\u00e9x", "error", "\t"):
        want = text_queries.filter_contains(spark, tables, needle)
        same(text_queries.search_text(spark, tables, needle, index), [tuple(r) for r in want.collect()])


def test_substring_search_reads_only_files_with_every_piece(spark):
    # Made-up files: the second has all pieces of the needle but not the needle, across two lines only.
    contents = ["x \U0001f600\u00e9! y", "abc\nbcd", "xabcdx", "ab", "ABCD"]
    files = spark.createDataFrame([(i, f"f{i}", None, c.encode()) for i, c in enumerate(contents)], TEXT_FILES)
    index = piece_index(file_lines(files))
    assert sorted(r[0] for r in candidate_files(index, "abcd").collect()) == [1, 2]
    assert [r.file_id for r in search_lines(index, files, "abcd").collect()] == [2]
    assert [r.line for r in search_lines(index, files, "\U0001f600\u00e9!").collect()] == [contents[0]]
    plan = search_lines(index, files, "abcd")._jdf.queryExecution().optimizedPlan().toString()
    assert "file_id" in plan and "IN (1,2)" in plan
