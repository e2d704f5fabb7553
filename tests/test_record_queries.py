"""Record-log queries against a plain-Python reading of the same archive."""

from __future__ import annotations

import datetime as dt
import pathlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from tidemark.plans import record_queries as rq
from tidemark.plans import state_queries as sq
from tidemark.sources.tables import RAW_RECORDS


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_decode_records_and_key_values(spark, tables):
    raw = ref.table(tables, "topic_records")
    want = sorted(
        (
            (r["topic"], r["partition"], r["offset"], ref.decode(r["key"]), ref.decode(r["value"]), ref.naive(r["timestamp"]), ref.valid(r["key"]), ref.valid(r["value"]))
            for r in raw
        ),
        key=repr,
    )
    assert _rows(rq.decode_records(spark, tables)) == want
    assert _rows(rq.key_values(spark, tables)) == sorted(((w[3], w[4]) for w in want), key=repr)


def test_explode_words(spark, tables):
    want = []
    for r in ref.canonical(tables):
        for i, w in enumerate(ref.tokens(ref.decode(r["value"]))):
            want.append((r["topic"], r["partition"], r["offset"], i, w))
    assert _rows(rq.explode_words(spark, tables)) == sorted(want, key=repr)


def test_word_count_per_topic(spark, tables):
    want = Counter()
    for r in ref.canonical(tables):
        for w in ref.tokens(ref.decode(r["value"])):
            want[(r["topic"], w)] += 1
    got = {(r.topic, r.word): r.n for r in rq.word_count_per_topic(spark, tables).collect()}
    assert got == dict(want)


def test_batch_word_counts_and_distinct(spark, tables):
    per = Counter()
    for r in ref.canonical(tables):
        for w in ref.tokens(ref.decode(r["value"])):
            per[(ref.batch_of(r["timestamp"]), w)] += 1
    got = {(r.batch_id, r.word): r.n for r in rq.batch_word_counts(spark, tables).collect()}
    assert got == dict(per)
    batches = {ref.batch_of(r["timestamp"]) for r in ref.canonical(tables)}
    tokens = Counter()
    distinct = Counter()
    for (b, _), n in per.items():
        tokens[b] += n
        distinct[b] += 1
    want = {b: (tokens[b], distinct[b]) for b in batches}
    got = {r.batch_id: (r.tokens, r.distinct_words) for r in rq.distinct_words_per_batch(spark, tables).collect()}
    assert got == want
    approx = {r.batch_id: (r.tokens, r.distinct_words) for r in rq.approx_distinct_words_per_batch(spark, tables).collect()}
    assert approx.keys() == want.keys()
    for b, (t, d) in want.items():
        assert approx[b][0] == t
        assert approx[b][1] == d if d < 100 else abs(approx[b][1] - d) <= 0.05 * d


def test_approx_word_frequencies_bounds(spark, tables):
    per = Counter()
    totals = Counter()
    for r in ref.canonical(tables):
        for w in ref.tokens(ref.decode(r["value"])):
            per[(ref.batch_of(r["timestamp"]), w)] += 1
            totals[ref.batch_of(r["timestamp"])] += 1
    got = {(r.batch_id, r.word): (r.est_n, r.tokens) for r in rq.approx_word_frequencies(spark, tables).collect()}
    assert got.keys() == per.keys()
    for k, n in per.items():
        est, t = got[k]
        assert t == totals[k[0]]
        assert n <= est <= n + 0.002 * t


def test_approx_top_words_bounds(spark, tables):
    c = Counter()
    for r in ref.canonical(tables):
        c.update(ref.tokens(ref.decode(r["value"])))
    total = sum(c.values())
    got = {r.word: (r.est_n, r.share) for r in rq.approx_top_words(spark, tables).collect()}
    assert {w for w, n in c.items() if n >= 0.01 * total} <= got.keys()
    for w, (est, share) in got.items():
        assert c[w] >= 0.005 * total
        assert abs(est - c[w]) <= 0.001 * total
        assert share == pytest.approx(est / total)


def test_last_per_key(spark, tables):
    best = {}
    for r in ref.canonical(tables):
        if r["key"] is None:
            continue
        k = (ref.batch_of(r["timestamp"]), ref.decode(r["key"]))
        order = (r["partition"], r["offset"], r["topic"])
        if k not in best or order > best[k][0]:
            best[k] = (order, ref.decode(r["value"]))
    want = sorted(((b, k, v) for (b, k), (_, v) in best.items()), key=repr)
    assert _rows(rq.last_per_key(spark, tables)) == want


def test_sum_by_key_and_hot_keys(spark, tables):
    agg = defaultdict(lambda: [0, 0])
    for r in ref.canonical(tables):
        a = agg[(r["topic"], ref.decode(r["key"]))]
        a[0] += 1
        a[1] += len(r["value"]) if r["value"] is not None else 0
    got = {(r.topic, r.key): [r.records, r.value_bytes] for r in rq.sum_by_key(spark, tables).collect()}
    assert got == dict(agg)
    groups = defaultdict(list)
    for r in ref.table(tables, "topic_records"):
        groups[(r["topic"], r["partition"], r["offset"])].append(r["key"])
    per_topic = Counter()
    per_key = Counter()
    parts = defaultdict(set)
    for (t, p, _), keys in groups.items():
        k = min(keys, key=lambda x: (x is None, x or b""))
        k = ref.decode(k)
        per_topic[t] += 1
        per_key[(t, k)] += 1
        parts[(t, k)].add(p)
    want = {(t, k): (n, len(parts[(t, k)])) for (t, k), n in per_key.items() if n / per_topic[t] >= 0.01}
    got = {(r.topic, r.key): (r.records, r.partitions) for r in rq.hot_keys(spark, tables).collect()}
    assert got == want


def test_head_per_batch(spark, tables):
    per = defaultdict(list)
    for r in ref.canonical(tables):
        per[ref.batch_of(r["timestamp"])].append(r)
    want = []
    for b, rows in per.items():
        rows.sort(key=lambda r: (r["topic"].encode(), r["partition"], r["offset"]))
        for i, r in enumerate(rows[:10]):
            want.append((b, i + 1, r["topic"], r["partition"], r["offset"], ref.decode(r["key"]), ref.decode(r["value"])))
    assert _rows(rq.head_per_batch(spark, tables)) == sorted(want, key=repr)


def test_record_needle_counts_per_batch(spark, tables):
    needles = ref.table(tables, "needles")
    recs = ref.canonical(tables)
    want = Counter()
    batches = set()
    for r in recs:
        b = ref.batch_of(r["timestamp"])
        batches.add(b)
        v = ref.decode(r["value"])
        for n in needles:
            if v is not None and n["needle"] in v:
                want[(b, n["needle_id"])] += 1
    full = {(b, n["needle_id"]): want[(b, n["needle_id"])] for b in batches for n in needles}
    got = {(r.batch_id, r.needle_id): r.records for r in rq.record_needle_counts_per_batch(spark, tables).collect()}
    assert got == full


def test_invalid_utf8_records(spark, tables):
    groups = defaultdict(list)
    for r in ref.table(tables, "topic_records"):
        groups[(r["topic"], r["partition"], r["offset"])].append(r)
    want = []
    for k, rows in groups.items():
        bad_k = any(r["key"] is not None and not ref.valid(r["key"]) for r in rows)
        bad_v = any(r["value"] is not None and not ref.valid(r["value"]) for r in rows)
        if bad_k or bad_v:
            least = min((r["value"] for r in rows), key=lambda v: (v is None, v or b""))
            want.append((*k, bad_k, bad_v, ref.decode(least)))
    assert _rows(rq.invalid_utf8_records(spark, tables)) == sorted(want, key=repr)


def test_write_lines(spark, tables, tmp_dir):
    want = []
    for r in ref.canonical(tables):
        k, v = ref.decode(r["key"]), ref.decode(r["value"])
        want.append((r["topic"], r["partition"], r["offset"], f"Key = {'null' if k is None else k}, Value = {'null' if v is None else v}"))
    assert _rows(rq.write_lines(spark, tables, out_dir=tmp_dir)) == sorted(want, key=repr)
    body = "".join(
        p.read_text(encoding="utf-8") for p in sorted(pathlib.Path(tmp_dir, "text").glob("part-*"))
    )
    assert len(body) == sum(len(w[3]) + 1 for w in want)
    assert body.count("\n") == len(want) + sum(w[3].count("\n") for w in want)


def _producer_rows(tables):
    import re

    out = []
    for r in ref.canonical(tables):
        if r["topic"] != "app-events":
            continue
        v = ref.decode(r["value"])
        m = re.match(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z) ", v or "")
        if not m:
            continue
        try:
            produced = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        appended = ref._utc(r["timestamp"])
        app_ms = int(appended.timestamp() * 1000) if appended.microsecond % 1000 == 0 else (int(appended.timestamp() * 1_000_000) // 1000)
        lag = app_ms - int(produced.timestamp() * 1000)
        out.append((r["partition"], r["offset"], produced, appended, lag))
    return out


def test_late_events_and_delay_quantiles(spark, tables):
    rows = _producer_rows(tables)
    want = sorted(((p, o, ref.naive(pr), ref.naive(ap), lag) for p, o, pr, ap, lag in rows if lag > 60000), key=repr)
    assert _rows(rq.late_events(spark, tables)) == want
    per = defaultdict(list)
    for p, _, _, _, lag in rows:
        per[p].append(lag)
    got = {r.partition: r for r in rq.producer_delay_quantiles(spark, tables).collect()}
    assert got.keys() == per.keys()
    for p, lags in per.items():
        lags.sort()
        r = got[p]
        n = len(lags)
        assert (r.records, r.late, r.max_delay_ms) == (n, sum(x > 60000 for x in lags), lags[-1])
        for q, v in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)]:
            lo = sum(x < v for x in lags)
            hi = sum(x <= v for x in lags)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_value_size_quantiles(spark, tables):
    per = defaultdict(list)
    for r in ref.canonical(tables):
        if r["value"] is not None:
            per[r["topic"]].append(len(r["value"]))
    got = {r.topic: r for r in rq.value_size_quantiles(spark, tables).collect()}
    assert got.keys() == per.keys()
    for t, sizes in per.items():
        sizes.sort()
        r, n = got[t], len(sizes)
        assert (r.records, r.max_bytes) == (n, sizes[-1])
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            assert v in sizes
            assert sum(x < v for x in sizes) - 0.01 * n <= q * n <= sum(x <= v for x in sizes) + 0.01 * n


def test_table_snapshot_as_of(spark, tables):
    at = dt.datetime(2026, 3, 2, 3, tzinfo=dt.timezone.utc)
    best = {}
    for r in ref.canonical(tables):
        if r["topic"] != "account-state" or r["key"] is None or ref._utc(r["timestamp"]) > at:
            continue
        k = ref.decode(r["key"])
        order = (ref._utc(r["timestamp"]), r["partition"], r["offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, ref.decode(r["value"]))
    import re

    want = []
    for k, ((ts, _, _), v) in best.items():
        if v is None:
            continue
        m = re.search(r"status=([^ ]*)", v)
        want.append((k, v, m.group(1) if m else None, ref.naive(ts)))
    assert _rows(sq.table_snapshot_as_of(spark, tables)) == sorted(want, key=repr)


def test_chunk_delay_percentiles(spark, tables):
    from tidemark.plans import message_queries as mq

    delays = [r for r in mq.chunk_arrival_delays(spark, tables).collect() if r.delay_ms is not None]
    per = defaultdict(list)
    for r in delays:
        per[r.first_sent_at.replace(minute=0, second=0, microsecond=0)].append(r.delay_ms)
    got = {r.hour: r for r in mq.chunk_delay_percentiles(spark, tables).collect()}
    assert got.keys() == per.keys()
    for h, xs in per.items():
        xs.sort()
        r, n = got[h], len(xs)
        assert (r.messages, r.max_delay_ms) == (n, xs[-1])
        for q, v in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)]:
            assert sum(x < v for x in xs) - 0.01 * n <= q * n <= sum(x <= v for x in xs) + 0.01 * n


def test_record_size_outliers(spark, tables):
    got = rq.record_size_outliers(spark, tables).collect()
    thresholds = {r.topic: r.threshold for r in got}
    sizes = defaultdict(list)
    for r in ref.canonical(tables):
        if r["value"] is not None:
            sizes[r["topic"]].append((r["partition"], r["offset"], len(r["value"])))
    for t, th in thresholds.items():
        want = sorted((p, o, b) for p, o, b in sizes[t] if b > th)
        assert sorted((r.partition, r.offset, r.bytes) for r in got if r.topic == t) == want
        xs = sorted(b for _, _, b in sizes[t])
        assert sum(x < th for x in xs) - 0.01 * len(xs) <= 0.99 * len(xs) <= sum(x <= th for x in xs) + 0.01 * len(xs)


def test_size_outliers_of_one_topic_are_found_by_many_tasks(spark, tmp_dir):
    T0 = dt.datetime(2026, 3, 2)
    rows = [("t", 0, i, None, b"x" * (i % 50), T0, 1) for i in range(2000)]
    spark.createDataFrame(rows, RAW_RECORDS).write.parquet(f"{tmp_dir}/topic_records.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = rq.record_size_outliers(spark, tmp_dir, q=0.5).select("offset", "bytes", "threshold", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.offset for r in got) == [i for i in range(2000) if i % 50 > got[0].threshold]
    assert len({r.task for r in got}) > 1


def test_offset_ranges_with_known_partitions(spark, tables):
    from tidemark.plans import ledger_queries as lq

    ranges = defaultdict(lambda: [None, None])
    for r in ref.canonical(tables):
        k = (ref.batch_of(r["timestamp"]), r["topic"], r["partition"])
        lo, hi = ranges[k]
        ranges[k] = [r["offset"] if lo is None else min(lo, r["offset"]), r["offset"] + 1 if hi is None else max(hi, r["offset"] + 1)]
    want = {(b, t, p, lo, hi) for (b, t, p), (lo, hi) in ranges.items()}
    known = {(r["topic"], r["partition"]) for r in ref.table(tables, "offset_ledger")}
    batches = sorted({b for b, _, _ in ranges})
    for t, p in known:
        active = sorted((b, hi) for (b, tt, pp), (_, hi) in ranges.items() if (tt, pp) == (t, p))
        for b in batches:
            earlier = [hi for ab, hi in active if ab < b]
            if earlier and (b, t, p) not in ranges:
                want.add((b, t, p, earlier[-1], earlier[-1]))
    got = {tuple(r) for r in lq.offset_ranges(spark, tables, known=True).collect()}
    assert got == want


def test_batch_counts_sum_to_whole_log_counts(spark, tables):
    per_batch = rq.batch_word_counts(spark, tables).groupBy("word").agg(F.sum("n").alias("n"))
    per_topic = rq.word_count_per_topic(spark, tables).groupBy("word").agg(F.sum("n").alias("n"))
    assert per_batch.exceptAll(per_topic).count() == 0 and per_topic.exceptAll(per_batch).count() == 0


def test_deliveries_sum_to_input_rows(spark, tables, tmp_dir):
    dedup = rq.dedup_records(spark, tables, out_dir=f"{tmp_dir}/dedup")
    assert dedup.agg(F.sum("deliveries")).first()[0] == len(ref.table(tables, "topic_records"))


def test_socket_counts_sum_to_the_token_count(spark, tables):
    from tidemark.plans import stream_queries

    lines = {r["line_id"]: r["line"] for r in ref.table(tables, "socket_lines")}
    tokens = sum(len(ref.tokens(x)) for x in lines.values())
    assert stream_queries.socket_word_count_job(spark, tables).agg(F.sum("n")).first()[0] == tokens
