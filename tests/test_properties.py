"""Properties on random inputs: the column functions agree with plain Python,
and counts, ranges and merges obey their laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force as ref
from tidemark.functions import batch_id, decode_utf8, split_words
from tidemark.operators import offsets as ops
from tidemark.operators.text import file_lines, word_count
from tidemark.sources.tables import COMMIT_LOG, OFFSET_LEDGER

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Lines built from the characters that matter to the tokenizer.
lines = st.lists(st.text(alphabet=st.sampled_from(list("ab ,\t\r é")), max_size=12), min_size=1, max_size=30)
# Byte strings made up for the test, mixing line ends, a byte order mark and
# deliberately invalid sequences.
blobs = st.lists(
    st.lists(st.sampled_from([b"a", b" ", b"\n", b"\r", b"\r\n", b"\xef\xbb\xbf", b"\xff", b"\xc3", b"\xc3\xa9", b"\xe2\x82", b"\xed\xa0\x80"]), max_size=20).map(b"".join),
    min_size=1,
    max_size=10,
)


@SETTINGS
@given(lines)
def test_split_words_matches_python(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, l string")
    got = {r.i: r.w for r in df.select("i", split_words("l").alias("w")).collect()}
    assert got == {i: ref.tokens(x) for i, x in enumerate(xs)}
    counts = {r.word: r.n for r in word_count(df, "l").collect()}
    assert sum(counts.values()) == sum(len(ref.tokens(x)) for x in xs)


@SETTINGS
@given(blobs)
def test_decoding_and_lines_match_python(spark, bs):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(bs)], "file_id long, content binary")
    got = sorted((r.file_id, r.line_no, r.line) for r in file_lines(df).collect())
    want = sorted((i, n, line) for i, b in enumerate(bs) for n, line in enumerate(ref.lines_of(b)))
    assert got == want
    decoded = {r.file_id: r.t for r in df.select("file_id", decode_utf8("content").alias("t")).collect()}
    assert decoded == {i: b.decode("utf-8", errors="replace") for i, b in enumerate(bs)}


T0 = dt.datetime(2026, 3, 2)
records = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.integers(0, 40)), min_size=1, max_size=60)


@SETTINGS
@given(records)
def test_per_batch_counts_add_up_and_ranges_meet(spark, rows):
    # Offsets rise with time within a partition, as in a log.
    by_part: dict[int, list[int]] = {}
    for p, gap, _ in rows:
        by_part.setdefault(p, []).append(gap)
    data = []
    for p, gaps in by_part.items():
        offset = 0
        for k, g in enumerate(sorted(gaps)):
            offset += 1 + (g % 3)
            data.append(("t", p, offset, T0 + dt.timedelta(seconds=g + k * 0.001), f"w{g % 4} w{k % 3}"))
    df = spark.createDataFrame(data, "topic string, partition int, offset long, timestamp timestamp, line string")
    batched = df.withColumn("batch_id", batch_id("timestamp"))
    per_batch = word_count(batched, "line", by=["batch_id"]).groupBy("word").agg(F.sum("n").alias("n"))
    whole = word_count(batched, "line")
    assert sorted(tuple(r) for r in per_batch.collect()) == sorted(tuple(r) for r in whole.collect())
    ranges = sorted(tuple(r) for r in ops.offset_ranges(batched).collect())
    last: dict[int, int] = {}
    for b, _, p, lo, hi in ranges:
        assert lo < hi
        if p in last:
            assert lo >= last[p]
        last[p] = hi
    present = {(p, o) for _, p, o, _, _ in data}
    for p in by_part:
        assert last[p] == max(o for q, o in present if q == p) + 1


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5), st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=25))
def test_repeating_commits_changes_nothing(spark, commits):
    # A commit key carries one range; keep the first generated for each key.
    commits = list({(r, b, p): (r, b, p, u) for r, b, p, u in reversed(commits)}.values())
    rows = [(r, b, "t", p, 0, u, T0) for r, b, p, u in commits]
    c = spark.createDataFrame(rows, COMMIT_LOG)
    ledger = spark.createDataFrame([("t", 0, "7"), ("t", 9, "x")], OFFSET_LEDGER)
    once = sorted(tuple(r) for r in ops.apply_commits(ledger, c).collect())
    twice = sorted(tuple(r) for r in ops.apply_commits(ledger, c.unionByName(c)).collect())
    assert once == twice
    latest = {}
    for r, b, p, u in sorted(commits, key=lambda x: (x[0], x[1])):
        latest[p] = u
    got = {p: o for _, p, o, a in once if a != "keep"}
    assert got == latest
