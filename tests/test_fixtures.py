"""Hand-built rows covering the edge cases of each transform."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import batch_id, decode_utf8, format_line, parse_offset, split_words
from tidemark.functions.offsets import offset_error
from tidemark.operators import offsets as ops
from tidemark.operators.records import canonical_records, record_trace
from tidemark.operators.tables import count_rows, last_per_key, ordered_concat, top_k_per_group
from tidemark.operators.text import count_needles_by, file_lines, word_count
from tidemark.sources.tables import COMMIT_LOG, OFFSET_LEDGER, RAW_RECORDS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


@pytest.mark.parametrize(
    "line, words",
    [
        ("a b a", ["a", "b", "a"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a b  ", ["a", "b"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("A a a,", ["A", "a", "a,"]),
        ("a \t", ["a", "\t"]),
        ("x y z\r", ["x y", "z\r"]),
        (None, None),
    ],
)
def test_split_words(spark, line, words):
    got = spark.createDataFrame([(line,)], "l string").select(split_words("l").alias("w")).first().w
    assert got == words


def test_tokens_rejoin_to_the_trimmed_line(spark):
    lines = ["", " ", "a", " a  b ", "  x", "y  ", "a\t b"]
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    for row in df.select("l", F.array_join(split_words("l"), " ").alias("j")).collect():
        assert row.j == row.l.rstrip(" ")


def test_file_lines_of_mixed_endings(spark):
    # Made up for the test: mixed line ends, a byte order mark, invalid UTF-8.
    content = b"\xef\xbb\xbfab\r\na\rb\n\nAB\nbanana\nlast"
    files = spark.createDataFrame([(1, bytearray(content)), (2, bytearray(b"")), (3, bytearray(b"\n")), (4, bytearray(b"x\xffy\r\n"))], "file_id long, content binary")
    got = sorted((r.file_id, r.line_no, r.line) for r in file_lines(files).collect())
    assert got == [
        (1, 0, "ab"), (1, 1, "a"), (1, 2, "b"), (1, 3, ""), (1, 4, "AB"), (1, 5, "banana"), (1, 6, "last"),
        (3, 0, ""),
        (4, 0, "x�y"),
    ]


def test_needle_counts_scan_once_and_count_lines(spark):
    lines = spark.createDataFrame([("ab",), ("a",), ("b",), ("",), ("AB",), ("banana",), ("last",)], "line string")
    needles = [(1, "a"), (2, "b"), (3, "."), (4, "")]
    got = {r.needle_id: r.lines for r in count_needles_by(lines, "line", needles).collect()}
    assert got == {1: 4, 2: 3, 3: 0, 4: 7}
    empty = spark.createDataFrame([], "line string")
    assert {r.needle_id: r.lines for r in count_needles_by(empty, "line", needles).collect()} == {1: 0, 2: 0, 3: 0, 4: 0}
    plan = count_needles_by(lines, "line", needles)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1 and "Python" not in plan


def test_word_count_resets_per_batch(spark):
    df = spark.createDataFrame([(0, "a b a"), (1, "a c"), (2, "b")], "batch_id long, line string")
    got = {(r.batch_id, r.word): r.n for r in word_count(df, "line", by=["batch_id"]).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (1, "a"): 1, (1, "c"): 1, (2, "b"): 1}


def _raw(spark, rows):
    return spark.createDataFrame(
        [(t, p, o, None if k is None else bytearray(k), None if v is None else bytearray(v), T0 + dt.timedelta(seconds=s), 1) for t, p, o, k, v, s in rows],
        RAW_RECORDS,
    )


def test_records_decode_ranges_and_repeats(spark):
    # Made-up records: a gap at offset 3, a null value, invalid bytes, repeats.
    raw = _raw(
        spark,
        [
            ("t", 0, 0, b"k1", b"a b", 0),
            ("t", 0, 1, None, b"a", 1),
            ("t", 1, 5, b"k2", b"x\xffy", 2),
            ("t", 0, 2, b"k1", b"b", 6),
            ("t", 0, 4, b"k1", None, 7),
            ("t", 0, 4, b"k1", b"z", 7),
            ("t", 0, 2, b"k1", b"b", 6),
        ],
    )
    recs = canonical_records(raw, with_deliveries=True)
    assert recs.count() == 5
    chosen = {r.offset: (r.value, r.deliveries) for r in recs.where("partition = 0").collect()}
    assert chosen[4] == (bytearray(b"z"), 2)
    assert chosen[2] == (bytearray(b"b"), 2)
    decoded = recs.select(decode_utf8("value").alias("v")).where("v like 'x%'").first().v
    assert decoded == "x�y"
    ranges = ops.offset_ranges(recs.withColumn("batch_id", batch_id("timestamp")))
    got = sorted(tuple(r) for r in ranges.collect())
    assert got == [(0, "t", 0, 0, 2), (0, "t", 1, 5, 6), (1, "t", 0, 2, 5)]
    known = spark.createDataFrame([("t", 0, "1"), ("t", 1, "2")], OFFSET_LEDGER)
    idle = sorted(tuple(r) for r in ops.idle_ranges(ranges, known).collect())
    assert idle == [(1, "t", 1, 6, 6)]
    assert sorted(r.trace for r in record_trace(recs).collect())[0] == "t--0--0"


def test_format_line_prints_null(spark):
    # Made-up key and value.
    df = spark.createDataFrame([("k", None)], "k string, v string")
    assert df.select(format_line("Key = %s, Value = %s", "k", "v").alias("l")).first().l == "Key = k, Value = null"


@pytest.mark.parametrize(
    "text, value, error",
    [("12", 12, None), (" 7 ", 7, None), ("-3", -3, None), ("x", None, "malformed"), ("", None, "empty"),
     (None, None, "null"), ("1e6", None, "malformed"), ("12,345", None, "malformed"), ("-", None, "malformed"),
     ("+5", None, "malformed"), ("99999999999999999999", None, "malformed"), ("9223372036854775807", 9223372036854775807, None)],
)
def test_parse_offset(spark, text, value, error):
    row = spark.createDataFrame([(text,)], "o string").select(parse_offset("o").alias("v"), offset_error("o").alias("e")).first()
    assert (row.v, row.e) == (value, error)


def _commits(spark, rows):
    return spark.createDataFrame(
        [(r, b, t, p, f, u, T0 + dt.timedelta(seconds=s)) for r, b, t, p, f, u, s in rows], COMMIT_LOG
    )


def test_upsert_insert_update_rewind_keep_and_repeat(spark):
    ledger = spark.createDataFrame([("t", 0, "5"), ("t", 1, "7"), ("t", 9, "4"), ("it's", 0, " 3")], OFFSET_LEDGER)
    commits = _commits(spark, [(1, 0, "t", 0, 5, 9, 0), (1, 0, "t", 1, 7, 3, 0), (1, 0, "t", 2, 0, 1, 0), (1, 1, "it's", 0, 3, 8, 1)])
    first = sorted(tuple(r) for r in ops.apply_commits(ledger, commits).collect())
    assert first == [("it's", 0, 8, "update"), ("t", 0, 9, "update"), ("t", 1, 3, "update"), ("t", 2, 1, "insert"), ("t", 9, 4, "keep")]
    again = sorted(tuple(r) for r in ops.apply_commits(ledger, commits.unionByName(commits)).collect())
    assert again == first


def test_commit_history_checks(spark):
    commits = _commits(
        spark,
        [(1, 0, "t", 0, 0, 5, 0), (1, 1, "t", 0, 5, 9, 5), (1, 2, "t", 0, 10, 12, 10), (1, 2, "t", 0, 10, 12, 11),
         (2, 0, "t", 0, 0, 4, 20), (2, 1, "t", 0, 3, 6, 25)],
    )
    breaks = sorted((r.run_id, r.batch_id, r.kind) for r in ops.continuity_breaks(commits).collect())
    assert breaks == [(1, 2, "gap"), (2, 1, "overlap")]
    rw = [(r.run_id, r.batch_id, r.drop) for r in ops.rewinds(commits).collect()]
    assert rw == [(2, 0, 8)]
    cov = ops.coverage(commits).first()
    assert (cov.covered, cov.reprocessed, cov.max_times) == (11, 6, 3)
    latest = ops.latest_commits(commits).first()
    assert (latest.offset, latest.run_id, latest.batch_id) == (6, 2, 1)


def test_keyed_and_ordered(spark):
    df = spark.createDataFrame([("a", 1, 0), ("b", 2, 1), ("a", 3, 2)], "k string, v int, pos int")
    assert {r.k: r.v for r in last_per_key(df, ["k"], "v", ["pos"]).collect()} == {"a": 3, "b": 2}
    frags = spark.createDataFrame([(1, 0, "x"), (1, 1, ""), (1, 2, "y z"), (1, 3, None), (2, 0, None)], "g int, pos int, t string")
    assert {r.g: r.t for r in ordered_concat(frags, ["g"], "t", ["pos"]).collect()} == {1: "xy z", 2: ""}
    assert count_rows(spark.createDataFrame([], "x int")).first().n == 0
    sizes = spark.createDataFrame([(b, i) for b, n in [(1, 10), (2, 11), (3, 3)] for i in range(n)], "b int, i int")
    top = top_k_per_group(sizes, ["b"], [F.col("i").asc()], 10)
    assert {r.b: r["count"] for r in top.groupBy("b").count().collect()} == {1: 10, 2: 10, 3: 3}
    assert sorted(r.i for r in top.where("b = 2").collect()) == list(range(10))


def test_many_needles_count_like_plain_python(spark, sf0001):
    from tidemark.operators.text import file_lines
    from tidemark.sources.tables import read_table

    lines = file_lines(read_table(spark, sf0001, "text_files")).withColumn("g", (F.col("file_id") % 3).cast("string"))
    rows = [(r.g, r.line) for r in lines.select("g", "line").collect()]
    words = sorted({w for _, line in rows for w in line.split()})[:300]
    needles = list(enumerate([*words, "", "no such needle", "a b"]))
    want = {(g, i): sum(needle in line for h, line in rows if h == g) for g in {g for g, _ in rows} for i, needle in needles}
    assert {(r.g, r.needle_id): r.lines for r in count_needles_by(lines, "line", needles, by=["g"]).collect()} == want


def test_heavy_hitters(spark):
    import random
    from collections import Counter

    from tidemark.operators.sketches import heavy_hitters

    # Made-up tokens: one hot value, a few warm ones and a long tail.
    rnd = random.Random(7)
    words = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(400)] + [f"t{rnd.randrange(4000)}" for _ in range(6000)]
    rnd.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    exact = Counter(words)
    total = len(words)
    got = {r.word: (r.est_n, r.share) for r in heavy_hitters(df, "word", share=0.03).collect()}
    assert got == {w: (n, n / total) for w, n in exact.items() if n >= 0.03 * total}
