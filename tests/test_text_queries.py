"""Text-file queries against a plain-Python reading of the same bytes."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests import brute_force as ref
from tidemark.plans import text_queries as tq


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_read_lines(spark, tables):
    got = sorted(tuple(r) for r in tq.read_lines(spark, tables).collect())
    assert got == sorted(ref.file_lines(tables))


def test_word_count(spark, tables):
    want = ref.word_counts(line for _, _, line in ref.file_lines(tables))
    got = {r.word: r.n for r in tq.word_count(spark, tables).collect()}
    assert got == dict(want)
    assert sum(got.values()) == sum(want.values())


def test_top_words(spark, tables):
    want = ref.word_counts(line for _, _, line in ref.file_lines(tables))
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.rank, r.word, r.n) for r in tq.top_words(spark, tables).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]


def test_filter_contains_and_line_count(spark, tables):
    lines = ref.file_lines(tables)
    got = sorted(tuple(r) for r in tq.filter_contains(spark, tables).collect())
    assert got == sorted(x for x in lines if "a" in x[2])
    row = tq.line_count_job(spark, tables).collect()[0]
    a = sum("a" in x[2] for x in lines)
    b = sum("b" in x[2] for x in lines)
    assert (row.lines_with_a, row.lines_with_b) == (a, b)
    assert row.report == f"Lines with a: {a}, Lines with b: {b}"


def test_count_needles(spark, tables):
    lines = [x[2] for x in ref.file_lines(tables)]
    needles = ref.table(tables, "needles")
    got = {r.needle_id: (r.needle, r.lines) for r in tq.count_needles(spark, tables).collect()}
    assert got == {n["needle_id"]: (n["needle"], sum(n["needle"] in line for line in lines)) for n in needles}


def test_needle_counts_per_file(spark, tables):
    lines = ref.file_lines(tables)
    needles = ref.table(tables, "needles")
    want = Counter()
    for fid, _, line in lines:
        for n in needles:
            if n["needle"] in line:
                want[(fid, n["needle_id"])] += 1
    got = {(r.file_id, r.needle_id): r.lines for r in tq.needle_counts_per_file(spark, tables).collect()}
    assert got == dict(want)


def test_write_matching_lines(spark, tables, tmp_dir):
    files = {f["file_id"]: f["path"] for f in ref.table(tables, "text_files")}
    want = sorted(
        (fid, no + 1, f"{files[fid]}:{no + 1}:{line}") for fid, no, line in ref.file_lines(tables) if "a" in line
    )
    got = sorted(tuple(r) for r in tq.write_matching_lines(spark, tables, needle="a", out_dir=tmp_dir).collect())
    assert got == want
    written = sorted(r.value for r in spark.read.text(f"{tmp_dir}/text").collect())
    assert written == sorted(x[2] for x in want)


def test_line_stats_per_file(spark, tables):
    got = {r.file_id: r for r in tq.line_stats_per_file(spark, tables).collect()}
    for f in ref.table(tables, "text_files"):
        data = bytes(f["content"])
        body = data[3:] if data.startswith(ref.BOM) else data
        parts = re.split(rb"\r\n|\r|\n", body)
        if parts and parts[-1] == b"":
            parts = parts[:-1]
        kinds = set()
        for m in re.finditer(rb"\r\n|\r|\n", body):
            kinds.add({b"\r\n": "CRLF", b"\r": "CR", b"\n": "LF"}[m.group()])
        r = got[f["file_id"]]
        assert r.bytes == len(data)
        assert r.lines == len(parts)
        assert r.blank_lines == sum(p == b"" for p in parts)
        assert r.longest == max((len(p) for p in parts), default=0)
        assert r.has_bom == data.startswith(ref.BOM)
        assert r.final_newline == (data.endswith(b"\n") or data.endswith(b"\r"))
        assert r.endings == sorted(kinds)
        assert r.valid_utf8 == ref.valid(data)
