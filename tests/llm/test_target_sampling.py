"""Drawing documents like a target text, against a plain-Python version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.llm.rows import LOW, SCHEMA, frame, in_order, texts
from tidemark.llm.target_sampling import draw_like_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    words = WORD.findall((text or "").translate(LOW))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _bucket(feature, buckets):
    return zlib.crc32(feature.encode()) % buckets


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_draw_like_target(spark, longest, buckets):
    rows, target = texts(), texts(seed=11, n=8)
    source, wanted = (Counter(_bucket(f, buckets) for _, t in r for f in _features(t, longest)[1]) for r in (rows, target))
    all_source, all_wanted = source.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in range(buckets)]
    want = []
    for i, text in rows:
        words, features = _features(text, longest)
        weight = sum(gain[_bucket(f, buckets)] for f in features)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((i, len(words), len(features), weight, score))
    got = draw_like_target(frame(spark, rows), frame(spark, target), percent=30, longest=longest, buckets=buckets).collect()
    assert in_order(r[:5] for r in got) == in_order(want)
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [r.rank for r in drawn] == list(range(1, len(able) * 30 // 100 + 1))
    assert [r[:5] for r in drawn] == able[: len(drawn)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert draw_like_target(none, none).count() == 0
    assert draw_like_target(frame(spark, texts()), none, percent=100).where("rank > 0").count() > 50
