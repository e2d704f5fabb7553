"""Exact copies, near copies, shared lines and passages against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.rows import LOW, SCHEMA, frame, in_order, texts
from tidemark.llm import components
from tidemark.llm.components import connected_components
from tidemark.llm.exact_copies import label_copies
from tidemark.llm.repeated_lines import drop_repeated_lines
from tidemark.llm.repeated_passages import drop_repeated_passages
from tidemark.llm.simhash import keep_one_of_near_copies, label_near_copies, near_groups


def test_exact_copies(spark):
    rows = texts()
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOW)].append(i)
    got = label_copies(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    by_digest = defaultdict(list)
    for r in got:
        by_digest[r.text_sha256].append(r)
    assert len(by_digest) == len(groups)
    for members in by_digest.values():
        ids = [r.doc_id for r in members]
        most = max((i for i in ids if i is not None), default=None)
        assert sum(r.kept for r in members) == 1
        assert all(r.keep_id == most and r.group_size == len(members) for r in members)
        assert next(r for r in members if r.kept).doc_id == most
    assert sorted(len(m) for m in by_digest.values()) == sorted(map(len, groups.values()))


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(spark, keep_first):
    rows = texts()
    strip = " \t\n\x0b\x0c\r"
    seen = Counter(k for _, t in rows for k in {x.strip(strip).translate(LOW) for x in (t or "").split("\n")} if k)
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if seen[x.strip(strip).translate(LOW)] < 10]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_repeated_lines(frame(spark, rows), keep_first=keep_first, keep=("lang", "score"))
    assert got.select("rest.*").columns == ["lang", "score"]
    got = got.select("doc_id", "text", "n_lines", "n_dropped").collect()
    if not keep_first:
        assert in_order(got) == in_order(want)
        return
    assert sum(r.n_dropped for r in got) < sum(w[3] for w in want)
    holders = {r.doc_id for r in got if "shared line" in r.text.lower()}
    assert holders == {0}


def test_repeated_passages(spark):
    rows = texts()
    first: dict[tuple, tuple] = {}
    windows = []
    for i, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - 19):
            key, at = tuple(words[k : k + 20]), (i is not None, i or 0, k)
            windows.append((i, text, k, key, at))
            first[key] = min(first.get(key, at), at)
    gone = defaultdict(set)
    for i, text, k, key, at in windows:
        if first[key] < at:
            gone[i, text].update(range(k, k + 20))
    want = []
    for i, text in rows:
        words = (text or "").encode().split()
        kept = [w for k, w in enumerate(words) if k not in gone[i, text]]
        want.append((i, b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    got = drop_repeated_passages(frame(spark, rows)).collect()
    assert in_order(got) == in_order(want)
    assert sum(w[3] for w in want) > 200


def _fingerprint(text: str | None) -> int:
    words = (text or "").translate(LOW).encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _least_reachable(near: np.ndarray) -> np.ndarray:
    label = np.arange(len(near))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label
        label = new


def test_near_copies(spark):
    rows = texts()
    codes = np.array([_fingerprint(t) for _, t in rows], np.uint64)
    label = _least_reachable(np.bitwise_count(codes[:, None] ^ codes) <= 3)
    want = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in np.flatnonzero(label == label[i]) if rows[j][0] is not None]
        want.append((doc_id, f"{codes[i]:016x}", min(ids, default=None)))
    got = label_near_copies(frame(spark, rows))
    assert in_order(got.select("doc_id", "fingerprint", "component_id").collect()) == in_order(want)
    assert keep_one_of_near_copies(frame(spark, rows)).count() == len(set(label))


def test_tree_search_finds_every_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = base[rng.integers(0, 40, 900)]
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64))
    codes = rng.permutation(np.unique(np.concatenate([base, near])))
    shard = np.sort(rng.integers(0, 3, len(codes)))
    close = (np.bitwise_count(codes[:, None] ^ codes) <= 3) & (shard[:, None] == shard)
    assert (near_groups(shard, codes, 3) == _least_reachable(close)).all()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100, 103: 100}


@pytest.mark.parametrize("operator", [label_copies, drop_repeated_lines, drop_repeated_passages, label_near_copies])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("step, centre", [(components._towards_least, 0), (components._through_smaller, 10**6)])
def test_links_of_one_centre_are_split_over_tasks(spark, step, centre):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    star = spark.range(1, 100_000, 1, 8).selectExpr(f"{centre}L a", "id b")
    pairs = spark.range(2 * 10**6, 2 * 10**6 + 40_000, 2, 8).selectExpr("id a", "id + 1 b")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = step(star.unionByName(pairs)).groupBy().count()
        assert found.collect()[0][0] >= 100_000
        assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
