"""Packing whole documents: an exact round trip, and how few sequences it takes."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, frame, texts
from tidemark.llm import best_fit
from tidemark.llm.best_fit import BestFit, WordIds, default_vocabulary, merge_underfull, pack_whole_documents

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_vocabulary
@pytest.mark.parametrize("block", [1 << 22, 500])
def test_round_trip(spark, monkeypatch, block):
    monkeypatch.setattr(best_fit, "BLOCK", block)
    odd = ["a b\u0085c\x1cd", "İSTANBUL ΣΑΣ it's 12'ts", "é ́ x", "<|endoftext|> a</w> b", "x\x01y \x01 \x01\x01z", "  \t\r\n "]
    rows = texts() + list(enumerate(odd, 200))
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t in rows)
    pieces = pack_whole_documents(frame(spark, rows), default_vocabulary(), window=256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.length == len(ids) and p.start == 256 * p.piece
        sequences[p.sequence_id].append((p.offset, ids))
        documents[p.doc_id].append((p.piece, ids))
    for parts in sequences.values():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        assert at <= 256
    assert sum(len(p.ids) // 4 for p in pieces) == sum(map(len, want))
    once = {i: t for i, t in rows if [r[0] for r in rows].count(i) == 1}
    for doc_id, text in once.items():
        parts = sorted(documents[doc_id])
        assert [n for n, _ in parts] == list(range(len(parts)))
        assert all(len(ids) == 256 for _, ids in parts[:-1])
        assert [i for _, ids in parts for i in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    if block > 500:
        assert len(sequences) <= 1.03 * sum(map(len, want)) / 256 + 1


@needs_vocabulary
def test_ids_of_words():
    with open(default_vocabulary(), encoding="utf-8") as file:
        words = WordIds(file.read())
    rng = random.Random(4)
    letters = "eeeetaoinshrdlu'',.-019ÉéüßçœŠİıǅªº²¼×ǀʰ中Σς\u0301\u00a0\u1e9e\x01"
    parts = ["".join(rng.choices(letters[: rng.choice([12, 15, 23, 40, 52])], k=rng.randint(1, 30))) for _ in range(20_000)]
    parts += [token.replace("</w>", "") for token in words.tokenizer.get_vocab()] + ["a" * n for n in range(1, 80)]
    for part in parts:
        assert words[part] == np.array(words.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes(), part


def test_best_fit_leaves_the_least_gap():
    rng, bins, open_bins = random.Random(1), BestFit(100), []
    for _ in range(500):
        n = rng.randint(1, 70)
        fits = [b for b in open_bins if sum(b) + n <= 100]
        chosen = max(fits, key=sum, default=None)
        if chosen is None:
            open_bins.append(chosen := [])
        chosen.append(n)
        bins.put(n, n)
    assert sorted(100 - free for _, free in bins.take(100)) == sorted(map(sum, open_bins))
    assert not list(bins.take(100)) and bins.gaps == 0


@pytest.mark.parametrize("fan_in", [2, 16])
def test_tree_joins_what_tasks_left_over(spark, fan_in):
    rng = random.Random(2)
    # Nine tasks, each with one small sequence and many that are a little over half full.
    free = {(task << 33) + i: rng.randint(600, 900) if i else 1000 - rng.randint(50, 390) for task in range(9) for i in range(40)}
    got = merge_underfull(spark.createDataFrame(list(free.items()), "bin long, free long"), 1000, fan_in).collect()
    free_of = {b: 1000 - f for b, f in free.items()}
    assert sorted(r.bin for r in got) == sorted(free)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.shift, free_of[r.bin]))
    for parts in sequences.values():
        assert [s for s, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 1000
    fills = sorted(sum(n for _, n in parts) for parts in sequences.values())
    assert fills[0] + fills[1] > 1000


@needs_vocabulary
def test_empty_table(spark):
    assert pack_whole_documents(spark.createDataFrame([], SCHEMA), default_vocabulary()).count() == 0
