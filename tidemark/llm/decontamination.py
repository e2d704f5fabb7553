"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

The automaton holds every run of words of every benchmark item. Each document
is normalised and scanned once, and matches are mapped back to the text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_rows, utf8
from tidemark.sources.tables import read_table

#: A-Z become a-z; other ASCII characters that aren't letters or digits become a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _normal(text: bytes) -> tuple[str, int]:
    """The words of a text, a space before and after each, and their number.

    One character stands for a byte, which keeps the string small and lets
    places in it count as bytes.
    """
    words = text.translate(NORMAL).split()
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


def _automaton(items: list[tuple[str | None, bytes]], window: int) -> tuple[ahocorasick.Automaton, list[tuple[int, frozenset]]]:
    """The automaton of all windows; each has its number of words and the items that have it."""
    owners: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = _normal(text)[0].split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1)) if words != [""] else ():
            part = words[i : i + window]
            owners.setdefault(f" {' '.join(part)} ", (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for k, words in enumerate(owners):
        automaton.add_word(words, k)
    if owners:
        automaton.make_automaton()
    return automaton, [(n, frozenset(who - {None})) for n, who in owners.values()]


def _spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Character offsets in ``text`` of the runs of words marked in ``hit``."""
    data = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    character = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    begins, ends = edges[::2][runs[::2]], edges[1::2][runs[1::2] - 1]
    return [{"start": int(character[a]), "end": int(character[b])} for a, b in zip(begins, ends)]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Which words of every document belong to benchmark items.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window, an item without words none. Words are letters and digits
    with A-Z lower-cased. Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence of any window), ``item_ids`` (as text, sorted) and
    ``spans`` (character offsets in the document, end exclusive), and the
    columns ``keep`` of the document under their own names.

    A null text has no words. An item without an id still marks words but isn't
    listed; rows that share an item id are one item. The benchmark is a
    reference list that doesn't grow with the corpus. It is held in memory by
    the driver and every worker, at about 100 bytes for each character of it.
    """
    rows = benchmark.select(F.col(item_col).cast("string"), F.coalesce(F.col(item_text_col), F.lit(""))).collect()
    shared = docs.sparkSession.sparkContext.broadcast(_automaton([(r[0], r[1].encode()) for r in rows], window))

    def scan(batch: pa.RecordBatch) -> dict:
        automaton, windows = shared.value
        out: dict[str, list] = {"n_words": [], "n_hit": [], "item_ids": [], "spans": []}
        for text in utf8(batch, "text"):
            normal, n_words = _normal(text)
            found = list(automaton.iter(normal)) if windows else []
            items: set[str] = set()
            n_hit, spans = 0, []
            if found:
                spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
                last = np.searchsorted(spaces, [end for end, _ in found])  # the match ends with the space after a word
                depth = np.zeros(n_words + 1, np.int64)
                np.add.at(depth, last - [windows[k][0] for _, k in found], 1)
                np.add.at(depth, last, -1)
                hit = np.cumsum(depth)[:-1] > 0
                items.update(*(windows[k][1] for k in {k for _, k in found}))
                n_hit, spans = int(hit.sum()), _spans(text, hit)
            for name, value in zip(out, (n_words, n_hit, sorted(items), spans)):
                out[name].append(value)
        return out | {name: batch.column(f"_{i}") for i, name in enumerate(["doc_id", *keep])}

    # Own names inside, so that no column of the documents can clash.
    source = docs.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate([id_col, *keep])), F.col(text_col).alias("text"))
    kinds = [f.dataType.simpleString() for f in source.schema][:-1]
    carried = ", ".join(f"`{c}` {kind}" for c, kind in zip(["doc_id", *keep], kinds))
    found = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
    return map_rows(source, scan, f"{carried}, {found}")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and items of the ``benchmark`` table found in every document."""
    found = find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
