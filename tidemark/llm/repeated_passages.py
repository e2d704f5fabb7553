"""Passages that occur earlier in the corpus, found with a count-min sketch.

A window is a run of words, and a window's hash stands for it. Of the short
word groups in a window the one with the least hash is its anchor; equal
windows have equal anchors, so a window occurs at most as often as its anchor.
Every task counts anchors in a count-min sketch whose counters end at two. The
merged sketch never counts too low, so windows whose anchor is estimated at
one are unique and need no shuffle. The others are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import KEYS, map_rows, utf8, with_keys
from tidemark.llm.planes import SKETCH, marked, plane_bits, repeated_cells, slices, touch
from tidemark.sources.tables import read_table

#: Words of an anchor, at most.
ANCHOR = 8
#: Bytes of text for each anchor, about, and counters for each anchor.
BYTES_PER_ANCHOR, COUNTERS_PER_ANCHOR = 40, 8
#: Texts are hashed together up to this many bytes; a longer text by itself.
BLOCK = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    for shift, by in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(by)
    return x ^ (x >> np.uint64(31))


def _numbers(n: int, seed: int) -> np.ndarray:
    return _mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32))


SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
BYTES = _numbers(256, 1)
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = (np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64))) for b in (BASE, UNBASE))
        return cls.up[:n], cls.down[:n]


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the words of several texts: hash, text number and place in the text."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.of(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * up[:-1]))
    hashes = _mix((sums[ends] - sums[starts]) * down[starts])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    doc = np.searchsorted(begins, starts, "right") - 1
    place = np.arange(len(doc)) - np.searchsorted(starts, begins)[doc]
    return hashes, doc, place


def _groups(hashes: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words."""
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for j, by in enumerate(_numbers(n, seed) | np.uint64(1)):
        out += hashes[j : len(hashes) - n + 1 + j] * by
    return _mix(out)


def _sliding(least_or_most, x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x, size = least_or_most(x[:-size], x[size:]), 2 * size
    return least_or_most(x[: size - width], x[width - size :]) if width > size else x


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if size:
        yield first, texts[first:]


def _anchored(texts: list[bytes], window: int):
    """For each block of texts: its first text, the words, which windows lie in
    one text, each window's anchor hash, and the anchors that occur."""
    span = min(ANCHOR, window)
    for first, block in _blocks(texts):
        words = _words(block)
        hashes, doc, _ = words
        if len(hashes) < window:
            continue
        inside = doc[window - 1 :] == doc[: len(doc) - window + 1]
        groups = _groups(hashes, span, 2)
        width = window - span + 1
        anchor = np.where(inside, _sliding(np.minimum, groups, width), np.uint64(0))
        edge = np.zeros(width - 1, np.uint64)
        chosen = _sliding(np.maximum, np.concatenate((edge, anchor, edge)), width) == groups
        yield first, words, inside, anchor, groups[chosen]


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each anchor, its counter in each of the sketch's two rows."""
    cut = np.uint64(bits - 1)
    return (anchors & cut).astype(np.int64), ((anchors >> np.uint64(32)) & cut).astype(np.int64) + bits


def _sketch(window: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 4, np.uint8), np.zeros(bits // 4, np.uint8)
        for batch in batches:
            found = [x[-1] for x in _anchored(utf8(batch, "text"), window)]
            if found:
                for cells in _cells(np.concatenate(found), bits):
                    touch(once, twice, cells)
        yield from slices(once, twice)

    return run


def _suspects(window: int, bits: int, twice):
    """Windows that may be repeated. Of equal windows in a task only the
    earliest goes on to be grouped; the others are known repeats already and
    are returned as runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ids, keys, seen = [], [], [], 0
        for batch in batches:
            for first, (hashes, doc, place), inside, anchor, _ in _anchored(utf8(batch, "text"), window):
                a, b = _cells(anchor, bits)
                at = np.flatnonzero(inside & marked(twice.value, a) & marked(twice.value, b))
                full, check = _groups(hashes, window, 3)[at], _groups(hashes, window, 4)[at]
                parts.append((full, (check >> np.uint64(33)).astype(np.int32), doc[at] + first + seen, place[at]))
            ids.append(batch.column("doc_id"))
            keys.append(batch.column("text_key"))
            seen += batch.num_rows
        if not parts:
            return
        full, check, row, start = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        ids, keys = pa.concat_arrays(ids), pa.concat_arrays(keys)
        rank = pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
        when = (rank[row].astype(np.int64) << 32) | start
        order = np.lexsort((when, check, full))
        full, check, row, start, when = (x[order] for x in (full, check, row, start, when))
        new = np.append(True, (full[1:] != full[:-1]) | (check[1:] != check[:-1])) if len(full) else np.zeros(0, bool)
        known = when > when[np.flatnonzero(new)][np.cumsum(new) - 1]
        again = np.lexsort((start[known], row[known]))
        r, s = row[known][again], start[known][again]
        begin = np.flatnonzero(np.append(True, (r[1:] != r[:-1]) | (s[1:] != s[:-1] + 1))) if len(r) else np.zeros(0, int)
        runs = np.diff(np.append(begin, len(r)))
        # In order of documents, equal ids stand together and the shuffle compresses them.
        left = np.flatnonzero(~known)[np.argsort(when[~known])]
        yield from _window_rows(ids, keys, full[left], check[left], row[left], start[left], 0)
        yield from _window_rows(ids, keys, _mix(when[known][again][begin].astype(np.uint64)), r[begin] * 0, r[begin], s[begin], runs)

    return run


def _window_rows(ids, keys, full, check, row, start, known) -> Iterator[pa.RecordBatch]:
    known = np.broadcast_to(known, len(row))
    for i in range(0, len(row), 100_000):
        part = slice(i, i + 100_000)
        take = pa.array(row[part])
        columns = (full[part].view(np.int64), check[part].astype(np.int32), start[part].astype(np.int32), known[part].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [ids.take(take), keys.take(take), *map(pa.array, columns)], names=["doc_id", "text_key", "full", "check", "start", "known"]
        )


def repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that occur earlier in the corpus.

    ``docs`` has the columns of ``with_keys``; the result the keys and
    ``runs``: the first word of each run and its number of windows.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = plane_bits(size // BYTES_PER_ANCHOR, COUNTERS_PER_ANCHOR, most=1 << 29)
    sketches = docs.select("text").mapInArrow(_sketch(window, bits), SKETCH)
    twice = spark.sparkContext.broadcast(repeated_cells(sketches, 2 * bits))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, full long, check int, start int, known int"
    found = docs.select("doc_id", "text", "text_key").mapInArrow(_suspects(window, bits, twice), schema)
    equal = Window.partitionBy("full", "check", F.col("known") > 0).orderBy("doc_id", "start")
    return (
        found.withColumn("place", F.rank().over(equal))
        .where((F.col("known") > 0) | (F.col("place") > 1))
        .groupBy(F.xxhash64("doc_id").alias("id_key"), "text_key")
        .agg(F.collect_list(F.struct("start", F.greatest("known", F.lit(1)).alias("n"))).alias("runs"))
    )


def drop_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of passages that occur earlier.

    Words are separated by ASCII white space. A window of ``window`` words is
    removed if the same words also start earlier: in a document with a smaller
    id, or in the same one before it. Windows are judged on the whole input,
    not on what is left of it. Returns ``doc_id``, the kept words joined by one
    space as ``text``, ``n_words`` and ``n_removed``. A null text
    has no words. Rows that share an id have the same place in the order, so
    an exactly repeated row removes nothing from the other. Memory follows the
    longest text and the size of an input partition.
    """
    docs = with_keys(docs, id_col, text_col)
    both = docs.join(repeated_passages(docs, window), KEYS, "left").drop(*KEYS)

    def rows(batch: pa.RecordBatch) -> dict:
        texts, counts, removed = [], [], []
        runs = batch.column("runs")
        for i, text in enumerate(utf8(batch, "text")):
            words = text.split()
            counts.append(len(words))
            if runs[i].is_valid:
                start, n = (x.to_numpy() for x in runs[i].values.flatten())
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + n + window - 1, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        made = {"text": pa.array(texts, pa.binary()), "n_words": counts, "n_removed": removed}
        return {"doc_id": batch.column("doc_id")} | made

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(both, rows, f"doc_id {kind}, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document, and a digest of what is left without repeated passages."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
