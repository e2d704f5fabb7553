"""Token sequences of a fixed length, packed by non-negative least squares.

Each task packs its own documents, so nothing is shuffled. Whole windows are
cut from long documents. What is left has a histogram of lengths, and a few
lengths that fill a window together form a combination. Non-negative least
squares finds how often to use each combination so that the histogram is used
up. The counts are rounded down, and the documents that remain are poured into
the gaps.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: How a text is split before byte pairs are merged, as the public vocabulary defines it.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space whose split depends on what stands around it.
WIDE_SPACE = re.compile(r"\s\s\s|\s\s\Z|\x00")
#: Words whose ids a worker remembers.
REMEMBERED = 300_000
#: Tokens that are packed together.
BLOCK = 1 << 22
#: Lengths are counted in this many units of a window, and at most so many fill one together.
UNITS, TOGETHER = 32, 4

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[tuple, int, int]  # document, first token, number of tokens


class Tokenizer(dict):
    """Token ids of texts, as packed 32-bit numbers; remembers those of words.

    It travels as its vocabulary file, and each worker process builds its own.
    """

    def __init__(self, ranks: bytes) -> None:
        super().__init__()
        self.ranks = ranks
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.ranks,)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = array("I", self.encoding.encode_ordinary(word)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, the same as for the text in one piece."""
        if WIDE_SPACE.search(text):
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        # A word takes the space before it along; a line end stands alone.
        words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.__getitem__, words))


def combinations(units: int = UNITS, together: int = TOGETHER) -> np.ndarray:
    """One column for each way to fill ``units`` with at most ``together`` lengths; a row for each length from 1."""

    def ways(left: int, most: int, parts: int) -> Iterator[list[int]]:
        if left == 0:
            yield []
        elif parts:
            for size in range(min(left, most), 0, -1):
                for rest in ways(left - size, size, parts - 1):
                    yield [size, *rest]

    return np.array([np.bincount(w, minlength=units + 1)[1:] for w in ways(units, units, together)], float).T


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least ``|a x - b|``, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        slope = np.where(free, -np.inf, a.T @ (b - a @ x))
        if slope.max() <= 1e-9 * max(1.0, b.max()):
            break
        free[slope.argmax()] = True
        while free.any():
            z = np.zeros_like(x)
            z[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (z <= 1e-12)
            if not low.any():
                x = z
                break
            x += np.min(x[low] / np.maximum(x[low] - z[low], 1e-300)) * (z - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def pack(docs: list[tuple], lengths: list[int], loose: deque[Piece], window: int, ways: np.ndarray) -> Iterator[list[Piece]]:
    """Full windows of pieces. ``loose`` holds pieces of less than a window before and after."""
    bins: list[list[Piece]] = [[] for _ in range(len(ways) + 1)]
    for doc, n in zip(docs, lengths):
        whole = n - n % window
        for start in range(0, whole, window):
            yield [(doc, start, window)]
        if whole < n:
            bins[-(-(n - whole) * len(ways) // window)].append((doc, whole, n - whole))
    counts = np.array([len(b) for b in bins[1:]], float)
    planned: list[list[Piece]] = []
    for way, times in zip(ways.T.astype(int), least_squares(ways, counts)):
        sizes = np.repeat(np.arange(1, len(way) + 1), way)
        fits = min([int(times), *(len(bins[u]) // way[u - 1] for u in set(sizes))])
        planned += [[bins[u].pop() for u in sizes] for _ in range(fits)]
    loose.extend(piece for b in bins for piece in b)
    while planned or sum(n for _, _, n in loose) >= window:
        sequence = planned.pop() if planned else []
        gap = window - sum(n for _, _, n in sequence)
        while gap and (loose or planned):
            if not loose:
                loose.extend(planned.pop())
            doc, start, n = loose.popleft()
            sequence.append((doc, start, min(n, gap)))
            if n > gap:
                loose.appendleft((doc, start + gap, n - gap))
            gap -= min(n, gap)
        if gap:
            loose.extend(sequence)
            return
        yield sequence


def _tail(loose: deque[Piece]) -> Iterator[list[Piece]]:
    """The last pieces of a task as sequences whose lengths are powers of two, which need no padding."""
    left = sum(n for _, _, n in loose)
    while left:
        gap = 1 << (left.bit_length() - 1)
        left -= gap
        sequence = []
        while gap:
            doc, start, n = loose.popleft()
            sequence.append((doc, start, min(n, gap)))
            if n > gap:
                loose.appendleft((doc, start + gap, n - gap))
            gap -= min(n, gap)
        yield sequence


def pack_documents(
    docs: DataFrame, ranks_path: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents as pieces of token sequences of ``window`` ids.

    ``ranks_path`` is a vocabulary file of base64 tokens with their ranks, read
    by the caller's machine only. ``end_id`` follows every document. Returns one
    row per piece: ``doc_id``, ``start`` and ``length`` in the document's ids,
    the ``ids`` as little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Every id lies in exactly one piece. All
    sequences are full except the last ones of a task, whose lengths are powers
    of two. A null or empty text is its end id alone. Repeated rows are packed
    each by itself.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(Tokenizer(file.read()))
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        sequence_id = TaskContext.get().partitionId() << 33
        loose: deque[Piece] = deque()
        ways = combinations()

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            out: list[tuple] = []
            for sequence in sequences:
                at = 0
                for (doc_id, ids), start, n in sequence:
                    out.append((doc_id, start, n, ids[4 * start : 4 * (start + n)], len(ids) // 4, sequence_id, at))
                    at += n
                sequence_id += 1
                if len(out) >= 2000:
                    yield _batch(out, kind)
                    out = []
            if out:
                yield _batch(out, kind)

        waiting: list[tuple] = []
        size, kind = 0, pa.int64()
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokenizer.encode(text or "") + end
                waiting.append((doc_id, ids))
                size += len(ids) // 4
                if size >= BLOCK:
                    yield from rows(pack(waiting, [len(d[1]) // 4 for d in waiting], loose, window, ways))
                    waiting, size = [], 0
        yield from rows(pack(waiting, [len(d[1]) // 4 for d in waiting], loose, window, ways))
        yield from rows(_tail(loose))

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {PIECES}")


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def default_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table as pieces of sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
