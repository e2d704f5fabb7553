"""Near copies of documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``radius`` of 64 bits agree in at
least two of ``radius + 2`` blocks of bits. So fingerprints are dealt to shards
by every pair of blocks, and each shard is a BK-tree: children hang at their
Hamming distance from the parent, and a search follows only edges within the
radius of the query's own distance. Shards are shuffled and not broadcast,
because they grow with the corpus. No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import KEYS, map_rows, saved, utf8, with_keys
from tidemark.llm.components import connected_components
from tidemark.sources.tables import read_table

#: Pairs of query and tree node that are looked at together.
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text over runs of ``shingle`` words, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(np.uint64)[0])


def _tree(shard: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One BK-tree for each shard, whose codes stand together.

    Returns every code's root, and the edges as sorted keys (parent * 65 +
    distance) with their children.
    """
    begin = np.append(True, shard[1:] != shard[:-1])
    root = np.flatnonzero(begin)[np.cumsum(begin) - 1]
    at, left = root.copy(), np.flatnonzero(~begin)
    edges, children = [], []
    while len(left):
        key = at[left] * 65 + np.bitwise_count(codes[left] ^ codes[at[left]])
        edge, first, which = np.unique(key, return_index=True, return_inverse=True)
        edges.append(edge)
        children.append(left[first])
        at[left] = left[first][which]
        left = np.delete(left, first)
    if not edges:
        return root, np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    return root, edge[order], child[order]


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of linked places ``a`` and ``b`` their least label."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def near_groups(shard: np.ndarray, codes: np.ndarray, radius: int) -> np.ndarray:
    """For each code the place of the first code of its shard that links lead to.

    ``codes`` are distinct within a shard and sorted by ``shard``.
    """
    root, edges, children = _tree(shard, codes)
    label = np.arange(len(codes))
    todo = [(part, root[part]) for part in np.array_split(label, len(codes) // FRONTIER + 1)]
    while todo:
        query, node = todo.pop()
        distance = np.bitwise_count(codes[query] ^ codes[node]).astype(np.int64)
        near = (distance <= radius) & (query != node)
        _unite(label, query[near], node[near])
        low = np.searchsorted(edges, node * 65 + np.maximum(distance - radius, 0))
        high = np.searchsorted(edges, node * 65 + np.minimum(distance + radius, 64), "right")
        n = high - low
        total = np.cumsum(n)
        for i in range(0, int(total[-1]) if len(total) else 0, FRONTIER):  # the next level, in parts
            part = np.arange(i, min(i + FRONTIER, total[-1]))
            of = np.searchsorted(total, part, "right")
            todo.append((query[of], children[low[of] + part - (total[of] - n[of])]))
    return label


def _linked(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros(0, np.int64),) * 3

        def links(which, shard, code):
            if len(code):
                new = np.append(True, (which[1:] != which[:-1]) | (shard[1:] != shard[:-1]))
                first = near_groups(np.cumsum(new), code.view(np.uint64), radius)
                far = first != np.arange(len(code))
                yield pa.RecordBatch.from_arrays([pa.array(code[far]), pa.array(code[first[far]])], names=["a", "b"])

        for batch in batches:
            rows = [np.concatenate((r, c.to_numpy())) for r, c in zip(rest, batch.columns)]
            which, shard, _ = rows
            if not len(which):
                continue
            # The last shard may go on in the next batch.
            cut = np.flatnonzero((which != which[-1]) | (shard != shard[-1]))
            cut = cut[-1] + 1 if len(cut) else 0
            yield from links(*(r[:cut] for r in rows))
            rest = tuple(r[cut:] for r in rows)
        yield from links(*rest)

    return run


def _shards(radius: int) -> list[int]:
    """Bit masks, as signed numbers, of every pair of the blocks of a fingerprint."""
    n = radius + 2
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [(m := x | y) - (1 << 64 if m >> 63 else 0) for x, y in combinations(blocks, 2)]


def label_near_copies(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of near copies of every document.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``fingerprint`` (16
    hex digits), ``component_id`` (the smallest id in the group) and ``group``,
    a number of the group. Documents are linked if their fingerprints differ in
    at most ``radius`` bits, and groups are what links connect. Null and empty
    texts have fingerprint 0. Null ids are passed over when the smallest is
    chosen. Repeated rows stay repeated.
    """
    docs = with_keys(docs, id_col, text_col).select("doc_id", "text", "text_key")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(batch: pa.RecordBatch) -> dict:
        codes = np.array([fingerprint(t, shingle) for t in utf8(batch, "text")], np.uint64).view(np.int64)
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "code": codes}

    coded = saved(map_rows(docs, rows, f"doc_id {kind}, text_key long, code long"), "fingerprints")
    codes = coded.groupBy("code").agg(F.min("doc_id").alias("least"))
    masks = F.array(*(F.struct(F.lit(i).cast("long").alias("which"), F.col("code").bitwiseAND(m).alias("shard")) for i, m in enumerate(_shards(radius))))
    shards = codes.select(F.inline(masks), "code").repartition("which", "shard").sortWithinPartitions("which", "shard")
    linked = connected_components(shards.mapInArrow(_linked(radius), "a long, b long").distinct())
    grouped = codes.join(linked, codes["code"] == linked["node"], "left").select(
        "code", "least", F.coalesce("component", "code").alias("group")
    )
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return coded.join(grouped.join(least, "group").select("code", "group", "component_id"), "code").select(
        "doc_id", "text_key", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id", "group"
    )


def keep_one_of_near_copies(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """One document of each group of near copies: the smallest id, then the least text key.

    Returns ``doc_id``, ``text`` and the columns ``keep`` as the struct ``rest``.
    Of rows that repeat one another exactly one stays. A null text becomes "".
    """
    groups = label_near_copies(docs, shingle, radius, id_col, text_col)
    best = groups.groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("best")).select("best.*")
    chosen = best.select(F.xxhash64("doc_id").alias("id_key"), "text_key")
    return with_keys(docs, id_col, text_col, keep).join(chosen, KEYS, "left_semi").dropDuplicates(KEYS).drop(*KEYS)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return label_near_copies(read_table(spark, tables_dir, "documents")).select("doc_id", "fingerprint", "component_id")
