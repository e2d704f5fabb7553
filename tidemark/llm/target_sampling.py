"""Documents drawn so that their words are spread like those of a target text.

Features are runs of consecutive words, hashed into buckets. A bucket's gain is
the logarithm of its share in the target over its share in the documents, and a
document weighs the sum of its features' gains. With one draw of Gumbel noise
per document added, the highest scores are a sample without replacement.

White space ends a word, so a text is cut at its line ends without loss. Lines
repeat (headers, licences, copies): each distinct line's features are counted
once and multiplied by how often the line occurs. Runs that reach over a line
end are counted per document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import map_rows, saved, utf8
from tidemark.sources.tables import read_table

#: Words of a text in UTF-8 whose A-Z are lower-cased: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
#: Features whose bucket a worker remembers.
REMEMBERED = 500_000


def runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words."""
    if longest == 1:
        return words
    return [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def crossing_runs(lines: list[list[bytes]], longest: int) -> list[bytes]:
    """The runs of at most ``longest`` words that begin in one line and end in another."""
    words = list(chain.from_iterable(lines))
    found, begin = [], 0
    for line in lines[:-1]:
        end = begin + len(line)
        for i in range(max(begin, end - longest + 1), end):
            found += [b" ".join(words[i:j]) for j in range(end + 1, min(i + longest, len(words)) + 1)]
        begin = end
    return found


class _Buckets(dict):
    """The bucket of each feature, or what ``values`` holds for it."""

    def __init__(self, buckets: int, values: list[int] | None = None) -> None:
        super().__init__()
        self.buckets, self.values = buckets, values

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = crc32(feature) % self.buckets
        found = self[feature] = bucket if self.values is None else self.values[bucket]
        return found


def _summed(source: DataFrame, features: str, longest: int, buckets: int) -> DataFrame:
    """``bucket, n`` of each task's rows. ``source`` has a text and how often it counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            found = []
            for text in utf8(batch, "text"):
                if features == "inside":
                    found.append(runs(WORD.findall(text.lower()), longest))
                else:
                    found.append(crossing_runs([w for w in map(WORD.findall, text.lower().split(b"\n")) if w], longest))
            cells = np.fromiter(map(known.__getitem__, chain.from_iterable(found)), np.int64)
            np.add.at(total, cells, np.repeat(batch.column("times").to_numpy(), [len(f) for f in found]))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["bucket", "n"])

    return source.mapInArrow(run, "bucket long, n long")


def feature_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; ``buckets`` numbers reach the driver."""
    lines = docs.select(F.explode(F.split(text_col, "\n")).alias("text")).where("text <> ''")
    counts = _summed(lines.groupBy("text").agg(F.count(F.lit(1)).alias("times")), "inside", longest, buckets)
    if longest > 1:
        texts = docs.select(F.col(text_col).alias("text"), F.lit(1).cast("long").alias("times"))
        counts = counts.unionByName(_summed(texts, "crossing", longest, buckets))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Per bucket, a thousand times the logarithm of target share over source share, one added to each count."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    pairs = zip(source.tolist(), target.tolist())
    return [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in pairs]


def weigh_documents(
    docs: DataFrame, gains: list[int], longest: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""

    def rows(batch: pa.RecordBatch) -> dict:
        lines: dict[bytes, tuple[list[bytes], int, int]] = {}
        out: dict[str, list] = {"n_words": [], "n_features": [], "weight": []}
        for text in utf8(batch, "text"):
            n_words = n_features = weight = 0
            parts = []
            for line in text.lower().split(b"\n"):
                if line not in lines:
                    words = WORD.findall(line)
                    found = runs(words, longest)
                    lines[line] = words, len(found), sum(map(known.__getitem__, found))
                words, n, gain = lines[line]
                n_words, n_features, weight = n_words + len(words), n_features + n, weight + gain
                if words and longest > 1:
                    parts.append(words)
            across = crossing_runs(parts, longest) if parts else []
            out["n_words"].append(n_words)
            out["n_features"].append(n_features + len(across))
            out["weight"].append(weight + sum(map(known.__getitem__, across)))
        return {"doc_id": batch.column("doc_id"), **out}

    known = _Buckets(len(gains), gains)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_rows(source, rows, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(id_col: str, seed: int) -> Column:
    """A thousandfold draw of Gumbel noise, rounded down, that depends on the id and ``seed`` only."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn = F.conv(F.left(F.sha2(name, 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def with_places(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, 1 for the first row in ``order``.

    Rows are sorted by ranges spread over all tasks. One row per task tells how
    many rows come before its own, so no task sees more than its range.
    """
    numbered = saved(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "places")
    task = F.shiftright("_at", 33)
    sizes = numbered.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    at = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = numbered.withColumn("_task", task).join(before, "_task")
    return placed.withColumn("place", F.col("_before") + at + 1).drop("_at", "_task", "_before")


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, spread like ``target``.

    Returns every row of ``docs`` as ``doc_id, n_words, n_features, weight, score,
    rank``; ``rank`` counts the drawn ones from 1 and is null for the others. Ties
    go to the smaller id. A null text has no words. Repeated rows are drawn each
    by itself. An empty ``docs`` gives no rows, and an empty ``target`` only evens
    out the buckets.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets, text_col), feature_counts(target, longest, buckets))
    weighed = weigh_documents(docs, gains, longest, id_col, text_col)
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "scores")
    can = F.col("n_words") >= least_words
    drawn = scored.where(can).count() * percent // 100
    places = with_places(scored, can.desc(), F.desc("score"), F.asc_nulls_last("doc_id"))
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return places.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of ``documents``, drawn so that their words are spread like those of ``benchmark``."""
    drawn = draw_like_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
