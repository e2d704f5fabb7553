"""A quality classifier: gradient-boosted trees over statistics of a text.

The trees are grown on histograms of binned statistics of a bounded sample of
labelled documents. A fitted model is a few flat arrays; scoring walks all
trees for a batch of documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_rows, utf8
from tidemark.sources.tables import read_table

#: Classes of bytes whose share of a text is a statistic.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".",
    "comma": b",",
    "mark": b"!?",
    "symbol": b"#$%&*+/<=>@[]^_{|}~",
    "other": bytes(range(128, 256)),
}
MEMBER = np.array([np.isin(np.arange(256), list(c)) for c in CLASSES.values()], float).T
#: Trees, levels of each, bins of each statistic, and how much of each tree's answer is added.
TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15
#: Labelled documents that a model is fitted on, at most.
MAX_LABELS = 40_000


def statistics(text: bytes) -> np.ndarray:
    """What the classifier sees of a text: shares of byte classes, lengths and repetition."""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    size, n = max(1, len(text)), max(1, len(words))
    share = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ MEMBER / size
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    more = (
        np.log1p(len(text)),
        np.log1p(len(words)),
        lengths.mean(),
        lengths.std(),
        len(set(words)) / n,
        len(lines) / n,
        len(set(lines)) / max(1, len(lines)),
    )
    return np.append(share, more)


@dataclass
class Trees:
    """Complete binary trees in level order: for each tree its inner nodes'
    statistic and limit, and its leaves' values."""

    statistic: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        n_trees, inner = self.statistic.shape
        trees, rows = np.arange(n_trees), np.arange(len(x))[:, None]
        node = np.zeros((len(x), n_trees), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (x[rows, self.statistic[trees, node]] > self.limit[trees, node])
        total = self.base + self.value[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the statistics ``x`` and labels ``y`` (0 or 1) by logistic loss."""
    inner, n_x = 2**DEPTH - 1, x.shape[1]
    model = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), 0.0)
    rate = (y.sum() + 1) / (len(y) + 2)
    model.base = float(np.log(rate / (1 - rate)))
    if not len(y) or y.min() == y.max():
        return model
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(cut, c) for cut, c in zip(limits, x.T)])  # c > cut[k] for the k below its bin
    margin = np.full(len(y), model.base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            width, start = 2**level, 2**level - 1
            cells = (node - start) * BINS + binned
            sums = np.array([[np.bincount(c, w, width * BINS) for w in (slope, bend)] for c in cells])
            left = sums.reshape(n_x, 2, width, BINS).cumsum(axis=3)
            total = left[..., -1:]
            gain = sum(s[:, 0] ** 2 / (s[:, 1] + 1) for s in (left, total - left)) - total[:, 0] ** 2 / (total[:, 1] + 1)
            best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
            for k, (i, b) in enumerate(zip(*np.divmod(best, BINS))):
                if b < len(limits[i]):  # else nothing is gained: all rows go left
                    model.statistic[t, start + k], model.limit[t, start + k] = i, limits[i][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.statistic[t, node]] > model.limit[t, node])
        leaf = node - inner
        model.value[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        margin += model.value[t][leaf]
    return model


def is_held_out(doc_id):
    """Whether labels of this id are kept from fitting: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_labels: int = MAX_LABELS) -> Trees:
    """Fit on the texts of at most ``max_labels`` labelled documents, chosen by a hash of the id.

    Ids that ``is_held_out`` names, null ids and null labels are not used. With
    labels of one kind only, every text gets the same score.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull() & ~is_held_out("doc_id"))
        .select("doc_id", F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_labels)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    seen = map_rows(
        texts,
        lambda b: {"label": b.column("label"), "x": [statistics(t) for t in utf8(b, "text")]},
        "label int, x array<double>",
    ).toPandas()
    if seen.empty:
        return fit(np.zeros((0, MEMBER.shape[1] + 7)), np.zeros(0))
    seen = seen.assign(key=[tuple(v) for v in seen.x]).sort_values(["key", "label"])  # the order of tasks doesn't matter
    return fit(np.stack(seen.x), seen.label.to_numpy())


def score_quality(docs: DataFrame, model: Trees, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and its ``score`` from 0 to 1.

    Null and empty texts are scored like any other, by their statistics.
    """
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}

    def rows(batch: pa.RecordBatch) -> dict:
        x = np.stack([statistics(t) for t in utf8(batch, text_col)])
        return {c: batch.column(c) for c in keep} | {"score": model.score(x)}

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "score double"])
    return map_rows(docs.select(*dict.fromkeys([*keep, text_col])), rows, schema)


#: Documents with a lower score count as bad.
LEAST_SCORE = 0.3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )
