"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters.

All of them are mergeable aggregates, so Spark computes a partial result per
task, ships only that, and merges after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Theta sketches with 2^14 nominal entries: exact below 16,384 distinct
# values, about 0.8% relative standard error above.
THETA_LG_ENTRIES = 14

# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str | Column, lg_entries: int = THETA_LG_ENTRIES, binary: bool = False) -> Column:
    """Estimated number of distinct non-null values (theta sketch).

    The sketch skips empty strings and byte strings, so every value gets a
    one-character prefix first; that maps values one to one and keeps the
    empty value countable.
    """
    c = F.col(col) if isinstance(col, str) else col
    marked = F.concat(F.lit(bytearray(b"\x01")), c) if binary else F.concat(F.lit("\x01"), c)
    return F.theta_sketch_estimate(F.theta_sketch_agg(marked, lg_entries)).cast("double")


def quantiles(col: str | Column, probs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Approximate quantiles as an array, rank error within ``1/accuracy``."""
    return F.percentile_approx(col, list(probs), accuracy)


def heavy_hitters(tokens: DataFrame, col: str = "word", share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of all rows: ``value, est_n, share``.

    Counts are exact. Every task counts its own rows first, so a frequent value
    costs one row per task; the total is summed from the same counts.
    """
    counts = tokens.groupBy(col).agg(F.count(F.lit(1)).cast("double").alias("est_n"))
    total = counts.agg(F.sum("est_n")).scalar()
    return counts.where(F.col("est_n") >= F.lit(share) * total).select(col, "est_n", (F.col("est_n") / total).alias("share"))


def frequencies_with_totals(tokens: DataFrame, by: Sequence[str], col: str = "word") -> DataFrame:
    """Per group and value: ``est_n``, never below the true count, and the group's
    ``tokens``.

    Counts are exact, so the over-count is zero. The per-group totals are one
    row per group and join back without reshuffling the counts when small.
    """
    counts = tokens.groupBy(*by, col).agg(F.count(F.lit(1)).alias("est_n"))
    totals = counts.groupBy(*by).agg(F.sum("est_n").cast("bigint").alias("tokens"))
    return counts.join(totals, list(by))
