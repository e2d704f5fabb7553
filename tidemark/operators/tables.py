"""Generic table transforms: caching, counts, grouped sums, keyed last value,
ordered concatenation and per-group top rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` materialised across several actions, then release it.

    Spills to disk rather than recomputing when memory is short.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Global row count as a one-row table; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str | Column, name: str = "total") -> DataFrame:
    """Grouped sum, partial per task then final after the shuffle."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.sum(v).alias(name))


# Groups that one task of ``sum_small_groups`` holds, at most on average: about 100 bytes each, twice.
ROWS_PER_TASK = 1_000_000


def sum_small_groups(df: DataFrame, keys: Sequence[str], value: str | Column, name: str = "total") -> DataFrame:
    """Grouped sum for groups of few rows, such as the words of one second.

    A partial sum before the shuffle would hold nearly every row of a task and
    save little. Rows go straight to the task of their group instead, and the
    number of tasks grows with the rows, so that a task's memory doesn't. The
    rows are counted first, when the query is built.
    """
    tasks = df.count() // ROWS_PER_TASK + 1
    return sum_by_key(df.repartition(tasks, *keys), keys, value, name)


def last_per_key(df: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[str]) -> DataFrame:
    """One value per key: the value of the row greatest in ``order_by``.

    Later rows overwrite earlier ones, they do not add. ``max_by`` keeps one
    candidate per key and task, so a hot key is reduced before the shuffle.
    A null value of the winning row stays null.
    """
    winner = F.max_by(F.struct(F.col(value).alias("v")), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, F.col("_w.v").alias(value))


def ordered_concat(df: DataFrame, keys: Sequence[str], col: str, order_by: Sequence[str], name: str | None = None) -> DataFrame:
    """Concatenate ``col`` per group in ``order_by`` order with no separator.

    Nulls are skipped and a group with nothing to join gives ``""``. The whole
    group is held by one task, so use it on bounded groups (one message, one
    conversation), not on a hot key.
    """
    name = name or col
    ordered = F.array_sort(
        F.collect_list(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)], F.col(col).alias("v")))
    )
    joined = F.array_join(F.transform(ordered, lambda s: s["v"]), "")
    return df.groupBy(*keys).agg(F.coalesce(joined, F.lit("")).alias(name))


def head_per_batch(df: DataFrame, order_by: Sequence[str], n: int = 10, batch: str = "batch_id") -> DataFrame:
    """The first ``n`` rows of each batch in ``order_by`` order, ranked from 1.

    ``order_by`` must identify a row within a batch.
    """
    return top_k_per_group(df, [batch], [F.col(c).asc() for c in order_by], n)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``order`` must be a total order within a group so the result is exact.
    Spark cuts every task to each group's first ``k`` rows before the shuffle,
    so a group of any size never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
