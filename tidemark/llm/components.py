"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def _towards_least(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the least node that it sees.

    The centre of a large group may have a third of all links. Spark splits such a
    partition only in a join of two plain shuffles whose result is shuffled again, so the
    least nodes are stored first and the result is spread before repeats are dropped.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least-nodes")
    near = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.repartition("a", "b").distinct()


def _through_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the least of them; large groups are split as above."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = saved(down.groupBy("a").agg(F.min("b").alias("least")), "least-nodes")
    near = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable through ``links`` (``a``, ``b``).

    A component's least node itself and nodes without links have no row.

    Both steps only ever point nodes at smaller ones of the same component, and
    every round is written out, so a lost executor costs one round at most. The
    rounds grow with the logarithm of the longest chain. ``links`` must hold no
    nulls; links of a node to itself count as none.
    """
    links = saved(links.where("a <> b"), "links")
    before = None
    while True:
        mark = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        links = saved(_through_smaller(_towards_least(links)), "links")
