"""Exact copies of texts, with frequent texts split off before the shuffle.

A Misra-Gries style summary (Spark's ``approx_top_k``) finds the digests that
may be very frequent. They are counted exactly, with partial counts in every
task, and the winner of each is broadcast, so a text that fills a third of the
table never meets in one task. All other digests take an ordinary shuffle.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import lower_ascii, saved
from tidemark.sources.tables import read_table

#: Frequent digests that are looked for, and counters of each summary. Both bound what is broadcast.
FREQUENT = 1_000
COUNTERS = 10_000


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of equal texts and whether it stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the compared text). Texts are equal when identical after lower-casing
    A-Z; null counts as "". The row with the largest id stays, null ids come
    last, and of rows that share the largest id exactly one stays. Other
    columns are left out, so their names cannot clash.
    """
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    digests = saved(
        docs.select(F.col(id_col).alias("doc_id"), F.sha2(text.cast("binary"), 256).alias("text_sha256")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "text-digests",
    )
    frequent = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("top")).select(
        F.explode("top.item").alias("text_sha256")
    )
    best = F.struct("doc_id", "row")
    winners = saved(
        digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(best).alias("best")),
        "frequent-texts",
    )
    hot = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = (
        digests.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
        .withColumn("group_size", F.count(F.lit(1)).over(group))
        .withColumn("best", F.max(best).over(group))
    )
    return hot.unionByName(rest).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with the copy of its text that stays."""
    return label_copies(read_table(spark, tables_dir, "documents"))
