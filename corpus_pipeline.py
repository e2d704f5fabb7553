"""A training corpus from raw documents, in five stages.

Poor documents go, lines that many documents share stay in the first of them
only, one document of each group of near copies stays, documents with
benchmark text go, and the rest is packed into token sequences.

Each stage takes ``(spark, docs, tables_dir)``. All but the last return the
columns ``COLUMNS``; other columns are left out, so their names cannot clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import saved
from tidemark.llm.decontamination import find_benchmark_text
from tidemark.llm.packing import default_ranks, pack_documents
from tidemark.llm.quality import LEAST_SCORE, fit_quality, score_quality
from tidemark.llm.repeated_lines import drop_repeated_lines
from tidemark.llm.simhash import keep_one_of_near_copies
from tidemark.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, unchanged. It learns from the ``labels`` table."""
    docs = docs.select(COLUMNS)
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model, keep=tuple(COLUMNS)).where(F.col("score") >= LEAST_SCORE).select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document; a line found in ten or more documents stays in the first of them only.

    ``n_chars`` is the new length. A null text becomes "".
    """
    kept = drop_repeated_lines(docs, keep_first=True, keep=("lang", "source"))
    return kept.select("doc_id", "text", "rest.*", F.char_length("text").cast("long").alias("n_chars")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies. Documents without text are copies of one another."""
    return keep_one_of_near_copies(docs, keep=("lang", "source", "n_chars")).select("doc_id", "text", "rest.*").select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` table, unchanged."""
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"), keep=tuple(COLUMNS[1:]))
    return found.where("n_hit = 0").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that make up sequences of 2048 tokens, with their ids."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("quality", keep_good),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. What a stage returns is written and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
