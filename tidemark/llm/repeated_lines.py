"""Lines that many documents share, found with two Bloom filters.

The first filter holds the line hashes seen once, the second those seen again.
Both are built per task and merged. Only lines that the second filter suspects
are shuffled, to be counted exactly and to choose the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import KEYS, map_rows, saved, utf8, with_keys
from tidemark.llm.planes import SKETCH, mark, marked, plane_bits, repeated_cells, slices
from tidemark.sources.tables import read_table

SPACE = b" \t\n\x0b\x0c\r"
#: Filter bits for each line; two bits are set for a line.
BITS_PER_LINE = 16
#: Tasks over which the documents with one line are spread.
PARTS = 32


def _digests(text: bytes) -> list[bytes | None]:
    """Of each line, the digest of its key (stripped, A-Z lower-cased); None for an empty key."""
    keys = (line.strip(SPACE) for line in text.lower().split(b"\n"))  # bytes.lower() changes A-Z only
    return [xxhash.xxh3_128_digest(k) if k else None for k in keys]


def _cells(digests: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2) & np.uint64(bits - 1)
    return halves[:, 0].astype(np.int64), halves[:, 1].astype(np.int64)


def _filters(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            keys = [d for t in utf8(batch, "text") for d in set(_digests(t)) - {None}]
            if not keys:
                continue
            fresh, first, copies = np.unique(np.array(keys, "V16"), return_index=True, return_counts=True)
            a, b = _cells([keys[i] for i in first], bits)
            again = marked(once, a) & marked(once, b) | (copies > 1)
            for cells in (a, b):
                mark(twice, cells[again])
                mark(once, cells)
        yield from slices(once, twice)

    return run


def repeated_lines(docs: DataFrame, min_docs: int) -> DataFrame:
    """The lines found in at least ``min_docs`` documents, for each document that has them.

    ``docs`` has the columns of ``with_keys``; the result the keys and
    ``lines``: digests of lines, each with ``first``, whether this document is
    the first (by id, then text key) to have the line.
    """
    spark = docs.sparkSession
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 0
    bits = plane_bits(lines, BITS_PER_LINE)
    sketches = docs.select("text").mapInArrow(_filters(bits), SKETCH)
    twice = spark.sparkContext.broadcast(repeated_cells(sketches, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, d) for i, t in enumerate(utf8(batch, "text")) for d in set(_digests(t)) - {None}]
            if found:
                a, b = _cells([d for _, d in found], bits)
                hits = np.flatnonzero(marked(twice.value, a) & marked(twice.value, b))
                rows = pa.array([found[i][0] for i in hits], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array([found[i][1] for i in hits], pa.binary())],
                    names=["doc_id", "text_key", "line"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    suspected = saved(docs.select("doc_id", "text", "text_key").mapInArrow(suspects, f"doc_id {kind}, text_key long, line binary"), "suspected-lines")
    repeated = (
        suspected.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_key")).alias("at"))
        .where(F.col("n") >= min_docs)
    )
    first = F.col("at").eqNullSafe(F.struct("doc_id", "text_key"))
    # A line that very many documents share is joined in parts.
    repeated = repeated.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    return (
        suspected.withColumn("part", part)
        .join(repeated, ["line", "part"])
        .groupBy(F.xxhash64("doc_id").alias("id_key"), "text_key")
        .agg(F.collect_set(F.struct("line", first.alias("first"))).alias("lines"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every document without the lines that at least ``min_docs`` documents share.

    Lines are compared without the white space around them and with A-Z
    lower-cased; empty lines always stay. With ``keep_first`` the first
    document (smallest id, then text key) keeps its first such line. Returns
    ``doc_id``, the new ``text``, ``n_lines`` (before), ``n_dropped`` and the
    columns ``keep`` as the struct ``rest``. A null text is one empty line.
    Repeated rows count as documents of their own and are all treated alike.
    """
    docs = with_keys(docs, id_col, text_col, keep)
    both = docs.join(repeated_lines(docs, min_docs), KEYS, "left").drop(*KEYS)
    carried = [f for f in both.schema if f.name in ("doc_id", "rest")]

    def rows(batch: pa.RecordBatch) -> dict:
        texts, counts, dropped = [], [], []
        for text, lines in zip(utf8(batch, "text"), batch.column("lines").to_pylist()):
            counts.append(text.count(b"\n") + 1)
            dropped.append(0)
            if lines:
                stays = {x["line"]: keep_first and x["first"] for x in lines}
                kept = []
                for line, digest in zip(text.split(b"\n"), _digests(text)):
                    if digest not in stays or stays[digest]:
                        kept.append(line)
                        if digest in stays:
                            stays[digest] = False
                dropped[-1] = counts[-1] - len(kept)
                text = b"\n".join(kept)
            texts.append(text)
        made = {"text": pa.array(texts, pa.binary()), "n_lines": counts, "n_dropped": dropped}
        return {f.name: batch.column(f.name) for f in carried} | made

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in carried)
    return map_rows(both, rows, f"{schema}, text string, n_lines long, n_dropped long")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document, and a digest of what is left without shared lines."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
