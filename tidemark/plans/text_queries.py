"""Queries over a folder of text files (the ``text_files`` table).

Each row of ``text_files`` stands for one file of an inbox folder: its id,
path, modification time and bytes. ``read_text_files`` gives the same shape
for a real folder, so every query here also runs on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import format_line, utf8_valid
from tidemark.operators.search import piece_index, search_lines
from tidemark.operators.text import count_needles_by, explode_words, lines_containing, file_lines, filter_contains as keep_containing, needle_list, word_count as count_words
from tidemark.sources.sinks import materialize, write_text
from tidemark.sources.storage import new_work_dir
from tidemark.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, first_line_no: int = 0, keep=("file_id",)) -> DataFrame:
    files = read_table(spark, tables_dir, "text_files")
    return file_lines(files, first_line_no=first_line_no, keep=keep)


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file: ``file_id, line_no, line`` (line_no from 0)."""
    return _lines(spark, tables_dir)


def filter_contains(spark: SparkSession, tables_dir: str, needle: str = "a") -> DataFrame:
    """Lines containing ``needle`` literally and case-sensitively, unchanged."""
    return keep_containing(_lines(spark, tables_dir), "line", needle)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over all lines of all files: ``word, n``."""
    return count_words(_lines(spark, tables_dir), "line")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order.

    Spark takes the top ``k`` of each task before merging, so only ``k`` rows
    per task reach the final ranking.
    """
    counts = count_words(_lines(spark, tables_dir), "line")
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def count_needles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per needle, the number of lines containing it, in one scan of the lines."""
    needles = needle_list(read_table(spark, tables_dir, "needles"))
    return count_needles_by(_lines(spark, tables_dir), "line", needles).select("needle_id", "needle", "lines")


def needle_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and needle with a match, the number of lines containing it."""
    needles = needle_list(read_table(spark, tables_dir, "needles"))
    counts = count_needles_by(_lines(spark, tables_dir), "line", needles, by=["file_id"], keep_zeros=False)
    return counts.select("file_id", "needle_id", "lines")


LINE_COUNT_REPORT = "Lines with a: %s, Lines with b: %s"


def line_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Lines containing ``a`` and lines containing ``b``, in one aggregate.

    One scan counts both letters; an empty input gives one row of zeros.
    """
    counts = lines.agg(*lines_containing(col, ["a", "b"]))
    return counts.select(
        "lines_with_a",
        "lines_with_b",
        format_line(LINE_COUNT_REPORT, "lines_with_a", "lines_with_b").alias("report"),
    )


def line_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The line-count job: count lines with ``a`` and with ``b``, write the report.

    The counts are computed once and kept under ``out_dir`` (a fresh folder
    under the session's checkpoint root by default); the report line is
    written from them as a text file to ``out_dir/report``.
    """
    out = out_dir or new_work_dir(spark, "line_count_job")
    result = materialize(line_count(_lines(spark, tables_dir)), f"{out}/counts")
    write_text(result, f"{out}/report", "report")
    return result


def line_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake check per file: lines, blank lines, longest line, endings, BOM, UTF-8.

    Line lengths are in bytes of the file. CR and LF bytes never occur inside
    a UTF-8 sequence, so the raw bytes are read one character per byte
    (ISO-8859-1) and split there; no decoding can change a length.
    """
    files = read_table(spark, tables_dir, "text_files")
    raw = F.decode(F.col("content"), "ISO-8859-1")
    bom = "ï»¿"
    body = F.when(raw.startswith(bom), F.substring(raw, 4, 2147483647)).otherwise(raw)
    parts = F.split(body, "\r\n|\r|\n", -1)
    lines = F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    endings = F.array_compact(
        F.array(
            F.when(body.rlike("\r(?!\n)"), F.lit("CR")),
            F.when(body.contains("\r\n"), F.lit("CRLF")),
            F.when(body.rlike("(?<!\r)\n"), F.lit("LF")),
        )
    )
    staged = files.select("file_id", "path", "content", lines.alias("_lines"), raw.alias("_raw"), endings.alias("endings"))
    return staged.select(
        "file_id",
        "path",
        F.octet_length("content").cast("bigint").alias("bytes"),
        F.size("_lines").cast("bigint").alias("lines"),
        F.size(F.filter("_lines", lambda x: x == F.lit(""))).cast("bigint").alias("blank_lines"),
        F.coalesce(F.array_max(F.transform("_lines", lambda x: F.length(x))), F.lit(0)).cast("bigint").alias("longest"),
        F.col("_raw").startswith(bom).alias("has_bom"),
        (F.col("_raw").endswith("\n") | F.col("_raw").endswith("\r")).alias("final_newline"),
        "endings",
        utf8_valid("content").alias("valid_utf8"),
    )


def write_matching_lines(spark: SparkSession, tables_dir: str, needle: str = "error", out_dir: str | None = None) -> DataFrame:
    """Write lines containing ``needle`` as ``path:line_no:line`` text files.

    ``line_no`` counts from 1. The rows are computed once into
    ``out_dir/rows``; the text folder ``out_dir/text`` is written from them and
    they are returned.
    """
    lines = _lines(spark, tables_dir, first_line_no=1, keep=("file_id", "path"))
    matched = keep_containing(lines, "line", needle).select(
        "file_id", "line_no", F.concat_ws(":", "path", F.col("line_no").cast("string"), "line").alias("out")
    )
    out = out_dir or new_work_dir(spark, "write_matching_lines")
    rows = materialize(matched, f"{out}/rows")
    write_text(rows, f"{out}/text", "out")
    return rows


__all__ = [
    "count_needles",
    "filter_contains",
    "line_count",
    "line_count_job",
    "line_stats_per_file",
    "needle_counts_per_file",
    "read_lines",
    "top_words",
    "word_count",
    "write_matching_lines",
]


def word_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A search index: for each word, the files and lines that contain it.

    Written to the table ``out_dir/index`` in order of word and file, so that a
    filter on ``word`` skips every file and row group that holds only other words. A word
    found in very many files is spread over several index files.
    """
    per_line = explode_words(_lines(spark, tables_dir), "line", keep=("file_id", "line_no")).groupBy("word", "file_id", "line_no").count()
    index = per_line.groupBy("word", "file_id").agg(
        F.sum("count").alias("n"), F.array_sort(F.collect_list("line_no")).alias("line_nos")
    )
    out = out_dir or new_work_dir(spark, "word_index_job")
    return materialize(index.repartitionByRange("word", "file_id").sortWithinPartitions("word", "file_id"), f"{out}/index")


def substring_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """An index for substring search: for each run of three characters, the files that contain it and in how many lines.

    Written to the table ``out_dir/pieces`` in order of piece, so that looking one
    up reads few row groups. ``search_lines`` answers searches from it.
    """
    out = out_dir or new_work_dir(spark, "substring_index_job")
    return materialize(piece_index(_lines(spark, tables_dir)), f"{out}/pieces")


def search_text(spark: SparkSession, tables_dir: str, needle: str, index: DataFrame) -> DataFrame:
    """The rows of ``filter_contains``, taken only from files that ``index`` lists under all pieces of ``needle``."""
    return search_lines(index, read_table(spark, tables_dir, "text_files"), needle)
