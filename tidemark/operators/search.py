"""An index of three-character pieces, for substring search that skips files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import contains_literal
from tidemark.operators.text import file_lines

#: Characters of a piece.
PIECE = 3
#: Candidate files up to this number are named in the filter of the scan, so that it skips the others' content.
NAMED_FILES = 1000


def line_pieces(line: str) -> Column:
    """The distinct runs of three characters in a line, exactly as they stand; none in a shorter one."""
    chars = F.split(line, "")
    pieces = chars
    for ahead in range(1, PIECE):  # a piece that reaches over the line's end is null
        pieces = F.zip_with(pieces, F.slice(chars, ahead + 1, 1 << 30), lambda a, b: F.concat(a, b))
    return F.array_distinct(F.array_compact(pieces))


def piece_index(lines: DataFrame) -> DataFrame:
    """``piece, file_id, lines``: in how many lines of a file each piece occurs, sorted by piece for lookups.

    A file's lines are counted where they are read, so one row per piece and file
    is shuffled at most.
    """
    pieces = lines.select("file_id", F.explode(line_pieces("line")).alias("piece"))
    index = pieces.groupBy("piece", "file_id").agg(F.count(F.lit(1)).alias("lines"))
    return index.repartitionByRange("piece", "file_id").sortWithinPartitions("piece", "file_id")


def candidate_files(index: DataFrame, needle: str) -> DataFrame | None:
    """``file_id`` of the files that have every piece of ``needle``; None if it is too short to have any."""
    pieces = sorted({needle[i : i + PIECE] for i in range(len(needle) - PIECE + 1)})
    if not pieces:
        return None
    hits = index.where(F.col("piece").isin(pieces)).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    return hits.where(F.col("n") == len(pieces)).select("file_id")


def search_lines(index: DataFrame, files: DataFrame, needle: str) -> DataFrame:
    """``file_id, line_no, line`` of the lines that contain ``needle`` literally, found through ``index``.

    Only files that have every piece of ``needle`` are taken apart.
    """
    found = candidate_files(index, needle)
    if found is not None:
        few = sorted(r[0] for r in found.limit(NAMED_FILES + 1).collect())
        files = files.where(F.col("file_id").isin(few)) if len(few) <= NAMED_FILES else files.join(found, "file_id", "left_semi")
    return file_lines(files).where(contains_literal("line", needle))
