"""Line and word transforms: file lines, tokens, word counts, needle counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import contains_literal, decode_utf8, split_lines, split_words, strip_bom
from tidemark.operators.tables import sum_by_key

def file_lines(files: DataFrame, content: str = "content", first_line_no: int = 0, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """One row per line of each file row: ``*keep, line_no, line``.

    The bytes lose one leading byte order mark, are decoded as UTF-8 with
    U+FFFD for invalid sequences, and are split at LF, CRLF or a lone CR. A
    line end adds no empty line after it; an empty file has no lines.
    ``line_no`` counts from ``first_line_no`` in file order.
    """
    text = strip_bom(decode_utf8(content))
    exploded = files.select(*keep, F.posexplode(split_lines(text)).alias("_pos", "line"))
    return exploded.select(
        *keep,
        (F.col("_pos").cast("bigint") + F.lit(first_line_no)).alias("line_no"),
        F.col("line"),
    )


def explode_words(df: DataFrame, col: str, keep: Sequence[str] = (), with_pos: bool = False) -> DataFrame:
    """One row per token of ``col`` (see ``split_words``); null gives none.

    ``keep`` columns pass through; ``with_pos`` adds the token's position
    ``pos`` from 0.
    """
    tokens = split_words(col)
    if with_pos:
        return df.select(*keep, F.posexplode(tokens).alias("pos", "word"))
    return df.select(*keep, F.explode(tokens).alias("word"))


def with_unit_weight(df: DataFrame, name: str = "n") -> DataFrame:
    """Pair every row with the weight 1, ready for a grouped sum."""
    return df.withColumn(name, F.lit(1).cast("bigint"))


def word_count(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Word frequencies ``*by, word, n`` of the lines or values in ``col``.

    Counts are over the given rows only: inside ``foreachBatch`` that is one
    micro-batch, with no carry-over. Spark aggregates partially before the
    shuffle, so a frequent word costs one row per task, not one per token.
    """
    words = with_unit_weight(explode_words(df, col, keep=by))
    return sum_by_key(words, [*by, "word"], "n", name="n")


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` contains ``needle`` literally and case-sensitively."""
    return df.where(contains_literal(col, needle))


def needle_list(needles: DataFrame) -> list[tuple[int, str]]:
    """The needle table as ``(needle_id, needle)`` pairs.

    A needle list is a parameter of the query, short and independent of the
    data, so it is brought to the driver to build the plan.
    """
    return [(r["needle_id"], r["needle"]) for r in needles.select("needle_id", "needle").collect()]


def count_needles_by(
    df: DataFrame,
    col: str,
    needles: Sequence[tuple[int, str]],
    by: Sequence[str] = (),
    name: str = "lines",
    keep_zeros: bool = True,
) -> DataFrame:
    """Per group and needle, the rows whose ``col`` contains the needle.

    Returns ``*by, needle_id, needle, <name>`` with zero counts kept. A row
    counts once per needle, however often it matches; the empty needle
    matches every non-null row.

    All needles are one aggregate over one scan: each is a
    ``count_if(contains)``, and the wide row is unpivoted. With ``keep_zeros=False`` pairs that match nothing are
    dropped before they are ever expanded into rows.
    """
    needles = list(needles)
    if not needles:
        schema = ", ".join([f"`{b}` string" for b in by] + ["needle_id int", "needle string", f"{name} bigint"])
        return df.sparkSession.createDataFrame([], schema)
    found = [F.count_if(F.coalesce(contains_literal(col, needle), F.lit(False))).alias(f"n{i}") for i, (_, needle) in enumerate(needles)]
    listed = F.array(
        *[
            F.struct(F.lit(nid).cast("int").alias("needle_id"), F.lit(needle).cast("string").alias("needle"), F.col(f"n{i}").alias(name))
            for i, (nid, needle) in enumerate(needles)
        ]
    )
    if not keep_zeros:
        listed = F.filter(listed, lambda s: s[name] > 0)
    wide = df.groupBy(*by).agg(*found)
    return wide.select(*by, F.explode(listed).alias("_p")).select(*by, "_p.needle_id", "_p.needle", f"_p.{name}")


def lines_containing(col: str, letters: Sequence[str]) -> list[Column]:
    """``count_if(contains)`` aggregates ``lines_with_<letter>``, one per letter,
    to put in a single ``agg`` so one scan counts them all."""
    return [F.count_if(F.coalesce(contains_literal(col, x), F.lit(False))).alias(f"lines_with_{x}") for x in letters]
