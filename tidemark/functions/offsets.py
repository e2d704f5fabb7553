"""Offsets stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One optional minus sign and decimal digits, nothing else, not even a final line end.
OFFSET_PATTERN = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset(c: Column | str) -> Column:
    """Text offset to BIGINT; null when it does not parse.

    Surrounding spaces are trimmed. Letters, commas, exponents, a lone minus
    and values outside the 64-bit range give null. The text is matched by
    pattern first, so Spark's own leniencies (a plus sign, decimals) do not
    leak through the cast.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(OFFSET_PATTERN), t.try_cast("bigint"))


def offset_error(c: Column | str) -> Column:
    """Why a text offset does not parse: ``null``, ``empty``, ``malformed``.

    Null when it parses.
    """
    c = _col(c)
    t = F.trim(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(t == F.lit(""), F.lit("empty"))
        .when(parse_offset(c).isNull(), F.lit("malformed"))
    )
