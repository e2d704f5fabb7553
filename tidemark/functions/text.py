"""Text columns: UTF-8 repair, line splitting, the single-space tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The byte order mark as it appears once decoded (bytes EF BB BF).
BOM = "\ufeff"

# Line terminators of text files: CRLF first so it is one terminator, then a
# lone CR or LF.
LINE_BREAK = "\r\n|\r|\n"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: ColumnOrName) -> Column:
    """Bytes (or raw text) to a valid UTF-8 string.

    Each maximal invalid subpart becomes one U+FFFD, as a standard-conforming
    decoder does; null stays null and empty bytes give an empty string.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_valid(c: ColumnOrName) -> Column:
    """True when the bytes are well-formed UTF-8, null for null."""
    return F.is_valid_utf8(_col(c).cast("string"))


def strip_bom(c: ColumnOrName) -> Column:
    """Remove one leading byte order mark from decoded text."""
    c = _col(c)
    return F.when(c.startswith(BOM), F.substring(c, 2, 2147483647)).otherwise(c)


def split_lines(text: ColumnOrName) -> Column:
    """Lines of a decoded text as an array.

    Splits at LF, CRLF or a lone CR. A terminator closes a line and adds no
    empty line after it, so an empty text has no lines and ``"a\\n"`` has one.
    """
    parts = F.split(_col(text), LINE_BREAK, -1)
    n = F.size(parts)
    return F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)
    ).otherwise(parts)


def split_words(c: ColumnOrName) -> Column:
    """Tokens of a line by the single-space rule of Java's ``split(" ")``.

    * an empty line gives one empty token;
    * a line of only spaces gives no tokens;
    * otherwise trailing spaces are dropped and the rest is split at every
      U+0020, so leading and doubled spaces give empty tokens.

    Only U+0020 separates: tabs, carriage returns and non-breaking spaces stay
    inside tokens. A null line gives null (no tokens once exploded).
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def contains_literal(c: ColumnOrName, needle: str | Column) -> Column:
    """Literal, case-sensitive substring test; the empty needle always matches."""
    n = needle if isinstance(needle, Column) else F.lit(needle)
    return _col(c).contains(n)


def format_line(template: str, *cols: ColumnOrName) -> Column:
    """Render columns into a report line with ``%s`` placeholders.

    Null arguments print as ``null``, as Java's ``String.format`` does.
    """
    return F.format_string(template, *[_col(c) for c in cols])
