"""Column-level building blocks; every function returns a Spark ``Column``."""

from tidemark.functions.offsets import offset_error, parse_offset
from tidemark.functions.text import (
    contains_literal,
    decode_utf8,
    format_line,
    split_lines,
    split_words,
    strip_bom,
    utf8_valid,
)
from tidemark.functions.time import LOG_ORIGIN, batch_id, batch_start

__all__ = [
    "LOG_ORIGIN",
    "batch_id",
    "batch_start",
    "contains_literal",
    "decode_utf8",
    "format_line",
    "offset_error",
    "parse_offset",
    "split_lines",
    "split_words",
    "strip_bom",
    "utf8_valid",
]
