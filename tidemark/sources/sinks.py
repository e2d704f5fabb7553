"""Sinks: console previews, text folders and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.sources.storage import path_exists


def console_preview(df: DataFrame, n: int = 10, header: str | None = None) -> None:
    """Print a header and the first ``n`` rows, untruncated.

    The console form of a micro-batch preview; only ``n`` rows reach the
    driver.
    """
    if header:
        print(header)
    df.show(n, truncate=False)


def write_text(df: DataFrame, path: str, col: str, mode: str = "errorifexists") -> None:
    """Write one string column as text files, one line per row, under ``path``."""
    df.select(col).write.mode(mode).text(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under ``path`` and return the stored copy.

    Later actions read the stored rows instead of recomputing the plan, and
    the copy lives in a shared folder, so it survives executor loss. Columns
    keep their types, also those that name folders.
    """
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def materialize_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """As ``materialize``, but a table that an earlier run finished at ``path`` is kept and returned.

    Nothing is ever replaced: an unfinished table at ``path`` is an error.
    """
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return materialize(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_lines(df: DataFrame, path: str, template: str, *cols: str, mode: str = "errorifexists") -> None:
    """Render every row with ``template`` (``%s`` placeholders, nulls as
    ``null``) and write the lines as text files under ``path``."""
    from tidemark.functions.text import format_line

    write_text(df.select(format_line(template, *cols).alias("line")), path, "line", mode)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, optionally partitioned; an existing folder is an
    error unless another ``mode`` is asked for."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
