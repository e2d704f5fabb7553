"""Text inputs: folders of files read as lines, socket and file line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8, strip_bom

from tidemark.operators.text import file_lines


def read_text_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """A folder of files as ``file_id, path, modified_at, content`` rows.

    Uses the binary file source so every byte reaches the decoder, including
    a byte order mark and invalid sequences. ``file_id`` is a stable hash of
    the path.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content"),
    )


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None, glob: str | None = None) -> DataFrame:
    """One row per line of the files under ``path``: ``file_id, path, line_no, line``.

    Lines are split at LF, CRLF or a lone CR after dropping a leading byte
    order mark; invalid UTF-8 becomes U+FFFD. ``min_partitions`` asks for at
    least that many partitions of lines (a shuffle, only when asked).
    """
    lines = file_lines(read_text_files(spark, path, glob), keep=("file_id", "path"))
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def stream_lines_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded newline-delimited text from a TCP socket, one ``line`` per row.

    The socket source reads on the driver and cannot replay; prefer
    ``stream_lines_files`` for production, where a restart must not lose data.
    """
    df = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return df.withColumnRenamed("value", "line")



def stream_lines_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Received lines replayed as a stream from Parquet files: the replayable
    form of a socket feed (``line_id, source, received_at, line``)."""
    from tidemark.sources.tables import SOCKET_LINES, stream_table

    return stream_table(spark, path, SOCKET_LINES, max_files_per_trigger)


def read_lines_split(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per line of the files under ``path`` (``path, line_no, line``),
    reading large files in byte-range splits.

    Same rules as ``read_lines`` (LF, CRLF or lone CR; one leading byte
    order mark dropped; invalid UTF-8 as U+FFFD; line_no from 0), without
    holding a whole file in one row. Each split's lines arrive in file order
    with consecutive row ids; one summary row per split (first id and line
    count) gives, by a running sum over the file's splits, the number of
    lines before it. Only that small table is joined back: the lines are
    never shuffled.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("_raw"),
    )
    blocks = raw.groupBy("path", "_blk").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "_blk", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    lines = raw.join(blocks, ["path", "_blk"])
    line_no = (F.col("_before") + F.col("_seq") - F.col("_first")).cast("bigint")
    text = decode_utf8("_raw")
    first = (F.col("_blk") == 0) & (F.col("_seq") == F.col("_first"))
    return lines.select(
        "path", line_no.alias("line_no"), F.when(first, strip_bom(text)).otherwise(text).alias("line")
    )
