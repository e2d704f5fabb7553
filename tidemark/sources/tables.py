"""Explicit schemas of the input tables and a reader for a folder of them.

Schemas are fixed rather than inferred, so a job reads exactly the columns and
types it was written for and a stream source can be declared before any file
exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# An archived record log: one row per fetched record, as a log source delivers it.
RAW_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Lines received from text feeds (host:port sources).
SOCKET_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Raw text files as rows: one row per file with its bytes.
TEXT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The stored offsets of a consumer, offsets kept as text.
OFFSET_LEDGER = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.StringType()),
    ]
)

# Offset ranges committed by runs of the ledger job.
COMMIT_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Messages split into ordered chunks.
MESSAGE_CHUNKS = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("chunk_count", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("chunk", T.StringType()),
    ]
)

# Substrings to look for.
NEEDLES = T.StructType(
    [
        T.StructField("needle_id", T.IntegerType()),
        T.StructField("needle", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "topic_records": RAW_RECORDS,
    "socket_lines": SOCKET_LINES,
    "text_files": TEXT_FILES,
    "offset_ledger": OFFSET_LEDGER,
    "commit_log": COMMIT_LOG,
    "message_chunks": MESSAGE_CHUNKS,
    "needles": NEEDLES,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay Parquet files as a stream with an explicit schema.

    ``path`` is a folder of files or a single ``.parquet`` file; new files
    dropped into the folder are picked up by later micro-batches.
    """
    from tidemark.sources.storage import is_dir

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)
