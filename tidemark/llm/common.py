"""Reading, writing and Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the written rows instead of repeating the work, and the
    loss of an executor costs only the tasks that were running on it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` does the same, and faster, where a text has one byte a character.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


#: Columns that name a row by its content: hashes of its id and of its text.
KEYS = ["id_key", "text_key"]


def with_keys(df: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``doc_id``, ``text`` ("" for null), ``KEYS`` and ``rest``, a struct of the columns ``keep``.

    Keys join rows of two scans. Rows that share an id but not the text stay
    apart, and a null id is a key like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = [F.struct(*keep).alias("rest")] if keep else []
    return df.select(F.col(id_col).alias("doc_id"), text.alias("text"), *rest).withColumns(
        {"id_key": F.xxhash64("doc_id"), "text_key": F.xxhash64("text")}
    )


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column of a batch as UTF-8 bytes, b"" for null."""
    return [v or b"" for v in batch.column(name).cast(pa.binary()).to_pylist()]


def map_rows(df: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``rows`` to Arrow batches; it returns the columns of ``schema`` as lists or arrays."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = rows(batch)
                yield pa.RecordBatch.from_arrays(
                    [_array(made[f.name], f.type) for f in target], schema=target
                )

    return df.mapInArrow(run, schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
