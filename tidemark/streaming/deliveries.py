"""Streams whose rows can be delivered again, with the same content or another.

``Deliveries`` lands each micro-batch and tells what it changes: rows seen for
the first time are added, and a row whose repeat wins over it is taken back and
replaced. Results can so be kept up to date from the changes of a micro-batch
alone, whatever came before.

Rows are numbered, so a bitmap for each run of numbers tells which have come. Only
rows that it knows already are looked up in the landed rows and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.records import canonical_records
from tidemark.sources.storage import path_exists
from tidemark.sources.tables import RAW_RECORDS, SOCKET_LINES
from tidemark.streaming.runner import write_epoch


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written to ``path`` with their ``epoch``; none where nothing has arrived yet."""
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)


def number_marks(rows: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """Which numbers occur, as a bitmap ``seen`` for each key and ``run`` of numbers."""
    run = F.bitmap_bucket_number(number).alias("run")
    return rows.groupBy(*keys, run).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("seen"))


def marks_schema(*keys: T.StructField) -> T.StructType:
    """The columns of ``number_marks``."""
    return T.StructType([*keys, T.StructField("run", T.LongType()), T.StructField("seen", T.BinaryType())])


def is_marked(number: str) -> Column:
    """Whether ``number`` is in the bitmap ``seen`` of its run."""
    bit = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substr("seen", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, (bit % 8).cast("int")) == 1


@dataclass(frozen=True)
class Deliveries:
    """Landed rows under ``root``. ``keys`` and ``number`` name a row, and ``settle`` picks one of its repeats.

    ``settle`` must give the same for all repeats at once as for the winners of
    several parts, in the columns of ``schema``.
    """

    root: str
    schema: T.StructType
    keys: tuple[str, ...]
    number: str
    settle: Callable[[DataFrame], DataFrame]

    @property
    def name(self) -> list[str]:
        return [*self.keys, self.number]

    def landed(self, spark: SparkSession) -> DataFrame:
        """The winners of each micro-batch, with its ``epoch``."""
        return read_epochs(spark, f"{self.root}/rows", self.schema)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every row once."""
        return self.settle(self.landed(spark).drop("epoch"))

    def take(self, batch: DataFrame, epoch_id: int) -> tuple[DataFrame, bool]:
        """Land a micro-batch and return its changes to ``rows``, and whether it takes any back.

        ``change`` is 1 for a row that is added and -1 for one that is taken
        back. A micro-batch that is run again gives the same changes.
        """
        spark = batch.sparkSession
        write_epoch(self.settle(batch), f"{self.root}/rows", epoch_id)
        new = self.landed(spark).where(F.col("epoch") == epoch_id).drop("epoch")
        write_epoch(number_marks(new, self.keys, self.number), f"{self.root}/marks", epoch_id)
        added = new.withColumn("change", F.lit(1))
        again = self._seen_before(new, epoch_id) if epoch_id else None
        if again is None:
            return added, False
        epochs = [r[0] for r in again.select("first_epoch").distinct().collect()]
        again = again.select(self.name).distinct()
        old = self.landed(spark).where(F.col("epoch").isin(epochs)).drop("epoch").join(again, self.name, "left_semi")
        best = self.settle(old.unionByName(new.join(again, self.name, "left_semi")))
        content = F.struct(*(c for c in self.schema.names if c not in self.name))
        both = self.settle(old).select(*self.name, content.alias("old")).join(best.select(*self.name, content.alias("best")), self.name)
        sides = F.explode(F.array(*(F.struct(F.lit(n).alias("change"), F.col(c).alias("row")) for n, c in ((-1, "old"), (1, "best")))))
        replaced = both.where(~F.col("old").eqNullSafe(F.col("best"))).select(*self.name, sides.alias("side"))
        replaced = replaced.select(*self.name, "side.row.*", "side.change")
        return added.join(again, self.name, "left_anti").unionByName(replaced), True

    def _seen_before(self, new: DataFrame, epoch_id: int) -> DataFrame | None:
        """The names of rows that came in earlier micro-batches, with each such ``first_epoch``; None if there are none."""
        spark, by = new.sparkSession, [*self.keys, "run"]
        schema = marks_schema(*(self.schema[c] for c in self.keys))
        marks = read_epochs(spark, f"{self.root}/marks", schema)
        here = marks.where(F.col("epoch") == epoch_id).select(by)
        earlier = marks.where(F.col("epoch") < epoch_id).join(here, by, "left_semi")
        known = is_marked(self.number)
        names = new.select(*self.name, F.bitmap_bucket_number(self.number).alias("run"))
        merged = earlier.groupBy(*by).agg(F.bitmap_or_agg("seen").alias("seen"))
        found = names.join(merged, by).where(known).select(*self.name, "run")
        write_epoch(found, f"{self.root}/again", epoch_id)
        again = read_epochs(spark, f"{self.root}/again", T.StructType([*(self.schema[c] for c in self.name), schema["run"]]))
        again = again.where(F.col("epoch") == epoch_id).drop("epoch")
        if again.isEmpty():
            return None
        return again.join(earlier, by).where(known).select(*self.name, F.col("epoch").alias("first_epoch"))


def record_deliveries(root: str) -> Deliveries:
    """Records of a log, named by topic, partition and offset."""
    schema = T.StructType([f for f in RAW_RECORDS.fields if f.name != "timestampType"])

    def settle(rows: DataFrame) -> DataFrame:
        return canonical_records(rows, keep=("key", "value", "timestamp"))

    return Deliveries(root, schema, ("topic", "partition"), "offset", settle)


def line_deliveries(root: str) -> Deliveries:
    """Lines of text feeds, named by ``line_id``; where repeats differ, the least row counts."""
    return Deliveries(root, SOCKET_LINES, (), "line_id", settle_lines)


def settle_lines(lines: DataFrame) -> DataFrame:
    """One row for each ``line_id``."""
    rest = ["received_at", "source", "line"]
    least = lines.groupBy("line_id").agg(F.min(F.struct(*rest)).alias("_line"))
    return least.select("line_id", *(f"_line.{c}" for c in rest))
