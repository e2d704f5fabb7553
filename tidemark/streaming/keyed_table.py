"""A table by key that a stream keeps up to date.

Rows lie in hash buckets. A micro-batch writes a new version of the buckets that
it touches and a list of the current version of every bucket. Older versions
stay as they are, so readers are never disturbed and a micro-batch that is run
again starts from the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.storage import list_dirs
from tidemark.streaming.runner import write_epoch


@dataclass(frozen=True)
class KeyedTable:
    """Rows of ``schema`` under ``root``, in ``buckets`` by the hash of column ``key``."""

    root: str
    schema: T.StructType
    key: str
    buckets: int = 64

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def versions(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """The micro-batch that wrote each bucket last, as of all or those earlier than ``before``."""
        epochs = [int(d.removeprefix("epoch=")) for d in list_dirs(spark, f"{self.root}/versions") if d.startswith("epoch=")]
        epochs = [e for e in epochs if before is None or e < before]
        if not epochs:
            return {}
        rows = spark.read.schema("bucket int, version long").parquet(f"{self.root}/versions/epoch={max(epochs)}")
        return {r.bucket: r.version for r in rows.collect()}

    def _read(self, spark: SparkSession, versions: dict[int, int], only: Collection[int]) -> DataFrame:
        paths = [f"{self.root}/rows/epoch={versions[b]}/bucket={b}" for b in sorted(only) if b in versions]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """All current rows."""
        versions = self.versions(spark)
        return self._read(spark, versions, versions)

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], epoch_id: int) -> None:
        """Replace the rows of the touched buckets by ``combine(their rows, changes)``."""
        spark = changes.sparkSession
        touched = {r[0] for r in changes.select(self._bucket()).distinct().collect()}
        if not touched:
            return
        versions = self.versions(spark, before=epoch_id)
        rows = combine(self._read(spark, versions, touched), changes).select(self.schema.names)
        rows = rows.withColumn("bucket", self._bucket()).repartition("bucket")
        write_epoch(rows, f"{self.root}/rows", epoch_id, partition_by=("bucket",))
        written = {int(d.removeprefix("bucket=")) for d in list_dirs(spark, f"{self.root}/rows/epoch={epoch_id}") if d.startswith("bucket=")}
        versions = {b: v for b, v in versions.items() if b not in touched} | {b: epoch_id for b in touched & written}
        write_epoch(spark.createDataFrame(list(versions.items()), "bucket int, version long"), f"{self.root}/versions", epoch_id)
