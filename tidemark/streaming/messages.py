"""Messages put together from chunks as they stream in.

Chunks of open messages are carried from one micro-batch to the next. A message
whose last chunk has come is appended to the finished ones and its chunks are
carried no further, so a micro-batch costs what it brings and what is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.messages import complete_messages
from tidemark.sources.tables import MESSAGE_CHUNKS
from tidemark.streaming.deliveries import is_marked, marks_schema, number_marks, read_epochs
from tidemark.streaming.runner import Output, write_epoch

MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)


def reassembly_outputs(root: str) -> Output:
    """Per micro-batch: append the messages that it completes, and keep the chunks of those still open.

    A bitmap of finished messages tells chunks that come after the end. They are
    set aside and open nothing again.
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession

        def written(name: str, schema: T.StructType, epochs: F.Column) -> DataFrame:
            return read_epochs(spark, f"{root}/{name}", schema).where(epochs).drop("epoch")

        now = F.col("epoch") == epoch_id
        write_epoch(batch.select(MESSAGE_CHUNKS.names), f"{root}/chunks", epoch_id)
        chunks = written("chunks", MESSAGE_CHUNKS, now).withColumn("run", F.bitmap_bucket_number("message_id"))
        finished = written("finished", marks_schema(), F.col("epoch") < epoch_id).groupBy("run").agg(F.bitmap_or_agg("seen").alias("seen"))
        known = F.coalesce(is_marked("message_id"), F.lit(False))
        chunks = chunks.join(finished, "run", "left").withColumn("late", known).drop("run", "seen")
        write_epoch(chunks.where("late").drop("late"), f"{root}/late", epoch_id)
        carried = written("open", MESSAGE_CHUNKS, F.col("epoch") == epoch_id - 1)
        pool = carried.unionByName(chunks.where("NOT late").drop("late"))
        write_epoch(complete_messages(pool), f"{root}/messages", epoch_id)
        done = written("messages", MESSAGES, now).select("message_id")
        write_epoch(number_marks(done, [], "message_id"), f"{root}/finished", epoch_id)
        write_epoch(pool.join(done, "message_id", "left_anti").distinct(), f"{root}/open", epoch_id)

    return run


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every complete message once.

    A chunk that was sent before its message's end but arrived after it can be the
    first of its number. Such messages are put together again from all their chunks.
    """
    messages = read_epochs(spark, f"{root}/messages", MESSAGES).drop("epoch")
    late = read_epochs(spark, f"{root}/late", MESSAGE_CHUNKS)
    disputed = late.join(messages, "message_id").where("sent_at <= completed_at").select("message_id").distinct()
    if late.isEmpty() or disputed.isEmpty():
        return messages
    chunks = read_epochs(spark, f"{root}/chunks", MESSAGE_CHUNKS).drop("epoch")
    again = complete_messages(chunks.join(disputed, "message_id", "left_semi"))
    return messages.join(disputed, "message_id", "left_anti").unionByName(again)
