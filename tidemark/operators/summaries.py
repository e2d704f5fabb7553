"""Hourly summaries of the log that answer questions about any range of hours.

A summary holds exact counts and two sketches that can be merged: one of the words,
one of the value sizes. Its size does not depend on how many records an hour has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8, split_words
from tidemark.functions.time import timestamp_literal
from tidemark.operators.sketches import THETA_LG_ENTRIES

#: Size of a quantile sketch: ranks are off by about 0.2% of the values.
KLL_K = 2000


def hourly_summaries(records: DataFrame) -> DataFrame:
    """One row per topic and hour: ``topic, hour, records, words, sized, word_sketch, size_sketch``.

    ``records`` has ``topic, timestamp, value`` (bytes), one row per record. ``sized``
    counts the non-null values. Each task sends one row per topic and hour to the
    shuffle, however frequent a word or topic is.
    """
    split = records.select(
        "topic",
        F.date_trunc("hour", "timestamp").alias("hour"),
        F.octet_length("value").cast("bigint").alias("bytes"),
        F.posexplode_outer(split_words(decode_utf8("value"))).alias("at", "word"),
    )
    first = F.coalesce("at", F.lit(0)) == 0  # a record counts once, with its first word or none
    # The word sketch skips empty strings, so each word gets a character in front.
    return split.groupBy("topic", "hour").agg(
        F.count_if(first).alias("records"),
        F.count("word").alias("words"),
        F.count(F.when(first, F.col("bytes"))).alias("sized"),
        F.theta_sketch_agg(F.concat(F.lit("\x01"), "word"), THETA_LG_ENTRIES).alias("word_sketch"),
        F.kll_sketch_agg_bigint(F.when(first, F.col("bytes")), KLL_K).alias("size_sketch"),
    )


def range_stats(summaries: DataFrame, start: dt.datetime | str, until: dt.datetime | str) -> DataFrame:
    """Per topic, what it had in the full hours from ``start`` to before ``until``, from the summaries alone.

    ``topic, records, words`` are exact, ``distinct_words`` is an estimate, and ``p50_bytes,
    p99_bytes`` are value sizes that occur, near those ranks; null where all values are
    null. Raises ValueError for times that aren't full hours.
    """
    for t in (start, until):
        at = dt.datetime.fromisoformat(t.replace("Z", "+00:00")) if isinstance(t, str) else t
        if at.replace(minute=0, second=0, microsecond=0) != at:
            raise ValueError(f"summaries are kept by the hour, so {t} can't bound a range")
    hours = summaries.where((F.col("hour") >= timestamp_literal(start)) & (F.col("hour") < timestamp_literal(until)))
    merged = hours.groupBy("topic").agg(
        F.sum("records").alias("records"),
        F.sum("words").alias("words"),
        F.theta_sketch_estimate(F.theta_union_agg("word_sketch", THETA_LG_ENTRIES)).cast("double").alias("distinct_words"),
        F.kll_merge_agg_bigint(F.when(F.col("sized") > 0, F.col("size_sketch")), KLL_K).alias("_sizes"),
        F.sum("sized").alias("_sized"),
    )
    sizes = [F.when(F.col("_sized") > 0, F.kll_sketch_get_quantile_bigint("_sizes", F.lit(q))) for q in (0.5, 0.99)]
    return merged.select("topic", "records", "words", "distinct_words", sizes[0].alias("p50_bytes"), sizes[1].alias("p99_bytes"))
