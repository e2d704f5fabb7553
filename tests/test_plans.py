"""Physical plans: no Python evaluation in batch queries, pruned scans, one
scan for needle counts, one exchange before record de-duplication."""

from __future__ import annotations

import pytest

from tests.oracle import query_function

BATCH_QUERIES = [
    "word_count", "count_needles", "line_count", "word_count_per_topic", "distinct_words_per_batch",
    "hot_keys", "topic_partition_stats", "offset_gaps", "offset_ranges", "ledger_update_report",
    "reprocessed_offsets", "socket_word_count_totals", "top_words_per_batch", "head_per_batch",
    "approx_distinct_words_per_batch", "value_size_quantiles", "last_per_key", "ordered_concat",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in BATCH_QUERIES if n != "line_count"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(query_function(name)(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_value_queries_read_only_what_they_need(spark, sf001):
    plan = _plan(query_function("word_count_per_topic")(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "value" in schema and "key" not in schema and "timestamp" not in schema


def test_needles_scan_lines_once(spark, sf001):
    plan = _plan(query_function("count_needles")(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_dedup_has_one_exchange_on_the_coordinate(spark, sf001):
    from tidemark.operators.records import canonical_records
    from tidemark.sources.tables import read_table

    raw = read_table(spark, sf001, "topic_records")
    plan = _plan(canonical_records(raw, with_deliveries=True))
    assert plan.count("Exchange") == 1 and "hashpartitioning(topic" in plan


def test_record_times_shuffle_payload_only_for_disputed_records(spark, sf001):
    from tidemark.operators.records import record_times
    from tidemark.sources.tables import read_table

    plan = _plan(record_times(read_table(spark, sf001, "topic_records")))
    settled = plan[plan.index("Union") :]
    assert "BroadcastHashJoin" in settled and "SortMergeJoin" not in plan
    plain_scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "value" not in plain_scan[plain_scan.index("ReadSchema") :]


def test_record_times_are_those_of_the_chosen_rows(spark):
    import datetime as dt

    from tidemark.operators.records import canonical_records, record_times

    at = [dt.datetime(2026, 3, 2, 0, m, tzinfo=dt.timezone.utc) for m in range(3)]
    # Made-up deliveries: the least value comes latest, an exact repeat, a record seen once.
    rows = [("t", 0, 1, b"k", b"b", at[0]), ("t", 0, 1, b"k", b"a", at[2]), ("t", 0, 2, None, None, at[1]), ("t", 0, 2, None, None, at[1]), ("t", 1, 1, b"", b"", at[0])]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    got, want = record_times(raw), canonical_records(raw, keep=("timestamp",))
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == 3
