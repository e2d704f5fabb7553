"""Results that a stream keeps up to date: counts per micro-batch, keyed tables, and repeats told apart. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import T0, _stage_records
from tidemark.operators import tables
from tidemark.operators.records import canonical_records
from tidemark.plans import stream_queries
from tidemark.sources.records import stream_archive
from tidemark.sources.tables import MESSAGE_CHUNKS, OFFSET_LEDGER, RAW_RECORDS, SCHEMAS
from tidemark.streaming.deliveries import record_deliveries
from tidemark.streaming.jobs import changed_words, compaction_outputs, state_table
from tidemark.streaming.ledger_job import LedgerJob
from tidemark.streaming.messages import reassembly_outputs, read_messages
from tidemark.streaming.runner import StreamFailed


def _records(spark, rows):
    return spark.createDataFrame([(*r[:5], T0 + dt.timedelta(seconds=r[5]), 1) for r in rows], RAW_RECORDS)


BATCHES = [
    [("t", 0, 0, b"k", b"b", 1), ("t", 0, 40_000, b"k", b"x", 1), ("t", 1, 0, None, None, 1), ("t", 0, 1, b"k", b"same", 2)],
    [("t", 0, 1, b"k", b"same", 2), ("t", 0, 40_001, b"k", b"y", 1), ("t", 0, 0, b"j", b"a", 9), ("t", 2, 0, b"k", b"z", 1)],
    [("t", 0, 0, b"j", b"c", 30), ("t", 1, 0, None, b"", 1), ("u", 0, 0, b"k", b"new", 1), ("t", 0, 40_001, b"k", b"y", 0)],
]


def test_changes_add_up_to_the_records_so_far(spark, tmp_dir):
    records = record_deliveries(tmp_dir)
    total, rows = {}, []
    for epoch, batch in enumerate(BATCHES):
        rows += batch
        first = records.take(_records(spark, batch), epoch)[0].collect()
        changes, corrected = records.take(_records(spark, batch), epoch)
        again = changes.collect()
        assert sorted(map(repr, first)) == sorted(map(repr, again))
        assert corrected == (epoch > 0)
        for r in again:
            total[repr(r[:-1])] = total.get(repr(r[:-1]), 0) + r.change
        want = canonical_records(_records(spark, rows), keep=("key", "value", "timestamp")).collect()
        assert {r for r, n in total.items() if n} == {repr(tuple(r)) for r in want}
        assert set(total.values()) <= {0, 1}
    # Epoch 1 compares the records at offsets 0 and 1, epoch 2 those at offsets 0, 0 and 40001.
    assert spark.read.parquet(f"{tmp_dir}/again").groupBy("epoch").count().orderBy("epoch").collect() == [(1, 2), (2, 3)]


def test_more_words_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 500, raising=False)
    lines = spark.range(2000).selectExpr("id % 3 AS second", "concat('a', id, ' b', id, ' c') AS line", "IF(id < 10, -1, 1) AS change")
    got = changed_words(lines, "line", ["second"]).withColumn("task", F.spark_partition_id()).collect()
    assert len(got) == 4003 and sum(r.n for r in got) == 3 * 1980
    assert sorted(r.n for r in got if r.word == "c") == [659, 660, 661]
    assert max(Counter(r.task for r in got).values()) < 1000


def test_word_counts_are_written_before_the_ledger(spark, tmp_dir):
    for i, batch in enumerate(BATCHES):
        _stage_records(f"{tmp_dir}/log", f"{i}.parquet", batch)
        os.utime(f"{tmp_dir}/log/{i}.parquet", (1000 + i, 1000 + i))
    ledger, root = spark.createDataFrame([], OFFSET_LEDGER), f"{tmp_dir}/job"
    with pytest.raises(StreamFailed):
        LedgerJob(spark, root, ledger, fail_before_ledger=lambda e: e == 1).run(stream_archive(spark, f"{tmp_dir}/log", max_files_per_trigger=1))
    assert {"epoch=0", "epoch=1"} <= set(os.listdir(f"{root}/word_counts"))
    assert os.path.exists(f"{root}/ledger/commits/run_id=1/epoch=0") and not os.path.exists(f"{root}/ledger/commits/run_id=1/epoch=1")
    job = LedgerJob(spark, root, ledger)
    job.run(stream_archive(spark, f"{tmp_dir}/log", max_files_per_trigger=1))
    # Offset 0 of partition 0 said "b" in second 1, then "a" in second 9: its least value stays.
    want = {(0, "x"): 1, (0, "same"): 1, (0, "y"): 1, (0, "z"): 1, (0, ""): 1, (0, "new"): 1, (1, "a"): 1}
    assert {(r.batch_id, r.word): r.n for r in job.word_counts().collect()} == want


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_dir):
    table = state_table(tmp_dir, buckets=8)
    merge = compaction_outputs(table)
    merge(_records(spark, [("t", 0, i, f"k{i}".encode(), b"old", i) for i in range(60)]), 0)
    files = {d: os.listdir(f"{tmp_dir}/rows/epoch=0/{d}") for d in os.listdir(f"{tmp_dir}/rows/epoch=0")}
    before = table.versions(spark)
    second = _records(spark, [("t", 0, 100, b"k7", b"new", 90), ("t", 0, 101, b"k8", None, 91), ("t", 0, 102, b"k9", b"late", -5)])
    merge(second, 1)
    after = table.versions(spark)
    assert len(before) == 8 and 1 <= sum(after[b] != before[b] for b in before) <= 3
    assert {d: os.listdir(f"{tmp_dir}/rows/epoch=0/{d}") for d in files} == files
    once = sorted(map(tuple, table.read(spark).collect()), key=repr)
    merge(second, 1)
    assert sorted(map(tuple, table.read(spark).collect()), key=repr) == once
    values = {r[0]: r[1] for r in once}
    assert (len(values), values["k7"], values["k8"], values["k9"]) == (60, "new", None, "old")
    # The record that k7 owes its value to now belongs to another key.
    merge(_records(spark, [("t", 0, 100, b"other", b"less", 90)]), 2)
    values = {r.key: r.value for r in table.read(spark).collect()}
    assert (len(values), values["k7"], values["other"]) == (61, "old", "less")


def test_a_report_of_each_micro_batch(spark, tmp_dir):
    for i, batch in enumerate(BATCHES):
        _stage_records(f"{tmp_dir}/topic_records.parquet", f"{i}.parquet", batch)
        os.utime(f"{tmp_dir}/topic_records.parquet/{i}.parquet", (1000 + i, 1000 + i))
    spark.createDataFrame([], OFFSET_LEDGER).coalesce(1).write.parquet(f"{tmp_dir}/offset_ledger.parquet")

    def report(**kwargs):
        return stream_queries.stream_report_job(spark, tmp_dir, root=f"{tmp_dir}/job", batch_files=1, **kwargs).collect()

    rows = report()
    assert sorted(r[:6] for r in rows) == [
        (0, "t", 0, 3, 0, 40_001), (0, "t", 1, 1, 0, 1), (1, "t", 0, 3, 0, 40_002), (1, "t", 2, 1, 0, 1),
        (2, "t", 0, 2, 0, 40_002), (2, "t", 1, 1, 0, 1), (2, "u", 0, 1, 0, 1),
    ]
    assert len({(r.batch_id, r.duration_ms) for r in rows}) == 3 and all(r.on_time == (r.duration_ms <= 5000) for r in rows)
    assert not any(r.on_time for r in report(interval=dt.timedelta(0)))
    assert os.path.exists(f"{tmp_dir}/job/ledger/commits/run_id=1/epoch=2")


def test_a_message_is_appended_once(spark, tmp_dir):
    def chunks(*rows):
        return spark.createDataFrame([(*r[:3], T0 + dt.timedelta(seconds=r[3]), r[4]) for r in rows], MESSAGE_CHUNKS)

    step = reassembly_outputs(tmp_dir)
    step(chunks((1, 0, 2, 0, "a"), (2, 0, 1, 1, "solo"), (3, 0, 2, 1, "x")), 0)
    step(chunks((1, 1, 2, 9, "b"), (2, 0, 1, 8, "again")), 1)
    assert {r.message_id for r in spark.read.parquet(f"{tmp_dir}/open").where("epoch = 1").collect()} == {3}
    step(chunks((1, 1, 2, 5, "B"), (3, 0, 2, 1, "x")), 2)
    step(chunks((1, 1, 2, 5, "B"), (3, 0, 2, 1, "x")), 2)
    assert sorted(r[::2] for r in spark.read.parquet(f"{tmp_dir}/messages").select("message_id", "text", "epoch").collect()) == [(1, 1), (2, 0)]
    assert {r.message_id: r.text for r in read_messages(spark, tmp_dir).collect()} == {1: "aB", 2: "solo"}


STREAMS = [
    "stream_report_job",
    "socket_word_count_job", "stream_lines", "trending_words_job", "stream_records", "topic_tail_job", "account_sessions_job", "error_rate_job",
    "resume_from_ledger", "offset_ledger_job", "ledger_batch_word_counts", "offset_ledger_resume_job", "offset_ledger_replay_job",
    "exactly_once_outputs", "reassemble_complete_messages", "compact_topic",
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        path = f"{folder}/{name}-one"
        spark.createDataFrame([], schema).coalesce(1).write.parquet(path)
        (part,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        os.rename(f"{path}/{part}", f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", STREAMS)
def test_streams_without_rows_give_an_empty_table(spark, empty_tables, query):
    assert getattr(stream_queries, query)(spark, empty_tables).collect() == []


def test_streams_without_matching_rows(spark, sf0001):
    assert stream_queries.stream_records(spark, sf0001, topics=["no such topic"]).collect() == []
    assert stream_queries.topic_tail_job(spark, sf0001, start="2030-01-01T00:00:00Z").collect() == []


def test_stream_of_records_shuffles_payload_once(spark, sf0001):
    plan = stream_queries.stream_records(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
