"""Sources and sinks: a real folder of text files, log subscription options,
text sinks and the ledger store."""

from __future__ import annotations

import os

from tests import brute_force as ref
from tidemark.operators.tables import cached, count_rows
from tidemark.sources.ledger import LedgerStore, next_run_id, read_offsets
from tidemark.sources.records import log_options
from tidemark.sources.sinks import write_lines
from tidemark.sources.tables import COMMIT_LOG, OFFSET_LEDGER
from tidemark.sources.text import read_lines


def test_read_lines_from_a_folder(spark, tmp_dir):
    # Made up for the test, including a deliberately invalid byte.
    files = {
        "a.txt": b"\xef\xbb\xbfab\r\na\rb\n\nAB\nbanana\nlast",
        "sub/b.txt": b"x\xffy\n",
        "empty.txt": b"",
    }
    for name, data in files.items():
        path = os.path.join(tmp_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    lines = read_lines(spark, tmp_dir, min_partitions=3)
    assert lines.rdd.getNumPartitions() >= 3
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in lines.collect())
    want = sorted((os.path.basename(n), i, line) for n, d in files.items() for i, line in enumerate(ref.lines_of(d)))
    assert got == want


def test_log_options_commit_nothing():
    opts = log_options("broker:9092", ["a", "b"], starting="earliest", group_prefix="ledger", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "a,b" and opts["startingOffsets"] == "earliest"
    assert opts["groupIdPrefix"] == "ledger" and opts["maxOffsetsPerTrigger"] == "1000"
    assert not any("auto" in k or "deserializer" in k for k in opts)


def test_write_lines_sink_and_cached(spark, tmp_dir):
    df = spark.createDataFrame([("k", "v"), (None, "w\nx")], "key string, value string")
    with cached(df) as kept:
        assert count_rows(kept).first().n == 2
        write_lines(kept, f"{tmp_dir}/out", "Key = %s, Value = %s", "key", "value")
    body = "".join(open(os.path.join(f"{tmp_dir}/out", p), encoding="utf-8").read() for p in os.listdir(f"{tmp_dir}/out") if p.startswith("part-"))
    assert sorted(body.split("\n")) == sorted(["Key = k, Value = v", "Key = null, Value = w", "x", ""])


def test_ledger_store_snapshots_and_run_ids(spark, tmp_dir):
    import datetime as dt

    ledger = spark.createDataFrame([("t", 0, "5"), ("t", 0, "x")], OFFSET_LEDGER)
    history = spark.createDataFrame([(3, 0, "t", 1, 0, 4, dt.datetime(2026, 3, 2))], COMMIT_LOG)
    assert next_run_id(history) == 4
    assert next_run_id(history.limit(0)) == 1
    store = LedgerStore(spark, f"{tmp_dir}/ledger", ledger, history)
    ranges = spark.createDataFrame([(0, "t", 0, 5, 8)], "batch_id long, topic string, partition int, from_offset long, until_offset long")
    store.commit(ranges, run_id=4)
    store.commit(ranges, run_id=4)
    assert store.own_commits().count() == 1
    first = store.publish(store.current())
    assert store.latest_snapshot() is not None
    assert sorted(tuple(r) for r in spark.read.parquet(first).collect()) == [("t", 0, 8, "update"), ("t", 1, 4, "insert")]
    rows = read_offsets(ledger, topic="t", partition=0).collect()
    assert [(r.raw, r.offset, r.valid) for r in rows] == [("5", 5, True), ("x", None, False)]
    assert read_offsets(ledger, topic="T").count() == 0


def test_stream_archive_reads_a_file_or_a_folder_named_like_one(spark, tmp_dir, sf001):
    from tidemark.sources.records import stream_archive
    from tidemark.sources.tables import read_table
    from tidemark.streaming.runner import run_stream, write_epoch

    raw = read_table(spark, sf001, "topic_records")
    folder = f"{tmp_dir}/topic_records.parquet"
    raw.repartition(3).write.parquet(folder)
    for source in (folder, f"{sf001}/topic_records.parquet"):
        out = f"{tmp_dir}/out-{abs(hash(source))}"
        run_stream(stream_archive(spark, source), lambda b, e: write_epoch(b, out, e), f"{out}-ckpt", available_now=True)
        assert spark.read.parquet(out).count() == raw.count()


def test_split_reader_matches_whole_file_reader(spark, tmp_dir):
    import random

    from tidemark.sources.text import read_lines_split

    # Made-up files, one large enough to span many splits, with every line
    # end, blank lines, a byte order mark and a deliberately invalid byte.
    rnd = random.Random(3)
    ends = [b"\n", b"\r\n", b"\r"]
    big = b"\xef\xbb\xbf" + b"".join(
        (b"w" * rnd.randrange(0, 60)) + (b"\xff" if i % 97 == 0 else b"") + ends[i % 3] for i in range(3000)
    )
    files = {"big.txt": big, "small.txt": b"a\r\nb", "blank.txt": b"\n\n", "empty.txt": b""}
    for name, data in files.items():
        with open(os.path.join(tmp_dir, name), "wb") as fh:
            fh.write(data)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(os.path.join(tmp_dir, "big.txt")).rdd.getNumPartitions() > 10
        split = read_lines_split(spark, tmp_dir)
        got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in split.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((n, i, line) for n, d in files.items() for i, line in enumerate(ref.lines_of(d)))
    assert got == want


def test_ledger_applies_commits_in_order(spark, tmp_dir):
    ledger = spark.createDataFrame([("t", 0, "5"), ("t", 3, "2")], OFFSET_LEDGER)
    store = LedgerStore(spark, f"{tmp_dir}/ledger", ledger)
    schema = "batch_id long, topic string, partition int, from_offset long, until_offset long"
    store.commit(spark.createDataFrame([(0, "t", 0, 5, 9), (0, "t", 1, 0, 4)], schema), run_id=1)
    store.commit(spark.createDataFrame([(1, "t", 0, 9, 12)], schema), run_id=1)
    before = {(r.topic, r.partition): r.offset for r in store.current().collect()}
    assert before == {("t", 0): 12, ("t", 1): 4, ("t", 3): 2}
    store.commit(spark.createDataFrame([(2, "t", 1, 4, 3)], schema), run_id=1)
    after = {(r.topic, r.partition): r.offset for r in store.current().collect()}
    assert after == {("t", 0): 12, ("t", 1): 3, ("t", 3): 2}


def test_merge_statement_carries_no_values():
    import re

    from tidemark.sources.ledger import merge_statement

    sql = merge_statement("kafka_offsets", "kafka_offsets_stage_7")
    assert sql.startswith("MERGE INTO kafka_offsets t USING kafka_offsets_stage_7 s")
    assert '"partition"' in sql and '"offset"' in sql
    assert not re.search(r"'|\b\d+\b", sql.replace("_7", ""))


def test_stored_copy_keeps_text_that_looks_like_numbers(spark, tmp_dir):
    from tidemark.sources.sinks import materialize

    df = spark.createDataFrame([("007", 1), ("12", 2)], "topic string, n int")
    back = materialize(df, f"{tmp_dir}/copy", partition_by=["topic"])
    assert back.dtypes == df.dtypes
    assert sorted(tuple(r) for r in back.collect()) == [("007", 1), ("12", 2)]
