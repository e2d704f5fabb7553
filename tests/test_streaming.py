"""Real micro-batch runs over file sources: per-batch reset, resume, replay,
failure inside a batch, and the streaming jobs against their batch forms."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import brute_force as ref
from tidemark.operators.messages import complete_messages
from tidemark.plans import record_queries as rq
from tidemark.plans import socket_queries, stream_queries
from tidemark.sources.records import stream_archive
from tidemark.sources.tables import OFFSET_LEDGER, SOCKET_LINES
from tidemark.sources.text import stream_lines_files
from tidemark.streaming import jobs
from tidemark.streaming.ledger_job import LedgerJob
from tidemark.streaming.runner import StreamFailed, replay_stream, run_stream

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def _stage_lines(folder, batch_no, lines, second):
    os.makedirs(folder, exist_ok=True)
    rows = {
        "line_id": [batch_no * 100 + i for i in range(len(lines))],
        "source": ["host:1"] * len(lines),
        "received_at": [T0 + dt.timedelta(seconds=second)] * len(lines),
        "line": lines,
    }
    schema = pa.schema([("line_id", pa.int64()), ("source", pa.string()), ("received_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
    path = os.path.join(folder, f"batch-{batch_no:03d}.parquet")
    pq.write_table(pa.table(rows, schema=schema), path)
    stamp = time.time() + batch_no
    os.utime(path, (stamp, stamp))


def _counts(spark, out):
    return {(r.batch_start.second, r.word): r.n for r in jobs.read_socket_word_counts(spark, out).collect()}


def test_socket_counts_reset_per_batch_and_resume(spark, tmp_dir):
    inbox = f"{tmp_dir}/inbox"
    _stage_lines(inbox, 0, ["a b a"], 0)
    _stage_lines(inbox, 1, ["a c"], 1)
    out, ckpt = f"{tmp_dir}/counts", f"{tmp_dir}/ckpt"

    def run():
        stream = stream_lines_files(spark, inbox, max_files_per_trigger=1)
        run_stream(stream, jobs.socket_word_count_outputs(out, preview_rows=0), ckpt, available_now=True)

    run()
    assert _counts(spark, out) == {(0, "a"): 2, (0, "b"): 1, (1, "a"): 1, (1, "c"): 1}
    epochs_before = sorted(os.listdir(out))
    run()
    assert sorted(os.listdir(out)) == epochs_before
    _stage_lines(inbox, 2, ["b"], 2)
    run()
    assert _counts(spark, out)[(2, "b")] == 1
    assert len([d for d in os.listdir(out) if d.startswith("epoch=")]) == 3

    replay_out = f"{tmp_dir}/replay"
    stream = stream_lines_files(spark, inbox, max_files_per_trigger=1)
    replay_stream(stream, jobs.socket_word_count_outputs(replay_out, preview_rows=0), f"{tmp_dir}/ckpts", 2, available_now=True)
    assert _counts(spark, replay_out) == _counts(spark, out)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_socket_word_count_job_matches_batch_counts(spark, request, tables):
    tables = request.getfixturevalue(tables)
    streamed = stream_queries.socket_word_count_job(spark, tables)
    batch = socket_queries.batch_word_counts(spark, tables)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _stage_records(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("key", pa.binary()), ("value", pa.binary()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    cols = list(zip(*rows))
    data = {
        "topic": list(cols[0]), "partition": list(cols[1]), "offset": list(cols[2]), "key": list(cols[3]),
        "value": list(cols[4]), "timestamp": [T0 + dt.timedelta(seconds=s) for s in cols[5]], "timestampType": [1] * len(rows),
    }
    path = os.path.join(folder, name)
    pq.write_table(pa.table(data, schema=schema), path)
    return path


def test_ledger_job_failure_inside_a_batch_then_resume(spark, tmp_dir):
    inbox = f"{tmp_dir}/log"
    # Made-up records in two files, one micro-batch each.
    _stage_records(inbox, "a.parquet", [("t", 0, 0, b"k", b"a b", 0), ("t", 0, 1, b"k", b"a", 1), ("t", 1, 5, None, None, 2)])
    os.utime(f"{inbox}/a.parquet", (time.time() - 10, time.time() - 10))
    _stage_records(inbox, "b.parquet", [("t", 0, 2, b"k", b"b", 6), ("t", 0, 4, b"k", b"c c", 7), ("t", 0, 1, b"k", b"a", 1)])
    ledger = spark.createDataFrame([("t", 0, "1"), ("t", 9, " 4"), ("t", 8, "x")], OFFSET_LEDGER)
    root = f"{tmp_dir}/job"

    def stream():
        return stream_archive(spark, inbox, max_files_per_trigger=1)

    failing = LedgerJob(spark, root, ledger, fail_before_ledger=lambda e: e == 1)
    assert failing.report_rejects() == 1
    try:
        failing.run(stream())
        raise AssertionError("the injected failure did not stop the stream")
    except StreamFailed:
        pass
    assert sorted(r.epoch for r in failing.store.own_commits(with_epoch=True).collect()) == [0, 0]
    resumed = LedgerJob(spark, root, ledger)
    resumed.run(stream())
    final = sorted(tuple(r) for r in resumed.final_ledger().collect())
    assert final == [("t", 0, 5), ("t", 1, 6), ("t", 8, None), ("t", 9, 4)]
    counts = {(r.batch_id, r.word): r.n for r in resumed.word_counts().collect()}
    assert counts == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 1, (1, "c"): 2}
    epochs = sorted(r.epoch for r in resumed.store.own_commits(with_epoch=True).collect())
    assert epochs == [0, 0, 1]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_ledger_jobs_on_tables(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    ranges = rq.canonical_records(rq._raw(spark, sf001))
    ends = {(r.topic, r.partition): r.end for r in ranges.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end")).collect()}
    job = {(r.topic, r.partition): r.offset for r in stream_queries.offset_ledger_job(spark, sf001).collect()}
    for k, v in ends.items():
        assert job[k] == v
    replay = stream_queries.offset_ledger_replay_job(spark, sf001).collect()
    top_run = max(r["run_id"] for r in ref.table(sf001, "commit_log"))
    assert {r.run_id for r in replay} == {top_run + 1}
    assert {(r.topic, r.partition): r.offset for r in replay} == ends
    streamed = stream_queries.ledger_batch_word_counts(spark, sf001)
    batch = rq.batch_word_counts(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_stream_records_and_tail(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    want = sorted(
        (r["topic"], r["partition"], r["offset"], ref.decode(r["key"]), ref.decode(r["value"]), ref.naive(r["timestamp"]))
        for r in ref.canonical(sf001)
        if r["topic"] in ("app-events", "account-state")
    )
    got = sorted(tuple(r) for r in stream_queries.stream_records(spark, sf001, topics=["app-events", "account-state"]).collect())
    assert got == want
    start = dt.datetime(2026, 3, 2, 3, tzinfo=dt.timezone.utc)
    tail = sorted(tuple(r) for r in stream_queries.topic_tail_job(spark, sf001).collect())
    want_tail = sorted(
        (r["topic"], r["partition"], r["offset"], ref.decode(r["key"]), ref.decode(r["value"]), f"{r['topic']}--{r['offset']}--{r['offset']}")
        for r in ref.canonical(sf001)
        if ref._utc(r["timestamp"]) >= start
    )
    assert tail == want_tail


def test_compact_topic_matches_latest_state(spark, odd_dir):
    best = {}
    for r in ref.canonical(odd_dir):
        if r["topic"] != "account-state" or r["key"] is None:
            continue
        k = ref.decode(r["key"])
        order = (ref._utc(r["timestamp"]), r["partition"], r["offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, ref.decode(r["value"]))
    want = sorted((k, v, ref.naive(o[0]), o[1], o[2]) for k, (o, v) in best.items() if v is not None)
    got = sorted(tuple(r) for r in stream_queries.compact_topic(spark, odd_dir).collect())
    assert got == want


def test_reassembly_stream_matches_batch(spark, odd_dir):
    streamed = stream_queries.reassemble_complete_messages(spark, odd_dir)
    batch = complete_messages(spark.read.parquet(f"{odd_dir}/message_chunks.parquet"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_socket_schema_is_explicit():
    assert [f.name for f in SOCKET_LINES.fields] == ["line_id", "source", "received_at", "line"]


def _stage_chunks(folder, name, rows, age):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("message_id", pa.int64()), ("chunk_no", pa.int32()), ("chunk_count", pa.int32()), ("sent_at", pa.timestamp("us", tz="UTC")), ("chunk", pa.string())])
    cols = list(zip(*rows))
    data = {
        "message_id": list(cols[0]), "chunk_no": list(cols[1]), "chunk_count": list(cols[2]),
        "sent_at": [T0 + dt.timedelta(seconds=s) for s in cols[3]], "chunk": list(cols[4]),
    }
    path = os.path.join(folder, name)
    pq.write_table(pa.table(data, schema=schema), path)
    stamp = time.time() - age
    os.utime(path, (stamp, stamp))


def test_reassembly_keeps_partial_messages_across_batches(spark, tmp_dir):
    inbox = f"{tmp_dir}/message_chunks.parquet"
    # Made-up messages: 1 completes in the second batch, 2 never completes,
    # 3 completes in the first batch and is re-sent in the third, 4 completes
    # 31 hours after its first chunk, following a restart.
    _stage_chunks(inbox, "a.parquet", [(1, 0, 3, 0, "he"), (1, 2, 3, 1, "lo"), (2, 0, 2, 1, "x"), (3, 0, 1, 2, "solo"), (4, 0, 2, 3, "so ")], 30)
    _stage_chunks(inbox, "b.parquet", [(1, 1, 3, 5, "l"), (1, 1, 3, 6, "L")], 20)
    _stage_chunks(inbox, "c.parquet", [(3, 0, 1, 9, "solo")], 10)

    def run():
        done = stream_queries.reassemble_complete_messages(spark, tmp_dir, root=f"{tmp_dir}/job", batch_files=1)
        return sorted((r.message_id, r.text, (r.completed_at - T0.replace(tzinfo=None)).total_seconds()) for r in done.collect())

    assert run() == [(1, "hello", 5), (3, "solo", 2)]
    _stage_chunks(inbox, "d.parquet", [(4, 1, 2, 31 * 3600, "late")], 0)
    assert run() == [(1, "hello", 5), (3, "solo", 2), (4, "so late", 31 * 3600)]


def test_head_preview_prints_each_batch(spark, tmp_dir, capsys):
    inbox = f"{tmp_dir}/log"
    # Made-up records: batch 0 has 12 records, batch 1 has 2.
    rows = [("t", 0, i, b"k", f"v{i}".encode(), 0) for i in range(12)] + [("t", 1, 50, None, b"late", 6), ("t", 1, 51, b"k", None, 7)]
    _stage_records(inbox, "a.parquet", rows)
    out = f"{tmp_dir}/head"
    run_stream(stream_archive(spark, inbox), jobs.head_preview_outputs(10, out), f"{tmp_dir}/ckpt", available_now=True)
    printed = capsys.readouterr().out
    assert "batch 0" in printed and "batch 1" in printed and "late" in printed
    heads = spark.read.parquet(out)
    assert {r.batch_id: r["count"] for r in heads.groupBy("batch_id").count().collect()} == {0: 10, 1: 2}


def test_landing_streams_survive_restarts(spark, sf001, tmp_dir):
    first = sorted(tuple(r) for r in stream_queries.stream_lines(spark, sf001, root=f"{tmp_dir}/lines").collect())
    again = sorted(tuple(r) for r in stream_queries.stream_lines(spark, sf001, root=f"{tmp_dir}/lines").collect())
    assert first == again
    assert len(first) == len({r[0] for r in first})
    counts = sorted(tuple(r) for r in stream_queries.socket_word_count_job(spark, sf001, root=f"{tmp_dir}/wc").collect())
    assert sorted(tuple(r) for r in stream_queries.socket_word_count_job(spark, sf001, root=f"{tmp_dir}/wc").collect()) == counts


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_snapshot_after_the_end_equals_the_compacted_topic(spark, request, tables):
    from tidemark.plans import state_queries

    tables = request.getfixturevalue(tables)
    late = state_queries.table_snapshot_as_of(spark, tables, at="2030-01-01T00:00:00Z")
    compacted = stream_queries.compact_topic(spark, tables)
    assert sorted(r.key for r in late.collect()) == sorted(r.key for r in compacted.collect())
    joined = late.join(compacted, "key").where((late.value != compacted.value) | (late.updated_at != compacted.updated_at))
    assert joined.count() == 0


def test_replay_keeps_earlier_runs_readable(spark, sf001, tmp_dir):
    from tidemark.sources.ledger import LedgerStore
    from tidemark.sources.tables import read_table

    stream_queries.offset_ledger_replay_job(spark, sf001, root=f"{tmp_dir}/replay")
    commits = read_table(spark, sf001, "commit_log")
    store = LedgerStore(spark, f"{tmp_dir}/replay/ledger", read_table(spark, sf001, "offset_ledger"), commits)
    runs = {r.run_id for r in store.history().select("run_id").distinct().collect()}
    old = {r.run_id for r in commits.select("run_id").distinct().collect()}
    assert runs == old | {max(old) + 1}


def _cut(spark, tables_dir, table, out, files, key):
    """The rows of a table in several files in no order, some of them in two files."""
    rows = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    rows = rows.withColumn("_file", F.pmod(F.xxhash64(*key), F.lit(files)))
    again = rows.where(F.pmod(F.xxhash64(*key, F.lit(1)), F.lit(5)) == 0).withColumn("_file", (F.col("_file") + 1) % files)
    both = rows.unionByName(again)
    os.makedirs(f"{out}/{table}.parquet")
    for i in range(files):
        part = both.where(F.col("_file") == i).drop("_file").toArrow()
        path = f"{out}/{table}.parquet/{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))


@pytest.mark.parametrize(
    "query, table, key",
    [
        ("stream_lines", "socket_lines", ["line_id"]),
        ("socket_word_count_job", "socket_lines", ["line_id"]),
        ("stream_records", "topic_records", ["offset", "partition"]),
        ("topic_tail_job", "topic_records", ["offset", "partition"]),
        ("resume_from_ledger", "topic_records", ["offset", "partition"]),
        ("ledger_batch_word_counts", "topic_records", ["offset", "partition"]),
        ("offset_ledger_job", "topic_records", ["offset", "partition"]),
        ("offset_ledger_resume_job", "topic_records", ["offset", "partition"]),
        ("compact_topic", "topic_records", ["offset", "partition"]),
        ("reassemble_complete_messages", "message_chunks", ["message_id", "chunk_no"]),
        ("account_sessions_job", "topic_records", ["offset", "partition"]),
        ("error_rate_job", "topic_records", ["offset", "partition"]),
        ("trending_words_job", "socket_lines", ["line_id"]),
    ],
)
def test_rows_do_not_depend_on_the_cut_into_batches(spark, sf0001, tmp_dir, query, table, key):
    run = getattr(stream_queries, query)
    whole = sorted(map(repr, run(spark, sf0001).collect()))
    cut = f"{tmp_dir}/cut"
    _cut(spark, sf0001, table, cut, 3, key)
    for other in ("offset_ledger",):
        os.symlink(f"{sf0001}/{other}.parquet", f"{cut}/{other}.parquet")
    last = f"{cut}/{table}.parquet/2.parquet"
    os.rename(last, f"{tmp_dir}/later")
    root = f"{tmp_dir}/job"
    run(spark, cut, root=root, batch_files=1).collect()
    os.rename(f"{tmp_dir}/later", last)
    assert sorted(map(repr, run(spark, cut, root=root, batch_files=1).collect())) == whole
    assert len(os.listdir(f"{root}/checkpoint/commits")) >= 6  # three batches and their checksums


def test_conflicting_repeat_in_a_later_batch_gives_one_record(spark, tmp_dir):
    inbox = f"{tmp_dir}/topic_records.parquet"
    # Made-up records: offset 10 comes again with a smaller value, offsets 5 and 6 come late.
    _stage_records(inbox, "a.parquet", [("t", 0, 10, b"k", b"b", 1), ("t", 0, 12, b"k", b"c", 2)])
    os.utime(f"{inbox}/a.parquet", (time.time() - 10, time.time() - 10))
    _stage_records(inbox, "b.parquet", [("t", 0, 10, b"k", b"a", 1), ("t", 0, 5, b"k", b"d", 0), ("t", 0, 6, b"k", b"e", 0)])
    spark.createDataFrame([("t", 3, "12\n")], OFFSET_LEDGER).write.parquet(f"{tmp_dir}/offset_ledger.parquet")
    got = stream_queries.stream_records(spark, tmp_dir, batch_files=1)
    assert sorted((r.offset, r.value) for r in got.collect()) == [(5, "d"), (6, "e"), (10, "a"), (12, "c")]
    words = stream_queries.ledger_batch_word_counts(spark, tmp_dir, batch_files=1)
    assert sorted((r.word, r.n) for r in words.collect()) == [("a", 1), ("c", 1), ("d", 1), ("e", 1)]
    ledger = stream_queries.offset_ledger_job(spark, tmp_dir, batch_files=1)
    assert sorted((r.partition, r.offset) for r in ledger.collect()) == [(0, 13), (3, None)]


def test_records_are_counted_once_across_crashes(spark, sf0001, tmp_dir):
    cut, root = f"{tmp_dir}/cut", f"{tmp_dir}/job"
    _cut(spark, sf0001, "topic_records", cut, 3, ["offset", "partition"])
    os.symlink(f"{sf0001}/offset_ledger.parquet", f"{cut}/offset_ledger.parquet")
    ledger = spark.read.parquet(f"{cut}/offset_ledger.parquet")
    for crash in ({"fail_before_ledger": lambda e: e == 0}, {"fail_after_ledger": lambda e: e == 1}, {"fail_before_ledger": lambda e: e == 2}):
        with pytest.raises(StreamFailed):
            LedgerJob(spark, root, ledger, **crash).run(stream_archive(spark, f"{cut}/topic_records.parquet", max_files_per_trigger=1))
    report = stream_queries.exactly_once_outputs(spark, cut, root=root, batch_files=1).collect()
    assert report and all(r.consistent and r.ledger_ok for r in report)
