"""Jobs that rewrite the log, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections import defaultdict

import pytest

from tests import brute_force as ref
from tests.oracle import rows_of
from tidemark.plans import upkeep_queries
from tidemark.sources.tables import SCHEMAS


@pytest.fixture(params=["sf0001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def log_rows(rows):
    return rows_of((r["topic"], r["partition"], r["offset"], r["key"], r["value"], r["timestamp"]) for r in rows)


def by_partition(tables):
    """Latest time of every offset, per partition."""
    found = defaultdict(dict)
    for r in ref.table(tables, "topic_records"):
        times = found[r["topic"], r["partition"]]
        times[r["offset"]] = max(times.get(r["offset"], r["timestamp"]), r["timestamp"])
    return found


@pytest.mark.parametrize("hours", [2, 0])
def test_log_retention(spark, tables, tmp_dir, hours):
    committed = defaultdict(list)
    for r in ref.table(tables, "offset_ledger"):
        text = (r["offset"] or "").strip(" ")
        if re.fullmatch("-?[0-9]+", text):
            committed[r["topic"], r["partition"]].append(int(text))
    log = by_partition(tables)
    oldest = max(t for times in log.values() for t in times.values()) - dt.timedelta(hours=hours)
    starts, expected = {}, []
    for at, times in log.items():
        needed = [o for o, t in times.items() if at not in committed or o >= min(committed[at]) or t >= oldest]
        starts[at] = min(needed, default=max(times) + 1)
        deleted = sum(o < starts[at] for o in times)
        expected.append((*at, starts[at], deleted, len(times) - deleted))
    got = upkeep_queries.log_retention_job(spark, tables, dt.timedelta(hours=hours), tmp_dir + "/out").collect()
    assert rows_of(got) == rows_of(expected)
    left = [r for r in ref.table(tables, "topic_records") if r["offset"] >= starts[r["topic"], r["partition"]]]
    assert log_rows(spark.read.parquet(tmp_dir + "/out/log").collect()) == log_rows(left)
    assert rows_of(spark.read.parquet(tmp_dir + "/out/uncommitted").collect()) == rows_of(at for at in log if at not in committed)


def test_account_erasure(spark, tables, tmp_dir):
    last = {}
    for r in ref.canonical(tables):
        if r["topic"] == "account-state" and r["key"] is not None:
            state = (r["timestamp"], r["partition"], r["offset"], r["value"] is None)
            last[r["key"]] = max(last.get(r["key"], state), state)
    gone = {k for k, state in last.items() if state[-1]}
    rows = ref.table(tables, "topic_records")
    erased, keys = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["key"] in gone:
            erased[r["topic"], r["partition"]].add(r["offset"])
            keys[r["topic"], r["partition"]].add(r["key"])
    expected = [(*at, len(times), len(erased[at]), len(keys[at])) for at, times in by_partition(tables).items()]
    got = upkeep_queries.account_erasure_job(spark, tables, out_dir=tmp_dir + "/out").collect()
    assert gone and rows_of(got) == rows_of(expected)
    left = [r | dict.fromkeys(("key", "value")) if r["offset"] in erased[r["topic"], r["partition"]] else r for r in rows]
    assert log_rows(spark.read.parquet(tmp_dir + "/out/log").collect()) == log_rows(left)


@pytest.fixture()
def many_files(spark):
    """Small results in several files, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_topic_repartition(spark, tables, tmp_dir, many_files):
    records = [r for r in ref.canonical(tables) if r["topic"] == "app-events"]
    new = defaultdict(list)
    for r in records:
        new[(r["partition"] if r["key"] is None else zlib.crc32(r["key"])) % 5].append(r)
    expected = []
    for p, rows in new.items():
        rows.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        expected += [(r["partition"], r["offset"], p, i) for i, r in enumerate(rows)]
    got = upkeep_queries.topic_repartition_job(spark, tables, partitions=5, out_dir=tmp_dir + "/out").collect()
    assert rows_of(got) == rows_of(expected)
    copied = spark.read.parquet(tmp_dir + "/out/records")
    assert log_rows(copied.collect()) == log_rows(records)
    assert len(copied.inputFiles()) > 1


@pytest.mark.parametrize("job", ["log_retention_job", "account_erasure_job", "topic_repartition_job"])
def test_empty_tables(spark, tmp_dir, job):
    for name in ("topic_records", "offset_ledger"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert getattr(upkeep_queries, job)(spark, tmp_dir).isEmpty()
