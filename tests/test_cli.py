"""The command-line runner finds queries by name and writes results."""

from __future__ import annotations

import pytest

from tidemark.__main__ import find_query, main
from tidemark.plans import record_queries


def test_find_query_by_name():
    assert find_query("partition_skew") is record_queries.partition_skew
    with pytest.raises(SystemExit):
        find_query("canonical_records")
    with pytest.raises(SystemExit):
        find_query("no_such_query")


def test_main_writes_a_result(spark, sf001, tmp_dir):
    main(["partition_skew", sf001, "--out", f"{tmp_dir}/out"])
    written = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/out").collect())
    assert written == sorted(tuple(r) for r in record_queries.partition_skew(spark, sf001).collect())
