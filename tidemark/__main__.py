"""Run one named query over a folder of tables.

    python -m tidemark QUERY TABLES_DIR [--rows N] [--out PATH] [--master URL]

Prints the first rows, or writes the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = [
    "tidemark.plans.text_queries",
    "tidemark.plans.socket_queries",
    "tidemark.plans.record_queries",
    "tidemark.plans.ledger_queries",
    "tidemark.plans.message_queries",
    "tidemark.plans.state_queries",
    "tidemark.plans.stream_queries",
]


def find_query(name: str):
    """The query function ``name`` from the plan modules."""
    for mod in PLAN_MODULES:
        m = importlib.import_module(mod)
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == mod and not name.startswith("_"):
            return fn
    raise SystemExit(f"no query named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one named query over a folder of tables.")
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tidemark {args.query}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = find_query(args.query)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
