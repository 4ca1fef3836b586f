"""Command-line runner: ``python -m hazardlake <job> <tables_dir> <output>``.

Runs one job over a folder of ``<table>.parquet`` tables and writes its
result as Parquet (``--format json`` for JSON lines). ``python -m hazardlake
--list`` prints the jobs. ``python -m hazardlake live`` keeps the strict
hazard job running on its topics (``live --help``). On a cluster, submit it with ``spark-submit``;
jobs that write files put them under ``spark.checkpoint.dir``, which then
has to name shared storage.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazardlake.plans import feeds, fires, lenient, reviews, storage, strict
from hazardlake.session import build_session
from hazardlake.streaming import document_store, live
from hazardlake.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job runnable from the command line, by name."""
    table: dict[str, Job] = {}
    for module in (lenient, strict, fires, feeds, storage, reviews, streams, live, document_store):
        for name in getattr(module, "JOBS", ()):
            table[name] = getattr(module, name)
    return table


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return live.main(argv[1:])
    parser = argparse.ArgumentParser(prog="hazardlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; unset on a cluster")
    parser.add_argument("--rocksdb-state", action="store_true", help="keep streaming state in RocksDB")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"hazardlake-{args.job}", master=args.master,
                          rocksdb_state=args.rocksdb_state)
    result = table[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
