"""Command line: run one load job, or resume stopped runs, with spark-submit or python -m.

    spark-submit widecell/cli.py run --definitions DIR --job market_hourly \\
        --table-root /shared/tables/user_scores --landing /data/landing/scores/ \\
        --as-of "2024-03-07 06:10:00"

``--definitions`` is a folder with the job-definition tables (``load_jobs``,
``job_families``, ``table_families``, ``region_bounds`` as Parquet).  The
landing area is read from files below ``--landing``, or from a Parquet table
of landed lines given with ``--landing-lines``.  The load time defaults to
the clock, and the run id to a new UUID.
"""

from __future__ import annotations

import argparse
import json
import sys
import uuid

from pyspark.sql import SparkSession

from widecell.plans import jobs
from widecell.plans.catalog import Catalog
from widecell.plans.store import TableStore
from widecell.sources.delimited import FileTree, LineTable
from widecell.spec import Clock


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="widecell", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one load job at one clock")
    run.add_argument("--definitions", required=True)
    run.add_argument("--job", required=True)
    run.add_argument("--table-root", required=True)
    run.add_argument("--as-of", required=True, help="UTC clock, YYYY-MM-DD HH:MM:SS")
    run.add_argument("--load-ts", type=int, help="epoch ms stamped on the cells (default: the clock)")
    run.add_argument("--run-id")
    src = run.add_mutually_exclusive_group(required=True)
    src.add_argument("--landing", help="landing root on a file system")
    src.add_argument("--landing-lines", help="Parquet table of landed lines (path, line_no, line)")
    run.add_argument("--landing-root", default="", help="root the line table's paths are relative to")
    run.add_argument("--stage-only", action="store_true", help="stage the batch without publishing it")
    resume = sub.add_parser("resume", help="publish staged runs that were never published")
    resume.add_argument("--definitions", required=True)
    resume.add_argument("--table", required=True)
    resume.add_argument("--table-root", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("widecell").getOrCreate()
    cat = Catalog(spark, args.definitions)
    if args.command == "resume":
        store = TableStore(spark, args.table_root, cat.table_spec(args.table)).with_logged_start_keys()
        result = {"published": jobs.resume_staged_runs(store)}
    else:
        job = cat.job(args.job)
        store = TableStore(spark, args.table_root, cat.table_spec(job.table_name)).with_logged_start_keys()
        if args.landing:
            source = FileTree(spark, args.landing)
        else:
            source = LineTable(spark.read.parquet(args.landing_lines), args.landing_root)
        run = jobs.run_job(
            spark, job, store, source, args.as_of,
            args.load_ts if args.load_ts is not None else Clock(args.as_of).epoch_ms,
            args.run_id or str(uuid.uuid4()),
            publish=not args.stage_only,
        )
        result = {
            "run_id": run.run_id, "load_seq": run.load_seq, "staged": run.staged_paths,
            "records": run.records, "set_aside": run.set_aside, "cells": run.cells,
        }
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
