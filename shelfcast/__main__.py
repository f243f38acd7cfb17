"""Run one job and store its result: `spark-submit -m shelfcast` or `python -m shelfcast`.

    python -m shelfcast <job> <tables folder> <output folder> [--format parquet|json]

The job is any function of `shelfcast.jobs` (see `--list`). Its rows are
written to the output folder, which must not exist yet; the session comes
from the submitting environment, so cluster settings apply unchanged.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shelfcast import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfcast", description="Run one shelfcast job and store its rows.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source", nargs="?", help="folder holding <table>.parquet for the six tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.source and args.output):
        parser.error("job, source and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    session = spark or SparkSession.builder.appName(f"shelfcast-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(session, args.source)
    writer = result.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
