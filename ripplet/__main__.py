"""Command line: list the jobs, or run one over a folder of tables and write
its result.

    python -m ripplet list
    python -m ripplet run tumbling_trade_totals --data /data/tables --out /data/out/windows \
        --conf spark.sql.shuffle.partitions=400
"""

from __future__ import annotations

import argparse
import sys

from ripplet.plans.catalog import JOBS


def _summary(job) -> str:
    """First sentence of a job's docstring, on one line."""
    paragraph = " ".join((job.__doc__ or "").strip().split("\n\n")[0].split())
    sentence = paragraph.split(". ")[0].rstrip(".")
    return sentence.replace("``", "")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ripplet")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder of <table>.parquet files")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    run.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE",
        help="Spark setting for the session (repeatable)",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:34s} {_summary(job)}")
        return 0

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"ripplet-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        result = JOBS[args.job](spark, args.data)
        result.write.mode("errorifexists").format(args.format).save(args.out)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
