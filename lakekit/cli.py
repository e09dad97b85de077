"""Command line: run one batch job over a lake root and write or show its result.

    python -m lakekit list
    python -m lakekit run sales_by_region --root s3a://lake/tables --out s3a://lake/reports/sales_by_region
    python -m lakekit run top_k --root /lake/tables --show 10

A job whose quality gate fails prints its report and exits with status 1, so a scheduler sees it.
With ``spark-submit``, pass this file and the same arguments; the session comes from the
submitting environment (master, executors, ``spark.checkpoint.dir``, warehouse settings).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from lakekit.plans import cdc_jobs, io_jobs, log_jobs, shop_jobs


def jobs() -> dict[str, Callable]:
    """Every batch job taking ``(spark, root)``, by name."""
    found = {}
    for module in (shop_jobs, log_jobs, cdc_jobs, io_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakekit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result here (replacing it)")
    run.add_argument("--format", default="parquet", help="output format for --out")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see 'lakekit list'")
    if not args.out and not args.show:
        parser.error("give --out or --show")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lakekit-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.job in cdc_jobs.GATED:
        failed = result.where("not passed").count()
        result.show(1000, truncate=False)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return int(args.job in cdc_jobs.GATED and failed > 0)


if __name__ == "__main__":
    sys.exit(main())
