"""Run one job over a folder of tables and write its result as Parquet.

    python -m gapwatch detection.flagged_ips /data/weblog /data/out/flags
    python -m gapwatch consumer.batch_log_gap_flags /data/weblog /data/out/flags --master local[8]

A job is named ``<module>.<function>`` from ``gapwatch.plans`` or
``gapwatch.streaming``; it receives the session and the tables folder.
"""

from __future__ import annotations

import argparse
import importlib

from gapwatch.session import build_session

PACKAGES = ("gapwatch.plans", "gapwatch.streaming")


def resolve(job: str):
    """The job function named ``module.function`` in the plans or streaming package."""
    module_name, _, function_name = job.partition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, function_name):
            return getattr(module, function_name)
    raise SystemExit(f"unknown job {job!r}; expected <module>.<function> of {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gapwatch", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function, for example detection.flagged_ips")
    parser.add_argument("tables", help="folder holding one <name>.parquet per table")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--state", default=None, help="name under which a detector or stream keeps its state between runs")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"gapwatch {args.job}", master=args.master)
    kept = {"state_name": args.state} if args.state else {}
    job(spark, args.tables, **kept).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
