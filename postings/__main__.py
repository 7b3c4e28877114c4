"""Run one job from the command line and write its result.

    python -m postings <module>.<job> <data_dir> <out_path> [--format parquet|json|csv] [--master local[*]]

``<module>.<job>`` names a function of ``postings.plans`` taking (spark, data_dir), for example
``pages.resolve_apply_url`` or ``hits.merge_keyword_hits``. The result is written to ``out_path``
(which must not exist yet). Under spark-submit the session comes from the submit settings and
``--master`` is ignored.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from postings.session import build_session


def resolve_job(name: str):
    """The plan function called ``<module>.<job>`` in ``postings.plans``."""
    module, _, job = name.partition(".")
    if not module or not job:
        raise ValueError(f"job must be written as <module>.<job>, got {name!r}")
    fn = getattr(importlib.import_module(f"postings.plans.{module}"), job, None)
    if fn is None or job.startswith("_") or not callable(fn):
        raise ValueError(f"no job {job!r} in postings.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m postings", description="Run one postings job.")
    ap.add_argument("job", help="<module>.<job>, e.g. pages.resolve_apply_url")
    ap.add_argument("data_dir", help="folder holding <table>.parquet")
    ap.add_argument("out_path", help="where to write the result")
    ap.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ap.add_argument("--master", default="local[*]")
    args = ap.parse_args(argv)
    fn = resolve_job(args.job)
    active = SparkSession.getActiveSession()
    spark = active if active is not None else build_session(args.master)
    writer = fn(spark, args.data_dir).write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.out_path)


if __name__ == "__main__":
    main()
