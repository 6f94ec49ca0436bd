"""Run one job from the command line.

    python -m cartwheel --list
    python -m cartwheel kpi_summary /data/shop --show 5
    python -m cartwheel fact_orders /data/shop --write /lake/fact_orders --master local[8]

A job's result is shown, or written as Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartwheel import jobs
from cartwheel.session import build_session


def job_names() -> list[str]:
    """Public functions of ``cartwheel.jobs`` taking ``(spark, folder)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, show or write its result."""
    parser = argparse.ArgumentParser(prog="cartwheel", description="Run one cartwheel job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--write", metavar="PATH", help="write the result as Parquet to PATH (a new folder)")
    parser.add_argument("--root", help="folder in which a streaming or daily job keeps its tables and its place in the stream")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: as configured")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.folder:
        parser.error("job and folder are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    job = getattr(jobs, args.job)
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no folder; leave out --root")
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(f"cartwheel-{args.job}", master=args.master, **conf)
    df = job(spark, args.folder, **({"root": args.root} if args.root else {}))
    if args.write:
        df.write.mode("errorifexists").parquet(args.write)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
