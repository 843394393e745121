"""Command line: ``python -m tallyhawk list`` or ``python -m tallyhawk run JOB BASE_DIR``.

``run`` evaluates at ``--as-of`` (epoch ms; default: now, read once), writes
the job's result to ``--out`` as Parquet when given, and prints ``--show``
rows.  Spark settings (master, ``spark.checkpoint.dir``, ...) come from the
usual ``spark-submit`` options or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import inspect
import inspect
import sys

from tallyhawk import jobs
from tallyhawk.session import build_session
from tallyhawk.settings import resolve_as_of, set_default_as_of


def job_table() -> dict:
    """Every public job of :mod:`tallyhawk.jobs`."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyhawk")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet for each source table")
    run.add_argument("--as-of", type=int, help="evaluation time in epoch milliseconds")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--master", default=None,
                     help="Spark master, e.g. local[8] (default: as spark-submit sets it)")
    run.add_argument("--out-dir", help="folder of a job that writes its own outputs; give the same one to resume or replace")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    table = job_table()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, **conf)
    set_default_as_of(resolve_as_of(spark, args.as_of))
    options = {}
    if args.out_dir:
        if "out_dir" not in inspect.signature(table[args.job]).parameters:
            parser.error(f"job {args.job!r} has no output folder of its own; use --out")
        options["out_dir"] = args.out_dir
    result = table[args.job](spark, args.base_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
