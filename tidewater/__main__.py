"""Command line: run a refresh of the layered flow, or one job over a folder of source tables.

    python -m tidewater refresh --txn-landing L1 --cust-landing L2 --lake ROOT [--lenient] [--csv]
    python -m tidewater job NAME --source-dir DIR --output PATH
    python -m tidewater jobs
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidewater.plans import jobs
from tidewater.plans.refresh import CsvLanding, refresh
from tidewater.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "source_dir"] and not name.startswith("_"):
            names.append(name)
    return sorted(n for n in names if n not in ("flow", "read_source", "read_source_spread", "source_table"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="bring every table of the flow up to date")
    r.add_argument("--txn-landing", required=True)
    r.add_argument("--cust-landing", required=True)
    r.add_argument("--lake", required=True)
    r.add_argument("--lenient", action="store_true")
    r.add_argument("--csv", action="store_true", help="landing folders hold CSV files")
    r.add_argument("--max-files-per-trigger", type=int)
    j = sub.add_parser("job", help="run one job and store its result as Parquet")
    j.add_argument("name", choices=job_names())
    j.add_argument("--source-dir", required=True)
    j.add_argument("--output", required=True)
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "refresh":
        result = refresh(spark, args.txn_landing, args.cust_landing, args.lake, strict=not args.lenient,
                         max_files_per_trigger=args.max_files_per_trigger,
                         csv=CsvLanding() if args.csv else None)
        print({"rows_read": result.rows_read, "constraints": result.constraint_counts})
        return 0
    getattr(jobs, args.name)(spark, args.source_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
