"""Command line: list the jobs, or run one over a warehouse folder.

    python -m martguard list
    python -m martguard run orphan_products /data/warehouse --show 20
    python -m martguard run class_month_sales /data/warehouse --out /data/reports/class_month_sales
"""

from __future__ import annotations

import argparse
import sys

from martguard.plans import jobs
from martguard.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martguard")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of <table>.parquet")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="write the full result as Parquet to this path")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: set by the launcher")
    run.add_argument("--partitions", type=int, default=200, help="shuffle partitions before AQE coalescing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m martguard list'", file=sys.stderr)
        return 2
    spark = build_session(args.master, args.partitions)
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
