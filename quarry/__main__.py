"""Command line: ``python -m quarry run NAME --tables DIR [--out DIR] [--show N]`` or ``python -m quarry list``."""

from __future__ import annotations

import argparse
import sys

from quarry.catalog import JOBS
from quarry.session import get_spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    spark = get_spark(args.master)
    df = JOBS[args.name](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
