"""Command line: ``python -m finmart <job> <source_dir> [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse
import sys

from finmart.jobs import JOBS
from finmart.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="finmart", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="also write the result as Parquet here")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"finmart-{args.job}", master=args.master)
    df = JOBS[args.job](spark, args.source_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
