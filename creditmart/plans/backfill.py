"""Command-line entry point: bronze, silver and gold for all month starts of a range.

    python -m creditmart.plans.backfill --start 2023-01-01 --end 2024-12-01 --csv LANDING --mart ROOT

``--data-dir`` reads the ledger from Parquet instead.  Running a range again
gives the same tables.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from ..functions.calendar import InvalidRunDate, month_starts
from ..sources.stores import Mart
from .incremental import job_arguments, source_ledger
from .layers import medallion_backfill


def main(argv: list[str] | None = None) -> int:
    parser = job_arguments(__doc__.splitlines()[0])
    parser.add_argument("--start", required=True, help="first month, YYYY-MM-DD")
    parser.add_argument("--end", required=True, help="last month, YYYY-MM-DD")
    parser.add_argument("--dpd", type=int, default=30, help="days past due that make a label bad")
    parser.add_argument("--mob", type=int, default=6, help="months on book at which a loan is labelled")
    args = parser.parse_args(argv)
    try:
        dates = month_starts(args.start, args.end)
    except InvalidRunDate as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("medallion_backfill").getOrCreate()
    labels = medallion_backfill(spark, source_ledger(spark, args), Mart(args.mart), args.start, args.end, args.dpd, args.mob)
    print(f"{len(dates)} months: {labels.count()} labels")
    return 0


if __name__ == "__main__":
    sys.exit(main())
