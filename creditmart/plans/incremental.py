"""Command-line entry point: load one caller-given snapshot date into bronze.

    python -m creditmart.plans.incremental --snapshotdate 2023-03-15 --data-dir DATA --mart ROOT

The date may be any day of the month but must be exactly a real ``YYYY-MM-DD``
date; anything else fails before a Spark session is even started.  Only that
date's bronze partition is replaced; silver and gold are not built.  With
``--csv`` the ledger comes from landing files with a header instead.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from ..functions.calendar import InvalidRunDate, parse_run_date
from ..sources.landing import read_landing_csv
from ..sources.stores import Mart
from ..sources.tables import read_ledger
from .layers import bronze_ingest


def job_arguments(description: str) -> argparse.ArgumentParser:
    """Arguments that all jobs share: where the ledger comes from and where the stores are."""
    parser = argparse.ArgumentParser(description=description)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="folder holding loan_ledger.parquet")
    source.add_argument("--csv", help="folder of headered CSV files, columns in any order")
    parser.add_argument("--mart", required=True, help="root folder of the layer stores")
    return parser


def source_ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_landing_csv(spark, args.csv, columns=None) if args.csv else read_ledger(spark, args.data_dir)


def main(argv: list[str] | None = None) -> int:
    parser = job_arguments(__doc__.splitlines()[0])
    parser.add_argument("--snapshotdate", required=True, help="snapshot date, YYYY-MM-DD")
    args = parser.parse_args(argv)
    try:
        parse_run_date(args.snapshotdate)
    except InvalidRunDate as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("incremental_snapshot_ingest").getOrCreate()
    rows = bronze_ingest(spark, source_ledger(spark, args), Mart(args.mart), args.snapshotdate)
    print(f"{args.snapshotdate}: {rows.count()} rows in bronze")
    return 0


if __name__ == "__main__":
    sys.exit(main())
