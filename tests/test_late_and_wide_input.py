"""Wide landing files, late manifests, unreadable amounts: small rows worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from creditmart.functions.delinquency import days_past_due, first_missed_date
from creditmart.plans import runs
from creditmart.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA

BATCHES = "batch_id long, received_at timestamp"


def ledger_row(batch: int, overdue: str = "0", **other) -> tuple:
    row = {
        "loan_id": "LN000000001", "Customer_ID": "CU1", "loan_start_date": "2023-01-01", "tenure": "10", "installment_num": "6", "loan_amt": "1000",
        "due_amt": "100", "paid_amt": "100", "overdue_amt": overdue, "balance": "400", "snapshot_date": "2023-07-01", "collection_note": None, "batch_id": batch,
    } | other
    return tuple(row[c] for c in LEDGER_COLUMNS)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_impossible_first_missed_date_is_null_and_other_rows_survive(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(date(2023, 7, 1), 100_000_000), (date(2023, 7, 1), 1)], "snapshot_date date, installments_missed int")
        rows = rows.withColumn("first_missed_date", first_missed_date()).withColumn("overdue_amt", F.lit(1.0)).withColumn("dpd", days_past_due())
        assert [(r["first_missed_date"], r["dpd"]) for r in rows.collect()] == [(None, None), (date(2023, 6, 1), 30)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_label_impact_stays_in_the_backfilled_months(spark, scratch):
    # Never in arrears as delivered, a month behind once restated; the 2025 row is outside the range.
    dates = [("LN1", "2023-07-01", "2023-01-01"), ("LN2", "2025-03-01", "2024-09-01")]
    rows = [ledger_row(b, o, loan_id=loan, snapshot_date=at, loan_start_date=start) for loan, at, start in dates for b, o in ((1, "0"), (2, "100"))]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.parquet(f"{scratch}/loan_ledger.parquet")
    received = [(b, datetime(2025, 4, b, tzinfo=timezone.utc)) for b in (1, 2)]
    spark.createDataFrame(received, BATCHES).write.parquet(f"{scratch}/ledger_batches.parquet")
    assert {r["snapshot_date"] for r in runs.restatement_label_impact(spark, scratch).collect()} <= {date(2023, 7, 1)}
