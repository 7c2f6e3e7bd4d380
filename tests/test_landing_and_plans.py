"""Header-bound landing CSV, bronze CSV round trip, and physical plan shape."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from creditmart.plans import layers, runs
from creditmart.schemas import LEDGER_SCHEMA
from creditmart.sources.stores import Mart, read_bronze, read_silver
from ledger_rows import ledger_row

# Made-up notes for the test: quotes, commas, line breaks, tabs, emoji, padding.
ODD_NOTES = ['said "later", maybe', "line one\nline two", "\ttabbed ", "ok ✔ 中", "", None, "  "]


def _odd_ledger(spark):
    rows = [ledger_row(f"L{i}", "2023-07-01", 6, customer=" 007 ", note=n, batch=i % 2 + 1) for i, n in enumerate(ODD_NOTES)]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_bronze_csv_round_trip_keeps_text(spark, scratch):
    mart = Mart(scratch)
    ledger = _odd_ledger(spark)
    layers.write_bronze(spark, ledger, mart, [date(2023, 7, 1)])
    back = read_bronze(spark, mart)
    want = ledger.withColumn("snapshot_date", F.to_date("snapshot_date"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_snapshot_reads_prune_partitions(spark, scratch):
    mart = Mart(scratch)
    layers.run_layers(spark, _odd_ledger(spark), mart, [date(2023, 7, 1)])
    plan = read_silver(spark, mart, [date(2023, 7, 1)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan


def test_panel_reports_stay_in_the_jvm(spark, small_dir):
    for job in (runs.portfolio_monthly_summary, runs.delinquency_streaks, runs.enforce_schema, runs.float_overcount_check):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
