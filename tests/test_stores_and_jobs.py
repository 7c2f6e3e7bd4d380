"""Layer stores and jobs: reruns, empty dates, definitions, restarts, merges."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from creditmart.functions.calendar import InvalidRunDate, month_starts
from creditmart.plans import backfill, layers, restart
from creditmart.schemas import GOLD_COLUMNS, LEDGER_COLUMNS, SILVER_COLUMNS
from creditmart.sources.stores import Mart, read_audit, read_bronze, read_gold, read_run_log, read_silver
from ledger_rows import ledger_row, manifest, six_month_ledger
from creditmart.schemas import LEDGER_SCHEMA


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_writes_three_layers_and_audit(spark, scratch):
    mart = Mart(scratch)
    gold = layers.medallion_backfill(spark, six_month_ledger(spark), mart, "2023-01-01", "2023-12-01")
    assert gold.columns == GOLD_COLUMNS
    assert _rows(gold) == [("L1", "C1", 1, "30dpd_6mob", date(2023, 7, 1)), ("L2", " C2 ", 0, "30dpd_6mob", date(2023, 7, 1))]
    assert read_silver(spark, mart).count() == 14 and read_bronze(spark, mart).count() == 14
    audit = {(r.layer, r.snapshot_date): r.row_count for r in read_audit(spark, mart).collect()}
    assert audit[("bronze", date(2023, 7, 1))] == 2 and audit[("gold", date(2023, 12, 1))] == 0
    assert len(audit) == 36
    assert read_run_log(spark, mart).count() == 36


def test_rerun_same_date_is_repeatable_and_only_touches_it(spark, scratch):
    mart = Mart(scratch)
    ledger = six_month_ledger(spark)
    layers.medallion_backfill(spark, ledger, mart, "2023-01-01", "2023-07-01")
    before = _rows(read_silver(spark, mart))
    layers.run_layers(spark, ledger, mart, [date(2023, 7, 1)])
    assert _rows(read_silver(spark, mart)) == before
    changed = six_month_ledger(spark, over_at_6="0")
    layers.run_layers(spark, changed, mart, [date(2023, 7, 1)])
    after = _rows(read_silver(spark, mart))
    diff = set(before) ^ set(after)
    assert diff and all(r[10] == date(2023, 7, 1) for r in diff)
    assert _rows(read_gold(spark, mart))[0][2] == 0


def test_rerun_with_no_rows_clears_the_date_in_every_layer(spark, scratch):
    mart = Mart(scratch)
    ledger = six_month_ledger(spark)
    layers.medallion_backfill(spark, ledger, mart, "2023-01-01", "2023-07-01")
    gone = ledger.where(F.col("snapshot_date") != "2023-07-01")
    layers.run_layers(spark, gone, mart, [date(2023, 7, 1)])
    assert read_bronze(spark, mart, [date(2023, 7, 1)]).count() == 0
    assert read_silver(spark, mart, [date(2023, 7, 1)]).count() == 0
    assert read_gold(spark, mart).count() == 0
    assert read_silver(spark, mart).count() == 12


def test_empty_gold_is_readable(spark, scratch):
    mart = Mart(scratch)
    gold = layers.medallion_backfill(spark, six_month_ledger(spark), mart, "2023-01-01", "2023-06-01")
    assert gold.count() == 0 and gold.columns == GOLD_COLUMNS
    assert read_silver(spark, Mart(scratch + "/nothing")).columns == SILVER_COLUMNS


def test_definitions_coexist(spark, scratch):
    mart = Mart(scratch)
    ledger = six_month_ledger(spark)
    layers.run_layers(spark, ledger, mart, month_starts("2023-01-01", "2023-07-01"), 30, 6)
    layers.run_layers(spark, ledger, mart, month_starts("2023-01-01", "2023-07-01"), 60, 4, layers=["gold_label_store"])
    defs = {r.label_def for r in read_gold(spark, mart).collect()}
    assert defs == {"30dpd_6mob", "60dpd_4mob"}


def test_mid_month_dates(spark, scratch):
    mart = Mart(scratch)
    ledger = six_month_ledger(spark)
    layers.medallion_backfill(spark, ledger, mart, "2023-01-01", "2023-07-01")
    assert read_bronze(spark, mart).where(F.col("loan_id") == "L3").count() == 0
    rows = layers.bronze_ingest(spark, ledger, mart, "2023-03-15")
    assert [r.loan_id for r in rows.collect()] == ["L3"]
    with pytest.raises(InvalidRunDate):
        layers.bronze_ingest(spark, ledger, mart, "2023-3-15")


def test_backfill_equals_date_by_date(spark, scratch):
    ledger = six_month_ledger(spark)
    whole = layers.medallion_backfill(spark, ledger, Mart(scratch + "/a"), "2023-01-01", "2023-07-01")
    one = Mart(scratch + "/b")
    for d in month_starts("2023-01-01", "2023-07-01"):
        text = d.isoformat()
        layers.bronze_ingest(spark, ledger, one, text)
        layers.silver_loan_daily(spark, one, text)
        layers.gold_label_store(spark, one, text)
    assert _rows(whole) == _rows(read_gold(spark, one))
    assert _rows(read_silver(spark, Mart(scratch + "/a"))) == _rows(read_silver(spark, one))


def test_restart_reruns_only_pending_dates(spark, scratch):
    mart = Mart(scratch)
    ledger = six_month_ledger(spark)
    dates = month_starts("2023-01-01", "2023-07-01")
    layers.run_layers(spark, ledger, mart, dates[:-1], log_runs=True)
    plan = restart.pending_dates(restart.backfill_restart_plan(read_run_log(spark, mart), "2023-01-01", "2023-07-01"))
    assert plan == {j: [date(2023, 7, 1)] for j in layers.LAYER_JOBS}
    gold = restart.backfill_restart(spark, ledger, mart, "2023-01-01", "2023-07-01")
    assert gold.count() == 2
    logged = read_run_log(spark, mart).count()
    restart.backfill_restart(spark, ledger, mart, "2023-01-01", "2023-07-01")
    assert read_run_log(spark, mart).count() == logged


def test_values_are_typed_before_versions_are_sorted(spark, monkeypatch):
    from creditmart.operators import versions

    sorted_rows, latest = [], versions._latest_received
    monkeypatch.setattr(versions, "_latest_received", lambda rows, files: sorted_rows.append(rows) or latest(rows, files))
    files = manifest(spark, [(b, date(2023, 7, 1), datetime(2023, 7, 1 + b)) for b in (1, 2)])
    ledger = spark.createDataFrame([ledger_row("L1", "2023-07-01", 6, batch=b) for b in (1, 2)], LEDGER_SCHEMA)
    assert [(r.batch_id, r.mob) for r in versions.current_panel(ledger, files).collect()] == [(2, 6)]
    assert {sorted_rows[0].schema[c].dataType.typeName() for c in ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")} == {"float"}


def test_backfill_command_reads_csv_of_eleven_columns(spark, scratch, capsys):
    names = [c for c in LEDGER_COLUMNS[::-1] if c not in ("collection_note", "batch_id")]
    assert len(names) == 11
    landing = six_month_ledger(spark).select(names)
    landing.write.option("header", True).csv(f"{scratch}/landing")
    arguments = ["--csv", f"{scratch}/landing", "--mart", f"{scratch}/mart", "--end", "2023-12-01"]
    assert backfill.main([*arguments, "--start", "2023-01-01"]) == 0
    assert "12 months: 2 labels" in capsys.readouterr().out
    assert backfill.main([*arguments, "--start", "2023-1-1"]) == 2


def test_heavily_copied_snapshot_collapses_before_the_shuffle(spark):
    from creditmart.operators.versions import latest_version

    # A third of the rows are copies of one loan snapshot, delivered in many files.
    hot = [ledger_row("HOT", "2023-07-01", 6, over="100", batch=b % 50) for b in range(300)]
    rest = [ledger_row(f"L{i}", "2023-07-01", 6, batch=1) for i in range(600)]
    files = manifest(spark, [(b, date(2023, 7, 1), datetime(2023, 7, 2, 0, b)) for b in range(50)])
    ledger = spark.createDataFrame(hot + rest, LEDGER_SCHEMA).repartition(8)
    latest = latest_version(ledger, files)
    rows = {r.loan_id: r for r in latest.collect()}
    assert len(rows) == 601 and rows["HOT"].batch_id == 49
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
