"""Late, restated and changing files: small made-up ledgers with results worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from creditmart.operators import arrears, default_risk, portfolio, versions
from creditmart.plans import history, layers, published_runs
from creditmart.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, SILVER_COLUMNS
from creditmart.sources.stores import CSV_WRITE_OPTIONS, Mart, read_bronze, read_gold, read_silver
from ledger_rows import ledger_row, manifest, six_month_ledger

JULY, JUNE = date(2023, 7, 1), date(2023, 6, 1)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_only_midnight_belongs_to_a_snapshot_in_every_layer(spark, scratch):
    texts = ["2023-07-01", "2023-7-1 00:00:00", " 2023-07-01T00:00 ", "2023-07-01 13:00:00", "2023-07-01 00:00:01", "2023-07-01 24:00"]
    ledger = spark.createDataFrame([ledger_row(f"L{i}", text, 6) for i, text in enumerate(texts)], LEDGER_SCHEMA)
    mart = Mart(scratch)
    layers.run_layers(spark, ledger, mart, [JULY])
    for rows in (read_bronze(spark, mart), read_silver(spark, mart), read_gold(spark, mart)):
        assert {r["loan_id"] for r in rows.collect()} == {"L0", "L1", "L2"}


def test_new_columns_are_kept_and_older_dates_stay_readable(spark, scratch):
    ledger, mart = six_month_ledger(spark), Mart(scratch)
    layers.run_layers(spark, ledger, mart, [JUNE])
    wide = ledger.withColumn("region", F.lit(" north, \"a\" ")).withColumn("dpd", F.lit("as sent"))
    layers.run_layers(spark, wide, mart, [JULY])
    for read, standard in ((read_bronze, LEDGER_COLUMNS), (read_silver, SILVER_COLUMNS)):
        rows = read(spark, mart)
        assert rows.columns == [*standard, "region", "source_dpd"]
        assert {(r["snapshot_date"], r["region"], r["source_dpd"]) for r in rows.collect()} == {(JUNE, None, None), (JULY, ' north, "a" ', "as sent")}
    # A later file without the columns doesn't make them disappear, nor does an unknown order of columns.
    layers.run_layers(spark, ledger.drop("collection_note").select(*reversed(LEDGER_COLUMNS[:11]), "batch_id"), mart, [date(2023, 5, 1)])
    assert read_silver(spark, mart).columns[-2:] == ["region", "source_dpd"] and read_silver(spark, mart).count() == 6
    assert {r["dpd"] for r in read_silver(spark, mart, [JULY]).collect()} == {0, 61}


def test_bronze_is_bound_by_header(spark, scratch):
    ledger = six_month_ledger(spark)
    data = layers.bronze_rows(ledger, [JULY])
    turned = data.select(*reversed([c for c in data.columns if c != "snapshot_date"]), "snapshot_date")
    turned.write.partitionBy("snapshot_date").options(**CSV_WRITE_OPTIONS).csv(Mart(scratch).bronze)
    assert rows_of(read_bronze(spark, Mart(scratch))) == rows_of(data)


@pytest.mark.parametrize("order", [[1, 2, 3, 4, 5], [5, 3, 3, 1, 4, 2]])
def test_history_is_the_same_in_whatever_order_files_come(spark, scratch, order):
    # Files 1, 2 and 4 say 100 behind, file 3 says 200; file 5 isn't in the manifest, so it counts as the earliest.
    ledger = spark.createDataFrame([ledger_row("L1", "2023-07-01", 6, over=over, batch=b, note=f"n{b}") for b, over in ((1, "100"), (2, "100.0"), (3, "200"), (4, "100"), (5, "0"))] * 2, LEDGER_SCHEMA)
    at = [datetime(2023, 7, 1 + b) for b in range(5)]
    batches = manifest(spark, [(b, JULY, at[b]) for b in range(1, 5)])
    for b in order:
        history.merge_history(spark, ledger.where(F.col("batch_id") == b), batches, scratch)
    got = history.read_history(spark, scratch).orderBy("version").select("version", "overdue_amt", "batch_id", "known_from", "known_to", "is_current", "files")
    assert [tuple(r) for r in got.collect()] == [
        (1, 0.0, 5, None, at[1], False, 1), (2, 100.0, 1, at[1], at[3], False, 2), (3, 200.0, 3, at[3], at[4], False, 1), (4, 100.0, 4, at[4], None, True, 1),
    ]


def test_a_stopped_run_changes_nothing_for_readers(spark, scratch):
    first, dates = six_month_ledger(spark), [JUNE, JULY]
    published_runs.run_and_publish(spark, first, scratch, published_runs.start_run(spark, scratch), dates)

    def seen() -> list[list[tuple]]:
        return [rows_of(published_runs.read_published(spark, scratch, layer)) for layer in published_runs.READERS]

    before = seen()
    shrunk, rerun = first.where("snapshot_date <> '2023-06-01'"), published_runs.start_run(spark, scratch)
    published_runs.run_and_publish(spark, shrunk, scratch, rerun, [JUNE], layers=["bronze_ingest"])
    assert seen() == before and len(before[1]) == 4
    published_runs.run_and_publish(spark, shrunk, scratch, rerun, [JUNE])
    # June is empty now, and July still comes from the first run.
    assert [len(x) for x in seen()] == [2, 2, 2]


def latest(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA).withColumn("snapshot_date", F.to_date("snapshot_date"))


def test_rollforward_compares_exactly(spark):
    tiny, long = "0.0000000000000000000000001", "12345678901234567890123456789012345678.5"
    rows = [ledger_row("A", "2023-01-31", 0, over=" 10.10 "), ledger_row("A", "2023-02-28", 1, due="100.2", over="10.3")]  # 10.1 + 100.2 - 100
    rows += [ledger_row("B", "2023-01-01", 0, over="-5"), ledger_row("B", "2023-02-01", 1, over="-5" + tiny[1:])]
    rows += [ledger_row("C", "2023-01-01", 0, over=long), ledger_row("C", "2023-02-01", 1, over=long), ledger_row("C", "2023-03-01", 2, over=long[:-1] + "75")]
    rows += [ledger_row("D", "2023-01-01", 0, over="n/a"), ledger_row("D", "2023-02-01", 1, over="7"), ledger_row("D", "2023-04-01", 3, over="9")]
    got = {(r["loan_id"], r["snapshot_date"].month): r["difference"] for r in arrears.arrears_rollforward_breaks(latest(spark, rows)).collect()}
    assert got == {("B", 2): -float(tiny), ("C", 3): 0.25}


def test_missed_installments_are_exact_for_any_number_of_decimals(spark):
    amounts = [("0.0000000001", "0.0000000001"), ("333.33", "999.99"), ("3", "9"), (".5", "1."), ("3", "-7")]
    ledger = spark.createDataFrame([ledger_row(f"L{i}", "2023-07-01", 6, due=d, over=o) for i, (d, o) in enumerate(amounts)], LEDGER_SCHEMA)
    assert [(r["loan_id"], r["float_missed"], r["exact_missed"]) for r in portfolio.float_overcount_check(ledger).collect()] == [("L1", 4, 3)]


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_arrears_are_read_a_few_times_only(spark):
    ledger = spark.createDataFrame([ledger_row("A", "2023-01-31", 0)], LEDGER_SCHEMA)
    plan = optimized(arrears.arrears_rollforward_breaks(ledger.withColumn("snapshot_date", F.to_date("snapshot_date"))))
    assert plan.count("regexp_extract") < 80


def test_missed_installments_are_read_a_few_times_only(spark):
    ledger = spark.createDataFrame([ledger_row("A", "2023-01-31", 0)], LEDGER_SCHEMA)
    assert optimized(portfolio.float_overcount_check(ledger)).count("regexp_extract") < 60


def test_restated_rows_move_once(spark):
    rows = [ledger_row("A", "2023-01-01", 0, batch=b, over=o) for b, o in ((1, "5"), (2, "5"), (2, "5"), (3, None), (4, "6"))]
    found = versions.conflicting_restatements(spark.createDataFrame(rows, LEDGER_SCHEMA))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert rows_of(found) == [("A", date(2023, 1, 1), 3, 4, ["overdue_amt"])]


def test_copies_are_counted_only_where_they_meet(spark):
    rows = [ledger_row("A", "2023-01-01", 0, batch=b, over=o) for b, o in ((1, None), (1, None), (2, None), (2, "5"))]
    found = versions.exact_dedup(spark.createDataFrame(rows, LEDGER_SCHEMA))
    after, before = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in after and "Aggregate" not in before
    assert sorted(r.copies for r in found.collect()) == [1, 1, 2]


def test_arrears_age_skips_missing_months_and_unreadable_rows(spark):
    months = [("01", "50"), ("02", "0"), ("03", "n/a"), ("06", "200"), ("07", "-1"), ("08", "100")]
    rows = [ledger_row("A", f"2023-{m}-01", i, over=o) for i, (m, o) in enumerate(months)]
    got = arrears.arrears_age_from_history(latest(spark, rows)).orderBy("snapshot_date").collect()
    assert [tuple(r)[1:] for r in got] == [
        (date(2023, 1, 1), None, None, 31, None), (date(2023, 6, 1), date(2023, 2, 1), 120, 61, True), (date(2023, 8, 1), date(2023, 7, 1), 31, 31, False),
    ]


def test_training_rows_are_worked_out_once(spark, scratch, monkeypatch):
    row = ("L1", date(2023, 4, 1), 3, 0, 12, 1000.0, 100.0, 100.0, 0.0)
    panel = spark.createDataFrame([row], "loan_id string, snapshot_date date, mob int, installments_missed int, tenure int, loan_amt float, due_amt float, paid_amt float, overdue_amt float")
    labels, fitted = spark.createDataFrame([("L1", 1, date(2023, 7, 1))], "loan_id string, label int, snapshot_date date"), []

    class Stop(Exception):
        pass

    def fit(_, rows):
        fitted.append(rows)
        raise Stop

    monkeypatch.setattr(default_risk.Pipeline, "fit", fit)
    with pytest.raises(Stop):
        default_risk.train(panel, labels, date(2023, 7, 1), scratch + "/model")
    plan = fitted[0]._jdf.queryExecution().executedPlan().toString()
    assert [r.label for r in fitted[0].collect()] == [1] and "Window" not in plan and "Join" not in plan


def test_scores_ignore_what_came_later(spark, scratch):
    # Loans that are behind at month 3 turn bad, with two exceptions.
    rows, labels = [], []
    for i in range(60):
        bad = i % 3 == 0
        for mob in range(5):
            rows.append((f"L{i}", date(2023, 1 + mob, 1), mob, int(bad and mob > 1), 12, 1000.0 + i, 100.0, 100.0 - 50 * bad, 100.0 * (bad and mob > 1)))
        labels.append((f"L{i}", int(bad != (i < 2)), date(2023, 7, 1)))
    panel = spark.createDataFrame(rows, "loan_id string, snapshot_date date, mob int, installments_missed int, tenure int, loan_amt float, due_amt float, paid_amt float, overdue_amt float")
    default_risk.train(panel, spark.createDataFrame(labels, "loan_id string, label int, snapshot_date date"), date(2023, 7, 1), scratch + "/model")
    scores = {r["loan_id"]: r["probability"] for r in default_risk.score(panel, scratch + "/model").collect()}
    assert len(scores) == 60 and min(scores["L3"], scores["L30"]) > 0.7 > 0.3 > max(scores["L4"], scores["L31"])
    changed = panel.withColumn("overdue_amt", F.when(F.col("mob") > 3, 9e9).otherwise(F.col("overdue_amt")).cast("float"))
    assert {r["loan_id"]: r["probability"] for r in default_risk.score(changed, scratch + "/model").collect()} == pytest.approx(scores)
