"""Runnable jobs over a folder of input tables.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds the input
tables as Parquet (``loan_ledger``, ``ledger_batches``, ``label_definitions``,
``job_runs``).  Jobs that write layer stores do so in a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
Parameters default to the standard backfill: month starts 2023-01-01 to
2024-12-01 and the ``30dpd_6mob`` label.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_spine, month_starts
from ..functions.text import read_snapshot_date
from ..operators import approx, arrears, default_risk, drift, forecast, label_analysis, portfolio, quality, versions
from ..operators.labels import label_rows, labels_for_definitions
from ..operators.silver import silver_rows
from ..operators.typing import enforce_schema as _enforce_schema
from ..schemas import SILVER_COLUMNS
from ..sources.stores import Mart, new_workspace, read_audit, read_gold, read_silver
from ..sources.tables import (
    active_label_definitions,
    read_batches,
    read_job_runs,
    read_label_definitions,
    read_ledger,
)
from . import layers, published_runs, refresh, restart
from .history import merge_history, read_history
from .silver_merge import change_feed, merge_ledger_files, read_current_silver, withdraw_dates

START, END = date(2023, 1, 1), date(2024, 12, 1)
DPD, MOB = 30, 6
LABEL_DEF = "30dpd_6mob"
COHORT_CUTOFF = date(2024, 1, 1)
RUN_DATE = "2024-03-01"


# ---------------------------------------------------------------------------
# Shared inputs


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current panel: latest version of every loan snapshot, typed and derived."""
    return versions.current_panel(read_ledger(spark, data_dir), read_batches(spark, data_dir))


def stored_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Some columns of the current panel, written once for reports that read it several times."""
    path = new_workspace(spark, "panel")
    panel(spark, data_dir).select(*columns).write.parquet(path)
    return spark.read.parquet(path)


def month_start_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of every month start of the standard range, duplicates kept.

    Equal to the silver partitions a backfill writes, derived in one plan.
    """
    ledger = read_ledger(spark, data_dir)
    return silver_rows(layers.bronze_rows(ledger, month_starts(START, END))).select(*SILVER_COLUMNS)


def month_start_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every active label definition over the month starts (in one plan)."""
    defs = active_label_definitions(read_label_definitions(spark, data_dir))
    return labels_for_definitions(month_start_silver(spark, data_dir), defs)


def _mart(spark: SparkSession, name: str) -> Mart:
    return Mart(new_workspace(spark, name))


# ---------------------------------------------------------------------------
# Layer jobs


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the 2024-03-01 ledger rows into a fresh bronze store; return them as stored."""
    return layers.bronze_ingest(spark, read_ledger(spark, data_dir), _mart(spark, "bronze"), RUN_DATE)


def incremental_snapshot_ingest(spark: SparkSession, data_dir: str, snapshot_date: str = "2023-03-15") -> DataFrame:
    """Land one caller-given date (any day of the month) into bronze; return its rows."""
    return layers.bronze_ingest(spark, read_ledger(spark, data_dir), _mart(spark, "incremental"), snapshot_date)


def silver_loan_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one date into bronze, type and derive it into silver; return its silver rows."""
    mart = _mart(spark, "silver")
    d = date.fromisoformat(RUN_DATE)
    layers.write_bronze(spark, read_ledger(spark, data_dir), mart, [d])
    return layers.silver_loan_daily(spark, mart, RUN_DATE)


def gold_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver for one date and publish its 30dpd_6mob labels; return them."""
    mart = _mart(spark, "gold")
    d = date.fromisoformat(RUN_DATE)
    layers.write_bronze(spark, read_ledger(spark, data_dir), mart, [d])
    layers.write_silver(spark, mart, [d])
    return layers.gold_label_store(spark, mart, RUN_DATE, DPD, MOB)


def _backfilled(spark: SparkSession, data_dir: str, name: str) -> Mart:
    mart = _mart(spark, name)
    layers.medallion_backfill(spark, read_ledger(spark, data_dir), mart, START, END, DPD, MOB)
    return mart


def medallion_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze, silver and gold over the 24 month starts; return the label store."""
    mart = _mart(spark, "backfill")
    return layers.medallion_backfill(spark, read_ledger(spark, data_dir), mart, START, END, DPD, MOB)


def store_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every row of the label store a default backfill writes."""
    mart = _backfilled(spark, data_dir, "count")
    return read_gold(spark, mart).agg(F.count(F.lit(1)).alias("row_count"))


def store_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First page of the label store, in a repeatable order."""
    mart = _backfilled(spark, data_dir, "preview")
    return (
        read_gold(spark, mart)
        .orderBy("snapshot_date", "loan_id", "Customer_ID", "label_def", "label")
        .limit(n)
    )


def store_scan_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every silver snapshot a default backfill writes, as one table."""
    mart = _backfilled(spark, data_dir, "scan")
    return read_silver(spark, mart)


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each layer loaded per calendar date during a backfill, zeros included."""
    mart = _mart(spark, "audit")
    run_id = "backfill"
    layers.run_layers(spark, read_ledger(spark, data_dir), mart, month_starts(START, END), DPD, MOB, run_id=run_id)
    return read_audit(spark, mart).where(F.col("run_id") == run_id).select(
        "layer", "snapshot_date", "row_count"
    )


def bronze_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month-start bronze as partitioned CSV and read all of it back."""
    mart = _mart(spark, "bronze-csv")
    layers.write_bronze(spark, read_ledger(spark, data_dir), mart, month_starts(START, END))
    return layers.read_bronze(spark, mart)


def multi_definition_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every active label definition over the month starts in one write."""
    mart = _mart(spark, "definitions")
    dates = month_starts(START, END)
    layers.run_layers(spark, read_ledger(spark, data_dir), mart, dates, layers=["bronze_ingest", "silver_loan_daily"])
    defs = active_label_definitions(read_label_definitions(spark, data_dir))
    return layers.multi_definition_label_store(spark, mart, defs, START, END)


def label_store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """One definition's labels over a date range, read from the multi-definition store."""
    mart = _mart(spark, "store-read")
    dates = month_starts(START, END)
    layers.run_layers(spark, read_ledger(spark, data_dir), mart, dates, layers=["bronze_ingest", "silver_loan_daily"])
    defs = active_label_definitions(read_label_definitions(spark, data_dir))
    layers.write_gold_definitions(spark, mart, dates, defs)
    return layers.label_store_read(spark, mart, LABEL_DEF, "2023-07-01", "2024-06-30")


def backfill_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months each layer still needs to run, from the run log."""
    return restart.backfill_restart_plan(read_job_runs(spark, data_dir), START, END, LABEL_DEF)


def silver_restatement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed files into a current silver table: one row per loan snapshot."""
    path = new_workspace(spark, "current-silver")
    merge_ledger_files(spark, read_ledger(spark, data_dir), read_batches(spark, data_dir), path)
    return read_current_silver(spark, path).select(*SILVER_COLUMNS)


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw rows; write quarantine and clean tables; return the quarantined rows."""
    mart = _mart(spark, "quarantine")
    quality.write_checked_ledger(read_ledger(spark, data_dir), mart.checked)
    return quality.read_checked_ledger(spark, mart.checked, "quarantine")


# ---------------------------------------------------------------------------
# Ledger views


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole raw ledger with the source columns cast by name."""
    return _enforce_schema(read_ledger(spark, data_dir))


def ledger_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw ledger rows with their number of copies."""
    return versions.exact_dedup(read_ledger(spark, data_dir))


def ledger_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row of the latest received file for every loan snapshot."""
    return versions.latest_version(read_ledger(spark, data_dir), read_batches(spark, data_dir))


def conflicting_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan snapshots delivered in differing versions, with the columns that differ."""
    return versions.conflicting_restatements(read_ledger(spark, data_dir))


def cast_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unreadable values per typed source column."""
    return quality.cast_failure_summary(read_ledger(spark, data_dir))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared versus arrived rows per landing file."""
    return quality.batch_reconciliation(read_ledger(spark, data_dir), read_batches(spark, data_dir))


def late_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files received more than a week after their snapshot date."""
    return quality.late_batch_report(read_ledger(spark, data_dir), read_batches(spark, data_dir))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger volume on each month start of the calendar, empty dates flagged."""
    return quality.snapshot_coverage(read_ledger(spark, data_dir), month_spine(spark, START, END))


def skipped_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger dates that a month-start backfill never loads."""
    return quality.skipped_snapshot_dates(read_ledger(spark, data_dir))


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged run's date argument checked as the command line checks it."""
    return quality.run_request_validation(read_job_runs(spark, data_dir))


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run counts by status and run times per job."""
    return quality.run_duration_stats(read_job_runs(spark, data_dir))


def loan_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing monthly snapshots inside each loan's history."""
    return portfolio.loan_panel_gaps(ledger_latest_version(spark, data_dir))


def float_overcount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose missed-installment count differs between float and exact amounts."""
    return portfolio.float_overcount_check(read_ledger(spark, data_dir))


def null_dpd_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows in arrears with no derivable days past due."""
    ledger = read_ledger(spark, data_dir)
    every_date = ledger.withColumn("snapshot_date", read_snapshot_date("snapshot_date")).where("snapshot_date is not null")
    return portfolio.null_dpd_report(silver_rows(every_date))


# ---------------------------------------------------------------------------
# Current-panel reports


def portfolio_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio totals per snapshot date."""
    return portfolio.portfolio_monthly_summary(panel(spark, data_dir))


def customer_exposure_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, balance, arrears and worst dpd per customer and date."""
    return portfolio.customer_exposure_by_snapshot(panel(spark, data_dir))


def top_customers_by_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most arrears on each month start."""
    return portfolio.top_customers_by_overdue(customer_exposure_by_snapshot(spark, data_dir))


def dpd_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, balances and arrears per date and dpd bucket."""
    return portfolio.dpd_bucket_distribution(panel(spark, data_dir))


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month transitions between dpd buckets."""
    return portfolio.roll_rate_matrix(stored_panel(spark, data_dir, "loan_id", "snapshot_date", "dpd"))


def roll_rate_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest bucket mix projected six months ahead with pooled roll rates."""
    return portfolio.roll_rate_projection(stored_panel(spark, data_dir, "loan_id", "snapshot_date", "dpd"))


def vintage_bad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rate by origination month and months on book."""
    return portfolio.vintage_bad_rate(panel(spark, data_dir))


def first_bad_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: the first month on book at 30+ dpd, and the worst dpd."""
    return portfolio.first_bad_mob(panel(spark, data_dir))


def cure_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of 30+ dpd loans below 30 dpd at their next observed month."""
    return portfolio.cure_rate_by_mob(panel(spark, data_dir))


def delinquency_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive monthly snapshots at 30+ dpd, per loan."""
    return portfolio.delinquency_streaks(panel(spark, data_dir))


def loan_lifecycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per loan over its observed history."""
    return portfolio.loan_lifecycle_summary(panel(spark, data_dir))


def early_exit_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose history stops before the final installment while the extract went on."""
    return portfolio.early_exit_loans(stored_panel(spark, data_dir, "loan_id", "snapshot_date", "installment_num", "tenure", "balance"))


def loan_history(spark: SparkSession, data_dir: str, loan_id: str = "LN000000001") -> DataFrame:
    """Full current history of one loan, oldest first."""
    return portfolio.loan_history(panel(spark, data_dir), loan_id)


def approx_distinct_customers_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per snapshot date."""
    return approx.approx_distinct_customers_by_snapshot(panel(spark, data_dir))


def approx_dpd_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate dpd median, p90 and p99 of delinquent loans per month start."""
    return approx.approx_dpd_percentiles(panel(spark, data_dir))


def approx_top_customers_by_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1 % of all arrears."""
    return approx.top_customers_by_share_of_overdue(stored_panel(spark, data_dir, "Customer_ID", "overdue_amt"))


def sampled_loan_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of a repeatable 1 % sample of whole loans."""
    return approx.sample_loans(panel(spark, data_dir), fraction, seed)


# ---------------------------------------------------------------------------
# Silver analyses and label-store analyses


def bad_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquency curve of the loans started before 2024 by months on book."""
    return portfolio.bad_rate_curve(month_start_silver(spark, data_dir), DPD, COHORT_CUTOFF)


def final_installment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome at the tenth installment for every loan of the cohort."""
    return portfolio.final_installment_outcomes(month_start_silver(spark, data_dir), 10, DPD, COHORT_CUTOFF)


def near_threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels kept at 0 only because a missed month was short."""
    return portfolio.near_threshold_labels(month_start_silver(spark, data_dir), DPD, MOB)


def label_prevalence_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bad labels per definition and date."""
    return label_analysis.label_prevalence_by_snapshot(month_start_label_store(spark, data_dir))


def customer_label_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and bad loans per customer and definition."""
    return label_analysis.customer_label_rollup(month_start_label_store(spark, data_dir))


def label_definition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two label definitions agree on a loan."""
    defs = active_label_definitions(read_label_definitions(spark, data_dir))
    names = [r["label_def"] for r in defs.select("label_def").distinct().collect()]
    return label_analysis.label_definition_agreement(month_start_label_store(spark, data_dir), names)


def restatement_label_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that change when restated files replace delivered ones."""
    delivered = label_rows(month_start_silver(spark, data_dir), DPD, MOB)
    current = label_rows(panel(spark, data_dir).where(F.col("snapshot_date").isin(month_starts(START, END))), DPD, MOB)
    return label_analysis.restatement_label_impact(delivered, current)


def labels_as_of_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label store computable from the files received by 2024-09-01."""
    as_of = datetime(2024, 9, 1, tzinfo=timezone.utc)
    return label_analysis.labels_as_of_receipt(
        read_ledger(spark, data_dir), read_batches(spark, data_dir), as_of, DPD, MOB
    )



def streaming_late_batch_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and dropped rows per date under a 35-day per-file watermark."""
    from ..streaming.ledger_stream import late_file_watermark_counts

    return late_file_watermark_counts(read_ledger(spark, data_dir), read_batches(spark, data_dir), 35)


def label_coverage_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each origination month has matured into labels."""
    return portfolio.label_coverage_by_vintage(panel(spark, data_dir), DPD, MOB)


def arrears_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration of arrears across customers per snapshot date."""
    return portfolio.arrears_concentration(customer_exposure_by_snapshot(spark, data_dir))


def roll_rate_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled roll rates of heavy customers (5 % of rows or more) versus the rest."""
    return portfolio.roll_rate_by_customer_segment(stored_panel(spark, data_dir, "loan_id", "Customer_ID", "snapshot_date", "dpd"), 0.05)


def time_to_default_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans that never defaulted, by month on book."""
    return portfolio.time_to_default_curve(panel(spark, data_dir), DPD)


def label_store_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per definition and vintage, how many bad labels the next observation confirms."""
    defs = active_label_definitions(read_label_definitions(spark, data_dir))
    return label_analysis.label_store_backtest(panel(spark, data_dir), defs, month_starts(START, END))


# ---------------------------------------------------------------------------
# Files that come late, and what changes with them


def received_by(spark: SparkSession, data_dir: str, instant: datetime) -> DataFrame:
    """Ledger rows of the files received by an instant, and of those that the manifest doesn't list."""
    later = read_batches(spark, data_dir).where(F.col("received_at") > F.lit(instant)).select("batch_id")
    return read_ledger(spark, data_dir).join(later, "batch_id", "left_anti")


def received_after(spark: SparkSession, data_dir: str, instant: datetime) -> DataFrame:
    """All other ledger rows: those of the files received later."""
    later = read_batches(spark, data_dir).where(F.col("received_at") > F.lit(instant)).select("batch_id")
    return read_ledger(spark, data_dir).join(later, "batch_id", "left_semi")


def late_file_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart from the files received by September 2024, then bring it up to date; return the rebuilt dates."""
    mart, known = _mart(spark, "refresh"), received_by(spark, data_dir, datetime(2024, 9, 1, tzinfo=timezone.utc))
    refresh.refresh(spark, known, mart, START, END, DPD, MOB)
    return refresh.refresh(spark, read_ledger(spark, data_dir), mart, START, END, DPD, MOB)


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table after the files received by March 2024 and then all others were merged into it."""
    path, batches, until = new_workspace(spark, "history"), read_batches(spark, data_dir), datetime(2024, 3, 1, tzinfo=timezone.utc)
    merge_history(spark, received_by(spark, data_dir, until), batches, path)
    merge_history(spark, received_after(spark, data_dir, until), batches, path)
    return read_history(spark, path).drop("deliveries")


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in current silver since March 2024: later files were merged, and July 2023 was withdrawn."""
    path, batches, until = new_workspace(spark, "change-feed"), read_batches(spark, data_dir), datetime(2024, 3, 1, tzinfo=timezone.utc)
    older = merge_ledger_files(spark, received_by(spark, data_dir, until), batches, path)
    merge_ledger_files(spark, received_after(spark, data_dir, until), batches, path)
    withdraw_dates(spark, path, [date(2023, 7, 1)])
    return change_feed(spark, path, older or "")


def versioned_layer_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers see of each layer and month after a run, after a stopped rerun, and once that is finished."""
    root, dates = new_workspace(spark, "published-runs"), month_starts(START, END)
    ledger, known = read_ledger(spark, data_dir), received_by(spark, data_dir, datetime(2024, 3, 1, tzinfo=timezone.utc))
    spine, moments = month_spine(spark, START, END), []

    def look(moment: int) -> None:
        for layer in published_runs.READERS:
            rows = published_runs.read_published(spark, root, layer, dates).groupBy("snapshot_date").agg(F.count("*").alias("n"), F.countDistinct("loan_id").alias("loans"))
            counts = spine.join(rows, "snapshot_date", "left")
            moments.append(counts.select(F.lit(moment).alias("moment"), F.lit(layer).alias("layer"), "snapshot_date", F.coalesce("n", F.lit(0)).alias("row_count"), F.coalesce("loans", F.lit(0)).alias("loans")))

    published_runs.run_and_publish(spark, known, root, published_runs.start_run(spark, root), dates, DPD, MOB)
    look(1)
    rerun = published_runs.start_run(spark, root)
    published_runs.run_and_publish(spark, ledger, root, rerun, dates, DPD, MOB, layers=layers.LAYER_JOBS[:2])
    look(2)
    published_runs.run_and_publish(spark, ledger, root, rerun, dates, DPD, MOB)
    look(3)
    return reduce(DataFrame.unionByName, moments)


# ---------------------------------------------------------------------------
# Arrears against history, and default risk


def stored_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each ledger row, written once for reports that read it several times."""
    path = new_workspace(spark, "latest")
    ledger_latest_version(spark, data_dir).drop("collection_note").write.parquet(path)
    return spark.read.parquet(path)


def arrears_rollforward_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan snapshots whose arrears don't follow from the month before."""
    return arrears.arrears_rollforward_breaks(stored_latest(spark, data_dir))


def arrears_age_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long loans have really been in arrears, beside their estimated days past due."""
    return arrears.arrears_age_from_history(ledger_latest_version(spark, data_dir))


def default_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans three months on book after June 2024, scored by a model of the labels known by then."""
    known_by, path = date(2024, 6, 1), new_workspace(spark, "default-risk")
    current = stored_panel(spark, data_dir, "loan_id", "Customer_ID", "snapshot_date", "mob", "dpd", "installments_missed", "tenure", "loan_amt", "due_amt", "paid_amt", "overdue_amt")
    labels = label_rows(current.where("day(snapshot_date) = 1"), DPD, MOB)
    default_risk.train(current, labels, known_by, path)
    scored = default_risk.score(current, path).where((F.col("snapshot_date") > F.lit(known_by)) & (F.day("snapshot_date") == 1))
    return scored.join(default_risk.loan_labels(labels), "loan_id", "left")


def vintage_bad_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected share of bad loans by month twelve for each origination month."""
    return forecast.vintage_bad_rate_forecast(panel(spark, data_dir), DPD, 12)


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far loans three months on book after June 2024 differ from those before, by column and month."""
    columns, path = ["loan_amt", "tenure", "due_amt", "paid_amt", "overdue_amt", "balance"], new_workspace(spark, "scored-loans")
    young = panel(spark, data_dir).where((F.col("mob") == default_risk.SCORED_MOB) & (F.day("snapshot_date") == 1))
    young.select("snapshot_date", *columns).write.parquet(path)
    return drift.input_drift(spark.read.parquet(path), columns, date(2024, 6, 1))
