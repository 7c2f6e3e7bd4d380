"""Data-quality views of the landing data: validation, reconciliation, coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_numeral, read_date, read_float, read_int, read_iso_date
from ..schemas import AMOUNT_COLUMNS, LEDGER_COLUMNS

# Columns of the type map that are not text, in report order.
TYPED_SOURCE_COLUMNS = [
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "loan_start_date",
    "snapshot_date",
]

_READERS = {
    "tenure": read_int,
    "installment_num": read_int,
    "loan_amt": read_float,
    "due_amt": read_float,
    "paid_amt": read_float,
    "overdue_amt": read_float,
    "balance": read_float,
    "loan_start_date": read_date,
    "snapshot_date": read_date,
}


def _bad_date(c: str) -> Column:
    return read_date(c).isNull()


def _bad_numeral(c: str) -> Column:
    return F.coalesce(~is_numeral(c), F.lit(True))


def quarantine_reasons(ledger: DataFrame) -> Column:
    """Array of failed checks of a raw ledger row, in check order (empty when clean)."""
    bad_date, bad_numeral = _bad_date, _bad_numeral
    cust = F.col("Customer_ID")
    checks = [
        ("bad_snapshot_date", bad_date("snapshot_date")),
        ("bad_start_date", bad_date("loan_start_date")),
        ("bad_tenure", bad_numeral("tenure")),
        ("bad_installment", bad_numeral("installment_num")),
        ("bad_amount", F.greatest(*[bad_numeral(c) for c in AMOUNT_COLUMNS])),
        ("customer_whitespace", cust.isNull() | cust.rlike(r"^\s|\s$")),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def split_quarantine(ledger: DataFrame) -> DataFrame:
    """The ledger with a ``reasons`` array; empty reasons means the row is clean."""
    return ledger.select(*LEDGER_COLUMNS, quarantine_reasons(ledger).alias("reasons"))


def write_checked_ledger(ledger: DataFrame, path: str) -> None:
    """Route every ledger row, in one pass, to the quarantine or the clean table.

    The two tables are the partitions ``table=quarantine`` (rows failing a
    check, with their reasons) and ``table=clean`` of one partitioned write,
    so every input row lands in exactly one of them.
    """
    (
        split_quarantine(ledger)
        .withColumn("table", F.when(F.size("reasons") > 0, "quarantine").otherwise("clean"))
        .write.mode("overwrite")
        .partitionBy("table")
        .parquet(path)
    )


def read_checked_ledger(spark, path: str, table: str) -> DataFrame:
    """The ``quarantine`` or ``clean`` table written by :func:`write_checked_ledger`."""
    return (
        spark.read.parquet(path)
        .where(F.col("table") == table)
        .select(*LEDGER_COLUMNS, "reasons")
    )


def cast_failure_summary(ledger: DataFrame) -> DataFrame:
    """Per typed column: NULL values, values that fail to read, distinct failures.

    The nine columns are unpivoted into (column, text, failed) rows so that a
    single distinct aggregate serves all of them.
    """
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("raw"),
            (F.col(c).isNotNull() & _READERS[c](F.col(c)).isNull()).alias("failed"),
        )
        for c in TYPED_SOURCE_COLUMNS
    ]
    long = ledger.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
    return long.groupBy("column_name").agg(
        F.count_if(F.col("raw").isNull()).alias("null_count"),
        F.count_if(F.col("failed")).alias("failed_count"),
        F.countDistinct(F.when(F.col("failed"), F.col("raw"))).alias("distinct_failed"),
    )


def ledger_rows_per_batch(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def batch_reconciliation(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Declared versus arrived rows per landing file, with a status."""
    actual = ledger_rows_per_batch(ledger)
    manifest = batches.select(
        "batch_id", "snapshot_date", "received_at", "declared_rows", F.lit(True).alias("_listed")
    )
    j = manifest.join(actual, "batch_id", "full_outer")
    actual_rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return j.select(
        "batch_id",
        "snapshot_date",
        "received_at",
        "declared_rows",
        actual_rows.alias("actual_rows"),
        (actual_rows - F.col("declared_rows")).alias("difference"),
        F.when(F.col("_listed").isNull(), "missing_manifest")
        .when(actual_rows == 0, "empty")
        .when(actual_rows < F.col("declared_rows"), "short")
        .when(actual_rows > F.col("declared_rows"), "over")
        .otherwise("ok")
        .alias("status"),
    )


def late_batch_report(ledger: DataFrame, batches: DataFrame, allowed_days: int = 7) -> DataFrame:
    """Files received more than ``allowed_days`` after their snapshot date (UTC)."""
    day_us = 86_400_000_000
    snap_us = F.unix_date("snapshot_date").cast("long") * F.lit(day_us)
    lag_us = F.unix_micros("received_at") - snap_us
    order = Window.partitionBy("snapshot_date", "source_system").orderBy("received_at", "batch_id")
    ranked = batches.withColumn("_pos", F.row_number().over(order))
    late = ranked.where(lag_us > F.lit(allowed_days * day_us))
    return late.join(ledger_rows_per_batch(ledger), "batch_id", "left").select(
        "batch_id",
        "source_system",
        "snapshot_date",
        "received_at",
        F.floor(lag_us / F.lit(day_us)).cast("int").alias("lag_days"),
        (F.col("_pos") == 1).alias("first_for_snapshot"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("ledger_rows"),
    )


def snapshot_volume(ledger: DataFrame) -> DataFrame:
    """Per date read from the ledger: rows, distinct loans and distinct files."""
    return (
        ledger.select(read_date("snapshot_date").alias("snapshot_date"), "loan_id", "batch_id")
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("loan_id").alias("loans"),
            F.countDistinct("batch_id").alias("batches"),
        )
    )


def snapshot_coverage(ledger: DataFrame, spine: DataFrame) -> DataFrame:
    """Ledger volume on each calendar date, with empty dates flagged."""
    vol = snapshot_volume(ledger)
    return spine.join(vol, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        (F.coalesce("row_count", F.lit(0)) == 0).alias("missing"),
    )


def skipped_snapshot_dates(ledger: DataFrame) -> DataFrame:
    """Ledger dates that are not month starts (a month-start backfill skips them)."""
    return snapshot_volume(ledger).where(F.dayofmonth("snapshot_date") != 1)


def run_request_validation(job_runs: DataFrame) -> DataFrame:
    """Validate each logged run's date argument as the command line does."""
    parsed = read_iso_date("snapshot_date")
    return job_runs.select(
        "run_id",
        "job",
        "snapshot_date",
        parsed.isNotNull().alias("valid"),
        parsed.alias("parsed_date"),
        F.coalesce(F.dayofmonth(parsed) == 1, F.lit(False)).alias("is_month_start"),
    )


def run_duration_stats(job_runs: DataFrame) -> DataFrame:
    """Run counts by status and runtime statistics per job."""
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return job_runs.groupBy("job").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    )
