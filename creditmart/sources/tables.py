"""Input tables of the loan-management system, read from a folder of Parquet.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers only
name the table; column pruning and filters are left to Catalyst so that they
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LEDGER_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def other_columns(ledger: DataFrame) -> list[str]:
    """Columns of a ledger beyond the standard ones."""
    return [c for c in ledger.columns if c not in LEDGER_COLUMNS]


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loan ledger: text columns and ``batch_id``, then any other columns that the source has."""
    ledger = read_table(spark, data_dir, "loan_ledger")
    return ledger.select(*LEDGER_COLUMNS, *other_columns(ledger))


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of landing files (``ledger_batches``)."""
    return read_table(spark, data_dir, "ledger_batches")


def read_label_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_definitions")


def read_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def active_label_definitions(definitions: DataFrame) -> DataFrame:
    """Distinct publishable definitions: active, with an observation month."""
    return (
        definitions.where(F.col("active") & F.col("mob").isNotNull())
        .select("label_def", F.col("dpd").cast("int"), F.col("mob").cast("int"))
        .distinct()
    )
