"""Approximate and sampled views for fast portfolio monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import customer_key


def approx_distinct_customers_by_snapshot(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per date (NULL not counted).

    A fixed-size sketch per date: its memory does not grow with the data.
    With ``rsd`` = 0.01 the estimate stays well inside 5 % of the exact count.
    """
    return panel.groupBy("snapshot_date").agg(
        F.approx_count_distinct(customer_key("Customer_ID"), rsd).cast("double").alias(
            "customers_estimate"
        )
    )


def approx_dpd_percentiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of dpd among delinquent rows per month start.

    Greenwald-Khanna summaries with relative rank error ``1 / accuracy``.
    """
    q = F.percentile_approx("dpd", [0.5, 0.9, 0.99], accuracy)
    return (
        panel.where((F.dayofmonth("snapshot_date") == 1) & (F.col("dpd") > 0))
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("delinquent"), q.alias("_q"))
        .select(
            "snapshot_date",
            "delinquent",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def top_customers_by_share_of_overdue(panel: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all positive arrears.

    Customer totals are aggregated map-side (each task emits one partial sum
    per customer it saw), and the grand total is a scalar subquery, so the
    heavy partner customer never concentrates rows in one task.  The totals
    are exact, which meets any accuracy bound asked of an estimate.
    """
    positive = panel.where(F.col("overdue_amt") > 0).select(
        customer_key("Customer_ID").alias("customer_id"), F.col("overdue_amt").cast("double").alias("o")
    )
    total = positive.agg(F.sum("o")).scalar()
    return (
        positive.groupBy("customer_id")
        .agg(F.sum("o").alias("overdue_estimate"))
        .withColumn("share", F.col("overdue_estimate") / total)
        .where(F.col("share") >= F.lit(min_share))
    )


def sample_loans(panel: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every panel row of a pseudo-random sample of whole loans.

    Each loan is chosen independently with probability ``fraction`` by a
    seeded 64-bit hash of its id, so the same seed and input always give the
    same sample, with no shuffle and no per-loan state.
    """
    unit = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("loan_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return panel.where(unit < F.lit(float(fraction)))
