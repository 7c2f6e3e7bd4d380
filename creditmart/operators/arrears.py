"""Checks of arrears against a loan's own history."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.text import aligned_integers, numeral, once, read_float
from .silver import silver_rows

ROLLED = ("previous_overdue", "due_amt", "paid_amt", "overdue_amt")


@F.pandas_udf(DoubleType())
def _long_difference(previous: pd.Series, due: pd.Series, paid: pd.Series, overdue: pd.Series) -> pd.Series:
    """The difference below for numerals of any length; NULL if there is none."""
    rows = (map(Fraction, row) for row in zip(previous, due, paid, overdue, strict=True))
    found = [o - (a + d - p) for a, d, p, o in rows]
    return pd.Series([float(x) if x else None for x in found], dtype="float64")


def arrears_rollforward_breaks(latest: DataFrame) -> DataFrame:
    """Loan snapshots whose arrears don't follow from those of a month before.

    ``latest`` has one ledger row, amounts as text, for each ``loan_id`` and
    ``snapshot_date``.  Expected are the arrears one calendar month earlier
    plus the amount due less the amount paid; ``difference`` is what the row has
    beyond that.  Pairs with an unreadable amount are left out.  Amounts are
    compared exactly, whatever their number of decimals.
    """
    before = latest.select(
        F.col("loan_id").alias("_loan"), F.col("snapshot_date").alias("_day"), F.col("batch_id").alias("previous_batch_id"), numeral("overdue_amt").alias("previous_overdue")
    )
    rows = latest.select("loan_id", "snapshot_date", "batch_id", *(numeral(c).alias(c) for c in ROLLED[1:]))
    pairs = rows.join(before, (F.col("loan_id") == F.col("_loan")) & (F.add_months("snapshot_date", -1) == F.col("_day"))).dropna(subset=list(ROLLED))

    def beyond(aligned: Column) -> Column:
        previous, due, paid, overdue = (aligned["numbers"][i] for i in range(len(ROLLED)))
        return F.struct(F.try_subtract(overdue, F.try_subtract(F.try_add(previous, due), paid)).alias("exact"), aligned["unit"].alias("unit"))

    found = once(aligned_integers(*ROLLED), beyond)
    pairs = pairs.withColumn("_exact", found["exact"]).withColumn("_unit", found["unit"])
    short = pairs.where("_exact <> 0").withColumn("difference", F.concat(F.col("_exact").cast("string"), F.lit("E-"), F.col("_unit").cast("string")).cast("double"))
    # Numbers of more than 38 digits don't fit Spark's decimals.
    long = pairs.where("_exact is null").withColumn("difference", _long_difference(*ROLLED)).where("difference is not null")
    amounts = [F.col(c).cast("double").alias(c) for c in ROLLED]
    return short.unionByName(long).select("loan_id", "snapshot_date", "batch_id", "previous_batch_id", *amounts, "difference")


def arrears_age_from_history(latest: DataFrame) -> DataFrame:
    """How long each loan in arrears has really been so, beside the estimated days past due.

    ``latest`` is as above.  ``last_clean_date`` is the last earlier snapshot
    without arrears, whatever months are missing in between; ``arrears_days``
    counts from there.  Snapshots whose arrears are unreadable tell nothing and
    are left out.
    """
    panel = silver_rows(latest.where(read_float("overdue_amt").isNotNull()))
    earlier = Window.partitionBy("loan_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    clean = F.max(F.when(F.col("overdue_amt") <= 0, F.col("snapshot_date"))).over(earlier)
    rows = panel.select("loan_id", "snapshot_date", "overdue_amt", clean.alias("last_clean_date"), "dpd").where("overdue_amt > 0")
    days = F.date_diff("snapshot_date", "last_clean_date")
    return rows.select("loan_id", "snapshot_date", "last_clean_date", days.alias("arrears_days"), "dpd", (days > F.col("dpd")).alias("understated"))
