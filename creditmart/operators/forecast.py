"""Expected defaults of loans that are still too young to show them."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vintage_bad_rate_forecast(panel: DataFrame, dpd: int = 30, horizon: int = 12) -> DataFrame:
    """Share of each origination month's loans expected to go bad by month ``horizon`` (chain ladder).

    A loan is bad from the first month on book, 1 or later, with ``dpd`` or more
    days past due.  A vintage's bad loans so far grow on from its age, the
    months up to the panel's last snapshot, at the pace at which all vintages
    that were old enough grew in each month.  A month that no vintage reached
    with bad loans adds none.  Loans without a start date are left out.

    ``panel`` has one silver row for each loan and snapshot date.  It is grouped
    by loan once; what is left then is a row for each vintage.
    """
    went_bad = F.min(F.when((F.col("mob") >= 1) & (F.col("dpd") >= dpd), F.col("mob"))).alias("went_bad")
    loans = panel.groupBy("loan_id").agg(F.min("loan_start_date").alias("start"), F.max("snapshot_date").alias("seen"), went_bad)
    months = range(1, horizon + 1)
    bad_by = [F.count_if(F.col("went_bad") <= m).alias(f"bad_{m}") for m in months]
    vintages = loans.groupBy(F.trunc("start", "month").alias("vintage")).agg(F.count("*").alias("loans"), F.max("seen").alias("seen"), F.lit(0).alias("bad_0"), *bad_by)

    everywhere = Window.partitionBy()  # one row for each vintage from here on
    age = F.months_between(F.trunc(F.max("seen").over(everywhere), "month"), "vintage").cast("int")
    vintages = vintages.withColumn("age", age)

    def pace(m: int):
        before, after = (F.sum(F.when(F.col("age") >= m, F.col(f"bad_{x}"))).over(everywhere) for x in (m - 1, m))
        return F.coalesce(F.try_divide(after, before), F.lit(1.0))

    vintages = vintages.withColumns({f"pace_{m}": pace(m) for m in months}).where("vintage is not null")
    so_far = F.coalesce(*(F.when(F.col("age") >= m, F.col(f"bad_{m}")) for m in reversed(months)), F.lit(0)).cast("long")
    to_come = reduce(mul, (F.when(F.col("age") < m, F.col(f"pace_{m}")).otherwise(1.0) for m in months))
    expected = (F.col("bad_loans") * to_come).cast("double")
    vintages = vintages.withColumn("bad_loans", so_far).withColumn("expected_bad", expected)
    return vintages.select("vintage", "loans", "age", "bad_loans", "expected_bad", (F.col("expected_bad") / F.col("loans")).alias("expected_rate"))
