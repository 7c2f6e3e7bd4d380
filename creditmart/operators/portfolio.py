"""Portfolio and delinquency reports over silver rows or the current panel.

Per-date and per-customer reports are hash aggregations with map-side partial
aggregation, so a heavy key (one partner customer holds about a tenth of all
rows) is collapsed inside each task before anything is shuffled.  Per-loan
reports group or window by ``loan_id`` over the current panel, which holds one
row per loan and snapshot date, so a loan's group is bounded by its history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.delinquency import DPD_BUCKETS, dpd_bucket, dpd_flag
from ..functions.delinquency import exact_installments_missed, installments_missed
from ..functions.text import aligned_integers, customer_key, numeral, once, read_date, read_float

_D = 30


def _sum_double(c: str, alias: str | None = None):
    return F.sum(F.col(c).cast("double")).alias(alias or c)


def is_month_start(c: str = "snapshot_date"):
    return F.dayofmonth(F.col(c)) == 1


# ---------------------------------------------------------------------------
# Per-date portfolio views


def portfolio_monthly_summary(panel: DataFrame) -> DataFrame:
    """Per snapshot date: loans, customers, amounts, arrears, 30+ dpd and new loans."""
    return panel.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.countDistinct(customer_key("Customer_ID")).alias("customers"),
        _sum_double("balance"),
        _sum_double("due_amt", "due"),
        _sum_double("paid_amt", "paid"),
        _sum_double("overdue_amt", "overdue"),
        F.count_if(F.col("overdue_amt") > 0).alias("in_arrears"),
        F.count_if(F.col("dpd") >= _D).alias("dpd30_plus"),
        F.count_if(F.col("mob") == 0).alias("new_loans"),
    )


def customer_exposure_by_snapshot(panel: DataFrame) -> DataFrame:
    """Per customer and date: loans, balance, arrears and worst dpd."""
    return (
        panel.withColumn("customer_id", customer_key("Customer_ID"))
        .groupBy("customer_id", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            _sum_double("balance"),
            _sum_double("overdue_amt", "overdue"),
            F.max("dpd").alias("worst_dpd"),
        )
    )


def top_customers_by_overdue(exposure: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest arrears on each month-start date.

    A per-date top-n: Spark keeps a partial top-n per task before the
    shuffle (window group limit), so only ``n`` rows per date and task move.
    """
    order = Window.partitionBy("snapshot_date").orderBy(
        F.col("overdue").desc(), F.col("customer_id").asc()
    )
    return (
        exposure.where(is_month_start() & F.col("customer_id").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("snapshot_date", F.col("rank").cast("int"), "customer_id", "overdue", "loans")
    )


def dpd_bucket_distribution(panel: DataFrame) -> DataFrame:
    """Per date and dpd bucket: loans, balance and arrears."""
    return (
        panel.withColumn("dpd_bucket", dpd_bucket("dpd"))
        .groupBy("snapshot_date", "dpd_bucket")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            _sum_double("balance"),
            _sum_double("overdue_amt", "overdue"),
        )
    )


def vintage_bad_rate(panel: DataFrame, threshold: int = _D) -> DataFrame:
    """Bad rate by origination month and months on book."""
    return (
        panel.where(F.col("loan_start_date").isNotNull())
        .withColumn("vintage", F.trunc("loan_start_date", "month"))
        .groupBy("vintage", "mob")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("dpd") >= threshold).alias("bad_loans"),
        )
        .withColumn("bad_rate", F.col("bad_loans") / F.col("loans"))
    )


# ---------------------------------------------------------------------------
# Silver analyses of the month-start backfill


def with_dpd_flag(silver: DataFrame, threshold: int = _D) -> DataFrame:
    return silver.withColumn("dpd_flag", dpd_flag("dpd", threshold))


def bad_rate_curve(silver: DataFrame, threshold: int = _D, cutoff: date = date(2024, 1, 1)) -> DataFrame:
    """Share of loan-months at or above the threshold by months on book.

    The cohort is loans started before ``cutoff``; every row weighs once and
    the result is ordered by ``mob``.
    """
    return (
        with_dpd_flag(silver.where(F.col("loan_start_date") < F.lit(cutoff)), threshold)
        .groupBy("mob")
        .agg(F.avg("dpd_flag").alias("bad_rate"))
        .orderBy("mob")
    )


def final_installment_outcomes(
    silver: DataFrame, installment: int = 10, threshold: int = _D, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Observed outcome at one installment for every loan of the cohort."""
    return with_dpd_flag(
        silver.where(
            (F.col("loan_start_date") < F.lit(cutoff)) & (F.col("installment_num") == installment)
        ),
        threshold,
    ).select("loan_id", "Customer_ID", "loan_start_date", "snapshot_date", "dpd", "dpd_flag")


def near_threshold_labels(silver: DataFrame, threshold: int = _D, mob: int = 6) -> DataFrame:
    """Rows at the observation month in arrears but below the threshold.

    These are the labels that stay 0 only because a missed month was short,
    such as one missed installment on a 1 March snapshot (28 or 29 days).
    """
    return silver.where(
        (F.col("mob") == mob) & (F.col("installments_missed") >= 1) & (F.col("dpd") < threshold)
    ).select("loan_id", "snapshot_date", "installments_missed", "first_missed_date", "dpd")


def null_dpd_report(silver: DataFrame) -> DataFrame:
    """Rows with arrears but no derivable dpd (nothing or NULL was due)."""
    return silver.where(F.col("dpd").isNull()).select(
        "loan_id", "Customer_ID", "snapshot_date", "installment_num", "due_amt", "overdue_amt", "batch_id"
    )


def float_overcount_check(ledger: DataFrame) -> DataFrame:
    """Rows whose missed-installment count differs between float and exact amounts.

    The float count divides the 32-bit float amounts as doubles and rounds up,
    as silver does; the exact count rounds up the exact quotient of the
    decimal values the texts denote, using integral division and the
    remainder so that no rounding enters.  Numbers too long for Spark's
    decimals are divided as doubles.
    """
    rows = ledger.select(
        "loan_id",
        read_date("snapshot_date").alias("snapshot_date"),
        "due_amt",
        "overdue_amt",
        read_float("due_amt").alias("_due_f"),
        read_float("overdue_amt").alias("_over_f"),
    ).where(
        F.col("snapshot_date").isNotNull()
        & (F.col("_due_f") > 0)
        & F.col("_over_f").isNotNull()
    )
    rounded = installments_missed(numeral("overdue_amt").cast("double"), numeral("due_amt").cast("double"))

    def count(numbers: Column) -> Column:
        due, overdue = numbers[0], numbers[1]
        return F.coalesce(exact_installments_missed(overdue, due), F.when(overdue.isNull() | due.isNull(), rounded))

    exact = once(aligned_integers("due_amt", "overdue_amt")["numbers"], count)
    return (
        rows.withColumns(
            {
                "float_missed": installments_missed("_over_f", "_due_f"),
                "exact_missed": exact,
            }
        )
        .where(~F.col("float_missed").eqNullSafe(F.col("exact_missed")))
        .select("loan_id", "snapshot_date", "due_amt", "overdue_amt", "float_missed", "exact_missed")
    )


# ---------------------------------------------------------------------------
# Loan-level views of the current panel (one row per loan and snapshot date)


def _latest_row(cols: list[str]):
    """Aggregate picking ``cols`` from the row with the latest snapshot date."""
    return F.max(F.struct(F.col("snapshot_date").alias("_at"), *[F.col(c) for c in cols]))


def first_bad_mob(panel: DataFrame, threshold: int = _D) -> DataFrame:
    """Per loan: first month on book at or above the threshold, and worst dpd."""
    bad = F.col("dpd") >= threshold
    first = F.min(F.when(bad, F.struct(F.col("mob").alias("m"), F.col("snapshot_date").alias("d"))))
    return panel.groupBy("loan_id").agg(
        first.alias("_first"),
        F.max("dpd").alias("max_dpd"),
        F.count(F.lit(1)).alias("snapshots"),
    ).select(
        "loan_id",
        F.col("_first.m").alias("first_bad_mob"),
        F.col("_first.d").alias("first_bad_date"),
        "max_dpd",
        "snapshots",
    )


def cure_rate_by_mob(panel: DataFrame, threshold: int = _D) -> DataFrame:
    """Of loans bad at a month on book, the share below the threshold next time.

    Per loan and month on book: bad when any row of that month is at or above
    the threshold; the next observation is the row of the next larger month
    on book (the later snapshot when several share it).  A ``lead`` over the
    loan's months pairs each month with the next one.
    """
    per_mob = panel.groupBy("loan_id", "mob").agg(
        F.max(F.when(F.col("dpd") >= threshold, 1).otherwise(0)).alias("bad"),
        F.max(F.struct(F.col("snapshot_date").alias("d"), F.col("dpd").alias("dpd"))).alias("_last"),
    )
    w = Window.partitionBy("loan_id").orderBy("mob")
    paired = per_mob.withColumns(
        {
            "_has_next": F.lead(F.lit(1)).over(w).isNotNull(),
            "_next_dpd": F.lead(F.col("_last.dpd")).over(w),
        }
    ).where((F.col("bad") == 1) & F.col("_has_next"))
    return (
        paired.groupBy("mob")
        .agg(
            F.count(F.lit(1)).alias("bad_loans"),
            F.count_if(F.col("_next_dpd").isNotNull() & (F.col("_next_dpd") < threshold)).alias(
                "cured_loans"
            ),
        )
        .withColumn("cure_rate", F.col("cured_loans") / F.col("bad_loans"))
    )


def delinquency_streaks(panel: DataFrame, threshold: int = _D) -> DataFrame:
    """Runs of consecutive monthly snapshots at or above the threshold, per loan.

    Gaps and islands: a row starts a new streak unless the previous row of the
    loan was bad and exactly one calendar month earlier; a running sum of
    streak starts numbers the streaks.
    """
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    bad = F.coalesce(F.col("dpd") >= threshold, F.lit(False))
    rows = panel.select("loan_id", "snapshot_date", "dpd", bad.alias("_bad"))
    rows = rows.withColumns(
        {
            "_prev_bad": F.lag("_bad").over(w),
            "_prev_date": F.lag("snapshot_date").over(w),
        }
    )
    continues = (
        F.coalesce(F.col("_prev_bad"), F.lit(False))
        & (F.add_months(F.col("_prev_date"), 1) == F.col("snapshot_date"))
    )
    rows = rows.withColumn(
        "_start", F.when(F.col("_bad") & ~F.coalesce(continues, F.lit(False)), 1).otherwise(0)
    )
    rows = rows.withColumn(
        "_streak", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        rows.where(F.col("_bad"))
        .groupBy("loan_id", "_streak")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.count(F.lit(1)).alias("months"),
            F.max("dpd").alias("max_dpd"),
        )
        .drop("_streak")
    )


def loan_lifecycle_summary(panel: DataFrame) -> DataFrame:
    """One row per loan over its observed history."""
    last = _latest_row(["Customer_ID", "loan_start_date", "tenure", "loan_amt", "balance", "overdue_amt"])
    return panel.groupBy("loan_id").agg(
        last.alias("_last"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("mob").alias("max_mob"),
        F.max("dpd").alias("max_dpd"),
        F.coalesce(F.bool_or(F.col("dpd") >= _D), F.lit(False)).alias("ever_30dpd"),
        F.sum(F.col("paid_amt").cast("double")).alias("paid_total"),
    ).select(
        "loan_id",
        F.col("_last.Customer_ID").alias("Customer_ID"),
        F.col("_last.loan_start_date").alias("loan_start_date"),
        F.col("_last.tenure").alias("tenure"),
        F.col("_last.loan_amt").alias("loan_amt"),
        "first_snapshot",
        "last_snapshot",
        "snapshots",
        "max_mob",
        "max_dpd",
        "ever_30dpd",
        F.col("_last.balance").alias("last_balance"),
        F.col("_last.overdue_amt").alias("last_overdue"),
        "paid_total",
    )


def early_exit_loans(panel: DataFrame) -> DataFrame:
    """Loans whose history stops before the final installment while the extract went on.

    The extract end is the latest snapshot date of the whole panel, planned as
    a scalar subquery (one value, computed once).
    """
    extract_end = panel.agg(F.max("snapshot_date")).scalar()
    last = panel.groupBy("loan_id").agg(
        _latest_row(["installment_num", "tenure", "balance"]).alias("_last")
    )
    return last.where(
        (F.col("_last.installment_num") < F.col("_last.tenure"))
        & (F.add_months(F.col("_last._at"), 1) <= extract_end)
    ).select(
        "loan_id",
        F.col("_last._at").alias("last_snapshot"),
        F.col("_last.installment_num").alias("last_installment"),
        F.col("_last.tenure").alias("tenure"),
        F.col("_last.balance").alias("last_balance"),
        (F.col("_last.balance") == 0).alias("paid_off"),
    )


def loan_history(panel: DataFrame, loan_id: str) -> DataFrame:
    """Full current history of one loan, oldest first.

    The filter is on the version window's partition key, so Catalyst pushes it
    below the window into the Parquet scan.
    """
    return panel.where(F.col("loan_id") == F.lit(loan_id)).orderBy("snapshot_date")


def loan_panel_gaps(latest: DataFrame) -> DataFrame:
    """Expected monthly snapshots between a loan's first and last that have no row.

    Expected dates are the first date plus k calendar months, k = 1, 2, ...
    while before the last date; one row per loan and missing date.  The
    candidates of a loan are bounded by its span in months.
    """
    keys = latest.select("loan_id", "snapshot_date")
    span = keys.groupBy("loan_id").agg(
        F.min("snapshot_date").alias("_first"), F.max("snapshot_date").alias("_last")
    )
    months = F.months_between(F.col("_last"), F.col("_first")).cast("int") + 1
    expected = (
        span.where(F.col("_last") > F.col("_first"))
        .select(
            "loan_id",
            "_first",
            "_last",
            F.explode(F.sequence(F.lit(1), F.greatest(months, F.lit(1)))).alias("_k"),
        )
        .select("loan_id", "_last", F.add_months(F.col("_first"), F.col("_k")).alias("missing_snapshot_date"))
        .where(F.col("missing_snapshot_date") < F.col("_last"))
        .drop("_last")
    )
    return expected.join(
        keys.withColumnRenamed("snapshot_date", "missing_snapshot_date"),
        ["loan_id", "missing_snapshot_date"],
        "left_anti",
    )


# ---------------------------------------------------------------------------
# Roll rates


def roll_pairs(panel: DataFrame) -> DataFrame:
    """Pairs of a loan's rows one calendar month apart, with their buckets."""
    frm = panel.select(
        "loan_id",
        F.add_months(F.col("snapshot_date"), 1).alias("snapshot_date"),
        dpd_bucket("dpd").alias("from_bucket"),
    )
    to = panel.select("loan_id", "snapshot_date", dpd_bucket("dpd").alias("to_bucket"))
    return frm.join(to, ["loan_id", "snapshot_date"])


def roll_rate_matrix(panel: DataFrame) -> DataFrame:
    """Month-to-month bucket transitions per later date, with row shares."""
    counts = roll_pairs(panel).groupBy("snapshot_date", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("loans")
    )
    w = Window.partitionBy("snapshot_date", "from_bucket")
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(w))


def roll_rate_projection(panel: DataFrame, steps: int = 6) -> DataFrame:
    """Project the latest month-start bucket mix forward with pooled roll rates.

    One global aggregation counts every pooled transition (a 6 x 6 matrix)
    and the bucket mix of the latest month-start date in the same pass; the
    matrix powers are then plain column arithmetic on that single row, one
    projection per step, and the result is exploded into (step, bucket) rows.
    A bucket with no outgoing pair stays where it is.
    """
    latest = panel.where(is_month_start()).agg(F.max("snapshot_date")).scalar()
    pairs = roll_pairs(panel).select(F.col("from_bucket").alias("_a"), F.col("to_bucket").alias("_b"))
    start = panel.where(F.col("snapshot_date") == latest).select(
        F.lit(None).cast("string").alias("_a"), dpd_bucket("dpd").alias("_b")
    )
    rows = pairs.unionByName(start)
    idx = {b: n for n, b in enumerate(DPD_BUCKETS)}
    a, b = F.col("_a"), F.col("_b")
    aggs = [
        F.count_if((a == F.lit(x)) & (b == F.lit(y))).alias(f"n{idx[x]}_{idx[y]}")
        for x in DPD_BUCKETS
        for y in DPD_BUCKETS
    ] + [F.count_if(a.isNull() & (b == F.lit(y))).alias(f"s{idx[y]}") for y in DPD_BUCKETS]
    one = rows.agg(*aggs)
    n = len(DPD_BUCKETS)
    probs = {}
    for i in range(n):
        total = sum((F.col(f"n{i}_{j}") for j in range(n)), F.lit(0))
        for j in range(n):
            probs[f"p{i}_{j}"] = F.when(total > 0, F.col(f"n{i}_{j}") / total).otherwise(
                F.lit(1.0 if i == j else 0.0)
            )
    start_total = sum((F.col(f"s{j}") for j in range(n)), F.lit(0))
    cur = one.select(
        *[c.alias(k) for k, c in probs.items()],
        *[(F.col(f"s{j}") / start_total).alias(f"v0_{j}") for j in range(n)],
    )
    for k in range(1, steps + 1):
        cur = cur.withColumns(
            {
                f"v{k}_{j}": sum(
                    (F.col(f"v{k - 1}_{i}") * F.col(f"p{i}_{j}") for i in range(n)), F.lit(0.0)
                )
                for j in range(n)
            }
        )
    cells = [
        F.struct(F.lit(k).alias("step"), F.lit(bucket).alias("bucket"), F.col(f"v{k}_{j}").alias("share"))
        for k in range(steps + 1)
        for j, bucket in enumerate(DPD_BUCKETS)
    ]
    return cur.select(F.explode(F.array(*cells)).alias("_c")).select(
        F.col("_c.step").cast("int").alias("step"),
        F.col("_c.bucket").alias("bucket"),
        F.coalesce(F.col("_c.share"), F.lit(0.0)).alias("share"),
    )


# ---------------------------------------------------------------------------
# Maturity and concentration


def label_coverage_by_vintage(panel: DataFrame, threshold: int = _D, mob: int = 6) -> DataFrame:
    """How far each origination month has matured into labels.

    Per vintage (month of ``loan_start_date``): loans seen in the panel,
    loans with a month-start row at the observation month (``labelled``),
    those labelled bad, the share labelled and the bad rate among them.  Loans
    are reduced to one row each first (a per-loan aggregate with map-side
    partial aggregation), so the vintage aggregation sees one row per loan.
    """
    at_mob = (F.col("mob") == mob) & is_month_start()
    per_loan = (
        panel.where(F.col("loan_start_date").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.min(F.trunc("loan_start_date", "month")).alias("vintage"),
            F.max(F.when(at_mob, 1).otherwise(0)).alias("_labelled"),
            F.max(F.when(at_mob & (F.col("dpd") >= threshold), 1).otherwise(0)).alias("_bad"),
        )
    )
    return (
        per_loan.groupBy("vintage")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("_labelled").cast("long").alias("labelled"),
            F.sum("_bad").cast("long").alias("bad_loans"),
        )
        .withColumns(
            {
                "coverage": F.col("labelled") / F.col("loans"),
                "bad_rate": F.when(F.col("labelled") > 0, F.col("bad_loans") / F.col("labelled")),
            }
        )
    )


def arrears_concentration(exposure: DataFrame) -> DataFrame:
    """Concentration of positive arrears across customers, per snapshot date.

    From customer exposure (one row per customer and date): customers in
    arrears, total arrears, the largest customer's share and the
    Herfindahl-Hirschman index (sum of squared shares).  Both are one
    aggregation per date over already-aggregated customer rows, so a heavy
    customer is a single row by then.
    """
    owing = exposure.where((F.col("overdue") > 0) & F.col("customer_id").isNotNull())
    per_date = owing.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("customers_in_arrears"),
        F.sum("overdue").alias("overdue"),
        F.max("overdue").alias("_largest"),
        F.sum(F.col("overdue") * F.col("overdue")).alias("_squares"),
    )
    return per_date.select(
        "snapshot_date",
        "customers_in_arrears",
        "overdue",
        (F.col("_largest") / F.col("overdue")).alias("largest_share"),
        (F.col("_squares") / (F.col("overdue") * F.col("overdue"))).alias("hhi"),
    )


def roll_rate_by_customer_segment(panel: DataFrame, heavy_share: float = 0.05) -> DataFrame:
    """Pooled bucket transitions for heavy customers versus the rest.

    A customer is heavy when it holds at least ``heavy_share`` of all panel
    rows (such as a partner platform).  At most ``1 / heavy_share`` customers
    can qualify, so the heavy list has a proven size bound and is broadcast;
    per-customer row counts are aggregated map-side first.  One row per
    (segment, from_bucket, to_bucket) with pooled pairs and the share of the
    segment's pairs leaving ``from_bucket``.
    """
    keyed = panel.withColumn("_customer", customer_key("Customer_ID"))
    total = keyed.agg(F.count(F.lit(1))).scalar()
    heavy = (
        keyed.groupBy("_customer")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where((F.col("_rows") >= total * F.lit(heavy_share)) & F.col("_customer").isNotNull())
        .select("_customer", F.lit("heavy").alias("segment"))
    )
    tagged = keyed.join(F.broadcast(heavy), "_customer", "left").withColumn(
        "segment", F.coalesce("segment", F.lit("other"))
    )
    frm = tagged.select(
        "loan_id",
        "segment",
        F.add_months(F.col("snapshot_date"), 1).alias("snapshot_date"),
        dpd_bucket("dpd").alias("from_bucket"),
    )
    to = panel.select("loan_id", "snapshot_date", dpd_bucket("dpd").alias("to_bucket"))
    counts = (
        frm.join(to, ["loan_id", "snapshot_date"])
        .groupBy("segment", "from_bucket", "to_bucket")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    return counts.withColumn(
        "share", F.col("loans") / F.sum("loans").over(Window.partitionBy("segment", "from_bucket"))
    )


def time_to_default_curve(panel: DataFrame, dpd: int = 30) -> DataFrame:
    """Share of loans that never defaulted, by month on book (Kaplan-Meier).

    A loan ends at its first month with ``dpd`` or more days past due (a
    default), or is censored at the last month it was seen.  Months at
    origination (0) don't count.  One row per month at which a loan ends.
    """
    late = F.min(F.when(F.col("dpd") >= dpd, F.col("mob")))
    ends = panel.where("mob >= 1").groupBy("loan_id").agg(late.alias("_default"), F.max("mob").alias("_last"))
    by_month = ends.groupBy(F.coalesce("_default", "_last").alias("mob")).agg(
        F.count("_default").alias("defaults"), F.count_if(F.col("_default").isNull()).alias("censored")
    )
    # A row for each month on book from here on.
    from_here = Window.orderBy("mob").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_month.withColumn("at_risk", F.sum(F.col("defaults") + F.col("censored")).over(from_here))
    survival = F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far)
    return at_risk.select("mob", "at_risk", "defaults", "censored", survival.alias("survival"))
