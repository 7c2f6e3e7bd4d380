"""Analyses of the label store: prevalence, agreement, rollups, restatements."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.delinquency import default_label, label_definition_name
from ..functions.text import customer_key
from .silver import silver_rows
from .versions import latest_version


def label_prevalence_by_snapshot(store: DataFrame) -> DataFrame:
    """Per definition and date: labels, bad labels and the bad rate."""
    return (
        store.groupBy("label_def", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("labels"), F.count_if(F.col("label") == 1).alias("bad"))
        .withColumn("bad_rate", F.col("bad") / F.col("labels"))
    )


def customer_label_rollup(store: DataFrame) -> DataFrame:
    """Per customer and definition: labelled loans and loans ever labelled bad.

    Loans are first reduced to one row per (customer, definition, loan), so
    the distinct counts become plain counts and sums.
    """
    per_loan = (
        store.withColumn("customer_id", customer_key("Customer_ID"))
        .groupBy("customer_id", "label_def", "loan_id")
        .agg(F.max("label").alias("_label"))
    )
    return per_loan.groupBy("customer_id", "label_def").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("_label") == 1).alias("bad_loans"),
    )


def label_definition_agreement(store: DataFrame, definitions: list[str]) -> DataFrame:
    """How often two definitions agree on the same loan, for every pair.

    ``definitions`` is the (small, configured) list of definition names.  The
    loan's label under each definition is pivoted into one column per
    definition, so every pair is scored in a single aggregation, without a
    self-join.
    """
    names = sorted(set(definitions))
    per_loan = store.groupBy("loan_id").pivot("label_def", names).agg(F.max("label"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    if not pairs:
        return store.sparkSession.createDataFrame(
            [], "def_a string, def_b string, loans bigint, both_bad bigint, only_a_bad bigint, "
            "only_b_bad bigint, agreement double"
        )
    aggs = []
    for n, (a, b) in enumerate(pairs):
        ca, cb = F.col(f"`{a}`"), F.col(f"`{b}`")
        both = ca.isNotNull() & cb.isNotNull()
        aggs += [
            F.count_if(both).alias(f"l{n}"),
            F.count_if(both & (ca == 1) & (cb == 1)).alias(f"bb{n}"),
            F.count_if(both & (ca == 1) & (cb != 1)).alias(f"oa{n}"),
            F.count_if(both & (ca != 1) & (cb == 1)).alias(f"ob{n}"),
        ]
    one = per_loan.agg(*aggs)
    cells = [
        F.struct(
            F.lit(a).alias("def_a"),
            F.lit(b).alias("def_b"),
            F.col(f"l{n}").alias("loans"),
            F.col(f"bb{n}").alias("both_bad"),
            F.col(f"oa{n}").alias("only_a_bad"),
            F.col(f"ob{n}").alias("only_b_bad"),
        )
        for n, (a, b) in enumerate(pairs)
    ]
    return (
        one.select(F.explode(F.array(*cells)).alias("_p"))
        .select("_p.*")
        .where(F.col("loans") > 0)
        .withColumn(
            "agreement",
            (F.col("loans") - F.col("only_a_bad") - F.col("only_b_bad")) / F.col("loans"),
        )
    )


def loan_date_labels(gold: DataFrame) -> DataFrame:
    """A loan's label on a date: the largest over its rows."""
    return gold.groupBy("loan_id", "snapshot_date").agg(F.max("label").alias("label"))


def restatement_label_impact(delivered: DataFrame, current: DataFrame) -> DataFrame:
    """Loan-dates whose label differs between two label stores (or is one-sided)."""
    d = loan_date_labels(delivered).withColumnRenamed("label", "delivered_label")
    c = loan_date_labels(current).withColumnRenamed("label", "current_label")
    return (
        d.join(c, ["loan_id", "snapshot_date"], "full_outer")
        .where(~F.col("delivered_label").eqNullSafe(F.col("current_label")))
        .select("loan_id", "snapshot_date", "delivered_label", "current_label")
    )


def labels_as_of_receipt(
    ledger: DataFrame,
    batches: DataFrame,
    as_of: datetime,
    dpd: int = 30,
    mob: int = 6,
) -> DataFrame:
    """The label store computable from only the files received by ``as_of``.

    Files received later, and rows of files missing from the manifest, are
    invisible; among the visible files the latest received version of each
    loan snapshot wins, then the silver and gold rules apply on month starts.
    """
    visible = batches.where(F.col("received_at") <= F.lit(as_of)).select("batch_id", "received_at")
    rows = ledger.join(visible.select("batch_id"), "batch_id", "left_semi")
    latest = latest_version(rows, visible)
    silver = silver_rows(latest)
    return silver.where((F.dayofmonth("snapshot_date") == 1) & (F.col("mob") == mob)).select(
        "loan_id",
        "Customer_ID",
        default_label("dpd", dpd).alias("label"),
        F.lit(label_definition_name(dpd, mob)).alias("label_def"),
        "snapshot_date",
        "received_at",
    )


def label_store_backtest(panel: DataFrame, definitions: DataFrame, dates: list[date]) -> DataFrame:
    """How many loans labelled bad on ``dates`` were still bad when next seen, by definition and vintage.

    ``definitions`` (``label_def``, ``dpd``, ``mob``) is a configuration table.
    The vintage is the month of the loan's start; loans without one are left
    out.  A loan not seen again counts as labelled but not as observed.
    """
    by_date = Window.partitionBy("loan_id").orderBy("snapshot_date")
    seen = panel.select(
        "mob",
        "snapshot_date",
        F.trunc("loan_start_date", "month").alias("vintage"),
        F.col("dpd").alias("_dpd"),
        F.lead("snapshot_date").over(by_date).isNotNull().alias("_observed"),
        F.lead("dpd").over(by_date).alias("_next_dpd"),
    ).where(F.col("snapshot_date").isin(dates) & F.col("vintage").isNotNull())
    bad = seen.join(F.broadcast(definitions), "mob").where(F.col("_dpd") >= F.col("dpd"))
    counts = bad.groupBy("label_def", "dpd", "mob", "vintage").agg(
        F.count(F.lit(1)).alias("labelled_bad"),
        F.count_if("_observed").alias("observed"),
        F.count_if(F.col("_next_dpd") >= F.col("dpd")).alias("still_bad"),
    )
    rate = F.when(F.col("observed") > 0, F.col("still_bad") / F.col("observed"))
    return counts.withColumn("still_bad_rate", rate)
