"""Restarting a stopped backfill from its run log.

The run log has one row per job run and date argument.  A month is pending in
a layer when the layer's latest run for it (largest ``started_at``, ties by
larger ``run_id``) did not succeed, or never happened, or when the month is
pending in an earlier layer.  A restart reruns only the pending months, layer
by layer, and appends its own runs to the log, so restarting again after
success reruns nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_spine, month_starts
from ..functions.delinquency import label_definition_name
from ..sources.stores import Mart, read_gold, read_run_log
from .layers import LAYER_JOBS, run_layers


def backfill_restart_plan(
    run_log: DataFrame,
    start: str | date = "2023-01-01",
    end: str | date = "2024-12-01",
    label_def: str = "30dpd_6mob",
) -> DataFrame:
    """Pending ``(job, snapshot_date)`` pairs with the latest run's status.

    A run belongs to a month only when its date argument is that month
    written ``YYYY-MM-DD`` exactly; gold runs count only for ``label_def``.
    The calendar and the layer list are expanded with ``explode`` (a few
    dozen rows), and the latest run per layer and month is a windowed top-1.
    """
    spark = run_log.sparkSession
    layers = F.array(
        *[F.struct(F.lit(i).alias("layer_pos"), F.lit(j).alias("job")) for i, j in enumerate(LAYER_JOBS)]
    )
    grid = (
        month_spine(spark, start, end)
        .select("snapshot_date", F.explode(layers).alias("_l"))
        .select("snapshot_date", "_l.layer_pos", "_l.job")
        .withColumn("_text", F.date_format("snapshot_date", "yyyy-MM-dd"))
    )
    runs = run_log.where(
        F.col("job").isin(LAYER_JOBS)
        & ((F.col("job") != "gold_label_store") | (F.col("label_def") == F.lit(label_def)))
    )
    latest = (
        runs.withColumn(
            "_pos",
            F.row_number().over(
                Window.partitionBy("job", "snapshot_date").orderBy(
                    F.col("started_at").desc(), F.col("run_id").desc()
                )
            ),
        )
        .where(F.col("_pos") == 1)
        .select("job", F.col("snapshot_date").alias("_text"), F.col("status").alias("last_status"))
    )
    status = grid.join(latest, ["job", "_text"], "left")
    not_ok = F.when(F.coalesce(F.col("last_status"), F.lit("")) == "succeeded", 0).otherwise(1)
    upto = Window.partitionBy("snapshot_date").orderBy("layer_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        status.withColumn("_pending", F.max(not_ok).over(upto))
        .where(F.col("_pending") == 1)
        .select("job", "snapshot_date", "last_status")
    )


def pending_dates(plan: DataFrame) -> dict[str, list[date]]:
    """The work list per layer.  It is bounded by calendar months x layers."""
    out: dict[str, list[date]] = {j: [] for j in LAYER_JOBS}
    for row in plan.select("job", "snapshot_date").collect():
        out[row["job"]].append(row["snapshot_date"])
    return {j: sorted(ds) for j, ds in out.items()}


def backfill_restart(
    spark: SparkSession,
    ledger: DataFrame,
    mart: Mart,
    start: str | date = "2023-01-01",
    end: str | date = "2024-12-01",
    dpd: int = 30,
    mob: int = 6,
) -> DataFrame:
    """Rerun the pending months of each layer, in layer order; return gold.

    The run log read is the mart's own.  Each rerun appends one run-log row
    per date and layer with its status.  The output is the whole range of the
    label store after the restart.
    """
    name = label_definition_name(dpd, mob)
    plan = backfill_restart_plan(read_run_log(spark, mart), start, end, name)
    work = pending_dates(plan)
    for job in LAYER_JOBS:
        if work[job]:
            run_layers(spark, ledger, mart, work[job], dpd, mob, layers=[job])
    return read_gold(spark, mart, name, month_starts(start, end))
