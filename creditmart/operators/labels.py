"""Gold: point-in-time default labels from silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.delinquency import default_label, label_definition_name
from ..schemas import GOLD_COLUMNS


def label_rows(silver: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Labels of the silver rows observed at month on book ``mob``.

    label = 1 when ``dpd >= dpd`` at exactly that month (NULL dpd is 0); a
    loan that cured earlier is 0 and a loan with no row at that month gets no
    label.  Repeated silver rows give repeated labels.
    """
    return (
        silver.where(F.col("mob") == F.lit(int(mob)))
        .withColumns(
            {
                "label": default_label("dpd", int(dpd)),
                "label_def": F.lit(label_definition_name(dpd, mob)),
            }
        )
        .select(*GOLD_COLUMNS)
    )


def labels_for_definitions(silver: DataFrame, definitions: DataFrame) -> DataFrame:
    """Labels of every definition ``(label_def, dpd, mob)`` in one plan.

    The definitions table is tiny and fixed in size, so it joins as a
    broadcast on ``mob``; each silver row appears once per definition that
    observes its month on book.
    """
    defs = definitions.select(
        "label_def", F.col("dpd").alias("_dpd"), F.col("mob").alias("_def_mob")
    )
    return (
        silver.join(F.broadcast(defs), F.col("mob") == F.col("_def_mob"))
        .withColumn("label", F.when(F.col("dpd") >= F.col("_dpd"), 1).otherwise(0).cast("int"))
        .select(*GOLD_COLUMNS)
    )
