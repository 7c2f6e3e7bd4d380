"""Probability that a young loan gets a bad default label, from its first months on book."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.stores import new_workspace

#: Month on book at which loans are scored.
SCORED_MOB = 3
FEATURES = ["missed", "most_missed", "months_behind", "share_paid", "behind_now", "paid_ahead", "log_amount", "tenure", "share_due"]


def loan_features(panel: DataFrame, mob: int = SCORED_MOB) -> DataFrame:
    """What a loan's rows up to month ``mob`` say of it: ``loan_id``, ``snapshot_date`` and ``FEATURES``, never NULL.

    ``panel`` has one silver row for each loan and snapshot date.  Later rows don't matter.
    """
    so_far = Window.partitionBy("loan_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    missed = F.least(F.greatest(F.col("installments_missed"), F.lit(0)), F.lit(12)).cast("double")
    due, paid = F.sum(F.col("due_amt").cast("double")).over(so_far), F.sum(F.col("paid_amt").cast("double")).over(so_far)
    values = {
        "missed": missed,
        "most_missed": F.max(missed).over(so_far),
        "months_behind": F.count_if(F.col("overdue_amt") > 0).over(so_far).cast("double"),
        "share_paid": F.least(F.greatest(F.try_divide(paid, due), F.lit(0.0)), F.lit(2.0)),
        "behind_now": (F.col("overdue_amt") > 0).cast("double"),
        "paid_ahead": (F.col("overdue_amt") < 0).cast("double"),
        "log_amount": F.log1p(F.greatest(F.col("loan_amt").cast("double"), F.lit(0.0))),
        "tenure": F.col("tenure").cast("double"),
        "share_due": F.least(F.greatest(F.try_divide(F.col("due_amt").cast("double"), F.col("loan_amt").cast("double")), F.lit(0.0)), F.lit(1.0)),
    }
    rows = panel.select("loan_id", "snapshot_date", "mob", *(F.coalesce(values[c], F.lit(0.0)).alias(c) for c in FEATURES))
    return rows.where(F.col("mob") == mob).drop("mob")


def loan_labels(labels: DataFrame) -> DataFrame:
    """One label for each loan: the largest of its rows."""
    return labels.groupBy("loan_id").agg(F.max("label").alias("label"))


def train(panel: DataFrame, labels: DataFrame, known_by: date, path: str) -> None:
    """Learn from the panel and label rows up to ``known_by``, and save the model under ``path``."""
    known = F.col("snapshot_date") <= F.lit(known_by)
    rows, kept = loan_features(panel.where(known)).join(loan_labels(labels.where(known)), "loan_id"), new_workspace(panel.sparkSession, "training-rows")
    # Each step of the fit, and the sort, reads its rows anew.
    rows.write.parquet(kept)
    rows = panel.sparkSession.read.schema(rows.schema).parquet(kept).orderBy("loan_id")
    steps = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
    ]
    Pipeline(stages=steps).fit(rows).write().save(path)


def score(panel: DataFrame, path: str) -> DataFrame:
    """Loans at month ``SCORED_MOB`` with the saved model's ``probability`` of a bad label."""
    scored = PipelineModel.load(path).transform(loan_features(panel))
    return scored.select("loan_id", "snapshot_date", vector_to_array("probability")[1].alias("probability"))
