"""Whether the loans to be scored still look like those that a model learned from."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shares below this count as this much, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def input_drift(rows: DataFrame, columns: list[str], known_by: date, bins: int = 10) -> DataFrame:
    """Population stability index of each column on every ``snapshot_date`` after ``known_by``.

    The rows up to ``known_by`` are the baseline.  Their values, in order, are
    cut into ``bins`` equal parts; equal cut points count once.  A date whose
    values fall into the parts as the baseline's do has an index of 0.  Returns
    ``snapshot_date``, ``column_name``, ``row_count`` and ``psi``; nothing
    without a baseline.  NULL values fall into the first part.

    Equal values are counted before anything is sorted, and the sort is by
    column, over the baseline's different values only.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns)))
    later = F.when(F.col("snapshot_date") > F.lit(known_by), F.col("snapshot_date")).alias("later")
    each = rows.where("snapshot_date is not null").select(later, values.alias("x")).select("later", "x.*")
    counts = each.groupBy("later", "column_name", "value").agg(F.count("*").alias("n"))

    column = Window.partitionBy("column_name")
    ranked = counts.where("later is null").withColumn("upto", F.sum("n").over(column.orderBy("value"))).withColumn("all", F.sum("n").over(column))
    # The k-th cut point is the value at position ceil(k * all / bins).
    cut_here = F.floor((F.col("upto") * bins) / F.col("all")) > F.floor(((F.col("upto") - F.col("n")) * bins) / F.col("all"))
    cut_here &= (F.col("upto") - F.col("n")) * bins < F.col("all") * (bins - 1)
    cuts = ranked.groupBy("column_name").agg(F.collect_list(F.when(cut_here, F.col("value"))).alias("cuts"))

    below = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    binned = counts.join(F.broadcast(cuts), "column_name").groupBy("later", "column_name", F.greatest(below, F.lit(0)).alias("bin"), F.size("cuts").alias("last")).agg(F.sum("n").alias("n"))
    held = F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("held")
    shares = binned.groupBy("later", "column_name", "last").agg(held, F.sum("n").alias("row_count"))
    known = shares.where("later is null").select("column_name", F.col("held").alias("known"), F.col("row_count").alias("known_count"))

    def share(held: str, count: str, part):
        return F.greatest(F.coalesce(F.try_element_at(held, part), F.lit(0)) / F.col(count), F.lit(LEAST_SHARE))

    def distance(part):
        now, then = share("held", "row_count", part), share("known", "known_count", part)
        return (now - then) * F.log(now / then)

    psi = F.aggregate(F.transform(F.sequence(F.lit(0), "last"), distance), F.lit(0.0), lambda total, x: total + x)
    months = shares.where("later is not null").join(F.broadcast(known), "column_name")
    return months.select(F.col("later").alias("snapshot_date"), "column_name", "row_count", psi.alias("psi"))
