"""Runs of bronze, silver and gold that readers see all at once.

Each run writes its layers into a mart of its own under ``runs/``.  When all are
written, the run's dates switch to it in one step; until then readers keep the
layers of the runs before, which always belong together.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..sources import versioned
from ..sources.stores import Mart, read_bronze, read_gold, read_run_log, read_silver
from .layers import LAYER_JOBS, run_layers

READERS = {"bronze": read_bronze, "silver": read_silver, "gold": lambda spark, mart, dates: read_gold(spark, mart, dates=dates)}


def _mart(root: str, run: str) -> Mart:
    return Mart(f"{root}/runs/{run}")


def start_run(spark: SparkSession, root: str) -> str:
    """Name of a new run."""
    return versioned.new_version(spark, root)


def run_and_publish(
    spark: SparkSession, ledger: DataFrame, root: str, run: str, dates: Sequence[date], dpd: int = 30, mob: int = 6, layers: Sequence[str] = tuple(LAYER_JOBS)
) -> None:
    """Write the layers of ``dates`` that the run lacks, and publish them once none is missing.

    A run that stopped is finished by calling this again with its name and the
    same ledger.  ``layers`` may leave some to a later call; nothing is published before.
    """
    mart = _mart(root, run)

    def missing() -> list[str]:
        done = {r["job"] for r in read_run_log(spark, mart).where("status = 'succeeded'").select("job").distinct().collect()}
        return [x for x in LAYER_JOBS if x not in done]

    if todo := [x for x in missing() if x in layers]:
        run_layers(spark, ledger, mart, dates, dpd, mob, layers=todo)
    if not missing():
        versioned.publish(spark, root, run, dict.fromkeys(dates))


def read_published(spark: SparkSession, root: str, layer: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Rows of one layer as published, optionally of some dates only."""
    by_run: dict[str, list[date]] = {}
    for day, (run, _) in versioned.published(spark, root).items():
        if dates is None or day in dates:
            by_run.setdefault(run, []).append(day)
    parts = [READERS[layer](spark, _mart(root, run), own) for run, own in sorted(by_run.items())]
    # Runs may know different further columns.
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts or [READERS[layer](spark, _mart(root, "none"), [])])
