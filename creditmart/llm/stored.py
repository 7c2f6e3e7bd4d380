"""Intermediate tables of multi-step jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.stores import new_workspace


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor repeats only the
    step it was working on.  ``options`` are the writer's.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
