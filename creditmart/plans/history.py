"""The history table: every version of each loan snapshot, kept up to date as files arrive.

A merge takes the files that the touched dates already have together with the
new ones and closes, opens or splits versions as their order demands.  So files
may come late or twice: the table is the same as if all had come in order.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.versions import deliveries_of, delivered_silver, version_history
from ..schemas import SILVER_SCHEMA
from ..sources.versioned import read_dates, replace_dates

_FILE = T.StructType([T.StructField("listed", T.BooleanType()), T.StructField("received_at", T.TimestampType()), T.StructField("batch_id", T.LongType())])
HISTORY_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name != "collection_note"]
    + [
        T.StructField("version", T.IntegerType()),
        T.StructField("known_from", T.TimestampType()),
        T.StructField("known_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("files", T.LongType()),
        T.StructField("deliveries", T.ArrayType(_FILE)),
    ]
)


def read_history(spark: SparkSession, path: str, dates: Iterable[date] | None = None) -> DataFrame:
    """All versions of all loan snapshots, optionally of some dates only."""
    return read_dates(spark, path, HISTORY_SCHEMA, dates)


def merge_history(spark: SparkSession, ledger_rows: DataFrame, batches: DataFrame, path: str) -> None:
    """Add the ledger rows of some files to the history table."""
    new = delivered_silver(ledger_rows, batches)
    # A row for each date that some file touches.
    touched = [r["snapshot_date"] for r in new.select("snapshot_date").distinct().collect()]
    if not touched:
        return
    known = deliveries_of(read_history(spark, path, touched))
    replace_dates(version_history(known.unionByName(new.select(*known.columns))), path, touched)
