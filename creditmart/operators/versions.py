"""Versions of loan snapshots: exact copies, restatements and the current row.

The same loan snapshot can arrive several times: as exact copies within one
file, in a redelivered file under a new ``batch_id``, or restated with changed
values in a later file.  These operators resolve that, shuffling only on the
loan-snapshot key (which is never hot) and aggregating map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import read_date
from ..schemas import LEDGER_COLUMNS, SILVER_COLUMNS
from .silver import derive_delinquency, silver_rows
from .typing import enforce_schema

# The columns that make up one version of a loan snapshot.
VERSION_COLUMNS = [
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
]

# Silver columns whose change makes a new version: all but the key, the file and the collectors' note.
SILVER_VALUES = [c for c in SILVER_COLUMNS if c not in ("loan_id", "snapshot_date", "batch_id", "collection_note")]


def with_read_snapshot_date(ledger: DataFrame, name: str = "_snapshot") -> DataFrame:
    return ledger.withColumn(name, read_date("snapshot_date"))


def exact_dedup(ledger: DataFrame) -> DataFrame:
    """One row per distinct ledger row (all columns, NULL equal to NULL) and its copies.

    Nearly all rows are distinct, so they move first and are counted where
    they arrive: counting before that would hold all rows of a task in memory
    and move as many.
    """
    return ledger.repartition(*LEDGER_COLUMNS).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def latest_version(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Current version of each loan snapshot: the row of the latest received file.

    Key: ``loan_id`` and the date its ``snapshot_date`` text reads as (rows
    whose date does not read are left out).  The row of the batch with the
    latest ``received_at`` wins, ties by larger ``batch_id``; a batch missing
    from the manifest ranks below all others.  Output: the ledger columns with
    ``snapshot_date`` as a date, plus ``received_at``.
    """
    return _latest_received(_dated(ledger), batches)


def _dated(ledger: DataFrame) -> DataFrame:
    """The standard columns of the rows whose snapshot date reads, with it as a date."""
    rows = with_read_snapshot_date(ledger).where(F.col("_snapshot").isNotNull())
    return rows.select(*(F.col("_snapshot").alias(c) if c == "snapshot_date" else F.col(c) for c in LEDGER_COLUMNS))


def _latest_received(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Of the rows of each loan snapshot the one that was received last, with its ``received_at``.

    The manifest has one row per landing file, so it is small next to the
    ledger; the planner broadcasts it when its size allows and shuffles
    otherwise.  The window keeps one row per key: Spark plans it as a per-key
    top-1 inside each task before the shuffle and again after it, so even a
    key repeated across a large share of all rows (a file delivered many
    times) is reduced to one row per task before anything moves.
    """
    order = Window.partitionBy("loan_id", "snapshot_date").orderBy(
        F.col("received_at").desc_nulls_last(), F.col("batch_id").desc()
    )
    return (
        rows.join(batches.select("batch_id", "received_at"), "batch_id", "left")
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(*LEDGER_COLUMNS, "received_at")
    )


def current_panel(ledger: DataFrame, batches: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """The current panel: silver derivations over the latest version of each row.

    One row per loan and snapshot date, month starts and mid-month alike.
    Values are typed before the rows are sorted and moved, since numbers take
    less room than their text; what derives from them is added afterwards.
    """
    latest = _latest_received(enforce_schema(_dated(ledger)), batches)
    if not keep_received_at:
        latest = latest.drop("received_at")
    return derive_delinquency(latest)


def conflicting_restatements(ledger: DataFrame) -> DataFrame:
    """Loan snapshots delivered in differing versions, and which columns differ.

    The rows move once, to where their key is.  Two aggregations follow there:
    distinct versions per key (with their batches) first,
    then per key the number of versions and, per column, whether its text
    (NULL counted as a value) takes more than one value.  Text is compared by
    a 64-bit hash, which keeps the rows of both aggregations small.
    """
    key = ["loan_id", "_snapshot"]
    rows = with_read_snapshot_date(ledger).where(F.col("_snapshot").isNotNull()).select(*key, *VERSION_COLUMNS, "batch_id").repartition(*key)
    rows = rows.select(*key, "batch_id", *(F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in VERSION_COLUMNS))
    versions = rows.groupBy(*key, *VERSION_COLUMNS).agg(
        F.countDistinct("batch_id").alias("_batches")
    )
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("_batches").alias("batches")]
    for c in VERSION_COLUMNS:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"_null_{c}"),
            F.count(F.col(c)).alias(f"_set_{c}"),
        ]
    per_key = versions.groupBy(*key).agg(*aggs).where(F.col("versions") >= 2)
    changed = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_null_{c}") > 0) & (F.col(f"_set_{c}") > 0)),
            F.lit(c),
        )
        for c in sorted(VERSION_COLUMNS)
    ]
    return per_key.select(
        "loan_id",
        F.col("_snapshot").alias("snapshot_date"),
        F.col("versions").cast("long"),
        F.col("batches").cast("long"),
        F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_columns"),
    )




def delivered_silver(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Silver rows of every loan snapshot as each file delivered it, with the file's ``received_at``."""
    rows = with_read_snapshot_date(ledger).where(F.col("_snapshot").isNotNull()).withColumn("snapshot_date", F.col("_snapshot"))
    return silver_rows(rows.select(*LEDGER_COLUMNS).join(batches.select("batch_id", "received_at"), "batch_id", "left"))


def version_history(delivered: DataFrame) -> DataFrame:
    """Every version of each loan snapshot with the time it was in force.

    Files count in the order they were received, then by ``batch_id``; those
    without ``received_at`` come first.  Neighbouring files that say the same
    form one version.  Each version has its silver values; its number
    ``version``; ``batch_id`` and ``known_from`` of its first file; ``known_to``,
    when the next one came; ``is_current``; its number of ``files``; and
    ``deliveries``, the files themselves, from which a later merge can start.
    A file given twice counts once.
    """
    snapshot = Window.partitionBy("loan_id", "snapshot_date")
    in_order = snapshot.orderBy(F.col("received_at").asc_nulls_first(), "batch_id")
    values = F.struct(*SILVER_VALUES)
    rows = delivered.select("loan_id", "snapshot_date", values.alias("values"), "received_at", "batch_id")
    changed = ~F.col("values").eqNullSafe(F.lag("values").over(in_order))
    rows = rows.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_order).cast("int"))
    # Grouped as the window is, so nothing moves again.
    files = F.array_sort(F.collect_set(F.struct(F.col("received_at").isNotNull().alias("listed"), "received_at", "batch_id")))
    found = rows.groupBy("loan_id", "snapshot_date", "version").agg(F.first("values").alias("values"), files.alias("deliveries"))
    found = found.withColumn("known_from", F.col("deliveries")[0]["received_at"])
    after = snapshot.orderBy("version")
    found = found.withColumn("known_to", F.lead("known_from").over(after)).withColumn("is_current", F.lead("version").over(after).isNull())
    own = {"batch_id": F.col("deliveries")[0]["batch_id"]} | {c: F.col("values")[c] for c in SILVER_VALUES}
    silver = [own.get(c, F.col(c)).alias(c) for c in SILVER_COLUMNS if c != "collection_note"]
    return found.select(*silver, "version", "known_from", "known_to", "is_current", F.size("deliveries").cast("long").alias("files"), "deliveries")


def deliveries_of(history: DataFrame) -> DataFrame:
    """The rows that ``version_history`` was made from, one for each file and loan snapshot."""
    rows = history.withColumn("file", F.explode("deliveries"))
    return rows.select("loan_id", "snapshot_date", *SILVER_VALUES, F.col("file.received_at").alias("received_at"), F.col("file.batch_id").alias("batch_id"))


def changed_rows(older: DataFrame, newer: DataFrame, key: list[str]) -> DataFrame:
    """What turns ``older`` into ``newer``, two tables of the same columns in which ``key`` doesn't repeat.

    One row for each key that differs: ``change`` is 'added', 'removed' or
    'changed'; ``changed_columns`` names the columns that differ in a changed
    row, sorted, and is NULL otherwise; the other columns hold the newer row,
    or the older one if it was removed.  NULL equals NULL.
    """
    rest = sorted(c for c in newer.columns if c not in key)
    a = older.select(*(F.col(c).alias(f"_{c}") for c in key), F.struct(*older.columns).alias("older"))
    b = newer.select(*(F.col(c).alias(f"new_{c}") for c in key), F.struct(*older.columns).alias("newer"))
    both = a.join(b, [F.col(f"_{c}").eqNullSafe(F.col(f"new_{c}")) for c in key], "full")
    differ = F.filter(F.array(*(F.when(~F.col("older")[c].eqNullSafe(F.col("newer")[c]), c) for c in rest)), lambda x: x.isNotNull())
    change = F.when(F.col("older").isNull(), "added").when(F.col("newer").isNull(), "removed").when(F.size("columns") > 0, "changed")
    found = both.withColumn("columns", differ).withColumn("change", change).where("change is not null")
    row = F.coalesce("newer", "older")
    return found.select("change", F.when(F.col("change") == "changed", F.col("columns")).alias("changed_columns"), *(row[c].alias(c) for c in newer.columns))


def all_changed(rows: DataFrame, change: str) -> DataFrame:
    """``changed_rows`` for rows that only one of the tables has: all of them are 'added', or 'removed'."""
    return rows.select(F.lit(change).alias("change"), F.lit(None).cast("array<string>").alias("changed_columns"), *rows.columns)
