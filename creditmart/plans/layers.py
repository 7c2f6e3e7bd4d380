"""The layer jobs: bronze ingest, silver typing, gold labels, and backfills.

Each job takes the set of snapshot dates it owns, so a one-date run and a
multi-month backfill share one code path and one partitioned write per layer
(instead of one write per date).  Every write replaces only the owned
partitions and clears owned partitions that come out empty, so reruns are
repeatable.  Row counts per date are taken by an :class:`Observation` during
the write itself, placed in the writing stage, so they cost no extra scan and
are counted once even when tasks are retried.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.calendar import as_date, month_starts, parse_run_date
from ..functions.delinquency import label_definition_name
from ..functions.text import read_snapshot_date
from ..operators.labels import label_rows, labels_for_definitions
from ..operators.silver import silver_rows
from ..schemas import BRONZE_SCHEMA, DERIVED_COLUMNS, GOLD_SCHEMA, LEDGER_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from ..sources.stores import (
    Mart,
    all_other_columns,
    audit_rows,
    append_run_log,
    observed_counts,
    other_columns_by_date,
    per_date_counts,
    read_bronze,
    read_gold,
    read_silver,
    record_other_columns,
    write_audit,
    write_owned_partitions,
)
from ..sources.tables import other_columns

LAYER_JOBS = ["bronze_ingest", "silver_loan_daily", "gold_label_store"]


def _run_id(run_id: str | None) -> str:
    return run_id or uuid.uuid4().hex


def _utcnow() -> datetime:
    return datetime.now(timezone.utc)


def _record(spark: SparkSession, mart: Mart, audit: list | None, rows: list[tuple]) -> None:
    """Keep audit rows for a later single write, or write them now."""
    if audit is None:
        write_audit(spark, mart, rows)
    else:
        audit.extend(rows)


def bronze_rows(ledger: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Ledger rows whose snapshot date text reads as one of ``dates``, at midnight if it has a time.

    Text is kept exactly as given; the snapshot date becomes the date.
    Repeated rows, redeliveries and restatements are all kept.  Columns that
    the ledger lacks are NULL; those beyond the standard ones are kept as text,
    and get ``source_`` before their name if silver derives a column of that name.
    """
    snap = read_snapshot_date("snapshot_date")
    own = {"snapshot_date": snap}
    own |= {c: F.lit(None).cast("long" if c == "batch_id" else "string") for c in LEDGER_COLUMNS if c not in ledger.columns}
    derived = {c.lower() for c in DERIVED_COLUMNS}
    others = [F.col(f"`{c}`").cast("string").alias(f"source_{c}" if c.lower() in derived else c) for c in other_columns(ledger)]
    return ledger.where(snap.isin(sorted(set(dates)))).select(*(own.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS), *others)


def write_bronze(
    spark: SparkSession,
    ledger: DataFrame,
    mart: Mart,
    dates: Sequence[date],
    run_id: str | None = None,
    audit: list | None = None,
) -> dict[date, int]:
    """Land the ledger rows of ``dates`` into bronze; return rows per date.

    One rebalance by snapshot date keeps bronze files few and evenly sized
    (adaptive execution splits a heavy date into several files).
    """
    dates = sorted(set(dates))
    obs = Observation("bronze_rows")
    rows = bronze_rows(ledger, dates)
    seen = other_columns_by_date(spark, mart)
    others = list(dict.fromkeys([*all_other_columns(seen), *other_columns(rows)]))
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in others if c not in rows.columns}).select(*LEDGER_COLUMNS, *others)
    out = rows.hint("rebalance", "snapshot_date").observe(obs, per_date_counts("snapshot_date", dates))
    write_owned_partitions(
        out,
        mart.bronze,
        ["snapshot_date"],
        owned=[{"snapshot_date": d} for d in dates],
        written=lambda: {(d,): n for d, n in observed_counts(obs, dates).items()},
        schema=StructType([*BRONZE_SCHEMA.fields, *(StructField(c, StringType()) for c in others)]),
        fmt="csv",
    )
    if others:
        record_other_columns(spark, mart, dates, others)
    counts = observed_counts(obs, dates)
    _record(spark, mart, audit, audit_rows(_run_id(run_id), "bronze", counts))
    return counts


def write_silver(
    spark: SparkSession,
    mart: Mart,
    dates: Sequence[date],
    run_id: str | None = None,
    audit: list | None = None,
) -> dict[date, int]:
    """Type the bronze rows of ``dates`` and write them to silver.

    Bronze is already laid out by date, so this is a narrow scan-project-write
    with no shuffle.  Returns the bronze rows read per date.
    """
    dates = sorted(set(dates))
    obs = Observation("silver_rows")
    rows = silver_rows(read_bronze(spark, mart, dates))
    others = [c for c in rows.columns if c not in SILVER_COLUMNS]
    out = rows.select(*SILVER_COLUMNS, *others).observe(obs, per_date_counts("snapshot_date", dates))
    write_owned_partitions(
        out,
        mart.silver,
        ["snapshot_date"],
        owned=[{"snapshot_date": d} for d in dates],
        written=lambda: {(d,): n for d, n in observed_counts(obs, dates).items()},
        schema=StructType([*SILVER_SCHEMA.fields, *(StructField(c, StringType()) for c in others)]),
    )
    counts = observed_counts(obs, dates)
    _record(spark, mart, audit, audit_rows(_run_id(run_id), "silver", counts))
    return counts


def write_gold(
    spark: SparkSession,
    mart: Mart,
    dates: Sequence[date],
    dpd: int = 30,
    mob: int = 6,
    run_id: str | None = None,
    audit: list | None = None,
) -> dict[date, int]:
    """Publish labels of one definition for ``dates``; return silver rows read.

    Only the ``(label_def, date)`` partitions of this definition are replaced,
    so other definitions stay untouched.  Counts are taken before the month
    filter (silver rows read) and after it (labels written), in the same
    stage as the write.
    """
    dates = sorted(set(dates))
    name = label_definition_name(dpd, mob)
    read_obs, label_obs = Observation("gold_input"), Observation("gold_labels")
    silver = read_silver(spark, mart, dates).observe(
        read_obs, per_date_counts("snapshot_date", dates)
    )
    out = label_rows(silver, dpd, mob).observe(label_obs, per_date_counts("snapshot_date", dates))
    write_owned_partitions(
        out,
        mart.gold,
        ["label_def", "snapshot_date"],
        owned=[{"label_def": name, "snapshot_date": d} for d in dates],
        written=lambda: {(name, d): n for d, n in observed_counts(label_obs, dates).items()},
        schema=GOLD_SCHEMA,
    )
    counts = observed_counts(read_obs, dates)
    _record(spark, mart, audit, audit_rows(_run_id(run_id), "gold", counts, label_def=name))
    return counts


def write_gold_definitions(
    spark: SparkSession,
    mart: Mart,
    dates: Sequence[date],
    definitions: DataFrame,
    run_id: str | None = None,
) -> list[tuple[str, int, int]]:
    """Publish every definition ``(label_def, dpd, mob)`` in one partitioned write.

    Each definition owns its own ``label_def`` partitions, so writing one
    never changes another's rows.  The definitions table is configuration
    (a handful of rows); its rows are read on the driver to name the owned
    partitions.
    """
    dates = sorted(set(dates))
    defs = [(r["label_def"], int(r["dpd"]), int(r["mob"])) for r in definitions.collect()]
    if not defs:
        return defs
    names = sorted({d[0] for d in defs})
    obs = Observation("gold_definitions")
    # The definitions and dates that got labels; one entry for each owned partition at most.
    filled = F.to_json(F.collect_set(F.struct("label_def", F.col("snapshot_date").cast("string").alias("date"))))
    out = labels_for_definitions(read_silver(spark, mart, dates), definitions).observe(obs, filled.alias("filled"))

    def written() -> dict[tuple[str, date], int]:
        return {(x["label_def"], date.fromisoformat(x["date"])): 1 for x in json.loads(obs.get["filled"] or "[]")}

    write_owned_partitions(
        out,
        mart.gold,
        ["label_def", "snapshot_date"],
        owned=[{"label_def": n, "snapshot_date": d} for n in names for d in dates],
        written=written,
        schema=GOLD_SCHEMA,
    )
    return defs


# ---------------------------------------------------------------------------
# One-date jobs


def bronze_ingest(spark: SparkSession, ledger: DataFrame, mart: Mart, snapshot_date: str) -> DataFrame:
    """Land one snapshot date (text ``YYYY-MM-DD``) into bronze; return its rows.

    The date is validated before anything is written; only that date's
    partition is replaced (or cleared when no ledger row matches it).
    """
    d = parse_run_date(snapshot_date)
    write_bronze(spark, ledger, mart, [d])
    return read_bronze(spark, mart, [d])


def silver_loan_daily(spark: SparkSession, mart: Mart, snapshot_date: str) -> DataFrame:
    """Type one bronze snapshot into silver; return that date's silver rows."""
    d = parse_run_date(snapshot_date)
    write_silver(spark, mart, [d])
    return read_silver(spark, mart, [d])


def gold_label_store(
    spark: SparkSession, mart: Mart, snapshot_date: str, dpd: int = 30, mob: int = 6
) -> DataFrame:
    """Publish one date's labels of one definition; return them."""
    d = parse_run_date(snapshot_date)
    write_gold(spark, mart, [d], dpd, mob)
    return read_gold(spark, mart, label_definition_name(dpd, mob), [d])


# ---------------------------------------------------------------------------
# Backfills


def run_layers(
    spark: SparkSession,
    ledger: DataFrame,
    mart: Mart,
    dates: Sequence[date],
    dpd: int = 30,
    mob: int = 6,
    layers: Sequence[str] = tuple(LAYER_JOBS),
    run_id: str | None = None,
    log_runs: bool = True,
) -> dict[str, dict[date, int]]:
    """Run the given layers, in order, for a set of dates (one write per layer).

    The row-count audit and the run log of all layers are appended once at
    the end (also when a layer fails, with its failure logged).
    """
    run_id = _run_id(run_id)
    name = label_definition_name(dpd, mob)
    counts: dict[str, dict[date, int]] = {}
    audit: list[tuple] = []
    runs: list[tuple] = []
    try:
        for job in LAYER_JOBS:
            if job not in layers or not dates:
                continue
            started = _utcnow()
            status = "failed"
            try:
                if job == "bronze_ingest":
                    counts[job] = write_bronze(spark, ledger, mart, dates, run_id, audit)
                elif job == "silver_loan_daily":
                    counts[job] = write_silver(spark, mart, dates, run_id, audit)
                else:
                    counts[job] = write_gold(spark, mart, dates, dpd, mob, run_id, audit)
                status = "succeeded"
            finally:
                runs += layer_run_rows(
                    job, dates, name if job == "gold_label_store" else None, status, started, _utcnow()
                )
    finally:
        write_audit(spark, mart, audit)
        if log_runs:
            append_run_log(spark, mart, runs)
    return counts


def layer_run_rows(
    job: str,
    dates: Sequence[date],
    label_def: str | None,
    status: str,
    started: datetime,
    finished: datetime | None,
) -> list[tuple]:
    """Run-log rows, one per date of a layer run (ids increase with time)."""
    base = time.time_ns() // 1000
    return [
        (base + i, job, d.isoformat(), label_def, status, started, finished)
        for i, d in enumerate(sorted(dates))
    ]


def medallion_backfill(
    spark: SparkSession,
    ledger: DataFrame,
    mart: Mart,
    start: str | date = "2023-01-01",
    end: str | date = "2024-12-01",
    dpd: int = 30,
    mob: int = 6,
) -> DataFrame:
    """Bronze, silver and gold for every month start of a range; return gold.

    Three partitioned writes in total, whatever the number of months.  Dates
    that are not month starts are not loaded.  Running the same range twice
    gives the same tables.
    """
    dates = month_starts(start, end)
    run_layers(spark, ledger, mart, dates, dpd, mob)
    return read_gold(spark, mart, label_definition_name(dpd, mob), dates)


def multi_definition_label_store(
    spark: SparkSession,
    mart: Mart,
    definitions: DataFrame,
    start: str | date = "2023-01-01",
    end: str | date = "2024-12-01",
) -> DataFrame:
    """Publish every given definition over the month starts of a range.

    Expects silver to hold those dates; returns the store rows of the
    published definitions and dates.
    """
    dates = month_starts(start, end)
    defs = write_gold_definitions(spark, mart, dates, definitions)
    names = sorted({d[0] for d in defs})
    return read_gold(spark, mart, dates=dates).where(F.col("label_def").isin(names))


def label_store_read(
    spark: SparkSession,
    mart: Mart,
    label_def: str = "30dpd_6mob",
    date_from: str | date = "2023-07-01",
    date_to: str | date = "2024-06-30",
) -> DataFrame:
    """One definition's labels over a date range; reads only those partitions."""
    return read_gold(spark, mart, label_def, date_from=as_date(date_from), date_to=as_date(date_to))
