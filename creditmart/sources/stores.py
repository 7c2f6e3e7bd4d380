"""The bronze, silver and gold stores, the row-count audit and the run log.

Layout under a mart root (any Hadoop-compatible path)::

    bronze/snapshot_date=YYYY-MM-DD/part-*.csv       headered CSV, text as given
    silver/snapshot_date=YYYY-MM-DD/part-*.parquet   typed and derived rows
    gold/label_def=NAME/snapshot_date=YYYY-MM-DD/    default labels
    audit/                                           rows loaded per layer and date
    run_log/                                         one row per job run and date
    loaded_files/                                    files whose rows the layers hold
    other_columns/                                   columns beyond the standard ones, by date

Every layer write is one partitioned write that replaces only the partitions
the run owns (dynamic partition overwrite); an owned partition that receives no
rows is overwritten with an empty file so that its old rows disappear.  Reads
name their schema, so an empty or cleared store still reads with all of its
columns, and filters on partition columns prune directories.

Sources may bring further columns over time.  Bronze and silver keep them as
text; a date written before a column appeared reads with NULL in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..schemas import (
    AUDIT_SCHEMA,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    LEDGER_COLUMNS,
    OTHER_COLUMNS_SCHEMA,
    RUN_LOG_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
)

# CSV dialect of the bronze store: values with quotes, commas or line breaks are
# quoted (quotes escaped by doubling), white space is kept, NULL is an empty
# field and the empty string is a quoted empty field, so both survive.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    # Check every file's header against the expected column names.
    "enforceSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    # Only an unquoted empty field is NULL; a quoted empty field stays "".
    "nullValue": "\u0000",
}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's checkpoint directory.

    Jobs that need scratch space or must cut lineage write under this folder,
    never under a machine-local temporary directory.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/creditmart/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Mart:
    """Locations of the layer stores under one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def loaded_files(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def other_columns(self) -> str:
        return f"{self.root}/other_columns"

    @property
    def checked(self) -> str:
        """Validated ledger rows: ``table=quarantine`` and ``table=clean`` partitions."""
        return f"{self.root}/checked"


# ---------------------------------------------------------------------------
# Partition bookkeeping


def _partition_value(v) -> str:
    return v.isoformat() if isinstance(v, date) else str(v)


def partition_path(root: str, spec: Mapping[str, object]) -> str:
    return root + "".join(f"/{k}={_partition_value(v)}" for k, v in spec.items())


def per_date_counts(column: str, dates: Iterable[date]) -> Column:
    """Rows for each date, as one aggregate of an :class:`Observation` whatever the number of dates.

    The function is exact as long as it may track more values than there are.
    """
    n = len(set(dates)) + 1
    return F.expr(f"approx_top_k(`{column}`, {n}, {max(64, 4 * n)})").alias("per_date")


def observed_counts(observation: Observation, dates: Iterable[date]) -> dict[date, int]:
    found = {r["item"]: r["count"] for r in observation.get["per_date"] or []}
    return {d: found.get(d, 0) for d in dates}


def _empty(spark: SparkSession, schema: StructType, drop: Iterable[str]) -> DataFrame:
    keep = StructType([f for f in schema.fields if f.name not in set(drop)])
    return spark.createDataFrame([], keep)


def _writer(df: DataFrame, fmt: str):
    w = df.write.format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_WRITE_OPTIONS)
    return w


def write_owned_partitions(
    df: DataFrame,
    root: str,
    partition_by: list[str],
    owned: list[Mapping[str, object]],
    written: Mapping[tuple, int],
    schema: StructType,
    fmt: str = "parquet",
) -> None:
    """Replace exactly the ``owned`` partitions of a table with ``df``'s rows.

    ``df`` must already be restricted to the owned partitions.  ``written``
    maps each owned partition (a tuple of its values) to the rows it received
    and is filled by the caller's observation once the write has run; it is
    read lazily after the write.  Owned partitions that received no rows but
    still hold some are overwritten with an empty file.
    """
    spark = df.sparkSession
    (
        _writer(df, fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(root)
    )
    counts = written() if callable(written) else written
    empty = [spec for spec in owned if counts.get(tuple(spec[k] for k in partition_by), 0) == 0]
    for spec in _still_filled(spark, root, empty, schema, partition_by, fmt):
        clear_partition(spark, root, spec, schema, partition_by, fmt)


def _still_filled(
    spark: SparkSession, root: str, specs: list[Mapping[str, object]], schema: StructType, partition_by: list[str], fmt: str
) -> list[Mapping[str, object]]:
    """Those of the given partitions that hold rows; reads no others, and no data columns."""
    rows = read_or_empty(spark, root, StructType([f for f in schema.fields if f.name not in partition_by]), fmt)
    if not specs or not set(partition_by) <= set(rows.columns):
        return []
    one_of = reduce(or_, (reduce(and_, (F.col(k) == F.lit(spec[k]) for k in partition_by)) for spec in specs))
    found = rows.where(one_of).select(*(F.col(k).cast("string") for k in partition_by)).distinct().collect()
    filled = {tuple(r) for r in found}
    return [spec for spec in specs if tuple(_partition_value(spec[k]) for k in partition_by) in filled]


def clear_partition(
    spark: SparkSession,
    root: str,
    spec: Mapping[str, object],
    schema: StructType,
    partition_by: list[str],
    fmt: str = "parquet",
) -> None:
    """Overwrite one partition folder with an empty file of the table's columns."""
    _writer(_empty(spark, schema, partition_by), fmt).mode("overwrite").save(
        partition_path(root, spec)
    )


# ---------------------------------------------------------------------------
# Reads


def _read(spark: SparkSession, root: str, schema: StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema).option("basePath", root)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.format(fmt).load(root)


def read_or_empty(spark: SparkSession, root: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """A stored table, or one without rows if nothing was ever written there."""
    try:
        df = _read(spark, root, schema, fmt)
        df.schema  # resolves the path now, so a missing table falls through
        return df
    except Exception as exc:  # a store that was never written reads as empty
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def other_columns_by_date(spark: SparkSession, mart: Mart) -> dict[date, list[str]]:
    """Columns beyond the standard ones that bronze holds for a date; only dates with a record, one row each."""
    record = read_or_empty(spark, mart.other_columns, OTHER_COLUMNS_SCHEMA)
    latest = record.groupBy("snapshot_date").agg(F.max_by("names", "recorded_at").alias("names"))
    return {r["snapshot_date"]: r["names"] for r in latest.collect()}


def all_other_columns(by_date: Mapping[date, list[str]]) -> list[str]:
    """Every column beyond the standard ones that some date has; later ones stand behind earlier ones."""
    longest = sorted(by_date.values(), key=len, reverse=True)
    return list(dict.fromkeys(c for names in longest for c in names))


def record_other_columns(spark: SparkSession, mart: Mart, dates: Iterable[date], names: list[str]) -> None:
    rows = [(d, names, _now()) for d in dates]
    spark.createDataFrame(rows, OTHER_COLUMNS_SCHEMA).coalesce(1).write.mode("append").parquet(mart.other_columns)


def _bronze_files(spark: SparkSession, root: str, names: list[str] | None) -> DataFrame:
    """Bronze rows whose files have the given data columns; None takes the names from a file's header.

    The header of every file that is read must agree.
    """
    standard = [c for c in LEDGER_COLUMNS if c != "snapshot_date"]
    if names is None:
        try:
            names = [c for c in spark.read.options(**CSV_READ_OPTIONS).csv(root).columns if c != "snapshot_date"]
        except AnalysisException:  # nothing written yet
            names = standard
        names = names if set(names) == set(standard) else standard
    schema = StructType([StructField(c, LongType() if c == "batch_id" else StringType()) for c in names])
    df = read_or_empty(spark, root, schema, "csv")
    if "snapshot_date" not in df.columns:
        df = df.withColumn("snapshot_date", F.lit(None))
    return df.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))


def read_bronze(spark: SparkSession, mart: Mart, dates: Iterable[date] | None = None) -> DataFrame:
    """Bronze rows as text (the snapshot date typed), optionally for some dates.

    Columns are bound by header name.  The CSV files hold the data columns
    only; ``snapshot_date`` comes from the partition folders.
    """
    by_date = other_columns_by_date(spark, mart)
    if not any(by_date.values()):
        df = _bronze_files(spark, mart.bronze, None)
    else:
        standard, day = [c for c in LEDGER_COLUMNS if c != "snapshot_date"], F.col("snapshot_date")
        layouts: dict[tuple[str, ...], list[date]] = {}
        for d, names in by_date.items():
            layouts.setdefault(tuple(names), []).append(d)
        parts = [_bronze_files(spark, mart.bronze, standard).where(~day.isin(list(by_date)))]
        parts += [_bronze_files(spark, mart.bronze, [*standard, *names]).where(day.isin(own)) for names, own in layouts.items()]
        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if dates is not None:
        df = df.where(F.col("snapshot_date").isin(list(dates)))
    return df.select(*LEDGER_COLUMNS, *all_other_columns(by_date))


def read_silver(spark: SparkSession, mart: Mart, dates: Iterable[date] | None = None) -> DataFrame:
    """Silver rows with their full schema, optionally for some dates."""
    others = all_other_columns(other_columns_by_date(spark, mart))
    schema = StructType([*SILVER_SCHEMA.fields, *(StructField(c, StringType()) for c in others)])
    df = read_or_empty(spark, mart.silver, schema, "parquet")
    if dates is not None:
        df = df.where(F.col("snapshot_date").isin(list(dates)))
    return df.select(*SILVER_COLUMNS, *others)


def read_gold(
    spark: SparkSession,
    mart: Mart,
    label_def: str | None = None,
    dates: Iterable[date] | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Label-store rows in gold column order; filters prune partitions."""
    df = read_or_empty(spark, mart.gold, GOLD_SCHEMA, "parquet")
    if label_def is not None:
        df = df.where(F.col("label_def") == F.lit(label_def))
    if dates is not None:
        df = df.where(F.col("snapshot_date").isin(list(dates)))
    if date_from is not None:
        df = df.where(F.col("snapshot_date") >= F.lit(date_from))
    if date_to is not None:
        df = df.where(F.col("snapshot_date") <= F.lit(date_to))
    return df.select(*GOLD_COLUMNS)


# ---------------------------------------------------------------------------
# Audit and run log


def _now() -> datetime:
    return datetime.now(timezone.utc)


def audit_rows(
    run_id: str, layer: str, counts: Mapping[date, int], label_def: str | None = None
) -> list[tuple]:
    """Audit rows of one layer run: rows loaded per date, zeros included."""
    at = _now()
    return [(run_id, layer, label_def, d, int(n), at) for d, n in sorted(counts.items())]


def write_audit(spark: SparkSession, mart: Mart, rows: list[tuple]) -> None:
    if rows:
        spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(mart.audit)


def read_audit(spark: SparkSession, mart: Mart) -> DataFrame:
    return read_or_empty(spark, mart.audit, AUDIT_SCHEMA, "parquet")


def read_run_log(spark: SparkSession, mart: Mart) -> DataFrame:
    return read_or_empty(spark, mart.run_log, RUN_LOG_SCHEMA, "parquet")


def append_run_log(spark: SparkSession, mart: Mart, rows: list[tuple]) -> None:
    """Append run-log rows ``(run_id, job, snapshot_date, label_def, status,
    started_at, finished_at)``."""
    if rows:
        spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            mart.run_log
        )
