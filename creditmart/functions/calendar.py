"""The processing calendar: month starts over a range, and date arguments."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ISO_DATE = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")


class InvalidRunDate(ValueError):
    """A job's date argument is not a real calendar date written YYYY-MM-DD."""


def parse_run_date(text: str) -> date:
    """Validate a job's date argument: exactly ``YYYY-MM-DD`` and a real date.

    Anything else (``' 2024-07-01'``, ``'2024/05/01'``, ``'2024-2-8'``,
    ``'2024-02-30'``) raises :class:`InvalidRunDate` before any work starts.
    """
    if not isinstance(text, str) or not _ISO_DATE.fullmatch(text):
        raise InvalidRunDate(f"snapshot date must be written YYYY-MM-DD, got {text!r}")
    try:
        return date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
    except ValueError as exc:
        raise InvalidRunDate(f"not a calendar date: {text!r}") from exc


def as_date(value: str | date) -> date:
    return value if isinstance(value, date) else parse_run_date(value)


def month_starts(start: str | date, end: str | date) -> list[date]:
    """First of each month from the month of ``start`` up to ``end`` inclusive.

    The start is rounded down to its month; the list is empty when that is
    after ``end``.  This is the driver-side calendar that jobs use to name the
    partitions they own; it has one entry per month, never per data row.
    """
    s, e = as_date(start), as_date(end)
    months = range(12 * s.year + s.month - 1, 12 * e.year + e.month)
    return [date(m // 12, m % 12 + 1, 1) for m in months]


def month_spine(spark: SparkSession, start: str | date, end: str | date) -> DataFrame:
    """One-column calendar table ``snapshot_date`` of month starts (see above)."""
    s, e = as_date(start), as_date(end)
    first = F.trunc(F.lit(s), "month")
    last = F.lit(e)
    return spark.range(1).select(
        F.explode(
            F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("snapshot_date")
    )
