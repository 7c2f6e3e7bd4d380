"""Delinquency maths: months on book, missed installments, days past due, labels.

Arrears are counted in calendar months: a loan ``k`` installments behind on
snapshot date ``s`` is taken to have first missed a payment on ``s`` minus
``k`` months (month ends clamp), and its days past due are the days between
the two dates.  A single missed installment therefore counts 28 to 31 days, so
on a 1 March snapshot it stays below a 30-day threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days-past-due buckets, in report order: label and inclusive lower bound.
DPD_BUCKETS = ["current", "1-29", "30-59", "60-89", "90+", "unknown"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_on_book(installment_num: str | Column = "installment_num") -> Column:
    """Months on book: the installment index itself (not a date difference)."""
    return _col(installment_num).cast("int")


def installments_missed(
    overdue_amt: str | Column = "overdue_amt", due_amt: str | Column = "due_amt"
) -> Column:
    """Arrears in installments, rounded up; NULL when nothing or NULL is due.

    The amounts are 32-bit floats divided as doubles, so amounts such as
    999.99 / 333.33 give 3.00000009 and round up to 4, as the float-typed
    silver table always has.  A count beyond the int range is NULL.
    """
    ratio = F.try_divide(_col(overdue_amt).cast("double"), _col(due_amt).cast("double"))
    return F.ceil(ratio).try_cast("int")


def exact_installments_missed(
    overdue_amt: str | Column = "overdue_amt", due_amt: str | Column = "due_amt"
) -> Column:
    """Arrears in installments rounded up, exactly, for decimal amounts.

    Integral division (``div``) and the sign of the remainder give the exact
    ceiling with no float rounding; NULL when nothing or NULL is due, or when
    the count is beyond the int range.
    """
    overdue, due = _col(overdue_amt), _col(due_amt)
    whole = F.call_function("div", overdue, due)
    part = (overdue - whole * due) * F.sign(due) > 0
    return F.when(due != 0, (whole + F.when(part, 1).otherwise(0)).try_cast("int"))


def first_missed_date(
    snapshot_date: str | Column = "snapshot_date",
    missed: str | Column = "installments_missed",
) -> Column:
    """Snapshot date less the missed installments in calendar months, if any.

    NULL when that is before year 1, as with a due amount of a cent by mistake.
    """
    missed, snapshot = _col(missed), _col(snapshot_date)
    return F.when((missed > 0) & (missed < 12 * F.year(snapshot)), F.add_months(snapshot, -missed))


def days_past_due(
    overdue_amt: str | Column = "overdue_amt",
    snapshot_date: str | Column = "snapshot_date",
    first_missed: str | Column = "first_missed_date",
) -> Column:
    """Days since the first missed date while in arrears, else 0.

    NULL when arrears exist but no first missed date can be derived (nothing
    or NULL was due).
    """
    return (
        F.when(_col(overdue_amt) > 0, F.datediff(_col(snapshot_date), _col(first_missed)))
        .otherwise(F.lit(0))
        .cast("int")
    )


def dpd_flag(dpd: str | Column = "dpd", threshold: int = 30) -> Column:
    """1 when days past due reach the threshold, else 0 (NULL counts as 0)."""
    return F.when(_col(dpd) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def default_label(dpd: str | Column = "dpd", threshold: int = 30) -> Column:
    """Point-in-time default label: the dpd flag at the observation month."""
    return dpd_flag(dpd, threshold)


def label_definition_name(dpd: int, mob: int) -> str:
    """Name of a label definition, e.g. ``30dpd_6mob``."""
    return f"{int(dpd)}dpd_{int(mob)}mob"


def dpd_bucket(dpd: str | Column = "dpd") -> Column:
    """Days-past-due bucket: current, 1-29, 30-59, 60-89, 90+ or unknown."""
    d = _col(dpd)
    return (
        F.when(d.isNull(), F.lit("unknown"))
        .when(d <= 0, F.lit("current"))
        .when(d < 30, F.lit("1-29"))
        .when(d < 60, F.lit("30-59"))
        .when(d < 90, F.lit("60-89"))
        .otherwise(F.lit("90+"))
    )
