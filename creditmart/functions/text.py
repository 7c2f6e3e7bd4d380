"""Reading typed values out of landing-file text.

Landing files spell values in several ways: dates as ``2023-05-01``,
``2023-5-1`` or ``2023-05-01 00:00:00`` (and sometimes day-first, which is
rejected), numbers as ``1250``, ``1250.00`` or `` 1250 `` (and sometimes
``n/a``, ``3,545.83`` or the empty string, which are rejected).  Every reader
here is a built-in Spark expression, so it stays inside whole-stage codegen,
and every unreadable value becomes NULL instead of failing the job, whatever
the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written year-month-day with one- or two-digit month and day,
# optionally followed by a time of day, with surrounding white space allowed.
# There is no year 0.
DATE_TEXT_PATTERN = (
    r"^\s*((?!0000)\d{4}-\d{1,2}-\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?\s*$"
)
# The same without a time of day, or with midnight.
MIDNIGHT_TEXT_PATTERN = r"^\s*((?!0000)\d{4}-\d{1,2}-\d{1,2})(?:[ T]0{1,2}:00(?::00(?:\.0{1,9})?)?)?\s*$"
# The strict form accepted for job arguments: YYYY-MM-DD and nothing else.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A plain decimal numeral (no exponent, no thousands separator), white space
# allowed around it.
NUMERAL_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"
# The digits before the decimal point, and numerals that have none there.
WHOLE_PART_PATTERN = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
FRACTION_PATTERN = r"^\s*[+-]?\.\d+\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matched(c: Column, pattern: str) -> Column:
    """The pattern's first group, or NULL when the text does not match (one regex)."""
    found = F.regexp_extract(c, pattern, 1)
    return F.when(F.length(found) > 0, found)


def _cast_match(c: Column, pattern: str, target: str) -> Column:
    """The pattern's first group as another type, or NULL; text that does not match gives '', which no type reads."""
    return F.regexp_extract(c, pattern, 1).try_cast(target)


def read_date(c: str | Column) -> Column:
    """Date denoted by ledger date text, or NULL (day-first, impossible, empty)."""
    return _cast_match(_col(c), DATE_TEXT_PATTERN, "date")


def read_snapshot_date(c: str | Column) -> Column:
    """Snapshot that ledger date text belongs to: its date, or NULL also for a time of day other than midnight."""
    return _cast_match(_col(c), MIDNIGHT_TEXT_PATTERN, "date")


def read_iso_date(c: str | Column) -> Column:
    """Date for text that is exactly a real ``YYYY-MM-DD`` date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_numeral(c: str | Column) -> Column:
    """True when the text is a plain decimal numeral (NULL stays NULL)."""
    return _col(c).rlike(NUMERAL_PATTERN)


def numeral(c: str | Column) -> Column:
    """The trimmed decimal numeral of the text, or NULL when it is not one."""
    return _matched(_col(c), NUMERAL_PATTERN)


def read_int(c: str | Column) -> Column:
    """32-bit integer of a decimal numeral, truncated toward zero, else NULL.

    ``'6.0'`` and ``' 6 '`` read as 6, ``'-2.5'`` as -2; out-of-range values
    become NULL rather than wrapping.
    """
    c = _col(c)
    return F.coalesce(_cast_match(c, WHOLE_PART_PATTERN, "int"), F.when(c.rlike(FRACTION_PATTERN), F.lit(0)))


def read_float(c: str | Column) -> Column:
    """32-bit float of a decimal numeral (nearest float to the text), else NULL."""
    return _cast_match(_col(c), NUMERAL_PATTERN, "float")


def read_decimal(c: str | Column, precision: int = 28, scale: int = 9) -> Column:
    """Exact decimal value of a decimal numeral, else NULL."""
    return _cast_match(_col(c), NUMERAL_PATTERN, f"decimal({precision},{scale})")


def once(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once a row, however often ``result`` or a filter on it needs the value."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def aligned_integers(*texts: str | Column) -> Column:
    """Decimal numerals as whole numbers of one common unit: a struct of these ``numbers`` and the decimals of the ``unit``.

    Exact for any number of decimals as long as a number has 38 digits at most
    in that unit; longer ones, and text that is no numeral, are NULL.
    """

    def parts(found: Column) -> Column:
        decimals = F.rtrim(F.regexp_extract(found, r"\.(\d*)$", 1), F.lit("0"))
        whole = F.concat(F.when(found.startswith("-"), "-").otherwise(""), F.lit("0"), F.regexp_extract(found, r"^[+-]?(\d*)", 1))
        return F.struct(whole.alias("whole"), decimals.alias("decimals"))

    def align(found: Column) -> Column:
        return once(F.array_max(F.transform(found, lambda x: F.length(x["decimals"]))), lambda unit: F.struct(
            F.transform(found, lambda x: F.concat(x["whole"], F.rpad(x["decimals"], unit, F.lit("0"))).try_cast("decimal(38,0)")).alias("numbers"), unit.alias("unit")
        ))

    return once(F.transform(F.array(*(numeral(x) for x in texts)), parts), align)


def strip_blank(c: str | Column) -> Column:
    """Text with leading and trailing white space removed (NULL stays NULL)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def customer_key(c: str | Column = "Customer_ID") -> Column:
    """Borrower key: Customer_ID without surrounding white space, case kept."""
    return strip_blank(c)
