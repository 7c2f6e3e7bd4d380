"""Silver derivations: months on book, missed installments, first missed date, dpd."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from ..schemas import TYPE_MAP

from ..functions.delinquency import (
    days_past_due,
    exact_installments_missed,
    first_missed_date,
    installments_missed,
    months_on_book,
)
from .typing import enforce_schema


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Replace NULL (and NaN) by 0 in every numeric column; others untouched."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.withColumns(
        {
            c: F.coalesce(F.nanvl(F.col(c), F.lit(0)) if _is_fractional(df, c) else F.col(c), F.lit(0))
            .cast(df.schema[c].dataType)
            .alias(c)
            for c in numeric
        }
    )


def _is_fractional(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in ("float", "double")


def derive_delinquency(typed: DataFrame) -> DataFrame:
    """Add ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd``.

    Order matters and is part of the definition: the missed count is computed
    from the raw typed amounts (NULL when nothing or NULL is due), then every
    numeric NULL becomes 0, then the first missed date and the days past due
    are derived.  Hence arrears with nothing due give a NULL ``dpd``, and a
    NULL installment index gives ``mob`` 0.  With decimal amounts the count
    is the exact ceiling; with float amounts it is the ceiling of the double
    quotient of the floats.
    """
    exact = all(isinstance(typed.schema[c].dataType, DecimalType) for c in ("overdue_amt", "due_amt"))
    df = typed.withColumns(
        {
            "mob": months_on_book("installment_num"),
            "installments_missed": exact_installments_missed()
            if exact
            else installments_missed("overdue_amt", "due_amt"),
        }
    )
    df = fill_numeric_nulls(df)
    df = df.withColumn("first_missed_date", first_missed_date("snapshot_date", "installments_missed"))
    return df.withColumn("dpd", days_past_due("overdue_amt", "snapshot_date", "first_missed_date"))


def silver_rows(bronze: DataFrame, type_map: dict[str, str] = TYPE_MAP) -> DataFrame:
    """Silver rows of bronze rows: enforce the type map, then derive delinquency.

    The default map types amounts as 32-bit floats; ``DECIMAL_TYPE_MAP``
    types them as ``decimal(18,2)``.
    """
    return derive_delinquency(enforce_schema(bronze, type_map))
