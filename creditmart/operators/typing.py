"""Schema enforcement: typed columns out of landing-file text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from ..functions.text import read_date, read_decimal, read_float, read_int
from ..schemas import TYPE_MAP


def _read_as(c: Column, source: DataType, target: str) -> Column:
    if not isinstance(source, StringType):
        # Already typed (for example the partition date of bronze): a plain
        # cast, so that enforcing a typed frame again changes nothing.
        return c.try_cast(target)
    if target == "string":
        return c
    if target == "int":
        return read_int(c)
    if target == "float":
        return read_float(c)
    if target == "date":
        return read_date(c)
    if target.startswith("decimal"):
        p, s = target[target.index("(") + 1 : -1].split(",")
        return read_decimal(c, int(p), int(s))
    raise ValueError(f"unsupported target type {target!r}")


def enforce_schema(df: DataFrame, type_map: Mapping[str, str] = TYPE_MAP) -> DataFrame:
    """Cast the columns named in ``type_map`` by name, leniently.

    Text that does not read as its type becomes NULL (``''``, ``'n/a'``,
    ``'3,545.83'``, ``'01/05/2023'``, ``'2024-02-30'``); integers are decimal
    numerals truncated toward zero; string columns keep their text exactly.
    Columns not in the map pass through, and the column order is kept.  All of
    it is one projection of built-in expressions.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in type_map if c not in types]
    if missing:
        raise ValueError(f"ledger is missing columns {missing}")
    return df.withColumns(
        {c: _read_as(F.col(c), types[c], t).alias(c) for c, t in type_map.items()}
    )
