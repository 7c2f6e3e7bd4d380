"""Reading typed values from landing text, and the month calendar."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from creditmart.functions.calendar import InvalidRunDate, month_spine, month_starts, parse_run_date
from creditmart.functions.text import read_date, read_float, read_int, read_iso_date
from creditmart.operators.typing import enforce_schema
from creditmart.schemas import LEDGER_SCHEMA


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "s string").select(expr(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("10.0", 10), ("10.7", 10), (" 6 ", 6), ("6.0", 6), ("-2.5", -2), ("+7", 7), (".5", 0),
        ("abc", None), ("", None), ("n/a", None), ("3,545", None), ("1e3", None), (None, None),
        ("99999999999", None),
    ],
)
def test_read_int(spark, text, expected):
    assert _one(spark, read_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("333.33", 333.3299865722656), (" 1250 ", 1250.0), ("1250.00", 1250.0), ("-157.5", -157.5),
     ("3,545.83", None), ("n/a", None), ("", None), ("NaN", None), ("Infinity", None), ("1e3", None)],
)
def test_read_float(spark, text, expected):
    assert _one(spark, read_float, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-01-05", date(2023, 1, 5)), ("2023-1-5", date(2023, 1, 5)), (" 2023-01-05 ", date(2023, 1, 5)),
        ("2023-01-05 00:00:00", date(2023, 1, 5)), ("2023-01-05 10:00:00", date(2023, 1, 5)),
        ("2024-2-29", date(2024, 2, 29)), ("1/2/2023", None), ("01/05/2023", None), ("2024-02-30", None),
        ("2023-13-01", None), ("", None), (None, None), ("20230105", None),
    ],
)
def test_read_date(spark, text, expected):
    assert _one(spark, read_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2024-07-01", date(2024, 7, 1)), (" 2024-07-01", None), ("2024/05/01", None), ("2024-2-8", None),
     ("2024-02-30", None), ("15-03-2024", None)],
)
def test_read_iso_date_matches_argument_validation(spark, text, expected):
    assert _one(spark, read_iso_date, text) == expected
    if expected is None:
        with pytest.raises(InvalidRunDate):
            parse_run_date(text)
    else:
        assert parse_run_date(text) == expected


def test_readers_ignore_ansi_mode(spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert _one(spark, read_int, "abc") is None
            assert _one(spark, read_date, "2024-02-30") is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_enforce_schema_keeps_text_columns_and_order(spark):
    # Made-up ledger rows for the test, with untrimmed ids and an extra column.
    rows = [(" L1 ", "007", "2023-1-5", "10.0", "6", "1,000", "100", "0", "n/a", "", "2023-07-01", "note", 5)]
    df = spark.createDataFrame(rows, LEDGER_SCHEMA).withColumn("extra", F.lit("x"))
    out = enforce_schema(df)
    assert out.columns == df.columns
    r = out.first()
    assert (r.loan_id, r.Customer_ID, r.loan_start_date, r.tenure) == (" L1 ", "007", date(2023, 1, 5), 10)
    assert (r.loan_amt, r.due_amt, r.overdue_amt, r.balance) == (None, 100.0, None, None)
    assert r.extra == "x" and r.batch_id == 5
    again = enforce_schema(out)
    assert again.schema == out.schema and again.collect() == out.collect()


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ("2023-01-01", "2024-12-01", 24),
        ("2023-03-01", "2023-03-01", [date(2023, 3, 1)]),
        ("2023-01-15", "2023-01-10", [date(2023, 1, 1)]),
        ("2023-03-01", "2023-01-01", []),
    ],
)
def test_month_calendar(spark, start, end, expected):
    py = month_starts(start, end)
    df = [r.snapshot_date for r in month_spine(spark, start, end).collect()]
    assert py == df
    if isinstance(expected, int):
        assert len(py) == expected and py[0] == date(2023, 1, 1) and py[-1] == date(2024, 12, 1)
    else:
        assert py == expected


@pytest.mark.parametrize("bad", [" 2024-07-01", "2024/05/01", "2024-02-30", "2024-2-8"])
def test_command_line_rejects_bad_dates_before_spark(bad, capsys):
    from creditmart.plans.incremental import main

    assert main(["--snapshotdate", bad, "--data-dir", "unused", "--mart", "unused"]) == 2
    assert "error" in capsys.readouterr().err


@pytest.mark.parametrize("read", [read_date, read_float, read_int])
def test_a_value_is_matched_once(spark, read):
    assert str(read("x")).count("regexp_extract") == 1


def test_there_is_no_year_0(spark):
    assert spark.range(1).select(read_date(F.lit("0000-01-01")), read_date(F.lit("0001-1-1 00:00"))).first()[:] == (None, date(1, 1, 1))
