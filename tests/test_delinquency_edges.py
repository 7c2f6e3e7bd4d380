"""Worked silver and gold rows: missed installments, first missed date, dpd, label."""

from __future__ import annotations

from datetime import date

import pytest

from creditmart.operators.labels import label_rows
from creditmart.operators.silver import silver_rows
from creditmart.schemas import LEDGER_SCHEMA

# case: snapshot_date, installment_num, due_amt, overdue_amt ->
#       mob, installments_missed, first_missed_date, dpd, label (None: no label row)
CASES = {
    "up to date": ("2023-07-01", "6", "1000", "0", 6, 0, None, 0, 0),
    "at the threshold": ("2023-07-01", "6", "1000", "1000", 6, 1, date(2023, 6, 1), 30, 1),
    "31-day month": ("2023-08-01", "6", "1000", "1000", 6, 1, date(2023, 7, 1), 31, 1),
    "february": ("2023-03-01", "6", "1000", "1000", 6, 1, date(2023, 2, 1), 28, 0),
    "leap february": ("2024-03-01", "6", "1000", "1000", 6, 1, date(2024, 2, 1), 29, 0),
    "tiny arrears": ("2023-07-01", "6", "1000", "1", 6, 1, date(2023, 6, 1), 30, 1),
    "part installment": ("2023-07-01", "6", "1000", "2500", 6, 3, date(2023, 4, 1), 91, 1),
    "origination": ("2023-07-01", "0", "0", "0", 0, 0, None, 0, None),
    "nothing due": ("2023-07-01", "6", "0", "500", 6, 0, None, None, 0),
    "null due": ("2023-07-01", "6", None, "500", 6, 0, None, None, 0),
    "null arrears": ("2023-07-01", "6", "1000", None, 6, 0, None, 0, 0),
    "null installment": ("2023-07-01", None, "1000", "1000", 0, 1, date(2023, 6, 1), 30, None),
    "overpaid": ("2023-07-01", "6", "1000", "-1500", 6, -1, None, 0, 0),
    "float overcount": ("2023-07-01", "6", "333.33", "999.99", 6, 4, date(2023, 3, 1), 122, 1),
    "month end": ("2023-03-31", "6", "1000", "1000", 6, 1, date(2023, 2, 28), 31, 1),
    "another mob": ("2023-07-01", "5", "1000", "3000", 5, 3, date(2023, 4, 1), 91, None),
    "unreadable due": ("2023-07-01", "6", "n/a", "500", 6, 0, None, None, 0),
    "huge ratio": ("2023-07-01", "6", "0.01", "99999999", 6, 0, None, None, 0),
}


@pytest.fixture(scope="module")
def derived(spark):
    rows = [
        (name, "C1", "2023-01-01", "10", inst, "10000", due, "0", over, "0", snap, None, 1)
        for name, (snap, inst, due, over, *_) in CASES.items()
    ]
    bronze = spark.createDataFrame(rows, LEDGER_SCHEMA)
    silver = silver_rows(bronze.withColumn("snapshot_date", bronze["snapshot_date"].cast("date")))
    s = {r.loan_id: r for r in silver.collect()}
    g = {r.loan_id: r for r in label_rows(silver, 30, 6).collect()}
    return s, g


@pytest.mark.parametrize("name", list(CASES))
def test_edge_row(derived, name):
    silver, gold = derived
    *_, mob, missed, first, dpd, label = CASES[name]
    row = silver[name]
    assert (row.mob, row.installments_missed, row.first_missed_date, row.dpd) == (mob, missed, first, dpd)
    if label is None:
        assert name not in gold
    else:
        assert gold[name].label == label and gold[name].label_def == "30dpd_6mob"


def test_numeric_nulls_become_zero_but_text_stays(derived):
    silver, _ = derived
    row = silver["null arrears"]
    assert row.overdue_amt == 0.0 and row.collection_note is None and row.Customer_ID == "C1"


def test_same_results_with_ansi_off(spark, derived):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = [(n, "C1", "2023-01-01", "10", i, "1", d, "0", o, "0", s, None, 1) for n, (s, i, d, o, *_) in CASES.items()]
        bronze = spark.createDataFrame(rows, LEDGER_SCHEMA)
        silver = silver_rows(bronze.withColumn("snapshot_date", bronze["snapshot_date"].cast("date")))
        again = {r.loan_id: (r.mob, r.installments_missed, r.first_missed_date, r.dpd) for r in silver.collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    first, _ = derived
    assert again == {k: (r.mob, r.installments_missed, r.first_missed_date, r.dpd) for k, r in first.items()}


def test_decimal_amounts_count_exactly(spark):
    from creditmart.schemas import DECIMAL_TYPE_MAP

    # Made-up rows: exact multiples that 32-bit floats overcount, and negatives.
    rows = [
        ("a", "C1", "2023-01-01", "10", "6", "1000", "333.33", "0", "999.99", "0", "2023-07-01", None, 1),
        ("b", "C1", "2023-01-01", "10", "6", "1000", "100", "0", "250", "0", "2023-07-01", None, 1),
        ("c", "C1", "2023-01-01", "10", "6", "1000", "100", "0", "-250", "0", "2023-07-01", None, 1),
        ("d", "C1", "2023-01-01", "10", "6", "1000", "0", "0", "250", "0", "2023-07-01", None, 1),
    ]
    bronze = spark.createDataFrame(rows, LEDGER_SCHEMA)
    bronze = bronze.withColumn("snapshot_date", bronze["snapshot_date"].cast("date"))
    exact = {r.loan_id: (r.installments_missed, r.dpd) for r in silver_rows(bronze, DECIMAL_TYPE_MAP).collect()}
    floats = {r.loan_id: r.installments_missed for r in silver_rows(bronze).collect()}
    assert exact == {"a": (3, 91), "b": (3, 91), "c": (-2, 0), "d": (0, None)}
    assert floats["a"] == 4
