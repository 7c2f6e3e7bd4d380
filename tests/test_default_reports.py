"""Survival and label stability on small panels worked out by hand."""

from __future__ import annotations

import math
from datetime import date

import pytest

from creditmart.operators.drift import input_drift
from creditmart.operators.forecast import vintage_bad_rate_forecast
from creditmart.operators.label_analysis import label_store_backtest
from creditmart.operators.portfolio import time_to_default_curve


def panel(spark, rows):
    """rows: (loan_id, mob, dpd); loans start in January 2023 and are seen monthly."""
    data = [(loan, date(2023, 1, 15), date(2023, 1 + mob, 1), mob, dpd) for loan, mob, dpd in rows]
    return spark.createDataFrame(data, "loan_id string, loan_start_date date, snapshot_date date, mob int, dpd int")


def test_survival_counts_loans_only_while_seen(spark):
    # a defaults at 2 (and recovers), b leaves after 2, c defaults at 3, d runs on to 3; month 0 doesn't count.
    rows = [("a", 0, 90), ("a", 1, 0), ("a", 2, 31), ("a", 3, 0), ("b", 1, None), ("b", 2, 29), ("c", 1, 0), ("c", 3, 30), ("d", 3, 0), ("e", 0, 60)]
    got = [tuple(r) for r in time_to_default_curve(panel(spark, rows)).orderBy("mob").collect()]
    assert got == [(2, 4, 1, 1, 0.75), (3, 2, 1, 1, pytest.approx(0.375))]


def test_next_observation_confirms_a_label_or_not(spark):
    # a stays bad, b is cured, c isn't seen again, d's next days past due are unknown, e is fine.
    rows = [("a", 2, 40), ("a", 4, 70), ("b", 2, 30), ("b", 3, 29), ("c", 2, 99), ("d", 2, 35), ("d", 3, None), ("e", 2, 0)]
    definitions = spark.createDataFrame([("30", 30, 2), ("90", 90, 2)], "label_def string, dpd int, mob int")
    found = label_store_backtest(panel(spark, rows), definitions, [date(2023, 3, 1)]).orderBy("label_def").collect()
    first = date(2023, 1, 1)
    assert [tuple(r) for r in found] == [("30", 30, 2, first, 4, 3, 1, 1 / 3), ("90", 90, 2, first, 1, 0, 0, None)]


def test_young_vintages_grow_at_the_pace_of_older_ones(spark):
    # January: a is bad from month 1, b from month 2, c and d never. March, two months younger: e is bad from month 1, f isn't.
    seen = {"a": (1, [30, 0, 0]), "b": (1, [0, 45, 45]), "c": (1, [0, 29, 0]), "d": (1, [0, 0, None]), "e": (3, [90]), "f": (3, [0]), "g": (None, [99])}
    rows = [(loan, start and date(2023, start, 15), date(2023, (start or 1) + mob, 1), mob, dpd) for loan, (start, late) in seen.items() for mob, dpd in enumerate(late, 1)]
    table = spark.createDataFrame(rows, "loan_id string, loan_start_date date, snapshot_date date, mob int, dpd int")
    got = [tuple(r) for r in vintage_bad_rate_forecast(table, 30, 3).orderBy("vintage").collect()]
    assert got == [(date(2023, 1, 1), 4, 3, 2, 2.0, 0.5), (date(2023, 3, 1), 2, 1, 1, 2.0, 1.0)]
    assert vintage_bad_rate_forecast(table.limit(0)).count() == 0


def test_drift_is_nothing_for_equal_shares_and_grows_with_the_difference(spark):
    before, same, later = date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)
    # Cut in two at 1: half of the baseline is above; a quarter of the last month.
    rows = [(before, 1.0), (before, 1.0), (before, 2.0), (before, 5.0), (same, 0.0), (same, 9.0), (later, 1.0), (later, 1.0), (later, None), (later, 3.0), (None, 3.0)]
    table = spark.createDataFrame(rows, "snapshot_date date, x double")
    got = [tuple(r) for r in input_drift(table, ["x"], before, 2).orderBy("snapshot_date").collect()]
    moved = 0.25 * math.log(0.75 / 0.5) - 0.25 * math.log(0.25 / 0.5)
    assert got == [(same, "x", 2, 0.0), (later, "x", 4, pytest.approx(moved))]
    assert input_drift(table.where("snapshot_date > '2024-01-01'"), ["x"], before).count() == 0
