"""Every library job that has a DuckDB statement gives the same rows at sf0.01."""

from __future__ import annotations

import pytest

from creditmart.plans import runs
from creditmart.plans.duckdb_sql import ORACLES
from oracle import diff, duckdb_rows

ORDERED = {"bad_rate_curve", "loan_history", "store_preview"}
LIBRARY_JOBS = sorted(n for n in ORACLES if hasattr(runs, n))


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_matches_duckdb(spark, medium_dir, name):
    got = [tuple(r) for r in getattr(runs, name)(spark, medium_dir).collect()]
    want = duckdb_rows(medium_dir, ORACLES[name])
    assert diff(got, want, name in ORDERED) == ""
