"""Approximate, sampled and projected reports against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from creditmart.functions.delinquency import DPD_BUCKETS, dpd_bucket
from creditmart.functions.text import customer_key
from creditmart.operators import approx
from creditmart.plans import runs


def test_distinct_customers_within_five_percent(spark, medium_dir):
    panel = runs.panel(spark, medium_dir)
    exact = {
        r.snapshot_date: r.n
        for r in panel.groupBy("snapshot_date").agg(F.countDistinct(customer_key()).alias("n")).collect()
    }
    est = {r.snapshot_date: r.customers_estimate for r in runs.approx_distinct_customers_by_snapshot(spark, medium_dir).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_dpd_percentiles_rank_bounds(spark, medium_dir):
    panel = runs.panel(spark, medium_dir)
    rows = panel.where((F.dayofmonth("snapshot_date") == 1) & (F.col("dpd") > 0)).select("snapshot_date", "dpd").toPandas()
    got = runs.approx_dpd_percentiles(spark, medium_dir).toPandas().set_index("snapshot_date")
    assert set(got.index) == set(rows.snapshot_date)
    for d, grp in rows.groupby("snapshot_date"):
        values = np.sort(grp.dpd.to_numpy())
        n = len(values)
        assert got.loc[d, "delinquent"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got.loc[d, col]
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_heavy_hitters(spark, medium_dir):
    panel = runs.panel(spark, medium_dir).where(F.col("overdue_amt") > 0)
    totals = panel.groupBy(customer_key().alias("c")).agg(F.sum(F.col("overdue_amt").cast("double")).alias("t")).toPandas()
    total = totals.t.sum()
    got = runs.approx_top_customers_by_overdue(spark, medium_dir).toPandas().set_index("customer_id")
    must = set(totals[totals.t >= 0.01 * total].c)
    never = set(totals[totals.t < 0.005 * total].c)
    assert must <= set(got.index) and not (never & set(got.index))
    exact = totals.set_index("c").t
    for c, r in got.iterrows():
        assert abs(r.overdue_estimate - exact[c]) <= 0.001 * total
        assert abs(r.share - exact[c] / total) <= 0.001


def test_sample_takes_whole_loans_repeatably(spark, medium_dir):
    panel = runs.panel(spark, medium_dir)
    a = runs.sampled_loan_audit(spark, medium_dir, 0.05, 7)
    b = runs.sampled_loan_audit(spark, medium_dir, 0.05, 7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    chosen = a.select("loan_id").distinct()
    whole = panel.join(chosen, "loan_id", "left_semi")
    assert whole.count() == a.count()
    loans = panel.select("loan_id").distinct().count()
    k = chosen.count()
    sd = math.sqrt(loans * 0.05 * 0.95)
    assert abs(k - 0.05 * loans) <= 4 * sd
    assert approx.sample_loans(panel, 0.05, 8).select("loan_id").distinct().count() != 0


def test_roll_rate_projection_matches_matrix_power(spark, medium_dir):
    panel = runs.panel(spark, medium_dir)
    pairs = runs.roll_rate_matrix(spark, medium_dir).groupBy("from_bucket", "to_bucket").agg(F.sum("loans").alias("n")).toPandas()
    idx = {b: i for i, b in enumerate(DPD_BUCKETS)}
    m = np.zeros((6, 6))
    for r in pairs.itertuples():
        m[idx[r.from_bucket], idx[r.to_bucket]] += r.n
    for i in range(6):
        m[i] = m[i] / m[i].sum() if m[i].sum() else np.eye(6)[i]
    latest = panel.where(F.dayofmonth("snapshot_date") == 1).agg(F.max("snapshot_date")).first()[0]
    start = panel.where(F.col("snapshot_date") == latest).groupBy(dpd_bucket().alias("b")).count().toPandas()
    v = np.zeros(6)
    for r in start.itertuples():
        v[idx[r.b]] = r.count
    v = v / v.sum()
    got = runs.roll_rate_projection(spark, medium_dir).toPandas()
    for k in range(7):
        step = got[got.step == k].set_index("bucket").share
        assert np.allclose([step[b] for b in DPD_BUCKETS], v, atol=1e-12)
        assert abs(step.sum() - 1) < 1e-9
        v = v @ m
