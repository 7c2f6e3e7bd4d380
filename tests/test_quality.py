"""Ledger validation: every row lands in exactly one of quarantine and clean."""

from __future__ import annotations

from creditmart.operators.quality import read_checked_ledger, write_checked_ledger
from creditmart.sources.tables import read_ledger


def test_every_row_lands_once(spark, small_dir, scratch):
    ledger = read_ledger(spark, small_dir)
    write_checked_ledger(ledger, scratch + "/checked")
    bad = read_checked_ledger(spark, scratch + "/checked", "quarantine")
    good = read_checked_ledger(spark, scratch + "/checked", "clean")
    assert bad.count() + good.count() == ledger.count()
    assert bad.where("size(reasons) = 0").count() == 0 and good.where("size(reasons) > 0").count() == 0
    cols = [c for c in ledger.columns]
    both = bad.select(*cols).unionByName(good.select(*cols))
    assert both.exceptAll(ledger).count() == 0 and ledger.exceptAll(both).count() == 0
