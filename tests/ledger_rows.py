"""Small made-up ledgers for tests (not real loans)."""

from __future__ import annotations

from creditmart.schemas import LEDGER_SCHEMA


def ledger_row(loan, snap, inst, due="100", over="0", batch=1, customer="C1", start="2023-01-01", note=None):
    return (loan, customer, start, "10", str(inst) if inst is not None else None, "1000", due, "100", over,
            "500", snap, note, batch)


def six_month_ledger(spark, batch=1, over_at_6="200"):
    """Two loans from 2023-01-01 to 2023-07-01, one 2 installments behind at mob 6."""
    rows = []
    for n in range(7):
        snap = f"2023-{n + 1:02d}-01"
        rows.append(ledger_row("L1", snap, n, over=over_at_6 if n == 6 else "0", batch=batch))
        rows.append(ledger_row("L2", snap, n, batch=batch, customer=" C2 "))
    # A mid-month snapshot that month-start backfills skip.
    rows.append(ledger_row("L3", "2023-03-15", 0, batch=batch, start="2023-03-15"))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def manifest(spark, rows):
    """rows: (batch_id, snapshot_date, received_at)."""
    data = [(b, f"f{b}.csv", "lms_core", d, r, 1) for b, d, r in rows]
    return spark.createDataFrame(
        data,
        "batch_id bigint, file_name string, source_system string, snapshot_date date, received_at timestamp, declared_rows bigint",
    )

