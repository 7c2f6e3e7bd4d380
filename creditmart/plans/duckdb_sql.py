r"""The same results in DuckDB SQL, as an independent check of the Spark jobs.

Each statement runs over the input tables registered as views under their
names (``loan_ledger``, ``ledger_batches``, ``label_definitions``,
``job_runs``) and returns what the Spark job of the same name returns.  Jobs
that write stores are stated by the rows they must read back.  The shared
pieces (reading dates and numbers out of text, silver derivations, the latest
version of each loan snapshot) are built once here and inlined into each
statement as common table expressions.

Engine differences handled here: DuckDB's ``x / 0`` is not NULL (``NULLIF``),
its date minus months is a timestamp (cast back to DATE), and its FLOAT
division stays FLOAT (cast both sides to DOUBLE first, as Spark does).
"""

from __future__ import annotations

DATE_RE = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?\s*$"
MIDNIGHT_RE = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T]0{1,2}:00(?::00(?:\.0{1,9})?)?)?\s*$"
ISO_RE = r"^\d{4}-\d{2}-\d{2}$"
NUM_RE = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"
INT_RE = r"^\s*([+-]?\d*)"

TEXT_COLUMNS = [
    "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt",
    "due_amt", "paid_amt", "overdue_amt", "balance", "snapshot_date", "collection_note",
]
LEDGER = TEXT_COLUMNS + ["batch_id"]
SILVER = [
    "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt",
    "due_amt", "paid_amt", "overdue_amt", "balance", "snapshot_date", "collection_note",
    "batch_id", "mob", "installments_missed", "first_missed_date", "dpd",
]
GOLD = "loan_id, Customer_ID, label, label_def, snapshot_date"


def read_date(c: str, pattern: str = DATE_RE) -> str:
    return (
        f"(CASE WHEN regexp_matches({c}, '{pattern}') THEN "
        f"CAST(try_strptime(regexp_extract({c}, '{pattern}', 1), '%Y-%m-%d') AS DATE) END)"
    )


def read_int(c: str) -> str:
    whole = f"regexp_extract({c}, '{INT_RE}', 1)"
    return (
        f"(CASE WHEN regexp_matches({c}, '{NUM_RE}') THEN TRY_CAST("
        f"CASE WHEN regexp_matches({whole}, '\\d') THEN {whole} ELSE '0' END AS INTEGER) END)"
    )


def read_float(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{NUM_RE}') THEN TRY_CAST(regexp_extract({c}, '{NUM_RE}', 1) AS FLOAT) END)"


def read_decimal(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{NUM_RE}') THEN TRY_CAST(regexp_extract({c}, '{NUM_RE}', 1) AS DECIMAL(28,9)) END)"


def customer_key(c: str = "Customer_ID") -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def typed_select(src: str, snapshot_is_date: bool = False, extra: str = "") -> str:
    """The type map applied by name to a text-typed ledger relation."""
    snap = "snapshot_date" if snapshot_is_date else read_date("snapshot_date")
    return f"""SELECT loan_id, Customer_ID, {read_date('loan_start_date')} AS loan_start_date,
  {read_int('tenure')} AS tenure, {read_int('installment_num')} AS installment_num,
  {read_float('loan_amt')} AS loan_amt, {read_float('due_amt')} AS due_amt,
  {read_float('paid_amt')} AS paid_amt, {read_float('overdue_amt')} AS overdue_amt,
  {read_float('balance')} AS balance, {snap} AS snapshot_date, collection_note, batch_id{extra}
FROM {src}"""


def silver_ctes(typed: str, name: str = "silver", extra: str = "") -> str:
    """CTEs ``{name}_a``, ``{name}_b`` and ``{name}``: silver derivations of a typed relation."""
    return f"""{name}_a AS (
  SELECT *, installment_num AS mob,
    TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)) AS INTEGER) AS installments_missed
  FROM {typed}),
{name}_b AS (
  SELECT loan_id, Customer_ID, loan_start_date, COALESCE(tenure, 0) AS tenure,
    COALESCE(installment_num, 0) AS installment_num, CAST(COALESCE(loan_amt, 0) AS FLOAT) AS loan_amt,
    CAST(COALESCE(due_amt, 0) AS FLOAT) AS due_amt, CAST(COALESCE(paid_amt, 0) AS FLOAT) AS paid_amt,
    CAST(COALESCE(overdue_amt, 0) AS FLOAT) AS overdue_amt, CAST(COALESCE(balance, 0) AS FLOAT) AS balance,
    snapshot_date, collection_note, COALESCE(batch_id, 0) AS batch_id, COALESCE(mob, 0) AS mob,
    COALESCE(installments_missed, 0) AS installments_missed{extra}
  FROM {name}_a),
{name} AS (
  SELECT *, CASE WHEN overdue_amt > 0 THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER) ELSE 0 END AS dpd
  FROM (SELECT * EXCLUDE (installments_missed), installments_missed,
          CASE WHEN installments_missed > 0 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
        FROM {name}_b))"""


def month_starts_sql(start: str = "2023-01-01", end: str = "2024-12-01") -> str:
    return (
        f"SELECT CAST(d AS DATE) AS snapshot_date FROM range(date_trunc('month', DATE '{start}'), "
        f"DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)"
    )


LATEST_CTE = f"""latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {', '.join('l.' + c for c in LEDGER if c != 'snapshot_date')}, l.snap AS snapshot_date, b.received_at,
      row_number() OVER (PARTITION BY l.loan_id, l.snap ORDER BY b.received_at DESC NULLS LAST, l.batch_id DESC) AS rn
    FROM (SELECT *, {read_date('snapshot_date')} AS snap FROM loan_ledger) l
    LEFT JOIN ledger_batches b ON l.batch_id = b.batch_id
    WHERE l.snap IS NOT NULL) x
  WHERE rn = 1)"""

LATEST_SELECT = f"SELECT {', '.join(LEDGER)}, timezone('UTC', received_at) AS received_at FROM latest"

PANEL_CTES = f"""{LATEST_CTE},
latest_typed AS ({typed_select('latest', snapshot_is_date=True)}),
{silver_ctes('latest_typed', 'panel')}"""

MONTH_SILVER_CTES = f"""spine AS ({month_starts_sql()}),
month_rows AS (
  SELECT * FROM (SELECT * EXCLUDE (snapshot_date), {read_date('snapshot_date', MIDNIGHT_RE)} AS snapshot_date FROM loan_ledger)
  WHERE snapshot_date IN (SELECT snapshot_date FROM spine)),
month_typed AS ({typed_select('month_rows', snapshot_is_date=True)}),
{silver_ctes('month_typed', 'msilver')}"""

def _bronze_of(dates_sql: str) -> str:
    cols = ", ".join("snapshot_date" if c == "snapshot_date" else c for c in LEDGER)
    return f"""SELECT {cols} FROM (SELECT * EXCLUDE (snapshot_date), {read_date('snapshot_date', MIDNIGHT_RE)} AS snapshot_date FROM loan_ledger)
WHERE snapshot_date IN ({dates_sql})"""


def _labels(src: str, dpd: int = 30, mob: int = 6) -> str:
    return (
        f"SELECT loan_id, Customer_ID, CASE WHEN dpd >= {dpd} THEN 1 ELSE 0 END AS label, "
        f"'{dpd}dpd_{mob}mob' AS label_def, snapshot_date FROM {src} WHERE mob = {mob}"
    )


ACTIVE_DEFS = "SELECT DISTINCT label_def, dpd, mob FROM label_definitions WHERE active AND mob IS NOT NULL"

MULTI_STORE_CTES = f"""{MONTH_SILVER_CTES},
defs AS ({ACTIVE_DEFS}),
store AS (
  SELECT s.loan_id, s.Customer_ID, CASE WHEN s.dpd >= d.dpd THEN 1 ELSE 0 END AS label, d.label_def, s.snapshot_date
  FROM msilver s JOIN defs d ON s.mob = d.mob)"""

SILVER_COLS = ", ".join(SILVER)

ORACLES: dict[str, str] = {}

ORACLES["bronze_ingest"] = _bronze_of("DATE '2024-03-01'")
ORACLES["incremental_snapshot_ingest"] = _bronze_of("DATE '2023-03-15'")
ORACLES["bronze_csv_roundtrip"] = f"WITH spine AS ({month_starts_sql()}) " + _bronze_of("SELECT snapshot_date FROM spine")

ORACLES["enforce_schema"] = typed_select("loan_ledger")

ORACLES["silver_loan_daily"] = f"""WITH day_rows AS ({_bronze_of("DATE '2024-03-01'")}),
day_typed AS ({typed_select('day_rows', snapshot_is_date=True)}),
{silver_ctes('day_typed', 's')}
SELECT {SILVER_COLS} FROM s"""

ORACLES["gold_label_store"] = f"""WITH day_rows AS ({_bronze_of("DATE '2024-03-01'")}),
day_typed AS ({typed_select('day_rows', snapshot_is_date=True)}),
{silver_ctes('day_typed', 's')}
{_labels('s')}"""

ORACLES["store_scan_all"] = f"WITH {MONTH_SILVER_CTES} SELECT {SILVER_COLS} FROM msilver"
ORACLES["medallion_backfill"] = f"WITH {MONTH_SILVER_CTES} {_labels('msilver')}"
ORACLES["store_row_count"] = f"WITH {MONTH_SILVER_CTES}, g AS ({_labels('msilver')}) SELECT CAST(count(*) AS BIGINT) AS row_count FROM g"
ORACLES["store_preview"] = (
    f"WITH {MONTH_SILVER_CTES}, g AS ({_labels('msilver')}) SELECT {GOLD} FROM g "
    "ORDER BY snapshot_date, loan_id, Customer_ID, label_def, label LIMIT 20"
)
ORACLES["snapshot_row_counts"] = f"""WITH {MONTH_SILVER_CTES},
counts AS (SELECT snapshot_date, count(*) AS n FROM month_rows GROUP BY 1),
layers AS (SELECT * FROM (VALUES ('bronze'), ('silver'), ('gold')) t(layer))
SELECT layer, s.snapshot_date, CAST(COALESCE(n, 0) AS BIGINT) AS row_count
FROM layers CROSS JOIN spine s LEFT JOIN counts c ON c.snapshot_date = s.snapshot_date"""

ORACLES["multi_definition_label_store"] = f"WITH {MULTI_STORE_CTES} SELECT {GOLD} FROM store"
ORACLES["label_store_read"] = (
    f"WITH {MULTI_STORE_CTES} SELECT {GOLD} FROM store WHERE label_def = '30dpd_6mob' "
    "AND snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'"
)
ORACLES["label_prevalence_by_snapshot"] = f"""WITH {MULTI_STORE_CTES}
SELECT label_def, snapshot_date, CAST(count(*) AS BIGINT) AS labels, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS bad,
  count(*) FILTER (WHERE label = 1) / count(*) AS bad_rate
FROM store GROUP BY 1, 2"""
ORACLES["customer_label_rollup"] = f"""WITH {MULTI_STORE_CTES},
per_loan AS (SELECT {customer_key()} AS customer_id, label_def, loan_id, max(label) AS label FROM store GROUP BY 1, 2, 3)
SELECT customer_id, label_def, CAST(count(*) AS BIGINT) AS loans, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS bad_loans
FROM per_loan GROUP BY 1, 2"""
ORACLES["label_definition_agreement"] = f"""WITH {MULTI_STORE_CTES},
per_loan AS (SELECT label_def, loan_id, max(label) AS label FROM store GROUP BY 1, 2)
SELECT a.label_def AS def_a, b.label_def AS def_b, CAST(count(*) AS BIGINT) AS loans,
  CAST(count(*) FILTER (WHERE a.label = 1 AND b.label = 1) AS BIGINT) AS both_bad,
  CAST(count(*) FILTER (WHERE a.label = 1 AND b.label <> 1) AS BIGINT) AS only_a_bad,
  CAST(count(*) FILTER (WHERE a.label <> 1 AND b.label = 1) AS BIGINT) AS only_b_bad,
  (count(*) - count(*) FILTER (WHERE a.label = 1 AND b.label <> 1) - count(*) FILTER (WHERE a.label <> 1 AND b.label = 1)) / count(*) AS agreement
FROM per_loan a JOIN per_loan b ON a.loan_id = b.loan_id AND a.label_def < b.label_def
GROUP BY 1, 2"""

ORACLES["bad_rate_curve"] = f"""WITH {MONTH_SILVER_CTES}
SELECT mob, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad_rate
FROM msilver WHERE loan_start_date < DATE '2024-01-01' GROUP BY mob ORDER BY mob"""
ORACLES["final_installment_outcomes"] = f"""WITH {MONTH_SILVER_CTES}
SELECT loan_id, Customer_ID, loan_start_date, snapshot_date, dpd, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag
FROM msilver WHERE loan_start_date < DATE '2024-01-01' AND installment_num = 10"""
ORACLES["near_threshold_labels"] = f"""WITH {MONTH_SILVER_CTES}
SELECT loan_id, snapshot_date, installments_missed, first_missed_date, dpd
FROM msilver WHERE mob = 6 AND installments_missed >= 1 AND dpd < 30"""

ORACLES["null_dpd_report"] = f"""WITH all_rows AS (
  SELECT * FROM (SELECT * EXCLUDE (snapshot_date), {read_date('snapshot_date', MIDNIGHT_RE)} AS snapshot_date FROM loan_ledger)
  WHERE snapshot_date IS NOT NULL),
all_typed AS ({typed_select('all_rows', snapshot_is_date=True)}),
{silver_ctes('all_typed', 's')}
SELECT loan_id, Customer_ID, snapshot_date, installment_num, due_amt, overdue_amt, batch_id FROM s WHERE dpd IS NULL"""

ORACLES["float_overcount_check"] = f"""WITH r AS (
  SELECT loan_id, {read_date('snapshot_date')} AS snapshot_date, due_amt, overdue_amt,
    {read_float('due_amt')} AS due_f, {read_float('overdue_amt')} AS over_f,
    CAST({read_decimal('due_amt')} * 1000000000 AS HUGEINT) AS due_x,
    CAST({read_decimal('overdue_amt')} * 1000000000 AS HUGEINT) AS over_x
  FROM loan_ledger),
q AS (
  SELECT *, TRY_CAST(ceil(CAST(over_f AS DOUBLE) / CAST(due_f AS DOUBLE)) AS INTEGER) AS float_missed,
    TRY_CAST(over_x // due_x + CASE WHEN over_x - (over_x // due_x) * due_x > 0 THEN 1 ELSE 0 END AS INTEGER) AS exact_missed
  FROM r WHERE snapshot_date IS NOT NULL AND due_f > 0 AND over_f IS NOT NULL)
SELECT loan_id, snapshot_date, due_amt, overdue_amt, float_missed, exact_missed FROM q
WHERE float_missed IS DISTINCT FROM exact_missed"""

ORACLES["ledger_exact_dedup"] = f"SELECT {', '.join(LEDGER)}, CAST(count(*) AS BIGINT) AS copies FROM loan_ledger GROUP BY ALL"
ORACLES["ledger_latest_version"] = f"WITH {LATEST_CTE} {LATEST_SELECT}"
ORACLES["silver_restatement_upsert"] = f"WITH {PANEL_CTES} SELECT {SILVER_COLS} FROM panel"

_VERSION_COLS = ["Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]
ORACLES["conflicting_restatements"] = f"""WITH r AS (SELECT *, {read_date('snapshot_date')} AS snap FROM loan_ledger),
v AS (SELECT loan_id, snap, {', '.join(_VERSION_COLS)}, count(DISTINCT batch_id) AS nb FROM r WHERE snap IS NOT NULL GROUP BY ALL),
k AS (SELECT loan_id, snap, count(*) AS versions, sum(nb) AS batches,
  list_sort(list_filter([{', '.join(f"CASE WHEN count(DISTINCT COALESCE({c}, chr(0) || 'null')) > 1 THEN '{c}' END" for c in _VERSION_COLS)}], lambda x: x IS NOT NULL)) AS changed_columns
  FROM v GROUP BY 1, 2)
SELECT loan_id, snap AS snapshot_date, CAST(versions AS BIGINT) AS versions, CAST(batches AS BIGINT) AS batches, changed_columns
FROM k WHERE versions >= 2"""

_READERS = {
    "tenure": read_int, "installment_num": read_int, "loan_amt": read_float, "due_amt": read_float,
    "paid_amt": read_float, "overdue_amt": read_float, "balance": read_float,
    "loan_start_date": read_date, "snapshot_date": read_date,
}
ORACLES["cast_failure_summary"] = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {fn(c)} IS NULL) AS BIGINT) AS failed_count,
  CAST(count(DISTINCT CASE WHEN {c} IS NOT NULL AND {fn(c)} IS NULL THEN {c} END) AS BIGINT) AS distinct_failed
FROM loan_ledger"""
    for c, fn in _READERS.items()
)



def _NUMERAL_BAD(c: str) -> str:
    return f"NOT COALESCE(regexp_matches({c}, '{NUM_RE}'), false)"


ORACLES["ledger_quarantine"] = f"""SELECT * FROM (
  SELECT {', '.join(LEDGER)}, list_filter([
    CASE WHEN {read_date('snapshot_date')} IS NULL THEN 'bad_snapshot_date' END,
    CASE WHEN {read_date('loan_start_date')} IS NULL THEN 'bad_start_date' END,
    CASE WHEN {_NUMERAL_BAD('tenure')} THEN 'bad_tenure' END,
    CASE WHEN {_NUMERAL_BAD('installment_num')} THEN 'bad_installment' END,
    CASE WHEN {' OR '.join(_NUMERAL_BAD(c) for c in ['loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance'])} THEN 'bad_amount' END,
    CASE WHEN Customer_ID IS NULL OR regexp_matches(Customer_ID, '^\\s|\\s$') THEN 'customer_whitespace' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM loan_ledger) WHERE len(reasons) > 0"""

ORACLES["batch_reconciliation"] = """WITH a AS (SELECT batch_id, count(*) AS n FROM loan_ledger GROUP BY 1)
SELECT COALESCE(b.batch_id, a.batch_id) AS batch_id, b.snapshot_date, timezone('UTC', b.received_at) AS received_at, b.declared_rows,
  CAST(COALESCE(a.n, 0) AS BIGINT) AS actual_rows, CAST(COALESCE(a.n, 0) - b.declared_rows AS BIGINT) AS difference,
  CASE WHEN b.batch_id IS NULL THEN 'missing_manifest' WHEN COALESCE(a.n, 0) = 0 THEN 'empty'
       WHEN COALESCE(a.n, 0) < b.declared_rows THEN 'short' WHEN COALESCE(a.n, 0) > b.declared_rows THEN 'over' ELSE 'ok' END AS status
FROM ledger_batches b FULL OUTER JOIN a ON a.batch_id = b.batch_id"""

ORACLES["late_batch_report"] = """WITH a AS (SELECT batch_id, count(*) AS n FROM loan_ledger GROUP BY 1),
b AS (SELECT *, epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', snapshot_date) AS BIGINT) * 86400000000 AS lag_us,
  row_number() OVER (PARTITION BY snapshot_date, source_system ORDER BY received_at, batch_id) AS pos FROM ledger_batches)
SELECT b.batch_id, source_system, snapshot_date, timezone('UTC', received_at) AS received_at, CAST(floor(lag_us / 86400000000) AS INTEGER) AS lag_days,
  pos = 1 AS first_for_snapshot, CAST(COALESCE(a.n, 0) AS BIGINT) AS ledger_rows
FROM b LEFT JOIN a ON a.batch_id = b.batch_id WHERE lag_us > 7 * 86400000000"""

_VOLUME = f"""vol AS (SELECT snapshot_date, count(*) AS row_count, count(DISTINCT loan_id) AS loans, count(DISTINCT batch_id) AS batches
  FROM (SELECT {read_date('snapshot_date')} AS snapshot_date, loan_id, batch_id FROM loan_ledger) WHERE snapshot_date IS NOT NULL GROUP BY 1)"""
ORACLES["snapshot_coverage"] = f"""WITH spine AS ({month_starts_sql()}), {_VOLUME}
SELECT s.snapshot_date, CAST(COALESCE(row_count, 0) AS BIGINT) AS row_count, CAST(COALESCE(loans, 0) AS BIGINT) AS loans,
  CAST(COALESCE(batches, 0) AS BIGINT) AS batches, COALESCE(row_count, 0) = 0 AS missing
FROM spine s LEFT JOIN vol v ON v.snapshot_date = s.snapshot_date"""
ORACLES["skipped_snapshot_dates"] = f"""WITH {_VOLUME}
SELECT snapshot_date, CAST(row_count AS BIGINT) AS row_count, CAST(loans AS BIGINT) AS loans, CAST(batches AS BIGINT) AS batches
FROM vol WHERE day(snapshot_date) <> 1"""

ORACLES["run_request_validation"] = f"""SELECT run_id, job, snapshot_date, p IS NOT NULL AS valid, p AS parsed_date, COALESCE(day(p) = 1, false) AS is_month_start
FROM (SELECT *, CASE WHEN regexp_matches(snapshot_date, '{ISO_RE}') THEN CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) END AS p FROM job_runs)"""
ORACLES["run_duration_stats"] = """SELECT job, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status = 'succeeded') AS BIGINT) AS succeeded,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS running,
  avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS mean_seconds,
  max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS max_seconds
FROM job_runs GROUP BY job"""

ORACLES["backfill_restart_plan"] = f"""WITH spine AS ({month_starts_sql()}),
layers AS (SELECT * FROM (VALUES (0, 'bronze_ingest'), (1, 'silver_loan_daily'), (2, 'gold_label_store')) t(pos, job)),
grid AS (SELECT s.snapshot_date, l.pos, l.job, strftime(s.snapshot_date, '%Y-%m-%d') AS txt FROM spine s CROSS JOIN layers l),
runs AS (SELECT * FROM job_runs WHERE job IN ('bronze_ingest', 'silver_loan_daily') OR (job = 'gold_label_store' AND label_def = '30dpd_6mob')),
latest AS (SELECT job, snapshot_date AS txt, status FROM (
  SELECT *, row_number() OVER (PARTITION BY job, snapshot_date ORDER BY started_at DESC, run_id DESC) AS rn FROM runs) WHERE rn = 1),
st AS (SELECT g.*, l.status AS last_status, CASE WHEN l.status = 'succeeded' THEN 0 ELSE 1 END AS bad FROM grid g LEFT JOIN latest l ON l.job = g.job AND l.txt = g.txt),
pend AS (SELECT *, max(bad) OVER (PARTITION BY snapshot_date ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p FROM st)
SELECT job, snapshot_date, last_status FROM pend WHERE p = 1"""

# Current-panel reports.
ORACLES["portfolio_monthly_summary"] = f"""WITH {PANEL_CTES}
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS loans, CAST(count(DISTINCT {customer_key()}) AS BIGINT) AS customers,
  sum(CAST(balance AS DOUBLE)) AS balance, sum(CAST(due_amt AS DOUBLE)) AS due, sum(CAST(paid_amt AS DOUBLE)) AS paid,
  sum(CAST(overdue_amt AS DOUBLE)) AS overdue, CAST(count(*) FILTER (WHERE overdue_amt > 0) AS BIGINT) AS in_arrears,
  CAST(count(*) FILTER (WHERE dpd >= 30) AS BIGINT) AS dpd30_plus, CAST(count(*) FILTER (WHERE mob = 0) AS BIGINT) AS new_loans
FROM panel GROUP BY snapshot_date"""
_EXPOSURE = f"""exposure AS (SELECT {customer_key()} AS customer_id, snapshot_date, CAST(count(*) AS BIGINT) AS loans,
  sum(CAST(balance AS DOUBLE)) AS balance, sum(CAST(overdue_amt AS DOUBLE)) AS overdue, max(dpd) AS worst_dpd
  FROM panel GROUP BY 1, 2)"""
ORACLES["customer_exposure_by_snapshot"] = f"WITH {PANEL_CTES}, {_EXPOSURE} SELECT * FROM exposure"
ORACLES["top_customers_by_overdue"] = f"""WITH {PANEL_CTES}, {_EXPOSURE}
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, customer_id, overdue, loans FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY overdue DESC, customer_id ASC) AS rank
  FROM exposure WHERE day(snapshot_date) = 1 AND customer_id IS NOT NULL) WHERE rank <= 10"""
_BUCKET = """CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd <= 0 THEN 'current' WHEN dpd < 30 THEN '1-29'
  WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END"""
ORACLES["dpd_bucket_distribution"] = f"""WITH {PANEL_CTES}
SELECT snapshot_date, {_BUCKET} AS dpd_bucket, CAST(count(*) AS BIGINT) AS loans, sum(CAST(balance AS DOUBLE)) AS balance,
  sum(CAST(overdue_amt AS DOUBLE)) AS overdue FROM panel GROUP BY 1, 2"""
ORACLES["roll_rate_matrix"] = f"""WITH {PANEL_CTES},
b AS (SELECT loan_id, snapshot_date, {_BUCKET} AS bucket FROM panel),
pairs AS (SELECT t.snapshot_date, f.bucket AS from_bucket, t.bucket AS to_bucket
  FROM b f JOIN b t ON t.loan_id = f.loan_id AND t.snapshot_date = CAST(f.snapshot_date + INTERVAL 1 MONTH AS DATE)),
c AS (SELECT snapshot_date, from_bucket, to_bucket, count(*) AS loans FROM pairs GROUP BY 1, 2, 3)
SELECT snapshot_date, from_bucket, to_bucket, CAST(loans AS BIGINT) AS loans,
  loans / sum(loans) OVER (PARTITION BY snapshot_date, from_bucket) AS share FROM c"""
ORACLES["vintage_bad_rate"] = f"""WITH {PANEL_CTES}
SELECT CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, mob, CAST(count(*) AS BIGINT) AS loans,
  CAST(count(*) FILTER (WHERE dpd >= 30) AS BIGINT) AS bad_loans, count(*) FILTER (WHERE dpd >= 30) / count(*) AS bad_rate
FROM panel WHERE loan_start_date IS NOT NULL GROUP BY 1, 2"""
ORACLES["first_bad_mob"] = f"""WITH {PANEL_CTES},
f AS (SELECT loan_id, min(mob) FILTER (WHERE dpd >= 30) AS first_bad_mob, max(dpd) AS max_dpd, CAST(count(*) AS BIGINT) AS snapshots FROM panel GROUP BY 1)
SELECT f.loan_id, f.first_bad_mob,
  (SELECT min(p.snapshot_date) FROM panel p WHERE p.loan_id = f.loan_id AND p.mob = f.first_bad_mob AND p.dpd >= 30) AS first_bad_date,
  f.max_dpd, f.snapshots FROM f"""
ORACLES["cure_rate_by_mob"] = f"""WITH {PANEL_CTES},
m AS (SELECT loan_id, mob, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad, arg_max({{'d': dpd}}, snapshot_date).d AS last_dpd FROM panel GROUP BY 1, 2),
n AS (SELECT *, lead(mob) OVER (PARTITION BY loan_id ORDER BY mob) AS next_mob, lead(last_dpd) OVER (PARTITION BY loan_id ORDER BY mob) AS next_dpd FROM m)
SELECT mob, CAST(count(*) AS BIGINT) AS bad_loans, CAST(count(*) FILTER (WHERE next_dpd IS NOT NULL AND next_dpd < 30) AS BIGINT) AS cured_loans,
  count(*) FILTER (WHERE next_dpd IS NOT NULL AND next_dpd < 30) / count(*) AS cure_rate
FROM n WHERE bad = 1 AND next_mob IS NOT NULL GROUP BY mob"""
ORACLES["delinquency_streaks"] = f"""WITH {PANEL_CTES},
r AS (SELECT loan_id, snapshot_date, dpd, COALESCE(dpd >= 30, false) AS bad,
  lag(COALESCE(dpd >= 30, false)) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS prev_bad,
  lag(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS prev_date FROM panel),
s AS (SELECT *, CASE WHEN bad AND NOT COALESCE(prev_bad AND CAST(prev_date + INTERVAL 1 MONTH AS DATE) = snapshot_date, false) THEN 1 ELSE 0 END AS st FROM r),
g AS (SELECT *, sum(st) OVER (PARTITION BY loan_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM s)
SELECT loan_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, CAST(count(*) AS BIGINT) AS months, max(dpd) AS max_dpd
FROM g WHERE bad GROUP BY loan_id, k"""
ORACLES["loan_lifecycle_summary"] = f"""WITH {PANEL_CTES},
g AS (SELECT loan_id, arg_max({{'c': Customer_ID, 's': loan_start_date, 't': tenure, 'a': loan_amt, 'b': balance, 'o': overdue_amt}}, snapshot_date) AS z,
  min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot, CAST(count(*) AS BIGINT) AS snapshots,
  max(mob) AS max_mob, max(dpd) AS max_dpd, COALESCE(bool_or(dpd >= 30), false) AS ever_30dpd,
  sum(CAST(paid_amt AS DOUBLE)) AS paid_total FROM panel GROUP BY loan_id)
SELECT loan_id, z.c AS Customer_ID, z.s AS loan_start_date, z.t AS tenure, z.a AS loan_amt, first_snapshot, last_snapshot,
  snapshots, max_mob, max_dpd, ever_30dpd, z.b AS last_balance, z.o AS last_overdue, paid_total FROM g"""
ORACLES["early_exit_loans"] = f"""WITH {PANEL_CTES},
z AS (SELECT loan_id, max(snapshot_date) AS last_snapshot,
  arg_max({{'i': installment_num, 't': tenure, 'b': balance}}, snapshot_date) AS r FROM panel GROUP BY 1),
l AS (SELECT loan_id, last_snapshot, r.i AS last_installment, r.t AS tenure, r.b AS last_balance FROM z)
SELECT loan_id, last_snapshot, last_installment, tenure, last_balance, last_balance = 0 AS paid_off
FROM l WHERE last_installment < tenure AND CAST(last_snapshot + INTERVAL 1 MONTH AS DATE) <= (SELECT max(snapshot_date) FROM panel)"""
ORACLES["loan_history"] = f"WITH {PANEL_CTES} SELECT {SILVER_COLS} FROM panel WHERE loan_id = 'LN000000001' ORDER BY snapshot_date"
ORACLES["loan_panel_gaps"] = f"""WITH {LATEST_CTE},
span AS (SELECT loan_id, min(snapshot_date) AS f, max(snapshot_date) AS l FROM latest GROUP BY 1),
exp AS (SELECT loan_id, CAST(f + to_months(CAST(k AS INTEGER)) AS DATE) AS d, l FROM span, range(1, 1 + CAST(date_diff('month', f, l) AS BIGINT) + 1) t(k))
SELECT loan_id, d AS missing_snapshot_date FROM exp WHERE d < l
  AND NOT EXISTS (SELECT 1 FROM latest x WHERE x.loan_id = exp.loan_id AND x.snapshot_date = exp.d)"""
ORACLES["approx_top_customers_by_overdue"] = f"""WITH {PANEL_CTES},
p AS (SELECT {customer_key()} AS customer_id, CAST(overdue_amt AS DOUBLE) AS o FROM panel WHERE overdue_amt > 0),
t AS (SELECT customer_id, sum(o) AS overdue_estimate FROM p GROUP BY 1)
SELECT customer_id, overdue_estimate, overdue_estimate / (SELECT sum(o) FROM p) AS share FROM t
WHERE overdue_estimate / (SELECT sum(o) FROM p) >= 0.01"""
ORACLES["restatement_label_impact"] = f"""WITH {MONTH_SILVER_CTES}, {PANEL_CTES},
d AS (SELECT loan_id, snapshot_date, max(label) AS label FROM ({_labels('msilver')}) GROUP BY 1, 2),
c AS (SELECT loan_id, snapshot_date, max(label) AS label FROM ({_labels('panel')}) WHERE day(snapshot_date) = 1 AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' GROUP BY 1, 2)
SELECT COALESCE(d.loan_id, c.loan_id) AS loan_id, COALESCE(d.snapshot_date, c.snapshot_date) AS snapshot_date,
  d.label AS delivered_label, c.label AS current_label
FROM d FULL OUTER JOIN c ON d.loan_id = c.loan_id AND d.snapshot_date = c.snapshot_date
WHERE d.label IS DISTINCT FROM c.label"""
ORACLES["labels_as_of_receipt"] = f"""WITH vis AS (SELECT batch_id, received_at FROM ledger_batches WHERE received_at <= TIMESTAMPTZ '2024-09-01 00:00:00+00'),
lv AS (SELECT * EXCLUDE (rn) FROM (
    SELECT {', '.join('l.' + c for c in LEDGER if c != 'snapshot_date')}, l.snap AS snapshot_date, v.received_at,
      row_number() OVER (PARTITION BY l.loan_id, l.snap ORDER BY v.received_at DESC NULLS LAST, l.batch_id DESC) AS rn
    FROM (SELECT *, {read_date('snapshot_date')} AS snap FROM loan_ledger) l JOIN vis v ON l.batch_id = v.batch_id
    WHERE l.snap IS NOT NULL) WHERE rn = 1),
lt AS ({typed_select('lv', snapshot_is_date=True, extra=', received_at')}),
{silver_ctes('lt', 's', extra=', received_at')}
SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def, snapshot_date, timezone('UTC', received_at) AS received_at
FROM s WHERE day(snapshot_date) = 1 AND mob = 6"""

ORACLES["streaming_late_batch_watermark"] = """WITH f AS (
  SELECT batch_id, snapshot_date, max(snapshot_date) OVER (ORDER BY received_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM ledger_batches),
r AS (SELECT batch_id, count(*) AS n FROM loan_ledger GROUP BY 1),
m AS (SELECT f.snapshot_date, COALESCE(r.n, 0) AS n, COALESCE(f.snapshot_date < CAST(f.latest - INTERVAL 35 DAY AS DATE), false) AS dropped
  FROM f LEFT JOIN r ON r.batch_id = f.batch_id)
SELECT snapshot_date, CAST(sum(CASE WHEN NOT dropped THEN n ELSE 0 END) AS BIGINT) AS accepted_rows,
  CAST(sum(CASE WHEN dropped THEN n ELSE 0 END) AS BIGINT) AS dropped_rows, CAST(count(*) FILTER (WHERE dropped) AS BIGINT) AS dropped_files
FROM m GROUP BY 1"""
ORACLES["backfill_restart"] = ORACLES["medallion_backfill"]
ORACLES["empty_snapshot_rerun"] = f"WITH {MONTH_SILVER_CTES} SELECT {SILVER_COLS} FROM msilver WHERE snapshot_date <> DATE '2024-03-01'"
ORACLES["label_coverage_by_vintage"] = f"""WITH {PANEL_CTES},
per_loan AS (SELECT loan_id, min(CAST(date_trunc('month', loan_start_date) AS DATE)) AS vintage,
    max(CASE WHEN mob = 6 AND day(snapshot_date) = 1 THEN 1 ELSE 0 END) AS labelled,
    max(CASE WHEN mob = 6 AND day(snapshot_date) = 1 AND dpd >= 30 THEN 1 ELSE 0 END) AS bad
  FROM panel WHERE loan_start_date IS NOT NULL GROUP BY loan_id)
SELECT vintage, CAST(count(*) AS BIGINT) AS loans, CAST(sum(labelled) AS BIGINT) AS labelled, CAST(sum(bad) AS BIGINT) AS bad_loans,
  sum(labelled) / count(*) AS coverage, CASE WHEN sum(labelled) > 0 THEN sum(bad) / sum(labelled) END AS bad_rate
FROM per_loan GROUP BY vintage"""
ORACLES["arrears_concentration"] = f"""WITH {PANEL_CTES}, {_EXPOSURE},
owing AS (SELECT * FROM exposure WHERE overdue > 0 AND customer_id IS NOT NULL)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS customers_in_arrears, sum(overdue) AS overdue,
  max(overdue) / sum(overdue) AS largest_share, sum(overdue * overdue) / (sum(overdue) * sum(overdue)) AS hhi
FROM owing GROUP BY snapshot_date"""
ORACLES["roll_rate_by_customer_segment"] = f"""WITH {PANEL_CTES},
k AS (SELECT *, {customer_key()} AS cust FROM panel),
heavy AS (SELECT cust FROM k WHERE cust IS NOT NULL GROUP BY cust HAVING count(*) >= (SELECT count(*) FROM k) * 0.05),
b AS (SELECT k.loan_id, k.snapshot_date, CASE WHEN h.cust IS NOT NULL THEN 'heavy' ELSE 'other' END AS segment,
  {_BUCKET} AS bucket FROM k LEFT JOIN heavy h ON h.cust = k.cust),
pairs AS (SELECT f.segment, f.bucket AS from_bucket, t.bucket AS to_bucket
  FROM b f JOIN b t ON t.loan_id = f.loan_id AND t.snapshot_date = CAST(f.snapshot_date + INTERVAL 1 MONTH AS DATE)),
c AS (SELECT segment, from_bucket, to_bucket, count(*) AS loans FROM pairs GROUP BY 1, 2, 3)
SELECT segment, from_bucket, to_bucket, CAST(loans AS BIGINT) AS loans,
  loans / sum(loans) OVER (PARTITION BY segment, from_bucket) AS share FROM c"""
ORACLES["time_to_default_curve"] = f"""WITH {PANEL_CTES},
ends AS (SELECT loan_id, min(mob) FILTER (dpd >= 30) AS d, max(mob) AS c FROM panel WHERE mob >= 1 GROUP BY loan_id),
months AS (SELECT DISTINCT coalesce(d, c) AS mob FROM ends),
counts AS (SELECT m.mob, count(*) AS at_risk, count(*) FILTER (e.d = m.mob) AS defaults,
    count(*) FILTER (e.d IS NULL AND e.c = m.mob) AS censored
  FROM months m JOIN ends e ON coalesce(e.d, e.c) >= m.mob GROUP BY m.mob)
SELECT a.mob, a.at_risk, a.defaults, a.censored, (SELECT product(1 - b.defaults / b.at_risk) FROM counts b WHERE b.mob <= a.mob) AS survival
FROM counts a"""
ORACLES["label_store_backtest"] = f"""WITH {PANEL_CTES},
defs AS (SELECT DISTINCT label_def, dpd, mob FROM label_definitions WHERE active AND mob IS NOT NULL),
bad AS (SELECT d.*, p.loan_id, p.snapshot_date, CAST(date_trunc('month', p.loan_start_date) AS DATE) AS vintage
  FROM panel p JOIN defs d ON p.mob = d.mob AND p.dpd >= d.dpd
  WHERE day(p.snapshot_date) = 1 AND p.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND p.loan_start_date IS NOT NULL),
after AS (SELECT b.*, (SELECT min(n.snapshot_date) FROM panel n WHERE n.loan_id = b.loan_id AND n.snapshot_date > b.snapshot_date) AS next_date FROM bad b)
SELECT a.label_def, a.dpd, a.mob, a.vintage, count(*) AS labelled_bad, count(a.next_date) AS observed,
  count(*) FILTER (n.dpd >= a.dpd) AS still_bad, CASE WHEN count(a.next_date) > 0 THEN count(*) FILTER (n.dpd >= a.dpd) / count(a.next_date) END AS still_bad_rate
FROM after a LEFT JOIN panel n ON n.loan_id = a.loan_id AND n.snapshot_date = a.next_date GROUP BY 1, 2, 3, 4"""


def _current_ctes(name: str, keep: str) -> str:
    """CTEs up to ``name``: the current panel of the ledger rows that ``keep`` lets through."""
    return f"""{name}_l AS (
  SELECT * EXCLUDE (rn, snap), snap AS snapshot_date FROM (
    SELECT l.* EXCLUDE (snapshot_date), row_number() OVER (PARTITION BY l.loan_id, l.snap ORDER BY b.received_at DESC NULLS LAST, l.batch_id DESC) AS rn
    FROM (SELECT *, {read_date('snapshot_date')} AS snap FROM loan_ledger) l LEFT JOIN ledger_batches b ON l.batch_id = b.batch_id
    WHERE l.snap IS NOT NULL AND ({keep})) WHERE rn = 1),
{name}_t AS ({typed_select(f'{name}_l', snapshot_is_date=True)}),
{silver_ctes(f'{name}_t', name)}"""


def _received_by(day: str) -> str:
    return f"(b.received_at IS NULL OR b.received_at <= TIMESTAMPTZ '{day} 00:00:00+00')"


_VALUES = [c for c in SILVER if c not in ("loan_id", "snapshot_date", "batch_id", "collection_note")]
ORACLES["silver_version_history"] = f"""WITH files AS (
  SELECT DISTINCT l.* EXCLUDE (snapshot_date, snap, collection_note), NULL AS collection_note, snap AS snapshot_date, b.received_at
  FROM (SELECT *, {read_date('snapshot_date')} AS snap FROM loan_ledger) l LEFT JOIN ledger_batches b ON l.batch_id = b.batch_id WHERE snap IS NOT NULL),
t AS ({typed_select('files', snapshot_is_date=True, extra=', received_at')}),
{silver_ctes('t', 's', extra=', received_at')},
marked AS (SELECT *, ({', '.join(_VALUES)}) IS DISTINCT FROM lag(({', '.join(_VALUES)})) OVER w OR row_number() OVER w = 1 AS starts
  FROM s WINDOW w AS (PARTITION BY loan_id, snapshot_date ORDER BY received_at NULLS FIRST, batch_id)),
numbered AS (SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY loan_id, snapshot_date ORDER BY received_at NULLS FIRST, batch_id) AS INT) AS version FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY loan_id, snapshot_date, version) AS files FROM numbered)
SELECT {', '.join(c for c in SILVER if c != 'collection_note')}, version, timezone('UTC', received_at) AS known_from,
  timezone('UTC', lead(received_at) OVER v) AS known_to, lead(version) OVER v IS NULL AS is_current, files
FROM sized WHERE starts WINDOW v AS (PARTITION BY loan_id, snapshot_date ORDER BY version)"""

_DIFFERENT = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(set(SILVER) - {"loan_id", "snapshot_date"}))
ORACLES["silver_change_feed"] = f"""WITH {_current_ctes('o', _received_by('2024-03-01'))},
{_current_ctes('n', "l.snap <> DATE '2023-07-01'")},
j AS (SELECT CASE WHEN o.loan_id IS NULL THEN 'added' WHEN n.loan_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([{_DIFFERENT}], lambda x: x IS NOT NULL) AS changed_columns,
    {', '.join(f'CASE WHEN n.loan_id IS NULL THEN o.{c} ELSE n.{c} END AS {c}' for c in SILVER)}
  FROM o FULL JOIN n ON o.loan_id = n.loan_id AND o.snapshot_date = n.snapshot_date)
SELECT * REPLACE (CASE WHEN change = 'changed' THEN changed_columns END AS changed_columns) FROM j WHERE change <> 'changed' OR len(changed_columns) > 0"""

_DECIMAL = {c: f"TRY_CAST(regexp_extract({c}, '{NUM_RE}', 1) AS DECIMAL(30,8))" for c in ("due_amt", "paid_amt", "overdue_amt")}
ORACLES["arrears_rollforward_breaks"] = f"""WITH {LATEST_CTE},
a AS (SELECT loan_id, snapshot_date, batch_id, {', '.join(f'{x} AS {c}' for c, x in _DECIMAL.items())} FROM latest),
p AS (SELECT n.*, o.batch_id AS previous_batch_id, o.overdue_amt AS previous_overdue, n.overdue_amt - (o.overdue_amt + n.due_amt - n.paid_amt) AS difference
  FROM a n JOIN a o ON o.loan_id = n.loan_id AND o.snapshot_date = CAST(n.snapshot_date - INTERVAL 1 MONTH AS DATE))
SELECT loan_id, snapshot_date, batch_id, previous_batch_id, CAST(previous_overdue AS DOUBLE), CAST(due_amt AS DOUBLE), CAST(paid_amt AS DOUBLE),
  CAST(overdue_amt AS DOUBLE), CAST(difference AS DOUBLE) FROM p WHERE difference <> 0"""
ORACLES["arrears_age_from_history"] = f"""WITH {PANEL_CTES},
r AS (SELECT p.* FROM panel p JOIN latest l ON p.loan_id = l.loan_id AND p.snapshot_date = l.snapshot_date WHERE {read_float('l.overdue_amt')} IS NOT NULL),
a AS (SELECT *, (SELECT max(c.snapshot_date) FROM r c WHERE c.loan_id = r.loan_id AND c.snapshot_date < r.snapshot_date AND c.overdue_amt <= 0) AS clean FROM r WHERE overdue_amt > 0)
SELECT loan_id, snapshot_date, clean, CAST(date_diff('day', clean, snapshot_date) AS INT), dpd, date_diff('day', clean, snapshot_date) > dpd FROM a"""

_MONTH_ROWS = f"""spine AS ({month_starts_sql()}),
m AS (SELECT l.* EXCLUDE (snapshot_date), l.day AS snapshot_date, {_received_by('RECEIVED')} AS early
  FROM (SELECT *, {read_date('snapshot_date', MIDNIGHT_RE)} AS day FROM loan_ledger) l LEFT JOIN ledger_batches b ON l.batch_id = b.batch_id
  WHERE l.day IN (SELECT snapshot_date FROM spine)),
mt AS ({typed_select('m', snapshot_is_date=True, extra=', early')}),
{silver_ctes('mt', 'ms', extra=', early')}"""
ORACLES["late_file_refresh"] = f"""WITH {_MONTH_ROWS.replace('RECEIVED', '2024-09-01')},
new AS (SELECT snapshot_date, count(DISTINCT batch_id) AS new_files, count(*) AS new_rows FROM m WHERE NOT early GROUP BY 1)
SELECT n.*, count(*) FILTER (mob = 6 AND early), count(*) FILTER (mob = 6), count(*) FILTER (mob = 6 AND dpd >= 30 AND early), count(*) FILTER (mob = 6 AND dpd >= 30)
FROM new n JOIN ms ON ms.snapshot_date = n.snapshot_date GROUP BY ALL"""
ORACLES["versioned_layer_publish"] = f"""WITH {_MONTH_ROWS.replace('RECEIVED', '2024-03-01')}
SELECT moment, layer, s.snapshot_date, count(ms.loan_id), count(DISTINCT ms.loan_id)
FROM spine s CROSS JOIN (SELECT unnest([1, 2, 3]) AS moment) CROSS JOIN (SELECT unnest(['bronze', 'silver', 'gold']) AS layer)
LEFT JOIN ms ON ms.snapshot_date = s.snapshot_date AND (early OR moment = 3) AND (layer <> 'gold' OR mob = 6) GROUP BY ALL"""
ORACLES["vintage_bad_rate_forecast"] = f"""WITH {PANEL_CTES},
loan AS (SELECT loan_id, CAST(date_trunc('month', min(loan_start_date)) AS DATE) AS vintage, min(mob) FILTER (mob >= 1 AND dpd >= 30) AS went_bad FROM panel GROUP BY 1),
aged AS (SELECT *, CAST(date_diff('month', vintage, (SELECT max(snapshot_date) FROM panel)) AS INTEGER) AS age FROM loan WHERE vintage IS NOT NULL),
pace AS (SELECT m, coalesce(count(*) FILTER (went_bad <= m) / nullif(count(*) FILTER (went_bad <= m - 1), 0), 1) AS g
  FROM range(1, 13) t(m) LEFT JOIN aged ON age >= m GROUP BY m),
v AS (SELECT vintage, count(*) AS loans, age, count(*) FILTER (went_bad <= least(age, 12)) AS bad_loans FROM aged GROUP BY vintage, age),
e AS (SELECT *, bad_loans * coalesce((SELECT product(g) FROM pace WHERE m > age), 1) AS expected_bad FROM v)
SELECT *, expected_bad / loans AS expected_rate FROM e"""
ORACLES["model_input_drift"] = f"""WITH {PANEL_CTES},
young AS (UNPIVOT (SELECT snapshot_date, CAST(loan_amt AS DOUBLE) AS loan_amt, CAST(tenure AS DOUBLE) AS tenure, CAST(due_amt AS DOUBLE) AS due_amt,
    CAST(paid_amt AS DOUBLE) AS paid_amt, CAST(overdue_amt AS DOUBLE) AS overdue_amt, CAST(balance AS DOUBLE) AS balance
  FROM panel WHERE mob = 3 AND day(snapshot_date) = 1) ON COLUMNS(* EXCLUDE (snapshot_date)) INTO NAME column_name VALUE x),
base AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY x) AS place, count(*) OVER (PARTITION BY column_name) AS n FROM young WHERE snapshot_date <= DATE '2024-06-01'),
cuts AS (SELECT DISTINCT column_name, x AS cut FROM base JOIN range(1, 10) t(k) ON place = (k * n + 9) // 10),
binned AS (SELECT y.snapshot_date, y.column_name, (SELECT count(*) FROM cuts c WHERE c.column_name = y.column_name AND cut < x) AS bin FROM young y),
bins AS (SELECT column_name, unnest(range(0, count(*) + 1)) AS bin FROM cuts GROUP BY column_name),
b AS (SELECT column_name, bin, count(*) AS k FROM binned WHERE snapshot_date <= DATE '2024-06-01' GROUP BY ALL),
p AS (SELECT snapshot_date, column_name, bin, count(*) AS k FROM binned WHERE snapshot_date > DATE '2024-06-01' GROUP BY ALL),
months AS (SELECT snapshot_date, column_name, CAST(sum(k) AS BIGINT) AS row_count FROM p GROUP BY ALL),
shares AS (SELECT m.*, greatest(coalesce(p.k, 0) / row_count, 0.0001) AS now, greatest(coalesce(b.k, 0) / (SELECT max(n) FROM base), 0.0001) AS before
  FROM months m JOIN bins USING (column_name) LEFT JOIN b USING (column_name, bin) LEFT JOIN p USING (snapshot_date, column_name, bin))
SELECT snapshot_date, column_name, row_count, sum((now - before) * ln(now / before)) AS psi FROM shares GROUP BY ALL"""
