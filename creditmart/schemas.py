"""Column lists and Spark schemas of the ledger and of the three layers."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source columns of the loan ledger, in landing-file order.
LEDGER_TEXT_COLUMNS = [
    "loan_id",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "snapshot_date",
    "collection_note",
]
LEDGER_COLUMNS = LEDGER_TEXT_COLUMNS + ["batch_id"]

# Target type of every typed source column (the silver type map).  Columns not
# listed here (collection_note, batch_id, extras) pass through unchanged.
TYPE_MAP = {
    "loan_id": "string",
    "Customer_ID": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "float",
    "due_amt": "float",
    "paid_amt": "float",
    "overdue_amt": "float",
    "balance": "float",
    "snapshot_date": "date",
}

AMOUNT_COLUMNS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

# The same map with exact amounts, for users who want missed installments
# counted without 32-bit float rounding.
DECIMAL_TYPE_MAP = {c: ("decimal(18,2)" if c in AMOUNT_COLUMNS else t) for c, t in TYPE_MAP.items()}

DERIVED_COLUMNS = ["mob", "installments_missed", "first_missed_date", "dpd"]

GOLD_COLUMNS = ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]

_SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "float": FloatType(),
    "date": DateType(),
}

LEDGER_SCHEMA = StructType(
    [StructField(c, StringType()) for c in LEDGER_TEXT_COLUMNS]
    + [StructField("batch_id", LongType())]
)

# Bronze keeps the text of every column except the snapshot date, which is the
# partition value.
BRONZE_SCHEMA = StructType(
    [
        StructField(c, DateType() if c == "snapshot_date" else StringType())
        for c in LEDGER_TEXT_COLUMNS
    ]
    + [StructField("batch_id", LongType())]
)

TYPED_LEDGER_SCHEMA = StructType(
    [
        StructField(c, _SPARK_TYPES[TYPE_MAP[c]] if c in TYPE_MAP else StringType())
        for c in LEDGER_TEXT_COLUMNS
    ]
    + [StructField("batch_id", LongType())]
)

SILVER_SCHEMA = StructType(
    TYPED_LEDGER_SCHEMA.fields
    + [
        StructField("mob", IntegerType()),
        StructField("installments_missed", IntegerType()),
        StructField("first_missed_date", DateType()),
        StructField("dpd", IntegerType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

GOLD_SCHEMA = StructType(
    [
        StructField("loan_id", StringType()),
        StructField("Customer_ID", StringType()),
        StructField("label", IntegerType()),
        StructField("label_def", StringType()),
        StructField("snapshot_date", DateType()),
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("layer", StringType()),
        StructField("label_def", StringType()),
        StructField("snapshot_date", DateType()),
        StructField("row_count", LongType()),
        StructField("recorded_at", TimestampType()),
    ]
)

OTHER_COLUMNS_SCHEMA = "snapshot_date date, names array<string>, recorded_at timestamp"

RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("job", StringType()),
        StructField("snapshot_date", StringType()),
        StructField("label_def", StringType()),
        StructField("status", StringType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
    ]
)
