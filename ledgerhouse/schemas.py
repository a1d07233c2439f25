"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by ``name=type`` pairs."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Transaction fields common to all card systems.
TRANSACTION = schema(
    txn_id=LONG,
    txn_ts=TIME,
    account_id=LONG,
    terminal_id=LONG,
    txn_type=TEXT,
    status=TEXT,
    amount=MONEY,
)

BANK_TXNS = schema(*TRANSACTION, payee_id=LONG, props=TEXT, received_at=TIME)

TXN_EXTRACTS = schema(file_name=TEXT, line_no=LONG, file_date=DATE, raw_line=TEXT)

ACCOUNTS = schema(
    account_id=LONG,
    client_name=TEXT,
    segment=TEXT,
    opening_balance=MONEY,
    expires_at=TIME,
    opened_on=DATE,
    branch_id=LONG,
    document_no=TEXT,
    phone=TEXT,
)

ACCOUNT_CHANGES = schema(
    account_id=LONG, changed_at=TIME, seq=LONG, op=TEXT, tier=LONG, received_at=TIME
)

TERMINAL_ATTRIBUTES = schema(city=TEXT, region=TEXT, kind=TEXT, category=TEXT)

TERMINALS = schema(*schema(terminal_id=LONG), *TERMINAL_ATTRIBUTES)

TERMINAL_SNAPSHOTS = schema(
    *schema(terminal_id=LONG, snapshot_date=DATE), *TERMINAL_ATTRIBUTES
)

BLOCKLIST = schema(account_id=LONG, blocked_from=TIME, blocked_to=TIME, reason=TEXT)

TXN_REVIEWS = schema(review_id=LONG, txn_id=LONG, reviewed_at=TIME, is_fraud=FLAG)

BRANCHES = schema(branch_id=LONG, parent_id=LONG, branch_name=TEXT)
