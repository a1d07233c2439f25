"""Predicates for the bank's business definitions of transactions. Null values never match."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_approved() -> Column:
    """Match approved transactions."""
    return col("status") == "APPROVED"


def is_declined() -> Column:
    """Match declined transactions."""
    return col("status") == "DECLINED"


def is_type(*txn_types: str) -> Column:
    """Match transactions of any of the given types."""
    return col("txn_type").isin(*txn_types)


def is_settled() -> Column:
    """Match approved transactions with a non-null amount."""
    return is_approved() & has("amount")


def is_debit() -> Column:
    """Match settled transactions that debit the account: any non-null type except a deposit."""
    return is_settled() & ~is_type("DEPOSIT")


def is_money_movement(txn_type: str) -> Column:
    """Match approved transactions of the given type with a positive amount."""
    return is_approved() & is_type(txn_type) & (col("amount") > 0)


def is_transfer() -> Column:
    """Match approved transfers of a positive amount between two different accounts."""
    return is_money_movement("TRANSFER") & (col("account_id") != col("payee_id"))


def has(column: str, *other_columns: str) -> Column:
    """Match rows in which all the given columns are non-null."""
    is_not_null = col(column).isNotNull()
    return is_not_null & has(*other_columns) if other_columns else is_not_null
