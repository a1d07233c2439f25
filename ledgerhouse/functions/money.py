"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from ledgerhouse.schemas import MONEY_TOTAL


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast the result to `MONEY_TOTAL`."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total(amount: str = "amount", where: Column | None = None) -> Column:
    """Sum the non-null amounts of rows matching ``where``, returning 0 if there are none."""
    filtered_amount = col(amount) if where is None else when(where, col(amount))
    return coalesce_zero(F.sum(filtered_amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0.

    Decimal division would keep as few as six decimal places of the result.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))
