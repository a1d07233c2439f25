"""Row-level transformations: banding, string cleaning, date fields, arithmetic and JSON parsing."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    concat,
    date_format,
    datediff,
    floor,
    get,
    last_day,
    lit,
    log10,
    quarter,
    split,
    sqrt,
    upper,
    weekofyear,
    when,
    year,
)

from ledgerhouse.functions import text
from ledgerhouse.functions.money import ratio
from ledgerhouse.functions.props import unpack_props
from ledgerhouse.functions.times import truncate_to_day, iso_weekday, truncate_to_month
from ledgerhouse.functions.txns import has
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.schemas import MONEY
from ledgerhouse.sources.inputs import Inputs

NO_EXPIRY = date(2099, 12, 31)
FEE_RATE = Decimal("0.015")


def conditional_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign accounts to balance bands and fill missing segments and expiry dates with defaults."""
    balance = col("opening_balance")
    band = (
        when(balance.isNull(), "unknown")
        .when(balance < 0, "negative")
        .when(balance == 0, "zero")
        .when(balance < 1000, "low")
        .when(balance < 10000, "middle")
        .otherwise("high")
    )
    return Inputs(spark, input_dir).accounts.select(
        "account_id",
        band.alias("balance_band"),
        when(balance != 0, balance).alias("nonzero_balance"),
        coalesce(text.trimmed("segment"), lit("UNKNOWN")).alias("segment"),
        has("expires_at").alias("has_expiry"),
        coalesce(truncate_to_day("expires_at"), lit(NO_EXPIRY)).alias("expires_on"),
    )


def string_functions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize client names and phone numbers, and mask document numbers for reporting."""
    words = split("clean_name", " ")
    initials = concat(
        text.format_initial(get(words, 1)), text.format_initial(get(words, 2))
    )
    return (
        Inputs(spark, input_dir)
        .accounts.withColumn("clean_name", text.normalize_whitespace("client_name"))
        .select(
            "account_id",
            "clean_name",
            upper(words[0]).alias("surname"),
            when(has("clean_name"), initials).alias("initials"),
            text.digits("phone").alias("phone_digits"),
            text.mask_number("document_no").alias("masked_document"),
        )
    )


def date_functions(
    spark: SparkSession, input_dir: str, today: date = date(2024, 4, 1)
) -> DataFrame:
    """Derive calendar fields, month bounds, review date, age and a label from each opening date."""
    return Inputs(spark, input_dir).accounts.select(
        "account_id",
        year("opened_on").alias("year"),
        quarter("opened_on").alias("quarter"),
        weekofyear("opened_on").alias("iso_week"),
        iso_weekday("opened_on").alias("iso_weekday"),
        truncate_to_month("opened_on").alias("month_start"),
        last_day("opened_on").alias("month_end"),
        add_months("opened_on", 6).alias("review_on"),
        datediff(lit(today), "opened_on").alias("age_days"),
        date_format("opened_on", "dd.MM.yyyy").alias("label"),
    )


def math_functions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each amount's rounded values, fee, square root, log10 and opening balance ratio."""
    inputs = Inputs(spark, input_dir)
    amount = col("amount")
    txns = get_latest_deliveries(inputs.bank_txns, "account_id", "amount")
    return txns.join(inputs.accounts, "account_id", "left").select(
        "txn_id",
        F.round(amount).cast("long").alias("rounded"),
        floor(amount).cast("long").alias("floored"),
        ceil(amount).cast("long").alias("ceiled"),
        F.round(F.abs(amount) * FEE_RATE, 2).cast(MONEY).alias("fee"),
        sqrt(F.abs(amount)).alias("root"),
        log10(amount).alias("magnitude"),
        ratio(amount, col("opening_balance")).alias("balance_ratio"),
    )


def json_functions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract typed fields from each transaction's JSON properties; malformed JSON yields nulls.

    Parsing happens before deduplication so that the raw JSON is never shuffled.
    """
    fields = (
        "is_valid",
        "channel",
        "pin_tries",
        "device_id",
        "device_known",
        "check_count",
    )
    return get_latest_deliveries(
        unpack_props(Inputs(spark, input_dir).bank_txns), *fields
    )
