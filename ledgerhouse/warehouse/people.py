"""The client dimension and the per-client fraud report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    collect_list,
    collect_set,
    count,
    flatten,
    lit,
    nullif,
    sort_array,
    zeroifnull,
)

from ledgerhouse.functions.money import total
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.schemas import LONG, MONEY_TOTAL, TEXT, TIME, schema
from ledgerhouse.sources.tables import BatchTable

CLIENTS = schema(client_id=LONG, client_name=TEXT, accounts=LONG)
HOLDERS = schema(account_id=LONG, client_id=LONG)
CLIENT_FRAUD = schema(
    client_id=LONG,
    client_name=TEXT,
    account_ids=TEXT,
    flagged_accounts=LONG,
    txns=LONG,
    amount=MONEY_TOTAL,
    rules=TEXT,
    first_at=TIME,
    last_at=TIME,
)

# A new account can merge two clients, so these tables are fully rebuilt as a single batch.
_SINGLE_BATCH_ID = 0


class ClientTables:
    """``dim_client``, the account-to-client mapping, and the per-client fraud report."""

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self.spark = spark
        self.dim_client = BatchTable(spark, f"{warehouse_dir}/dim_client", CLIENTS)
        self.holders = BatchTable(spark, f"{warehouse_dir}/account_client", HOLDERS)
        self.report = BatchTable(
            spark, f"{warehouse_dir}/mart_client_fraud", CLIENT_FRAUD
        )

    def rebuild(self, matched_accounts: DataFrame, flags: DataFrame) -> DataFrame:
        """Rebuild the client tables from matched accounts and fraud flags, and return the report.

        The report has one row per client, flagged or not. Each transaction is counted once however
        many rules it hits. Flagged accounts without a client share one row with a null client id.
        """
        clients, holders = run_concurrently(
            self.spark,
            lambda: self.dim_client.write(
                _SINGLE_BATCH_ID, matched_accounts.filter("account_id = client_id")
            ),
            lambda: self.holders.write(_SINGLE_BATCH_ID, matched_accounts),
        )
        account_ids = sort_array(collect_list("account_id")).cast("array<string>")
        client_totals = (
            holders.join(_aggregate_flags_by_account(flags), "account_id", "full")
            .groupBy("client_id")
            .agg(
                array_join(account_ids, ",").alias("account_ids"),
                count("txns").alias("flagged_accounts"),
                zeroifnull(F.sum("txns")).alias("txns"),
                total().alias("amount"),
                nullif(array_join(_collect_distinct_rules(), ","), lit("")).alias(
                    "rules"
                ),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
            )
        )
        return self.report.write(
            _SINGLE_BATCH_ID, client_totals.join(clients, "client_id", "left")
        )


def _aggregate_flags_by_account(flags: DataFrame) -> DataFrame:
    return (
        flags.groupBy("txn_id", "account_id", "txn_ts", "amount")
        .agg(sort_array(collect_set("rule")).alias("rules"))
        .groupBy("account_id")
        .agg(
            count("*").alias("txns"),
            total().alias("amount"),
            _collect_distinct_rules().alias("rules"),
            F.min("txn_ts").alias("first_at"),
            F.max("txn_ts").alias("last_at"),
        )
    )


def _collect_distinct_rules() -> Column:
    """Aggregate ``rules`` arrays into their sorted union; assumes few distinct arrays."""
    return sort_array(array_distinct(flatten(collect_set("rules"))))
