"""Graph analysis of accounts linked by shared identifiers or transfers."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.fraud import network
from ledgerhouse.functions.txns import is_transfer
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.sources.inputs import Inputs


def linked_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components (rings) of accounts that share document or phone numbers.

    Return each account with its ring's ID, size and number of blocked accounts.
    """
    inputs = Inputs(spark, input_dir)
    return network.find_linked_accounts(inputs.accounts, inputs.blocklist)


def trace_funds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts reachable from blocked accounts within five time-ordered transfers.

    Return the minimum hop count and earliest arrival time for each.
    """
    inputs = Inputs(spark, input_dir)
    return network.trace_funds(
        _get_latest_transfers(inputs, "txn_ts"), inputs.blocklist
    )


def risk_propagation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score accounts by their share of direct or indirect inflows from blocked accounts."""
    inputs = Inputs(spark, input_dir)
    return network.propagate_risk(
        _get_latest_transfers(inputs, "amount"), inputs.blocklist
    )


def _get_latest_transfers(inputs: Inputs, extra_column: str) -> DataFrame:
    return get_latest_deliveries(
        inputs.bank_txns, "account_id", "payee_id", extra_column, where=is_transfer()
    )
