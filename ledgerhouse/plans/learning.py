"""Machine learning plans: transaction scoring, clustering, forecasting and entity resolution."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhouse.fraud.evaluation import verdicts
from ledgerhouse.fraud.report import FraudScreen
from ledgerhouse.functions.times import timestamp_literal
from ledgerhouse.functions.txns import has, is_money_movement
from ledgerhouse.models import anomaly, classifier, clients, clusters, forecast
from ledgerhouse.models.traits import build_transaction_features
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.plans.defaults import FIRST_DAY, MARCH_LOAD
from ledgerhouse.scratch import checkpoint_to_parquet, create_scratch_dir
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.warehouse.facts import with_txn_date
from ledgerhouse.warehouse.people import ClientTables


def fraud_classifier(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    trained_at: datetime = MARCH_LOAD,
) -> DataFrame:
    """Train and save a model on data before ``trained_at``, then score the other transactions."""
    inputs = Inputs(spark, input_dir)
    base_dir = work_dir or create_scratch_dir(spark)
    txn_features = build_transaction_features(inputs.bank_txns, inputs.terminals)
    dataset = checkpoint_to_parquet(
        classifier.with_account_features(txn_features, inputs.accounts)
    )
    is_train = col("txn_ts") < timestamp_literal(trained_at)
    labels = verdicts(
        inputs.txn_reviews.filter(col("reviewed_at") < timestamp_literal(trained_at))
    )
    model_dir = classifier.train_classifier(
        dataset.filter(is_train), labels, f"{base_dir}/models"
    )
    return classifier.classify(dataset.filter(~is_train), model_dir)


def anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction."""
    inputs = Inputs(spark, input_dir)
    return anomaly.score_anomalies(
        build_transaction_features(inputs.bank_txns, inputs.terminals)
    )


def account_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts into five clusters by usage profile."""
    columns = ("account_id", "txn_ts", "txn_type", "status", "amount")
    txns = get_latest_deliveries(Inputs(spark, input_dir).bank_txns, *columns)
    return clusters.cluster_accounts(clusters.build_usage_profiles(txns))


def withdrawal_forecast(
    spark: SparkSession,
    input_dir: str,
    known_until: date = date(2024, 3, 17),
    horizon: int = 14,
) -> DataFrame:
    """Return forecast and actual daily cash withdrawals by region after ``known_until``."""
    inputs = Inputs(spark, input_dir)
    columns = ("terminal_id", "txn_ts", "amount")
    txns = get_latest_deliveries(
        inputs.bank_txns, *columns, where=is_money_movement("WITHDRAWAL")
    )
    txns_with_region = with_txn_date(txns).join(inputs.terminals, "terminal_id")
    withdrawals = txns_with_region.filter(has("region")).select(
        "region", "txn_date", "amount"
    )
    return forecast.forecast_withdrawals(withdrawals, FIRST_DAY, known_until, horizon)


def client_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each account to a client, with the client's ID, canonical name and account count."""
    return clients.match_clients(Inputs(spark, input_dir).accounts)


def client_fraud_report(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the client dimension and summarize flagged transactions by client."""
    inputs = Inputs(spark, input_dir)
    client_matches, flags = run_concurrently(
        spark,
        lambda: clients.match_clients(inputs.accounts),
        lambda: FraudScreen.from_inputs(inputs).report_from_feed(inputs.bank_txns),
    )
    return ClientTables(spark, work_dir or create_scratch_dir(spark)).rebuild(
        client_matches, flags
    )
