"""Tests that ML jobs meet accuracy targets on held-out data and do not leak future data."""

from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerhouse.models.anomaly import score_anomalies
from ledgerhouse.models.clients import match_clients
from ledgerhouse.models.clusters import FEATURES, cluster_accounts
from ledgerhouse.models.traits import TRANSACTION_FEATURES
from ledgerhouse.plans import learning
from ledgerhouse.plans.fraud_sql import FRAUD_PER_HOLDER
from ledgerhouse.plans.shared_sql import TXNS, VERDICTS
from ledgerhouse.warehouse.people import ClientTables
from tests.support import (
    TABLES,
    assert_matches_sql,
    parse_ts,
    create_df,
    collect_sorted,
    run_sql,
    write_inputs,
)

WITHDRAWALS_SQL = f"""
SELECT * FROM ({TXNS}) JOIN terminals USING (terminal_id)
WHERE txn_type = 'WITHDRAWAL' AND status = 'APPROVED' AND amount > 0 AND region IS NOT NULL
"""


def compute_roc_auc(input_dir, scores):
    sql = f"SELECT score, is_fraud FROM scores JOIN ({VERDICTS}) USING (txn_id)"
    labeled = run_sql(input_dir, sql, scores=scores).to_pandas()
    num_positives = labeled.is_fraud.sum()
    num_negatives = (~labeled.is_fraud).sum()
    return (
        labeled.score.rank()[labeled.is_fraud].mean() - (num_positives + 1) / 2
    ) / num_negatives


def write_modified_inputs(input_dir, output_dir, table, transform):
    tables = {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        for name in TABLES
    }
    return write_inputs(
        output_dir, **{**tables, table: [transform(row) for row in tables[table]]}
    )


def test_fraud_classifier_meets_auc_threshold_on_holdout_month(spark, small_dir):
    assert (
        compute_roc_auc(small_dir, learning.fraud_classifier(spark, small_dir)) > 0.87
    )


def test_fraud_classifier_scores_all_new_transactions_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    def flip_label_after_cutoff(review):
        return (
            review | {"is_fraud": not review["is_fraud"]}
            if review["reviewed_at"] >= parse_ts("2024-03-01")
            else review
        )

    scores = learning.fraud_classifier(spark, awkward_dir)
    new_txns_sql = (
        f"SELECT txn_id, account_id FROM ({TXNS}) WHERE txn_ts >= '2024-03-01'"
    )
    assert_matches_sql(
        scores.where("score BETWEEN 0 AND 1").drop("score"), awkward_dir, new_txns_sql
    )
    modified_scores = learning.fraud_classifier(
        spark,
        write_modified_inputs(
            awkward_dir, tmp_path, "txn_reviews", flip_label_after_cutoff
        ),
    )
    assert dict(collect_sorted(modified_scores, "txn_id", "score")) == pytest.approx(
        dict(collect_sorted(scores, "txn_id", "score"))
    )


def test_anomaly_scores_detect_fraud_without_labels(spark, small_dir):
    assert compute_roc_auc(small_dir, learning.anomaly_scores(spark, small_dir)) > 0.87


def test_anomaly_scores_use_full_histograms_with_many_transaction_types(spark):
    def bin_count(txn_type, size):
        return 1 + (txn_type + size) % 3 * (txn_type % 5)

    samples = [
        (t, size)
        for t in range(30)
        for size in range(12)
        for _ in range(bin_count(t, size))
    ]
    rows = [
        {"txn_id": n, "txn_type": txn_type, "size": size}
        for n, (txn_type, size) in enumerate(samples)
    ]
    features_df = create_df(
        spark,
        rows,
        ", ".join(
            f"{name} long" for name in ("txn_id", "account_id", *TRANSACTION_FEATURES)
        ),
    )
    scores = [
        score
        for _, score in collect_sorted(score_anomalies(features_df), "txn_id", "score")
    ]
    assert scores == pytest.approx(
        [log((1 + t % 5 * 2) / bin_count(t, size)) for t, size in samples]
    )


def test_every_transaction_gets_a_finite_anomaly_score(spark, awkward_dir, slicing):
    scored_df = learning.anomaly_scores(spark, awkward_dir).where(
        "score BETWEEN 0 AND 1000"
    )
    assert_matches_sql(
        scored_df.drop("score"), awkward_dir, f"SELECT txn_id, account_id FROM ({TXNS})"
    )


def test_account_clusters_converge_with_low_inertia(spark, small_dir):
    accounts = learning.account_clusters(spark, small_dir).toPandas()
    points = (accounts[FEATURES] - accounts[FEATURES].mean()) / accounts[FEATURES].std()
    centroids = points.groupby(accounts.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) == accounts.cluster) > 0.98
    assert distances.min(axis=1).sum() < 0.45 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [0, 1, 3])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, kinds):
    profiles = spark.range(4 * kinds).selectExpr(
        "id", *(f"double(id div 4) AS {name}" for name in FEATURES)
    )
    assert collect_sorted(cluster_accounts(profiles).groupBy("cluster").count()) == [
        (n, 4) for n in range(kinds)
    ]


def test_account_cluster_features_match_sql(spark, awkward_dir):
    sql = f"""
    SELECT account_id, ln(count(*)) AS log_txns, ln(avg(amount)) AS log_mean,
           count(*) FILTER (txn_type = 'WITHDRAWAL') / count(*) AS cash_share,
           count(*) FILTER (txn_type = 'TRANSFER') / count(*) AS transfer_share,
           count(*) FILTER (hour(txn_ts) < 6) / count(*) AS night_share
    FROM ({TXNS}) WHERE status = 'APPROVED' AND amount > 0 AND account_id IS NOT NULL
    GROUP BY account_id HAVING count(*) >= 10
    """
    assert_matches_sql(
        learning.account_clusters(spark, awkward_dir).drop("cluster"), awkward_dir, sql
    )


def test_forecast_outperforms_mean_baseline(spark, medium_dir):
    sql = f"""
    SELECT sum(abs(forecast - actual)) / sum(abs(mean - actual)) FROM result JOIN (
        SELECT region, sum(amount)::DOUBLE / 77 AS mean FROM ({WITHDRAWALS_SQL})
        WHERE txn_date BETWEEN '2024-01-01' AND '2024-03-17' GROUP BY region
    ) USING (region)
    """
    result = learning.withdrawal_forecast(spark, medium_dir)
    assert run_sql(medium_dir, sql, result=result)[0][0].as_py() < 0.75


def test_forecast_covers_full_horizon_without_data_leakage(
    spark, awkward_dir, tmp_path
):
    sql = f"""
    WITH w AS ({WITHDRAWALS_SQL})
    SELECT region, txn_date, coalesce(sum(amount), 0)::DECIMAL(28,2) AS actual FROM (
        SELECT DISTINCT region, DATE '2024-03-18' + unnest(range(14))::INT AS txn_date
        FROM w WHERE w.txn_date BETWEEN '2024-01-01' AND '2024-03-17'
    ) LEFT JOIN w USING (region, txn_date) GROUP BY ALL
    """

    def set_withdrawal_after_cutoff(txn):
        return (
            txn | {"txn_type": "WITHDRAWAL"}
            if txn["txn_ts"] >= parse_ts("2024-03-18")
            else txn
        )

    result = learning.withdrawal_forecast(spark, awkward_dir)
    assert_matches_sql(
        result.where("forecast BETWEEN 0 AND 1e6").drop("forecast"), awkward_dir, sql
    )
    modified_result = learning.withdrawal_forecast(
        spark,
        write_modified_inputs(
            awkward_dir, tmp_path, "bank_txns", set_withdrawal_after_cutoff
        ),
    )
    assert [row[3] for row in collect_sorted(modified_result)] == pytest.approx(
        [row[3] for row in collect_sorted(result)]
    )


def test_clients_are_matched_by_name_and_document_or_phone(spark):
    # Synthetic records: account ID, name, document number, phone, and expected client ID.
    accounts = [
        (1, "Lémov Ivan Petrovich", "01 23", "555-1", 1),
        (2, "IVAN  petrovich\tLémov", "0123", None, 1),
        (3, "Demov Ivan Petrovich", "0123", "555-9", 1),
        (4, "Lemvo Ivan Petrovich", "0000", "(555) 1", 1),
        (5, 'Lémov Ivan Petrovich; "ward"', "0123", None, 1),
        (6, None, "0123", "5551", 1),
        (7, " Lémov Ivan  Petrovich", "0123", "n/a", 1),
        # A relative with the same phone, and an unrelated client with the same document number.
        (8, "Lémova Anna", "0456", "5551", 8),
        (9, "Сидоров Пётр", "0123", "5552", 9),
        (10, "Петр Сидоров", None, "5552", 9),
        (11, "", "0456", None, 8),
        # Same name, but the only shared document and phone values are placeholders.
        (12, "Lémov Ivan Petrovich", "0000", "n/a", 12),
        # Father and son share a name and phone, so the account without a document is ambiguous.
        (13, "Orlov Oleg", "0777", "5553", 13),
        (14, "Orlov Oleg", "0888", "5553", 14),
        (15, "Orlov Oleg", None, "5553", 15),
        (16, None, None, None, 16),
        # A semicolon is ordinary punctuation; the text after it is still part of the name.
        (17, "Ivanov; Ivan", "0901", None, 17),
        (18, "Ivanov Ivan", "0901", None, 17),
        (19, "Mr Ivan Ilyich Ivanov", "0901", None, 17),
        (20, "Ivanov Oleg Ilyich", "0901", None, 20),
        (21, "Ivanov", "0901", None, 21),
        (22, "Smith; John", "0902", "5554", 22),
        (23, "Smith; Mary", None, "5554", 23),
        # With a shared household phone, a one-letter name difference means different clients.
        (24, "Brown Mark", "0903", "5555", 24),
        (25, "Brown Mary", None, "5555", 25),
        (26, "Brown Amy", None, "5555", 26),
        (27, "Brown May", None, "5555", 27),
        (28, "mary BROWN", None, "5555", 25),
    ]
    schema = "account_id long, client_name string, document_no string, phone string"
    clients = match_clients(create_df(spark, accounts, schema))
    assert collect_sorted(clients, "account_id", "client_id") == [
        (row[0], row[-1]) for row in accounts
    ]
    assert collect_sorted(
        clients.where("account_id = 3"), "client_name", "accounts"
    ) == [("Lémov Ivan Petrovich", 7)]


def test_client_matching_merges_exact_duplicates_but_not_conflicting_documents(
    spark, small_dir
):
    sql = """
    WITH a AS (
        SELECT a.client_name, client_id,
               nullif(ltrim(regexp_replace(document_no, '[^0-9]', '', 'g'), '0'), '') AS document
        FROM accounts a JOIN result USING (account_id)
    )
    SELECT count(*) FILTER (x.client_id = y.client_id AND x.document <> y.document) AS mixed,
           count(*) FILTER (x.client_id <> y.client_id AND x.client_name = y.client_name) AS missed,
           (SELECT count(*) FROM accounts) - (SELECT count(*) FROM a) AS lost
    FROM a x JOIN a y ON x.client_id = y.client_id OR x.document = y.document
    """
    counts = run_sql(small_dir, sql, result=learning.client_matching(spark, small_dir))
    assert counts.to_pylist() == [{"mixed": 0, "missed": 0, "lost": 0}]


def test_client_fraud_report_counts_each_flagged_transaction_once(
    spark, awkward_dir, tiny_dir, tmp_path
):
    tables = ClientTables(spark, str(tmp_path))
    for input_dir in (tiny_dir, awkward_dir):
        report = learning.client_fraud_report(spark, input_dir, str(tmp_path))
        holders = tables.holders.latest().join(
            tables.dim_client.latest(), "client_id", "full"
        )
        assert_matches_sql(report, input_dir, FRAUD_PER_HOLDER, holders=holders)
        assert_matches_sql(
            holders.select("account_id"), input_dir, "SELECT account_id FROM accounts"
        )
