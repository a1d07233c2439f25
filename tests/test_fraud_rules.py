"""Hand-computed tests for the four fraud rules, plus report date filtering and reruns."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerhouse.fraud.report import fraud_mart
from ledgerhouse.fraud.rules import AmountProbing, LocationJump, SpendSpike, Thresholds
from ledgerhouse.plans import fraud
from tests.support import (
    parse_ts,
    list_data_files_by_partition,
    make_delivery,
    collect_sorted,
    write_inputs,
)

DECLINED = {"status": "DECLINED"}

# Each case pairs a transaction with the rules it should trigger.
CASES = [
    # Just before and exactly at expiry; matching two rules produces two rows.
    (make_delivery(1, "2024-03-01 11:59:59"), []),
    (
        make_delivery(2, "2024-03-01 12:00", terminal_id=2),
        ["invalid_account", "location_jump"],
    ),
    # Two overlapping blocks produce one flag; the block end is exclusive.
    (
        make_delivery(3, "2024-03-01 10:00", account_id=2, **DECLINED),
        ["invalid_account"],
    ),
    (make_delivery(4, "2024-03-01 11:00", account_id=2), []),
    # Null cities are skipped. A one-hour gap matches; one second more or the same city does not.
    (make_delivery(5, "2024-03-01 23:30", account_id=3), []),
    (make_delivery(6, "2024-03-02 00:00", account_id=3, terminal_id=4), []),
    (
        make_delivery(7, "2024-03-02 00:30", account_id=3, terminal_id=2),
        ["location_jump"],
    ),
    (make_delivery(8, "2024-03-02 01:30:01", account_id=3), []),
    (make_delivery(9, "2024-03-02 01:31", account_id=3, terminal_id=3), []),
    # Timestamp ties are broken by txn_id, and the sequence may span exactly 24 hours.
    (make_delivery(10, "2024-03-01 09:00", "300", account_id=4, **DECLINED), []),
    (make_delivery(11, "2024-03-01 09:00", "200", account_id=4, **DECLINED), []),
    (make_delivery(12, "2024-03-02 09:00", "100", account_id=4), ["amount_probing"]),
    # Amounts must be strictly decreasing.
    (make_delivery(13, "2024-03-01 09:00", "300", account_id=5, **DECLINED), []),
    (make_delivery(14, "2024-03-01 09:05", "300", account_id=5, **DECLINED), []),
    (make_delivery(15, "2024-03-01 09:10", "100", account_id=5), []),
    # The lookback window is exactly one week and excludes deposits and the current timestamp.
    *(
        (make_delivery(15 + day, f"2024-03-0{day} 08:00", account_id=6), [])
        for day in range(1, 6)
    ),
    (
        make_delivery(21, "2024-03-06 08:00", "900", account_id=6, txn_type="DEPOSIT"),
        [],
    ),
    (make_delivery(22, "2024-03-08 08:00", "40.00", account_id=6), []),
    (make_delivery(23, "2024-03-08 08:00", "40.01", account_id=6), ["spend_spike"]),
]


def write_case_inputs(input_dir, *extra_txns):
    block_order = {"account_id": 2, "blocked_from": parse_ts("2024-03-01 10:00")}
    return write_inputs(
        input_dir,
        bank_txns=[*(row for row, _ in CASES), *extra_txns],
        accounts=[{"account_id": 1, "expires_at": parse_ts("2024-03-01 12:00")}],
        terminals=[
            {"terminal_id": n, "city": city}
            for n, city in enumerate(["A", "B", " A", None], 1)
        ],
        blocklist=[
            block_order | {"blocked_to": parse_ts(f"2024-03-01 {end}")}
            for end in ("11:00", "10:30")
        ],
    )


def test_boundary_cases(spark, tmp_path):
    expected = [(row["txn_id"], rule) for row, rules in CASES for rule in rules]
    assert (
        collect_sorted(
            fraud.fraud_report(spark, write_case_inputs(tmp_path)), "txn_id", "rule"
        )
        == expected
    )


def test_report_uses_custom_thresholds(spark, tmp_path):
    thresholds = Thresholds(
        LocationJump(within=timedelta(minutes=1)),
        AmountProbing(within=timedelta(minutes=5), declines=1),
        SpendSpike(factor=Decimal("3.5")),
    )
    report_df = fraud.fraud_report(
        spark, write_case_inputs(tmp_path), thresholds=thresholds
    )
    assert collect_sorted(
        report_df.filter("rule != 'invalid_account'"), "txn_id", "rule"
    ) == [
        (2, "location_jump"),
        (15, "amount_probing"),
        (22, "spend_spike"),
        (23, "spend_spike"),
    ]


@pytest.mark.parametrize(
    "days", [[date(2024, 3, 10)], [date(2024, 1, 1), date(2024, 3, 31)], []]
)
def test_report_for_selected_days_matches_filtered_full_report(
    spark, awkward_dir, days
):
    expected_df = fraud.fraud_report(spark, awkward_dir).filter(
        col("txn_date").isin(days)
    )
    assert collect_sorted(
        fraud.fraud_report(spark, awkward_dir, days=days)
    ) == collect_sorted(expected_df)


def test_rerun_clears_partition_with_no_remaining_flags_and_preserves_others(
    spark, tmp_path
):
    fraud.fraud_report(spark, write_case_inputs(tmp_path / "before"), str(tmp_path))
    files_before = list_data_files_by_partition(tmp_path / "mart_fraud")

    date_correction = make_delivery(23, "2024-04-20", "40.01", account_id=6)
    input_dir = write_case_inputs(tmp_path / "after", date_correction)
    assert fraud.fraud_report(
        spark, input_dir, str(tmp_path), days=[date(2024, 3, 8)]
    ).isEmpty()
    assert collect_sorted(fraud_mart(spark, str(tmp_path)).read(), "txn_id") == [
        (2,),
        (2,),
        (3,),
        (7,),
        (12,),
    ]
    assert (
        list_data_files_by_partition(tmp_path / "mart_fraud")["2024-03-01"]
        == files_before["2024-03-01"]
    )


def test_refresh_withdraws_flag_one_week_after_corrected_transaction_and_is_idempotent(
    spark, tmp_path
):
    correction = make_delivery(
        16, "2024-03-01 08:00", "11", account_id=6, received_at="2024-04-01"
    )
    input_dir = write_case_inputs(tmp_path / "inputs", correction)
    refreshed_df = fraud.fraud_report_refresh(spark, input_dir, str(tmp_path))
    assert collect_sorted(
        refreshed_df.filter("outcome != 'kept'"), "txn_id", "outcome"
    ) == [(23, "withdrawn")]
    rerun_df = fraud.fraud_report_refresh(spark, input_dir, str(tmp_path))
    assert collect_sorted(rerun_df, "outcome") == [("kept",)] * 5
