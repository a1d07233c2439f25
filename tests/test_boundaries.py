"""Hand-computed tests for boundary conditions that random data rarely hits exactly."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerhouse.plans import balances, dimensions, fraud, network, quality, relational
from tests.support import (
    parse_ts,
    make_block_order,
    make_delivery,
    collect_sorted,
    write_inputs,
)


def make_terminal_snapshots(*entries):
    """Build terminal snapshot rows from (terminal ID, day of January, city) tuples."""
    return [
        {"terminal_id": terminal_id, "snapshot_date": date(2024, 1, day), "city": city}
        for terminal_id, day, city in entries
    ]


def make_transfers(*transfers):
    """Build transfer records from (sender ID, payee ID, hour, amount) tuples."""
    return [
        make_delivery(
            txn_id,
            f"2024-01-01 {hour:02}:00",
            amount,
            txn_type="TRANSFER",
            account_id=sender_id,
            payee_id=payee_id,
        )
        for txn_id, (sender_id, payee_id, hour, amount) in enumerate(transfers)
    ]


def test_duplicate_charge_window_includes_exactly_one_minute(spark, tmp_path):
    times = ["10:00:00", "10:00:00", "10:01:00", "10:02:00.000001"]
    txns = [make_delivery(n, f"2024-01-01 {time}") for n, time in enumerate(times)]
    result_df = fraud.duplicate_charges(
        spark, write_inputs(tmp_path, bank_txns=txns + txns)
    )
    assert collect_sorted(result_df, "txn_id", "prev_txn_id", "gap_micros") == [
        (1, 0, 0),
        (2, 1, 60_000_000),
    ]


def test_trace_funds_follows_strictly_later_transfers_up_to_five_hops(spark, tmp_path):
    chain = [(n, n + 1, n, "1") for n in range(1, 7)]
    txns = make_transfers(*chain, (2, 20, 1, "1"), (1, 4, 23, "1"))
    result_df = network.trace_funds(
        spark, write_inputs(tmp_path, bank_txns=txns, blocklist=[make_block_order(1)])
    )
    # The earliest path to account 4 has three hops, but the shortest has one.
    expected = [(2, 1, 1), (3, 2, 2), (4, 1, 3), (5, 4, 4), (6, 5, 5)]
    assert [
        (account, hops, time.hour) for account, hops, time in collect_sorted(result_df)
    ] == expected


def test_risk_propagation_is_weighted_by_amount_and_stops_after_ten_hops(
    spark, tmp_path
):
    txns = make_transfers(*((n, n + 1, 0, "1") for n in range(11)), (50, 1, 0, "3"))
    result_df = network.risk_propagation(
        spark, write_inputs(tmp_path, bank_txns=txns, blocklist=[make_block_order(0)])
    )
    expected = {0: 1, 11: 0, 50: 0} | {n: 0.25 * 0.85**n for n in range(1, 11)}
    assert dict(collect_sorted(result_df, "account_id", "risk")) == pytest.approx(
        expected
    )


def test_overlap_check_ignores_adjacent_empty_and_reversed_periods(spark, tmp_path):
    adjacent = [
        make_block_order(1, "2024-01-01", "2024-01-02"),
        make_block_order(1, "2024-01-02"),
    ]
    empty_and_reversed = [
        make_block_order(1, "2024-01-05", "2024-01-05"),
        make_block_order(1, "2024-01-07", "2024-01-06"),
    ]
    duplicates = [make_block_order(2, "2024-01-01", "2024-01-02")] * 2
    nested = [
        make_block_order(3),
        make_block_order(3, "2024-01-02", "2024-01-03"),
        make_block_order(3, "2024-01-08", "2024-01-09"),
    ]
    input_dir = write_inputs(
        tmp_path, blocklist=adjacent + empty_and_reversed + duplicates + nested
    )
    assert ("blocks_no_overlap", 9, 5) in collect_sorted(
        quality.quality_checks(spark, input_dir)
    )


def test_subqueries_return_payments_strictly_above_exact_account_mean(spark, tmp_path):
    amounts_by_account = {
        1: ["1", "2", "3"],
        2: ["0.01", "0.02", "0.02"],
        3: ["-0.01", "-0.01", "-0.02"],
        9: ["-99"],
    }
    payments = [
        (account, amount)
        for account in amounts_by_account
        for amount in amounts_by_account[account]
    ]
    txns = [
        make_delivery(n, "2024-01-01", amount, account_id=a)
        for n, (a, amount) in enumerate(payments)
    ]
    input_dir = write_inputs(
        tmp_path, bank_txns=txns, accounts=[{"account_id": n} for n in (1, 2, 3)]
    )
    expected = [
        (Decimal(amount),) for amount in ("-0.01", "-0.01", "0.02", "0.02", "3")
    ]
    assert collect_sorted(relational.subqueries(spark, input_dir), "amount") == expected


def test_compromised_terminals_counts_fraud_elsewhere_up_to_two_weeks_after_visit(
    spark, tmp_path
):
    fraud_by_account = {
        1: ("2024-01-15", 2),
        2: ("2024-01-02", None),
        3: ("2024-01-15 00:00:00.000001", 2),
        4: ("2024-01-01", 2),
        5: ("2024-01-02", 1),
    }
    txns = [
        make_delivery(n, "2024-01-01", account_id=n % 10)
        for n in (*fraud_by_account, 11)
    ]
    for n, (time, terminal_id) in fraud_by_account.items():
        txns.append(make_delivery(100 + n, time, account_id=n, terminal_id=terminal_id))
    reviews = [
        {
            "review_id": n,
            "txn_id": 100 + n,
            "reviewed_at": parse_ts("2024-02-01"),
            "is_fraud": True,
        }
        for n in fraud_by_account
    ]
    input_dir = write_inputs(tmp_path, bank_txns=txns, txn_reviews=reviews)
    assert collect_sorted(fraud.compromised_terminals(spark, input_dir)) == [
        (1, 5, 2, 0.4)
    ]


def test_velocity_window_includes_start_and_excludes_current_timestamp(spark, tmp_path):
    txns = [
        make_delivery(1, "2024-01-01 10:00", "5", status="DECLINED"),
        make_delivery(2, "2024-01-02 09:00", None, terminal_id=None),
        make_delivery(3, "2024-01-02 10:00", "7", terminal_id=2),
        make_delivery(4, "2024-01-02 10:00", "9", terminal_id=2),
        make_delivery(5, "2024-01-02 10:00:00.000001"),
    ]
    assert collect_sorted(
        fraud.velocity_features(spark, write_inputs(tmp_path, bank_txns=txns))
    ) == [
        (1, 1, 0, 0, 0, 0, 0, 0, True),
        (2, 1, 0, 1, 1, 5, 1, 1, None),
        (3, 1, 1, 2, 2, 5, 1, 1, True),
        (4, 1, 1, 2, 2, 5, 1, 1, True),
        (5, 1, 2, 3, 4, 16, 0, 1, False),
    ]


def test_fraud_cases_and_summary_count_transaction_matching_two_rules_once(
    spark, tmp_path
):
    txns = [
        make_delivery(1, "2024-01-30 10:00", "1"),
        make_delivery(2, "2024-01-30 11:00", "20", terminal_id=2),
        make_delivery(3, "2024-01-31 11:00", "300"),
        make_delivery(4, "2024-02-01 11:00:00.000001", None),
    ]
    terminals = [{"terminal_id": 1, "city": "A"}, {"terminal_id": 2, "city": "B"}]
    input_dir = write_inputs(
        tmp_path, bank_txns=txns, terminals=terminals, blocklist=[make_block_order(1)]
    )
    timestamps = [row["txn_ts"] for row in txns]
    assert collect_sorted(fraud.fraud_cases(spark, input_dir)) == [
        (1, 1, timestamps[0], timestamps[2], 3, 321, "invalid_account,location_jump"),
        (1, 4, timestamps[3], timestamps[3], 1, 0, "invalid_account"),
    ]
    assert collect_sorted(fraud.fraud_summary(spark, input_dir)) == [
        (date(2024, 1, 1), None, "all", 3, 1, 321),
        (date(2024, 1, 1), None, "invalid_account", 3, 1, 321),
        (date(2024, 1, 1), None, "location_jump", 1, 1, 20),
        (date(2024, 2, 1), None, "all", 1, 1, 0),
        (date(2024, 2, 1), None, "invalid_account", 1, 1, 0),
    ]


def test_location_jump_uses_latest_terminal_snapshot_as_of_transaction(spark, tmp_path):
    visits = [
        ("07 23:00", 1),
        ("07 23:30", 2),
        ("07 23:45", 3),
        ("08 00:00", 2),
        ("08 01:00", 1),
    ]
    txns = [
        make_delivery(n, f"2024-01-{t}", terminal_id=terminal_id)
        for n, (t, terminal_id) in enumerate(visits)
    ]
    snapshots = make_terminal_snapshots(
        (1, 1, "A"), (2, 1, " A "), (2, 8, "B"), (3, 8, "C")
    )
    input_dir = write_inputs(tmp_path, bank_txns=txns, terminal_snapshots=snapshots)
    result_df = fraud.location_jump_as_of(spark, input_dir)
    assert collect_sorted(
        result_df, "txn_id", "city", "prev_txn_id", "prev_city", "gap_micros"
    ) == [
        (3, "B", 1, "A", 1_800_000_000),
        (4, "A", 3, "B", 3_600_000_000),
    ]


def test_statements_include_inactive_days_and_zero_balance_ends_overdraft(
    spark, tmp_path
):
    txns = [
        make_delivery(1, "2024-01-30", "41"),
        make_delivery(2, "2024-03-02", "31", txn_type="DEPOSIT"),
        make_delivery(3, "2024-03-31 23:59", "62"),
        make_delivery(4, "2024-03-15", "500", status="DECLINED"),
    ]
    accounts = [{"account_id": 1, "opening_balance": Decimal(10)}]
    input_dir = write_inputs(tmp_path, bank_txns=txns, accounts=accounts)
    assert collect_sorted(balances.monthly_statement(spark, input_dir)) == [
        (
            1,
            date(2024, 1, 1),
            10,
            0,
            41,
            -31,
            -31,
            pytest.approx((29 * 10 - 2 * 31) / 31),
        ),
        (1, date(2024, 2, 1), -31, 0, 0, -31, -31, -31),
        (1, date(2024, 3, 1), -31, 31, 62, -62, -62, -3),
    ]
    assert collect_sorted(balances.overdraft_spells(spark, input_dir)) == [
        (1, date(2024, 1, 30), date(2024, 3, 1), 32, -31, False),
        (1, date(2024, 3, 31), date(2024, 3, 31), 1, -62, True),
    ]


def test_scd2_closes_version_for_missing_terminal_even_if_it_reappears(spark, tmp_path):
    snapshots = make_terminal_snapshots(
        (1, 1, "A"), (1, 15, "A"), (2, 1, None), (2, 8, None), (2, 15, " ")
    )
    input_dir = write_inputs(tmp_path, terminal_snapshots=snapshots + snapshots)
    result_df = dimensions.scd2_from_snapshots(spark, input_dir)
    assert collect_sorted(
        result_df, "terminal_id", "valid_from", "valid_to", "is_current", "city"
    ) == [
        (1, date(2024, 1, 1), date(2024, 1, 8), False, "A"),
        (1, date(2024, 1, 15), None, True, "A"),
        (2, date(2024, 1, 1), date(2024, 1, 15), False, None),
        (2, date(2024, 1, 15), None, True, " "),
    ]


def test_merges_adjacent_and_nested_periods_and_ignores_empty_ones(spark, tmp_path):
    periods = [(1, 4), (2, 3), (2, 3), (4, 5), (5, 5), (7, 5), (6, None), (8, 9)]
    block_orders = [
        make_block_order(1, f"2024-01-0{start}", end and f"2024-01-0{end}")
        for start, end in periods
    ]
    result_df = dimensions.merge_block_periods(
        spark, write_inputs(tmp_path, blocklist=block_orders)
    )
    assert collect_sorted(result_df) == [
        (1, parse_ts("2024-01-01"), parse_ts("2024-01-05"), 4),
        (1, parse_ts("2024-01-06"), None, 2),
    ]


def test_tier_change_at_month_start_applies_to_that_month(spark, tmp_path):
    change_log = [
        ("2024-02-01", "U", 1),
        ("2024-02-01", "U", 2),
        ("2024-02-09", "U", None),
    ]
    changes = [
        {
            "account_id": 1,
            "changed_at": parse_ts(time),
            "seq": seq,
            "op": op,
            "tier": tier,
        }
        for seq, (time, op, tier) in enumerate(
            [*change_log, ("2024-03-01 00:00:01", "D", 0)]
        )
    ]
    result_df = dimensions.tier_migration(
        spark, write_inputs(tmp_path, account_changes=changes)
    )
    assert [(month.month, *rest) for month, *rest in collect_sorted(result_df)] == [
        (1, "absent", "2", 1),
        (2, "2", "unset", 1),
        (3, "unset", "absent", 1),
    ]


def test_set_operations_compare_with_previous_calendar_day_as_set_and_multiset(
    spark, tmp_path
):
    accounts_by_day = {1: [1, 1, 1, 2, 2], 2: [1, 1, 3, 3, None], 4: [1]}
    visits = [
        (day, account) for day in accounts_by_day for account in accounts_by_day[day]
    ]
    txns = [
        make_delivery(n, f"2024-01-0{day}", account_id=a)
        for n, (day, a) in enumerate(visits)
    ]
    result_df = relational.set_operations(spark, write_inputs(tmp_path, bank_txns=txns))
    assert [(day.day, *rest) for day, *rest in collect_sorted(result_df)] == [
        (1, 2, 0, 2, 5, 0, 5),
        (2, 3, 1, 1, 9, 2, 2),
        (4, 1, 0, 1, 1, 0, 1),
    ]
