"""Tests that streaming results are independent of row order, batch boundaries and restarts."""

from pathlib import Path

import pytest

from ledgerhouse.plans import streams, streams_sql
from ledgerhouse.schemas import BANK_TXNS, TERMINALS, TXN_REVIEWS
from ledgerhouse.sources.tables import DayTable
from ledgerhouse.streaming import activity, alerts, loads, replay
from ledgerhouse.streaming.inbox import Inbox, drain
from ledgerhouse.streaming.ledger import OnTimeLedger
from ledgerhouse.streaming.live import LiveTable
from tests.support import (
    assert_matches_sql,
    parse_ts,
    list_data_files_by_partition,
    make_delivery,
    create_df,
    collect_sorted,
)

ORDER_INDEPENDENT_JOBS = [
    "stream_load_fact",
    "stream_account_history",
    "stream_invalid_account",
    "stream_decline_bursts",
]
ORDER_DEPENDENT_JOBS = [
    "stream_fraud_alerts",
    "stream_hourly_turnover",
    "stream_account_sessions",
    "stream_review_join",
]


def drain_twice(writer, checkpoint_dir):
    """Drain the stream, then replay the last batch to simulate a crash between write and commit."""
    commits_dir = Path(checkpoint_dir, "commits")
    drain(writer, checkpoint_dir)
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    for file in commits_dir.glob(f"*{last_commit.name}*"):
        file.unlink()
    drain(writer, checkpoint_dir)


def split_at_random(self, archive, _):
    return archive.randomSplit([1.0] * self.parts, seed=1)


@pytest.mark.parametrize("name", [*ORDER_INDEPENDENT_JOBS, *ORDER_DEPENDENT_JOBS])
def test_results_are_independent_of_batch_boundaries_and_replays(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(replay, "drain", drain_twice)
    if name in ORDER_INDEPENDENT_JOBS:
        monkeypatch.setattr(replay.Replay, "split", split_at_random)
    result = getattr(streams, name)(spark, awkward_dir, parts=2)
    assert_matches_sql(result, awkward_dir, getattr(streams_sql, name.upper()))


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, f"{tmp_path}/inbox", BANK_TXNS)


@pytest.fixture
def sessions(spark, tmp_path):
    base_table = DayTable(spark, f"{tmp_path}/sessions", activity.SESSIONS)
    return LiveTable(base_table, activity.SESSION_KEY, fold_every=1)


def send_and_process(inbox, writer, *deliveries):
    inbox.deliver(create_df(inbox.spark, deliveries, BANK_TXNS))
    drain(writer, f"{inbox.path}-checkpoint")


def test_late_event_merges_two_sessions_across_midnight(
    spark, inbox, sessions, tmp_path
):
    ledger = OnTimeLedger(spark, str(tmp_path))
    writer = activity.track_sessions(inbox.stream(), ledger, sessions)
    send_and_process(
        inbox,
        writer,
        make_delivery(1, "2024-01-01 23:40"),
        make_delivery(2, "2024-01-02 00:40"),
    )
    assert sessions.read().count() == 2

    late_event = make_delivery(3, "2024-01-02 00:10", received_at="2024-01-03 00:10")
    too_late_event = make_delivery(
        4, "2024-01-02 00:09", received_at="2024-01-03 00:10"
    )
    late_correction = make_delivery(1, "2024-02-01")
    send_and_process(inbox, writer, late_event, too_late_event, late_correction)
    assert collect_sorted(sessions.read(), "started_at", "txns", "amount") == [
        (parse_ts("2024-01-01 23:40"), 3, 30)
    ]
    assert collect_sorted(ledger.set_aside.log(), "txn_id") == [(4,)]


def test_alert_is_emitted_immediately_and_revised_by_late_event(spark, inbox, tmp_path):
    alerts_table = LiveTable(
        DayTable(spark, f"{tmp_path}/alerts", alerts.RULE_ALERTS), alerts.ALERT_KEY
    )
    terminals = create_df(spark, [(1, "A"), (2, "B")], TERMINALS)
    writer = alerts.alert_on_history_rules(
        inbox.stream(), terminals, OnTimeLedger(spark, str(tmp_path)), alerts_table
    )
    other_account_txns = [
        make_delivery(n, "2024-01-02", account_id=9, terminal_id=n - 7) for n in (8, 9)
    ]
    send_and_process(
        inbox,
        writer,
        make_delivery(1, "2024-01-01 23:30"),
        make_delivery(2, "2024-01-02 00:10", terminal_id=2),
        *other_account_txns,
    )
    assert collect_sorted(alerts_table.read(), "txn_id") == [(2,), (9,)]
    send_and_process(
        inbox,
        writer,
        make_delivery(
            3, "2024-01-01 23:50", terminal_id=2, received_at="2024-01-02 09:00"
        ),
    )
    assert collect_sorted(alerts_table.read(), "txn_id") == [(3,), (9,)]


def test_decline_bursts_include_very_late_events(spark, inbox, tmp_path):
    declines = DayTable(spark, f"{tmp_path}/declines", alerts.DECLINES)
    bursts = DayTable(spark, f"{tmp_path}/bursts", alerts.BURSTS)
    writer = alerts.watch_decline_bursts(inbox.stream(), declines, bursts)
    old_declines = [make_delivery(n, "1969-12-31", status="DECLINED") for n in range(3)]
    send_and_process(
        inbox,
        writer,
        *old_declines[:2],
        make_delivery(9, "2024-02-01", status="DECLINED"),
    )
    send_and_process(inbox, writer, *old_declines[1:])
    assert collect_sorted(bursts.read(), "window_start", "declines") == [
        (parse_ts("1969-12-30 23:55"), 3),
        (parse_ts("1969-12-31"), 3),
    ]


def test_review_join_is_stateless_and_matches_regardless_of_date_or_arrival_order(
    spark, inbox, tmp_path
):
    reviews = Inbox(spark, f"{tmp_path}/reviews", TXN_REVIEWS)
    tables = alerts.ReviewTables(spark, str(tmp_path))
    writer = alerts.report_confirmed_fraud(inbox.stream(), reviews.stream(), tables)
    reviews.deliver(
        create_df(spark, [(1, 10, parse_ts("2024-03-02"), True)], TXN_REVIEWS)
    )
    send_and_process(
        inbox, writer, make_delivery(20, "1969-12-17"), make_delivery(30, "2024-06-01")
    )

    reviews.deliver(
        create_df(spark, [(2, 20, parse_ts("1969-12-31"), True)], TXN_REVIEWS)
    )
    inbox.deliver(create_df(spark, [make_delivery(10, "2024-03-01")] * 2, BANK_TXNS))
    query = writer.start()
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert collect_sorted(tables.matches.read(), "review_id", "txn_id") == [
        (1, 10),
        (2, 20),
    ]


def test_small_batch_writes_rows_only_for_affected_accounts(
    spark, inbox, sessions, tmp_path
):
    writer = activity.track_sessions(
        inbox.stream(), OnTimeLedger(spark, str(tmp_path)), sessions
    )
    send_and_process(
        inbox,
        writer,
        *(make_delivery(n, "2024-01-01 10:00", account_id=n) for n in range(200)),
    )
    sessions.fold()
    files_before = list_data_files_by_partition(tmp_path / "sessions")

    send_and_process(
        inbox,
        writer,
        *(make_delivery(200 + n, "2024-01-01 10:20", account_id=n) for n in range(10)),
    )
    assert list_data_files_by_partition(tmp_path / "sessions") == files_before
    assert sessions.journal.read(1).count() == 10
    assert collect_sorted(sessions.read().groupBy("txns").count()) == [
        (1, 190),
        (2, 10),
    ]
