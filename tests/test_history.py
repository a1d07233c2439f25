"""Hand-computed and property-based tests for slowly changing dimensions."""

from datetime import datetime
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerhouse.operators.history import is_delete, scd1_merge, scd2_build, scd2_merge
from ledgerhouse.operators.snapshots import apply_diff, snapshot_diff
from ledgerhouse.schemas import ACCOUNT_CHANGES
from ledgerhouse.scratch import create_scratch_dir
from ledgerhouse.warehouse.dimensions import TIER_CHANGES, AccountHistory
from tests.support import create_df, collect_sorted


def march(day, hour=0):
    return datetime(2024, 3, day, hour)


CHANGE_LOG = [
    (1, march(1), 1, "U", 0),
    (1, march(2), 2, "U", 0),  # no-op update
    (1, march(3), 3, "U", 1),  # superseded by the higher seq at the same timestamp
    (1, march(3), 4, "U", 2),
    (1, march(4), 5, "D", 2),  # leaves a gap in the history
    (1, march(5), 6, "U", 2),  # the same tier after a delete is a new version
    (1, march(6), 7, "U", None),  # an update to null is a new version
    (2, march(1), 8, "D", 0),  # no-op delete of a nonexistent key
]
LATER_VERSIONS = [
    (march(3), march(4), 2),
    (march(5), march(6), 2),
    (march(6), None, None),
]


def test_scd2_build_produces_expected_versions(spark):
    versions_df = scd2_build(
        create_df(spark, CHANGE_LOG, ACCOUNT_CHANGES), TIER_CHANGES
    )
    assert collect_sorted(versions_df, "valid_from", "valid_to", "tier") == [
        (march(1), march(3), 0),
        *LATER_VERSIONS,
    ]


def test_late_change_turns_noop_update_into_version_and_preserves_surrogate_keys(
    spark, tmp_path
):
    history = AccountHistory(spark, str(tmp_path))
    before_df = history.apply(1, create_df(spark, CHANGE_LOG, ACCOUNT_CHANGES))
    for _ in range(2):
        after_df = history.apply(
            2, create_df(spark, [(1, march(1, 12), 9, "U", 1)], ACCOUNT_CHANGES)
        )
        split_versions = [
            (march(1), march(1, 12), 0),
            (march(1, 12), march(2), 1),
            (march(2), march(3), 0),
        ]
        assert collect_sorted(after_df, "valid_from", "valid_to", "tier") == [
            *split_versions,
            *LATER_VERSIONS,
        ]
    assert set(collect_sorted(before_df, "account_sk")) < set(
        collect_sorted(after_df, "account_sk")
    )


@pytest.mark.parametrize("max_days_late", [2, 100])
@given(seed=st.integers(0, 10**6))
def test_out_of_order_merges_match_full_build(spark, max_days_late, seed):
    rng = Random(seed)
    change_log = [
        (
            rng.randrange(6),
            march(rng.randint(1, 8)),
            seq,
            rng.choice("UUD"),
            rng.choice([0, 1, None]),
        )
        for seq in rng.sample(range(40), 40)
    ]
    change_log.sort(key=lambda change: change[1].day + rng.uniform(0, max_days_late))
    history = AccountHistory(spark, create_scratch_dir(spark))
    split_index = rng.randrange(41)
    for batch_id, batch in enumerate(
        [change_log[:split_index], change_log[split_index:]]
    ):
        merged_df = history.apply(batch_id, create_df(spark, batch, ACCOUNT_CHANGES))
    assert collect_sorted(merged_df) == collect_sorted(
        scd2_build(create_df(spark, change_log, ACCOUNT_CHANGES), TIER_CHANGES)
    )


def test_late_update_does_not_undo_newer_delete(spark):
    state_df = create_df(
        spark,
        [(1, march(4), 5, "D", None), (2, march(1), 1, "D", None)],
        ACCOUNT_CHANGES,
    )
    late_updates_df = create_df(
        spark, [(1, march(3), 9, "U", 1), (2, march(3), 10, "U", 2)], ACCOUNT_CHANGES
    )
    active_df = scd1_merge(state_df, late_updates_df, TIER_CHANGES).filter(~is_delete())
    assert collect_sorted(active_df, "account_id", "tier") == [(2, 2)]


SNAPSHOTS_STRATEGY = st.dictionaries(
    st.integers(0, 8), st.sampled_from(["a", "a ", "", None]), min_size=4
)


@given(old=SNAPSHOTS_STRATEGY, new=SNAPSHOTS_STRATEGY)
def test_diff_is_minimal_and_reconstructs_new_snapshot(spark, old, new):
    old_df, new_df = (
        create_df(spark, list(snapshot.items()), "id long, city string")
        for snapshot in (old, new)
    )
    changes_df = snapshot_diff(old_df, new_df, ["id"])
    assert collect_sorted(apply_diff(old_df, changes_df, ["id"])) == collect_sorted(
        new_df
    )
    assert collect_sorted(changes_df, "id") == sorted(
        {(key,) for key, _ in old.items() ^ new.items()}
    )


def test_scd2_supports_timezone_aware_timestamps(spark, slicing):
    # One change every ten minutes across the DST fall-back transition in the session time zone.
    changed_at_expr = "timestamp_seconds(1730602800 + 600 * id) AS changed_at"
    changes_df = spark.range(24).selectExpr(
        "1L account_id", changed_at_expr, "id seq", "'U' op", "id div 2 tier"
    )
    full_build_df = scd2_build(changes_df, TIER_CHANGES)
    initial_df = scd2_build(changes_df.filter("seq < 11"), TIER_CHANGES)
    for versions_df in (
        full_build_df,
        scd2_merge(
            initial_df, changes_df, changes_df.filter("seq >= 11"), TIER_CHANGES
        ),
    ):
        start_offsets_df = versions_df.selectExpr(
            "tier", "unix_seconds(valid_from) - 1730602800"
        )
        assert collect_sorted(start_offsets_df) == [
            (tier, 1200 * tier) for tier in range(12)
        ]
