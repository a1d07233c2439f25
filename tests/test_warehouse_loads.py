"""Tests that incremental loads match a full rebuild, even when rerun or interrupted."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from ledgerhouse.operators.increments import batches
from ledgerhouse.plans import dimensions
from ledgerhouse.plans.balances_sql import DAILY_BALANCE
from ledgerhouse.plans.dimensions_sql import LOAD_FACT
from ledgerhouse.plans.shared_sql import TXNS, VALID_AT_TXN, VERSIONS
from ledgerhouse.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    parse_ts,
)

FIRST_DAY = date(2024, 3, 20)
LAST_DAY = date(2024, 4, 1)
EARLY, LATE = batches(datetime(2024, 3, 30))

VERSION_KEYS_SQL = f"""
SELECT txn_id, account_sk FROM ({TXNS}) t LEFT JOIN ({VERSIONS}) v ON {VALID_AT_TXN.format(v="v")}
"""


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_insert_only_fact_load_is_idempotent(spark, awkward_dir, tmp_path):
    dimensions.load_fact(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        dimensions.load_fact(spark, awkward_dir, str(tmp_path)), awkward_dir, LOAD_FACT
    )
