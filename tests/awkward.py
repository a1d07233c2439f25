"""Small edge-case input tables with ties, boundary values, nulls and malformed text.

All names, numbers and corrupt lines are synthetic. Timestamps come from a coarse grid, so gaps of
exactly an hour, a day or a week are common. The data is skewed: one account holds a third of all
rows, and many of those share the same timestamp.
"""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.support import write_inputs

HOT_ACCOUNT = 1
ACCOUNTS = range(1, 25)
TICK, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "minutes", "hours", "days")
)

DAYS = [
    datetime(*day)
    for day in [
        (2023, 12, 31),
        (2024, 1, 1),
        (2024, 1, 31),
        (2024, 2, 1),
        (2024, 2, 29),
        (2024, 3, 1),
        (2024, 3, 3),
        (2024, 3, 9),
        (2024, 3, 10),
        (2024, 3, 17),
        (2024, 3, 24),
        (2024, 3, 30),
        (2024, 3, 31),
        (2024, 4, 1),
    ]
]
AMOUNTS = [
    "-7.50",
    "0",
    "0.01",
    "0.50",
    "5",
    "5",
    "5",
    "9.99",
    "10",
    "20",
    "50",
    "100",
    "5000",
    "10000",
]
TYPES = ["PAYMENT"] * 5 + [
    "WITHDRAWAL",
    "TRANSFER",
    "TRANSFER",
    "DEPOSIT",
    "FEE",
    "payment",
    "",
    None,
]
STATUSES = ["APPROVED"] * 6 + ["DECLINED"] * 4 + ["REVERSED", "approved", None]
CITIES = [
    "Aster",
    " Aster ",
    "aster",
    "Борск",
    "Cole, Upper",
    "\U0001f3e6",
    "Ａ",
    " ",
    "",
    None,
]
REGIONS = ["North", "North ", "Юг", "", None]
NAMES = [
    "Orlov Pavel Ilyich",
    "  two\t words ",
    "Ёлкина Анна",
    "Lém",
    'a;b,"c" \\',
    "line\nbreak\r\nand\rmore",
    '""',
    "\\N",
    "#1",
    "x" * 700,
    " ",
    "",
    None,
]
PROPS = [
    '{"channel":"pos","entry":"stripe","pin_tries":3}',
    ' {"channel":"w\\u0065b","device":{"id":"d1","known":false},"checks":["a",null]} ',
    '{"Channel":"pos","pin_tries":"3","checks":"[]","device":{"id":7,"known":"true"}}',
    '{"pin_tries":2.0,"channel":""}',
    '{"pin_tries":9223372036854775808}',
    '{"channel":"a","channel":"b"}',
    '{"channel":"pos"} stripe',
    '{"channel":"po',
    "[]",
    "null",
    "",
    None,
]
HEADER = "txn_id;txn_ts;account_id;terminal_id;txn_type;status;amount"
BAD_FIELDS = [
    *("", " ", "\t1", "+1", "1e3", "١", "1" * 19, "1,234", "1.5", "-", '"7"', "7\n"),
    *(
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-3-1 10:00:00",
    ),
    # A valid timestamp, but a typo in the year puts the transaction in the third century.
    *["0224-03-01 10:00:00"] * 4,
]


def write_edge_case_inputs(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables to ``output_dir`` and return its path."""
    rng = Random(seed)
    deliveries = _make_deliveries(rng)
    return _write_with_previous(
        output_dir,
        bank_txns=deliveries,
        txn_extracts=_make_extract_lines(rng),
        accounts=[
            _make_account(rng, account_id) for account_id in [*ACCOUNTS[:-3], 90, 91]
        ],
        account_changes=_make_account_changes(rng),
        terminals=[_make_terminal(rng, terminal_id) for terminal_id in range(12)],
        terminal_snapshots=_make_snapshots(rng),
        blocklist=_make_block_orders(rng),
        txn_reviews=_make_reviews(rng, deliveries),
        branches=_make_branches(),
    )


def write_sparse_inputs(output_dir: Path, seed: int = 0) -> str:
    """Write tables with few rows per day and late corrections that change dates and accounts.

    On this data, an incremental job that processes one partition too few or too many gives an
    incorrect result.
    """
    rng = Random(seed)
    deliveries = [
        row for txn_id in range(260) for row in _make_corrected_deliveries(rng, txn_id)
    ]
    lines = [
        {
            "file_name": f"office_{rng.randrange(3)}.csv",
            "line_no": line_no,
            "file_date": row["received_at"].date(),
            "raw_line": ";".join(str(row[name] or "") for name in HEADER.split(";")),
        }
        for line_no, row in enumerate(deliveries)
    ]
    return _write_with_previous(
        output_dir,
        bank_txns=_with_duplicates(rng, deliveries),
        txn_extracts=lines,
        accounts=[_make_account(rng, account_id) for account_id in (1, 3, 4)],
        account_changes=[
            change for change in _make_account_changes(rng) if change["seq"] < 60
        ],
        terminals=[_make_terminal(rng, terminal_id) for terminal_id in range(12)],
        terminal_snapshots=_make_snapshots(rng),
        blocklist=_make_block_orders(rng),
    )


def _write_with_previous(output_dir: Path, **tables: list[dict]) -> str:
    """Write the tables, plus previous accounts and blocklist snapshots that partly differ."""
    rng = Random(1)
    previous_accounts = [_make_account(rng, 23)]
    for account in tables["accounts"][:-1]:
        column = rng.choice(
            ["client_name", "segment", "opening_balance", "expires_at", "phone"]
        )
        previous_accounts.append(
            account | {column: _make_account(rng, rng.choice(ACCOUNTS))[column]}
        )
    previous_blocklist = [
        order for order in tables["blocklist"] if order["account_id"] != 4
    ] + _make_block_orders(rng)[:3]
    return write_inputs(
        output_dir,
        accounts_previous=previous_accounts,
        blocklist_previous=previous_blocklist,
        **tables,
    )


def _make_corrected_deliveries(rng: Random, txn_id: int) -> Iterator[dict]:
    day_offset = rng.choice(
        [rng.randrange(105), rng.randrange(40, 49), rng.randrange(70, 73)]
    )
    txn_ts = (
        datetime(2023, 12, 25)
        + day_offset * DAY
        + rng.choice([0, 20, 1420, 1439]) * MINUTE
    )
    received_at = txn_ts + rng.choice([0, 1, 23, 24, 30]) * HOUR
    for _ in range(rng.choice([1] * 25 + [2, 3, 4])):
        yield {
            "txn_id": txn_id,
            "txn_ts": txn_ts,
            "account_id": rng.choice([1, 1, 1, 2, 3]),
            "terminal_id": rng.randrange(12),
            "txn_type": rng.choice(["PAYMENT"] * 5 + ["DEPOSIT"]),
            "status": rng.choice(["APPROVED"] * 4 + ["DECLINED"]),
            "amount": rng.choice([*map(Decimal, [1, 1, 2, 2, 3, 12, 30]), None]),
            "received_at": received_at,
        }
        txn_ts += rng.randrange(-20, 20) * DAY
        received_at = (
            max(received_at, rng.choice([datetime(2024, 3, 31), txn_ts])) + HOUR
        )


def _random_timestamp(rng: Random) -> datetime:
    time_of_day = rng.choice([0, 0, 1, 2, 2.5, 6, 23, 23.5]) * HOUR
    return (
        rng.choice(DAYS)
        + time_of_day
        + rng.choice([0 * TICK] * 4 + [TICK, MINUTE, 5 * MINUTE])
    )


def _random_account_id(rng: Random) -> int:
    return HOT_ACCOUNT if rng.random() < 1 / 3 else rng.choice(ACCOUNTS)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _make_deliveries(rng: Random) -> list[dict]:
    rows = {}
    for _ in range(2400):
        txn_id = rng.randrange(-20, 2600)
        account_id = _random_account_id(rng)
        txn_ts = (
            DAYS[8] + 2.5 * HOUR
            if account_id == HOT_ACCOUNT and rng.random() < 0.2
            else _random_timestamp(rng)
        )
        delay = rng.choice(
            [0 * TICK] * 3 + [MINUTE, HOUR, DAY, DAY + TICK, -TICK, 30 * DAY]
        )
        amount = (
            "9999999999999999.99"
            if rng.random() < 0.002
            else rng.choice([*AMOUNTS, None])
        )
        rows[txn_id, txn_ts + delay] = {
            "txn_id": txn_id,
            "txn_ts": txn_ts,
            "account_id": account_id if rng.random() < 0.95 else None,
            "terminal_id": rng.choice([*range(14), 0, 0, 0, 0, None]),
            "txn_type": rng.choice(TYPES),
            "status": rng.choice(STATUSES),
            "amount": amount and Decimal(amount),
            "payee_id": rng.choice([*range(1, 60), None]),
            "props": rng.choice(PROPS),
            "received_at": txn_ts + delay,
        }
    # The only transaction in its partition; a late correction moves it to another date.
    base_txn = next(iter(rows.values())) | {
        "txn_id": 9000,
        "account_id": 2,
        "amount": Decimal(1),
    }
    txn_versions = [
        base_txn
        | {"txn_ts": datetime(2024, 2, 14), "received_at": datetime(2024, 2, 14)},
        base_txn
        | {"txn_ts": datetime(2024, 3, 31, 1), "received_at": datetime(2024, 3, 31, 2)},
    ]
    return _with_duplicates(rng, [*rows.values(), *txn_versions])


def _make_extract_lines(rng: Random) -> list[dict]:
    def make_line() -> str:
        fields = [
            f"{rng.randrange(500):0{rng.choice([1, 18])}}",
            f"{_random_timestamp(rng):%Y-%m-%d %H:%M:%S}",
            str(_random_account_id(rng)),
            f" {rng.randrange(14)} ",
            rng.choice(TYPES) or "",
            rng.choice(STATUSES) or "",
            rng.choice([*AMOUNTS, "1 234.5", "1 000", "9" * 16]).replace(".", ","),
        ]
        while rng.random() < 0.2:
            fields[rng.randrange(7)] = rng.choice(BAD_FIELDS)
        text = ";".join(fields)
        return rng.choice(
            [text] * 40 + [HEADER, f" {HEADER}", "", ";;;;;;", f"{text};", text[:25]]
        )

    files = [
        (f"{office}_{day:%F}.csv", day.date()) for day in DAYS[-4:] for office in "Baя"
    ]
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "file_date": day,
            "raw_line": make_line(),
        }
        for name, day in files
        for line_no in rng.sample(range(1, 100), 70)
    ]
    return [
        *rows,
        {
            "file_name": "empty",
            "line_no": 1,
            "file_date": date(2024, 1, 1),
            "raw_line": HEADER,
        },
    ]


def _make_account(rng: Random, account_id: int) -> dict:
    def make_identifier() -> str | None:
        digits = f"0{rng.randrange(1, 22)}"
        return rng.choice(
            [digits, digits, f"+({digits[0]}) {digits[1:]}", "00-0", "n/a", None]
        )

    return {
        "account_id": account_id,
        "client_name": NAMES[account_id % len(NAMES)],
        "segment": rng.choice(["MASS"] * 4 + [" MASS", "", None]),
        "opening_balance": rng.choice(
            [*map(Decimal, [-5, 0, 0, 0, 999, 1000, 10000]), None]
        ),
        "expires_at": (
            DAYS[3]
            if account_id == 2
            else rng.choice([_random_timestamp(rng), datetime.max, None])
        ),
        "opened_on": rng.choice(
            [date(2021, 1, 3), date(2019, 8, 31), date(2024, 12, 30), None]
        ),
        "branch_id": rng.choice([*range(0, 40, 3), None]),
        "document_no": make_identifier(),
        "phone": make_identifier(),
    }


def _make_account_changes(rng: Random) -> list[dict]:
    rows = [
        {
            "account_id": _random_account_id(rng),
            "changed_at": _random_timestamp(rng),
            "seq": seq,
            "op": rng.choice("UUUIDd"),
            "tier": rng.choice([0, 0, 1, -2, None]),
            "received_at": _random_timestamp(rng),
        }
        for seq in range(300)
    ]
    return _with_duplicates(rng, rows)


def _make_terminal(rng: Random, terminal_id: int) -> dict:
    location = {"city": rng.choice(CITIES[:4] + CITIES), "region": rng.choice(REGIONS)}
    return {
        "terminal_id": terminal_id,
        **location,
        "kind": "POS",
        "category": rng.choice(["cafe", None]),
    }


def _make_snapshots(rng: Random) -> list[dict]:
    rows = []
    for terminal_id in range(13):
        state = {"terminal_id": terminal_id}
        for day in DAYS[1::2]:
            state = _make_terminal(rng, terminal_id) if rng.random() < 0.4 else state
            if rng.random() < 0.8:
                rows.append(state | {"snapshot_date": day.date()})
    return _with_duplicates(rng, rows)


def _make_block_orders(rng: Random) -> list[dict]:
    rows = []
    for _ in range(90):
        account_id = rng.choice([HOT_ACCOUNT] * 6 + [3, 4, 5, 24, 77])
        start = _random_timestamp(rng)
        duration = rng.choice([-HOUR, 0 * HOUR, TICK, HOUR, HOUR, 2 * HOUR, DAY])
        end = (
            None
            if account_id != HOT_ACCOUNT and rng.random() < 0.1
            else start + duration
        )
        rows.append(
            {"account_id": account_id, "blocked_from": start, "blocked_to": end}
        )
    return _with_duplicates(rng, rows)


def _make_reviews(rng: Random, deliveries: list[dict]) -> list[dict]:
    delays = [-TICK, 0 * TICK, DAY, DAY, 14 * DAY, 14 * DAY + TICK]
    return [
        {
            "review_id": review_id,
            "txn_id": delivery["txn_id"] if rng.random() < 0.95 else 10**6,
            "reviewed_at": delivery["received_at"] + rng.choice(delays),
            "is_fraud": rng.choice([True, False, False, None]),
        }
        for review_id, delivery in enumerate(rng.choices(deliveries[:500], k=600))
    ]


def _make_branches() -> list[dict]:
    """Build a hierarchy with a deep chain, a cycle with descendants, a self-loop and an orphan."""
    parents = {0: None} | {n: n - 1 for n in range(1, 20)}
    parents |= {21: 22, 22: 23, 23: 21, 24: 23, 27: 24, 30: 30, 33: 999}
    return [
        {"branch_id": branch, "parent_id": parent} for branch, parent in parents.items()
    ]
