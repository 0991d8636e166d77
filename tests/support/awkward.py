"""Generate small random tables with frequent key collisions and edge cases.

Values have low cardinality, so ties, competing match candidates and duplicates are common. Each large table is
skewed, with a third of its rows sharing one key. All malformed and corrupted text is synthetic.
"""

import csv
import io
import json
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from random import Random

from tests.support import rows
from tests.support.rows import ARRIVAL_TIME, day
from tieout import codes
from tieout.dashboard.extracts import COLUMN_ALIASES, MONTHLY_COUNT_COLUMNS
from tieout.defaults import AS_OF
from tieout.reports.layouts import EXTRACTS

_REFERENCES = [
    "NOREF",
    "noref ",
    "",
    "  ",
    "\t",
    "\xa0",
    "é€",
    "É€",
    "TXN-2026-1",
    "TXN-2026-12",
    "x" * 101,
]
_AMOUNTS = [
    100,
    100,
    100,
    200,
    300,
    50,
    99,
    101,
    "100.50",
    "98.99",
    "101.01",
    0,
    -100,
    "9999999999999999.99",
]
_NOTES = [
    None,
    "",
    " ",
    'said "no", twice\\',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    '"',
    "#1",
    "word " * 4_000,
]
_COUNTERPARTIES = [
    None,
    "",
    " ",
    "&",
    "Acme Ltd",
    "ACME LTD.",
    "Acne Ltd",
    "Acné Ltd",
    "Cné Ltd",
]
_COUNTERPARTIES += ["商事", "商", "Zed 9"]
_BAD_AMOUNTS = [
    "",
    " 1",
    "1\n",
    "1e2",
    "1.",
    ".5",
    "1.234",
    "+1",
    "-1",
    "-0.00",
    "١٢",
    "1" * 17,
    "9" * 16 + ".99",
]
_BAD_DATES = [
    "",
    "2026-02-30",
    "2026-1-5",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2026-01-05\n",
    "2026-01-05T00",
]
_BAD_TEXTS = ["", " ", "fee", "USD ", "XXX", "😀" * 3, "😀" * 100, "y" * 256]
_BAD_TEXTS += ["ref TXN-2026-77/TXN-2025-1", " txn-2026-5 "]
_BAD_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    '"text"',
    '[{"amount": "1"}]',
    '{"amount": "1"',
    "{} {}",
    "{'a': 'b'}",
    " {} ",
]
_CELL_VALUES = {
    "exception_code": [
        "REFERENCE_MISMATCH",
        "reference_mismatch",
        "DATE_MISMATCH",
        "UNKNOWN",
        "",
    ],
    "priority": [
        "High",
        "High",
        "Medium",
        "HIGH",
        "_high_priority_",
        "p1",
        "Low",
        "😀",
        "Ａ",
        "",
    ],
    "break_status": ["OPEN", "ESCALATED", ""],
    "aging_bucket": ["AGED_6_TO_10_DAYS", "old", ""],
    "month": [
        "2026-01-01",
        "2026-01-31",
        "2025-12-01",
        "2026-02-30",
        "2026-01",
        "0999-01-01",
        "",
    ],
    "notes": ['a "b", c', "x\ny", "back\\", '"', ","],
    "reconciliation_result_id": ["1", "007"],
    **{
        name: ["3", "007", "-1", "1.0", "9" * 18, "9" * 19, ""]
        for name in MONTHLY_COUNT_COLUMNS
    },
}


def tables(seed: int, size: int = 450) -> dict[str, list[dict]]:
    random = Random(seed)
    return {
        **_master_data(),
        "internal_transactions": [
            _booking(random, key) for key in _generate_ids(random, size)
        ],
        "external_transactions": [
            _line(random, key) for key in _generate_ids(random, size)
        ],
        "reconciliation_results": [
            _random_result(random, key, size) for key in range(size)
        ],
        "manual_adjustments": [
            _random_adjustment(random, key, size) for key in _generate_ids(random, size)
        ],
        "ledger_feed": _add_redeliveries(
            random, [_random_message(random, key, size) for key in range(size)]
        ),
        "statement_feed": _add_redeliveries(
            random, [_random_feed_line(random, key) for key in range(size)]
        ),
        "report_extracts": [
            record
            for export_id in range(30)
            for record in _random_export(random, export_id)
        ],
        "staged_internal_transactions": _random_staged_rows(random, _booking, size),
        "staged_external_transactions": _random_staged_rows(random, _line, size),
        "staged_accounts": _random_staged_rows(random, _random_account, size // 5),
        "staged_reconciliation_results": _random_staged_rows(
            random, partial(_random_result, size=size), size
        ),
    }


def _master_data() -> dict[str, list[dict]]:
    master = rows.master_data()
    master["currencies"].append(rows.currency("XTS", decimal_places=8))
    master["funds"] += [
        rows.fund(3, base_currency="XTS"),
        rows.fund(4, base_currency="CHF", fund_code="f" * 51),
    ]
    master["accounts"] += [
        rows.account(3, fund_id=3, currency_code="CHF"),
        rows.account(4, fund_id=99, account_type="cash"),
        *(rows.account(key) for key in range(5, 12)),
    ]
    master["exception_types"].append(
        rows.exception_type(11, " reference_mismatch", "high_priority")
    )
    master["reconciliation_runs"] = [
        rows.run(1, day(-14), day(3)),
        rows.run(2, day(2), day(3)),
        rows.run(3, day(5), day(20), run_date=day(12), run_status="FAILED"),
        rows.run(4, day(9), day(7), run_status="done"),
        rows.run(5, day(40), day(200)),
    ]
    return master


def _choose_with_outliers(random: Random, default, outliers, outlier_rate=0.15):
    return random.choice(outliers) if random.random() < outlier_rate else default


def _generate_ids(random: Random, size: int) -> list[int]:
    """Return shuffled IDs with a few outliers. Both sides use the same IDs, in an order unrelated to their dates."""
    ids = [*range(size - 4), -70_000, -1, 70_000, 2**40]
    random.shuffle(ids)
    return ids


def _random_transaction(random: Random) -> dict:
    created_at = ARRIVAL_TIME + timedelta(days=random.randrange(15))
    if random.random() < 1 / 3:
        return {"reference": "NOREF", "created_at": created_at}
    return {
        "reference": _choose_with_outliers(
            random, f"R{random.randrange(random.choice([25, 2_000]))}", _REFERENCES, 0.2
        ),
        "amount": random.choice(_AMOUNTS),
        "on": _choose_with_outliers(
            random,
            day(random.randrange(9)),
            [day(n) for n in (-20, 17, 18, 19, 50, 51, 159, 160, 161)],
        ),
        "account_id": _choose_with_outliers(random, 1, [2, 2, 2, *range(3, 13)], 0.25),
        "transaction_type": _choose_with_outliers(random, "FEE", ["FX", "FX", "fee"]),
        "direction": _choose_with_outliers(random, "IN", ["OUT", "OUT", "in"]),
        "currency_code": _choose_with_outliers(random, "USD", ["EUR", "CHF", "usd"]),
        "created_at": created_at,
    }


def _booking(random: Random, key: int) -> dict:
    row = rows.booking(
        key,
        **_random_transaction(random),
        fund_id=_choose_with_outliers(random, 1, [2, 99]),
    )
    return {
        **row,
        "transaction_reference": _choose_with_outliers(
            random, row["transaction_reference"], [f"raw {key}"], 0.4
        ),
    }


def _line(random: Random, key: int) -> dict:
    row = rows.line(
        key,
        **_random_transaction(random),
        counterparty=random.choice(_COUNTERPARTIES),
        statement_source=_choose_with_outliers(random, "Bank", ["PSP", "bank"]),
        statement_reference=_choose_with_outliers(random, "S1", [f"S{key}"], 0.4),
    )
    return {
        **row,
        "external_reference": _choose_with_outliers(
            random, row["external_reference"], [' "x", y ', ""]
        ),
    }


def _random_account(random: Random, key: int) -> dict:
    return rows.account(
        key,
        fund_id=_choose_with_outliers(random, 1, [2, 99]),
        account_number=f"A{_choose_with_outliers(random, key, [1, 20])}",
    )


def _random_staged_rows(
    random: Random, row_factory: Callable[[Random, int], dict], size: int
) -> list[dict]:
    versions = [
        row_factory(
            random,
            _choose_with_outliers(random, random.randrange(size + 50), [7], 1 / 3),
        )
        for _ in range(size)
    ]
    for version in random.sample(versions, size // 5):
        version[random.choice(list(version))] = None
    return rows.staged(*versions)


def _random_break_date(random: Random) -> date | None:
    aging_dates = [
        AS_OF - timedelta(days=age)
        for age in (-2, 0, 5, 6, 10, 11, 29, 30, 31, 90, 91, 400)
    ]
    return random.choice([None, day(-3), day(-2), day(6), day(7), *aging_dates])


def _random_result(random: Random, key: int, size: int) -> dict:
    transaction_ids = (
        _choose_with_outliers(
            random, random.randrange(size), [None, None, 7, 9_999], 0.45
        )
        for _ in range(2)
    )
    row = rows.result(
        key, random.choice(list(rows.EXCEPTION_TYPE_ID_BY_CODE)), *transaction_ids
    )
    return {
        **row,
        "reconciliation_run_id": _choose_with_outliers(
            random, 1, [2, 3, 4, 5, 99], 0.5
        ),
        "exception_type_id": _choose_with_outliers(
            random, row["exception_type_id"], [11, 99], 0.08
        ),
        "match_status": _choose_with_outliers(
            random, row["match_status"], [*codes.MATCH_STATUSES, "matched"]
        ),
        "break_status": random.choice(
            [*codes.BREAK_STATUSES, "OPEN", "OPEN", "OPEN", "open"]
        ),
        "break_open_date": _random_break_date(random),
        "break_resolved_date": _random_break_date(random),
        "amount_difference": random.choice(
            [None, 0, 1, -1, 100, -100, "0.01", "-1234567890123456.78"]
        ),
        "date_difference_days": random.choice([None, 0, 1, -1, 2]),
        "notes": random.choice(_NOTES),
    }


def _random_adjustment(random: Random, key: int, size: int) -> dict:
    return rows.adjustment(
        key,
        _choose_with_outliers(random, random.randrange(size + 20), [3], 1 / 3),
        _random_break_date(random) or AS_OF,
        random.choice(
            ["TIMING_DIFFERENCE_CONFIRMED", "WRITE_OFF", "timing_difference_confirmed"]
        ),
        adjustment_amount=random.choice([None, 0, "1.25", -3]),
        adjustment_reason=random.choice(
            ["", "  ", "\t", "Written off", "late PAYMENT 12"]
        ),
    )


def _corrupt_values(random: Random, record: dict, columns: list[str]) -> dict:
    for name in random.sample(columns, random.choice([0, 0, 1, 1, 2])):
        bad_values = (
            _BAD_AMOUNTS
            if name == "amount"
            else _BAD_DATES if name.endswith("_date") else _BAD_TEXTS
        )
        record[name] = random.choice([None, *bad_values])
    return record


def _random_message(random: Random, key: int, size: int) -> dict:
    optional_fields = ["matching_reference", "trade_date", "source_system", "Amount"]
    body = _corrupt_values(
        random, rows.payload(amount=str(key)), [*rows.payload(), *optional_fields]
    )
    body.pop(_choose_with_outliers(random, None, list(body), 0.05), None)
    return rows.message(
        key,
        _choose_with_outliers(
            random, random.randrange(size - 100, size + 100), [5], 1 / 3
        ),
        _choose_with_outliers(
            random,
            json.dumps(body, ensure_ascii=random.random() < 0.5),
            _BAD_PAYLOADS,
            0.1,
        ),
        fund_id=_choose_with_outliers(random, 1, [None, 99], 0.05),
        account_id=_choose_with_outliers(random, 1, [None, 99], 0.05),
        sent_at=ARRIVAL_TIME + timedelta(days=random.randrange(15)),
    )


def _random_feed_line(random: Random, key: int) -> dict:
    row = rows.feed_line(
        key, account_id=_choose_with_outliers(random, 1, [None, 99], 0.05)
    )
    return _corrupt_values(
        random,
        row,
        [
            name
            for name in row
            if name not in ("feed_line_id", "received_at", "account_id")
        ],
    )


def _add_redeliveries(random: Random, feed: list[dict]) -> list[dict]:
    with_duplicates = feed + random.sample(feed, 40) + feed[:1] * (len(feed) // 2)
    random.shuffle(with_duplicates)
    return with_duplicates


def _random_export(random: Random, export_id: int) -> list[dict]:
    records = []
    for file_name in random.sample([*EXTRACTS, "OPEN_BREAKS.csv"], 4):
        columns = random.sample(
            list(_CELL_VALUES), random.randint(6, len(_CELL_VALUES))
        ) + random.sample(list(_CELL_VALUES), 2)
        header = [random.choice(COLUMN_ALIASES.get(name, [name])) for name in columns]
        empty_column = random.choice(columns)
        data_rows = [
            [
                "" if name == empty_column else random.choice(_CELL_VALUES[name])
                for name in columns
            ]
            for _ in range(80 if export_id == 0 else random.randrange(6))
        ]
        csv_lines = [
            _to_csv_record(
                random,
                [
                    _choose_with_outliers(random, name, [name.upper()])
                    for name in header
                ],
            )
        ]
        csv_lines += [
            _to_csv_record(
                random,
                _choose_with_outliers(random, cells, [cells[:3], [*cells, "surplus"]]),
            )
            for cells in data_rows
        ]
        for blank_line in ("", "  ", _choose_with_outliers(random, "", ["\t"])):
            csv_lines.insert(random.randint(0, len(csv_lines)), blank_line)
        records += rows.extract_rows(export_id, file_name, *csv_lines)
    return records


def _to_csv_record(random: Random, cells: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        _choose_with_outliers(random, cell, [f"\t{cell} ", f"　{cell}\xa0"])
        for cell in cells
    )
    return buffer.getvalue().removesuffix("\r\n")
