"""Row factories with valid defaults for every column, so tests only specify the values they care about.

All names, references and amounts are synthetic.
"""

import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tieout.schema import MONEY, TABLES

BASE_DATE = date(2026, 1, 15)
ARRIVAL_TIME = datetime(2026, 1, 15, 12)

PRIORITY_BY_CODE = {
    "MATCHED": "Low",
    "UNMATCHED_INTERNAL": "Medium",
    "UNMATCHED_EXTERNAL": "High",
    "AMOUNT_MISMATCH": "High",
    "DATE_MISMATCH": "Medium",
    "CURRENCY_MISMATCH": "High",
    "DUPLICATE_INTERNAL": "Medium",
    "DUPLICATE_EXTERNAL": "Medium",
    "AGED_OPEN_BREAK": "High",
    "REFERENCE_MISMATCH": "Medium",
}
EXCEPTION_TYPE_ID_BY_CODE = {
    code: type_id for type_id, code in enumerate(PRIORITY_BY_CODE, start=1)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}
_TRANSACTION_DEFAULTS = {
    "transaction_type": "FEE",
    "direction": "IN",
    "currency_code": "USD",
}


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def match_status(code: str) -> str:
    if code.startswith(("UNMATCHED", "AGED")):
        return "UNMATCHED"
    return next(
        status for status in ("MISMATCH", "DUPLICATE", "MATCHED") if status in code
    )


def currency(code, **values):
    return {
        "currency_code": code,
        "currency_name": code,
        "decimal_places": 2,
        "is_supported": True,
        **values,
    }


def fund(fund_id, **values):
    identifiers = {
        "fund_id": fund_id,
        "fund_code": f"F{fund_id}",
        "fund_name": f"Fund {fund_id}",
    }
    return {
        **identifiers,
        "base_currency": "USD",
        "is_active": True,
        "created_at": ARRIVAL_TIME,
        **values,
    }


def account(account_id, **values):
    identifiers = {
        "account_id": account_id,
        "account_number": f"A{account_id}",
        "account_name": f"Account {account_id}",
    }
    return {
        **identifiers,
        "fund_id": 1,
        "account_type": "CASH",
        "currency_code": "USD",
        "is_active": True,
        **values,
    }


def exception_type(type_id, code, priority):
    identifiers = {
        "exception_type_id": type_id,
        "exception_code": code,
        "exception_name": code.capitalize(),
    }
    return {
        **identifiers,
        "exception_description": None,
        "exception_priority": priority,
    }


def run(run_id, start, end, **values):
    period = {
        "reconciliation_run_id": run_id,
        "run_date": end,
        "period_start_date": start,
        "period_end_date": end,
    }
    return {
        **period,
        "run_status": "COMPLETED",
        "created_by": "batch",
        "created_at": ARRIVAL_TIME,
        **values,
    }


def booking(booking_id, reference="R", amount=100, on=BASE_DATE, **values):
    return {
        "internal_transaction_id": booking_id,
        "fund_id": 1,
        "account_id": 1,
        "transaction_reference": reference,
        "matching_reference": reference,
        **_TRANSACTION_DEFAULTS,
        "amount": amount,
        "trade_date": None,
        "settlement_date": on,
        "booking_date": on,
        "source_system": "LEDGER",
        "transaction_status": "BOOKED",
        "created_at": ARRIVAL_TIME,
        **values,
    }


def line(line_id, reference="R", amount=100, on=BASE_DATE, **values):
    return {
        "external_transaction_id": line_id,
        "account_id": 1,
        "external_reference": reference,
        "matching_reference": reference,
        "statement_reference": "S1",
        **_TRANSACTION_DEFAULTS,
        "amount": amount,
        "value_date": on,
        "booking_date": on,
        "counterparty": None,
        "statement_source": "Bank",
        "created_at": ARRIVAL_TIME,
        **values,
    }


def result(result_id, code, booking_id, line_id, **values):
    return {
        "reconciliation_result_id": result_id,
        "reconciliation_run_id": 1,
        "internal_transaction_id": booking_id,
        "external_transaction_id": line_id,
        "exception_type_id": EXCEPTION_TYPE_ID_BY_CODE[code],
        "match_status": match_status(code),
        "break_status": "NOT_APPLICABLE" if code == "MATCHED" else "OPEN",
        "break_open_date": None if code == "MATCHED" else BASE_DATE,
        "break_resolved_date": None,
        "amount_difference": None,
        "date_difference_days": None,
        "notes": None,
        "created_at": ARRIVAL_TIME,
        **values,
    }


def adjustment(adjustment_id, result_id, on=BASE_DATE, kind="OTHER", **values):
    return {
        "manual_adjustment_id": adjustment_id,
        "reconciliation_result_id": result_id,
        "adjustment_date": on,
        "adjustment_type": kind,
        "adjustment_amount": None,
        "adjustment_reason": "checked",
        "adjusted_by": "analyst",
        "created_at": ARRIVAL_TIME,
        **values,
    }


def payload(**values):
    dates = {
        "settlement_date": BASE_DATE.isoformat(),
        "booking_date": BASE_DATE.isoformat(),
    }
    booking_fields = {
        "transaction_reference": "R",
        "amount": "100",
        "transaction_status": "BOOKED",
    }
    return {**_TRANSACTION_DEFAULTS, **booking_fields, **dates, **values}


def message(message_id, booking_id, body, **values):
    """Build a ledger feed message. `body` is the payload: a dict to serialize as JSON, or a raw string."""
    envelope = {
        "message_id": message_id,
        "internal_transaction_id": booking_id,
        "fund_id": 1,
        "account_id": 1,
    }
    return {
        **envelope,
        "sent_at": ARRIVAL_TIME,
        "payload": json.dumps(body) if isinstance(body, dict) else body,
        **values,
    }


def feed_line(feed_line_id, **values):
    raw_line = line(
        None, amount="100", on=BASE_DATE.isoformat(), matching_reference=None
    )
    feed_fields = {
        name: value
        for name, value in raw_line.items()
        if name in TABLES["statement_feed"].columns
    }
    return {
        "feed_line_id": feed_line_id,
        "received_at": ARRIVAL_TIME,
        **feed_fields,
        **values,
    }


def staged(*versions):
    """Convert model table rows to staging rows, assigning `staged_row_id` in the given delivery order."""
    return [
        {"staged_row_id": row_id, **version} for row_id, version in enumerate(versions)
    ]


def extract_rows(export_id, file_name, *records):
    return [
        {
            "export_id": export_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(records)
    ]


def master_data() -> dict[str, list[dict]]:
    return {
        "currencies": [
            currency("USD"),
            currency("EUR"),
            currency("GBP"),
            currency("CHF", is_supported=False),
        ],
        "funds": [fund(1), fund(2)],
        "accounts": [account(1), account(2, fund_id=2)],
        "exception_types": [
            exception_type(EXCEPTION_TYPE_ID_BY_CODE[code], code, priority)
            for code, priority in PRIORITY_BY_CODE.items()
        ],
        "reconciliation_runs": [run(1, date(2026, 1, 1), date(2026, 1, 31))],
    }


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    table = TABLES[table_name]
    assert all(
        set(row) == set(table.columns) for row in rows
    ), f"Not the columns of {table_name}."
    columns = {}
    for field in table.fields:
        values = [row[field.name] for row in rows]
        if field.dtype == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.dtype])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    assert set(tables) <= set(TABLES)
    for name in TABLES:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
