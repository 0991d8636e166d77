"""Declarations of the nine model tables, the three raw inputs and the staged tables.

Files enforce no constraints, so each is declared here once. Readers take their schemas from these
declarations, and the loaders and data quality jobs take their rules from them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tieout import codes

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


@dataclass(frozen=True)
class Field:
    """A column. `parent` names the table it points to; `default` is SQL for sources that omit it."""

    name: str
    dtype: str = "string"
    required: bool = True
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None
    default: str | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table whose first field is its key. `checks` are SQL conditions that no row may make false."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [column for column in self.fields if column.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.dtype}" for column in self.fields)


_ACCOUNT = Field("account_id", "bigint", parent="accounts")
_FUND = Field("fund_id", "bigint", parent="funds")
_CURRENCY = Field("currency_code", max_length=3, parent="currencies")
_IS_ACTIVE = Field("is_active", "boolean", default="true")
_CREATED_AT = Field("created_at", "timestamp_ntz", default="localtimestamp()")
_CASH_MOVEMENT_FIELDS = (
    Field("transaction_type", max_length=50, allowed=codes.TRANSACTION_TYPES),
    Field("direction", max_length=10, allowed=codes.DIRECTIONS),
    _CURRENCY,
    Field("amount", MONEY),
)

CURRENCIES = Table(
    "currencies",
    (
        Field("currency_code", max_length=3),
        Field("currency_name", max_length=100),
        Field("decimal_places", "int", default="2"),
        Field("is_supported", "boolean", default="true"),
    ),
    checks={"chk_currencies_decimal_places": "decimal_places BETWEEN 0 AND 6"},
)

FUNDS = Table(
    "funds",
    (
        Field("fund_id", "bigint"),
        Field("fund_code", max_length=50),
        Field("fund_name", max_length=255),
        Field("base_currency", max_length=3, parent="currencies"),
        _IS_ACTIVE,
        _CREATED_AT,
    ),
    unique=(("fund_code",),),
)

ACCOUNTS = Table(
    "accounts",
    (
        Field("account_id", "bigint"),
        _FUND,
        Field("account_number", max_length=100),
        Field("account_name", max_length=255),
        Field("account_type", max_length=50, allowed=codes.ACCOUNT_TYPES),
        _CURRENCY,
        _IS_ACTIVE,
    ),
    unique=(("fund_id", "account_number"),),
)

BOOKINGS = Table(
    "internal_transactions",
    (
        Field("internal_transaction_id", "bigint"),
        _FUND,
        _ACCOUNT,
        Field("transaction_reference", max_length=100),
        Field("matching_reference", max_length=100),
        *_CASH_MOVEMENT_FIELDS,
        Field("trade_date", "date", required=False),
        Field("settlement_date", "date"),
        Field("booking_date", "date"),
        Field("source_system", max_length=100, default="'LEDGER'"),
        Field("transaction_status", max_length=50, allowed=codes.TRANSACTION_STATUSES),
        _CREATED_AT,
    ),
    checks={"chk_internal_transactions_amount": "amount >= 0"},
)

LINES = Table(
    "external_transactions",
    (
        Field("external_transaction_id", "bigint"),
        _ACCOUNT,
        Field("external_reference", max_length=100),
        Field("matching_reference", max_length=100),
        Field("statement_reference", max_length=100),
        *_CASH_MOVEMENT_FIELDS,
        Field("value_date", "date"),
        Field("booking_date", "date"),
        Field("counterparty", required=False, max_length=255),
        Field("statement_source", max_length=100, allowed=codes.STATEMENT_SOURCES),
        _CREATED_AT,
    ),
    checks={"chk_external_transactions_amount": "amount >= 0"},
)

RUNS = Table(
    "reconciliation_runs",
    (
        Field("reconciliation_run_id", "bigint"),
        Field("run_date", "date"),
        Field("period_start_date", "date"),
        Field("period_end_date", "date"),
        Field("run_status", max_length=50, allowed=codes.RUN_STATUSES),
        Field("created_by", max_length=100),
        _CREATED_AT,
    ),
    checks={"chk_reconciliation_runs_period": "period_start_date <= period_end_date"},
)

EXCEPTION_TYPES = Table(
    "exception_types",
    (
        Field("exception_type_id", "bigint"),
        Field("exception_code", max_length=100),
        Field("exception_name", max_length=255),
        Field("exception_description", required=False),
        Field("exception_priority", max_length=50, allowed=codes.PRIORITIES),
    ),
    unique=(("exception_code",),),
)

RESULTS = Table(
    "reconciliation_results",
    (
        Field("reconciliation_result_id", "bigint"),
        Field("reconciliation_run_id", "bigint", parent=RUNS.name),
        Field(
            "internal_transaction_id", "bigint", required=False, parent=BOOKINGS.name
        ),
        Field("external_transaction_id", "bigint", required=False, parent=LINES.name),
        Field("exception_type_id", "bigint", parent=EXCEPTION_TYPES.name),
        Field("match_status", max_length=50, allowed=codes.MATCH_STATUSES),
        Field("break_status", max_length=50, allowed=codes.BREAK_STATUSES),
        Field("break_open_date", "date", required=False),
        Field("break_resolved_date", "date", required=False),
        Field("amount_difference", MONEY, required=False),
        Field("date_difference_days", "int", required=False),
        Field("notes", required=False),
        _CREATED_AT,
    ),
    checks={
        "chk_reconciliation_results_has_transaction": (
            "coalesce(internal_transaction_id, external_transaction_id) IS NOT NULL"
        ),
        "chk_reconciliation_results_break_dates": "break_open_date <= break_resolved_date",
    },
)

ADJUSTMENTS = Table(
    "manual_adjustments",
    (
        Field("manual_adjustment_id", "bigint"),
        Field("reconciliation_result_id", "bigint", parent=RESULTS.name),
        Field("adjustment_date", "date"),
        Field("adjustment_type", max_length=100, allowed=codes.ADJUSTMENT_TYPES),
        Field("adjustment_amount", MONEY, required=False),
        Field("adjustment_reason"),
        Field("adjusted_by", max_length=100),
        _CREATED_AT,
    ),
    checks={"chk_manual_adjustments_amount": "adjustment_amount >= 0"},
)

LEDGER_FEED = Table(
    "ledger_feed",
    (
        Field("message_id", "bigint"),
        Field("internal_transaction_id", "bigint"),
        Field("fund_id", "bigint", required=False),
        Field("account_id", "bigint", required=False),
        Field("sent_at", "timestamp_ntz"),
        Field("payload", required=False),
    ),
)

# The feed carries a line's own columns as text, before any of them has been checked.
STATEMENT_FEED = Table(
    "statement_feed",
    (
        Field("feed_line_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("account_id", "bigint", required=False),
        *(
            Field(name, required=False)
            for name in LINES.columns
            if name not in (LINES.key, "account_id", "created_at")
        ),
    ),
)

# CSV files from other desks, one row per record.
REPORT_EXTRACTS = Table(
    "report_extracts",
    (
        Field("export_id", "bigint"),
        Field("file_name"),
        Field("line_no", "int"),
        Field("line_text"),
    ),
)

TRANSACTIONS = (BOOKINGS, LINES)

# Whole versions of rows in which nothing has been checked. A higher row id was delivered later.
STAGED_ROW_ID = "staged_row_id"
STAGED = {
    table: Table(
        f"staged_{table.name}",
        (
            Field(STAGED_ROW_ID, "bigint"),
            *(Field(own.name, own.dtype, required=False) for own in table.fields),
        ),
    )
    for table in (ACCOUNTS, *TRANSACTIONS, RESULTS)
}

# Every table comes after the tables it points to.
MODEL = (
    CURRENCIES,
    FUNDS,
    ACCOUNTS,
    BOOKINGS,
    LINES,
    RUNS,
    EXCEPTION_TYPES,
    RESULTS,
    ADJUSTMENTS,
)

TABLES = {
    table.name: table
    for table in (
        *MODEL,
        LEDGER_FEED,
        STATEMENT_FEED,
        REPORT_EXTRACTS,
        *STAGED.values(),
    )
}
