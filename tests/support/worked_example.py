"""A published example dataset: one month plus one day of transactions, covering every reconciliation outcome.

Its manually recorded results are the expected values for the worked-example tests.
"""

from datetime import date

from tests.support import rows

FUND_ID_BY_ACCOUNT = {1: 1, 2: 1, 3: 2, 4: 3, 5: 1}


def jan(day: int) -> date:
    return date(2025, 1, day)


def feb(day: int) -> date:
    return date(2025, 2, day)


def _transaction_fields(
    account_id: int, type_and_direction: str, currency: str
) -> dict:
    transaction_type, direction = type_and_direction.split()
    return {
        "account_id": account_id,
        "transaction_type": transaction_type,
        "direction": direction,
        "currency_code": currency,
    }


def _booking(
    booking_id,
    account_id,
    reference_suffix,
    type_and_direction,
    currency,
    amount,
    booking_date,
):
    fields = _transaction_fields(account_id, type_and_direction, currency)
    return rows.booking(
        booking_id,
        f"TXN-2025-{reference_suffix}",
        amount,
        booking_date,
        fund_id=FUND_ID_BY_ACCOUNT[account_id],
        **fields,
    )


def _line(
    line_id,
    account_id,
    reference_suffix,
    type_and_direction,
    currency,
    amount,
    value_date,
    prefix="",
):
    reference = f"TXN-2025-{reference_suffix}"
    fields = _transaction_fields(account_id, type_and_direction, currency)
    return rows.line(
        line_id,
        reference,
        amount,
        value_date,
        external_reference=prefix + reference,
        **fields,
    )


def _result(
    result_id, code, booking_id, line_id, status=None, resolved_date=None, **overrides
):
    row = rows.result(
        result_id, code, booking_id, line_id, break_resolved_date=resolved_date
    )
    if status:
        row |= {"break_status": status, "break_open_date": jan(31)}
    if booking_id and line_id:
        row |= {"amount_difference": 0, "date_difference_days": 0}
    return row | overrides


def tables() -> dict[str, list[dict]]:
    return {
        "funds": [rows.fund(fund_id) for fund_id in (1, 2, 3)],
        "accounts": [
            rows.account(account_id, fund_id=fund_id)
            for account_id, fund_id in FUND_ID_BY_ACCOUNT.items()
        ],
        "reconciliation_runs": [
            rows.run(1, jan(1), jan(31)),
            rows.run(2, feb(1), feb(28)),
        ],
        "internal_transactions": [
            _booking(1001, 1, "0001", "SUBSCRIPTION IN", "USD", 125_000, jan(15)),
            _booking(1002, 3, "0002", "REDEMPTION OUT", "EUR", 50_000, jan(16)),
            _booking(1003, 1, "0003", "FEE OUT", "USD", 750, jan(17)),
            _booking(1004, 5, "0004", "SUBSCRIPTION IN", "USD", 10_000, jan(20)),
            _booking(1005, 4, "0005", "DIVIDEND IN", "GBP", 2_500, jan(20)),
            _booking(1006, 2, "0006", "CASH_TRANSFER IN", "EUR", 3_000, jan(22)),
            _booking(1007, 3, "0007", "INTEREST IN", "EUR", "125.50", jan(24)),
            _booking(1008, 3, "0007", "INTEREST IN", "EUR", "125.50", jan(24)),
            _booking(1009, 1, "0008", "CASH_TRANSFER OUT", "USD", 45_000, jan(6)),
            _booking(1010, 4, "0009", "SUBSCRIPTION IN", "GBP", 15_000, feb(11)),
            _booking(1011, 1, "0010", "CASH_TRANSFER IN", "USD", 8_000, jan(27)),
        ],
        "external_transactions": [
            _line(5001, 1, "0001", "SUBSCRIPTION IN", "USD", 125_000, jan(15)),
            _line(5002, 3, "0002", "REDEMPTION OUT", "EUR", 50_000, jan(16)),
            _line(5003, 1, "EXT1", "FEE OUT", "USD", 120, jan(17), "BANK/"),
            _line(5004, 5, "0004", "SUBSCRIPTION IN", "USD", 9_995, jan(20), "PSP/"),
            _line(5005, 4, "0005", "DIVIDEND IN", "GBP", 2_500, jan(21), "BANK/"),
            _line(5006, 2, "0006", "CASH_TRANSFER IN", "USD", 3_000, jan(22), "BANK/"),
            _line(5007, 3, "0007", "INTEREST IN", "EUR", "125.50", jan(24), "CUSTODY/"),
            _line(5008, 1, "EXT2", "FEE OUT", "USD", 35, jan(25), "BANK/"),
            _line(5009, 1, "EXT2", "FEE OUT", "USD", 35, jan(25), "BANK/"),
            _line(5010, 4, "0009", "SUBSCRIPTION IN", "GBP", 15_000, feb(11)),
            _line(5011, 1, "9999", "CASH_TRANSFER IN", "USD", 8_000, jan(27), "BANK/"),
        ],
        "reconciliation_results": [
            _result(1, "MATCHED", 1001, 5001),
            _result(2, "MATCHED", 1002, 5002),
            _result(3, "UNMATCHED_INTERNAL", 1003, None, "OPEN"),
            _result(4, "UNMATCHED_EXTERNAL", None, 5003, "RESOLVED", feb(2)),
            _result(
                5,
                "AMOUNT_MISMATCH",
                1004,
                5004,
                "RESOLVED",
                feb(1),
                amount_difference=5,
            ),
            _result(
                6,
                "DATE_MISMATCH",
                1005,
                5005,
                "CLOSED_AS_TIMING",
                feb(1),
                date_difference_days=1,
            ),
            _result(7, "CURRENCY_MISMATCH", 1006, 5006, "ESCALATED"),
            _result(8, "DUPLICATE_INTERNAL", 1007, 5007, "OPEN"),
            _result(9, "DUPLICATE_INTERNAL", 1008, 5007, "OPEN"),
            _result(10, "AGED_OPEN_BREAK", 1009, None, "OPEN", break_open_date=jan(6)),
            _result(11, "DUPLICATE_EXTERNAL", None, 5008, "OPEN"),
            _result(12, "DUPLICATE_EXTERNAL", None, 5009, "OPEN"),
            _result(13, "MATCHED", 1010, 5010, reconciliation_run_id=2),
            _result(14, "REFERENCE_MISMATCH", 1011, 5011, "OPEN"),
        ],
        "manual_adjustments": [
            rows.adjustment(
                1, 4, feb(2), "INTERNAL_BOOKING_CORRECTION", adjustment_amount=120
            ),
            rows.adjustment(2, 5, feb(1), "AMOUNT_CORRECTION", adjustment_amount=5),
            rows.adjustment(3, 6, feb(1), "TIMING_DIFFERENCE_CONFIRMED"),
        ],
    }


def changed(*updates: tuple[str, int, dict]) -> dict[str, list[dict]]:
    """Return the example tables with row updates applied, each given as (table, primary key, new values)."""
    example = tables()
    for table, key, new_values in updates:
        (row,) = (row for row in example[table] if next(iter(row.values())) == key)
        row.update(new_values)
    return example
