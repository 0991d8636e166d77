"""Test that validated writes are committed or rejected atomically. The invalid rows are synthetic test data."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.compare import assert_matches_sql, expected_sql, values
from tests.support.rows import account, adjustment, booking, day, line, result, staged
from tests.support.stops import stopped_after_writing
from tieout import ingest, matching, plans
from tieout.ingest.strict import upsert_validated, upsert_validated_tables
from tieout.quality.gate import ConstraintError
from tieout.schema import ACCOUNTS, BOOKINGS, CURRENCIES, MODEL, RESULTS
from tieout.sources.store import Store
from tieout.sources.tables import Tables


def test_all_model_tables_can_be_loaded_in_dependency_order(spark, tables_of, target):
    source = tables_of(
        internal_transactions=[booking(1)],
        external_transactions=[line(1)],
        reconciliation_results=[result(1, "MATCHED", 1, 1)],
        manual_adjustments=[adjustment(1, 1)],
    )
    inputs = Tables(spark, source)
    with pytest.raises(ConstraintError, match="foreign_key 1"):
        upsert_validated(inputs.bookings, BOOKINGS.name, target)
    for table in MODEL:
        upsert_validated(inputs[table.name], table.name, target)
        assert sorted(Tables(spark, target)[table.name].collect()) == sorted(
            inputs[table.name].collect()
        )

    update_df = inputs.currencies.filter("currency_code = 'USD'").selectExpr(
        "currency_code", "'Dollar' AS currency_name"
    )
    upsert_validated(update_df, CURRENCIES.name, target)
    currencies = values(Tables(spark, target).currencies)
    assert len(currencies) == 4 and ("USD", "Dollar", 2, True) in currencies


def test_rejected_or_interrupted_write_preserves_existing_table(
    spark, tables_of, target
):
    invalid_rows = {
        "account_name: MISSING": account(3, account_name=None),
        "account_number: TOO_LONG; account_type: NOT_LISTED": account(
            4, account_number="é" * 101, account_type="cash"
        ),
        "fund_id: UNKNOWN": account(5, fund_id=9),
        "fund_id and account_number: TAKEN": account(6, fund_id=2, account_number="A2"),
        "account_id: MISSING": account(None, account_number="A1"),
    }
    valid_rows = [
        account(1, account_name="Renamed"),
        account(8, account_number="é" * 100),
    ]
    source = tables_of(
        staged_accounts=staged(
            *invalid_rows.values(), account(7), account(7), *valid_rows
        )
    )
    attempts = ingest.strict_write(spark, source, target)
    assert values(
        attempts.filter(f"table_name = '{ACCOUNTS.name}'").drop("table_name")
    ) == [
        ("ALL", 9, 2, 1, 1, 1, 3, False, 2),
        ("CLEAN", 3, 0, 0, 0, 0, 0, True, 4),
    ]
    assert_matches_sql(attempts, source, expected_sql(ingest.strict_write))
    store = Store(spark, target)
    assert sorted(values(store.read("accounts_refused"), "reasons")) == sorted(
        [*invalid_rows, *["account_id: REPEATED"] * 2]
    )

    paths = store.paths(ACCOUNTS.name)
    with stopped_after_writing(ACCOUNTS.name):
        upsert_validated(Tables(spark, source).accounts, ACCOUNTS.name, target, source)
    assert store.paths(ACCOUNTS.name) == paths and "Renamed" in values(
        store.read(ACCOUNTS.name), "account_name"
    )


def test_multi_table_upsert_resolves_foreign_keys_within_batch_and_is_atomic(
    spark, tables_of, target
):
    source = tables_of(internal_transactions=[booking(1)])
    store = Store(spark, target)
    new_rows = {
        "reconciliation_results": [
            result(1, "UNMATCHED_INTERNAL", 2, None),
            result(2, "UNMATCHED_INTERNAL", 9, None),
        ],
        "internal_transactions": [booking(2, fund_id=3, account_id=3)],
        "accounts": [account(3, fund_id=3)],
        "funds": [rows.fund(3)],
    }
    incoming = Tables(spark, tables_of(**new_rows))
    updates = {name: incoming[name] for name in new_rows}
    with pytest.raises(ConstraintError, match="foreign_key 1"):
        upsert_validated_tables(updates, target, source)
    assert store.names() == [f"{RESULTS.name}_refused"]

    updates[RESULTS.name] = incoming.results.filter(f"{RESULTS.key} = 1")
    with stopped_after_writing(ACCOUNTS.name):
        upsert_validated_tables(updates, target, source)
    assert store.names() == [f"{RESULTS.name}_refused"]

    upsert_validated_tables(updates, target, source)
    assert [store.read(name).count() for name in new_rows] == [
        1,
        2,
        3,
        3,
    ] and store.revision() == 1
    assert values(store.read(f"{BOOKINGS.name}_changes"), BOOKINGS.key, "revision") == [
        (2, 1)
    ]
    with pytest.raises(ValueError, match="ledger_feed"):
        upsert_validated_tables({"ledger_feed": incoming["ledger_feed"]}, target)


def test_strict_close_rejects_result_with_null_run_id(spark, tables_of, target):
    source = tables_of(
        internal_transactions=[booking(1, "A"), booking(2, "B", on=day(99))]
    )
    with pytest.raises(ConstraintError, match="null 1"):
        plans.period_close(spark, source, target, strict=True)
    store = Store(spark, target)
    assert store.names() == [f"{RESULTS.name}_refused"]
    assert values(store.read(store.names()[0]), BOOKINGS.key, "reasons") == [
        (2, "reconciliation_run_id: MISSING")
    ]


def test_strict_merge_validates_only_changed_rows(spark, tables_of, target):
    inputs = {
        "internal_transactions": [booking(1), booking(2, amount=-1)],
        "reconciliation_results": [
            result(1, "UNMATCHED_INTERNAL", 1, None),
            result(2, "UNMATCHED_INTERNAL", 9, None),
        ],
        "ledger_feed": [rows.message(1, 1, rows.payload(amount="5"))],
    }
    source = tables_of(**inputs, manual_adjustments=[adjustment(1, 1)])
    assert sorted(
        values(ingest.ledger_upsert(spark, source, target, strict=True), "amount")
    ) == [-1, 5]
    matching.apply_adjustments(spark, source, target, strict=True)
    orphan_adjustment_source = tables_of(
        **inputs, manual_adjustments=[adjustment(2, 2)]
    )
    with pytest.raises(ConstraintError, match="foreign_key 1"):
        matching.apply_adjustments(spark, orphan_adjustment_source, target, strict=True)
    assert values(
        Tables(spark, target).results.orderBy(RESULTS.key), "break_status"
    ) == ["RESOLVED", "OPEN"]


def test_ml_inference_works_after_strict_write_in_same_session(
    spark, tables_of, target
):
    upsert_validated(Tables(spark, tables_of()).currencies, CURRENCIES.name, target)
    training_df = spark.range(2).select(
        F.col("id").alias("label"), array_to_vector(F.array("id")).alias("features")
    )
    assert values(
        LogisticRegression(maxIter=3).fit(training_df).transform(training_df),
        "prediction",
    ) == [0, 1]
