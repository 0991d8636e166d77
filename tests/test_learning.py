"""Independently verify holdout metrics and check that holdout labels don't leak into predictions."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, run_query, values
from tests.support.rows import adjustment, booking, day, line, result
from tieout import learning
from tieout.defaults import HOLDOUT_START
from tieout.learning.note_themes import NO_THEME
from tieout.learning.pair_scoring import (
    build_unmatched_features,
    fit_pair_scorer,
    shortlist_candidates,
)
from tieout.schema import BOOKINGS
from tieout.sources.store import Store
from tieout.sources.tables import Tables
from tieout.sql_terms import CLOSED, UNMATCHED_REFERENCE_TRANSACTIONS

LATER_DATE = day(60)


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture
def small_sample(spark, data_dir) -> Tables:
    return Tables(spark, data_dir / "sf0.01")


def reported(spark, target: str, model: str, metric: str) -> float:
    return Store(spark, target).read(f"{model}_quality").first()[metric]


def test_break_risk_meets_auc_threshold_on_holdout(spark, sample, target):
    scored = learning.break_risk_model(spark, sample, target).collect()
    labels_sql = f"""SELECT internal_transaction_id, bool_or(match_status <> 'MATCHED')
                 FROM internal_transactions LEFT JOIN reconciliation_results USING (internal_transaction_id)
                 WHERE settlement_date >= '{HOLDOUT_START}' GROUP BY ALL"""
    assert_same_rows(
        [(key, label) for key, _, label in scored], run_query(sample, labels_sql)
    )
    assert all(0 <= prob <= 1 for _, prob, _ in scored)
    negatives = sorted(prob for _, prob, label in scored if label is False)
    doubled_ranks = [
        bisect_left(negatives, prob) + bisect_right(negatives, prob)
        for _, prob, label in scored
        if label
    ]
    auc = mean(doubled_ranks) / 2 / len(negatives)
    assert auc >= 0.65
    assert reported(spark, target, "break_risk", "area_under_roc") == pytest.approx(
        auc, abs=0.005
    )


def test_resolution_time_beats_median_baseline(spark, sample, target):
    scored = learning.resolution_time_model(spark, sample, target).collect()
    durations = f"""(SELECT *, break_resolved_date - break_open_date AS span,
                            if({CLOSED} AND span >= 0, span, NULL) AS took,
                            break_open_date >= '{HOLDOUT_START}' AS later FROM reconciliation_results)"""
    holdout_sql = f"SELECT reconciliation_result_id, took FROM {durations} WHERE later AND match_status <> 'MATCHED'"
    assert_same_rows(
        [(key, days) for key, _, days in scored], run_query(sample, holdout_sql)
    )
    baseline = median(
        days
        for (days,) in run_query(
            sample, f"SELECT took FROM {durations} WHERE NOT later AND took >= 0"
        )
    )
    labeled = [
        (predicted, actual) for _, predicted, actual in scored if actual is not None
    ]
    mae = mean(abs(predicted - actual) for predicted, actual in labeled)
    assert min(row.predicted_days for row in scored) >= 0
    assert mae <= 0.9 * mean(abs(baseline - actual) for _, actual in labeled)
    assert reported(
        spark, target, "resolution_time", "mean_absolute_error"
    ) == pytest.approx(mae)


def test_adjustment_type_beats_majority_class_baseline(spark, sample, target):
    scored = learning.adjustment_type_model(spark, sample, target).collect()
    train_labels = run_query(
        sample,
        f"SELECT adjustment_type FROM manual_adjustments WHERE adjustment_date < '{HOLDOUT_START}'",
    )
    (majority_class,), _ = Counter(train_labels).most_common(1)[0]
    accuracy = mean(actual == predicted for _, actual, predicted in scored)
    assert accuracy >= mean(actual == majority_class for _, actual, _ in scored) + 0.25
    assert reported(spark, target, "adjustment_type", "accuracy") == pytest.approx(
        accuracy
    )


def test_pair_scoring_proposes_the_confirmed_line(spark, sample, target):
    proposals = learning.pair_scoring_model(spark, sample, target).collect()
    sql = f"""WITH strays AS MATERIALIZED {UNMATCHED_REFERENCE_TRANSACTIONS}
              SELECT b.id, list(DISTINCT l.id), list(l.id) FILTER (match_status IS NOT NULL)
              FROM strays b JOIN strays l USING (account_id, currency_code)
              LEFT JOIN reconciliation_results ON internal_transaction_id = b.id AND external_transaction_id = l.id
              WHERE b.side = 'INTERNAL' AND l.side = 'EXTERNAL' AND abs(b.dated - l.dated) <= 3
                AND b.dated >= '{HOLDOUT_START}' GROUP BY ALL"""
    expected = {
        key: (candidates, confirmed)
        for key, candidates, confirmed in run_query(sample, sql)
    }
    assert_same_rows(
        [row[:2] for row in proposals],
        [(key, len(line_ids[0])) for key, line_ids in expected.items()],
    )
    assert all(
        proposed in expected[key][0] and 0 <= score <= 1
        for key, _, proposed, score in proposals
    )
    share_confirmed = mean(
        proposed in expected[key][1]
        for key, _, proposed, _ in proposals
        if expected[key][1]
    )
    assert share_confirmed >= 0.95
    assert reported(spark, target, "pair_scoring", "share_confirmed") == pytest.approx(
        share_confirmed
    )


def test_shortlist_retains_top_scoring_candidate(spark, awkward_tables, tiny_tasks):
    bookings, lines = build_unmatched_features(Tables(spark, awkward_tables))
    all_pairs = bookings.join(lines, ["account_id", "currency_code"]).filter(
        "abs(datediff(booking.business_date, line.business_date)) <= 3"
    )
    # Adversarial labels that reward different kinds and equal amounts, to stress the bounds on the weights.
    label = F.expr("double(booking.kind <> line.kind OR booking.amount = line.amount)")
    max_score = F.max(fit_pair_scorer(all_pairs.withColumn("label", label), 3))
    shortlisted = shortlist_candidates(bookings, lines, 3)
    assert shortlisted.count() < all_pairs.count()
    assert_same_rows(
        *(
            pairs.groupBy(BOOKINGS.key).agg(max_score).collect()
            for pairs in (shortlisted, all_pairs)
        )
    )


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (learning.break_risk_model, "break_probability"),
        (learning.pair_scoring_model, "match_score"),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(spark, small_sample, job, prediction):
    holdout = small_sample.bookings.filter(F.col("settlement_date") >= HOLDOUT_START)
    masked = small_sample.replacing(
        reconciliation_results=small_sample.results.join(
            holdout, BOOKINGS.key, "left_anti"
        )
    )
    with_labels, without_labels = (
        dict(values(job(spark, t), BOOKINGS.key, prediction))
        for t in (small_sample, masked)
    )
    assert with_labels == pytest.approx(without_labels, abs=2e-6)


def test_adjustment_type_trains_only_on_pre_holdout_reasons_and_ignores_case(
    spark, tables_of
):
    training = [
        ("bank holiday", "TIMING_DIFFERENCE_CONFIRMED"),
        ("not recoverable", "WRITE_OFF"),
        ("lost", "WRITE_OFF"),
    ]
    holdout = ["BANK Holiday 7", "padding " * 3_000 + "bank holiday", "", "never seen"]
    adjustments = [
        adjustment(key, 1, kind=kind, adjustment_reason=text)
        for key, (text, kind) in enumerate(training)
    ]
    adjustments += [
        adjustment(key, 1, LATER_DATE, adjustment_reason=text)
        for key, text in enumerate(holdout, start=10)
    ]
    predicted = learning.adjustment_type_model(
        spark, tables_of(manual_adjustments=adjustments)
    )
    expected = ["TIMING_DIFFERENCE_CONFIRMED"] * 2 + ["WRITE_OFF"]
    *unambiguous, unseen = values(
        predicted.orderBy("manual_adjustment_id"), "predicted_type"
    )
    assert unambiguous == expected and unseen in expected


def test_rare_category_in_high_cardinality_feature_affects_score(spark, tables_of):
    systems = [f"system {number}" for number in range(1_100)] * 4 + ["faulty"] * 3
    bookings = [
        booking(key, source_system=system) for key, system in enumerate(systems)
    ]
    labels = [system == "faulty" or key % 7 == 0 for key, system in enumerate(systems)]
    results = [
        result(key, "DATE_MISMATCH" if is_break else "MATCHED", key, key)
        for key, is_break in enumerate(labels)
    ]
    bookings += [
        booking(-1, on=LATER_DATE, source_system="faulty"),
        booking(-2, on=LATER_DATE, source_system="unseen"),
    ]
    source = tables_of(internal_transactions=bookings, reconciliation_results=results)
    probabilities = dict(
        values(
            learning.break_risk_model(spark, source), BOOKINGS.key, "break_probability"
        )
    )
    assert probabilities[-1] > 0.5 > 2 * probabilities[-2]


def test_models_handle_empty_training_set(spark, tables_of):
    source = tables_of(
        internal_transactions=[
            booking(1, "a", on=LATER_DATE, account_id=99, transaction_type="new")
        ],
        external_transactions=[
            line(1, "b", 5, LATER_DATE, account_id=99),
            line(2, "c", on=LATER_DATE, account_id=99),
        ],
        reconciliation_results=[
            result(
                1,
                "DATE_MISMATCH",
                8,
                9,
                break_open_date=LATER_DATE,
                exception_type_id=99,
            )
        ],
        manual_adjustments=[adjustment(1, 1, LATER_DATE)],
    )
    assert values(learning.break_risk_model(spark, source)) == [(1, 0.5, None)]
    assert values(learning.resolution_time_model(spark, source)) == [(1, 0.0, None)]
    assert values(learning.adjustment_type_model(spark, source)) == [(1, "OTHER", None)]
    assert values(learning.pair_scoring_model(spark, source))[0][:3] == (1, 2, 2)


@pytest.mark.parametrize(
    "job", [learning.break_risk_model, learning.resolution_time_model]
)
def test_edge_case_rows_get_finite_predictions(spark, awkward_tables, job):
    predictions = [row[1] for row in job(spark, awkward_tables).collect()]
    assert predictions and all(0 <= value < float("inf") for value in predictions)


def test_themes_capture_root_causes_and_ignore_boilerplate(spark, tables_of):
    # The notes are synthetic.
    causes = {
        "AMOUNT_MISMATCH": "Net of bank charges",
        "DATE_MISMATCH": "Public holiday abroad",
    }
    templates = [
        "{}",
        "{}. Case 12.",
        "Desk is looking into it; {}",
        '{}\nreply 4: "desk is looking into it"',
    ]
    notes = [
        (code, template.format(cause))
        for code, cause in causes.items()
        for template in templates
    ]
    notes += [
        ("DATE_MISMATCH", "zzz " * 4_000 + "PUBLIC HOLIDAY ABROAD"),
        ("DATE_MISMATCH", "one of a kind"),
    ]
    notes += [
        *(("DATE_MISMATCH", text) for text in ("42", " ", None)),
        ("MATCHED", "Net of bank charges"),
    ]
    results = [
        result(key, code, key, key, notes=text)
        for key, (code, text) in enumerate(notes)
    ]
    themes = learning.break_note_themes(
        spark, tables_of(reconciliation_results=results)
    )
    assert values(themes, "theme", "break_count", "leading_code", "example_note") == [
        ("public holiday abroad", 5, "DATE_MISMATCH", "Public holiday abroad"),
        ("net of bank charges", 4, "AMOUNT_MISMATCH", "Net of bank charges"),
        (NO_THEME, 2, "DATE_MISMATCH", "42"),
    ]
