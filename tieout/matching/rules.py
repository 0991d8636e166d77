"""Ordered matching rules that pair bookings with statement lines one-to-one.

Intermediate DataFrames have one row per transaction. A paired transaction has the rule's `code`, and its
`line_*` columns describe the line in the pair. An unpaired transaction has a null `code`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import is_blank
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.skew import HotKeys
from tieout.sources.scratch import materialize, stage
from tieout.sources.tables import Source, Tables, open_tables
from tieout.transactions import (
    DUPLICATE_KEY,
    EXACT_KEY,
    IS_BOOKING,
    IS_LINE,
    PAIR_ID_COLUMNS,
    REFERENCE_KEY,
    get_all_transactions,
    explode_by_transaction,
    align_sides_by_position,
    outstanding,
)

_PAIRING_ORDER = ("amount", "business_date", "transaction_id")
_LINE_COLUMNS = (*_PAIRING_ORDER, "copies")
_IS_UNPAIRED = "code IS NULL"
_PAIRING_ONLY_COLUMNS = set(DUPLICATE_KEY) - {"side", *_PAIRING_ORDER}
_MEASURES = ("amount_difference", "date_difference_days", "business_date")


@dataclass(frozen=True)
class MatchRule:
    """A rule that pairs transactions with the same `key` under `code`. If `differs` is set, that column must differ."""

    code: str
    key: tuple[str, ...]
    differs: str | None = None

    def condition(self, group_keys: Sequence[str]) -> str:
        """Build the SQL predicate over `_build_comparison_aggregates` that pairs a booking and line with equal `group_keys`."""
        conditions = ["bookings = 1 AND lines = 1"]
        conditions += (
            f"least_{name} = greatest_{name}"
            for name in self.key
            if name not in group_keys
        )
        if self.differs:
            conditions.append(f"least_{self.differs} <> greatest_{self.differs}")
        if "matching_reference" in self.key:
            conditions.append("has_reference")
        return " AND ".join(conditions)

    def compared(self, group_keys: Sequence[str]) -> set[str]:
        return {*self.key, self.differs} - {*group_keys, None}


MOVEMENT_KEY = (*REFERENCE_KEY, "transaction_type", "direction", "currency_code")
CASH_KEY = (
    "amount",
    "account_id",
    "transaction_type",
    "currency_code",
    "business_date",
)

MATCH_RULES = (
    MatchRule("MATCHED", EXACT_KEY),
    MatchRule("AMOUNT_MISMATCH", MOVEMENT_KEY, differs="amount"),
    MatchRule("DATE_MISMATCH", (*MOVEMENT_KEY, "amount"), differs="business_date"),
    MatchRule("CURRENCY_MISMATCH", REFERENCE_KEY, differs="currency_code"),
    MatchRule("REFERENCE_MISMATCH", CASH_KEY, differs="matching_reference"),
)


def match_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Classify every outstanding transaction as matched, mismatched, unmatched or duplicate.

    A transaction is outstanding until a result other than an open break references it. Returns one row per pair or
    unpaired transaction, with the amount difference (booking minus line) and the absolute date difference in days.
    """
    return match_outstanding(open_tables(spark, source)).drop("business_date")


def classify_pair(
    booking_col: str, line_col: str, rules: Sequence[MatchRule] = MATCH_RULES
) -> Column:
    """Return the code of the first rule that pairs two transaction structs in isolation, or null if none does."""
    code_exprs = []
    for rule in rules:
        conditions = [f"{booking_col}.{name} = {line_col}.{name}" for name in rule.key]
        if rule.differs:
            conditions.append(
                f"{booking_col}.{rule.differs} <> {line_col}.{rule.differs}"
            )
        rule_applies = F.expr(" AND ".join(conditions))
        if "matching_reference" in rule.key:
            rule_applies &= ~is_blank(f"{booking_col}.matching_reference")
        code_exprs.append(F.when(rule_applies, rule.code))
    return F.coalesce(*code_exprs)


def match_outstanding(tables: Tables) -> DataFrame:
    transactions = get_all_transactions(tables)
    return match(outstanding(transactions, tables.results), population=transactions)


def match(
    transactions: DataFrame,
    rules: Sequence[MatchRule] = MATCH_RULES,
    population: DataFrame | None = None,
) -> DataFrame:
    """Apply the rules in order, each to the transactions that are still unpaired, so nothing is counted twice.

    For each rule, both sides of a key are sorted by amount, date and id, and rows at the same position may pair.
    Only the lowest id in a duplicate group is matched; all members are then reported as duplicates, with
    that row's counterpart. `business_date` is the booking's date, or the line's if there is no booking.

    `population` is an optional superset of the transactions that is cheaper to scan for hot keys.
    """
    reference_rules = list(
        takewhile(lambda rule: set(REFERENCE_KEY) <= set(rule.key), rules)
    )
    cross_reference_rules = rules[len(reference_rules) :]
    key_sets = [REFERENCE_KEY, *(rule.key for rule in cross_reference_rules)]
    reference_groups, *cross_reference_groups = SkewAwareGroups.of_each(
        transactions if population is None else population, key_sets
    )

    # Resolve one-to-one references in a single pass. Each later step reads only its own `lot` partition.
    first_pass_df = stage(
        _match_one_to_one_references(transactions, reference_rules, reference_groups),
        partition_by=["lot"],
    )
    paired_df, unpaired_df, ambiguous_df = (
        first_pass_df.filter(F.col("lot") == partition).drop("lot")
        for partition in ("decided", "free", "crowded")
    )

    # Deduplicate the references with multiple candidates, then match them one rule at a time.
    ambiguous_df = _with_copies(ambiguous_df, reference_groups)
    candidates_df = ambiguous_df.filter("transaction_id = first_copy").drop(
        "first_copy"
    )
    for rule, groups in zip(
        reference_rules,
        reference_groups.finer(candidates_df, [rule.key for rule in reference_rules]),
        strict=True,
    ):
        candidates_df = _apply_rule(candidates_df, rule, groups)

    # Apply the cross-reference rules to the transactions that are still unpaired.
    candidates_df = candidates_df.unionByName(unpaired_df)
    for rule, groups in zip(cross_reference_rules, cross_reference_groups, strict=True):
        candidates_df = _apply_rule(candidates_df, rule, groups)

    expanded_df = _expand_duplicates(
        materialize(_build_outcomes(candidates_df)),
        ambiguous_df.filter("copies > 1"),
        reference_groups,
    )
    return expanded_df.unionByName(_build_outcomes(paired_df).drop("has_copies"))


def _match_one_to_one_references(
    transactions: DataFrame,
    rules: Sequence[MatchRule],
    reference_groups: SkewAwareGroups,
) -> DataFrame:
    """Match the references that have exactly one booking and one line, which are the vast majority.

    They have no other candidates, so all within-reference rules can be evaluated in a single pass. For each pair,
    the line row is dropped and the booking's pairing-only columns are set to null. References with multiple
    transactions on either side get the `lot` value "crowded".
    """
    transactions = transactions.selectExpr(
        "transaction_id", *DUPLICATE_KEY, "1L AS copies"
    )
    transactions = transactions.withColumn(
        "has_reference", ~is_blank("matching_reference")
    )
    compared_columns = {name for rule in rules for name in rule.compared(REFERENCE_KEY)}
    code_exprs = (
        f"if({rule.condition(REFERENCE_KEY)}, '{rule.code}', NULL)" for rule in rules
    )
    return (
        reference_groups.with_totals(
            reference_groups.prepare(transactions),
            **_build_comparison_aggregates(compared_columns),
        )
        .selectExpr(
            *transactions.columns,
            f"coalesce({', '.join([*code_exprs, 'string(NULL)'])}) AS code",
            *(f"its_{name} AS line_{name}" for name in _LINE_COLUMNS),
            f"if(greatest(bookings, lines) > 1, 'crowded', if({_IS_UNPAIRED}, 'free', 'decided')) AS lot",
        )
        .filter(f"{IS_BOOKING} OR {_IS_UNPAIRED}")
        .withColumns(
            {
                name: F.expr(f"if({_IS_UNPAIRED}, {name}, NULL)")
                for name in _PAIRING_ONLY_COLUMNS
            }
        )
    )


def _with_copies(
    transactions: DataFrame, reference_groups: SkewAwareGroups
) -> DataFrame:
    """Set `copies` to the size of each transaction's duplicate group, and add the group's lowest id as `first_copy`."""
    (duplicate_groups,) = reference_groups.finer(transactions, [DUPLICATE_KEY])
    partitioned_df = reference_groups.gather(transactions.drop("copies"))
    counted_df = duplicate_groups.with_totals(
        partitioned_df, copies=F.count("*"), first_copy=F.min("transaction_id")
    )
    return reference_groups.prepare(counted_df)


def _apply_rule(
    transactions: DataFrame, rule: MatchRule, groups: SkewAwareGroups
) -> DataFrame:
    """Align unpaired transactions by position within the rule's key, and pair those that satisfy its condition."""
    aggregates = _build_comparison_aggregates(rule.compared(rule.key))
    updates = {
        f"line_{name}": f"if({_IS_UNPAIRED}, its_{name}, line_{name})"
        for name in _LINE_COLUMNS
    }
    updates["code"] = f"if({rule.condition(rule.key)}, '{rule.code}', code)"
    aligned_df = align_sides_by_position(
        groups.prepare(transactions),
        groups,
        _PAIRING_ORDER,
        aggregates,
        takes_part=_IS_UNPAIRED,
    )
    return aligned_df.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in transactions.columns)
    )


def _build_comparison_aggregates(compared_columns: Iterable[str]) -> dict[str, Column]:
    """Build the aggregates that compare a pair: counts per side, the line's values, and each column's min and max."""
    aggregates = {
        "bookings": f"count_if({IS_BOOKING})",
        "lines": f"count_if({IS_LINE})",
    }
    aggregates |= {
        f"its_{name}": f"max(if({IS_LINE}, {name}, NULL))" for name in _LINE_COLUMNS
    }
    for name in sorted(compared_columns):
        aggregates |= {
            f"least_{name}": f"min({name})",
            f"greatest_{name}": f"max({name})",
        }
    return {name: F.expr(aggregate) for name, aggregate in aggregates.items()}


def _build_outcomes(transactions: DataFrame) -> DataFrame:
    """Return one row per pair, derived from its booking row, and one per unpaired transaction."""
    return (
        transactions.filter(f"{IS_BOOKING} OR {_IS_UNPAIRED}")
        .withColumns(
            {
                f"line_{name}": F.expr(f"if({_IS_UNPAIRED}, NULL, line_{name})")
                for name in _LINE_COLUMNS
            }
        )
        .selectExpr(
            f"if({IS_BOOKING}, transaction_id, NULL) AS internal_transaction_id",
            f"if({IS_BOOKING}, line_transaction_id, transaction_id) AS external_transaction_id",
            "coalesce(code, concat('UNMATCHED_', side)) AS exception_code",
            "amount - line_amount AS amount_difference",
            "abs(datediff(business_date, line_business_date)) AS date_difference_days",
            "business_date",
            "greatest(copies, line_copies) > 1 AS has_copies",
        )
    )


def _expand_duplicates(
    outcomes: DataFrame, members: DataFrame, reference_groups: SkewAwareGroups
) -> DataFrame:
    """Replace each outcome that involves a duplicate group with one row per member of that group."""
    first_copy_outcomes = explode_by_transaction(
        outcomes.filter("has_copies"), *PAIR_ID_COLUMNS, *_MEASURES
    )
    members = members.selectExpr(
        "side", "first_copy AS transaction_id", "transaction_id AS member_id"
    )
    join_keys = ("transaction_id", "side")
    # A duplicate group can only be hot if its reference is, so skip the scan when there are no hot references.
    hot_keys = (
        HotKeys.of(members, join_keys)
        if reference_groups.hot
        else HotKeys(join_keys, {})
    )
    duplicates_df = hot_keys.join(members, first_copy_outcomes, "member_id").selectExpr(
        f"if({IS_BOOKING}, member_id, internal_transaction_id) AS internal_transaction_id",
        f"if({IS_LINE}, member_id, external_transaction_id) AS external_transaction_id",
        "concat('DUPLICATE_', side) AS exception_code",
        *_MEASURES,
    )
    return (
        outcomes.filter("NOT has_copies").drop("has_copies").unionByName(duplicates_df)
    )
