"""Provider business-day calendars, inferred from statements and used to classify date breaks and age open breaks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.defaults import AGING_THRESHOLD_DAYS, AS_OF
from tieout.functions.breaks import is_open
from tieout.operators.groups import top_n_per_group
from tieout.operators.joins import join_nullable_key
from tieout.operators.skew import join_lookup, join_salted
from tieout.schema import BOOKINGS, LINES, RESULTS
from tieout.sources.scratch import stage
from tieout.sources.tables import Source, Tables
from tieout.transactions import PAIR_ID_COLUMNS

CLOSURES_TABLE = "provider_closures"
CALENDAR_KEY = ["statement_source", "currency_code"]

_REFERENCE_MONDAY = "DATE '1970-01-05'"


def date_break_causes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    quiet_factor: int = 5,
) -> DataFrame:
    """Classify every date mismatch using its provider's calendar, which is inferred from the statements.

    There is one calendar per statement source and currency; its closed weekdays are written to `provider_closures`.
    The days from the earlier date up to the later are split into `weekend_days`, `closure_days` and `business_days`.
    The `cause` is NO_GAP, EARLY, WEEKEND, CLOSURE (zero business days late), CUT_OFF (one business day late) or DELAY.
    """
    storage = Books.open(spark, source, target)
    tables = storage.tables
    closures = storage.store.replace(
        CLOSURES_TABLE, infer_closures(tables.lines, quiet_factor)
    )
    return with_day_counts(
        stage(_get_date_breaks(tables)), closures, "settlement_date", "value_date"
    ).selectExpr(
        "*",
        """CASE WHEN calendar_days = 0 THEN 'NO_GAP' WHEN calendar_days < 0 THEN 'EARLY'
                WHEN calendar_days = weekend_days THEN 'WEEKEND' WHEN business_days = 0 THEN 'CLOSURE'
                WHEN business_days = 1 THEN 'CUT_OFF' ELSE 'DELAY' END AS cause""",
    )


def business_day_aging(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    threshold_days: int = AGING_THRESHOLD_DAYS,
    quiet_factor: int = 5,
) -> DataFrame:
    """Age open breaks in provider business days, to identify those that are overdue only due to non-business days.

    A break uses its line's calendar. Without a line, it falls back to the source with the most lines for its booking's
    account and currency, with ties broken by name. If there is no such source, only weekends are excluded. Days are
    split as in `date_break_causes`. `aging` is AGED above `threshold_days` business days, DAYS_OFF if only the calendar
    days exceed the threshold, and NOT_AGED otherwise. Breaks whose open date is null or after `as_of` are omitted.
    """
    storage = Books.open(spark, source, target)
    tables = storage.tables
    closures = storage.store.replace(
        CLOSURES_TABLE, infer_closures(tables.lines, quiet_factor)
    )
    breaks = tables.results.filter(is_open() & (F.col("break_open_date") <= as_of))
    with_calendar = _with_calendar_key(
        breaks.select(RESULTS.key, *PAIR_ID_COLUMNS, "break_open_date"), tables
    )
    day_counts = with_day_counts(
        stage(with_calendar).withColumn("as_of", F.lit(as_of)),
        closures,
        "break_open_date",
        "as_of",
    )
    return day_counts.drop("as_of").selectExpr(
        "*",
        f"""CASE WHEN business_days > {threshold_days} THEN 'AGED' WHEN calendar_days > {threshold_days} THEN 'DAYS_OFF'
                 ELSE 'NOT_AGED' END AS aging""",
    )


def with_day_counts(
    breaks: DataFrame, closures: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Return each break's id, calendar key and two dates, with the day counts between those dates.

    `calendar_days` is signed; the weekend, closure and business day counts are not. `breaks` must be materialized.
    """
    ordinals = stage(
        compute_day_ordinals(
            breaks.select(
                *CALENDAR_KEY, F.explode(F.array(start_column, end_column)).alias("day")
            ),
            closures,
        )
    )
    # Wrap the join key in a struct so that the join is null-safe for calendars without a source.
    calendar_struct = f"struct({', '.join(CALENDAR_KEY)}) AS calendar"
    breaks = breaks.selectExpr("*", calendar_struct)
    for column, alias in ((start_column, "first"), (end_column, "last")):
        lookup = ordinals.selectExpr(
            calendar_struct,
            f"day AS {column}",
            f"struct(weekday_no, business_day_no) AS {alias}",
        )
        breaks = join_lookup(breaks, lookup, ["calendar", column], RESULTS.key)
    return breaks.selectExpr(
        RESULTS.key,
        *CALENDAR_KEY,
        start_column,
        end_column,
        f"datediff({end_column}, {start_column}) AS calendar_days",
        "int(abs(calendar_days) - abs(last.weekday_no - first.weekday_no)) AS weekend_days",
        "int(abs(calendar_days) - weekend_days - abs(last.business_day_no - first.business_day_no)) AS closure_days",
        "abs(calendar_days) - weekend_days - closure_days AS business_days",
    )


def infer_closures(lines: DataFrame, quiet_factor: int = 5) -> DataFrame:
    """Return the weekdays whose line count times `quiet_factor` is below the month's median weekday line count.

    Weekdays without lines count towards the median, so a month in which a calendar is mostly idle has no closures.
    """
    daily_counts = (
        lines.filter("weekday(value_date) < 5")
        .groupBy(*CALENDAR_KEY, "value_date")
        .count()
    )
    monthly_counts = daily_counts.groupBy(
        *CALENDAR_KEY, F.trunc("value_date", "month").alias("month")
    ).agg(F.expr("map_from_entries(collect_list(struct(value_date, count))) AS counts"))
    month_days = "transform(sequence(0, datediff(last_day(month), month)), later -> month + later)"
    weekdays = monthly_counts.selectExpr(
        *CALENDAR_KEY,
        f"""transform(filter({month_days}, day -> weekday(day) < 5),
                      day -> struct(day AS closure_date, coalesce(counts[day], 0) AS line_count)) AS days""",
    )
    sorted_counts = weekdays.selectExpr(
        "*", "sort_array(days.line_count) AS ranked", "size(days) AS size"
    )
    median = "(ranked[int((size - 1) DIV 2)] + ranked[int(size DIV 2)]) * 0.5 AS median_count"
    with_median = sorted_counts.selectExpr(*CALENDAR_KEY, "inline(days)", median)
    return with_median.filter(
        F.col("line_count") * quiet_factor < F.col("median_count")
    )


def compute_day_ordinals(dates: DataFrame, closures: DataFrame) -> DataFrame:
    """Count the weekdays (`weekday_no`) and business days (`business_day_no`) before each `day`, per calendar.

    The origin is arbitrary, so only differences between ordinals are meaningful. Each calendar has at most one row
    per day.
    """
    closed_days = closures.selectExpr(
        *CALENDAR_KEY, "closure_date AS day", "1 AS is_closed"
    )
    days = closed_days.union(dates.selectExpr(*CALENDAR_KEY, "day", "0")).groupBy(
        *CALENDAR_KEY, "day"
    )
    prior_closures = F.sum("is_closed").over(
        Window.partitionBy(*CALENDAR_KEY).orderBy("day")
    ) - F.col("is_closed")
    return days.agg(F.max("is_closed").alias("is_closed")).select(
        *CALENDAR_KEY,
        "day",
        _count_weekdays_before("day").alias("weekday_no"),
        (_count_weekdays_before("day") - prior_closures).alias("business_day_no"),
    )


def _count_weekdays_before(date_column: str) -> Column:
    return F.expr(
        f"(datediff({date_column}, {_REFERENCE_MONDAY}) - weekday({date_column})) DIV 7 * 5 + least(weekday({date_column}), 5)"
    )


def _get_date_breaks(tables: Tables) -> DataFrame:
    mismatch_type = tables.exception_types.filter("exception_code = 'DATE_MISMATCH'")
    breaks = (
        tables.results.join(mismatch_type, "exception_type_id", "left_semi")
        .select(RESULTS.key, *PAIR_ID_COLUMNS)
        .dropna()
    )
    with_settlement_date = join_salted(
        breaks,
        tables.bookings.select(BOOKINGS.key, "settlement_date"),
        [BOOKINGS.key],
        RESULTS.key,
    )
    return join_salted(
        stage(with_settlement_date),
        tables.lines.select(LINES.key, *CALENDAR_KEY, "value_date"),
        [LINES.key],
        RESULTS.key,
    )


def _with_calendar_key(breaks: DataFrame, tables: Tables) -> DataFrame:
    account_key = ["account_id", "currency_code"]
    source_counts = tables.lines.groupBy(*account_key, "statement_source").count()
    primary_sources = stage(
        top_n_per_group(
            source_counts, account_key, [F.desc("count"), "statement_source"]
        ).drop("count")
    )
    with_line_calendar = stage(
        join_nullable_key(
            breaks,
            tables.lines.select(LINES.key, *CALENDAR_KEY),
            LINES.key,
            RESULTS.key,
        )
    )
    missing_source = with_line_calendar.filter("statement_source IS NULL").drop(
        *CALENDAR_KEY
    )
    with_account = stage(
        join_nullable_key(
            missing_source,
            tables.bookings.select(BOOKINGS.key, *account_key),
            BOOKINGS.key,
            RESULTS.key,
        )
    )
    with_fallback_calendar = join_lookup(
        with_account, primary_sources, account_key, RESULTS.key, "left"
    ).drop("account_id")
    return with_line_calendar.filter("statement_source IS NOT NULL").unionByName(
        with_fallback_calendar
    )
