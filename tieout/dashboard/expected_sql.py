"""DuckDB reference queries that define the expected output of the dashboard jobs."""

from tieout.dashboard.extracts import COLUMN_ALIASES
from tieout.sql_terms import blank, is_valid_date, union

_OPEN_FACETS = ("exception_code", "priority", "break_status")
_AGED_FACETS = ("aging_bucket", "priority")
_OUTCOMES = ("matched", "unmatched", "mismatch", "duplicate")


def strip_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def is_urgent(priority: str) -> str:
    normalized = f"replace(upper({priority}), '_', ' ')"
    return f"{strip_sql(normalized)} IN ('HIGH', 'CRITICAL', 'URGENT', 'P1', 'HIGH PRIORITY')"


_UNQUOTED_CELL = """if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)"""

_PARSED_ROWS = f"""(
    SELECT export_id, file_name, line_no, cells, first(cells) OVER in_file AS names
    FROM (SELECT *, [nullif({strip_sql(_UNQUOTED_CELL)}, '')
                     FOR cell IN regexp_extract_all(line_text || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS cells
          FROM report_extracts WHERE NOT {blank("line_text")})
    WINDOW in_file AS (PARTITION BY export_id, file_name ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1)"""


def _column_index_sql(column: str) -> str:
    header_name = "names[i]" if column.endswith("_count") else "lower(names[i])"
    indexes = (
        f"[i FOR i IN range(1, len(names) + 1) IF {header_name} = '{alias}'][-1]"
        for alias in COLUMN_ALIASES.get(column, [column])
    )
    return f"coalesce({', '.join(indexes)})"


def _file(file_name: str, *columns: str, required: str | None = None) -> str:
    projections = "".join(
        f", cells[{_column_index_sql(column)}] AS {column}" for column in columns
    )
    has_required = f"{_column_index_sql(required)} IS NOT NULL" if required else "true"
    return f"(SELECT export_id, file_name, line_no {projections} FROM {_PARSED_ROWS} WHERE file_name = '{file_name}' AND {has_required})"


def _apply_filters_sql(rows: str, facets: tuple[str, ...], **selections: str) -> str:
    for facet in facets:
        predicate = f"{facet} {selections.get(facet, 'IS NOT NULL')}"
        rows = f"(SELECT * FROM {rows} QUALIFY {predicate} OR max({facet}) OVER (PARTITION BY export_id) IS NULL)"
    return rows


def _bar_chart_sql(file_name: str, facets: tuple[str, ...], count_col: str) -> str:
    rows = _apply_filters_sql(_file(file_name, *facets, required=facets[0]), facets)
    return f"""SELECT export_id, coalesce({facets[0]}, 'UNKNOWN') AS {facets[0]}, count(*) AS {count_col}
               FROM {rows} GROUP BY ALL"""


def _filtered_rows_sql(
    file_name: str, facets: tuple[str, ...], **selections: str
) -> str:
    rows = _apply_filters_sql(
        _file(file_name, "reconciliation_result_id", *facets), facets, **selections
    )
    return f"SELECT * EXCLUDE (file_name) FROM {rows}"


_CONFORMED_COLUMNS = (
    "reconciliation_result_id",
    *_OPEN_FACETS,
    "aging_bucket",
    "fund_code",
    "account_number",
    "notes",
)
EXTRACT_CONFORM = union(
    _file(name, *_CONFORMED_COLUMNS)
    for name in ("open_breaks.csv", "aged_exceptions.csv")
)

EXTRACT_INVENTORY = union(
    f"""SELECT export_id, '{name}.csv' AS file_name,
               greatest(count(*) FILTER (e.file_name = '{name}.csv' AND NOT {blank("line_text")}) - 1, 0) AS row_count,
               row_count = 0 AS is_missing_or_empty
        FROM report_extracts e GROUP BY export_id"""
    for name in (
        "open_breaks",
        "aged_exceptions",
        "matched_transactions",
        "monthly_summary",
    )
)

EXTRACT_KPIS = f"""
SELECT export_id, count(*) FILTER (file_name = 'open_breaks.csv') AS open_breaks,
       count(*) FILTER (file_name = 'aged_exceptions.csv') AS aged_exceptions,
       count(*) FILTER ({is_urgent("priority")}) AS high_priority_breaks,
       count(*) FILTER (upper(exception_code) = 'REFERENCE_MISMATCH') AS reference_mismatches,
       count(*) FILTER (file_name = 'matched_transactions.csv') AS matched_transactions
FROM (SELECT DISTINCT export_id FROM report_extracts) LEFT JOIN {_PARSED_ROWS} USING (export_id)
LEFT JOIN {_file("open_breaks.csv", "priority", "exception_code")} USING (export_id, file_name, line_no)
GROUP BY export_id"""

EXTRACT_FACET_VALUES = union(
    f"""SELECT DISTINCT export_id, file_name, '{facet}' AS facet, {facet} AS value,
               dense_rank() OVER (PARTITION BY export_id ORDER BY {facet})::INTEGER AS position
        FROM {_file(name, facet)} WHERE {facet} IS NOT NULL"""
    for name, facets in (
        ("open_breaks.csv", _OPEN_FACETS),
        ("aged_exceptions.csv", _AGED_FACETS),
    )
    for facet in facets
)

EXTRACT_FILTER_OPEN_BREAKS = _filtered_rows_sql(
    "open_breaks.csv", _OPEN_FACETS, priority="IN ('High', 'Medium')"
)
EXTRACT_FILTER_AGED_EXCEPTIONS = _filtered_rows_sql("aged_exceptions.csv", _AGED_FACETS)
EXTRACT_BREAKS_BY_TYPE = _bar_chart_sql("open_breaks.csv", _OPEN_FACETS, "break_count")
EXTRACT_AGED_BY_BUCKET = _bar_chart_sql(
    "aged_exceptions.csv", _AGED_FACETS, "exception_count"
)

_PARSED_COUNTS = ", ".join(
    f"if(regexp_full_match({name}_count, '[0-9]{{1,18}}'), {name}_count, NULL)::BIGINT AS {name}"
    for name in _OUTCOMES
)
EXTRACT_RESULT_MIX = f"""
SELECT export_id, line_no, f.month[:7] AS month, {_PARSED_COUNTS}
FROM {_file("monthly_summary.csv", "month", *(f"{name}_count" for name in _OUTCOMES))} f WHERE {is_valid_date("f.month")}"""
