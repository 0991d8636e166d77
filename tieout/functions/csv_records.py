"""Parse CSV records with a variable number of cells, which `from_csv` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.text import strip

# Matches a quoted or unquoted cell. Possessive quantifiers avoid backtracking on long cells.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^,]*+'
_PADDED_NAME_PATTERN = r'("?)\p{IsWhite_Space}*+(\w++)\p{IsWhite_Space}*+\1'


def split_record(record: Column) -> Column:
    """Split a CSV record into raw cells, preserving quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


def column_names(header: Column) -> Column:
    """Parse a header into column names. Names that aren't only letters, digits and underscores become empty strings."""
    return F.regexp_extract_all(
        F.concat(header, F.lit(",")),
        F.lit(f"(?:{_PADDED_NAME_PATTERN}|{_CELL_PATTERN}),"),
        2,
    )


def cell_value(cell: Column) -> Column:
    """Unquote a raw cell and strip surrounding whitespace, returning null if the result is empty."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return strip_to_null(F.when(cell.like('"%"'), unquoted).otherwise(cell))


def strip_to_null(text: Column | str) -> Column:
    return F.nullif(strip(text), F.lit(""))
