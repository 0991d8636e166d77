"""Derive the matching reference by removing the provider's prefixes and suffixes from a raw reference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.defaults import REFERENCE_PATTERN
from tieout.functions.text import is_blank


def matching_reference(
    supplied: Column, raw: Column, pattern: str = REFERENCE_PATTERN
) -> Column:
    """Return `supplied` if it is not blank, else the first match of `pattern` in `raw`, else `raw` trimmed."""
    return F.coalesce(*_reference_candidates(supplied, raw, pattern).values())


def derivation_method(
    supplied: Column, raw: Column, pattern: str = REFERENCE_PATTERN
) -> Column:
    """Where `matching_reference` comes from: SUPPLIED, EXTRACTED, TRIMMED or NONE."""
    candidates = _reference_candidates(supplied, raw, pattern)
    return F.coalesce(
        *(F.when(value.isNotNull(), method) for method, value in candidates.items()),
        F.lit("NONE"),
    )


def _reference_candidates(
    supplied: Column, raw: Column, pattern: str
) -> dict[str, Column]:
    return {
        "SUPPLIED": F.when(~is_blank(supplied), supplied),
        "EXTRACTED": F.regexp_substr(raw, F.lit(pattern)),
        "TRIMMED": F.trim(raw),
    }
