"""String helpers and strict parsers for text from feeds and extracts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.schema import MONEY

# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COUNT_PATTERN = r"\A[0-9]{1,18}\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(text: Column | str) -> Column:
    """True for null, empty or space-only strings. Tabs and non-breaking spaces do not count as blank."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, so that the string length never changes."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters. Digits and punctuation act as delimiters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def parse_amount(text: Column) -> Column:
    """Parse a plain amount with at most two decimal places. Returns null for input a cast would round or coerce."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for anything else."""
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map, returning null unless the text is exactly one object.

    A map distinguishes a missing key from an explicit null. Spark stops parsing after the first value, so the
    text is wrapped in an array, where any trailing content causes a parse error.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",null]"))
    elements = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return F.when((F.size(elements) == 2) & text.rlike(r"\}\s*\z"), F.get(elements, 0))
