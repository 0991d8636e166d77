"""Small synthetic corpora for tests."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.plans import plan_of

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "group",
        "hash",
        "size",
        "node",
        "bucket",
        "copy",
        "copies",
        "digest",
        "bytes",
        "number",
    ),
    *(
        "position",
        "start",
        "count",
        "tokens",
        "kept",
        "target",
        "budget",
        "origin",
        "features",
        "dotted.name",
    ),
)

_SYLLABLES = (
    "an",
    "ber",
    "ci",
    "do",
    "ém",
    "fu",
    "gä",
    "hi",
    "ko",
    "lu",
    "ñe",
    "or",
    "pa",
    "qui",
    "ro",
    "st",
    "tu",
)


def words(count: int, seed: object) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def random_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, using defaults for omitted fields."""
    records = [
        dict(zip(SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :]), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(3)


def to_web_pages(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", "concat('https://example.org/', doc_id) AS url", "text AS html"
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        (1, random_text(80, "first"), "en", "web"),
        (1, random_text(80, "first"), "en", "web"),
        (2, None, "en", "web"),
        (3, "", None, "web"),
        (4, " \t\r\n\x0b\x0c ", "en", None),
        (5, random_text(60_000, "long"), "en", "web"),
        (6, "x" * 20_000, None, None),
        (7, random_text(70, "one"), "de", "web"),
        (7, random_text(70, "other"), "de", "web"),
        (None, random_text(90, "nameless"), "fr", "books"),
        (None, None, None, None),
        (-8, "Ünïcödé 日本語\u00a0🙂 \x00 it's <|endoftext|> 3.14", "xx", "books"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_passed_through(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in distinct_rows] == [
        tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    ]


def assert_no_python_udfs(dfs: Iterable[DataFrame]) -> None:
    assert not [
        plan for plan in map(plan_of, dfs) if re.search("Python|Pandas|Arrow", plan)
    ]
