"""Testing rows against many keys where the rows lie, so that a large table is not shuffled to pick a part of it.

Each key is one bit in a table of 64-bit words. That table is bounded by `broadcast_bytes`, however many keys there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tieout.operators.joins import join_aggregate
from tieout.operators.skew import get_broadcast_threshold
from tieout.sources.scratch import stage

_WORD_BYTES = 16


@dataclass(frozen=True)
class Bitmap:
    """Keys without nulls, and the `word` and `bit` that stand for a row's key.

    It `is_exact` if every possible key has a bit of its own. Otherwise it lets some other keys pass too, and the rows
    that pass are joined to the keys. Both ways give the same rows. The keys must have the types of the rows' columns.
    """

    keys: DataFrame
    word: str
    bit: str
    is_exact: bool
    staged_words: DataFrame | None = None

    @classmethod
    def of(cls, keys: DataFrame, words: int | None = None) -> Bitmap:
        """Exact if the keys are ids whose `words_needed` have been measured, and those can be broadcast."""
        most_words = max(get_broadcast_threshold(keys.sparkSession) // _WORD_BYTES, 1)
        value = (
            f"bigint({keys.columns[0]})"
            if is_integer_key(keys)
            else f"xxhash64({', '.join(keys.columns)})"
        )
        block = f"shiftright({value}, 6)"
        if is_integer_key(keys) and words is not None and words <= most_words:
            return cls(keys, block, f"int({value} & 63)", True)
        # The hash also shuffles the bits within a word, or ids that end alike would crowd into a few of them.
        bit = f"int(({value} ^ shiftright(xxhash64({block}), 40)) & 63)"
        return cls(keys, f"pmod(xxhash64({block}), {most_words}L)", bit, False)

    @classmethod
    def of_ids(cls, rows: DataFrame, column: str) -> list[Bitmap]:
        """A bitmap of each column of `rows`, for testing the ids in `column`. All have that column's type.

        One scan stages the words of them all. Only a bitmap that is too large to be exact reads the rows again.
        """
        each = {
            name: rows.select(F.col(name).alias(column)).dropna()
            for name in rows.columns
        }
        ids = rows.unpivot([], rows.columns, "_of", column).dropna()
        exact = cls.of(ids.select(column), words=0)
        if not exact.is_exact:
            return [cls.of(keys) for keys in each.values()]
        words = stage(exact._words_of(ids, "_of"))
        sizes = dict(words.groupBy("_of").count().collect())
        bitmaps = []
        for name, keys in each.items():
            bitmap = cls.of(keys, sizes.get(name, 0))
            own = words.filter(F.col("_of") == name).drop("_of")
            bitmaps.append(
                replace(bitmap, staged_words=own) if bitmap.is_exact else bitmap
            )
        return bitmaps

    def within(self, rows: DataFrame) -> DataFrame:
        passed = self.test(rows, "left_semi")
        return passed if self.is_exact else self._join(passed, "left_semi")

    def parts_outside(self, rows: DataFrame) -> list[DataFrame]:
        """The rows with none of the keys. The first part is not shuffled."""
        ruled_out = self.test(rows, "left_anti")
        return (
            [ruled_out]
            if self.is_exact
            else [ruled_out, self._join(self.test(rows, "left_semi"), "left_anti")]
        )

    def test(self, rows: DataFrame, how: str) -> DataFrame:
        """The rows whose bit is set (left_semi), or the others (left_anti)."""
        words = (
            self._words_of(self.keys)
            if self.staged_words is None
            else self.staged_words
        )
        return rows.join(
            F.broadcast(words),
            F.expr(f"{self.word} = _word AND getbit(_bits, {self.bit}) = 1"),
            how,
        )

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column that tells whether each row's bit is set."""
        return self.test(rows, "left").select(
            *rows.columns, F.isnotnull("_word").alias(name)
        )

    def _words_of(self, keys: DataFrame, *apart_by: str) -> DataFrame:
        bits = F.expr(f"bit_or(shiftleft(1L, {self.bit})) AS _bits")
        return keys.groupBy(*apart_by, F.expr(f"{self.word} AS _word")).agg(bits)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return join_aggregate(
            rows, self.keys.distinct(), self.keys.columns, how
        ).select(*rows.columns)


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """All rows whose key is among the `wanted`, and some others. It runs no job, and is meant to precede a join."""
    keys = wanted.select(
        *(
            F.col(name).try_cast(rows.schema[name].dataType).alias(name)
            for name in columns
        )
    )
    return Bitmap.of(keys.dropna()).test(rows, "left_semi")


def is_integer_key(keys: DataFrame) -> bool:
    return len(keys.columns) == 1 and isinstance(keys.schema[0].dataType, IntegralType)


def estimate_bitmap_words(keys: DataFrame) -> Column:
    """An aggregate: about how many words an exact bitmap of the keys has. It is null unless they are ids."""
    return (
        F.approx_count_distinct(F.shiftright(keys.columns[0], 6))
        if is_integer_key(keys)
        else F.lit(None)
    )
