"""Idempotent upsert sinks for micro-batches: a batch that is delivered twice is applied only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.groups import top_n_per_group
from tieout.sources.store import Store


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table to which each batch appends only its changed rows.

    `merge` reduces the rows of any consecutive batches to one per key. It is applied on read and during tiered
    compaction: with `fold_every=8`, every 8th batch compacts the last 8, every 64th the last 64, and so on.
    Both the number of directories and the write amplification grow only logarithmically.
    If `is_small` is set, the table is instead fully compacted on every batch, so it can be read without merging.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = 8
    is_small: bool = False

    def upsert(self, store: Store, changes: DataFrame, batch: int) -> None:
        batches_to_compact = 1
        while batch and batch % (batches_to_compact * self.fold_every) == 0:
            batches_to_compact *= self.fold_every
        if self.is_small:
            store.compact(self.name, changes, self.merge, since=0, number=batch)
        elif batches_to_compact == 1:
            store.append(self.name, changes, number=batch)
        else:
            store.compact(
                self.name,
                changes,
                self.merge,
                since=batch - batches_to_compact + 1,
                number=batch,
            )

    def read(self, store: Store) -> DataFrame:
        return self.merge(store.read(self.name))


def keep_latest(
    key_columns: Sequence[str], version_columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest version for each key."""
    return lambda df: top_n_per_group(
        df, key_columns, [F.desc(name) for name in version_columns]
    )
