"""Outstanding transactions, indexed for fast lookup of those that the matching rules link to a change.

The rules link transactions within an account by one of two keys: reference or cash. The items are therefore stored
twice, clustered by account and each link key. Lookups skip the data pages of other accounts and, within a large
account, those of other keys. This handles skew: an account that holds a third of the backlog is neither fully scanned
nor rewritten for a few changes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.books import rewrite_affected_files
from tieout.functions.text import is_blank
from tieout.matching.rules import CASH_KEY
from tieout.operators.frames import union_all
from tieout.operators.pruning import KeySet, cluster_by
from tieout.session import run_concurrently
from tieout.sources.scratch import stage
from tieout.sources.store import Store

OPEN_ITEMS = "open_items"
OPEN_ITEMS_BY_CASH = "open_items_by_cash"

_TABLE_BY_LINK = {"reference": OPEN_ITEMS, "cash": OPEN_ITEMS_BY_CASH}
_ITEM_KEY = ["side", "transaction_id"]
_INDEX_COLUMNS = ["account_id", *_TABLE_BY_LINK, *_ITEM_KEY]


def with_link_hashes(transactions_df: DataFrame) -> DataFrame:
    """Add the `reference` and `cash` hash columns. A hash collision only makes a lookup return extra rows."""
    cash_hash = F.xxhash64(*CASH_KEY)
    # A blank reference never matches, so such rows depend only on their duplicates, which share the same cash key.
    reference_hash = F.when(is_blank("matching_reference"), cash_hash).otherwise(
        F.col("reference_hash")
    )
    return transactions_df.withColumns({"cash": cash_hash, "reference": reference_hash})


def get_open_items_label(store: Store) -> str:
    """Return the label of the latest update, or an empty string if there has been none since the last rebuild."""
    return "".join(store.labels(OPEN_ITEMS_BY_CASH)[-1:])


def write_open_items(store: Store, transactions_df: DataFrame) -> None:
    items_df = stage(with_link_hashes(transactions_df))
    clustered_tables = {
        name: cluster_by(_to_storage_schema(items_df, link_col), "account_id", link_col)
        for link_col, name in _TABLE_BY_LINK.items()
    }
    store.replace_each(clustered_tables)


@dataclass(frozen=True)
class OpenItems:
    """A view of the stored open items with the `stale` rows replaced by the `fresh` rows."""

    store: Store
    stale: DataFrame
    fresh: DataFrame
    stale_ids: KeySet

    @classmethod
    def after(cls, store: Store, stale_df: DataFrame, fresh_df: DataFrame) -> OpenItems:
        """Create the view from two staged DataFrames of transactions."""
        return cls(
            store,
            with_link_hashes(stale_df),
            with_link_hashes(fresh_df),
            KeySet.of(stale_df, _ITEM_KEY),
        )

    def whole(self) -> DataFrame:
        return stage(
            self.stale_ids.outside(
                self.store.read(OPEN_ITEMS, self.fresh.schema)
            ).unionByName(self.fresh)
        )

    def sharing(self, link_col: str, *dfs: DataFrame) -> DataFrame:
        """Return the items that share an account and `link_col` value with any row in `dfs`.

        A `reference` lookup returns full rows; a `cash` lookup returns only the ids and link hashes.
        """
        keys = _build_key_set(
            union_all(df.select("account_id", link_col) for df in dfs), link_col
        )
        fresh_df = _to_storage_schema(self.fresh, link_col)
        stored_df = keys.within(
            self.store.read(_TABLE_BY_LINK[link_col], fresh_df.schema)
        )
        return stage(
            self.stale_ids.outside(stored_df).unionByName(keys.within(fresh_df))
        )

    def update(self, settled_df: DataFrame, label: str) -> None:
        """Persist this view without the items in `settled_df`, rewriting only the files that contain deleted rows."""
        # With duplicate ids, a stored item may already equal the fresh one. Delete it along with the stale rows.
        updated_df = self.stale_ids.within(self.fresh)
        deletes_df = stage(
            union_all(
                df.select(*_INDEX_COLUMNS)
                for df in (self.stale, updated_df, settled_df)
            )
        )
        inserts_df = stage(
            self.fresh.join(settled_df, _ITEM_KEY, "left_anti").select(
                *self.fresh.columns
            )
        )

        def rewrite_table(link_col: str) -> None:
            delete_keys = _build_key_set(deletes_df, link_col, *_ITEM_KEY)
            rewrite_affected_files(
                self.store,
                _TABLE_BY_LINK[link_col],
                _to_storage_schema(inserts_df, link_col),
                delete_keys,
                ["account_id", link_col],
                label,
            )

        run_concurrently(
            self.store.spark,
            {link_col: partial(rewrite_table, link_col) for link_col in _TABLE_BY_LINK},
        )


def _to_storage_schema(items_df: DataFrame, link_col: str) -> DataFrame:
    return items_df if link_col == "reference" else items_df.select(*_INDEX_COLUMNS)


def _build_key_set(items_df: DataFrame, link_col: str, *extra_cols: str) -> KeySet:
    return KeySet.of(items_df, ["account_id", link_col, *extra_cols]).skipping_by(
        link_col
    )
