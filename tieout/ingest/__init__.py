"""Validation and loading of the ledger feed, the statement feed and staged batches."""

from tieout.ingest.feed_checks import (
    feed_key_violations,
    feed_required_violations,
    feed_type_violations,
)
from tieout.ingest.loads import ledger_feed_load, ledger_upsert, statement_feed_load
from tieout.ingest.references import normalize_references
from tieout.ingest.strict import strict_write

__all__ = [
    "feed_key_violations",
    "feed_required_violations",
    "feed_type_violations",
    "ledger_feed_load",
    "ledger_upsert",
    "normalize_references",
    "statement_feed_load",
    "strict_write",
]
