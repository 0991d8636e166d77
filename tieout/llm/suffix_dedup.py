"""Exact substring deduplication: remove passages that repeat earlier ones, using suffix arrays built column by column.

Column-wise suffix array construction takes one pass per byte of the longest string. The corpus is therefore indexed as
short `fragments`, partitioned by anchor so that all identical windows end up in the same collection:

1. Count the anchors. A fragment with a unique anchor cannot be part of a duplicate and is not indexed.
2. Deduplicate identical fragments, keeping the earliest, and split the fragments of hot anchors further.
3. In each task, index the fragments that still share an anchor with `collection_bwt`. Suffixes with a common prefix of
   a full window are adjacent in the index, and the earliest of them is that window's first occurrence.
4. Remove from each document the bytes of every window that is not a first occurrence.

Hashes are only used to partition fragments. Equality is decided on the bytes, so collisions cannot change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm import fragments
from tieout.llm.collection_bwt import build_index
from tieout.llm.corpus import wrap_rows_in_struct, bind_once, text_or_empty
from tieout.llm.packing import (
    repartition_by_bucket,
    get_entries_per_bucket,
    pack_into_buckets,
    build_packed_schema,
    find_runs,
    iter_buckets,
)
from tieout.llm.tasks import to_list_array, map_batches, concat_ranges, slice_batches
from tieout.llm.words import splitmix64_mix
from tieout.operators.frames import union_all
from tieout.operators.numbering import with_row_numbers
from tieout.operators.skew import join_lookup
from tieout.session import freeing_shuffles, get_max_task_rows, compute_partition_count
from tieout.sources.files import to_absolute_uri
from tieout.sources.scratch import ScratchStore, new_scratch_path, stage

COLLECTION_BYTES = 4 << 20

_FRAGMENT_SCHEMA = "anchor long, text binary, lead int, node long, start int"
_FRAGMENT_BATCH_SIZE = 20_000
_SLICES_PER_COUNT_BATCH = 16
# An anchor is hot if its distinct fragments exceed this fraction of the per-task row limit.
_HOT_ANCHOR_FRACTION = 0.01
_PARTS_PER_SPLIT = 8
# A run of windows is packed into one integer, with its end in this many low bits and its start in the high bits.
_END_BITS = 32
_REPEATED = -1


def with_repeats_removed(
    docs_df: DataFrame,
    window: int = 100,
    work_folder: str | None = None,
    collection_bytes: int = COLLECTION_BYTES,
) -> DataFrame:
    """Add the `removed` spans of each `text`, as `start` and `end` UTF-8 byte offsets, and the remaining `kept` bytes.

    A byte is removed if it lies in `window` consecutive bytes that also occur earlier, either in a document with a
    smaller `doc_id` or earlier in the same document. Windows are evaluated on the original input, may overlap, and
    never cross documents. Index files are written to `work_folder`, by default under the shared checkpoint folder.
    `collection_bytes` is the approximate size of one index and only affects performance.

    Null text is treated as empty, text shorter than the window is kept in full, and long text is not truncated. Null
    ids sort last and ties are broken by text; among duplicate rows, one is treated as the earliest. Empty input
    produces empty output. Other columns pass through, except that existing `removed` and `kept` columns are replaced.
    """
    spans_df = _with_removed_spans(docs_df, window, work_folder, collection_bytes)
    kept_bytes = F.array_join(_extract_kept_text_parts(), "").cast("binary")
    row = (
        F.col("row")
        .withField("removed", F.col("removed"))
        .withField("kept", kept_bytes)
    )
    return spans_df.select(F.inline(F.array(row)))


def drop_repeated_passages(docs_df: DataFrame, window: int = 100) -> DataFrame:
    """Replace each document's `text` with what `with_repeats_removed` keeps, preserving all other columns.

    The remainder of a character split by a removed span becomes U+FFFD, and null text stays null.
    """
    text = F.when(
        F.isnotnull("row.text"),
        F.array_join(F.transform(_extract_kept_text_parts(), F.make_valid_utf8), ""),
    )
    return _with_removed_spans(docs_df, window, None, COLLECTION_BYTES).select(
        F.inline(F.array(F.col("row").withField("text", text)))
    )


def _with_removed_spans(
    docs_df: DataFrame, window: int, work_folder: str | None, collection_bytes: int
) -> DataFrame:
    """Return each document as a `row` struct, with its binary `text` and its `removed` spans."""
    if not 0 < window <= fragments.MAX_WINDOW_BYTES:
        raise ValueError(f"A window has from 1 to {fragments.MAX_WINDOW_BYTES} bytes.")
    spark = docs_df.sparkSession
    folder_uri = to_absolute_uri(spark, work_folder or new_scratch_path(spark))
    rows_df, total_bytes = _assign_ordered_node_ids(docs_df)
    texts_df = rows_df.select("node", "text")
    with ScratchStore(spark) as scratch, freeing_shuffles(spark):
        unshared_df = stage(_find_unshared_windows(texts_df, total_bytes, window))
        fragments_df = _extract_shared_fragments(
            texts_df.join(unshared_df, "node", "left"), window
        )
        first_occurrences_df = stage(
            _find_first_occurrences(
                _split_hot_anchors(fragments_df, window, scratch),
                window,
                folder_uri,
                collection_bytes,
            )
        )
    joined_df = rows_df.join(unshared_df, "node", "left").join(
        first_occurrences_df, "node", "left"
    )
    runs = F.sort_array(
        F.concat(*(F.coalesce(name, F.array()) for name in ("unshared", "firsts")))
    )
    # Wrapping the spans in explode stops Catalyst from inlining and recomputing them at every use.
    return joined_df.select(
        "row",
        "text",
        F.explode(F.array(_spans_outside_runs(runs, window))).alias("removed"),
    )


def _assign_ordered_node_ids(docs_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents with a `node` id that increases in document order, and the total text size in bytes."""
    rows_df = wrap_rows_in_struct(
        docs_df,
        doc_id=F.col("doc_id").cast("long"),
        text=text_or_empty().cast("binary"),
    )
    id_stats_df = rows_df.groupBy("doc_id").agg(
        F.expr("count(*) AS copies"), F.expr("sum(length(text)) AS bytes")
    )
    invalid_id_count, total_bytes = id_stats_df.selectExpr(
        "count_if(copies > 1 OR doc_id IS NULL)", "coalesce(sum(bytes), 0)"
    ).first()
    if invalid_id_count:
        return (
            with_row_numbers(rows_df, [F.asc_nulls_last("doc_id"), "text"], "node"),
            total_bytes,
        )
    return rows_df.withColumnRenamed("doc_id", "node"), total_bytes


def _find_unshared_windows(
    texts_df: DataFrame, total_bytes: int, window: int
) -> DataFrame:
    """For each `node`, return as `unshared` the packed runs of windows whose anchor is unique in the corpus."""
    estimated_fragments = (
        2 * total_bytes / (window - fragments.get_anchor_length(window) + 2)
    )
    num_buckets = max(
        math.ceil(estimated_fragments / get_entries_per_bucket(texts_df.sparkSession)),
        1,
    )

    def extract_anchors(batch):
        batch_fragments = fragments.cut(batch["text"], window)
        return _deduplicate_anchors(
            batch_fragments.anchor,
            batch["node"].to_numpy()[batch_fragments.text],
            batch_fragments.start << _END_BITS | batch_fragments.end,
        )

    def pack_anchors(batches):
        for slice_group in batched(
            map(extract_anchors, slice_batches(batches)), _SLICES_PER_COUNT_BATCH
        ):
            anchors, nodes, runs = _deduplicate_anchors(
                *map(np.concatenate, zip(*slice_group, strict=True))
            )
            yield pack_into_buckets(
                anchors.view(np.uint64), num_buckets, anchors, nodes, runs
            )

    def pack_unshared_runs(batches):
        for entries in iter_buckets(batches):
            _, nodes, runs = _deduplicate_anchors(*entries)
            nodes = nodes[runs != _REPEATED]
            runs = runs[runs != _REPEATED]
            yield pack_into_buckets(
                splitmix64_mix(nodes.view(np.uint64)), num_buckets, nodes, runs
            )

    def group_runs_by_node(batches):
        for nodes, runs in iter_buckets(batches):
            order = np.lexsort((runs, nodes))
            nodes, runs = _merge_adjacent_runs(
                nodes[order], *np.divmod(runs[order], 1 << _END_BITS)
            )
            distinct_nodes, bounds = find_runs(nodes)
            yield distinct_nodes, to_list_array(runs, bounds)

    by_anchor_df = repartition_by_bucket(
        map_batches(
            texts_df, pack_anchors, build_packed_schema("anchors", "nodes", "runs")
        ),
        num_buckets,
    )
    by_node_df = repartition_by_bucket(
        map_batches(
            by_anchor_df, pack_unshared_runs, build_packed_schema("nodes", "runs")
        ),
        num_buckets,
    )
    return map_batches(
        by_node_df, group_runs_by_node, "node long, unshared array<long>"
    )


def _deduplicate_anchors(
    anchors: np.ndarray, nodes: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one entry per anchor, replacing its run with `_REPEATED` if the anchor occurs more than once."""
    order = np.argsort(anchors)
    distinct_anchors, bounds = find_runs(anchors[order])
    representative_indices = order[bounds[:-1]]
    return (
        distinct_anchors,
        nodes[representative_indices],
        np.where(np.diff(bounds) > 1, _REPEATED, runs[representative_indices]),
    )


def _merge_adjacent_runs(
    nodes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent runs of windows in sorted input, and return their nodes and the packed runs."""
    is_boundary = np.ones(len(nodes) + 1, bool)
    is_boundary[1:-1] = (nodes[1:] != nodes[:-1]) | (starts[1:] != ends[:-1])
    return (
        nodes[is_boundary[:-1]],
        starts[is_boundary[:-1]] << _END_BITS | ends[is_boundary[1:]],
    )


def _extract_shared_fragments(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the fragments that lie outside their text's `unshared` runs."""

    def extract_fragments(batches):
        for batch in slice_batches(batches):
            batch_fragments, full_texts = (
                fragments.cut(batch["text"], window),
                batch["text"].to_pylist(),
            )
            runs = pc.list_flatten(batch["unshared"]).to_numpy()
            text_prefixes = (
                pc.list_parent_indices(batch["unshared"]).to_numpy() << _END_BITS
            )
            run_bounds = (text_prefixes + np.divmod(runs, 1 << _END_BITS)).ravel("F")
            shared_indices = np.flatnonzero(
                np.searchsorted(
                    run_bounds,
                    batch_fragments.text << _END_BITS | batch_fragments.start,
                    "right",
                )
                % 2
                == 0
            )
            for offset in range(0, len(shared_indices), _FRAGMENT_BATCH_SIZE):
                text_indices, starts, ends, leads, anchors = (
                    field[shared_indices[offset : offset + _FRAGMENT_BATCH_SIZE]]
                    for field in batch_fragments
                )
                byte_ranges = zip(
                    text_indices.tolist(),
                    starts.tolist(),
                    (ends + window - 1).tolist(),
                    strict=True,
                )
                fragment_texts = [
                    full_texts[index][start:stop] for index, start, stop in byte_ranges
                ]
                yield anchors, fragment_texts, leads, batch["node"].to_numpy()[
                    text_indices
                ], starts

    return map_batches(texts_df, extract_fragments, _FRAGMENT_SCHEMA)


def _split_hot_anchors(
    fragments_df: DataFrame, window: int, scratch: ScratchStore
) -> DataFrame:
    """Keep the earliest copy of each fragment, and split hot anchors until each anchor's fragments fit in a task.

    A boilerplate phrase can be the anchor of very many distinct fragments. These are repeatedly split into parts with
    fewer windows and longer anchors. In the limit an anchor is a full window, and all its fragments are duplicates.
    """
    hot_threshold = max(
        _HOT_ANCHOR_FRACTION * get_max_task_rows(fragments_df.sparkSession), 1
    )
    max_windows = window - fragments.get_anchor_length(window) + 1
    cold_dfs = []
    while True:
        earliest_df = fragments_df.groupBy("anchor", "text").agg(
            F.min(F.struct("node", "start", "lead")).alias("first")
        )
        distinct_df = scratch.stage(earliest_df.select("anchor", "text", "first.*"))
        if max_windows == 1:
            break
        hot_anchors_df = scratch.stage(
            distinct_df.groupBy("anchor")
            .count()
            .filter(F.col("count") > hot_threshold)
            .drop("count")
        )
        if hot_anchors_df.isEmpty():
            break
        cold_dfs.append(
            join_lookup(distinct_df, hot_anchors_df, ["anchor"], "text", "left_anti")
        )
        max_windows = max(max_windows // _PARTS_PER_SPLIT, 1)
        fragments_df = _split(
            join_lookup(distinct_df, hot_anchors_df, ["anchor"], "text", "left_semi"),
            window,
            max_windows,
        )
    return union_all([*cold_dfs, distinct_df])


def _split(hot_fragments_df: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Split fragments into parts of at most `max_windows` windows, re-anchored on the bytes all such windows contain.

    A window's part depends only on the offset of its minimizer, so identical windows still get identical anchors.
    """
    min_lead_expr = f"(lead - length(text) + {window})"
    first_expr = f"greatest(lead - part * {max_windows} - {max_windows - 1}, 0)"
    last_expr = f"lead - greatest(part * {max_windows}, low)"
    parts_df = hot_fragments_df.selectExpr(
        "*",
        f"{min_lead_expr} AS low",
        f"explode(sequence({min_lead_expr} DIV {max_windows}, lead DIV {max_windows})) AS part",
    )
    return parts_df.selectExpr(
        "*", f"int({first_expr}) AS first", f"int({last_expr}) AS last"
    ).selectExpr(
        f"xxhash64(anchor, part, substring(text, int(lead - part * {max_windows}) + 1, {window - max_windows + 1})) AS anchor",
        f"substring(text, first + 1, last - first + {window}) AS text",
        "lead - first AS lead",
        "node",
        "start + first AS start",
    )


def _find_first_occurrences(
    fragments_df: DataFrame, window: int, folder_uri: str, collection_bytes: int
) -> DataFrame:
    """For each `node`, return as `firsts` the packed runs of fragment windows that have no earlier occurrence."""

    def search_collections(batches):
        for collection in _iter_collections(batches, collection_bytes):
            anchor_counts = np.diff(find_runs(collection["anchor"].to_numpy())[1])
            has_unique_anchor = np.repeat(anchor_counts == 1, anchor_counts)
            yield _pack_all_windows(collection.filter(has_unique_anchor), window)
            yield _find_earliest_in_index(
                collection.filter(~has_unique_anchor), window, folder_uri
            )

    num_partitions = compute_partition_count(
        fragments_df.sparkSession,
        fragments_df.count(),
        get_max_task_rows(fragments_df.sparkSession),
    )
    partitioned_df = (
        fragments_df.drop("lead")
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor")
    )
    return (
        map_batches(partitioned_df, search_collections, "node long, run long")
        .groupBy("node")
        .agg(F.collect_list("run").alias("firsts"))
    )


def _pack_all_windows(
    collection: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = collection["start"].to_numpy().astype(np.int64)
    ends = starts + pc.binary_length(collection["text"]).to_numpy() - window + 1
    return collection["node"].to_numpy(), starts << _END_BITS | ends


def _find_earliest_in_index(
    collection: pa.Table, window: int, folder_uri: str
) -> tuple[np.ndarray, np.ndarray]:
    """Find the earliest suffix in each group of suffixes with a common prefix of at least `window` bytes."""
    sorted_collection = collection.sort_by(
        [("node", "ascending"), ("start", "ascending")]
    )
    index = build_index(sorted_collection["text"].combine_chunks(), folder_uri)
    group_ids = np.cumsum(index.common_prefixes < window)[index.suffix_rows(window)]
    first_indices = np.sort(np.unique(group_ids, return_index=True)[1])
    window_counts = index.lengths - window + 1
    starts = concat_ranges(sorted_collection["start"].to_numpy(), window_counts)[
        first_indices
    ]
    return _merge_adjacent_runs(
        np.repeat(sorted_collection["node"].to_numpy(), window_counts)[first_indices],
        starts,
        starts + 1,
    )


def _iter_collections(
    batches: Iterable[pa.RecordBatch], collection_bytes: int
) -> Iterator[pa.Table]:
    """Group anchor-sorted fragments into tables of about `collection_bytes`, never splitting an anchor across tables."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, max(collection_bytes // 8, 1)):
        if buffered_bytes >= collection_bytes:
            anchors = batch["anchor"].to_numpy()
            split_index = np.searchsorted(
                anchors, buffer[-1]["anchor"][-1].as_py(), "right"
            )
            if split_index < len(batch):
                yield pa.Table.from_batches([*buffer, batch[:split_index]])
                buffer = []
                buffered_bytes = 0
                batch = batch[split_index:]
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _spans_outside_runs(runs: Column, window: int) -> Column:
    """Return the maximal spans of `text` covered by the windows outside the sorted, packed runs."""

    def find_gaps(runs: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs, lambda run: run % (1 << _END_BITS)), 0
        )
        ends = F.transform(runs, lambda run: F.shiftright(run, _END_BITS))
        ends = F.array_append(ends, F.length("text").cast("long") - window + 1)
        return F.filter(_zip_spans(starts, ends), lambda gap: gap["start"] < gap["end"])

    def merge_into_spans(gaps: Column) -> Column:
        def is_separated(gap: Column, next_gap: Column) -> Column:
            return F.coalesce(next_gap["start"] >= gap["end"] + window, F.lit(True))

        opening_gaps = F.filter(
            gaps, lambda gap, i: is_separated(F.get(gaps, i - 1), gap)
        )
        closing_gaps = F.filter(
            gaps, lambda gap, i: is_separated(gap, F.get(gaps, i + 1))
        )
        return _zip_spans(
            opening_gaps["start"],
            F.transform(closing_gaps, lambda gap: gap["end"] + window - 1),
        )

    return bind_once(bind_once(runs, find_gaps), merge_into_spans)


def _zip_spans(starts: Column, ends: Column) -> Column:
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _extract_kept_text_parts() -> Column:
    """Return the parts of `text` between its `removed` spans, as strings that may not be valid UTF-8."""
    starts = F.array_prepend("removed.end", 0)
    ends = F.array_append("removed.start", F.length("text").cast("long"))

    def extract_substrings(text: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )

    return bind_once(F.col("text"), extract_substrings)
