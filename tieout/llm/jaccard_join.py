"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global token orderings.

Under any global token ordering, two similar sets must share a token in their short prefixes. Candidate pairs are
generated with the rarest-first ordering. Only those that also share a prefix token under every additional ordering
are verified (Rong et al., "Efficient and scalable processing of string similarity join", 2013).

A cluster of near-duplicates has quadratically many links, but only a few are needed to connect it. Identical sets are
therefore deduplicated before the join, sets that share a token are first compared with one pivot among them, and sets
in the same component are never compared. All remaining cross-component pairs are checked, so the result stays exact.
Pages built from one template share a token under any ordering, so the join also prunes pairs with a bitmap filter.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.corpus import wrap_rows_in_struct, text_or_empty
from tieout.llm.shingles import find_shared_tokens, collect_shingle_stats
from tieout.llm.tasks import to_list_array, map_batches, sanitised_text
from tieout.operators.components import connected_components
from tieout.operators.frames import union_all
from tieout.operators.skew import HotKeys, join_lookup, join_salted
from tieout.session import freeing_shuffles
from tieout.sources.scratch import ScratchStore, stage

log = logging.getLogger(__name__)

# Weight, relative to an ordinary row, of a row that carries a full token set or joins to many other rows.
_HEAVY_ROW_THRESHOLD = 100
# Run another pivot round as long as the previous one left less than this fraction of the pairs.
_REPIVOT_THRESHOLD = 0.75
_PARITY_WORDS = 16


@dataclass(frozen=True)
class JaccardJoinResult:
    """Result of `jaccard_join`. Documents are identified by `node`, which is `doc_id` if that is unique and non-null.

    `members` has one row per document: `doc_id`, `node`, `n_shingles`, the `representative` of all documents with
    the same shingle set, `component_id` (the smallest id in its connected component), and whether it `is_first` in
    that component. `links` has verified pairs of representatives `a` and `b` with their `jaccard` similarity: all
    pairs if `all_links` was set, otherwise enough to connect each component.
    """

    members: DataFrame
    links: DataFrame
    ids_are_keys: bool


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    orders: int = 3,
    all_links: bool = False,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Shingles are defined by `shingles.compute_shingle_sets` and compared by hash. `orders` is the number of global
    orderings to filter by, and only affects performance. `all_links` also returns the redundant links within each
    component. This does not change `members`, but n near-duplicates can produce n^2 / 2 such links.

    Null, empty or blank texts have no shingles and match nothing; long texts are not truncated. The threshold is
    inclusive. Rows with null or duplicate ids are still separate documents, identified by a hash of id and text, and
    a component with only null ids has a null `component_id`. Empty input produces empty DataFrames, and extra columns
    are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or orders < 2:
        raise ValueError(
            "Give a threshold above 0 and up to 1, at least one word per shingle and two orders."
        )
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(10_000)
    ids_are_keys = (
        docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty()
    )
    texts = docs.select(
        _node_id(ids_are_keys).alias("node"), sanitised_text().alias("text")
    )

    with ScratchStore(spark) as scratch, freeing_shuffles(spark):
        if not ids_are_keys:
            texts = scratch.stage(texts.distinct())
        stats = scratch.stage(collect_shingle_stats(texts, shingle_words))
        doc_sets = stats.select(F.inline("sets"))
        groups = doc_sets.filter("size > 0").groupBy("fingerprint", "size")
        groups = scratch.stage(
            groups.agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        )
        sets = scratch.stage(
            _filter_linkable_sets(
                find_shared_tokens(texts, stats, groups, shingle_words), ratio
            )
        )
        links, components = _ComponentFinder(sets, ratio, orders, scratch).connect(
            use_pivots=not all_links
        )

        group_labels = groups.join(components, "node", "left").selectExpr(
            "fingerprint", "node AS leader", "component"
        )
        hot_fingerprints = HotKeys.of_sizes(groups, ["fingerprint"], "copies")
        members = hot_fingerprints.join(
            doc_sets.filter("size > 0"), group_labels, "node"
        )
        members = members.unionByName(
            doc_sets.filter("size = 0"), allowMissingColumns=True
        ).selectExpr(
            "node",
            "size AS n_shingles",
            "coalesce(leader, node) AS representative",
            "coalesce(component, leader, node) AS component",
        )
        return JaccardJoinResult(
            stage(_with_doc_ids(members, docs, ids_are_keys)),
            stage(links),
            ids_are_keys,
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component.

    Rows with the same id and text are deduplicated. All columns are preserved regardless of name.
    """
    result = jaccard_join(docs, threshold, shingle_words)
    duplicates = result.members.filter("NOT is_first").select("node")
    rows = wrap_rows_in_struct(docs, node=_node_id(result.ids_are_keys))
    if not result.ids_are_keys:
        rows = rows.groupBy("node").agg(F.min_by("row", F.to_json("row")).alias("row"))
        duplicates = duplicates.distinct()
    return join_lookup(rows, duplicates, ["node"], "node", "left_anti").select("row.*")


def _node_id(ids_are_keys: bool) -> Column:
    return (
        F.col("doc_id").cast("long")
        if ids_are_keys
        else F.xxhash64("doc_id", text_or_empty())
    )


def _with_doc_ids(members: DataFrame, docs: DataFrame, ids_are_keys: bool) -> DataFrame:
    if ids_are_keys:
        first_doc = F.struct(
            F.col("component").alias("doc_id"), F.col("component").alias("node")
        )
        with_ids = members.withColumns({"doc_id": F.col("node"), "first": first_doc})
    else:
        salt_col = F.spark_partition_id()
        id_mapping = stage(docs.select("doc_id", _node_id(ids_are_keys).alias("node")))
        with_ids = stage(join_salted(id_mapping, members, ["node"], salt_col))
        first_docs = with_ids.groupBy("component").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "node")).alias("first")
        )
        with_ids = join_salted(with_ids, first_docs, ["component"], salt_col)
    derived_cols = ("first.doc_id AS component_id", "node = first.node AS is_first")
    return with_ids.selectExpr(
        "doc_id", "node", "n_shingles", "representative", *derived_cols
    )


def _filter_linkable_sets(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep the representatives with enough shared shingles to link, as `node`, `size`, sorted `tokens` and `prefix`.

    Every ordering puts a document's unshared shingles first, so `prefix` is the prefix length remaining after them.
    """
    min_overlap = F.expr(
        f"({ratio.numerator} * size + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    linkable = sets.withColumn(
        "prefix", (F.size("tokens") - min_overlap + 1).cast("int")
    ).filter("prefix > 0")
    return linkable.withColumn("tokens", F.sort_array("tokens"))


@dataclass(frozen=True)
class _ComponentFinder:
    """Finds connected components of similar sets. A *posting* is a set's inverted index entry for one prefix token."""

    sets: DataFrame
    ratio: Fraction
    orders: int
    scratch: ScratchStore

    def connect(self, use_pivots: bool) -> tuple[DataFrame, DataFrame]:
        """Return the verified links and each linked `node` with its `component`. Without pivots, no link is skipped."""
        postings, n_postings, n_pairs = self._unsettled(self._postings())
        links = []
        pair_budget = n_postings
        prev_n_pairs = float("inf")
        while use_pivots and pair_budget < n_pairs < _REPIVOT_THRESHOLD * prev_n_pairs:
            links.append(self._verified(self._pivot_pairs(postings)))
            labels = connected_components(union_all(links).select("a", "b"))
            # Each pivot has now been compared with the rest of its posting list, so remove it from that list.
            non_pivots = (
                postings.filter("posting.node <> pivot.node")
                .select("token", "posting.*")
                .drop("component")
            )
            relabelled = non_pivots.join(labels, "node", "left").withColumn(
                "component", F.coalesce("component", "node")
            )
            prev_n_pairs = n_pairs
            postings, n_postings, n_pairs = self._unsettled(relabelled)
        if n_postings or not links:
            links.append(self._verified(self._remaining_pairs(postings)))
        return union_all(links), connected_components(union_all(links).select("a", "b"))

    def _postings(self) -> DataFrame:
        """Build the postings. `reach` is the maximum size of a matching set if this is the first common token."""
        num = self.ratio.numerator
        denom = self.ratio.denominator
        with_previous = "arrays_zip(slice(tokens, 1, prefix), array_prepend(slice(tokens, 1, prefix - 1), NULL))"
        entries = self.sets.selectExpr(
            "node",
            "size",
            "size(tokens) AS shared",
            f"posexplode({with_previous}) AS (position, entry)",
        )
        return entries.selectExpr(
            "entry.`0` AS token",
            "node",
            "size",
            f"({num + denom}L * (shared - position) - {num} * size) DIV {num} AS reach",
            "entry.`1` AS previous",
            "node AS component",
        )

    def _unsettled(self, entries: DataFrame) -> tuple[DataFrame, int, int]:
        """Return the postings that may still link two components, their count, and an upper bound on their pairs.

        Each row includes its posting list's `pivot` (the set with the highest reach-to-size ratio) and the list's
        `largest` component.
        """
        posting = F.struct("node", "size", "reach", "previous", "component")
        entries = self.scratch.stage(entries.select("token", posting.alias("posting")))
        component_stats = entries.groupBy("token", "posting.component").agg(
            F.expr("count(*) AS members"),
            F.expr("min(posting.size) AS least_size"),
            F.expr("max(posting.reach) AS most_reach"),
            F.expr(
                "min(struct(-posting.reach / posting.size AS need, posting)) AS best"
            ),
        )
        token_stats = component_stats.groupBy("token").agg(
            F.expr("sum(members) AS members"),
            F.expr("sum(members) - max(members) AS outsiders"),
            F.expr("max(struct(members, component)).component AS largest"),
            F.expr("min(least_size) AS least_size"),
            F.expr("max(most_reach) AS most_reach"),
            F.expr("min(best).posting AS pivot"),
        )
        token_stats = self.scratch.stage(token_stats.filter("outsiders > 0"))
        with_stats = HotKeys.of_sizes(token_stats, ["token"], "members").join(
            entries, token_stats, "posting.node"
        )
        size_filtered = with_stats.filter(
            "posting.reach >= least_size AND posting.size <= most_reach"
        )
        postings = self.scratch.stage(
            size_filtered.select("token", "posting", "pivot", "largest", "outsiders")
        )
        n_postings, n_pairs = postings.agg(
            F.count("*"), F.coalesce(F.sum("outsiders"), F.lit(0))
        ).first()
        log.info(
            "%d postings may still link components, in at most %d pairs",
            n_postings,
            n_pairs,
        )
        return postings, n_postings, n_pairs

    def _pivot_pairs(self, postings: DataFrame) -> DataFrame:
        return _filter_candidate_pairs(postings.withColumnRenamed("pivot", "other"))

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Return the remaining candidate pairs across components.

        Every such pair has a set outside the posting list's largest component, so that component is never self-joined.
        """
        hot_tokens = HotKeys.of(postings, ["token"], _HEAVY_ROW_THRESHOLD)
        entries = postings.select("token", "posting", "largest", "posting.node")
        nodes = self.scratch.stage(entries.select("node").distinct())
        candidate_sets = join_lookup(self.sets, nodes, ["node"], "node", "left_semi")
        with_signatures = self.scratch.stage(
            entries.join(_compute_parity_signatures(candidate_sets), "node").drop(
                "node"
            )
        )
        outside_largest = with_signatures.filter(
            "posting.component <> largest"
        ).selectExpr(
            "token",
            "posting AS other",
            "parities AS theirs",
            "unshared AS their_unshared",
        )
        pairs = hot_tokens.join(with_signatures, outside_largest, "posting.node")
        deduped = pairs.filter(
            "posting.component = largest OR posting.node < other.node"
        )
        # Skip pairs that also share the previous token, since that token's posting list already covers them.
        deduped = deduped.filter("(posting.previous = other.previous) IS NOT TRUE")

        # Bitmap filter: each differing parity bit implies a token that is in only one of the two sets.
        hamming_expr = " + ".join(
            f"bit_count(parities[{word}] ^ theirs[{word}])"
            for word in range(_PARITY_WORDS)
        )
        num = self.ratio.numerator
        denom = self.ratio.denominator
        max_diff_expr = (
            f"{denom - num}L * (posting.size + other.size) DIV {denom + num}"
        )
        return _filter_candidate_pairs(
            deduped.filter(
                f"unshared + their_unshared + {hamming_expr} <= {max_diff_expr}"
            )
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass the prefix filter under every additional ordering and meet the threshold."""
        candidates = self.scratch.stage(candidates)
        hot_a, hot_b = (
            HotKeys.of(candidates, [side], _HEAVY_ROW_THRESHOLD) for side in "ab"
        )
        nodes = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        prefixes = (_prefix_for_seed(seed) for seed in range(1, self.orders))
        sets = join_lookup(
            self.sets, self.scratch.stage(nodes), ["node"], "node", "left_semi"
        )
        sets = self.scratch.stage(sets.withColumn("prefixes", F.array(*prefixes)))

        def join_both_sides(pairs: DataFrame, value: Column) -> DataFrame:
            with_a = hot_a.join(
                pairs, sets.select(F.col("node").alias("a"), value.alias("of_a")), "b"
            )
            return hot_b.join(
                with_a, sets.select(F.col("node").alias("b"), value.alias("of_b")), "a"
            )

        all_prefixes_overlap = F.array_min(F.zip_with("of_a", "of_b", F.arrays_overlap))
        filtered = (
            join_both_sides(candidates, F.col("prefixes"))
            .filter(all_prefixes_overlap)
            .select("a", "b")
        )
        # `explode` stops Catalyst from recomputing the intersection everywhere `overlap` is referenced.
        with_overlap = join_both_sides(filtered, F.struct("size", "tokens")).selectExpr(
            "a",
            "b",
            "of_a.size + of_b.size AS sizes",
            "explode(array(CAST(size(array_intersect(of_a.tokens, of_b.tokens)) AS long))) AS overlap",
        )
        similar = with_overlap.filter(
            f"{self.ratio.denominator} * overlap >= {self.ratio.numerator} * (sizes - overlap)"
        )
        return self.scratch.stage(
            similar.selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")
        )


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    can_link = "posting.component <> other.component AND posting.size <= other.reach AND other.size <= posting.reach"
    pair_cols = (
        "least(posting.node, other.node) AS a",
        "greatest(posting.node, other.node) AS b",
    )
    return pairs.filter(can_link).selectExpr(*pair_cols).distinct()


def _compute_parity_signatures(sets: DataFrame) -> DataFrame:
    """Return each `node` with its `unshared` shingle count and a bitmap of its token count parity per hash bucket."""

    def compute_parities(batches):
        for batch in batches:
            tokens = pc.list_flatten(batch["tokens"]).to_numpy()
            row_idx = pc.list_parent_indices(batch["tokens"]).to_numpy()
            bitmaps = np.zeros(len(batch) * _PARITY_WORDS, np.int64)
            np.bitwise_xor.at(
                bitmaps,
                row_idx * _PARITY_WORDS + (tokens >> 6) % _PARITY_WORDS,
                1 << (tokens & 63),
            )
            yield batch["node"], batch["unshared"], to_list_array(
                bitmaps, _PARITY_WORDS * np.arange(len(batch) + 1)
            )

    with_unshared = sets.selectExpr("node", "size - size(tokens) AS unshared", "tokens")
    return map_batches(
        with_unshared,
        compute_parities,
        "node long, unshared long, parities array<long>",
    )


def _prefix_for_seed(seed: int) -> Column:
    """Return a set's prefix with its tokens ordered by their hash under `seed`."""
    hashes = F.transform("tokens", lambda token: F.xxhash64(F.lit(seed), token))
    return F.slice(F.sort_array(hashes), 1, F.col("prefix"))
