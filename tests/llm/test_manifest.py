"""Compare block-based Merkle manifests with reference trees built level by level. Corrupted rows are synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, values
from tests.support.stops import stopped_after_writing
from tieout.llm.manifest import Manifest, compute_root_from_proof
from tieout.llm.van_emde_boas import NO_SIBLING, Block, get_node_address

FIELDS = ("doc_id", "text", "lang", "source")


def proof_node_positions(
    levels: int, depth: int = 0, index: int = 0
) -> list[tuple[int, int]]:
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    subtrees = (
        proof_node_positions(
            levels - top_levels, depth + top_levels, (index << top_levels) + offset
        )
        for offset in range(1 << top_levels)
    )
    return sum(subtrees, proof_node_positions(top_levels, depth, index))


def assert_matches_reference_manifest(
    manifest: Manifest, docs, rows: list[tuple]
) -> None:
    root, entries = plain.build_manifest(
        (row[0], row[2], plain.leaf(*row)) for row in rows
    )
    audit_rows = values(
        manifest.audit(docs), "doc_id", "leaf", "subroot", "proof", "verified"
    )
    actual = [
        (*fields, tuple(map(tuple, proof)), verified)
        for *fields, proof, verified in audit_rows
    ]
    assert manifest.root == root
    assert_same_rows(
        actual, [(*fields, tuple(proof), True) for *fields, proof in entries]
    )


@pytest.mark.parametrize("levels", range(1, 10))
def test_node_addresses_match_recursive_layout(levels):
    assert [
        get_node_address(levels, *node) for node in proof_node_positions(levels)
    ] == list(range(2**levels - 1))


def test_van_emde_boas_layout_touches_fewer_pages_than_level_order():
    leaves, levels = np.arange(1 << 15), 16
    for page_size in (15, 64, 256):
        paths = [(depth, leaves >> levels - 1 - depth) for depth in range(levels)]
        layouts = (
            [get_node_address(levels, *node) for node in paths],
            [(1 << depth) - 1 + index for depth, index in paths],
        )
        veb_page_switches, level_order_page_switches = (
            np.count_nonzero(np.diff(np.array(layout) // page_size, axis=0))
            for layout in layouts
        )
        assert veb_page_switches < 0.5 * level_order_page_switches


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 21, 32])
def test_block_root_and_siblings_match_reference_tree(count):
    leaves = [plain.digest(str(i)) for i in range(count)]
    block = Block.read(
        Block.build(leaves, (count - 1).bit_length()).nodes.tobytes(), count
    )
    hash_by_address = {NO_SIBLING: ""} | {
        address: node.tobytes().hex() for address, node in enumerate(block.nodes)
    }
    addresses = np.dstack(block.siblings(np.arange(count)))
    proofs = [
        [(hash_by_address[left], hash_by_address[right]) for left, right in path]
        for path in addresses
    ]
    assert (hash_by_address[0], proofs) == plain.tree(leaves)


@pytest.mark.parametrize("block_height", [2, 10])
def test_manifest_is_independent_of_block_height(spark, no_broadcasts, block_height):
    group_sizes = {None: 3, "": 1, "de": 4, "en": 37, "Ａ": 16, "😀": 17, "fr": 2}
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [
        (i * 37 % 101 - 9, f"text {i}", lang, "web") for i, lang in enumerate(langs)
    ]
    docs = documents(spark, rows)
    assert_matches_reference_manifest(
        Manifest.build(docs, fields=FIELDS, block_height=block_height), docs, rows
    )


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, target):
    rows = [(doc_id, f"text {doc_id}", "en", "web") for doc_id in range(6)]
    root = Manifest.build(documents(spark, rows), target, FIELDS).root
    modified_df = documents(
        spark,
        [
            *rows[:3],
            (3, "text 3 ", "en", "web"),
            (4, "text 4", "de", "web"),
            (9, "new"),
        ],
    )
    with stopped_after_writing("blocks"):
        Manifest.build(modified_df, target, FIELDS)

    manifest = Manifest.open(spark, target)
    audit_df = manifest.audit(modified_df).orderBy("doc_id")
    expected = [(True, False)] * 3 + [(False, False)] * 2 + [(False, True)]
    assert values(audit_df.select("verified", F.isnull("folded_root"))) == expected
    assert sorted(values(manifest.unlisted(modified_df), "doc_id")) == [3, 4, 9]
    proofs_df = manifest.prove(manifest.entries.filter("doc_id = 5"))
    assert values(
        proofs_df.select(compute_root_from_proof(F.col("leaf"), F.col("proof")))
    ) == [root]


def test_prove_reads_only_blocks_on_proof_paths(spark):
    rows = [
        (doc_id, f"text {doc_id}", "en" if doc_id < 60 else "de", "web")
        for doc_id in range(63)
    ]
    manifest = Manifest.build(documents(spark, rows), fields=FIELDS, block_height=2)
    _, entries = plain.build_manifest(
        (row[0], row[2], plain.leaf(*row)) for row in rows
    )
    requested_df = manifest.entries.filter("doc_id IN (37, 61)")
    actual = {
        doc_id: list(map(tuple, proof))
        for doc_id, proof in values(manifest.prove(requested_df), "doc_id", "proof")
    }
    assert actual == {
        doc_id: list(proof) for doc_id, *_, proof in entries if doc_id in (37, 61)
    }
    assert (manifest.blocks_above(requested_df).count(), manifest.blocks.count()) == (
        5,
        22,
    )
    assert manifest.prove(requested_df.limit(0)).collect() == []


def test_incremental_update_matches_full_rebuild(spark, target):
    unchanged_rows = [
        (doc_id, f"text {doc_id}", "fr", "web") for doc_id in range(20, 25)
    ]
    rows = [*edge_case_rows(), *unchanged_rows]
    original = Manifest.build(documents(spark, rows), target, FIELDS)
    upserts = [
        (7, "moved", "it", "web"),
        (9, None, None, None),
        (None, "nameless", "en", "web"),
        rows[3],
    ]
    deletes_df = spark.createDataFrame(
        [(1,), (3,), (-8,), (99,), (None,)], "doc_id int"
    )
    updated = original.revised(
        with_conflicting_columns(documents(spark, upserts)), deletes_df, target
    )

    expected_rows = [row for row in rows if row[0] not in (1, 3, 7, -8)] + upserts
    assert_matches_reference_manifest(
        Manifest.open(spark, target), documents(spark, expected_rows), expected_rows
    )
    expected_changes = [
        (1, "REMOVED"),
        (-8, "REMOVED"),
        (7, "CHANGED"),
        (9, "ADDED"),
        (None, "ADDED"),
    ]
    assert_same_rows(updated.changes_since(original).collect(), expected_changes)
    assert updated.changes_since(updated).collect() == []
    with pytest.raises(ValueError, match="same fields"):
        updated.changes_since(replace(original, group_by="source"))


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    assert_matches_reference_manifest(
        Manifest.build(odd_docs, fields=FIELDS), odd_docs, edge_case_rows()
    )
    single_row_df = documents(spark, edge_case_rows()[:1])
    assert_matches_reference_manifest(
        Manifest.build(single_row_df, fields=FIELDS),
        single_row_df,
        edge_case_rows()[:1],
    )
    empty_manifest = Manifest.build(no_docs, fields=FIELDS)
    assert (
        empty_manifest.root is None
        and empty_manifest.audit(single_row_df).collect() == []
    )
