"""Test WARC reading, writing and fixity audits. All file corruption is simulated."""

import gzip
import hashlib
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import to_web_pages, documents, edge_case_rows, random_text
from tests.support.compare import values
from tieout.llm.fixity import LEVELS, MerkleTree, audit, find_lost_records
from tieout.llm.warc import read_records, scan_records, write_warc

CAPTURED_AT = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)


def build_merkle_tree(spark, archive: Path, tmp_path: Path) -> MerkleTree:
    return MerkleTree.build(
        spark, str(archive), str(tmp_path / f"tree of {archive.name}")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archives") / "the original"
    pages_df = to_web_pages(
        documents(
            spark, ((doc_id, random_text(1_500, doc_id)) for doc_id in range(450))
        )
    )
    write_warc(pages_df, str(archive_dir), CAPTURED_AT, file_bytes=400_000)
    return archive_dir


@pytest.fixture(scope="module")
def original(spark, archive) -> MerkleTree:
    return build_merkle_tree(spark, archive, archive.parent)


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=30), min_size=1, max_size=5), st.booleans(), st.data()
)
def test_corrupt_record_leaves_other_records_readable(bodies, compressed, data):
    uncompressed = [
        b"WARC/1.0\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
        for body in bodies
    ]
    blobs = (
        [gzip.compress(record, mtime=0) for record in uncompressed]
        if compressed
        else uncompressed
    )
    corrupt_index = data.draw(st.integers(0, len(blobs) - 1))
    blobs[corrupt_index] = b"?" + blobs[corrupt_index][1:]
    records = list(read_records(pa.BufferReader(b"".join(blobs)), compressed))
    expected = [
        (len(blob), hashlib.sha256(blob).hexdigest(), i != corrupt_index)
        for i, blob in enumerate(blobs)
    ]
    assert [
        (record.length, record.digest, record.readable) for record in records
    ] == expected


def test_edge_case_pages_round_trip(spark, odd_docs, tmp_path):
    write_warc(to_web_pages(odd_docs), str(tmp_path / "odd"), CAPTURED_AT)
    actual = []
    for record in (
        scan_records(spark, str(tmp_path / "odd")).orderBy("file", "offset").collect()
    ):
        gzip_member = (tmp_path / "odd" / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        assert b"WARC-Date: 2026-01-02T03:04:05Z" in header and header.endswith(
            b"Length: %d" % (len(body) - 4)
        )
        actual.append((record.target_uri, body[:-4].decode(), record.record_id))
    urls = [
        "about:blank" if row[0] is None else f"https://example.org/{row[0]}"
        for row in edge_case_rows()
    ]
    assert [page[:2] for page in actual] == [
        (url, row[1] or "") for url, row in zip(urls, edge_case_rows(), strict=True)
    ]
    assert len({page[2] for page in actual}) == len(actual)
    with pytest.raises(FileExistsError):
        write_warc(to_web_pages(odd_docs), str(tmp_path / "odd"), CAPTURED_AT)


def test_audit_short_circuits_when_roots_match(
    spark, archive, original, tmp_path, steps
):
    replica = build_merkle_tree(
        spark, shutil.copytree(archive, tmp_path / "copy"), tmp_path
    )
    steps.clear()
    assert (
        original.root() == replica.root() and audit(original, replica).collect() == []
    )
    assert steps == []


def test_audit_locates_bit_flip_by_traversing_one_branch(
    spark, archive, original, tmp_path, steps
):
    replica_dir = shutil.copytree(archive, tmp_path / "copy")
    record = original.nodes("record").filter("position > 300000").first()
    content = bytearray((replica_dir / record.file).read_bytes())
    content[record.position + record.length // 2] ^= 1
    (replica_dir / record.file).write_bytes(content)
    replica = build_merkle_tree(spark, replica_dir, tmp_path)
    steps.clear()

    findings = values(
        audit(original, replica),
        "file",
        "offset",
        "finding",
        "target_uri",
        "replica_readable",
    )
    assert findings == [
        (record.file, record.position, "changed", record.target_uri, False)
    ]
    assert [mismatched_df.count() for mismatched_df in steps] == [1] * (len(LEVELS) - 2)


def test_audit_matches_full_diff_for_moved_truncated_and_shifted_files(
    spark, archive, original, tmp_path, no_broadcasts
):
    replica_dir = shutil.copytree(archive, tmp_path / "copy")
    moved_file, truncated_file, shifted_file, *_ = sorted(replica_dir.iterdir())
    (replica_dir / "more").mkdir()
    moved_file.rename(replica_dir / "more" / "moved.warc.gz")
    truncated_file.write_bytes(truncated_file.read_bytes()[:-10_000])
    shifted_file.write_bytes(b"\0" + shifted_file.read_bytes())

    def read_digests(path: Path) -> dict:
        return {
            (record.file, record.offset): record.digest
            for record in scan_records(spark, str(path)).collect()
        }

    before = read_digests(archive)
    after = read_digests(replica_dir)
    expected = dict.fromkeys(before.keys() - after, "missing") | dict.fromkeys(
        after.keys() - before, "extra"
    )
    expected |= {
        location: "changed"
        for location in before.keys() & after
        if before[location] != after[location]
    }
    findings = values(
        audit(original, build_merkle_tree(spark, replica_dir, tmp_path)),
        "file",
        "offset",
        "finding",
    )
    assert {(file, offset): finding for file, offset, finding in findings} == expected
    assert set(expected.values()) == {"missing", "extra", "changed"}


def test_lost_records_exclude_records_shifted_by_deleted_bytes(
    spark, archive, original, tmp_path
):
    replica_dir = shutil.copytree(archive, tmp_path / "copy")
    record = (
        original.nodes("record")
        .filter("position > 0")
        .orderBy("file", "position")
        .first()
    )
    content = bytearray((replica_dir / record.file).read_bytes())
    del content[record.position + 100 : record.position + 107]
    (replica_dir / record.file).write_bytes(content)

    findings_df = audit(original, build_merkle_tree(spark, replica_dir, tmp_path))
    assert findings_df.count() > 10
    lost_records = values(
        find_lost_records(findings_df),
        "file",
        "offset",
        "length",
        "record_id",
        "copies",
    )
    assert lost_records == [
        (record.file, record.position, record.length, record.record_id, 1)
    ]
    assert find_lost_records(audit(original, original)).collect() == []


def test_empty_archive_has_no_root(spark, no_docs, original, tmp_path):
    write_warc(to_web_pages(no_docs), str(tmp_path / "empty"), CAPTURED_AT)
    empty_tree = build_merkle_tree(spark, tmp_path / "empty", tmp_path)
    assert empty_tree.root() is None and audit(empty_tree, empty_tree).collect() == []
    assert values(audit(original, empty_tree), "finding") == ["missing"] * 450
