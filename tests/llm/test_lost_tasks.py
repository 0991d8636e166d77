"""Test that tasks that crash and are retried produce the same results as a run without failures."""

import os
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

import pytest
from pyspark import TaskContext

from tests.llm.corpora import to_web_pages, documents, random_text
from tests.support.compare import values
from tieout.llm import collection_bwt, token_files, warc
from tieout.llm.suffix_dedup import with_repeats_removed
from tieout.llm.tokenizing import resolve_tokenizer_path

CAPTURED_AT = datetime(2026, 1, 2, tzinfo=UTC)


@pytest.fixture
def docs(spark):
    return documents(
        spark, ((doc_id, random_text(100, doc_id)) for doc_id in range(80))
    )


@pytest.fixture
def kill_tasks_in(spark, monkeypatch) -> Callable[[ModuleType, str, int], None]:
    """Return a helper that patches a function to kill the Python worker, without cleanup, on its n-th call.

    Only the first attempt of each task is killed.
    """
    if "," not in spark.sparkContext.master:
        pytest.skip("This session does not run a failed task again.")

    def inject_crash(module: ModuleType, fn_name: str, crash_on_call: int) -> None:
        original_fn = getattr(module, fn_name)
        call_counts = Counter()

        def crashing_wrapper(*args):
            task_context = TaskContext.get()
            call_counts[task_context.taskAttemptId()] += 1
            if (
                task_context.attemptNumber() == 0
                and call_counts[task_context.taskAttemptId()] == crash_on_call
            ):
                os._exit(1)
            return original_fn(*args)

        monkeypatch.setattr(module, fn_name, crashing_wrapper)

    return inject_crash


def test_partially_written_token_files_are_ignored(
    spark, docs, kill_tasks_in, tmp_path
):
    def round_trip(output_dir: Path) -> list[tuple]:
        token_files.write_tokens(
            docs,
            str(output_dir),
            resolve_tokenizer_path("word_bpe_49k.json"),
            2,
            block_ids=200,
        )
        return sorted(
            values(
                token_files.read_tokens(spark, str(output_dir)),
                "doc_id",
                "start",
                "ids",
            )
        )

    baseline = round_trip(tmp_path / "calm")
    kill_tasks_in(token_files, "encode_chunk", 3)
    assert round_trip(tmp_path / "disturbed") == baseline
    baseline_file_count, retry_file_count = (
        len(list(tmp_path.glob(f"{run}/data/*"))) for run in ("calm", "disturbed")
    )
    assert retry_file_count == 2 * baseline_file_count


def test_partially_built_suffix_index_is_ignored(spark, kill_tasks_in, tmp_path):
    passage = random_text(60, "shared")
    docs = documents(
        spark,
        (
            (i, f"{random_text(20, i)} {passage} {random_text(20, -i)}")
            for i in range(1, 30)
        ),
    )

    def get_removed_spans(work_dir: Path) -> list[tuple]:
        return sorted(
            values(
                with_repeats_removed(docs, work_folder=str(work_dir)),
                "doc_id",
                "removed",
            )
        )

    baseline = get_removed_spans(tmp_path / "calm")
    kill_tasks_in(collection_bwt, "_with_empty_suffixes", 50)
    assert get_removed_spans(tmp_path / "disturbed") == baseline and all(
        removed for _, removed in baseline[1:]
    )
    assert list(tmp_path.glob("disturbed/*")) and not list(tmp_path.glob("calm/*"))


def test_retried_warc_write_stores_each_record_exactly_once(
    spark, docs, kill_tasks_in, tmp_path
):
    pages_df = to_web_pages(docs)

    def round_trip(output_dir: Path) -> list[tuple]:
        warc.write_warc(pages_df, str(output_dir), CAPTURED_AT, file_bytes=3_000)
        return sorted(warc.scan_records(spark, str(output_dir)).collect())

    baseline = round_trip(tmp_path / "calm")
    kill_tasks_in(warc, "_resource", 10)
    assert round_trip(tmp_path / "disturbed") == baseline and len(baseline) == 80
    assert list(tmp_path.glob("disturbed/.*"))


def test_retried_warc_write_tolerates_different_row_order(spark, kill_tasks_in, target):
    # In this order the pages fill two files and start a third. Reversed, they fill two files with different contents.
    rows = [
        (doc_id, random_text(size, doc_id))
        for doc_id, size in enumerate((3_000, 3_000, 5, 5, 5))
    ]
    pages_df = to_web_pages(documents(spark, rows))

    def reverse_on_retry(batches):
        for batch in batches:
            yield batch[::-1] if TaskContext.get().attemptNumber() else batch

    kill_tasks_in(warc, "_resource", 5)
    nondeterministic_df = pages_df.coalesce(1).mapInArrow(
        reverse_on_retry, pages_df.schema
    )
    warc.write_warc(nondeterministic_df, target, CAPTURED_AT, file_bytes=2_000)
    assert sorted(values(warc.scan_records(spark, target), "target_uri")) == values(
        pages_df, "url"
    )


def test_failed_warc_write_exposes_no_partial_output(spark, docs, monkeypatch, target):
    original_resource = warc._resource

    def fail_on_late_record(location, *args):
        if location.endswith("/70"):
            raise RuntimeError("stopped on purpose")
        return original_resource(location, *args)

    monkeypatch.setattr(warc, "_resource", fail_on_late_record)
    with pytest.raises(Exception, match="stopped on purpose"):
        warc.write_warc(
            to_web_pages(docs).coalesce(1), target, CAPTURED_AT, file_bytes=3_000
        )
    assert (
        list(Path(target).glob(".*"))
        and warc.scan_records(spark, target).collect() == []
    )
