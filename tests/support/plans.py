"""Helpers for inspecting a job's query plans and execution metrics."""

import io
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

_UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a sort or window in a single task": r"Sort \[.*\n.*Exchange SinglePartition",
}


def plan_of(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain()
    return buffer.getvalue()


def find_unscalable_operators(frame: DataFrame) -> list[str]:
    plan = plan_of(frame)
    return [
        name
        for name, pattern in _UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ]


def count_scanned_rows(frame: DataFrame, table: str) -> int:
    """Execute the DataFrame and return the row count of its largest scan of `table`. AQE must be disabled."""
    fresh_df = frame.select("*")
    fresh_df.collect()
    leaves = fresh_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan parquet" in leaf.nodeName()
    )
    table_scans = (scan for scan in scans if table in scan.relation().inputFiles()[0])
    return max(scan.metrics().apply("numOutputRows").value() for scan in table_scans)


def rows_shuffled(frame: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written. AQE must be disabled."""
    stack = [frame.select("*")._jdf.queryExecution().executedPlan()]
    total = 0
    stack[0].execute().count()
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += map(node.children().apply, range(node.children().size()))
    return total


@contextmanager
def intermediate_frames(
    frame_type: type[DataFrame], seen: list[DataFrame]
) -> Iterator[None]:
    """Append every DataFrame checkpointed or written within the context to `seen`.

    These operations truncate lineage, so the upstream steps do not appear in the final result's plan.
    """
    checkpoint = frame_type.checkpoint
    write = frame_type.write.fget

    def record_calls(method):
        def wrapper(frame):
            seen.append(frame)
            return method(frame)

        return wrapper

    with patch.multiple(
        frame_type,
        checkpoint=record_calls(checkpoint),
        write=property(record_calls(write)),
    ):
        yield


@contextmanager
def counting_scans(spark: SparkSession) -> Iterator[Counter[str]]:
    """Count scans per table across writes, checkpoints and collects. The yielded counter is populated on exit."""
    frame_type = type(spark.range(0))
    captured_dfs = []
    scan_counts = Counter()
    collect = frame_type.collect

    def record_and_collect(frame):
        captured_dfs.append(frame)
        return collect(frame)

    with intermediate_frames(frame_type, captured_dfs), patch.object(
        frame_type, "collect", record_and_collect
    ):
        yield scan_counts
    for frame in captured_dfs:
        leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                scan_counts.update(
                    re.findall(
                        r"/(\w+)(?:\.parquet$|/\d{8}-)", leaf.relation().inputFiles()[0]
                    )
                )
