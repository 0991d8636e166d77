"""The target folder of a job.

Every write goes to a new folder, `<target>/<table>/<number>-<kind>-<token>`, and counts only once Spark has put
its `_SUCCESS` marker there. A write of the kind `add` adds rows, `all` supersedes all earlier writes,
`since<number>` those from that number on, and `patch` the single files that it lists. So a stopped job leaves the old
table or the new one, a job may replace a table that it is reading, and nothing is ever deleted. One job at a time may
write to a table.

Writes that belong together name their group in their token, and count only once `_published` has a file of that name.

A write may carry a label at the end of its folder's name. That records, in the same step as the rows, what they
came from, so that a repeated job can tell whether its work is already done.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache, partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.session import run_concurrently
from tieout.sources.buckets import bucket_label, save_buckets
from tieout.sources.files import glob_paths, read_text, write_text
from tieout.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_ALL = "all"
_ADD = "add"
_SINCE = "since"
_PATCH = "patch"
_COMMITTED_WRITES_GLOB = f"[0-9]*-{{{_ALL},{_ADD},{_SINCE}*,{_PATCH}}}-*/_SUCCESS"
_SUPERSEDED = "_SUPERSEDED"


class _Commit(NamedTuple):
    number: int
    kind: str
    path: str
    label: str


def source_file_column() -> Column:
    """In a scan of a stored table, each row's file as `Store.patch` takes it."""
    return F.substring_index("_metadata.file_path", "/", -2)


def is_patch(path: str) -> bool:
    """Whether one of a table's paths is the folder of a write that changed earlier rows."""
    return path.rpartition("/")[2].split("-")[1:2] == [_PATCH]


class Store:
    """Named tables under one folder. Without a folder, a new one in the shared checkpoint folder is used."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark)).rstrip("/")
        self._group = ""

    @contextmanager
    def together(self) -> Iterator[Store]:
        """A view of this store whose writes only it can see, until the block ends without an error. Then all count."""
        if self._group:
            yield self
            return
        pending = Store(self.spark, self.folder)
        pending._group = uuid4().hex[:12]
        yield pending
        write_text(self.spark, f"{self.folder}/_published/{pending._group}")

    def revision(self) -> int:
        """How many groups of writes have been published."""
        return len(self._published_groups())

    def names(self) -> list[str]:
        markers = glob_paths(self.spark, f"{self.folder}/*/{_COMMITTED_WRITES_GLOB}")
        return sorted(filter(self.has, {marker.split("/")[-3] for marker in markers}))

    def has(self, name: str) -> bool:
        return bool(self._writes(name))

    def paths(self, name: str) -> list[str]:
        """What makes up the table now, oldest first: folders, and of a patched one the files that remain."""
        current = self._current(name)
        lists = (
            read_text(self.spark, f"{write.path}/{_SUPERSEDED}")
            for write in current
            if write.kind == _PATCH
        )
        superseded = {
            tuple(file.split("/")) for listed in lists for file in listed.splitlines()
        }
        patched = {folder for folder, _ in superseded}
        paths = []
        for write in current:
            if write.path.rpartition("/")[2] in patched:
                files = glob_paths(self.spark, f"{write.path}/part-*")
                paths += sorted(
                    path
                    for path in files
                    if tuple(path.split("/")[-2:]) not in superseded
                )
            else:
                paths.append(write.path)
        return paths

    def origin(self, name: str) -> str:
        """The folder with which the table began. It stays the same until the table is replaced whole."""
        return self._current(name)[0].path

    def labels(self, name: str) -> list[str]:
        """The label of each complete write, superseded or not, oldest first. It is empty where none was given."""
        return [write.label for write in self._writes(name)]

    def read_labelled(self, name: str, label: str) -> DataFrame:
        """The rows of the latest write with the label, even if it has been superseded."""
        return self.spark.read.parquet(
            max(write for write in self._writes(name) if write.label == label).path
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        paths = self.paths(name)
        if not paths:
            raise FileNotFoundError(
                f"{self.folder} holds no complete table named {name}."
            )
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        return (
            self.read(name, schema)
            if self.has(name)
            else self.spark.createDataFrame([], schema).filter("false")
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        number: int | None = None,
        label: str = "",
    ) -> DataFrame:
        """Make the rows the whole table and return it as read back. `number` is as for `append`."""
        self._save(
            name,
            _ALL,
            rows.write.format("parquet").partitionBy(*partition_by),
            number,
            label,
        )
        stored = self.read(name, rows.schema)
        return stored.select(*rows.columns) if partition_by else stored

    def replace_in_buckets(
        self, name: str, rows: DataFrame, key: str, buckets: int
    ) -> None:
        """Make the rows the whole table, as one sorted file per bucket of its declared key."""
        writer = (
            rows.repartition(buckets, key)
            .write.format("parquet")
            .bucketBy(buckets, key)
            .sortBy(key)
        )
        self._save(
            name,
            _ALL,
            writer,
            None,
            bucket_label(buckets),
            partial(save_buckets, self.spark),
        )

    def replace_each(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables at the same time and return them as read back."""
        writes = {
            name: partial(self.replace, name, rows) for name, rows in outputs.items()
        }
        return run_concurrently(self.spark, writes)

    def append(
        self, name: str, rows: DataFrame, number: int | None = None, label: str = ""
    ) -> DataFrame:
        """Add rows and return the whole table. A `number` that is already complete is not written again."""
        self._save(name, _ADD, rows.write.format("parquet"), number, label)
        return self.read(name, rows.schema)

    def compact(
        self,
        name: str,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        since: int,
        number: int,
    ) -> None:
        """As `append`, but merge the rows with the writes numbered from `since` into one that supersedes those."""
        if earlier := [
            write.path
            for write in self._current(name)
            if since <= write.number < number
        ]:
            rows = (
                self.spark.read.schema(rows.schema).parquet(*earlier).unionByName(rows)
            )
        self._save(
            name, f"{_SINCE}{since}", merge(rows).write.format("parquet"), number
        )

    def patch(
        self, name: str, files: Sequence[str], rows: DataFrame, label: str = ""
    ) -> None:
        """Put the rows in place of some of the table's files, which are named as by `file_of_row`."""
        with self.together() as pending:
            pending._save(
                name,
                _PATCH if files else _ADD,
                rows.write.format("parquet"),
                None,
                label,
            )
            if files:
                write_text(
                    self.spark,
                    f"{pending._writes(name)[-1].path}/{_SUPERSEDED}",
                    "\n".join(files),
                )

    def read_files(
        self, name: str, files: Sequence[str], schema: StructType
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}/{file}" for file in files)
        )

    def append_new(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Add the rows whose key the table lacks and return the whole table."""
        if self.has(name):
            rows = rows.join(self.read(name, rows.schema), key, "left_anti").select(
                *rows.columns
            )
        return self.append(name, rows)

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table, built and written first unless an earlier attempt got that far."""
        return self.read(name) if self.has(name) else self.replace(name, build())

    def publish(self, name: str, writer: DataFrameWriter) -> str:
        """Replace an output in the writer's own format, such as CSV, and return its folder."""
        self._save(name, _ALL, writer, None)
        return self.paths(name)[0]

    def _save(
        self,
        name: str,
        kind: str,
        writer: DataFrameWriter,
        number: int | None,
        label: str = "",
        save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.save,
    ) -> None:
        complete = [write.number for write in self._writes(name)]
        if number in complete:
            return
        if number is None:
            number = max(complete, default=0) + 1
        token = f"{uuid4().hex[:8]}{self._group and f'.{self._group}'}"
        path = (
            f"{self.folder}/{name}/{number:08d}-{kind}-{token}{label and f'-{label}'}"
        )
        save(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"),
            path,
        )
        log.info("Wrote %s", path)

    def _current(self, name: str) -> list[_Commit]:
        current = []
        for write in self._writes(name):
            if write.kind not in (_ADD, _PATCH):
                since = (
                    0 if write.kind == _ALL else int(write.kind.removeprefix(_SINCE))
                )
                current = [earlier for earlier in current if earlier.number < since]
            current.append(write)
        return current

    def _writes(self, name: str) -> list[_Commit]:
        writes = []
        published = cache(self._published_groups)
        for marker in glob_paths(
            self.spark, f"{self.folder}/{name}/{_COMMITTED_WRITES_GLOB}"
        ):
            path = marker.rpartition("/")[0]
            number, kind, token, *label = path.rpartition("/")[2].split("-")
            group = token.partition(".")[2]
            if group in ("", self._group) or group in published():
                writes.append(_Commit(int(number), kind, path, "-".join(label)))
        return sorted(writes)

    def _published_groups(self) -> set[str]:
        return {
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, f"{self.folder}/_published/*")
        }
