"""The input of every job: the declared tables, from folders or from DataFrames the caller already has."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import schema
from tieout.schema import Table
from tieout.session import warn_if_skew_join_disabled
from tieout.sources.buckets import parse_bucket_count, read_buckets
from tieout.sources.csv_files import READ_OPTIONS as CSV_OPTIONS
from tieout.sources.files import exists, get_file_signatures, compute_fingerprint
from tieout.sources.store import Store

FILE_FORMATS = ("parquet", "orc", "json", "csv")

# Text formats are read as text and cast afterwards, so that no amount passes through floating point.
_TEXT_OPTIONS = {"json": {"primitivesAsString": "true"}, "csv": CSV_OPTIONS}


class Tables:
    """Lazy access to the declared tables.

    A table is the DataFrame given under its name, or else comes from the first folder that holds it, either
    as `<name>.<format>` (a file or a folder of files) or as the output of an earlier job.
    """

    def __init__(
        self, spark: SparkSession, *folders: str | PathLike, **frames: DataFrame
    ):
        unknown = sorted(set(frames) - set(schema.TABLES))
        if unknown:
            raise ValueError(f"Unknown tables: {', '.join(unknown)}.")
        self.spark = spark
        self._folders = [str(folder).rstrip("/") for folder in folders]
        self._given = frames
        self._opened: dict[str, DataFrame] = {}
        self._pinned: dict[str, list[str]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = read_table(
                self.spark, schema.TABLES[name], *self.locate(name)
            )
        return self._opened[name]

    def with_defaults(self, table: Table) -> DataFrame:
        """The table with declared defaults in the columns that its source omits."""
        if table.name in self._given:
            return apply_defaults(self._given[table.name], table)
        return apply_defaults(
            _read_with_inferred_schema(self.spark, *self.locate(table.name)), table
        )

    def replacing(self, **frames: DataFrame) -> Tables:
        """These tables with some of them swapped for the given DataFrames."""
        changed = Tables(self.spark, *self._folders, **{**self._given, **frames})
        changed._opened, changed._pinned = self._opened, self._pinned
        return changed

    def reopened(self) -> Tables:
        """These tables as their files are now. Otherwise a table keeps the files that it had when first used."""
        changed = self.replacing()
        changed._opened = {}
        return changed

    def with_stored(self, store: Store, *tables: Table) -> Tables:
        """These tables, with the given ones as earlier merges have left them in the store, where any has."""
        stored = {
            table.name: paths for table in tables if (paths := store.paths(table.name))
        }
        changed = Tables(self.spark, *self._folders)
        changed._given = {
            name: rows for name, rows in self._given.items() if name not in stored
        }
        changed._opened = {
            name: rows for name, rows in self._opened.items() if name not in stored
        }
        changed._pinned = self._pinned | stored
        return changed

    def copy_to_rewrite(self, table: Table, store: Store) -> DataFrame:
        """The table as an earlier merge left it in the store, or as it is here before the first merge.

        Stored lines also keep their `feed_line_id`, without which they would be loaded again.
        """
        if not store.has(table.name):
            return self[table.name]
        feed_id = (
            f"{schema.STATEMENT_FEED.key} bigint, " if table is schema.LINES else ""
        )
        return store.read(table.name, feed_id + table.ddl)

    def has(self, name: str) -> bool:
        try:
            return self.is_given(name) or bool(self.locate(name))
        except FileNotFoundError:
            return False

    def is_given(self, name: str) -> bool:
        """Whether the table is a DataFrame of the caller's, which has no known files."""
        return name in self._given

    def locate(self, name: str) -> tuple[str, list[str]]:
        """The format of a table that is not given, and the files or folders that it consists of."""
        if name in self._pinned:
            return "parquet", self._pinned[name]
        for folder in self._folders:
            if paths := Store(self.spark, folder).paths(name):
                return "parquet", paths
            for file_format in FILE_FORMATS:
                if exists(self.spark, path := f"{folder}/{name}.{file_format}"):
                    return file_format, [path]
        raise FileNotFoundError(
            f"No table named {name} in {', '.join(self._folders) or 'the given frames'}."
        )

    def version(self, *names: str) -> str:
        """A short text that changes when any of the tables does: from their files, or a given DataFrame's rows."""
        marks = []
        for name in names:
            if self.is_given(name):
                marks.append(
                    self[name]
                    .agg(F.expr("sum(CAST(xxhash64(*) AS decimal(20)))"))
                    .first()[0]
                )
            else:
                _, paths = self.locate(name)
                marks += get_file_signatures(self[name], paths)
        return compute_fingerprint(marks)

    @property
    def currencies(self) -> DataFrame:
        return self[schema.CURRENCIES.name]

    @property
    def funds(self) -> DataFrame:
        return self[schema.FUNDS.name]

    @property
    def accounts(self) -> DataFrame:
        return self[schema.ACCOUNTS.name]

    @property
    def bookings(self) -> DataFrame:
        return self[schema.BOOKINGS.name]

    @property
    def lines(self) -> DataFrame:
        return self[schema.LINES.name]

    @property
    def runs(self) -> DataFrame:
        return self[schema.RUNS.name]

    @property
    def exception_types(self) -> DataFrame:
        return self[schema.EXCEPTION_TYPES.name]

    @property
    def results(self) -> DataFrame:
        return self[schema.RESULTS.name]

    @property
    def adjustments(self) -> DataFrame:
        return self[schema.ADJUSTMENTS.name]


Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    warn_if_skew_join_disabled(spark)
    return source if isinstance(source, Tables) else Tables(spark, source)


def read_table(
    spark: SparkSession, table: Table, file_format: str, paths: list[str]
) -> DataFrame:
    """Scan files as a declared table. Columns are found by name in every format."""
    if file_format == "csv":
        return apply_defaults(
            _read_with_inferred_schema(spark, file_format, paths), table
        )
    if len(paths) == 1 and parse_bucket_count(paths[0]):
        return read_buckets(spark, table, paths[0])
    return (
        spark.read.schema(table.ddl).option("mode", "FAILFAST").load(paths, file_format)
    )


def apply_defaults(rows: DataFrame, table: Table) -> DataFrame:
    """Give rows the declared columns and types. A default fills an omitted column, never an explicit null."""
    present = set(rows.columns)
    lacking = [
        f.name
        for f in table.fields
        if f.required and not f.default and f.name not in present
    ]
    if lacking:
        raise ValueError(
            f"The source of {table.name} lacks required columns: {', '.join(lacking)}."
        )
    values = {
        f: f.name if f.name in present else f.default or "NULL" for f in table.fields
    }
    return rows.selectExpr(
        *(f"CAST({value} AS {f.dtype}) AS {f.name}" for f, value in values.items())
    )


def _read_with_inferred_schema(
    spark: SparkSession, file_format: str, paths: list[str]
) -> DataFrame:
    return spark.read.options(**_TEXT_OPTIONS.get(file_format, {})).load(
        paths, file_format
    )
