"""CSV as spreadsheets expect it: UTF-8, a header, doubled quotes, ISO dates and null as an empty field."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tieout.functions.csv_records import strip_to_null
from tieout.functions.text import WHITE_SPACE
from tieout.sources.files import exists
from tieout.sources.scratch import materialize

_DIALECT = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {**_DIALECT, "multiLine": "true"}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """A writer that leaves text as it is. Sorted rows give part files that are in order by name."""
    return rows.write.format("csv").options(**_WRITE_OPTIONS)


def read_in_order(
    spark: SparkSession, folder: str, columns: Sequence[str], wanted: Sequence[str] = ()
) -> DataFrame:
    """The records that `csv_writer` wrote, as unchanged text, with their `position` over all part files.

    Of the files' `columns`, only those that are `wanted` are read; by default all.
    """
    wanted = wanted or columns
    reader = spark.read.schema(", ".join(f"{name} string" for name in columns))
    records = reader.options(**READ_OPTIONS, lineSep="\n", enforceSchema="false").csv(
        folder
    )
    # One task reads a whole part file, so the file's records get consecutive ordinals.
    ordered = materialize(
        records.selectExpr(
            *wanted,
            "_metadata.file_name AS _file",
            "monotonically_increasing_id() AS _ordinal",
        )
    )
    # The writer made at most one file per partition, so there are only as many shifts.
    files = ordered.groupBy("_file").agg(F.max("_ordinal"), F.count("*")).collect()
    files.sort(key=lambda file: (len(file[0]), file[0]))
    last_positions = accumulate(size for _, _, size in files)
    shifts = {
        name: position - ordinal
        for (name, ordinal, _), position in zip(files, last_positions, strict=True)
    }
    by_file = pa.table(
        {
            "_file": pa.array(shifts.keys(), pa.string()),
            "_shift": pa.array(shifts.values(), pa.int64()),
        }
    )
    shifted = ordered.join(F.broadcast(spark.createDataFrame(by_file)), "_file")
    return shifted.selectExpr("_ordinal + _shift AS position", *wanted)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Any CSV report as text, with header names and cells stripped of white space.

    A missing or zero-byte file gives a table without columns or rows.
    """
    if not exists(spark, path):
        return spark.range(0).select()
    records = spark.read.options(**READ_OPTIONS).csv(path)
    places = {
        name.strip(WHITE_SPACE): place for place, name in enumerate(records.columns)
    }
    by_place = records.toDF(*(f"_{place}" for place in range(len(records.columns))))
    return by_place.select(
        *(strip_to_null(f"_{place}").alias(name) for name, place in places.items())
    )
