"""Looking at folders on whichever file system Spark reads: local, HDFS or an object store."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a glob pattern."""
    return [entry.getPath().toString() for entry in _glob_statuses(spark, pattern)]


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_glob_statuses(spark, path))


def is_folder(spark: SparkSession, path: str) -> bool:
    return any(entry.isDirectory() for entry in _glob_statuses(spark, path))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files under a folder."""
    system, location = get_file_system(spark, path)
    return system.getContentSummary(location).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """When a file was last written. Object stores keep no such time for a folder, so none is given for one."""
    system, location = get_file_system(spark, path)
    status = system.getFileStatus(location)
    return status.getModificationTime() if status.isFile() else None


def read_text(spark: SparkSession, path: str) -> str:
    system, location = get_file_system(spark, path)
    with closing(system.open(location)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Make a small file that does not exist yet."""
    system, location = get_file_system(spark, path)
    with closing(system.create(location, False)) as stream:
        stream.write(bytearray(text.encode()))


def get_file_signatures(rows: DataFrame, paths: Iterable[str]) -> list:
    """For rows read from the paths, what tells one state of their files from another: names, sizes and times."""
    spark = rows.sparkSession
    return [
        *sorted(rows.inputFiles()),
        *(
            (get_total_bytes(spark, path), get_modification_time(spark, path))
            for path in paths
        ),
    ]


def compute_fingerprint(marks: list) -> str:
    """A short text that changes when any of the marks does."""
    return hashlib.sha256(repr(marks).encode()).hexdigest()[:16]


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """The path as an absolute URI, which means the same on every machine."""
    system, location = get_file_system(spark, path)
    return system.makeQualified(location).toUri().toASCIIString()


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Hadoop's file system for a path, and the path in the form that it takes."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        location,
    )


def _glob_statuses(spark: SparkSession, pattern: str) -> list:
    system, location = get_file_system(spark, pattern)
    return list(system.globStatus(location) or ())
