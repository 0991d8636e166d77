"""Write WARC files, and read them as a table of records that covers every byte of each file.

Tasks stream the files through Arrow file systems (local, HDFS, S3, GCS), so files can be of any size.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, count
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.tasks import map_batches
from tieout.sources.files import get_file_system, to_absolute_uri
from tieout.sources.scratch import ScratchStore

RECORDS = "file string, offset long, length long, digest string, record_id string, target_uri string, readable boolean"

_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 31
_URI_SIGNS = "%/:?#[]@!$&'()*+,;="
_HEADER_BYTES = 1 << 16
_READ_BYTES = 1 << 14
_BUFFER_BYTES = 4 << 20
_RECORDS_PER_BATCH = 5_000


class Record(NamedTuple):
    """A WARC record, or a corrupt byte range if `readable` is false. `digest` is the SHA-256 of its stored bytes."""

    offset: int
    length: int
    digest: str
    record_id: str | None
    target_uri: str | None
    readable: bool


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> None:
    """Write pages (`url`, `html`) to a new folder as WARC 1.1 resource records, one gzip member per record.

    Each task rolls over to a new file after `file_bytes`. Files are written under hidden temporary names, and only
    those from task attempts that Spark accepted are then renamed. A retried task may receive its rows in a different
    order and split them into different files, but the archive still contains every page exactly once.

    A null body is written as empty, a missing URL as `about:blank`, and long pages are not truncated. Pages are not
    deduplicated, an empty DataFrame produces an empty folder, and extra columns are ignored.
    """
    spark = pages.sparkSession
    folder_fs, folder_path = get_file_system(spark, folder)
    if folder_fs.exists(folder_path):
        raise FileExistsError(f"{folder} exists already.")
    folder_fs.mkdirs(folder_path)
    folder_uri = to_absolute_uri(spark, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_files(batches):
        fs, path = FileSystem.from_uri(folder_uri)
        partition_id = TaskContext.get().partitionId()
        rows = (
            row
            for batch in batches
            for row in zip(batch["url"], batch["body"], strict=True)
        )
        records = (
            _resource(f"{partition_id}/{n}", url.as_py(), date, body.as_py())
            for n, (url, body) in enumerate(rows)
        )
        members = (zlib.compress(record, level, _GZIP_FORMAT) for record in records)
        for file_index, first_member in zip(count(), members):
            temp_name = f".{uuid4().hex}"
            with fs.open_output_stream(
                f"{path}/{temp_name}", buffer_size=_BUFFER_BYTES
            ) as file:
                file.write(first_member)
                while file.tell() < file_bytes and (member := next(members, None)):
                    file.write(member)
            yield [temp_name], [f"pages-{partition_id:06d}-{file_index:04d}.warc.gz"]

    def rename_files(batches):
        fs, path = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for temp_name, final_name in zip(
                batch["hidden"].to_pylist(), batch["file"].to_pylist(), strict=True
            ):
                # An earlier attempt of this task may have renamed the file already.
                if not fs.get_file_info(f"{path}/{final_name}").is_file:
                    fs.move(f"{path}/{temp_name}", f"{path}/{final_name}")
            yield [batch["file"]]

    url = F.coalesce(
        F.nullif(F.make_valid_utf8(F.col("url").cast("string")), F.lit("")),
        F.lit("about:blank"),
    )
    bodies = pages.select(
        url.alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("body"),
    )
    with ScratchStore(spark) as scratch:
        written_files = scratch.stage(
            map_batches(bodies, write_files, "hidden string, file string")
        )
        map_batches(written_files, rename_files, "file string").write.format(
            "noop"
        ).mode("append").save()


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return every `Record` in the `.warc` and `.warc.gz` files under `folder`, with `file` as a relative path."""
    folder_uri = to_absolute_uri(spark, folder)

    def scan_files(batches):
        _, root = FileSystem.from_uri(folder_uri)
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            with fs.open_input_file(path) as file:
                for records in batched(
                    read_records(file, path.endswith(".gz")), _RECORDS_PER_BATCH
                ):
                    yield [path.removeprefix(root).lstrip("/")] * len(records), *map(
                        list, zip(*records, strict=True)
                    )

    listing = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup="true",
    )
    return map_batches(
        listing.select(F.col("_metadata.file_path").alias("path")), scan_files, RECORDS
    )


def read_records(file: pa.NativeFile, compressed: bool) -> Iterator[Record]:
    """Split a file into records. Corrupt bytes up to the next valid record are yielded as one unreadable record."""
    reader = _BufferedFileReader(file)
    parse, marker = (
        (_parse_gzip_record, _GZIP_START)
        if compressed
        else (_parse_plain_record, _RECORD_START)
    )
    last_end = offset = 0
    while offset < reader.size:
        if not (parsed := parse(reader, offset)):
            offset = reader.find(marker, offset + 1)
            continue
        if last_end < offset:
            yield Record(
                last_end,
                offset - last_end,
                reader.digest(last_end, offset),
                None,
                None,
                False,
            )
        end, header = parsed
        identifiers = _get_header_field(header, b"WARC-Record-ID"), _get_header_field(
            header, b"WARC-Target-URI"
        )
        yield Record(
            offset, end - offset, reader.digest(offset, end), *identifiers, True
        )
        last_end = offset = end
    if last_end < reader.size:
        yield Record(
            last_end,
            reader.size - last_end,
            reader.digest(last_end, reader.size),
            None,
            None,
            False,
        )


class _BufferedFileReader:
    """Random-access file reader with a single read-ahead buffer, since most reads are small and sequential."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._start, self._buffer = 0, b""

    def read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(
                min(_BUFFER_BYTES, self.size - offset), offset
            )
        return self._buffer[offset - self._start : end - self._start]

    def find(self, marker: bytes, offset: int) -> int:
        for start in range(offset, self.size, _READ_BYTES):
            if (index := self.read(start, _READ_BYTES + len(marker)).find(marker)) >= 0:
                return start + index
        return self.size

    def digest(self, start: int, end: int) -> str:
        digest = hashlib.sha256()
        for offset in range(start, end, _HEADER_BYTES):
            digest.update(self.read(offset, min(_HEADER_BYTES, end - offset)))
        return digest.hexdigest()


def _parse_gzip_record(
    stored: _BufferedFileReader, offset: int
) -> tuple[int, bytes] | None:
    """Return the end offset and WARC header of the gzip member at `offset`.

    Returns None if the member is truncated or corrupt (including a failed CRC check), or is not a WARC record.
    """
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    prefix = b""
    while not decompressor.eof:
        if not (chunk := stored.read(offset, _READ_BYTES)):
            return None
        offset += len(chunk)
        try:
            prefix += decompressor.decompress(chunk)[: _HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
    if not prefix.startswith(_RECORD_START):
        return None
    return offset - len(decompressor.unused_data), prefix.partition(_BLANK_LINE)[0]


def _parse_plain_record(
    stored: _BufferedFileReader, offset: int
) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at `offset`, or None if its header or length is invalid."""
    header, separator, _ = stored.read(offset, _HEADER_BYTES).partition(_BLANK_LINE)
    length = _get_header_field(header, b"Content-Length") or ""
    if not (
        header.startswith(_RECORD_START)
        and separator
        and re.fullmatch("[0-9]{1,18}", length)
    ):
        return None
    block_end = offset + len(header) + len(_BLANK_LINE) + int(length)
    return (
        (block_end + len(_BLANK_LINE), header)
        if stored.read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"\n" + name + rb":([^\r\n]*)", header, re.IGNORECASE)
    return match and match[1].decode(errors="replace").strip()


def _resource(place: str, url: str, date: str, body: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{date} {place} {url}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_SIGNS),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, body, _BLANK_LINE])
