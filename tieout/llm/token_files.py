"""Store a corpus as one stream of token ids in compressed files, with an index for random access to documents.

Folder layout:

- `data/`: one file per range of document ids, made up of chunks in the `token_planes` format;
- `chunks/`: a Parquet index of each chunk's file, byte range, token range and the documents that start in it;
- `files/`: each file's start position in the global stream. It is written last and serves as the commit marker.

Each task attempt writes a uniquely named file, and only files referenced by the index are read. A lost executor can
therefore leave an orphaned file, but never causes incorrect or duplicate tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from os import PathLike
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.tasks import (
    sizes_to_bounds,
    to_list_array,
    map_batches,
    cache_per_worker,
    slice_batches,
    sanitised_text,
)
from tieout.llm.token_encoder import Encoder
from tieout.llm.token_planes import ID_TYPE, PLANE_BITS, encode_chunk, read_chunk
from tieout.llm.tokenizing import SLICE_BYTES
from tieout.session import freeing_shuffles, get_shuffle_partitions
from tieout.sources.files import to_absolute_uri

# Token positions in the index are relative to the start of their file.
_CHUNKS = (
    "file string, byte_offset long, n_bytes long, first_token long, n_tokens long, "
    "documents array<struct<doc_id: long, start: long, n_tokens: long>>"
)
_FILES = "file string, file_start long"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | PathLike,
    end_id: int,
    block_ids: int = 1 << 18,
    planes: str = "byte",
    level: int = 1,
    file_text_bytes: int = 256 << 20,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the token ids to a new folder in `doc_id` order.

    The stream is split into blocks of `block_ids` tokens regardless of document boundaries; only a file's last block
    can be shorter. `planes` is "byte" or "bit", and `level` is the zstandard compression level. Each file is written
    by one task. There is at most one file per shuffle partition, unless more are needed to keep the average under
    `file_text_bytes` of input text.

    A null or empty text produces only `end_id`, and a long text spans as many blocks as needed. Null `doc_id` values
    sort first. Rows with a duplicate `doc_id` are all written, ordered by text hash. Empty input produces a folder
    with no data files. Columns other than `doc_id` and `text` are ignored.
    """
    if planes not in PLANE_BITS or min(block_ids, file_text_bytes) < 1 or end_id < 0:
        raise ValueError(
            "planes must be 'byte' or 'bit', both sizes positive and end_id not negative."
        )
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    data_uri = to_absolute_uri(spark, f"{folder}/data")

    def encode_batches(batches):
        for batch in slice_batches(batches, SLICE_BYTES):
            ids, bounds = get_encoder().encode(batch["text"])
            yield batch["doc_id"], np.diff(bounds) + 1, np.insert(
                ids, bounds[1:], end_id
            )

    def write_file(batches):
        blocks = _iter_token_blocks(encode_batches(batches), block_ids)
        if (block := next(blocks, None)) is None:
            return
        name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.planes"
        fs, data_folder = FileSystem.from_uri(data_uri)
        fs.create_dir(data_folder)
        with fs.open_output_stream(f"{data_folder}/{name}") as file:
            while block is not None:
                first_token, ids, documents = block
                offset = file.tell()
                size = file.write(encode_chunk(ids, PLANE_BITS[planes], level))
                yield [name], [offset], [size], [first_token], [
                    len(ids)
                ], to_list_array(documents, [0, len(documents)])
                block = next(blocks, None)

    # The last two keys act as a salt, so rows sharing a `doc_id`, even exact duplicates, can be split across files.
    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        sanitised_text().alias("text"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    partitioned_df = _repartition_by_key_range(
        keyed_df, ["doc_id", "text_hash", "origin"], file_text_bytes
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text_hash")
    with freeing_shuffles(spark):
        map_batches(
            sorted_df.select("doc_id", "text"), write_file, _CHUNKS
        ).write.parquet(f"{folder}/chunks")

    sizes = sorted(
        spark.read.schema(_CHUNKS)
        .parquet(f"{folder}/chunks")
        .groupBy("file")
        .sum("n_tokens")
        .collect()
    )
    starts = accumulate((size for _, size in sizes), initial=0)
    files_table = pa.table(
        {
            "file": pa.array([name for name, _ in sizes], pa.string()),
            "file_start": [*starts][:-1],
        }
    )
    spark.createDataFrame(files_table, _FILES).coalesce(1).write.parquet(
        f"{folder}/files"
    )


def read_chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per chunk. Add `file_start` to a token position to get its global position."""
    files_df = spark.read.schema(_FILES).parquet(f"{folder}/files")
    return spark.read.schema(_CHUNKS).parquet(f"{folder}/chunks").join(files_df, "file")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, `start` position in the global stream and token `ids`, including the end id.

    `ids` is an array, or a binary of little-endian uint32 values if `packed` is true. Checksums are verified.
    """
    data_uri = to_absolute_uri(spark, f"{folder}/data")

    def read_chunks(batches):
        fs, data_folder = FileSystem.from_uri(data_uri)
        chunks = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        for name, file_chunks in groupby(chunks, key=lambda chunk: chunk["file"]):
            with fs.open_input_file(f"{data_folder}/{name}") as file:
                for doc_ids, starts, ids, bounds in _iter_chunk_documents(
                    file, file_chunks
                ):
                    if packed:
                        yield doc_ids, starts, [
                            ids[start:end].tobytes() for start, end in pairwise(bounds)
                        ]
                    else:
                        yield doc_ids, starts, to_list_array(
                            ids.astype(np.int32), bounds
                        )

    index_df = read_chunk_index(spark, folder).filter(F.size("documents") > 0)
    # Index rows are tiny but represent entire files, so set the partition count explicitly rather than by data size.
    n_partitions = max(spark.read.schema(_FILES).parquet(f"{folder}/files").count(), 1)
    partitioned_df = index_df.repartitionById(
        n_partitions, F.substring_index("file", "-", 1).cast("int") % n_partitions
    )
    schema_ddl = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        partitioned_df.sortWithinPartitions("file", "byte_offset"),
        read_chunks,
        schema_ddl,
    )


def _repartition_by_key_range(
    rows: DataFrame, keys: list[str], target_bytes: int
) -> DataFrame:
    """Range-partition by `keys`, with at most about `target_bytes` of text per partition.

    Adaptive query execution coalesces small partitions here, but does not split large ones.
    """
    min_partitions = math.ceil(
        (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / target_bytes
    )
    if min_partitions > get_shuffle_partitions(rows.sparkSession):
        return rows.repartitionByRange(min_partitions, *keys)
    return rows.repartitionByRange(*keys)


def _iter_token_blocks(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], block_ids: int
) -> Iterator[tuple[int, np.ndarray, pa.StructArray]]:
    """Regroup batches of (document ids, sizes, token ids) into blocks of `block_ids` tokens.

    Yields each block's start position, its token ids and the documents that start in it.
    """
    position = 0
    ids = np.empty(0, np.int32)
    documents = None
    for doc_ids, sizes, new_ids in encoded_batches:
        starts = position + len(ids) + sizes_to_bounds(sizes)[:-1]
        new_docs = pa.StructArray.from_arrays(
            [doc_ids, starts, sizes.astype(np.int64)], ["doc_id", "start", "n_tokens"]
        )
        documents = (
            new_docs if documents is None else pa.concat_arrays([documents, new_docs])
        )
        ids = np.concatenate([ids, new_ids])
        while len(ids) >= block_ids:
            n_block_docs = np.searchsorted(
                documents.field("start").to_numpy(), position + block_ids
            )
            yield position, ids[:block_ids], documents[:n_block_docs]
            position = position + block_ids
            ids = ids[block_ids:]
            documents = documents[n_block_docs:]
    if len(ids):
        yield position, ids, documents


def _iter_chunk_documents(
    file: pa.NativeFile, chunks: Iterable[dict]
) -> Iterator[tuple[list, np.ndarray, np.ndarray, list]]:
    """Yield (document ids, start positions, token ids, bounds) for the documents that start in each chunk.

    `chunks` must be index rows in file order.
    """
    position, buffered_ids = 0, np.empty(0, ID_TYPE)
    for chunk in chunks:
        documents = chunk["documents"]
        if position + len(buffered_ids) <= chunk["first_token"]:
            file.seek(chunk["byte_offset"])
            position = chunk["first_token"]
            buffered_ids = buffered_ids[:0]
        bounds = sizes_to_bounds([document["n_tokens"] for document in documents])
        start = documents[0]["start"]
        blocks = [buffered_ids]
        buffer_end = position + len(buffered_ids)
        while buffer_end < start + bounds[-1]:
            blocks.append(read_chunk(file))
            buffer_end += len(blocks[-1])
        ids, buffered_ids = np.split(
            np.concatenate(blocks)[start - position :], [bounds[-1]]
        )
        position = start + bounds[-1]
        starts = chunk["file_start"] + start + bounds[:-1]
        yield [
            document["doc_id"] for document in documents
        ], starts, ids, bounds.tolist()
