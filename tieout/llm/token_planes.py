"""Binary chunk format for token files.

A chunk stores one block of token ids, transposed into planes: plane 0 holds the lowest byte (or bit) of every id,
plane 1 the next, and so on. High planes have much lower entropy than low ones, so zstandard compresses separate
planes better than whole ids.

Chunk layout (little-endian): the magic bytes `TKPL`, bits per plane (uint8), number of planes (uint8), number of ids
(uint32), CRC-32 of the ids as uint32 values, each plane's compressed size (uint32), and one zstandard frame per
plane. A file is a concatenation of chunks.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np
import zstandard

ID_TYPE = np.dtype("<u4")
PLANE_BITS = {"bit": 1, "byte": 8}

_MAGIC = b"TKPL"
_HEADER_FORMAT = "<4sBBII"


def encode_chunk(ids: np.ndarray, plane_bits: int, level: int) -> bytes:
    """Serialize a block of token ids as one chunk, omitting high planes that are zero for every id."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    compressor = zstandard.ZstdCompressor(level=level)
    frames = []
    for shift in range(0, int(ids.max(initial=0)).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        frames.append(
            compressor.compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        )
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, plane_bits, len(frames), len(ids), zlib.crc32(ids)
    )
    return b"".join(
        [header, struct.pack(f"<{len(frames)}I", *map(len, frames)), *frames]
    )


def read_chunk(file: BinaryIO) -> np.ndarray:
    """Read the token ids of the chunk at the current file position and advance to the next chunk.

    Raises ValueError if the chunk is truncated or corrupt.
    """
    try:
        magic, plane_bits, n_planes, n_ids, checksum = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != _MAGIC:
            raise ValueError("No token chunk starts here.")
        ids = np.zeros(n_ids, ID_TYPE)
        for plane_index, size in enumerate(
            struct.unpack(f"<{n_planes}I", file.read(4 * n_planes))
        ):
            plane = np.frombuffer(zstandard.decompress(file.read(size)), np.uint8)
            values = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
            ids |= values.astype(ID_TYPE) << plane_index * plane_bits
    except (struct.error, zstandard.ZstdError) as error:
        raise ValueError("The token chunk is cut off or damaged.") from error
    if zlib.crc32(ids) != checksum:
        raise ValueError("The token chunk does not match its checksum.")
    return ids
