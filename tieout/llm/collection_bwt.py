"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

The strings are left-aligned and processed one column per iteration, from right to left. Each iteration inserts one
symbol per string, and with it that string's next longer suffix. The partial index is stored in a file that every
iteration reads and rewrites sequentially. The same pass computes the positions of the next iteration's suffixes and
their longest common prefix (LCP) with their neighbours (Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP
construction for very large collections of strings", 2016).

A *row* represents one suffix in sorted order. Its low byte is the symbol preceding the suffix, and the higher bytes
hold the length of its LCP with the previous row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tieout.llm.tasks import sizes_to_bounds
from tieout.llm.words import utf8_bytes

BLOCK_ROWS = 1 << 18
_SYMBOLS = 256


class CollectionIndex(NamedTuple):
    """BWT and LCP array over all sorted suffixes, empty suffixes first. An LCP never extends past a string's end.

    `string_rows` holds the rows of the full strings, which have no preceding symbol.
    """

    bwt: np.ndarray
    common_prefixes: np.ndarray
    string_rows: np.ndarray
    lengths: np.ndarray

    def suffix_rows(self, min_length: int) -> np.ndarray:
        """Return the inverse suffix array for suffixes of at least `min_length` symbols, by string and start offset."""
        symbols = self.bwt.astype(np.uint16)
        symbols[self.string_rows] = _SYMBOLS
        inverse_lf = np.argsort(symbols, kind="stable")
        counts = np.maximum(self.lengths - min_length + 1, 0)
        bounds = sizes_to_bounds(counts)
        inverse_sa = np.empty(bounds[-1], np.int64)
        string_ids = np.arange(len(counts))
        rows = self.string_rows
        for start in range(counts.max(initial=0)):
            is_active = counts[string_ids] > start
            string_ids = string_ids[is_active]
            rows = rows[is_active]
            inverse_sa[bounds[string_ids] + start] = rows
            rows = inverse_lf[rows - len(counts)]
        return inverse_sa


def build_index(
    strings: pa.Array, folder_uri: str, block_rows: int = BLOCK_ROWS
) -> CollectionIndex:
    """Index arbitrary byte strings in blocks of `block_rows` rows. Temporary files are deleted afterwards.

    Every iteration scans all rows, so the cost is quadratic in string length: keep the strings short.
    """
    data, bounds = utf8_bytes(strings)
    lengths = np.diff(bounds)
    max_length = int(lengths.max(initial=0))
    row_dtype = np.promote_types(np.min_scalar_type(max_length * _SYMBOLS), np.uint16)
    batch = _SuffixBatch(*np.zeros((4, 0), np.int64))
    size = 0
    n_active = 0
    with _SequentialRowFile(folder_uri) as row_file:
        for column in range(max_length, -1, -1):
            batch = _with_empty_suffixes(
                batch, np.flatnonzero(lengths == column), n_active
            )
            size, n_active = size + len(batch.rows), len(batch.rows)
            symbols = (
                data[bounds[batch.strings] + column - 1]
                if column
                else np.zeros(n_active, np.uint8)
            )
            extender = _SuffixExtender(symbols, row_dtype)
            with row_file.rewriting() as (reader, writer):
                for block, new_pos, batch_idx in _iter_merged_blocks(
                    reader, batch, symbols, size, block_rows, row_dtype
                ):
                    writer.write(block)
                    extender.scan(block, new_pos, batch_idx)
            if column:
                batch = extender.longer_suffixes(batch.strings)
        rows = np.frombuffer(row_file.read(), row_dtype)
    return CollectionIndex(
        rows.astype(np.uint8),
        rows // _SYMBOLS,
        batch.rows[np.argsort(batch.strings)],
        lengths,
    )


class _SuffixBatch(NamedTuple):
    """One iteration's suffixes, sorted by row. `above` and `below` are the LCPs with the previous and next row."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _with_empty_suffixes(
    batch: _SuffixBatch, strings: np.ndarray, n_active: int
) -> _SuffixBatch:
    """Add the empty suffixes of `strings`, after the existing empty suffixes and before all non-empty ones."""
    zero_lcps = np.zeros(len(strings), np.int64)
    empty_suffixes = _SuffixBatch(
        strings, n_active + np.arange(len(strings)), zero_lcps, zero_lcps
    )
    shifted = batch._replace(rows=batch.rows + n_active + len(strings))
    return _SuffixBatch(*map(np.concatenate, zip(empty_suffixes, shifted, strict=True)))


def _iter_merged_blocks(
    reader: pa.NativeFile,
    batch: _SuffixBatch,
    symbols: np.ndarray,
    size: int,
    block_rows: int,
    row_dtype: np.dtype,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge existing and new rows, yielding each block with its new rows' positions in it and indices in `batch`."""
    for start in range(0, size, block_rows):
        block = np.empty(min(block_rows, size - start), row_dtype)
        first, last = np.searchsorted(batch.rows, (start, start + len(block)))
        new_pos = batch.rows[first:last] - start
        is_old = np.ones(len(block), bool)
        is_old[new_pos] = False
        block[is_old] = np.frombuffer(
            reader.read((len(block) - len(new_pos)) * row_dtype.itemsize), row_dtype
        )
        block[new_pos] = batch.above[first:last] * _SYMBOLS + symbols[first:last]
        preceding = slice(
            *np.searchsorted(batch.rows, (start - 1, start + len(block) - 1))
        )
        next_pos = batch.rows[preceding] + (1 - start)
        block[next_pos] = batch.below[preceding] * _SYMBOLS + block[next_pos].astype(
            np.uint8
        )
        yield block, new_pos, np.arange(first, last)


class _SuffixExtender:
    """Extends each new row's suffix by its preceding symbol, in a single pass over the blocks.

    Suffixes with the same first symbol sort by their remainders. An extended suffix's row therefore follows from its
    symbol's rank (LF mapping), and its neighbours come from the nearest rows with the same symbol. Its LCP with each
    is one more than the minimum LCP in between. Only each symbol's last row needs to be carried over between blocks.
    """

    def __init__(self, symbols: np.ndarray, row_dtype: np.dtype):
        self._symbols = symbols
        self._ranks, self._above, self._below = np.zeros((3, len(symbols)), np.int64)
        self._passed = np.zeros(_SYMBOLS, np.int64)
        self._last_rows = np.zeros(0, row_dtype)
        self._last_inserted = self._last_numbers = np.zeros(0, np.int64)

    def scan(
        self, block: np.ndarray, new_pos: np.ndarray, batch_idx: np.ndarray
    ) -> None:
        new_pos = np.concatenate([self._last_inserted, new_pos + len(self._last_rows)])
        batch_idx = np.concatenate([self._last_numbers, batch_idx])
        # Append a padding row so that a `reduceat` range can end after the last real row.
        rows = np.concatenate([self._last_rows, block, block[:1]])
        symbols = rows[:-1].astype(np.uint8)
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, np.arange(_SYMBOLS, dtype=np.uint8), sorter=order),
            len(symbols),
        )

        is_new = np.zeros(len(symbols), bool)
        is_new[new_pos] = True
        new_symbols = symbols[new_pos]
        sorted_pos = np.empty(len(new_pos), np.int64)
        sorted_pos[np.argsort(new_symbols, kind="stable")] = np.flatnonzero(
            is_new.take(order, mode="clip")
        )
        bucket_ranks = sorted_pos - bounds[new_symbols]
        has_previous = bucket_ranks > 0
        has_next = sorted_pos + 1 < bounds[1:][new_symbols]
        previous_pos = np.where(has_previous, order[sorted_pos - 1], new_pos)
        next_pos = np.where(has_next, order.take(sorted_pos + 1, mode="clip"), new_pos)
        # Reverse the order so that the unused third range of each triple is empty.
        range_bounds = (
            np.stack(
                [previous_pos[::-1], new_pos[::-1], next_pos[::-1]], axis=1
            ).ravel()
            + 1
        )
        lcps = (
            np.minimum.reduceat(rows, range_bounds).reshape(-1, 3)[::-1] // _SYMBOLS + 1
        )
        self._ranks[batch_idx] = self._passed[new_symbols] + bucket_ranks
        self._above[batch_idx] += lcps[:, 0].astype(np.int64) * has_previous
        self._below[batch_idx] = lcps[:, 1] * has_next

        bucket_sizes = np.diff(bounds)
        last_pos = np.sort(order[bounds[1:][bucket_sizes > 0] - 1])
        range_minima = np.minimum.reduceat(rows[:-1], np.append(0, last_pos[:-1] + 1))
        self._passed += np.maximum(bucket_sizes - 1, 0)
        self._last_rows = range_minima // _SYMBOLS * _SYMBOLS + symbols[last_pos]
        self._last_inserted, self._last_numbers = (
            np.flatnonzero(is_new[last_pos]),
            batch_idx[~has_next],
        )

    def longer_suffixes(self, strings: np.ndarray) -> _SuffixBatch:
        """Return the next iteration's suffixes, with rows numbered from the first non-empty suffix."""
        bounds = sizes_to_bounds(
            self._passed
            + np.bincount(self._last_rows.astype(np.uint8), minlength=_SYMBOLS)
        )
        order = np.argsort(self._symbols, kind="stable")
        rows = bounds[self._symbols] + self._ranks
        return _SuffixBatch(
            strings[order], rows[order], self._above[order], self._below[order]
        )


class _SequentialRowFile:
    """A temporary file with sequential access only. Its name is unique, so task attempts never share it."""

    def __init__(self, folder_uri: str):
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._made: list[str] = []

    @contextmanager
    def rewriting(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        path = f"{self._folder}/{uuid4().hex}"
        with self._open() as reader, self._files.open_output_stream(path) as writer:
            self._made.append(path)
            yield reader, writer
        self._remove_all_but(1)

    def read(self) -> bytes:
        with self._open() as reader:
            return reader.read()

    def __enter__(self) -> _SequentialRowFile:
        self._files.create_dir(self._folder)
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove_all_but(0)

    def _open(self) -> pa.NativeFile:
        return (
            self._files.open_input_stream(self._made[-1])
            if self._made
            else pa.BufferReader(b"")
        )

    def _remove_all_but(self, keep_last: int) -> None:
        while len(self._made) > keep_last:
            self._files.delete_file(self._made.pop(0))
