"""Split texts into short overlapping fragments so that identical byte windows get the same anchor.

A window's *anchor* is its minimizer: the k-gram with the smallest hash, where k is about a third of the window length.
It depends only on the window's bytes. Consecutive windows usually share an anchor, and together form a *fragment*.
Each window in a fragment has the anchor at a different offset, so no two of them are identical.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tieout.llm.packing import mark_run_starts
from tieout.llm.words import splitmix64_mix, utf8_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A k-gram's position within a batch is packed into the low 16 bits, below its hash.
_POSITION_MASK = np.uint32(0xFFFF)
_WINDOW_BATCH_SIZE = 1 << 15
MAX_WINDOW_BYTES = 1 << 15


class Fragments(NamedTuple):
    """Each fragment covers the windows of `text` starting in [`start`, `end`). `lead` is its anchor's byte offset."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def get_anchor_length(window: int) -> int:
    return 1 << max(window // 3, 1).bit_length() - 1


def cut(texts: pa.Array, window: int) -> Fragments:
    """Split binary texts into ordered fragments. Every window of `window` bytes belongs to exactly one fragment."""
    data, bounds = utf8_bytes(texts)
    n_windows = len(data) - window + 1
    if n_windows < 1:
        return Fragments(*np.zeros((5, 0), np.int64))
    batches = [
        _find_anchors(data, batch_start, window)
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE)
    ]
    starts, anchor_pos, hashes = map(np.concatenate, zip(*batches, strict=True))
    is_start = mark_run_starts(anchor_pos)
    starts = starts[is_start]
    anchor_pos = anchor_pos[is_start]
    hashes = hashes[is_start]

    # The texts were processed as one concatenated buffer, so drop the windows that cross a text boundary.
    text_idx = np.searchsorted(bounds, anchor_pos, "right") - 1
    start = np.maximum(starts, bounds[text_idx])
    end = np.minimum(
        np.append(starts[1:], n_windows), bounds[text_idx + 1] - window + 1
    )
    fields = (
        text_idx,
        start - bounds[text_idx],
        end - bounds[text_idx],
        anchor_pos - start,
        splitmix64_mix(hashes).view(np.int64),
    )
    return Fragments(*(field[start < end] for field in fields))


def _find_anchors(
    data: np.ndarray, batch_start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window starts in one batch at which the anchor changes, with each anchor's position and hash."""
    data = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1]
    anchor_length = get_anchor_length(window)
    hashed_bytes = min(anchor_length, 8)
    hashes = (
        np.ndarray(
            len(data) - hashed_bytes + 1, f"<u{hashed_bytes}", data, strides=(1,)
        )
        * _HASH_MULTIPLIER
    )
    while hashed_bytes < anchor_length:
        hashes = (
            (hashes ^ hashes >> 29)[:-hashed_bytes] + hashes[hashed_bytes:]
        ) * _HASH_MULTIPLIER
        hashed_bytes *= 2

    minimizers = (hashes >> 32).astype(np.uint32) & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint32
    )
    n_compared = 1
    n_candidates = window - anchor_length + 1
    while n_compared < n_candidates:
        shift = min(n_compared, n_candidates - n_compared)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        n_compared = n_compared + shift
    starts = np.flatnonzero(mark_run_starts(minimizers))
    anchor_pos = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    return batch_start + starts, batch_start + anchor_pos, hashes[anchor_pos]
