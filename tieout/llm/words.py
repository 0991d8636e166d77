"""Vectorised word tokenisation and 64-bit hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64

# Half-open code point ranges: Latin-1 symbols, then general, CJK and full-width punctuation.
_PUNCTUATION_RANGES = (
    (0x80, 0xC0),
    (0x2000, 0x2080),
    (0x3000, 0x3040),
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF5B, 0xFF66),
)
# Scripts written without spaces: Thai to Burmese, Khmer, kana and Han, then half-width kana and rare Han.
_UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)


class Words(NamedTuple):
    """The words of a batch of texts as flat arrays. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the boundary offsets of each text within it."""
    _, offsets, data = texts.buffers()
    offset_type = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, offset_type, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | _between(data, 0x09, 0x0D)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalising them."""
    data, bounds = utf8_bytes(texts)
    return _words(data, bounds, ~is_white_space(data))


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. In scripts written without spaces, each character is a word.

    Every non-ASCII character counts as a letter, except Latin-1 symbols and general and CJK punctuation.
    """
    data, bounds = utf8_bytes(pc.utf8_lower(texts))
    in_word = (
        _between(data, ord("a"), ord("z"))
        | _between(data, ord("0"), ord("9"))
        | (data >= 0x80)
    )
    lead_offsets = np.flatnonzero((data == 0xC2) | (data >= 0xE0))
    widths, code_points = _decode_multibyte_chars(data, lead_offsets)
    is_punctuation, is_unspaced = (
        np.searchsorted(np.ravel(ranges), code_points, "right") % 2 > 0
        for ranges in (_PUNCTUATION_RANGES, _UNSPACED_SCRIPT_RANGES)
    )
    for offset in range(3):
        in_word[lead_offsets[is_punctuation & (widths > offset)] + offset] = False
    return _words(
        data,
        bounds,
        in_word,
        np.concatenate(
            [lead_offsets[is_unspaced], (lead_offsets + widths)[is_unspaced]]
        ),
    )


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per complete sliding window, combining the word hashes at the given ascending offsets."""
    num_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + num_windows]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> 29
    return combined


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class HashIndex:
    """Lookup index over sorted, distinct hashes. A prefilter on their leading bits rejects most misses cheaply."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = min(len(hashes).bit_length() + 6, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching hashes in `queries`, and their positions in `self.hashes`."""
        candidates = np.flatnonzero(
            self._occupied[(queries >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, queries[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _decode_multibyte_chars(
    data: np.ndarray, lead_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte widths and code points of the multibyte characters starting at `lead_offsets`."""
    widths = (
        2 + (data[lead_offsets] >= 0xE0).astype(np.int64) + (data[lead_offsets] >= 0xF0)
    )
    code_points = data[lead_offsets] & 0x7F >> widths
    for offset in range(1, 4):
        code_points = np.where(
            widths > offset,
            code_points << 6 | data.take(lead_offsets + offset, mode="clip") & 0x3F,
            code_points,
        )
    return widths, code_points


def _words(
    data: np.ndarray,
    text_bounds: np.ndarray,
    in_word: np.ndarray,
    split_offsets: np.ndarray | None = None,
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[
        (
            text_bounds
            if split_offsets is None
            else np.concatenate([text_bounds, split_offsets])
        )
    ] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words(
        _hash_words(data, starts, lengths),
        np.searchsorted(starts, text_bounds),
        data,
        starts,
        lengths,
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all words in 8-byte blocks. Rare long words would need many iterations, so they are hashed individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    first_bytes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64_mix(lengths.astype(np.uint64) * _HASH_MULTIPLIER ^ first_bytes)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        next_bytes = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = splitmix64_mix(hashes[pending] ^ next_bytes)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
