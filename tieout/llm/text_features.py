"""Language-agnostic text features for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tieout.llm.words import split_words, utf8_bytes, hash_windows

# Byte classes, each measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "separators": b"|/\\_=~^",
    "symbols": b"#*$%&@+",
    "non_ascii": bytes(range(0x80, 0x100)),
}
# Word-level features, each measured as a fraction of the text's word count.
_WORD_FEATURES = (
    "one_byte_words",
    "long_words",
    "commonest_word",
    "doubled_words",
    "repeated_pairs",
    "repeated_triples",
)
_LONG_WORD_BYTES = 20

FEATURES = (*_BYTE_CLASSES, *_WORD_FEATURES, "log_words", "log_word_length")


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of `FEATURES` per text, and a mask of the texts that contain words.

    Features are computed over the full text. Texts without words get an all-zero row.
    """
    words = split_words(texts)
    data, byte_bounds = utf8_bytes(texts)
    bigrams, trigrams = (hash_windows(words.hashes, range(width)) for width in (2, 3))
    byte_counts = np.zeros((len(texts), 256))
    word_counts = np.zeros((len(texts), len(_WORD_FEATURES)))
    n_words = np.diff(words.bounds)
    word_bytes = np.zeros(len(texts))
    for row in np.flatnonzero(n_words):
        start, end = words.bounds[row : row + 2]
        hashes = words.hashes[start:end]
        lengths = words.lengths[start:end]
        byte_counts[row] = np.bincount(
            data[byte_bounds[row] : byte_bounds[row + 1]], minlength=256
        )
        word_bytes[row] = lengths.sum()
        word_counts[row] = (
            np.count_nonzero(lengths == 1),
            np.count_nonzero(lengths > _LONG_WORD_BYTES),
            np.unique(hashes, return_counts=True)[1].max() - 1,
            np.count_nonzero(hashes[1:] == hashes[:-1]),
            _count_duplicates(bigrams[start : max(end - 1, start)]),
            _count_duplicates(trigrams[start : max(end - 2, start)]),
        )

    class_counts = np.column_stack(
        [
            byte_counts[:, list(members)].sum(axis=1)
            for members in _BYTE_CLASSES.values()
        ]
    )
    byte_totals = np.maximum(np.diff(byte_bounds), 1)
    word_totals = np.maximum(n_words, 1)
    ratios = np.column_stack(
        [class_counts / byte_totals[:, None], word_counts / word_totals[:, None]]
    )
    return (
        np.column_stack(
            [ratios, np.log1p(n_words), np.log1p(word_bytes / word_totals)]
        ),
        n_words > 0,
    )


def _count_duplicates(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
