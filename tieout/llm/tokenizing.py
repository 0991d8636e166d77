"""Helpers shared by both tokenization operators: tokenizer file lookup, word splitting and per-word caching."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.words import is_white_space, utf8_bytes

# Larger slices contain more repeated words, which amortizes the cost of scanning the cache once per slice.
SLICE_BYTES = 8 << 20
_CACHE_BYTES = 64 << 20

# `tokenizers` pipeline steps that never cross the boundary between a word and its trailing whitespace. The pattern is
# the one used by the public word-level BPE vocabularies, and never matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_STEP = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    _WORD_PATTERN_SPLITTER,
)
_PIECEWISE_STEPS = (
    {"type": "ByteLevel"},
    {"type": "Digits"},
    {"type": "Punctuation"},
    {"type": "Split"},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


def split_with_leading_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever ASCII whitespace follows a word, so that each word keeps its leading whitespace.

    Returns a flat array of pieces, which concatenate to the original texts, and the offsets that delimit each text.
    """
    data, text_bounds = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_white_space(data[1:]) & (data[:-1] > 0x20)
    # Characters with these UTF-8 lead bytes may be whitespace themselves, and whitespace runs must not be split.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(offsets, text_bounds)


def respects_word_boundaries(settings: dict) -> bool:
    """Return whether encoding a text word by word is guaranteed to match encoding it in full.

    The first pre-tokenizer must split wherever `split_with_leading_whitespace` does, and no step or added token may
    span those boundaries.
    """
    pre_tokenizers = _flatten_steps(settings["pre_tokenizer"], "pretokenizers")
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in settings["added_tokens"]
    )
    return (
        bool(pre_tokenizers)
        and _all_steps_supported(
            _flatten_steps(settings["normalizer"], "normalizers"), _LOCAL_NORMALIZERS
        )
        and _all_steps_supported(pre_tokenizers[:1], _WORD_SPLITTERS)
        and _all_steps_supported(pre_tokenizers[1:], _PIECEWISE_STEPS)
        and not any(crosses_boundary)
    )


def preserves_leading_letters(settings: dict) -> bool:
    """Return whether a word's leading ASCII letters always reach the model as one piece, unchanged except for case.

    The model must also use an end-of-word suffix, and no added token may start with a letter.
    """
    pre_tokenizers = _flatten_steps(settings["pre_tokenizer"], "pretokenizers")
    model = settings["model"]
    return (
        respects_word_boundaries(settings)
        and _all_steps_supported(pre_tokenizers[:1], [_WORD_PATTERN_SPLITTER])
        and _all_steps_supported(pre_tokenizers[1:], [_BYTE_LEVEL_STEP])
        and model.get("end_of_word_suffix") == "</w>"
        and not any(
            token["content"][:1].isalpha() for token in settings["added_tokens"]
        )
    )


def _flatten_steps(component: dict | None, children_key: str) -> list[dict]:
    if component is None:
        return []
    if component["type"] != "Sequence":
        return [component]
    return [
        step
        for child in component[children_key]
        for step in _flatten_steps(child, children_key)
    ]


def _all_steps_supported(steps: Iterable[dict], supported: Iterable[dict]) -> bool:
    return all(
        any(settings.items() <= step.items() for settings in supported)
        for step in steps
    )


class WordCache:
    """Memoizes a function per word. When full, evicts the newer half, since common words tend to be cached first."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def values(self, words: pa.Array) -> pa.Array:
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]

        encoded = words.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        new_values = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, new_values])
        return self._values.take(cache_indices).take(encoded.indices)
