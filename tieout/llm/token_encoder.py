"""Encode text to token ids with the `tokenizers` library, skipping work that cannot affect the result."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tieout.llm.tasks import sizes_to_bounds, to_list_array, slice_by_size
from tieout.llm.tokenizing import (
    WordCache,
    respects_word_boundaries,
    preserves_leading_letters,
    split_with_leading_whitespace,
)

_CHARACTERS_PER_CALL = 8_000
# Captures a word's leading ASCII letters and its remainder, provided that cannot start with another letter or mark.
_STEM_PATTERN = r"(?s)^[ \t\r\n]*(?P<stem>[A-Za-z]+)(?P<rest>[!-@\[-`{-~].*)?$"


class Encoder:
    """Encodes texts with the `tokenizers` library, without truncation, padding or added special tokens.

    Most tokenizers never merge a word with its trailing whitespace, so each distinct word is encoded once and
    cached. Falls back to encoding full texts if the tokenizer's configuration does not guarantee this.
    """

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = (
            (token.content, token_id)
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        )
        self._separator, self._separator_id = next(added_tokens, ("", -1))
        self._words_suffice = respects_word_boundaries(settings)
        self._cache = WordCache(partial(_encode_in_batches, self._together))
        if preserves_leading_letters(settings):
            self._cache = WordCache(_StemEncoder(self._tokenizer, self._cache).encode)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._words_suffice:
            return self._by_words(texts)
        encoded = self._singly(texts.to_pylist())
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = split_with_leading_whitespace(texts)
        encoded = self._cache.values(words)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[bounds]

    def _together(self, words: list[str]) -> pa.Array:
        """Encode words in one call, delimited by a special token, or individually if any contains that token."""
        ids = _encode_text(self._tokenizer, self._separator.join(words))
        separator_positions = np.flatnonzero(ids == self._separator_id)
        if len(separator_positions) != len(words) - 1:
            return self._singly(words)
        sizes = np.diff(separator_positions, prepend=-1, append=len(ids)) - 1
        return to_list_array(
            np.delete(ids, separator_positions), sizes_to_bounds(sizes)
        )

    def _singly(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [_encode_text(self._tokenizer, text) for text in texts],
            pa.list_(pa.int32()),
        )


class _StemEncoder:
    """Fast path that passes a word's leading letters directly to the model. Requires `preserves_leading_letters`.

    Normalization and pre-tokenization cost more than merging, so only the remainder of each word goes through the
    full pipeline, via `fallback_cache`. That remainder is usually one of a few punctuation sequences.
    """

    def __init__(self, tokenizer: Tokenizer, fallback_cache: WordCache):
        self._in_full = fallback_cache
        self._folds_case = (
            tokenizer.normalizer is not None
            and tokenizer.normalizer.normalize_str("A") == "a"
        )
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        vocabulary = self._model.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._stems = WordCache(partial(_encode_in_batches, self._merged))

    def encode(self, words: list[str]) -> pa.Array:
        word_array = pa.array(words, pa.string())
        stems, remainders = pc.extract_regex(word_array, _STEM_PATTERN).flatten()
        stems = (
            pc.ascii_lower(stems) if self._folds_case else stems
        ).dictionary_encode()
        stem_ids = self._stems.values(stems.dictionary).take(stems.indices)
        parts = pa.concat_arrays(
            [stem_ids, self._in_full.values(pc.coalesce(remainders, word_array))]
        )
        interleaved = parts.take(np.arange(len(parts)).reshape(2, -1).ravel("F"))
        return to_list_array(interleaved.values, interleaved.offsets.to_numpy()[::2])

    def _merged(self, stems: list[str]) -> pa.Array:
        ids = _encode_text(self._model, " ".join(stems))
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        # The vocabulary may have no end-of-word token for a stem's last letter.
        if len(end_offsets) != len(stems):
            return self._in_full.values(pa.array(stems, pa.string()))
        return to_list_array(ids, np.append(0, end_offsets))


def _encode_in_batches(
    encode: Callable[[list[str]], pa.Array], words: list[str]
) -> pa.Array:
    batch_slices = slice_by_size(
        np.fromiter(map(len, words), np.int64), _CHARACTERS_PER_CALL
    )
    return pa.concat_arrays(
        [encode(words[batch_slice]) for batch_slice in batch_slices]
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    # Unlike `encode`, `encode_batch_fast` skips computing each token's character offsets.
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )
