"""Define what counts as an overlap with a benchmark item, and merge matched windows into the reported spans.

A spaced seed is a mask that hashes some positions in a word sequence and ignores the others. The masks are chosen
so that, wherever the substitutions fall in a window, at least one mask placement avoids all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

_OVERLAP_FIELDS = ("item_id", "first_word", "n_words", "substitutions")
OVERLAPS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _OVERLAP_FIELDS)}>>"
)


@dataclass(frozen=True)
class SeedConfig:
    """Overlap criteria and the spaced-seed masks used for matching. A 0 in a mask marks an ignored position.

    An overlap is `window` consecutive words of a document and of an item that differ in at most `substitutions`
    positions. A shorter item must match exactly and in full. An item with fewer than `min_words` words, such as "yes",
    is no evidence of overlap inside a longer text, so it must match the entire document. With `min_words=1` it matches
    anywhere.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 4
    masks: Sequence[str] = ("11110111", "1110110011", "11010010111")

    def __post_init__(self):
        if not all(
            mask.startswith("1") and mask.endswith("1") and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "A mask must begin and end with 1 and fit into the window."
            )
        if not 1 <= self.min_words <= self.window:
            raise ValueError("min_words must lie between 1 and the window.")
        placements = self.placements
        for substituted_positions in map(
            set, combinations(range(self.window), self.substitutions)
        ):
            if not any(map(substituted_positions.isdisjoint, placements)):
                raise ValueError(
                    f"These masks would miss substitutions at the positions {sorted(substituted_positions)}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def placements(self) -> list[list[int]]:
        """The window positions hashed by each mask, at every shift that fits within the window."""
        return [
            [shift + offset for offset in offsets]
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]

    def masks_for(self, size: int) -> list[Sequence[int]]:
        """Return the seed offsets used to match a full window, or a shorter item of `size` words."""
        return self.offsets if size == self.window else [range(size)]

    def fits(
        self,
        starts: np.ndarray,
        size: int,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> np.ndarray:
        """Check that each window lies within its text's bounds, and spans the whole text if under `min_words`."""
        return (
            (starts >= text_starts)
            & (starts + size <= text_ends)
            & ((size >= self.min_words) | (size == text_ends - text_starts))
        )


def stretches(
    text_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    substitutions: np.ndarray,
    item_ids: pa.Array,
) -> tuple[pa.StructArray, np.ndarray]:
    """Merge sorted windows that overlap or adjoin and match the same item. Return the spans and their text indices."""
    ends = starts + sizes
    item_keys = np.stack([item_ids.fill_null(0), item_ids.is_null()])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (
        (text_indices[1:] != text_indices[:-1])
        | (item_keys[:, 1:] != item_keys[:, :-1]).any(axis=0)
        | (starts[1:] > ends[:-1])
    )
    first_indices = np.flatnonzero(is_span_start)
    lengths = np.maximum.reduceat(ends, first_indices) - starts[first_indices]
    min_substitutions = np.minimum.reduceat(substitutions, first_indices)
    fields = [
        item_ids.take(first_indices),
        starts[first_indices],
        lengths,
        min_substitutions,
    ]
    return (
        pa.StructArray.from_arrays(fields, _OVERLAP_FIELDS),
        text_indices[first_indices],
    )
