"""Lossless prefix filtering for text windows that may have a high word overlap with an item.

A window missing at most n of an item's words must contain at least k of its n + k rarest words, so only those
are looked up. Word frequencies affect the number of false positives but never cause false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from bookwright.llm.arrays import RaggedArray, ragged_indices
from bookwright.llm.latent_space import codes_to_terms

_RARE_WORD_MATCHES = 5
_HIT_BATCH_SIZE = 1 << 16


class RareWordIndex:
    """An index of each item's rarest words. A match needs ``min_overlap`` shared words within the item's window size."""

    def __init__(
        self,
        items: RaggedArray,
        frequencies: np.ndarray,
        min_overlap: Sequence[int],
        window_sizes: Sequence[int],
    ) -> None:
        thresholds = np.array(min_overlap, np.int64)
        self._needed = np.clip(thresholds, 1, _RARE_WORD_MATCHES)
        self._widths = np.array(window_sizes, np.int64)
        terms, (item_idx, rank) = codes_to_terms(items.values), ragged_indices(
            items.lengths
        )
        terms = terms[np.lexsort((terms, frequencies[terms], item_idx))]
        is_rare = rank < (items.lengths - thresholds + self._needed)[item_idx]
        entries, self._repeats = np.unique(
            (item_idx << 32 | terms)[is_rare], return_counts=True
        )
        self._item, self._term = _unpack_pairs(entries)
        self._is_listed = np.zeros(len(frequencies), bool)
        self._is_listed[self._term] = True

    def stretches(self, texts: RaggedArray) -> Iterator[tuple[int, int, range]]:
        """Yield (text index, item index, range of starting word offsets) for windows with enough rare word matches."""
        terms = codes_to_terms(texts.values)
        positions = np.flatnonzero(self._is_listed.take(terms))
        terms, positions = _unpack_pairs(
            np.sort(terms[positions].astype(np.int64) << 32 | positions)
        )
        text_starts = np.repeat(texts.bounds[:-1], texts.lengths)[positions]
        first_hit = np.searchsorted(terms, self._term)
        hit_counts = np.searchsorted(terms, self._term, "right") - first_hit

        # Process items in batches to bound memory usage when even their rarest words are common.
        batch_ids = (np.cumsum(np.bincount(self._item, hit_counts)) // _HIT_BATCH_SIZE)[
            self._item
        ]
        for entries in np.split(
            np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            entry_idx, rank = ragged_indices(hit_counts[entries])
            entry_idx = entries[entry_idx]
            item_idx = self._item[entry_idx]
            hit_idx = first_hit[entry_idx] + rank
            term_freq = self._repeats[entry_idx]
            # Cap a word's count within a window at its frequency in the item.
            min_starts = (positions.take(hit_idx - term_freq, mode="clip") + 1) * (
                rank >= term_freq
            )
            ends = positions[hit_idx] + 1
            starts = np.maximum(
                np.maximum(ends - self._widths[item_idx], text_starts[hit_idx]),
                min_starts,
            )
            item_idx, starts, ends = self._deep_overlaps(item_idx, starts, ends)
            text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
            ranges = map(
                range,
                (starts - texts.bounds[text_idx]).tolist(),
                (ends - texts.bounds[text_idx]).tolist(),
            )
            yield from zip(text_idx.tolist(), item_idx.tolist(), ranges)

    def _deep_overlaps(
        self, item_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return item, start and end arrays for ranges covered by at least the item's required number of intervals."""
        # In the sweep, end events sort before start events at the same position, so ranges never span two texts.
        events = np.sort(
            np.concatenate(
                [(item_idx << 32 | starts) << 1 | 1, (item_idx << 32 | ends) << 1]
            )
        )
        meets_threshold = np.cumsum(2 * (events & 1) - 1) >= self._needed[events >> 33]
        item_idx, positions = _unpack_pairs(
            events[np.diff(meets_threshold, prepend=False)] >> 1
        )
        return item_idx[::2], positions[::2], positions[1::2]


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
