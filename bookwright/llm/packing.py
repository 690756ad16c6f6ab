"""Best-fit bin packing of token pieces into training sequences, prioritizing exact fits.

Pieces of the same length are interchangeable, so packing is planned on a histogram of lengths. The histogram
size depends only on the sequence capacity, which keeps the global plan small. Each piece is then assigned a
position based on its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.frames import store, with_positions

_MAX_COMPLEMENT_SIZE = 3
_SLOT_COLUMNS = (
    "length",
    "_first_rank",
    "_end_rank",
    "_first_sequence",
    "_per_sequence",
    "_first_offset",
)


class PackingPattern(NamedTuple):
    """A sequence layout: piece counts by length (``pieces``) and the number of ``sequences`` that use it."""

    pieces: Counter
    sequences: int


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a DataFrame with ``doc_id``, ``piece`` and ``length`` columns.

    Both outputs are zero-based, leave no gaps, and overwrite existing columns of the same name. All rows are
    packed, including duplicates and rows with null ids, and other columns are preserved. Pieces of equal length
    are assigned in a deterministic pseudo-random order. Raises ``ValueError`` if a length is null or outside
    the range 1 to ``capacity``.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    # Group all invalid lengths under null so the histogram size is bounded by the capacity.
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    slots = np.array(
        list(_iter_slots(plan_patterns(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = pieces.sparkSession.createDataFrame(pa.table(list(slots.T), _SLOT_COLUMNS))
    relative_rank = "(_rank - _first_rank)"
    return (
        with_positions(
            pieces.select("length", F.struct("*").alias("row")),
            "length",
            ["row"],
            "_rank",
        )
        .join(F.broadcast(slots), "length")
        .filter("_rank >= _first_rank AND _rank < _end_rank")
        .selectExpr(
            "row.*",
            f"_first_sequence + {relative_rank} DIV _per_sequence AS sequence_id",
            f"_first_offset + {relative_rank} % _per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan packing patterns for a length histogram, using exact fits first and best fit for the remainder.

    Filling a large gap with short pieces can displace a longer piece that almost fills it, which requires extra
    sequences when the histogram is sparse. To mitigate this, try several limits on the gap size that pairs and
    triples may fill, and return the plan with the fewest sequences.
    """
    plans = (
        _plan_with_max_gap(histogram, capacity, widest_gap=capacity >> shift)
        for shift in range(5)
    )
    return min(
        plans, key=lambda patterns: sum(pattern.sequences for pattern in patterns)
    )


def _plan_with_max_gap(
    histogram: Mapping[int, int], capacity: int, widest_gap: int
) -> list[PackingPattern]:
    index = SumIndex(histogram, capacity)
    patterns = []
    # Match single complements first, since pairing two pieces that exactly fill a sequence preserves optimality.
    for sizes, max_gap in (((0, 1), capacity), ((2, 3), widest_gap)):
        for length in sorted(
            (length for length in histogram if capacity - length <= max_gap),
            reverse=True,
        ):
            for size in sizes:
                while index.counts[length] and (
                    combination := index.complete(length, capacity, size)
                ):
                    pieces = Counter(combination)
                    num_sequences = int(
                        min(
                            index.counts[piece_len] // count
                            for piece_len, count in pieces.items()
                        )
                    )
                    for piece_len, count in pieces.items():
                        index.add(piece_len, -count * num_sequences)
                    patterns.append(PackingPattern(pieces, num_sequences))
    return patterns + _best_fit_decreasing(
        {length: int(index.counts[length]) for length in histogram}, capacity
    )


class SumIndex:
    """Available piece counts, with a subset-sum table of the singles, pairs and triples they can form."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        # _ways[size, total] is the number of combinations of `size` available pieces whose lengths sum to `total`.
        self._ways = np.zeros((_MAX_COMPLEMENT_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length, or remove pieces if ``count`` is negative."""
        old_count = min(self.counts[length], _MAX_COMPLEMENT_SIZE)
        self.counts[length] += count
        new_count = min(self.counts[length], _MAX_COMPLEMENT_SIZE)
        if old_count != new_count:
            sizes = range(1, _MAX_COMPLEMENT_SIZE + 1)
            for size in sizes:
                self._ways[size] -= self._ways_using(length, old_count, size)
            for size in reversed(sizes):
                self._ways[size] += self._ways_using(length, new_count, size)

    def complete(self, length: int, total: int, size: int) -> list[int] | None:
        """Return ``length`` and ``size`` other available lengths that together sum to ``total``, or None.

        The most frequent lengths are tried first, which keeps more sums reachable for later gaps.
        """
        gap = total - length
        if not self._ways[size, gap]:
            return None
        if size == 0:
            return [length]
        self.add(length, -1)
        candidates = np.flatnonzero(
            (self.counts[: gap + 1] > 0) & (self._ways[size - 1, gap::-1] > 0)
        )[::-1]
        candidates = candidates[
            np.argsort(-self.counts[candidates], kind="stable")
        ].tolist()
        complement = next(
            filter(
                None,
                (self.complete(candidate, gap, size - 1) for candidate in candidates),
            ),
            None,
        )
        self.add(length, 1)
        return complement and [length, *complement]

    def _ways_using(self, length: int, available: int, size: int) -> np.ndarray:
        """Count combinations that include ``length``, by sum. Table rows for smaller sizes must exclude it."""
        ways = np.zeros_like(self.counts)
        for count in range(1, min(available, size) + 1):
            ways[count * length :] += self._ways[size - count, : -count * length]
        return ways


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing all sequences that share a pattern at once."""
    by_gap: list[tuple[int, PackingPattern]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            best_idx = bisect_left(by_gap, length, key=lambda entry: entry[0])
            is_new = best_idx == len(by_gap)
            gap, pattern = (
                (capacity, PackingPattern(Counter(), remaining))
                if is_new
                else by_gap.pop(best_idx)
            )
            count = min(gap // length, remaining)
            num_filled = min(pattern.sequences, remaining // count)
            remaining -= num_filled * count
            updates = [
                (
                    gap - count * length,
                    PackingPattern(
                        pattern.pieces + Counter({length: count}), num_filled
                    ),
                )
            ]
            if not is_new and num_filled < pattern.sequences:
                updates.append(
                    (
                        gap,
                        PackingPattern(pattern.pieces, pattern.sequences - num_filled),
                    )
                )
            for update in updates:
                insort(by_gap, update, key=lambda entry: entry[0])
    return [pattern for _, pattern in by_gap]


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, count in pieces.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, first_sequence, count, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
