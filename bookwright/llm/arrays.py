"""Flat NumPy representations of text batches, for byte- and word-level processing inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 1 << 20
_ROW_BYTES = 128
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def from_binary(
    column: pa.Array, dtype: type = np.uint8, end: bytes = b""
) -> RaggedArray:
    """Convert a string or binary column to a ragged array, appending ``end`` to each row. Nulls count as empty."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = rows.cast(pa.large_binary()).fill_null(b"")
    if end:
        rows = pc.binary_join_element_wise(
            rows, pa.scalar(b"", rows.type), pa.scalar(end, rows.type)
        )
    _, offsets, data = rows.buffers()
    bounds = np.frombuffer(offsets, np.int64)[rows.offset : rows.offset + len(rows) + 1]
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return RaggedArray(values, (bounds - bounds[0]) // values.itemsize)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches of about ``size`` bytes of ``column`` to bound task memory."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES,
            dtype=np.int64,
        )
        splits = np.flatnonzero(np.diff(end_offsets // size)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *splits.tolist(), len(batch)])
            if start < end
        )


def normalize_texts(texts: pa.Array, digits: bool) -> RaggedArray:
    """Return lowercase UTF-8 with non-letters replaced by spaces and a space appended to each text.

    Digits are preserved if ``digits`` is true.
    """
    separator_pattern = rf"[^\x00-\x7F\p{{L}}\p{{M}}{r'\p{N}' * digits}]"
    data, bounds = from_binary(
        pc.replace_substring_regex(pc.utf8_lower(texts), separator_pattern, " "),
        end=b" ",
    )
    is_word_char = bytes.isalnum if digits else bytes.isalpha
    table = bytes(
        byte if byte > 127 or is_word_char(bytes([byte])) else ord(" ")
        for byte in range(256)
    )
    return RaggedArray(np.frombuffer(data.tobytes().translate(table), np.uint8), bounds)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and byte length of each whitespace-delimited word."""
    edges = np.flatnonzero(np.diff(is_space(data), prepend=True, append=True))
    return edges[::2], edges[1::2] - edges[::2]


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Return a 64-bit hash of each word. Every text must end in whitespace."""
    starts, lengths = word_spans(texts.values)
    return RaggedArray(
        hash_spans(texts.values, starts, lengths), np.searchsorted(starts, texts.bounds)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents, read in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = (
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64) * _GOLDEN
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) >> 3
        span_idx, chunk_idx = ragged_indices(tail_counts)
        span_idx = long_spans[span_idx]
        offsets = 8 * (chunk_idx + 1)
        tail_chunks = (
            chunks[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_chunks + offsets.astype(np.uint64) * _GOLDEN),
            lengths_to_offsets(tail_counts)[:-1],
        )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive hashes."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    combined = np.full(num_ngrams, width, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
