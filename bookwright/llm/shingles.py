"""Word shingle sets and the compact signatures used to filter candidates in the Jaccard similarity join.

Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer words than the
shingle width produces a single shingle containing all its words.
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bookwright.llm.arrays import (
    from_binary,
    hash_ngrams,
    is_run_start,
    split_batches,
    hash_words,
)
from bookwright.llm.frames import (
    DOCUMENT_KEY_SQL,
    column_ddl,
    map_batches,
    sum_over_partitions,
)

_BITMAP_BITS_PER_DIFFERENCE = 8
_SIGNATURE_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "set_id": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "bitmap": pa.list_(pa.int64()),
    }
)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles of a text for exact comparison."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hashed_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text in ascending order."""
    words = hash_words(from_binary(pc.ascii_lower(texts), end=b" "))
    shingles = hash_ngrams(words.values, width).view(np.int64)
    for start, row in zip(words.bounds.tolist(), words.rows()):
        if len(row) < width:
            yield hash_ngrams(row, max(len(row), 1)).view(np.int64)
        else:
            sorted_hashes = np.sort(shingles[start : start + len(row) - width + 1])
            yield sorted_hashes[is_run_start(sorted_hashes)]


def count_shingle_frequencies(
    docs: DataFrame, width: int, counter_bits: int
) -> np.ndarray:
    """Estimate shingle document frequencies, bucketing shingles by the low ``counter_bits`` bits of their hash."""
    num_buckets = 1 << counter_bits

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(num_buckets, np.uint32)
        for batch in split_batches(batches):
            shingles = np.concatenate(list(hashed_shingle_sets(batch["text"], width)))
            np.add.at(counts, shingles & (num_buckets - 1), np.uint32(1))
        return counts

    # Sum as floats: they only lose precision, whereas integer overflow could make a common shingle look rare.
    return sum_over_partitions(
        docs.select("text"), count_shingles, [num_buckets], np.float32
    )


def signatures(
    docs: DataFrame, width: int, threshold: Fraction, frequencies: np.ndarray
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, shingle set ``size`` and three signature columns (null for empty sets).

    ``set_id`` is a 128-bit digest of the set. ``prefix`` holds enough of the rarest shingles that any two sets with
    Jaccard similarity of at least ``threshold`` have overlapping prefixes. ``bitmap`` holds the parity of the
    shingle count per bit, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    numerator, denominator = threshold.as_integer_ratio()

    def compute_signature(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        if not size:
            return 0, None, None, None
        sort_keys = frequencies[shingles & (len(frequencies) - 1)].astype(
            np.int64
        ) * size + np.arange(size)
        prefix = shingles[
            np.sort(sort_keys)[: size * (denominator - numerator) // denominator + 1]
            % size
        ]
        max_differences = (
            2 * size * (denominator - numerator) // (denominator + numerator)
        )
        num_bits = max(
            64, 1 << (_BITMAP_BITS_PER_DIFFERENCE * max_differences).bit_length()
        )
        parities = (
            np.bincount(shingles >> 32 & (num_bits - 1), minlength=num_bits).astype(
                np.uint8
            )
            & 1
        )
        return (
            size,
            blake2b(shingles, digest_size=16).digest(),
            prefix,
            np.packbits(parities).view(np.int64),
        )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            structs = pa.array(
                map(compute_signature, hashed_shingle_sets(batch["text"], width)),
                _SIGNATURE_TYPE,
            )
            signature_columns = dict(zip(_SIGNATURE_TYPE.names, structs.flatten()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "key": batch["key"], **signature_columns}
            )

    schema = (
        "key string, size long, set_id binary, prefix array<long>, bitmap array<long>"
    )
    keyed_docs = docs.selectExpr("doc_id", f"{DOCUMENT_KEY_SQL} AS key", "text")
    return map_batches(
        keyed_docs, compute_batch_signatures, f"{column_ddl(docs, 'doc_id')}, {schema}"
    )
