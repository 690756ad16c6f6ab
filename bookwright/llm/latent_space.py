"""Latent semantic analysis of passages using TF-IDF vectors and a distributed randomized SVD.

The passage matrix A is never materialized. Each task computes A^T A Omega for its own passages, where Omega is
a thin test matrix. The partial products are summed, and the right singular vectors are recovered from the sum
(Halko, Martinsson and Tropp, 2011, using the Nystrom method for positive semidefinite matrices).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bookwright.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    normalize_texts,
    from_binary,
    is_run_start,
    split_batches,
    ragged_indices,
    hash_words,
)
from bookwright.llm.frames import sum_over_partitions

PASSAGE_WORDS = 32
# Words are hashed to term ids. Term 0 pads short passages, and its frequency slot stores the total passage count.
_TERM_BUCKETS = (1 << 19) + 1
_OVERSAMPLING = 16
_ROWS_IN_CACHE = 32


class Passages(NamedTuple):
    """Word windows, each with a source ``text`` index, a ``start`` offset, and distinct ``terms`` with ``counts``."""

    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class Vocabulary(NamedTuple):
    """The ``idf`` and passage matrix column of each term. Out-of-vocabulary terms map to column 0."""

    idf: np.ndarray
    columns: np.ndarray

    def vectors(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return TF-IDF column indices and weights, L2-normalized before out-of-vocabulary terms are zeroed."""
        weights = np.log1p(passages.counts) * self.idf.take(passages.terms)
        columns = self.columns.take(passages.terms)
        return columns, _normalize_rows(weights) * (columns > 0)


class LatentSpace(NamedTuple):
    """A vocabulary and the latent coordinates of each of its columns."""

    vocabulary: Vocabulary
    basis: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' TF-IDF vectors into the latent space."""
        return _sparse_matmul(*self.vocabulary.vectors(passages), self.basis)

    def embed(self, passages: Passages) -> np.ndarray:
        """Return L2-normalized embeddings for cosine similarity. Passages with no known terms get a zero vector."""
        return _normalize_rows(self.project(passages))


def encode_words(texts: pa.Array) -> RaggedArray:
    """Hash each alphanumeric word to a case-insensitive 32-bit code."""
    hashes, offsets = hash_words(normalize_texts(texts, digits=True))
    return RaggedArray(hashes.astype(np.uint32), offsets)


def codes_to_terms(codes: np.ndarray) -> np.ndarray:
    """Map word codes to hashed term ids."""
    return codes % (_TERM_BUCKETS - 1) + 1


def iter_encoded_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield small batches, each paired with the word codes from its binary ``words`` column."""
    return (
        (batch, from_binary(batch["words"], np.uint32))
        for batch in split_batches(batches, "words")
    )


def cut_passages(words: RaggedArray, stride: int = PASSAGE_WORDS) -> Passages:
    """Split each text into windows starting every ``stride`` words. The last is shifted back to keep it full length."""
    max_start = np.maximum(words.lengths - PASSAGE_WORDS, 0)
    text_idx, window_idx = ragged_indices(
        np.where(words.lengths > 0, -(-max_start // stride) + 1, 0)
    )
    start = np.minimum(window_idx * stride, max_start[text_idx])
    padded_terms = np.concatenate(
        [codes_to_terms(words.values), np.zeros(PASSAGE_WORDS, np.uint32)]
    )
    terms = np.lib.stride_tricks.sliding_window_view(padded_terms, PASSAGE_WORDS)[
        words.bounds[text_idx] + start
    ]
    terms *= np.arange(PASSAGE_WORDS) < words.lengths[text_idx, None]
    terms.sort(axis=1)

    is_first = is_run_start(terms.ravel())
    is_first[::PASSAGE_WORDS] = True
    run_starts = np.flatnonzero(is_first)
    counts = np.zeros(terms.size, np.float32)
    counts[run_starts] = np.diff(run_starts, append=terms.size)
    return Passages(text_idx, start, terms, counts.reshape(terms.shape) * (terms > 0))


def count_term_frequencies(passages: Passages) -> np.ndarray:
    """Count the passages that contain each term."""
    frequencies = np.bincount(
        passages.terms[passages.counts > 0], minlength=_TERM_BUCKETS
    )
    frequencies[0] = len(passages.text)
    return frequencies


def count_corpus_frequencies(corpus: DataFrame) -> np.ndarray:
    """Sum ``count_term_frequencies`` over all passages in a DataFrame of encoded ``words``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        batch_counts = (
            count_term_frequencies(cut_passages(words))
            for _, words in iter_encoded_batches(batches)
        )
        return sum(batch_counts, np.zeros(_TERM_BUCKETS, np.int64))

    return sum_over_partitions(
        corpus.select("words"), count_partition, [_TERM_BUCKETS], np.int64
    )


def build_vocabulary(
    frequencies: np.ndarray, queries: Passages, top_k: int
) -> Vocabulary:
    """Build a vocabulary of all query terms and the ``top_k`` most frequent corpus terms, with IDF over both."""
    query_frequencies = count_term_frequencies(queries)
    total_frequencies = frequencies + query_frequencies
    is_selected = query_frequencies > 0
    is_selected[np.argsort(-frequencies, kind="stable")[: top_k + 1]] = True
    is_selected[0] = False
    is_selected &= total_frequencies > 0
    idf = np.log((total_frequencies[0] + 1) / (total_frequencies + 0.5))
    return Vocabulary(
        idf.astype(np.float32), (np.cumsum(is_selected) * is_selected).astype(np.int32)
    )


def randomised_svd(
    corpus: DataFrame,
    queries: Passages,
    query_weight: float,
    vocabulary: Vocabulary,
    rank: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors (as columns) of the corpus and query passages.

    Query passages are weighted by ``query_weight``. Every pass over the corpus after the first is a power iteration.
    """
    num_columns = int(vocabulary.columns.max()) + 1
    sketch = np.random.default_rng(0).standard_normal(
        (num_columns, min(rank + _OVERSAMPLING, num_columns))
    )
    for _ in range(passes):
        omega = np.linalg.qr(sketch)[0].astype(np.float32, order="C")
        sketch = _corpus_gram_matmul(corpus, vocabulary, omega).astype(np.float64)
        sketch += query_weight * _gram_matmul(queries, vocabulary, omega)

    eigvals, eigvecs = np.linalg.eigh(omega.T @ sketch)
    above_tol = eigvals > 1e-5 * eigvals.max()
    vectors, values, _ = np.linalg.svd(
        sketch @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])),
        full_matrices=False,
    )
    return values[:rank], vectors[:, :rank]


def _corpus_gram_matmul(
    corpus: DataFrame, vocabulary: Vocabulary, omega: np.ndarray
) -> np.ndarray:
    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        products = (
            _gram_matmul(cut_passages(words), vocabulary, omega)
            for _, words in iter_encoded_batches(batches)
        )
        return sum(products, np.zeros_like(omega))

    return sum_over_partitions(
        corpus.select("words"), multiply_partition, omega.shape, np.float32
    )


def _gram_matmul(
    passages: Passages, vocabulary: Vocabulary, omega: np.ndarray
) -> np.ndarray:
    """Multiply A^T A by the dense matrix ``omega``, where A is the TF-IDF matrix of ``passages``."""
    columns, weights = vocabulary.vectors(passages)
    projected = _sparse_matmul(columns, weights, omega)

    # A^T uses the same fixed-width row layout as A. Frequent terms span several rows, which are summed at the end.
    nonzero_idx = np.flatnonzero(weights)
    sorted_keys = np.sort(
        columns.ravel()[nonzero_idx].astype(np.int64) << 32 | nonzero_idx
    )
    column_idx = sorted_keys >> 32
    nonzero_idx = sorted_keys & 0xFFFFFFFF
    nnz_per_column = np.bincount(column_idx, minlength=len(omega))
    num_rows = -(-nnz_per_column // PASSAGE_WORDS)
    positions = (
        lengths_to_offsets(num_rows)[column_idx] * PASSAGE_WORDS
        + ragged_indices(nnz_per_column)[1]
    )
    passage_idx = np.zeros((num_rows.sum(), PASSAGE_WORDS), np.int64)
    values = np.zeros(passage_idx.shape, np.float32)
    passage_idx.ravel()[positions], values.ravel()[positions] = (
        nonzero_idx // PASSAGE_WORDS,
        weights.ravel()[nonzero_idx],
    )
    product = np.zeros_like(omega)
    product[num_rows > 0] = np.add.reduceat(
        _sparse_matmul(passage_idx, values, projected),
        lengths_to_offsets(num_rows)[:-1][num_rows > 0],
    )
    return product


def _sparse_matmul(
    columns: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix with a fixed number of entries per row by a dense matrix."""
    product = np.empty((len(columns), 1, dense.shape[1]), np.float32)
    for start in range(0, len(columns), _ROWS_IN_CACHE):
        rows = slice(start, start + _ROWS_IN_CACHE)
        np.matmul(
            weights[rows, None, :], dense.take(columns[rows], axis=0), out=product[rows]
        )
    return product[:, 0]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in place."""
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + np.float32(1e-30))[
        :, None
    ]
    return vectors
