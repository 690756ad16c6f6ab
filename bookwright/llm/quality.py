"""Document quality scoring with an additive model over simple text statistics.

The features apply to any language with space-delimited words, and the model's lookup tables can be inspected
to explain a document's score.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.additive_model import AdditiveModel, fit_additive_model
from bookwright.llm.arrays import (
    from_binary,
    hash_spans,
    hash_ngrams,
    is_run_start,
    split_batches,
    word_spans,
)
from bookwright.llm.frames import column_ddl, map_batches, store

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "prose_mark_share": _PROSE_PUNCTUATION.encode(),
    "symbol_share": string.punctuation.encode().translate(
        None, _PROSE_PUNCTUATION.encode()
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_HASH_BITS = np.uint64(44)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` array, in ``FEATURES`` order, computed over each row's full text.

    Null and empty texts produce all zeros. Duplicate rows and rows with null ids are processed normally.
    Features depend only on the ``text`` column.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vectors = pa.FixedSizeListArray.from_arrays(
                compute_feature_matrix(batch["text"]).ravel(), len(FEATURES)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "features": vectors.cast(pa.list_(pa.float32())),
                }
            )

    return map_batches(
        docs.select("doc_id", "text"),
        extract_features,
        f"{column_ddl(docs, 'doc_id')}, features array<float>",
    )


def fit_quality_model(
    features: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Fit a model to binary ``quality`` labels, using a hash-based sample of at most ``max_examples`` documents.

    Null labels and null ids are ignored, and conflicting labels for a document are averaged.
    """
    labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("quality")).dropna()
    labelled = store(features.join(labels, "doc_id"), "examples")
    sample_hash = F.xxhash64("doc_id", "features")
    # Downsample before the limit; otherwise every partition would return up to max_examples rows.
    sampled = labelled.filter(
        F.pmod(sample_hash, F.lit(max(labelled.count(), 1))) < max_examples
    )
    examples = sampled.orderBy(sample_hash).limit(max_examples).toArrow()
    return fit_additive_model(
        _to_matrix(examples["features"].combine_chunks()),
        examples["quality"].to_numpy(),
    )


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row from ``extract_text_features``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.probabilities(_to_matrix(batch["features"])),
                }
            )

    return features.mapInArrow(
        score_batches, f"{column_ddl(features, 'doc_id')}, score double"
    )


def compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``FEATURES``."""
    data, bounds = from_binary(texts, end=b"\n")

    def get_doc_indices(positions: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(positions, bounds))
        )

    def sum_by_doc(doc_idx: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc_idx, values, len(texts))

    def measure_repetition(
        doc_idx: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's fraction of items that repeat an earlier item, and its highest item frequency."""
        keys = np.sort(
            doc_idx.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        )
        run_starts = np.flatnonzero(is_run_start(keys))
        counts = np.diff(run_starts, append=len(keys))
        max_counts = np.zeros(len(texts), np.int64)
        np.maximum.at(max_counts, doc_idx[run_starts], counts)
        return (
            sum_by_doc(doc_idx[run_starts], counts - 1)
            / np.maximum(sum_by_doc(doc_idx), 1),
            max_counts,
        )

    features, raw = {}, data.tobytes()
    for name, members in _BYTE_CLASSES.items():
        positions = np.flatnonzero(
            np.frombuffer(
                raw.translate(bytes(byte in members for byte in range(256))), bool
            )
        )
        features[name] = np.diff(np.searchsorted(positions, bounds)) / np.maximum(
            np.diff(bounds) - 1, 1
        )

    starts, lengths = word_spans(data)
    doc_idx, hashes = get_doc_indices(starts), hash_spans(data, starts, lengths)
    features["words"] = sum_by_doc(doc_idx)
    num_words = np.maximum(features["words"], 1)
    features["mean_word_length"] = sum_by_doc(doc_idx, lengths) / num_words
    features["short_word_share"] = (
        sum_by_doc(doc_idx, (lengths <= 3) & _IS_LETTER[data[starts]]) / num_words
    )
    features["long_word_share"] = sum_by_doc(doc_idx, lengths >= 15) / num_words
    features["letterless_word_share"] = (
        sum_by_doc(doc_idx, ~_IS_LETTER[data[starts + (lengths - 1) // 2]]) / num_words
    )
    features["repeated_word_share"], max_counts = measure_repetition(doc_idx, hashes)
    features["top_word_share"] = max_counts / num_words
    same_doc = doc_idx[2:] == doc_idx[:-2]
    features["repeated_trigram_share"], _ = measure_repetition(
        doc_idx[2:][same_doc], hash_ngrams(hashes, 3)[same_doc]
    )

    ends = np.flatnonzero(data == ord("\n"))
    lengths = np.diff(ends, prepend=-1) - 1
    ends = ends[lengths > 0]
    lengths = lengths[lengths > 0]
    doc_idx = get_doc_indices(ends)
    num_lines = np.maximum(sum_by_doc(doc_idx), 1)
    features["words_per_line"] = features["words"] / num_lines
    features["repeated_line_share"], _ = measure_repetition(
        doc_idx, hash_spans(data, ends - lengths, lengths)
    )
    features["finished_line_share"] = (
        sum_by_doc(doc_idx, np.isin(data[ends - 1], list(b'.?!"'))) / num_lines
    )
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
