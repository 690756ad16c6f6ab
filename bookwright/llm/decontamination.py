"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity, in a latent space fitted on
both. Each candidate is verified by computing the longest common subsequence of the item and the surrounding window,
and by searching that window for the item's answer. Similarity also depends on an item's context and on the rest of
the corpus, so every window with enough of an item's words to be a leak is verified too, regardless of similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.arrays import RaggedArray, split_batches
from bookwright.llm.frames import (
    DOCUMENT_KEY_SQL,
    column_ddl,
    expand_repeats,
    map_batches,
    store,
    materialize_result,
    exclude_documents,
)
from bookwright.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    build_vocabulary,
    iter_encoded_batches,
    count_corpus_frequencies,
    cut_passages,
    randomised_svd,
    encode_words,
)
from bookwright.llm.rare_words import RareWordIndex

_STRIDE = PASSAGE_WORDS // 2
_CLOSING_WORDS = 4
_MIN_ITEM_WEIGHT = 1000
_COSINE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search parameters and thresholds for leak detection.

    A leak is a document window that contains ``min_overlap`` of an item's words in order, or
    ``min_overlap_with_answer`` of them plus the item's answer verbatim. It must share ``min_shared_words``, or
    every word of a shorter item. The benchmark is processed in blocks of about ``block_bytes`` to bound the data
    sent to tasks, and each block has its own latent space. Leaks below ``min_cosine`` are still detected.
    """

    rank: int = 256
    svd_passes: int = 1
    common_terms: int = 2000
    min_cosine: float = 0.6
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.55
    min_shared_words: int = 8
    block_bytes: int = 200_000


class CandidateMatch(NamedTuple):
    """A pair of similar passages, with the implied word offset of the item's start in the text."""

    text: int
    item: int
    start: int
    cosine: float


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``key``, ``item_id`` and match evidence.

    The evidence is ``cosine`` (passage similarity), ``overlap`` (fraction of the item's words) and ``answer_found``.
    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``, which defaults to the item's last words.
    Case and punctuation are ignored. Texts and items that are null or have no words never match, duplicate
    rows in either table count once, null IDs are reported as null, and other columns are ignored.
    """
    return materialize_result(
        docs.sparkSession, lambda: _compute_leaks(docs, benchmark, config), "leaks"
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag, ``leaked_items`` count and top-scoring leak."""
    leak_stats = leaks.groupBy("key").agg(
        F.count("*").alias("leaked_items"),
        F.expr("max(struct(overlap, answer_found, item_id, cosine)) AS strongest"),
    )
    doc_counts = docs.groupBy("doc_id", F.expr(DOCUMENT_KEY_SQL).alias("key")).agg(
        F.count("*").alias("repeats")
    )
    return (
        expand_repeats(doc_counts.join(leak_stats, "key", "left"), "key")
        .fillna({"leaked_items": 0})
        .selectExpr(
            "doc_id", "leaked_items > 0 AS contaminated", "leaked_items", "strongest.*"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def fit_latent_space(
    corpus: DataFrame,
    frequencies: np.ndarray,
    items: RaggedArray,
    config: LeakSearchConfig,
) -> LatentSpace:
    """Fit a latent space on an encoded corpus and a set of benchmark items.

    The items' total weight is at least that of the corpus, or their rare words would vanish from the leading
    components. Components are whitened, or the few that separate languages would dominate the rest. Components
    much weaker than a single item are damped instead, as they capture only an item's context.
    For downscaling, the corpus's contribution to a component is capped at that of the items, or a frequently
    repeated passage would suppress the component of the item it contains.
    """
    queries = cut_passages(items, _STRIDE)
    vocabulary = build_vocabulary(frequencies, queries, config.common_terms)
    weight = max(frequencies[0] / max(len(queries.text), 1), _MIN_ITEM_WEIGHT)
    singular_values, vectors = randomised_svd(
        corpus, queries, weight, vocabulary, config.rank, config.svd_passes
    )
    item_energy = weight * np.square(
        LatentSpace(vocabulary, vectors.astype(np.float32)).project(queries)
    ).sum(axis=0)
    magnitudes = np.stack(
        [singular_values, np.minimum(singular_values, np.sqrt(2 * item_energy))]
    )
    scales = (magnitudes / (magnitudes**2 + weight / 4)).max(axis=0)
    return LatentSpace(vocabulary, (vectors * scales).astype(np.float32, order="C"))


class ItemIndex:
    """A similarity search index over the passage embeddings of benchmark items."""

    def __init__(self, items: RaggedArray, space: LatentSpace) -> None:
        self._space = space
        self._passages = cut_passages(items, _STRIDE)
        self._vectors = space.embed(self._passages).T.copy()

    def candidates(
        self, texts: RaggedArray, min_cosine: float
    ) -> Iterator[CandidateMatch]:
        """Yield every (text passage, item passage) pair with a cosine similarity of at least ``min_cosine``."""
        passages = cut_passages(texts, _STRIDE)
        vectors = self._space.embed(passages)
        batch_size = _COSINE_BATCH_SIZE // max(self._vectors.shape[1], 1) + 1
        for offset in range(0, len(vectors), batch_size):
            cosines = vectors[offset : offset + batch_size] @ self._vectors
            passage_idx, query_idx = np.unravel_index(
                np.flatnonzero(cosines >= min_cosine), cosines.shape
            )
            starts = (
                passages.start[offset + passage_idx] - self._passages.start[query_idx]
            )
            columns = (
                passages.text[offset + passage_idx],
                self._passages.text[query_idx],
                starts,
                cosines[passage_idx, query_idx],
            )
            yield from map(CandidateMatch, *(column.tolist() for column in columns))

    def cosine(self, window: np.ndarray, item_idx: int) -> float:
        """Return the maximum cosine similarity between the window's passages and the item's passages."""
        vectors = self._space.embed(
            cut_passages(RaggedArray(window, np.array([0, len(window)])), _STRIDE)
        )
        return float(
            (vectors @ self._vectors[:, self._passages.text == item_idx]).max()
        )


class BenchmarkItem:
    """A benchmark item preprocessed for matching against text windows."""

    def __init__(self, words: np.ndarray, answer: np.ndarray) -> None:
        self.size = len(words)
        self.answer = answer if len(answer) else words[-_CLOSING_WORDS:]
        self._slack = PASSAGE_WORDS + self.size // 4
        self.width = self.size + len(self.answer) + 2 * self._slack
        self._places: dict[int, int] = {}
        for position, word in enumerate(words.tolist()):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def shared_words(self, window: np.ndarray) -> int:
        """Return the longest common subsequence length, using the bit-parallel algorithm (Hyyrö, 2004)."""
        row = full_mask = (1 << self.size) - 1
        for position_mask in filter(None, map(self._places.get, window.tolist())):
            matched = row & position_mask
            row = (row + matched | row - matched) & full_mask
        return self.size - row.bit_count()

    def least_shared(self, config: LeakSearchConfig) -> int:
        """Return the minimum number of words a leak must share with the item."""
        min_overlap_words = sum(
            count / self.size < config.min_overlap_with_answer
            for count in range(self.size)
        )
        return max(min_overlap_words, min(config.min_shared_words, self.size))

    def judge(
        self, text: np.ndarray, start: int, config: LeakSearchConfig
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if the item is leaked near word offset ``start``, otherwise None."""
        window_start = start - self._slack
        return self._verdict(
            text[max(window_start, 0) : window_start + self.width], config
        )

    def strongest(
        self, text: np.ndarray, starts: range, config: LeakSearchConfig
    ) -> tuple[float, bool, int] | None:
        """Return ``(overlap, answer_found, start)`` for the top leak among the windows at ``starts``, or None."""
        upper_bound = self._verdict(text[starts[0] : starts[-1] + self.width], config)
        if not upper_bound:
            return None
        # No window can outscore the combined span. The middle one usually reaches that bound, so try it first.
        leaks, middle = [], len(starts) // 2
        for start in chain(starts[middle:], starts[:middle]):
            if score := self.judge(text, start + self._slack, config):
                leaks.append((*score, start))
                if score == upper_bound:
                    break
        return max(leaks, default=None)

    def _verdict(
        self, window: np.ndarray, config: LeakSearchConfig
    ) -> tuple[float, bool] | None:
        lcs_length = self.shared_words(window)
        overlap = lcs_length / self.size
        if (
            lcs_length < min(config.min_shared_words, self.size)
            or overlap < config.min_overlap_with_answer
        ):
            return None
        answer_found = self.answer.tobytes() in window.tobytes()
        return (
            (overlap, answer_found)
            if answer_found or overlap >= config.min_overlap
            else None
        )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    answer_sql = "answer" if "answer" in benchmark.columns else "NULL"
    items = benchmark.selectExpr(
        "item_id", "text", f"CAST({answer_sql} AS string) AS answer"
    ).distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws('', text, answer)))"
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / config.block_bytes)

    corpus = store(_encode_documents(docs), "words")
    frequencies = count_corpus_frequencies(corpus)
    schema = (
        f"{column_ddl(docs, 'doc_id')}, key string, {column_ddl(items, 'item_id')}, "
        "cosine double, overlap double, answer_found boolean"
    )
    block_leaks = []
    for block_idx in range(num_blocks):
        block = (
            items.filter(f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_idx}")
            .toArrow()
            .sort_by("text")
        )
        space = fit_latent_space(
            corpus, frequencies, encode_words(block["text"]), config
        )
        block_leaks.append(
            store(
                _scan_corpus(corpus, frequencies, block, space, config, schema), "leaks"
            )
        )
    best_evidence = F.expr("max(struct(overlap, answer_found, cosine)) AS evidence")
    leaks = (
        reduce(DataFrame.union, block_leaks)
        .groupBy("doc_id", "key", "item_id")
        .agg(best_evidence)
    )
    return leaks.select("doc_id", "key", "item_id", "evidence.*")


def _encode_documents(docs: DataFrame) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.drop_columns("text").append_column(
                "words", encode_words(batch["text"]).to_binary()
            )

    keyed = docs.selectExpr("doc_id", f"{DOCUMENT_KEY_SQL} AS key", "text")
    return map_batches(
        keyed, encode_batches, f"{column_ddl(docs, 'doc_id')}, key string, words binary"
    )


def _scan_corpus(
    corpus: DataFrame,
    frequencies: np.ndarray,
    block: pa.Table,
    space: LatentSpace,
    config: LeakSearchConfig,
    schema: str,
) -> DataFrame:
    words = encode_words(block["text"])
    item_ids = block["item_id"].combine_chunks()
    index = ItemIndex(words, space)
    items = list(map(BenchmarkItem, words.rows(), encode_words(block["answer"]).rows()))
    min_shared = [item.least_shared(config) for item in items]
    widths = [item.width for item in items]
    rare_word_index = RareWordIndex(words, frequencies, min_shared, widths)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_encoded_batches(batches):
            leaks = {}
            for text_idx, item_idx, start, cosine in index.candidates(
                texts, config.min_cosine
            ):
                if score := items[item_idx].judge(texts.row(text_idx), start, config):
                    leaks[text_idx, item_idx] = max(
                        (*score, cosine), leaks.get((text_idx, item_idx), ())
                    )
            for text_idx, item_idx, window_starts in rare_word_index.stretches(texts):
                leak = items[item_idx].strongest(
                    texts.row(text_idx), window_starts, config
                )
                if leak and leak[:2] > leaks.get((text_idx, item_idx), ())[:2]:
                    overlap, answer_found, window_start = leak
                    window = texts.row(text_idx)[
                        window_start : window_start + items[item_idx].width
                    ]
                    leaks[text_idx, item_idx] = (
                        overlap,
                        answer_found,
                        index.cosine(window, item_idx),
                    )
            if leaks:
                (text_idx, item_idx), (overlap, answer_found, cosine) = np.array(
                    list(leaks)
                ).T, zip(*leaks.values())
                doc_columns = {
                    name: batch[name].take(text_idx) for name in ("doc_id", "key")
                }
                evidence = {
                    "cosine": cosine,
                    "overlap": overlap,
                    "answer_found": answer_found,
                }
                yield pa.record_batch(
                    {**doc_columns, "item_id": item_ids.take(item_idx), **evidence}
                )

    return map_batches(corpus, scan_batches, schema)
