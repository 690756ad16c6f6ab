"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases found in a language's reference text, using a suffix
automaton that takes one transition per byte. Each phrase costs log2(reference size) bits, and the predicted
language is the one with the lowest cost per byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.arrays import (
    RaggedArray,
    normalize_texts,
    split_batches,
    ragged_indices,
)
from bookwright.llm.frames import column_ddl, map_batches

UNDETERMINED = "und"
_PASSAGE_CHARS = 160
_BLOCK_BYTES = 512
# Normalized text never contains a zero byte, so it is safe to use for block padding.
_PADDING = 0


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as a dense transition table, in which a mismatch starts a new phrase.

    Each state is encoded as its row offset. The first symbol of a phrase transitions to one of the first
    ``alphabet`` rows. The next row is the start state, which is also the target of padding transitions.
    """

    symbols: np.ndarray
    table: np.ndarray
    alphabet: int
    bits_per_phrase: float


def fit_language_models(
    docs: DataFrame, max_passages: int = 300, max_languages: int = 200
) -> dict[str, SuffixAutomaton]:
    """Build an automaton per ``lang`` from 160-character passages of up to ``max_passages`` of its documents.

    Documents are sampled by hashing them into ``max_passages`` buckets and taking the lowest hash in each. Rows
    with a null language or no letters are ignored, and passages are deduplicated. Raises ``ValueError`` if there
    are more than ``max_languages`` languages.
    """
    passage_sql = f"substr(text, greatest(1, (length(text) - {_PASSAGE_CHARS}) DIV 2), {_PASSAGE_CHARS}) AS passage"
    sample = (
        docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .selectExpr("doc_id", "lang", passage_sql)
        .withColumn("draw", F.xxhash64("doc_id", "passage"))
        .groupBy("lang", F.pmod("draw", F.lit(max_passages)))
        .agg(F.min_by("passage", "draw").alias("passage"))
        .groupBy("lang")
        .agg(F.expr("array_join(sort_array(collect_set(passage)), ' ')"))
        .take(max_languages + 1)
    )
    if len(sample) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    return {
        lang: build_automaton(_normalize_words(pa.array([reference])).values)
        for lang, reference in sorted(sample)
    }


def identify_languages(
    docs: DataFrame, models: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``match_length`` (mean bytes per phrase) for each row.

    The full text is parsed in 512-byte blocks. The prediction is ``und``, with zero score and match length, if
    the text is null or has no letters, or if ``models`` is empty. Ties go to the language that sorts first.
    Duplicate rows and null ids get no special handling, and predictions depend only on ``text``.
    """
    models_bc = _broadcast_automata(docs, models)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_predict(batch["text"], models_bc.value)}
            )

    schema = f"{column_ddl(docs, 'doc_id')}, lang_pred string, score double, match_length double"
    return map_batches(docs.select("doc_id", "text"), predict_batches, schema)


def filter_by_language(
    docs: DataFrame,
    models: dict[str, SuffixAutomaton],
    min_score: float = 0.5,
    min_match_length: float = 2.0,
) -> DataFrame:
    """Keep the rows whose text confidently matches one of the language ``models``, preserving all columns.

    A row is dropped if its text has no letters, no language reaches ``min_score``, or the best language averages
    fewer than ``min_match_length`` bytes per phrase (e.g. for an unknown script). If ``models`` is empty, only
    texts without letters are dropped.
    """
    models_bc = _broadcast_automata(docs, models)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            predictions = _predict(batch["text"], models_bc.value)
            is_confident = (predictions["score"] >= min_score) & (
                predictions["match_length"] >= min_match_length
            )
            yield batch.select(["row"]).filter(
                _has_letter(batch["text"]) & (is_confident | (not models_bc.value))
            )

    rows = docs.select("text", F.struct("*").alias("row"))
    return map_batches(rows, filter_batches, rows.drop("text").schema).select("row.*")


def build_automaton(reference: np.ndarray) -> SuffixAutomaton:
    """Build the suffix automaton of a byte array using the online construction of Blumer et al. (1985)."""
    # Symbol 0 is padding and symbol 1 is any byte missing from the reference.
    unique_bytes = np.unique(reference)
    alphabet_size = len(unique_bytes) + 2
    symbols = np.ones(256, np.uint8)
    symbols[unique_bytes], symbols[_PADDING] = np.arange(2, alphabet_size), 0

    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in symbols[reference].tolist():
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]

    entry_rows = [
        transitions[transitions[0][symbol]] if symbol in transitions[0] else {}
        for symbol in range(alphabet_size)
    ]
    rows = [*entry_rows, {}, *transitions[1:]]
    table = np.tile(
        np.array([alphabet_size, *range(1, alphabet_size)], np.int32), (len(rows), 1)
    )
    for row, targets in enumerate(rows):
        for symbol, target in targets.items():
            table[row, symbol] = alphabet_size + target
    return SuffixAutomaton(
        symbols,
        table.ravel() * alphabet_size,
        alphabet_size,
        float(np.log2(len(reference) + 1)),
    )


def count_phrases(texts: RaggedArray, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Count phrases for each non-empty text (rows) and automaton (columns). Parsing is vectorized across blocks."""
    block_counts = -(-texts.lengths // _BLOCK_BYTES)
    padded = b"".join(
        text.tobytes() + bytes([_PADDING]) * (-len(text) % _BLOCK_BYTES)
        for text in texts.rows()
    )
    transposed = np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK_BYTES).T.tobytes()
    block_to_text, _ = ragged_indices(block_counts)
    counts = []
    for symbols, table, alphabet_size, _ in automata:
        start_state = alphabet_size * alphabet_size
        state = np.full(len(block_to_text), start_state, np.int32)
        phrase_counts = np.zeros(len(block_to_text), np.int16)
        for step_symbols in np.frombuffer(
            transposed.translate(symbols.tobytes()), np.uint8
        ).reshape(_BLOCK_BYTES, -1):
            state = table.take(state + step_symbols)
            phrase_counts += state < start_state
        counts.append(np.bincount(block_to_text, phrase_counts))
    return np.column_stack(counts)


def _broadcast_automata(
    docs: DataFrame, models: dict[str, SuffixAutomaton]
) -> Broadcast:
    """Broadcast the automata as plain tuples, so each Python worker holds a single copy."""
    return docs.sparkSession.sparkContext.broadcast(
        {lang: tuple(automaton) for lang, automaton in models.items()}
    )


def _predict(texts: pa.Array, models: dict[str, tuple]) -> dict[str, np.ndarray]:
    if not models:
        zeros = np.zeros(len(texts))
        return {
            "lang_pred": np.full(len(texts), UNDETERMINED),
            "score": zeros,
            "match_length": zeros,
        }
    normalized = _normalize_words(texts)
    has_letter = _has_letter(texts)
    phrase_counts = count_phrases(normalized, list(models.values()))
    bits = np.array([bits_per_phrase for *_, bits_per_phrase in models.values()])
    costs = phrase_counts * bits / bits.max()
    best_idx = costs.argmin(axis=1)
    # Softmax over negative costs: each extra phrase reduces a language's likelihood by a factor of e.
    score = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
    return {
        "lang_pred": np.where(
            has_letter, np.array(list(models))[best_idx], UNDETERMINED
        ),
        "score": score * has_letter,
        "match_length": normalized.lengths
        / phrase_counts[np.arange(len(best_idx)), best_idx]
        * has_letter,
    }


def _normalize_words(texts: pa.Array) -> RaggedArray:
    """Normalize texts to lowercase words, each followed by one space. Output rows are never empty."""
    data, offsets = normalize_texts(texts, digits=False)
    is_space = data == ord(" ")
    is_extra_space = np.concatenate([[False], is_space[1:] & is_space[:-1]])
    is_extra_space[offsets[:-1]] = False
    return RaggedArray(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
