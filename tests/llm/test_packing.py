"""Tests for tokenization, chunking and packing, using the reference tokenizer and sequence round trips."""

import os
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from bookwright.llm.jobs import packing_layout, read_table, build_training_pieces
from bookwright.llm.packing import SumIndex, assemble_sequences, pack, plan_patterns
from bookwright.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, values

FRAGMENTS = [*" \n\t\x1c\x85\xa0 　aé文1.'", "  ", "'s", "the", "\n\n", "<|endoftext|>"]


def definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_reference_encoder(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_str(definition(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows):
    encode = load_reference_encoder()
    for doc_id, text in rows:
        ids = np.array([*encode(text), 2], TOKEN_ID_DTYPE)
        for piece, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            yield doc_id, piece, max(end - 1024, 0), ids[
                max(end - 1024, 0) : end
            ].tobytes()


def sequence_lengths(packed_df):
    end_offsets = Counter()
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= 1024
    )
    return end_offsets


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("bookwright.llm.tokens._CACHED_WORDS", 200)
    encoder = CachingEncoder(definition(name))
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        some.lists(
            some.none()
            | some.lists(some.sampled_from(FRAGMENTS)).map("".join)
            | some.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [ids.tolist() for ids in encoded.rows()] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_caching_encoder_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        "bookwright.llm.tokens._hashes", lambda words: words.lengths.astype(np.uint64)
    )
    encoder = CachingEncoder(definition())
    reference_encode = load_reference_encoder()
    for texts in ([prose(1), prose(2)], [prose(2), None, prose(3)], [prose(1)]):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts)).rows()] == list(
            map(reference_encode, texts)
        )


@settings(deadline=None, database=None)
@given(some.lists(some.integers(1, 20), min_size=1, max_size=12), some.integers(0, 3))
def test_sum_index_finds_complement_iff_one_exists(lengths, size):
    index = SumIndex(Counter(lengths * 2), 20)
    for length in lengths:
        index.add(length, -1)
    result = index.complete(lengths[0], 20, size)
    assert bool(result) == any(
        lengths[0] + sum(complement) == 20
        for complement in combinations(lengths[1:], size)
    )
    assert not result or (sum(result) == 20 and Counter(result) <= Counter(lengths))


@settings(deadline=None, database=None)
@given(
    some.dictionaries(
        some.integers(1, 64), some.integers(1, 5) | some.integers(1, 10**12)
    )
)
def test_plan_uses_each_piece_once_within_capacity(histogram):
    used_counts = Counter()
    for pieces, num_sequences in plan_patterns(histogram, 64):
        assert 0 < sum(pieces.elements()) <= 64 and num_sequences > 0
        used_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert used_counts == Counter(histogram)


def test_complement_packing_outperforms_best_fit_decreasing():
    # Best-fit decreasing needs 11 sequences for this histogram.
    assert (
        sum(
            pattern.sequences
            for pattern in plan_patterns({51: 6, 27: 6, 26: 6, 23: 12}, 100)
        )
        == 9
    )


def test_edge_case_documents_round_trip_through_sequences(odd_docs):
    packed_df = pack(build_training_pieces(odd_docs), 1024)
    sequence_lengths(packed_df)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.collect()
    ]
    assert Counter(actual) == Counter(expected_pieces(EDGE_CASE_ROWS))


def test_splits_only_documents_exceeding_capacity(spark):
    pieces_df = build_training_pieces(
        documents(spark, [(1, " the" * 1023), (2, " the" * 1024)])
    )
    assert values(pieces_df, "doc_id", "start", "length") == [
        (1, 0, 1024),
        (2, 0, 1),
        (2, 1, 1024),
    ]


def test_packs_sample_data_with_high_utilization(spark, data_dir):
    packed_df = packing_layout(spark, str(data_dir / "sf0.01"))
    rows = (
        read_table(spark, data_dir / "sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (*piece_key, zlib.crc32(ids)) for *piece_key, ids in expected_pieces(rows)
    )
    assert (
        collect_row_counts(packed_df, "doc_id", "piece", "start", "ids_crc32")
        == expected
    )
    lengths = sequence_lengths(packed_df)
    assert lengths.total() / (1024 * len(lengths)) > 0.995


def test_preserves_extra_columns(spark):
    pieces_df = with_conflicting_columns(
        make_df(spark, [(1, 0), (1, 0)], "doc_id long, piece int")
    )
    packed_df = pack(pieces_df.withColumn("length", pieces_df.doc_id * 4), 8)
    assert values(packed_df, "sequence_id", "offset", "row") == [
        (0, 0, "theirs"),
        (0, 4, "theirs"),
    ]


def test_empty_input_returns_no_pieces(no_docs):
    assert pack(build_training_pieces(no_docs), 1024).count() == 0


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(make_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 8)
