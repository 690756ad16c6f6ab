"""Test content-defined chunking, and chunk deduplication against a Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

from bookwright.llm.jobs import documents_without_repeated_lines, read_table
from bookwright.llm.line_dedup import split_line_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    prose,
)
from tests.support import values


def lines(start_seed, count):
    return [prose(seed, 8) for seed in range(start_seed, start_seed + count)]


def reference_chunk_dedup(docs):
    """Split texts at local minima of the rolling hash and drop repeated chunks that meet the minimum size."""
    seen, texts = set(), []
    for doc_id, text, hashes in values(
        docs, "doc_id", "text", r"transform(split(text, '\n'), line -> xxhash64(line))"
    ):
        rotated = [(value << 1 | value >> 63 & 1) % 2**64 for value in [0, *hashes]]
        rolling_hashes = [
            ((value ^ previous) + 2**63) % 2**64
            for value, previous in zip(hashes, rotated)
        ]
        boundaries = [
            n + 1
            for n in range(1, len(rolling_hashes) - 1)
            if rolling_hashes[n - 1] > rolling_hashes[n] <= rolling_hashes[n + 1]
        ]
        retained_chunks = []
        for start, end in zip([0, *boundaries], [*boundaries, len(rolling_hashes)]):
            chunk = "\n".join(text.split("\n")[start:end])
            if chunk not in seen or end - start < 2 or len(chunk.encode()) < 32:
                retained_chunks.append(chunk)
            seen.add(chunk)
        texts.append((doc_id, "\n".join(retained_chunks)))
    return texts


def test_chunks_reassemble_into_original_text(odd_docs):
    chunks_by_key = defaultdict(list)
    for key, _, chunk in values(
        split_line_chunks(odd_docs).distinct(), "key", "first_line", "chunk"
    ):
        chunks_by_key[key].append(chunk)
    assert Counter(map("\n".join, chunks_by_key.values())) == Counter(
        text for _, text in set(EDGE_CASE_ROWS) if text is not None
    )


def test_removes_repeated_passage_at_any_offset(spark):
    passage = lines(0, 40)
    rows = [
        (n, "\n".join([*lines(100 * n, n), *passage, *lines(100 * n + 50, 3)]))
        for n in range(1, 12)
    ]
    deduped_texts = dict(
        values(remove_repeated_chunks(documents(spark, rows)), "doc_id", "text")
    )
    assert deduped_texts[1] == rows[0][1]
    for doc_id, text in rows[1:]:
        removed_lines = set(text.split("\n")) - set(deduped_texts[doc_id].split("\n"))
        assert set(passage[6:-6]) <= removed_lines <= set(passage)


def test_random_repeats_match_reference(large_scale):
    rng = random.Random(3)
    blocks = [lines(10 * n, n % 9) for n in range(20)] + [
        [""],
        ["", "a"],
        ["same line again"] * 9,
    ]
    texts = [
        "\n".join(sum(rng.choices(blocks, k=rng.randrange(7)), [])) for _ in range(300)
    ]
    docs = documents(large_scale, enumerate(texts))
    assert values(
        remove_repeated_chunks(docs), "doc_id", "text"
    ) == reference_chunk_dedup(docs)


def test_sample_data_matches_reference_without_python_udfs(spark, data_dir):
    result_df = documents_without_repeated_lines(spark, str(data_dir / "sf0.01"))
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(result_df, "doc_id", "text") == reference_chunk_dedup(
        read_table(spark, data_dir / "sf0.01", "documents")
    )
    assert result_df.filter("removed_lines > 0").count() > 20


def test_preserves_edge_case_rows_and_empties_later_duplicate(spark, odd_docs, no_docs):
    duplicates_df = documents(spark, [(7, LONG_TEXT), (None, LONG_TEXT)])
    result_df = remove_repeated_chunks(
        odd_docs.unionByName(duplicates_df, allowMissingColumns=True)
    )
    assert sorted(result_df.columns) == sorted(odd_docs.columns)
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, (7, LONG_TEXT), (None, "")]
    )
    assert remove_repeated_chunks(no_docs).count() == 0
