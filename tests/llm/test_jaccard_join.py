"""Test the grouped prefix-filter join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from bookwright.llm.jaccard_join import (
    JaccardJoin,
    _join_sets_to_pairs,
    drop_near_duplicates,
)
from bookwright.llm.jobs import near_copies, read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    max_partition_fraction,
    prose,
    words,
)
from tests.support import values


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width, 0) + 1)
        if tokens
    )


def brute_force_jaccard_join(rows, width, threshold):
    """Return the connected components and the edges between distinct shingle sets, identified by smallest doc id."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in sorted(rows)}
    representative_ids = set(
        {
            shingle_set: doc_id
            for doc_id, shingle_set in reversed(shingle_sets.items())
        }.values()
    )
    component_ids, edges, min_similarity = (
        {doc_id: doc_id for doc_id in shingle_sets},
        [],
        Fraction(str(threshold)),
    )
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if (overlap := len(set_a & set_b)) and overlap >= min_similarity * len(
            set_a | set_b
        ):
            edges += [(a, b, overlap / len(set_a | set_b))] * (
                {a, b} <= representative_ids
            )
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    ], edges


def count_partners(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    match_counts = (
        (
            sum(
                len(set_a & set_b) >= min_similarity * len(set_a | set_b)
                for set_b in shingle_sets
            )
            - 1
            if set_a
            else 0
        )
        for set_a in shingle_sets
    )
    return Counter(zip((doc_id for doc_id, _ in rows), match_counts))


def generate_near_duplicates(seed):
    """Generate texts by repeatedly applying small edits, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = words(rng, 40)
    header = words(rng, 12)
    texts = [
        header * (n % 2) + rng.choices(vocabulary, k=n)
        for n in (1, 2, 3, 8, 21, 40, 75, 120, 301)
    ]
    for _ in range(350):
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.choice([rng.randint(0, len(text)), len(text)])
            text[position : position + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        texts.append(text)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold", "counter_bits"), [(3, 0.9, 16), (5, 0.8, 0), (1, 0.7, 4)]
)
def test_components_and_edges_match_brute_force(
    large_scale, width, threshold, counter_bits
):
    rows = generate_near_duplicates(width)
    expected_components, expected_edges = brute_force_jaccard_join(
        rows, width, threshold
    )
    join = JaccardJoin(documents(large_scale, rows), width, threshold, counter_bits)
    assert (
        values(join.classes(), "doc_id", "n_shingles", "component_id")
        == expected_components
    )
    assert values(join.links(), "doc_a", "doc_b", "jaccard") == expected_edges
    assert collect_row_counts(
        join.link_counts(), "doc_id", "n_links"
    ) == count_partners(rows, width, threshold)


def test_sample_data_matches_brute_force(spark, data_dir):
    rows = values(read_table(spark, data_dir / "sf0.01", "documents"), "doc_id", "text")
    assert (
        values(near_copies(spark, str(data_dir / "sf0.01")), "*")
        == brute_force_jaccard_join(rows, 3, 0.9)[0]
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words_a = prose(1, 12).split()
    words_b = prose(2, 11).split()
    texts = [
        *map(" ".join, (words_a, words_a[:-1], words_b, words_b[:-1])),
        "Ab\tÉ",
        "aB É",
        "ab é",
    ]
    texts += [LONG_TEXT, f"x {LONG_TEXT}"]
    result_df = JaccardJoin(documents(spark, enumerate(texts)), 3, 0.9).classes()
    assert [label for _, label in values(result_df, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        7,
    ]


def test_large_cluster_is_connected_without_verifying_all_pairs(
    large_scale, monkeypatch
):
    base_words = prose(1, 200).split()
    pair_counts = []
    original_verify = JaccardJoin._verified
    rows = [
        (n, " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]]))
        for n in range(1500)
    ]

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert collect_row_counts(
        JaccardJoin(documents(large_scale, rows), 3, 0.9).classes(), "component_id"
    ) == {(0,): 1500}
    assert sum(pair_counts) < 10 * len(rows)


@pytest.mark.parametrize("sides", ["ab", "ba"])
def test_pairs_with_skewed_join_key_are_spread_across_partitions(many_tasks, sides):
    pairs = many_tasks.range(1, 3000).selectExpr("0L", "id").toDF(*sides)
    result_df = _join_sets_to_pairs(
        pairs, many_tasks.range(3000).selectExpr("id AS set_id", "-id AS size")
    )
    assert values(result_df, "a", "b", "size_a", "size_b") == values(
        pairs, "a", "b", "-a", "-b"
    )
    assert max_partition_fraction(result_df) < 0.6


def test_every_edge_case_row_is_assigned_a_component(odd_docs):
    join = JaccardJoin(odd_docs)
    expected = [
        (None, 0, None),
        (None, 56, None),
        (None, 56, 6),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
    ]
    expected += [
        (5, 56, 5),
        (5, 56, 5),
        (6, 56, 6),
        (6, 56, 6),
        (7, 239_996, 7),
        (8, 1, 8),
        (9, 1, 9),
    ]
    assert values(join.classes(), "doc_id", "n_shingles", "component_id") == expected
    assert collect_row_counts(
        join.link_counts(), "doc_id", "n_links"
    ) == count_partners(EDGE_CASE_ROWS, 5, 0.8)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == dict.fromkeys(
        set(EDGE_CASE_ROWS) - {(None, prose(6))}, 1
    )


def test_empty_input_has_no_components(no_docs):
    join = JaccardJoin(no_docs)
    assert join.classes().count() == join.link_counts().count() == 0
