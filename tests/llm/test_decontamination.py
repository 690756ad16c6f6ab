"""Test randomised SVD against dense SVD, and leak detection against injected leaks and a brute-force scan."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from bookwright.llm import latent_space
from bookwright.llm.decontamination import (
    BenchmarkItem,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from bookwright.llm.jobs import benchmark_leaks, read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, values

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    some.lists(some.integers(0, 5), max_size=90),
    some.lists(some.integers(0, 6), max_size=90),
)
def test_lcs_length_matches_dynamic_programming(item, window):
    lcs_table = np.zeros((len(item) + 1, len(window) + 1), int)
    for i, item_word in enumerate(item):
        for j, window_word in enumerate(window):
            lcs_table[i + 1, j + 1] = max(
                lcs_table[i, j] + (item_word == window_word),
                lcs_table[i, j + 1],
                lcs_table[i + 1, j],
            )
    assert (
        BenchmarkItem(np.array(item), np.array([])).shared_words(np.array(window))
        == lcs_table[-1, -1]
    )


def test_distributed_svd_matches_dense_svd(spark):
    rng = random.Random(1)
    topics = [words(rng, 25) for _ in range(5)]
    encoded = latent_space.encode_words(
        pa.array([" ".join(rng.choices(topics[n % 5], k=n)) for n in range(200)])
    )
    corpus = spark.createDataFrame(
        pa.table({"words": encoded.to_binary()})
    ).repartition(3)
    passages, empty_passages = map(
        latent_space.cut_passages, (encoded, latent_space.encode_words(pa.array([""])))
    )
    vocabulary = latent_space.build_vocabulary(
        latent_space.count_corpus_frequencies(corpus), empty_passages, 1000
    )
    singular_values, components = latent_space.randomised_svd(
        corpus, empty_passages, 1, vocabulary, rank=5, passes=3
    )

    columns, weights = vocabulary.vectors(passages)
    dense = np.zeros((len(columns), len(components)))
    np.add.at(dense, (np.arange(len(columns))[:, None], columns), weights)
    _, exact_singular_values, exact_components = np.linalg.svd(
        dense, full_matrices=False
    )
    assert singular_values == pytest.approx(exact_singular_values[:5], rel=1e-3)
    assert np.linalg.norm(exact_components[:5] @ components, axis=1) == pytest.approx(
        1, rel=1e-3
    )


def test_sample_data_matches_substring_scan(spark, data_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize(text)
        for (text,) in values(
            read_table(spark, data_dir / "sf0.01", "benchmark"), "text"
        )
    ]
    docs = values(read_table(spark, data_dir / "sf0.01", "documents"), "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items))) for doc_id, text in docs
    ]
    assert (
        values(
            benchmark_leaks(spark, str(data_dir / "sf0.01")), "doc_id", "contaminated"
        )
        == expected
    )


def test_paraphrase_recall_is_close_to_brute_force(spark, data_dir):
    benchmark = read_table(spark, data_dir / "sf0.1", "benchmark")
    rng = random.Random(2)
    config = LeakSearchConfig()
    items = values(benchmark, "item_id", "text")
    rows = []
    expected = set()
    for doc_id, text in values(
        read_table(spark, data_dir / "sf0.01", "documents"), "doc_id", "text"
    ):
        (item_id, item), doc_words = rng.choice(items), text.split()
        # Simulate a paraphrase by replacing up to about a third of the item's words.
        position, swap_rate = rng.randrange(len(doc_words)), rng.random() / 3
        doc_words[position:position] = [
            rng.choice(doc_words) if rng.random() < swap_rate else word
            for word in item.split()
        ]
        rows.append((doc_id, " ".join(doc_words)))
        encoded_item, encoded_text, empty_answer = latent_space.encode_words(
            pa.array([item, rows[-1][1], ""])
        ).rows()
        match_at = BenchmarkItem(encoded_item, empty_answer).judge
        if any(
            match_at(encoded_text, start, config)
            for start in range(0, len(encoded_text), 8)
        ):
            expected.add((doc_id, item_id))
    actual = set(
        values(find_leaks(documents(spark, rows), benchmark), "doc_id", "item_id")
    )
    assert len(expected) > 800 and len(actual & expected) / len(expected) > 0.99


@pytest.mark.parametrize("own_words", [0, 40], ids=["copies", "shared passage"])
@pytest.mark.parametrize("swapped", [(), (2, 6, 10, 13)], ids=["verbatim", "reworded"])
def test_detects_short_item_leaked_into_a_third_of_rows(spark, own_words, swapped):
    # Both the leak and its paraphrase are synthetic.
    leak = " ".join(
        f"other{n}" if n in swapped else word
        for n, word in enumerate(prose(1, 15).split())
    )
    passage = f"{prose(2, 12)} {leak} {prose(3, 12)}"
    rows = [
        (n, f"{prose(n + 10_000, own_words)} {passage} {prose(n + 20_000, own_words)}")
        for n in range(3000)
    ]
    docs = documents(spark, [*rows, *((n, prose(n, 30)) for n in range(3000, 9000))])
    benchmark = make_df(
        spark, [(n, prose(n, 15)) for n in (1, *range(100, 140))], ITEMS_SCHEMA
    )
    leaks = find_leaks(docs, benchmark)
    assert leaks.count() == 3000
    assert values(leaks, "doc_id", "item_id", "round(15 * overlap)") == [
        (n, 1, 15 - len(swapped)) for n in range(3000)
    ]
    assert values(drop_contaminated(docs, benchmark), "doc_id") == [
        (n,) for n in range(3000, 9000)
    ]


def test_duplicated_leaks_meet_cosine_threshold(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{prose(1, 18)} {prose(2, 12)}' AS text"
    )
    leaks = find_leaks(
        docs,
        make_df(
            spark, [(n, prose(n, 18)) for n in (1, *range(100, 140))], ITEMS_SCHEMA
        ),
    )
    assert leaks.filter(leaks.cosine >= LeakSearchConfig().min_cosine).count() == 20_000


def test_leaks_match_brute_force_without_cosine_candidates(spark):
    rng = random.Random(3)
    config = LeakSearchConfig(min_cosine=2)
    vocabulary = words(rng, 60)
    items = [
        " ".join(rng.choices(vocabulary, k=size))
        for size in (1, 3, 8, 9, 12, 15, 20, 40)
    ]
    texts = [rng.choices(vocabulary, k=rng.randrange(200)) for _ in range(80)]
    for text in texts[8:]:
        # Simulate a paraphrase by dropping some of an item's words and inserting others between the rest.
        position, sampled_words = rng.randint(0, len(text)), [
            word for word in rng.choice(items).split() if rng.random() < 0.75
        ]
        text[position:position] = [
            token
            for word in sampled_words
            for token in (word, *rng.choices(vocabulary, k=rng.choice((0, 0, 9))))
        ]
    texts, expected = list(map(" ".join, texts)), []
    for doc_id, text in enumerate(latent_space.encode_words(pa.array(texts)).rows()):
        for item_id, item in enumerate(
            latent_space.encode_words(pa.array(items)).rows()
        ):
            match_at = BenchmarkItem(item, item[:0]).judge
            if matches := [
                match
                for start in range(len(text))
                if (match := match_at(text, start, config))
            ]:
                expected.append((doc_id, item_id, *max(matches)))
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        make_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
        config,
    )
    assert len(expected) > 100
    assert collect_row_counts(
        leaks, "doc_id", "item_id", "overlap", "answer_found"
    ) == Counter(expected)


@pytest.mark.parametrize("block_bytes", [200_000, 2500])
def test_loose_paraphrase_is_flagged_only_with_answer(spark, block_bytes):
    question = prose(1, 30).split()
    filler = prose(2, 30).split()
    paraphrase = " ".join(
        filler[n] if n % 5 < 2 else word for n, word in enumerate(question)
    )
    texts = [
        f"{paraphrase}? It is: Forty-Two!",
        paraphrase,
        "forty two",
        " ".join(reversed(question)) + " forty two",
    ]
    docs = documents(
        spark,
        [
            (n, f"{prose(10 + n)} {text} {prose(20 + n)}")
            for n, text in enumerate(texts)
        ],
    )
    items = [
        (1, " ".join(question), "forty two"),
        *((n, prose(n, 30), None) for n in range(100, 140)),
    ]
    leaks = find_leaks(
        docs,
        make_df(spark, items, f"{ITEMS_SCHEMA}, answer string"),
        LeakSearchConfig(block_bytes=block_bytes),
    )
    assert values(leaks, "doc_id", "item_id", "overlap", "answer_found") == [
        (0, 1, 0.6, True)
    ]


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    items = [
        (1, None),
        (2, "?"),
        (3, LONG_TEXT[-150:].upper()),
        (None, prose(7)),
        (4, prose(5)),
        (4, prose(5)),
    ]
    benchmark = with_conflicting_columns(
        make_df(spark, [*items, (5, prose(8))], ITEMS_SCHEMA)
    )
    flagged_df = flag_contaminated(odd_docs, find_leaks(odd_docs, benchmark))
    assert flagged_df.count() == len(EDGE_CASE_ROWS)
    expected = [(None, 5, 1), (5, 4, 1), (5, 4, 1), (6, None, 1), (7, 3, 1)]
    assert (
        values(flagged_df.filter("contaminated"), "doc_id", "item_id", "leaked_items")
        == expected
    )
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns
    leaked_texts = (LONG_TEXT, prose(5), prose(7), prose(8))
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if row[1] not in leaked_texts
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark, no_docs):
    docs = documents(spark, [(1, prose(1))])
    items = make_df(spark, [(1, prose(1))], ITEMS_SCHEMA)
    no_items = items.limit(0)
    assert [
        find_leaks(*pair).count()
        for pair in ((docs, no_items), (no_docs, items), (no_docs, no_items))
    ] == [0] * 3
    assert find_leaks(docs, items).count() == 1
