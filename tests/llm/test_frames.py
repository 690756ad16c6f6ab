"""Test the shared DataFrame and array helpers, including on skewed data."""

import numpy as np
import pyarrow as pa

from bookwright.llm.arrays import from_binary, split_batches, hash_words
from bookwright.llm.frames import (
    expand_repeats,
    split_by_membership,
    sum_over_partitions,
    with_group_aggregates,
    with_positions,
)
from tests.llm.corpus import collect_row_counts, max_partition_fraction
from tests.support import values


def make_skewed_df(spark):
    return spark.range(3000).selectExpr("IF(id % 3 > 0, 0, id % 30) AS g", "id")


def test_group_aggregates_match_window_function(large_scale):
    df = make_skewed_df(large_scale)
    result_df = with_group_aggregates(df, ["g"], ["id"], total="sum(id)")
    assert values(result_df, "id", "total") == values(
        df, "id", "sum(id) OVER (PARTITION BY g)"
    )


def test_hot_key_is_spread_across_partitions(many_tasks):
    df = make_skewed_df(many_tasks)
    for result_df in (
        with_group_aggregates(df, ["g"], ["id"], n="count(*)"),
        with_positions(df, "g", ["id"], "n"),
    ):
        partition_ids = [
            partition_id
            for partition_id, _ in values(result_df, "spark_partition_id()", "n")
        ]
        assert np.bincount(partition_ids).max() < 1300


def test_positions_are_contiguous_and_independent_of_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "19")
    result_df, repartitioned_df = (
        with_positions(make_skewed_df(session), "g", ["id"], "n")
        for session in (spark, other_session)
    )
    assert values(result_df, "id", "n") == values(repartitioned_df, "id", "n")
    assert set(values(result_df, "g", "n")) == {
        (g, n)
        for (g,), size in collect_row_counts(result_df, "g").items()
        for n in range(size)
    }


def test_expanded_repeats_are_numbered_and_spread_across_partitions(many_tasks):
    counts = [1, 19, 20, 21, 2000]
    result_df = expand_repeats(
        many_tasks.createDataFrame(list(enumerate(counts)), "id long, repeats long"),
        "id",
    )
    assert values(result_df, "id", "repeat") == [
        (row_id, n + 1) for row_id, count in enumerate(counts) for n in range(count)
    ]
    assert max_partition_fraction(result_df) < 0.5


def test_duplicate_rows_get_unique_positions_across_partitions(many_tasks):
    df = many_tasks.range(3000).selectExpr("0 AS g", "IF(id % 10 = 0, id, NULL) AS id")
    result_df, repartitioned_df = (
        with_positions(input_df, "g", ["id"], "n")
        for input_df in (df, df.repartition(7))
    )
    assert values(result_df, "n") == [(n,) for n in range(3000)] and collect_row_counts(
        result_df, "id"
    ) == collect_row_counts(df, "id")
    assert values(result_df, "id", "n") == values(repartitioned_df, "id", "n")
    assert max_partition_fraction(result_df) < 0.5


def test_membership_split_preserves_rows_and_has_no_false_negatives(spark):
    candidates_df, unmatched_df = split_by_membership(
        spark.range(500), spark.range(0, 500, 7), "id"
    )
    assert values(candidates_df.union(unmatched_df), "id") == values(
        spark.range(500), "id"
    )
    assert unmatched_df.filter("id % 7 = 0").isEmpty() and candidates_df.count() < 80


def test_arrays_are_summed_across_partitions(spark):
    def count_ids(batches):
        return sum(
            (np.bincount(batch["id"], minlength=100_000) for batch in batches),
            np.zeros(100_000),
        )

    total = sum_over_partitions(
        spark.range(0, 300_000, 3, 5).selectExpr("id % 40000 AS id"),
        count_ids,
        (1000, 100),
        np.int64,
    )
    assert (
        total.ravel()
        == np.bincount(np.arange(0, 300_000, 3) % 40_000, minlength=100_000)
    ).all()


def test_word_hashes_are_consistent_and_distinct():
    words = ["a" * n + "b" * m for n in range(20) for m in range(1, 20)] + [
        "a",
        "a\x00",
        "ab",
        "ba",
    ]
    hashes = hash_words(
        from_binary(
            pa.array(["x", " ".join(words), None, "\n".join(words)])[1:], end=b" "
        )
    )
    assert hashes.lengths.tolist() == [len(words), 0, len(words)]
    assert (hashes.row(0) == hashes.row(2)).all() and len(set(hashes.values)) == len(
        set(words)
    )


def test_split_batches_preserves_all_rows():
    texts = [None, "x" * 5000, "", *["y" * 300] * 9]
    batches = list(split_batches([pa.record_batch({"text": texts})], size=1000))
    assert [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == texts and len(batches) > 4
