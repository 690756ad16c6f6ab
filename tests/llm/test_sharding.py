"""Tests that shard sizes are proportional to weights and that rows are reassigned only where weights change."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bookwright.llm.jobs import document_shards
from bookwright.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    place,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts
from tests.support import values

ROWS = 60_000


def count_shard_reassignments(spark, old_layout, new_layout):
    assigned_df = spark.range(ROWS).select(
        place(F.col("id"), old_layout).alias("old"),
        place(F.col("id"), new_layout).alias("new"),
    )
    return {
        (old, new): count
        for old, new, count in assigned_df.filter("old <> new")
        .groupBy("old", "new")
        .count()
        .collect()
    }


def assert_contiguous_slots(assigned_df):
    sizes = collect_row_counts(assigned_df, "shard").items()
    assert values(assigned_df, "shard", "slot") == sorted(
        (shard, n) for (shard,), size in sizes for n in range(size)
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 2),
        Shard(0, 1, 2, 3),
        Shard(1, 2, 3, 4),
        Shard(1, 2, 4, 0),
    ]
    shard_sizes = dict(
        spark.range(ROWS).groupBy(place(F.col("id"), layout)).count().collect()
    )
    assert shard_sizes == pytest.approx(
        {leaf.shard: ROWS * leaf.weight / 10 for leaf in layout[:4]}, rel=0.05
    )


def test_adding_shard_in_new_region_reassigns_rows_only_to_that_shard(spark):
    reassignments = count_shard_reassignments(
        spark, build_uniform_layout(16), build_uniform_layout(17)
    )
    assert {new for _, new in reassignments} == {16} and sum(
        reassignments.values()
    ) == pytest.approx(ROWS / 17, rel=0.05)


def test_increasing_shard_weight_reassigns_rows_only_to_enclosing_subtrees(spark):
    layout = build_uniform_layout(16)
    reweighted_shard = layout[5]._replace(weight=3.0)
    reassignments = count_shard_reassignments(
        spark, layout, [*layout[:5], reweighted_shard, *layout[6:]]
    )
    assert reassignments
    for old, new in reassignments:
        divergence_level = next(
            level for level in range(3) if layout[old][level] != layout[new][level]
        )
        assert (
            layout[new][: divergence_level + 1]
            == reweighted_shard[: divergence_level + 1]
        )


def test_sample_data_uses_all_shards_with_contiguous_slots(spark, data_dir):
    assigned_df = document_shards(spark, str(data_dir / "sf0.01"))
    assert_contiguous_slots(assigned_df)
    assert values(
        assigned_df, "count(DISTINCT shard)", "count_if(grown_shard NOT IN (shard, 16))"
    ) == [(16, 0)]


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_edge_case_rows_get_unique_slots_and_equal_keys_are_colocated(
    odd_docs, no_docs, key
):
    assigned_df = assign_shards(odd_docs, build_uniform_layout(4), key)
    assert_contiguous_slots(assigned_df)
    assert collect_row_counts(assigned_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    ) and sorted(assigned_df.columns) == sorted(odd_docs.columns)
    assert len(collect_row_counts(assigned_df, key, "shard")) == len(
        collect_row_counts(assigned_df, key)
    )
    assert assign_shards(no_docs, build_uniform_layout(4), key).count() == 0


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), build_uniform_layout(3), "id"),
        f"{tmp_path}/shards",
    )
    shards = [pq.read_table(f"{tmp_path}/shards/shard={n}") for n in range(3)]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sum(map(len, shards)) == 500


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, 0, 0, -1)], [Shard(0, 0, 1), Shard(1, 1, 1)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError, match="weight"):
        place(F.col("id"), layout)
