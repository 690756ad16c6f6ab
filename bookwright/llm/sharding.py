"""Shard assignment using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, the row's key is hashed to give every child an exponentially distributed score with a rate equal
to its weight, and the child with the lowest score is selected (straw buckets; Weil et al., "CRUSH", 2006).
Each score is independent of the other children, so when weights change, rows move only into or out of the
subtrees whose weight changed.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.frames import store, with_positions

_LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the layout tree. The weight of a rack or region is the sum of its shard weights."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region increases the
    region's total weight, so rows from other regions also move to the other shards in that region.
    """
    return [
        Shard(n // (shards_per_rack * racks_per_region), n // shards_per_rack, n)
        for n in range(num_shards)
    ]


def place(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard id for a key. Null is a valid key, and shards with weight 0 receive no rows."""
    if len({leaf.shard for leaf in layout}) < len(layout) or any(
        leaf.weight < 0 for leaf in layout
    ):
        raise ValueError(
            "Shards need distinct numbers and weights that are not negative"
        )
    leaves = sorted(leaf for leaf in layout if leaf.weight > 0)
    if not leaves:
        raise ValueError("No shard has a positive weight")

    node = F.struct(F.expr(_build_subtrees_sql(leaves, depth=0)).alias("children"))
    for level in _LEVELS:
        node = _select_child_by_hash(
            node["children"], F.xxhash64(F.lit(level), key.cast("string"))
        )
    return node["id"]


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard in pseudo-random order.

    Rows with equal keys, including null, share a shard: use the text as the key to co-locate duplicates. Duplicate
    rows each get their own slot, and ties are broken by the other columns. Existing ``shard`` and ``slot`` columns
    are overwritten. Empty input produces empty output.
    """
    df = df.drop("shard", "slot")
    sharded = store(
        df.select(place(F.col(key), layout).alias("shard"), F.struct("*").alias("row")),
        "shards",
    )
    return with_positions(sharded, "shard", ["row"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Each file holds a sorted, contiguous slot range."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _build_subtrees_sql(leaves: list[Shard], depth: int) -> str:
    """Build a SQL array of structs representing the subtrees at ``depth``. The leaves must be sorted."""
    nodes = []
    for node_id, members in groupby(leaves, lambda leaf: leaf[depth]):
        members = list(members)
        children_sql = (
            f", {_build_subtrees_sql(members, depth + 1)} AS children"
            if depth + 1 < len(_LEVELS)
            else ""
        )
        nodes.append(
            f"struct({node_id:d} AS id, {float(sum(leaf.weight for leaf in members))!r}D AS weight{children_sql})"
        )
    return f"array({', '.join(nodes)})"


def _select_child_by_hash(children: Column, seed: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(seed, child["id"]), 11) + 1
        ) / 2.0**53
        return F.struct(
            (-F.ln(uniform) / child["weight"]).alias("draw"), child.alias("child")
        )

    return F.array_min(F.transform(children, score_child))["child"]
