"""Traverse parent-child hierarchies of any depth, including those that contain cycles.

The input has one row per company and ``node``, with its ``parent``. Pointer jumping doubles the distance
covered in each iteration, so a hierarchy of depth d takes about log2(d) iterations. Each iteration keeps
one row per node; the transitive closure is never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY
from bookwright.operators.joins import look_up
from bookwright.sources.scratch import materialize

NODE_KEY = ["node", COMPANY]


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``. Both are null if its ancestor path enters a cycle.

    A node is a root if its parent is null or missing from ``nodes``.
    """
    state = _init_traversal_state(nodes)
    unresolved_count = None
    while True:
        state = materialize(_jump_pointers(state), "chains")
        previous_count = unresolved_count
        unresolved_count = state.filter("ahead IS NOT NULL").count()
        # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
        if unresolved_count in (0, previous_count):
            return _ends(state)


def roll_up(nodes: DataFrame) -> DataFrame:
    """Sum ``amount`` over each node's subtree: the node itself and all its descendants.

    Returns ``root`` as in ``find_roots``, ``depth`` as the number of distinct ancestors,
    ``tree_size`` and ``tree_amount``. In a cycle, each member counts every other member exactly once.
    """
    state = _init_traversal_state(nodes).selectExpr(
        "*", "amount AS tree_amount", "1L AS tree_size"
    )
    reached_count = None
    while True:
        state = materialize(_jump_pointers_with_totals(state), "trees")
        previous_count = reached_count
        reached_count, unconverged_count = state.selectExpr(
            "count_if(reached)", "count_if(reached AND NOT agreed)"
        ).first()
        # Once the set of reached nodes stops shrinking, it contains exactly the cycle members. Once each
        # also has the same ``lowest`` as the node it points to, ``lowest`` identifies the cycle.
        if reached_count == 0 or (
            reached_count == previous_count and unconverged_count == 0
        ):
            break
    trees = _ends(state.filter("ahead IS NULL"), "amount", "tree_size", "tree_amount")
    return (
        trees.unionByName(_resolve_cycles(state.filter("ahead IS NOT NULL")))
        if reached_count
        else trees
    )


def _init_traversal_state(nodes: DataFrame) -> DataFrame:
    """Initialize each node's path length (``stretch``), last visited node (``top``) and next ancestor (``ahead``)."""
    parent_lookup = nodes.selectExpr("node AS parent", COMPANY, "node AS ahead")
    joined = look_up(nodes, parent_lookup, ["parent", COMPANY], spread_by="node")
    return joined.selectExpr("*", "node AS top", "1L AS stretch", "node AS lowest")


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each node's path with the path of its ``ahead`` node."""
    state_cols = ("ahead", "top", "stretch", "lowest")
    ancestor_state = state.selectExpr(
        "node AS ahead", COMPANY, *(f"{name} AS {name}_above" for name in state_cols)
    )
    updated_cols = {
        "ahead": F.col("ahead_above"),
        "top": F.expr("coalesce(top_above, top)"),
        "stretch": F.expr("stretch + coalesce(stretch_above, 0)"),
        "lowest": F.expr("least(lowest, lowest_above)"),
        "agreed": F.expr("lowest <=> lowest_above"),
    }
    joined = look_up(state, ancestor_state, ["ahead", COMPANY], spread_by="node")
    return joined.withColumns(updated_cols).drop(
        *(f"{name}_above" for name in state_cols)
    )


def _jump_pointers_with_totals(state: DataFrame) -> DataFrame:
    """Jump pointers and add each node's totals to its ``ahead`` node, doubling the subtree depth covered."""
    descendant_totals = (
        state.filter("ahead IS NOT NULL")
        .groupBy(F.expr("ahead AS node"), COMPANY)
        .agg(
            F.expr("sum(tree_amount) AS amount_below"),
            F.expr("sum(tree_size) AS size_below"),
        )
    )
    totals = {
        "tree_amount": F.expr("tree_amount + coalesce(amount_below, 0)"),
        "tree_size": F.expr("tree_size + coalesce(size_below, 0)"),
        "reached": F.expr("size_below IS NOT NULL"),
    }
    return (
        look_up(_jump_pointers(state), descendant_totals, NODE_KEY)
        .withColumns(totals)
        .drop("amount_below", "size_below")
    )


def _ends(state: DataFrame, *extra_cols: str) -> DataFrame:
    return state.selectExpr(
        *NODE_KEY,
        "IF(ahead IS NULL, top, NULL) AS root",
        "IF(ahead IS NULL, stretch - 1, NULL) AS depth",
        *extra_cols,
    )


def _resolve_cycles(unresolved_nodes: DataFrame) -> DataFrame:
    """Compute results for cycles and their attached subtrees. Only cycle members have overcounted totals to correct."""
    entry_points = find_roots(
        unresolved_nodes.selectExpr(*NODE_KEY, "IF(reached, NULL, parent) AS parent")
    )
    cycle_lookup = unresolved_nodes.filter("reached").selectExpr(
        "node AS root", COMPANY, "lowest AS cycle"
    )
    nodes_with_cycle = unresolved_nodes.join(entry_points, NODE_KEY).join(
        cycle_lookup, ["root", COMPANY]
    )
    cycle_totals = nodes_with_cycle.groupBy("cycle", COMPANY).agg(
        F.expr("count_if(reached) AS members"),
        F.expr("count(*) AS whole_size"),
        F.expr("sum(amount) AS whole_amount"),
    )
    return nodes_with_cycle.join(cycle_totals, ["cycle", COMPANY]).selectExpr(
        *NODE_KEY,
        "CAST(NULL AS STRING) AS root",
        "depth + members - 1 AS depth",
        "amount",
        "IF(reached, whole_size, tree_size) AS tree_size",
        "IF(reached, whole_amount, tree_amount) AS tree_amount",
    )
