"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration hashes every node and merges it into the node with the lowest hash within two hops, until no
edges remain. Stars and cliques converge in one iteration and other graphs in a logarithmic number. No step
collects a node's neighbours into an adjacency list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.sources.scratch import materialize


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of an undirected graph with ``component``, a representative node of its component.

    ``edges`` has the columns ``node`` and ``neighbour``, both of the same orderable type. Each group defined
    by ``group_cols`` is treated as a separate graph. None of these columns may be null.
    """
    edges = materialize(edges.select(*group_cols, "node", "neighbour"), "edges")
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(
                _choose_leaders(edges, group_cols, seed=len(leader_mappings)), "leaders"
            )
        )
        edges = materialize(
            _contract_edges(edges, leader_mappings[-1], group_cols), "edges"
        )
    if not leader_mappings:
        return edges.withColumnRenamed("neighbour", "component")

    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.withColumnRenamed("node", "leader"), ["leader", *group_cols], "left"
        ).selectExpr(*group_cols, "node", "coalesce(component, leader) AS component")
    return labels


def _choose_leaders(
    edges: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        *group_cols, "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    candidates_sql = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS leader)"
        for endpoint in ("node", "neighbour")
    )
    one_hop_min = symmetric_edges.groupBy("neighbour", *group_cols).agg(
        F.expr(f"min(least({candidates_sql})) AS best")
    )
    # Materialize first: AQE only splits a high-degree node's skewed partition if no aggregate precedes the join in its stage.
    return (
        symmetric_edges.join(
            materialize(one_hop_min, "draws"), ["neighbour", *group_cols]
        )
        .groupBy("node", *group_cols)
        .agg(F.expr("min(best).leader AS leader"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    neighbour_leaders = leaders.selectExpr(
        *group_cols, "node AS neighbour", "leader AS far_leader"
    )
    return (
        edges.join(leaders, ["node", *group_cols])
        .join(neighbour_leaders, ["neighbour", *group_cols])
        .filter("leader <> far_leader")
        .selectExpr(
            *group_cols,
            "least(leader, far_leader) AS node",
            "greatest(leader, far_leader) AS neighbour",
        )
        .distinct()
    )
