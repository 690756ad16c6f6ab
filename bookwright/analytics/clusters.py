"""Clusters of documents that settle one another and must be reconciled together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY, numeric_id
from bookwright.functions.money import total
from bookwright.operators.components import connected_components
from bookwright.operators.joins import union_all
from bookwright.operators.settlement import PAYMENT_TYPE_BY_DEBT_TYPE
from bookwright.operators.staging import StagedTables
from bookwright.sources.scratch import materialize


def find_settlement_clusters(staged: StagedTables) -> DataFrame:
    """Return the connected component of each active document joined to another by a link or payment line.

    Each cluster is identified by its first member, ordered by type and ID, and includes the open
    balance of its invoices and bills.
    """
    node_expr = "concat(txn_id, ':', txn_type) AS node"
    headers = staged.table("txn_headers").selectExpr(
        node_expr, COMPANY, "txn_type", "txn_id", "balance"
    )
    documents = materialize(headers, "nodes")
    edges = (
        union_all(
            df.selectExpr(
                COMPANY, node_expr, "concat(linked_id, ':', linked_type) AS neighbour"
            )
            for df in (
                staged.table("txn_links"),
                staged.payment_lines(*PAYMENT_TYPE_BY_DEBT_TYPE.values()),
            )
        )
        .filter("node <> neighbour")
        .selectExpr(
            COMPANY,
            "least(node, neighbour) AS node",
            "greatest(node, neighbour) AS neighbour",
        )
        .distinct()
        .join(documents, ["node", COMPANY], "semi")
        .join(
            documents.selectExpr("node AS neighbour", COMPANY),
            ["neighbour", COMPANY],
            "semi",
        )
    )
    members = materialize(
        documents.join(connected_components(edges, [COMPANY]), ["node", COMPANY]),
        "members",
    )
    clusters = members.groupBy("component", COMPANY).agg(
        F.min(F.struct("txn_type", numeric_id("txn_id"), "txn_id")).alias("first"),
        F.expr("count(*) AS cluster_size"),
        total("balance", where="txn_type IN ('invoice', 'bill')").alias(
            "cluster_open_balance"
        ),
    )
    return members.join(clusters, ["component", COMPANY]).selectExpr(
        COMPANY,
        "txn_type",
        "txn_id",
        "first.txn_type AS cluster_type",
        "first.txn_id AS cluster_id",
        "cluster_size",
        "cluster_open_balance",
    )
