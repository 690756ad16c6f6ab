"""Streaming reconciliation of payment lines against payment links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY
from bookwright.functions.money import total
from bookwright.operators.joins import union_all
from bookwright.operators.settlement import applications, payment_links
from bookwright.operators.staging import normalize_id_types
from bookwright.sources.warehouse import Warehouse
from bookwright.streaming.runner import MergedTable, StreamJob

_PAIR_KEYS = [COMPANY, "txn_type", "txn_id", "payment_id"]


class PaymentMatchingJob(StreamJob):
    """Maintains ``payment_pairs``: one row per (invoice or bill, payment) pair referenced by either side.

    The streams are unioned and aggregated rather than joined. A stream-stream outer join would need a
    watermark to emit unmatched rows, and would produce every line/link combination for a key.
    """

    def __init__(
        self, lines: DataFrame, links: DataFrame, warehouse: Warehouse
    ) -> None:
        references = union_all(
            [
                applications(lines).selectExpr(
                    "*", "1 AS line_count", "0 AS link_count"
                ),
                payment_links(links).selectExpr(
                    "*", "0 AS line_count", "1 AS link_count"
                ),
            ]
        ).dropDuplicates([*_PAIR_KEYS, "line_index", "line_count"])
        references = normalize_id_types(references).withColumnRenamed(
            "amount", "applied_amount"
        )
        super().__init__(
            references,
            MergedTable(warehouse, "payment_pairs", _PAIR_KEYS, _aggregate_pairs),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, _aggregate_pairs(batch_df))


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    state_expr = "CASE WHEN link_count = 0 THEN 'line_only' WHEN line_count = 0 THEN 'link_only' ELSE 'matched' END"
    return (
        pairs.groupBy(*_PAIR_KEYS)
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("sum(link_count) AS link_count"),
            total("applied_amount").alias("applied_amount"),
        )
        .selectExpr("*", f"{state_expr} AS match_state")
    )
