"""Change feed monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY
from bookwright.operators.joins import union_all
from bookwright.operators.sync_feed import conform_feed
from bookwright.sources.warehouse import Warehouse
from bookwright.streaming.runner import AppendOnlyTable, MergedTable, StreamJob

_WINDOW_KEYS = [COMPANY, "window_start"]


class SyncMonitorJob(StreamJob):
    """Maintains ``sync_windows`` (feed volume per company and time window) and ``sync_quarantine`` (rejected rows).

    Every input row counts as a delivery. A second branch of the stream deduplicates on ``feed_id``, and
    only those rows are parsed and counted as records.
    """

    def __init__(
        self, feed: DataFrame, warehouse: Warehouse, window: str = "6 hours"
    ) -> None:
        deliveries = feed.selectExpr(COMPANY, "received_at", "false AS is_record")
        records = conform_feed(feed.dropDuplicates(["feed_id"])).selectExpr(
            *feed.columns, "is_deleted", "reject_reason", "true AS is_record"
        )
        super().__init__(
            union_all([records, deliveries]),
            MergedTable(
                warehouse, "sync_windows", _WINDOW_KEYS, _aggregate_window_counts
            ),
        )
        self.quarantine = AppendOnlyTable(warehouse, "sync_quarantine")
        self._window = window

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.commit(
            batch_id,
            batch_df.filter("reject_reason IS NOT NULL").drop(
                "is_deleted", "is_record"
            ),
        )
        row_metrics = batch_df.withColumn(
            "window", F.window("received_at", self._window)
        ).selectExpr(
            COMPANY,
            "window.start AS window_start",
            "int(NOT is_record) AS deliveries",
            "int(is_record) AS records",
            "int(reject_reason IS NOT NULL) AS rejected",
            "int(reject_reason IS NULL AND is_deleted IS TRUE) AS deletions",
            "received_at AS newest_received_at",
        )
        self.table.commit(batch_id, _aggregate_window_counts(row_metrics))


def _aggregate_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW_KEYS).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("deliveries", "records", "rejected", "deletions")
        ),
        F.expr("max(newest_received_at) AS newest_received_at"),
    )
