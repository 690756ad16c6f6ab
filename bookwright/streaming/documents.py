"""Streaming jobs that maintain current documents and open balances from header versions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY, DOCUMENT_KEY
from bookwright.functions.money import total
from bookwright.functions.types import (
    DATE,
    BOOLEAN,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    schema,
)
from bookwright.operators.settlement import PAYMENT_TYPE_BY_DEBT_TYPE, with_counterparty
from bookwright.operators.staging import current_versions, normalize_id_types
from bookwright.sources.scratch import materialize
from bookwright.sources.warehouse import Warehouse
from bookwright.streaming.runner import MergedTable, StreamJob, filter_by_keys

CURRENT_DOCUMENT_SCHEMA = schema(
    source_relation=TEXT,
    txn_type=TEXT,
    txn_id=TEXT,
    sync_token=INT,
    transaction_date=DATE,
    due_date=DATE,
    customer_id=TEXT,
    vendor_id=TEXT,
    total_amount=MONEY,
    balance=MONEY,
    updated_at=TIMESTAMP,
    is_deleted=BOOLEAN,
)
_POSITION_KEY = [COMPANY, "txn_type", "party_id", "currency_id"]


class CurrentDocuments(StreamJob):
    """Upserts header versions into ``current_documents``, keeping the highest ``sync_token`` per document.

    Deleted documents are retained as tombstones, so a late-arriving older version cannot restore them.
    The table is the job's only state.
    """

    def __init__(self, headers_df: DataFrame, warehouse: Warehouse) -> None:
        versions_df = headers_df.withColumn(
            "is_deleted", F.expr("is_deleted IS TRUE")
        ).to(CURRENT_DOCUMENT_SCHEMA)
        super().__init__(
            versions_df,
            MergedTable(warehouse, "current_documents", DOCUMENT_KEY, current_versions),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, batch_df)


class OpenBalancesJob(StreamJob):
    """Maintains ``open_balances``: receivables per customer and payables per vendor, by currency.

    A newer version retracts the stored version's balance and adds its own, so a micro-batch
    updates only the parties on its documents. Because updates are incremental, ``as_of`` must stay the same
    for the lifetime of the table.
    """

    def __init__(
        self, headers_df: DataFrame, warehouse: Warehouse, as_of: date
    ) -> None:
        debts_df = with_counterparty(
            normalize_id_types(
                headers_df.filter(F.col("txn_type").isin(*PAYMENT_TYPE_BY_DEBT_TYPE))
            )
        ).selectExpr(
            *DOCUMENT_KEY,
            "sync_token",
            "party_id",
            "currency_id",
            "due_date",
            "IF(is_deleted, NULL, balance) AS balance",
        )
        super().__init__(
            debts_df,
            MergedTable(
                warehouse, "open_balances", _POSITION_KEY, _aggregate_open_balances
            ),
        )
        self._debts = MergedTable(
            warehouse, "open_balance_documents", DOCUMENT_KEY, current_versions
        )
        self._as_of = as_of

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = (
            self._debts.read(self._debts.buckets_of(batch_df))
            if self._debts.notes
            else batch_df.limit(0)
        )
        before_df = materialize(
            filter_by_keys(stored_df, batch_df.select(*DOCUMENT_KEY)), "debts"
        )
        after_df = current_versions(before_df.unionByName(batch_df))
        changes_df = after_df.selectExpr("*", "1 AS sign").unionByName(
            before_df.selectExpr("*", "-1 AS sign")
        )
        movements_df = changes_df.filter("balance <> 0").selectExpr(
            *_POSITION_KEY,
            "sign AS open_documents",
            "sign * balance AS open_balance",
            f"IF(due_date < DATE '{self._as_of}', sign * balance, 0) AS overdue_balance",
        )
        # Commit balances first: until the documents are also committed, a replayed batch reads the same ``before_df``.
        self.table.commit(batch_id, _aggregate_balances(movements_df))
        self._debts.commit(batch_id, batch_df)


def _aggregate_balances(movements: DataFrame) -> DataFrame:
    return movements.groupBy(*_POSITION_KEY).agg(
        F.expr("sum(open_documents) AS open_documents"),
        total("open_balance").alias("open_balance"),
        total("overdue_balance").alias("overdue_balance"),
    )


def _aggregate_open_balances(movements: DataFrame) -> DataFrame:
    return _aggregate_balances(movements).filter("open_documents > 0")
