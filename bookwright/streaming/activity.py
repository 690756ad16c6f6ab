"""Streaming job that posts document lines and aggregates monthly account activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY, DOCUMENT_KEY, LINE_KEY
from bookwright.functions.money import total
from bookwright.operators.entries import ItemAccounts
from bookwright.operators.periods import CONVERTED, MONTH, UNCONVERTED, monthly_activity
from bookwright.operators.posting_rules import LINE_CODINGS
from bookwright.operators.postings import post
from bookwright.operators.staging import normalize_id_types, with_document_type
from bookwright.plans.books import Books
from bookwright.sources.buckets import BucketedTable
from bookwright.sources.scratch import materialize
from bookwright.sources.warehouse import Warehouse
from bookwright.streaming.runner import (
    AppendOnlyTable,
    MergedTable,
    StreamJob,
    filter_by_keys,
)

_LINE_TYPES = tuple(LINE_CODINGS)
# Large columns that posting never reads. Dropped explicitly, as Spark cannot prune a stream from inside its micro-batches.
_NON_POSTING_COLUMNS = (
    "description",
    "private_note",
    "billing_address",
    "doc_number",
    "synced_at",
)


class AccountActivity(StreamJob):
    """Appends each line's posting legs to ``line_postings`` and maintains monthly totals in ``account_activity``.

    Lines use the same posting rules as a batch build. Headers and master data are taken from
    ``books`` when the job is created. The state store retains every line key seen, so duplicates
    are dropped no matter how late they arrive.
    """

    def __init__(self, lines: DataFrame, warehouse: Warehouse, books: Books) -> None:
        postable_df = (
            lines.filter(F.col("txn_type").isin(*_LINE_TYPES))
            .drop(*_NON_POSTING_COLUMNS)
            .dropDuplicates(LINE_KEY)
        )
        super().__init__(
            postable_df,
            MergedTable(
                warehouse, "account_activity", [COMPANY, MONTH], _aggregate_activity
            ),
        )
        self.postings = AppendOnlyTable(warehouse, "line_postings")
        self._books = books
        static_dfs = {"txn_headers": books.staged.documents(*_LINE_TYPES)}
        if books.settings.bundles and books.settings.enabled("invoice"):
            static_dfs["bundle_lines"] = with_document_type(
                books.staged.table("bundle_lines")
            )
        self._by_document = [
            BucketedTable(Warehouse(warehouse.spark), name, DOCUMENT_KEY)
            for name in static_dfs
        ]
        for table in self._by_document:
            table.replace(
                table.buckets, static_dfs[table.name].drop(*_NON_POSTING_COLUMNS)
            )
        self._lookups = ItemAccounts(books.staged, books.settings)
        self._lookups.prepare(books.settings.enabled(*_LINE_TYPES))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = normalize_id_types(batch_df)
        buckets = self._by_document[0].buckets_of(lines_df)
        matched_dfs = {
            table.name: filter_by_keys(
                table.read(buckets), lines_df.select(*DOCUMENT_KEY)
            )
            for table in self._by_document
        }
        staged = self._books.staged.replacing(txn_lines=lines_df, **matched_dfs)
        legs_df = materialize(
            post(staged, self._books.settings, _LINE_TYPES, self._lookups), "legs"
        )
        self.postings.commit(batch_id, legs_df)
        activity_df = monthly_activity(legs_df, self._books.chart).selectExpr(
            COMPANY,
            "account_id",
            "class_id",
            MONTH,
            "legs",
            f"{UNCONVERTED.change} AS net_change",
            f"{CONVERTED.change} AS net_converted_change",
        )
        self.table.commit(batch_id, activity_df)


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy(COMPANY, "account_id", "class_id", MONTH).agg(
        F.expr("sum(legs) AS legs"),
        total("net_change").alias("net_change"),
        total("net_converted_change").alias("net_converted_change"),
    )
