"""Accounting reports for a set of books, exposed as DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from bookwright.functions.keys import ENTRY_KEY
from bookwright.operators import (
    accounts,
    document_lines,
    ledger,
    periods,
    postings,
    settlement,
    statements,
)
from bookwright.operators.sizing import task_count_for_rows
from bookwright.operators.staging import StagedTables
from bookwright.parallel import locked_cached_property
from bookwright.settings import Settings
from bookwright.sources.rule_files import find_rules
from bookwright.sources.scratch import DENSE_CODEC, materialize
from bookwright.sources.source import Source


class Books:
    """The accounting books of any number of companies that share the same settings.

    Shared intermediate results are computed on first use and materialized in scratch storage: the projected
    lines and lookups for posting, the legs for the ledger, and the monthly activity for the statements. The
    statements never trigger the ledger's sort. Pass ``legs`` to use precomputed legs, such as stored
    ones, and skip posting.
    """

    def __init__(
        self, staged: StagedTables, settings: Settings, legs: DataFrame | None = None
    ) -> None:
        self.staged = staged
        self.settings = settings
        self._stored_legs = legs

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source | str, settings: Settings | None = None
    ) -> Books:
        """Open the books from a source or a directory of raw Parquet tables."""
        return cls(StagedTables.open(spark, source), settings or Settings())

    @locked_cached_property
    def chart(self) -> DataFrame:
        """The chart of accounts: every non-deleted account with its class, statement, normal side and parent."""
        return accounts.classify_accounts(self.staged.table("accounts"))

    @property
    def legs(self) -> DataFrame:
        """The debit and credit legs of all enabled documents."""
        return self._posted if self._stored_legs is None else self._stored_legs

    @locked_cached_property
    def activity(self) -> DataFrame:
        """Amount and net change per account, class and side, for the months that have legs."""
        return materialize(periods.monthly_activity(self.legs, self.chart), "activity")

    @locked_cached_property
    def calendar(self) -> periods.Calendar:
        """The range of months from the earliest leg to the latest, across all companies."""
        return periods.Calendar.spanning(self.activity)

    @locked_cached_property
    def retained_earnings(self) -> DataFrame:
        """The monthly net income adjustment of each company."""
        return periods.retained_earnings(
            self.activity, self.calendar, self.settings.corrected
        )

    @locked_cached_property
    def balances(self) -> DataFrame:
        """The balances of every account and class in every month, including retained earnings."""
        return periods.account_balances(
            self.activity, self.chart, self.calendar
        ).unionByName(self.retained_earnings)

    def store_legs(self) -> DataFrame:
        """Materialize and return the legs, so that later queries reuse them."""
        if self._stored_legs is None:
            self._stored_legs = materialize(self._posted, "legs", DENSE_CODEC)
        return self._stored_legs

    def by_entry(self, legs: DataFrame) -> DataFrame:
        """Repartition legs by entry key for a high-cardinality aggregation, scaling partitions to the source size.

        Map-side aggregation of such rows only wastes memory. The legs of an entry stay adjacent and
        are nearly identical, so they compress well in the shuffle.
        """
        return legs.repartition(self._leg_tasks, *ENTRY_KEY)

    def ledger_rows(self) -> DataFrame:
        """Return the general ledger without running balances, which is much cheaper to compute."""
        return ledger.ledger_without_balances(self.legs, self.chart)

    def general_ledger(self, bucket: Column | None = None) -> DataFrame:
        """Return every leg with account details, signed amounts and running balances.

        If given the ``bucket`` expression of a table bucketed by company, the output includes it and is sorted by it.
        """
        return ledger.general_ledger(self.store_legs(), self.chart, bucket)

    def general_ledger_by_period(self) -> DataFrame:
        """Return monthly balances with their statement sort order."""
        rules = find_rules(self.staged.source, self.settings.ordinal_rules, "ordinal")
        return statements.ledger_by_period(self.balances, rules)

    def profit_and_loss(self) -> DataFrame:
        """Return accrual-basis revenue and expenses by account, class and month."""
        return statements.profit_and_loss(self.general_ledger_by_period())

    def balance_sheet(self) -> DataFrame:
        """Return assets, liabilities and equity at every month end."""
        return statements.balance_sheet(self.general_ledger_by_period())

    def cash_flow_statement(self) -> DataFrame:
        """Return monthly balance sheet changes by cash flow type."""
        rules = find_rules(
            self.staged.source, self.settings.cash_flow_rules, "cash_flow"
        )
        return statements.cash_flow_statement(self.balances, rules)

    def ap_ar_report(self) -> DataFrame:
        """Return bills and invoices with their counterparty, payments and overdue status."""
        if not self.has_ap_ar_report:
            raise ValueError(
                "The payables and receivables report needs bills, invoices and their payments"
            )
        return settlement.payables_receivables(self.staged, self.settings)

    def expense_lines(self) -> DataFrame:
        """Return the expense lines of ``expenses_sales_report``, without descriptions and party names."""
        return document_lines.reported_lines(
            self.staged, self.chart, document_lines.expense_types(self.settings)
        )

    def sales_lines(self) -> DataFrame:
        """Return the sales lines of ``expenses_sales_report``, without descriptions and party names."""
        return document_lines.reported_lines(
            self.staged, self.chart, document_lines.sales_types(self.settings)
        )

    def expenses_sales_report(self) -> DataFrame:
        """Return expense and sales lines with account and party names."""
        return document_lines.expenses_sales(self.staged, self.chart, self.settings)

    @property
    def has_ap_ar_report(self) -> bool:
        """Whether all document types required by the payables and receivables report are enabled."""
        required_types = [
            *settlement.PAYMENT_TYPE_BY_DEBT_TYPE,
            *settlement.PAYMENT_TYPE_BY_DEBT_TYPE.values(),
        ]
        return self.settings.enabled(*required_types) == required_types

    @locked_cached_property
    def _leg_tasks(self) -> int:
        source = self.staged.source
        return task_count_for_rows(
            source.spark,
            2
            * sum(source.table(name).count() for name in ("txn_headers", "txn_lines")),
        )

    @locked_cached_property
    def _posted(self) -> DataFrame:
        return postings.post(self.staged, self.settings)
