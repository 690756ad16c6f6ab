"""Year-end close: all date-dependent jobs, pinned to one calendar year for reproducible runs."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from bookwright.jobs import (
    checks,
    ledger,
    operations,
    performance,
    predictions,
    receivables,
    statements,
)
from bookwright.jobs.defaults import STANDARD_SETTINGS
from bookwright.settings import Settings
from bookwright.sources.source import Source


@dataclass(frozen=True)
class YearEndClose:
    """Date-dependent jobs for the close of ``year``, with ``run_at`` as the UTC run timestamp.

    Receivables and payables are evaluated as of 1 January of the next year, and changes are measured against
    the 1 December build. Models are trained on data from before the period they score.
    """

    year: int
    run_at: datetime

    def source_freshness(self, spark: SparkSession, source: Source | str) -> DataFrame:
        """Check the freshness of the raw tables as of ``run_at``."""
        return checks.source_freshness(spark, source, now=self.run_at)

    def build_books(
        self, spark: SparkSession, source: Source | str, output: str | None = None
    ) -> DataFrame:
        """Run the full build."""
        return statements.build_books(spark, source, output, self._settings)

    def refresh_ledger(
        self, spark: SparkSession, source: Source | str, output: str | None = None
    ) -> DataFrame:
        """Refresh the ledger with changes since the December build."""
        return ledger.refresh_ledger(
            spark, source, output, first_build=self._previous_build
        )

    def validate_books(
        self, spark: SparkSession, source: Source | str, output: str | None = None
    ) -> DataFrame:
        """Run reconciliation checks on the closing build and the stale December build."""
        return checks.validate_books(
            spark, source, output, stale_since=self._previous_build
        )

    def diff_operational_reports(
        self, spark: SparkSession, source: Source | str, output: str | None = None
    ) -> DataFrame:
        """Publish and count the operational report rows that changed since the December build."""
        return checks.diff_operational_reports(
            spark, source, output, self._settings, self._previous_build
        )

    def reconcile_period_amounts(
        self, spark: SparkSession, source: Source | str
    ) -> DataFrame:
        """Find the months that were restated since the December build."""
        return checks.reconcile_period_amounts(
            spark, source, prod_built=self._previous_build
        )

    def balance_sheet_totals(
        self, spark: SparkSession, source: Source | str
    ) -> DataFrame:
        """Compute balance sheet totals as of 30 June, for comparison with the interim statements."""
        return statements.balance_sheet_totals(
            spark, source, as_of=date(self.year, 6, 30)
        )

    def trial_balance(self, spark: SparkSession, source: Source | str) -> DataFrame:
        """Compute the opening trial balance for Q4, as of 30 September."""
        return performance.trial_balance(spark, source, as_of=date(self.year, 9, 30))

    def income_statement_totals(
        self, spark: SparkSession, source: Source | str
    ) -> DataFrame:
        """Compute the year's revenue and expense totals."""
        return statements.income_statement_totals(spark, source, end=self._year_end)

    def ap_ar_report(
        self, spark: SparkSession, source: Source | str, output: str | None = None
    ) -> DataFrame:
        """Report all bills and invoices with their overdue status as of the day after year end."""
        return operations.ap_ar_report(spark, source, output, self._settings)

    def aging_report(self, spark: SparkSession, source: Source | str) -> DataFrame:
        """Report open balances by age bucket as of the day after year end."""
        return receivables.aging_report(spark, source, self._settings)

    def customer_payment_behavior(
        self, spark: SparkSession, source: Source | str
    ) -> DataFrame:
        """Summarize customer payment timeliness as of year end."""
        return receivables.customer_payment_behavior(spark, source, self._settings)

    def undeposited_payments(
        self, spark: SparkSession, source: Source | str
    ) -> DataFrame:
        """List undeposited payments and their days held as of the day after year end."""
        return receivables.undeposited_payments(spark, source, self._settings)

    def receivables_by_month(
        self, spark: SparkSession, source: Source | str
    ) -> DataFrame:
        """Compute month-end open receivables for the closing year and the two prior years."""
        return receivables.receivables_by_month(spark, source, end=self._year_end)

    def credit_loss_allowance(
        self, spark: SparkSession, source: Source | str
    ) -> DataFrame:
        """Compute the credit loss allowance at year end."""
        return receivables.credit_loss_allowance(spark, source, closing=self._year_end)

    def unrealized_exchange_gains(
        self, spark: SparkSession, source: Source | str
    ) -> DataFrame:
        """Revalue open foreign currency invoices and bills at each month end through year end."""
        return receivables.unrealized_exchange_gains(
            spark, source, closing=self._year_end
        )

    def predict_late_payment(
        self, spark: SparkSession, source: Source | str, output: str | None = None
    ) -> DataFrame:
        """Score the year's invoices with a late payment model trained on earlier years."""
        return predictions.predict_late_payment(spark, source, output, self._settings)

    def suggest_expense_account(
        self, spark: SparkSession, source: Source | str, output: str | None = None
    ) -> DataFrame:
        """Suggest accounts for expenses dated after 30 June, to cross-check how they were coded."""
        return predictions.suggest_expense_account(
            spark, source, output, learn_through=date(self.year, 6, 30)
        )

    def forecast_cash_receipts(
        self, spark: SparkSession, source: Source | str
    ) -> DataFrame:
        """Return forecast and actual cash receipts for Q4."""
        return predictions.forecast_cash_receipts(
            spark, source, learn_through=date(self.year, 9, 30)
        )

    def segment_customers(self, spark: SparkSession, source: Source | str) -> DataFrame:
        """Segment customers as of year end."""
        return predictions.segment_customers(spark, source, self._settings)

    @property
    def _settings(self) -> Settings:
        return STANDARD_SETTINGS.but(as_of=date(self.year + 1, 1, 1))

    @property
    def _year_end(self) -> date:
        return date(self.year, 12, 31)

    @property
    def _previous_build(self) -> datetime:
        return datetime(self.year, 12, 1)
