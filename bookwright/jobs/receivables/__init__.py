"""Jobs for credit control: outstanding balances and payment behavior."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookwright.analytics import (
    clusters,
    counterparties,
    credits,
    receivables,
    treasury,
    valuation,
)
from bookwright.functions.dates import month_end_before, shift_months, today
from bookwright.jobs.defaults import STANDARD_SETTINGS
from bookwright.operators.periods import Calendar
from bookwright.operators.staging import StagedTables
from bookwright.settings import Settings
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse


def aging_report(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Split each customer's and vendor's open balance into aging buckets."""
    return receivables.compute_aging(
        StagedTables.open(spark, source), settings.report_date
    )


def receivables_by_month(
    spark: SparkSession,
    source: Source | str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Reconstruct historical month-end open and overdue receivables from invoices and payments.

    Defaults to the last 36 month ends.
    """
    end = end or month_end_before(today())
    calendar = Calendar(
        start.replace(day=1) if start else shift_months(end, -35), end.replace(day=1)
    )
    return receivables.compute_monthly_receivables(
        StagedTables.open(spark, source), calendar
    )


def customer_payment_behavior(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Summarize each customer's payment timeliness to inform credit limits and early-payment discounts."""
    return receivables.summarize_payment_behavior(
        StagedTables.open(spark, source), settings.report_date
    )


def approx_days_to_pay(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute approximate quantiles of days to pay for each company's invoices and bills."""
    return receivables.compute_days_to_pay_quantiles(StagedTables.open(spark, source))


def customer_tree_exposure(spark: SparkSession, source: Source | str) -> DataFrame:
    """Roll up open balances to each top-level customer, including all its sub-customers and jobs."""
    return receivables.roll_up_customer_exposure(StagedTables.open(spark, source))


def settlement_clusters(spark: SparkSession, source: Source | str) -> DataFrame:
    """Cluster invoices, bills, credits and payments linked by settlement so they can be reconciled together."""
    return clusters.find_settlement_clusters(StagedTables.open(spark, source))


def realized_exchange_gains(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Compute monthly realized exchange gains and losses from settling foreign-currency invoices and bills."""
    return treasury.compute_realized_exchange_gains(
        StagedTables.open(spark, source), settings.home_currency
    )


def undeposited_payments(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Find customer payments that were received but not fully deposited, for bank reconciliation."""
    return treasury.find_undeposited_payments(
        StagedTables.open(spark, source), settings
    )


def unrealized_exchange_gains(
    spark: SparkSession,
    source: Source | str,
    settings: Settings = STANDARD_SETTINGS,
    closing: date | None = None,
) -> DataFrame:
    """Revalue open foreign-currency invoices and bills at each month end through ``closing`` (default: the latest)."""
    closing = closing or month_end_before(settings.report_date)
    return valuation.revalue_open_debts(
        StagedTables.open(spark, source), settings.home_currency, closing
    )


def credit_loss_allowance(
    spark: SparkSession, source: Source | str, closing: date | None = None
) -> DataFrame:
    """Estimate the credit loss allowance at ``closing`` (default: the last month end) from historical losses by age."""
    return valuation.compute_loss_allowance(
        StagedTables.open(spark, source), closing or month_end_before(today())
    )


def apply_open_credits(spark: SparkSession, source: Source | str) -> DataFrame:
    """Propose a FIFO allocation of unapplied credits to open invoices and bills, before reminders are sent."""
    return credits.apply_credits(StagedTables.open(spark, source))


def resolve_counterparties(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Resolve customers and vendors across companies, publish the master records and return their AR/AP balances."""
    staged = StagedTables.open(spark, source)
    masters_df = Warehouse(spark, output).replace(
        "counterparty_masters", counterparties.resolve_master_records(staged)
    )
    return counterparties.compute_counterparty_balances(staged, masters_df)
