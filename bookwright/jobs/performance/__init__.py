"""Jobs for management reporting on the corrected books."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookwright.analytics import cash_tracing, performance
from bookwright.jobs.defaults import CORRECTED_SETTINGS
from bookwright.operators.parties import with_party
from bookwright.plans.books import Books
from bookwright.settings import Settings
from bookwright.sources.source import Source


def trial_balance(
    spark: SparkSession,
    source: Source | str,
    settings: Settings = CORRECTED_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Return each account's debits, credits and closing balance as of a date, in the home currency."""
    books = Books.open(spark, source, settings)
    return performance.compute_trial_balance(
        books.legs, books.chart, as_of or settings.report_date
    )


def department_profit_and_loss(
    spark: SparkSession, source: Source | str, settings: Settings = CORRECTED_SETTINGS
) -> DataFrame:
    """Compute monthly profit and loss by company and department. Legs with no department form a separate group."""
    books = Books.open(spark, source, settings)
    pnl_df = performance.compute_department_profit_and_loss(books.ledger_rows())
    return with_party(
        pnl_df,
        books.staged,
        "department",
        spread_by=None,
        department_name="fully_qualified_name",
    )


def account_growth(
    spark: SparkSession, source: Source | str, settings: Settings = CORRECTED_SETTINGS
) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and seasonality per revenue and expense account."""
    return performance.compute_account_growth(
        Books.open(spark, source, settings).balances
    )


def financial_ratios(
    spark: SparkSession, source: Source | str, settings: Settings = CORRECTED_SETTINGS
) -> DataFrame:
    """Compute each company's monthly margin and leverage ratios, and report whether its books balance."""
    return performance.compute_financial_ratios(
        Books.open(spark, source, settings).balances
    )


def cash_flow_summary(
    spark: SparkSession, source: Source | str, settings: Settings = CORRECTED_SETTINGS
) -> DataFrame:
    """Break down each company's monthly change in cash into operating, investing and financing cash flows."""
    return performance.summarize_cash_flow(Books.open(spark, source, settings).balances)


def consolidated_statements(
    spark: SparkSession, source: Source | str, settings: Settings = CORRECTED_SETTINGS
) -> DataFrame:
    """Consolidate all companies into group statements by account number, with subtotals."""
    return performance.consolidate_statements(
        Books.open(spark, source, settings).balances
    )


def account_tree_rollup(
    spark: SparkSession, source: Source | str, settings: Settings = CORRECTED_SETTINGS
) -> DataFrame:
    """Roll up balances through every level of the account hierarchy."""
    books = Books.open(spark, source, settings)
    return performance.roll_up_account_tree(
        books.staged.table("accounts"), books.activity
    )


def cash_sources_and_uses(
    spark: SparkSession, source: Source | str, settings: Settings = CORRECTED_SETTINGS
) -> DataFrame:
    """Attribute monthly bank account inflows and outflows to their offsetting accounts."""
    books = Books.open(spark, source, settings)
    return cash_tracing.compute_cash_sources_and_uses(books.legs, books.chart)
