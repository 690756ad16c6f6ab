"""Jobs for spend analysis and purchasing controls."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.analytics import purchasing
from bookwright.jobs.defaults import STANDARD_SETTINGS
from bookwright.operators.staging import StagedTables
from bookwright.plans.books import Books
from bookwright.settings import Settings
from bookwright.sources.source import Source


def purchase_order_billing(spark: SparkSession, source: Source | str) -> DataFrame:
    """Classify each purchase order as fully billed, partially billed, overbilled or unbilled."""
    return purchasing.match_orders_to_bills(StagedTables.open(spark, source))


def duplicate_bills(
    spark: SparkSession, source: Source | str, within_days: int = 30
) -> DataFrame:
    """Find likely duplicate bills to prevent double payment."""
    return purchasing.find_duplicate_bills(
        StagedTables.open(spark, source).documents("bill"), within_days
    )


def department_vendor_spend(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Rank each department's vendors by annual spend and measure spend concentration."""
    books = Books.open(spark, source, settings)
    return purchasing.vendor_spend(books.expense_lines(), books.staged)


def expense_outliers(
    spark: SparkSession,
    source: Source | str,
    settings: Settings = STANDARD_SETTINGS,
    deviation_threshold: int = 10,
) -> DataFrame:
    """Find expense lines with unusually high amounts for their account, for audit review."""
    return purchasing.find_expense_outliers(
        Books.open(spark, source, settings).expense_lines(), deviation_threshold
    )
