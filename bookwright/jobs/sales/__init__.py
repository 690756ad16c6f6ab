"""Jobs for product, customer and sales tax analytics."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.analytics import sales
from bookwright.analytics.revenue_bridge import build_revenue_bridge
from bookwright.jobs.defaults import STANDARD_SETTINGS
from bookwright.operators.staging import StagedTables
from bookwright.plans.books import Books
from bookwright.settings import Settings
from bookwright.sources.source import Source


def product_margins(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Rank each company's products by annual gross margin (revenue minus purchase cost)."""
    books = Books.open(spark, source, settings)
    return sales.compute_product_margins(
        books.sales_lines(), books.staged.table("products")
    )


def estimate_conversion(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute quarterly estimate-to-invoice conversions and time to convert."""
    return sales.compute_estimate_conversion(StagedTables.open(spark, source))


def approx_active_customers(spark: SparkSession, source: Source | str) -> DataFrame:
    """Estimate each company's distinct active customer count per month and over the trailing twelve months."""
    return sales.active_customers(StagedTables.open(spark, source))


def tax_by_agency(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Aggregate the amounts for each agency's quarterly tax return."""
    return sales.tax_by_agency(StagedTables.open(spark, source), settings.home_currency)


def customer_revenue_bridge(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Split each company's quarterly revenue change into new, reactivation, expansion, contraction and churn."""
    return build_revenue_bridge(Books.open(spark, source, settings).sales_lines())
