"""Diagnostic jobs that show how accounts and rates are resolved when documents are posted."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.jobs.defaults import STANDARD_SETTINGS
from bookwright.operators import accounts
from bookwright.operators.currencies import convert_totals
from bookwright.operators.staging import StagedTables
from bookwright.settings import Settings
from bookwright.sources.source import Source


def classify_accounts(spark: SparkSession, source: Source | str) -> DataFrame:
    """List every active account with its class, financial statement, normal balance side and parent."""
    return accounts.classify_accounts(
        StagedTables.open(spark, source).table("accounts")
    )


def item_parent_accounts(spark: SparkSession, source: Source | str) -> DataFrame:
    """List every active item with its own accounts and its parent's, which are the fallback for posting."""
    return accounts.item_accounts(StagedTables.open(spark, source).table("products"))


def control_accounts(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """List the receivable, payable and undeposited-funds accounts, with the number of candidates per role."""
    return accounts.control_accounts(
        StagedTables.open(spark, source).table("accounts"), settings.names
    ).drop("position")


def tax_accounts_by_agency(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Show which account each tax rate posts to through its agency, and why it was selected."""
    staged = StagedTables.open(spark, source)
    return accounts.agency_tax_accounts(
        staged.table("tax_rates"), staged.table("accounts"), settings.names
    )


def tax_accounts_default(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Show each company's default tax account, used when tax agencies are disabled."""
    return accounts.default_tax_accounts(
        StagedTables.open(spark, source).table("accounts"), settings.names
    )


def bundle_income_accounts(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """List the income accounts that each product bundle can post to."""
    staged = StagedTables.open(spark, source)
    items = accounts.item_accounts(staged.table("products"))
    bundle_items = staged.table("bundle_items")
    chart_of_accounts = staged.table("accounts")
    return accounts.bundle_income_accounts(
        bundle_items, items, chart_of_accounts, settings.names
    )


def convert_currencies(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Convert each non-deleted document's total at both the ledger rate and the operational report rate."""
    return convert_totals(
        StagedTables.open(spark, source).table("txn_headers"), settings.home_currency
    )
