"""Jobs for operational reports, built directly from source documents rather than from the ledger."""

from pyspark.sql import DataFrame, SparkSession

from bookwright import schemas
from bookwright.jobs.defaults import STANDARD_SETTINGS
from bookwright.operators.document_lines import SALES_LINE_MAPPINGS, document_lines
from bookwright.operators.settlement import settle
from bookwright.operators.staging import StagedTables
from bookwright.plans.books import Books
from bookwright.settings import Settings
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse


def ap_ar_report(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish all bills and invoices with their counterparty, payments and overdue status."""
    return Warehouse(spark, output).replace(
        "ap_ar_report", Books.open(spark, source, settings).ap_ar_report()
    )


def bill_settlement(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Return the first and last payment dates and the amount paid for each bill."""
    return settle(StagedTables.open(spark, source), settings, "bill").to(
        schemas.BILL_SETTLEMENT
    )


def invoice_settlement(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Return the payment dates, amount paid and linked estimates for each invoice."""
    return settle(StagedTables.open(spark, source), settings, "invoice").to(
        schemas.INVOICE_SETTLEMENT
    )


def expenses_sales_report(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish all expense and sales lines in one table, enriched with account and party names."""
    report_df = Books.open(spark, source, settings).expenses_sales_report()
    return Warehouse(spark, output).replace("expenses_sales_report", report_df)


def vendor_document_lines(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return bill, purchase and vendor credit lines in the expense line schema, with refunds and credits negated."""
    return document_lines(
        StagedTables.open(spark, source), ["bill", "purchase", "vendor_credit"]
    ).to(schemas.EXPENSE_LINE)


def journal_deposit_lines(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return journal entry and deposit lines in the expense line schema, with journal credits negated."""
    return document_lines(
        StagedTables.open(spark, source), ["journal_entry", "deposit"]
    ).to(schemas.EXPENSE_LINE)


def sales_document_lines(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return invoice, sales receipt, refund and credit memo lines in one schema, with refunds and credits negated."""
    return document_lines(StagedTables.open(spark, source), list(SALES_LINE_MAPPINGS))
