"""Jobs that post one or all document types as debit and credit legs.

Each job overwrites the ``postings/<type>`` tables for its document types, the same tables a full build writes.
These tables also contain tax legs when tax posting is enabled. The tax jobs return only the tax legs.
"""

from pyspark.sql import DataFrame, SparkSession

from bookwright.jobs.defaults import ALL_SOURCES_SETTINGS, STANDARD_SETTINGS
from bookwright.operators.postings import POSTING_RULES
from bookwright.operators.staging import StagedTables
from bookwright.plans.build import publish_postings
from bookwright.settings import Settings
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse

_SALES_TAX_RULES = ("invoice_tax", "sales_receipt_tax", "refund_receipt_tax")


def post_all_documents(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Post every enabled document and tax line in a single pass."""
    return _publish(spark, source, output, settings, *POSTING_RULES)


def post_bills(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post bill lines: debit the line's expense or asset account and credit accounts payable."""
    return _publish(spark, source, output, settings, "bill")


def post_bill_payments(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post bill payments: debit accounts payable and credit the paying card or bank account."""
    return _publish(spark, source, output, settings, "bill_payment")


def post_card_payments(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Post credit card payments: debit the card account and credit the bank account."""
    return _publish(spark, source, output, settings, "credit_card_payment")


def post_purchases(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post purchase lines: debit the line's account and credit the payment account. Refunds reverse the sides."""
    return _publish(spark, source, output, settings, "purchase")


def post_vendor_credits(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post vendor credit lines: debit accounts payable and credit the line's account."""
    return _publish(spark, source, output, settings, "vendor_credit")


def post_transfers(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post transfers: debit the destination account and credit the source account."""
    return _publish(spark, source, output, settings, "transfer")


def post_journal_entries(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post each journal line as a single debit or credit leg, according to its posting type."""
    return _publish(spark, source, output, settings, "journal_entry")


def post_invoices(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post invoice lines and bundle components: debit receivables and credit revenue. Discounts reverse the sides."""
    return _publish(spark, source, output, settings, "invoice")


def post_invoices_without_bundles(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post invoice lines without expanding bundles, for sources that have no bundle tables."""
    return _publish(spark, source, output, settings.but(bundles=False), "invoice")


def post_invoices_corrected(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post invoices with each bundle component counted once, under its parent line."""
    return _publish(spark, source, output, settings.but(corrected=True), "invoice")


def post_credit_memos(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post credit memo lines like invoice lines, with negative amounts."""
    return _publish(spark, source, output, settings, "credit_memo")


def post_sales_receipts(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post cash sales net of discounts: debit the deposit account and credit revenue."""
    return _publish(spark, source, output, settings, "sales_receipt")


def post_refund_receipts(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post customer refunds: debit revenue and credit the payment account."""
    return _publish(spark, source, output, settings, "refund_receipt")


def post_payments(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post customer payments: debit the bank account or undeposited funds and credit accounts receivable."""
    return _publish(spark, source, output, settings, "payment")


def post_deposits(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Post deposit lines: debit the bank account and credit the source account or undeposited funds."""
    return _publish(spark, source, output, settings, "deposit")


def post_sales_tax(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Post tax on invoices, sales receipts and refunds to the corresponding tax agency's account."""
    return _publish(spark, source, output, settings, *_SALES_TAX_RULES)


def post_sales_tax_without_agencies(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Post tax on sales and refunds to a single tax account per company, for sources without tax agencies."""
    return _publish(
        spark, source, output, settings.but(tax_agencies=False), *_SALES_TAX_RULES
    )


def post_purchase_tax(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Post purchase tax as a cost to the accounts on the purchase lines."""
    return _publish(spark, source, output, settings, "purchase_tax")


def post_journal_tax(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Post journal entry tax lines to their tax accounts as single legs, marked as neither debit nor credit."""
    return _publish(spark, source, output, settings, "journal_entry_tax")


def _publish(
    spark: SparkSession,
    source: Source | str,
    output: str | None,
    settings: Settings,
    *rule_names: str
) -> DataFrame:
    return publish_postings(
        StagedTables.open(spark, source), Warehouse(spark, output), settings, rule_names
    )
