"""Jobs that publish the general ledger and its monthly balances."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bookwright import schemas
from bookwright.analytics.fiscal_years import close_fiscal_years
from bookwright.functions.keys import COMPANY
from bookwright.jobs.defaults import (
    ALL_SOURCES_SETTINGS,
    CORRECTED_SETTINGS,
    STANDARD_SETTINGS,
)
from bookwright.operators.ledger import RUNNING_BALANCES
from bookwright.operators.periods import activity_summary
from bookwright.plans import refresh
from bookwright.plans.books import Books
from bookwright.settings import Settings
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse


def general_ledger(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish every debit and credit with its account details, signed amount and running balance."""
    return Warehouse(spark, output).replace(
        "general_ledger", Books.open(spark, source, settings).general_ledger()
    )


def general_ledger_all_sources(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Publish the ledger including tax lines by agency and credit card payments."""
    return general_ledger(spark, source, output, settings)


def general_ledger_corrected(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Publish the ledger from all sources without double-counting bundles, purchase tax or card payments."""
    return general_ledger(spark, source, output, settings.but(corrected=True))


def refresh_ledger(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
    first_build: datetime | None = None,
) -> DataFrame:
    """Incrementally merge late-arriving, updated and deleted documents into the published ledger.

    Unchanged documents are not reposted. If ``first_build`` is set and no ledger exists, an initial load as of
    that time runs first and remains readable as version 1. Returns each stored leg's key, amounts and balances.
    """
    source = Source.of(spark, source)
    warehouse = Warehouse(spark, output)
    if first_build and warehouse.snapshot("general_ledger") is None:
        refresh.refresh_ledger(source.synced_before(first_build), warehouse, settings)
    return refresh.refresh_ledger(source, warehouse, settings).select(
        COMPANY,
        *(
            f"transaction_{suffix}"
            for suffix in ("source", "id", "index", "type", "date")
        ),
        "account_id",
        "class_id",
        "updated_at",
        *RUNNING_BALANCES.values(),
        *RUNNING_BALANCES,
    )


def monthly_activity(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Aggregate debits, credits and net change by account, class and month, omitting months with no postings."""
    return activity_summary(Books.open(spark, source, settings).activity)


def general_ledger_by_period(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish the beginning balance, net change and ending balance of each account and class for every month."""
    balances_df = Books.open(spark, source, settings).general_ledger_by_period()
    return Warehouse(spark, output).replace("general_ledger_by_period", balances_df)


def ledger_by_period_corrected(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Publish the monthly balances of the corrected ledger, with retained earnings computed per company."""
    return general_ledger_by_period(spark, source, output, settings.but(corrected=True))


def retained_earnings(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Compute the monthly net income adjustment that rolls profit into retained earnings on the balance sheet."""
    return Books.open(spark, source, settings).retained_earnings.to(schemas.BALANCES)


def year_end_close(
    spark: SparkSession,
    source: Source | str,
    settings: Settings = CORRECTED_SETTINGS,
    fiscal_start_month: int = 4,
) -> DataFrame:
    """Split retained earnings into prior and current fiscal years. The fiscal year starts in April by default."""
    books = Books.open(spark, source, settings)
    return close_fiscal_years(
        books.activity, books.chart, books.calendar, fiscal_start_month
    )
