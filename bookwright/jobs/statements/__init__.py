"""Jobs that publish individual financial statements or run the full build."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookwright.functions.keys import COMPANY
from bookwright.jobs.defaults import CORRECTED_SETTINGS, STANDARD_SETTINGS
from bookwright.operators import statements
from bookwright.operators.cash_basis import cash_basis_legs
from bookwright.operators.joins import union_all
from bookwright.plans.books import Books
from bookwright.plans.build import build, control_totals, publish_reports
from bookwright.settings import Settings
from bookwright.sources.rule_files import RULE_TABLE
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse

CUSTOM_RULES_SETTINGS = STANDARD_SETTINGS.but(
    ordinal_rules=RULE_TABLE, cash_flow_rules=RULE_TABLE
)


def build_books(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish the staged tables, the postings and all seven reports, and return their control totals."""
    return control_totals(
        build(Source.of(spark, source), Warehouse(spark, output), settings)
    )


def profit_and_loss(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish each company's monthly revenue and expenses by account and class, on an accrual basis."""
    return Warehouse(spark, output).replace(
        "profit_and_loss", Books.open(spark, source, settings).profit_and_loss()
    )


def balance_sheet(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish each company's assets, liabilities and equity at every month end."""
    return Warehouse(spark, output).replace(
        "balance_sheet", Books.open(spark, source, settings).balance_sheet()
    )


def cash_flow_statement(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish monthly balance changes by cash flow activity, along with any null or duplicate keys."""
    books = Books.open(spark, source, settings)
    report_name = "cash_flow_statement"
    return publish_reports(
        books, Warehouse(spark, output), [report_name], check_keys=True
    )[report_name]


def custom_account_ordinals(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = CUSTOM_RULES_SETTINGS,
) -> DataFrame:
    """Publish monthly balances, P&L and balance sheet with user-defined account ordering, and return the balances."""
    report_names = ["general_ledger_by_period", "profit_and_loss", "balance_sheet"]
    return publish_reports(
        Books.open(spark, source, settings), Warehouse(spark, output), report_names
    )[report_names[0]]


def custom_cash_flow_types(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = CUSTOM_RULES_SETTINGS,
) -> DataFrame:
    """Publish the cash flow statement with user-defined activity types, and return each line's type and amounts."""
    statement_df = Books.open(spark, source, settings).cash_flow_statement()
    return (
        Warehouse(spark, output)
        .replace("cash_flow_statement", statement_df)
        .select(
            "cash_flow_period",
            COMPANY,
            "account_id",
            "class_id",
            *(
                f"account_{suffix}"
                for suffix in ("number", "name", "class", "type", "sub_type")
            ),
            "cash_flow_type",
            "cash_flow_ordinal",
            *(f"cash_{measure}_period" for measure in ("beginning", "net", "ending")),
            *(
                f"cash_converted_{measure}_period"
                for measure in ("beginning", "net", "ending")
            ),
        )
    )


def cash_basis_statements(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = CORRECTED_SETTINGS,
) -> DataFrame:
    """Publish the cash-basis profit and loss and balance sheet, recognizing invoices and bills as they are paid.

    Writes both to the warehouse's ``cash_basis`` section and returns their union, labeled by a ``statement`` column.
    """
    accrual_books = Books.open(spark, source, settings)
    cash_books = Books(
        accrual_books.staged,
        settings,
        cash_basis_legs(accrual_books.store_legs(), accrual_books.staged),
    )
    section = Warehouse(spark, output).section("cash_basis")
    published = publish_reports(
        cash_books, section, ["profit_and_loss", "balance_sheet"]
    )
    return union_all(
        df.selectExpr(f"'{name}' AS statement", "*") for name, df in published.items()
    )


def balance_sheet_totals(
    spark: SparkSession,
    source: Source | str,
    settings: Settings = STANDARD_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Sum assets, liabilities and equity for all companies as of a date, to reconcile against known figures."""
    books = Books.open(spark, source, settings)
    return statements.balance_sheet_totals(
        books.balances, books.calendar, as_of or settings.report_date
    )


def income_statement_totals(
    spark: SparkSession,
    source: Source | str,
    settings: Settings = STANDARD_SETTINGS,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Sum each company's revenue and expenses over a range of months (default: year to date)."""
    end = end or settings.report_date
    start = start or end.replace(month=1, day=1)
    return statements.income_statement_totals(
        Books.open(spark, source, settings).balances, start, end
    )
