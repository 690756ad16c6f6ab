"""Data quality jobs that validate the raw tables, the ledger and the published reports, or compare two builds."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.dates import month_start_datetime, today
from bookwright.functions.keys import COMPANY
from bookwright.functions.money import total
from bookwright.jobs.defaults import (
    ALL_SOURCES_SETTINGS,
    CORRECTED_SETTINGS,
    STANDARD_SETTINGS,
)
from bookwright.operators import checks, integrity
from bookwright.operators.joins import union_all
from bookwright.operators.ledger import RUNNING_BALANCES
from bookwright.operators.periods import CONVERTED, MONTH, UNCONVERTED
from bookwright.operators.reconcile import (
    diff_rows,
    reconcile_amounts,
    exclude_account_types,
)
from bookwright.operators.staging import StagedTables
from bookwright.parallel import run_concurrently
from bookwright.plans import validation
from bookwright.plans.books import Books
from bookwright.plans.build import publish_reports
from bookwright.plans.side_by_side import publish_builds
from bookwright.settings import Settings
from bookwright.sources.raw_schemas import REPLICATED_TABLES
from bookwright.sources.scratch import materialize
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse

# Raw columns required for keys, posting and matching.
REQUIRED_COLUMNS = {
    "txn_headers": ("txn_id", "transaction_date", "currency_id", "total_amount"),
    "txn_lines": ("txn_id", "amount"),
    "tax_lines": ("txn_id", "line_index", "tax_rate_id"),
    "txn_links": ("txn_id", "linked_id"),
    "accounts": ("account_id", "account_type"),
    "products": ("item_id",),
    "parties": ("party_id", "display_name"),
    "sync_feed": ("txn_id", "payload"),
}
_TRANSACTION_KEY = [COMPANY, "transaction_source", "transaction_id"]


def check_not_null(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Count nulls in required raw columns and publish the rows that contain them."""
    source = Source.of(spark, source)

    def check_all_tables(
        check: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> DataFrame:
        results_by_table = {
            table: check(source.table(table), columns)
            for table, columns in required.items()
        }
        return union_all(
            df.select(F.lit(table).alias("table_name"), "*")
            for table, df in results_by_table.items()
        )

    Warehouse(spark, output).replace(
        "null_violations", check_all_tables(checks.null_rows)
    )
    return check_all_tables(checks.null_counts)


def check_unique_keys(
    spark: SparkSession, source: Source | str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Find duplicate ledger keys, which indicate join fan-out from bundles or multiple matching accounts."""
    key_columns = [
        *_TRANSACTION_KEY,
        "transaction_index",
        "account_id",
        "transaction_type",
    ]
    books = Books.open(spark, source, settings)
    ledger = books.by_entry(books.ledger_rows().select(*key_columns, "adjusted_amount"))
    return checks.repeated_keys(
        ledger, key_columns, total("adjusted_amount").alias("adjusted_total")
    )


def source_freshness(
    spark: SparkSession,
    source: Source | str,
    now: datetime | None = None,
    warn_hours: float = 48,
    error_hours: float = 72,
) -> DataFrame:
    """Report the time since each company's entities were last replicated, to detect stalled connections."""
    source, now = Source.of(spark, source), now or datetime.now(UTC)
    return union_all(
        checks.check_freshness(table, source.table(table), now, warn_hours, error_hours)
        for table in REPLICATED_TABLES
    )


def broken_references(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Count foreign keys that reference missing or deleted records, and publish each violation."""
    check_results = materialize(
        integrity.check_references(StagedTables.open(spark, source)), "references"
    )
    Warehouse(spark, output).replace(
        "broken_references", check_results.filter("problem IS NOT NULL").drop("checked")
    )
    return integrity.summarize_references(check_results)


def unbalanced_documents(
    spark: SparkSession, source: Source | str, settings: Settings = CORRECTED_SETTINGS
) -> DataFrame:
    """Find transactions whose debits and credits do not balance."""
    return checks.find_unbalanced_documents(
        Books.open(spark, source, settings).ledger_rows()
    )


def subledger_tie_out(
    spark: SparkSession, source: Source | str, settings: Settings = CORRECTED_SETTINGS
) -> DataFrame:
    """Find the customers and vendors whose ledger balance differs from the open balance of their documents."""
    books = Books.open(spark, source, settings)
    return checks.find_subledger_differences(books.ledger_rows(), books.staged)


def validate_books(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
    stale_since: datetime | None = None,
) -> DataFrame:
    """Publish a current and a stale build and reconcile both to the books; only the stale one should mismatch.

    Each build writes its reports and mismatched keys to its own warehouse section.
    ``stale_since`` defaults to the start of the current month.
    """
    stale_since = stale_since or month_start_datetime(today())
    source = Source.of(spark, source)
    warehouse = Warehouse(spark, output)
    current_books = Books.open(spark, source, settings)
    builds = {
        "current": current_books,
        "stale": Books.open(spark, source.synced_before(stale_since), settings),
    }

    def publish_and_validate(name: str) -> DataFrame:
        publish_reports(builds[name], warehouse.section(name), validation.TIED_REPORTS)
        return validation.validate(current_books, warehouse.section(name)).select(
            F.lit(name).alias("build"), "*"
        )

    return union_all(
        run_concurrently(
            spark, {name: partial(publish_and_validate, name) for name in builds}
        ).values()
    )


def compare_builds(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    prod: Settings = STANDARD_SETTINGS,
    dev: Settings = CORRECTED_SETTINGS,
    excluded_account_types: Collection[str] = (),
) -> DataFrame:
    """Publish two builds side by side and list the months in which their row counts or totals differ."""
    builds = publish_builds(
        StagedTables.open(spark, source),
        Warehouse(spark, output),
        {"prod": prod, "dev": dev},
    )
    return validation.compare_reports(
        builds["prod"], builds["dev"], excluded_account_types
    )


def diff_ledger_rows(
    spark: SparkSession,
    source: Source | str,
    prod: Settings = ALL_SOURCES_SETTINGS,
    dev: Settings = CORRECTED_SETTINGS,
    ignore: Collection[str] = ("unique_id", *RUNNING_BALANCES),
) -> DataFrame:
    """List the ledger rows that appear in only one of two builds."""
    staged = StagedTables.open(spark, source)
    return validation.diff_ledgers(Books(staged, prod), Books(staged, dev), ignore)


def diff_operational_reports(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
    prod_built: datetime | None = None,
    ignore: Collection[str] = (),
) -> DataFrame:
    """Publish and count the operational report rows that changed since an earlier build.

    Expense and sales lines dated on or after that build's date are new activity and are excluded from the diff.
    ``prod_built`` defaults to the start of the current month.
    """
    source = Source.of(spark, source)
    prod_built = prod_built or month_start_datetime(today())
    prod = Books.open(spark, source.synced_before(prod_built), settings)
    dev = Books.open(spark, source, settings)
    is_before_cutoff = F.col("transaction_date") < prod_built.date()
    diffs_by_report = {
        "ap_ar_report": diff_rows(prod.ap_ar_report(), dev.ap_ar_report(), ignore),
        "expenses_sales_report": diff_rows(
            prod.expenses_sales_report().filter(is_before_cutoff),
            dev.expenses_sales_report().filter(is_before_cutoff),
            ignore,
        ),
    }
    published = (
        Warehouse(spark, output).section("differences").replace_all(diffs_by_report)
    )
    all_diffs = union_all(
        df.selectExpr(f"'{name}' AS report", COMPANY, "source")
        for name, df in published.items()
    )
    return all_diffs.groupBy("report", COMPANY, "source").agg(
        F.expr("count(*) AS row_count")
    )


def reconcile_ledger_amounts(
    spark: SparkSession,
    source: Source | str,
    prod: Settings = STANDARD_SETTINGS,
    dev: Settings = CORRECTED_SETTINGS,
    excluded_account_types: Collection[str] = ("Bank",),
) -> DataFrame:
    """Find the transactions whose ledger total differs between two builds."""
    staged = StagedTables.open(spark, source)
    builds = Books(staged, prod), Books(staged, dev)
    ledgers = (
        exclude_account_types(books.ledger_rows(), excluded_account_types)
        for books in builds
    )
    measures = {
        "amount": "adjusted_amount",
        "converted_amount": "adjusted_converted_amount",
    }
    return reconcile_amounts(*ledgers, _TRANSACTION_KEY, measures)


def reconcile_period_amounts(
    spark: SparkSession,
    source: Source | str,
    settings: Settings = STANDARD_SETTINGS,
    prod_built: datetime | None = None,
    excluded_account_types: Collection[str] = (),
) -> DataFrame:
    """Find monthly account amounts restated since an earlier build, for months that ended before that build.

    ``prod_built`` defaults to the start of the current month.
    """
    source, prod_built = Source.of(spark, source), prod_built or month_start_datetime(
        today()
    )

    def get_closed_month_balances(build_source: Source) -> DataFrame:
        balances = Books.open(spark, build_source, settings).balances.filter(
            F.col(MONTH) < prod_built.date().replace(day=1)
        )
        return exclude_account_types(balances, excluded_account_types)

    balances_by_build = run_concurrently(
        spark,
        {
            "prod": partial(
                get_closed_month_balances, source.synced_before(prod_built)
            ),
            "dev": partial(get_closed_month_balances, source),
        },
    )
    key_columns = [COMPANY, "account_id", "account_number", "class_id", MONTH]
    measures = {"net_change": UNCONVERTED.change, "converted_change": CONVERTED.change}
    return reconcile_amounts(
        balances_by_build["prod"], balances_by_build["dev"], key_columns, measures
    )
