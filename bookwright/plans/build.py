"""The full build: publish staged tables, postings and the seven reports to a warehouse.

Each table is committed independently and depends only on the raw tables, so an interrupted build
can safely be rerun.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY
from bookwright.functions.money import total
from bookwright.operators.checks import find_key_violations
from bookwright.operators.joins import union_all
from bookwright.operators.postings import (
    POSTING_RULES,
    RULE_COLUMN,
    document_of,
    enabled_rules,
    post,
)
from bookwright.operators.staging import StagedTables
from bookwright.parallel import run_concurrently
from bookwright.plans.books import Books
from bookwright.settings import DOCUMENT_TYPES, Settings
from bookwright.sources.entity_layout import ENTITIES, entities_in_use
from bookwright.sources.raw_schemas import REPLICATED_TABLES, entity_column
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse
from bookwright.sources.writers import unsorted_writes

log = logging.getLogger(__name__)

# Maps each report name (a ``Books`` method) to its main amount column and the matching converted amount column.
REPORTS = {
    "general_ledger": ("adjusted_amount", "adjusted_converted_amount"),
    "general_ledger_by_period": ("period_net_change", "period_net_converted_change"),
    "profit_and_loss": ("amount", "converted_amount"),
    "balance_sheet": ("amount", "converted_amount"),
    "cash_flow_statement": ("cash_net_period", "cash_converted_net_period"),
    "ap_ar_report": ("total_amount", "total_converted_amount"),
    "expenses_sales_report": ("amount", "converted_amount"),
}
OPERATIONAL_REPORTS = ("ap_ar_report", "expenses_sales_report")
REPORT_KEYS = {
    "general_ledger": "unique_id",
    "cash_flow_statement": "account_unique_id",
}


def build(
    source: Source, warehouse: Warehouse, settings: Settings
) -> dict[str, DataFrame]:
    """Publish all tables enabled by ``settings`` and return the stored reports."""

    def publish_financial_reports() -> dict[str, DataFrame]:
        books = Books(staged, settings, publish_postings(staged, warehouse, settings))
        return publish_reports(
            books, warehouse, REPORTS.keys() - OPERATIONAL_REPORTS, check_keys=True
        )

    def publish_operational_reports() -> dict[str, DataFrame]:
        books = Books(staged, settings)
        if books.has_ap_ar_report:
            return publish_reports(books, warehouse, OPERATIONAL_REPORTS)
        warehouse.empty("ap_ar_report")
        return publish_reports(books, warehouse, ["expenses_sales_report"])

    with unsorted_writes(source.spark, max(len(DOCUMENT_TYPES), len(POSTING_RULES))):
        staged = StagedTables(source, publish_staged(source, warehouse, settings))
        published = run_concurrently(
            source.spark,
            {
                "financial": publish_financial_reports,
                "operational": publish_operational_reports,
            },
        )
    return published["financial"] | published["operational"]


def publish_staged(
    source: Source,
    warehouse: Warehouse,
    settings: Settings,
    tables: Sequence[str] = REPLICATED_TABLES,
) -> dict[str, DataFrame]:
    """Publish each enabled entity as ``staged/<table>/<entity>``, or as ``staged/<table>`` for single-entity tables.

    The tables of disabled entities are truncated.
    """
    staged = StagedTables(source)
    enabled_entities = entities_in_use(settings)
    for name, entity in ENTITIES.items():
        if name not in enabled_entities and entity.table in tables:
            warehouse.empty(
                "/".join(filter(None, ("staged", entity.table, entity.kind)))
            )

    def publish_table(table: str) -> DataFrame:
        df = staged.table(table)
        entity_col = entity_column(table)
        if entity_col is None:
            return warehouse.replace(f"staged/{table}", df)
        enabled_by_kind = {
            entity.kind: name in enabled_entities
            for name, entity in ENTITIES.items()
            if entity.table == table
        }
        df = df.filter(
            ~F.col(entity_col).isin(
                [kind for kind, enabled in enabled_by_kind.items() if not enabled]
            )
        )
        return warehouse.replace_each(
            f"staged/{table}",
            df,
            entity_col,
            [kind for kind in enabled_by_kind if enabled_by_kind[kind]],
        )

    tables_to_publish = [table for table in tables_in_use(settings) if table in tables]
    return run_concurrently(
        source.spark,
        {table: partial(publish_table, table) for table in tables_to_publish},
    )


def publish_postings(
    staged: StagedTables,
    warehouse: Warehouse,
    settings: Settings,
    rules: Sequence[str] = POSTING_RULES,
) -> DataFrame:
    """Publish ``postings/<type>`` for each document type covered by ``rules``, and return those rules' stored legs.

    Each table also includes the type's tax legs if they are enabled, and is truncated if the type is disabled.
    """
    txn_types = set(map(document_of, rules))
    active_rules = enabled_rules(
        settings, [rule for rule in POSTING_RULES if document_of(rule) in txn_types]
    )
    for txn_type in txn_types - set(active_rules):
        warehouse.empty(f"postings/{txn_type}")
    stored_legs = warehouse.replace_each(
        "postings",
        post(staged, settings, active_rules),
        RULE_COLUMN,
        active_rules,
        table_of=document_of,
    )
    return stored_legs.filter(F.col(RULE_COLUMN).isin(*rules)).drop(RULE_COLUMN)


def publish_reports(
    books: Books,
    warehouse: Warehouse,
    report_names: Collection[str],
    check_keys: bool = False,
) -> dict[str, DataFrame]:
    """Publish the named reports concurrently and return the stored tables."""

    def publish_report(name: str) -> DataFrame:
        stored_report = warehouse.replace(name, getattr(books, name)())
        if check_keys and name in REPORT_KEYS:
            _report_key_violations(name, stored_report, warehouse)
        return stored_report

    if "general_ledger" in report_names:
        books.store_legs()
    return run_concurrently(
        warehouse.spark, {name: partial(publish_report, name) for name in report_names}
    )


def control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and main amount totals per report and company."""
    amounts = union_all(
        report.selectExpr(
            f"'{name}' AS report",
            COMPANY,
            f"{REPORTS[name][0]} plain",
            f"{REPORTS[name][1]} converted",
        )
        for name, report in reports.items()
    )
    return amounts.groupBy("report", COMPANY).agg(
        F.expr("count(*) AS row_count"),
        total("plain").alias("amount_total"),
        total("converted").alias("converted_total"),
    )


def tables_in_use(settings: Settings) -> list[str]:
    """Return the replicated tables that a build with these settings reads."""
    required_tables = {ENTITIES[name].table for name in entities_in_use(settings)}
    return [table for table in REPLICATED_TABLES if table in required_tables]


def _report_key_violations(name: str, report: DataFrame, warehouse: Warehouse) -> None:
    violations_table = f"{name}_key_violations"
    if num_violations := warehouse.replace(
        violations_table, find_key_violations(report, REPORT_KEYS[name])
    ).count():
        log.warning(
            "%s has %d null or repeated values of %s; see %s",
            name,
            num_violations,
            REPORT_KEYS[name],
            violations_table,
        )
