"""Ingestion jobs that load entity tables, CSV exports and rule files into a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookwright.functions.keys import COMPANY
from bookwright.functions.types import DATE, BOOLEAN, INT, MONEY, RATE, TEXT, schema
from bookwright.jobs.defaults import ALL_SOURCES_SETTINGS
from bookwright.operators.joins import union_all
from bookwright.operators.report_rules import audit_rules
from bookwright.operators.staging import drop_deleted
from bookwright.settings import Settings
from bookwright.sources.entity_layout import entities_in_use
from bookwright.sources.entity_tables import EntityTables
from bookwright.sources.exports import read_company_exports
from bookwright.sources.rule_files import read_rule_file
from bookwright.sources.warehouse import Warehouse

INVOICE_EXPORT_SCHEMA = schema(
    txn_id=TEXT,
    sync_token=INT,
    transaction_date=DATE,
    customer_id=TEXT,
    total_amount=MONEY,
    exchange_rate=RATE,
    is_deleted=BOOLEAN,
)


def stage_entity_tables(
    tables: EntityTables,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Publish one staged table per enabled entity across all companies, and count its rows per company."""
    staged = {entity: tables.staged(entity) for entity in entities_in_use(settings)}
    published = Warehouse(tables.spark, output).section("entities").replace_all(staged)
    entity_rows = union_all(
        df.selectExpr(f"'{entity}' AS entity", COMPANY)
        for entity, df in published.items()
    )
    return entity_rows.groupBy("entity", COMPANY).agg(F.expr("count(*) AS staged_rows"))


def union_company_exports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    table: str = "exported_invoices",
    columns: StructType = INVOICE_EXPORT_SCHEMA,
) -> DataFrame:
    """Publish per-company CSV exports with differing schemas as one table, excluding soft-deleted rows."""
    active_rows = drop_deleted(read_company_exports(spark, folder, columns)).drop(
        "is_deleted"
    )
    return Warehouse(spark, output).replace(table, active_rows)


def load_report_rules(
    spark: SparkSession,
    ordinal_file: str,
    cash_flow_file: str,
    output: str | None = None,
) -> DataFrame:
    """Publish the ordinal and cash flow rule files as tables, flagging rules that would produce incorrect statements."""
    rule_paths = {"ordinal": ordinal_file, "cash_flow": cash_flow_file}
    tables = {
        f"{name}_rules": audit_rules(read_rule_file(spark, path, name))
        for name, path in rule_paths.items()
    }
    return union_all(Warehouse(spark, output).replace_all(tables).values())
