"""Row count reconciliation between raw and staged tables, with dropped rows broken down by reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY, DOCUMENT_KEY, LINE_KEY
from bookwright.operators.joins import union_all
from bookwright.operators.staging import (
    StagedTables,
    current_versions,
    normalize_id_types,
)
from bookwright.sources.raw_schemas import entity_column

_COUNT_COLUMNS = (
    "raw_rows",
    "copy_rows",
    "superseded_rows",
    "deleted_rows",
    "staged_rows",
)


def entity_of(table_name: str) -> Column:
    """Return the ``entity`` column: the row's document or party type, or the table name if it has neither."""
    column = entity_column(table_name)
    return (F.col(column) if column else F.lit(table_name)).alias("entity")


def audit_staging(
    table_name: str, raw_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Count the duplicate, superseded, deleted and staged rows per entity and company.

    ``staged_rows`` comes from the staged table and the other counts from the raw table, so they add up to
    ``raw_rows`` only if staging lost no rows.
    """
    raw_counts = _summarize_records(table_name, raw_df).select(
        entity_of(table_name),
        COMPANY,
        F.expr("deliveries AS raw_rows"),
        F.expr("deliveries - versions AS copy_rows"),
        F.expr("versions - 1 AS superseded_rows"),
        F.expr("int(deleted) AS deleted_rows"),
    )
    staged_counts = staged_df.select(
        entity_of(table_name), COMPANY, F.expr("1 AS staged_rows")
    )
    return (
        union_all([raw_counts, staged_counts])
        .groupBy(F.lit(table_name).alias("table_name"), "entity", COMPANY)
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS)
        )
    )


def lines_with_document_state(staged: StagedTables) -> DataFrame:
    """Return the staged lines with their header's date and ``document_state``: live, deleted or orphan."""
    headers = normalize_id_types(
        current_versions(staged.source.table("txn_headers"))
    ).selectExpr(
        *DOCUMENT_KEY,
        "transaction_date",
        "IF(is_deleted, 'deleted', 'live') AS document_state",
    )
    return staged.join_headers(staged.table("txn_lines"), headers, "left").fillna(
        "orphan", ["document_state"]
    )


def _summarize_records(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Return one row per record with its raw row count, version count and deleted flag."""
    if table_name == "txn_headers":
        return raw_df.groupBy(*DOCUMENT_KEY).agg(
            F.expr("count(*) AS deliveries"),
            F.expr("count(DISTINCT sync_token) AS versions"),
            F.expr("max_by(is_deleted IS TRUE, sync_token) AS deleted"),
        )
    if table_name in ("txn_lines", "bundle_items"):
        raw_df = raw_df.groupBy(
            *(LINE_KEY if table_name == "txn_lines" else raw_df.columns)
        ).agg(F.expr("count(*) AS deliveries"))
    else:
        raw_df = raw_df.selectExpr("*", "1 AS deliveries")
    deleted_sql = "is_deleted" if "is_deleted" in raw_df.columns else "false"
    return raw_df.selectExpr("*", "1 AS versions", f"{deleted_sql} AS deleted")
