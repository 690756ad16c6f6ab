"""Data quality checks. Each check returns its results as a DataFrame instead of raising."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.choice import label_by_type
from bookwright.functions.dates import moment
from bookwright.functions.keys import COMPANY
from bookwright.functions.money import to_money, total
from bookwright.operators.joins import union_all
from bookwright.operators.posting_rules import INVOICE_DISCOUNT_LABEL
from bookwright.operators.reconcile import TOLERANCE
from bookwright.operators.staging import StagedTables
from bookwright.operators.staging_audit import entity_of


def null_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and null count for each column in a single pass."""
    map_entries = ", ".join(f"'{name}', count_if({name} IS NULL)" for name in columns)
    return (
        rows.selectExpr("count(*) AS row_count", f"map({map_entries}) AS nulls")
        .selectExpr("row_count", "explode(nulls) AS (column_name, null_count)")
        .selectExpr(
            "column_name", "row_count", "null_count", "null_count = 0 AS passed"
        )
    )


def null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the source row as JSON in ``record``."""
    null_checks = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in columns)
    return (
        rows.filter(" OR ".join(f"{name} IS NULL" for name in columns))
        .selectExpr(
            f"explode(array({null_checks})) AS column_name",
            f"to_json(struct({', '.join(rows.columns)})) record",
        )
        .filter("column_name IS NOT NULL")
    )


def repeated_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their ``n_records`` count and any additional aggregates."""
    return (
        rows.groupBy(*keys)
        .agg(F.expr("count(*) AS n_records"), *aggregates)
        .filter("n_records > 1")
    )


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of a key column."""
    key_counts = rows.groupBy(F.expr(f"{key} AS key_value")).agg(
        F.expr("count(*) AS n_records")
    )
    return key_counts.filter("key_value IS NULL OR n_records > 1")


def aggregate_check_results(
    rows: DataFrame,
    keys: Sequence[str],
    failure_column: str,
    detail_columns: Sequence[str],
) -> DataFrame:
    """Count rows per key as ``checked``, keeping ``detail_columns`` only where ``failure_column`` is not null.

    Both the summary and the list of failures can be derived from this small result, so an expensive
    check only needs to run once.
    """
    detail_exprs = [
        F.expr(f"IF({failure_column} IS NULL, NULL, {name}) AS {name}")
        for name in detail_columns
    ]
    return rows.groupBy(*keys, failure_column, *detail_exprs).agg(
        F.expr("count(*) AS checked")
    )


def check_freshness(
    table: str, raw: DataFrame, now: datetime, warn_hours: float, error_hours: float
) -> DataFrame:
    """Return the hours since the last sync and the freshness status per company and entity in a raw table."""
    age_hours = (
        F.timestamp_diff("MICROSECOND", "newest_synced_at", moment(now)) / 3_600_000_000
    )
    status = F.when(F.col("age_hours") > error_hours, "error").when(
        F.col("age_hours") > warn_hours, "warn"
    )
    return (
        raw.groupBy(F.lit(table).alias("table_name"), entity_of(table), COMPANY)
        .agg(F.expr("max(synced_at) AS newest_synced_at"))
        .withColumn("age_hours", age_hours)
        .withColumn("status", status.otherwise("pass"))
    )


def find_unbalanced_documents(ledger: DataFrame) -> DataFrame:
    """Find transactions whose debits and credits differ, or that have a leg with no side or an unmapped account."""
    source_sql = f"IF(transaction_source = '{INVOICE_DISCOUNT_LABEL}', 'invoice', transaction_source)"
    return (
        ledger.groupBy(
            COMPANY, F.expr(f"{source_sql} AS transaction_source"), "transaction_id"
        )
        .agg(
            F.expr("count(*) AS legs"),
            total("amount", where="transaction_type = 'debit'").alias("debit_total"),
            total("amount", where="transaction_type = 'credit'").alias("credit_total"),
            F.expr(
                "count_if((transaction_type IN ('debit', 'credit')) IS NOT TRUE) AS sideless_legs"
            ),
            F.expr(
                "count_if(account_transaction_type IS NULL AND amount <> 0) AS unmapped_legs"
            ),
        )
        .filter(
            f"abs(debit_total - credit_total) >= {TOLERANCE} OR sideless_legs > 0 OR unmapped_legs > 0"
        )
    )


def find_subledger_differences(ledger: DataFrame, staged: StagedTables) -> DataFrame:
    """Find customers and vendors whose ledger balance differs from the open balance of their documents."""
    party_id_sql = "IF(side = 'receivable', customer_id, vendor_id) AS party_id"
    control_legs = ledger.filter(
        "account_type IN ('Accounts Receivable', 'Accounts Payable')"
    ).selectExpr(
        "*", "IF(account_type = 'Accounts Receivable', 'receivable', 'payable') AS side"
    )
    side_by_type = {
        "invoice": "receivable",
        "credit_memo": "receivable",
        "bill": "payable",
        "vendor_credit": "payable",
    }
    documents = staged.documents(*side_by_type).withColumn(
        "side", label_by_type(side_by_type)
    )
    signed_balance_sql = (
        "IF(txn_type IN ('invoice', 'bill'), balance, -balance) AS owed"
    )
    return (
        union_all(
            [
                control_legs.selectExpr(
                    COMPANY, "side", party_id_sql, "adjusted_amount"
                ),
                documents.selectExpr(COMPANY, "side", party_id_sql, signed_balance_sql),
            ]
        )
        .groupBy(COMPANY, "side", "party_id")
        .agg(
            total("adjusted_amount").alias("ledger_balance"),
            total("owed").alias("document_balance"),
        )
        .withColumn("difference", to_money("ledger_balance - document_balance"))
        .filter(f"abs(difference) >= {TOLERANCE}")
    )
