"""Incrementally refresh a published ledger without reposting unchanged documents.

The high-water mark of each raw table is committed together with the ledger. An interrupted refresh
therefore has no effect, and repeating a completed refresh is a no-op.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY, DOCUMENT_KEY, SERIES_KEY
from bookwright.operators.joins import union_all
from bookwright.operators.ledger import ledger_order, replace_documents
from bookwright.operators.staging import (
    StagedTables,
    normalize_id_types,
    with_document_type,
)
from bookwright.parallel import run_concurrently
from bookwright.plans.books import Books
from bookwright.plans.build import tables_in_use
from bookwright.settings import Settings
from bookwright.sources.buckets import BucketedTable
from bookwright.sources.scratch import materialize
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse

_LEDGER_TABLE = "general_ledger"
_ROW_COUNTS_TABLE = "general_ledger_source_rows"
_DOCUMENT_TABLES = ("txn_headers", "txn_lines", "bundle_lines", "tax_lines")
_MASTER_TABLES = ("accounts", "products", "bundle_items", "tax_rates")
_REPORT_SETTINGS = (
    "as_of",
    "departments",
    "addresses",
    "ordinal_rules",
    "cash_flow_rules",
)


def refresh_ledger(
    source: Source, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Refresh the warehouse's ledger from a source and return the stored table.

    Only documents with newly replicated rows are posted. A company is fully reposted if its master data or
    previously applied rows changed. All companies are posted in full on the first run or after a settings change.
    The ledger is bucketed by company, and unchanged buckets are neither read nor written.
    """
    tables = [
        table
        for table in tables_in_use(settings)
        if table in _DOCUMENT_TABLES + _MASTER_TABLES
    ]
    ledger = BucketedTable(warehouse, _LEDGER_TABLE, [COMPANY])
    fingerprint = _fingerprint(settings)
    last_commit = ledger.notes if ledger.notes.get("settings") == fingerprint else None
    watermarks = last_commit["applied"] if last_commit else {}
    progress = materialize(_sync_progress(source, tables, watermarks), "progress")

    if last_commit is None:
        buckets = ledger.buckets
        ledger_df = Books(StagedTables(source), settings).general_ledger(ledger.bucket)
    else:
        changed_companies = materialize(
            _changed_companies(
                progress, warehouse.read(_ROW_COUNTS_TABLE, last_commit["counts"])
            ),
            "changed",
        )
        if not (buckets := ledger.buckets_of(changed_companies)):
            return ledger.read()
        full_refresh_companies = changed_companies.filter("in_full").select(COMPANY)
        changed_docs = materialize(
            _changed_documents(source, tables, watermarks).join(
                full_refresh_companies, COMPANY, "anti"
            ),
            "touched",
        )
        books = Books(
            StagedTables(
                _filter_source_to_changes(
                    source, tables, changed_companies, changed_docs
                )
            ),
            settings,
        )
        existing_df = ledger.read(buckets).join(full_refresh_companies, COMPANY, "anti")
        ledger_df = replace_documents(
            existing_df,
            normalize_id_types(changed_docs),
            books.store_legs(),
            books.chart,
            ledger.bucket,
        )

    # The row counts take effect only once the ledger commits, as its metadata references their version.
    warehouse.replace(_ROW_COUNTS_TABLE, progress.select("table_name", COMPANY, "rows"))
    commit_metadata = {
        "applied": dict(
            progress.groupBy("table_name").agg(F.expr("string(max(newest))")).collect()
        ),
        "counts": warehouse.snapshot(_ROW_COUNTS_TABLE).version,
        "settings": fingerprint,
        "mode": "incremental" if last_commit else "full",
    }
    ledger.replace(
        buckets,
        ledger_df,
        commit_metadata,
        order=[*SERIES_KEY, *ledger_order()],
        clustered=True,
    )
    return ledger.read()


def _fingerprint(settings: Settings) -> str:
    posting_settings = {
        name: value
        for name, value in asdict(settings).items()
        if name not in _REPORT_SETTINGS
    }
    return json.dumps(posting_settings, default=sorted, sort_keys=True)


def _is_unapplied(table: str, watermarks: Mapping[str, str]) -> Column:
    watermark = watermarks.get(table)
    return (
        F.col("synced_at").isNotNull()
        if watermark is None
        else F.col("synced_at") > F.lit(watermark).cast("timestamp_ntz")
    )


def _sync_progress(
    source: Source, tables: list[str], watermarks: Mapping[str, str]
) -> DataFrame:
    """Return the row count, latest sync time and number of rows past the high-water mark per table and company."""
    return union_all(
        source.table(table)
        .groupBy(F.lit(table).alias("table_name"), COMPANY)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("max(synced_at) AS newest"),
            F.count_if(_is_unapplied(table, watermarks)).alias("unapplied"),
        )
        for table in tables
    )


def _changed_companies(progress: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Return the changed companies, with ``in_full`` flagging those that need a full refresh."""
    history_changed = F.expr(
        "coalesce(rows - unapplied, 0) <> coalesce(rows_before, 0)"
    )
    has_new_rows = F.expr("coalesce(unapplied, 0) > 0")
    return (
        progress.join(
            previous_counts.withColumnRenamed("rows", "rows_before"),
            ["table_name", COMPANY],
            "full",
        )
        .filter(history_changed | has_new_rows)
        .groupBy(COMPANY)
        .agg(
            F.bool_or(
                history_changed | F.col("table_name").isin(*_MASTER_TABLES)
            ).alias("in_full")
        )
    )


def _changed_documents(
    source: Source, tables: list[str], watermarks: Mapping[str, str]
) -> DataFrame:
    unapplied_dfs = (
        source.table(name).filter(_is_unapplied(name, watermarks))
        for name in tables
        if name in _DOCUMENT_TABLES
    )
    return union_all(
        with_document_type(df).select(*DOCUMENT_KEY) for df in unapplied_dfs
    ).distinct()


def _filter_source_to_changes(
    source: Source,
    tables: list[str],
    changed_companies: DataFrame,
    changed_docs: DataFrame,
) -> Source:
    """Filter the source to the changed companies' master data and all rows, old and new, of the documents to post."""

    def filter_table(table: str) -> DataFrame:
        if table in _MASTER_TABLES:
            return source.table(table).join(changed_companies, COMPANY, "semi")
        df = with_document_type(source.table(table))
        full_refresh_df = df.join(changed_companies.filter("in_full"), COMPANY, "semi")
        return full_refresh_df.unionByName(df.join(changed_docs, DOCUMENT_KEY, "semi"))

    steps = {
        table: partial(materialize, filter_table(table), table) for table in tables
    }
    return source.replacing(**run_concurrently(source.spark, steps))
