"""Jobs that clean the raw tables and ingest the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookwright.functions.types import (
    DATE,
    INT,
    LONG,
    MONEY,
    RATE,
    TEXT,
    TIMESTAMP,
    schema,
)
from bookwright.jobs.defaults import ALL_SOURCES_SETTINGS
from bookwright.operators import sync_feed
from bookwright.operators.joins import union_all
from bookwright.operators.parties import PARTY_TYPES, flatten_parties
from bookwright.operators.staging import StagedTables, deduplicate
from bookwright.operators.staging_audit import audit_staging, lines_with_document_state
from bookwright.operators.versions import version_history
from bookwright.parallel import run_concurrently
from bookwright.plans.build import publish_staged
from bookwright.settings import Settings
from bookwright.sources.scratch import materialize
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse

_DOCUMENT_KEY_FIELDS = dict(source_relation=TEXT, txn_type=TEXT, txn_id=TEXT)
HEADER_SUMMARY_SCHEMA = schema(
    **_DOCUMENT_KEY_FIELDS,
    sync_token=INT,
    doc_number=TEXT,
    transaction_date=DATE,
    due_date=DATE,
    customer_id=TEXT,
    vendor_id=TEXT,
    department_id=TEXT,
    class_id=TEXT,
    currency_id=TEXT,
    exchange_rate=RATE,
    total_amount=MONEY,
    balance=MONEY,
    transaction_status=TEXT,
    private_note=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
LINE_SUMMARY_SCHEMA = schema(
    **_DOCUMENT_KEY_FIELDS,
    line_index=LONG,
    amount=MONEY,
    description=TEXT,
    transaction_date=DATE,
    document_state=TEXT,
)


def stage_sources(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = ALL_SOURCES_SETTINGS,
) -> DataFrame:
    """Publish all staged tables and return a raw-to-staged row count audit per company."""
    source = Source.of(spark, source)
    published = publish_staged(source, Warehouse(spark, output), settings)
    return union_all(
        audit_staging(name, source.table(name), staged_df)
        for name, staged_df in published.items()
    )


def stage_documents(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Publish the latest header of each non-deleted document and return the columns common to all types."""
    published = publish_staged(
        Source.of(spark, source),
        Warehouse(spark, output),
        ALL_SOURCES_SETTINGS,
        ["txn_headers"],
    )
    return published["txn_headers"].to(HEADER_SUMMARY_SCHEMA)


def stage_lines(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Publish deduplicated document lines with the state of their parent document: live, deleted or missing."""
    lines_df = lines_with_document_state(StagedTables.open(spark, source))
    return (
        Warehouse(spark, output)
        .replace("document_lines", lines_df)
        .to(LINE_SUMMARY_SCHEMA)
    )


def stage_parties(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Publish non-deleted customers, vendors and departments with flattened addresses, one table per party type."""
    parties_df = flatten_parties(StagedTables.open(spark, source).table("parties"))
    return Warehouse(spark, output).replace_each(
        "party_lists", parties_df, "party_type", PARTY_TYPES
    )


def document_version_history(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return an audit trail of every document version and the changes it introduced."""
    return version_history(Source.of(spark, source).table("txn_headers"))


def conform_sync_feed(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Publish valid change records as typed rows, quarantine invalid records, and return both."""
    published = _publish_feed(Source.of(spark, source), Warehouse(spark, output))
    return union_all(published.values()).to(sync_feed.CONFORMED_SCHEMA)


def merge_sync_feed(
    spark: SparkSession, source: Source | str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored invoices and bills, and return the non-deleted rows.

    The first run initializes the table from the raw headers; later runs merge into the existing table.
    """
    source = Source.of(spark, source)
    warehouse = Warehouse(spark, output)
    table = "invoices_and_bills"
    tasks = {"feed": partial(_publish_feed, source, warehouse)}
    if warehouse.snapshot(table) is None:
        tasks["start"] = partial(
            warehouse.replace,
            table,
            sync_feed.initial_documents(source.table("txn_headers")),
        )
    changes_df = run_concurrently(spark, tasks)["feed"]["feed_changes"]
    merged_df = warehouse.replace(
        table, sync_feed.merge_changes(warehouse.read(table), changes_df)
    )
    return merged_df.filter("is_deleted IS NOT TRUE").drop("is_deleted", "feed_id")


def _publish_feed(source: Source, warehouse: Warehouse) -> dict[str, DataFrame]:
    conformed_df = materialize(
        sync_feed.conform_feed(deduplicate(source.table("sync_feed"), ["feed_id"])),
        "feed",
    )
    return warehouse.replace_all(
        {
            "feed_changes": conformed_df.filter("reject_reason IS NULL").to(
                sync_feed.CHANGE_SCHEMA
            ),
            "feed_quarantine": conformed_df.filter("reject_reason IS NOT NULL"),
        }
    )
