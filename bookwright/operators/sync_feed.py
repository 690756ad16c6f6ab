"""Parsing and merging of the change feed: semi-structured JSON records of edits to invoices and bills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY, DOCUMENT_KEY
from bookwright.functions.parsing import parse_date, parse_decimal, parse_digits
from bookwright.functions.types import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    MONEY,
    RATE,
    TEXT,
    get_column_types,
    schema,
)
from bookwright.operators.staging import current_versions, first_per_group

FEED_TXN_TYPES = ("invoice", "bill")

_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*)'
_KEY_FIELDS = dict(source_relation=TEXT, txn_type=TEXT, txn_id=TEXT)
_PAYLOAD_FIELDS = dict(
    sync_token=INT,
    transaction_date=DATE,
    due_date=DATE,
    customer_id=TEXT,
    vendor_id=TEXT,
    currency_id=TEXT,
    exchange_rate=RATE,
    total_amount=MONEY,
    balance=MONEY,
    is_deleted=BOOLEAN,
)
CHANGE_SCHEMA = schema(feed_id=LONG, **_KEY_FIELDS, **_PAYLOAD_FIELDS)
CONFORMED_SCHEMA = schema(**get_column_types(CHANGE_SCHEMA), reject_reason=TEXT)
# Tombstones and the applied feed_id are stored too, so that incremental merges match a single full merge.
MERGED_SCHEMA = schema(**_KEY_FIELDS, **_PAYLOAD_FIELDS, origin=TEXT, feed_id=LONG)


def conform_feed(feed: DataFrame) -> DataFrame:
    """Add typed payload columns and ``reject_reason`` to a batch or streaming feed.

    Unparseable values become null. A record is rejected only if it is ``malformed``, or has
    ``no_id`` or ``no_version``, since it then cannot be ordered within a document's history.
    """

    def get_field(name: str) -> Column:
        return F.expr(f"_fields.{name}")

    typed_columns = {
        "txn_id": F.expr("string(txn_id)"),
        "sync_token": parse_digits(get_field("sync_token")).try_cast(INT),
        **{
            name: parse_date(get_field(name))
            for name in ("transaction_date", "due_date")
        },
        **{
            name: parse_digits(get_field(name)) for name in ("customer_id", "vendor_id")
        },
        **{
            name: parse_decimal(get_field(name), _PAYLOAD_FIELDS[name])
            for name in ("exchange_rate", "total_amount", "balance")
        },
        "currency_id": F.expr("nullif(_fields.currency_id, '')"),
        "is_deleted": F.expr(
            "IF(_fields IS NULL, NULL, lower(_fields.is_deleted) <=> 'true')"
        ),
    }
    reject_reason_sql = """CASE WHEN _fields IS NULL THEN 'malformed'
                     WHEN txn_id IS NULL THEN 'no_id'
                     WHEN sync_token IS NULL THEN 'no_version' END AS reject_reason"""
    return (
        _with_payload_fields(feed)
        .withColumns(typed_columns)
        .selectExpr("*", reject_reason_sql)
        .drop("_fields")
    )


def initial_documents(headers: DataFrame) -> DataFrame:
    """Build the initial ``MERGED_SCHEMA`` snapshot from the current version of each raw invoice and bill."""
    current_headers = current_versions(
        headers.filter(F.col("txn_type").isin(*FEED_TXN_TYPES))
    )
    return current_headers.selectExpr("*", "'kept' AS origin").to(MERGED_SCHEMA)


def merge_changes(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert accepted changes into a ``MERGED_SCHEMA`` table.

    The version with the highest ``sync_token`` replaces the whole row. Ties go to an unchanged row from
    the initial snapshot, then to the highest ``feed_id``. The merge is therefore idempotent and
    independent of how changes are batched or ordered.
    """
    supported_changes = changes.filter(F.col("txn_type").isin(*FEED_TXN_TYPES))
    latest_changes = first_per_group(
        supported_changes, DOCUMENT_KEY, F.desc("sync_token"), F.desc("feed_id")
    )
    value_columns_sql = ", ".join([*_PAYLOAD_FIELDS, "feed_id"])
    upsert_condition = """held IS NULL OR sent.sync_token > held.sync_token
                     OR (sent.sync_token = held.sync_token AND sent.feed_id > held.feed_id)"""
    return (
        documents.selectExpr(
            *DOCUMENT_KEY, "origin", f"struct({value_columns_sql}) AS held"
        )
        .join(
            latest_changes.selectExpr(
                *DOCUMENT_KEY, f"struct({value_columns_sql}) AS sent"
            ),
            DOCUMENT_KEY,
            "full",
        )
        .selectExpr(
            *DOCUMENT_KEY,
            f"IF({upsert_condition}, sent, held) AS winner",
            f"IF(origin = 'kept' AND ({upsert_condition}), 'updated', coalesce(origin, 'inserted')) AS origin",
        )
        .selectExpr(COMPANY, "txn_type", "txn_id", "winner.*", "origin")
        .to(MERGED_SCHEMA)
    )


def _with_payload_fields(feed: DataFrame) -> DataFrame:
    """Add ``_fields``: the known payload fields as strings, or null unless the payload is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is parsed in an
    array followed by a sentinel holding the payload's own hash, which the payload cannot forge. The fields
    are then parsed with every number quoted, which preserves each number's original text.
    """
    fields_ddl = f"struct<{', '.join(f'{name}: string' for name in _PAYLOAD_FIELDS)}>"
    payload_hash = F.sha2("payload", 256)
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(',{"seal":"'), payload_hash, F.lit('"}]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    is_single_object = F.expr("size(_parsed) = 2 AND get(_parsed, 0) IS NOT NULL") & (
        F.expr("get(_parsed, 1).seal") == payload_hash
    )
    quoted_payload = F.regexp_replace("payload", _STRING_OR_NUMBER, '"$1$2"')
    return (
        feed.withColumn(
            "_parsed",
            F.from_json(wrapped_payload, "array<struct<seal: string>>", strict_options),
        )
        .withColumn(
            "_fields", F.when(is_single_object, F.from_json(quoted_payload, fields_ddl))
        )
        .drop("_parsed")
    )
