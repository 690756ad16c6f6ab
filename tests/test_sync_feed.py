"""Test parsing and merging the change feed. The malformed payloads are synthetic."""

import json
from decimal import Decimal

from bookwright import Source, Warehouse
from bookwright.jobs.staging import merge_sync_feed
from bookwright.operators import sync_feed
from bookwright.sources.scratch import materialize
from bookwright.sql_definitions import definition
from tests.support import assert_same_rows, run_sql, make_source


def collect_conformed_rows(spark, payloads):
    feed_rows = [
        {"feed_id": n, "txn_type": "bill", "txn_id": 1, "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return (
        sync_feed.conform_feed(
            make_source(spark, sync_feed=feed_rows).table("sync_feed")
        )
        .orderBy("feed_id")
        .collect()
    )


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_payload_must_be_a_single_complete_json_object(spark):
    valid_json = '{"sync_token": 10, "note": {"a": [1, "]"]}, "balance": "2.5", "is_deleted": true}'
    payloads = [
        "",
        "null",
        "[]",
        "{}",
        '"{}"',
        f" {valid_json}\n",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        '{"a": 1, "a": 2}',
    ]
    payloads += ['{"sync_token":1},{}] junk', '{"a": 01}', "{1: 2}"]
    for offset in range(len(valid_json) + 1):
        head, tail = valid_json[:offset], valid_json[offset:]
        payloads += [head, head + tail[1:], *(head + char + tail for char in '0,]}"x')]
    results = [
        (row.payload, row.reject_reason != "malformed")
        for row in collect_conformed_rows(spark, payloads)
    ]
    assert [
        payload
        for payload, is_well_formed in results
        if is_well_formed != is_json_object(payload)
    ] == []


def test_numbers_preserve_precision_and_overflow_to_null(spark):
    precise_row, overflow_row = collect_conformed_rows(
        spark,
        [
            '{"sync_token": 3.0, "customer_id": 9007199254740993.0, "total_amount": 123456789012345.67895}',
            '{"sync_token": 2147483648, "total_amount": "1e400", "exchange_rate": 12345678901, "balance": 1e2}',
        ],
    )
    assert (precise_row.sync_token, precise_row.customer_id) == (3, "9007199254740993")
    assert precise_row.total_amount == Decimal("123456789012345.6790")
    assert (
        overflow_row.total_amount,
        overflow_row.exchange_rate,
        overflow_row.balance,
    ) == (None, None, 100)
    assert overflow_row.reject_reason == "no_version"


def test_sync_token_is_parsed_from_raw_text_whether_quoted_or_not(spark):
    literals = ["5", "5.0", "5.00", "5e0", "-5"]
    payloads = [
        f'{{"note": "\\" 1", "sync_token": {quote}{text}{quote}}}'
        for quote in ("", '"')
        for text in literals
    ]
    assert [row.sync_token for row in collect_conformed_rows(spark, payloads)] == [
        5,
        5,
        None,
        None,
        None,
    ] * 2


def test_merging_out_of_order_batches_matches_single_merge(spark, messy_dir):
    source = Source.folder(spark, messy_dir)
    changes_df = materialize(
        sync_feed.conform_feed(source.table("sync_feed")).filter(
            "reject_reason IS NULL"
        ),
        "changes",
    )
    documents_df = sync_feed.initial_documents(source.table("txn_headers"))
    for batch_id in (2, 0, 1, 0):
        documents_df = materialize(
            sync_feed.merge_changes(
                documents_df, changes_df.filter(f"feed_id % 3 = {batch_id}")
            ),
            "merged",
        )
    active_df = documents_df.filter("is_deleted IS NOT TRUE").drop(
        "is_deleted", "feed_id"
    )
    assert_same_rows(
        active_df.toArrow(), run_sql(messy_dir, definition("merge_sync_feed"))
    )


def test_merge_is_idempotent_and_quarantines_rejected_records(
    spark, messy_dir, tmp_path
):
    first_result, second_result = (
        merge_sync_feed(spark, messy_dir, tmp_path).toArrow() for _ in range(2)
    )
    assert_same_rows(second_result, first_result)
    quarantine_df = Warehouse(spark, tmp_path).read("feed_quarantine")
    assert {row.reject_reason for row in quarantine_df.collect()} == {
        "malformed",
        "no_id",
        "no_version",
    }
    assert "payload" in quarantine_df.columns
