"""Test the streaming jobs with one file per micro-batch, including recovery from injected failures."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bookwright import Warehouse
from bookwright.functions.types import create_empty_df
from bookwright.streaming.activity import AccountActivity
from bookwright.streaming.documents import CurrentDocuments, OpenBalancesJob
from bookwright.streaming.matching import PaymentMatchingJob
from bookwright.streaming.monitor import SyncMonitorJob
from bookwright.streaming.runner import AppendOnlyTable, MergedTable, read_stream
from tests.support import (
    INCOME,
    SETTINGS,
    make_arrow_table,
    make_books,
    header,
    make_line,
    link,
    values,
)


class LandingDirectory:
    """A landing directory that serves as the streaming file source for one raw table."""

    def __init__(self, spark, folder, table_name):
        self.folder = folder / table_name
        self.table = table_name
        self.folder.mkdir()
        self.stream = read_stream(
            spark, str(self.folder), table_name, files_per_batch=1
        )

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.table, list(rows)),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def stop_and_resume(monkeypatch):
    """Return a runner that fails a job after its first commit, before Spark checkpoints the batch, then restarts it."""

    def run(make_job):
        job = make_job()
        original_commit = Warehouse.replace_parts

        def commit_then_fail(*args):
            original_commit(*args)
            raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(Warehouse, "replace_parts", commit_then_fail)
            job.catch_up()
        return make_job().catch_up()

    return run


def test_late_stale_version_does_not_restore_deleted_document(
    spark, tmp_path, stop_and_resume
):
    landing = LandingDirectory(spark, tmp_path, "txn_headers")
    warehouse = Warehouse(spark)
    assert CurrentDocuments(landing.stream, warehouse).catch_up().isEmpty()
    landing.deliver(
        header("bill", 1, sync_token=5, is_deleted=True), header("bill", 2, balance=7)
    )
    CurrentDocuments(landing.stream, warehouse).catch_up()
    landing.deliver(header("bill", 1, sync_token=4), header("bill", 2, sync_token=1))
    result_df = stop_and_resume(lambda: CurrentDocuments(landing.stream, warehouse))
    actual = values(result_df, "txn_id", "sync_token", "is_deleted", "balance")
    assert actual == [("1", 5, True, None), ("2", 1, False, None)]
    assert warehouse.read("current_documents").count() == 2


def test_newer_version_retracts_previous_balance_contribution(
    spark, tmp_path, stop_and_resume
):
    landing = LandingDirectory(spark, tmp_path, "txn_headers")
    warehouse = Warehouse(spark)
    first_version = header(
        "invoice", 1, customer_id=7, balance=10, due_date="2024-02-01"
    )
    landing.deliver(first_version, header("invoice", 2, customer_id=8, balance=1))
    result_df = OpenBalancesJob(landing.stream, warehouse, SETTINGS.as_of).catch_up()
    assert values(result_df, "party_id", "open_balance", "overdue_balance") == [
        ("7", 10, 10),
        ("8", 1, 0),
    ]

    landing.deliver(first_version | {"sync_token": 1, "customer_id": 8, "balance": 4})
    landing.deliver(first_version)
    result_df = stop_and_resume(
        lambda: OpenBalancesJob(landing.stream, warehouse, SETTINGS.as_of)
    )
    assert values(
        result_df, "party_id", "open_documents", "open_balance", "overdue_balance"
    ) == [("8", 2, 5, 4)]


def test_each_line_is_posted_exactly_once(spark, tmp_path, stop_and_resume):
    landing = LandingDirectory(spark, tmp_path, "txn_lines")
    warehouse = Warehouse(spark)
    books = make_books(spark, txn_headers=[header("invoice")])
    landing.deliver(make_line("invoice", 10, account_id=INCOME))
    landing.deliver(
        make_line("invoice", 10, account_id=INCOME),
        make_line("invoice", 5, index=1, account_id=INCOME),
    )
    result_df = stop_and_resume(
        lambda: AccountActivity(landing.stream, warehouse, books)
    )
    assert values(result_df, "account_id", "legs", "net_change") == [
        ("1", 2, 15),
        ("4", 2, 15),
    ]
    assert warehouse.read("line_postings").count() == 4


def test_payment_lines_and_links_match_in_any_arrival_order(
    spark, tmp_path, stop_and_resume
):
    lines = LandingDirectory(spark, tmp_path, "txn_lines")
    links = LandingDirectory(spark, tmp_path, "txn_links")
    warehouse = Warehouse(spark)
    payment_line = make_line("payment", 6, txn_id=9, linked_type="invoice", linked_id=1)
    lines.deliver(payment_line)
    links.deliver(link("bill", 2, "bill_payment", 9))
    result_df = PaymentMatchingJob(lines.stream, links.stream, warehouse).catch_up()
    assert values(result_df, "txn_id", "match_state") == [
        ("1", "line_only"),
        ("2", "link_only"),
    ]

    lines.deliver(payment_line)
    links.deliver(
        link("invoice", 1, "payment", 9), link("invoice", 1, "payment", 9, index=1)
    )
    result_df = stop_and_resume(
        lambda: PaymentMatchingJob(lines.stream, links.stream, warehouse)
    )
    actual = values(
        result_df, "txn_id", "line_count", "link_count", "applied_amount", "match_state"
    )
    assert actual == [("1", 1, 2, 6, "matched"), ("2", 0, 1, 0, "link_only")]


def test_redelivered_invalid_record_is_counted_but_quarantined_once(
    spark, tmp_path, stop_and_resume
):
    landing = LandingDirectory(spark, tmp_path, "sync_feed")
    warehouse = Warehouse(spark)
    # Both records are synthetic; the first payload is intentionally truncated.
    malformed = {
        "feed_id": 1,
        "txn_id": 1,
        "payload": '{"sync_',
        "received_at": "2025-01-04 05:59:59",
    }
    deletion = {
        "feed_id": 2,
        "txn_id": 1,
        "payload": '{"sync_token": 1, "is_deleted": true}',
    }
    landing.deliver(malformed)
    landing.deliver(malformed, deletion | {"received_at": "2025-01-04 06:00:00"})
    result_df = stop_and_resume(lambda: SyncMonitorJob(landing.stream, warehouse))
    assert values(
        result_df, "window_start", "deliveries", "records", "rejected", "deletions"
    ) == [
        (datetime(2025, 1, 4, 0), 2, 1, 1, 0),
        (datetime(2025, 1, 4, 6), 1, 1, 0, 1),
    ]
    assert values(warehouse.read("sync_quarantine"), "feed_id", "reject_reason") == [
        (1, "malformed")
    ]


def test_sink_table_is_correct_after_every_micro_batch(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "txn_headers")
    warehouse = Warehouse(spark)
    for version, balance in enumerate([10, 4, 0]):
        landing.deliver(
            header("invoice", customer_id=7, sync_token=version, balance=balance)
        )
        for job in (
            CurrentDocuments(landing.stream, warehouse),
            OpenBalancesJob(landing.stream, warehouse, SETTINGS.as_of),
        ):
            query = job.start()
            query.processAllAvailable()
            query.stop()
        assert values(warehouse.read("current_documents"), "sync_token") == [(version,)]
        assert (
            values(warehouse.read("open_balances"), "open_documents", "open_balance")
            == [(1, balance)][:balance]
        )


def test_micro_batch_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    landing = LandingDirectory(spark, tmp_path, "txn_headers")
    warehouse = Warehouse(spark)
    landing.deliver(*(header("bill", txn_id) for txn_id in range(100)))
    CurrentDocuments(landing.stream, warehouse).catch_up()
    initial_dirs = set(warehouse.snapshot("current_documents").folders)
    opened_dirs = set()
    original_open = warehouse._open
    monkeypatch.setattr(
        warehouse,
        "_open",
        lambda dirs, kind: opened_dirs.update(dirs) or original_open(dirs, kind),
    )

    landing.deliver(header("bill", 5, sync_token=1))
    CurrentDocuments(landing.stream, warehouse).start(
        availableNow=True
    ).awaitTermination()
    assert len(initial_dirs) > 20 and len(opened_dirs) == 1
    assert (
        initial_dirs - set(warehouse.snapshot("current_documents").folders)
        == opened_dirs
    )
    assert values(
        warehouse.read("current_documents"), "count(*)", "sum(sync_token)"
    ) == [(100, 1)]


def test_append_only_table_commits_idempotently_and_compacts_batches(spark):
    warehouse = Warehouse(spark)
    for batch_id in sorted([*range(13), 3, 7]):
        AppendOnlyTable(warehouse, "log").commit(
            batch_id, spark.range(batch_id, batch_id + 1)
        )
        assert len(warehouse.snapshot("log").folders) == (batch_id + 1).bit_count()
    assert values(warehouse.read("log"), "*") == [(batch_id,) for batch_id in range(13)]


def test_commit_preserves_rows_of_legacy_unbucketed_tables(spark):
    warehouse = Warehouse(spark)
    for table in (
        AppendOnlyTable(warehouse, "log"),
        MergedTable(warehouse, "merged", ["id"], lambda df: df.distinct()),
    ):
        for batch_id in (0, 1):
            warehouse.replace(table.name, spark.range(50), {"batch_id": batch_id})
        for batch_id in (2, 3):
            table.commit(batch_id, spark.range(48 + batch_id, 49 + batch_id))
        assert values(warehouse.read(table.name), "id") == [(n,) for n in range(52)]


def test_job_raises_when_table_exists_but_checkpoint_is_missing(spark, tmp_path):
    job = CurrentDocuments(
        LandingDirectory(spark, tmp_path, "txn_headers").stream, Warehouse(spark)
    )
    job.apply(create_empty_df(spark, job.stream.schema), 0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.catch_up()
