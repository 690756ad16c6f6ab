"""Test that tasks writing large tables avoid unnecessary sorts without changing the output."""

import re
from datetime import datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from bookwright import Books, Warehouse
from bookwright.plans.refresh import refresh_ledger
from tests.support import (
    BANK,
    SETTINGS,
    assert_same_rows,
    chart,
    header,
    make_line,
    make_source,
)
from tests.test_plans import plan_of


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the query plan of each partitioned write, including the sort order Spark's writer requires."""
    plans, original_write = [], Warehouse._write

    def capture_plan_and_write(warehouse, name, df, partition_by=None):
        if partition_by:
            plans.append(plan_of(df.sortWithinPartitions(partition_by)))
        return original_write(warehouse, name, df, partition_by)

    monkeypatch.setattr(Warehouse, "_write", capture_plan_and_write)
    return plans


def count_sorts_in_last_stage(plan):
    return plan.partition("Exchange")[0].count("Sort [")


def assert_files_in_series_order(stored_df):
    def get_sort_key(row):
        series_key = [
            (row[name] is not None, row[name])
            for name in ("account_id", "source_relation", "class_id")
        ]
        order_values = [
            row[f"transaction_{name}"]
            for name in ("date", "id", "index", "source", "type")
        ]
        return series_key, [(value is None, value) for value in order_values]

    for file in stored_df.inputFiles():
        sort_keys = [
            get_sort_key(row)
            for row in pq.ParquetFile(urlparse(file).path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_refresh_deduplicates_and_keeps_legs_with_null_account_date_or_amount(spark):
    def make_duplicated_deposit(txn_id, txn_date, synced_at):
        lines = [
            make_line(
                "deposit",
                amount,
                txn_id,
                index,
                deposit_account_id=account_id,
                synced_at=synced_at,
            )
            for index, (amount, account_id) in enumerate(
                [(5, BANK), (7, None), (None, BANK)]
            )
        ]
        return [header("deposit", txn_id, txn_date, synced_at=synced_at)] * 2, lines * 2

    dates = enumerate(["2024-01-05", "2024-03-05", None, "2024-02-05", None])
    headers, lines = zip(
        *(
            make_duplicated_deposit(
                n, txn_date, "2024-04-01" if n < 3 else "2024-06-01"
            )
            for n, txn_date in dates
        ),
        strict=True,
    )
    source = make_source(
        spark, accounts=chart(), txn_headers=sum(headers, []), txn_lines=sum(lines, [])
    )
    warehouse = Warehouse(spark)
    assert refresh_ledger(
        source.synced_before(datetime(2024, 1, 1)), warehouse, SETTINGS
    ).isEmpty()
    assert (
        refresh_ledger(
            source.synced_before(datetime(2024, 5, 1)), warehouse, SETTINGS
        ).count()
        == 18
    )
    expected = Books.open(spark, source, SETTINGS).general_ledger().toArrow()
    assert_same_rows(refresh_ledger(source, warehouse, SETTINGS).toArrow(), expected)
