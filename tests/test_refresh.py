"""Test incremental ledger refreshes and build reruns."""

import pytest

from bookwright import Books, Warehouse
from bookwright.jobs.statements import build_books
from bookwright.plans.refresh import refresh_ledger
from bookwright.settings import TAXABLE_TYPES
from bookwright.sources.files import FileSystem
from tests.support import (
    BANK,
    INCOME,
    SETTINGS,
    assert_same_rows,
    chart,
    header,
    make_line,
    make_source,
    values,
)


def transfer(txn_id, synced_at, **fields):
    accounts = {"from_account_id": INCOME, "to_account_id": BANK}
    return header(
        "transfer",
        txn_id,
        total_amount=txn_id,
        synced_at=synced_at,
        **accounts,
        **fields,
    )


def mode(warehouse):
    return warehouse.snapshot("general_ledger").notes["mode"]


def inject_commit_failure(monkeypatch, table):
    original_create_text = FileSystem.create_text

    def create_text_or_fail(fs, path, text):
        if f"/{table}/" in path:
            raise InterruptedError(table)
        original_create_text(fs, path, text)

    monkeypatch.setattr(FileSystem, "create_text", create_text_or_fail)


def test_refresh_is_atomic_idempotent_and_incremental(spark, monkeypatch):
    warehouse = Warehouse(spark)
    refresh_ledger(
        make_source(spark, accounts=chart(), txn_headers=[transfer(1, "2024-02-01")]),
        warehouse,
        SETTINGS,
    )
    # Modify the already posted document without advancing synced_at, so any reprocessing shows in the balances.
    headers = [
        transfer(1, "2024-02-01") | {"total_amount": 500},
        transfer(2, "2024-02-02"),
    ]
    updated_source = make_source(spark, accounts=chart(), txn_headers=headers)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        inject_commit_failure(patcher, "general_ledger")
        refresh_ledger(updated_source, warehouse, SETTINGS)
    assert warehouse.read("general_ledger").count() == 2

    for _ in range(2):
        bank_ledger = refresh_ledger(updated_source, warehouse, SETTINGS).filter(
            "account_type = 'Bank'"
        )
        assert values(bank_ledger, "transaction_id", "running_balance") == [
            ("1", 1),
            ("2", 3),
        ]
    assert warehouse.snapshot("general_ledger").version == 2


@pytest.mark.parametrize("change", ["settings", "master data", "history"])
def test_refresh_reposts_company_when_settings_master_data_or_history_change(
    spark, change
):
    warehouse = Warehouse(spark)
    headers = [transfer(1, "2024-02-01", exchange_rate=2)]
    refresh_ledger(
        make_source(spark, accounts=chart(), txn_headers=headers), warehouse, SETTINGS
    )

    settings = SETTINGS.but(home_currency="EUR") if change == "settings" else SETTINGS
    accounts = (
        chart(name="renamed", synced_at="2024-03-01")
        if change == "master data"
        else chart()
    )
    headers = [
        *headers,
        transfer(2, "2024-02-01" if change == "history" else "2024-03-01"),
    ]
    source = make_source(spark, accounts=accounts, txn_headers=headers)
    refreshed = refresh_ledger(source, warehouse, settings)
    assert mode(warehouse) == ("full" if change == "settings" else "incremental")
    assert_same_rows(
        refreshed.toArrow(),
        Books.open(spark, source, settings).general_ledger().toArrow(),
    )


def test_refresh_reposts_only_changed_companies_and_rewrites_only_their_buckets(spark):
    def copy_per_company(row):
        return [row | {"source_relation": company} for company in "abcd"]

    warehouse = Warehouse(spark)
    newer_sync = {"synced_at": "2024-06-01"}
    tables = {
        "accounts": [row for account in chart() for row in copy_per_company(account)],
        "txn_headers": copy_per_company(header("invoice")),
        "txn_lines": copy_per_company(
            make_line("invoice", 10, item_id=1, detail_type="SalesItemLineDetail")
        ),
    }
    refresh_ledger(make_source(spark, **tables), warehouse, SETTINGS)
    initial_folders = set(warehouse.snapshot("general_ledger").folders)

    tables["products"] = [
        {
            "source_relation": "a",
            "item_id": 1,
            "income_account_id": INCOME,
            **newer_sync,
        }
    ]
    tables["txn_lines"].append(
        make_line(
            "invoice", 5, index=1, account_id=INCOME, source_relation="b", **newer_sync
        )
    )
    expected = (
        Books.open(spark, make_source(spark, **tables), SETTINGS)
        .general_ledger()
        .toArrow()
    )
    # Modify a line without advancing synced_at, so any reprocessing of its company shows in the output.
    tables["txn_lines"][2]["amount"] = 999
    assert_same_rows(
        refresh_ledger(make_source(spark, **tables), warehouse, SETTINGS).toArrow(),
        expected,
    )
    assert (
        len(initial_folders) == 4
        and len(initial_folders & set(warehouse.snapshot("general_ledger").folders))
        == 2
    )


def test_tax_legs_are_stored_in_document_tables_and_removed_when_disabled(
    spark, messy_dir, tmp_path
):
    def count_postings():
        return {
            txn_type: warehouse.read(f"postings/{txn_type}").count()
            for txn_type in (*TAXABLE_TYPES, "credit_card_payment")
        }

    warehouse = Warehouse(spark, tmp_path)
    all_sources = SETTINGS.with_all_sources()
    leg_counts = dict(
        Books.open(spark, messy_dir, all_sources)
        .legs.groupBy("posting_rule")
        .count()
        .collect()
    )
    build_books(spark, messy_dir, tmp_path, all_sources)
    counts_with_tax = {
        txn_type: leg_counts[txn_type] + leg_counts[f"{txn_type}_tax"]
        for txn_type in TAXABLE_TYPES
    }
    assert count_postings() == counts_with_tax | {
        "credit_card_payment": leg_counts["credit_card_payment"]
    }

    build_books(spark, messy_dir, tmp_path, SETTINGS.without("payment"))
    assert count_postings() == {
        txn_type: leg_counts[txn_type] for txn_type in TAXABLE_TYPES
    } | {"credit_card_payment": 0}
    for stale_table in (
        "postings/payment",
        "staged/tax_lines/invoice",
        "staged/tax_rates",
        "ap_ar_report",
    ):
        assert (
            warehouse.read(stale_table).isEmpty()
            and not warehouse.read(stale_table, version=1).isEmpty()
        )
