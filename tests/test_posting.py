"""Test posting rules against hand-calculated results."""

from decimal import Decimal

import pytest

from bookwright import AccountNames, Books, Source
from tests.support import (
    BANK,
    DISCOUNTS,
    EXPENSE,
    INCOME,
    PAYABLE,
    SETTINGS,
    account,
    make_books,
    chart,
    header,
    make_line,
    make_source,
    values,
)

ALL_SOURCES_SETTINGS = SETTINGS.with_all_sources()


def legs(books):
    return values(books.legs, "transaction_type", "account_id", "amount")


def test_invoice_discount_swaps_debit_and_credit_and_subtotal_is_dropped(spark):
    lines = [
        make_line("invoice", 70, index=0, account_id=INCOME),
        make_line("invoice", 70, index=1, detail_type="SubTotalLineDetail"),
        make_line("invoice", 7, index=2, discount_account_id=DISCOUNTS),
        make_line("invoice", 99, index=3),
    ]
    books = make_books(spark, txn_headers=[header("invoice")], txn_lines=lines)
    assert values(
        books.legs, "transaction_source", "transaction_type", "account_id", "amount"
    ) == [
        ("invoice", "credit", "4", 70),
        ("invoice", "debit", "1", 70),
        ("invoice discount", "credit", "1", 7),
        ("invoice discount", "debit", "6", 7),
    ]


@pytest.mark.parametrize(
    ("settings", "revenue"),
    [
        (SETTINGS, 200),
        (SETTINGS.but(corrected=True), 125),
        (SETTINGS.but(bundles=False), 115),
    ],
)
def test_bundle_components(spark, settings, revenue):
    books = make_books(
        spark,
        settings,
        txn_headers=[header("invoice")],
        txn_lines=[
            make_line("invoice", 90, bundle_id=8, account_id=INCOME),
            make_line("invoice", 25, index=1, account_id=INCOME),
        ],
        bundle_lines=[
            {"txn_id": 1, "line_index": 5, "invoice_line_index": 0, "amount": 60},
            {"txn_id": 1, "line_index": 6, "invoice_line_index": 0, "amount": 40},
        ],
    )
    assert sum(amount for side, _, amount in legs(books) if side == "credit") == revenue


def test_bill_line_falls_back_to_item_and_parent_item_accounts(spark):
    products = [
        {"item_id": 1, "expense_account_id": 21, "income_account_id": 22},
        {"item_id": 2, "income_account_id": 23},
        {
            "item_id": 3,
            "parent_item_id": 1,
            "asset_account_id": 31,
            "expense_account_id": 32,
        },
        {"item_id": 4, "parent_item_id": 1, "expense_account_id": 32},
        {"item_id": 5, "parent_item_id": 1, "income_account_id": 33},
        {"item_id": 6, "parent_item_id": 2, "income_account_id": 33},
        {"item_id": 7, "parent_item_id": 8, "income_account_id": 33},
        {"item_id": 8, "expense_account_id": 34, "is_deleted": True},
    ]
    lines = [
        make_line("bill", 1, index=item_id, item_expense_item_id=item_id)
        for item_id in range(3, 9)
    ]
    books = make_books(
        spark, txn_headers=[header("bill")], txn_lines=lines, products=products
    )
    debits = values(
        books.legs.filter("transaction_type = 'debit'"),
        "transaction_index",
        "account_id",
    )
    assert debits == [(3, "31"), (4, "32"), (5, "21"), (6, "23"), (7, "33"), (8, None)]


@pytest.mark.parametrize(
    ("document", "its_line", "expected"),
    [
        (
            header("purchase", account_id=BANK, credit=True),
            {"account_expense_account_id": EXPENSE},
            [("credit", "5", 20), ("debit", "3", 20)],
        ),
        (
            header("credit_memo"),
            {"sales_item_account_id": INCOME},
            [("credit", "4", -20), ("debit", "1", -20)],
        ),
        (
            header("credit_memo"),
            {"discount_account_id": DISCOUNTS},
            [("credit", None, -20), ("debit", "1", -20)],
        ),
        (
            header("sales_receipt", deposit_to_account_id=BANK),
            {"discount_account_id": DISCOUNTS},
            [("credit", "6", -20), ("debit", "3", -20)],
        ),
        (
            header("refund_receipt", deposit_to_account_id=BANK),
            {"discount_account_id": DISCOUNTS},
            [("credit", "3", 20), ("debit", "6", 20)],
        ),
        (
            header("vendor_credit", payable_account_id=PAYABLE),
            {"account_expense_account_id": EXPENSE},
            [("credit", "5", 20), ("debit", "2", 20)],
        ),
        (
            header("journal_entry"),
            {"account_id": BANK, "posting_type": "Credit"},
            [("credit", "3", 20)],
        ),
        (
            header("bill_payment", total_amount=9, bank_account_id=BANK),
            {},
            [("credit", "3", 9), ("debit", "2", 9)],
        ),
    ],
)
def test_debits_credits_and_signs_by_document_type(spark, document, its_line, expected):
    books = make_books(
        spark,
        txn_headers=[document],
        txn_lines=[make_line(document["txn_type"], 20, **its_line)],
    )
    assert legs(books) == expected


def test_second_receivable_account_duplicates_only_receivable_leg(spark):
    tables = dict(
        txn_headers=[header("invoice")],
        txn_lines=[make_line("invoice", 5, account_id=INCOME)],
    )
    ambiguous_books = make_books(
        spark, accounts=[*chart(), account(10, "Accounts Receivable")], **tables
    )
    assert legs(ambiguous_books) == [
        ("credit", "4", 5),
        ("debit", "1", 5),
        ("debit", "10", 5),
    ]

    custom_settings = SETTINGS.but(
        names=AccountNames(receivable_type="Debtors' ledger")
    )
    custom_books = make_books(
        spark,
        custom_settings,
        accounts=[*chart(), account(10, "Debtors' ledger")],
        **tables
    )
    assert legs(custom_books) == [("credit", "4", 5), ("debit", "10", 5)]


@pytest.mark.parametrize(("corrected", "pairs"), [(False, 2), (True, 1)])
def test_corrected_mode_deduplicates_purchase_tax_and_card_payment_legs(
    spark, corrected, pairs
):
    books = make_books(
        spark,
        ALL_SOURCES_SETTINGS.but(corrected=corrected),
        txn_headers=[
            header("purchase"),
            header("credit_card_payment", updated_at="2024-01-15"),
            header("credit_card_payment", updated_at="2024-01-16", sync_token=1),
        ],
        txn_lines=[make_line("purchase", 10), make_line("purchase", 30, index=1)],
        tax_lines=[make_line("purchase", 5)],
    )
    counts = dict(books.legs.groupBy("posting_rule").count().collect())
    assert counts == {
        "purchase": 4,
        "purchase_tax": 2 * pairs,
        "credit_card_payment": 2 * pairs,
    }


@pytest.mark.parametrize(
    ("switches", "tax_account"),
    [({}, "11"), ({"tax_agencies": False}, "12"), ({"tax_rates": False}, "12")],
)
def test_tax_posts_to_agency_account_only_when_rates_and_agencies_are_enabled(
    spark, switches, tax_account
):
    books = make_books(
        spark,
        ALL_SOURCES_SETTINGS.but(**switches),
        accounts=[
            account(11, None, name="County Payable", classification="Liability"),
            account(12, None, name="Global Tax Payable"),
        ],
        txn_headers=[header("sales_receipt", deposit_to_account_id=BANK)],
        tax_lines=[make_line("sales_receipt", 2, tax_rate_id=7)],
        tax_rates=[{"tax_rate_id": 7, "tax_agency_id": 1, "agency_name": "County"}],
    )
    assert legs(books) == [("credit", tax_account, 2), ("debit", "3", 2)]


@pytest.mark.parametrize(
    ("home", "converted"), [("EUR", ["40", "-0.01"]), (None, ["50", "-0.0101"])]
)
def test_currency_conversion_with_explicit_and_implied_rates(spark, home, converted):
    books = make_books(
        spark,
        SETTINGS.but(home_currency=home),
        txn_headers=[
            header(
                "deposit", currency_id="EUR", total_amount=200, home_total_amount=250
            ),
            header(
                "transfer", currency_id="EUR", total_amount=-0.01, exchange_rate=1.005
            ),
        ],
        txn_lines=[make_line("deposit", 40)],
    )
    actual = values(
        books.legs.filter("transaction_type = 'debit'"),
        "transaction_source",
        "converted_amount",
    )
    assert [amount for _, amount in actual] == [Decimal(amount) for amount in converted]


def test_disabled_sources_are_not_read(spark):
    tables_read = set()
    base_source = make_source(
        spark, txn_headers=[header("bill_payment"), header("transfer")]
    )
    source = Source(
        spark, lambda name: tables_read.add(name) or base_source.table(name)
    )
    books = Books.open(spark, source, SETTINGS.but(bundles=False).without("bill"))
    assert values(books.legs, "transaction_source") == [("transfer",), ("transfer",)]
    assert tables_read == {"txn_headers", "txn_lines", "accounts", "products"}


def test_rejects_unknown_document_types():
    with pytest.raises(ValueError, match="invoices"):
        SETTINGS.but(document_types={"invoices"})
