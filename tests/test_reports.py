"""Test the ledger, financial statements and operational reports against hand-calculated results."""

from datetime import date

import pytest

from bookwright import Books
from bookwright.operators import statements
from bookwright.operators.cash_basis import cash_basis_legs
from tests.support import (
    BANK,
    EXPENSE,
    INCOME,
    PAYABLE,
    SETTINGS,
    make_books,
    chart,
    header,
    make_line,
    link,
    values,
)

MONTH_EXPR = "month(period_first_day)"
BALANCE_COLUMNS = (
    "period_beginning_balance",
    "period_net_change",
    "period_ending_balance",
)


def make_sale(txn_id, txn_date, amount, **fields):
    """Build a minimal revenue transaction: a transfer from an income account to the bank account."""
    return header(
        "transfer",
        txn_id,
        txn_date,
        total_amount=amount,
        from_account_id=INCOME,
        to_account_id=BANK,
        **fields,
    )


def test_running_balance_sorts_ids_as_strings_and_null_dates_last(spark):
    sales = [
        make_sale(9, "2024-01-02", 1),
        make_sale(10, "2024-01-02", 10),
        make_sale(3, None, 100),
        make_sale(4, "2024-01-01", None),
    ]
    ledger = (
        make_books(spark, txn_headers=sales)
        .general_ledger()
        .filter("account_type = 'Bank'")
    )
    assert values(ledger, "running_balance", "transaction_id") == [
        (None, "4"),
        (10, "10"),
        (11, "9"),
        (111, "3"),
    ]


def test_balance_carries_forward_through_months_without_activity(spark):
    unknown_account_txn = header(
        "transfer", 3, "2024-01-31", total_amount=9, to_account_id=77
    )
    books = make_books(
        spark,
        txn_headers=[
            make_sale(1, "2024-02-29", 100),
            make_sale(2, "2024-04-01", -30),
            unknown_account_txn,
        ],
    )
    periods = books.general_ledger_by_period()
    assert values(
        periods.filter("account_type = 'Bank'"), MONTH_EXPR, *BALANCE_COLUMNS
    ) == [
        (1, 0, 0, 0),
        (2, 0, 100, 100),
        (3, 100, 0, 100),
        (4, 100, -30, 70),
    ]
    assert values(
        periods.filter(f"account_type IS NULL AND {MONTH_EXPR} = 1"),
        "account_id",
        *BALANCE_COLUMNS,
    ) == [
        (None, 0, 0, 0),
        ("77", 0, -9, 0),
    ]
    assert values(books.profit_and_loss(), MONTH_EXPR, "amount") == [
        (1, 0),
        (2, 100),
        (3, 0),
        (4, -30),
    ]

    def get_totals(as_of):
        return values(
            statements.balance_sheet_totals(books.balances, books.calendar, as_of), "*"
        )

    assert get_totals(date(2030, 1, 1)) == [("asset", 70, 70), ("equity", 70, 70)]
    assert get_totals(date(2020, 1, 1)) == []


@pytest.mark.parametrize(
    ("corrected", "expected"),
    [
        (False, [("a", None, 10, 10), ("b", 10, 7, 17)]),
        (True, [("a", 0, 10, 10), ("b", 0, 7, 7)]),
    ],
)
def test_retained_earnings_of_two_companies(spark, corrected, expected):
    books = make_books(
        spark,
        SETTINGS.but(corrected=corrected),
        accounts=chart() + chart(source_relation="b"),
        txn_headers=[
            make_sale(1, "2024-01-05", 10),
            make_sale(1, "2024-01-05", 7, source_relation="b"),
        ],
    )
    assert (
        values(books.retained_earnings, "source_relation", *BALANCE_COLUMNS) == expected
    )


def test_most_specific_ordinal_rule_takes_precedence(spark, tmp_path):
    rules_path = tmp_path / "ordinals.csv"
    rules_path.write_text(
        "ordinal,account_type,account_class\n7,,Asset\n8,Bank,\n9,,Revenue\n"
    )
    books = make_books(
        spark,
        SETTINGS.but(ordinal_rules=str(rules_path)),
        txn_headers=[make_sale(1, "2024-01-05", 10)],
    )
    ordinals = values(
        books.general_ledger_by_period(), "account_type", "account_ordinal"
    )
    assert ordinals == [("Bank", 8), ("Equity", None), ("Income", 9)]


def test_payments_count_once_per_link_and_overdue_requires_nonzero_balance(spark):
    bills = [
        header("bill", n, due_date="2024-12-27", balance=balance)
        for n, balance in enumerate([5, -5, 0, None], 1)
    ]
    books = make_books(
        spark,
        txn_headers=[*bills, header("bill_payment", 9, exchange_rate=2)],
        txn_lines=[
            make_line("bill_payment", 3, 9, n, linked_type="bill", linked_id=n)
            for n in (1, 2, 3)
        ],
        txn_links=[
            link("bill", bill_id, "bill_payment", 9, index)
            for bill_id, index in [(1, 0), (1, 1), (2, 0)]
        ],
    )
    actual = values(
        books.ap_ar_report(),
        "transaction_id",
        "days_overdue",
        "total_current_converted_payment",
    )
    assert actual == [("1", 5, 12), ("2", 5, 6), ("3", 0, 0), ("4", 0, 0)]


def test_disabling_sources_removes_report_columns_and_rows(spark):
    books = make_books(
        spark,
        SETTINGS.but(departments=False, addresses=False).without(
            "estimate", "purchase"
        ),
        txn_headers=[header("invoice"), header("purchase")],
        txn_lines=[
            make_line("invoice", 1, account_id=INCOME),
            make_line("purchase", 1, account_expense_account_id=EXPENSE),
        ],
        txn_links=[
            link("invoice", 1, "estimate", 5),
            link("invoice", 1, "estimate", 6, index=1),
        ],
    )
    assert not [
        name
        for name in books.ap_ar_report().columns
        if "department" in name or "address" in name
    ]
    assert values(books.ap_ar_report(), "estimate_id", "estimate_total_amount") == [
        (None, None)
    ]
    assert "department_name" not in books.expenses_sales_report().columns
    assert values(books.expenses_sales_report(), "transaction_type") == [("invoice",)]
    with pytest.raises(ValueError, match="payments"):
        make_books(spark, SETTINGS.without("payment")).ap_ar_report()


def test_cash_basis_recognises_documents_as_they_are_paid(spark):
    instalments = [(1, "2024-02-10", 30), (2, "2024-04-10", 75)]
    accrual_books = make_books(
        spark,
        txn_headers=[
            header("invoice", total_amount=90),
            header("bill", total_amount=40, payable_account_id=PAYABLE),
            *(
                header(
                    "payment",
                    n,
                    txn_date,
                    total_amount=amount,
                    deposit_to_account_id=BANK,
                )
                for n, txn_date, amount in instalments
            ),
        ],
        txn_lines=[
            make_line("invoice", 90, account_id=INCOME),
            make_line("bill", 40, account_expense_account_id=EXPENSE),
            *(
                make_line("payment", amount, n, linked_type="invoice", linked_id=1)
                for n, _, amount in instalments
            ),
        ],
    )
    cash_books = Books(
        accrual_books.staged,
        SETTINGS,
        cash_basis_legs(accrual_books.store_legs(), accrual_books.staged),
    )
    assert values(
        cash_books.profit_and_loss(), MONTH_EXPR, "account_type", "amount"
    ) == [
        (2, "Income", 30),
        (3, "Income", 0),
        (4, "Income", 60),
    ]
    april_balances = values(
        cash_books.balance_sheet().filter(f"{MONTH_EXPR} = 4"), "account_type", "amount"
    )
    assert april_balances == [
        ("Accounts Receivable", -15),
        ("Bank", 105),
        ("Equity", 90),
    ]
