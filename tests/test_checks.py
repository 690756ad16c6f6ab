"""Tests that data quality checks detect injected errors, persist violations and pass on valid books."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from bookwright import Warehouse
from bookwright.analytics import performance
from bookwright.jobs import checks
from bookwright.jobs.statements import cash_basis_statements
from bookwright.operators.checks import find_unbalanced_documents
from bookwright.operators.reconcile import compare_totals, diff_rows, reconcile_amounts
from bookwright.plans import validation
from bookwright.plans.build import publish_reports
from tests.support import (
    BANK,
    EXPENSE,
    INCOME,
    PAYABLE,
    make_books,
    make_df,
    header,
    make_line,
    make_source,
    values,
)


def valid_books(spark):
    return make_books(
        spark,
        txn_headers=[
            header("invoice"),
            header("bill", on="2024-02-02", payable_account_id=PAYABLE),
            header(
                "payment", on="2024-03-03", total_amount=60, deposit_to_account_id=BANK
            ),
        ],
        txn_lines=[
            make_line("invoice", 100, account_id=INCOME),
            make_line("bill", 30, account_expense_account_id=EXPENSE),
        ],
    )


def test_valid_books_balance(spark):
    books = valid_books(spark)
    assert find_unbalanced_documents(books.ledger_rows()).isEmpty()
    ratios_df = performance.compute_financial_ratios(books.balances)
    assert values(ratios_df, "month(period_first_day)", "equity", "imbalance") == [
        (1, 100, 0),
        (2, 70, 0),
        (3, 70, 0),
    ]
    summary_df = performance.summarize_cash_flow(books.balances)
    assert values(
        summary_df, "month(period_first_day)", "operating", "unexplained"
    ) == [(1, 0, 0), (2, 0, 0), (3, 60, 0)]


def test_validation_detects_tampered_reports(spark):
    books = valid_books(spark)
    warehouse = Warehouse(spark)
    reports = publish_reports(books, warehouse, validation.TIED_REPORTS)
    warehouse.replace(
        "general_ledger", reports["general_ledger"].filter("account_type <> 'Bank'")
    )
    duplicates_df = reports["profit_and_loss"].filter("account_class = 'Expense'")
    warehouse.replace(
        "profit_and_loss", reports["profit_and_loss"].union(duplicates_df)
    )

    summary_df = validation.validate(books, warehouse)
    assert values(summary_df.filter("mismatches > 0"), "*") == [
        ("ledger", 6, 1),
        ("profit_and_loss", 3, 1),
    ]
    assert values(
        warehouse.read("mismatches"),
        "check_name",
        "problem",
        "expected_amount",
        "published_amount",
    ) == [
        ("ledger", "missing", 60, None),
        ("profit_and_loss", "amount", 30, 60),
    ]


def test_reconciles_builds_by_rows_sums_and_counts(spark):
    schema = "account string, amount decimal(19,4)"
    prod_df = make_df(
        spark, [(None, 1), (None, 1), ("near", 5), ("off", 5), ("gone", 0)], schema
    )
    dev_df = make_df(
        spark,
        [(None, 1), ("near", Decimal("5.0099")), ("off", Decimal("5.01"))],
        schema,
    )

    assert values(diff_rows(prod_df, dev_df, ignore=["amount"]), "*") == [
        ("gone", "from prod")
    ]
    assert values(compare_totals(prod_df, dev_df, [], {}), "prod_rows", "dev_rows") == [
        (5, 3)
    ]
    assert values(
        reconcile_amounts(prod_df, dev_df, ["account"], {"amount": "amount"}), "*"
    ) == [
        (None, 2, 1),
        ("gone", 0, None),
        ("off", 5, Decimal("5.01")),
    ]
    assert diff_rows(prod_df, prod_df).isEmpty()


def test_publishes_null_and_referential_integrity_violations(spark, tmp_path):
    source = make_source(
        spark,
        txn_headers=[header("bill", vendor_id=7)],
        txn_lines=[
            make_line("bill", None, account_expense_account_id=8),
            make_line("bill", 1, txn_id=2, index=3),
        ],
        parties=[{"party_type": "vendor", "party_id": 7, "is_deleted": True}],
    )
    warehouse = Warehouse(spark, tmp_path)
    null_counts_df = checks.check_not_null(
        spark, source, tmp_path, {"txn_lines": ["txn_id", "amount"]}
    )
    assert values(null_counts_df, "column_name", "null_count", "passed") == [
        ("amount", 1, False),
        ("txn_id", 0, True),
    ]
    assert values(
        warehouse.read("null_violations"),
        "column_name",
        "get_json_object(record, '$.txn_id')",
    ) == [("amount", "1")]

    checks.broken_references(spark, source, tmp_path)
    assert values(
        warehouse.read("broken_references"),
        "reference_kind",
        "problem",
        "txn_id",
        "line_index",
    ) == [
        ("account", "missing", "1", 0),
        ("header", "missing", "2", 3),
        ("vendor", "deleted", "1", None),
    ]


def test_freshness_uses_exclusive_thresholds_and_accepts_timezone_aware_time(spark):
    sync_times = {
        "a": "2024-01-01 10:00:00",
        "b": "2024-01-01 09:59:59.999999",
        "c": "2024-01-01 08:00:00",
    }
    accounts = [
        {"account_id": 1, "source_relation": company, "synced_at": synced_at}
        for company, synced_at in sync_times.items()
    ]
    noon_utc = datetime(2024, 1, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    freshness_df = checks.source_freshness(
        spark,
        make_source(spark, accounts=accounts),
        noon_utc,
        warn_hours=2,
        error_hours=3,
    )
    assert values(freshness_df, "source_relation", "status") == [
        ("a", "pass"),
        ("b", "warn"),
        ("c", "error"),
    ]
