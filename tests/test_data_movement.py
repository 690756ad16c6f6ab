"""Large datasets minimize shuffle and storage volume without changing the results."""

import re
from datetime import date
from decimal import Decimal

import pytest

from bookwright import Books, Source, Warehouse, schemas
from bookwright.jobs import checks
from bookwright.operators.document_lines import document_lines
from bookwright.operators.ledger import general_ledger
from bookwright.operators.postings import post
from bookwright.operators.staging import StagedTables
from bookwright.plans import validation
from bookwright.plans.refresh import refresh_ledger
from bookwright.sources.raw_schemas import RAW_SCHEMAS
from bookwright.sources.scratch import materialize
from tests.support import (
    INCOME,
    SETTINGS,
    make_books,
    make_df,
    header,
    make_line,
    values,
)
from tests.test_plans import make_skewed_books, plan_of, make_session


def single_invoice_books(spark):
    return make_books(
        spark,
        txn_headers=[header("invoice")],
        txn_lines=[make_line("invoice", 100, account_id=INCOME)],
    )


def find_shuffles_by_leg(df):
    return re.findall(r"Exchange hashpartitioning\(.*transaction_index.*", plan_of(df))


def test_ledger_tie_out_colocates_legs_of_same_entry(spark):
    books = single_invoice_books(spark)
    reports = {name: getattr(books, name)() for name in validation.TIED_REPORTS}
    [shuffle] = find_shuffles_by_leg(validation._tie_out(books, reports))
    assert "account_id" not in shuffle


def test_refresh_does_not_shuffle_final_ledger_rows(spark, monkeypatch):
    plans, replace_parts = [], Warehouse.replace_parts

    def spy_replace_parts(warehouse, name, df, *args):
        plans.append(plan_of(df))
        replace_parts(warehouse, name, df, *args)

    monkeypatch.setattr(Warehouse, "replace_parts", spy_replace_parts)
    assert (
        refresh_ledger(
            single_invoice_books(spark).staged.source, Warehouse(spark), SETTINGS
        ).count()
        == 2
    )
    assert "md5" in plans[0].partition("Exchange")[0]


def make_lines_with_duplicates(spark, num_duplicates):
    """Stage 20,000 distinct lines (too many to broadcast), duplicating the first ``num_duplicates``."""
    session = make_session(
        spark, {"sql.autoBroadcastJoinThreshold": "20KB", "sql.shuffle.partitions": "4"}
    )
    columns = (
        "'a' source_relation",
        "'bill' txn_type",
        "id % 20000 txn_id",
        "0 line_index",
        "1 amount",
    )
    raw_df = (
        session.range(20_000 + num_duplicates)
        .selectExpr(*columns)
        .to(RAW_SCHEMAS["txn_lines"])
    )
    return StagedTables(Source.frames(session, txn_lines=materialize(raw_df, "lines")))


@pytest.mark.parametrize("copies", [0, 30, 20_000])
def test_deduplication_shuffles_only_duplicates_unless_duplicate_rate_is_high(
    spark, copies
):
    lines = make_lines_with_duplicates(spark, copies).lines(["bill"], "amount")
    assert ("LeftAnti" in plan_of(lines)) == (copies < 20_000)
    assert values(lines, "count(DISTINCT txn_id)", "sum(amount)") == [(20_000, 20_000)]


def get_shuffle_write_metrics(df):
    """Return the records and bytes written by the topmost shuffle. Adaptive execution must be disabled."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    queue = [plan]
    while (node := queue.pop(0)).nodeName() != "Exchange":
        queue += map(node.children().apply, range(node.children().size()))
    return [
        node.metrics().apply(name).value()
        for name in ("shuffleRecordsWritten", "shuffleBytesWritten")
    ]


def test_deduplication_prefilters_lines_when_duplicate_keys_exceed_broadcast_threshold(
    spark,
):
    staged = make_lines_with_duplicates(spark, 5_000)
    staged.source.spark.conf.set("spark.sql.adaptive.enabled", "false")
    lines = staged.lines(["bill"], "amount")
    assert values(lines, "count(DISTINCT txn_id)", "sum(amount)") == [(20_000, 20_000)]
    # Expect both copies of the 5,000 duplicated lines, plus a few false positives from the other 15,000.
    assert get_shuffle_write_metrics(lines)[0] < 10_500


def test_running_balance_shuffle_uses_narrow_rows(spark):
    session = make_session(
        spark, {"sql.autoBroadcastJoinThreshold": "10MB", "sql.shuffle.partitions": "2"}
    )
    session.conf.set("spark.sql.adaptive.enabled", "false")
    legs = session.range(20_000, numPartitions=1).selectExpr(
        "'a' source_relation",
        "string(id DIV 2) transaction_id",
        "string(id % 2 + 3) account_id",
        "IF(id % 2 = 0, 'debit', 'credit') transaction_type",
        *(
            f"pmod(hash(id DIV 2), 100000) * 0.01 {name}"
            for name in ("amount", "converted_amount")
        ),
    )
    chart = materialize(make_books(session).chart, "chart")
    ledger = general_ledger(materialize(legs.to(schemas.POSTING), "legs"), chart)
    records_written, bytes_written = get_shuffle_write_metrics(ledger)
    assert records_written >= 20_000 and bytes_written / records_written < 20


def test_ledger_preserves_null_and_extreme_amounts(spark):
    max_amount = "999999999999999.9999"
    large_amount = "99999999999999.9999"
    pairs = [
        ("1.5", "1.5"),
        ("-2", "-2.2001"),
        ("0", "3"),
        (None, "4"),
        ("5", None),
        (None, None),
    ]
    pairs += [
        (max_amount, max_amount),
        (large_amount, max_amount),
        (max_amount, f"-{max_amount}"),
        (large_amount, "199999999999999.9998"),
    ]
    rows, expected = [], []
    for month, pair in enumerate(pairs, 1):
        amounts = [amount and Decimal(amount) for amount in pair]
        for side, sign in (("credit", 1), ("debit", -1)):
            rows.append(("a", str(INCOME), date(2024, month, 1), side, *amounts))
            balances = [(amount or 0) if sign > 0 else 0 for amount in amounts]
            expected.append(
                (
                    month,
                    side,
                    amounts[0],
                    *(amount and sign * amount for amount in amounts),
                    *balances,
                )
            )
    base_schema = "source_relation string, account_id string, transaction_date date, transaction_type string"
    legs = make_df(
        spark,
        rows,
        f"{base_schema}, amount decimal(19,4), converted_amount decimal(19,4)",
    )
    ledger = general_ledger(legs.to(schemas.POSTING), make_books(spark).chart)
    amount_cols = (
        "amount",
        "adjusted_amount",
        "adjusted_converted_amount",
        "running_balance",
        "running_converted_balance",
    )
    assert (
        values(ledger, "month(transaction_date)", "transaction_type", *amount_cols)
        == expected
    )


def test_item_join_shuffles_only_lines_with_missing_values(large_scale, messy_dir):
    lines = document_lines(StagedTables.open(large_scale, messy_dir), ["bill"])
    assert "Union" in re.split(r"Join \[[^\]]*item_id", plan_of(lines))[0]


def test_party_join_does_not_reshuffle_settled_documents(large_scale, messy_dir):
    plan = plan_of(Books.open(large_scale, messy_dir, SETTINGS).ap_ar_report())
    assert plan.partition("Exchange ")[2].startswith("hashpartitioning(txn_id")


def test_legs_and_published_tables_use_zstd_compression(spark):
    legs = single_invoice_books(spark).store_legs()
    for table in (legs, Warehouse(spark).replace("legs", legs)):
        assert {file.split(".")[-2] for file in table.inputFiles()} == {"zstd"}


def test_staging_shuffles_only_duplicate_lines(spark):
    lines = make_lines_with_duplicates(spark, 30).table("txn_lines")
    assert "LeftAnti" in plan_of(lines).partition("Exchange")[0]
    assert values(lines, "count(DISTINCT txn_id)", "sum(amount)") == [(20_000, 20_000)]


def test_ledger_diff_colocates_legs_of_same_entry(spark):
    [shuffle] = find_shuffles_by_leg(
        checks.diff_ledger_rows(spark, single_invoice_books(spark).staged.source)
    )
    assert "account_id" not in shuffle


def test_bundle_component_join_does_not_reshuffle_headers_and_lines(spark):
    staged = make_skewed_books(make_session(spark, {}), "invoice", 9000, "bundle_lines")
    after_last_shuffle = plan_of(post(staged, SETTINGS, ["invoice"])).partition(
        "Exchange"
    )[0]
    assert re.findall(r"Join .*_piece.*, (LeftOuter|Inner)", after_last_shuffle) == [
        "LeftOuter",
        "Inner",
    ]


def test_line_level_component_join_shuffles_only_invoice_lines(large_scale, messy_dir):
    legs = post(
        StagedTables.open(large_scale, messy_dir),
        SETTINGS.but(corrected=True),
        ["invoice", "bill"],
    )
    assert "Union" in re.split(r"Join \[[^\]]*line_index", plan_of(legs))[0]


def test_unique_key_check_scales_partitions_with_row_count(spark):
    session = make_session(
        spark, {"sql.shuffle.partitions": "2", "bookwright.rowsPerTask": "5000"}
    )
    for num_lines, num_partitions in ((12_000, 3), (57_000, 12)):
        duplicates = checks.check_unique_keys(
            session, make_skewed_books(session, "journal_entry", num_lines).source
        )
        [shuffle] = find_shuffles_by_leg(duplicates)
        assert (
            f", {num_partitions})" in shuffle
            and "partial_count" not in plan_of(duplicates).partition(shuffle)[2]
        )


def test_running_balances_keep_document_legs_in_one_partition(spark, messy_dir):
    session = make_session(
        spark,
        {"sql.adaptive.enabled": "false", "sql.autoBroadcastJoinThreshold": "10MB"},
    )
    ledger = Books.open(session, messy_dir, SETTINGS).general_ledger()
    document_key = ("source_relation", "transaction_source", "transaction_id")
    doc_partitions = {
        row[:-1]
        for row in values(
            ledger, *document_key, "spark_partition_id()", "running_balance"
        )
    }
    assert (
        len(doc_partitions) == len({row[:-1] for row in doc_partitions})
        and ledger.rdd.getNumPartitions() > 1
    )
