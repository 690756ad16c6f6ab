"""Check physical plans for scalability: join strategies, scans, predicate pushdown and skew handling."""

import re

import pytest

from bookwright import Books, Source
from bookwright.operators import entries
from bookwright.operators.postings import post
from bookwright.operators.sizing import is_broadcastable
from bookwright.operators.staging import StagedTables
from bookwright.plans.build import REPORTS
from bookwright.sources.raw_schemas import RAW_SCHEMAS
from bookwright.sources.scratch import materialize
from tests.support import YEAR_END_CLOSE, SETTINGS


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def books(large_scale, data_dir):
    return Books.open(large_scale, data_dir / "sf0.001", SETTINGS.with_all_sources())


@pytest.mark.parametrize("report", ["ledger_rows", *REPORTS])
def test_reports_avoid_forced_broadcast_cartesian_product_and_single_partition(
    books, report
):
    plan = plan_of(getattr(books, report)())
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_posting_scans_lines_once_and_builds_item_lookup_once(
    request, session, data_dir, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        entries,
        "materialize",
        lambda rows, name: materialized.append(rows) or materialize(rows, name),
    )
    legs = Books.open(
        request.getfixturevalue(session),
        data_dir / "sf0.001",
        SETTINGS.with_all_sources(),
    ).legs
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", "".join(map(plan_of, [*materialized, legs]))
    )
    assert sum("sales_item_item_id" in scan for scan in scans) == 1
    # One scan for the products and one for their parents.
    assert (
        sum("is_deleted" in scan and "income_account_id" in scan for scan in scans) == 2
    )
    assert not any("description" in scan or "private_note" in scan for scan in scans)


def test_report_lines_are_filtered_by_account_before_header_join(books):
    plan = plan_of(books.expenses_sales_report())
    topmost_join = re.search(r"\w+Join \[.*", plan)
    assert "txn_type" in topmost_join[0] and "Expense" not in plan[: topmost_join.end()]
    assert "Expense" in plan


def test_expense_model_aggregates_tokens_before_exploding_candidate_accounts(
    large_scale, data_dir
):
    plan = plan_of(
        YEAR_END_CLOSE.suggest_expense_account(large_scale, data_dir / "sf0.001")
    )
    downstream, _, upstream = plan.partition("Generate inline(chart")
    assert "explode(words" in upstream and not re.search("Join|Generate", downstream)


def test_type_filter_is_pushed_down_and_versions_are_pruned_before_shuffle(
    spark, data_dir
):
    plan = plan_of(StagedTables.open(spark, data_dir / "sf0.001").documents("bill"))
    assert "EqualTo(txn_type,bill)" in plan
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_only_file_sources_below_threshold_are_broadcastable(spark, data_dir):
    session = spark.newSession()
    accounts = Source.folder(session, data_dir / "sf0.001").table("accounts")
    assert is_broadcastable(accounts)
    assert not is_broadcastable(session.range(1))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert not is_broadcastable(accounts)


def make_skewed_books(session, txn_type, num_lines=90_000, fanout_table=None):
    """Stage 1,000 documents, one of which has a third of the lines and 300 rows in ``fanout_table``, if given."""
    key_exprs = (
        "'a' AS source_relation",
        f"'{txn_type}' AS txn_type",
        "IF(id % 3 = 0, 0, id % 1000) AS txn_id",
    )
    tables = {
        "txn_headers": session.range(3000).selectExpr(
            *key_exprs, "int(id) AS sync_token"
        ),
        "txn_lines": session.range(num_lines).selectExpr(
            *key_exprs, "int(id) line_index", "1 amount", "1 account_id"
        ),
    }
    if fanout_table:
        tables[fanout_table] = tables["txn_lines"].filter(
            "txn_id = 0 AND line_index < 900"
        )
    materialized = {
        name: materialize(df.to(RAW_SCHEMAS[name]), name) for name, df in tables.items()
    }
    return StagedTables(Source.frames(session, **materialized))


def count_rows_per_partition(rows, count_col):
    by_partition = rows.selectExpr("spark_partition_id() AS task", count_col).groupBy(
        "task"
    )
    return [count for _, count in by_partition.agg({count_col: "count"}).collect()]


def make_session(spark, conf):
    session = spark.newSession()
    for name, value in {
        "sql.autoBroadcastJoinThreshold": "-1",
        "sql.shuffle.partitions": "32",
        **conf,
    }.items():
        session.conf.set(f"spark.{name}", value)
    return session


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_skewed_document_is_salted_regardless_of_file_size(spark, broadcast_limit):
    conf = {
        "sql.adaptive.enabled": "false",
        "sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    session = make_session(spark, conf | {"bookwright.rowsPerTask": "2000"})
    legs = post(
        make_skewed_books(session, "journal_entry"), SETTINGS, ["journal_entry"]
    )
    partition_sizes = count_rows_per_partition(legs, "amount")
    assert "_piece" in plan_of(legs) and sum(partition_sizes) == 90_000
    assert max(partition_sizes) < (9_000 if broadcast_limit == "-1" else 30_000)


def test_skewed_running_balance_window_is_split_even_for_small_files(spark):
    conf = {"sql.adaptive.enabled": "false", "sql.autoBroadcastJoinThreshold": "10MB"}
    session = make_session(spark, conf | {"bookwright.rowsPerTask": "5000"})
    ledger = Books(
        make_skewed_books(session, "journal_entry"), SETTINGS
    ).general_ledger()
    partition_sizes = count_rows_per_partition(ledger, "running_balance")
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 15_000


@pytest.mark.parametrize(
    ("rule", "repeated_by"),
    [("invoice", "bundle_lines"), ("purchase_tax", "tax_lines")],
)
def test_document_with_join_fanout_is_spread_across_partitions(
    spark, rule, repeated_by
):
    session = make_session(spark, {"sql.adaptive.enabled": "false"})
    staged = make_skewed_books(session, rule.removesuffix("_tax"), 9000, repeated_by)
    partition_sizes = count_rows_per_partition(
        post(staged, SETTINGS.with_all_sources(), [rule]), "amount"
    )
    assert (
        sum(partition_sizes) > 2 * 3000 * 300
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


@pytest.mark.parametrize("txn_type", ["journal_entry", "invoice"])
def test_adaptive_execution_splits_skewed_header_join(spark, txn_type):
    size_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    aqe_conf = {
        "forceOptimizeSkewedJoin": "false",
        "skewJoin.skewedPartitionFactor": "2",
        **dict.fromkeys((*size_keys, "coalescePartitions.minPartitionSize"), "10KB"),
    }
    session = make_session(
        spark, {f"sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    )
    legs = post(make_skewed_books(session, txn_type), SETTINGS, [txn_type])
    totals = legs.selectExpr("count(*)", "sum(transaction_index)")
    assert totals.collect()[0][0] == (180_000 if txn_type == "invoice" else 90_000)
    assert "skew=true" in plan_of(totals)
