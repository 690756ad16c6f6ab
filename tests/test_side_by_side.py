"""Test that compared builds reuse common stages and publish the same output as standalone builds."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from bookwright import Warehouse
from bookwright.jobs.checks import compare_builds
from bookwright.jobs.defaults import ALL_SOURCES_SETTINGS, STANDARD_SETTINGS
from tests.support import BANK, INCOME, chart, header, make_source, values
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def compared(spark, messy_dir):
    """Run a build comparison and return its warehouse and the query plan of every write."""
    warehouse = Warehouse(spark)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        compare_builds(spark, messy_dir, warehouse.root)
    return warehouse, plans


def test_computes_versions_and_chart_once_and_balances_once_per_build(compared):
    step_markers = {
        "versions": "sync_token",
        "chart": "number_above",
        "balances": "months_between",
    }
    run_counts = Counter(
        step
        for plan in compared[1]
        for step, marker in step_markers.items()
        if marker in plan
    )
    assert run_counts == {"versions": 1, "chart": 1, "balances": 2}


def test_builds_in_different_currencies_compute_legs_separately_and_keep_incomplete_legs(
    spark,
):
    transfer = {
        "from_account_id": INCOME,
        "to_account_id": BANK,
        "total_amount": 10,
        "exchange_rate": 2,
    }
    headers = [header("transfer", 1, **transfer)] * 2 + [
        header("transfer", 2, None, **transfer),
        header("transfer", 3),
    ]
    source = make_source(spark, accounts=chart(), txn_headers=headers)
    comparison_df = compare_builds(
        spark,
        source,
        prod=STANDARD_SETTINGS,
        dev=ALL_SOURCES_SETTINGS.but(home_currency="EUR"),
    )
    columns = (
        "month(period_first_day)",
        "prod_rows",
        "dev_rows",
        "prod_converted_amount",
        "dev_converted_amount",
    )
    assert values(comparison_df.filter("report = 'general_ledger'"), *columns) == [
        (None, 2, 2, 20, 40),
        (1, 4, 4, 20, 40),
    ]
