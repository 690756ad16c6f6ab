"""Test that a build writes tables partitioned by type without sorting their rows."""

import pytest

from bookwright import Warehouse
from bookwright.jobs.statements import build_books
from bookwright.sources.writers import WRITERS_SETTING, unsorted_writes
from tests.support import INCOME, chart, make_df, header, make_line, make_source, values


def get_write_plan_operators(spark, output_dir):
    """Yield the physical plan operator names, root first, for each executed write under output_dir."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    executions = status_store.executionsList()
    for execution in map(executions.apply, range(executions.size())):
        if f"Arguments: file:{output_dir}/" in execution.physicalPlanDescription():
            nodes = status_store.planGraph(execution.executionId()).allNodes()
            yield [nodes.apply(n).name() for n in range(nodes.size())]


def test_build_does_not_sort_before_partitioned_writes(spark, tmp_path):
    tables = {
        "txn_headers": [header("invoice")],
        "txn_lines": [make_line("invoice", 100, account_id=INCOME)] * 2,
    }
    build_books(spark, make_source(spark, accounts=chart(), **tables), tmp_path)
    for table_group in ("staged/txn_lines", "staged/txn_headers", "postings"):
        [operators] = get_write_plan_operators(spark, tmp_path / table_group)
        assert operators[operators.index("WriteFiles") + 1] != "Sort"
    assert values(Warehouse(spark, tmp_path).read("postings/invoice"), "amount") == [
        (100,),
        (100,),
    ]
    assert spark.conf.get(WRITERS_SETTING, None) is None


@pytest.mark.parametrize("partitions", [2, 10])
def test_unsorted_writes_preserves_nulls_duplicates_and_unexpected_partition_values(
    spark, partitions
):
    df = make_df(
        spark,
        [("a", 1), ("", None), ("b/c", 2), ("a", 1), ("d", None), ("", 3)],
        "kind string, n int",
    )
    warehouse = Warehouse(spark)
    with unsorted_writes(spark, partitions):
        assert values(
            warehouse.replace_each("parts", df.coalesce(1), "kind"), "*"
        ) == values(df, "*")
        assert warehouse.replace_each("none", df.limit(0), "kind").isEmpty()
    assert values(warehouse.read("parts/a"), "n") == [(1,), (1,)]


def test_unsorted_writes_restores_config_on_failure_and_respects_existing_limit(spark):
    session = spark.newSession()
    with pytest.raises(InterruptedError), unsorted_writes(session, 5):
        raise InterruptedError
    assert session.conf.get(WRITERS_SETTING, None) is None

    session.conf.set(WRITERS_SETTING, "0")
    with unsorted_writes(session, 5):
        assert session.conf.get(WRITERS_SETTING) == "0"
    assert session.conf.get(WRITERS_SETTING, None) == "0"
