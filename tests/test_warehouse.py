"""Test publishing tables to the warehouse."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from bookwright import Warehouse
from bookwright.parallel import run_concurrently
from bookwright.sources.scratch import materialize, scratch_scope
from tests.support import make_df, values


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("numbers", spark.range(2))
    for _ in range(5):
        warehouse.replace(
            "numbers", warehouse.read("numbers").selectExpr("id + 1 AS id")
        )
    assert values(Warehouse(spark, tmp_path).read("numbers"), "id") == [(5,), (6,)]
    assert values(warehouse.read("numbers", version=1), "id") == [(0,), (1,)]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("numbers", spark.range(1), notes={"run": 1})
    with pytest.raises(PySparkException):
        warehouse.replace(
            "numbers",
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id"),
        )
    assert values(warehouse.read("numbers"), "id") == [(0,)]
    assert warehouse.snapshot("numbers").notes == {"run": 1}


def test_partitions_are_overwritten_and_read_independently(spark):
    warehouse = Warehouse(spark)
    warehouse.replace("numbers", spark.range(100, 101))
    warehouse.replace_parts(
        "numbers", spark.range(6).selectExpr("id", "id % 3 AS part"), "part", range(3)
    )
    warehouse.replace_parts(
        "numbers", spark.range(7, 8).selectExpr("id", "1 AS part"), "part", [1, 2]
    )
    assert values(warehouse.read("numbers"), "*") == [(0,), (3,), (7,)]
    assert values(warehouse.read("numbers", parts=[1, 2]), "*") == [(7,)]
    warehouse.empty("numbers")
    assert values(warehouse.read("numbers"), "id") == []


def test_replace_each_overwrites_one_table_per_partition_value(spark):
    warehouse = Warehouse(spark)
    rows = [("", 1), ("007", 2), ("a/b c", 3), ("old", 4)]
    assert (
        values(
            warehouse.replace_each(
                "parts", make_df(spark, rows, "kind string, n int"), "kind"
            ),
            "*",
        )
        == rows
    )
    assert values(warehouse.read("parts/007"), "*") == [(2,)]

    stored_df = warehouse.replace_each(
        "parts", make_df(spark, [], "kind string, n int"), "kind", expected=["old"]
    )
    assert (
        stored_df.dtypes == [("kind", "string"), ("n", "int")] and stored_df.isEmpty()
    )
    assert values(warehouse.read("parts/old"), "n") == []
    warehouse.register("parts/old", "emptied")
    assert spark.table("emptied").dtypes == [("n", "int")]


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(FileNotFoundError, match="ledger"):
        Warehouse(spark).read("ledger")


def test_registered_view_is_queryable(spark):
    warehouse = Warehouse(spark)
    warehouse.replace_parts(
        "viewed", spark.range(3).selectExpr("id", "id % 2 AS part"), "part", range(2)
    )
    spark.sql("CREATE DATABASE IF NOT EXISTS reports")
    warehouse.register("viewed", "reports.viewed")
    assert values(spark.table("reports.viewed"), "id") == [(0,), (1,), (2,)]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark, tmp_path):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(
            urlparse(materialize(spark.range(1), "numbers").inputFiles()[0]).path
        )

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, {"in a thread": write_scratch_file}).values(),
        ]
        assert all(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not any(file.exists() for file in scoped_files)
    )
