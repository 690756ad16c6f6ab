"""Size estimates and thresholds for choosing partition counts and join strategies."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from bookwright.sources.files import FileSystem

TASK_ROWS_SETTING = "spark.bookwright.rowsPerTask"
_DEFAULT_TASK_ROWS = 200_000
_MIN_TASK_ROWS = 10_000
_MAX_SMALL_FILES = 1_000
_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def task_count(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at one partition per core if ``df`` is broadcastable."""
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_broadcastable(df)
        else num_partitions
    )


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that scales with ``row_count`` to keep the rows per task bounded."""
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(
        min_partitions, row_count // max(2 * rows_per_task(spark), _MIN_TASK_ROWS)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` fit within the broadcast threshold, without running a Spark job.

    File size bounds any DataFrame that has at most a few rows per input row. The planner cannot
    infer this, since it estimates the size of a self-join as the product of its sides.
    """
    # Keep the list in the JVM: ``DataFrame.inputFiles`` would fetch a large table's file names one by one.
    input_files = df._jdf.inputFiles()
    if not 0 < len(input_files) <= _MAX_SMALL_FILES:
        return False
    remaining_bytes = broadcast_limit(df.sparkSession)
    for path in map(unquote, input_files):
        remaining_bytes -= FileSystem(df.sparkSession.sparkContext, path).size(path)
        if remaining_bytes < 0:
            return False
    return True


def should_prefilter(df: DataFrame) -> bool:
    """Return whether ``df`` is file-backed and so large that an extra scan and a broadcast cost less than a shuffle."""
    if df.isStreaming or broadcast_limit(df.sparkSession) <= 0:
        return False
    return len(df._jdf.inputFiles()) > 0 and not is_broadcastable(df)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes. Zero or less means broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * _BYTES_PER_UNIT[unit]
