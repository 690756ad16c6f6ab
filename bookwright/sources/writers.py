"""Spark writer configuration for partitioned tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so tasks writing a few partitions skip the sort by partition.

    The sort buffers all of a task's rows uncompressed, while a writer buffers at most one compressed row group. A task
    that exceeds ``partitions`` falls back to sorting its remaining rows. An existing session limit is left unchanged.
    """
    if spark.conf.get(WRITERS_SETTING, None) is not None:
        yield
        return
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(WRITERS_SETTING, partitions + 1)
    try:
        yield
    finally:
        spark.conf.unset(WRITERS_SETTING)
