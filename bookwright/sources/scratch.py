"""Intermediate tables, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from bookwright.sources.files import FileSystem

# Compresses large tables of IDs, hashes and amounts much better than Snappy.
DENSE_CODEC = "zstd"

_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is cleaned up when the application or enclosing scratch scope exits."""
    parent_dir = _scope_folder.get() or _application_folder(
        spark.sparkContext, _shared_folder(spark)
    )
    return f"{parent_dir}/{purpose}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so they do not accumulate in streaming jobs."""
    scope_dir = scratch_folder(spark, "scope")
    with FileSystem(spark.sparkContext, scope_dir).passing_folder(scope_dir):
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Uses Parquet rather than a checkpoint, so downstream reads benefit from column pruning and the
    optimizer has size statistics.
    """
    path = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _application_folder(context: SparkContext, shared: str) -> str:
    app_dir = f"{shared}/bookwright-{uuid4().hex}"
    FileSystem(context, shared).create_temporary_folder(app_dir)
    return app_dir
