"""Atomic publishing of Parquet tables, so readers never see a partial write."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bookwright.parallel import run_concurrently
from bookwright.sources.files import FileSystem
from bookwright.sources.scratch import DENSE_CODEC, scratch_folder

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Snapshot:
    """A committed table version: data directories relative to the warehouse root, schema and commit metadata."""

    version: int
    folders: list[str]
    schema: dict[str, Any]
    notes: dict[str, Any]


class Warehouse:
    """A directory of versioned tables with atomic commits.

    Each write goes to a new subdirectory of the table. A small versioned manifest that references it is then
    created atomically, and readers use the latest manifest. A job that fails at any point leaves either
    the old or the new version, even on object stores, and a job may read the table it replaces.
    Files are never overwritten or deleted. Each table supports only one writer at a time.

    Without a ``root``, tables are stored in scratch space for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else scratch_folder(spark, "warehouse")
        self._files = FileSystem(spark.sparkContext, self.root)

    def section(self, name: str) -> Warehouse:
        """Return a separate warehouse rooted at a subdirectory."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def replace(
        self, name: str, df: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Replace a table's entire contents and return a DataFrame backed by the written files."""
        data_dir = self._write(name, df)
        self._commit(name, self._latest_version(name), [data_dir], df.schema, notes)
        return self._open([data_dir], df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently. Each is committed separately."""
        return run_concurrently(
            self.spark,
            {name: partial(self.replace, name, df) for name, df in tables.items()},
        )

    def replace_each(
        self,
        prefix: str,
        df: DataFrame,
        partition_by: str,
        expected: Collection[str] = (),
        table_of: Callable[[str], str] = str,
    ) -> DataFrame:
        """Replace the table ``<prefix>/<table_of(value)>`` for each value of a string column, in a single pass.

        Tables for ``expected`` values with no rows become empty. The ``partition_by`` column must be non-null
        and is not stored in the tables. Returns all written rows, including that column.
        """
        data_dir = self._write(prefix, df, partition_by=partition_by)
        partition_dirs = self._parts(data_dir)
        for table in set(map(table_of, {*expected, *partition_dirs})):
            name = f"{prefix}/{table}"
            table_dirs = [
                path
                for value, path in partition_dirs.items()
                if table_of(value) == table
            ]
            self._commit(
                name,
                self._latest_version(name),
                table_dirs,
                df.drop(partition_by).schema,
                None,
            )
        # Spark reads an empty partition value back as null, and puts the partition column last.
        return (
            self._open([data_dir], df.schema)
            .fillna("", [partition_by])
            .selectExpr(*df.columns)
        )

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        parts: Collection[int],
        notes: CommitMetadata | None = None,
        extra_dfs: Collection[DataFrame] = (),
    ) -> None:
        """Atomically replace the given partitions of a table, leaving the other partitions' files untouched.

        The ``partition_by`` column assigns each row to one of ``parts`` and is not stored in the table.
        ``extra_dfs`` share the same schema and commit. They are written separately because a union loses sort order.
        """
        snapshot = self.snapshot(name)
        version, data_dirs = (
            (snapshot.version, snapshot.folders) if snapshot else (0, [])
        )
        retained_dirs = [
            path
            for path in data_dirs
            if _partition_value(path) not in {"", *map(str, parts)}
        ]
        new_dirs = [
            path
            for input_df in (df, *extra_dfs)
            for path in self._parts(self._write(name, input_df, partition_by)).values()
        ]
        self._commit(
            name,
            version,
            [*retained_dirs, *new_dirs],
            df.drop(partition_by).schema,
            notes,
        )

    def empty(self, name: str) -> None:
        """Truncate a table by committing an empty snapshot, if it has any data."""
        if (snapshot := self.snapshot(name)) and snapshot.folders:
            self._commit(
                name, snapshot.version, [], StructType.fromJson(snapshot.schema), None
            )

    def read(
        self,
        name: str,
        version: int | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest or a specific version of a table, optionally pruned to the given partitions.

        Unpartitioned data is always included, so the first update redistributes its rows into their partitions.
        """
        snapshot = self._published(name, version)
        partition_values = {"", *map(str, parts or ())}
        data_dirs = [
            path
            for path in snapshot.folders
            if parts is None or _partition_value(path) in partition_values
        ]
        return self._open(data_dirs, StructType.fromJson(snapshot.schema))

    def snapshot(self, name: str, version: int | None = None) -> Snapshot | None:
        """Load a table's snapshot from its manifest, or return None if the table was never published."""
        version = version or self._latest_version(name)
        if not version:
            return None
        return Snapshot(
            **json.loads(self._files.read_text(self._manifest(name, version)))
        )

    def register(self, name: str, view: str) -> None:
        """Create or replace a catalog view over the table's current snapshot, for SQL and BI tools."""
        snapshot = self._published(name)
        schema = StructType.fromJson(snapshot.schema)
        nulls_sql = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        selects = [
            f"SELECT * FROM parquet.`{self.root}/{path}`" for path in snapshot.folders
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects) or f'SELECT {nulls_sql} LIMIT 0'}"
        )

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        data_dir = f"{name}/data-{uuid4().hex[:12]}"
        df.write.parquet(
            f"{self.root}/{data_dir}", partitionBy=partition_by, compression=DENSE_CODEC
        )
        return data_dir

    def _parts(self, data_dir: str) -> dict[str, str]:
        """Map each partition value of a partitioned write to its subdirectory."""
        names = self._files.names(f"{self.root}/{data_dir}")
        return {
            _partition_value(name): f"{data_dir}/{name}"
            for name in sorted(names)
            if "=" in name
        }

    def _commit(
        self,
        name: str,
        base_version: int,
        data_dirs: list[str],
        schema: StructType,
        notes: CommitMetadata | None,
    ) -> None:
        snapshot = Snapshot(
            base_version + 1, data_dirs, schema.jsonValue(), dict(notes or {})
        )
        self._files.create_text(
            self._manifest(name, snapshot.version), json.dumps(asdict(snapshot))
        )

    def _open(self, data_dirs: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in data_dirs)
        )

    def _published(self, name: str, version: int | None = None) -> Snapshot:
        snapshot = self.snapshot(name, version)
        if snapshot is None:
            raise FileNotFoundError(
                f"No table {name} has been published in {self.root}"
            )
        return snapshot

    def _manifest(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/manifest-{version}.json"

    def _latest_version(self, name: str) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids listing a long-lived table."""
        low, high = 0, 1
        while self._files.exists(self._manifest(name, high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._manifest(name, mid)):
                low = mid
            else:
                high = mid
        return low


def _partition_value(path: str) -> str:
    return path.rpartition("/")[2].partition("=")[2]
