"""Data source abstraction for loading raw tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.dates import moment
from bookwright.functions.types import create_empty_df
from bookwright.sources.raw_schemas import RAW_SCHEMAS


class Source:
    """Raw tables for any number of companies, loaded lazily on first access.

    Tables always conform to their declared schema: missing columns are null and extra columns are dropped.
    """

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._load = cache(load_table)

    @classmethod
    def of(cls, spark: SparkSession, source: Source | str) -> Source:
        """Return an existing Source unchanged, or create one from a directory of Parquet tables."""
        return source if isinstance(source, Source) else cls.folder(spark, str(source))

    @classmethod
    def folder(
        cls,
        spark: SparkSession,
        location: str,
        names: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ) -> Source:
        """Create a source that reads ``<location>/<table>.<format>`` or ``<location>/<names[table]>``.

        The file format must store column names, as Parquet, ORC and JSON do.
        """

        def load_table(table: str) -> DataFrame:
            file_name = (names or {}).get(table, f"{table}.{file_format}")
            return (
                spark.read.schema(RAW_SCHEMAS[table])
                .format(file_format)
                .load(f"{location}/{file_name}")
            )

        return cls(spark, load_table)

    @classmethod
    def catalog(
        cls, spark: SparkSession, database: str, names: Mapping[str, str] | None = None
    ) -> Source:
        """Create a source that reads from a catalog database. ``names`` overrides the table names."""

        def load_table(table: str) -> DataFrame:
            return spark.table(f"{database}.{(names or {}).get(table, table)}").to(
                RAW_SCHEMAS[table]
            )

        return cls(spark, load_table)

    @classmethod
    def frames(cls, spark: SparkSession, **tables: DataFrame) -> Source:
        """Create a source from DataFrames that already match the declared schemas. Omitted tables are empty."""
        return cls(
            spark, lambda table: create_empty_df(spark, RAW_SCHEMAS[table])
        ).replacing(**tables)

    def table(self, name: str) -> DataFrame:
        """Return a raw table by name."""
        return self._load(name)

    def replacing(self, **tables: DataFrame) -> Source:
        """Return a copy of this source with the given tables overridden."""
        return Source(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def synced_before(self, cutoff: datetime) -> Source:
        """Return a source with headers and lines filtered to those synced before a UTC cutoff."""
        is_before_cutoff = F.col("synced_at") < moment(cutoff)
        return self.replacing(
            **{
                name: self.table(name).filter(is_before_cutoff)
                for name in ("txn_headers", "txn_lines")
            }
        )
