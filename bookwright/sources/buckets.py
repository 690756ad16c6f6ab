"""Warehouse tables hash-partitioned by key, so that an update rewrites only the affected buckets."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.sources.warehouse import CommitMetadata, Warehouse

BUCKET_COLUMN = "bucket"
BUCKETS_SETTING = "spark.bookwright.buckets"
_DEFAULT_BUCKETS = 32


class BucketedTable:
    """A table stored as plain partitioned Parquet. The bucket count is fixed at the first write."""

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str]) -> None:
        self.warehouse = warehouse
        self.name = name
        configured_bucket_count = int(
            warehouse.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS))
        )
        self.buckets = range(self.notes.get("buckets", configured_bucket_count))
        self.bucket = F.pmod(F.xxhash64(*key), F.lit(len(self.buckets))).alias(
            BUCKET_COLUMN
        )

    @property
    def notes(self) -> CommitMetadata:
        """The metadata of the latest commit. Empty before the first commit."""
        snapshot = self.warehouse.snapshot(self.name)
        return snapshot.notes if snapshot else {}

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``df`` hash to."""
        return [row.bucket for row in df.select(self.bucket).distinct().collect()]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        return self.warehouse.read(self.name, parts=buckets)

    def replace(
        self,
        buckets: Collection[int],
        data: DataFrame | Sequence[DataFrame],
        notes: CommitMetadata | None = None,
        order: Sequence[Column | str] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the given buckets with ``data``, sorted by ``order`` within each file.

        Set ``clustered`` to skip the shuffle when each input partition already holds few keys.
        ``data`` may be several DataFrames. Any with a ``bucket`` column is assumed to be sorted and is written as is.
        """

        def bucket_and_sort(df: DataFrame) -> DataFrame:
            if BUCKET_COLUMN in df.columns:
                return df
            bucketed_df = df.select("*", self.bucket)
            return (
                bucketed_df
                if clustered
                else bucketed_df.hint("rebalance", BUCKET_COLUMN)
            ).sortWithinPartitions(BUCKET_COLUMN, *order)

        first_df, *other_dfs = map(
            bucket_and_sort, [data] if isinstance(data, DataFrame) else data
        )
        notes = {**(notes or {}), "buckets": len(self.buckets)}
        self.warehouse.replace_parts(
            self.name, first_df, BUCKET_COLUMN, buckets, notes, other_dfs
        )
