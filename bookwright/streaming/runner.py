"""Shared streaming utilities: incremental file ingestion and exactly-once micro-batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookwright.functions.types import create_empty_df
from bookwright.operators.sizing import rows_per_task
from bookwright.sources.buckets import BucketedTable
from bookwright.sources.files import FileSystem
from bookwright.sources.raw_schemas import RAW_SCHEMAS
from bookwright.sources.scratch import scratch_scope
from bookwright.sources.warehouse import Warehouse

# Sentinel batch id used to create an empty table before any data has arrived.
_NO_BATCH = -1


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a raw table from the Parquet files arriving in a directory, oldest first."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def filter_by_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join stored rows to a batch's keys, broadcasting small key sets to avoid a shuffle."""
    can_broadcast = keys_df.count() <= rows_per_task(stored_df.sparkSession)
    return stored_df.join(
        F.broadcast(keys_df) if can_broadcast else keys_df.distinct(),
        keys_df.columns,
        "semi",
    )


class MergedTable(BucketedTable):
    """A bucketed table that upserts each micro-batch, so it is up to date after every commit.

    ``combine`` reduces existing and new rows to one per key, by keeping the latest or by summing.
    A batch reads and rewrites only the buckets containing its keys. The batch id is committed with the
    data, so a batch that Spark replays after a restart is skipped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(warehouse, name, key)
        self._combine = combine

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch unless it is already committed. ``df`` is evaluated twice."""
        metadata = self.notes
        if not metadata or metadata["batch_id"] < batch_id:
            buckets = self.buckets_of(df)
            unioned_df = self.read(buckets).unionByName(df) if metadata else df
            self.replace(buckets, self._combine(unioned_df), {"batch_id": batch_id})


class AppendOnlyTable:
    """A table that appends each micro-batch exactly once.

    Batches are compacted into partitions of 1, 2, 4, ... batches, one per set bit of the commit count. A
    million batches therefore occupy at most twenty directories, and no row is rewritten more than twenty times.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.name = name

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed."""
        snapshot = self.warehouse.snapshot(self.name)
        if snapshot is None or snapshot.notes["batch_id"] < batch_id:
            commit_count = snapshot.version + 1 if snapshot else 1
            part = (commit_count & -commit_count).bit_length() - 1
            if snapshot:
                df = self.warehouse.read(self.name, parts=range(part)).unionByName(df)
            df = df.withColumn("part", F.lit(part))
            self.warehouse.replace_parts(
                self.name, df, "part", range(part + 1), {"batch_id": batch_id}
            )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a table. The checkpoint is stored in the table's warehouse."""

    def __init__(self, stream: DataFrame, table: MergedTable) -> None:
        self.stream = stream
        self.table = table

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch. Implementations must be idempotent."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        warehouse = self.table.warehouse
        name = self.table.name
        checkpoint = f"{warehouse.root}/_checkpoints/{name}"
        snapshot = warehouse.snapshot(name)
        has_checkpoint = FileSystem(warehouse.spark.sparkContext, checkpoint).exists(
            f"{checkpoint}/metadata"
        )
        if snapshot and snapshot.notes["batch_id"] > _NO_BATCH and not has_checkpoint:
            # Batch ids would restart from 0, and new batches would be skipped as replays.
            raise FileNotFoundError(
                f"{name} has rows but its checkpoint {checkpoint} is gone; use a new warehouse"
            )
        writer = self.stream.writeStream.option(
            "checkpointLocation", checkpoint
        ).foreachBatch(self._on_batch)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored table."""
        self.start(availableNow=True).awaitTermination()
        if not self.table.notes:
            self.apply(
                create_empty_df(self.stream.sparkSession, self.stream.schema), _NO_BATCH
            )
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances if the batch is fully evaluated exactly once. Materialize it
        # here because ``apply`` may read it twice or skip it as a replay.
        batch_df.persist().count()
        try:
            with scratch_scope(self.table.warehouse.spark):
                self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()
