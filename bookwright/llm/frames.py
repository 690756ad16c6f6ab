"""Skew-resistant DataFrame helpers shared by the corpus operators. None sends a whole group to a single task."""

from collections.abc import Callable, Iterator, Sequence
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookwright.operators.sizing import rows_per_task, shuffle_partitions
from bookwright.sources.scratch import materialize, scratch_scope

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Identifies a document even when IDs are null or reused. Rows with the same ID and text are one document.
DOCUMENT_KEY_SQL = "concat_ws(':', doc_id, hex(xxhash64(text)))"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Settings that bound an executor's off-heap memory usage on wide rows.
_SMALL_BUFFER_CONFS = {
    # Arrow doubles its buffers, and a batch can exceed the limit by one row. This keeps most batches within 1 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "900k",
    # Vectored reads do not help on a single wide column, and each reader thread retains a column-sized buffer.
    "parquet.hadoop.vectored.io.enabled": "false",
}
_SALT_BUCKETS = 1024
_FILTER_BUCKETS = 1 << 21
_SLICE_VALUES = 1 << 15
_TASKS_PER_SUBTOTAL = 512


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows in the shared checkpoint directory and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, compute(), purpose)


def map_batches(
    rows: DataFrame, transform: BatchTransform, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with memory settings suited to rows that contain full texts.

    Spark's default buffers would leave the Python workers little memory alongside the JVM, so small buffers are
    configured unless the session sets its own values. These settings must stay in place until the result is computed.
    """

    def transform_with_cleanup(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        _release_memory()

    conf = rows.sparkSession.conf
    for name, value in _SMALL_BUFFER_CONFS.items():
        conf.set(name, conf.get(name, value))
    return rows.mapInArrow(transform_with_cleanup, schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often the body or its lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add SQL aggregates over each group of non-null ``keys`` to its rows, as an unordered window would.

    Groups are partially aggregated before the shuffle, then joined back with a salt derived from ``salt_by``.
    ``rows`` is read twice, so it should be materialized.
    """
    salted = rows.withColumn("_lane", F.pmod(F.hash(*salt_by), F.lit(_SALT_BUCKETS)))
    groups = salted.groupBy(*keys).agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items()),
        F.collect_set("_lane").alias("_lane"),
    )
    return salted.join(
        groups.withColumn("_lane", F.explode("_lane")), [*keys, "_lane"]
    ).drop("_lane")


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the skewed values of ``key`` and their salt counts (``pieces``) for ``salted_join``.

    A key is skewed if it has over a quarter of a task's share of rows. There are fewer than four such keys per
    shuffle partition, which bounds the broadcast. ``rows`` is read twice, so it should be materialized.
    """
    rows_per_salt = rows.count() // (4 * shuffle_partitions(rows.sparkSession)) + 1
    salt_counts = rows.groupBy(key).agg(
        F.expr(f"CAST(ceil(count(*) / {rows_per_salt}) AS int) AS pieces")
    )
    return F.broadcast(store(salt_counts.filter("pieces > 1"), "hot-keys"))


def expand_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Replicate each row ``repeats`` times, numbering the copies from 1 in ``repeat``.

    This reverses a count aggregation of identical rows, which hash partitioning cannot distribute. Copies are
    generated in blocks of ``rows_per_task``, partitioned by the row's ``key`` and the block's start.
    """
    block_size = rows_per_task(rows.sparkSession)
    return (
        rows.withColumn(
            "repeat", F.expr(f"explode(sequence(1L, repeats, {block_size}L))")
        )
        .repartition(shuffle_partitions(rows.sparkSession), key, "repeat")
        .withColumn(
            "repeat",
            F.expr(
                f"explode(sequence(repeat, least(repeat + {block_size - 1}, repeats)))"
            ),
        )
        .drop("repeats")
    )


def with_positions(
    rows: DataFrame, group_col: str, shuffle_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers per non-null ``group_col`` value, ordered by a hash of ``shuffle_by``.

    The hash range is split into slices that are numbered separately and offset by the counts of earlier ones, so
    the result is independent of partitioning. ``rows`` is read several times, so it should be materialized.
    """
    slice_bits = (4 * shuffle_partitions(rows.sparkSession)).bit_length()
    hashed = _with_row_hash(rows, F.xxhash64(F.lit(output_col), *shuffle_by))
    sliced = hashed.withColumn("_slice", F.shiftright("_draw", 64 - slice_bits))
    cumulative_window = Window.partitionBy(group_col).orderBy("_slice")
    offsets = (
        sliced.groupBy(group_col, "_slice")
        .count()
        .select(
            group_col,
            "_slice",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_before"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy("_draw", *shuffle_by)
    )
    numbered = sliced.join(offsets, [group_col, "_slice"]).withColumn(
        output_col, F.col("_before") + row_number - 1
    )
    return numbered.drop("_draw", "_slice", "_before")


def split_by_membership(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose ``key`` may be in ``lookup`` and definite non-matches.

    This prefilters wide rows before a selective join. Keys are hashed to a fixed number of buckets, which
    bounds the broadcast. The false positive rate grows with the number of keys in ``lookup``.
    """
    bucket = F.pmod(F.hash(key), F.lit(_FILTER_BUCKETS))
    lookup_buckets = F.broadcast(
        lookup.select(bucket.alias("_marked_bucket")).distinct()
    )
    join_condition = bucket == lookup_buckets["_marked_bucket"]
    return rows.join(lookup_buckets, join_condition, "semi"), rows.join(
        lookup_buckets, join_condition, "anti"
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``DOCUMENT_KEY_SQL`` value is a ``key`` in ``excluded_keys``, preserving all columns.

    ``excluded_keys`` should be materialized.
    """
    candidates, unmatched = split_by_membership(
        to_keyed_rows(docs), excluded_keys, "key"
    )
    return unmatched.union(candidates.join(excluded_keys, "key", "anti")).select(
        "row.*"
    )


def deduplicate_by_group(
    docs: DataFrame, compute_members: Callable[[], DataFrame]
) -> DataFrame:
    """Drop group members not marked ``kept`` and retain one row of each kept member, preserving all columns.

    ``compute_members`` returns a row with ``key`` and ``kept`` for each row of ``docs`` that belongs to a group.
    """

    def find_duplicate_keys() -> DataFrame:
        key_stats = (
            compute_members()
            .groupBy("key")
            .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
        )
        return key_stats.filter("NOT kept OR repeats > 1")

    duplicate_keys = materialize_result(
        docs.sparkSession, find_duplicate_keys, "dropped"
    )
    unaffected_docs = exclude_documents(docs, duplicate_keys)
    retained_keys = duplicate_keys.filter("kept")
    if retained_keys.isEmpty():
        return unaffected_docs
    candidates, _ = split_by_membership(to_keyed_rows(docs), retained_keys, "key")
    deduplicated = candidates.groupBy("key").agg(
        F.expr("min_by(row, xxhash64(CAST(row AS string))) AS row")
    )
    return unaffected_docs.union(
        deduplicated.join(retained_keys, "key", "semi").select("row.*")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(
        F.expr(DOCUMENT_KEY_SQL).alias("key"), F.struct("*").alias("row")
    )


def sum_over_partitions(
    rows: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: Sequence[int],
    dtype: type,
) -> np.ndarray:
    """Sum the arrays of fixed ``shape`` that ``aggregate_fn`` computes from each partition's batches.

    Each slice is summed with a two-level tree aggregation, so only the total is collected to the driver.
    """
    schema = "slice int, subtotal int, data binary"

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = aggregate_fn(batches).astype(dtype, copy=False).ravel()
        subtotal_id = TaskContext.get().partitionId() // _TASKS_PER_SUBTOTAL
        slices = {
            start: values[start : start + _SLICE_VALUES]
            for start in range(0, len(values), _SLICE_VALUES)
        }
        yield _build_slice_batch(
            {(start, subtotal_id): part for start, part in slices.items() if part.any()}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, data in zip(batch["slice"].to_pylist(), batch["data"]):
                sums[start, 0] = np.frombuffer(data.as_buffer(), dtype) + sums.get(
                    (start, 0), 0
                )
        yield _build_slice_batch(sums)

    subtotals = (
        map_batches(rows, compute_slices, schema)
        .repartition("slice", "subtotal")
        .mapInArrow(sum_slices, schema)
    )
    total = np.zeros(np.prod(shape), dtype)
    for start, _, data in (
        subtotals.repartition("slice").mapInArrow(sum_slices, schema).collect()
    ):
        total[start : start + _SLICE_VALUES] = np.frombuffer(data, dtype)
    return total.reshape(shape)


def column_ddl(rows: DataFrame, name: str) -> str:
    """Return a column's DDL definition, for passing a column of any type through a Python transform."""
    return f"{name} {rows.schema[name].dataType.simpleString()}"


def _with_row_hash(rows: DataFrame, hash_expr: Column) -> DataFrame:
    """Add ``hash_expr`` as ``_draw``, rehashing each additional block of ``rows_per_task`` identical rows."""
    block_size = rows_per_task(rows.sparkSession)
    hashed = rows.withColumn("_draw", hash_expr)
    hot_hashes = store(
        hashed.groupBy("_draw").count().filter(f"count > {block_size}"), "crowded"
    )
    candidates, unmatched = split_by_membership(hashed, hot_hashes, "_draw")
    expanded = expand_repeats(
        candidates.groupBy(*hashed.columns).agg(F.count("*").alias("repeats")), "_draw"
    )
    salted_hash = F.expr(
        f"IF(repeat > {block_size}, xxhash64(_draw, (repeat - 1) DIV {block_size}), _draw)"
    )
    return unmatched.unionByName(
        expanded.withColumn("_draw", salted_hash).drop("repeat")
    )


def _release_memory() -> None:
    """Release freed memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # The system pool trims the C heap, where NumPy arrays and the tokenizer were allocated.
    pa.system_memory_pool().release_unused()


def _build_slice_batch(slices: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slice": pa.array([start for start, _ in slices], pa.int32()),
            "subtotal": pa.array(
                [subtotal_id for _, subtotal_id in slices], pa.int32()
            ),
            "data": pa.array(
                [values.tobytes() for values in slices.values()], pa.binary()
            ),
        }
    )
