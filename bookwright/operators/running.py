"""Running totals that stay parallel on skewed data.

A window function sends each group to a single task, and adaptive query execution cannot split it. This module
counts the groups first and range-partitions those too large for one task into slices along their sort
order. Running totals are computed per slice, then offset by the totals of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwright.operators.joins import join_null_safe, union_all
from bookwright.operators.sizing import (
    is_broadcastable,
    rows_per_task,
    shuffle_partitions,
    task_count_for_rows,
)
from bookwright.sources.scratch import materialize

SLICE_COLUMN = "_slice"
# Slices are hash-partitioned across tasks. Keeping them below the target task size limits skew from collisions.
_SLICES_PER_SHARE = 4


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows from non-skewed and skewed groups. The latter is None if no group is skewed.

    A group is skewed if it exceeds both ``rows_per_task`` and half of an average task's row count. Skewed
    rows get a ``SLICE_COLUMN`` value that increases with ``order_by`` within each group.
    ``df`` is scanned more than once, so it should be materialized or cheap to compute.
    """
    spark = df.sparkSession
    group_sizes = df.groupBy(*keys).count()
    total_rows, max_group_size = group_sizes.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    threshold = _skew_threshold(spark, total_rows)
    if max_group_size <= threshold:
        return df, None

    # At most two groups per shuffle partition can exceed the threshold, which bounds the broadcast size.
    skewed_groups = materialize(
        group_sizes.filter(F.col("count") > threshold), "crowded-groups"
    )
    num_slices = (
        _SLICES_PER_SHARE
        * skewed_groups.selectExpr("sum(count)").first()[0]
        // threshold
    )
    skewed_groups = F.broadcast(skewed_groups.drop("count"))
    # The row ID is a tiebreaker, so long runs of equal sort keys can be split. Sorting by row hash first keeps IDs
    # deterministic across task retries, and materializing stops a recomputation from changing the range boundaries.
    sliced_df = (
        join_null_safe(df, skewed_groups, keys, "semi")
        .sortWithinPartitions(F.xxhash64(*df.columns))
        .withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(num_slices, *keys, *order_by, "_row")
        .withColumn(SLICE_COLUMN, F.spark_partition_id())
        .drop("_row")
    )
    return join_null_safe(df, skewed_groups, keys, "anti"), materialize(
        sliced_df, "slices"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add cumulative sums, including the current row, within each group of ``keys``.

    ``totals`` maps each new column to the SQL expression to sum; ``"1"`` produces a row number.
    Null keys form a group, ties accumulate row by row, and a total is null until its first non-null value.
    ``df`` is scanned more than once, so it should be materialized or cheap to compute.
    """
    non_skewed_df, sliced_df = split_skewed_groups(df, keys, order_by)
    if sliced_df is None:
        return _single_pass_running_totals(non_skewed_df, keys, order_by, totals)

    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per group and slice, so only a few per shuffle partition regardless of the input size.
    offsets = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .select(
            *keys,
            SLICE_COLUMN,
            *(
                F.sum(name).over(prior_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
    )
    union_df = union_all(
        [
            join_null_safe(sliced_df, F.broadcast(offsets), [*keys, SLICE_COLUMN]),
            non_skewed_df,
        ]
    )
    return _single_pass_running_totals(
        union_df, [*keys, SLICE_COLUMN], order_by, totals
    ).selectExpr(
        *df.columns,
        *(
            f"coalesce({name} + _before_{name}, {name}, _before_{name}) AS {name}"
            for name in totals
        ),
    )


def running_totals_by_period(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    partition_key: str,
    time_expr: str,
    repartition: Callable[
        [DataFrame, int, str], DataFrame
    ] = lambda df, num_partitions, key: df.repartition(num_partitions, key),
) -> DataFrame:
    """Compute ``running_totals`` of columns when rows sharing a ``partition_key`` and time are similar across groups.

    ``partition_key`` is one of ``keys``, and ``time_expr`` is a coarse SQL expression that increases with
    ``order_by``, nulls last. The rows for each ``partition_key`` value are bucketed into periods, each colocated
    in one task so that similar rows compress well in the shuffle. A group starts each period from the total of
    its preceding periods. Falls back to partitioning by group if the period table is too large to broadcast or
    a group is skewed within a period. Pass a custom ``repartition`` to shuffle rows in a more compact form.
    """
    spark = df.sparkSession
    target_rows = rows_per_task(spark)
    df_with_time = df.withColumn("_time", F.expr(time_expr))
    prior_row_count = f"sum(count) OVER (PARTITION BY {partition_key} ORDER BY _time NULLS LAST) - count"
    periods = materialize(
        df_with_time.groupBy(partition_key, "_time")
        .count()
        .selectExpr(
            partition_key,
            "_time",
            f"({prior_row_count}) * {_SLICES_PER_SHARE} DIV {target_rows} AS _period",
            # A time value with too many rows for one task gets its own period, with its groups salted across tasks.
            f"count DIV {2 * target_rows} + 1 AS _ways",
        )
        .withColumn("_period", F.expr("2 * _period + int(_ways > 1)")),
        "periods",
    )
    if not is_broadcastable(periods):
        return running_totals(df, keys, order_by, totals)

    bucket = F.expr(
        f"hash({partition_key}, _period, pmod(hash({', '.join(keys)}), _ways))"
    )
    bucketed_df = join_null_safe(
        df_with_time, F.broadcast(periods), [partition_key, "_time"]
    ).withColumn("_lot", bucket)
    period_keys = [*keys, "_period", "_lot"]
    sums = (F.sum(column).alias(column) for column in totals.values())
    period_totals = materialize(
        bucketed_df.groupBy(*period_keys).agg(F.expr("count(*) AS count"), *sums),
        "period-totals",
    )
    total_rows, max_group_size = period_totals.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    if max_group_size > _skew_threshold(spark, total_rows):
        return running_totals(df, keys, order_by, totals)

    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sums = (
        F.sum(column).over(prior_window).cast(df.schema[column].dataType).alias(column)
        for column in totals.values()
    )
    opening_totals = period_totals.select(
        *period_keys, *prior_sums, F.expr("true AS _carried")
    )
    shuffled_df = repartition(
        union_all([bucketed_df.drop("_time", "_ways"), opening_totals]),
        task_count_for_rows(spark, total_rows),
        "_lot",
    )
    result_df = _single_pass_running_totals(
        shuffled_df, period_keys, [F.asc_nulls_last("_carried"), *order_by], totals
    )
    return result_df.filter("_carried IS NULL").select(*df.columns, *totals)


def _skew_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a group is considered skewed."""
    return max(rows_per_task(spark), total_rows // (2 * shuffle_partitions(spark)))


def _single_pass_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Compute ``running_totals`` in a single pass, assuming that no group is skewed."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.expr(f"sum({expr})").over(window) for name, expr in totals.items()}
    )
