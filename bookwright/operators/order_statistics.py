"""Exact ranks and medians for groups of any size. As with ``running_totals``, the input is scanned more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.operators.joins import join_null_safe
from bookwright.operators.running import running_totals


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``size`` and ``median`` of each group's non-null values, using the lower median for even sizes."""
    value_counts = _value_counts(df, keys, value_col)
    group_sizes = value_counts.groupBy(*keys).agg(F.expr("sum(tied) AS size"))
    return (
        join_null_safe(
            running_totals(value_counts, keys, [value_col], {"through": "tied"}),
            group_sizes,
            keys,
        )
        .filter("(size + 1) DIV 2 BETWEEN through - tied + 1 AND through")
        .selectExpr(*keys, "size", f"{value_col} AS median")
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's descending rank within its group. Ties share a rank, and null values get a null rank."""
    running_counts = running_totals(
        _value_counts(df, keys, value_col),
        keys,
        [F.desc(value_col)],
        {"through": "tied"},
    )
    ranks = running_counts.selectExpr(
        *keys, value_col, f"int(through - tied + 1) AS {rank_col}"
    )
    return join_null_safe(df, ranks, [value_col, *keys], "left")


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows per group and distinct non-null value, collapsing ties into a single row."""
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.expr("count(*) AS tied"))
    )
