"""Table reconciliation. Both inputs are unioned and aggregated once, so null keys match and no join is needed."""

from collections.abc import Callable, Collection, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.money import to_money

# The smallest difference between two amounts that is reported as a mismatch.
TOLERANCE = Decimal("0.01")

# Repartitions the unioned DataFrame by a subset of its grouping columns.
Partitioner = Callable[[DataFrame], DataFrame]


def diff_rows(
    prod: DataFrame,
    dev: DataFrame,
    ignore: Collection[str] = (),
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Return the distinct rows present in only one of two builds, with ``source`` identifying the build."""
    columns = [name for name in prod.columns if name not in ignore]
    union_df = prod.selectExpr(*columns, "true AS in_prod").unionByName(
        dev.selectExpr(*columns, "false AS in_prod")
    )
    if partitioner:
        union_df = partitioner(union_df)
    return (
        union_df.groupBy(*columns)
        .agg(
            F.expr("every(in_prod) AS prod_only"),
            F.expr("NOT any(in_prod) AS dev_only"),
        )
        .filter("prod_only OR dev_only")
        .selectExpr(*columns, "IF(prod_only, 'from prod', 'from dev') AS source")
    )


def compare_totals(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    sides: tuple[str, str] = ("prod", "dev"),
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Compare the row counts and sums of two tables for every key present in either.

    ``measures`` maps an output name to the column to sum. The result has ``<side>_rows`` and
    ``<side>_<name>``, all null for a side that lacks the key, and ``differs``, which is true if the key
    is missing from one side or any pair of sums differs by at least ``TOLERANCE``.
    """
    measure_exprs = [f"{column} AS {name}" for name, column in measures.items()]
    left, right = sides
    union_df = left_df.selectExpr(
        *keys, *measure_exprs, f"'{left}' AS _side"
    ).unionByName(right_df.selectExpr(*keys, *measure_exprs, f"'{right}' AS _side"))
    if partitioner:
        union_df = partitioner(union_df)
    counts = [
        F.expr(f"sum(1) FILTER (WHERE _side = '{side}') AS {side}_rows")
        for side in sides
    ]
    sums = [
        to_money(f"sum(coalesce({name}, 0)) FILTER (WHERE _side = '{side}')").alias(
            f"{side}_{name}"
        )
        for name in measures
        for side in sides
    ]
    diff_conditions = [f"{side}_rows IS NULL" for side in sides]
    diff_conditions += [
        f"abs({left}_{name} - {right}_{name}) >= {TOLERANCE}" for name in measures
    ]
    return (
        union_df.groupBy(*keys)
        .agg(*counts, *sums)
        .selectExpr("*", f"{' OR '.join(diff_conditions)} AS differs")
    )


def reconcile_amounts(
    prod: DataFrame, dev: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Return both builds' sums for keys that have mismatched sums or are missing from one build."""
    return (
        compare_totals(prod, dev, keys, measures)
        .filter("differs")
        .drop("prod_rows", "dev_rows", "differs")
    )


def exclude_account_types(df: DataFrame, excluded_types: Collection[str]) -> DataFrame:
    """Filter out the given account types, if any. The filter also drops null types, as they could be excluded ones."""
    return (
        df.filter(~F.col("account_type").isin(*excluded_types))
        if excluded_types
        else df
    )
