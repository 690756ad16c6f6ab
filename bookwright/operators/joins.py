"""Shared join and union helpers with broadcast size checks and null handling."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.operators.sizing import is_broadcastable


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join a lookup table, using a broadcast join if it ``is_broadcastable`` and a shuffle join otherwise.

    In a shuffle join, all rows whose first key is null would land in one partition. They never match, so
    they are partitioned by the string column ``spread_by`` instead to avoid skew. Adaptive query
    execution (AQE) handles skewed non-null keys.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    if spread_by is None:
        return df.join(lookup_df, list(keys), "left")
    first_key, *other_keys = keys
    conditions = [
        f"coalesce({first_key}, {spread_by}) = _other_{first_key}",
        f"{first_key} IS NOT NULL",
    ]
    return _join(
        df,
        lookup_df,
        keys,
        conditions + [f"{key} = _other_{key}" for key in other_keys],
        "left",
    )


def look_up_where(
    df: DataFrame, condition: Column, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table needed only by rows matching ``condition``. Other rows bypass any shuffle.

    ``condition`` must never be null. ``df`` may be scanned twice, so it should be materialized or cheap to compute.
    """
    if is_broadcastable(lookup_df):
        return look_up(df, lookup_df, keys)
    return union_all(
        [
            df.filter(condition).join(lookup_df, list(keys), "left"),
            df.filter(~condition),
        ]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    return _join(left, right, keys, [f"{key} <=> _other_{key}" for key in keys], how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_cols: Sequence[str],
    how: str = "inner",
    details: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join that splits each key in ``hot_keys`` across ``pieces`` salt values.

    Rows of ``left`` are salted by a hash of ``salt_cols``, which is deterministic across task retries,
    and matching rows of ``right`` are replicated for every salt value. ``details`` is then left-joined
    on the same keys and salt, which avoids reshuffling either side.
    """

    def replicate_per_salt(df: DataFrame) -> DataFrame:
        salt_expr = "explode(sequence(0, coalesce(pieces, 1) - 1)) AS _piece"
        return look_up(df, hot_keys, keys).selectExpr(*df.columns, salt_expr)

    salted = look_up(left, hot_keys, keys).selectExpr(
        *left.columns,
        f"pmod(hash({', '.join(salt_cols)}), coalesce(pieces, 1)) AS _piece",
    )
    joined = salted.join(replicate_per_salt(right), [*keys, "_piece"], how)
    if details is not None:
        joined = joined.join(replicate_per_salt(details), [*keys, "_piece"], "left")
    return joined.drop("_piece")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    conditions: list[str],
    how: str,
) -> DataFrame:
    right_cols = [f"_other_{name}" if name in keys else name for name in right.columns]
    return left.join(
        right.toDF(*right_cols), F.expr(" AND ".join(conditions)), how
    ).drop(*(f"_other_{key}" for key in keys))
