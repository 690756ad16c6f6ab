"""The general ledger: legs with account details, signed amounts and running balances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookwright import schemas
from bookwright.functions.dates import truncate_to_month
from bookwright.functions.keys import (
    ACCOUNT_KEY,
    COMPANY,
    LEG_KEY,
    SERIES_KEY,
    surrogate_key,
)
from bookwright.functions.money import to_money
from bookwright.operators.joins import join_null_safe, look_up, union_all
from bookwright.operators.postings import document_type
from bookwright.operators.running import running_totals_by_period
from bookwright.operators.sizing import is_broadcastable
from bookwright.sources.buckets import BUCKET_COLUMN
from bookwright.sources.scratch import DENSE_CODEC, materialize

# Maps each running balance column to the amount column it accumulates.
RUNNING_BALANCES = {
    "running_balance": "adjusted_amount",
    "running_converted_balance": "adjusted_converted_amount",
}

# Ledger columns that cannot be derived from a row's account or its position in the series.
SIGNED_LEG_COLUMNS = [
    *(name for name in schemas.POSTING.names if name != "converted_amount"),
    *RUNNING_BALANCES.values(),
]
_ACCOUNT_DETAIL_COLUMNS = [
    name
    for name in schemas.CHART.names
    if name in schemas.LEDGER.names and name not in ACCOUNT_KEY
]

_MONTH_NUMBER = "year(transaction_date) * 12 + month(transaction_date)"
_MIN_MONTH_NUMBER = -(2**31)

# Shuffle data compresses best when frequently changing columns are adjacent, so the least variable come first.
_SHUFFLE_COLUMN_ORDER = [
    *(
        COMPANY,
        "transaction_source",
        "transaction_id",
        "customer_id",
        "vendor_id",
        "department_id",
        "class_id",
    ),
    *(
        "account_id",
        "transaction_type",
        "transaction_index",
        "_negated",
        "_conversion",
        "_signed",
    ),
    *("created_at", "updated_at", "transaction_date"),
]
# In a shuffled row, a decimal with precision up to 18 takes a third of the space of a wider one.
_COMPACT_MONEY_TYPE = "DECIMAL(18, 4)"


def sign_legs(
    legs: DataFrame, chart: DataFrame, spread_by: str | None = "transaction_id"
) -> DataFrame:
    """Join the chart of accounts and sign amounts so that they are positive on the account's normal side.

    Legs with a null side or no matching account are kept and negated.
    """
    on_normal_side = "transaction_type = account_transaction_type"
    return look_up(legs, chart, ACCOUNT_KEY, spread_by).selectExpr(
        "*",
        f"IF({on_normal_side}, amount, -amount) AS adjusted_amount",
        f"IF({on_normal_side}, converted_amount, -converted_amount) AS adjusted_converted_amount",
    )


def ledger_order() -> list[Column]:
    """Return the sort order for running balances within an account and class. Null dates sort last."""
    columns = (
        "transaction_date",
        "transaction_id",
        "transaction_index",
        "transaction_source",
        "transaction_type",
    )
    return [F.asc_nulls_last(name) for name in (*columns, *RUNNING_BALANCES.values())]


def general_ledger(
    legs: DataFrame, chart: DataFrame, bucket: Column | None = None
) -> DataFrame:
    """Build the general ledger from ``legs``, which is scanned twice and should be materialized.

    Account details are joined after the sort to keep the shuffled rows narrow.

    ``bucket`` is the bucket expression of a table bucketed by company. It is the leading sort key and is kept as a
    column, so the output can be written without another sort. In that case, a chart too large to broadcast is
    joined before the sort, because a shuffle join would lose the ordering.
    """
    detail_cols = (
        _ACCOUNT_DETAIL_COLUMNS
        if bucket is not None and not is_broadcastable(chart)
        else []
    )
    signed = sign_legs(legs, chart).selectExpr(*SIGNED_LEG_COLUMNS, *detail_cols)
    return _enrich_ledger_rows(
        _with_running_balances(signed, ledger_order(), _MONTH_NUMBER, bucket), chart
    )


def ledger_without_balances(
    legs: DataFrame, chart: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the ledger without running balances, avoiding a sort. ``extra_cols`` are passed through from ``legs``."""
    return _to_ledger_schema(sign_legs(legs, chart), *extra_cols).drop(
        *RUNNING_BALANCES
    )


def replace_documents(
    ledger: DataFrame,
    documents: DataFrame,
    legs: DataFrame,
    chart: DataFrame,
    bucket: Column,
) -> tuple[DataFrame, DataFrame]:
    """Replace all legs of ``documents`` in an existing ledger, and return the unchanged and the recomputed rows.

    Each affected series is recomputed only from its earliest changed date, in ``bucket`` order as in
    ``general_ledger``. Its earlier rows, and all rows of unaffected series, are returned unchanged.
    """
    join_keys = ["transaction_id", COMPANY, "txn_type"]
    replaced_documents = documents.withColumnRenamed("txn_id", "transaction_id")
    existing_rows = ledger.withColumn("txn_type", document_type())
    new_legs = sign_legs(legs, chart).selectExpr(*SIGNED_LEG_COLUMNS)

    date_expr = "coalesce(transaction_date, DATE '9999-12-31')"
    changed_legs = (
        existing_rows.join(replaced_documents, join_keys, "semi")
        .selectExpr(*SIGNED_LEG_COLUMNS)
        .unionByName(new_legs)
    )
    restart_dates = materialize(
        changed_legs.groupBy(*SERIES_KEY).agg(F.expr(f"min({date_expr}) AS restart")),
        "restarts",
    )
    # With at most one restart date per series, a hash join uses far less memory than sorting the ledger rows.
    existing_rows = join_null_safe(
        existing_rows,
        (
            restart_dates
            if is_broadcastable(restart_dates)
            else restart_dates.hint("shuffle_hash")
        ),
        SERIES_KEY,
        "left",
    )

    opening_balances = (
        existing_rows.filter(f"{date_expr} < restart")
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("true AS is_opening"),
            *(
                to_money(f"sum({name})").alias(name)
                for name in RUNNING_BALANCES.values()
            ),
        )
    )
    # Avoid an anti join: Spark would run it before the restart filter, shuffling and sorting the whole ledger.
    flagged_rows = existing_rows.filter(f"{date_expr} >= restart").join(
        replaced_documents.selectExpr(*join_keys, "true AS is_replaced"),
        join_keys,
        "left",
    )
    affected_legs = union_all(
        [
            flagged_rows.filter("is_replaced IS NULL").selectExpr(*SIGNED_LEG_COLUMNS),
            new_legs,
        ]
    )
    if not is_broadcastable(chart):
        affected_legs = _with_account_details(affected_legs, chart)
    affected_legs = materialize(
        union_all([affected_legs, opening_balances]), "reopened", DENSE_CODEC
    )
    month_expr = f"IF(is_opening, {_MIN_MONTH_NUMBER}, {_MONTH_NUMBER})"
    recomputed_rows = _with_running_balances(
        affected_legs,
        [F.asc_nulls_last("is_opening"), *ledger_order()],
        month_expr,
        bucket,
    )
    unchanged_rows = existing_rows.filter(
        f"restart IS NULL OR {date_expr} < restart"
    ).to(schemas.LEDGER)
    return unchanged_rows, _enrich_ledger_rows(
        recomputed_rows.filter("is_opening IS NULL"), chart
    )


def _with_running_balances(
    signed: DataFrame, order_by: list[Column], month_expr: str, bucket: Column | None
) -> DataFrame:
    """Add running balances. Shuffling by company and month co-locates a document's legs, which share most values."""
    keys = SERIES_KEY
    if bucket is not None:
        signed = signed.withColumn(BUCKET_COLUMN, bucket)
        keys = [BUCKET_COLUMN, *SERIES_KEY]
    return running_totals_by_period(
        signed, keys, order_by, RUNNING_BALANCES, COMPANY, month_expr, _repartition_legs
    )


def _repartition_legs(signed: DataFrame, tasks: int, key: str) -> DataFrame:
    """Repartition signed legs, packing three wide decimals into a compact amount, a sign flag and a conversion delta.

    Amounts that cannot be packed losslessly, such as nulls, very large values and opening balances, are
    shuffled at full width.
    """
    unpack_exprs = {
        "amount": "IF(_negated, -_signed, _signed)",
        "adjusted_amount": "_signed",
        "adjusted_converted_amount": "_signed + _conversion",
    }
    is_lossless = "abs(amount) = abs(_signed) AND _conversion IS NOT NULL"
    packed = (
        signed.selectExpr(
            "*",
            "amount <> adjusted_amount AS _negated",
            f"try_cast(adjusted_amount AS {_COMPACT_MONEY_TYPE}) AS _signed",
            f"try_cast(adjusted_converted_amount - adjusted_amount AS {_COMPACT_MONEY_TYPE}) AS _conversion",
        )
        .selectExpr(
            "*", f"IF({is_lossless}, NULL, struct({', '.join(unpack_exprs)})) AS _full"
        )
        .drop(*unpack_exprs)
    )
    repartitioned = packed.select(
        *packed.drop(*_SHUFFLE_COLUMN_ORDER).columns, *_SHUFFLE_COLUMN_ORDER
    ).repartition(tasks, key)
    amounts = {
        name: to_money(f"IF(_full IS NULL, {expr}, _full.{name})")
        for name, expr in unpack_exprs.items()
    }
    return repartitioned.withColumns(amounts).select(*signed.columns)


def _enrich_ledger_rows(legs: DataFrame, chart: DataFrame) -> DataFrame:
    """Convert signed legs with running balances to ledger rows, preserving any account details or bucket column."""
    if not set(_ACCOUNT_DETAIL_COLUMNS) <= set(legs.columns):
        legs = _with_account_details(legs, chart)
    return (
        _to_ledger_schema(legs, BUCKET_COLUMN)
        if BUCKET_COLUMN in legs.columns
        else _to_ledger_schema(legs)
    )


def _with_account_details(legs: DataFrame, chart: DataFrame) -> DataFrame:
    return look_up(
        legs,
        chart.select(*ACCOUNT_KEY, *_ACCOUNT_DETAIL_COLUMNS),
        ACCOUNT_KEY,
        spread_by="transaction_id",
    )


def _to_ledger_schema(df: DataFrame, *extra_cols: str) -> DataFrame:
    derived_cols = {
        "unique_id": surrogate_key(*LEG_KEY),
        "period_first_day": truncate_to_month("transaction_date"),
        "period_last_day": F.last_day("transaction_date"),
    }
    return df.withColumns(derived_cols).to(
        StructType([*schemas.LEDGER, *(df.schema[name] for name in extra_cols)])
    )
