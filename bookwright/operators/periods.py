"""Gap-filled monthly balances and retained earnings.

Legs are pre-aggregated by month, so every window in this module processes one row per series
and month, regardless of how many legs the series has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright import schemas
from bookwright.functions.dates import truncate_to_month
from bookwright.functions.keys import ACCOUNT_KEY, COMPANY, SERIES_KEY
from bookwright.functions.money import total
from bookwright.functions.types import INT, get_column_types, schema
from bookwright.operators.joins import look_up
from bookwright.operators.ledger import sign_legs
from bookwright.operators.sizing import task_count

MONTH = "period_first_day"
PROFIT_SIGN = "CASE account_class WHEN 'Revenue' THEN 1 WHEN 'Expense' THEN -1 END"

# Synthetic account that reports cumulative profit on the balance sheet. It is not in any chart of accounts.
NET_INCOME_ACCOUNT = {
    "account_id": "9999",
    "account_number": "9999-00",
    "account_name": "Net Income Adjustment",
    "is_sub_account": False,
    "account_type": "Equity",
    "account_sub_type": "RetainedEarnings",
    "account_class": "Equity",
    "financial_statement_helper": "balance_sheet",
}

_BALANCES_SCHEMA = schema(**get_column_types(schemas.BALANCES), period_index=INT)


@dataclass(frozen=True)
class Measure:
    """Column names for one measure's net change, beginning balance and ending balance."""

    change: str
    beginning: str
    ending: str


UNCONVERTED = Measure(
    "period_net_change", "period_beginning_balance", "period_ending_balance"
)
CONVERTED = Measure(
    "period_net_converted_change",
    "period_beginning_converted_balance",
    "period_ending_converted_balance",
)
MEASURES = (UNCONVERTED, CONVERTED)


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of months, identified by their first days. Both bounds are None if the range is empty."""

    first: date | None
    last: date | None

    @classmethod
    def spanning(cls, monthly_df: DataFrame) -> Calendar:
        """Build a calendar from the earliest to the latest month in ``monthly_df``, across all companies."""
        return cls(*monthly_df.selectExpr(f"min({MONTH})", f"max({MONTH})").first())


def monthly_activity(legs: DataFrame, chart: DataFrame) -> DataFrame:
    """Aggregate the leg count, amount and signed net change by account, class, month and side.

    Undated legs are grouped under a null month. Legs are aggregated before the join to the chart of accounts.
    """
    totals = legs.groupBy(
        *SERIES_KEY,
        truncate_to_month("transaction_date").alias(MONTH),
        "transaction_type",
    ).agg(
        F.expr("count(*) AS legs"),
        *(total(column).alias(column) for column in ("amount", "converted_amount")),
    )
    return sign_legs(totals, chart, spread_by=None).selectExpr(
        *SERIES_KEY,
        MONTH,
        "transaction_type",
        "account_class",
        "legs",
        "amount",
        f"adjusted_amount AS {UNCONVERTED.change}",
        f"adjusted_converted_amount AS {CONVERTED.change}",
    )


def activity_summary(activity: DataFrame) -> DataFrame:
    """Pivot ``monthly_activity`` into debit and credit columns, with one row per account, class and month."""
    return activity.groupBy(COMPANY, "account_id", "class_id", MONTH).agg(
        F.expr("sum(legs) AS legs"),
        *(
            total("amount", f"transaction_type = '{side}'").alias(f"{side}_amount")
            for side in ("debit", "credit")
        ),
        *(total(m.change).alias(m.change) for m in MEASURES),
    )


def fill_months(
    monthly_df: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    balances: dict[str, str],
) -> DataFrame:
    """Gap-fill each group to one row per calendar month, with net changes and running balances.

    ``monthly_df`` should have only a few rows per group and month, all within the calendar. A row with a null
    month only ensures that its group appears in the output. ``balances`` maps each new cumulative column to its
    source change column, which is 0 in filled months. ``period_index`` is the 1-based month index.

    Each row is exploded over the inactive months that follow it, which avoids joining a date spine.
    """
    first, last = (
        f"DATE '{month}'" if month else "CAST(NULL AS DATE)"
        for month in (calendar.first, calendar.last)
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY position NULLS FIRST"
    return (
        # Set the partition count explicitly, or AQE would coalesce partitions based on their pre-explode size.
        monthly_df.repartition(task_count(monthly_df), *keys)
        .groupBy(
            *keys, F.expr(f"int(months_between({MONTH}, {first})) + 1 AS position")
        )
        .agg(
            *(
                F.expr(f"sum(IF({MONTH} IS NULL, 0, {change})) AS {change}")
                for change in balances.values()
            )
        )
        .selectExpr(
            "*",
            f"IF(row_number() OVER ({window}) = 1, 1, position) AS start",
            f"coalesce(lead(position) OVER ({window}) - 1, int(months_between({last}, {first})) + 1) AS stop",
            *(
                f"sum({change}) OVER ({window} ROWS UNBOUNDED PRECEDING) {name}"
                for name, change in balances.items()
            ),
        )
        .filter("start <= stop")
        .selectExpr("*", "explode(sequence(start, stop)) AS period_index")
        .selectExpr(
            *keys,
            "period_index",
            f"add_months({first}, period_index - 1) AS {MONTH}",
            *(
                f"IF(period_index = position, {change}, 0) AS {change}"
                for change in balances.values()
            ),
            *(
                f"IF(period_index >= position, {name}, 0) AS {name}"
                for name in balances
            ),
        )
    )


def account_balances(
    activity: DataFrame, chart: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the beginning balance, net change and ending balance for each account, class and month.

    Only balance sheet accounts carry balances; all other accounts get 0. Legs without an account
    produce an all-zero series.
    """
    is_balance_sheet = "financial_statement_helper = 'balance_sheet'"
    amount_cols = {
        **{
            m.change: F.expr(f"IF(account_id IS NULL, 0, {m.change})") for m in MEASURES
        },
        **{
            m.ending: F.expr(f"IF({is_balance_sheet}, {m.ending}, 0)") for m in MEASURES
        },
        **{
            m.beginning: F.expr(f"IF({is_balance_sheet}, {m.ending} - {m.change}, 0)")
            for m in MEASURES
        },
    }
    dense_df = fill_months(
        activity, SERIES_KEY, calendar, {m.ending: m.change for m in MEASURES}
    )
    return _to_balances_schema(
        look_up(dense_df, chart, ACCOUNT_KEY).withColumns(amount_cols)
    )


def retained_earnings(
    activity: DataFrame, calendar: Calendar, corrected: bool
) -> DataFrame:
    """Compute each company's cumulative net income (revenue less expenses) by month, with no year-end close."""
    net_income_aggs = (
        total(f"{PROFIT_SIGN} * {m.change}").alias(m.change) for m in MEASURES
    )
    net_income = activity.groupBy(COMPANY, MONTH).agg(*net_income_aggs)
    dense_df = fill_months(
        net_income, [COMPANY], calendar, {m.ending: m.change for m in MEASURES}
    )
    if corrected:
        dense_df = dense_df.selectExpr(
            "*", *(f"{m.ending} - {m.change} AS {m.beginning}" for m in MEASURES)
        )
    else:
        dense_df = _carry_over_across_companies(dense_df)
    return _to_balances_schema(
        dense_df.withColumns(
            {name: F.lit(value) for name, value in NET_INCOME_ACCOUNT.items()}
        )
    )


def _carry_over_across_companies(earnings: DataFrame) -> DataFrame:
    """Compute uncorrected balances, where each company starts from the final total of those that sort before it.

    Both beginning balances equal the previous row's unconverted ending balance. Every company has a row in
    every month, so the carry-over window is partitioned by month and sees one row per company.
    """
    prior_window = f"PARTITION BY {MONTH} ORDER BY {COMPANY} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    final_total_exprs = (
        f"sum({m.change}) OVER (PARTITION BY {COMPANY}) AS final_{m.ending}"
        for m in MEASURES
    )
    carry_over_exprs = (
        f"sum(final_{m.ending}) OVER ({prior_window}) AS carried_{m.ending}"
        for m in MEASURES
    )
    is_first_row = f"period_index = 1 AND carried_{UNCONVERTED.ending} IS NULL"
    beginning_balance = F.expr(
        f"IF({is_first_row}, NULL, {UNCONVERTED.ending} - {UNCONVERTED.change})"
    )
    return (
        earnings.selectExpr("*", *final_total_exprs)
        .selectExpr("*", *carry_over_exprs)
        .withColumns(
            {
                m.ending: F.expr(f"{m.ending} + coalesce(carried_{m.ending}, 0)")
                for m in MEASURES
            }
        )
        .withColumns({m.beginning: beginning_balance for m in MEASURES})
    )


def _to_balances_schema(df: DataFrame) -> DataFrame:
    date_exprs = (
        f"trunc({MONTH}, 'year') AS date_year",
        f"last_day({MONTH}) AS period_last_day",
    )
    return df.selectExpr("*", *date_exprs).to(_BALANCES_SCHEMA)
