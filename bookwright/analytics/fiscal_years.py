"""Fiscal year-end close of profit into retained earnings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import ACCOUNT_KEY, COMPANY
from bookwright.functions.money import to_money, total
from bookwright.operators.joins import look_up
from bookwright.operators.periods import (
    CONVERTED,
    MONTH,
    UNCONVERTED,
    PROFIT_SIGN,
    Calendar,
    fill_months,
)

_MEASURES = {"": UNCONVERTED, "converted_": CONVERTED}


def close_fiscal_years(
    activity: DataFrame,
    chart_of_accounts: DataFrame,
    calendar: Calendar,
    start_month: int,
) -> DataFrame:
    """Return each company's cumulative profit by month, split into current and prior fiscal year earnings.

    Retained earnings are prior years' profit plus amounts posted directly to retained earnings accounts.
    """
    if not 1 <= start_month <= 12:
        raise ValueError("A fiscal year starts in one of the months 1 to 12")
    is_retained_earnings = (
        "account_class = 'Equity' AND account_sub_type = 'RetainedEarnings'"
    )
    fiscal_year_window = (
        f"OVER (PARTITION BY {COMPANY}, fiscal_year_start ORDER BY {MONTH})"
    )
    change_aggs, cumulative_cols, output_exprs = [], {}, {}
    for prefix, measure in _MEASURES.items():
        change_aggs.append(
            total(f"{PROFIT_SIGN} * {measure.change}").alias(f"{prefix}profit")
        )
        change_aggs.append(
            total(measure.change, is_retained_earnings).alias(f"{prefix}booked")
        )
        cumulative_cols |= {
            f"{prefix}{name}_to_date": f"{prefix}{name}"
            for name in ("profit", "booked")
        }
        ytd_profit = f"sum({prefix}profit) {fiscal_year_window}"
        output_exprs |= {
            f"{prefix}net_income": f"{prefix}profit",
            f"{prefix}current_year_earnings": ytd_profit,
            f"{prefix}prior_years_earnings": f"{prefix}profit_to_date - {ytd_profit}",
            f"{prefix}retained_earnings": f"{prefix}profit_to_date - {ytd_profit} + {prefix}booked_to_date",
        }
    by_month = look_up(
        activity,
        chart_of_accounts.select(*ACCOUNT_KEY, "account_sub_type"),
        ACCOUNT_KEY,
    ).groupBy(COMPANY, MONTH)
    return (
        fill_months(by_month.agg(*change_aggs), [COMPANY], calendar, cumulative_cols)
        .withColumn(
            "fiscal_year_start",
            F.expr(f"add_months({MONTH}, -pmod(month({MONTH}) - {start_month}, 12))"),
        )
        .select(
            COMPANY,
            MONTH,
            "fiscal_year_start",
            *(to_money(expr).alias(name) for name, expr in output_exprs.items()),
        )
    )
