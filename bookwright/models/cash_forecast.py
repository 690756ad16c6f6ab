"""Forecast each company's cash receipts from customers.

A single company's history is too short and noisy to estimate seasonality, so trend and seasonality
are pooled across all companies into a monthly index. Each company's forecast scales that index by
its median ratio of receipts to the index, which is robust to outliers.
"""

import math
from datetime import date
from itertools import groupby
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.dates import truncate_to_month, shift_months
from bookwright.functions.keys import COMPANY
from bookwright.functions.money import converted, to_money, total
from bookwright.operators.periods import MONTH, Calendar, fill_months
from bookwright.operators.staging import StagedTables


def monthly_receipts(staged: StagedTables) -> DataFrame:
    """Sum converted payments and sales receipts by company and month, with statistics for the market index."""
    return (
        staged.documents("payment", "sales_receipt")
        .filter("transaction_date IS NOT NULL")
        .withColumn("worth", converted("total_amount"))
        .groupBy(COMPANY, truncate_to_month("transaction_date").alias(MONTH))
        .agg(
            total("worth").alias("amount"),
            F.expr("count_if(worth > 0) AS receipts"),
            F.expr("sum(ln(worth)) AS log_sum"),
        )
    )


def forecast_receipts(monthly: DataFrame, start: date, horizon: int) -> DataFrame:
    """Forecast up to twelve months from the month of ``start``, using all earlier ``monthly_receipts``.

    Each row also includes the actual amount and the trailing twelve-month average as a baseline.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("A forecast covers 1 to 12 months")
    start = start.replace(day=1)
    history = monthly.filter(F.col(MONTH) < start).withColumn("traded", F.lit(1))
    calendar = Calendar(Calendar.spanning(history).first, shift_months(start, -1))
    index = _market_index(history, start)
    in_trailing_year = f"{MONTH} >= DATE '{shift_months(start, -12)}'"
    levels = (
        fill_months(
            history,
            [COMPANY],
            calendar,
            {"amount_to_date": "amount", "months_traded": "traded"},
        )
        .withColumn(
            "multiple",
            F.try_divide(
                "amount", F.try_element_at(_month_map_literal(index), F.col(MONTH))
            ),
        )
        .groupBy(COMPANY)
        .agg(
            (total("amount", where=in_trailing_year).cast("double") / 12).alias(
                "baseline_amount"
            ),
            F.expr(
                "greatest(median(multiple) FILTER (WHERE months_traded > 0), 0D) AS level"
            ),
        )
    )
    return (
        levels.select(
            "*",
            F.explode(
                _month_map_literal(_extrapolate_index(index, start, horizon))
            ).alias(MONTH, "index"),
        )
        .join(monthly, [COMPANY, MONTH], "left")
        .withColumn("actual_amount", to_money("coalesce(amount, 0)"))
        .selectExpr(
            COMPANY,
            MONTH,
            "actual_amount",
            "baseline_amount",
            "round(level * index, 4) AS forecast_amount",
        )
    )


def _market_index(monthly: DataFrame, start: date) -> dict[date, float]:
    """Compute each historical month's index: its receipt count times the geometric mean receipt amount of its year.

    Receipt amounts capture price drift, but averaging them per month would only add noise.
    """
    pooled = (
        monthly.filter("receipts > 0")
        .groupBy(MONTH)
        .agg(F.sum("receipts"), F.sum("log_sum"))
    )
    index = {}
    for _, year_rows in groupby(
        sorted(pooled.collect()),
        key=lambda row: (_months_between(row[MONTH], start) - 1) // 12,
    ):
        months, counts, log_sums = zip(*year_rows, strict=True)
        geometric_mean = math.exp(sum(log_sums) / sum(counts))
        index |= {
            month: count * geometric_mean
            for month, count in zip(months, counts, strict=True)
        }
    return index


def _extrapolate_index(
    index: dict[date, float], start: date, horizon: int
) -> dict[date, float]:
    """Project the index from the same calendar month in earlier years, adjusted for year-over-year growth.

    Years are weighted by inverse age. A calendar month with no history falls back to the overall mean.
    """
    by_age = {_months_between(month, start): value for month, value in index.items()}
    yoy_pairs = [
        (value, by_age[age + 12]) for age, value in by_age.items() if age + 12 in by_age
    ]
    growth = (
        sum(current for current, _ in yoy_pairs)
        / sum(previous for _, previous in yoy_pairs)
        if yoy_pairs
        else 1.0
    )

    def forecast_month(offset: int) -> float:
        same_month = {
            (age + offset) // 12: value
            for age, value in sorted(by_age.items())
            if (age + offset) % 12 == 0
        }
        if not same_month:
            return fmean(index.values() or [0.0])
        # Compound growth only over years with receipts, so a very old outlier date cannot inflate the forecast.
        growth_adjusted = [
            value * growth**years for years, value in enumerate(same_month.values(), 1)
        ]
        return fmean(growth_adjusted, [1 / years for years in same_month])

    return {
        shift_months(start, offset): forecast_month(offset) for offset in range(horizon)
    }


def _months_between(start: date, end: date) -> int:
    return 12 * (end.year - start.year) + end.month - start.month


def _month_map_literal(values: dict[date, float]) -> Column:
    entries = ", ".join(
        f"DATE '{month}', {value!r}D" for month, value in values.items()
    )
    return F.expr(f"CAST(map({entries}) AS MAP<DATE, DOUBLE>)")
