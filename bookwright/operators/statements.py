"""Financial statements. Each is a projection of the monthly balances, so none needs a shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright import schemas
from bookwright.functions.keys import COMPANY, surrogate_key
from bookwright.functions.money import total
from bookwright.operators.periods import (
    CONVERTED,
    MONTH,
    NET_INCOME_ACCOUNT,
    UNCONVERTED,
    Calendar,
)
from bookwright.operators.report_rules import apply_rules

CASH = "Cash or Cash Equivalents"
# Account types for each cash flow type, in statement order.
CASH_FLOW_TYPES = {
    CASH: ("Bank",),
    "Operating": (
        "Accounts Receivable",
        "Credit Card",
        "Other Current Asset",
        "Accounts Payable",
        "Other Current Liability",
    ),
    "Investing": ("Fixed Asset", "Other Asset"),
    "Financing": ("Long Term Liability",),
}
# Sort order of each account class within its statement.
CLASS_ORDINALS = {"Asset": 1, "Liability": 2, "Equity": 3, "Revenue": 1, "Expense": 2}


def ledger_by_period(balances: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Add the statement sort order to monthly balances. If given, ``rules`` fully replace the default order."""
    if rules is None:
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {ordinal}" for name, ordinal in CLASS_ORDINALS.items()
        )
        with_ordinals = balances.selectExpr(
            "*", f"CASE account_class {when_clauses} END AS account_ordinal"
        )
    else:
        with_ordinals = apply_rules(balances, rules, {"account_ordinal": "ordinal"})
    return with_ordinals.to(schemas.LEDGER_BY_PERIOD)


def profit_and_loss(period_balances: DataFrame) -> DataFrame:
    """Return the monthly net change of every income statement account, from ``ledger_by_period`` output."""
    return _select_statement_rows(
        period_balances, "income_statement", UNCONVERTED.change, CONVERTED.change
    )


def balance_sheet(period_balances: DataFrame) -> DataFrame:
    """Return the month-end balance of every asset, liability and equity account, from ``ledger_by_period`` output."""
    return _select_statement_rows(
        period_balances, "balance_sheet", UNCONVERTED.ending, CONVERTED.ending
    )


def standard_cash_flow_type() -> Column:
    """Return a balance sheet account's first matching cash flow type. Net income is operating, other equity financing."""
    conditions = {
        flow_type: F.col("account_type").isin(*account_types)
        for flow_type, account_types in CASH_FLOW_TYPES.items()
    }
    conditions["Operating"] |= (
        F.col("account_name") == NET_INCOME_ACCOUNT["account_name"]
    )
    conditions["Financing"] |= F.col("account_class") == "Equity"
    return F.coalesce(
        *(F.when(condition, flow_type) for flow_type, condition in conditions.items())
    )


def cash_flow_statement(
    balances: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Return the monthly change of every balance sheet line by cash flow type. Signs are not flipped for assets."""
    df = balances.filter("financial_statement_helper = 'balance_sheet'")
    if rules is None:
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {ordinal}"
            for ordinal, name in enumerate(CASH_FLOW_TYPES, 1)
        )
        df = df.withColumn("cash_flow_type", standard_cash_flow_type())
        df = df.selectExpr(
            "*", f"CASE cash_flow_type {when_clauses} END AS cash_flow_ordinal"
        )
    else:
        df = apply_rules(
            df,
            rules,
            {"cash_flow_type": "cash_flow_type", "cash_flow_ordinal": "ordinal"},
        )

    amount_exprs = []
    for prefix, measure in (("cash", UNCONVERTED), ("cash_converted", CONVERTED)):
        net_change_sql = f"IF(period_index = 1, {measure.ending}, {measure.change})"
        amount_exprs += [
            f"{measure.ending} AS {prefix}_ending_period",
            f"{measure.ending} - {net_change_sql} AS {prefix}_beginning_period",
            f"{net_change_sql} AS {prefix}_net_period",
        ]
    return (
        df.withColumn(
            "account_unique_id", surrogate_key("account_id", COMPANY, MONTH, "class_id")
        )
        .selectExpr("*", f"{MONTH} AS cash_flow_period", *amount_exprs)
        .to(schemas.CASH_FLOW)
    )


def balance_sheet_totals(
    balances: DataFrame, calendar: Calendar, as_of: date
) -> DataFrame:
    """Sum assets, liabilities and equity across all companies for the last month starting on or before ``as_of``."""
    month = min(as_of.replace(day=1), calendar.last or date.max)
    return (
        balances.filter(F.col(MONTH) == month)
        .filter("account_class IN ('Asset', 'Liability', 'Equity')")
        .groupBy(F.lower("account_class").alias("balance_sheet_type"))
        .agg(
            total(UNCONVERTED.ending).alias("balance"),
            total(CONVERTED.ending).alias("converted_balance"),
        )
    )


def income_statement_totals(balances: DataFrame, start: date, end: date) -> DataFrame:
    """Sum revenue and expenses per company for months starting between ``start`` and ``end``, inclusive."""
    return (
        balances.filter(F.col(MONTH).between(start, end))
        .filter("account_class IN ('Revenue', 'Expense')")
        .groupBy(COMPANY, F.lower("account_class").alias("income_statement_type"))
        .agg(
            total(UNCONVERTED.change).alias("ending_balance"),
            total(CONVERTED.change).alias("ending_converted_balance"),
        )
    )


def _select_statement_rows(
    period_balances: DataFrame,
    statement: str,
    amount_col: str,
    converted_amount_col: str,
) -> DataFrame:
    return (
        period_balances.filter(f"financial_statement_helper = '{statement}'")
        .selectExpr(
            "*",
            f"{MONTH} AS calendar_date",
            f"{amount_col} AS amount",
            f"{converted_amount_col} AS converted_amount",
        )
        .to(schemas.STATEMENT)
    )
