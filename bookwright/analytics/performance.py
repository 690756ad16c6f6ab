"""Financial performance reports built on the ledger and monthly balances, all in the home currency."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import ACCOUNT_KEY, COMPANY
from bookwright.functions.money import to_money, safe_divide, total
from bookwright.functions.types import DATE, DOUBLE, INT, LONG, MONEY, TEXT, schema
from bookwright.operators.hierarchy import roll_up
from bookwright.operators.joins import look_up
from bookwright.operators.periods import CONVERTED, MONTH
from bookwright.operators.statements import (
    CASH,
    CASH_FLOW_TYPES,
    standard_cash_flow_type,
)
from bookwright.sources.scratch import materialize

ACCOUNT_GROWTH_SCHEMA = schema(
    source_relation=TEXT,
    account_id=TEXT,
    account_class=TEXT,
    period_first_day=DATE,
    amount=MONEY,
    month_change=MONEY,
    year_growth=DOUBLE,
    trailing_year=MONEY,
    seasonal_index=DOUBLE,
    change_rank=INT,
)
ACCOUNT_TREE_SCHEMA = schema(
    source_relation=TEXT,
    account_id=TEXT,
    root_account_id=TEXT,
    depth=INT,
    tree_size=LONG,
    own_amount=MONEY,
    tree_amount=MONEY,
)


def compute_trial_balance(
    legs: DataFrame, chart_of_accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return each account's total debits and credits through ``as_of`` and its net debit or credit balance."""
    account_totals = (
        legs.filter(F.col("transaction_date") <= as_of)
        .filter("transaction_type IN ('debit', 'credit')")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            total("converted_amount", where="transaction_type = 'debit'").alias(
                "debit_total"
            ),
            total("converted_amount", where="transaction_type = 'credit'").alias(
                "credit_total"
            ),
        )
    )
    return look_up(account_totals, chart_of_accounts, ACCOUNT_KEY).select(
        COMPANY,
        "account_id",
        "account_number",
        "account_name",
        "account_class",
        "debit_total",
        "credit_total",
        to_money("greatest(debit_total - credit_total, 0)").alias("debit_balance"),
        to_money("greatest(credit_total - debit_total, 0)").alias("credit_balance"),
    )


def compute_department_profit_and_loss(ledger: DataFrame) -> DataFrame:
    """Return monthly revenue, expenses and net income by department, a dimension the monthly balances lack."""
    return (
        ledger.filter(
            f"account_class IN ('Revenue', 'Expense') AND {MONTH} IS NOT NULL"
        )
        .groupBy(COMPANY, "department_id", MONTH)
        .agg(
            total("adjusted_converted_amount", where="account_class = 'Revenue'").alias(
                "revenue"
            ),
            total("adjusted_converted_amount", where="account_class = 'Expense'").alias(
                "expenses"
            ),
        )
        .withColumn("net_income", to_money("revenue - expenses"))
    )


def compute_account_growth(balances: DataFrame) -> DataFrame:
    """Return the monthly change, year-over-year growth and seasonal index of each revenue and expense account."""
    account_window = f"PARTITION BY account_id, {COMPANY} ORDER BY {MONTH}"
    rank_window = (
        f"PARTITION BY {MONTH}, {COMPANY}, account_class ORDER BY month_change DESC"
    )
    return (
        balances.filter("account_class IN ('Revenue', 'Expense')")
        .groupBy(*ACCOUNT_KEY, "account_class", MONTH)
        .agg(total(CONVERTED.change).alias("amount"))
        .selectExpr(
            "*",
            f"amount - lag(amount) OVER ({account_window}) AS month_change",
            f"lag(amount, 12) OVER ({account_window}) AS year_before",
            f"""IF(row_number() OVER ({account_window}) >= 12, sum(amount) OVER ({account_window} ROWS 11 PRECEDING), NULL)
                AS trailing_year""",
        )
        .withColumns(
            {
                "year_growth": safe_divide("amount - year_before", "abs(year_before)"),
                "seasonal_index": safe_divide("12 * amount", "trailing_year"),
                "change_rank": F.expr(
                    f"IF(month_change IS NULL, NULL, rank() OVER ({rank_window}))"
                ),
            }
        )
        .to(ACCOUNT_GROWTH_SCHEMA)
    )


def compute_financial_ratios(balances: DataFrame) -> DataFrame:
    """Return each company's monthly totals, margins and leverage. ``imbalance`` is 0 when the books balance."""
    income_statement_filters = {
        "revenue": "account_class = 'Revenue'",
        "expenses": "account_class = 'Expense'",
        "cost_of_goods": "account_class = 'Expense' AND account_type = 'Cost of Goods Sold'",
    }
    balance_sheet_classes = {
        "assets": "Asset",
        "liabilities": "Liability",
        "equity": "Equity",
    }
    return (
        balances.groupBy(COMPANY, MONTH)
        .agg(
            *(
                total(CONVERTED.change, where=condition).alias(name)
                for name, condition in income_statement_filters.items()
            ),
            *(
                total(CONVERTED.ending, where=f"account_class = '{label}'").alias(name)
                for name, label in balance_sheet_classes.items()
            ),
        )
        .withColumn("net_income", to_money("revenue - expenses"))
        .select(
            COMPANY,
            MONTH,
            *income_statement_filters,
            "net_income",
            *balance_sheet_classes,
            to_money("assets - liabilities - equity").alias("imbalance"),
            safe_divide("revenue - cost_of_goods", "revenue").alias("gross_margin"),
            safe_divide("net_income", "revenue").alias("net_margin"),
            safe_divide("liabilities", "equity").alias("debt_to_equity"),
            safe_divide("net_income", "assets").alias("return_on_assets"),
        )
    )


def summarize_cash_flow(balances: DataFrame) -> DataFrame:
    """Summarize monthly cash flow using the indirect method, where an asset increase is a cash outflow."""
    cash_flow_expr = (
        f"IF(account_class = 'Asset', -{CONVERTED.change}, {CONVERTED.change})"
    )
    activities = {
        flow_type.lower(): flow_type
        for flow_type in CASH_FLOW_TYPES
        if flow_type != CASH
    }
    return (
        balances.filter("financial_statement_helper = 'balance_sheet'")
        .withColumn("kind", standard_cash_flow_type())
        .groupBy(COMPANY, MONTH)
        .agg(
            total(CONVERTED.beginning, where=f"kind = '{CASH}'").alias("opening_cash"),
            total(CONVERTED.ending, where=f"kind = '{CASH}'").alias("closing_cash"),
            *(
                total(cash_flow_expr, where=f"kind = '{flow_type}'").alias(name)
                for name, flow_type in activities.items()
            ),
        )
        .withColumn(
            "unexplained",
            to_money(" - ".join(["closing_cash", "opening_cash", *activities])),
        )
        .select(
            COMPANY, MONTH, "opening_cash", *activities, "unexplained", "closing_cash"
        )
    )


def consolidate_statements(balances: DataFrame) -> DataFrame:
    """Consolidate all companies' statements by account number, with subtotals by account type and class.

    No intercompany eliminations are applied. ``companies`` counts the companies contributing to each line.
    """
    group_cols = [MONTH, "account_class", "account_type", "account_number"]
    amount_expr = f"IF(financial_statement_helper = 'balance_sheet', {CONVERTED.ending}, {CONVERTED.change})"
    return (
        balances.filter("account_class IS NOT NULL")
        .selectExpr(
            *group_cols,
            f"{amount_expr} AS value",
            f"IF({amount_expr} <> 0, {COMPANY}, NULL) AS contributor",
        )
        .groupingSets([group_cols, group_cols[:3], group_cols[:2]], *group_cols)
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'account' WHEN 1 THEN 'type' ELSE 'class' END AS line_level"
            ),
            total("value").alias("amount"),
            F.expr("count(DISTINCT contributor) AS companies"),
        )
        .select(MONTH, "line_level", *group_cols[1:], "amount", "companies")
    )


def roll_up_account_tree(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each account's own all-time balance and its rolled-up balance including all descendant accounts."""
    account_totals = activity.groupBy(*ACCOUNT_KEY).agg(
        total(CONVERTED.change).alias("booked")
    )
    nodes = accounts.join(account_totals, ACCOUNT_KEY, "left").selectExpr(
        "account_id AS node",
        COMPANY,
        "parent_account_id AS parent",
        "coalesce(booked, 0) AS amount",
    )
    column_renames = {
        "node": "account_id",
        "root": "root_account_id",
        "amount": "own_amount",
    }
    return (
        roll_up(materialize(nodes, "accounts"))
        .withColumnsRenamed(column_renames)
        .to(ACCOUNT_TREE_SCHEMA)
    )
