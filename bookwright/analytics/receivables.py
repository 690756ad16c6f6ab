"""Accounts receivable and payment behavior reports, also covering accounts payable where the logic is shared."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions.dates import truncate_to_month
from bookwright.functions.keys import COMPANY, DOCUMENT_KEY
from bookwright.functions.money import converted, to_money, total
from bookwright.operators.hierarchy import NODE_KEY, find_roots
from bookwright.operators.joins import look_up, union_all
from bookwright.operators.periods import MONTH, Calendar, fill_months
from bookwright.operators.settlement import (
    PAYMENT_TYPE_BY_DEBT_TYPE,
    days_overdue,
    live_applications,
    payments_received,
    with_counterparty,
)
from bookwright.operators.staging import StagedTables

# Maps each aging bucket to its condition on days overdue.
AGE_BUCKETS = {
    "not_due": "age = 0",
    "days_1_30": "age BETWEEN 1 AND 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
}


def compute_aging(staged: StagedTables, as_of: date) -> DataFrame:
    """Total open invoices per customer and open bills per vendor by aging bucket, in the home currency."""
    party_key = ["party_id", COMPANY, "party_type"]
    aging = (
        with_counterparty(
            staged.documents(*PAYMENT_TYPE_BY_DEBT_TYPE).filter("balance <> 0")
        )
        .withColumns({"owed": converted("balance"), "age": days_overdue(as_of)})
        .groupBy(*party_key, "txn_type")
        .agg(
            F.expr("count(*) AS open_documents"),
            total("owed").alias("open_amount"),
            *(
                total("owed", where=condition).alias(bucket)
                for bucket, condition in AGE_BUCKETS.items()
            ),
        )
    )
    party_names = staged.parties("customer", "vendor").selectExpr(
        *party_key, "display_name AS party_name"
    )
    return look_up(aging, party_names, party_key).selectExpr(
        COMPANY,
        "txn_type",
        "party_id",
        "party_name",
        "open_documents",
        "open_amount",
        *AGE_BUCKETS,
    )


def compute_monthly_receivables(staged: StagedTables, calendar: Calendar) -> DataFrame:
    """Return the count and home-currency balance of open and overdue invoices at each month end.

    To avoid exploding invoices into one row per month, rows are emitted only when a balance changes.
    These deltas are aggregated per company and accumulated into running totals.
    """
    delta_exprs = {"invoices": "opened", "amount": "worth_after - worth_before"}
    change_aggs = {
        f"{state}_{name}": F.expr(
            f"coalesce(sum({expr}) FILTER (WHERE state = '{state}'), 0) {state}_{name}_change"
        )
        for state in ("open", "overdue")
        for name, expr in delta_exprs.items()
    }
    effective_month = F.greatest("since", "paid_in", F.lit(calendar.first))
    monthly_changes = (
        _compute_open_balance_changes(staged)
        .selectExpr(
            "*",
            "stack(2, 'open', open_from, 'overdue', overdue_from) AS (state, since)",
        )
        .filter("since IS NOT NULL")
        .groupBy(
            COMPANY,
            F.when(effective_month <= calendar.last, effective_month).alias(MONTH),
        )
        .agg(*change_aggs.values())
    )
    return (
        fill_months(
            monthly_changes,
            [COMPANY],
            calendar,
            {name: f"{name}_change" for name in change_aggs},
        )
        .withColumns(
            {name: to_money(name) for name in ("open_amount", "overdue_amount")}
        )
        .selectExpr(COMPANY, f"last_day({MONTH}) AS month_end", *change_aggs)
    )


def summarize_payment_behavior(staged: StagedTables, as_of: date) -> DataFrame:
    """Return each customer's settled, paid-late and overdue invoice counts, and average and median days to pay.

    The median is exact. Spark stores a count per distinct number of days rather than buffering every invoice.
    """
    is_settled = "balance = 0 AND due_date IS NOT NULL"
    return (
        staged.documents("invoice")
        .filter("customer_id IS NOT NULL")
        .join(payments_received(staged, "invoice"), DOCUMENT_KEY, "left")
        .withColumn("age", days_overdue(as_of))
        .selectExpr(
            "*",
            f"IF({is_settled}, datediff(recent_payment_date, transaction_date), NULL) AS days",
        )
        .groupBy(COMPANY, "customer_id")
        .agg(
            F.expr("count(*) AS invoices"),
            F.expr("count(days) AS settled"),
            F.expr(
                "count(days) FILTER (WHERE recent_payment_date > due_date) AS paid_late"
            ),
            F.expr("avg(days) AS avg_days_to_pay"),
            F.expr("median(days) AS median_days_to_pay"),
            F.expr("count_if(age > 0) AS overdue"),
        )
    )


def compute_days_to_pay_quantiles(
    staged: StagedTables, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of days from invoice or bill to applied payment, within a rank error of 1/accuracy."""
    debts = staged.documents(*PAYMENT_TYPE_BY_DEBT_TYPE).select(
        *DOCUMENT_KEY, "transaction_date"
    )
    return (
        live_applications(staged, *PAYMENT_TYPE_BY_DEBT_TYPE)
        .join(debts, DOCUMENT_KEY)
        .selectExpr(
            COMPANY, "txn_type", "datediff(payment_date, transaction_date) AS days"
        )
        .filter("days IS NOT NULL")
        .groupBy(COMPANY, "txn_type")
        .agg(
            F.expr("count(*) AS applications"),
            F.expr("max(days) AS max_days"),
            F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] p50_days",
            "quantiles[1] p90_days",
            "quantiles[2] p99_days",
        )
    )


def roll_up_customer_exposure(staged: StagedTables) -> DataFrame:
    """Roll up open invoices to each top-level customer, including all its sub-customers and jobs."""
    customers = staged.parties("customer")
    open_balances = (
        staged.documents("invoice")
        .filter("balance <> 0")
        .withColumn("owed", converted("balance"))
        .groupBy(F.expr("customer_id AS node"), COMPANY)
        .agg(F.expr("count(*) AS invoices"), total("owed").alias("owed"))
    )
    root_totals = (
        find_roots(
            customers.selectExpr("party_id AS node", COMPANY, "parent_id AS parent")
        )
        .filter("root IS NOT NULL")
        .join(open_balances, NODE_KEY, "left")
        .groupBy(F.expr("root AS root_customer_id"), COMPANY)
        .agg(
            F.expr("count(*) AS members"),
            F.expr("int(max(depth)) AS max_depth"),
            F.expr("coalesce(sum(invoices), 0) AS open_invoices"),
            total("owed").alias("open_amount"),
        )
    )
    root_names = customers.selectExpr(
        "party_id AS root_customer_id", COMPANY, "display_name AS root_name"
    )
    return look_up(root_totals, root_names, ["root_customer_id", COMPANY]).select(
        COMPANY,
        "root_customer_id",
        "root_name",
        "members",
        "max_depth",
        "open_invoices",
        "open_amount",
    )


def _compute_open_balance_changes(staged: StagedTables) -> DataFrame:
    """Return a row for each invoice's issuance and each payment month, with the open balance before and after."""
    invoices = staged.documents("invoice").filter(
        "transaction_date IS NOT NULL AND total_amount > 0"
    )
    invoice_terms = invoices.selectExpr(
        *DOCUMENT_KEY,
        "struct(transaction_date, due_date, total_amount, exchange_rate) AS terms",
    )
    monthly_payments = (
        live_applications(staged, "invoice")
        .filter("payment_date IS NOT NULL")
        .groupBy(*DOCUMENT_KEY, truncate_to_month("payment_date").alias("paid_in"))
        .agg(total("amount").alias("paid"))
    )
    invoice_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        F.asc_nulls_first("paid_in")
    )
    first_overdue_day = "greatest(transaction_date, date_add(due_date, 1))"
    return (
        union_all([invoice_terms, monthly_payments])
        .withColumns(
            {
                "terms": F.first("terms").over(invoice_window),
                "paid_so_far": F.sum("paid").over(invoice_window),
            }
        )
        .filter("terms IS NOT NULL")
        .selectExpr("*", "terms.*")
        .withColumn("after", to_money("total_amount - coalesce(paid_so_far, 0)"))
        .withColumn("before", to_money("coalesce(after + paid, 0)"))
        .select(
            COMPANY,
            "paid_in",
            truncate_to_month("transaction_date").alias("open_from"),
            F.expr(
                f"IF(due_date IS NULL, NULL, trunc({first_overdue_day}, 'month')) AS overdue_from"
            ),
            F.expr("int(after > 0) - int(before > 0) AS opened"),
            converted("greatest(after, 0)").alias("worth_after"),
            converted("greatest(before, 0)").alias("worth_before"),
        )
    )
