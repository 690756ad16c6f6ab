"""Revenue bridge: a breakdown of each company's quarter-over-quarter change in sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY
from bookwright.functions.money import total
from bookwright.sources.scratch import materialize

# Maps each bridge column to the condition selecting the customers whose sales change it includes.
_BRIDGE_CONDITIONS = {
    "new_sales": "is_first",
    "returning_sales": "before = 0 AND NOT is_first",
    "expansion": "before > 0 AND now > before",
    "contraction": "now > 0 AND now < before",
    "lost_sales": "now = 0",
}


def build_revenue_bridge(sales_lines: DataFrame) -> DataFrame:
    """Break down each company's quarterly sales change into new, returning, expansion, contraction and churn.

    A customer is active in a quarter if their sales are positive. Each company's rows span its own first
    quarter through the latest quarter across all companies.
    """
    quarterly_sales = (
        sales_lines.filter("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy(
            "customer_id",
            COMPANY,
            F.expr("trunc(transaction_date, 'quarter') AS quarter_start"),
        )
        .agg(total("converted_amount").alias("sales"))
    )
    quarterly_sales = materialize(quarterly_sales, "customer-quarters")
    last_quarter = F.lit(quarterly_sales.agg(F.max("quarter_start")).first()[0]).cast(
        "date"
    )
    first_quarters = quarterly_sales.groupBy(COMPANY).agg(
        F.min("quarter_start").alias("first")
    )
    quarter_spine = F.explode(
        F.sequence("first", last_quarter, F.expr("INTERVAL 3 MONTH"))
    ).alias("quarter_start")

    customer_window = (
        f"OVER (PARTITION BY customer_id, {COMPANY} ORDER BY quarter_start)"
    )
    # Emit a change row for each active quarter, plus a churn row in the next quarter if that one is inactive.
    changes = (
        quarterly_sales.filter("sales > 0")
        .selectExpr(
            "*",
            f"row_number() {customer_window} = 1 AS starts",
            f"IF(lag(quarter_start) {customer_window} = add_months(quarter_start, -3), lag(sales) {customer_window}, 0) AS previous",
            f"nullif(add_months(quarter_start, 3), lead(quarter_start) {customer_window}) AS lost_in",
        )
        .selectExpr(
            COMPANY,
            "stack(2, quarter_start, previous, sales, starts, lost_in, sales, CAST(0 AS DECIMAL(19, 4)), false)"
            " AS (quarter_start, before, now, is_first)",
        )
        .filter(F.col("quarter_start") <= last_quarter)
    )
    return (
        changes.unionByName(
            first_quarters.select(COMPANY, quarter_spine), allowMissingColumns=True
        )
        .groupBy(COMPANY, "quarter_start")
        .agg(
            total("before").alias("previous_sales"),
            *(
                total("now - before", condition).alias(name)
                for name, condition in _BRIDGE_CONDITIONS.items()
            ),
            total("now").alias("sales"),
            F.expr("count_if(now > 0) AS active_customers"),
            F.expr("count_if(is_first) AS new_customers"),
            F.expr("count_if(now = 0) AS lost_customers"),
        )
    )
