"""Sales reports: product margins, estimate conversion, active customers and sales tax."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.dates import truncate_to_month
from bookwright.functions.keys import COMPANY, DOCUMENT_KEY
from bookwright.functions.money import (
    converted,
    to_money,
    posting_rate,
    safe_divide,
    total,
)
from bookwright.functions.types import INT, MONEY, QUANTITY, TEXT, schema
from bookwright.operators.joins import look_up
from bookwright.operators.order_statistics import rank_descending
from bookwright.operators.periods import MONTH
from bookwright.operators.staging import StagedTables
from bookwright.sources.scratch import materialize

SALE_TYPES = ("invoice", "sales_receipt")
PRODUCT_MARGINS_SCHEMA = schema(
    source_relation=TEXT,
    sales_year=INT,
    item_id=TEXT,
    item_name=TEXT,
    units=QUANTITY,
    revenue=MONEY,
    cost=MONEY,
    margin=MONEY,
    margin_rank=INT,
)


def compute_product_margins(sales_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each company's products by annual margin (revenue minus the purchase cost of units sold)."""
    is_return = "transaction_type IN ('refund_receipt', 'credit_memo')"
    annual_sales = (
        sales_lines.filter("item_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("item_id", COMPANY, F.expr("year(transaction_date) AS sales_year"))
        .agg(
            F.expr(f"coalesce(sum(IF({is_return}, -item_quantity, item_quantity)), 0)")
            .cast(QUANTITY)
            .alias("units"),
            total("converted_amount").alias("revenue"),
        )
    )
    costs = products.selectExpr(
        "item_id", COMPANY, "name AS item_name", "purchase_cost"
    )
    margins = (
        look_up(annual_sales, costs, ["item_id", COMPANY])
        .withColumn("cost", to_money("units * purchase_cost"))
        .withColumn("margin", to_money("revenue - cost"))
    )
    ranked = rank_descending(
        materialize(margins, "margins"),
        [COMPANY, "sales_year"],
        "margin",
        "margin_rank",
    )
    return ranked.to(PRODUCT_MARGINS_SCHEMA)


def compute_estimate_conversion(staged: StagedTables) -> DataFrame:
    """Return the quarterly win rate, won amount and average days to invoice for estimates.

    An estimate is won if an active invoice links to it. Undated estimates are excluded.
    """
    invoices = staged.documents("invoice").select(*DOCUMENT_KEY, "transaction_date")
    won_estimates = (
        staged.links("invoice")
        .filter("linked_type = 'estimate'")
        .join(invoices, DOCUMENT_KEY)
        .groupBy(F.expr("linked_id AS txn_id"), COMPANY)
        .agg(
            F.expr("count(*) AS links"),
            F.expr("min(transaction_date) AS first_invoiced"),
        )
    )
    return (
        staged.documents("estimate")
        .filter("transaction_date IS NOT NULL")
        .withColumn("worth", converted("total_amount"))
        .join(won_estimates, ["txn_id", COMPANY], "left")
        .groupBy(COMPANY, F.expr("trunc(transaction_date, 'quarter') AS quarter_start"))
        .agg(
            F.expr("count(*) AS estimates"),
            F.expr("count(links) AS won"),
            total("worth").alias("estimated_amount"),
            total("worth", where="links > 0").alias("won_amount"),
            F.expr(
                "avg(datediff(first_invoiced, transaction_date)) AS avg_days_to_invoice"
            ),
        )
        .withColumn("win_rate", safe_divide("won", "estimates"))
    )


def active_customers(staged: StagedTables, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct purchasing customers per month and over the trailing twelve months.

    Each month is aggregated into one HyperLogLog sketch of 2^precision registers, and a trailing year is the
    union of twelve sketches. The standard error at the default precision is 0.8 percent.
    """
    sales = staged.documents(*SALE_TYPES).filter(
        "customer_id IS NOT NULL AND transaction_date IS NOT NULL"
    )
    return (
        sales.groupBy(COMPANY, truncate_to_month("transaction_date").alias("month"))
        .agg(
            F.expr("count(*) AS documents"),
            F.hll_sketch_agg("customer_id", precision).alias("customers"),
        )
        .selectExpr("*", "explode(sequence(0, 11)) AS months_ago")
        .groupBy(COMPANY, F.expr(f"add_months(month, months_ago) AS {MONTH}"))
        .agg(
            F.expr("sum(documents) FILTER (WHERE months_ago = 0) AS document_count"),
            F.expr(
                "max(hll_sketch_estimate(customers)) FILTER (WHERE months_ago = 0) AS month_customers"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS year_customers"),
        )
        .filter("document_count IS NOT NULL")
    )


def tax_by_agency(staged: StagedTables, home_currency: str | None) -> DataFrame:
    """Return tax collected, refunded and paid per agency and quarter, along with the net tax due."""
    txn_types = (*SALE_TYPES, "refund_receipt", "purchase")
    headers = (
        staged.documents(*txn_types)
        .filter("transaction_date IS NOT NULL")
        .withColumn("rate", posting_rate(home_currency))
        .selectExpr(
            *DOCUMENT_KEY,
            "credit",
            "rate",
            "trunc(transaction_date, 'quarter') AS quarter_start",
        )
    )
    agencies = staged.table("tax_rates").select("tax_rate_id", COMPANY, "tax_agency_id")
    return (
        look_up(
            staged.tax_lines(*txn_types),
            agencies,
            ["tax_rate_id", COMPANY],
            spread_by="txn_id",
        )
        .join(headers, DOCUMENT_KEY)
        .withColumn("tax", converted("amount", "rate"))
        .groupBy(COMPANY, "quarter_start", "tax_agency_id")
        .agg(
            total("tax", where="txn_type IN ('invoice', 'sales_receipt')").alias(
                "tax_collected"
            ),
            total("tax", where="txn_type = 'refund_receipt'").alias("tax_refunded"),
            total("IF(credit, -tax, tax)", where="txn_type = 'purchase'").alias(
                "tax_paid"
            ),
        )
        .withColumn("tax_due", to_money("tax_collected - tax_refunded - tax_paid"))
    )
