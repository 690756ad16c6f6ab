"""Purchasing controls and spend reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions.keys import (
    ACCOUNT_KEY,
    COMPANY,
    DOCUMENT_KEY,
    id_sort_keys,
    numeric_id,
)
from bookwright.functions.money import to_money, safe_divide, total
from bookwright.functions.types import DATE, DOUBLE, INT, LONG, MONEY, TEXT, schema
from bookwright.operators.joins import join_null_safe, look_up
from bookwright.operators.order_statistics import lower_medians
from bookwright.operators.parties import with_party
from bookwright.operators.running import running_totals
from bookwright.operators.staging import StagedTables
from bookwright.sources.scratch import materialize

ORDER_BILLING_SCHEMA = schema(
    source_relation=TEXT,
    txn_id=TEXT,
    vendor_id=TEXT,
    transaction_status=TEXT,
    ordered_amount=MONEY,
    bill_count=LONG,
    billed_amount=MONEY,
    days_to_first_bill=INT,
    billing_state=TEXT,
)
DUPLICATE_BILLS_SCHEMA = schema(
    source_relation=TEXT,
    txn_id=TEXT,
    vendor_id=TEXT,
    doc_number=TEXT,
    transaction_date=DATE,
    total_amount=MONEY,
    earlier_twins=LONG,
    first_twin_id=TEXT,
)
VENDOR_SPEND_SCHEMA = schema(
    source_relation=TEXT,
    spend_year=INT,
    department_id=TEXT,
    department_name=TEXT,
    vendor_id=TEXT,
    vendor_name=TEXT,
    line_count=LONG,
    spend=MONEY,
    vendor_rank=INT,
    cumulative_share=DOUBLE,
)


def match_orders_to_bills(staged: StagedTables) -> DataFrame:
    """Reconcile each active purchase order against its distinct linked active bills by comparing line totals."""
    txn_types = ("purchase_order", "bill")
    line_totals = (
        staged.lines(txn_types, "amount")
        .groupBy(*DOCUMENT_KEY)
        .agg(total("amount").alias("line_total"))
    )
    documents = staged.documents(*txn_types).join(line_totals, DOCUMENT_KEY, "left")
    bills = documents.filter("txn_type = 'bill'").selectExpr(
        "txn_id AS linked_id", COMPANY, "transaction_date", "line_total"
    )
    billed_totals = (
        staged.links("purchase_order")
        .filter("linked_type = 'bill'")
        .select("txn_id", COMPANY, "linked_id")
        .distinct()
        .join(bills, ["linked_id", COMPANY])
        .groupBy("txn_id", COMPANY)
        .agg(
            F.expr("count(*) bills"),
            total("line_total").alias("billed"),
            F.expr("min(transaction_date) first_bill"),
        )
    )
    return (
        documents.filter("txn_type = 'purchase_order'")
        .join(billed_totals, ["txn_id", COMPANY], "left")
        .selectExpr(
            "*",
            "coalesce(line_total, 0) AS ordered_amount",
            "coalesce(bills, 0) AS bill_count",
            "coalesce(billed, 0) AS billed_amount",
            "datediff(first_bill, transaction_date) AS days_to_first_bill",
            """CASE WHEN bill_count = 0 THEN 'unbilled'
                    WHEN billed_amount = ordered_amount THEN 'matched'
                    WHEN billed_amount < ordered_amount THEN 'under'
                    ELSE 'over' END AS billing_state""",
        )
        .to(ORDER_BILLING_SCHEMA)
    )


def find_duplicate_bills(bills: DataFrame, within_days: int = 30) -> DataFrame:
    """Return bills with the same vendor, number, total and currency as a bill up to ``within_days`` days earlier.

    Document numbers are normalized to lowercase alphanumerics. Duplicates are counted per day and summed
    over a sliding date window, which avoids a pairwise self-join.
    """
    match_key = ["number", "vendor_id", COMPANY, "total_amount", "currency_id"]
    daily_key = [*match_key, "transaction_date"]
    candidates = materialize(
        bills.selectExpr(
            "*", "lower(regexp_replace(doc_number, '[^A-Za-z0-9]', '')) AS number"
        )
        .filter(
            "number <> '' AND vendor_id IS NOT NULL AND transaction_date IS NOT NULL AND total_amount IS NOT NULL"
        )
        .select(*daily_key, "txn_id", "doc_number"),
        "bills",
    )
    lookback_window = (
        Window.partitionBy(*match_key)
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-within_days, 0)
    )
    duplicate_days = (
        candidates.groupBy(*daily_key)
        .agg(
            F.expr("count(*) AS that_day"),
            F.min(F.struct(numeric_id("txn_id"), "txn_id")).alias("first"),
        )
        .select(
            *daily_key,
            (F.sum("that_day").over(lookback_window) - F.col("that_day")).alias(
                "on_earlier_days"
            ),
            F.first("first.txn_id").over(lookback_window).alias("first_twin_id"),
            "that_day",
        )
        .filter("on_earlier_days + that_day > 1")
    )
    return (
        join_null_safe(
            running_totals(
                candidates, daily_key, id_sort_keys("txn_id"), {"place": "1"}
            ),
            duplicate_days,
            daily_key,
        )
        .selectExpr("*", "on_earlier_days + place - 1 AS earlier_twins")
        .filter("earlier_twins > 0")
        .to(DUPLICATE_BILLS_SCHEMA)
    )


def vendor_spend(expense_lines: DataFrame, staged: StagedTables) -> DataFrame:
    """Rank vendors by annual spend within each department and compute their cumulative share of spend."""
    group_cols = [COMPANY, "spend_year", "department_id"]
    spend = materialize(
        expense_lines.filter("vendor_id IS NOT NULL AND transaction_date IS NOT NULL")
        .selectExpr("*", "year(transaction_date) AS spend_year")
        .groupBy(*group_cols, "vendor_id")
        .agg(
            F.expr("count(*) AS line_count"), total("converted_amount").alias("spend")
        ),
        "vendor-spend",
    )
    sort_keys = [F.desc("spend"), *id_sort_keys("vendor_id")]
    ranked = running_totals(
        spend, group_cols, sort_keys, {"vendor_rank": "1", "spend_so_far": "spend"}
    )
    df = join_null_safe(
        ranked,
        spend.groupBy(*group_cols).agg(F.expr("sum(spend) AS all_spend")),
        group_cols,
    )
    df = with_party(
        df,
        staged,
        "department",
        spread_by="vendor_id",
        department_name="fully_qualified_name",
    )
    df = with_party(df, staged, "vendor", spread_by=None, vendor_name="display_name")
    return df.withColumn(
        "cumulative_share", safe_divide("spend_so_far", "all_spend")
    ).to(VENDOR_SPEND_SCHEMA)


def find_expense_outliers(
    expense_lines: DataFrame, mad_threshold: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return expense lines more than ``mad_threshold`` median absolute deviations above their account's median."""
    line_cols = [
        COMPANY,
        "transaction_type",
        "transaction_id",
        "transaction_line_id",
        "account_id",
        "converted_amount",
    ]
    lines = materialize(
        expense_lines.filter("converted_amount > 0").select(*line_cols), "expenses"
    )
    medians = lower_medians(lines, ACCOUNT_KEY, "converted_amount").filter(
        F.col("size") >= min_lines
    )
    medians = materialize(
        medians.selectExpr(*ACCOUNT_KEY, "median AS median_amount"), "medians"
    )
    deviations = (
        look_up(lines, medians, ACCOUNT_KEY)
        .filter("median_amount IS NOT NULL")
        .withColumn("distance", to_money("abs(converted_amount - median_amount)"))
    )
    account_mads = lower_medians(deviations, ACCOUNT_KEY, "distance").selectExpr(
        *ACCOUNT_KEY, "median AS typical_deviation"
    )
    return (
        deviations.filter("converted_amount > median_amount")
        .join(account_mads.filter("typical_deviation > 0"), ACCOUNT_KEY)
        .filter(F.col("distance") > F.col("typical_deviation") * mad_threshold)
        .select(
            *line_cols,
            "median_amount",
            "typical_deviation",
            safe_divide("distance", "typical_deviation").alias("score"),
        )
    )
