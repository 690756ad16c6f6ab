"""Convert accrual-basis legs to cash basis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions.dates import truncate_to_month
from bookwright.functions.keys import COMPANY, DOCUMENT_KEY, SERIES_KEY
from bookwright.functions.money import total
from bookwright.operators.postings import document_type
from bookwright.operators.staging import StagedTables

# Maps each non-cash document type to the payment type whose lines settle or apply it.
PAYMENT_TYPE_BY_DOCUMENT_TYPE = {
    "invoice": "payment",
    "credit_memo": "payment",
    "bill": "bill_payment",
    "vendor_credit": "bill_payment",
}
_AMOUNT_COLUMNS = ("amount", "converted_amount")


def cash_basis_legs(legs: DataFrame, staged: StagedTables) -> DataFrame:
    """Allocate the legs of invoices, bills and credits to the months in which payments settle them.

    Each month recognises the same share of all of a document's legs, including its receivable or
    payable leg, so the ledger stays balanced. That leg then offsets the payment's leg, leaving only
    unapplied amounts on the control accounts. Unpaid documents are not recognised.
    The result has the columns required by ``monthly_activity``. ``legs`` is scanned twice.
    """
    group_keys = [*SERIES_KEY, "transaction_type"]
    keyed_legs = legs.withColumns(
        {"txn_type": document_type(), "txn_id": F.col("transaction_id")}
    )
    is_deferred = F.col("txn_type").isin(*PAYMENT_TYPE_BY_DOCUMENT_TYPE)
    recognised = (
        keyed_legs.filter(is_deferred)
        .groupBy("txn_id", "txn_type", *group_keys)
        .agg(*(total(name).alias(name) for name in _AMOUNT_COLUMNS))
        .join(settled_shares(staged), DOCUMENT_KEY)
        .selectExpr(
            *group_keys,
            "month AS transaction_date",
            *(f"{name} * share AS {name}" for name in _AMOUNT_COLUMNS),
        )
    )
    return (
        keyed_legs.filter(~is_deferred)
        .select(*recognised.columns)
        .unionByName(recognised)
    )


def settled_shares(staged: StagedTables) -> DataFrame:
    """Compute the ``share`` of each document settled by live, dated payments in each ``month``.

    A document's shares sum to exactly 1 once it is fully paid, and never to more. A document with a
    null or zero total is treated as fully settled by its first payment.
    """
    payment_types = sorted(set(PAYMENT_TYPE_BY_DOCUMENT_TYPE.values()))
    is_settlement = " OR ".join(
        f"(linked_type = '{linked_type}' AND txn_type = '{payment_type}')"
        for linked_type, payment_type in PAYMENT_TYPE_BY_DOCUMENT_TYPE.items()
    )
    payments = staged.documents(*payment_types).select(
        *DOCUMENT_KEY, truncate_to_month("transaction_date").alias("month")
    )
    monthly = (
        staged.join_headers(
            staged.payment_lines(*payment_types).filter(is_settlement),
            payments.filter("month IS NOT NULL"),
        )
        .groupBy(
            F.expr("linked_id AS txn_id"),
            COMPANY,
            F.expr("linked_type AS txn_type"),
            "month",
        )
        .agg(total("amount").alias("applied"))
        .join(
            staged.documents(*PAYMENT_TYPE_BY_DOCUMENT_TYPE).select(
                *DOCUMENT_KEY, "total_amount"
            ),
            DOCUMENT_KEY,
        )
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("month")
    cumulative_share_sql = "CAST(least(1, greatest(0, coalesce(try_divide(paid, total_amount), 1))) AS DECIMAL(11, 10))"
    return (
        monthly.withColumn(
            "paid", F.sum("applied").over(document_window).cast("decimal(19, 4)")
        )
        .withColumn("settled", F.expr(cumulative_share_sql))
        .withColumn("before", F.lag("settled", default=0).over(document_window))
        .selectExpr(*DOCUMENT_KEY, "month", "settled - before AS share")
        .filter("share <> 0")
    )
