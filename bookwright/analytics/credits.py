"""Proposed allocation of unapplied credit memos and vendor credits to open invoices and bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.choice import value_by_type, label_by_type
from bookwright.functions.keys import COMPANY, id_sort_keys
from bookwright.functions.money import to_money
from bookwright.operators.running import running_totals
from bookwright.operators.settlement import with_counterparty
from bookwright.operators.staging import StagedTables
from bookwright.sources.scratch import materialize

# Maps each credit type to the debt type it can settle.
_CREDIT_TO_DEBT_TYPE = {"credit_memo": "invoice", "vendor_credit": "bill"}
_PARTY_ACCOUNT_KEY = ["party_id", COMPANY, "txn_type", "currency_id"]


def apply_credits(staged: StagedTables) -> DataFrame:
    """Allocate each party's credits FIFO to its debts in due date order, until either side is exhausted.

    Running totals turn credits and debts into consecutive intervals of cumulative amount. Each segment between
    adjacent endpoints matches exactly one credit to one debt, identified by the running count of endpoints.
    This avoids a cross join of credits and debts, and distributes even a heavily skewed party across tasks.
    """
    documents = (
        staged.documents(*_CREDIT_TO_DEBT_TYPE, *_CREDIT_TO_DEBT_TYPE.values())
        .filter("balance > 0")
        .withColumns(
            {
                "is_credit": F.col("txn_type").isin(*_CREDIT_TO_DEBT_TYPE),
                "due_date": value_by_type(
                    dict.fromkeys(_CREDIT_TO_DEBT_TYPE.values(), "due_date")
                ),
                "txn_type": F.coalesce(label_by_type(_CREDIT_TO_DEBT_TYPE), "txn_type"),
            }
        )
    )
    documents = with_counterparty(documents).dropna(subset=_PARTY_ACCOUNT_KEY)
    documents = documents.select(
        *_PARTY_ACCOUNT_KEY,
        "is_credit",
        "txn_id",
        "due_date",
        "transaction_date",
        "balance",
    )
    sort_keys = [
        F.asc_nulls_last(key)
        for key in ("due_date", "transaction_date", *id_sort_keys("txn_id"))
    ]
    intervals = running_totals(
        materialize(documents, "open-documents"),
        [*_PARTY_ACCOUNT_KEY, "is_credit"],
        sort_keys,
        {"nth": "1", "reach": "balance"},
    )
    intervals = materialize(intervals, "open-documents")

    endpoints = intervals.groupBy(*_PARTY_ACCOUNT_KEY, "reach").agg(
        F.expr("count_if(is_credit) AS credit_ends"),
        F.expr("count_if(NOT is_credit) AS debt_ends"),
    )
    running_counts = {"credits_passed": "credit_ends", "debts_passed": "debt_ends"}
    segments = running_totals(
        materialize(endpoints, "ends"), _PARTY_ACCOUNT_KEY, ["reach"], running_counts
    )
    for side, df in {
        "credit": intervals.filter("is_credit"),
        "debt": intervals.filter("NOT is_credit"),
    }.items():
        df = df.selectExpr(
            *_PARTY_ACCOUNT_KEY,
            "nth",
            f"struct(txn_id, reach - balance AS start, reach) AS {side}",
        )
        segments = segments.withColumn(
            "nth", F.expr(f"{side}s_passed - {side}_ends + 1")
        )
        segments = segments.join(df, [*_PARTY_ACCOUNT_KEY, "nth"])
    return segments.select(
        COMPANY,
        "txn_type",
        "debt.txn_id",
        F.col("credit.txn_id").alias("credit_id"),
        "party_id",
        "currency_id",
        to_money("reach - greatest(credit.start, debt.start)").alias("applied_amount"),
        to_money("credit.reach - reach").alias("credit_left"),
        to_money("debt.reach - reach").alias("debt_left"),
    )
