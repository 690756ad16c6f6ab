"""Direct-method cash flow: sources and uses of cash in bank accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.dates import truncate_to_month
from bookwright.functions.keys import ACCOUNT_KEY, COMPANY
from bookwright.functions.money import safe_divide, total
from bookwright.operators.joins import look_up
from bookwright.operators.periods import MONTH
from bookwright.operators.postings import document_type


def compute_cash_sources_and_uses(
    legs: DataFrame, chart_of_accounts: DataFrame
) -> DataFrame:
    """Return each company's monthly cash receipts and payments by offsetting account.

    A document's net cash change is allocated pro rata across the non-bank accounts whose net amount has
    the opposite sign. If there are none, the change is reported with a null account.
    """
    net_amounts = (
        legs.filter(
            "transaction_date IS NOT NULL AND transaction_type IN ('debit', 'credit')"
        )
        .withColumns(
            {"txn_type": document_type(), MONTH: truncate_to_month("transaction_date")}
        )
        .groupBy("transaction_id", "txn_type", MONTH, *ACCOUNT_KEY)
        .agg(
            total(
                "IF(transaction_type = 'debit', converted_amount, -converted_amount)"
            ).alias("net")
        )
    )
    # After aggregation, a document has one row per account regardless of how many legs it has.
    document_window = f"PARTITION BY transaction_id, {COMPANY}, txn_type"
    account_cols = ("account_id", "account_name", "account_type")
    return (
        look_up(
            net_amounts,
            chart_of_accounts.select(COMPANY, *account_cols),
            ACCOUNT_KEY,
            spread_by="transaction_id",
        )
        .selectExpr(
            "*",
            f"sum(IF(account_type = 'Bank', net, 0)) OVER ({document_window}) AS cash",
        )
        .filter("cash <> 0")
        .selectExpr(
            "*",
            "account_type IS DISTINCT FROM 'Bank' AND sign(net) = -sign(cash) AS is_counter",
        )
        .selectExpr(
            "*",
            f"sum(IF(is_counter, net, NULL)) OVER ({document_window}) AS countered",
            f"row_number() OVER ({document_window} ORDER BY account_id) AS nth",
        )
        .filter("is_counter OR countered IS NULL AND nth = 1")
        .withColumn(
            "share",
            F.col("cash") * F.coalesce(safe_divide("net", "countered"), F.lit(1.0)),
        )
        .groupBy(
            COMPANY,
            MONTH,
            *(
                F.expr(f"IF(is_counter, {name}, NULL) AS {name}")
                for name in account_cols
            ),
        )
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("sum(greatest(share, 0)) AS cash_in"),
            F.expr("sum(greatest(-share, 0)) AS cash_out"),
        )
    )
