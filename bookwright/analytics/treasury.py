"""Treasury analytics: realized exchange gains and undeposited payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.dates import truncate_to_month
from bookwright.functions.keys import COMPANY, DOCUMENT_KEY
from bookwright.functions.money import converted, to_money, posting_rate, total
from bookwright.operators.joins import look_up
from bookwright.operators.periods import MONTH
from bookwright.operators.settlement import (
    PAYMENT_TYPE_BY_DEBT_TYPE,
    PAYMENT_KEY,
    applications,
)
from bookwright.operators.staging import StagedTables
from bookwright.settings import Settings


def compute_realized_exchange_gains(
    staged: StagedTables, home_currency: str | None
) -> DataFrame:
    """Compute realized gains and losses from exchange rate changes between an invoice or bill and its payment.

    The ledger converts each document at its own rate, so the difference remains as a residual in
    converted receivables and payables. Results are aggregated by payment month and by the currency
    of the invoice or bill, for foreign currencies only.

    The ledger defaults a missing exchange rate to 1, which does not produce a real gain. Affected payments are
    reported separately in ``unrated_amount``, and their residual in ``unrated_difference``.
    """
    is_home_currency = (
        F.col("currency_id").eqNullSafe(home_currency)
        & F.col("currency_id").isNotNull()
    )
    headers = staged.documents(
        *PAYMENT_TYPE_BY_DEBT_TYPE, *PAYMENT_TYPE_BY_DEBT_TYPE.values()
    ).withColumns(
        {
            "rate": posting_rate(home_currency),
            "is_rated": is_home_currency | F.col("exchange_rate").isNotNull(),
        }
    )
    foreign_debts = headers.filter(
        F.col("txn_type").isin(*PAYMENT_TYPE_BY_DEBT_TYPE)
        & F.col("currency_id").isNotNull()
        & ~is_home_currency
    )
    payments = headers.filter(
        F.col("txn_type").isin(*PAYMENT_TYPE_BY_DEBT_TYPE.values())
        & F.col("transaction_date").isNotNull()
    )
    payments = payments.select(*DOCUMENT_KEY, "transaction_date", "rate", "is_rated")
    payments = payments.toDF(
        *PAYMENT_KEY, "transaction_date", "payment_rate", "payment_is_rated"
    )
    has_rates_sql = "is_rated AND payment_is_rated"
    gain_sql = "IF(txn_type = 'invoice', settled - booked, booked - settled)"
    return (
        staged.join_headers(
            applications(staged.payment_lines(*PAYMENT_TYPE_BY_DEBT_TYPE.values())),
            payments,
            key=PAYMENT_KEY,
        )
        .join(
            foreign_debts.select(*DOCUMENT_KEY, "currency_id", "rate", "is_rated"),
            DOCUMENT_KEY,
        )
        .withColumns(
            {
                "booked": converted("amount", "rate"),
                "settled": converted("amount", "payment_rate"),
            }
        )
        .groupBy(
            COMPANY,
            truncate_to_month("transaction_date").alias(MONTH),
            "txn_type",
            "currency_id",
        )
        .agg(
            total("amount", has_rates_sql).alias("foreign_amount"),
            total("booked", has_rates_sql).alias("booked_value"),
            total("settled", has_rates_sql).alias("settled_value"),
            total(gain_sql, has_rates_sql).alias("gain"),
            total("amount", f"NOT ({has_rates_sql})").alias("unrated_amount"),
            total(gain_sql, f"NOT ({has_rates_sql})").alias("unrated_difference"),
        )
    )


def find_undeposited_payments(staged: StagedTables, settings: Settings) -> DataFrame:
    """Return customer payments posted to undeposited funds that are not fully covered by non-deleted deposits."""
    deposits = staged.documents("deposit").select(*DOCUMENT_KEY)
    deposited_amounts = (
        staged.join_headers(
            staged.payment_lines("deposit").filter("linked_type = 'payment'"), deposits
        )
        .groupBy(F.expr("linked_id AS txn_id"), COMPANY)
        .agg(total("amount").alias("banked"))
    )
    undeposited_accounts = (
        staged.table("accounts")
        .filter(F.col("account_sub_type") == settings.names.undeposited_sub_type)
        .selectExpr("account_id AS deposit_to_account_id", COMPANY, "true AS is_held")
    )
    return (
        look_up(
            staged.documents("payment"),
            undeposited_accounts,
            ["deposit_to_account_id", COMPANY],
            spread_by="txn_id",
        )
        .filter("is_held")
        .join(deposited_amounts, ["txn_id", COMPANY], "left")
        .select(
            COMPANY,
            "txn_id",
            "customer_id",
            "transaction_date",
            "currency_id",
            to_money("total_amount").alias("total_amount"),
            to_money("total_amount - coalesce(banked, 0)").alias("undeposited_amount"),
            F.datediff(F.lit(settings.report_date), "transaction_date").alias(
                "days_held"
            ),
        )
        .filter("undeposited_amount > 0")
    )
