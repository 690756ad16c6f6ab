"""Month-end valuation of open invoices and bills: credit loss allowance and foreign currency revaluation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.analytics.receivables import AGE_BUCKETS
from bookwright.functions.dates import month_end_before
from bookwright.functions.keys import COMPANY, DOCUMENT_KEY
from bookwright.functions.money import converted, to_money, safe_divide, total
from bookwright.functions.types import MONEY, RATE
from bookwright.operators.joins import look_up
from bookwright.operators.settlement import PAYMENT_TYPE_BY_DEBT_TYPE, live_applications
from bookwright.operators.staging import StagedTables
from bookwright.sources.scratch import materialize

_MONTHS_TO_LOSS = 12


def compute_loss_allowance(staged: StagedTables, closing_date: date) -> DataFrame:
    """Compute open invoices and expected losses per company and age bucket at the month end of ``closing_date``.

    A bucket's loss rate is the share of its historical month-end balances that was still unpaid a year
    later. A company with no history for a bucket falls back to the pooled rate across all companies.
    """
    closing_date = month_end_before(closing_date, 0)
    is_observed_sql = (
        f"month_end <= DATE '{month_end_before(closing_date, _MONTHS_TO_LOSS)}'"
    )
    is_current_sql = f"month_end = DATE '{closing_date}'"
    bucket_cases_sql = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in AGE_BUCKETS.items()
    )
    invoices = _debts(staged, ["invoice"])
    open_invoices = (
        _get_open_debts_by_month_end(staged, invoices, ["invoice"], closing_date)
        .withColumn("age", F.expr("greatest(datediff(month_end, due_date), 0)"))
        .withColumn(
            "left_later",
            _open_amount_at(f"last_day(add_months(month_end, {_MONTHS_TO_LOSS}))"),
        )
        .select(
            COMPANY,
            F.expr(f"CASE {bucket_cases_sql} END AS age_bucket"),
            "month_end",
            converted("open_amount").alias("owed"),
            converted("greatest(least(left_later, open_amount), 0)").alias("lost"),
        )
    )
    all_buckets = (
        invoices.select(COMPANY)
        .distinct()
        .withColumn("age_bucket", F.explode(F.lit(list(AGE_BUCKETS))))
    )
    bucket_totals = (
        open_invoices.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy(COMPANY, "age_bucket")
        .agg(
            total("owed", is_observed_sql).alias("observed_amount"),
            total("lost", is_observed_sql).alias("lost_amount"),
            F.expr(f"count_if({is_current_sql}) AS open_invoices"),
            total("owed", is_current_sql).alias("open_amount"),
        )
    )
    bucket_totals = materialize(bucket_totals, "age-buckets")
    # One row per age bucket, so it is small enough to broadcast.
    pooled_rates = bucket_totals.groupBy("age_bucket").agg(
        safe_divide("sum(lost_amount)", "sum(observed_amount)").alias("pooled_rate")
    )
    return (
        bucket_totals.join(F.broadcast(pooled_rates), "age_bucket")
        .withColumn(
            "loss_rate",
            F.coalesce(safe_divide("lost_amount", "observed_amount"), "pooled_rate"),
        )
        .select(
            COMPANY,
            "age_bucket",
            "observed_amount",
            "lost_amount",
            "loss_rate",
            "open_invoices",
            "open_amount",
        )
        .withColumn("allowance", F.expr("open_amount * loss_rate"))
    )


def revalue_open_debts(
    staged: StagedTables, home_currency: str | None, closing_date: date
) -> DataFrame:
    """Value open foreign currency invoices and bills at each month end, at both the booked and the closing rate.

    Missing rates are not defaulted, so amounts that depend on them are null.
    """
    closing_date = month_end_before(closing_date, 0)
    currency = F.col("currency_id")
    foreign_debts = _debts(staged, list(PAYMENT_TYPE_BY_DEBT_TYPE)).filter(
        currency.isNotNull() & ~currency.eqNullSafe(home_currency)
    )
    rates = materialize(
        closing_rates(staged.source.table("exchange_rates"), closing_date),
        "closing-rates",
    )
    gain_sql = "IF(txn_type = 'invoice', revalued_amount - booked_amount, booked_amount - revalued_amount)"
    return (
        look_up(
            _get_open_debts_by_month_end(
                staged, foreign_debts, list(PAYMENT_TYPE_BY_DEBT_TYPE), closing_date
            ),
            rates,
            ["month_end", "currency_id"],
        )
        .select(
            *(COMPANY, "txn_type", "txn_id", "month_end", "currency_id", "open_amount"),
            F.col("exchange_rate").cast(RATE).alias("booked_rate"),
            F.col("closing_rate").cast(RATE),
            to_money("open_amount * exchange_rate").alias("booked_amount"),
            to_money("open_amount * closing_rate").alias("revalued_amount"),
        )
        .withColumn("unrealized_gain", to_money(gain_sql))
    )


def closing_rates(exchange_rates: DataFrame, closing_date: date) -> DataFrame:
    """Return each currency's latest positive rate at every month end up to ``closing_date``.

    Rates are forward-filled with no age limit. Ties on date use the highest ``rate_id``, so corrections take precedence.
    """
    next_rate_month_sql = "lead(month) OVER (PARTITION BY currency_id ORDER BY month)"
    return (
        exchange_rates.filter(f"rate > 0 AND rate_date <= DATE '{closing_date}'")
        .groupBy("currency_id", F.expr("trunc(rate_date, 'month') AS month"))
        .agg(F.expr("max(struct(rate_date, rate_id, rate)).rate AS closing_rate"))
        .selectExpr(
            "*",
            f"coalesce({next_rate_month_sql} - 1, DATE '{closing_date}') AS holds_until",
        )
        .selectExpr(
            "currency_id",
            "closing_rate",
            "explode(sequence(month, holds_until, INTERVAL 1 MONTH)) AS held",
        )
        .selectExpr("currency_id", "last_day(held) AS month_end", "closing_rate")
    )


def _debts(staged: StagedTables, txn_types: Sequence[str]) -> DataFrame:
    return staged.documents(*txn_types).filter(
        "transaction_date IS NOT NULL AND total_amount > 0"
    )


def _get_open_debts_by_month_end(
    staged: StagedTables, debts: DataFrame, txn_types: Sequence[str], closing_date: date
) -> DataFrame:
    """Return one row per debt and ``month_end`` with a positive ``open_amount``, up to ``closing_date``.

    Payments are pre-aggregated into an array of monthly totals per debt. Paid-off debts are not exploded
    beyond their last payment month.
    """
    payments = (
        live_applications(staged, *txn_types)
        .filter(F.col("payment_date") <= closing_date)
        .groupBy(*DOCUMENT_KEY, F.last_day("payment_date").alias("paid_by"))
        .agg(total("amount").alias("paid"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr("collect_list(struct(paid_by, paid)) AS payments"))
    )
    last_open_date_sql = f"IF(left_at_close > 0, DATE '{closing_date}', greatest(array_max(payments.paid_by), transaction_date))"
    return (
        debts.filter(F.col("transaction_date") <= closing_date)
        .join(payments, DOCUMENT_KEY, "left")
        .withColumn("left_at_close", _open_amount_at(f"DATE '{closing_date}'"))
        .selectExpr(
            "*",
            f"explode(sequence(trunc(transaction_date, 'month'), {last_open_date_sql}, INTERVAL 1 MONTH)) AS month",
        )
        .withColumn("month_end", F.last_day("month"))
        .withColumn("open_amount", _open_amount_at("month_end"))
        .filter("open_amount > 0")
    )


def _open_amount_at(month_end_sql: str) -> Column:
    payments_to_date = F.expr(
        f"filter(coalesce(payments, array()), payment -> payment.paid_by <= {month_end_sql})"
    )
    return F.aggregate(
        payments_to_date,
        to_money("total_amount"),
        lambda balance, payment: (balance - payment["paid"]).cast(MONEY),
    )
