"""Exact money arithmetic and currency conversion. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookwright.functions.types import MONEY, RATE

_MONEY_DDL = MONEY.simpleString()
_RATE_DDL = RATE.simpleString()


def to_money(amount: str) -> Column:
    """Cast an amount to ``MONEY``, rounding to four decimal places with ties away from zero."""
    return F.expr(f"CAST({amount} AS {_MONEY_DDL})")


def total(amount: str, where: str | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``. Return 0 instead of null if no rows match."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return to_money(f"coalesce(sum({amount}){filter_clause}, 0)")


def converted(amount: str, rate: str = "exchange_rate") -> Column:
    """Convert an amount at the given exchange rate. A null rate defaults to 1."""
    return to_money(f"({amount}) * coalesce({rate}, 1)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def document_rate() -> Column:
    """Return a header's exchange rate, defaulting to 1.

    Deposits have no rate, so theirs is derived as ``home_total_amount / total_amount``.
    """
    # Increase the scale of the dividend to avoid rounding the quotient twice.
    implied_rate_sql = f"CAST(try_divide(CAST(home_total_amount AS DECIMAL(25, 10)), total_amount) AS {_RATE_DDL})"
    return F.expr(
        f"coalesce(IF(txn_type = 'deposit', {implied_rate_sql}, exchange_rate), 1)"
    )


def posting_rate(home_currency: str | None) -> Column:
    """Return the rate used to post a header to the ledger: 1 for the home currency, otherwise the document rate."""
    if home_currency is None:
        return document_rate()
    return F.when(F.col("currency_id") == home_currency, F.lit(1)).otherwise(
        document_rate()
    )
