"""Document totals in the home currency."""

from pyspark.sql import DataFrame

from bookwright.functions.money import converted, document_rate, posting_rate
from bookwright.functions.types import MONEY, RATE, TEXT, schema

CONVERTED_TOTALS_SCHEMA = schema(
    source_relation=TEXT,
    txn_type=TEXT,
    txn_id=TEXT,
    currency_id=TEXT,
    total_amount=MONEY,
    posting_rate=RATE,
    report_rate=RATE,
    posting_amount=MONEY,
    report_amount=MONEY,
)


def convert_totals(headers: DataFrame, home_currency: str | None) -> DataFrame:
    """Convert each header's total at both the ledger posting rate and the operational report rate.

    The results differ when a document in the home currency has an exchange rate other than 1.
    """
    rates = {
        "posting_rate": posting_rate(home_currency),
        "report_rate": document_rate(),
    }
    amounts = {
        f"{rate_type}_amount": converted("total_amount", f"{rate_type}_rate")
        for rate_type in ("posting", "report")
    }
    return headers.withColumns(rates).withColumns(amounts).to(CONVERTED_TOTALS_SCHEMA)
