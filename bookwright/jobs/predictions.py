"""Machine learning jobs on accounting data. Predictions are returned alongside actual values for evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.dates import month_end_before, shift_months, today
from bookwright.functions.keys import COMPANY
from bookwright.jobs.defaults import STANDARD_SETTINGS
from bookwright.models import cash_forecast, segments
from bookwright.models.expense_coding import ExpenseCodingModel, expense_lines
from bookwright.models.late_payment import LatePaymentModel, invoice_outcomes
from bookwright.operators.staging import StagedTables
from bookwright.settings import Settings
from bookwright.sources.scratch import materialize
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse


def predict_late_payment(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
    score_from: date | None = None,
) -> DataFrame:
    """Train and save a late payment model on invoices due before ``score_from``, and score those issued since.

    By default, the last twelve months are scored.
    """
    score_from = score_from or shift_months(settings.report_date, -12)
    warehouse = Warehouse(spark, output)
    invoices_df = materialize(
        invoice_outcomes(StagedTables.open(spark, source), settings.report_date),
        "outcomes",
    )
    LatePaymentModel.train(
        invoices_df.filter(F.greatest("transaction_date", "due_date") < score_from)
    ).save(warehouse)
    scored_df = LatePaymentModel.load(warehouse).score(
        invoices_df.filter(F.col("transaction_date") >= score_from)
    )
    return scored_df.select(COMPANY, "txn_id", "is_late", "late_probability")


def suggest_expense_account(
    spark: SparkSession,
    source: Source | str,
    output: str | None = None,
    learn_through: date | None = None,
) -> DataFrame:
    """Train and save an expense coding model, and suggest accounts for lines dated after ``learn_through``.

    By default, the last six months are scored.
    """
    learn_through = learn_through or month_end_before(today(), 7)
    warehouse = Warehouse(spark, output)
    lines_df = materialize(
        expense_lines(StagedTables.open(spark, source)).filter(
            "booked_account_id IS NOT NULL"
        ),
        "coded",
    )
    ExpenseCodingModel.train(
        lines_df.filter(F.col("transaction_date") <= learn_through)
    ).save(warehouse)
    return ExpenseCodingModel.load(warehouse).suggest(
        lines_df.filter(F.col("transaction_date") > learn_through)
    )


def forecast_cash_receipts(
    spark: SparkSession,
    source: Source | str,
    learn_through: date | None = None,
    horizon_months: int = 3,
) -> DataFrame:
    """Forecast each company's monthly customer receipts after ``learn_through`` (default: the last month end)."""
    learn_through = learn_through or month_end_before(today())
    receipts_df = materialize(
        cash_forecast.monthly_receipts(StagedTables.open(spark, source)), "receipts"
    )
    return cash_forecast.forecast_receipts(
        receipts_df, learn_through + timedelta(days=1), horizon_months
    )


def segment_customers(
    spark: SparkSession,
    source: Source | str,
    settings: Settings = STANDARD_SETTINGS,
    num_segments: int = 5,
) -> DataFrame:
    """Segment customers across all companies by recency, frequency and monetary value (RFM)."""
    profiles_df = materialize(
        segments.customer_profiles(
            StagedTables.open(spark, source), settings.report_date
        ),
        "profiles",
    )
    return segments.assign_segments(profiles_df, num_segments)
