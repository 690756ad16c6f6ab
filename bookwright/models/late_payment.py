"""Predict the probability that an invoice will be paid late, as of its issue date.

The model is a logistic regression on three features: the customer's late payment rate, the invoice
amount and the payment term in days. The rate is smoothed towards the overall rate for customers
with few invoices, so a new customer gets the overall rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY, DOCUMENT_KEY
from bookwright.functions.money import converted, total
from bookwright.operators.joins import look_up
from bookwright.operators.settlement import live_applications
from bookwright.operators.staging import StagedTables
from bookwright.sources.scratch import materialize
from bookwright.sources.warehouse import Warehouse

_TABLE = "late_payment_model"
_CUSTOMER_KEY = ["customer_id", COMPANY]
# Pseudocount, in invoices, that smooths a customer's late rate towards the overall rate.
_PRIOR_INVOICES = 3


def invoice_outcomes(staged: StagedTables, as_of: date) -> DataFrame:
    """Return invoices due before ``as_of``, labelled ``is_late`` if not paid in full by their due date."""
    invoices = (
        staged.documents("invoice")
        .filter("transaction_date IS NOT NULL AND total_amount > 0")
        .filter(F.col("due_date") < as_of)
        .select(
            *DOCUMENT_KEY,
            "customer_id",
            "transaction_date",
            "due_date",
            "total_amount",
            "exchange_rate",
        )
    )
    return (
        invoices.join(
            live_applications(staged, "invoice")
            .groupBy(*DOCUMENT_KEY, "payment_date")
            .agg(total("amount").alias("paid")),
            DOCUMENT_KEY,
            "left",
        )
        .groupBy(*invoices.columns)
        .agg(total("paid", where="payment_date <= due_date").alias("paid_in_time"))
        .selectExpr(*invoices.columns, "paid_in_time < total_amount AS is_late")
    )


@dataclass(frozen=True)
class LatePaymentModel:
    """Per-customer payment history, kept as a distributed DataFrame, and the regression parameters."""

    records: DataFrame
    late_share: float
    intercept: float
    weights: list[float]

    @classmethod
    def train(cls, outcomes: DataFrame) -> LatePaymentModel:
        """Fit on ``invoice_outcomes``. Fall back to a constant probability unless both classes are present."""
        history = outcomes.groupBy(*_CUSTOMER_KEY).agg(
            F.expr("count(*) AS invoices"), F.expr("count_if(is_late) AS late")
        )
        history = materialize(history, "payment-records")
        invoice_count, late_count = history.selectExpr(
            "coalesce(sum(invoices), 0)", "coalesce(sum(late), 0)"
        ).first()
        late_share = (late_count + 1) / (invoice_count + 2)
        if not 0 < late_count < invoice_count:
            return cls(
                history,
                late_share,
                math.log(late_share / (1 - late_share)),
                [0.0, 0.0, 0.0],
            )

        # Exclude each invoice from its own customer's history, as at scoring time, to avoid target leakage.
        leave_one_out = {
            "invoices": F.expr("invoices - 1"),
            "late": F.expr("late - int(is_late)"),
        }
        training_data = (
            look_up(outcomes, history, _CUSTOMER_KEY, spread_by="txn_id")
            .withColumns(leave_one_out)
            .select(
                array_to_vector(F.array(*_features(late_share))).alias("features"),
                F.expr("int(is_late) label"),
            )
        )
        model = LogisticRegression(regParam=1 / invoice_count, tol=1e-5).fit(
            training_data
        )
        return cls(
            history,
            late_share,
            round(model.intercept, 6),
            [round(float(w), 6) for w in model.coefficients],
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> LatePaymentModel:
        """Load the most recently saved model from the warehouse."""
        return cls(warehouse.read(_TABLE), **warehouse.snapshot(_TABLE).notes)

    def save(self, warehouse: Warehouse) -> None:
        """Write the payment history and model parameters in a single commit."""
        params = {
            "late_share": self.late_share,
            "intercept": self.intercept,
            "weights": self.weights,
        }
        warehouse.replace(_TABLE, self.records, notes=params)

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``late_probability`` to invoice headers."""
        terms = zip(self.weights, _features(self.late_share), strict=True)
        log_odds = sum(
            (feature * weight for weight, feature in terms), F.lit(self.intercept)
        )
        with_history = look_up(
            invoices, self.records, _CUSTOMER_KEY, spread_by="txn_id"
        )
        return with_history.select(
            *invoices.columns, (1 / (1 + F.exp(-log_odds))).alias("late_probability")
        )


def _features(late_share: float) -> list[Column]:
    smoothed_late = f"coalesce(late, 0) + {_PRIOR_INVOICES * late_share}D"
    smoothed_on_time = (
        f"coalesce(invoices - late, 0) + {_PRIOR_INVOICES * (1 - late_share)}D"
    )
    return [
        F.expr(f"ln(({smoothed_late}) / ({smoothed_on_time}))"),
        F.log1p(F.abs(converted("total_amount"))),
        F.expr("log1p(greatest(datediff(due_date, transaction_date), 0))"),
    ]
