"""Compare approximate aggregates with exact results, and models with simple baselines on held-out data."""

from datetime import date

import numpy as np
import pytest

from bookwright import Source
from bookwright.jobs.receivables import approx_days_to_pay
from bookwright.jobs.sales import approx_active_customers
from bookwright.sql_definitions import definition
from tests.support import (
    YEAR_END_CLOSE,
    EXPENSE,
    assert_same_rows,
    chart,
    header,
    make_line,
    run_sql,
    make_source,
    values,
)

COMPANY = "source_relation"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return data_dir / request.param


def table(folder, sql):
    """Run a query and return a pandas DataFrame. The query can reference SQL definitions as ``{name}``."""
    names = ("live_documents", "applied_payments", "days_to_pay", "active_customers")
    return run_sql(
        folder, sql.format(**{name: f"({definition(name)})" for name in names})
    ).to_pandas()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_active_customers_is_close_to_exact_counts(spark, folder):
    keys = [COMPANY, "period_first_day"]
    approx = (
        approx_active_customers(spark, folder).toPandas().set_index(keys).sort_index()
    )
    exact = table(folder, "FROM {active_customers}").set_index(keys).sort_index()
    assert approx.document_count.equals(exact.document_count)
    assert ((approx - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_days_to_pay_quantiles_are_within_rank_error(spark, folder):
    exact = table(folder, "FROM {days_to_pay}").groupby([COMPANY, "txn_type"]).days
    approx = approx_days_to_pay(spark, folder).collect()
    assert len(approx) == exact.ngroups
    for row in approx:
        days = exact.get_group((row.source_relation, row.txn_type))
        assert (row.applications, row.max_days) == (len(days), days.max())
        for quantile, estimate in [
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ]:
            assert estimate in set(days)
            assert (days < estimate).mean() <= quantile + 0.005 and (
                days <= estimate
            ).mean() >= quantile - 0.005


def test_late_payment_model_beats_customer_late_rate_baseline(
    spark, folder, record_property
):
    invoices = table(
        folder,
        """SELECT source_relation, txn_id::TEXT AS txn_id, customer_id, transaction_date, due_date,
               coalesce(sum(applied) FILTER (payment_type = 'payment' AND paid_on <= due_date), 0)
                   < any_value(total_amount) AS late
           FROM {live_documents} LEFT JOIN {applied_payments} USING (source_relation, txn_type, txn_id)
           WHERE txn_type = 'invoice' AND total_amount > 0 AND year(due_date) < 2025 AND transaction_date NOT NULL
           GROUP BY ALL""",
    )
    cutoff = date(2024, 1, 1)
    train = invoices[
        (invoices.transaction_date < cutoff) & (invoices.due_date < cutoff)
    ]
    late_rate = train.groupby([COMPANY, "customer_id"]).late.mean().rename("record")
    scored = YEAR_END_CLOSE.predict_late_payment(spark, folder).toPandas()
    scored = scored.merge(invoices[invoices.transaction_date >= cutoff], how="outer")
    scored = scored.join(late_rate, on=late_rate.index.names)

    assert scored.is_late.equals(scored.late)
    model_auc = area_under_curve(scored.late_probability, scored.late)
    baseline_auc = area_under_curve(
        scored.record.fillna(train.late.mean()), scored.late
    )
    record_property("area under curve", (model_auc, baseline_auc))
    assert model_auc > baseline_auc
    assert abs(scored.late_probability.mean() - scored.late.mean()) < 0.05


def test_expense_model_beats_most_frequent_vendor_account_baseline(
    spark, folder, record_property
):
    lines = table(
        folder,
        """SELECT source_relation, txn_type, txn_id::TEXT AS txn_id, line_index, h.vendor_id, a.account_id,
               transaction_date >= DATE '2024-07-01' AS later
           FROM {live_documents} h
           JOIN (SELECT DISTINCT * FROM txn_lines) l USING (source_relation, txn_type, txn_id)
           JOIN accounts a USING (source_relation)
           WHERE txn_type IN ('bill', 'purchase') AND transaction_date NOT NULL
               AND a.account_id = l.account_expense_account_id AND a.is_deleted IS NOT TRUE""",
    )
    train = lines[~lines.later]
    holdout = lines[lines.later & lines[COMPANY].isin(train[COMPANY])]
    for name, keys in {
        "by_vendor": [COMPANY, "vendor_id"],
        "by_company": [COMPANY],
    }.items():
        holdout = holdout.join(
            train.groupby(keys)
            .account_id.agg(lambda ids: ids.mode().min())
            .rename(name),
            on=keys,
        )
    scored = (
        YEAR_END_CLOSE.suggest_expense_account(spark, folder)
        .toPandas()
        .merge(holdout, how="outer")
    )

    assert scored.booked_account_id.astype(int).equals(scored.account_id)
    assert scored.confidence.between(0, 1).all()
    model_accuracy = (scored.suggested_account_id == scored.booked_account_id).mean()
    baseline_accuracy = (
        scored.by_vendor.fillna(scored.by_company) == scored.account_id
    ).mean()
    record_property("accuracy", (model_accuracy, baseline_accuracy))
    assert model_accuracy > baseline_accuracy


def test_forecast_beats_trailing_12_month_average_baseline(
    spark, folder, record_property
):
    forecast = YEAR_END_CLOSE.forecast_cash_receipts(spark, folder).toPandas()
    exact = table(
        folder,
        """SELECT source_relation, period_first_day,
               sum(if(date_trunc('month', day) = period_first_day, worth, 0))::DOUBLE AS actual,
               sum(if(day BETWEEN DATE '2023-10-01' AND DATE '2024-09-30', worth, 0)) / 12 AS average
           FROM (SELECT source_relation, transaction_date AS day, coalesce(round(total_amount * rate, 4), 0) AS worth,
                     make_date(2024, unnest([10, 11, 12]), 1) AS period_first_day
                 FROM {live_documents} WHERE txn_type IN ('payment', 'sales_receipt'))
           GROUP BY ALL HAVING min(day) < DATE '2024-10-01'""",
    )
    forecast = forecast.merge(exact, how="outer")
    assert np.allclose(forecast.actual_amount.astype(float), forecast.actual)
    assert np.allclose(forecast.baseline_amount, forecast.average)
    assert (forecast.forecast_amount >= 0).all()
    error_ratio = (forecast.forecast_amount - forecast.actual).abs().sum() / (
        forecast.average - forecast.actual
    ).abs().sum()
    record_property("error against baseline", error_ratio)
    assert error_ratio < 1


def test_forecast_training_includes_oldest_receipts(spark):
    def run_forecast(first_amount):
        days = [
            f"{year}-{month:02d}-15"
            for year in (2022, 2023, 2024)
            for month in range(1, 13)
        ]
        receipts = [
            header("payment", n, day, total_amount=100 if n else first_amount)
            for n, day in enumerate(days)
        ]
        return values(
            YEAR_END_CLOSE.forecast_cash_receipts(
                spark, make_source(spark, txn_headers=receipts)
            ),
            "forecast_amount",
        )

    assert run_forecast(100) == [(100,)] * 3
    assert all(amount > 101 for (amount,) in run_forecast(10))


def test_customer_segments_have_lower_inertia_than_revenue_quintiles(
    spark, folder, record_property
):
    actual = YEAR_END_CLOSE.segment_customers(spark, folder).toArrow()
    profiles_sql = f"""
        SELECT source_relation, customer_id::TEXT AS customer_id, count(*) AS document_count,
            DATE '2025-01-01' - max(transaction_date) AS recency_days, sum(round(total_amount * rate, 4)) AS revenue
        FROM ({definition("live_documents")})
        WHERE txn_type IN ('invoice', 'sales_receipt') AND customer_id NOT NULL AND total_amount > 0
            AND year(transaction_date) < 2025
        GROUP BY ALL"""
    assert_same_rows(actual.drop_columns("segment"), run_sql(folder, profiles_sql))
    pdf = actual.to_pandas()
    features = np.log1p(
        pdf[["recency_days", "document_count", "revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(pdf.segment).mean()
    nearest = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    quintiles = (features.revenue.rank(method="first") - 1) * 5 // len(pdf)
    record_property(
        "nearest and spread",
        ((nearest == pdf.segment).mean(), inertia(pdf.segment) / inertia(quintiles)),
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest == pdf.segment).mean() > 0.98
    assert inertia(pdf.segment) < inertia(quintiles)


def test_models_do_not_leak_future_data(spark, data_dir):
    source = Source.folder(spark, data_dir / "sf0.01")
    headers = source.table("txn_headers")
    lines = source.table("txn_lines")
    future_headers = headers.where("transaction_date >= '2024-10-01'")
    past_headers = headers.join(future_headers, [COMPANY, "txn_type", "txn_id"], "anti")
    past_source = source.replacing(txn_headers=past_headers)
    extended_source = source.replacing(
        txn_headers=past_headers.unionByName(
            future_headers.withColumn("txn_id", headers.txn_id + 10**6)
        ),
        txn_lines=lines.unionByName(lines.withColumn("txn_id", lines.txn_id + 10**6)),
    )
    for job, label_col in [
        (YEAR_END_CLOSE.forecast_cash_receipts, "actual_amount"),
        (YEAR_END_CLOSE.predict_late_payment, "is_late"),
        (YEAR_END_CLOSE.suggest_expense_account, "booked_account_id"),
    ]:
        without_future, with_future = (
            job(spark, src).drop(label_col) for src in (past_source, extended_source)
        )
        if "txn_id" in with_future.columns:
            with_future = with_future.where("length(txn_id) < 7")
        assert_same_rows(with_future.toArrow(), without_future.toArrow())


def test_models_handle_minimal_training_data(spark):
    source = make_source(
        spark,
        accounts=chart(),
        txn_headers=[
            header("invoice", customer_id=1, total_amount=5, due_date="2024-02-01"),
            header("payment", on="2019-05-05"),
            header("bill", 1),
            header("bill", 2, on="2024-08-01"),
        ],
        txn_lines=[
            make_line("bill", None, txn_id, account_expense_account_id=EXPENSE)
            for txn_id in (1, 2)
        ],
    )
    assert values(
        YEAR_END_CLOSE.predict_late_payment(spark, source),
        "is_late",
        "late_probability",
    ) == [(True, 0.5)]
    suggestions = YEAR_END_CLOSE.suggest_expense_account(spark, source)
    assert values(suggestions, "suggested_account_id", "confidence") == [("5", 1)]
    forecast = YEAR_END_CLOSE.forecast_cash_receipts(spark, source)
    assert values(forecast, "baseline_amount", "forecast_amount") == [(0, 0)] * 3
    assert values(
        YEAR_END_CLOSE.segment_customers(spark, source), "document_count", "segment"
    ) == [(1, 0)]
