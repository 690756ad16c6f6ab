"""Match bills and invoices to the payments that settle them, and build the payables and receivables report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright import schemas
from bookwright.functions.choice import value_by_type, label_by_type
from bookwright.functions.keys import COMPANY, DOCUMENT_KEY
from bookwright.functions.money import converted, total
from bookwright.operators.joins import look_up, union_all
from bookwright.operators.parties import with_party
from bookwright.operators.staging import StagedTables
from bookwright.settings import Settings
from bookwright.sources.scratch import materialize

# The payment type that settles each debt type.
PAYMENT_TYPE_BY_DEBT_TYPE = {"invoice": "payment", "bill": "bill_payment"}
PAYMENT_KEY = ["payment_id", COMPANY, "payment_type"]


def applications(
    lines: DataFrame, txn_types: Sequence[str] = tuple(PAYMENT_TYPE_BY_DEBT_TYPE)
) -> DataFrame:
    """Return the payment lines that reference an invoice or bill, keyed by that document."""
    type_filter = " OR ".join(
        f"(txn_type = '{PAYMENT_TYPE_BY_DEBT_TYPE[debt_type]}' AND linked_type = '{debt_type}')"
        for debt_type in txn_types
    )
    return lines.filter(f"linked_id IS NOT NULL AND ({type_filter})").selectExpr(
        "linked_id AS txn_id",
        COMPANY,
        "linked_type AS txn_type",
        "txn_id AS payment_id",
        "txn_type AS payment_type",
        "line_index",
        "amount",
    )


def payment_links(
    links: DataFrame, txn_types: Sequence[str] = tuple(PAYMENT_TYPE_BY_DEBT_TYPE)
) -> DataFrame:
    """Return the links from invoices or bills to their payments."""
    type_filter = " OR ".join(
        f"(txn_type = '{debt_type}' AND linked_type = '{PAYMENT_TYPE_BY_DEBT_TYPE[debt_type]}')"
        for debt_type in txn_types
    )
    return links.filter(f"linked_id IS NOT NULL AND ({type_filter})").selectExpr(
        *DOCUMENT_KEY,
        "linked_id AS payment_id",
        "linked_type AS payment_type",
        "line_index",
    )


def live_applications(staged: StagedTables, *txn_types: str) -> DataFrame:
    """Return the ``applications`` of non-deleted payments, with their ``payment_date`` and ``payment_rate``."""
    applications_df = applications(
        staged.payment_lines(
            *(PAYMENT_TYPE_BY_DEBT_TYPE[debt_type] for debt_type in txn_types)
        ),
        txn_types,
    )
    return staged.join_headers(
        applications_df, _select_payment_headers(staged, txn_types), key=PAYMENT_KEY
    )


def payments_received(staged: StagedTables, *txn_types: str) -> DataFrame:
    """Return the first and last payment dates and amount paid per invoice or bill linked to a non-deleted payment.

    A payment's lines are counted once per link to it, and excluded if it has none. Links and lines
    are unioned and aggregated rather than joined, which avoids a many-to-many fan-out.
    """
    links = payment_links(staged.links(*txn_types), txn_types).selectExpr(
        "*", "1 AS links"
    )
    lines = applications(
        staged.payment_lines(
            *(PAYMENT_TYPE_BY_DEBT_TYPE[debt_type] for debt_type in txn_types)
        ),
        txn_types,
    )
    return (
        staged.join_headers(
            union_all([links, lines]),
            _select_payment_headers(staged, txn_types),
            key=PAYMENT_KEY,
        )
        .withColumn("converted_amount", converted("amount", "payment_rate"))
        .groupBy(*DOCUMENT_KEY, "payment_id", "payment_date")
        .agg(
            F.expr("count(links) AS links"),
            total("amount").alias("paid"),
            total("converted_amount").alias("worth"),
        )
        .filter("links > 0")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("min(payment_date) AS initial_payment_date"),
            F.expr("max(payment_date) AS recent_payment_date"),
            total("links * paid").alias("total_current_payment"),
            total("links * worth").alias("total_current_converted_payment"),
        )
    )


def settle(staged: StagedTables, settings: Settings, *txn_types: str) -> DataFrame:
    """Join non-deleted bill or invoice headers to their payments, repeating an invoice for each linked estimate.

    Each invoice row holds the full payment total, multiplied by the number of links to that row's estimate.
    """
    return _with_payments(staged.documents(*txn_types), staged, settings, txn_types)


def _with_payments(
    documents: DataFrame,
    staged: StagedTables,
    settings: Settings,
    txn_types: Sequence[str],
) -> DataFrame:
    df = documents.join(payments_received(staged, *txn_types), DOCUMENT_KEY, "left")
    if "invoice" in txn_types and settings.enabled("estimate"):
        df = df.join(_linked_estimates(staged), DOCUMENT_KEY, "left").withColumns(
            {
                name: F.expr(f"IF(txn_type = 'invoice', coalesce({name}, 0), NULL)")
                for name in ("estimate_total_amount", "estimate_total_converted_amount")
            }
        )
    else:
        df = df.selectExpr("*", "1 AS estimate_links")
    payment_cols = ("total_current_payment", "total_current_converted_payment")
    return df.withColumns(
        {
            "transaction_type": F.col("txn_type"),
            "transaction_id": F.col("txn_id"),
            "current_balance": F.col("balance"),
            "delivery_type": value_by_type({"invoice": "delivery_type"}),
            "total_converted_amount": converted("total_amount"),
            **{
                name: F.expr(f"coalesce({name}, 0) * coalesce(estimate_links, 1)")
                for name in payment_cols
            },
        }
    )


def days_overdue(as_of: date) -> Column:
    """Return the days past due for an overdue document with a non-zero balance, and 0 otherwise."""
    return F.expr(
        f"IF(balance <> 0 AND due_date < DATE '{as_of}', datediff(DATE '{as_of}', due_date), 0)"
    )


def with_counterparty(documents: DataFrame) -> DataFrame:
    """Add ``party_type`` and ``party_id``, using the customer for invoices and the vendor for bills."""
    return documents.withColumns(
        {
            "party_type": label_by_type({"invoice": "customer", "bill": "vendor"}),
            "party_id": F.expr("IF(txn_type = 'invoice', customer_id, vendor_id)"),
        }
    )


def payables_receivables(staged: StagedTables, settings: Settings) -> DataFrame:
    """Return all bills and invoices with their counterparty, payments and overdue status.

    Bills use the vendor's address, while invoices use their own billing address. Department and
    address columns are dropped when disabled in the settings.
    """
    parties = staged.parties("customer", "vendor").selectExpr(
        "party_id",
        COMPANY,
        "party_type",
        "IF(party_type = 'vendor', display_name, fully_qualified_name) AS customer_vendor_name",
        "balance AS customer_vendor_balance",
        "website AS customer_vendor_website",
        "IF(party_type = 'vendor', billing_address, NULL) AS vendor_address",
    )
    df = with_counterparty(staged.documents(*PAYMENT_TYPE_BY_DEBT_TYPE))
    cols_to_drop = []
    if settings.departments:
        # Materialize departments separately so that the broadcast decision is based on their size alone.
        departments = staged.replacing(
            parties=materialize(staged.parties("department"), "departments")
        )
        df = with_party(
            df,
            departments,
            "department",
            "txn_id",
            department_name="fully_qualified_name",
        )
    else:
        cols_to_drop.append("department_name")
    df = look_up(df, parties, ["party_id", COMPANY, "party_type"], spread_by="txn_id")
    # Join payments last so that the output stays partitioned by document key for downstream aggregations.
    df = _with_payments(df, staged, settings, tuple(PAYMENT_TYPE_BY_DEBT_TYPE))
    address_cols = {
        "customer_vendor_address_city": F.expr("address.city"),
        "customer_vendor_address_country": F.expr("address.country"),
        "customer_vendor_address_line": F.expr(
            "concat(address.line_1, address.line_2)"
        ),
    }
    if not settings.addresses:
        cols_to_drop.extend(address_cols)
    return (
        df.withColumns(
            {
                "transaction_with": F.col("party_type"),
                "address": F.expr(
                    "IF(txn_type = 'bill', vendor_address, billing_address)"
                ),
                "days_overdue": days_overdue(settings.report_date),
            }
        )
        .withColumns({"is_overdue": F.expr("days_overdue > 0"), **address_cols})
        .to(schemas.PAYABLES_RECEIVABLES)
        .drop(*cols_to_drop)
    )


def _select_payment_headers(
    staged: StagedTables, txn_types: Sequence[str]
) -> DataFrame:
    return staged.documents(
        *(PAYMENT_TYPE_BY_DEBT_TYPE[debt_type] for debt_type in txn_types)
    ).selectExpr(
        "txn_id AS payment_id",
        COMPANY,
        "txn_type AS payment_type",
        "transaction_date AS payment_date",
        "exchange_rate AS payment_rate",
    )


def _linked_estimates(staged: StagedTables) -> DataFrame:
    """Return one row per invoice and linked estimate, even if the estimate is missing or deleted."""
    estimates = staged.documents("estimate").select(
        F.expr("txn_id AS estimate_id"),
        COMPANY,
        F.expr("transaction_status AS estimate_status"),
        F.expr("total_amount AS estimate_total_amount"),
        converted("total_amount").alias("estimate_total_converted_amount"),
    )
    return (
        staged.links("invoice")
        .filter("linked_type = 'estimate' AND linked_id IS NOT NULL")
        .groupBy(*DOCUMENT_KEY, F.expr("linked_id AS estimate_id"))
        .agg(F.expr("count(*) AS estimate_links"))
        .join(estimates, ["estimate_id", COMPANY], "left")
    )
