"""Customers, vendors and departments."""

from pyspark.sql import DataFrame

from bookwright.functions.keys import COMPANY
from bookwright.functions.money import to_money
from bookwright.operators.joins import look_up
from bookwright.operators.staging import StagedTables

PARTY_TYPES = ("customer", "vendor", "department")


def flatten_parties(parties: DataFrame) -> DataFrame:
    """Flatten staged parties, expanding the billing address struct into top-level columns."""
    return parties.withColumn("balance", to_money("balance")).selectExpr(
        COMPANY,
        "party_type",
        "party_id",
        "display_name",
        "fully_qualified_name",
        "parent_id",
        "currency_id",
        "balance",
        "website",
        "active AS is_active",
        "billing_address.line_1 AS address_1",
        "billing_address.line_2 AS address_2",
        "billing_address.city",
        "billing_address.country",
        "billing_address.postal_code",
    )


def with_party(
    df: DataFrame,
    staged: StagedTables,
    party_type: str,
    spread_by: str | None = "transaction_id",
    **columns: str,
) -> DataFrame:
    """Look up parties by ``<party_type>_id`` and add the columns specified as ``new_name="party_column"``.

    The columns are null if the party is missing or deleted. ``spread_by`` is passed to ``look_up``.
    """
    join_key = f"{party_type}_id"
    column_exprs = (f"{column} AS {alias}" for alias, column in columns.items())
    parties = staged.parties(party_type).selectExpr(
        f"party_id AS {join_key}", COMPANY, *column_exprs
    )
    return look_up(df, parties, [join_key, COMPANY], spread_by)
