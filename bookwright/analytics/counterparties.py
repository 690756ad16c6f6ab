"""Entity resolution for customers and vendors across companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.analytics.receivables import roll_up_customer_exposure
from bookwright.functions.keys import COMPANY, numeric_id
from bookwright.functions.money import converted, total
from bookwright.operators.components import connected_components
from bookwright.operators.staging import StagedTables
from bookwright.sources.scratch import materialize

PARTY_KEY = [COMPANY, "party_type", "party_id"]
_MASTER_KEY = ["master_company", "master_type", "master_id"]
# Matches a legal entity suffix at the end of a name.
_LEGAL_SUFFIX_PATTERN = r"(^| )(inc|llc|ltd|gmbh)$"


def resolve_master_records(staged: StagedTables) -> DataFrame:
    """Map each top-level customer and vendor to its master record, the first of all transitively matching parties.

    Parties match on normalized name (ignoring the legal suffix) or on website. Edges connect parties to
    match keys rather than to each other, which avoids a pairwise explosion on common names.
    """
    clean_name = F.array_join(
        F.regexp_extract_all(F.lower("display_name"), F.lit(r"[\p{L}\p{Nd}]+"), 0), " "
    )
    match_fields = {
        "name": F.regexp_replace(clean_name, _LEGAL_SUFFIX_PATTERN, ""),
        "website": F.trim(F.lower("website")),
    }
    match_keys = [
        F.concat(F.lit(f"{field}:"), F.nullif(value, F.lit("")))
        for field, value in match_fields.items()
    ]
    parties = staged.parties("customer", "vendor").filter("parent_id IS NULL")
    parties = parties.select(
        *PARTY_KEY,
        F.to_json(F.array(*PARTY_KEY)).alias("node"),
        F.array(*match_keys).alias("values"),
    )
    parties = materialize(parties, "parties")

    edges = parties.selectExpr("node", "explode(array_compact(values)) AS neighbour")
    members = parties.join(connected_components(edges), "node", "left")
    members = materialize(
        members.selectExpr(*PARTY_KEY, "coalesce(component, node) AS business"),
        "members",
    )
    first_party = F.min(
        F.struct(COMPANY, "party_type", numeric_id("party_id"), "party_id")
    )
    masters = members.groupBy("business").agg(
        *(first_party[key].alias(name) for key, name in zip(PARTY_KEY, _MASTER_KEY))
    )
    return members.join(materialize(masters, "masters"), "business").drop("business")


def compute_counterparty_balances(
    staged: StagedTables, master_records: DataFrame
) -> DataFrame:
    """Enrich ``resolve_master_records`` output with each entity's size and open balances across all companies."""
    receivables = roll_up_customer_exposure(staged).selectExpr(
        COMPANY,
        "'customer' AS party_type",
        "root_customer_id AS party_id",
        "open_amount",
    )
    payables = (
        staged.documents("bill")
        .withColumn("owed", converted("balance"))
        .groupBy(
            COMPANY, F.expr("'vendor' AS party_type"), F.expr("vendor_id AS party_id")
        )
        .agg(total("owed").alias("open_amount"))
    )
    entity_totals = (
        master_records.join(receivables.unionByName(payables), PARTY_KEY, "left")
        .groupBy(*_MASTER_KEY)
        .agg(
            F.expr("count(*) AS members"),
            F.expr(f"count(DISTINCT {COMPANY}) AS companies"),
            total("open_amount", "party_type = 'customer'").alias("open_receivable"),
            total("open_amount", "party_type = 'vendor'").alias("open_payable"),
        )
    )
    return master_records.join(
        materialize(entity_totals, "businesses"), _MASTER_KEY
    ).select(*PARTY_KEY, *entity_totals.columns)
