"""Referential integrity checks for references to missing or deleted records, which reports would silently leave blank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY, DOCUMENT_KEY
from bookwright.operators.checks import aggregate_check_results
from bookwright.operators.joins import look_up, union_all
from bookwright.operators.parties import PARTY_TYPES
from bookwright.operators.staging import (
    StagedTables,
    current_versions,
    normalize_id_types,
)

_LINE_ITEM_ID_EXPR = "coalesce(sales_item_item_id, item_id, item_expense_item_id)"
_LINE_ACCOUNT_ID_EXPR = "coalesce(account_id, sales_item_account_id, account_expense_account_id, deposit_account_id, discount_account_id)"


def check_references(staged: StagedTables) -> DataFrame:
    """Check all references and group them by company and kind with ``aggregate_check_results``.

    ``problem`` is "missing", "deleted" or null. Broken references include the source table, row key and target id.
    """
    source = staged.source
    documents = normalize_id_types(current_versions(source.table("txn_headers")))

    headers = staged.table("txn_headers").selectExpr(
        "*", "CAST(NULL AS BIGINT) AS line_index"
    )
    for party_type in PARTY_TYPES:
        parties = source.table("parties").filter(F.col("party_type") == party_type)
        headers = _with_deleted_flag(headers, party_type, parties, "party_id")

    lines = staged.table("txn_lines").selectExpr(
        *DOCUMENT_KEY,
        "line_index",
        "txn_id AS header_id",
        f"{_LINE_ITEM_ID_EXPR} AS item_id",
        f"{_LINE_ACCOUNT_ID_EXPR} AS account_id",
    )
    lines = _with_deleted_flag(lines, "item", source.table("products"), "item_id")
    lines = _with_deleted_flag(lines, "account", source.table("accounts"), "account_id")
    lines = staged.join_headers(
        lines,
        documents.selectExpr(*DOCUMENT_KEY, "is_deleted IS TRUE AS header_deleted"),
        "left",
    )

    link_targets = documents.selectExpr(
        "txn_id link_id",
        COMPANY,
        "txn_type linked_type",
        "is_deleted IS TRUE link_deleted",
    )
    links = (
        staged.table("txn_links")
        .filter("linked_type IS NOT NULL AND linked_id IS NOT NULL")
        .withColumnRenamed("linked_id", "link_id")
        .join(link_targets, ["link_id", COMPANY, "linked_type"], "left")
    )

    references = union_all(
        [
            _unpivot_references("txn_headers", headers, PARTY_TYPES),
            _unpivot_references("txn_lines", lines, ("header", "item", "account")),
            _unpivot_references("txn_links", links, ("link",)),
        ]
    )
    detail_cols = ["table_name", "txn_type", "txn_id", "line_index", "target_id"]
    return aggregate_check_results(
        references, [COMPANY, "reference_kind"], "problem", detail_cols
    )


def summarize_references(check_results: DataFrame) -> DataFrame:
    """Count the checked, missing and deleted references per company and kind."""
    return check_results.groupBy(COMPANY, "reference_kind").agg(
        F.expr("sum(checked) AS checked"),
        F.expr("sum(IF(problem = 'missing', checked, 0)) AS missing"),
        F.expr("sum(IF(problem = 'deleted', checked, 0)) AS deleted"),
    )


def _with_deleted_flag(
    df: DataFrame, kind: str, target_df: DataFrame, target_key: str
) -> DataFrame:
    """Add a ``<kind>_deleted`` flag for the record referenced by ``<kind>_id``, or null if there is no match."""
    lookup_df = target_df.selectExpr(
        f"string({target_key}) AS {kind}_id",
        COMPANY,
        f"is_deleted IS TRUE AS {kind}_deleted",
    )
    return look_up(df, lookup_df, [f"{kind}_id", COMPANY], spread_by="txn_id")


def _unpivot_references(
    table_name: str, flagged_df: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(f"'{kind}', {kind}_id, {kind}_deleted" for kind in kinds)
    return (
        flagged_df.selectExpr(
            *DOCUMENT_KEY,
            "line_index",
            f"stack({len(kinds)}, {stack_args}) AS (reference_kind, target_id, gone)",
        )
        .filter("target_id IS NOT NULL")
        .selectExpr(
            "*",
            f"'{table_name}' AS table_name",
            "CASE WHEN gone IS NULL THEN 'missing' WHEN gone THEN 'deleted' END AS problem",
        )
    )
