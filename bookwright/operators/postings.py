"""Double-entry posting: transform documents into debit and credit legs.

All document types share one query plan. Their rules compile to CASE expressions, so adding a type adds
no scan, join or shuffle, and both legs of an entry are exploded from one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright import schemas
from bookwright.functions.choice import value_by_type, label_by_type
from bookwright.functions.keys import COMPANY, DOCUMENT_KEY, DIMENSION_COLUMNS
from bookwright.functions.money import converted, posting_rate
from bookwright.functions.types import TEXT, get_column_types, create_empty_df, schema
from bookwright.operators.accounts import control_accounts
from bookwright.operators.entries import Entries, ItemAccounts
from bookwright.operators.joins import look_up, union_all
from bookwright.operators.posting_rules import (
    INVOICE_DISCOUNT_LABEL,
    LINE_CODINGS,
    RULES,
    TOTAL_TYPES,
)
from bookwright.operators.running import running_totals
from bookwright.operators.staging import StagedTables, versions_by_edit_time
from bookwright.settings import TAXABLE_TYPES, Settings

RULE_COLUMN = "posting_rule"
# Each rule is named after its document type; rules for tax lines add the suffix "_tax".
POSTING_RULES = (*RULES, *(f"{txn_type}_tax" for txn_type in sorted(TAXABLE_TYPES)))
_LEGS_SCHEMA = schema(**get_column_types(schemas.POSTING), posting_rule=TEXT)


def enabled_rules(
    settings: Settings, rules: Sequence[str] = POSTING_RULES
) -> list[str]:
    """Return the enabled subset of ``rules``. A tax rule also requires its document type to be enabled."""
    tax_rules = [
        f"{txn_type}_tax" for txn_type in settings.enabled(*settings.taxed_types)
    ]
    return [rule for rule in rules if settings.enabled(rule) or rule in tax_rules]


def document_of(rule: str) -> str:
    """Return the document type that a posting rule applies to."""
    return rule.removesuffix("_tax")


def post(
    staged: StagedTables,
    settings: Settings,
    rules: Sequence[str] = POSTING_RULES,
    lookups: ItemAccounts | None = None,
) -> DataFrame:
    """Generate legs for the enabled subset of ``rules``, as ``schemas.POSTING`` plus ``posting_rule``.

    Pass ``lookups`` to reuse them when posting multiple batches against the same master data.
    """
    rules = enabled_rules(settings, rules)
    line_types = [rule for rule in rules if rule in LINE_CODINGS]
    total_types = [rule for rule in rules if rule in TOTAL_TYPES]
    tax_types = [document_of(rule) for rule in rules if rule not in RULES]
    control_df = None
    if any(
        RULES[txn_type].control for txn_type in line_types + total_types + tax_types
    ):
        control_df = control_accounts(staged.table("accounts"), settings.names)

    entry_dfs = []
    if itemised_types := sorted({*line_types, *tax_types}):
        headers = _select_header_posting_columns(
            staged.documents(*itemised_types), itemised_types, control_df, settings
        )
        entry_dfs.append(
            _fill_from_headers(
                Entries(staged, settings, lookups).of(line_types, tax_types, headers)
            )
        )
    if total_types:
        headers = _total_headers(staged, settings, total_types)
        entry_dfs.append(
            _build_total_entries(
                _select_header_posting_columns(
                    headers, total_types, control_df, settings
                )
            )
        )
    return (
        _explode_legs(union_all(entry_dfs))
        if entry_dfs
        else create_empty_df(staged.source.spark, _LEGS_SCHEMA)
    )


def document_type() -> Column:
    """Derive the ``txn_type`` of a leg's source document from its ``transaction_source``."""
    type_by_label = {rule.label: txn_type for txn_type, rule in RULES.items()} | {
        INVOICE_DISCOUNT_LABEL: "invoice"
    }
    branches = [
        f"WHEN '{label}' THEN '{txn_type}'"
        for label, txn_type in type_by_label.items()
        if label != txn_type
    ]
    return F.expr(
        f"CASE transaction_source {' '.join(branches)} ELSE transaction_source END"
    )


def _total_headers(
    staged: StagedTables, settings: Settings, txn_types: list[str]
) -> DataFrame:
    """Return the headers that post their total. Uncorrected mode includes every version of a credit card payment."""
    if settings.corrected or "credit_card_payment" not in txn_types:
        return staged.documents(*txn_types)
    versions = versions_by_edit_time(
        staged.source.table("txn_headers").filter("txn_type = 'credit_card_payment'")
    )
    order_by = [F.asc_nulls_last("transaction_date"), F.asc_nulls_last("updated_at")]
    other_headers = staged.documents(
        *(txn_type for txn_type in txn_types if txn_type != "credit_card_payment")
    )
    return running_totals(versions, DOCUMENT_KEY, order_by, {"edit": "1"}).unionByName(
        other_headers.selectExpr("*", "1 AS edit")
    )


def _select_header_posting_columns(
    headers: DataFrame,
    txn_types: list[str],
    control_df: DataFrame | None,
    settings: Settings,
) -> DataFrame:
    """Select the header columns used for posting, with one row per header and candidate control account."""
    rules = {txn_type: RULES[txn_type] for txn_type in txn_types}

    def get_rule_values(attribute: str) -> dict:
        return {txn_type: getattr(rule, attribute) for txn_type, rule in rules.items()}

    def build_dimension_column(name: str) -> Column:
        return value_by_type(
            {txn_type: name for txn_type, rule in rules.items() if name in rule.tags}
        )

    return _with_control_account(
        headers.withColumn("role", label_by_type(get_rule_values("control"))),
        control_df,
    ).select(
        *DOCUMENT_KEY,
        "transaction_date",
        "created_at",
        "updated_at",
        "total_amount",
        posting_rate(settings.home_currency).alias("rate"),
        label_by_type(get_rule_values("label")).alias("header_label"),
        label_by_type(get_rule_values("side")).alias("header_side"),
        value_by_type(get_rule_values("account_id")).alias("header_account_id"),
        *(
            build_dimension_column(name).alias(f"header_{name}")
            for name in DIMENSION_COLUMNS
        ),
        value_by_type(get_rule_values("offset")).alias("offset_account_id"),
        value_by_type(get_rule_values("reversed_if")).alias("is_reversed"),
        # Extra receivable account matches duplicate only the offset leg; extra matches for other roles duplicate both.
        F.expr("role = 'receivable' AND position > 0 AS offset_only"),
        F.expr(
            f"IF(role = 'payable', position, {'edit - 1' if 'edit' in headers.columns else '0'}) AS pair_index"
        ),
    )


def _with_control_account(
    headers: DataFrame, control_df: DataFrame | None
) -> DataFrame:
    if control_df is None:
        return headers.selectExpr(
            "*", "CAST(NULL AS STRING) AS control_account_id", "0 AS position"
        )
    currency_expr = "IF(role = 'undeposited', 'any', currency_id) AS served_currency"
    control_df = control_df.selectExpr(
        COMPANY, "role", currency_expr, "account_id AS control_account_id", "position"
    )
    return look_up(
        headers.selectExpr("*", currency_expr),
        control_df,
        ["role", COMPANY, "served_currency"],
        spread_by="txn_id",
    )


def _fill_from_headers(entries: DataFrame) -> DataFrame:
    """Fill null entry columns from the header. Bundle amounts are set to 0 when the invoice total is 0."""
    filled_cols = {
        name: F.expr(f"coalesce({name}, header_{name})")
        for name in ("account_id", "side", "label", *DIMENSION_COLUMNS)
    }
    filled_cols["class_id"] = F.expr(
        "coalesce(class_id, IF(classless, NULL, header_class_id))"
    )
    filled_cols["amount"] = F.expr(
        "IF(bundle_id IS NOT NULL AND total_amount = 0, total_amount, amount)"
    )
    return entries.withColumns(filled_cols)


def _build_total_entries(headers: DataFrame) -> DataFrame:
    """Build one entry per header row for documents that post their total."""
    return headers.selectExpr(
        "*",
        "coalesce(pair_index, 0) AS line_index",
        "total_amount AS amount",
        "false AS is_tax",
        *(
            f"header_{name} AS {name}"
            for name in ("account_id", "side", "label", *DIMENSION_COLUMNS)
        ),
    )


def _explode_legs(entries: DataFrame) -> DataFrame:
    single_leg_types = ", ".join(
        f"'{txn_type}'" for txn_type, rule in RULES.items() if not rule.offset
    )
    return (
        entries.withColumn("converted_amount", converted("amount", "rate"))
        .selectExpr(
            "*",
            f"""explode(CASE WHEN txn_type IN ({single_leg_types}) THEN array(false)
                             WHEN offset_only THEN array(true)
                             ELSE array(false, true) END) AS is_offset""",
        )
        .selectExpr(
            "txn_id AS transaction_id",
            COMPANY,
            "line_index AS transaction_index",
            "transaction_date",
            "amount",
            "converted_amount",
            "IF(is_offset, offset_account_id, account_id) AS account_id",
            *DIMENSION_COLUMNS,
            "created_at",
            "updated_at",
            "IF(is_offset = (is_reversed IS TRUE), side, IF(side = 'debit', 'credit', 'debit')) AS transaction_type",
            "label AS transaction_source",
            f"IF(is_tax, concat(txn_type, '_tax'), txn_type) AS {RULE_COLUMN}",
        )
        .to(_LEGS_SCHEMA)
    )
