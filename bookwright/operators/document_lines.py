"""Normalize the lines of nine document types to one signed schema, and build the expenses and sales report.

This is the operational view of the lines. Unlike posting, it excludes tax and bundle components, never
looks up parent items, and applies the document's exchange rate even in the home currency. Its totals
therefore may not reconcile with the ledger.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright import schemas
from bookwright.functions.choice import Choice, value_by_type
from bookwright.functions.keys import (
    ACCOUNT_KEY,
    COMPANY,
    DOCUMENT_KEY,
    DIMENSION_COLUMNS,
)
from bookwright.functions.money import converted, document_rate
from bookwright.functions.types import TEXT, get_column_types, create_empty_df, schema
from bookwright.operators.joins import look_up, look_up_where, union_all
from bookwright.operators.staging import StagedTables
from bookwright.parallel import run_concurrently
from bookwright.settings import Settings
from bookwright.sources.scratch import materialize


@dataclass(frozen=True)
class LineMapping:
    """Source column mapping for a document type's lines. A tuple lists columns in order of precedence.

    Attributes:
        item_account_id: Item account columns to fall back on when the line has no account.
        item_description: Item columns to fall back on when the line has no description.
        from_header: Columns for which the header value takes precedence over the line value.
        negated_if: SQL condition on the header under which line amounts and the total are negated.
    """

    from_header: Choice
    account_id: Choice = ()
    item_account_id: Choice = ()
    item_description: Choice = ()
    item_id: Choice = ()
    item_quantity: Choice = ()
    item_unit_price: Choice = ()
    class_id: Choice = ()
    customer_id: Choice = ()
    vendor_id: Choice = ()
    department_id: Choice = ()
    billable_status: Choice = ()
    amount: str = "amount"
    negated_if: str = "false"


_BASE_EXPENSE_MAPPING = LineMapping(
    from_header=("doc_number", "department_id", "vendor_id"),
    account_id=("account_expense_account_id",),
    item_account_id=("expense_account_id",),
    item_id=("item_expense_item_id",),
    class_id=("account_expense_class_id",),
    customer_id=("account_expense_customer_id", "item_expense_customer_id"),
    billable_status=("account_expense_billable_status", "item_expense_billable_status"),
)
_BASE_SALES_MAPPING = LineMapping(
    from_header=("doc_number", "department_id", "customer_id", "class_id"),
    item_account_id=("income_account_id", "asset_account_id", "expense_account_id"),
    item_id=("sales_item_item_id",),
    item_quantity=("sales_item_quantity",),
    item_unit_price=("sales_item_unit_price",),
)
_SALES_RETURN_MAPPING = replace(
    _BASE_SALES_MAPPING, account_id=("sales_item_account_id",), negated_if="true"
)

EXPENSE_LINE_MAPPINGS = {
    "bill": replace(_BASE_EXPENSE_MAPPING, item_description=("name",)),
    "purchase": replace(
        _BASE_EXPENSE_MAPPING,
        from_header=(*_BASE_EXPENSE_MAPPING.from_header, "customer_id"),
        negated_if="credit",
    ),
    "vendor_credit": replace(
        _BASE_EXPENSE_MAPPING,
        class_id=(*_BASE_EXPENSE_MAPPING.class_id, "item_expense_class_id"),
        negated_if="true",
    ),
    "journal_entry": LineMapping(
        from_header=("doc_number",),
        amount="IF(lower(posting_type) = 'credit', -amount, amount)",
        **{
            name: (name,)
            for name in ("account_id", "billable_status", *DIMENSION_COLUMNS)
        },
    ),
    "deposit": LineMapping(
        from_header=("department_id",),
        account_id=("deposit_account_id",),
        class_id=("deposit_class_id",),
        customer_id=("deposit_customer_id",),
    ),
}
SALES_LINE_MAPPINGS = {
    "invoice": replace(
        _BASE_SALES_MAPPING,
        from_header=("doc_number", "department_id", "customer_id"),
        account_id=("account_id",),
        item_account_id=("income_account_id", "expense_account_id", "asset_account_id"),
        item_id=("sales_item_item_id", "item_id"),
        item_quantity=("quantity", "sales_item_quantity"),
        class_id=("discount_class_id", "sales_item_class_id"),
    ),
    "sales_receipt": _BASE_SALES_MAPPING,
    "refund_receipt": replace(
        _SALES_RETURN_MAPPING,
        item_account_id=("asset_account_id", "income_account_id", "expense_account_id"),
    ),
    "credit_memo": _SALES_RETURN_MAPPING,
}
_LINE_MAPPINGS = EXPENSE_LINE_MAPPINGS | SALES_LINE_MAPPINGS
_REPORTED_LINE_SCHEMA = schema(
    **get_column_types(schemas.SALES_LINE) | get_column_types(schemas.CHART),
    transaction_source=TEXT,
)
_PARTY_DETAILS = {
    "customer": (
        "fully_qualified_name AS customer_name",
        "website AS customer_website",
    ),
    "vendor": ("display_name AS vendor_name",),
    "department": ("fully_qualified_name AS department_name",),
}
_LINE_VALUE_COLUMNS = (
    "amount",
    "account_id",
    "item_id",
    "item_quantity",
    "item_unit_price",
    "billable_status",
    *DIMENSION_COLUMNS,
)
_ITEM_VALUE_COLUMNS = (
    "name",
    "income_account_id",
    "expense_account_id",
    "asset_account_id",
)


def document_lines(
    staged: StagedTables, txn_types: Sequence[str], described: bool = True
) -> DataFrame:
    """Return one ``schemas.SALES_LINE`` row per line of each active document. Item columns are null on expense lines.

    Pass ``described=False`` when ``description`` is not needed, to avoid reading the widest column.
    """
    if not txn_types:
        return create_empty_df(staged.source.spark, schemas.SALES_LINE)
    joined = _join_lines_to_headers(
        staged,
        _select_line_columns(staged, txn_types, described),
        _select_header_columns(staged, txn_types),
    )
    return joined.to(schemas.SALES_LINE).drop(*([] if described else ["description"]))


def expense_types(settings: Settings) -> list[str]:
    """Return the enabled document types that have expense lines."""
    return settings.enabled(*EXPENSE_LINE_MAPPINGS)


def sales_types(settings: Settings) -> list[str]:
    """Return the enabled sales document types, or an empty list if invoices and sales receipts are both disabled."""
    return (
        settings.enabled(*SALES_LINE_MAPPINGS)
        if settings.enabled("invoice", "sales_receipt")
        else []
    )


def reported_lines(
    staged: StagedTables, chart: DataFrame, txn_types: Sequence[str]
) -> DataFrame:
    """Return expense lines on accounts of class Expense and sales lines on accounts of type Income.

    Includes the chart of accounts columns and omits ``description``. ``transaction_source`` marks each
    line as expense or sales.
    """
    if not txn_types:
        return create_empty_df(staged.source.spark, _REPORTED_LINE_SCHEMA).drop(
            "description"
        )
    lines = _filter_reportable_lines(
        _select_line_columns(staged, txn_types, described=False), chart
    )
    return (
        _join_lines_to_headers(staged, lines, _select_header_columns(staged, txn_types))
        .to(_REPORTED_LINE_SCHEMA)
        .drop("description")
    )


def expenses_sales(
    staged: StagedTables, chart: DataFrame, settings: Settings
) -> DataFrame:
    """Return all ``reported_lines`` with descriptions and party names. Document totals repeat on every line.

    Party lookups run before the line-to-header join, on the narrow headers and on the few lines that
    reference their own party. This keeps most descriptions out of those joins.
    """
    spark = staged.source.spark
    txn_types = expense_types(settings) + sales_types(settings)
    excluded_cols = [] if settings.departments else ["department_name"]
    if not txn_types:
        return create_empty_df(spark, schemas.EXPENSES_SALES).drop(*excluded_cols)

    def materialize_party_lookup(party_type: str) -> DataFrame:
        details_expr = f"struct({', '.join(_PARTY_DETAILS[party_type])}) AS details"
        return materialize(
            staged.parties(party_type).selectExpr("party_id", COMPANY, details_expr),
            party_type,
        )

    # Materialize each lookup separately so that its own size determines whether it is broadcast.
    party_types = [
        party_type
        for party_type in _PARTY_DETAILS
        if party_type != "department" or settings.departments
    ]
    party_lookups = run_concurrently(
        spark,
        {
            party_type: partial(materialize_party_lookup, party_type)
            for party_type in party_types
        },
    )

    def join_party_details(df: DataFrame, prefix: str) -> DataFrame:
        for party_type, party_df in party_lookups.items():
            join_keys = [f"{prefix}{party_type}_id", COMPANY]
            lookup_df = party_df.toDF(*join_keys, f"{prefix}{party_type}")
            if prefix and party_type != "department":
                # Few headers reference both a customer and a vendor, so skip rows with a null key.
                df = look_up_where(
                    df, F.col(join_keys[0]).isNotNull(), lookup_df, join_keys
                )
            else:
                df = look_up(df, lookup_df, join_keys, spread_by="txn_id")
        return df

    lines = _filter_reportable_lines(
        _select_line_columns(staged, txn_types, described=True), chart
    )
    has_party = F.coalesce(
        *(f"{party_type}_id" for party_type in party_types)
    ).isNotNull()
    lines = union_all(
        [join_party_details(lines.filter(has_party), ""), lines.filter(~has_party)]
    )
    joined = _join_lines_to_headers(
        staged,
        lines,
        join_party_details(_select_header_columns(staged, txn_types), "header_"),
    )
    party_exprs = {
        party_type: F.expr(
            f"IF(header_{party_type}_id IS NULL, {party_type}, header_{party_type})"
        )
        for party_type in party_types
    }
    joined = joined.withColumns(party_exprs).select(
        "*", *(f"{party_type}.*" for party_type in party_types)
    )
    return joined.to(schemas.EXPENSES_SALES).drop(*excluded_cols)


def _mapped_column(txn_types: Sequence[str], attribute: str) -> Column:
    return value_by_type(
        {
            txn_type: getattr(_LINE_MAPPINGS[txn_type], attribute)
            for txn_type in txn_types
        }
    ).alias(attribute)


def _select_line_columns(
    staged: StagedTables, txn_types: Sequence[str], described: bool
) -> DataFrame:
    """Select the mapped line columns, falling back to the item for a missing account or description."""
    description = F.expr("description" if described else "NULL AS description")
    lines = staged.lines(
        txn_types,
        description,
        *(_mapped_column(txn_types, name) for name in _LINE_VALUE_COLUMNS),
    )
    if any(_LINE_MAPPINGS[txn_type].item_id for txn_type in txn_types):
        items = staged.table("products").selectExpr(
            "item_id", COMPANY, *_ITEM_VALUE_COLUMNS
        )
        needs_item_lookup = F.col("account_id").isNull()
        if described and (
            item_description_types := [
                txn_type
                for txn_type in txn_types
                if _LINE_MAPPINGS[txn_type].item_description
            ]
        ):
            needs_item_lookup |= F.col("description").isNull() & F.col("txn_type").isin(
                *item_description_types
            )
        lines = look_up_where(
            lines,
            needs_item_lookup & F.col("item_id").isNotNull(),
            items,
            ["item_id", COMPANY],
        )
    return lines.withColumns(
        {
            "account_id": F.coalesce(
                "account_id", _mapped_column(txn_types, "item_account_id")
            ),
            "description": F.coalesce(
                "description", _mapped_column(txn_types, "item_description")
            ),
            "item_id": value_by_type(dict.fromkeys(SALES_LINE_MAPPINGS, "item_id")),
        }
    )


def _filter_reportable_lines(lines: DataFrame, chart: DataFrame) -> DataFrame:
    source = F.when(F.col("txn_type").isin(*SALES_LINE_MAPPINGS), "sales").otherwise(
        "expense"
    )
    return (
        look_up(lines.filter("account_id IS NOT NULL"), chart, ACCOUNT_KEY)
        .withColumn("transaction_source", source)
        .filter(
            "IF(transaction_source = 'sales', account_type = 'Income', account_class = 'Expense')"
        )
    )


def _select_header_columns(staged: StagedTables, txn_types: Sequence[str]) -> DataFrame:
    def get_header_column(name: str) -> Column:
        return value_by_type(
            {
                txn_type: name
                for txn_type in txn_types
                if name in _LINE_MAPPINGS[txn_type].from_header
            }
        )

    return staged.documents(*txn_types).select(
        *DOCUMENT_KEY,
        "transaction_date",
        "total_amount",
        document_rate().alias("rate"),
        _mapped_column(txn_types, "negated_if"),
        get_header_column("doc_number").alias("doc_number"),
        *(
            get_header_column(name).alias(f"header_{name}")
            for name in DIMENSION_COLUMNS
        ),
    )


def _join_lines_to_headers(
    staged: StagedTables, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    signed_exprs = {
        name: f"IF(negated_if, -{name}, {name})" for name in ("amount", "total_amount")
    }
    derived_cols = {
        "transaction_id": F.col("txn_id"),
        "transaction_type": F.col("txn_type"),
        "transaction_line_id": F.col("line_index"),
        "converted_amount": converted(signed_exprs["amount"], "rate"),
        "total_converted_amount": converted(signed_exprs["total_amount"], "rate"),
        **{name: F.expr(expr) for name, expr in signed_exprs.items()},
        **{
            name: F.expr(f"coalesce(header_{name}, {name})")
            for name in DIMENSION_COLUMNS
        },
    }
    return staged.join_headers(lines, headers).withColumns(derived_cols)
