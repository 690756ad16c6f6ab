"""Published schemas of the staged entities. Columns derive from the entity family, and types are inferred from names.

Column names match the bookkeeping service's field names.
"""

import re

from pyspark.sql.types import DataType, StructType

from bookwright.functions.keys import COMPANY
from bookwright.functions.types import (
    DATE,
    BOOLEAN,
    LONG,
    MONEY,
    QUANTITY,
    RATE,
    TEXT,
    TIMESTAMP,
    schema,
)
from bookwright.sources.entity_layout import ENTITIES, key_name

_SALES_HEADER_COLUMNS = "balance doc_number class_id department_id customer_id"
_PAYABLE_HEADER_COLUMNS = "doc_number payable_account_id vendor_id"
_SALES_LINE_COLUMNS = (
    "sales_item_account_id sales_item_class_id sales_item_item_id sales_item_quantity"
    " discount_account_id discount_class_id"
)
_RECEIPT_LINE_COLUMNS = (
    f"{_SALES_LINE_COLUMNS} sales_item_unit_price sales_item_tax_code_id"
)
_PURCHASE_ORDER_LINE_COLUMNS = (
    "account_expense_account_id account_expense_class_id account_expense_billable_status account_expense_customer_id"
    " account_expense_tax_code_id item_expense_item_id item_expense_billable_status item_expense_customer_id"
)
_EXPENSE_LINE_COLUMNS = f"{_PURCHASE_ORDER_LINE_COLUMNS} item_expense_class_id"
_TAX_LINE_COLUMNS = "tax_rate_id amount net_amount_taxable override_delta_amount percent_based tax_inclusive_amount tax_percent"

# Entity-specific columns, in addition to those shared by the entity's family.
_COLUMNS_BY_ENTITY = {
    "account": "account_number is_sub_account parent_account_id name account_type account_sub_type classification"
    " balance balance_with_sub_accounts created_at currency_id description fully_qualified_name updated_at",
    "address": "city country address_1 address_2 postal_code",
    "bill": f"{_PAYABLE_HEADER_COLUMNS} balance department_id due_date private_note",
    "bill_line": _EXPENSE_LINE_COLUMNS,
    "bill_payment": "check_bank_account_id check_print_status credit_card_account_id department_id pay_type vendor_id",
    "bill_payment_line": "expense_id linked_bill_payment_id",
    "bundle": "created_at fully_qualified_name updated_at",
    "bundle_item": "bundle_id item_id item_quantity",
    "credit_card_payment_txn": "bank_account_id credit_card_account_id is_most_recent_record",
    "credit_memo": _SALES_HEADER_COLUMNS,
    "credit_memo_line": f"{_SALES_LINE_COLUMNS} sales_item_unit_price",
    "customer": "balance balance_with_jobs bill_with_parent company_name fully_qualified_name currency_id display_name"
    " website taxable",
    "department": "created_at updated_at fully_qualified_name name is_sub_department parent_department_id",
    "deposit": "account_id department_id home_total_amount transaction_status",
    "deposit_line": "deposit_account_id deposit_class_id deposit_customer_id",
    "estimate": "class_id customer_id department_id due_date transaction_status",
    "estimate_line": f"{_SALES_LINE_COLUMNS} item_id quantity account_id",
    "invoice": f"{_SALES_HEADER_COLUMNS} deposit_to_account_id billing_address_id shipping_address_id delivery_type due_date",
    "invoice_line": f"{_SALES_LINE_COLUMNS} sales_item_unit_price item_id quantity account_id detail_type bundle_id bundle_quantity",
    "invoice_line_bundle": "class_id sales_item_item_id item_id quantity sales_item_quantity account_id unit_price"
    " invoice_line_index",
    "item": "created_at income_account_id asset_account_id expense_account_id name purchase_cost taxable type"
    " unit_price inventory_start_date parent_item_id",
    "journal_entry": "is_adjustment doc_number private_note",
    "journal_entry_line": "account_id customer_id department_id class_id billable_status posting_type vendor_id",
    "payment": "unapplied_amount receivable_account_id deposit_to_account_id customer_id",
    "purchase": "account_id doc_number credit payment_type department_id customer_id vendor_id",
    "purchase_line": _EXPENSE_LINE_COLUMNS,
    "purchase_order": f"{_PAYABLE_HEADER_COLUMNS} custom_po_number status due_date",
    "purchase_order_line": _PURCHASE_ORDER_LINE_COLUMNS,
    "tax_agency": "created_at display_name sync_token tax_registration_number tax_tracked_on_purchases"
    " tax_tracked_on_sales updated_at",
    "tax_rate": "active created_at description display_type effective_tax_rate tax_rate_name rate_value"
    " special_tax_type sync_token tax_agency_id",
    "transfer": "from_account_id to_account_id",
    "vendor": "account_number balance billing_address_id company_name created_at currency_id display_name web_url"
    " is_vendor_1099",
    "vendor_credit": f"{_PAYABLE_HEADER_COLUMNS} balance department_id private_note",
    "vendor_credit_line": f"{_EXPENSE_LINE_COLUMNS} item_expense_quantity item_expense_unit_price",
    **dict.fromkeys(
        ("refund_receipt", "sales_receipt"),
        f"{_SALES_HEADER_COLUMNS} deposit_to_account_id",
    ),
    **dict.fromkeys(
        ("refund_receipt_line", "sales_receipt_line"), _RECEIPT_LINE_COLUMNS
    ),
    **dict.fromkeys(
        ("invoice_tax_line", "purchase_tax_line", "sales_receipt_tax_line"),
        "is_deleted",
    ),
}
# Family columns that are absent from specific entities.
_MISSING_COLUMNS_BY_ENTITY = {
    "deposit": "exchange_rate",
    "deposit_line": "payment_id",
    **dict.fromkeys(("estimate", "purchase_order"), "updated_at"),
    **dict.fromkeys(("bill_payment_line", "payment_line"), "description"),
    **dict.fromkeys(("address", "tax_agency", "tax_rate"), "is_active is_deleted"),
}
# The first pattern that fully matches a column name determines its type.
_TYPE_PATTERNS = (
    (r".*_id|effective_tax_rate|item_expense_quantity", TEXT),
    (
        r"is_.*|tax_tracked_.*|active|bill_with_parent|credit|percent_based|taxable",
        BOOLEAN,
    ),
    (r".*_at", TIMESTAMP),
    (r".*_date", DATE),
    (r".*index", LONG),
    (r".*quantity", QUANTITY),
    (r"exchange_rate|rate_value|tax_percent", RATE),
    (r".*(amount|balance|cost|price).*", MONEY),
    (r".*", TEXT),
)
# Map published column names to replica column names where they differ.
_FLAG_NAMES = {
    f"is_{flag}": flag
    for flag in ("active", "adjustment", "sub_account", "sub_department", "vendor_1099")
}
_REPLICA_NAMES = {
    **_FLAG_NAMES,
    "address_1": "line_1",
    "address_2": "line_2",
    "tax_rate_name": "name",
}


def record_key(entity: str) -> list[str]:
    """Return the replica columns that identify a record within its company. Bundle items have no key."""
    column_aliases = ENTITIES[entity].spelled
    if "line_index" in column_aliases:
        return [column_aliases["txn_id"], "index"]
    return [] if entity == "bundle_item" else ["id"]


def staged_schema(entity: str) -> StructType:
    """Return the schema of an entity's staged table."""
    layout = ENTITIES[entity]
    total_column = layout.spelled.get("total_amount", "total_amount")
    family_columns = {
        "txn_headers": f"transaction_date currency_id exchange_rate {total_column} created_at updated_at is_deleted",
        "tax_lines": _TAX_LINE_COLUMNS,
        **dict.fromkeys(("txn_lines", "bundle_lines"), "amount description"),
        **dict.fromkeys(("txn_links", "bundle_items"), ""),
    }.get(layout.table, "is_active is_deleted")
    key_columns = [
        key_name(entity) if name == "id" else name for name in record_key(entity)
    ]
    columns = [
        *key_columns,
        *family_columns.split(),
        *(f"{linked_type}_id" for linked_type in layout.links),
        *_COLUMNS_BY_ENTITY.get(entity, "").split(),
    ]
    staged_columns = [
        name
        for name in (*columns, COMPANY)
        if name not in _MISSING_COLUMNS_BY_ENTITY.get(entity, "").split()
    ]
    return schema(**{name: _infer_column_type(name) for name in staged_columns})


def replica_name(entity: str, column: str) -> str:
    """Return the replica column name for a staged column."""
    return "id" if column == key_name(entity) else _REPLICA_NAMES.get(column, column)


def _infer_column_type(name: str) -> DataType:
    return next(
        dtype for pattern, dtype in _TYPE_PATTERNS if re.fullmatch(pattern, name)
    )
