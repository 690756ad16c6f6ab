"""Declared schemas of the raw tables."""

from pyspark.sql.types import DecimalType

from bookwright.functions.types import DATE, BOOLEAN, INT, LONG, TEXT, TIMESTAMP, schema

ID = LONG
RAW_MONEY = DecimalType(13, 2)
RAW_QUANTITY = DecimalType(12, 2)
RAW_RATE = DecimalType(12, 8)
RAW_PERCENT = DecimalType(5, 2)
ADDRESS = schema(line_1=TEXT, line_2=TEXT, city=TEXT, country=TEXT, postal_code=TEXT)

_DOCUMENT_KEY_FIELDS = dict(txn_id=ID, source_relation=TEXT, txn_type=TEXT)

RAW_SCHEMAS = {
    "txn_headers": schema(
        **_DOCUMENT_KEY_FIELDS,
        sync_token=INT,
        doc_number=TEXT,
        transaction_date=DATE,
        due_date=DATE,
        customer_id=ID,
        vendor_id=ID,
        department_id=ID,
        class_id=ID,
        currency_id=TEXT,
        exchange_rate=RAW_RATE,
        total_amount=RAW_MONEY,
        home_total_amount=RAW_MONEY,
        balance=RAW_MONEY,
        account_id=ID,
        deposit_to_account_id=ID,
        receivable_account_id=ID,
        payable_account_id=ID,
        bank_account_id=ID,
        credit_card_account_id=ID,
        from_account_id=ID,
        to_account_id=ID,
        credit=BOOLEAN,
        transaction_status=TEXT,
        delivery_type=TEXT,
        billing_address=ADDRESS,
        private_note=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        is_deleted=BOOLEAN,
        synced_at=TIMESTAMP,
    ),
    "txn_lines": schema(
        **_DOCUMENT_KEY_FIELDS,
        line_index=INT,
        amount=RAW_MONEY,
        description=TEXT,
        detail_type=TEXT,
        sales_item_item_id=ID,
        sales_item_account_id=ID,
        sales_item_class_id=ID,
        sales_item_quantity=RAW_QUANTITY,
        sales_item_unit_price=RAW_MONEY,
        discount_account_id=ID,
        discount_class_id=ID,
        bundle_id=ID,
        item_id=ID,
        quantity=RAW_QUANTITY,
        account_id=ID,
        account_expense_account_id=ID,
        account_expense_class_id=ID,
        account_expense_customer_id=ID,
        account_expense_billable_status=TEXT,
        item_expense_item_id=ID,
        item_expense_class_id=ID,
        item_expense_customer_id=ID,
        item_expense_billable_status=TEXT,
        deposit_account_id=ID,
        deposit_class_id=ID,
        deposit_customer_id=ID,
        posting_type=TEXT,
        class_id=ID,
        customer_id=ID,
        vendor_id=ID,
        department_id=ID,
        billable_status=TEXT,
        linked_type=TEXT,
        linked_id=ID,
        synced_at=TIMESTAMP,
    ),
    "bundle_lines": schema(
        txn_id=ID,
        source_relation=TEXT,
        line_index=INT,
        invoice_line_index=INT,
        item_id=ID,
        quantity=RAW_QUANTITY,
        amount=RAW_MONEY,
        account_id=ID,
        class_id=ID,
        synced_at=TIMESTAMP,
    ),
    "tax_lines": schema(
        **_DOCUMENT_KEY_FIELDS,
        line_index=INT,
        tax_rate_id=ID,
        amount=RAW_MONEY,
        net_amount_taxable=RAW_MONEY,
        tax_percent=RAW_PERCENT,
        is_deleted=BOOLEAN,
        synced_at=TIMESTAMP,
    ),
    "txn_links": schema(
        **_DOCUMENT_KEY_FIELDS,
        line_index=INT,
        linked_type=TEXT,
        linked_id=ID,
        synced_at=TIMESTAMP,
    ),
    "sync_feed": schema(
        feed_id=LONG,
        source_relation=TEXT,
        txn_type=TEXT,
        txn_id=ID,
        payload=TEXT,
        received_at=TIMESTAMP,
    ),
    "parties": schema(
        party_id=ID,
        source_relation=TEXT,
        party_type=TEXT,
        display_name=TEXT,
        fully_qualified_name=TEXT,
        parent_id=ID,
        currency_id=TEXT,
        balance=RAW_MONEY,
        website=TEXT,
        billing_address=ADDRESS,
        active=BOOLEAN,
        is_deleted=BOOLEAN,
        synced_at=TIMESTAMP,
    ),
    "products": schema(
        item_id=ID,
        source_relation=TEXT,
        name=TEXT,
        item_type=TEXT,
        parent_item_id=ID,
        income_account_id=ID,
        expense_account_id=ID,
        asset_account_id=ID,
        unit_price=RAW_MONEY,
        purchase_cost=RAW_MONEY,
        active=BOOLEAN,
        is_deleted=BOOLEAN,
        synced_at=TIMESTAMP,
    ),
    "bundle_items": schema(
        bundle_id=ID,
        source_relation=TEXT,
        item_id=ID,
        item_quantity=RAW_QUANTITY,
        synced_at=TIMESTAMP,
    ),
    "accounts": schema(
        account_id=ID,
        source_relation=TEXT,
        account_number=TEXT,
        name=TEXT,
        fully_qualified_name=TEXT,
        account_type=TEXT,
        account_sub_type=TEXT,
        classification=TEXT,
        sub_account=BOOLEAN,
        parent_account_id=ID,
        currency_id=TEXT,
        balance=RAW_MONEY,
        active=BOOLEAN,
        is_deleted=BOOLEAN,
        synced_at=TIMESTAMP,
    ),
    "tax_rates": schema(
        tax_rate_id=ID,
        source_relation=TEXT,
        name=TEXT,
        rate_value=RAW_PERCENT,
        tax_agency_id=ID,
        agency_name=TEXT,
        active=BOOLEAN,
        synced_at=TIMESTAMP,
    ),
    "report_rules": schema(
        rule_id=LONG,
        rule_set=TEXT,
        report=TEXT,
        account_class=TEXT,
        account_type=TEXT,
        account_sub_type=TEXT,
        account_number=TEXT,
        cash_flow_type=TEXT,
        ordinal=INT,
    ),
    "exchange_rates": schema(
        rate_id=LONG,
        currency_id=TEXT,
        rate_date=DATE,
        rate=RAW_RATE,
        synced_at=TIMESTAMP,
    ),
}

# Tables replicated from the bookkeeping service. Excludes the sync feed, report rules and exchange rates.
REPLICATED_TABLES = tuple(
    name
    for name, table_schema in RAW_SCHEMAS.items()
    if {"source_relation", "synced_at"} <= set(table_schema.names)
)


def entity_column(table: str) -> str | None:
    """Return the discriminator column of a table shared by several entities, or None if it has none."""
    return next(
        (
            name
            for name in ("txn_type", "party_type")
            if name in RAW_SCHEMAS[table].names
        ),
        None,
    )
