"""Schemas of the published tables. Use ``DataFrame.to`` to conform a result to one of them."""

from bookwright.functions.types import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    MONEY,
    QUANTITY,
    TEXT,
    TIMESTAMP,
    get_column_types,
    schema,
)

POSTING = schema(
    transaction_id=TEXT,
    source_relation=TEXT,
    transaction_index=LONG,
    transaction_date=DATE,
    customer_id=TEXT,
    vendor_id=TEXT,
    amount=MONEY,
    converted_amount=MONEY,
    account_id=TEXT,
    class_id=TEXT,
    department_id=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    transaction_type=TEXT,
    transaction_source=TEXT,
)

_ACCOUNT_HIERARCHY_FIELDS = dict(
    is_sub_account=BOOLEAN,
    parent_account_number=TEXT,
    parent_account_name=TEXT,
    account_type=TEXT,
    account_sub_type=TEXT,
)

CHART = schema(
    source_relation=TEXT,
    account_id=TEXT,
    account_number=TEXT,
    account_name=TEXT,
    **_ACCOUNT_HIERARCHY_FIELDS,
    account_class=TEXT,
    financial_statement_helper=TEXT,
    account_transaction_type=TEXT,
    account_current_balance=MONEY,
    multiplier=INT,
    adjusted_balance=MONEY,
)

LEDGER = schema(
    unique_id=TEXT,
    transaction_id=TEXT,
    source_relation=TEXT,
    transaction_index=LONG,
    transaction_date=DATE,
    period_first_day=DATE,
    period_last_day=DATE,
    customer_id=TEXT,
    vendor_id=TEXT,
    amount=MONEY,
    account_id=TEXT,
    class_id=TEXT,
    department_id=TEXT,
    account_number=TEXT,
    account_name=TEXT,
    **_ACCOUNT_HIERARCHY_FIELDS,
    financial_statement_helper=TEXT,
    account_current_balance=MONEY,
    account_class=TEXT,
    transaction_type=TEXT,
    transaction_source=TEXT,
    account_transaction_type=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    adjusted_amount=MONEY,
    adjusted_converted_amount=MONEY,
    running_balance=MONEY,
    running_converted_balance=MONEY,
)

BALANCES = schema(
    account_id=TEXT,
    source_relation=TEXT,
    account_number=TEXT,
    account_name=TEXT,
    **_ACCOUNT_HIERARCHY_FIELDS,
    account_class=TEXT,
    class_id=TEXT,
    financial_statement_helper=TEXT,
    date_year=DATE,
    period_first_day=DATE,
    period_last_day=DATE,
    period_net_change=MONEY,
    period_beginning_balance=MONEY,
    period_ending_balance=MONEY,
    period_net_converted_change=MONEY,
    period_beginning_converted_balance=MONEY,
    period_ending_converted_balance=MONEY,
)

LEDGER_BY_PERIOD = schema(**get_column_types(BALANCES), account_ordinal=INT)

_STATEMENT_LINE_FIELDS = dict(
    source_relation=TEXT,
    account_class=TEXT,
    class_id=TEXT,
    **_ACCOUNT_HIERARCHY_FIELDS,
    account_number=TEXT,
    account_id=TEXT,
    account_name=TEXT,
)

STATEMENT = schema(
    calendar_date=DATE,
    period_first_day=DATE,
    period_last_day=DATE,
    **_STATEMENT_LINE_FIELDS,
    amount=MONEY,
    converted_amount=MONEY,
    account_ordinal=INT,
)

CASH_FLOW = schema(
    cash_flow_period=DATE,
    **_STATEMENT_LINE_FIELDS,
    cash_ending_period=MONEY,
    cash_converted_ending_period=MONEY,
    account_unique_id=TEXT,
    cash_flow_type=TEXT,
    cash_flow_ordinal=INT,
    cash_beginning_period=MONEY,
    cash_net_period=MONEY,
    cash_converted_beginning_period=MONEY,
    cash_converted_net_period=MONEY,
)

_PAYMENT_FIELDS = dict(
    initial_payment_date=DATE,
    recent_payment_date=DATE,
    total_current_payment=MONEY,
    total_current_converted_payment=MONEY,
)

BILL_SETTLEMENT = schema(
    transaction_type=TEXT,
    transaction_id=TEXT,
    source_relation=TEXT,
    doc_number=TEXT,
    total_amount=MONEY,
    total_converted_amount=MONEY,
    current_balance=MONEY,
    due_date=DATE,
    **_PAYMENT_FIELDS,
)

INVOICE_SETTLEMENT = schema(
    transaction_type=TEXT,
    transaction_id=TEXT,
    source_relation=TEXT,
    doc_number=TEXT,
    estimate_id=TEXT,
    delivery_type=TEXT,
    total_amount=MONEY,
    total_converted_amount=MONEY,
    current_balance=MONEY,
    estimate_total_amount=MONEY,
    estimate_total_converted_amount=MONEY,
    estimate_status=TEXT,
    due_date=DATE,
    **_PAYMENT_FIELDS,
)

PAYABLES_RECEIVABLES = schema(
    transaction_type=TEXT,
    transaction_id=TEXT,
    source_relation=TEXT,
    doc_number=TEXT,
    estimate_id=TEXT,
    department_name=TEXT,
    transaction_with=TEXT,
    customer_vendor_name=TEXT,
    customer_vendor_balance=MONEY,
    customer_vendor_address_city=TEXT,
    customer_vendor_address_country=TEXT,
    customer_vendor_address_line=TEXT,
    customer_vendor_website=TEXT,
    delivery_type=TEXT,
    estimate_status=TEXT,
    total_amount=MONEY,
    total_converted_amount=MONEY,
    estimate_total_amount=MONEY,
    estimate_total_converted_amount=MONEY,
    current_balance=MONEY,
    due_date=DATE,
    is_overdue=BOOLEAN,
    days_overdue=INT,
    **_PAYMENT_FIELDS,
)

_LINE_ID_FIELDS = dict(
    transaction_id=TEXT,
    source_relation=TEXT,
    transaction_line_id=LONG,
    doc_number=TEXT,
    transaction_type=TEXT,
    transaction_date=DATE,
)
_LINE_ITEM_FIELDS = dict(item_id=TEXT, item_quantity=QUANTITY, item_unit_price=MONEY)
_LINE_CODING_FIELDS = dict(
    account_id=TEXT, class_id=TEXT, department_id=TEXT, customer_id=TEXT, vendor_id=TEXT
)
_LINE_VALUE_FIELDS = dict(
    billable_status=TEXT,
    description=TEXT,
    amount=MONEY,
    converted_amount=MONEY,
    total_amount=MONEY,
    total_converted_amount=MONEY,
)

EXPENSE_LINE = schema(**_LINE_ID_FIELDS, **_LINE_CODING_FIELDS, **_LINE_VALUE_FIELDS)
SALES_LINE = schema(
    **_LINE_ID_FIELDS, **_LINE_ITEM_FIELDS, **_LINE_CODING_FIELDS, **_LINE_VALUE_FIELDS
)

EXPENSES_SALES = schema(
    transaction_source=TEXT,
    **_LINE_ID_FIELDS,
    **_LINE_ITEM_FIELDS,
    account_id=TEXT,
    account_name=TEXT,
    account_sub_type=TEXT,
    account_number=TEXT,
    parent_account_number=TEXT,
    class_id=TEXT,
    department_id=TEXT,
    department_name=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    customer_website=TEXT,
    vendor_id=TEXT,
    vendor_name=TEXT,
    **_LINE_VALUE_FIELDS,
)
