"""Declarative posting rules for each document type.

An *entry* is an amount posted to an account: a line, a tax line, or the total of a document without
lines. Its header supplies the *offset* account, which receives the same amount on the opposite side.
Column tuples are coalesced in order, so the first non-null value is used.
"""

from dataclasses import dataclass

from bookwright.functions.choice import Choice

DEBIT = "debit"
CREDIT = "credit"
# Tax lines and regular lines are both numbered from 0, so tax indexes are offset to avoid collisions.
TAX_INDEX_OFFSET = 10_000


@dataclass(frozen=True)
class LineCoding:
    """Line-level column mappings. A line without an ``account_id`` falls back to one of its item's accounts."""

    account_id: Choice
    item_account_id: Choice = ()
    item_id: Choice = ()
    class_id: Choice = ()
    customer_id: Choice = ()
    vendor_id: Choice = ()
    department_id: Choice = ()
    side: Choice = ()
    amount: str = "amount"
    posts_if: str = "true"


@dataclass(frozen=True)
class PostingRule:
    """Header-level posting configuration for a document type.

    Attributes:
        label: The ``transaction_source`` of the legs.
        side: The side posted to the entry's own account, unless the line overrides it.
        offset: The balancing account. If empty, each entry produces a single leg.
        tags: Dimension ID columns that legs inherit from the header when the line value is null.
        control: The role of the control account to look up and expose as ``control_account_id``.
        account_id: The default account for entries that do not specify one.
        reversed_if: SQL condition under which debit and credit are swapped.
    """

    label: str
    side: str | None
    offset: Choice
    tags: Choice = ()
    control: str | None = None
    account_id: Choice = ()
    reversed_if: str = "false"


_CONTROL_ACCOUNT_COLUMNS = ("control_account_id",)
_SALE_TAGS = ("customer_id", "class_id", "department_id")
_VENDOR_TAGS = ("vendor_id", "department_id")

RULES = {
    "bill": PostingRule("bill", DEBIT, ("payable_account_id",), _VENDOR_TAGS),
    "bill_payment": PostingRule(
        "bill payment",
        CREDIT,
        _CONTROL_ACCOUNT_COLUMNS,
        _VENDOR_TAGS,
        control="payable",
        account_id=("credit_card_account_id", "bank_account_id"),
    ),
    "credit_card_payment": PostingRule(
        "credit card payment",
        DEBIT,
        ("bank_account_id",),
        account_id=("credit_card_account_id",),
    ),
    "credit_memo": PostingRule(
        "credit_memo",
        CREDIT,
        _CONTROL_ACCOUNT_COLUMNS,
        _SALE_TAGS,
        control="receivable",
    ),
    "deposit": PostingRule(
        "deposit",
        CREDIT,
        ("account_id",),
        ("department_id",),
        control="undeposited",
        account_id=_CONTROL_ACCOUNT_COLUMNS,
    ),
    "invoice": PostingRule(
        "invoice", CREDIT, _CONTROL_ACCOUNT_COLUMNS, _SALE_TAGS, control="receivable"
    ),
    "journal_entry": PostingRule("journal_entry", None, ()),
    "payment": PostingRule(
        "payment",
        DEBIT,
        ("receivable_account_id", *_CONTROL_ACCOUNT_COLUMNS),
        ("customer_id",),
        control="receivable",
        account_id=("deposit_to_account_id",),
    ),
    "purchase": PostingRule(
        "purchase",
        DEBIT,
        ("account_id",),
        ("customer_id", *_VENDOR_TAGS),
        reversed_if="credit",
    ),
    "refund_receipt": PostingRule(
        "refund_receipt", DEBIT, ("deposit_to_account_id",), _SALE_TAGS
    ),
    "sales_receipt": PostingRule(
        "sales_receipt", CREDIT, ("deposit_to_account_id",), _SALE_TAGS
    ),
    "transfer": PostingRule(
        "transfer", DEBIT, ("from_account_id",), account_id=("to_account_id",)
    ),
    "vendor_credit": PostingRule(
        "vendor_credit", CREDIT, ("payable_account_id",), _VENDOR_TAGS
    ),
}
INVOICE_DISCOUNT_LABEL = "invoice discount"

# Document types that post their header total; their lines only reference the documents they settle.
TOTAL_TYPES = ("bill_payment", "credit_card_payment", "payment", "transfer")

_EXPENSE_ACCOUNT_COLUMNS = ("account_expense_account_id",)
_EXPENSE_CODING_DEFAULTS = dict(
    item_id=("item_expense_item_id",),
    class_id=("item_expense_class_id", "account_expense_class_id"),
)
_EXPENSE_CUSTOMER_COLUMNS = ("account_expense_customer_id", "item_expense_customer_id")
_SALES_CLASS_COLUMNS = ("sales_item_class_id", "discount_class_id")
_SALES_CODING_DEFAULTS = dict(
    item_id=("sales_item_item_id",),
    class_id=_SALES_CLASS_COLUMNS,
    posts_if="coalesce(discount_account_id, sales_item_account_id, sales_item_item_id) IS NOT NULL",
)
_RECEIPT_ACCOUNT_COLUMNS = ("discount_account_id", "sales_item_account_id")
_ITEM_INCOME_ACCOUNT_COLUMNS = ("parent_income_account_id", "income_account_id")

LINE_CODINGS = {
    "bill": LineCoding(
        _EXPENSE_ACCOUNT_COLUMNS,
        (
            "asset_account_id",
            "expense_account_id",
            "parent_expense_account_id",
            *_ITEM_INCOME_ACCOUNT_COLUMNS,
        ),
        customer_id=_EXPENSE_CUSTOMER_COLUMNS,
        **_EXPENSE_CODING_DEFAULTS,
    ),
    "credit_memo": LineCoding(
        ("sales_item_account_id",),
        ("income_account_id", "expense_account_id"),
        amount="-amount",
        **_SALES_CODING_DEFAULTS,
    ),
    "deposit": LineCoding(
        ("deposit_account_id",),
        class_id=("deposit_class_id",),
        customer_id=("deposit_customer_id",),
    ),
    # Discounts and bundles cannot be expressed as column mappings, so they are handled in ``Entries``.
    "invoice": LineCoding(
        ("account_id", "sales_item_account_id"),
        ("income_account_id",),
        item_id=("sales_item_item_id", "item_id"),
        class_id=_SALES_CLASS_COLUMNS,
    ),
    "journal_entry": LineCoding(
        ("account_id",),
        class_id=("class_id",),
        customer_id=("customer_id",),
        vendor_id=("vendor_id",),
        department_id=("department_id",),
        side=("lower(posting_type)",),
        posts_if="amount IS NOT NULL",
    ),
    "purchase": LineCoding(
        _EXPENSE_ACCOUNT_COLUMNS,
        ("parent_expense_account_id", "expense_account_id"),
        **_EXPENSE_CODING_DEFAULTS,
    ),
    "refund_receipt": LineCoding(
        _RECEIPT_ACCOUNT_COLUMNS, _ITEM_INCOME_ACCOUNT_COLUMNS, **_SALES_CODING_DEFAULTS
    ),
    "sales_receipt": LineCoding(
        _RECEIPT_ACCOUNT_COLUMNS,
        _ITEM_INCOME_ACCOUNT_COLUMNS,
        amount="IF(discount_account_id IS NULL, amount, -amount)",
        **_SALES_CODING_DEFAULTS,
    ),
    "vendor_credit": LineCoding(
        _EXPENSE_ACCOUNT_COLUMNS,
        (*_ITEM_INCOME_ACCOUNT_COLUMNS, "expense_account_id"),
        customer_id=_EXPENSE_CUSTOMER_COLUMNS,
        **_EXPENSE_CODING_DEFAULTS,
    ),
}
