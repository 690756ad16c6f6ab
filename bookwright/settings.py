"""User-configurable build settings."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from bookwright.functions.dates import today

DOCUMENT_TYPES = frozenset(
    {
        "bill",
        "bill_payment",
        "credit_card_payment",
        "credit_memo",
        "deposit",
        "estimate",
        "invoice",
        "journal_entry",
        "payment",
        "purchase",
        "purchase_order",
        "refund_receipt",
        "sales_receipt",
        "transfer",
        "vendor_credit",
    }
)
OPT_IN_TYPES = frozenset({"credit_card_payment", "purchase_order"})
TAXABLE_TYPES = frozenset(
    {"invoice", "journal_entry", "purchase", "refund_receipt", "sales_receipt"}
)


@dataclass(frozen=True)
class AccountNames:
    """Names, types and subtypes that identify special accounts in a chart of accounts."""

    receivable_type: str = "Accounts Receivable"
    payable_type: str = "Accounts Payable"
    undeposited_sub_type: str = "UndepositedFunds"
    product_income_sub_type: str = "SalesOfProductIncome"
    sales_tax_name: str = "Sales Tax Payable"
    global_tax_name: str = "Global Tax Payable"


@dataclass(frozen=True)
class Settings:
    """Feature flags and parameters for a build. Disabled sources are never read.

    Attributes:
        home_currency: Documents in this currency post at an exchange rate of 1. If unset, all are converted.
        as_of: The reference date for overdue status and aging. Defaults to the run date in UTC.
        document_types: The document types that the companies use.
        taxed_types: The document types whose tax lines are posted.
        bundles: Expand invoice bundle lines into their components.
        departments: Show department names in reports.
        addresses: Show billing addresses in reports.
        tax_rates: Whether the tax rate table is available.
        tax_agencies: Post tax to each agency's own account. Requires ``tax_rates``.
        corrected: Avoid double-counting bundle components, purchase tax and card payment versions, and
            compute retained earnings per company. Leave disabled to match historical figures.
        names: The values that identify special accounts.
        ordinal_rules: The location of the rules that order statement lines: a path to CSV files, or
            ``"report_rules"`` to use that source table. Defaults to the standard order.
        cash_flow_rules: Like ``ordinal_rules``, but for the rules that assign cash flow types.
    """

    home_currency: str | None = None
    as_of: date | None = None
    document_types: frozenset[str] = DOCUMENT_TYPES - OPT_IN_TYPES
    taxed_types: frozenset[str] = frozenset()
    bundles: bool = True
    departments: bool = True
    addresses: bool = True
    tax_rates: bool = False
    tax_agencies: bool = False
    corrected: bool = False
    names: AccountNames = AccountNames()
    ordinal_rules: str | None = None
    cash_flow_rules: str | None = None

    def __post_init__(self) -> None:
        for name, allowed in (
            ("document_types", DOCUMENT_TYPES),
            ("taxed_types", TAXABLE_TYPES),
        ):
            selected = frozenset(getattr(self, name))
            if not selected <= allowed:
                raise ValueError(
                    f"{name} has unknown values {sorted(selected - allowed)}; choose from {sorted(allowed)}"
                )
            object.__setattr__(self, name, selected)

    @property
    def report_date(self) -> date:
        """The ``as_of`` date, or today if unset."""
        return self.as_of or today()

    @property
    def tax_by_agency(self) -> bool:
        """Whether tax is posted to agency accounts, which requires the tax rate table."""
        return self.tax_agencies and self.tax_rates

    def enabled(self, *txn_types: str) -> list[str]:
        """Filter the given document types to those that are enabled. Disabling bills also disables bill payments."""
        enabled_types = (
            self.document_types
            if "bill" in self.document_types
            else self.document_types - {"bill_payment"}
        )
        return [txn_type for txn_type in txn_types if txn_type in enabled_types]

    def but(self, **overrides: object) -> Settings:
        """Return a copy with the given attributes overridden."""
        return replace(self, **overrides)

    def without(self, *txn_types: str) -> Settings:
        """Return a copy with the given document types disabled."""
        return self.but(document_types=self.document_types - set(txn_types))

    def with_all_sources(self) -> Settings:
        """Return a copy with all optional sources enabled."""
        return self.but(
            document_types=DOCUMENT_TYPES,
            taxed_types=TAXABLE_TYPES,
            tax_rates=True,
            tax_agencies=True,
        )
