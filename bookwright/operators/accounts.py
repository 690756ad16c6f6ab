"""The chart of accounts and the lookup tables used to resolve accounts during posting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright import schemas
from bookwright.functions.keys import COMPANY, id_sort_keys
from bookwright.operators.joins import look_up
from bookwright.settings import AccountNames

# Account types in each class, used to infer the class when an account's classification is null.
TYPES_BY_CLASS = {
    "Asset": (
        "Bank",
        "Other Current Asset",
        "Fixed Asset",
        "Other Asset",
        "Accounts Receivable",
    ),
    "Liability": (
        "Accounts Payable",
        "Credit Card",
        "Long Term Liability",
        "Other Current Liability",
    ),
    "Equity": ("Equity",),
    "Revenue": ("Income", "Other Income"),
    "Expense": ("Expense", "Other Expense", "Cost of Goods Sold"),
}


def classify_accounts(accounts: DataFrame) -> DataFrame:
    """Build the chart of accounts, with each account's class, financial statement, normal side and direct parent.

    A top-level account is treated as its own parent, so reports can group by parent.
    Unclassified accounts default to credit-normal and to the income statement.
    """
    parents = accounts.selectExpr(
        "account_id AS parent_account_id",
        COMPANY,
        "account_number AS number_above",
        "fully_qualified_name AS name_above",
    )
    return (
        look_up(
            accounts, parents, ["parent_account_id", COMPANY], spread_by="account_id"
        )
        .withColumn("account_class", _account_class())
        .selectExpr(
            "*",
            "name AS account_name",
            "sub_account AS is_sub_account",
            "IF(sub_account, number_above, account_number) AS parent_account_number",
            "IF(sub_account, name_above, fully_qualified_name) AS parent_account_name",
            "IF(account_class IN ('Asset', 'Liability', 'Equity'), 'balance_sheet', 'income_statement')"
            " AS financial_statement_helper",
            "IF(account_class IN ('Asset', 'Expense'), 'debit', 'credit') AS account_transaction_type",
            "balance AS account_current_balance",
            "CASE account_class WHEN 'Asset' THEN 1 WHEN 'Liability' THEN -1 WHEN 'Equity' THEN -1 END AS multiplier",
        )
        .selectExpr("*", "balance * multiplier AS adjusted_balance")
        .to(schemas.CHART)
    )


def item_accounts(products: DataFrame) -> DataFrame:
    """Return each item's accounts, along with the income and expense accounts of its direct parent."""
    parents = products.selectExpr(
        "item_id AS parent_item_id",
        COMPANY,
        "income_account_id AS parent_income_account_id",
        "expense_account_id AS parent_expense_account_id",
    )
    return look_up(
        products, parents, ["parent_item_id", COMPANY], spread_by="item_id"
    ).selectExpr(
        COMPANY,
        "item_id",
        "parent_item_id",
        "income_account_id",
        "expense_account_id",
        "asset_account_id",
        "parent_income_account_id",
        "parent_expense_account_id",
    )


def control_accounts(accounts: DataFrame, names: AccountNames) -> DataFrame:
    """Return the active top-level accounts for receivables, payables and undeposited funds.

    Receivable and payable accounts are per currency. Undeposited funds accounts cover all currencies
    and have a null ``currency_id``. Valid data has one account per company, role and currency.
    ``candidates`` counts the accounts in each such group, and ``position`` is the zero-based rank by id.
    """
    roles = F.array(
        F.when(F.col("account_type") == names.receivable_type, "receivable"),
        F.when(F.col("account_type") == names.payable_type, "payable"),
        F.when(F.col("account_sub_type") == names.undeposited_sub_type, "undeposited"),
    )
    role_window = Window.partitionBy(COMPANY, "role", "currency_id")
    return (
        accounts.filter("active AND NOT sub_account")
        .withColumn("role", F.explode(roles))
        .filter("role IS NOT NULL")
        .selectExpr(
            COMPANY,
            "role",
            "account_id",
            "IF(role = 'undeposited', NULL, currency_id) AS currency_id",
        )
        .withColumns(
            {
                "candidates": F.count("*").over(role_window),
                "position": F.row_number().over(
                    role_window.orderBy(*id_sort_keys("account_id"))
                )
                - 1,
            }
        )
    )


def default_tax_accounts(accounts: DataFrame, names: AccountNames) -> DataFrame:
    """Return each company's sales tax account, falling back to its global tax account.

    If several accounts share either name, each produces a row.
    """

    def find_by_name(name: str, alias: str) -> DataFrame:
        return (
            accounts.filter("active")
            .filter(F.col("name") == name)
            .selectExpr(COMPANY, f"account_id AS {alias}")
        )

    return (
        find_by_name(names.sales_tax_name, "sales_tax_account_id")
        .join(
            find_by_name(names.global_tax_name, "global_tax_account_id"),
            COMPANY,
            "full",
        )
        .selectExpr(
            "*", "coalesce(sales_tax_account_id, global_tax_account_id) AS account_id"
        )
    )


def agency_tax_accounts(
    tax_rates: DataFrame, accounts: DataFrame, names: AccountNames
) -> DataFrame:
    """Map each tax rate with an agency to its "<agency> Payable" account, falling back to the company default."""
    liabilities = accounts.filter("active AND classification = 'Liability'").selectExpr(
        COMPANY, "name AS payable_name", "account_id AS agency_account_id"
    )
    return (
        tax_rates.filter("tax_agency_id IS NOT NULL")
        .selectExpr(
            COMPANY,
            "tax_rate_id",
            "tax_agency_id",
            "concat(agency_name, ' Payable') AS payable_name",
        )
        .join(liabilities, ["payable_name", COMPANY], "left")
        .join(default_tax_accounts(accounts, names), COMPANY, "left")
        .selectExpr(
            COMPANY,
            "tax_rate_id",
            "tax_agency_id",
            "coalesce(agency_account_id, account_id) AS account_id",
            """CASE WHEN agency_account_id IS NOT NULL THEN 'agency'
                    WHEN sales_tax_account_id IS NOT NULL THEN 'sales_tax'
                    WHEN global_tax_account_id IS NOT NULL THEN 'global_tax' END AS matched_by""",
        )
    )


def bundle_income_accounts(
    bundle_items: DataFrame, items: DataFrame, accounts: DataFrame, names: AccountNames
) -> DataFrame:
    """Return the distinct income accounts of each bundle's components that are sold as products.

    ``items`` is the output of ``item_accounts``. The parent item's income account takes precedence when set.
    """
    product_income = accounts.filter(
        F.col("account_sub_type") == names.product_income_sub_type
    ).selectExpr("account_id AS income_account_id", COMPANY)
    product_items = items.join(
        product_income, ["income_account_id", COMPANY], "semi"
    ).selectExpr(
        "item_id",
        COMPANY,
        "coalesce(parent_income_account_id, income_account_id) AS account_id",
    )
    return (
        look_up(bundle_items, product_items, ["item_id", COMPANY])
        .filter("account_id IS NOT NULL")
        .selectExpr(COMPANY, "bundle_id", "account_id")
        .distinct()
    )


def _account_class() -> Column:
    branches = [
        f"WHEN '{type_name}' THEN '{class_name}'"
        for class_name, types in TYPES_BY_CLASS.items()
        for type_name in types
    ]
    return F.expr(
        f"coalesce(classification, CASE account_type {' '.join(branches)} END)"
    )
