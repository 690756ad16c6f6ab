"""Key columns of the data model. IDs are unique only within a company, so every key includes the company."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Put the most selective column first, because Spark's sort compares a prefix of the first column.
COMPANY = "source_relation"
DOCUMENT_KEY = ["txn_id", COMPANY, "txn_type"]
LINE_KEY = [*DOCUMENT_KEY, "line_index"]
ACCOUNT_KEY = ["account_id", COMPANY]
SERIES_KEY = [*ACCOUNT_KEY, "class_id"]
ENTRY_KEY = ["transaction_id", COMPANY, "transaction_index"]
LEG_KEY = [*ENTRY_KEY, "account_id", "transaction_type", "transaction_source"]

# Dimension foreign keys of a line or leg, excluding the account.
DIMENSION_COLUMNS = ("class_id", "customer_id", "vendor_id", "department_id")


def surrogate_key(*columns: str) -> Column:
    """Return a deterministic MD5 hash of the given columns.

    Each value is length-prefixed, so nulls and embedded delimiters cannot cause
    two different keys to collide.
    """
    parts_sql = ", ".join(
        f"coalesce(concat(length(string({name})), ':', string({name})), '-')"
        for name in columns
    )
    return F.expr(f"md5(concat({parts_sql}))")


def numeric_id(column: str) -> Column:
    """Cast a string ID to ``BIGINT``, returning null if the cast fails."""
    return F.expr(f"try_cast({column} AS BIGINT)")


def id_sort_keys(column: str) -> list[Column]:
    """Return sort keys that order string IDs numerically, so that 9 comes before 10."""
    return [numeric_id(column), F.col(column)]
