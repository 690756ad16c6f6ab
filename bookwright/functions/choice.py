"""CASE expressions that select a value by document type, so all types are processed in a single pass."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL expressions to coalesce, in priority order.
Choice = tuple[str, ...]


def value_by_type(exprs_by_type: Mapping[str, str | Choice]) -> Column:
    """Return the value of the expression mapped to the row's ``txn_type``, or null for unmapped types."""
    types_by_sql = defaultdict(list)
    for txn_type, expr in exprs_by_type.items():
        if expr:
            value_sql = (
                expr if isinstance(expr, str) else f"coalesce({', '.join(expr)})"
            )
            types_by_sql[value_sql].append(f"'{txn_type}'")
    when_clauses = [
        f"WHEN txn_type IN ({', '.join(types)}) THEN {value_sql}"
        for value_sql, types in types_by_sql.items()
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} END" if when_clauses else "NULL")


def label_by_type(labels: Mapping[str, str | None]) -> Column:
    """Map each ``txn_type`` to a string literal."""
    return value_by_type(
        {txn_type: f"'{label}'" for txn_type, label in labels.items() if label}
    )
