"""User-defined rules that order statement lines and assign cash flow types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.operators.joins import look_up

# Account columns that a rule can match on, from most to least specific.
SELECTORS = ("account_number", "account_sub_type", "account_type", "account_class")


def apply_rules(
    df: DataFrame, rules: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add columns, taking each from the most specific matching rule that has a non-null value for it.

    ``output_cols`` maps each new column to a column of ``rules``. Unmatched rows get null.
    Rules with duplicate selector values fan out the rows they match; ``audit_rules`` detects such rules.
    """
    for selector in SELECTORS:
        value_exprs = (
            f"{column} AS _{name}_by_{selector}" for name, column in output_cols.items()
        )
        df = look_up(
            df,
            rules.selectExpr(selector, *value_exprs),
            [selector],
            spread_by="account_id",
        )
    candidates = {
        name: [f"_{name}_by_{selector}" for selector in SELECTORS]
        for name in output_cols
    }
    return df.withColumns(
        {name: F.coalesce(*columns) for name, columns in candidates.items()}
    ).drop(*(column for columns in candidates.values() for column in columns))


def audit_rules(rules: DataFrame) -> DataFrame:
    """Validate rules, adding a ``problem`` column with the failure reason, or null if the rule is valid."""
    is_duplicate = " OR ".join(
        f"count({name}) OVER (PARTITION BY rule_set, {name}) > 1" for name in SELECTORS
    )
    selector_count = " + ".join(f"int({name} IS NOT NULL)" for name in SELECTORS)
    return rules.selectExpr(
        "*",
        f"""CASE WHEN {selector_count} <> 1 THEN 'selector_count'
                 WHEN ordinal IS NULL OR (rule_set = 'cash_flow' AND cash_flow_type IS NULL) THEN 'missing_value'
                 WHEN {is_duplicate} THEN 'repeated_selector' END AS problem""",
    )
