"""Readers for manually maintained CSV files of report rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.parsing import parse_as
from bookwright.functions.types import TEXT, schema
from bookwright.sources.raw_schemas import RAW_SCHEMAS
from bookwright.sources.source import Source

RULE_TABLE = "report_rules"
RULE_SETS = ("ordinal", "cash_flow")

# Spreadsheet-style CSV: quotes are escaped by doubling, and quoted fields may span lines.
_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def read_rule_file(spark: SparkSession, path: str, rule_set: str) -> DataFrame:
    """Read rules from a CSV file, or from a directory of files with the same header.

    Columns are matched by name and parsed to the declared types of the ``report_rules`` table. The schema
    is never inferred, so account numbers keep their leading zeros. Missing columns and empty
    fields are null.
    """
    target_schema = RAW_SCHEMAS[RULE_TABLE]
    csv_columns = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    raw_df = (
        spark.read.options(**_CSV_OPTIONS, enforceSchema=False)
        .schema(schema(**dict.fromkeys(csv_columns, TEXT)))
        .csv(path)
    )
    parsed_columns = [
        parse_as(F.expr(f"nullif({field.name}, '')"), field).alias(field.name)
        for field in target_schema
        if field.name in csv_columns and field.name != "rule_set"
    ]
    return raw_df.select(F.lit(rule_set).alias("rule_set"), *parsed_columns).to(
        target_schema
    )


def find_rules(source: Source, location: str | None, rule_set: str) -> DataFrame | None:
    """Load a rule set from the source's rule table or from CSV files. Return None if no location is configured."""
    if location is None:
        return None
    if location == RULE_TABLE:
        return source.table(RULE_TABLE).filter(F.col("rule_set") == rule_set)
    return read_rule_file(source.spark, location, rule_set)
