"""Permissive parsers that convert strings to typed values. Malformed input becomes null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
)

_WHOLE_NUMBER_PATTERN = r"\A([0-9]+)(?:\.0)?\z"
_DECIMAL_NUMBER_PATTERN = (
    r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?\z"
)
_LEADING_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ZERO_FRACTION_PATTERN = r"\A(-?[0-9]+)\.0+\z"


def parse_digits(column: Column) -> Column:
    """Extract the digits from a digits-only string with an optional ``.0`` suffix, or return null."""
    return F.nullif(F.regexp_extract(column, _WHOLE_NUMBER_PATTERN, 1), F.lit(""))


def parse_decimal(column: Column, data_type: DecimalType) -> Column:
    """Parse a number without thousands separators, rounding to the scale of ``data_type``."""
    return F.regexp_extract(column, _DECIMAL_NUMBER_PATTERN, 0).try_cast(data_type)


def parse_date(column: Column) -> Column:
    """Parse a leading YYYY-MM-DD date, ignoring any time component."""
    return F.regexp_extract(column, _LEADING_DATE_PATTERN, 0).try_cast("date")


def parse_id(column: Column) -> Column:
    """Strip the ``.0`` suffix that spreadsheets append to IDs. The result stays a string to avoid precision loss."""
    return F.regexp_replace(column, _ZERO_FRACTION_PATTERN, "$1")


def parse_as(column: Column, target_field: StructField) -> Column:
    """Parse a string column into the data type of ``target_field``."""
    if isinstance(target_field.dataType, StringType):
        return parse_id(column) if target_field.name.endswith("_id") else column
    if isinstance(target_field.dataType, DateType):
        return parse_date(column)
    if isinstance(target_field.dataType, DecimalType):
        return parse_decimal(column, target_field.dataType)
    if isinstance(target_field.dataType, IntegralType):
        return parse_id(column).try_cast(target_field.dataType)
    return column.try_cast(target_field.dataType)
