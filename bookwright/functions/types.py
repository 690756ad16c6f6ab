"""Column data types and schema helpers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Use decimals for money so that totals do not depend on how rows are partitioned.
MONEY = DecimalType(19, 4)
RATE = DecimalType(18, 8)
QUANTITY = DecimalType(18, 8)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(
    table_schema: StructType, *column_names: str
) -> dict[str, DataType]:
    """Map the given columns (all by default) to their data types, for unpacking into ``schema``."""
    return {
        name: table_schema[name].dataType for name in column_names or table_schema.names
    }


def create_empty_df(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).limit(0).select().to(schema(**get_column_types(table_schema)))
