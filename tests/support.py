"""Helpers for building small accounting test datasets and comparing results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from bookwright import Books, Settings, Source
from bookwright.cli import get_all_jobs
from bookwright.close import YearEndClose
from bookwright.sources.raw_schemas import RAW_SCHEMAS

SETTINGS = Settings(home_currency="USD", as_of=date(2025, 1, 1))
YEAR_END_CLOSE = YearEndClose(2024, run_at=datetime(2025, 1, 3, 12))
# All jobs by name, pinned to the sample data's year-end close dates, which the SQL definitions assume.
CLOSING_JOBS = {
    name: getattr(YEAR_END_CLOSE, name, job) for name, job in get_all_jobs().items()
}
_DEFAULTS = {
    "source_relation": "a",
    "sync_token": 0,
    "line_index": 0,
    "synced_at": "2024-01-01",
}

RECEIVABLE = 1
PAYABLE = 2
BANK = 3
INCOME = 4
EXPENSE = 5
DISCOUNTS = 6


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build a raw Arrow table from partial row dicts, casting ISO date strings and numeric amounts to the schema."""
    schema = RAW_SCHEMAS[table_name]
    assert all(name in schema.names for row in rows for name in row)
    typed_rows = [
        {
            field.name: _typed((_DEFAULTS | row).get(field.name), field.dataType)
            for field in schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_source(spark: SparkSession, **tables: list[dict]) -> Source:
    dataframes = {
        name: spark.createDataFrame(make_arrow_table(name, rows))
        for name, rows in tables.items()
    }
    return Source.frames(spark, **dataframes)


def make_books(
    spark: SparkSession, settings: Settings = SETTINGS, **tables: list[dict]
) -> Books:
    return Books.open(
        spark, make_source(spark, **{"accounts": chart(), **tables}), settings
    )


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def account(account_id: int, account_type: str | None, **more) -> dict:
    defaults = {"currency_id": "USD", "active": True, "sub_account": False}
    return {"account_id": account_id, "account_type": account_type, **defaults, **more}


def chart(**more) -> list[dict]:
    account_types = [
        "Accounts Receivable",
        "Accounts Payable",
        "Bank",
        "Income",
        "Expense",
        "Income",
    ]
    return [
        account(account_id, account_type, **more)
        for account_id, account_type in enumerate(account_types, 1)
    ]


def header(
    txn_type: str, txn_id: int = 1, on: str | None = "2024-01-15", **more
) -> dict:
    return {
        "txn_type": txn_type,
        "txn_id": txn_id,
        "transaction_date": on,
        "currency_id": "USD",
        **more,
    }


def make_line(
    txn_type: str, amount: float | None, txn_id: int = 1, index: int = 0, **more
) -> dict:
    return {
        "txn_type": txn_type,
        "txn_id": txn_id,
        "line_index": index,
        "amount": amount,
        **more,
    }


def link(
    txn_type: str, txn_id: int, linked_type: str, linked_id: int, index: int = 0
) -> dict:
    return dict(
        txn_type=txn_type,
        txn_id=txn_id,
        linked_type=linked_type,
        linked_id=linked_id,
        line_index=index,
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir / table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match in any order, counting duplicates. Floats are compared to ten significant digits."""
    column_names = sorted(expected.column_names)
    assert sorted(actual.column_names) == column_names

    def count_rows(table: pa.Table) -> Counter:
        return Counter(
            tuple(
                (
                    name,
                    (
                        f"{row[name] + 0:.9e}"
                        if isinstance(row[name], float)
                        else row[name]
                    ),
                )
                for name in column_names
            )
            for row in table.to_pylist()
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:2]}, {len(missing)} lacking {missing[:2]}"


def _typed(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return (
        datetime.fromisoformat(value)
        if isinstance(data_type, TimestampNTZType)
        else value
    )
