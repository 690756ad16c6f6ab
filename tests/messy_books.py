"""Generate random raw tables that satisfy only the key constraints. All values are synthetic test data.

Columns are populated regardless of document type, IDs are sampled from small ranges to force collisions,
and a third of the rows share one key to simulate skew.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from bookwright.operators.accounts import TYPES_BY_CLASS
from bookwright.settings import DOCUMENT_TYPES
from bookwright.sources.raw_schemas import RAW_SCHEMAS

_DOCUMENT_KEYS = ("source_relation", "txn_type", "txn_id")
# Per table: (number of rows to generate, key columns, whether to inject duplicates).
_TABLE_SPECS = {
    "txn_headers": (1500, (*_DOCUMENT_KEYS, "sync_token"), True),
    "txn_lines": (3000, (*_DOCUMENT_KEYS, "line_index"), True),
    "bundle_lines": (25, ("source_relation", "txn_id", "line_index"), False),
    "tax_lines": (300, (*_DOCUMENT_KEYS, "line_index"), False),
    "txn_links": (500, (*_DOCUMENT_KEYS, "line_index"), False),
    "sync_feed": (300, ("feed_id",), True),
    "parties": (150, ("source_relation", "party_type", "party_id"), False),
    "products": (60, ("source_relation", "item_id"), False),
    "bundle_items": (80, (), True),
    "accounts": (120, ("source_relation", "account_id"), False),
    "tax_rates": (40, ("source_relation", "tax_rate_id"), False),
    "report_rules": (16, ("rule_id",), False),
    "exchange_rates": (60, ("rate_id", "currency_id", "rate_date"), False),
}
_NON_NULL_COLUMNS = {
    "source_relation",
    "synced_at",
    "received_at",
    "txn_type",
    "rule_set",
}
_RARELY_NULL_COLUMNS = {
    "amount",
    "total_amount",
    "transaction_date",
    "due_date",
    "linked_type",
    "linked_id",
    "payload",
    "active",
}
_TXN_TYPES = sorted(DOCUMENT_TYPES) + ["invoice", "payment", "bill", "bill_payment"] * 3
_ACCOUNT_TYPES = [
    account_type
    for account_types in TYPES_BY_CLASS.values()
    for account_type in account_types
]
_SAMPLE_STRINGS = [
    "",
    " ",
    "Plain",
    'with "quotes", a comma',
    "two\nlines",
    "Ünï 字",
    "back\\slash",
    " padded ",
]
_CHOICES_BY_COLUMN = {
    "source_relation": ["north_1", "north_1", "South 5", "é+9%"],
    "txn_type": _TXN_TYPES,
    "linked_type": _TXN_TYPES + ["estimate"] * 3,
    "party_type": ["customer", "vendor", "department"],
    "rule_set": ["ordinal", "cash_flow"],
    "currency_id": ["USD", "USD", "EUR", "usd"],
    "doc_number": ["A-1", "a1", "A1 ", "é1", "--"],
    "detail_type": [
        None,
        None,
        "SalesItemLineDetail",
        "DiscountLineDetail",
        "SubTotalLineDetail",
        "NoAccountMapping",
    ],
    "posting_type": ["Debit", "CREDIT", "credit", " debit"],
    "account_type": _ACCOUNT_TYPES
    + ["Accounts Receivable", "Accounts Payable", "Income"] * 4
    + ["bank"],
    "account_sub_type": [
        "UndepositedFunds",
        "SalesOfProductIncome",
        "RetainedEarnings",
    ],
    "classification": [*TYPES_BY_CLASS, "Expense", "asset"],
    "account_class": [*TYPES_BY_CLASS],
    "account_number": ["0100", "100", "9999-01"],
    "name": [
        "Sales Tax Payable",
        "Global Tax Payable",
        "State Payable",
        "Net Income Adjustment",
        *_SAMPLE_STRINGS,
    ],
    "agency_name": ["State", "state"],
    "is_deleted": [False] * 5 + [True],
    "active": [True] * 5 + [False],
    "sub_account": [False] * 3 + [True],
}


def write_messy_books(output_dir: Path, seed: int, share: float = 1) -> Path:
    """Write all raw tables to ``output_dir`` as Parquet. ``share`` scales the row counts; 0 writes empty tables."""
    rng = random.Random(seed)
    for table, (num_rows, key_columns, has_duplicates) in _TABLE_SPECS.items():
        generated_rows = [
            _row(rng, RAW_SCHEMAS[table], {*(key_columns or ["bundle_id"])})
            for _ in range(int(num_rows * share))
        ]
        rows = (
            list(
                {
                    tuple(row[name] for name in key_columns): row
                    for row in generated_rows
                }.values()
            )
            if key_columns
            else generated_rows
        )
        if has_duplicates:
            rows += rng.sample(rows, len(rows) // 10) + rows[:1] * 50
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[table])),
            output_dir / f"{table}.parquet",
        )
    return output_dir


def _row(rng: random.Random, schema: StructType, key_columns: set[str]) -> dict:
    def should_be_null(name: str) -> bool:
        return name not in key_columns | _NON_NULL_COLUMNS and rng.random() < (
            0.1 if name in _RARELY_NULL_COLUMNS else 0.35
        )

    return {
        field.name: None if should_be_null(field.name) else _generate_value(rng, field)
        for field in schema
    }


def _generate_value(rng: random.Random, field: StructField) -> object:
    if field.name in _CHOICES_BY_COLUMN:
        return rng.choice(_CHOICES_BY_COLUMN[field.name])
    if field.name in ("feed_id", "rule_id", "rate_id"):
        return rng.randrange(10**6)
    if field.name == "payload":
        return _generate_payload(rng)
    match field.dataType:
        case LongType():
            return (
                2
                if rng.random() < 1 / 3
                else rng.choice([*range(13), 100, 9999, 2**53 + 1])
            )
        case IntegerType():
            return rng.choice(
                [*range(12), 10_000, 2**31 - 1]
                if field.name == "line_index"
                else range(12)
            )
        case BooleanType():
            return rng.random() < 0.5
        case DateType():
            return date(2025, 1, 20) - timedelta(
                days=rng.randrange(rng.choice([80, 1200]))
            )
        case TimestampNTZType():
            return datetime(2024, 12, 1) + timedelta(
                hours=rng.randrange(-30, 30) * 27, microseconds=rng.randrange(2)
            )
        case DecimalType(scale=8):
            return Decimal(
                rng.choice([100_500_000, 0, rng.randrange(300_000_000)])
            ).scaleb(-8)
        case DecimalType(precision=precision):
            large_value = 10 ** min(precision, 7) - 1
            return Decimal(
                rng.choice(
                    [0, 1, 500, 500, large_value, *rng.sample(range(-2000, 9000), 5)]
                )
            ).scaleb(-2)
        case StructType():
            return _row(rng, field.dataType, set())
    return rng.choice(_SAMPLE_STRINGS)


def _generate_payload(rng: random.Random) -> str:
    ids = [3, "3", "10.0", 7.0, "", "x", -1, 1.5, None]
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-03-01 9:30:00",
        "2024-3-1",
        "01/03/2024",
        5,
        None,
    ]
    amounts = [
        1.5,
        "2.00005",
        "-2.00005",
        -3,
        "1,000.00",
        "n/a",
        "",
        10**16,
        True,
        None,
    ]
    choices_by_field = {
        "sync_token": [*range(14), "13", "12.0", "v2", 2**31],
        **dict.fromkeys(("transaction_date", "due_date"), dates),
        **dict.fromkeys(("customer_id", "vendor_id"), ids),
        **dict.fromkeys(("total_amount", "balance", "exchange_rate"), amounts),
        "currency_id": ["USD", " eur", "", None],
        "is_deleted": [True, False, False, "TRUE", "false", "yes", 1, None],
        "Balance": [99],
        "nested": [{"sync_token": 99}],
    }
    payload = json.dumps(
        {
            name: rng.choice(values)
            for name, values in choices_by_field.items()
            if rng.random() < 0.9
        }
    )
    truncated = payload[: rng.randrange(len(payload))]
    malformed_payloads = [
        truncated,
        payload + " x",
        f"{payload},{payload}",
        f"[{payload}]",
        payload.replace('"', "'"),
        "7",
    ]
    return rng.choice(malformed_payloads) if rng.random() < 0.2 else payload
