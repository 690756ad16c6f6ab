"""Test reading raw data from each supported source format."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bookwright import Books, EntityTables, Source, Warehouse
from bookwright.jobs import imports
from bookwright.sources.entity_layout import ENTITIES, entities_in_use
from bookwright.sources.raw_schemas import RAW_SCHEMAS
from tests.support import SETTINGS, make_df, values

# One company's replica as CSV, with the inconsistent ID and date formats typical of spreadsheet exports.
REPLICA_CSV_FILES = {
    "account": "id,account_type,currency_id,active,sub_account\n1,Accounts Receivable,USD,TRUE,false\nA4,Income,,,",
    "address": "id,line_1,line_2,city\n5,Quay 1,B,Bergen",
    "customer": "id,fully_qualified_name,active,taxable\n7,Fjord AS,true,true",
    "invoice": "id,customer_id,currency_id,transaction_date,billing_address_id,gone\n"
    "55.0,7.0,USD,2024-03-01 9:30:00,5,\n56,7,USD,2024-03-02,,true",
    "invoice_line": "invoice_id,index,amount,account_id\n55,0,12.5,A4\n56,0,99,A4",
    "invoice_linked_txn": "invoice_id,index,payment_id,estimate_id\n55,0,8,3",
    "payment": "id,total_amount,currency_id,transaction_date,deposit_to_account_id\n8,10,USD,2024-03-09,2",
    "payment_line": "payment_id,index,amount,invoice_id\n8,0,10,55",
    "credit_card_payment_txn": "id,amount,updated_at\n4,1,2024-01-01 1:00:00\n4,2,2024-01-02 1:00:00",
}


def write_files(directory, files, suffix=".csv"):
    directory.mkdir(parents=True)
    for name, text in files.items():
        (directory / f"{name}{suffix}").write_text(text + "\n", encoding="utf-8")
    return str(directory)


@pytest.fixture(scope="module")
def replicas(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("replicas")
    minimal_files = {
        "invoice": "currency_id,id\nUSD,55",
        "invoice_line": "index,invoice_id,account_id,amount\n0,55,A4,3",
    }
    company_dirs = {
        "north": write_files(root / "north", REPLICA_CSV_FILES),
        "south": write_files(root / "south", minimal_files),
    }
    return EntityTables.folders(spark, company_dirs, "csv", deleted_column="gone")


def test_missing_columns_are_null_and_unknown_columns_are_dropped(spark, tmp_path):
    pq.write_table(
        pa.table({"colour": ["red"], "item_id": [4], "source_relation": ["a"]}),
        tmp_path / "goods",
    )
    products_df = Source.folder(spark, tmp_path, names={"products": "goods"}).table(
        "products"
    )
    assert products_df.schema == RAW_SCHEMAS["products"]
    assert values(products_df, "item_id", "unit_price") == [(4, None)]


def test_reads_catalog_tables(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    goods_df = make_df(
        spark, [(40_000_000.0, 4, 2.5)], "id double, item_id int, unit_price double"
    )
    goods_df.selectExpr(
        "*", "TIMESTAMP '2024-01-01 03:00:00Z' AS loaded"
    ).write.saveAsTable("raw.goods")

    products_df = Source.catalog(spark, "raw", {"products": "goods"}).table("products")
    assert values(products_df, "item_id", "unit_price") == [(4, Decimal("2.5"))]
    entities = EntityTables.catalog(
        spark, {"a": "raw"}, {"item": "goods"}, synced_column="loaded"
    )
    products_df = entities.source().table("products")
    assert values(products_df, "item_id", "synced_at") == [
        ("40000000", datetime(2024, 1, 1, 3))
    ]


def test_builds_reports_from_entity_tables(spark, replicas):
    books = Books.open(
        spark, replicas.source(), SETTINGS.with_all_sources().but(corrected=True)
    )
    assert values(
        books.general_ledger(),
        "source_relation",
        "transaction_id",
        "account_id",
        "adjusted_amount",
    ) == [
        ("north", "4", None, -2),
        ("north", "4", None, -2),
        ("north", "55", "1", Decimal("12.5")),
        ("north", "55", "A4", Decimal("12.5")),
        ("north", "8", "1", -10),
        ("north", "8", "2", -10),
        ("south", "55", None, -3),
        ("south", "55", "A4", -3),
    ]
    columns = (
        "customer_vendor_name",
        "customer_vendor_address_line",
        "estimate_id",
        "total_current_payment",
    )
    assert values(books.ap_ar_report(), *columns) == [
        (None, None, None, 0),
        ("Fjord AS", "Quay 1B", "3", 10),
    ]


def test_entities_are_staged_with_their_declared_columns(spark, replicas, tmp_path):
    settings = SETTINGS.but(document_types={"invoice"}, bundles=False)
    counts_df = imports.stage_entity_tables(replicas, tmp_path, settings)
    assert values(
        counts_df.filter("entity = 'invoice'"), "source_relation", "staged_rows"
    ) == [("north", 1), ("south", 1)]
    entities = Warehouse(spark, tmp_path).section("entities")
    assert values(entities.read("customer"), "customer_id", "is_active", "taxable") == [
        ("7", True, True)
    ]
    assert entities.read("vendor").isEmpty()
    assert entities.snapshot("payment") is None


def test_staging_deduplicates_entities_and_drops_deleted_records(spark, tmp_path):
    files = {
        "invoice": "id,sync_token,balance,is_deleted,colour\n1,10,5,,red\n1,9,8,,\n1,10,5,,red\n2,1,3,true,\n2,0,3,,\n"
        ",0,1,,\n,0,2,,\n,0,2,,",
        "invoice_line": "invoice_id,index,amount\n1,0,5\n1,0,5\n1,1,5",
        "bundle": "id,active,updated_at\n7,true,2024-01-01\n7,false,2024-01-02",
        "tax_agency": "id,tax_tracked_on_sales\n3,TRUE",
        "credit_card_payment_txn": "id,sync_token,amount,updated_at,is_deleted\n4,0,1,2024-01-01,\n4,1,2,2024-01-01,\n"
        "4,1,2,2024-01-01,\n4,2,3,2024-01-02,\n5,0,1,2024-01-01,\n5,1,1,2024-01-02,true",
    }
    get_staged = EntityTables.folders(
        spark, {"a": write_files(tmp_path / "a", files)}, "csv"
    ).staged
    assert values(get_staged("invoice"), "invoice_id", "balance") == [
        (None, 1),
        (None, 2),
        ("1", 5),
    ]
    assert (
        "colour" not in get_staged("invoice").columns
        and ("due_date", "date") in get_staged("invoice").dtypes
    )
    assert values(get_staged("invoice_line"), "invoice_id", "index") == [
        ("1", 0),
        ("1", 1),
    ]
    assert values(
        get_staged("bundle"), "bundle_id", "is_active", "fully_qualified_name"
    ) == [("7", False, None)]
    assert values(
        get_staged("tax_agency"), "tax_agency_id", "tax_tracked_on_sales"
    ) == [("3", True)]
    card_payments = values(
        get_staged("credit_card_payment_txn"),
        "credit_card_payment_id",
        "amount",
        "is_most_recent_record",
    )
    assert card_payments == [("4", 1, False), ("4", 2, True), ("4", 3, True)]


def test_every_entity_is_configurable_or_always_enabled():
    assert (
        entities_in_use(SETTINGS.with_all_sources()) == list(ENTITIES)
        and len(ENTITIES) == 47
    )
    minimal_settings = SETTINGS.but(
        document_types=(), bundles=False, departments=False, addresses=False
    )
    assert entities_in_use(minimal_settings) == [
        "account",
        "customer",
        "item",
        "vendor",
    ]


def test_export_columns_are_resolved_by_csv_header(spark, tmp_path):
    long_id = "1234567890123456789012345"
    write_files(
        tmp_path / "a+b Ltd",
        {"old": "txn_id,total_amount\n1,2.50", "new": 'note,txn_id\n"x,""y",2'},
    )
    write_files(
        tmp_path / "company=c%2Fd",
        {"all": f"\N{BOM}TRANSACTION_DATE,txn_id\n2024-02-29 9:30:00,{long_id}.0"},
    )
    write_files(
        tmp_path / "e",
        {"none": "txn_id", "some": "is_deleted,txn_id,total_amount\nTRUE,3,1\n,4,n/a"},
    )
    exports_df = imports.union_company_exports(spark, str(tmp_path))
    assert values(
        exports_df, "source_relation", "txn_id", "transaction_date", "total_amount"
    ) == [
        ("a+b Ltd", "1", None, Decimal("2.5")),
        ("a+b Ltd", "2", None, None),
        ("c/d", long_id, date(2024, 2, 29), None),
        ("e", "4", None, None),
    ]


def test_exports_support_multiline_quoted_fields(spark, tmp_path):
    write_files(
        tmp_path / "a [old] {x}",
        {"notes": 'txn_id,note,total_amount\n1,"first\nsecond",5.00', "blank": ""},
    )
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "packed.csv.gz").write_bytes(
        gzip.compress(b"\r\ntotal_amount,txn_id\r\n7,2\r\n")
    )
    exports_df = imports.union_company_exports(spark, str(tmp_path))
    assert values(exports_df, "source_relation", "txn_id", "total_amount") == [
        ("a [old] {x}", "1", 5),
        ("b", "2", 7),
    ]


def test_loading_rules_preserves_text_and_flags_invalid_rules(spark, tmp_path):
    files = {
        "ordinal": "rule_id,account_number,account_type,ordinal\n1,0990,,1\n2,990,,\n3,,Bank,3\n4,7,Bank,4",
        "cash": 'rule_id,account_type,cash_flow_type,ordinal\n5,Bank," Held, ""for now""",1\n6,bank,,2',
    }
    rules_dir = write_files(tmp_path / "rules", files)
    rules_df = imports.load_report_rules(
        spark, f"{rules_dir}/ordinal.csv", f"{rules_dir}/cash.csv"
    )
    assert values(
        rules_df, "rule_id", "account_number", "cash_flow_type", "problem"
    ) == [
        (1, "0990", None, None),
        (2, "990", None, "missing_value"),
        (3, None, None, "repeated_selector"),
        (4, "7", None, "selector_count"),
        (5, None, ' Held, "for now"', None),
        (6, None, None, "missing_value"),
    ]
