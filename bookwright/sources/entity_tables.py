"""Readers for replicas with one table per entity per company, such as ``invoice`` and ``invoice_line``."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StringType,
    StructField,
    TimestampType,
)

from bookwright.functions.keys import COMPANY
from bookwright.functions.parsing import parse_as, parse_id
from bookwright.functions.types import (
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP,
    get_column_types,
    create_empty_df,
    schema,
)
from bookwright.operators.joins import join_null_safe, look_up, union_all
from bookwright.operators.staging import drop_deleted, first_per_group
from bookwright.sources.entity_columns import record_key, replica_name, staged_schema
from bookwright.sources.entity_layout import ENTITIES
from bookwright.sources.files import FileSystem
from bookwright.sources.raw_schemas import ADDRESS, RAW_SCHEMAS, entity_column
from bookwright.sources.source import Source

# Sort columns that determine the latest version of a record. A deletion wins a tie.
_VERSION_ORDER = {
    "sync_token": LONG,
    "updated_at": TIMESTAMP,
    "synced_at": TIMESTAMP,
    "is_deleted": BOOLEAN,
}
_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


class EntityTables:
    """Entity tables unioned across companies, cast to their declared types and tagged with ``source_relation``.

    ``companies`` maps each company to a location, and ``load_table(location, entity)`` returns the
    table at that location or None. Each location adds a scan to the query plan, so large numbers of companies
    should share one: an existing ``source_relation`` column is preserved. ``deleted_column`` and ``synced_column``
    name the replication tool's soft-delete flag and ingestion timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        companies: Mapping[str, str],
        load_table: Callable[[str, str], DataFrame | None],
        deleted_column: str = "is_deleted",
        synced_column: str = "synced_at",
    ) -> None:
        self.spark = spark
        self._companies = companies
        self._open_table = load_table
        self._renames = {deleted_column: "is_deleted", synced_column: "synced_at"}

    @classmethod
    def folders(
        cls,
        spark: SparkSession,
        companies: Mapping[str, str],
        file_format: str = "parquet",
        names: Mapping[str, str] | None = None,
        **metadata_columns: str,
    ) -> EntityTables:
        """Create a reader for ``<company directory>/<entity>.<format>``. ``names`` overrides the file names."""

        def load_table(directory: str, entity: str) -> DataFrame | None:
            path = f"{directory}/{(names or {}).get(entity, f'{entity}.{file_format}')}"
            if not FileSystem(spark.sparkContext, directory).exists(path):
                return None
            return (
                spark.read.format(file_format)
                .options(**(_CSV_OPTIONS if file_format == "csv" else {}))
                .load(path)
            )

        return cls(spark, companies, load_table, **metadata_columns)

    @classmethod
    def catalog(
        cls,
        spark: SparkSession,
        companies: Mapping[str, str],
        names: Mapping[str, str] | None = None,
        **metadata_columns: str,
    ) -> EntityTables:
        """Create a reader for tables stored in one catalog database per company."""

        def load_table(database: str, entity: str) -> DataFrame | None:
            table_name = f"{database}.{(names or {}).get(entity, entity)}"
            return (
                spark.table(table_name)
                if spark.catalog.tableExists(table_name)
                else None
            )

        return cls(spark, companies, load_table, **metadata_columns)

    def read(self, entity: str) -> DataFrame:
        """Read an entity for all companies. Return an empty DataFrame with the declared schema if none has it."""
        staged_types = {
            replica_name(entity, field.name): field.dataType
            for field in staged_schema(entity)
        }
        declared_types = staged_types | ENTITIES[entity].columns
        company_dfs = {
            company: self._open_table(location, entity)
            for company, location in self._companies.items()
        }
        typed_dfs = [
            self._typed(df, company, declared_types)
            for company, df in company_dfs.items()
            if df is not None
        ]
        return (
            union_all(typed_dfs)
            if typed_dfs
            else create_empty_df(self.spark, schema(**declared_types))
        )

    def staged(self, entity: str) -> DataFrame:
        """Return the latest version of each non-deleted record, in the entity's staged schema.

        Card payments keep all versions, with ``is_most_recent_record`` set on the latest per ``updated_at``.
        Records with a null key column cannot be matched across versions, so only exact duplicates are dropped.
        """
        output_schema = staged_schema(entity)
        key_columns = record_key(entity)
        staged_types = {
            replica_name(entity, field.name): field.dataType for field in output_schema
        }
        df = self.read(entity).to(schema(**_VERSION_ORDER | staged_types))
        latest_first = [
            F.col(name).try_cast(data_type).desc()
            for name, data_type in _VERSION_ORDER.items()
        ]
        key_not_null_sql = (
            " AND ".join(f"{name} IS NOT NULL" for name in key_columns) or "false"
        )
        df = df.withColumn(
            "_content",
            F.expr(f"IF({key_not_null_sql}, NULL, struct({', '.join(staged_types)}))"),
        )
        dedup_key = [*key_columns, COMPANY, "_content"]
        active_df = drop_deleted(first_per_group(df, dedup_key, *latest_first))
        if "is_most_recent_record" in staged_types:
            versions_df = first_per_group(
                df, [*dedup_key, "updated_at", "sync_token"], *latest_first
            )
            is_latest = (
                F.row_number().over(
                    Window.partitionBy(*dedup_key, "updated_at").orderBy(*latest_first)
                )
                == 1
            )
            flagged_df = versions_df.withColumn("is_most_recent_record", is_latest)
            active_df = drop_deleted(
                join_null_safe(
                    flagged_df, active_df.select(*dedup_key), dedup_key, "semi"
                )
            )
        return active_df.select(*staged_types).toDF(*output_schema.names)

    def source(self) -> Source:
        """Return a Source that maps the entities to the raw tables used by every job."""
        return Source(self.spark, self._raw_table)

    def _typed(
        self, df: DataFrame, company: str, declared_types: Mapping[str, DataType]
    ) -> DataFrame:
        df = df.withColumnsRenamed(self._renames)
        df = df.toDF(*(name.lower() for name in df.columns))
        company_column = (
            F.coalesce(COMPANY, F.lit(company))
            if COMPANY in df.columns
            else F.lit(company)
        )
        typed_columns = (
            _cast(field, declared_types).alias(field.name)
            for field in df.schema
            if field.name != COMPANY
        )
        return df.select(*typed_columns, company_column.alias(COMPANY))

    def _declared(self, entity: str) -> DataFrame:
        return _with_missing_columns(self.read(entity), ENTITIES[entity].columns)

    def _raw_table(self, table: str) -> DataFrame:
        entity_dfs = [
            self._fold(name)
            for name, entity in ENTITIES.items()
            if entity.table == table
        ]
        df = (
            union_all(entity_dfs)
            if entity_dfs
            else create_empty_df(self.spark, RAW_SCHEMAS[table])
        )
        return _with_missing_columns(
            df, get_column_types(RAW_SCHEMAS[table])
        ).selectExpr(*RAW_SCHEMAS[table].names)

    def _fold(self, entity_name: str) -> DataFrame:
        entity = ENTITIES[entity_name]
        df = self._declared(entity_name)
        column_exprs = {
            column: entity.spelled.get(column, column)
            for column in entity.shared_columns
        }
        if entity.kind:
            column_exprs[entity_column(entity.table)] = f"'{entity.kind}'"
        if "sync_token" in column_exprs:
            # If a versioned table has no sync token, order its versions by update time.
            updated_seconds_sql = (
                "int(timestampdiff(SECOND, TIMESTAMP_NTZ '2000-01-01', updated_at))"
            )
            column_exprs["sync_token"] = (
                f"coalesce(sync_token, {updated_seconds_sql}, 0)"
            )
        if "billing_address_id" in entity.more:
            address_sql = f"struct({', '.join(ADDRESS.names)}) AS found_address"
            addresses_df = self._declared("address").selectExpr(
                "id AS billing_address_id", COMPANY, address_sql
            )
            df = look_up(
                df, addresses_df, ["billing_address_id", COMPANY], spread_by="id"
            )
            column_exprs["billing_address"] = "found_address"
        if entity_name == "tax_rate":
            agencies_df = self._declared("tax_agency").selectExpr(
                "id AS tax_agency_id", COMPANY, "display_name AS agency"
            )
            df = look_up(df, agencies_df, ["tax_agency_id", COMPANY])
            column_exprs["agency_name"] = "agency"
        if entity.links:
            link_structs_sql = ", ".join(
                f"struct('{link_type}' AS type, {link_type}_id AS id)"
                for link_type in entity.links
            )
            targets_sql = (
                f"filter(array({link_structs_sql}), target -> target.id IS NOT NULL)"
            )
            # A link row may reference several documents, but a line has one amount and therefore one target.
            target_sql = (
                f"explode_outer({targets_sql})"
                if entity.table == "txn_links"
                else f"get({targets_sql}, 0)"
            )
            df = df.selectExpr("*", f"{target_sql} AS target")
            column_exprs |= {"linked_type": "target.type", "linked_id": "target.id"}
        return df.selectExpr(
            COMPANY, *(f"{expr} AS {column}" for column, expr in column_exprs.items())
        )


def _with_missing_columns(
    df: DataFrame, column_types: Mapping[str, DataType]
) -> DataFrame:
    missing_types = {
        name: data_type
        for name, data_type in column_types.items()
        if name not in df.columns
    }
    return df.to(schema(**get_column_types(df.schema), **missing_types))


def _cast(field: StructField, declared_types: Mapping[str, DataType]) -> Column:
    """Cast a column to its declared type. If undeclared, infer the type from its name or leave it unchanged."""
    column = F.col(f"`{field.name}`")
    is_id = field.name == "id" or field.name.endswith("_id")
    target_type = declared_types.get(
        field.name,
        TEXT if is_id else TIMESTAMP if field.name.endswith("_at") else field.dataType,
    )
    if isinstance(field.dataType, StringType):
        return (
            parse_id(column)
            if is_id
            else parse_as(column, StructField(field.name, target_type))
        )
    if is_id and isinstance(field.dataType, FractionalType):
        return column.cast("decimal(38, 0)").cast(TEXT)
    if isinstance(field.dataType, TimestampType) and target_type != field.dataType:
        return F.to_utc_timestamp(column, F.current_timezone()).cast(target_type)
    return column.cast(target_type)
