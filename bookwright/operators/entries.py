"""First stage of posting: project wide document lines to narrow entries and join them to their headers.

Lines are scanned once and materialized with only the required columns. Only lines without an account need the
item lookup, and only bundle lines need the bundle lookup. All lines are then joined to their headers and bundle
components in a single salted join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.choice import value_by_type
from bookwright.functions.keys import (
    COMPANY,
    DOCUMENT_KEY,
    LINE_KEY,
    DIMENSION_COLUMNS,
    id_sort_keys,
)
from bookwright.operators import accounts
from bookwright.operators.joins import look_up, look_up_where, union_all
from bookwright.operators.posting_rules import (
    DEBIT,
    INVOICE_DISCOUNT_LABEL,
    LINE_CODINGS,
    TAX_INDEX_OFFSET,
)
from bookwright.operators.staging import (
    StagedTables,
    first_per_group,
    with_document_type,
)
from bookwright.parallel import locked_cached_property, run_concurrently
from bookwright.settings import Settings
from bookwright.sources.scratch import materialize

# Optional entry columns, in addition to the document key, line index, amount and account.
_OPTIONAL_COLUMNS = {
    **dict.fromkeys((*DIMENSION_COLUMNS, "side", "label", "bundle_id"), "STRING"),
    **dict.fromkeys(("is_tax", "classless"), "BOOLEAN"),
}
_BUNDLE_KEY = ["bundle_id", COMPANY]
_COMPONENT_COLUMNS = ("line_index", "amount", "class_id", "account_id")


class ItemAccounts:
    """Posting account lookups for items and bundles. Each lookup is built and materialized on first use."""

    def __init__(self, staged: StagedTables, settings: Settings) -> None:
        self._staged = staged
        self._settings = settings

    @locked_cached_property
    def items(self) -> DataFrame:
        """Each item's own accounts and those of its parent."""
        return materialize(
            accounts.item_accounts(self._staged.table("products")), "items"
        )

    @locked_cached_property
    def bundles(self) -> DataFrame:
        """Each bundle's income accounts as ``bundle_account_id``. Corrected mode keeps only the first."""
        staged = self._staged
        bundles = accounts.bundle_income_accounts(
            staged.table("bundle_items"),
            self.items,
            staged.table("accounts"),
            self._settings.names,
        )
        if self._settings.corrected:
            bundles = first_per_group(bundles, _BUNDLE_KEY, *id_sort_keys("account_id"))
        return materialize(
            bundles.withColumnRenamed("account_id", "bundle_account_id"), "bundles"
        )

    def prepare(self, txn_types: Sequence[str]) -> list[DataFrame]:
        """Eagerly build the lookups required by the given document types."""
        items = [self.items] if _has_item_lines(txn_types) else []
        return items + (
            [self.bundles] if "invoice" in txn_types and self._settings.bundles else []
        )


class Entries:
    """Assigns accounts to staged document lines and tax lines."""

    def __init__(
        self,
        staged: StagedTables,
        settings: Settings,
        lookups: ItemAccounts | None = None,
    ) -> None:
        self._staged = staged
        self._settings = settings
        self._lookups = lookups or ItemAccounts(staged, settings)

    def of(
        self, line_types: Sequence[str], tax_types: Sequence[str], headers: DataFrame
    ) -> DataFrame:
        """Build entries for the lines of ``line_types`` and the tax lines of ``tax_types``, joined to their headers."""
        entry_dfs = []
        if required_types := sorted({*line_types} | {"purchase"} & {*tax_types}):
            steps = {
                "lines": lambda: self._store(required_types),
                "lookups": lambda: self._lookups.prepare(required_types),
            }
            lines = run_concurrently(headers.sparkSession, steps)["lines"]
            if line_types:
                entry_dfs.append(self._line_entries(lines, line_types, headers))
            if "purchase" in tax_types:
                entry_dfs.append(self._purchase_tax(lines, headers))
        if tax_liability_types := [
            txn_type for txn_type in tax_types if txn_type != "purchase"
        ]:
            entry_dfs.append(
                self._tax_owed(tax_liability_types).join(headers, DOCUMENT_KEY)
            )
        entries = union_all(entry_dfs)
        missing_cols = {
            name: data_type
            for name, data_type in _OPTIONAL_COLUMNS.items()
            if name not in entries.columns
        }
        return entries.selectExpr(
            "*",
            *(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in missing_cols.items()
            ),
        )

    def _store(self, txn_types: Sequence[str]) -> DataFrame:
        """Materialize the deduplicated, postable lines with only the columns needed for posting."""
        coding_cols = {
            name: _line_coding_column(txn_types, name)
            for name in ("item_id", "account_id", "side", *DIMENSION_COLUMNS)
        }
        if "invoice" in txn_types:
            invoice_cols = [
                "detail_type",
                "discount_account_id",
                *["bundle_id"] * self._settings.bundles,
            ]
            coding_cols |= {
                name: value_by_type({"invoice": name}) for name in invoice_cols
            }
        raw_lines = self._staged.lines(
            txn_types,
            *(column.alias(name) for name, column in coding_cols.items()),
            *(
                _line_coding_column(txn_types, name).alias(name)
                for name in ("amount", "posts_if")
            ),
        )
        # Only journal lines specify a side. Without them the column would be NullType, which Parquet cannot store.
        typed_lines = raw_lines.withColumn("side", F.col("side").cast("string"))
        return materialize(typed_lines.filter("posts_if").drop("posts_if"), "lines")

    def _with_accounts(self, lines: DataFrame, txn_types: Sequence[str]) -> DataFrame:
        """Filter lines to ``txn_types`` and add ``item_account_id``. Bundle lines yield one row per bundle account."""
        lines = lines.filter(F.col("txn_type").isin(*txn_types))
        if not _has_item_lines(txn_types):
            return lines.selectExpr("*", "NULL AS item_account_id")
        bundle_dfs = []
        if "invoice" in txn_types and self._settings.bundles:
            bundle_dfs = [
                look_up(
                    lines.filter("bundle_id IS NOT NULL"),
                    self._lookups.bundles,
                    _BUNDLE_KEY,
                )
            ]
            lines = lines.filter("bundle_id IS NULL")
        needs_item_lookup = F.expr("account_id IS NULL AND item_id IS NOT NULL")
        lines_to_enrich = union_all([lines.filter(needs_item_lookup), *bundle_dfs])
        enriched_lines = look_up(
            lines_to_enrich,
            self._lookups.items,
            ["item_id", COMPANY],
            spread_by="txn_id",
        )
        lines = union_all([enriched_lines, lines.filter(~needs_item_lookup)])
        return lines.withColumn(
            "item_account_id", _line_coding_column(txn_types, "item_account_id")
        )

    def _line_entries(
        self, lines: DataFrame, txn_types: Sequence[str], headers: DataFrame
    ) -> DataFrame:
        lines = self._with_accounts(lines, txn_types)
        if "invoice" not in txn_types:
            return self._staged.join_headers(_coalesce_account_id(lines), headers)
        join_fn = (
            self._expand_bundles
            if self._settings.bundles
            else self._staged.join_headers
        )
        return self._apply_invoice_rules(join_fn(lines, headers))

    def _apply_invoice_rules(self, lines: DataFrame) -> DataFrame:
        """Drop invoice subtotals and lines with no account mapping, and post invoice discounts as debits.

        A parent item's income account always classifies a line as a sale, but is used as the posting
        account only when bundles are enabled. Lines of other document types pass through.
        """
        parent_account_expr = "IF(txn_type = 'invoice', parent_income_account_id, NULL)"
        if self._settings.bundles:
            account_expr = f"coalesce(account_id, {parent_account_expr}, item_account_id, bundle_account_id)"
        else:
            account_expr = "coalesce(account_id, item_account_id)"
        detail_type_expr = f"""CASE WHEN detail_type IS NOT NULL THEN detail_type
                        WHEN txn_type <> 'invoice' OR coalesce({account_expr}, {parent_account_expr}) IS NOT NULL THEN 'ordinary'
                        WHEN discount_account_id IS NOT NULL THEN 'DiscountLineDetail' END"""
        posting_exprs = {
            "account_id": f"coalesce({account_expr}, discount_account_id)",
            "side": f"IF(kind = 'DiscountLineDetail', '{DEBIT}', side)",
            "label": f"IF(kind = 'DiscountLineDetail', '{INVOICE_DISCOUNT_LABEL}', NULL)",
        }
        return (
            lines.selectExpr("*", f"{detail_type_expr} AS kind")
            .filter("kind NOT IN ('SubTotalLineDetail', 'NoAccountMapping')")
            .withColumns({name: F.expr(expr) for name, expr in posting_exprs.items()})
        )

    def _expand_bundles(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        """Join lines to headers and expand them to one row per component, whose values override the line's.

        In uncorrected mode, every line of an invoice is joined to all of that invoice's components.
        In corrected mode, each line is joined only to its own components.
        """
        components = with_document_type(self._staged.table("bundle_lines"))
        component_exprs = [f"{name} AS part_{name}" for name in _COMPONENT_COLUMNS]
        if self._settings.corrected:
            line_components = components.selectExpr(
                *DOCUMENT_KEY, "invoice_line_index AS line_index", *component_exprs
            )
            lines = look_up_where(
                lines, F.expr("txn_type <=> 'invoice'"), line_components, LINE_KEY
            )
            joined = self._staged.join_headers(lines, headers)
        else:
            # Materialize so the optimizer cannot fold the constant txn_type out of the join key and reshuffle the lines.
            invoice_components = materialize(
                components.selectExpr(*DOCUMENT_KEY, *component_exprs), "components"
            )
            joined = self._staged.join_headers(
                lines, headers, repeated_by="bundle_lines", details=invoice_components
            )
        return joined.withColumns(
            {
                name: F.expr(f"coalesce(part_{name}, {name})")
                for name in _COMPONENT_COLUMNS
            }
        )

    def _tax_lines(self, *txn_types: str) -> DataFrame:
        return self._staged.tax_lines(*txn_types).selectExpr(
            *DOCUMENT_KEY,
            f"line_index + {TAX_INDEX_OFFSET} AS line_index",
            "amount",
            "tax_rate_id",
            "true AS is_tax",
        )

    def _tax_owed(self, txn_types: Sequence[str]) -> DataFrame:
        """Build entries for tax posted to a tax account. Only invoice tax inherits the header's class."""
        chart = self._staged.table("accounts")
        account_names = self._settings.names
        if self._settings.tax_by_agency:
            join_keys = ["tax_rate_id", COMPANY]
            tax_accounts = accounts.agency_tax_accounts(
                self._staged.table("tax_rates"), chart, account_names
            )
        else:
            join_keys = [COMPANY]
            tax_accounts = accounts.default_tax_accounts(chart, account_names)
        # Duplicate account names fan out this lookup, so let AQE choose the join strategy from its runtime size.
        return (
            self._tax_lines(*txn_types)
            .filter("txn_type <> 'journal_entry' OR amount IS NOT NULL")
            .join(tax_accounts.selectExpr(*join_keys, "account_id"), join_keys, "left")
            .selectExpr(
                *LINE_KEY,
                "amount",
                "account_id",
                "is_tax",
                "txn_type <> 'invoice' AS classless",
            )
        )

    def _purchase_tax(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        """Post purchase tax as a cost to each line's account, or only to the first line's in corrected mode."""
        lines = _coalesce_account_id(self._with_accounts(lines, ["purchase"])).select(
            *LINE_KEY, "account_id", "class_id"
        )
        if self._settings.corrected:
            lines = first_per_group(lines, DOCUMENT_KEY, "line_index")
        tax_lines = self._tax_lines("purchase").selectExpr(
            *DOCUMENT_KEY, "line_index AS tax_index", "amount", "is_tax"
        )
        joined = self._staged.join_headers(
            lines, headers.join(tax_lines, DOCUMENT_KEY), repeated_by="tax_lines"
        )
        return joined.withColumn("line_index", F.col("tax_index"))


def _line_coding_column(txn_types: Sequence[str], attribute: str) -> Column:
    return value_by_type(
        {txn_type: getattr(LINE_CODINGS[txn_type], attribute) for txn_type in txn_types}
    )


def _has_item_lines(txn_types: Sequence[str]) -> bool:
    return any(LINE_CODINGS[txn_type].item_id for txn_type in txn_types)


def _coalesce_account_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("account_id", F.coalesce("account_id", "item_account_id"))
