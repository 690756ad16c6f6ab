"""Publish multiple builds from one source, computing shared intermediate results only once."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from bookwright import schemas
from bookwright.functions.keys import DOCUMENT_KEY
from bookwright.operators.accounts import classify_accounts
from bookwright.operators.entries import ItemAccounts
from bookwright.operators.posting_rules import RULES
from bookwright.operators.postings import POSTING_RULES, enabled_rules, post
from bookwright.operators.staging import StagedTables
from bookwright.parallel import run_concurrently
from bookwright.plans.books import Books
from bookwright.plans.build import publish_reports
from bookwright.plans.validation import COMPARED_REPORTS
from bookwright.settings import Settings
from bookwright.sources.scratch import DENSE_CODEC, materialize, scratch_folder
from bookwright.sources.warehouse import Warehouse
from bookwright.sources.writers import unsorted_writes

_STATEMENT_COLUMN = "financial_statement_helper"
# These rules depend only on the home currency and account name settings. The other rules, including all tax
# rules, also depend on the corrected, bundles and tax agency settings.
_PLAIN_RULES = [
    rule for rule in RULES if rule not in ("invoice", "credit_card_payment")
]
# The header columns required for posting.
_HEADER_COLUMNS = {
    *DOCUMENT_KEY,
    *("transaction_date", "created_at", "updated_at", "credit"),
    *("total_amount", "home_total_amount", "currency_id", "exchange_rate"),
    *(
        name
        for rule in RULES.values()
        for name in (*rule.account_id, *rule.offset, *rule.tags)
    ),
}


def publish_builds(
    staged: StagedTables, warehouse: Warehouse, builds: Mapping[str, Settings]
) -> dict[str, dict[str, DataFrame]]:
    """Publish each build's ``COMPARED_REPORTS`` to the section named after it and return the stored tables."""
    spark = warehouse.spark

    def write_legs(build_name: str, rules: Sequence[str]) -> str:
        path = scratch_folder(spark, "legs")
        post(staged, builds[build_name], rules, lookups[build_name]).write.parquet(
            path, compression=DENSE_CODEC
        )
        return path

    def publish_build(build_name: str) -> dict[str, DataFrame]:
        build_legs_path = write_legs(
            build_name, [rule for rule in POSTING_RULES if rule not in common_rules]
        )
        books = Books(
            staged,
            builds[build_name],
            spark.read.schema(schemas.POSTING).parquet(
                common_legs_path, build_legs_path
            ),
        )
        books.chart = chart
        # Partition by statement so that missing months are filled once and each statement reads only its own rows.
        statement_balances = books.balances.filter(f"{_STATEMENT_COLUMN} IS NOT NULL")
        books.balances = Warehouse(spark).replace_each(
            "balances", statement_balances, _STATEMENT_COLUMN
        )
        return publish_reports(books, warehouse.section(build_name), COMPARED_REPORTS)

    with unsorted_writes(spark, len(RULES)):
        staged = _with_stored_headers(staged, builds.values())
        chart = materialize(
            classify_accounts(staged.table("accounts")), "chart", DENSE_CODEC
        )
        lookups = {
            name: ItemAccounts(staged, settings) for name, settings in builds.items()
        }
        common_rules = _common_rules(builds.values())
        common_legs_path = write_legs(next(iter(builds)), common_rules)
        return run_concurrently(
            spark, {name: partial(publish_build, name) for name in builds}
        )


def _common_rules(builds: Collection[Settings]) -> list[str]:
    """Return the posting rules that produce identical legs in all builds."""
    if len({(settings.home_currency, settings.names) for settings in builds}) > 1:
        return []
    return [
        rule
        for rule in _PLAIN_RULES
        if all(rule in enabled_rules(settings) for settings in builds)
    ]


def _with_stored_headers(
    staged: StagedTables, builds: Collection[Settings]
) -> StagedTables:
    """Return posting-only tables with the current headers materialized by type. Unused header columns are null."""
    headers = staged.documents(
        *sorted(
            {txn_type for settings in builds for txn_type in settings.enabled(*RULES)}
        )
    )
    pruned_headers = headers.select(
        *(name for name in headers.columns if name in _HEADER_COLUMNS)
    )
    stored_headers = Warehouse(headers.sparkSession).replace_each(
        "headers", pruned_headers, "txn_type"
    )
    return staged.replacing(txn_headers=stored_headers.to(headers.schema.toNullable()))
