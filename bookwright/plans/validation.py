"""Reconcile published reports against their source books or another build."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.keys import COMPANY, LEG_KEY
from bookwright.operators.checks import aggregate_check_results
from bookwright.operators.document_lines import (
    expense_types,
    reported_lines,
    sales_types,
)
from bookwright.operators.joins import union_all
from bookwright.operators.ledger import (
    RUNNING_BALANCES,
    SIGNED_LEG_COLUMNS,
    ledger_without_balances,
)
from bookwright.operators.periods import CONVERTED, MONTH, UNCONVERTED
from bookwright.operators.postings import RULE_COLUMN
from bookwright.operators.reconcile import (
    Partitioner,
    compare_totals,
    diff_rows,
    exclude_account_types,
)
from bookwright.plans.books import Books
from bookwright.plans.build import REPORTS
from bookwright.sources.scratch import materialize
from bookwright.sources.warehouse import Warehouse

CHECKS = (
    "ledger",
    "deposits",
    "balance_sheet",
    "profit_and_loss",
    "cash_flow",
    "expenses_sales",
)
COMPARED_REPORTS = (
    "general_ledger",
    "profit_and_loss",
    "balance_sheet",
    "cash_flow_statement",
)
TIED_REPORTS = (*COMPARED_REPORTS, "expenses_sales_report")

_MEASURES = {"amount": "amount", "converted_amount": "converted_amount"}
_SIDES = ("expected", "published")
_COMPARISON_COLUMNS = [f"{side}_{name}" for name in _MEASURES for side in _SIDES]


def validate(books: Books, warehouse: Warehouse) -> DataFrame:
    """Reconcile a warehouse's reports against the books and publish the mismatched keys as ``mismatches``.

    Returns the number of compared and mismatched keys for each check.
    """
    check_results = materialize(
        _tie_out(books, {name: warehouse.read(name) for name in TIED_REPORTS}),
        "tie-out",
    )
    warehouse.replace(
        "mismatches", check_results.filter("problem IS NOT NULL").drop("checked")
    )
    check_names = warehouse.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CHECKS))).alias("check_name")
    )
    return (
        union_all([check_results, check_names])
        .groupBy("check_name")
        .agg(
            F.expr("coalesce(sum(checked), 0) AS keys_compared"),
            F.expr(
                "coalesce(sum(checked) FILTER (WHERE problem IS NOT NULL), 0) AS mismatches"
            ),
        )
    )


def compare_reports(
    prod: Mapping[str, DataFrame],
    dev: Mapping[str, DataFrame],
    excluded_account_types: Collection[str] = (),
) -> DataFrame:
    """Return the months in which the ``COMPARED_REPORTS`` of two builds differ in row count or total."""

    def union_monthly_measures(reports: Mapping[str, DataFrame]) -> DataFrame:
        return union_all(
            _select_measures(
                exclude_account_types(reports[name], excluded_account_types),
                [
                    f"'{name}' AS report",
                    f"{'cash_flow_period' if name == 'cash_flow_statement' else MONTH} AS {MONTH}",
                ],
                REPORTS[name],
            )
            for name in COMPARED_REPORTS
        )

    comparison = compare_totals(
        union_monthly_measures(prod),
        union_monthly_measures(dev),
        ["report", MONTH],
        _MEASURES,
    )
    return comparison.filter("differs OR prod_rows <> dev_rows").drop("differs")


def diff_ledgers(
    prod: Books, dev: Books, ignored_columns: Collection[str]
) -> DataFrame:
    """Return the distinct ledger rows present in only one of two builds, disregarding ``ignored_columns``.

    Computes only the parts of each ledger that the comparison requires.
    """
    if not set(RUNNING_BALANCES) <= set(ignored_columns):
        return diff_rows(prod.general_ledger(), dev.general_ledger(), ignored_columns)
    if prod.staged is not dev.staged or set(SIGNED_LEG_COLUMNS) & set(ignored_columns):
        return diff_rows(prod.ledger_rows(), dev.ledger_rows(), ignored_columns)
    # With a shared chart of accounts, each leg determines its ledger row. Diff the legs, which are a third of the size.
    differing_legs = diff_rows(prod.legs, dev.legs, [RULE_COLUMN], prod.by_entry)
    return ledger_without_balances(differing_legs, prod.chart, "source").drop(
        *ignored_columns
    )


def _tie_out(books: Books, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile a build's ``TIED_REPORTS`` against the books by key, summarized by ``aggregate_check_results``.

    ``problem`` is ``missing``, ``unexpected``, ``amount`` or null. Mismatched keys are reported as JSON,
    along with the totals from both sides.
    """
    balance_sheet = books.balances.filter(
        "financial_statement_helper = 'balance_sheet'"
    )
    income_statement = books.balances.filter(
        "financial_statement_helper = 'income_statement'"
    )
    ending_columns = (UNCONVERTED.ending, CONVERTED.ending)
    change_columns = (UNCONVERTED.change, CONVERTED.change)
    cash_flow = reports["cash_flow_statement"].withColumnRenamed(
        "cash_flow_period", MONTH
    )
    line_key = ["transaction_id", COMPANY, "transaction_line_id", "item_id"]
    signed_columns = REPORTS["general_ledger"]

    comparisons = [
        _reconcile_by_key(
            "IF(transaction_source = 'deposit', array('ledger', 'deposits'), array('ledger'))",
            LEG_KEY,
            _select_measures(books.ledger_rows(), LEG_KEY, signed_columns),
            _select_measures(reports["general_ledger"], LEG_KEY, signed_columns),
            deal=books.by_entry,
        ),
        _reconcile_by_key(
            "array('balance_sheet')",
            [MONTH],
            _select_measures(balance_sheet, [MONTH], ending_columns),
            reports["balance_sheet"],
        ),
        _reconcile_by_key(
            "array('profit_and_loss')",
            [MONTH],
            _select_measures(income_statement, [MONTH], change_columns),
            reports["profit_and_loss"],
        ),
        _reconcile_by_key(
            "array('cash_flow')",
            [MONTH],
            _select_measures(balance_sheet, [MONTH], ending_columns),
            _select_measures(
                cash_flow,
                [MONTH],
                ("cash_ending_period", "cash_converted_ending_period"),
            ),
        ),
        _reconcile_by_key(
            "array('expenses_sales')",
            line_key,
            reported_lines(
                books.staged,
                books.chart,
                expense_types(books.settings) + sales_types(books.settings),
            ),
            reports["expenses_sales_report"],
            measures={},
        ),
    ]
    return aggregate_check_results(
        union_all(comparisons), ["check_name"], "problem", ["key", *_COMPARISON_COLUMNS]
    )


def _select_measures(
    df: DataFrame, keys: Sequence[str], columns: tuple[str, str]
) -> DataFrame:
    return df.selectExpr(
        *keys,
        *(
            f"{column} AS {name}"
            for name, column in zip(_MEASURES, columns, strict=True)
        ),
    )


def _reconcile_by_key(
    check_names_sql: str,
    keys: Sequence[str],
    expected: DataFrame,
    published: DataFrame,
    measures: Mapping[str, str] = _MEASURES,
    deal: Partitioner | None = None,
) -> DataFrame:
    """Compare two tables by key. ``check_names_sql`` is a SQL array of the checks that each key counts towards."""
    return compare_totals(expected, published, keys, measures, _SIDES, deal).selectExpr(
        f"explode({check_names_sql}) AS check_name",
        """CASE WHEN published_rows IS NULL THEN 'missing'
                WHEN expected_rows IS NULL THEN 'unexpected'
                WHEN differs THEN 'amount' END AS problem""",
        f"IF(differs, to_json(struct({', '.join(keys)})), NULL) AS key",
        *(_COMPARISON_COLUMNS if measures else ()),
    )
