"""Test exact deduplication against the reference SQL query."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bookwright.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    copy_groups,
    drop_exact_duplicates,
)
from bookwright.llm.jobs import exact_copies, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    max_partition_fraction,
    prose,
)
from tests.support import assert_same_rows, values

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def run_reference_sql(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        return pa.table(conn.sql(DUPLICATE_GROUPS_SQL))


def test_sample_data_matches_reference_sql(spark, data_dir):
    docs = read_table(spark, data_dir / "sf0.01", "documents")
    assert_same_rows(
        exact_copies(spark, str(data_dir / "sf0.01")).toArrow(), run_reference_sql(docs)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = documents(
        spark, [(1, "ab"), (3, "a\x0bb\r"), (2, " a b"), (4, "a b"), (5, "AB")]
    )
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert values(copy_groups(docs), *COLUMNS) == expected


@pytest.mark.parametrize(
    "options", [{}, {"salts": 1}, {"digest": lambda content: F.length(content) % 2}]
)
def test_edge_cases_match_reference_sql_despite_hash_collisions(odd_docs, options):
    assert_same_rows(
        copy_groups(odd_docs, **options).select(*COLUMNS).toArrow(),
        run_reference_sql(odd_docs).select(COLUMNS),
    )


def test_skewed_texts_match_reference_sql(large_scale):
    ids = large_scale.range(0, 3000, 1, 23)
    docs = ids.selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id % 900)) AS text"
    )
    assert_same_rows(
        copy_groups(docs, salts=4).select(*COLUMNS).toArrow(),
        run_reference_sql(docs).select(COLUMNS),
    )


def test_identical_rows_are_spread_across_partitions(many_tasks):
    docs = many_tasks.range(3000).selectExpr(
        "IF(id % 10 = 0, id, NULL) AS doc_id", "string(doc_id % 70) AS text"
    )
    result_df = copy_groups(docs).select(*COLUMNS)
    assert_same_rows(result_df.toArrow(), run_reference_sql(docs).select(COLUMNS))
    assert max_partition_fraction(result_df) < 0.5


def test_dedup_keeps_one_full_row_per_group(odd_docs, no_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    dropped_rows = {(1, None), (2, ""), (None, None), (None, prose(6))}
    assert collect_row_counts(deduped_df, "doc_id", "text") == dict.fromkeys(
        set(EDGE_CASE_ROWS) - dropped_rows, 1
    )
    assert drop_exact_duplicates(no_docs).count() == copy_groups(no_docs).count() == 0
