"""End-to-end tests of the five-stage pipeline on synthetic cases, edge-case rows and empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bookwright.llm.frames import store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_rows = [(n, prose(n, 30)) for n in range(900, 920)]
    make_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    duplicate = (301, prose(100).replace(" ", "\n"))
    near_duplicate = (302, f"{prose(101)} abba")
    contaminated = (303, f"{prose(303)} {prose(900, 30)} {prose(304)}")
    rows = [
        *((n, prose(n)) for n in range(100, 300)),
        duplicate,
        near_duplicate,
        contaminated,
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "lang", F.expr("IF(doc_id % 9 > 0, 'xx', NULL)")
    )
    expected_dropped = {
        "language_id": [*EDGE_CASE_ROWS[:4], (None, None), EDGE_CASE_ROWS[-1]],
        "exact_dedup": [duplicate, (5, prose(5)), (None, prose(6))],
        "jaccard_dedup": [near_duplicate],
        "decontamination": [contaminated],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = store(stage(spark, docs_df, folder), name)
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.count() == docs_df.count() - len(expected_dropped[name])
        )
        assert collect_row_counts(docs_df, "doc_id", "text") - collect_row_counts(
            filtered_df, "doc_id", "text"
        ) == dict.fromkeys(expected_dropped[name], 1)
        docs_df = filtered_df
    assert collect_row_counts(
        packing_stage(spark, docs_df, folder).filter("piece = 0"), "doc_id"
    ) == collect_row_counts(docs_df, "doc_id")


def test_empty_corpus_returns_no_pieces(spark, no_docs, folder):
    no_docs.withColumn("lang", F.lit("xx")).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
