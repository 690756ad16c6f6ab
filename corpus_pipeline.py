"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. Its result is materialized
as Parquet to truncate lineage, so losing an executor never recomputes more than one pipeline stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookwright.llm.decontamination import drop_contaminated
from bookwright.llm.exact_dedup import drop_exact_duplicates
from bookwright.llm.frames import materialize_result
from bookwright.llm.jaccard_join import drop_near_duplicates
from bookwright.llm.jobs import SEQUENCE_TOKENS, read_table, build_training_pieces
from bookwright.llm.language import filter_by_language, fit_language_models
from bookwright.llm.packing import pack


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null and empty documents, and those not confidently classified as a language labelled in the corpus."""
    return filter_by_language(docs, fit_language_models(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a verbatim or paraphrased item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a training sequence."""
    return pack(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The filtering stages leave retained rows unchanged, including extra columns and null values.
    An empty table runs through all stages and produces an empty result.
    """
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize_result(spark, partial(stage, spark, df, sf_dir), name)
    return df
