"""Jobs that run each corpus operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

import os
import warnings
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.capture_index import build_capture_histories
from bookwright.llm.decontamination import find_leaks, flag_contaminated
from bookwright.llm.exact_dedup import copy_groups
from bookwright.llm.frames import store, with_group_aggregates
from bookwright.llm.jaccard_join import JaccardJoin
from bookwright.llm.language import identify_languages, fit_language_models
from bookwright.llm.line_dedup import remove_repeated_chunks
from bookwright.llm.packing import pack
from bookwright.llm.pseudonyms import pseudonymize
from bookwright.llm.quality import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from bookwright.llm.sharding import assign_shards, build_uniform_layout, place
from bookwright.llm.tokens import tokenize_documents
from bookwright.llm.warc import read_archives, write_archives
from bookwright.sources.scratch import scratch_folder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PSEUDONYM_KEY_SETTING = "spark.bookwright.pseudonymSecret"
# Selects the 20% of documents that are held out from training.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 5 <=> 0"
_DEMO_PSEUDONYM_KEY = "public key for trial runs"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_documents`` with the 50k byte-level BPE vocabulary and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return tokenize_documents(
        docs, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", F.crc32("ids"))


def packing_layout(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of token ids."""
    pieces = build_training_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    )
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit language models on the training split and predict the language of every document."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, fit_language_models(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    )
    return predictions.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "lang_pred",
        "score",
        "match_length",
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document using the secret key in ``spark.bookwright.pseudonymSecret``."""
    secret_key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_PSEUDONYM_KEY)
    if secret_key == _DEMO_PSEUDONYM_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, secret_key).withColumn("n_replaced", F.size("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    groups = copy_groups(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Fit a quality model on the training split of the labels and score every document."""
    features = store(
        extract_text_features(read_table(spark, folder, "documents")), "features"
    )
    model = fit_quality_model(
        features, read_table(spark, folder, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    )
    scores = score_quality(features, model).selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score"
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    join = JaccardJoin(read_table(spark, folder, "documents"), words=3, threshold=0.9)
    return join.classes().select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and include the evidence for the match."""
    docs = read_table(spark, folder, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    cleaned = remove_repeated_chunks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "*",
        "aggregate(removed.n_lines, 0, (total, lines) -> total + lines) AS removed_lines",
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Write pages to WARC archives (in scratch space by default), read them back and index their capture histories.

    Revisit records report the payload size, payload digest and page id of the response they refer to.
    """
    pages = read_table(spark, folder, "pages")
    manifest = write_archives(
        pages, archive_folder or scratch_folder(spark, "warc"), datetime.now(UTC)
    )
    records = (
        read_archives(manifest)
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .drop("payload")
    )
    records = store(
        records.withColumn(
            "page_id", F.col("page_id").cast(pages.schema["page_id"].dataType)
        ),
        "records",
    )
    index = store(build_capture_histories(records, tie="page_id"), "index")
    index = index.withColumn("response_id", F.coalesce("refers_to", "record_id"))
    response_sql = "max(IF(record_type = 'response', struct(page_id, payload_bytes, payload_digest), NULL))"
    return with_group_aggregates(
        index, ["response_id"], ["position"], response=response_sql
    ).selectExpr(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response.page_id, NULL) AS refers_to",
        "url_key",
        "position",
        "visit",
        "visits",
    )


def document_shards(
    spark: SparkSession, folder: str, num_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot by id, and compute its shard in a layout with one more shard."""
    docs = read_table(spark, folder, "documents").fillna({"text": ""})
    docs = docs.selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    shard_after_resize = place(F.col("doc_id"), build_uniform_layout(num_shards + 1))
    return assign_shards(docs, build_uniform_layout(num_shards)).withColumn(
        "grown_shard", shard_after_resize
    )
