"""Skew-resistant exact deduplication that stays parallel when one text dominates the corpus.

Duplicates are aggregated in three stages: within each input partition, within each salted digest group, and
across salts. Every stage groups by the full content as well as the digest, so a hash collision never merges
different texts. A final-stage task receives at most one row per salt for any text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.frames import (
    DOCUMENT_KEY_SQL,
    expand_repeats,
    deduplicate_by_group,
    store,
)

# ASCII whitespace, which is ignored when comparing texts.
_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
_SALT_BUCKETS = 1024

DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW ranked AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)
"""


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hexadecimal."""
    return F.sha2(content, 256)


def copy_groups(
    docs: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the content ``digest`` and the document ``key``.
    Comparison ignores whitespace and treats null as empty. Each group retains its longest text, with ties broken
    by smallest ID, nulls last. Identical rows all count toward ``group_size``, and exactly one row per group
    is ``kept``. Other columns are ignored, and empty input produces empty output.
    """
    content = F.coalesce("text", F.lit(""))
    for character in _WHITESPACE_CHARS:
        content = F.replace(content, F.lit(character))
    rank_sql = f"struct(-length(coalesce(text, '')) AS brevity, doc_id IS NULL AS unnamed, doc_id, {DOCUMENT_KEY_SQL} AS key)"
    rows = docs.select(
        F.expr(rank_sql).alias("rank"), content.alias("content")
    ).withColumns(
        {
            "digest": digest(F.col("content")),
            "lane": F.pmod(F.hash("rank"), F.lit(_SALT_BUCKETS)),
        }
    )

    groups = _combine(rows, salts)
    stored_groups = store(groups.drop("content"), "copy-groups")
    # Drop the content from the join key only after verifying that there are no digest collisions.
    if stored_groups.groupBy("digest").count().filter("count > 1").isEmpty():
        groups, rows = stored_groups, rows.drop("content")
    members = (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("repeats"))
        .join(
            groups.withColumn("lane", F.explode("lanes")),
            [name for name in rows.columns if name != "rank"],
        )
        .selectExpr(
            "rank.doc_id",
            "winner.doc_id AS keep_id",
            "group_size",
            "rank.key = winner.key AS kept",
            "digest",
            "rank.key",
            "repeats",
        )
    )
    return (
        expand_repeats(members, "key")
        .withColumn("kept", F.expr("kept AND repeat = 1"))
        .drop("repeat")
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Return the rows that ``copy_groups`` marks as ``kept``, preserving all columns."""
    return deduplicate_by_group(
        docs, lambda: copy_groups(docs, salts).filter("group_size > 1")
    )


def _combine(rows: DataFrame, salts: int) -> DataFrame:
    """Aggregate by content into the canonical row (``winner``), ``group_size`` and join salt buckets (``lanes``)."""
    # Each partition has one salt, so map-side partial aggregation emits one row per distinct content in it.
    partial_groups = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(
            F.min("rank").alias("winner"),
            F.count("*").alias("group_size"),
            F.collect_set("lane").alias("lanes"),
        )
    )
    return partial_groups.groupBy("digest", "content").agg(
        F.min("winner").alias("winner"),
        F.sum("group_size").alias("group_size"),
        F.array_distinct(F.flatten(F.collect_list("lanes"))).alias("lanes"),
    )
