"""Staging of raw tables: deduplicate records, drop soft-deleted rows and cast ids to strings."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce
from math import exp

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwright.functions.keys import DOCUMENT_KEY, LINE_KEY
from bookwright.functions.types import LONG, TEXT, schema
from bookwright.operators.joins import look_up, salted_join, union_all
from bookwright.operators.sizing import (
    broadcast_limit,
    should_prefilter,
    rows_per_task,
    shuffle_partitions,
)
from bookwright.parallel import locked_cached_property
from bookwright.sources.scratch import materialize
from bookwright.sources.source import Source

# Number of leading lines per document that skew detection skips.
_UNCOUNTED_LINES = 64

# The Bloom filter of duplicate keys is a table of indexed 64-bit words. Each key sets a few bits in one word.
_BYTES_PER_WORD = 12
_BITS_SET_PER_KEY = 3

_Transform = Callable[[DataFrame], DataFrame]


def first_per_group(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group in the given order.

    Spark applies the limit in every map task before the shuffle, so each task shuffles at most
    one row per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def current_versions(headers: DataFrame) -> DataFrame:
    """Return the latest version of each document by ``sync_token``, including deleted documents."""
    return first_per_group(headers, DOCUMENT_KEY, F.desc("sync_token"))


def deduplicate(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are duplicates of one record."""
    return first_per_group(rows, key, key[-1])


def drop_deleted(rows: DataFrame) -> DataFrame:
    """Drop soft-deleted rows. Rows are kept if ``is_deleted`` is null or the column is missing."""
    return (
        rows.filter("is_deleted IS NOT TRUE") if "is_deleted" in rows.columns else rows
    )


def normalize_id_types(rows: DataFrame) -> DataFrame:
    """Cast ids to string and line indexes to bigint, so that sources with different schemas can be combined."""
    types_by_suffix = {"id": TEXT, "index": LONG}
    return rows.to(
        schema(
            **{
                f.name: types_by_suffix.get(f.name.rpartition("_")[2], f.dataType)
                for f in rows.schema
            }
        )
    )


def with_document_type(rows: DataFrame) -> DataFrame:
    """Complete the document key by adding ``txn_type`` if it is missing. Bundle components belong to invoices."""
    return (
        rows
        if "txn_type" in rows.columns
        else rows.selectExpr("*", "'invoice' AS txn_type")
    )


def stage_table(name: str, raw_df: DataFrame) -> DataFrame:
    """Stage a raw table. Lines and links are kept even if their header is deleted or missing."""
    if name == "txn_headers":
        raw_df = current_versions(raw_df)
    elif name == "txn_lines":
        raw_df = deduplicate(raw_df, LINE_KEY)
    elif name == "bundle_items":
        raw_df = raw_df.distinct()
    return normalize_id_types(drop_deleted(raw_df))


def versions_by_edit_time(headers: DataFrame) -> DataFrame:
    """Stage headers with looser deduplication, keeping the latest version per document and ``updated_at``."""
    return normalize_id_types(
        drop_deleted(
            first_per_group(
                headers, [*DOCUMENT_KEY, "updated_at"], F.desc("sync_token")
            )
        )
    )


class StagedTables:
    """The staged tables of a source. Each is a view over its raw table, unless supplied in ``prestaged``."""

    def __init__(
        self, source: Source, prestaged: Mapping[str, DataFrame] | None = None
    ) -> None:
        self.source = source
        self._ready = dict(prestaged or {})
        self._tables = dict(self._ready)
        self._long_documents = cache(self._find_long_documents)

    @classmethod
    def open(cls, spark: SparkSession, source: Source | str) -> StagedTables:
        """Create staged tables from a source or a directory of raw Parquet tables."""
        return cls(Source.of(spark, source))

    def table(self, name: str) -> DataFrame:
        """Return the full staged table with the given name."""
        if name not in self._tables:
            self._tables[name] = self._stage(name)
        return self._tables[name]

    def replacing(self, **overrides: DataFrame) -> StagedTables:
        """Return a copy with the named tables replaced by already staged DataFrames."""
        return StagedTables(self.source, {**self._ready, **overrides})

    def documents(self, *txn_types: str) -> DataFrame:
        """Return the current header of each non-deleted document of the given types."""
        return self._of_type("txn_headers", txn_types)

    def lines(self, txn_types: Sequence[str], *columns: Column | str) -> DataFrame:
        """Return the line key and ``columns`` for each line of the given document types.

        Duplicates are identical in every column, so they can be dropped after projection by hashing instead of sorting.
        """
        if "txn_lines" in self._ready:
            return self._of_type("txn_lines", txn_types).select(*LINE_KEY, *columns)

        def filter_and_project(raw_df: DataFrame) -> DataFrame:
            return raw_df.filter(F.col("txn_type").isin(*txn_types)).select(
                *LINE_KEY, *columns
            )

        return normalize_id_types(
            self._each_line_once(filter_and_project, lambda rows: rows.distinct())
        )

    def payment_lines(self, *txn_types: str) -> DataFrame:
        """Return the amount and linked document for each line of the given payment types."""
        return self.lines(txn_types, "amount", "linked_type", "linked_id")

    def tax_lines(self, *txn_types: str) -> DataFrame:
        """Return the non-deleted tax lines of the given document types."""
        return self._of_type("tax_lines", txn_types)

    def links(self, *txn_types: str) -> DataFrame:
        """Return the links from documents of the given types to other documents."""
        return self._of_type("txn_links", txn_types)

    def parties(self, *party_types: str) -> DataFrame:
        """Return the non-deleted parties of the given types: customers, vendors or departments."""
        return self.table("parties").filter(F.col("party_type").isin(*party_types))

    def join_headers(
        self,
        lines: DataFrame,
        headers: DataFrame,
        how: str = "inner",
        key: Sequence[str] = DOCUMENT_KEY,
        repeated_by: str | None = None,
        details: DataFrame | None = None,
    ) -> DataFrame:
        """Join line-level rows to header-level rows, salting skewed documents to spread them across tasks.

        ``key`` names the ``DOCUMENT_KEY`` columns on both sides. If a header is repeated once per matching row
        in another table, ``repeated_by`` names that table, and a document's size is its lines times those rows.
        Those rows can be passed as ``details``, which are left-joined after lines and headers are joined.
        """
        skewed_documents = self._long_documents(repeated_by)
        if skewed_documents is None:
            joined = lines.join(headers, list(key), how)
            return joined if details is None else look_up(joined, details, key)
        return salted_join(
            lines,
            headers,
            key,
            skewed_documents.toDF(*key, "pieces"),
            ["line_index"],
            how,
            details,
        )

    def _stage(self, name: str) -> DataFrame:
        if name != "txn_lines":
            return stage_table(name, self.source.table(name))
        return normalize_id_types(
            self._each_line_once(drop_deleted, lambda rows: deduplicate(rows, LINE_KEY))
        )

    def _each_line_once(
        self, transform: _Transform, drop_duplicates: _Transform
    ) -> DataFrame:
        """Apply ``transform`` to all raw lines, then ``drop_duplicates`` to the duplicate candidates only."""
        unique_lines, duplicate_candidates = self._sifted_lines
        deduplicated = drop_duplicates(transform(duplicate_candidates))
        return (
            deduplicated
            if unique_lines is None
            else transform(unique_lines).unionByName(deduplicated)
        )

    @locked_cached_property
    def _sifted_lines(self) -> tuple[DataFrame | None, DataFrame]:
        """Split raw lines into known unique lines (``None`` if prefiltering is skipped) and duplicate candidates.

        Only key hashes are shuffled, and duplicate hashes go into a Bloom filter sized to fit the broadcast
        threshold. It has no false negatives, and false positives only add candidates. If the filter would
        match most lines, all lines are treated as candidates.
        """
        raw_df = self.source.table("txn_lines")
        if not should_prefilter(raw_df):
            return None, raw_df
        key_hash = F.xxhash64(*LINE_KEY)
        # Nearly all hashes are distinct, so map-side aggregation would only waste memory.
        hash_counts = (
            raw_df.select(key_hash.alias("_hash"))
            .repartition("_hash")
            .groupBy("_hash")
            .count()
        )
        duplicate_hashes = materialize(
            hash_counts.filter("count > 1"), "repeated-hashes"
        )
        num_duplicate_keys, num_duplicate_rows = duplicate_hashes.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        num_words = max(
            min(
                num_duplicate_keys // 2,
                broadcast_limit(self.source.spark) // _BYTES_PER_WORD,
            ),
            1,
        )
        false_positive_rate = (
            1 - exp(-_BITS_SET_PER_KEY * num_duplicate_keys / (64 * num_words))
        ) ** _BITS_SET_PER_KEY
        num_rows = raw_df.count()
        if (num_rows - num_duplicate_rows) * (1 - false_positive_rate) < num_rows / 2:
            return None, raw_df

        word_index, mask = _bloom_filter_position(F.col("_hash"), num_words)
        bloom_filter = materialize(
            duplicate_hashes.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            ),
            "repeated-keys",
        )
        word_index, mask = _bloom_filter_position(key_hash, num_words)
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        unique_lines, duplicate_candidates = (
            raw_df.join(F.broadcast(bloom_filter), might_contain, how)
            for how in ("anti", "semi")
        )
        return unique_lines, materialize(duplicate_candidates, "repeated-lines")

    def _find_long_documents(self, repeated_by: str | None) -> DataFrame | None:
        """Return documents too large for one task with their salt bucket count (``pieces``), or ``None`` if none exist.

        A skewed document must have high line indexes, so nearly all rows are filtered out during the scan.
        """
        spark = self.source.spark
        rows_per_bucket = max(rows_per_task(spark) // 8, 1)
        num_skipped_lines = min(rows_per_bucket, _UNCOUNTED_LINES)

        def select_high_index_rows(name: str) -> DataFrame:
            rows = (
                self._ready[name]
                if name in self._ready
                else normalize_id_types(self.source.table(name))
            )
            high_index_rows = with_document_type(rows).filter(
                f"line_index NOT BETWEEN 0 AND {num_skipped_lines - 1}"
            )
            return high_index_rows.selectExpr(
                *DOCUMENT_KEY, f"{name == 'txn_lines'} AS is_line"
            )

        line_count_sql, fanout_sql = (
            f"nvl(nullif(count_if({predicate}), 0) + {num_skipped_lines}, 1)"
            for predicate in ("is_line", "NOT is_line")
        )
        skewed_documents = (
            union_all(
                map(select_high_index_rows, filter(None, ("txn_lines", repeated_by)))
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.expr(
                    f"least({line_count_sql} * {fanout_sql} DIV {rows_per_bucket}, {line_count_sql}, {4 * shuffle_partitions(spark)}) AS pieces"
                )
            )
            .filter("pieces > 1")
        )
        return (
            materialize(skewed_documents, "long-documents")
            if skewed_documents.count()
            else None
        )

    def _of_type(self, name: str, txn_types: Sequence[str]) -> DataFrame:
        return self.table(name).filter(F.col("txn_type").isin(*txn_types))


def _bloom_filter_position(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask, derived from disjoint bit ranges of a 64-bit hash."""
    positions = (
        F.shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_SET_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_SET_PER_KEY) % num_words
    return word_index.cast("int"), reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
