"""Deduplicate chunks of lines across a corpus using only built-in Spark SQL functions.

Texts are split by content-defined chunking: a chunk ends at each line where a rolling hash of the last few line
hashes is a local minimum. Boundaries depend only on nearby lines, so a passage is split the same way wherever it
occurs, and two boundaries are never adjacent. The first pass shuffles only chunk fingerprints. Chunks with a
duplicate fingerprint are then compared byte by byte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.frames import (
    DOCUMENT_KEY_SQL,
    to_keyed_rows,
    let,
    split_by_membership,
    store,
    with_group_aggregates,
)


def split_line_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Return one row per chunk with ``doc_id``, ``key``, ``first_line`` (zero-based), ``n_lines`` and ``chunk``.

    The rolling hash covers ``window`` lines. Joining a text's chunks with newlines reconstructs it. Null texts
    produce no chunks.
    """
    chunks = let(F.split("text", "\n", -1), lambda lines: _chunk_lines(lines, window))
    return docs.select("doc_id", F.expr(DOCUMENT_KEY_SQL).alias("key"), "text").select(
        "doc_id", "key", F.inline(chunks)
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2, min_bytes: int = 32
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence, and list their line ranges in ``removed``.

    Chunks shorter than ``min_lines`` lines or ``min_bytes`` bytes can repeat by chance and are always kept.
    Occurrences are ordered by ``doc_id`` (nulls last), then by line number. ``removed`` holds ``first_line`` and
    ``n_lines`` for each removed chunk and replaces any existing column of that name. All rows and other columns
    are preserved. Null and empty texts are unchanged, and a text with all its lines removed becomes empty. Rows
    with the same id and text count as one document: they are not deduplicated against each other and get the
    same result.
    """
    chunks = (
        split_line_chunks(docs, window)
        .filter(
            (F.col("n_lines") >= min_lines) & (F.octet_length("chunk") >= min_bytes)
        )
        .selectExpr(
            "xxhash64(chunk) AS fingerprint",
            "CAST(chunk AS binary) AS content",
            "struct(doc_id IS NULL AS unnamed, doc_id, key, first_line, n_lines) AS place",
        )
    )
    duplicate_hashes = store(
        chunks.groupBy("fingerprint").count().filter("count > 1").select("fingerprint"),
        "fingerprints",
    )
    candidates, _ = split_by_membership(chunks, duplicate_hashes, "fingerprint")
    candidates = store(
        candidates.join(duplicate_hashes, "fingerprint", "semi"), "chunks"
    )
    removals = store(
        with_group_aggregates(
            candidates, ["fingerprint", "content"], ["place"], first_place="min(place)"
        )
        .filter("place <> first_place")
        .groupBy("place.key")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(place.first_line, place.n_lines))) AS removed"
            )
        ),
        "removals",
    )

    affected, unaffected = split_by_membership(
        to_keyed_rows(docs.drop("removed")), removals, "key"
    )
    rows = affected.join(removals, "key", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        _remove_lines(F.col("row.text"), F.col("removed"))
    )
    return rows.select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce("removed", F.array()).alias("removed"),
    ).select("row.*", "removed")


def _chunk_lines(lines: Column, window: int) -> Column:
    def hash_windows(line_hashes: Column) -> Column:
        """Compute a cyclic polynomial rolling hash: XOR the window's line hashes, each rotated by its lag."""

        def hash_window_at(value: Column, line_idx: Column) -> Column:
            for lag in range(1, window):
                lagged = F.coalesce(F.get(line_hashes, line_idx - lag), F.lit(0))
                value = value.bitwiseXOR(
                    F.shiftleft(lagged, lag).bitwiseOR(
                        F.shiftrightunsigned(lagged, 64 - lag)
                    )
                )
            return value

        return F.transform(line_hashes, hash_window_at)

    def find_starts(hashes: Column) -> Column:
        def mark_boundary(value: Column, idx: Column) -> Column:
            return F.when(
                (value < F.get(hashes, idx - 1)) & (value <= F.get(hashes, idx + 1)),
                idx + 1,
            )

        return F.concat(
            F.array(F.lit(0)),
            F.filter(
                F.transform(hashes, mark_boundary), lambda start: start.isNotNull()
            ),
        )

    def build_chunks(starts: Column) -> Column:
        def build_chunk(start: Column, chunk_idx: Column) -> Column:
            num_lines = F.coalesce(F.get(starts, chunk_idx + 1), F.size(lines)) - start
            text = F.array_join(_slice_lines(lines, start, start + num_lines), "\n")
            return F.struct(
                start.alias("first_line"),
                num_lines.alias("n_lines"),
                text.alias("chunk"),
            )

        return F.transform(starts, build_chunk)

    return let(
        let(
            let(F.transform(lines, lambda line: F.xxhash64(line)), hash_windows),
            find_starts,
        ),
        build_chunks,
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)),
            F.transform(removed, lambda span: span["first_line"] + span["n_lines"]),
        )
        ends = F.concat(removed["first_line"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(starts, ends, lambda start, end: _slice_lines(lines, start, end))
        )

    return F.array_join(let(F.split(text, "\n", -1), get_remaining_lines), "\n")


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    # Look up lines by index, because ``slice`` copies the whole array on each call inside a lambda.
    return F.when(
        start < end, F.transform(F.sequence(start, end - 1), lambda idx: lines[idx])
    ).otherwise(F.array())
