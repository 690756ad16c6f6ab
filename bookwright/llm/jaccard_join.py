"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Identical shingle sets are deduplicated, then grouped by size and prefix. Groups are joined on shared prefix
shingles (tokens) and pruned by size and position filters. The candidate group pairs are expanded to set pairs,
pruned by a bitmap filter, and verified against the original text.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.llm.frames import (
    DOCUMENT_KEY_SQL,
    hot_keys,
    map_batches,
    deduplicate_by_group,
    split_by_membership,
    store,
    with_group_aggregates,
)
from bookwright.llm.shingles import count_shingle_frequencies, shingle_set, signatures
from bookwright.operators.components import connected_components
from bookwright.operators.joins import salted_join

_SALT_BUCKETS = 1024
_ENTRIES_PER_TILE = 256
# Hamming distance between two bitmaps, after XOR-folding the longer one to the length of the shorter.
_BITMAP_DISTANCE_SQL = """
    aggregate(sequence(0, least(size(bitmap_a), size(bitmap_b)) - 1), 0, (bits, word) -> bits + bit_count(
        aggregate(sequence(word, size(bitmap_a) - 1, size(bitmap_b)), 0L, (folded, at) -> folded ^ bitmap_a[at]) ^
        aggregate(sequence(word, size(bitmap_b) - 1, size(bitmap_a)), 0L, (folded, at) -> folded ^ bitmap_b[at])))
"""


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the ``component_id`` row of each cluster in ``JaccardJoin.classes``, preserving all columns."""
    return deduplicate_by_group(docs, JaccardJoin(docs, words, threshold).classes)


class JaccardJoin:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Null texts and texts without words have empty sets and never match. Only ``doc_id`` and ``text`` are used,
    and empty input produces empty results. Shingles are ranked by corpus frequency, tracked in
    ``2 ** counter_bits`` shared counters. Adding counters reduces the number of candidate pairs in a very large
    corpus but never changes the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        counter_bits: int = 21,
    ) -> None:
        if not (0 < threshold <= 1 and words > 0):
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )
        self._docs = docs
        self._words = words
        self._counter_bits = counter_bits
        self._threshold = Fraction(threshold).limit_denominator(10_000)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``key``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

        ``component_id`` is the smallest id in the connected component, nulls last. ``representative_id`` is the
        smallest id with an identical shingle set. Duplicate rows get the same result.
        """
        components = connected_components(
            self._spanning_links().selectExpr("a AS node", "b AS neighbour")
        )
        linked_sets = store(
            components.join(self._sets.selectExpr("set_id AS node", "first"), "node"),
            "components",
        )
        leaders = with_group_aggregates(
            linked_sets, ["component"], ["node"], leader="min(first)"
        )
        sets = self._sets.join(
            leaders.selectExpr("node AS set_id", "leader"), "set_id", "left"
        )
        salted_sets = sets.selectExpr(
            "set_id", "first", "leader", "explode(lanes) AS lane"
        )
        return (
            self._signatures.join(salted_sets, ["set_id", "lane"], "left")
            .withColumn("leader", F.coalesce("leader", "first", "document"))
            .selectExpr(
                "doc_id",
                "key",
                "size AS n_shingles",
                "leader.doc_id AS component_id",
                "coalesce(first, document).doc_id AS representative_id",
                "key = leader.key AS kept",
            )
        )

    def links(self) -> DataFrame:
        """Return all links between distinct sets as representative ids ``doc_a`` and ``doc_b``, with ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster. ``classes`` needs only a subset of it.
        """
        return _join_sets_to_pairs(
            self._set_links, self._sets.select("set_id", "first")
        ).selectExpr(
            "least(first_a, first_b).doc_id AS doc_a",
            "greatest(first_a, first_b).doc_id AS doc_b",
            "jaccard",
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``key`` and ``n_links`` (the number of other matching rows) for each input row.

        Rows with identical sets are counted without generating pairs, but all ``links`` between distinct sets
        are computed.
        """
        members = self._signatures.filter("size > 0").select(
            "doc_id", "key", "set_id", "lane"
        )
        rows_per_set = store(members.groupBy("set_id").count(), "copies")
        edges = self._set_links.selectExpr("stack(2, a, b, b, a) AS (set_id, other)")
        match_counts = (
            edges.join(rows_per_set.toDF("other", "count"), "other")
            .drop("other")
            .union(rows_per_set)
        )
        counts = match_counts.groupBy("set_id").agg(F.expr("sum(count) - 1 AS n_links"))
        salted_counts = counts.join(self._sets, "set_id").selectExpr(
            "set_id", "n_links", "explode(lanes) AS lane"
        )
        empty_docs = self._signatures.filter("size = 0").selectExpr(
            "doc_id", "key", "0L AS n_links"
        )
        return (
            members.join(salted_counts, ["set_id", "lane"])
            .select(*empty_docs.columns)
            .union(empty_docs)
        )

    @cached_property
    def _set_links(self) -> DataFrame:
        members = self._sets.selectExpr("set_id", "group_id", "set_id AS label")
        return self._verified(self._pairs_across_labels(self._entries, members))

    @cached_property
    def _signatures(self) -> DataFrame:
        frequencies = count_shingle_frequencies(
            self._docs, self._words, self._counter_bits
        )
        return store(
            signatures(self._docs, self._words, self._threshold, frequencies),
            "signatures",
        ).selectExpr(
            "*",
            "xxhash64(size, prefix) AS group_id",
            "struct(doc_id IS NULL AS unnamed, doc_id, key) AS document",
            f"pmod(hash(key), {_SALT_BUCKETS}) AS lane",
        )

    @cached_property
    def _sets(self) -> DataFrame:
        sets = self._signatures.filter("size > 0").groupBy(
            "set_id", "group_id", "size", "bitmap"
        )
        return store(
            sets.agg(
                F.min("document").alias("first"), F.collect_set("lane").alias("lanes")
            ),
            "sets",
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """Inverted index with one row per group and prefix token, limited to tokens that can yield a candidate pair.

        In a matching pair, the first shared token must be ``early`` in the smaller set: roughly in the first half
        of its prefix. ``crowd`` is the number of groups per token, where a group with multiple sets counts as three.
        """
        num, denom = self._threshold.as_integer_ratio()
        entries = (
            self._signatures.filter("size > 0")
            .groupBy("group_id", "size", "prefix")
            .agg(F.expr("IF(min(set_id) = max(set_id), 1, 3) AS weight"))
            .selectExpr("*", "posexplode(prefix) AS (place, token)")
            .selectExpr(
                "token",
                "group_id",
                "size",
                "place",
                "weight",
                "get(prefix, place - 1) AS previous",
            )
        )
        is_early = F.expr(f"{denom + num} * (size - place) >= {2 * num} * size")
        tokens = entries.groupBy("token").agg(
            F.sum("weight").alias("crowd"), F.bool_or(is_early).alias("is_early")
        )
        tokens = store(
            tokens.filter("crowd > 1 AND is_early").drop("is_early"), "tokens"
        )
        return store(
            entries.drop("weight").join(tokens, "token"), "entries"
        ).withColumn("early", is_early)

    def _spanning_links(self) -> DataFrame:
        """Return enough links to preserve the connected components without generating all pairs in a cluster.

        The sets sharing a token are first compared with one pivot, the set with the fewest rarer shingles. Sets
        that match the same pivot use it as their label, and the second pass only compares sets with different labels.
        """
        entries = self._entries.selectExpr(
            "token", "crowd", "struct(place, size, group_id) AS a"
        )
        group_pairs = (
            with_group_aggregates(entries, ["token"], ["a"], b="min(a)")
            .filter(f"{self._can_link} AND (a <> b OR a.place = 0 AND crowd > 2)")
            .groupBy(
                F.col("a.group_id").alias("group_a"),
                F.col("b.group_id").alias("group_b"),
            )
            .agg(F.max("crowd").alias("crowd"))
        )
        group_pairs = store(group_pairs, "group-pairs")
        pivots = self._sets.groupBy(F.col("group_id").alias("group_b")).agg(
            F.min("set_id").alias("b")
        )
        probe_sets = self._sets.selectExpr("group_id AS group_a", "set_id AS a")
        pairs = salted_join(
            group_pairs,
            pivots,
            ["group_b"],
            hot_keys(group_pairs, "group_b"),
            ["group_a"],
        )
        pairs = salted_join(
            probe_sets, pairs, ["group_a"], hot_keys(probe_sets, "group_a"), ["a"]
        )
        pivot_links = self._verified(pairs.filter("a <> b").select("a", "b", "crowd"))

        endpoints = pivot_links.selectExpr(
            "explode(array(a, b)) AS set_id", "struct(crowd, b) AS pivot"
        )
        labels = endpoints.groupBy("set_id").agg(F.expr("max(pivot).b AS label"))
        members = self._sets.join(labels, "set_id", "left")
        members = store(
            members.selectExpr(
                "set_id", "group_id", "coalesce(label, set_id) AS label"
            ),
            "members",
        )
        # Tokens shared by only two sets were already covered by the pivot pass.
        remaining_links = self._verified(
            self._pairs_across_labels(self._entries.filter("crowd > 2"), members)
        )
        return pivot_links.select("a", "b").union(remaining_links.select("a", "b"))

    def _pairs_across_labels(self, entries: DataFrame, members: DataFrame) -> DataFrame:
        """Return set pairs (``a``, ``b``) with different labels whose groups pass the filters on a shared token.

        Entries with a token's most common label are excluded from the probe side, so they are never paired with
        each other. Each token's entries are split into tiles of bounded size, and probe rows are replicated to
        every tile to spread the join across tasks.
        """
        entries = store(
            entries.join(members.select("group_id", "label").distinct(), "group_id"),
            "entries",
        )
        token_stats = (
            entries.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(
                F.expr("max(struct(count, label)).label AS commonest"),
                F.expr(f"CAST(ceil(sum(count) / {_ENTRIES_PER_TILE}) AS int) AS tiles"),
                F.expr("count(*) AS labels"),
            )
        )
        entries = entries.join(
            store(token_stats.filter("labels > 1"), "tokens"), "token"
        )
        entry_sql = "struct(group_id, label, size, place, previous, label <> commonest AS seeks)"
        tiled = entries.selectExpr(
            "token",
            "pmod(hash(group_id, label), tiles) AS tile",
            "early",
            f"{entry_sql} AS b",
        )
        probes = (
            entries.filter("label <> commonest")
            .withColumn(
                "early", F.expr("explode(IF(early, array(true, false), array(true)))")
            )
            .selectExpr(
                "token",
                "explode(sequence(0, tiles - 1)) AS tile",
                "early",
                f"{entry_sql} AS a",
            )
        )
        pairs = (
            probes.join(tiled, ["token", "tile", "early"])
            # Groups with the same previous token were already paired on that token.
            .filter(
                f"(NOT b.seeks OR a.label < b.label) AND (a.previous = b.previous) IS NOT TRUE AND {self._can_link}"
            )
            .selectExpr(
                "a.group_id AS group_a",
                "a.label AS label_a",
                "b.group_id AS group_b",
                "b.label AS label_b",
            )
            .distinct()
        )
        for side in "ab":
            aliased = members.selectExpr(
                f"set_id AS {side}",
                f"group_id AS group_{side}",
                f"label AS label_{side}",
            )
            pairs = pairs.join(aliased, [f"group_{side}", f"label_{side}"])
        return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    @property
    def _can_link(self) -> str:
        """SQL position filter: whether ``a`` and ``b`` can reach the threshold if this is their first shared token."""
        num, denom = self._threshold.as_integer_ratio()
        return f"{denom + num} * least(a.size - a.place, b.size - b.place) >= {num} * (a.size + b.size)"

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the ``pairs`` whose sets ``a`` and ``b`` meet the threshold, and add their exact ``jaccard``."""
        (num, denom), words = self._threshold.as_integer_ratio(), self._words
        pair_cols = pairs.columns
        sets = self._sets.select("set_id", "size", "bitmap", "first.key")
        candidates = _join_sets_to_pairs(store(pairs, "pairs"), sets)
        candidates = candidates.filter(
            f"{denom + num}L * {_BITMAP_DISTANCE_SQL} <= {denom - num} * (size_a + size_b)"
        )
        candidates = store(
            candidates.select(*pair_cols, "key_a", "key_b"), "candidates"
        )

        candidate_keys = candidates.selectExpr(
            "stack(2, a, key_a, b, key_b) AS (set_id, key)"
        )
        texts = self._docs.selectExpr(
            f"{DOCUMENT_KEY_SQL} AS key", "binary(text) AS text"
        )
        texts, _ = split_by_membership(texts, candidate_keys, "key")
        texts = store(
            texts.distinct().join(candidate_keys.distinct(), "key").drop("key"), "texts"
        )

        def score_pair(text_a: pa.Scalar, text_b: pa.Scalar) -> float | None:
            set_a = shingle_set(text_a.as_py(), words)
            set_b = shingle_set(text_b.as_py(), words)
            intersection_size = len(set_a & set_b)
            union_size = len(set_a) + len(set_b) - intersection_size
            return (
                intersection_size / union_size
                if denom * intersection_size >= num * union_size
                else None
            )

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                jaccard = pa.array(
                    map(score_pair, batch["text_a"], batch["text_b"]), pa.float64()
                )
                yield batch.select(pair_cols).append_column(
                    "jaccard", jaccard
                ).drop_null()

        schema = pairs.schema.toNullable().add("jaccard", "double")
        return store(
            map_batches(
                _join_sets_to_pairs(candidates.select(*pair_cols), texts),
                verify,
                schema,
            ),
            "links",
        )


def _join_sets_to_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join ``sets`` by ``set_id`` to both sides of the materialized ``pairs``, with suffixes ``_a`` and ``_b``.

    The pivot of a large cluster is paired with every member, so hot keys are salted to avoid skew.
    """
    hot_ids = hot_keys(pairs.selectExpr("explode(array(a, b)) AS set_id"), "set_id")
    for side in "ba":
        aliased = sets.toDF(
            *(side if name == "set_id" else f"{name}_{side}" for name in sets.columns)
        )
        pairs = salted_join(
            pairs,
            aliased,
            [side],
            hot_ids.withColumnRenamed("set_id", side),
            ["a", "b"],
        )
    return pairs
