"""Small test corpora. All words and texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "count",
        "size",
        "length",
        "offset",
        "score",
        "kept",
        "shard",
        "slot",
        "spans",
        "removed",
    ),
    *(
        "content",
        "digest",
        "lane",
        "_lane",
        "_slice",
        "_marked_bucket",
        "words",
        "features",
        "position",
        "a.b",
    ),
)


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(words(random.Random(seed), count))


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


LONG_TEXT = "\n".join(prose(1000 + line, 12) for line in range(20_000))
# Covers null and empty texts, null and duplicate ids, duplicate rows, a text over 1 MB and a single very long word.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "1234 ... 5678"),
    (5, prose(5)),
    (5, prose(5)),
    (6, prose(6)),
    (6, prose(7)),
    (None, prose(6)),
    (None, prose(8)),
    (None, None),
    (7, LONG_TEXT),
    (8, "ab" * 20_000),
    (9, "Ünï cödé 文字 😀\x00 end\r\n"),
]
