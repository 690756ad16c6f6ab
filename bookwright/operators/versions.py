"""Document version history (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions.keys import DOCUMENT_KEY
from bookwright.functions.types import BOOLEAN, INT, MONEY, TEXT, TIMESTAMP, schema
from bookwright.operators.joins import union_all
from bookwright.operators.running import SLICE_COLUMN, split_skewed_groups
from bookwright.operators.staging import deduplicate

HISTORY_SCHEMA = schema(
    source_relation=TEXT,
    txn_type=TEXT,
    txn_id=TEXT,
    sync_token=INT,
    is_most_recent_record=BOOLEAN,
    is_deleted=BOOLEAN,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    total_amount=MONEY,
    amount_change=MONEY,
    date_changed=BOOLEAN,
    arrived_late=BOOLEAN,
)
_COMPARED_COLUMNS = ("sync_token", "updated_at", "total_amount", "transaction_date")


def version_history(headers: DataFrame) -> DataFrame:
    """Return every version of each raw header, with its validity interval and changes from the previous version.

    ``arrived_late`` is true if a higher version was replicated first.
    """
    versions = deduplicate(headers, [*DOCUMENT_KEY, "sync_token"]).select(
        *DOCUMENT_KEY, *_COMPARED_COLUMNS, "is_deleted", "synced_at"
    )
    unskewed_versions, sliced_versions = split_skewed_groups(
        versions, DOCUMENT_KEY, ["sync_token"]
    )
    if sliced_versions is None:
        return _compare_adjacent_versions(unskewed_versions, DOCUMENT_KEY).to(
            HISTORY_SCHEMA
        )
    combined = union_all(
        [unskewed_versions, sliced_versions, _slice_boundary_versions(sliced_versions)]
    )
    return (
        _compare_adjacent_versions(combined, [*DOCUMENT_KEY, SLICE_COLUMN])
        .filter("borrowed IS NULL")
        .to(HISTORY_SCHEMA)
    )


def _compare_adjacent_versions(
    versions: DataFrame, partition_keys: list[str]
) -> DataFrame:
    desc_window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY sync_token DESC"
    higher_versions_window = (
        f"{desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return versions.withColumn("is_deleted", F.expr("is_deleted IS TRUE")).selectExpr(
        "*",
        f"row_number() OVER ({desc_window}) = 1 AS is_most_recent_record",
        "updated_at AS valid_from",
        f"lag(updated_at) OVER ({desc_window}) AS valid_to",
        f"total_amount - lead(total_amount) OVER ({desc_window}) AS amount_change",
        f"""lead(sync_token) OVER ({desc_window}) IS NOT NULL
            AND transaction_date IS DISTINCT FROM lead(transaction_date) OVER ({desc_window}) AS date_changed""",
        f"(min(synced_at) OVER ({higher_versions_window}) < synced_at) IS TRUE AS arrived_late",
    )


def _slice_boundary_versions(sliced_versions: DataFrame) -> DataFrame:
    """Return the versions immediately before and after each slice of a skewed history.

    The version after a slice represents all higher versions, so it carries their earliest ``synced_at``.
    """
    version_sql = f"struct({', '.join(_COMPARED_COLUMNS)})"
    desc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(F.desc(SLICE_COLUMN))
    boundaries = (
        sliced_versions.groupBy(*DOCUMENT_KEY, SLICE_COLUMN)
        .agg(
            F.expr(f"min({version_sql}) AS low"),
            F.expr(f"max({version_sql}) AS high"),
            F.expr("min(synced_at) AS earliest"),
        )
        .withColumns(
            {
                "below": F.lead("high").over(desc_window),
                "above": F.lag("low").over(desc_window),
                "synced_at": F.min("earliest").over(
                    desc_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
    )
    previous_versions = boundaries.filter("below IS NOT NULL").select(
        *DOCUMENT_KEY, SLICE_COLUMN, "below.*"
    )
    next_versions = boundaries.filter("above IS NOT NULL").select(
        *DOCUMENT_KEY, SLICE_COLUMN, "above.*", "synced_at"
    )
    return union_all([previous_versions, next_versions]).selectExpr(
        "*", "true AS borrowed"
    )
