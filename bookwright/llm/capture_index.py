"""A globally ordered index of web captures, built by an external merge sort.

Each task sorts its captures into runs, which are materialized. The key space is then range-partitioned into
ranges of bounded size, and one task per range merges its part of every run with a loser tree. A range boundary
may fall within one URL's history, so even a heavily skewed URL is distributed across tasks.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookwright.llm.arrays import lengths_to_offsets
from bookwright.llm.frames import store, with_group_aggregates

_SORT_COLUMNS = ("url_key", "moment", "tie")
_ADDED_COLUMNS = ("url_key", "position", "visit", "visits")
_URL_PATTERN = re.compile(
    r"(\w+)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.DOTALL,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key that sorts a site's pages together: ``org,example)/path?a=1&b=2``.

    Case, scheme, user info, a leading ``www``, a default port, the fragment and query parameter order are ignored.
    Input that is not a URL with a host is only trimmed and lowercased.
    """
    url = url.strip().lower()
    if not (url_match := _URL_PATTERN.fullmatch(url)):
        return url
    scheme, host, port, path, query = url_match.groups()
    reversed_host = ",".join(
        reversed(re.sub(r"^www\d*\.", "", host).strip(".").split("."))
    )
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    sorted_query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    return f"{reversed_host}{port}){path or '/'}{sorted_query}"


def build_capture_histories(
    captures: DataFrame, rows_per_range: int = 200_000, tie: str = "record_id"
) -> DataFrame:
    """Index captures in order of ``url_key``, ``captured_at`` and the tiebreaker column ``tie`` cast to string.

    All columns are preserved, so drop payloads first. Adds or replaces ``url_key``, ``position`` (0-based, across
    the whole index), ``visit`` (1-based, within the URL key) and ``visits`` (the URL key's capture count).
    Nulls sort first, duplicate rows each get their own position, and empty input produces empty output.
    """
    runs = store(_build_sorted_runs(captures.drop(*_ADDED_COLUMNS), tie), "runs")
    num_ranges = max(
        ceil(runs.count() / rows_per_range),
        captures.sparkSession.sparkContext.defaultParallelism,
    )
    merged = store(
        _merge_partition_runs(
            runs.repartitionByRange(num_ranges, *_SORT_COLUMNS).sortWithinPartitions(
                "run", "place"
            )
        ),
        "index",
    )

    # Collects only one row per merge task to the driver.
    run_sizes = merged.groupBy("run").count().toArrow().sort_by("run")
    run_offsets = pa.table(
        {
            "run": run_sizes["run"],
            "start": lengths_to_offsets(run_sizes["count"].to_numpy())[:-1],
        }
    )
    indexed = merged.join(
        F.broadcast(captures.sparkSession.createDataFrame(run_offsets)), "run"
    )
    indexed = indexed.selectExpr("row", "url_key", "start + place AS position")
    histories = with_group_aggregates(
        indexed, ["url_key"], ["position"], first="min(position)", visits="count(*)"
    )
    return histories.selectExpr(
        "row.*", "url_key", "position", "position - first + 1 AS visit", "visits"
    )


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree (Knuth, volume 3, 5.4.1), using one comparison per level per item."""
    iterators = list(map(iter, runs))
    heads = [next(iterator, None) for iterator in iterators]
    # Run r is leaf len(runs) + r. Each internal node stores the run that lost there; node 0 stores the winner.
    losers: list[int | None] = [None] * len(runs)

    def update_tree(run: int) -> None:
        node = (len(runs) + run) // 2
        while node and (other_run := losers[node]) is not None:
            if heads[run] is None or (
                heads[other_run] is not None and heads[other_run] < heads[run]
            ):
                losers[node], run = run, other_run
            node //= 2
        losers[node] = run

    for run in range(len(runs)):
        update_tree(run)
    while runs and (smallest := heads[winner := losers[0]]) is not None:
        yield smallest
        heads[winner] = next(iterators[winner], None)
        update_tree(winner)


def _build_sorted_runs(captures: DataFrame, tie: str) -> DataFrame:
    """Sort each Arrow batch into a run, adding the run ID (``run``) and each row's offset in it (``place``)."""
    keyed = captures.selectExpr(
        "coalesce(url, '') AS url_key",
        f"coalesce(unix_micros(captured_at), {np.iinfo(np.int64).min}L) AS moment",
        f"coalesce(string({tie}), '') AS tie",
        "struct(*) AS row",
    )

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(batches):
            keys = pa.array(map(url_key, batch["url_key"].to_pylist()), pa.string())
            sorted_batch = batch.set_column(0, "url_key", keys).sort_by(
                [(name, "ascending") for name in _SORT_COLUMNS]
            )
            yield _add_run_columns(
                sorted_batch, TaskContext.get().partitionId() << 32 | batch_idx
            )

    fields = [*keyed.schema, *StructType.fromDDL("run long, place long")]
    return keyed.mapInArrow(sort_batches, StructType(fields).toNullable())


def _merge_partition_runs(runs: DataFrame) -> DataFrame:
    """Merge each partition into a single sorted run. Input rows must be ordered by ``run`` and ``place``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            rows = pa.concat_batches(batch_list)
            keys = zip(
                *(rows[name].to_pylist() for name in (*_SORT_COLUMNS, "run")),
                range(len(rows)),
            )
            order = [
                key[-1]
                for key in merge_runs(
                    [list(run) for _, run in groupby(keys, lambda key: key[-2])]
                )
            ]
            yield _add_run_columns(
                rows.drop_columns(["run", "place"]).take(order),
                TaskContext.get().partitionId(),
            )

    return runs.mapInArrow(merge_partition, runs.schema)


def _add_run_columns(batch: pa.RecordBatch, run_id: int) -> pa.RecordBatch:
    offsets = np.arange(len(batch))
    return batch.append_column(
        "run", pa.array(np.full_like(offsets, run_id))
    ).append_column("place", pa.array(offsets))
