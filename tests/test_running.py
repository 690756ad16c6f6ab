"""Test running totals, ranks and medians against plain Python, with and without skew splitting."""

import random
from itertools import accumulate
from statistics import median_low

import pytest

from bookwright.operators.order_statistics import lower_medians, rank_descending
from bookwright.operators.running import (
    SLICE_COLUMN,
    running_totals,
    running_totals_by_period,
    split_skewed_groups,
)
from tests.support import make_df, values
from tests.test_plans import plan_of, make_session

SERIES_SCHEMA = "series string, step int, amount long"


@pytest.fixture(params=["spark", "large_scale"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: about half have a null key, and the first 150 have a null amount."""
    rng = random.Random(3)
    keys = [None] * 6 + ["big"] * 3 + ["x", "y", "z"]
    return [
        (rng.choice(keys), n, None if n < 150 or n % 7 == 0 else rng.randrange(-9, 9))
        for n in range(600)
    ]


def test_running_totals(session, rows):
    totals_df = running_totals(
        make_df(session, rows, SERIES_SCHEMA),
        ["series"],
        ["step"],
        {"total": "amount", "place": "1"},
    )
    expected = []
    for series, step, _ in rows:
        window_amounts = [
            amount
            for key, other_step, amount in rows
            if key == series and other_step <= step
        ]
        non_null_amounts = [amount for amount in window_amounts if amount is not None]
        expected.append(
            (
                step,
                sum(non_null_amounts) if non_null_amounts else None,
                len(window_amounts),
            )
        )
    assert values(totals_df, "step", "total", "place") == expected


def test_skewed_group_of_duplicates_splits_evenly_and_accumulates_per_row(large_scale):
    duplicates_df = make_df(large_scale, [("a", 1, 2)] * 2000, SERIES_SCHEMA)
    unskewed_df, sliced_df = split_skewed_groups(duplicates_df, ["series"], ["step"])
    assert unskewed_df.count() == 0
    assert (
        max(row["count"] for row in sliced_df.groupBy(SLICE_COLUMN).count().collect())
        < 250
    )
    totals_df = running_totals(duplicates_df, ["series"], ["step"], {"total": "amount"})
    assert [total for (total,) in values(totals_df, "total")] == list(
        accumulate([2] * 2000)
    )


def test_lower_medians(session, rows):
    medians = dict(
        values(
            lower_medians(make_df(session, rows, SERIES_SCHEMA), ["series"], "amount"),
            "series",
            "median",
        )
    )
    keys = {series for series, _, _ in rows}
    assert medians == {
        key: median_low(a for series, _, a in rows if series == key and a is not None)
        for key in keys
    }


def test_ties_share_a_rank(session, rows):
    def compute_rank(series, amount):
        return 1 + sum(
            key == series and other is not None and other > amount
            for key, _, other in rows
        )

    ranked_df = rank_descending(
        make_df(session, rows, SERIES_SCHEMA), ["series"], "amount", "place"
    )
    expected = [
        (step, None if amount is None else compute_rank(series, amount))
        for series, step, amount in rows
    ]
    assert values(ranked_df, "step", "place") == expected


def test_running_totals_carry_over_between_periods(spark):
    """Cover a time value that exceeds rowsPerTask, a trailing null time, and leading periods with only null amounts."""
    rng = random.Random(5)
    series = [None, *"abcdefghijklmno"]
    rows = [
        (rng.choice([None, "x"]), rng.choice(series), n, None if n < 200 else n % 9 - 4)
        for n in range(1500)
    ]
    session = make_session(
        spark,
        {"sql.autoBroadcastJoinThreshold": "10MB", "bookwright.rowsPerTask": "100"},
    )
    time_expr = "CASE WHEN step < 610 THEN step DIV 20 WHEN step < 1300 THEN 50 WHEN step < 1400 THEN step END"
    df = make_df(session, rows, f"owner string, {SERIES_SCHEMA}")
    keys = ["series", "owner"]
    totals_df = running_totals_by_period(
        df, keys, ["step"], {"total": "amount"}, "owner", time_expr
    )
    expected, totals_by_key = [], {}
    for *key, step, amount in rows:
        if amount is not None:
            totals_by_key[tuple(key)] = totals_by_key.get(tuple(key), 0) + amount
        expected.append((step, totals_by_key.get(tuple(key))))
    assert "hashpartitioning(_lot" in plan_of(totals_df)
    assert values(totals_df, "step", "total") == expected
