"""Bounds over moving windows, answered from stored month summaries."""

from __future__ import annotations

import datetime as dt
import math
import random

from lodgerank.operators import rolling_bounds

SCHEMA = "booked_at timestamp, recency int, frequency int, monetary double"


def examples_of(months: list[tuple[int, int, int]]) -> list[tuple]:
    """Rows of the given (year, month, count), with nulls, NaN and many ties."""
    rng = random.Random(8)
    at = lambda y, m: dt.datetime(y, m, rng.randint(1, 28), 23, 59, tzinfo=dt.timezone.utc)
    money = lambda: rng.choice([None, math.nan, 80.0, rng.lognormvariate(4, 1), rng.lognormvariate(4, 1), -3.5])
    return [(at(y, m), rng.randint(0, 300), rng.choice([1, 1, 1, 2, 900]), money()) for y, m, n in months for _ in range(n)]


def test_quantiles_stay_within_the_error_and_months_arrive_later(spark, tmp_path):
    path = str(tmp_path / "summaries")
    rows = examples_of([(2023, 1, 3), (2024, 3, 9_000), (2024, 4, 40), (2024, 12, 5_000), (2025, 3, 2_500)])
    before = [r for r in rows if r[0].year < 2025]
    rolling_bounds.store_month_summaries(spark.createDataFrame(before, SCHEMA), path)
    summaries = rolling_bounds.read_month_summaries(spark, path)
    assert summaries.selectExpr("max(size(points))").first()[0] < 2_000
    early = {tuple(r) for r in rolling_bounds.moving_bounds(summaries).collect()}
    rolling_bounds.store_month_summaries(spark.createDataFrame(rows[len(before) :], SCHEMA), path)
    found = rolling_bounds.moving_bounds(rolling_bounds.read_month_summaries(spark, path)).collect()
    assert len(found) == 3 * 27 and early <= {tuple(r) for r in found}

    for r in found:
        number = lambda d: 12 * d.year + d.month
        at = 1 + ["recency", "frequency", "monetary"].index(r.measure)
        values = sorted(x[at] for x in rows if 0 <= number(r.month) - number(x[0]) < 12 and x[at] is not None and x[at] == x[at])
        assert r.examples == len(values) and r.min_value == (values[0] if values else None)
        for q, got in ((0.5, r.median_value), (0.98, r.p98_value)):
            if not values:
                assert got is None
                continue
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            wanted, allowed = math.ceil(q * len(values)), max(1, 0.002 * len(values))
            assert ranks and ranks[0] - allowed <= wanted <= ranks[-1] + allowed


def test_no_examples_give_no_months(spark, tmp_path):
    rolling_bounds.store_month_summaries(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    stored = rolling_bounds.read_month_summaries(spark, str(tmp_path / "none"))
    assert rolling_bounds.moving_bounds(stored).count() == 0
