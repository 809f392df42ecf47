"""Cost shifts against all possible cuts, forecasts against the plain recursion."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from costwise.operators import trends


def _best_cut(values):
    """The best of all cuts into segments of at least three values."""
    n, v = len(values), np.var(values)
    cuts = [(0, *c) for k in range(n // 3) for c in combinations(range(3, n - 2), k)]
    cuts = [c for c in cuts if all(b - a >= 3 for a, b in zip(c, [*c[1:], n]))] or [(0,)]
    cost = lambda c: sum(np.var(values[a:b]) * (b - a) + 2 * v * math.log(n) for a, b in zip(c, [*c[1:], n]))
    return list(min(cuts, key=lambda c: (round(cost(c), 9), len(c), c)))


@pytest.mark.parametrize("seed", range(12))
def test_segments_equal_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.integers(0, 4, 4), rng.integers(1, 6, 4)) + rng.integers(0, 2, 1) * rng.normal(0, 0.2, 1)
    values = values.astype(float) + (rng.normal(0, 0.3, len(values)) if seed % 2 else 0)
    assert trends.best_segments(values) == _best_cut(values)


def test_shifts_of_each_account(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    rows = [(1, day(n), 0.0 if n < 10 else 5.0 if n < 20 else 10.0) for n in range(30)] + [(2, day(n), 0.1) for n in range(9)] + [(3, day(0), 7.0)]
    found = trends.cost_shifts(spark.createDataFrame(rows, "account_id long, day date, cost double").repartition(4), "account_id")
    assert sorted(map(tuple, found.collect())) == [
        (1, day(0), day(9), 10, 0.0, None), (1, day(10), day(19), 10, 5.0, None), (1, day(20), day(29), 10, 10.0, 1.0),
        (2, day(0), day(8), 9, pytest.approx(0.1), None), (3, day(0), day(0), 1, 7.0, None)]


def _forecast(values):
    """The forecast after all values, weight by weight."""
    tried = []
    for weight in range(1, 10):
        level, squares = values[0], 0.0
        for value in values[1:]:
            squares += (value - level) ** 2
            level += weight / 10 * (value - level)
        tried.append((float(f"{squares:.8e}"), weight, level, math.sqrt(squares / (len(values) - 1))))
    return min(tried)[2:]


def test_forecasts_use_earlier_months_alone(spark):
    month = lambda n: dt.date(2024 + n // 12, n % 12 + 1, 1)
    known = {n: 10.0 + n * (n % 5) for n in range(15) if n not in (4, 5)}
    rows = [(1, month(n), v) for n, v in known.items()] + [(2, month(13), 3.0), (3, month(14), 9.0), (4, month(2), 5.0)]
    table = spark.createDataFrame(rows, "tier long, month date, total_cost_usd double")
    found = {(r.tier, r.month): r for r in trends.monthly_forecasts(table, ["tier"]).collect()}
    series = [known.get(n, 0.0) for n in range(15)]
    assert set(found) == {(1, month(n)) for n in range(2, 16)} | {(2, month(15))} | {(4, month(n)) for n in range(4, 16)}
    for n in range(2, 16):
        row, (level, error) = found[1, month(n)], _forecast(series[:n])
        assert tuple(row)[2:] == pytest.approx((level, error, level - 2 * error, level + 2 * error, series[n] if n < 15 else None))
