"""Lasting changes and forecasts of cost series.

A series has one value per day or month, so it stays small however much usage
it sums up; Spark sums the usage and deals the series to tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weights of the newest month that a forecast may choose from.
_WEIGHTS = np.arange(1, 10) / 10


def best_segments(values: np.ndarray, least: int = 3) -> list[int]:
    """First positions of the segments that a series falls into.

    The cut has the least sum of squared distances from segment means plus
    ``2 v ln(n)`` per segment, ``v`` being the variance of all ``n`` values, and no
    segment is shorter than ``least``.  Of equal cuts, the fewest segments win,
    then the earliest beginnings.
    """
    n = len(values)
    if n < 2 * least or values.min() == values.max():
        return [0]
    centered = (values - values.mean()) / values.std()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centered, centered ** 2))
    penalty, cost, count, following = 2 * np.log(n), np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - least, -1, -1):  # the best cut of what begins here
        ends = np.arange(start + least, n + 1)
        apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = apart + penalty + cost[ends]
        equal = ends[total <= total.min() + 1e-9 * n]
        end = equal[np.argmin(count[equal])]
        cost[start], count[start], following[start] = total[end - start - least], count[end] + 1, end
    firsts = [0]
    while following[firsts[-1]] < n:
        firsts.append(int(following[firsts[-1]]))
    return firsts


def cost_shifts(daily: DataFrame, key: str) -> DataFrame:
    """Cut each key's daily costs (``day``, ``cost``) where they moved to a lasting new level."""
    key_type = daily.schema[key].dataType.simpleString()

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        values = rows["cost"].to_numpy(float)
        firsts = best_segments(values)
        ends = [*firsts[1:], len(values)]
        means = np.array([values[a:b].mean() for a, b in zip(firsts, ends)])
        before = [None, *[m if m else None for m in means[:-1].tolist()]]
        return pd.DataFrame({
            key: rows[key].iloc[0], "first_day": rows["day"].iloc[firsts].tolist(), "last_day": rows["day"].iloc[[e - 1 for e in ends]].tolist(),
            "days": [b - a for a, b in zip(firsts, ends)], "mean_cost_usd": means,
            "change": pd.Series([None if b is None else m / b - 1 for m, b in zip(means, before)], dtype=object)})

    return daily.groupBy(key).applyInPandas(
        cut, f"{key} {key_type}, first_day date, last_day date, days bigint, mean_cost_usd double, change double")


def smoothed_forecasts(values: np.ndarray) -> list[tuple[float, float]]:
    """The next value and the root mean square error, as seen after 2, 3, ... values.

    Each is the exponentially smoothed level for the weight with the least
    squared one-step errors so far; sums equal to nine digits tie, and the
    smallest weight wins.
    """
    level, squares, out = np.full(len(_WEIGHTS), float(values[0])), np.zeros(len(_WEIGHTS)), []
    for n, value in enumerate(values[1:], 1):
        squares = squares + (value - level) ** 2
        level = level + _WEIGHTS * (value - level)
        best = int(np.argmin([float(f"{s:.8e}") for s in squares]))
        out.append((float(level[best]), float(np.sqrt(squares[best] / n))))
    return out


def monthly_forecasts(months: DataFrame, by: Sequence[str]) -> DataFrame:
    """Forecast each segment's next month, and what would have been forecast for every earlier one.

    ``months`` has ``month`` and ``total_cost_usd``.  Months without usage between a
    segment's first and the latest of all count 0.  A forecast uses earlier
    months alone; its band is two errors wide on either side.
    """
    latest = months.agg(F.max("month")).first()[0]
    keys = ", ".join(f"{c} {months.schema[c].dataType.simpleString()}" for c in by)

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        dates = pd.date_range(min(rows["month"]), latest, freq="MS")
        values = pd.Series(rows["total_cost_usd"].to_numpy(), pd.to_datetime(rows["month"])).reindex(dates, fill_value=0.0).to_numpy()
        found = np.array(smoothed_forecasts(values)).reshape(-1, 2)
        ahead = [*dates, dates[-1] + pd.offsets.MonthBegin()][2:]
        out = pd.DataFrame({"month": pd.Series([d.date() for d in ahead], dtype=object), "forecast_usd": found[:, 0], "error_usd": found[:, 1]})
        out = out.assign(low_usd=out["forecast_usd"] - 2 * out["error_usd"], high_usd=out["forecast_usd"] + 2 * out["error_usd"],
                         actual_usd=pd.Series([*values[2:].tolist(), None][:len(out)], dtype=object))
        for place, column in enumerate(by):
            out.insert(place, column, rows[column].iloc[0])
        return out

    return months.groupBy(*by).applyInPandas(
        forecast, f"{keys}, month date, forecast_usd double, error_usd double, low_usd double, high_usd double, actual_usd double")
