"""Interquartile-range fences and the rows outside them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwise.functions.numeric import nan_to_null
from costwise.operators.quantiles import approx_quantiles, exact_quantiles

FENCE = 1.5


def _fences(q: DataFrame, by: Sequence[str]) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, "q1", "q3", iqr.alias("iqr"),
                    (F.col("q1") - FENCE * iqr).alias("lower"),
                    (F.col("q3") + FENCE * iqr).alias("upper"))


def iqr_bounds(df: DataFrame, column: str = "total_cost_usd",
               by: Sequence[str] = ()) -> DataFrame:
    """q1, q3 (linear interpolation), iqr and the fences q1 - 1.5 iqr, q3 + 1.5 iqr."""
    q = exact_quantiles(df, column, [0.25, 0.75], by=by, names=["q1", "q3"])
    return _fences(q, list(by))


def approx_iqr_bounds(df: DataFrame, column: str = "total_cost_usd",
                      by: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """As ``iqr_bounds`` with quartiles within a rank error of n / accuracy."""
    q = approx_quantiles(df, column, [0.25, 0.75], by=by, names=["q1", "q3"],
                         accuracy=accuracy)
    return _fences(q, list(by))


def outside(column: str) -> F.Column:
    """Strictly outside the attached fences; null or NaN values are never outside."""
    v = nan_to_null(F.col(column))
    return F.coalesce((v < F.col("lower")) | (v > F.col("upper")), F.lit(False))


def attach_bounds(df: DataFrame, bounds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    by = list(by)
    if by:
        return df.join(bounds.select(*by, "lower", "upper"), by, "inner")
    row = bounds.first()
    return df.withColumns({
        "lower": F.lit(row["lower"]).cast("double"),
        "upper": F.lit(row["upper"]).cast("double"),
    })


def iqr_outliers(df: DataFrame, column: str = "total_cost_usd",
                 by: Sequence[str] = ()) -> DataFrame:
    """Rows whose value lies strictly outside their group's fences, with the fences."""
    bounds = iqr_bounds(df, column, by)
    return attach_bounds(df, bounds, by).where(outside(column))
