"""Time-ordered cost features and monthly cost trends.

Rows are put in one total order (time ascending with nulls last, then the
key columns).  Positions in that order come from ``ordering.positions``,
and frames of preceding rows are evaluated in blocks that carry copies of
the rows before them, so neither a global order nor a hot account ever
lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costwise.functions.numeric import EXACT_SUM_TYPE, exact_sum, nan_to_null, ratio
from costwise.operators.ordering import default_block_rows, frame_window, framed, positions
from costwise.session import freeze

COST = "total_cost_usd"


def time_order(time_col: str = "event_time",
               keys: Sequence[str] = ("convo_id", "batch_id", "line_no")) -> list[F.Column]:
    return [F.col(time_col).asc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def rolling_costs(df: DataFrame, by: Sequence[str] = (), window: int = 7,
                  time_col: str = "event_time",
                  keys: Sequence[str] = ("convo_id", "batch_id", "line_no"),
                  block_rows: int | None = None) -> DataFrame:
    """Add prev_cost, cost_change, rolling_mean_cost and rolling_std_cost
    (sample deviation) over this row and the ``window - 1`` before it, within
    each ``by`` group.  Rolling values are null unless all ``window`` costs in
    the frame are present; NaN counts as missing."""
    by = list(by)
    lookback = window - 1
    block_rows = block_rows or default_block_rows(lookback)
    base = df.withColumn("_cost", nan_to_null(F.col(COST)).cast("double"))
    ranked = positions(base, time_order(time_col, keys), by=by, pos_col="_pos")
    blocks = framed(ranked, "_pos", by, max(lookback, 1), block_rows)
    w = frame_window("_pos", by)
    frame = w.rowsBetween(-lookback, 0)
    full = F.count("_cost").over(frame) == window
    out = blocks.withColumns({
        "prev_cost": F.lag("_cost", 1).over(w),
        "rolling_mean_cost": F.when(full, F.avg("_cost").over(frame)),
        "rolling_std_cost": F.when(full, F.stddev_samp("_cost").over(frame)),
    }).where(~F.col("_halo")).withColumn("cost_change", F.col("_cost") - F.col("prev_cost"))
    return out.drop("_block", "_halo")


def cost_time_features(df: DataFrame, window: int = 7, time_col: str = "event_time",
                       keys: Sequence[str] = ("convo_id", "batch_id", "line_no"),
                       block_rows: int | None = None) -> DataFrame:
    """Cost ratios, lag, rolling statistics, z-cost, volatility and risk score.

    cost_per_token = cost / total_tokens; cost_vs_avg_ratio = cost / mean
    cost; z_cost uses the sample deviation of all costs; volatility_score =
    rolling_std_cost / mean rolling_std_cost; risk_score = 0.6 |z_cost| +
    0.4 volatility (a null volatility counts as 0).  Zero divisors give null.
    """
    cost = nan_to_null(F.col(COST)).cast("double")
    moments = df.agg(F.avg(cost).alias("m"), F.stddev_samp(cost).alias("s")).first()
    mean, std = moments["m"], moments["s"]
    # Written once: its mean deviation and its rows are read from there.
    rolled = freeze(rolling_costs(df, (), window, time_col, keys, block_rows))
    vol_mean = rolled.agg(F.avg("rolling_std_cost")).first()[0]
    out = rolled.withColumns({
        "cost_per_token": ratio("_cost", "total_tokens"),
        "cost_vs_avg_ratio": ratio("_cost", F.lit(mean).cast("double")),
        "z_cost": F.try_divide(F.col("_cost") - F.lit(mean).cast("double"),
                               F.when(F.lit(std).cast("double") != 0, F.lit(std).cast("double"))),
        "volatility_score": ratio("rolling_std_cost", F.lit(vol_mean).cast("double")),
    })
    out = out.withColumn(
        "risk_score", 0.6 * F.abs("z_cost") + 0.4 * F.coalesce(F.col("volatility_score"), F.lit(0.0)))
    return out.drop("_cost")


def monthly_totals(df: DataFrame, by: Sequence[str] = (), time_col: str = "event_time") -> DataFrame:
    """Exact cost total per calendar month of ``time_col`` (first day of the
    month); rows without a time are dropped, months without rows are absent."""
    by = list(by)
    month = F.trunc(F.to_date(F.col(time_col)), "month").alias("month")
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(*by, month)
            .agg(F.coalesce(exact_sum(COST), F.lit(0).cast(EXACT_SUM_TYPE)).alias("_total")))


def with_growth(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """growth = total / previous present month's total - 1 (null first and
    after a zero total).  One row per month, so ordering it is cheap."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy("month") if by else Window.orderBy("month")
    prev = F.lag("_total", 1).over(w)
    return totals.select(
        *by, "month", F.col("_total").cast("double").alias("total_cost_usd"),
        (F.try_divide(F.col("_total").cast("double"),
                      F.when(prev.cast("double") != 0, prev.cast("double"))) - 1).alias("growth"))


def monthly_cost_trend(df: DataFrame, by: Sequence[str] = (), time_col: str = "event_time") -> DataFrame:
    """Monthly cost totals with fractional growth from the previous month present."""
    return with_growth(monthly_totals(df, by, time_col), by)
