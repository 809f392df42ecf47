"""Reports that compare segments: late deliveries, tiers over months, prompts per account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costwise.functions.numeric import EXACT_SUM_TYPE, exact_sum
from costwise.operators import insights, profile, timeseries, trends
from costwise.operators.quantiles import exact_quantiles
from costwise.session import freeze, read_table


def _days(later: str, earlier: str) -> Column:
    """Days between two naive times, with fractions; no time zone is involved."""
    return F.expr(f"cast(cast({later} - {earlier} as interval second) as decimal(20, 6))").cast("double") / 86400


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch, how many rows arrive after their event and by how many days.

    ``watermark_days`` is the watermark a stream would need to still accept the
    batch's earliest event after all earlier batches.
    """
    rows = read_table(spark, data_dir, "usage_deliveries").select("batch_id", "event_time", "received_at")
    rows = rows.withColumn("delay", F.when(F.col("event_time") < F.col("received_at"), _days("received_at", "event_time")))
    batches = freeze(rows.groupBy("batch_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("event_time").isNull()).alias("undated_rows"),
        F.count("delay").alias("late_rows"), F.max("delay").alias("max_days"),
        F.min("event_time").alias("earliest"), F.max("event_time").alias("latest")))
    # One row per batch, so ordering them in one place is cheap.
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = exact_quantiles(rows, "delay", [0.5, 0.99], by=["batch_id"], names=["median_days", "p99_days"])
    return (batches.withColumn("seen", F.max("latest").over(before)).join(middle, "batch_id", "left")
            .select("batch_id", "rows", "undated_rows", "late_rows", "median_days", "p99_days", "max_days",
                    F.greatest(_days("seen", "earliest"), F.when(F.col("seen").isNotNull() & F.col("earliest").isNotNull(), 0.0))
                    .alias("watermark_days")))


_SEGMENT = ["user_tier", "model_tier"]


def _segment_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost of each pair of user tier and model tier."""
    rows = read_table(spark, data_dir, "usage_events").where("user_tier is not null and model_tier is not null")
    return timeseries.monthly_cost_trend(rows, by=_SEGMENT)


def tier_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost, growth and share of the month's total per user tier and model tier."""
    months = _segment_months(spark, data_dir)
    # Exact decimals: parts that cancel out give a sum of 0, not a rounding rest.
    whole = F.sum(F.col("total_cost_usd").cast(EXACT_SUM_TYPE)).over(Window.partitionBy("month")).cast("double")
    return months.withColumn("cost_share", F.try_divide(F.col("total_cost_usd"), whole))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in cost per tier segment, split into what more
    conversations, longer conversations and dearer tokens add to it."""
    return explain_changes(read_table(spark, data_dir, "usage_events"))


def tier_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's cost of each tier segment with an error band, and how such forecasts did before."""
    return trends.monthly_forecasts(freeze(_segment_months(spark, data_dir).select(*_SEGMENT, "month", "total_cost_usd")), _SEGMENT)


def account_cost_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which an account's daily cost moved to a lasting new level."""
    daily = (read_table(spark, data_dir, "usage_events").where("event_time is not null")
             .groupBy("account_id", F.to_date("event_time").alias("day"))
             .agg(F.coalesce(exact_sum("total_cost_usd").cast("double"), F.lit(0.0)).alias("cost")))
    return trends.cost_shifts(daily, "account_id")


def explain_changes(rows: DataFrame) -> DataFrame:
    """Compare each month with the previous one that has rows, segment by segment.

    Rows without a time or a tier are left out; missing costs and tokens count
    as 0.  Volume changes at the old length and price, length at the old price
    and the new volume, price at the new volume and length, so the three add up.
    Without tokens in both months, the whole change counts as volume.
    """
    segment = _SEGMENT
    figures = ["n", "tokens", "cost"]
    months = freeze(rows.where("event_time is not null and user_tier is not null and model_tier is not null")
                    .groupBy(F.trunc("event_time", "month").alias("month"), *segment)
                    .agg(F.count("*").alias("n"), F.coalesce(F.sum("tokens_5min"), F.lit(0)).alias("tokens"),
                         F.coalesce(exact_sum("total_cost_usd"), F.lit(0)).cast(EXACT_SUM_TYPE).alias("cost")))
    # One row per calendar month, so ordering them in one place is cheap.
    following = months.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))
    before = (months.join(F.broadcast(following.where("next is not null")), "month")
              .select(F.col("next").alias("month"), *segment, *[F.col(c).alias(f"{c}0") for c in figures]))
    both = months.join(before, ["month", *segment], "full").join(
        F.broadcast(following.select(F.col("next").alias("month")).where("month is not null")), "month", "left_semi")
    both = both.fillna(0, ["n", "tokens", "n0", "tokens0"]).withColumns(
        {c: F.coalesce(c, F.lit(0).cast(EXACT_SUM_TYPE)) for c in ("cost", "cost0")})
    ready = both.withColumns({"change_usd": (F.col("cost") - F.col("cost0")).cast("double"),
                              "known": (F.col("tokens") > 0) & (F.col("tokens0") > 0),
                              "length": F.try_divide("tokens", "n"), "length0": F.try_divide("tokens0", "n0"),
                              "price": F.try_divide(F.col("cost").cast("double"), "tokens"),
                              "price0": F.try_divide(F.col("cost0").cast("double"), "tokens0")})

    def part(known: str, otherwise: Column) -> Column:
        return F.when(F.col("known"), F.expr(known)).otherwise(otherwise)

    return ready.select("month", *segment, "change_usd", part("(n - n0) * length0 * price0", F.col("change_usd")).alias("volume_usd"),
                        part("n * (length - length0) * price0", F.lit(0.0)).alias("length_usd"),
                        part("n * length * (price - price0)", F.lit(0.0)).alias("price_usd"))


def account_summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A language-model prompt for each account, from that account's own figures."""
    by = ["account_id"]
    summary = profile.structured_summary(read_table(spark, data_dir, "usage_metrics"), by=by)
    return insights.summary_prompt(summary, by=by)


# SQL (DuckDB dialect, tables registered as views by name) stating what the
# reports above return; tests compare them.

LATE_ROWS_SQL = """
WITH r AS (SELECT *, CASE WHEN event_time < received_at
                          THEN date_diff('microsecond', event_time, received_at) / 86400e6 END AS d FROM usage_deliveries),
b AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (event_time IS NULL) AS undated_rows, count(d) AS late_rows,
             quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.99) AS p99_days, max(d) AS max_days,
             min(event_time) AS lo, max(event_time) AS hi FROM r GROUP BY batch_id),
s AS (SELECT *, max(hi) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM b)
SELECT batch_id, rows, undated_rows, late_rows, median_days, p99_days, max_days,
       CASE WHEN seen IS NULL OR lo IS NULL THEN NULL
            ELSE greatest(0.0, date_diff('microsecond', lo, seen) / 86400e6) END AS watermark_days
FROM s
"""

TIER_MONTHS_SQL = """
WITH t AS (SELECT user_tier, model_tier, CAST(date_trunc('month', event_time) AS DATE) AS month,
                  CAST(coalesce(sum(CAST(CASE WHEN isnan(total_cost_usd) THEN NULL ELSE total_cost_usd END AS DECIMAL(38, 18))), 0) AS DOUBLE) AS total_cost_usd
           FROM usage_events WHERE user_tier IS NOT NULL AND model_tier IS NOT NULL AND event_time IS NOT NULL
           GROUP BY ALL)
SELECT *, total_cost_usd / nullif(lag(total_cost_usd) OVER (PARTITION BY user_tier, model_tier ORDER BY month), 0) - 1 AS growth,
       total_cost_usd / nullif(CAST(sum(CAST(total_cost_usd AS DECIMAL(38, 18))) OVER (PARTITION BY month) AS DOUBLE), 0) AS cost_share
FROM t
"""

CHANGE_DRIVERS_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, user_tier, model_tier, count(*) AS n, coalesce(sum(tokens_5min), 0) AS t,
                  CAST(coalesce(sum(CAST(CASE WHEN isnan(total_cost_usd) THEN NULL ELSE total_cost_usd END AS DECIMAL(38, 18))), 0) AS DOUBLE) AS c
           FROM usage_events WHERE event_time IS NOT NULL AND user_tier IS NOT NULL AND model_tier IS NOT NULL GROUP BY ALL),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM s)),
k AS (SELECT DISTINCT m.month, m.before, user_tier, model_tier FROM m JOIN s ON s.month IN (m.month, m.before) WHERE m.before IS NOT NULL),
b AS (SELECT k.month, k.user_tier, k.model_tier, coalesce(a.n, 0) AS n, coalesce(a.t, 0) AS t, coalesce(a.c, 0) AS c,
             coalesce(o.n, 0) AS n0, coalesce(o.t, 0) AS t0, coalesce(o.c, 0) AS c0
      FROM k LEFT JOIN s a ON (a.month, a.user_tier, a.model_tier) = (k.month, k.user_tier, k.model_tier)
             LEFT JOIN s o ON (o.month, o.user_tier, o.model_tier) = (k.before, k.user_tier, k.model_tier))
SELECT month, user_tier, model_tier, c - c0 AS change_usd,
       CASE WHEN t > 0 AND t0 > 0 THEN (n - n0) * (t0 / n0) * (c0 / t0) ELSE c - c0 END AS volume_usd,
       CASE WHEN t > 0 AND t0 > 0 THEN n * (t / n - t0 / n0) * (c0 / t0) ELSE 0 END AS length_usd,
       CASE WHEN t > 0 AND t0 > 0 THEN t * (c / t - c0 / t0) ELSE 0 END AS price_usd
FROM b
"""
