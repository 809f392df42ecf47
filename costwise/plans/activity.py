"""Daily summaries of who used the service, from which any range of days is answered.

Distinct counts can't be added up.  A day's summary therefore keeps sketches of
its accounts and conversations, which merge into the sketch of all days in a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.operators.kpis import asked_tiers, offered_by_tiers, same_tiers
from costwise.sources.store import read_if_written

SUMMARY_SCHEMA = "user_tier bigint, model_tier bigint, usage_rows bigint, accounts binary, conversations binary, day date"
#: Sketches of 2**14 registers err by about 0.8 percent (one standard deviation).
_SKETCH_BITS = 14


def save_daily_activity(metrics: DataFrame, root: str) -> DataFrame:
    """Add one summary per tier pair for each day that has none at ``root``; returns all summaries.

    A day is summed up once, after it has ended, so ``metrics`` holds whole days.
    """
    saved = read_if_written(metrics.sparkSession, root, SUMMARY_SCHEMA)
    dated = metrics.withColumn("day", F.to_date("ingestion_timestamp")).where("day is not null")
    new = dated.join(F.broadcast(saved.select("day").distinct()), "day", "left_anti")
    (new.groupBy("day", "user_tier", "model_tier")
     .agg(F.count("*").alias("usage_rows"), F.hll_sketch_agg("account_id", _SKETCH_BITS).alias("accounts"),
          F.hll_sketch_agg("convo_id", _SKETCH_BITS).alias("conversations"))
     .repartition("day").write.mode("append").partitionBy("day").parquet(root))
    return daily_activity(metrics.sparkSession, root)


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """The summaries saved at ``root``."""
    return read_if_written(spark, root, SUMMARY_SCHEMA)


def active_in_ranges(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows, active accounts and conversations for each request (request_id,
    user_tier, model_tier, start_date, end_date), from summaries alone.

    Tiers filter as in the KPI report.  Days are compared as text with the first
    ten characters of a bound, both included; null and empty bounds don't filter.
    """
    def bound(name: str) -> F.Column:
        return F.when(F.length(name) > 0, F.substring(name, 1, 10)).alias(name)

    asked = requests.select("request_id", *asked_tiers(), bound("start_date"), bound("end_date"))
    days = offered_by_tiers(summaries.withColumn("day", F.date_format("day", "yyyy-MM-dd")))
    inside = (F.coalesce(F.col("day") >= F.col("start_date"), F.col("start_date").isNull())
              & F.coalesce(F.col("day") <= F.col("end_date"), F.col("end_date").isNull()))
    found = asked.join(days, same_tiers()).where(inside).groupBy("request_id").agg(
        F.sum("usage_rows").alias("usage_rows"), F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        F.hll_sketch_estimate(F.hll_union_agg("conversations")).alias("conversations"))
    return requests.select("request_id").join(found, "request_id", "left").fillna(0)
