"""Account thresholds as they stood at the start of each month.

Usage is judged by what was known when it happened: every version of an
account's thresholds is kept under the date from which it is in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.operators.asof import attach_in_force
from costwise.operators.enrichment import STATISTIC_COLUMNS, cost_statistics, fill_missing, judge_costs
from costwise.sources.store import read_if_written

VERSION_SCHEMA = ("account_id bigint, rows bigint, cost_p95 double, tokens_mean double, tokens_std double, cost_mean double, "
                  "cost_std double, model_tiers array<bigint>, user_tiers array<bigint>, last_ingested timestamp_ntz, valid_from date")
_FLAGS = ["high_cost_flag", "z_score_tokens", "z_score_cost", "z_anomaly_flag"]


def saved_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions saved at ``root``."""
    return read_if_written(spark, root, VERSION_SCHEMA)


def save_threshold_versions(history: DataFrame, root: str, until: dt.date | None = None) -> DataFrame:
    """Add the versions that no earlier run saved, up to those in force from ``until``.

    An account gets a version for the start of each month that follows new usage
    of it, fitted on all rows ingested before; in other months its last one
    holds.  Versions already saved never change.
    """
    spark = history.sparkSession
    latest = saved_versions(spark, root).agg(F.max("valid_from")).first()[0]
    used = fill_missing(history.select("account_id", "tokens_5min", "total_cost_usd", "model_tier", "user_tier", "ingestion_timestamp"))
    next_month = F.add_months(F.trunc("ingestion_timestamp", "month"), 1)
    begins = used.select("account_id", next_month.alias("valid_from")).distinct()
    for bound, test in ((latest, F.col("valid_from") > F.lit(latest)), (until, F.col("valid_from") <= F.lit(until))):
        begins = begins if bound is None else begins.where(test)
    known = used.join(begins, "account_id").where(F.col("ingestion_timestamp") < F.col("valid_from"))
    by = ["account_id", "valid_from"]
    versions = cost_statistics(known, by).join(known.groupBy(*by).agg(F.max("ingestion_timestamp").alias("last_ingested")), by)
    versions.write.mode("append").partitionBy("valid_from").parquet(root)
    return saved_versions(spark, root)


def flag_by_thresholds_in_force(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Judge each row by its account's thresholds at its ``event_time``.

    Adds history_rows, last_ingested, cost_p95 and the flags and z-scores of
    ``enrichment.judge_costs``; without thresholds at that time, history_rows is
    0 and the others are null.  Missing measures count as 0.
    """
    found = attach_in_force(fill_missing(rows), versions, ["account_id"], "event_time", "valid_from")
    judged = judge_costs(found.select("*", *[f"in_force.{c}" for c in [*STATISTIC_COLUMNS, "last_ingested"]]))
    known = F.col("in_force").isNotNull()
    return (judged.withColumns({c: F.when(known, F.col(c)) for c in _FLAGS})
            .withColumns({"history_rows": F.coalesce("rows", F.lit(0).cast("bigint"))}).drop("in_force", "rows"))
