"""Jobs over the raw usage feed (``usage_events``): validation, enrichment,
thresholds, isolation scores and per-account flags.

Every job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.operators import enrichment, isolation, validation
from costwise.operators.quantiles import approx_quantiles
from costwise.operators.outliers import approx_iqr_bounds, outside
from costwise.operators.profile import missing_counts as profile_missing_counts
from costwise.session import read_table, work_dir
from costwise.streaming.alerts import save_account_thresholds

IDS = ["batch_id", "line_no", "convo_id"]
# The ingestion time stamped by ``stamp_ingestion`` runs of this job.
STAMP_AT = dt.datetime(2026, 1, 1, 0, 0, 0)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_events")


def validate_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative token and cost counts and the first failing check of the feed.
    ``validation.validate`` is the gate that fails a batch on the same checks."""
    return validation.non_negative_report(_events(spark, data_dir))


def validate_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a conversation id, and whether the feed passes."""
    return validation.key_report(_events(spark, data_dir))


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of the seven required columns, in validation order."""
    return validation.column_report(_events(spark, data_dir))


def batch_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: failure counts, missing columns, first failure."""
    return validation.batch_report(_events(spark, data_dir))


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ingestion time, fixed for the run, on every row."""
    stamped = enrichment.stamp_ingestion(_events(spark, data_dir), STAMP_AT)
    return stamped.select("batch_id", "line_no", "convo_id", "ingestion_timestamp")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric nulls and NaN replaced by zero; everything else unchanged."""
    return enrichment.fill_missing(_events(spark, data_dir))


def unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per token and per message of every row, values as stored."""
    return enrichment.unit_costs(_events(spark, data_dir)).select(
        *IDS, "cost_per_token", "cost_per_message")


def encode_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based tier codes among the tiers present in the whole feed."""
    return enrichment.encode_tiers(_events(spark, data_dir)).select(
        *IDS, "model_tier_encoded", "user_tier_encoded")


def enrich_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed enriched as one batch: unit costs, tier codes, high-cost,
    z-score and isolation flags."""
    measures = ["tokens_5min", "msg_count_5min", "avg_tokens_per_msg", "total_cost_usd", "model_tier", "user_tier"]
    return enrichment.enrich_usage(_events(spark, data_dir).select(*IDS, *measures)).select(
        *IDS, "cost_per_token", "cost_per_message", "high_cost_flag", "model_tier_encoded",
        "user_tier_encoded", "z_score_tokens", "z_score_cost", "z_anomaly_flag",
        "iso_anomaly_flag")


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation scores of every row and the 5% most isolated flagged."""
    scored = isolation.isolation_flags(
        enrichment.fill_missing(_events(spark, data_dir).select(*IDS, *isolation.FEATURES)), key_columns=("batch_id", "line_no"))
    return scored.select(*IDS, "iso_score", "iso_anomaly_flag")


def fit_cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholds fitted on the stored usage table and saved for later batches."""
    stored = read_table(spark, data_dir, "stored_usage")
    stats = enrichment.cost_statistics(stored)
    path = work_dir(spark, "cost_thresholds")
    stats.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def apply_cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows flagged against thresholds fitted on the stored usage table."""
    stats = fit_cost_thresholds(spark, data_dir)
    filled = enrichment.fill_missing(_events(spark, data_dir))
    return enrichment.apply_cost_statistics(filled, stats).select(
        *IDS, "high_cost_flag", "z_score_tokens", "z_score_cost", "z_anomaly_flag",
        "model_tier_encoded", "user_tier_encoded")


def account_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-cost and z-score flags against each account's own statistics."""
    filled = enrichment.fill_missing(_events(spark, data_dir))
    stats = enrichment.cost_statistics(filled, by=["account_id"])
    flagged = enrichment.apply_cost_statistics(filled, stats, by=["account_id"])
    return flagged.select(*IDS, "account_id", "high_cost_flag", "z_score_tokens",
                          "z_score_cost", "z_anomaly_flag")


def account_cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's cost threshold and statistics, as saved for later batches."""
    saved = save_account_thresholds(read_table(spark, data_dir, "usage_metrics"), work_dir(spark, "account_thresholds"))
    return saved.select("account_id", "rows", "cost_p95", "tokens_mean", "tokens_std", "cost_mean", "cost_std")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw feed, with its size."""
    return profile_missing_counts(_events(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost quantiles of the feed within a 0.0001 n rank error."""
    return approx_quantiles(_events(spark, data_dir), "total_cost_usd",
                            [0.25, 0.5, 0.75, 0.95, 0.99],
                            names=["p25", "p50", "p75", "p95", "p99"])


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outlier count of the feed's costs with approximate quartiles."""
    events = _events(spark, data_dir)
    bounds = approx_iqr_bounds(events, "total_cost_usd").first()
    counted = events.withColumns({
        "lower": F.lit(bounds["lower"]).cast("double"),
        "upper": F.lit(bounds["upper"]).cast("double"),
    }).agg(F.count_if(outside("total_cost_usd")).alias("outlier_count"))
    return counted.select(
        F.lit(bounds["q1"]).cast("double").alias("q1"), F.lit(bounds["q3"]).cast("double").alias("q3"),
        F.lit(bounds["lower"]).cast("double").alias("lower"),
        F.lit(bounds["upper"]).cast("double").alias("upper"),
        F.col("outlier_count").cast("bigint").alias("outlier_count"))


# SQL (DuckDB dialect, tables registered as views by name) stating
# what the jobs above return; tests compare the jobs with them.

def _filled(column: str, double: bool = False) -> str:
    """SQL for a numeric column with null (and NaN) read as zero."""
    if double:
        return f"CASE WHEN isnan({column}) THEN 0 ELSE coalesce({column}, 0) END"
    return f"coalesce({column}, 0)"


NEGATIVE_VALUES_SQL = """
SELECT CAST(count_if(tokens_5min < 0) AS BIGINT) AS negative_tokens,
       CAST(count_if(total_cost_usd < 0) AS BIGINT) AS negative_cost,
       CASE WHEN count_if(tokens_5min < 0) > 0 THEN 'negative_tokens'
            WHEN count_if(total_cost_usd < 0) > 0 THEN 'negative_cost' END AS first_failure
FROM usage_events
"""

NULL_KEYS_SQL = """
SELECT CAST(count_if(convo_id IS NULL) AS BIGINT) AS null_keys,
       count_if(convo_id IS NULL) = 0 AS passed
FROM usage_events
"""

REQUIRED_COLUMNS_SQL = """
SELECT column_name, CAST(position AS INTEGER) AS position,
       column_name IN (SELECT column_name FROM (DESCRIBE usage_events)) AS present
FROM (VALUES ('convo_id', 1), ('msg_count_5min', 2), ('tokens_5min', 3),
             ('avg_tokens_per_msg', 4), ('model_tier', 5), ('user_tier', 6),
             ('total_cost_usd', 7)) AS r(column_name, position)
"""

BATCH_VALIDATION_SQL = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(tokens_5min < 0) AS BIGINT) AS negative_tokens,
       CAST(count_if(total_cost_usd < 0) AS BIGINT) AS negative_cost,
       CAST(count_if(convo_id IS NULL) AS BIGINT) AS null_keys,
       CAST([] AS VARCHAR[]) AS missing_columns,
       CASE WHEN count_if(tokens_5min < 0) > 0 THEN 'negative_tokens'
            WHEN count_if(total_cost_usd < 0) > 0 THEN 'negative_cost'
            WHEN count_if(convo_id IS NULL) > 0 THEN 'null_key' END AS first_failure
FROM usage_events GROUP BY batch_id
"""

STAMPED_ROWS_SQL = """
SELECT batch_id, line_no, convo_id, TIMESTAMP '2026-01-01 00:00:00' AS ingestion_timestamp
FROM usage_events
"""

ZERO_FILLED_ROWS_SQL = f"""
SELECT convo_id, {_filled('msg_count_5min')} AS msg_count_5min,
       {_filled('tokens_5min')} AS tokens_5min,
       {_filled('avg_tokens_per_msg', True)} AS avg_tokens_per_msg,
       {_filled('model_tier')} AS model_tier, {_filled('user_tier')} AS user_tier,
       {_filled('total_cost_usd', True)} AS total_cost_usd,
       {_filled('msg_count_5min_norm', True)} AS msg_count_5min_norm,
       {_filled('tokens_5min_norm', True)} AS tokens_5min_norm,
       {_filled('avg_tokens_per_msg_norm', True)} AS avg_tokens_per_msg_norm,
       {_filled('model_tier_norm', True)} AS model_tier_norm,
       {_filled('user_tier_norm', True)} AS user_tier_norm,
       {_filled('total_tokens')} AS total_tokens, {_filled('account_id')} AS account_id,
       event_time, {_filled('batch_id')} AS batch_id, {_filled('line_no')} AS line_no,
       received_at, conversation_text
FROM usage_events
"""

UNIT_COSTS_SQL = """
SELECT batch_id, line_no, convo_id,
       CASE WHEN isnan(total_cost_usd) THEN NULL ELSE total_cost_usd END
         / NULLIF(CAST(tokens_5min + 1 AS DOUBLE), 0) AS cost_per_token,
       CASE WHEN isnan(total_cost_usd) THEN NULL ELSE total_cost_usd END
         / NULLIF(CAST(msg_count_5min + 1 AS DOUBLE), 0) AS cost_per_message
FROM usage_events
"""

TIER_CODES_SQL = """
WITH m AS (SELECT model_tier AS v, CAST(row_number() OVER (ORDER BY model_tier) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT model_tier FROM usage_events WHERE model_tier IS NOT NULL)),
     u AS (SELECT user_tier AS v, CAST(row_number() OVER (ORDER BY user_tier) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT user_tier FROM usage_events WHERE user_tier IS NOT NULL))
SELECT e.batch_id, e.line_no, e.convo_id,
       CAST(coalesce(m.code, -1) AS INTEGER) AS model_tier_encoded,
       CAST(coalesce(u.code, -1) AS INTEGER) AS user_tier_encoded
FROM usage_events e LEFT JOIN m ON e.model_tier = m.v LEFT JOIN u ON e.user_tier = u.v
"""

ACCOUNT_THRESHOLDS_SQL = f"""
WITH m AS (SELECT account_id, tokens_5min AS t, {_filled('total_cost_usd', True)} AS c FROM usage_metrics)
SELECT account_id, count(*) AS rows, quantile_cont(c, 0.95) AS cost_p95, avg(t) AS tokens_mean, stddev_pop(t) AS tokens_std,
       avg(c) AS cost_mean, CASE WHEN min(c) = max(c) THEN 0 ELSE stddev_pop(c) END AS cost_std
FROM m GROUP BY account_id
"""

COST_THRESHOLDS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, quantile_cont(total_cost_usd, 0.95) AS cost_p95,
       avg(tokens_5min) AS tokens_mean, stddev_pop(tokens_5min) AS tokens_std,
       avg(total_cost_usd) AS cost_mean, stddev_pop(total_cost_usd) AS cost_std,
       list_sort(list_distinct(list(model_tier))) AS model_tiers,
       list_sort(list_distinct(list(user_tier))) AS user_tiers
FROM stored_usage
"""

_FILLED_EVENTS = f"""
SELECT batch_id, line_no, convo_id, account_id,
       {_filled('msg_count_5min')} AS mc, {_filled('tokens_5min')} AS t,
       {_filled('total_cost_usd', True)} AS c,
       {_filled('model_tier')} AS mt, {_filled('user_tier')} AS ut
FROM usage_events
"""

THRESHOLD_FLAGS_SQL = f"""
WITH s AS ({COST_THRESHOLDS_SQL}), f AS ({_FILLED_EVENTS}),
z AS (SELECT f.*, s.*, (f.t - s.tokens_mean) / NULLIF(s.tokens_std, 0) AS zt,
             (f.c - s.cost_mean) / NULLIF(s.cost_std, 0) AS zc FROM f CROSS JOIN s)
SELECT batch_id, line_no, convo_id, coalesce(c > cost_p95, false) AS high_cost_flag,
       zt AS z_score_tokens, zc AS z_score_cost,
       coalesce(abs(zt) > 3, false) OR coalesce(abs(zc) > 3, false) AS z_anomaly_flag,
       CAST(coalesce(list_position(model_tiers, mt) - 1, -1) AS INTEGER) AS model_tier_encoded,
       CAST(coalesce(list_position(user_tiers, ut) - 1, -1) AS INTEGER) AS user_tier_encoded
FROM z
"""

ACCOUNT_FLAGS_SQL = f"""
WITH f AS ({_FILLED_EVENTS}),
s AS (SELECT account_id, quantile_cont(c, 0.95) AS p95, avg(t) AS tm, stddev_pop(t) AS ts,
             avg(c) AS cm, stddev_pop(c) AS cs FROM f GROUP BY account_id),
z AS (SELECT f.*, s.p95, (f.t - s.tm) / NULLIF(s.ts, 0) AS zt, (f.c - s.cm) / NULLIF(s.cs, 0) AS zc
      FROM f JOIN s USING (account_id))
SELECT batch_id, line_no, convo_id, account_id, coalesce(c > p95, false) AS high_cost_flag,
       zt AS z_score_tokens, zc AS z_score_cost,
       coalesce(abs(zt) > 3, false) OR coalesce(abs(zc) > 3, false) AS z_anomaly_flag
FROM z
"""

BATCH_ENRICHMENT_SQL = f"""
WITH f AS ({_FILLED_EVENTS}),
s AS (SELECT batch_id, quantile_cont(c, 0.95) AS p95, avg(t) AS tm, stddev_pop(t) AS ts,
             avg(c) AS cm, stddev_pop(c) AS cs, list_sort(list_distinct(list(mt))) AS mts,
             list_sort(list_distinct(list(ut))) AS uts FROM f GROUP BY batch_id),
z AS (SELECT f.*, s.p95, s.mts, s.uts, (f.t - s.tm) / NULLIF(s.ts, 0) AS zt,
             (f.c - s.cm) / NULLIF(s.cs, 0) AS zc FROM f JOIN s USING (batch_id))
SELECT batch_id, line_no, convo_id,
       c / NULLIF(CAST(t + 1 AS DOUBLE), 0) AS cost_per_token,
       c / NULLIF(CAST(mc + 1 AS DOUBLE), 0) AS cost_per_message,
       coalesce(c > p95, false) AS high_cost_flag,
       CAST(coalesce(list_position(mts, mt) - 1, -1) AS INTEGER) AS model_tier_encoded,
       CAST(coalesce(list_position(uts, ut) - 1, -1) AS INTEGER) AS user_tier_encoded,
       zt AS z_score_tokens, zc AS z_score_cost,
       coalesce(abs(zt) > 3, false) OR coalesce(abs(zc) > 3, false) AS z_anomaly_flag
FROM z
"""

_EVENT_COLUMNS = ["convo_id", "msg_count_5min", "tokens_5min", "avg_tokens_per_msg", "model_tier",
                  "user_tier", "total_cost_usd", "msg_count_5min_norm", "tokens_5min_norm",
                  "avg_tokens_per_msg_norm", "model_tier_norm", "user_tier_norm", "total_tokens",
                  "account_id", "event_time", "batch_id", "line_no", "received_at",
                  "conversation_text"]
_DOUBLE_COLUMNS = {"avg_tokens_per_msg", "total_cost_usd", "msg_count_5min_norm",
                   "tokens_5min_norm", "avg_tokens_per_msg_norm", "model_tier_norm",
                   "user_tier_norm"}

MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL"
    + (f" OR isnan({c})" if c in _DOUBLE_COLUMNS else "")
    + f") AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST({len(_EVENT_COLUMNS)} AS INTEGER) AS columns FROM usage_events"
    for c in _EVENT_COLUMNS)
