"""Reporting jobs over the stored enriched usage table (``usage_metrics``):
KPIs, filters, feeds, profiles, summaries, findings and per-account views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.operators import insights, kpis, outliers, profile, timeseries
from costwise.session import read_table, work_dir

# Filters used by the filter jobs.
FILTER_USER_TIER = "PRO"
FILTER_MODEL_TIER = "premium"
FILTER_START = "2024-03-01"
FILTER_END = "2024-06-30"


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_metrics")


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and average cost, conversation and high-cost counts."""
    return kpis.overall_kpis(_metrics(spark, data_dir))


def account_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost KPIs of every account, with isolation anomaly counts."""
    return kpis.overall_kpis(_metrics(spark, data_dir), by=["account_id"], anomalies=True)


def filtered_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved KPI request answered from one scan of the stored rows."""
    return kpis.filtered_kpi_report(_metrics(spark, data_dir),
                                    read_table(spark, data_dir, "kpi_requests"))


def filter_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the 'PRO' user tier on the 'premium' model tier."""
    rows = kpis.filter_tiers(_metrics(spark, data_dir), FILTER_USER_TIER, FILTER_MODEL_TIER)
    return rows.select("convo_id", "account_id", "ingestion_timestamp", "model_tier",
                       "user_tier", "total_cost_usd")


def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ingested within 2024-03-01 and 2024-06-30, compared as text."""
    rows = kpis.filter_dates(_metrics(spark, data_dir), FILTER_START, FILTER_END)
    return rows.select("convo_id", "account_id", "ingestion_timestamp", "total_cost_usd")


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 anomalous rows by conversation id, with the total count."""
    metrics = _metrics(spark, data_dir)
    return kpis.anomaly_feed(metrics.drop("conversation_text"))


def cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium share of cost and the five costliest conversations."""
    return kpis.cost_summary(_metrics(spark, data_dir))


def account_top_costly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five costliest conversations of each account."""
    return kpis.top_costly(_metrics(spark, data_dir), by=["account_id"])


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every numeric column and flag."""
    return profile.basic_stats(_metrics(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost count, mean and total per user tier."""
    return profile.tier_distribution(_metrics(spark, data_dir))


def structured_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, rounded cost statistics, IQR outliers and tier breakdown."""
    return profile.structured_summary(_metrics(spark, data_dir))


def cost_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-based findings that fire over the whole table."""
    return insights.findings(profile.structured_summary(_metrics(spark, data_dir)))


def account_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-based findings of each account's own summary."""
    by = ["account_id"]
    return insights.findings(profile.structured_summary(_metrics(spark, data_dir), by=by), by=by)


def summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary rendered as a prompt asking for five executive insights."""
    return insights.summary_prompt(profile.structured_summary(_metrics(spark, data_dir)))


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the table (missing counts, statistics and summary, written
    beside the report) and number the findings that fire."""
    metrics = _metrics(spark, data_dir)
    out = work_dir(spark, "analytics_report")
    profile.missing_counts(metrics).write.parquet(f"{out}/missing_counts")
    profile.basic_stats(metrics).write.parquet(f"{out}/basic_stats")
    summary = profile.structured_summary(metrics)
    summary.write.parquet(f"{out}/structured_summary")
    summary = spark.read.parquet(f"{out}/structured_summary")
    found = insights.findings(summary)
    report = insights.numbered_report(found)
    return report.select(
        F.lit(None).cast("bigint").alias("row_count"),
        F.lit(len(metrics.columns)).cast("int").alias("column_count"),
        "rules_fired", "report").withColumn(
        "row_count", F.lit(summary.first()["total_rows"]).cast("bigint"))


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences of stored costs."""
    return outliers.iqr_bounds(_metrics(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with cost strictly outside the fences."""
    rows = outliers.iqr_outliers(_metrics(spark, data_dir))
    return rows.select("convo_id", "ingestion_timestamp", "total_cost_usd", "lower", "upper")


def account_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, stored rows outside the account's own fences."""
    rows = outliers.iqr_outliers(_metrics(spark, data_dir), by=["account_id"])
    return rows.select("account_id", "convo_id", "ingestion_timestamp", "total_cost_usd",
                       "lower", "upper")


def cost_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered cost features of the raw feed, ending in a risk score."""
    events = read_table(spark, data_dir, "usage_events").select(
        "batch_id", "line_no", "convo_id", "event_time", "total_cost_usd", "total_tokens")
    out = timeseries.cost_time_features(events)
    return out.select("batch_id", "line_no", "convo_id", "event_time", "cost_per_token",
                      "cost_vs_avg_ratio", "prev_cost", "cost_change", "rolling_mean_cost",
                      "rolling_std_cost", "z_cost", "volatility_score", "risk_score")


def account_rolling_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous cost and 7-row rolling statistics within each account."""
    events = read_table(spark, data_dir, "usage_events").select(
        "batch_id", "line_no", "convo_id", "account_id", "event_time", "total_cost_usd")
    out = timeseries.rolling_costs(events, by=["account_id"])
    return out.select("batch_id", "line_no", "convo_id", "account_id", "prev_cost",
                      "rolling_mean_cost", "rolling_std_cost")


def monthly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost totals of the raw feed with month-over-month growth."""
    return timeseries.monthly_cost_trend(read_table(spark, data_dir, "usage_events"))


def account_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost totals and growth of each account."""
    return timeseries.monthly_cost_trend(read_table(spark, data_dir, "usage_events"),
                                         by=["account_id"])


# SQL (DuckDB dialect, tables registered as views by name) stating
# what the jobs above return; tests compare the jobs with them.  Money sums
# go through DECIMAL(38,18), as the jobs' exact sums do.

_COST = "CASE WHEN isnan(total_cost_usd) THEN NULL ELSE total_cost_usd END"
_DEC = f"CAST({_COST} AS DECIMAL(38,18))"

OVERALL_KPIS_SQL = f"""
SELECT CAST(round_even(coalesce(sum({_DEC}), 0), 2) AS DOUBLE) AS total_cost_usd,
       round_even(CAST(sum({_DEC}) AS DOUBLE) / count({_COST}), 4) AS average_cost_per_conversation,
       CAST(count(*) AS BIGINT) AS total_conversations,
       CAST(count_if(high_cost_flag) AS BIGINT) AS high_cost_conversations
FROM usage_metrics
"""

ACCOUNT_KPIS_SQL = f"""
SELECT account_id,
       CAST(round_even(coalesce(sum({_DEC}), 0), 2) AS DOUBLE) AS total_cost_usd,
       round_even(CAST(sum({_DEC}) AS DOUBLE) / count({_COST}), 4) AS average_cost_per_conversation,
       CAST(count(*) AS BIGINT) AS total_conversations,
       CAST(count_if(high_cost_flag) AS BIGINT) AS high_cost_conversations,
       CAST(count_if(coalesce(iso_anomaly_flag, false)) AS BIGINT) AS anomaly_count
FROM usage_metrics GROUP BY account_id
"""

_TS_TEXT = "strftime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S.%f')"

FILTERED_KPIS_SQL = f"""
WITH r AS (
  SELECT request_id, user_tier IS NULL AS u_any,
         CASE lower(user_tier) WHEN 'free' THEN 1 WHEN 'pro' THEN 2 WHEN 'enterprise' THEN 3 END AS u,
         model_tier IS NULL AS m_any,
         CASE lower(model_tier) WHEN 'basic' THEN 1 WHEN 'standard' THEN 2 WHEN 'premium' THEN 3 END AS m,
         nullif(start_date, '') AS s, nullif(end_date, '') AS e
  FROM kpi_requests),
x AS (
  SELECT r.request_id, um.model_tier, um.high_cost_flag, um.iso_anomaly_flag,
         {_COST.replace('total_cost_usd', 'um.total_cost_usd')} AS c
  FROM r JOIN usage_metrics um
    ON (r.u_any OR coalesce(um.user_tier = r.u, false))
   AND (r.m_any OR coalesce(um.model_tier = r.m, false))
   AND (r.s IS NULL OR {_TS_TEXT.replace('ingestion_timestamp', 'um.ingestion_timestamp')} >= r.s)
   AND (r.e IS NULL OR {_TS_TEXT.replace('ingestion_timestamp', 'um.ingestion_timestamp')} <= r.e)),
t AS (
  SELECT request_id, sum(CAST(c AS DECIMAL(38,18))) AS sdec, count(c) AS n_cost, count(*) AS n,
         count_if(high_cost_flag) AS hc, count_if(coalesce(iso_anomaly_flag, false)) AS iso
  FROM x GROUP BY request_id),
b AS (
  SELECT request_id, list({{'model_tier': model_tier, 'count': cnt, 'avg': av, 'total': tot}}
                          ORDER BY model_tier) AS bd
  FROM (SELECT request_id, model_tier, CAST(count(c) AS BIGINT) AS cnt,
               CAST(sum(CAST(c AS DECIMAL(38,18))) AS DOUBLE) / NULLIF(count(c), 0) AS av,
               CAST(coalesce(sum(CAST(c AS DECIMAL(38,18))), 0) AS DOUBLE) AS tot
        FROM x WHERE model_tier IS NOT NULL GROUP BY request_id, model_tier)
  GROUP BY request_id)
SELECT q.request_id,
       CAST(round_even(coalesce(t.sdec, 0), 2) AS DOUBLE) AS total_cost_usd,
       round_even(CAST(t.sdec AS DOUBLE) / NULLIF(t.n_cost, 0), 4) AS average_cost_per_conversation,
       CAST(coalesce(t.n, 0) AS BIGINT) AS total_conversations,
       CAST(coalesce(t.hc, 0) AS BIGINT) AS high_cost_conversations,
       CAST(coalesce(t.iso, 0) AS BIGINT) AS anomaly_count,
       coalesce(b.bd, []) AS model_tier_breakdown
FROM kpi_requests q LEFT JOIN t USING (request_id) LEFT JOIN b USING (request_id)
"""

TIER_FILTER_SQL = """
SELECT convo_id, account_id, ingestion_timestamp, model_tier, user_tier, total_cost_usd
FROM usage_metrics WHERE user_tier = 2 AND model_tier = 3
"""

DATE_FILTER_SQL = f"""
SELECT convo_id, account_id, ingestion_timestamp, total_cost_usd
FROM usage_metrics WHERE {_TS_TEXT} >= '2024-03-01' AND {_TS_TEXT} <= '2024-06-30'
"""

ANOMALY_FEED_SQL = """
WITH a AS (SELECT * EXCLUDE (conversation_text) FROM usage_metrics
           WHERE coalesce(iso_anomaly_flag, false) OR coalesce(z_anomaly_flag, false))
SELECT *, CAST((SELECT count(*) FROM a) AS BIGINT) AS total_anomalies
FROM a ORDER BY convo_id, ingestion_timestamp LIMIT 20
"""

COST_SUMMARY_SQL = f"""
WITH tot AS (SELECT sum({_DEC}) AS t,
                    sum(CASE WHEN model_tier = 3 THEN {_DEC} END) AS p FROM usage_metrics),
pct AS (SELECT CASE WHEN t > 0 THEN round_even(CAST(coalesce(p, 0) AS DOUBLE) * 100.0 / CAST(t AS DOUBLE), 2)
                    ELSE 0.0 END AS v, coalesce(t > 0, false) AS pos FROM tot),
top AS (SELECT convo_id, total_cost_usd,
               row_number() OVER (ORDER BY total_cost_usd DESC NULLS LAST, convo_id, ingestion_timestamp) AS rk
        FROM usage_metrics)
SELECT CAST(rk AS INTEGER) AS rank, convo_id, total_cost_usd, v AS premium_share_pct,
       'Premium model usage accounts for ' || CASE WHEN pos THEN CAST(v AS VARCHAR) ELSE '0' END
       || '% of total cost.' AS summary
FROM top CROSS JOIN pct WHERE rk <= 5
"""

TOP_COSTLY_PER_ACCOUNT_SQL = """
SELECT account_id, CAST(rk AS INTEGER) AS rank, convo_id, total_cost_usd
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY total_cost_usd DESC NULLS LAST,
                                   convo_id, ingestion_timestamp) AS rk FROM usage_metrics)
WHERE rk <= 5
"""

_METRIC_NUMERIC = ["msg_count_5min", "tokens_5min", "avg_tokens_per_msg", "model_tier", "user_tier",
                   "total_cost_usd", "msg_count_5min_norm", "tokens_5min_norm",
                   "avg_tokens_per_msg_norm", "model_tier_norm", "user_tier_norm", "account_id",
                   "high_cost_flag", "z_anomaly_flag", "iso_anomaly_flag"]


def _described(column: str) -> str:
    v = f"CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE CAST({column} AS DOUBLE) END"
    return (f"SELECT '{column}' AS column_name, CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS p25, "
            f"quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max "
            f"FROM usage_metrics")


COLUMN_STATISTICS_SQL = "\nUNION ALL\n".join(_described(c) for c in _METRIC_NUMERIC)

USER_TIER_COSTS_SQL = f"""
SELECT user_tier, CAST(count(c) AS BIGINT) AS count,
       CAST(sum(CAST(c AS DECIMAL(38,18))) AS DOUBLE) / NULLIF(count(c), 0) AS avg_cost,
       CAST(coalesce(sum(CAST(c AS DECIMAL(38,18))), 0) AS DOUBLE) AS total_cost
FROM (SELECT user_tier, {_COST} AS c FROM usage_metrics WHERE user_tier IS NOT NULL)
GROUP BY user_tier
"""

COST_FENCES_SQL = f"""
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT quantile_cont({_COST}, 0.25) AS q1, quantile_cont({_COST}, 0.75) AS q3 FROM usage_metrics)
"""

COST_OUTLIERS_SQL = f"""
WITH b AS ({COST_FENCES_SQL})
SELECT convo_id, ingestion_timestamp, total_cost_usd, b.lower, b.upper
FROM usage_metrics CROSS JOIN b
WHERE {_COST} < b.lower OR {_COST} > b.upper
"""

ACCOUNT_COST_OUTLIERS_SQL = f"""
WITH b AS (SELECT account_id, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
           FROM (SELECT account_id, quantile_cont({_COST}, 0.25) AS q1,
                        quantile_cont({_COST}, 0.75) AS q3
                 FROM usage_metrics GROUP BY account_id))
SELECT m.account_id, m.convo_id, m.ingestion_timestamp, m.total_cost_usd, b.lower, b.upper
FROM usage_metrics m JOIN b USING (account_id)
WHERE {_COST.replace('total_cost_usd', 'm.total_cost_usd')} < b.lower
   OR {_COST.replace('total_cost_usd', 'm.total_cost_usd')} > b.upper
"""

COST_SUMMARY_STRUCTURE_SQL = f"""
WITH c AS (SELECT *, {_COST} AS cc FROM usage_metrics),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(cc, 0.25) AS q1, quantile_cont(cc, 0.75) AS q3 FROM c)),
t AS (SELECT user_tier, CAST(count(cc) AS BIGINT) AS cnt, sum(CAST(cc AS DECIMAL(38,18))) AS s
      FROM c WHERE user_tier IS NOT NULL GROUP BY user_tier)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       round_even(CAST(sum(CAST(cc AS DECIMAL(38,18))) AS DOUBLE) / count(cc), 4) AS avg_cost,
       round_even(max(cc), 4) AS max_cost, round_even(min(cc), 4) AS min_cost,
       CAST(count_if(cc < b.lo OR cc > b.hi) AS BIGINT) AS outlier_count,
       round_even(any_value(b.lo), 4) AS cost_iqr_lower, round_even(any_value(b.hi), 4) AS cost_iqr_upper,
       (SELECT coalesce(list({{'user_tier': user_tier, 'count': cnt,
                              'avg_cost': CAST(s AS DOUBLE) / NULLIF(cnt, 0),
                              'total_cost': CAST(coalesce(s, 0) AS DOUBLE)}} ORDER BY user_tier), [])
        FROM t) AS tier_distribution
FROM c CROSS JOIN b
"""

_MONTHLY = f"""
SELECT {{keys}}CAST(date_trunc('month', event_time) AS DATE) AS month,
       coalesce(sum({_DEC}), 0) AS tot
FROM usage_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

MONTHLY_COST_SQL = f"""
WITH m AS ({_MONTHLY.format(keys='')})
SELECT month, CAST(tot AS DOUBLE) AS total_cost_usd,
       CAST(tot AS DOUBLE) / NULLIF(CAST(lag(tot) OVER (ORDER BY month) AS DOUBLE), 0) - 1 AS growth
FROM m
"""

ACCOUNT_MONTHLY_COST_SQL = f"""
WITH m AS ({_MONTHLY.format(keys='account_id, ')})
SELECT account_id, month, CAST(tot AS DOUBLE) AS total_cost_usd,
       CAST(tot AS DOUBLE) / NULLIF(CAST(lag(tot) OVER (PARTITION BY account_id ORDER BY month)
                                         AS DOUBLE), 0) - 1 AS growth
FROM m
"""

_TIME_ORDER = "ORDER BY event_time NULLS LAST, convo_id NULLS LAST, batch_id, line_no"

COST_TIME_FEATURES_SQL = f"""
WITH b AS (SELECT batch_id, line_no, convo_id, event_time, total_tokens, {_COST} AS c FROM usage_events),
g AS (SELECT avg(c) AS m, stddev_samp(c) AS s FROM b),
w AS (SELECT *, lag(c) OVER o AS prev_cost, count(c) OVER r AS n7, avg(c) OVER r AS rm,
             stddev_samp(c) OVER r AS rs
      FROM b WINDOW o AS ({_TIME_ORDER}), r AS ({_TIME_ORDER} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
x AS (SELECT w.*, CASE WHEN n7 = 7 THEN rm END AS rolling_mean_cost,
             CASE WHEN n7 = 7 THEN rs END AS rolling_std_cost FROM w),
v AS (SELECT avg(rolling_std_cost) AS vm FROM x)
SELECT batch_id, line_no, convo_id, event_time,
       c / NULLIF(CAST(total_tokens AS DOUBLE), 0) AS cost_per_token,
       c / NULLIF(m, 0) AS cost_vs_avg_ratio, prev_cost, c - prev_cost AS cost_change,
       rolling_mean_cost, rolling_std_cost, (c - m) / NULLIF(s, 0) AS z_cost,
       rolling_std_cost / NULLIF(vm, 0) AS volatility_score,
       0.6 * abs((c - m) / NULLIF(s, 0)) + 0.4 * coalesce(rolling_std_cost / NULLIF(vm, 0), 0) AS risk_score
FROM x CROSS JOIN g CROSS JOIN v
"""

ACCOUNT_ROLLING_COSTS_SQL = f"""
WITH b AS (SELECT batch_id, line_no, convo_id, account_id, event_time, {_COST} AS c FROM usage_events),
w AS (SELECT *, lag(c) OVER o AS prev_cost, count(c) OVER r AS n7, avg(c) OVER r AS rm,
             stddev_samp(c) OVER r AS rs
      FROM b WINDOW o AS (PARTITION BY account_id {_TIME_ORDER}),
                    r AS (PARTITION BY account_id {_TIME_ORDER} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT batch_id, line_no, convo_id, account_id, prev_cost,
       CASE WHEN n7 = 7 THEN rm END AS rolling_mean_cost,
       CASE WHEN n7 = 7 THEN rs END AS rolling_std_cost
FROM w
"""
