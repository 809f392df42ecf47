"""Model jobs: splits, fixed-score evaluation, classifier training, round
trips and batch scoring, plus the price regressors of the earlier session
dataset and its preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.ml import high_cost, metrics, prices, splits, versions
from costwise.operators import legacy, neighbors
from costwise.session import freeze, read_table, work_dir
from costwise.sources.csv import read_csv_text, write_csv

LABEL = "high_cost_flag"
SPLIT_COLUMNS = ["convo_id", "ingestion_timestamp", LABEL, "part"]


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_metrics")


def fixed_score(df: DataFrame) -> DataFrame:
    """A fixed high-cost score: message count times model tier."""
    return df.withColumn("_score", F.col("msg_count_5min") * F.col("model_tier"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.random_split(_metrics(spark, data_dir), keep=SPLIT_COLUMNS[:-1]).select(*SPLIT_COLUMNS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_split(_metrics(spark, data_dir), LABEL, keep=SPLIT_COLUMNS[:-1]).select(*SPLIT_COLUMNS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for the fixed prediction: score above 40 means high cost."""
    scored = fixed_score(_metrics(spark, data_dir)).withColumn("_pred", F.col("_score") > 40)
    return metrics.classification_report(scored, LABEL, "_pred")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the fixed score against the stored label."""
    return metrics.roc_auc(fixed_score(_metrics(spark, data_dir)), LABEL, "_score")


def high_cost_baseline_training(spark: SparkSession, data_dir: str) -> DataFrame:
    result = high_cost.train(_metrics(spark, data_dir), work_dir(spark, "baseline_model"),
                             refined=False)
    return result.report


def high_cost_refined_training(spark: SparkSession, data_dir: str) -> DataFrame:
    result = high_cost.train(_metrics(spark, data_dir), work_dir(spark, "refined_model"),
                             refined=True)
    return result.report


def high_cost_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the refined model once, then score every request with the
    model loaded from storage."""
    path = work_dir(spark, "refined_model")
    high_cost.train(_metrics(spark, data_dir), path, refined=True)
    return high_cost.score_requests(spark, read_table(spark, data_dir, "score_requests"), path)


def high_cost_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a classifier for every quarter and score each request with the one in force when it was made."""
    root, requests = work_dir(spark, "high_cost_versions"), read_table(spark, data_dir, "score_requests")
    versions.train_versions(_metrics(spark, data_dir), root, until=requests.agg(F.max("requested_at")).first()[0])
    return versions.score_by_version(requests, root)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_cost.round_trip(_metrics(spark, data_dir), work_dir(spark, "round_trip_model"))


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_sessions")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.drop_incomplete(_sessions(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = legacy.drop_incomplete(_sessions(spark, data_dir))
    return legacy.one_hot_long(kept, legacy.category_levels(kept))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = legacy.drop_incomplete(_sessions(spark, data_dir))
    return legacy.standard_scale(kept).select("session_id", "price", *legacy.NUMERIC_COLUMNS)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete rows as headed CSV and read them back as text."""
    kept = legacy.drop_incomplete(_sessions(spark, data_dir))
    path = work_dir(spark, "legacy_csv")
    write_csv(kept, path)
    return read_csv_text(spark, path, kept.columns)


def legacy_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows, indicators without the first level, scaled numerics,
    written as headed CSV; returns the prepared rows as written."""
    prepared, _ = legacy.prepare_features(_sessions(spark, data_dir))
    path = work_dir(spark, "legacy_prepared")
    write_csv(prepared, path)
    return spark.read.options(header=True, inferSchema=True).csv(path)


def _knn_parts(spark: SparkSession, data_dir: str):
    prepared, preparation = legacy.prepare_features(_sessions(spark, data_dir))
    split = splits.random_split(prepared, seed=42)
    split = freeze(split.withColumn("_tid", F.monotonically_increasing_id()))
    return split, preparation


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5-nearest-neighbour price predictions for the test part."""
    split, preparation = _knn_parts(spark, data_dir)
    pred = neighbors.knn_predict(split.where(F.col("part") == "train"),
                                 split.where(F.col("part") == "test"), preparation.features)
    return (split.join(pred, "_tid", "left")
            .select("session_id", "part", "price",
                    F.when(F.col("part") == "test", F.col("predicted")).alias("predicted_price")))


def approx_knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price predictions from hashed candidate neighbours, for large inputs."""
    split, preparation = _knn_parts(spark, data_dir)
    pred = neighbors.approx_knn_predict(split.where(F.col("part") == "train"),
                                        split.where(F.col("part") == "test"), preparation.features)
    return (split.where(F.col("part") == "test").join(pred, "_tid", "left")
            .select("session_id", "part", "price", F.col("predicted").alias("predicted_price")))


def legacy_price_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exact regressor on the test part and save it (its
    training rows, category levels and scaling)."""
    split, preparation = _knn_parts(spark, data_dir)
    regressor = prices.PriceRegressor(split.where(F.col("part") == "train"), preparation)
    regressor.save(work_dir(spark, "price_knn"))
    test = split.where(F.col("part") == "test")
    scored = test.join(regressor.predict(test, "_tid"), "_tid", "left")
    return neighbors.regression_metrics(scored, "price", "predicted")


def session_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a price regressor, load it again and predict the prices that sessions lack."""
    path = work_dir(spark, "session_prices")
    prices.fit_price_regressor(_sessions(spark, data_dir)).save(path)
    return prices.fill_prices(_sessions(spark, data_dir), prices.load_price_regressor(spark, path))


def high_cost_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how a classifier trained on earlier usage does later on."""
    return high_cost.monthly_drift(_metrics(spark, data_dir))


# SQL (DuckDB dialect, tables registered as views by name) stating
# what the jobs above return; tests compare the jobs with them.

FIXED_PREDICTION_REPORT_SQL = """
WITH p AS (SELECT high_cost_flag AS l, msg_count_5min * model_tier > 40 AS p FROM usage_metrics),
c AS (SELECT cls, count_if(l = cls AND p = cls) AS tp, count_if(l = cls) AS support,
             count_if(p = cls) AS pred
      FROM p CROSS JOIN (VALUES (false), (true)) AS k(cls) GROUP BY cls),
m AS (SELECT cls, CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS pr,
             CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rc, support FROM c),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM m),
n AS (SELECT count(*) AS total, count_if(l = p) AS correct FROM p)
SELECT CASE WHEN cls THEN 'true' ELSE 'false' END AS class_label, CAST(pr AS DOUBLE) AS precision,
       CAST(rc AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total > 0 THEN correct / total ELSE 0 END,
                 CAST(total AS BIGINT) FROM n
UNION ALL SELECT 'macro avg', avg(pr), avg(rc), avg(f1), CAST((SELECT total FROM n) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce(sum(pr * support) / nullif(sum(support), 0), 0),
                 coalesce(sum(rc * support) / nullif(sum(support), 0), 0),
                 coalesce(sum(f1 * support) / nullif(sum(support), 0), 0),
                 CAST((SELECT total FROM n) AS BIGINT) FROM f
"""

FIXED_SCORE_AUC_SQL = """
WITH s AS (SELECT CAST(msg_count_5min * model_tier AS DOUBLE) AS sc, high_cost_flag AS y
           FROM usage_metrics WHERE msg_count_5min * model_tier IS NOT NULL AND high_cost_flag IS NOT NULL),
r AS (SELECT y, rank() OVER (ORDER BY sc) AS lo, count(*) OVER (PARTITION BY sc) AS cnt FROM s),
a AS (SELECT count_if(y) AS p, count_if(NOT y) AS n,
             sum(CASE WHEN y THEN lo + (cnt - 1) / 2.0 ELSE 0 END) AS r FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (CAST(r AS DOUBLE) - p * (p + 1) / 2.0) / (p * n) END AS auc,
       CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives
FROM a
"""

COMPLETE_SESSIONS_SQL = """
SELECT * FROM legacy_sessions
WHERE session_id IS NOT NULL AND user_type IS NOT NULL AND region IS NOT NULL AND topic IS NOT NULL
  AND message_count IS NOT NULL
  AND avg_response_time IS NOT NULL AND NOT isnan(avg_response_time)
  AND conversation_duration IS NOT NULL AND NOT isnan(conversation_duration)
  AND sentiment_score IS NOT NULL AND NOT isnan(sentiment_score)
  AND price IS NOT NULL AND NOT isnan(price)
"""

SESSION_INDICATORS_SQL = f"""
WITH kept AS ({COMPLETE_SESSIONS_SQL}),
lv AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) AS r
       FROM (SELECT DISTINCT 'user_type' AS c, user_type AS v FROM kept
             UNION SELECT DISTINCT 'region', region FROM kept
             UNION SELECT DISTINCT 'topic', topic FROM kept))
SELECT k.session_id, lv.c || '_' || lv.v AS feature,
       CASE lv.c WHEN 'user_type' THEN k.user_type WHEN 'region' THEN k.region ELSE k.topic END = lv.v AS value
FROM kept k JOIN lv ON lv.r > 1
"""

SCALED_SESSIONS_SQL = f"""
WITH kept AS ({COMPLETE_SESSIONS_SQL}),
s AS (SELECT avg(message_count) AS m1, stddev_pop(message_count) AS s1,
             avg(avg_response_time) AS m2, stddev_pop(avg_response_time) AS s2,
             avg(conversation_duration) AS m3, stddev_pop(conversation_duration) AS s3,
             avg(sentiment_score) AS m4, stddev_pop(sentiment_score) AS s4 FROM kept)
SELECT session_id, price,
       CASE WHEN s1 = 0 THEN 0 ELSE (message_count - m1) / s1 END AS message_count,
       CASE WHEN s2 = 0 THEN 0 ELSE (avg_response_time - m2) / s2 END AS avg_response_time,
       CASE WHEN s3 = 0 THEN 0 ELSE (conversation_duration - m3) / s3 END AS conversation_duration,
       CASE WHEN s4 = 0 THEN 0 ELSE (sentiment_score - m4) / s4 END AS sentiment_score
FROM kept CROSS JOIN s
"""
