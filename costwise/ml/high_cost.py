"""High-cost conversation classifiers on MLlib random forests.

Two variants share one code path:

* **baseline**: message count, tokens, tokens per message and both tier
  codes; plain seeded 80/20 split.
* **refined**: message count and both tier codes only; stratified split and
  training rows weighted ``n / (2 n_class)`` so both classes weigh the same.

Tier codes are positions among the sorted distinct tiers of the training
table (fitted before the split); the dictionary is saved beside the model
so scoring reuses it.  Training, evaluation and scoring are distributed
``Pipeline.fit`` / ``transform`` calls; the model is saved once and scoring
only loads it.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.functions.numeric import round_even
from costwise.ml.metrics import classification_report, roc_areas, roc_auc_value
from costwise.ml.splits import random_split, stratified_split
from costwise.operators.enrichment import tier_code
from costwise.session import freeze

LABEL = "high_cost_flag"
BASELINE_FEATURES = ["msg_count_5min", "tokens_5min", "avg_tokens_per_msg",
                     "model_tier_encoded", "user_tier_encoded"]
REFINED_FEATURES = ["msg_count_5min", "model_tier_encoded", "user_tier_encoded"]

# Forest settings: 100 trees and seed 42; features tried per split follow
# floor(sqrt(p)); depth is capped because MLlib trees are depth-limited.
TREES = 100
SEED = 42
MAX_DEPTH = 12
MAX_BINS = 64
# Memory for split statistics per pass: more nodes are split per pass over
# the data, so deep forests need fewer passes.
NODE_STATS_MB = 1024

DRIFT_SCHEMA = ("month date, rows bigint, high_cost_rows bigint, predicted_rows bigint, "
                "precision double, recall double, roc_auc double")


@dataclass
class TrainingResult:
    report: DataFrame
    model_path: str
    model: PipelineModel
    test: DataFrame


def fit_tier_dictionary(df: DataFrame) -> dict[str, list[int]]:
    """Sorted distinct model and user tiers of the table (a tiny result)."""
    row = df.agg(F.sort_array(F.collect_set("model_tier")).alias("m"),
                 F.sort_array(F.collect_set("user_tier")).alias("u")).first()
    return {"model_tiers": list(row["m"] or []), "user_tiers": list(row["u"] or [])}


def apply_tier_dictionary(df: DataFrame, dictionary: dict[str, list[int]]) -> DataFrame:
    lits = {"_mt": F.array(*[F.lit(v).cast("bigint") for v in dictionary["model_tiers"]]),
            "_ut": F.array(*[F.lit(v).cast("bigint") for v in dictionary["user_tiers"]])}
    return df.withColumns(lits).withColumns({
        "model_tier_encoded": tier_code("model_tier", "_mt"),
        "user_tier_encoded": tier_code("user_tier", "_ut"),
    }).drop("_mt", "_ut")


def _pipeline(features: list[str], subset: str, weighted: bool) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="_label", numTrees=TREES, seed=SEED,
        maxDepth=MAX_DEPTH, maxBins=MAX_BINS, featureSubsetStrategy=subset,
        probabilityCol="probability", maxMemoryInMB=NODE_STATS_MB, cacheNodeIds=True)
    if weighted:
        forest.setWeightCol("_weight")
    return Pipeline(stages=[assembler, forest])


def positive_probability(model: PipelineModel, df: DataFrame, column: str = "probability_true") -> DataFrame:
    """Add the probability of high cost; 0 from a model that saw no high-cost row."""
    scored = model.transform(df)
    chance = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return scored.withColumn(column, chance).drop(
        "features", "rawPrediction", "probability", "prediction")


def save_model(model: PipelineModel, dictionary: dict, path: str) -> None:
    """Write the pipeline and its tier dictionary; an earlier model there is replaced."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(dictionary),)], "dictionary string") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/dictionary")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/pipeline")
    dictionary = json.loads(spark.read.json(f"{path}/dictionary").first()["dictionary"])
    return model, dictionary


def fit_refined(trainset: DataFrame) -> PipelineModel:
    """The refined forest, fitted on rows weighted so that both classes weigh the same."""
    counts = {r[LABEL]: r["n"] for r in trainset.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weights = F.create_map(*[x for k, v in counts.items() if k is not None
                             for x in (F.lit(k), F.lit(n / (len(counts) * v)))])
    return _pipeline(REFINED_FEATURES, "1", True).fit(trainset.withColumn("_weight", weights[F.col(LABEL)]))


def train(metrics: DataFrame, model_path: str, refined: bool) -> TrainingResult:
    """Fit, evaluate on the held-out part, save, reload and check the reload
    scores the test part identically.  Returns the report and the model."""
    features = REFINED_FEATURES if refined else BASELINE_FEATURES
    dictionary = fit_tier_dictionary(metrics)
    data = apply_tier_dictionary(metrics, dictionary).withColumn(
        "_label", F.col(LABEL).cast("double"))
    used = [*features, LABEL, "_label"]
    split = stratified_split(data, LABEL, keep=used) if refined else random_split(data, keep=used)
    split = freeze(split)
    trainset = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    model = fit_refined(trainset) if refined else _pipeline(features, "2", False).fit(trainset)
    save_model(model, dictionary, model_path)
    reloaded, _ = load_model(metrics.sparkSession, model_path)

    scored = positive_probability(model, test, "_p").withColumn(
        "_pred", F.col("_p") > 0.5)
    check = positive_probability(reloaded, scored, "_p2")
    mismatches = check.where(~F.col("_p").eqNullSafe(F.col("_p2"))).count()
    if mismatches:
        raise RuntimeError(f"reloaded model scores {mismatches} test rows differently")
    scored = scored.persist()
    report = classification_report(scored, LABEL, "_pred")
    auc, _, _ = roc_auc_value(scored, LABEL, "_p")
    scored.unpersist()
    report = report.withColumn("roc_auc", F.lit(auc).cast("double"))
    return TrainingResult(report=report, model_path=model_path, model=model, test=test)


def score_requests(spark: SparkSession, requests: DataFrame, model_path: str) -> DataFrame:
    """Score requests (msg_count_5min, model_tier_encoded, user_tier_encoded as
    given) with the saved model: probability (4 dp, half-to-even) and
    high_cost_flag (unrounded probability above 0.5)."""
    model, _ = load_model(spark, model_path)
    scored = positive_probability(model, requests, "_p")
    return scored.select(
        "request_id",
        F.coalesce(F.col("_p") > 0.5, F.lit(False)).alias("high_cost_flag"),
        round_even(F.col("_p"), 4).alias("probability"))


def round_trip(metrics: DataFrame, model_path: str) -> DataFrame:
    """Fit the refined model, save it, load it back and score every row with
    both: convo_id, ingestion_timestamp, probability_fitted, probability_loaded."""
    features = REFINED_FEATURES
    dictionary = fit_tier_dictionary(metrics)
    data = apply_tier_dictionary(metrics, dictionary).withColumn("_label", F.col(LABEL).cast("double"))
    split = stratified_split(data, LABEL, keep=[*features, LABEL, "_label"])
    trainset = split.where(F.col("part") == "train")
    model = fit_refined(trainset)
    save_model(model, dictionary, model_path)
    loaded, loaded_dictionary = load_model(metrics.sparkSession, model_path)
    fitted = positive_probability(model, apply_tier_dictionary(metrics, dictionary), "probability_fitted")
    both = positive_probability(loaded, fitted, "probability_loaded")
    return both.select("convo_id", "ingestion_timestamp", "probability_fitted", "probability_loaded")


def monthly_drift(metrics: DataFrame, time_col: str = "ingestion_timestamp") -> DataFrame:
    """How well a model trained on the earlier half of the months does in each later one.

    Conversations that also occur in a training month are left out of the
    evaluation.  Precision and recall are 0 where undefined; the AUC is null
    for a month with one class.
    """
    spark = metrics.sparkSession
    data = metrics.select("convo_id", "msg_count_5min", "model_tier", "user_tier", LABEL,
                          F.trunc(F.col(time_col).cast("date"), "month").alias("month"))
    months = sorted(r["month"] for r in data.select("month").distinct().collect() if r["month"])
    if len(months) < 2:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    in_training = F.col("month") <= F.lit(months[(len(months) + 1) // 2 - 1])
    dictionary = fit_tier_dictionary(data.where(in_training))
    data = freeze(apply_tier_dictionary(data, dictionary).withColumn("_label", F.col(LABEL).cast("double")))
    model = fit_refined(data.where(in_training))
    later = data.where(~in_training).join(data.where(in_training).select("convo_id").distinct(), "convo_id", "left_anti")
    scored = freeze(positive_probability(model, later, "_p").select("month", LABEL, "_p"))
    hit, called = F.col(LABEL), F.col("_p") > 0.5
    counts = scored.groupBy("month").agg(
        F.count("*").alias("rows"), F.count_if(hit).alias("high_cost_rows"),
        F.count_if(called).alias("predicted_rows"), F.count_if(hit & called).alias("_both"))
    areas = roc_areas(scored, LABEL, "_p", by=["month"])
    return counts.join(areas, "month", "left").select(
        "month", "rows", "high_cost_rows", "predicted_rows",
        F.coalesce(F.try_divide("_both", "predicted_rows"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide("_both", "high_cost_rows"), F.lit(0.0)).alias("recall"),
        F.col("auc").alias("roc_auc"))
