"""High-cost classifiers retrained every quarter, each kept under its date.

A request is scored by the version in force when it was made.  Versions never
change once saved, and training does not depend on how its rows are stored, so
usage that arrives later leaves earlier scores as they were.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.functions.numeric import round_even
from costwise.ml.high_cost import LABEL, REFINED_FEATURES, fit_refined, load_model, positive_probability, save_model
from costwise.session import freeze
from costwise.sources.store import read_if_written

# A pass over the forest's input reads every row with its place in each tree,
# so a task gets this many rows at most on average, however many there are.
ROWS_PER_TASK = 1 << 15


def saved_versions(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """First day in force and folder of every complete version: a few rows a year."""
    rows = read_if_written(spark, f"{root}/versions", "model_date date, folder string").collect()
    return {r["model_date"]: f"{root}/{r['folder']}" for r in rows}


def train_versions(metrics: DataFrame, root: str, until: dt.datetime | None = None) -> None:
    """Train and save the version of each quarter that has none yet, up to ``until``.

    A quarter's version learns from all rows ingested before it.  There is none
    for a quarter without new rows since the last version, nor while all rows
    are of one class.
    """
    spark = metrics.sparkSession
    used = freeze(metrics.select(
        "convo_id", F.col("ingestion_timestamp").alias("ingested"), LABEL, F.col(LABEL).cast("double").alias("_label"),
        "msg_count_5min", *[(F.col(t) - 1).alias(f"{t}_encoded") for t in ("model_tier", "user_tier")])
        .where(F.col("ingested").isNotNull() & F.col(LABEL).isNotNull()))
    next_quarter = F.add_months(F.trunc("ingested", "quarter"), 3)
    last = max(saved_versions(spark, root), default=dt.date.min)
    due = sorted(r["quarter"] for r in used.select(next_quarter.alias("quarter")).distinct().collect())
    for quarter in due:
        if quarter <= last or (until and quarter > until.date()):
            continue
        known = used.where(F.col("ingested") < F.lit(quarter))
        size = known.agg(F.count("*").alias("rows"), F.count_distinct(LABEL).alias("classes")).first()
        if size["classes"] < 2:
            continue
        # The forest draws rows by their place, so each row's place follows from the rows alone.
        placed = (known.repartition(max(8, -(-size["rows"] // ROWS_PER_TASK)), "convo_id", "ingested")
                  .sortWithinPartitions("convo_id", "ingested", LABEL, *REFINED_FEATURES))
        folder = f"model-{quarter}-{uuid.uuid4().hex}"
        save_model(fit_refined(placed), {}, f"{root}/{folder}")
        (spark.createDataFrame([(quarter, folder)], "model_date date, folder string").coalesce(1)
         .write.mode("append").parquet(f"{root}/versions"))


def score_by_version(requests: DataFrame, root: str) -> DataFrame:
    """``request_id``, ``model_date``, ``probability`` (4 decimals) and ``high_cost_flag`` of every request.

    Only saved versions are used.  The last three are null for a request made
    before the first version, or at an unknown time.
    """
    models = saved_versions(requests.sparkSession, root)
    starts = F.array(*[F.lit(d) for d in sorted(models)]).cast("array<date>")
    dated = requests.withColumn("model_date", F.array_max(F.filter(starts, lambda d: d <= F.col("requested_at"))))

    def scored(rows: DataFrame, chance) -> DataFrame:
        return rows.select("request_id", "model_date", round_even(chance, 4).alias("probability"), (chance > 0.5).alias("high_cost_flag"))

    parts = [scored(dated.where(F.col("model_date").isNull()), F.lit(None).cast("double"))]
    for date, folder in sorted(models.items()):
        model, _ = load_model(requests.sparkSession, folder)
        parts.append(scored(positive_probability(model, dated.where(F.col("model_date") == F.lit(date)), "_p"), F.col("_p")))
    return reduce(DataFrame.unionByName, parts)
