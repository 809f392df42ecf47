"""Cost totals by month and tiers that follow corrected deliveries.

Of a conversation only its latest delivery counts.  When a later one arrives,
the trigger adds its amounts and takes back those of the one before, so totals
follow from small changes and no trigger reads old deliveries again.

Each trigger writes to a folder named by its number and reads only folders of
earlier triggers.  One that is repeated after a failure replaces its own rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.functions.numeric import EXACT_SUM_TYPE, nan_to_null
from costwise.session import freeze
from costwise.sources.store import read_if_written

DIMENSIONS = {"month": "date", "user_tier": "bigint", "model_tier": "bigint"}
_LATEST = (f"convo_id string, latest struct<batch_id: bigint, line_no: bigint, month: date, user_tier: bigint, "
           f"model_tier: bigint, cost: {EXACT_SUM_TYPE}>, epoch bigint")
_CHANGES = f"month date, user_tier bigint, model_tier bigint, conversations bigint, cost {EXACT_SUM_TYPE}, epoch bigint"


def _take(batch: DataFrame, epoch: int, root: str) -> None:
    cost = F.coalesce(nan_to_null("total_cost_usd").cast(EXACT_SUM_TYPE), F.lit(0).cast(EXACT_SUM_TYPE))
    month = F.trunc(F.to_date("event_time"), "month")
    latest = F.struct("batch_id", "line_no", month.alias("month"), "user_tier", "model_tier", cost.alias("cost"))
    arrived = batch.where(F.col("convo_id").isNotNull()).groupBy("convo_id").agg(F.max(latest).alias("latest"))
    earlier = read_if_written(batch.sparkSession, f"{root}/latest", _LATEST).where(F.col("epoch") < epoch)
    known = (earlier.join(arrived.select("convo_id"), "convo_id", "left_semi")
             .groupBy("convo_id").agg(F.max("latest").alias("replaced")))
    changed = freeze(arrived.join(known, "convo_id", "left")
                     .where(F.col("replaced").isNull() | (F.col("latest") > F.col("replaced"))))
    changed.select("convo_id", "latest").write.mode("overwrite").parquet(f"{root}/latest/epoch={epoch}")

    def entry(side: str, sign: int) -> Column:
        return F.struct(F.col(side).alias("of"), F.lit(sign).alias("sign"))

    (changed.select(F.explode(F.array(entry("latest", 1), entry("replaced", -1))).alias("e")).where("e.of is not null")
     .groupBy(*[F.col(f"e.of.{d}").alias(d) for d in DIMENSIONS])
     .agg(F.sum("e.sign").alias("conversations"), F.sum(F.when(F.col("e.sign") > 0, F.col("e.of.cost")).otherwise(-F.col("e.of.cost"))).alias("cost"))
     .write.mode("overwrite").parquet(f"{root}/changes/epoch={epoch}"))


def read_cube(spark: SparkSession, root: str) -> DataFrame:
    """Conversations, total and average cost for every subset of month, user tier and model tier.

    A null stands for all values.  Conversations that lack a value are left out
    of the subsets with that column only.
    """
    cells = (read_if_written(spark, f"{root}/changes", _CHANGES).groupBy(*DIMENSIONS)
             .agg(F.sum("conversations").alias("conversations"), F.sum("cost").alias("cost")))
    subsets = []
    for chosen in [c for size in range(4) for c in combinations(DIMENSIONS, size)]:
        columns = [(F.col(d) if d in chosen else F.lit(None).cast(t)).alias(d) for d, t in DIMENSIONS.items()]
        complete = F.lit(True)
        for d in chosen:
            complete = complete & F.col(d).isNotNull()
        subsets.append(F.struct(F.lit(",".join(chosen)).alias("subset"), complete.alias("complete"), *columns))
    total = F.sum("cost").cast("double")
    return (cells.select(F.explode(F.array(*subsets)).alias("s"), "conversations", "cost").where("s.complete")
            .groupBy("s.subset", *[f"s.{d}" for d in DIMENSIONS])
            .agg(F.sum("conversations").alias("conversations"), total.alias("total_cost_usd"))
            .where(F.col("conversations") > 0).drop("subset")
            .withColumn("average_cost_usd", F.col("total_cost_usd") / F.col("conversations")))


def cube_stream(stream: DataFrame, root: str) -> DataFrame:
    """Take all deliveries that the source holds now and return the totals."""
    (stream.writeStream.foreachBatch(lambda batch, epoch: _take(batch, epoch, root))
     .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start().awaitTermination())
    return read_cube(stream.sparkSession, root)
