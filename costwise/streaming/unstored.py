"""Delivered conversations that the usage store still lacks some days later.

Deliveries and the log of stored rows are two streams, and either may run ahead
or bring old rows late.  Each trigger therefore only adds a summary per
conversation: its first delivery, or when it was first stored.  Summaries merge
in any order, and what is overdue follows from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.functions.numeric import nan_to_null
from costwise.sources.store import read_if_written

_DELIVERED = ("convo_id string, first struct<received_at: timestamp_ntz, batch_id: bigint, line_no: bigint, account_id: bigint, "
              "total_cost_usd: double>, last_received timestamp_ntz, epoch bigint")
_STORED = "convo_id string, stored_at timestamp_ntz, epoch bigint"


def _summarise(stream: DataFrame, root: str, *summaries: Column) -> None:
    """Write the summaries per conversation of all that a stream holds now, one folder for each trigger."""
    def add(batch: DataFrame, epoch: int) -> None:
        batch.groupBy("convo_id").agg(*summaries).write.mode("overwrite").parquet(f"{root}/summaries/epoch={epoch}")

    (stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/progress")
     .trigger(availableNow=True).start().awaitTermination())


def follow_deliveries(stream: DataFrame, root: str) -> None:
    """Take new deliveries; rows without a conversation id only tell how far time has come."""
    first = F.struct("received_at", "batch_id", "line_no", "account_id", nan_to_null("total_cost_usd").alias("total_cost_usd"))
    _summarise(stream, f"{root}/delivered", F.min(first).alias("first"), F.max("received_at").alias("last_received"))


def follow_store(stream: DataFrame, root: str) -> None:
    """Take new rows of the store."""
    _summarise(stream, f"{root}/stored", F.min("ingested_at").alias("stored_at"))


def overdue_conversations(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """First delivery and ``deadline`` of every conversation not stored within ``days`` of it.

    Only deadlines that the latest delivery has reached count.
    """
    delivered = read_if_written(spark, f"{root}/delivered/summaries", _DELIVERED)
    stored = read_if_written(spark, f"{root}/stored/summaries", _STORED)
    now = delivered.agg(F.max("last_received")).first()[0]
    due = (delivered.where(F.col("convo_id").isNotNull()).groupBy("convo_id").agg(F.min("first").alias("first"))
           .select("convo_id", "first.*").withColumn("deadline", F.col("received_at") + F.expr(f"interval {days} days"))
           .where(F.col("deadline") <= F.lit(now)))
    in_time = due.join(stored.select("convo_id", "stored_at"), "convo_id").where(F.col("stored_at") <= F.col("deadline"))
    return due.join(in_time.select("convo_id").distinct(), "convo_id", "left_anti").select(
        "convo_id", "batch_id", "line_no", "account_id", "received_at", "deadline", "total_cost_usd")
