"""Monthly cost totals maintained over the streaming usage feed.

A stateful streaming aggregation keeps one exact decimal total per calendar
month of event time.  No watermark is set: a late row of any age still
updates its own month, and the state stays one row per month.  The state
store lives in the stream checkpoint, so a restart counts no row twice;
each trigger rewrites the small table of month totals, and growth is
computed from it when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.functions.numeric import EXACT_SUM_TYPE, exact_sum
from costwise.operators.timeseries import with_growth


def monthly_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                   time_col: str = "event_time") -> DataFrame:
    """Maintain month totals for everything the source holds now; return
    month, total_cost_usd and growth."""
    spark: SparkSession = stream.sparkSession
    totals = (stream.where(F.col(time_col).isNotNull())
              .groupBy(F.trunc(F.to_date(F.col(time_col)), "month").alias("month"))
              .agg(F.coalesce(exact_sum("total_cost_usd"),
                              F.lit(0).cast(EXACT_SUM_TYPE)).alias("_total")))

    def write_totals(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    query = (totals.writeStream.outputMode("complete")
             .foreachBatch(write_totals)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_totals(spark, out_dir)


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest epoch's month totals with growth."""
    snapshots = spark.read.parquet(out_dir)
    latest = snapshots.agg(F.max("epoch")).first()[0]
    return with_growth(snapshots.where(F.col("epoch") == latest).drop("epoch"))
