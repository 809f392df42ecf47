"""Streaming enrichment of the usage feed, each delivery batch with its own
cost thresholds, z-scores and tier codes.

A row belongs to the batch it arrived in, however late its event time, so
each micro-batch is enriched grouped by ``batch_id`` with the same operator
the batch ETL uses.  Output is written per epoch with overwrite, so a
restart re-emits an unfinished epoch in place and never duplicates one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costwise.operators.enrichment import enrich_usage

OUTPUT_COLUMNS = ["batch_id", "line_no", "convo_id", "cost_per_token", "cost_per_message",
                  "high_cost_flag", "model_tier_encoded", "user_tier_encoded",
                  "z_score_tokens", "z_score_cost", "z_anomaly_flag"]


def enrich_batch(batch: DataFrame, epoch: int, out_dir: str) -> None:
    enriched = enrich_usage(batch, by=["batch_id"], isolation=False)
    enriched.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")


def enrichment_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Enrich everything the source holds now; return the enriched rows."""
    spark: SparkSession = stream.sparkSession
    query = (stream.writeStream
             .foreachBatch(lambda df, epoch: enrich_batch(df, epoch, out_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(out_dir).drop("epoch")
