"""Streaming ingest of the usage feed into the stored usage table.

Each micro-batch keeps, per conversation id absent from the store, its
first valid row in (batch_id, line_no) order; invalid rows (null key or a
null / NaN measure) never claim a key and are counted per delivery batch.
Appended rows get ids continuing after the store's maximum.

Exactly-once: every micro-batch writes its rows to ``epoch=<id>`` with
overwrite, and reads the store only up to the previous epoch.  A replay of
an epoch after a crash therefore recomputes and replaces the same rows, and
the stream checkpoint stops finished epochs from running again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.functions.numeric import is_missing
from costwise.functions.tiers import NORM_COLUMNS
from costwise.sources.store import (MEASURES, assign_ids, first_per_key, max_id, new_conversations,
                                    read_if_written)

ORDER = ["batch_id", "line_no"]


def valid_row(df: DataFrame) -> F.Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.col("convo_id").isNotNull()
    for c in MEASURES:
        cond = cond & ~is_missing(c, types[c])
    return cond


def first_valid_rows(batch: DataFrame) -> DataFrame:
    """Per conversation its first valid row, with the columns a store keeps."""
    keep = ["convo_id", *MEASURES, *NORM_COLUMNS, *ORDER, "received_at"]
    return first_per_key(batch.where(valid_row(batch)).select(*keep), "convo_id", ORDER)


def _epochs_before(spark: SparkSession, path: str, epoch: int, schema) -> DataFrame:
    return read_if_written(spark, path, schema).where(F.col("epoch") < epoch)


def ingest_batch(batch: DataFrame, epoch: int, stored: DataFrame, out_dir: str,
                 rejects_dir: str) -> None:
    """Process one micro-batch: append its new conversations as epoch ``epoch``."""
    spark = batch.sparkSession
    batch = batch.persist()
    (batch.where(~valid_row(batch)).groupBy("batch_id").agg(F.count(F.lit(1)).alias("invalid_rows"))
     .write.mode("overwrite").parquet(f"{rejects_dir}/epoch={epoch}"))

    first = first_valid_rows(batch)
    out_schema = _out_schema(batch)
    earlier = _epochs_before(spark, out_dir, epoch, out_schema)
    known = stored.select("convo_id", "id").unionByName(earlier.select("convo_id", "id"))
    new = new_conversations(first, known)
    new = assign_ids(new, ORDER, max_id(known))
    (new.withColumn("ingested_at", F.col("received_at"))
     .select(*[f.name for f in out_schema.fields if f.name != "epoch"])
     .write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}"))
    batch.unpersist()


def _out_schema(batch: DataFrame):
    from pyspark.sql import types as T
    types = {f.name: f.dataType for f in batch.schema.fields}
    cols = ["id", "convo_id", *MEASURES, *NORM_COLUMNS, *ORDER, "ingested_at"]
    fields = [T.StructField("id", T.LongType())] + [
        T.StructField(c, types["received_at"] if c == "ingested_at" else types[c]) for c in cols[1:]]
    return T.StructType(fields + [T.StructField("epoch", T.LongType())])


def ingest_stream(stream: DataFrame, stored: DataFrame, out_dir: str, checkpoint: str,
                  rejects_dir: str | None = None) -> DataFrame:
    """Run the ingest over everything the source holds now and return the
    appended rows (id, convo_id, measures, norms, batch_id, line_no, ingested_at)."""
    spark = stream.sparkSession
    rejects_dir = rejects_dir or f"{out_dir}_invalid"
    query = (stream.writeStream
             .foreachBatch(lambda df, epoch: ingest_batch(df, epoch, stored, out_dir, rejects_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_appended(spark, out_dir, stream)


def read_appended(spark: SparkSession, out_dir: str, stream: DataFrame) -> DataFrame:
    schema = _out_schema(stream)
    return _epochs_before(spark, out_dir, 1 << 62, schema).drop("epoch")
