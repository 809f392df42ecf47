"""The lasting table of enriched usage that reports read, kept up to date by separate runs.

Everything a run needs lies in the store's folder: the stored conversations and
a log of the batches that earlier runs took.  Stored rows never change.  A run
that stopped halfway is completed by the next one: its batches are not in the
log yet, and what it stored already is found by conversation id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwise.plans.etl import (METRICS_SCHEMA, ORDER, batch_outcomes, check_batches, enrich_batches, flag_counts,
                                with_texts)
from costwise.session import freeze
from costwise.sources.store import StoredTable, first_per_key, new_conversations, read_if_written

STORE_SCHEMA = T.StructType(METRICS_SCHEMA.fields + [
    T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("cost_per_token", T.DoubleType()), T.StructField("cost_per_message", T.DoubleType())])
LOG_SCHEMA = ("batch_id bigint, status string, reason string, rows_read bigint, rows_inserted bigint, rows_skipped bigint, "
              "high_cost_count bigint, iso_anomaly_count bigint, run bigint")


class EnrichedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.table = StoredTable(spark, None, f"{root}/conversations", STORE_SCHEMA)

    def read(self) -> DataFrame:
        """All stored rows; ``batch_id`` is null for those the store started with."""
        return self.table.read()

    def batches(self) -> DataFrame:
        """Outcome of every batch taken so far, and the ``run`` that took it."""
        return read_if_written(self.spark, f"{self.root}/batches", LOG_SCHEMA)

    def runs(self) -> DataFrame:
        """Rows read and inserted, high-cost rows and anomalies of every run that took batches."""
        sums = [F.sum(c).alias(c) for c in ("rows_read", "rows_inserted", "high_cost_count", "iso_anomaly_count")]
        return self.batches().groupBy("run").agg(F.count("*").alias("batches"), *sums)

    def start_with(self, metrics: DataFrame) -> None:
        """Take over the rows of an earlier enriched table, unless the store has rows."""
        if self.read().isEmpty():
            added = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORE_SCHEMA if f.name not in metrics.columns]
            self.table.append(metrics.select("*", *added), "start")

    def load(self, deliveries: DataFrame) -> None:
        """Validate, enrich and store the delivery batches that no earlier run took.

        A failing batch is rejected whole.  Of a conversation's rows, the first
        by batch and line is stored, unless the conversation is stored already.
        """
        taken = self.batches()
        events = deliveries.join(taken.select("batch_id"), "batch_id", "left_anti")
        checks = check_batches(events)
        if checks.isEmpty():
            return
        run = (taken.agg(F.max("run")).first()[0] or 0) + 1
        enriched = enrich_batches(events, checks)
        kept = [c for c in STORE_SCHEMA.names if c not in ("convo_id", "conversation_text", *ORDER)]
        first = first_per_key(enriched.select("convo_id", *ORDER, *kept), "convo_id", ORDER)
        new = freeze(new_conversations(freeze(first), self.read()))
        self.table.append(with_texts(new, events), "deliveries")
        # Counted in the store, so that rows of a run that stopped before this line count too.
        inserted = (self.read().join(checks.select("batch_id"), "batch_id", "left_semi")
                    .groupBy("batch_id").agg(F.count("*").alias("rows_inserted")))
        (batch_outcomes(checks, inserted, flag_counts(enriched)).withColumn("run", F.lit(run).cast("bigint"))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/batches"))
