"""The usage ETL: validate every delivery batch, enrich the passing ones with
their own statistics, and load new conversations into the stored tables.

All batches are handled in one set-based plan rather than a driver loop:

1. One grouped pass counts each batch's validation failures; a batch is
   rejected at its first failure (negative tokens, negative cost, null key).
2. Passing batches are enriched with per-batch statistics (``by=batch_id``):
   cost percentile, z-scores, tier codes and an isolation forest per batch,
   and stamped with their batch's arrival time.
3. Each conversation's first row in (batch_id, line_no) order is a candidate
   (a partial aggregation, safe for hot keys); candidates already stored are
   dropped by an anti-join against each target table's own keys, so a rerun
   or a restart after a half-finished run adds exactly what is missing.
4. Raw rows get ids continuing after the stored maximum, in (batch, line)
   order; both tables are appended as one load each.  Conversation texts join
   only now, and only for rows that are inserted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwise.functions.tiers import NORM_COLUMNS
from costwise.operators.enrichment import enrich_usage
from costwise.operators.validation import batch_report, require_columns
from costwise.session import freeze
from costwise.sources.store import (USAGE_TABLE_SCHEMA, StoredTable, assign_ids,
                                    first_per_key, max_id, new_conversations)

MEASURES = ["msg_count_5min", "tokens_5min", "avg_tokens_per_msg", "model_tier",
            "user_tier", "total_cost_usd"]

# Columns of the enriched usage table, as reporting reads it.
METRICS_SCHEMA = T.StructType([
    T.StructField("convo_id", T.StringType()),
    T.StructField("msg_count_5min", T.LongType()),
    T.StructField("tokens_5min", T.LongType()),
    T.StructField("avg_tokens_per_msg", T.DoubleType()),
    T.StructField("model_tier", T.LongType()),
    T.StructField("user_tier", T.LongType()),
    T.StructField("total_cost_usd", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in NORM_COLUMNS],
    T.StructField("account_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
    T.StructField("high_cost_flag", T.BooleanType()),
    T.StructField("z_anomaly_flag", T.BooleanType()),
    T.StructField("iso_anomaly_flag", T.BooleanType()),
    T.StructField("conversation_text", T.StringType()),
])

ORDER = ["batch_id", "line_no"]


@dataclass
class UsageTables:
    raw: StoredTable
    enriched: StoredTable


def usage_tables(spark, raw_base: DataFrame | None, enriched_base: DataFrame | None,
                 root: str) -> UsageTables:
    return UsageTables(
        raw=StoredTable(spark, raw_base, f"{root}/stored_usage", USAGE_TABLE_SCHEMA),
        enriched=StoredTable(spark, enriched_base, f"{root}/usage_metrics", METRICS_SCHEMA),
    )


def check_batches(events: DataFrame) -> DataFrame:
    """Row count of every batch and the ``reason`` to reject it, null if it passes."""
    require_columns(events)
    reason = (F.when(F.col("negative_tokens") > 0, F.lit("negative_tokens"))
              .when(F.col("negative_cost") > 0, F.lit("negative_cost"))
              .when(F.col("null_keys") > 0, F.lit("null_key")))
    return freeze(batch_report(events).select("batch_id", "rows", reason.alias("reason")))


def enrich_batches(events: DataFrame, checks: DataFrame, seed: int = 42) -> DataFrame:
    """The rows of passing batches, without their texts, enriched with their own batch's
    statistics and stamped with its arrival."""
    passing = (events.select("convo_id", *ORDER, "account_id", "event_time", "received_at", *MEASURES, *NORM_COLUMNS)
               .join(checks.where(F.col("reason").isNull()).select("batch_id"), "batch_id", "left_semi"))
    enriched = enrich_usage(passing, by=["batch_id"], key_columns=ORDER, seed=seed)
    return enriched.withColumn("ingestion_timestamp", F.col("received_at"))


def with_texts(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Add the ``conversation_text`` of each row; the least one, if copies of the row differ."""
    keys = ["convo_id", *ORDER]
    texts = (events.select(*keys, "conversation_text").where(F.col("conversation_text").isNotNull())
             .join(rows.select(*keys), keys, "left_semi")
             .groupBy(*keys).agg(F.min("conversation_text").alias("conversation_text")))
    return rows.join(texts, keys, "left")


def flag_counts(enriched: DataFrame) -> DataFrame:
    """High-cost rows and isolated rows of every batch."""
    return enriched.groupBy("batch_id").agg(F.count_if("high_cost_flag").alias("high_cost_count"),
                                            F.count_if("iso_anomaly_flag").alias("iso_anomaly_count"))


def batch_outcomes(checks: DataFrame, inserted: DataFrame, flags: DataFrame) -> DataFrame:
    """One report row per batch from its checks, ``rows_inserted`` and flag counts."""
    def counted(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    return (checks.join(inserted, "batch_id", "left").join(flags, "batch_id", "left")
            .select(
                "batch_id",
                F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status"),
                "reason",
                F.col("rows").cast("bigint").alias("rows_read"),
                counted("rows_inserted").alias("rows_inserted"),
                (F.col("rows") - counted("rows_inserted")).cast("bigint").alias("rows_skipped"),
                counted("high_cost_count").alias("high_cost_count"),
                counted("iso_anomaly_count").alias("iso_anomaly_count")))


def run_usage_etl(events: DataFrame, tables: UsageTables, load_id: str, seed: int = 42) -> DataFrame:
    """Run the ETL over every batch of ``events``; returns one report row per batch."""
    checks = check_batches(events)
    enriched = enrich_batches(events, checks, seed)
    kept = [c for c in METRICS_SCHEMA.names if c not in ("convo_id", "conversation_text")]
    candidates = freeze(first_per_key(enriched.select("convo_id", *ORDER, *kept), "convo_id", ORDER))

    raw_now = tables.raw.read()
    new_raw = assign_ids(new_conversations(candidates, raw_now), ORDER, max_id(raw_now))
    tables.raw.append(new_raw.withColumn("ingested_at", F.col("ingestion_timestamp")), load_id)

    new_enriched = freeze(new_conversations(candidates, tables.enriched.read()))
    tables.enriched.append(with_texts(new_enriched, events), load_id)

    inserted = new_raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return batch_outcomes(checks, inserted, flag_counts(enriched)).orderBy("batch_id")
