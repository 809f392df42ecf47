"""Alerts for usage that is unusual for its account.

Each account's thresholds are fitted once and saved; the stream judges every
delivered row against them.  No state is kept between triggers: the file sink
commits each trigger's alerts once, and copies of a delivered line, in whatever
trigger they arrive, are merged when the alerts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from costwise.operators.enrichment import apply_cost_statistics, cost_statistics, fill_missing
from costwise.sources.store import save_table

ALERT_COLUMNS = ["batch_id", "line_no", "convo_id", "account_id", "total_cost_usd",
                 "high_cost_flag", "z_score_tokens", "z_score_cost", "z_anomaly_flag"]


def save_account_thresholds(history: DataFrame, root: str) -> DataFrame:
    """Fit every account's cost threshold and statistics and save them at ``root``,
    in place of those saved before."""
    used = history.select("account_id", "tokens_5min", "total_cost_usd", "model_tier", "user_tier")
    return save_table(cost_statistics(fill_missing(used), by=["account_id"]), root)


def alert_stream(stream: DataFrame, thresholds: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Judge all rows that arrived since the checkpoint; returns every alert so far."""
    judged = apply_cost_statistics(fill_missing(stream), thresholds, by=["account_id"])
    (judged.where("high_cost_flag or z_anomaly_flag").select(*ALERT_COLUMNS)
     .writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    alerts = stream.sparkSession.read.schema(judged.select(*ALERT_COLUMNS).schema).parquet(out_dir)
    return alerts.dropDuplicates(["batch_id", "line_no"])
