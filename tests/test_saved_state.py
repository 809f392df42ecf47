"""State that outlives a run: the lasting store, saved thresholds, the price regressor."""

import datetime as dt

import numpy as np
from costwise.jobs import models
from costwise.ml import high_cost, prices, versions
from costwise.operators import kpis
from costwise.plans.enriched_store import EnrichedStore
from costwise.session import read_table, work_dir
from costwise.sources.store import read_version
from costwise.streaming.alerts import alert_stream, save_account_thresholds


def test_alerts_do_not_repeat_after_a_restart(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    history = spark.createDataFrame(
        [(1, 10 + i % 2, 1.0 + i % 3, 1, 1) for i in range(40)] + [(2, 5, 0.1, 1, 1)] * 3,
        "account_id long, tokens_5min long, total_cost_usd double, model_tier long, user_tier long")
    save_account_thresholds(history, f"{tmp_path}/saved")
    saved = read_version(spark, f"{tmp_path}/saved")
    assert saved.where("account_id = 2").first()["cost_std"] == 0.0
    schema = ("batch_id long, line_no long, convo_id string, account_id long, tokens_5min long, total_cost_usd double, "
              "model_tier long, user_tier long, event_time timestamp_ntz")
    costly, usual, unknown = (1, 1, "a", 1, 10, 99.0, 1, 1, at), (1, 2, "b", 1, 10, 1.0, 1, 1, None), (1, 3, "c", 9, 10, 99.0, 1, 1, at)

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/feed")
        found = alert_stream(stream, saved, f"{tmp_path}/alerts", f"{tmp_path}/progress")
        return sorted((r["batch_id"], r["line_no"], r["high_cost_flag"]) for r in found.collect())

    spark.createDataFrame([costly, usual, unknown], schema).write.parquet(f"{tmp_path}/feed")
    assert run() == [(1, 1, True)]
    # A copy of a line that arrives later raises no second alert; a missing cost counts as none.
    spark.createDataFrame([costly, (2, 1, "a", 2, 5, 0.2, 1, 1, at), (2, 2, "d", 2, 5, None, 1, 1, at)], schema) \
        .write.mode("append").parquet(f"{tmp_path}/feed")
    assert run() == run() == [(1, 1, True), (2, 1, True)]


def test_unpriced_sessions_without_training_rows(spark, sf001):
    sessions = read_table(spark, sf001, "legacy_sessions").where("price is null").limit(20)
    regressor = prices.fit_price_regressor(sessions)
    assert all(r["predicted_price"] is None for r in prices.fill_prices(sessions, regressor).collect())


def test_drift_report_counts_agree(spark, sf001):
    rows = models.high_cost_drift_report(spark, sf001).collect()
    assert rows
    for r in rows:
        assert abs(r["precision"] * r["predicted_rows"] - r["recall"] * r["high_cost_rows"]) < 1e-6
        assert r["rows"] < 500 or r["roc_auc"] >= 0.8


def test_stopped_run_of_the_enriched_store_is_completed(spark, data_root, monkeypatch):
    small = f"{data_root}/sf0.001"
    deliveries, metrics = read_table(spark, small, "usage_deliveries"), read_table(spark, small, "usage_metrics")
    whole, stopped = (EnrichedStore(spark, work_dir(spark, "test_enriched")) for _ in range(2))
    for each in (whole, stopped):
        each.start_with(metrics)
    whole.load(deliveries)
    with monkeypatch.context() as patch:
        # Fails between storing the rows and logging their batches.
        patch.setattr("costwise.plans.enriched_store.batch_outcomes", lambda *_: 1 / 0)
        try:
            stopped.load(deliveries)
        except ZeroDivisionError:
            pass
    assert stopped.batches().isEmpty() and stopped.read().count() == whole.read().count()
    stopped.load(deliveries)
    stopped.load(deliveries)
    assert sorted(stopped.batches().collect()) == sorted(whole.batches().collect())
    assert stopped.runs().first()["rows_inserted"] == stopped.read().count() - metrics.count() > 0
    assert kpis.overall_kpis(stopped.read()).collect() == kpis.overall_kpis(whole.read()).collect()


def test_model_versions_ignore_later_usage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(high_cost, "TREES", 8)
    schema = "convo_id string, ingestion_timestamp timestamp_ntz, high_cost_flag boolean, msg_count_5min long, model_tier long, user_tier long"

    def usage(month, costly_from):
        return [(f"{month}-{i}", dt.datetime(2024, month, 1 + i % 28), i % 40 >= costly_from, i % 40, 1 + i % 3, 1 + i % 2) for i in range(200)]

    # The first quarter has one class, the third no rows, and the rows of November teach the opposite.
    early = usage(2, 99) + usage(5, 20)
    late = [(c, t, not y, *rest) for c, t, y, *rest in usage(11, 20) * 3]
    asked = [(n, c, 0, 0, dt.datetime(2024, m, d)) for n, (c, m, d) in enumerate(
        [(35, 4, 2), (35, 7, 1), (3, 7, 1), (35, 12, 31)])] + [(4, 35, 0, 0, dt.datetime(2025, 1, 1))]
    requests = spark.createDataFrame(asked, "request_id long, msg_count_5min long, model_tier_encoded long, "
                                            "user_tier_encoded long, requested_at timestamp_ntz")

    def scores(rows, root, parts):
        versions.train_versions(spark.createDataFrame(rows, schema).repartition(parts), root)
        return sorted(versions.score_by_version(requests, root).collect())

    first, both = scores(early, f"{tmp_path}/a", 2), scores(early + late, f"{tmp_path}/b", 5)
    july, january = dt.date(2024, 7, 1), dt.date(2025, 1, 1)
    assert [r["model_date"] for r in first] == [None, july, july, july, july]
    assert [r["model_date"] for r in both] == [None, july, july, july, january]
    assert first[:4] == both[:4] and tuple(first[0])[1:] == (None, None, None)
    assert [r["high_cost_flag"] for r in both[1:]] == [True, False, True, False]
    # Versions saved by an earlier run stay; the later run adds what is due.
    assert scores(early + late, f"{tmp_path}/a", 3) == both


def test_training_deals_more_rows_to_more_tasks(spark, tmp_path, monkeypatch):
    tasks = []
    monkeypatch.setattr(versions, "fit_refined", lambda rows: tasks.append(rows.rdd.getNumPartitions()))
    monkeypatch.setattr(versions, "save_model", lambda *_: None)
    for n in (1_000, 400_000):
        usage = spark.range(n).selectExpr(
            "string(id) AS convo_id", "timestamp_ntz'2024-02-03 00:00:00' AS ingestion_timestamp", "id % 9 = 0 AS high_cost_flag",
            "id % 7 AS msg_count_5min", "id % 3 + 1 AS model_tier", "id % 2 + 1 AS user_tier")
        versions.train_versions(usage, f"{tmp_path}/{n}")
    assert tasks[0] == 8 and 400_000 / tasks[1] <= 1 << 15


def _spread_sessions(spark, folder, unpriced):
    """Made-up sessions whose price follows their features, enough for several cells."""
    spark.range(9_000).selectExpr(
        "id AS session_id", "if(hash(id, 1) % 2 = 0, 'a', 'b') AS user_type", "'x' AS region", "'t' AS topic",
        "pmod(hash(id, 2), 40) AS message_count", "pmod(hash(id, 3), 1000) / 100D AS avg_response_time",
        "pmod(hash(id, 4), 1000) / 10D AS conversation_duration", "0.5D AS sentiment_score").selectExpr(
        "*", f"if(id_ % {unpriced} = 0, NULL, message_count + avg_response_time + conversation_duration / 10) AS price"
        .replace("id_", "session_id")).write.parquet(f"{folder}/legacy_sessions.parquet")
