"""Loads, streams and models: reruns add nothing, restarts emit once, the
isolation forest flags what it promises, saved models score identically."""

import datetime as dt
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from costwise.jobs import batch, models
from costwise.ml import high_cost
from costwise.operators import enrichment, isolation
from costwise.plans.csv_load import load_csv_lines
from costwise.plans.etl import run_usage_etl, usage_tables
from costwise.session import read_table, work_dir
from costwise.sources import store


@pytest.fixture(scope="module")
def events(spark, sf001):
    return read_table(spark, sf001, "usage_events")


def test_isolation_forest_flags_five_percent(spark, events):
    out = isolation.isolation_flags(enrichment.fill_missing(events), ("batch_id", "line_no"))
    pdf = out.select("total_cost_usd", "iso_score", "iso_anomaly_flag").toPandas()
    n = len(pdf)
    share = pdf["iso_anomaly_flag"].sum()
    assert 0.04 * n <= share <= 0.05 * n + 1
    assert pdf["iso_score"].between(0, 1, inclusive="right").all()
    cost = pdf["total_cost_usd"].fillna(0)
    top = pdf[cost > np.quantile(cost, 0.999)]
    assert top["iso_anomaly_flag"].mean() >= 0.9


def test_isolation_scores_do_not_depend_on_partitioning(spark, events):
    filled = enrichment.fill_missing(events).select("batch_id", "line_no", *isolation.FEATURES)
    a = isolation.isolation_scores(filled.repartition(3), ("batch_id", "line_no"))
    b = isolation.isolation_scores(filled.repartition(7), ("batch_id", "line_no"))
    key = ["batch_id", "line_no", "iso_score"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))


def test_usage_etl_rejects_loads_and_reruns_empty(spark, sf001, events):
    root = work_dir(spark, "test_etl")
    tables = usage_tables(spark, read_table(spark, sf001, "stored_usage"),
                          read_table(spark, sf001, "usage_metrics"), root)
    first = {r["batch_id"]: r for r in run_usage_etl(events, tables, "load1").collect()}
    checks = {r["batch_id"]: r for r in batch.batch_validation_report(spark, sf001).collect()}
    for b, r in first.items():
        assert (r["status"] == "rejected") == (checks[b]["first_failure"] is not None)
        assert r["rows_skipped"] == r["rows_read"] - r["rows_inserted"]
        if r["status"] == "loaded":
            assert abs(r["iso_anomaly_count"] - 0.05 * r["rows_read"]) <= 0.01 * r["rows_read"] + 1
    raw = tables.raw.read()
    raw_rows = raw.select("id", "convo_id").collect()
    assert raw.count() == raw.select("convo_id").distinct().count()
    assert raw.count() == raw.select("id").distinct().count()
    for load in ("load1", "load2"):
        again = run_usage_etl(events, tables, load).collect()
        assert sum(r["rows_inserted"] for r in again) == 0
        assert sorted(tables.raw.read().select("id", "convo_id").collect()) == sorted(raw_rows)


def test_csv_load_second_run_adds_nothing(spark, sf001):
    root = work_dir(spark, "test_csv")
    table = store.StoredTable(spark, read_table(spark, sf001, "stored_usage"), f"{root}/t",
                              store.USAGE_TABLE_SCHEMA)
    lines = read_table(spark, sf001, "usage_csv")
    first = load_csv_lines(lines, table, "one", "2026-01-01 00:00:00")
    assert first.appended.count() > 0
    assert first.rejections.count() == first.files.where(F.col("status") == "rejected").count()
    second = load_csv_lines(lines, table, "two", "2026-01-02 00:00:00")
    assert second.appended.count() == 0


def test_saved_model_scores_identically(spark, sf001):
    out = models.model_round_trip(spark, sf001)
    assert out.where(~F.col("probability_fitted").eqNullSafe(F.col("probability_loaded"))).count() == 0


def test_refined_model_scoring_laws(spark, sf001):
    path = work_dir(spark, "test_refined")
    result = high_cost.train(read_table(spark, sf001, "usage_metrics"), path, refined=True)
    assert {r["class_label"] for r in result.report.collect()} == {
        "false", "true", "accuracy", "macro avg", "weighted avg"}
    scored = high_cost.score_requests(spark, read_table(spark, sf001, "score_requests"), path)
    joined = scored.join(read_table(spark, sf001, "score_requests"), "request_id")
    assert joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    hi = joined.where(F.col("msg_count_5min") > 30).agg(F.avg("probability")).first()[0]
    lo = joined.where(F.col("msg_count_5min") < 10).agg(F.avg("probability")).first()[0]
    assert hi > lo


def test_overwrite_keeps_every_row(spark, sf001):
    target = work_dir(spark, "test_overwrite")
    metrics = read_table(spark, sf001, "usage_metrics")
    store.write_version(metrics, target)
    out = store.replace_table(spark, target)
    assert out.schema == metrics.schema
    assert sorted(map(repr, out.collect())) == sorted(map(repr, metrics.collect()))


def test_table_setup_creates_only_when_absent(spark, sf001):
    location = os.path.join(work_dir(spark, "test_setup"), "t")
    name = f"usage_{uuid.uuid4().hex[:8]}"
    assert store.ensure_usage_table(spark, name, location).count() == 0
    existing = store.ensure_usage_table(spark, name + "x",
                                        os.path.join(sf001, "stored_usage.parquet"))
    assert existing.count() == read_table(spark, sf001, "stored_usage").count()


def test_approximate_quantiles_stay_within_rank_bound(spark, sf001, events):
    row = batch.approx_cost_quantiles(spark, sf001).first()
    costs = np.array([r[0] for r in events.select("total_cost_usd").collect()
                      if r[0] is not None and not np.isnan(r[0])])
    n = len(costs)
    for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99)]:
        v = row[name]
        assert v in set(costs)
        assert (costs <= v).sum() >= (p - 0.001) * n
        assert (costs >= v).sum() >= (1 - p - 0.001) * n
    out = batch.approx_iqr_outliers(spark, sf001).first()
    outside = ((costs < out["lower"]) | (costs > out["upper"])).sum()
    assert out["outlier_count"] == outside


def test_monthly_stream_restart_counts_each_row_once(spark, sf001, events, tmp_path):
    from costwise.operators.timeseries import monthly_cost_trend
    from costwise.streaming.monthly import monthly_stream
    landing = str(tmp_path / "landing_monthly")
    batches = [r[0] for r in events.select("batch_id").distinct().orderBy("batch_id").collect()]

    def land(b):
        events.where(F.col("batch_id") == b).write.parquet(f"{landing}/b{b:05d}")

    def source():
        return (spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(landing))

    root = work_dir(spark, "test_monthly_stream")
    land(batches[0])
    monthly_stream(source(), f"{root}/out", f"{root}/ckpt")
    for b in batches[1:]:
        land(b)
    restarted = monthly_stream(source(), f"{root}/out", f"{root}/ckpt")
    again = monthly_stream(source(), f"{root}/out", f"{root}/ckpt")
    expected = sorted(map(tuple, monthly_cost_trend(events).collect()))
    assert sorted(map(tuple, restarted.collect())) == expected
    assert sorted(map(tuple, again.collect())) == expected


@pytest.mark.parametrize("label", [False, True])
def test_usage_of_one_class_gives_reports(spark, label, monkeypatch):
    monkeypatch.setattr(high_cost, "TREES", 3)
    rows = [(f"c{n}", n, 10 * n, 10.0, n % 3 + 1, n % 2 + 1, label, dt.datetime(2025, n % 4 + 1, 2)) for n in range(80)]
    usage = spark.createDataFrame(rows, "convo_id string, msg_count_5min long, tokens_5min long, avg_tokens_per_msg double, "
                                        "model_tier long, user_tier long, high_cost_flag boolean, ingestion_timestamp timestamp_ntz")
    for refined in (False, True):
        report = high_cost.train(usage, work_dir(spark, "one_class"), refined).report.collect()
        own = next(r for r in report if r["class_label"] == str(label).lower())
        other = next(r for r in report if r["class_label"] == str(not label).lower())
        assert (own["precision"], own["recall"], other["precision"], other["recall"]) == (1, 1, 0, 0)
        assert all(r["roc_auc"] is None for r in report)
    both = high_cost.round_trip(usage, work_dir(spark, "one_class")).collect()
    assert {(r["probability_fitted"], r["probability_loaded"]) for r in both} == {(float(label), float(label))}
    drift = high_cost.monthly_drift(usage).collect()
    assert len(drift) == 2 and all(r["predicted_rows"] == label * r["rows"] and r["roc_auc"] is None for r in drift)


@pytest.mark.parametrize("refined,least", [(False, 0.95), (True, 0.85)])
def test_classifiers_tell_costly_conversations_apart(spark, sf001, refined, least):
    report = high_cost.train(read_table(spark, sf001, "usage_metrics"), work_dir(spark, "auc"), refined).report
    assert report.first()["roc_auc"] >= least
