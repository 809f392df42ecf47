"""Thresholds in force, bursts, and active accounts: built rows against brute force, and separate runs."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F
from costwise.operators.asof import attach_in_force
from costwise.plans.activity import active_in_ranges, save_daily_activity
from costwise.plans.thresholds import save_threshold_versions
from costwise.session import work_dir

START = dt.datetime(2025, 1, 1)


def test_versions_in_force_equal_looking_each_one_up(spark):
    rng = random.Random(1)
    at = lambda n: START + dt.timedelta(hours=n)
    versions = [(key, at(n), f"{key}{n}") for key in ("a", "b", "hot") for n in rng.sample(range(100), 12)]
    versions += [(None, at(0), "no key"), ("a", None, "no time")]
    rows = [("hot" if n % 3 else rng.choice(["a", "b", "c", None]), at(rng.randrange(-5, 120)) if n % 20 else None, n) for n in range(600)]
    found = attach_in_force(spark.createDataFrame(rows, "key string, since timestamp_ntz, label int").repartition(7),
                            spark.createDataFrame(versions, "key string, since timestamp_ntz, label string"), ["key"], "since", "since")
    begun = lambda key, time: [(t, name) for k, t, name in versions if k == key and k and t and time and t <= time]
    want = {n: max(begun(key, time), default=(None, None))[1] for key, time, n in rows}
    assert {r.label: r.in_force and r.in_force.label for r in found.collect()} == want and found.columns == ["key", "since", "label", "in_force"]
    assert attach_in_force(spark.createDataFrame(rows[:3], "key string, t timestamp_ntz, label int"), spark.createDataFrame(
        [], "key string, s timestamp_ntz, v int"), ["key"], "t", "s").where("in_force is not null").count() == 0


def test_saved_thresholds_never_change(spark):
    rows = [(n % 2, START + dt.timedelta(days=9 * n), 100 + n, 0.5 * n, 1, 1) for n in range(12)]
    usage = spark.createDataFrame(rows, "account_id long, ingestion_timestamp timestamp_ntz, tokens_5min long, total_cost_usd double, model_tier long, user_tier long")
    root, whole = work_dir(spark, "versions"), save_threshold_versions(usage, work_dir(spark, "versions"))
    first = save_threshold_versions(usage.where("ingestion_timestamp < '2025-02-15'"), root, until=dt.date(2025, 2, 1)).collect()
    later = save_threshold_versions(usage, root).collect()
    assert {r.valid_from for r in first} == {dt.date(2025, 2, 1)} and set(map(str, first)) < set(map(str, later))
    assert sorted(map(str, later)) == sorted(map(str, whole.collect()))


def test_summaries_by_separate_runs_answer_alike(spark, data_root):
    metrics = spark.read.parquet(os.path.join(data_root, "sf0.001", "usage_metrics.parquet"))
    requests = spark.read.parquet(os.path.join(data_root, "sf0.001", "kpi_requests.parquet"))
    once = save_daily_activity(metrics, work_dir(spark, "activity"))
    root = work_dir(spark, "activity")
    day = F.expr("unix_date(to_date(ingestion_timestamp))")
    half = metrics.agg(F.percentile(day, 0.5)).first()[0]
    for part in (metrics.where(day <= half), metrics, metrics):
        twice = save_daily_activity(part, root)
    answers = [sorted(map(tuple, active_in_ranges(s, requests).collect())) for s in (once, twice)]
    assert answers[0] == answers[1] and any(a[1] for a in answers[0])
