"""Operator semantics on small rows built here, including odd rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from costwise.functions.numeric import round_even
from costwise.ml.metrics import classification_report, roc_auc_value
from costwise.operators import enrichment, insights, kpis, outliers, profile, timeseries
from costwise.operators.ordering import positions
from costwise.operators.quantiles import exact_quantiles
from costwise.sources.store import first_per_key

USAGE = ("convo_id string, msg_count_5min bigint, tokens_5min bigint, avg_tokens_per_msg double, "
         "model_tier bigint, user_tier bigint, total_cost_usd double")


def usage(spark, rows):
    return spark.createDataFrame(rows, USAGE)


def test_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(float(v),) for v in [4, 1, 3, 2]], "v double")
    q = exact_quantiles(df, "v", [0.25, 0.75, 0.95]).first()
    assert (q["p25"], q["p75"]) == (1.75, 3.25)
    assert q["p95"] == pytest.approx(3.85)
    b = outliers.iqr_bounds(df, "v").first()
    assert (b["lower"], b["upper"]) == (-0.5, 5.5)


def test_quantiles_skip_nan_and_empty_groups_are_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).first()["p50"] is None


def test_positions_match_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [(1 if rnd.random() < 0.4 else rnd.randint(2, 30), rnd.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g bigint, v bigint, i bigint").repartition(13)
    got = {r["i"]: r["pos"] for r in positions(df, ["v", "i"], by=["g"], partitions=11).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: k for k, r in enumerate(members)})
    assert got == expected


def test_high_cost_and_z_scores(spark):
    rows = [(f"c{i}", 1, 0, 1.0, 1, 1, 0.0) for i in range(10)] + [("c10", 1, 0, 1.0, 1, 1, 1.0)]
    out = enrichment.enrich_usage(usage(spark, rows), isolation=False)
    one = out.where(F.col("convo_id") == "c10").first()
    assert one["z_score_cost"] == pytest.approx(3.162278, abs=1e-6)
    assert one["z_score_tokens"] is None
    assert one["high_cost_flag"] and one["z_anomaly_flag"]


def test_constant_values_give_null_z_and_no_flags(spark):
    rows = [(f"c{i}", 2, 5, 2.5, 1, 1, 0.5) for i in range(5)]
    out = enrichment.enrich_usage(usage(spark, rows), isolation=False).collect()
    assert all(r["z_score_cost"] is None and not r["z_anomaly_flag"] and not r["high_cost_flag"]
               for r in out)


def test_tier_codes_follow_values_present(spark):
    rows = [("a", 1, 1, 1.0, 3, None, 1.0), ("b", 1, 1, 1.0, 1, 1, 1.0), ("c", 1, 1, 1.0, 3, 3, 1.0)]
    out = {r["convo_id"]: r for r in enrichment.encode_tiers(usage(spark, rows)).collect()}
    assert [out[k]["model_tier_encoded"] for k in "abc"] == [1, 0, 1]
    assert [out[k]["user_tier_encoded"] for k in "abc"] == [-1, 0, 1]
    filled = enrichment.encode_tiers(enrichment.fill_missing(usage(spark, rows))).collect()
    assert sorted(r["user_tier_encoded"] for r in filled) == [0, 1, 2]


def test_unit_costs_null_on_zero_divisor(spark):
    rows = [("a", -1, -1, 1.0, 1, 1, 2.0), ("b", 0, 0, 1.0, 1, 1, float("nan"))]
    out = {r["convo_id"]: r for r in enrichment.unit_costs(usage(spark, rows)).collect()}
    assert out["a"]["cost_per_token"] is None and out["a"]["cost_per_message"] is None
    assert out["b"]["cost_per_token"] is None


def test_rolling_frames_need_full_windows(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [Row(convo_id=f"c{i}", batch_id=0, line_no=i, event_time=base + dt.timedelta(hours=i),
                total_cost_usd=float(i), total_tokens=10) for i in range(1, 9)]
    df = spark.createDataFrame(rows)
    out = sorted(timeseries.rolling_costs(df, block_rows=3 * 8).collect(), key=lambda r: r["line_no"])
    assert [r["rolling_mean_cost"] for r in out[:6]] == [None] * 6
    assert [r["rolling_mean_cost"] for r in out[6:]] == [4.0, 5.0]
    assert out[7]["rolling_std_cost"] == pytest.approx(2.160247, abs=1e-6)
    assert out[0]["prev_cost"] is None and out[1]["cost_change"] == 1.0


def test_rolling_frames_cross_block_boundaries(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [Row(convo_id=f"c{i:03d}", batch_id=0, line_no=i, account_id=i % 2,
                event_time=base + dt.timedelta(minutes=i), total_cost_usd=float(i % 11),
                total_tokens=1) for i in range(200)]
    df = spark.createDataFrame(rows)
    small = {r["line_no"]: r for r in timeseries.rolling_costs(df, by=["account_id"], block_rows=8).collect()}
    whole = {r["line_no"]: r for r in timeseries.rolling_costs(df, by=["account_id"], block_rows=1000).collect()}
    assert small.keys() == whole.keys()
    for k in small:
        assert small[k]["prev_cost"] == whole[k]["prev_cost"]
        assert small[k]["rolling_mean_cost"] == pytest.approx(whole[k]["rolling_mean_cost"])


def test_monthly_growth_skips_gaps_and_zero_totals(spark):
    rows = [(dt.datetime(2024, 1, 5), 10.0), (dt.datetime(2024, 3, 2), 15.0), (None, 99.0)]
    df = spark.createDataFrame(rows, "event_time timestamp_ntz, total_cost_usd double")
    got = [r["growth"] for r in timeseries.monthly_cost_trend(df).orderBy("month").collect()]
    assert got == [None, 0.5]
    rows = [(dt.datetime(2024, m, 1), v) for m, v in [(1, 0.0), (2, 5.0), (3, 0.0), (4, 0.0)]]
    df = spark.createDataFrame(rows, "event_time timestamp_ntz, total_cost_usd double")
    got = [r["growth"] for r in timeseries.monthly_cost_trend(df).orderBy("month").collect()]
    assert got == [None, None, -1.0, None]


def test_tier_names_and_text_dates(spark):
    rows = [("a", 2, 3, dt.datetime(2024, 1, 5, 10)), ("b", 1, 3, dt.datetime(2024, 1, 4))]
    df = spark.createDataFrame(rows, "convo_id string, user_tier bigint, model_tier bigint, "
                                     "ingestion_timestamp timestamp_ntz")
    assert [r["convo_id"] for r in kpis.filter_tiers(df, "PRO").collect()] == ["a"]
    assert kpis.filter_tiers(df, "gold").count() == 0
    assert kpis.filter_tiers(df, "2").count() == 0
    assert kpis.filter_tiers(df, " pro").count() == 0
    assert [r["convo_id"] for r in kpis.filter_dates(df, end_date="2024-01-05").collect()] == ["b"]
    assert kpis.filter_dates(df, start_date="", end_date="").count() == 2


def test_rounding_is_half_to_even(spark):
    row = spark.range(1).select(round_even(F.lit(0.125), 2).alias("r")).first()
    assert row["r"] == 0.12


def test_empty_table_kpis_and_findings(spark):
    empty = usage(spark, []).withColumn("high_cost_flag", F.lit(True))
    k = kpis.overall_kpis(empty).first()
    assert (k["total_cost_usd"], k["average_cost_per_conversation"], k["total_conversations"]) == (0.0, None, 0)
    summary = profile.structured_summary(empty)
    assert summary.first()["total_rows"] == 0
    found = insights.findings(summary).collect()
    assert [r["rule"] for r in found] == ["empty"]
    report = insights.numbered_report(insights.findings(summary)).first()
    assert report["rules_fired"] == ["empty"] and not report["report"].startswith("1.")


def test_equal_tiers_fire_costliest_and_average_only(spark):
    rows = [(f"c{t}{i}", 1, 1, 1.0, 1, t, 1.0) for t in (1, 2, 3) for i in range(4)]
    found = insights.findings(profile.structured_summary(usage(spark, rows))).collect()
    assert [r["rule"] for r in found] == ["costliest_tier", "average_cost"]
    assert found[0]["tier"] == 1 and found[1]["amount"] == 1.0


def test_classification_report_and_auc_examples(spark):
    labels, preds, scores = [1, 1, 0, 0, 0], [1, 0, 0, 0, 1], [0.9, 0.4, 0.1, 0.4, 0.6]
    df = spark.createDataFrame([(bool(a), bool(b), c) for a, b, c in zip(labels, preds, scores)],
                               "y boolean, p boolean, s double")
    rep = {r["class_label"]: r for r in classification_report(df, "y", "p").collect()}
    assert rep["true"]["precision"] == 0.5 and rep["true"]["f1"] == 0.5
    assert rep["false"]["recall"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["f1"] == pytest.approx(0.6)
    assert roc_auc_value(df, "y", "s")[0] == pytest.approx(0.75)


def test_first_row_per_key_wins(spark):
    rows = [("a", 0, 1, 1.0), ("a", 0, 2, 2.0), ("b", 0, 4, 3.0), ("b", 0, 3, float("nan")),
            ("c", 1, 1, 4.0)]
    df = spark.createDataFrame(rows, "convo_id string, batch_id bigint, line_no bigint, v double")
    valid = df.where(~F.isnan("v"))
    got = {r["convo_id"]: r["v"] for r in first_per_key(valid, "convo_id", ["batch_id", "line_no"]).collect()}
    assert got == {"a": 1.0, "b": 3.0, "c": 4.0}


def test_auc_matches_brute_force_with_ties_over_many_ranges(spark):
    rnd = random.Random(3)
    rows = [(rnd.random() < 0.3, 0.5 if rnd.random() < 0.4 else round(rnd.random(), 2)) for _ in range(600)]
    rows += [(None, 0.1), (True, None)]
    good = [s for y, s in rows if y and s is not None]
    bad = [s for y, s in rows if y is False]
    wins = sum((a > b) + 0.5 * (a == b) for a in good for b in bad)
    df = spark.createDataFrame(rows, "y boolean, s double").repartition(5)
    assert roc_auc_value(df, "y", "s") == (pytest.approx(wins / len(good) / len(bad)), len(good), len(bad))


@pytest.mark.parametrize("kept,parts", [(50_000, 1024), (20, 4)])
def test_narrowed_quantiles_match_numpy(spark, monkeypatch, kept, parts):
    from costwise.operators import quantiles
    monkeypatch.setattr(quantiles, "BRACKET_ROWS", kept)
    monkeypatch.setattr(quantiles, "BRACKET_PARTS", parts)
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        g = 1 if rnd.random() < 0.5 else rnd.randint(2, 40)
        v = 0.5 if rnd.random() < 0.3 else round(rnd.expovariate(3.0), 4)
        rows.append((g, v))
    rows += [(99, float("nan")), (99, None), (98, 1.0), (1, 1e300), (1, -1e300), (2, float("inf"))]
    rows += [(None, float(i % 70)) for i in range(100)]
    df = spark.createDataFrame(rows, "g bigint, v double").repartition(9)
    probs = [0.25, 0.5, 0.95]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, by=["g"], names=["a", "b", "c"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    import numpy as np
    for g, vals in groups.items():
        want = np.quantile(np.array(vals), probs)
        assert [got[g]["a"], got[g]["b"], got[g]["c"]] == pytest.approx(list(want), rel=1e-12, abs=1e-12)
    whole = exact_quantiles(df, "v", probs).first()
    every = [v for vals in groups.values() for v in vals]
    assert [whole["p25"], whole["p50"], whole["p95"]] == pytest.approx(
        list(np.quantile(np.array(every), probs)), rel=1e-12)


@pytest.mark.parametrize("chunk_rows", [1 << 18, 400])
def test_grouped_isolation_sample_finds_planted_outliers(spark, monkeypatch, chunk_rows):
    from costwise.operators import isolation
    monkeypatch.setattr(isolation, "CHUNK_ROWS", chunk_rows)
    rnd = random.Random(5)
    rows = []
    for g in (1, 2):
        for i in range(1500):
            rows.append((g, i, rnd.randint(90, 110), rnd.uniform(0.9, 1.1), rnd.uniform(9, 11)))
        rows.append((g, 9999, 5000, 80.0, 900.0))
    df = spark.createDataFrame(rows, "batch_id bigint, line_no bigint, tokens_5min bigint, "
                                     "total_cost_usd double, avg_tokens_per_msg double")
    for by in (["batch_id"], []):
        kwargs = dict(key_columns=("batch_id", "line_no"), by=by, trees=20, sample_size=32)
        a = isolation.isolation_scores(df.repartition(3), **kwargs)
        b = isolation.isolation_scores(df.repartition(5), **kwargs)
        key = ["batch_id", "line_no", "iso_score"]
        got = sorted(map(tuple, a.select(*key).collect()))
        assert got == sorted(map(tuple, b.select(*key).collect()))
        assert all(0 < s <= 1 for _, _, s in got)
        for g in (1, 2):
            scores = {line: s for bg, line, s in got if bg == g}
            assert scores[9999] == max(scores.values())
