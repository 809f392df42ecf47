"""Texts and types through CSV, table versions, streams from files and folders,
null groups and times in other zones."""

import os

import pytest
from pyspark.sql import functions as F
from costwise.operators import isolation, kpis
from costwise.operators.validation import ValidationError, validate
from costwise.session import work_dir
from costwise.sources import store


def test_a_failed_replacement_leaves_the_table(spark):
    root = work_dir(spark, "test_versions")
    store.write_version(spark.range(5), root)
    with pytest.raises(Exception, match="broken"):
        store.replace_table(spark, root, lambda t: t.select(F.raise_error(F.lit("broken")).cast("long").alias("id")))
    assert store.read_version(spark, root).count() == 5
    assert store.replace_table(spark, root, lambda t: t.select((F.col("id") * 2).alias("twice"))).columns == ["twice"]


def test_null_groups_are_scored_on_both_paths(spark, monkeypatch):
    rows = spark.range(600).select("id", F.when(F.col("id") % 2 == 0, 1).alias("g"), (F.col("id") % 7 + 1).alias("tokens_5min"),
                                   (F.col("id") % 11 * 0.1).alias("total_cost_usd"), F.lit(1.0).alias("avg_tokens_per_msg"))
    score = lambda: sorted(map(tuple, isolation.isolation_scores(rows, ["id"], by=["g"], trees=5).select("id", "iso_score").collect()))
    broadcast = score()
    monkeypatch.setattr(isolation, "CHUNK_ROWS", 50)
    assert len(broadcast) == 600 and score() == broadcast


def test_times_are_compared_as_written_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.5' AS ingestion_timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows.select(kpis.timestamp_text("ingestion_timestamp")).first()[0] == "2024-03-10 02:30:00.500000"
        assert kpis.filter_dates(rows, "2024-03-10 02:00:00", "2024-03-10 02:45:00").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_first_failing_check_is_raised(spark):
    columns = "convo_id string, msg_count_5min long, tokens_5min long, avg_tokens_per_msg double, model_tier long, user_tier long, total_cost_usd double"
    good = ("a", 1, 1, 1.0, 1, 1, 0.1)
    validate(spark.createDataFrame([good], columns))
    for bad, check in ((("a", 1, -1, 1.0, 1, 1, -0.1), "negative_tokens"), (("a", 1, 1, 1.0, 1, 1, -0.1), "negative_cost"), ((None, *good[1:]), "null_keys")):
        with pytest.raises(ValidationError, match=check):
            validate(spark.createDataFrame([good, bad], columns))
    with pytest.raises(ValidationError, match="tokens_5min"):
        validate(spark.createDataFrame([good], columns).drop("tokens_5min"))
