"""Totals and alarms kept by streams do not depend on triggers, restarts or order."""

import pytest
from pyspark.sql import functions as F
from costwise.streaming.cube import cube_stream


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


def landed(spark, rows, folder, part) -> None:
    """Add a third of the batches to a folder that streams read."""
    rows.where(F.col("batch_id") % 3 == part).coalesce(2).write.mode("append").parquet(folder)


def source(spark, rows, folder):
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_corrected_conversation_leaves_its_old_cells(spark, tmp_path):
    schema = "convo_id string, batch_id long, line_no long, event_time timestamp_ntz, user_tier long, model_tier long, total_cost_usd double"

    def deliver(*rows):
        new = spark.createDataFrame(rows, schema).withColumn("event_time", F.lit("2024-03-05").cast("timestamp_ntz"))
        new.write.mode("append").parquet(f"{tmp_path}/feed")
        out = cube_stream(source(spark, new, f"{tmp_path}/feed"), f"{tmp_path}/cube")
        return {(r["user_tier"], r["model_tier"]): (r["conversations"], r["total_cost_usd"]) for r in out.where("month is null").collect()}

    assert deliver(("a", 1, 1, None, 1, 1, 0.1), ("b", 1, 2, None, 1, 2, float("nan")))[None, 1] == (1, 0.1)
    # Moved to another tier and then, by a line of no tier, out of all cells that name one.
    moved = deliver(("a", 2, 1, None, 3, 1, 0.3))
    assert moved[None, None] == (2, 0.3) and moved[1, None] == (1, 0.0) and (1, 1) not in moved
    last = deliver(("a", 3, 1, None, None, None, 0.2), ("a", 1, 9, None, 2, 2, 9.0))
    assert last == {(None, None): (2, 0.2), (1, None): (1, 0.0), (None, 2): (1, 0.0), (1, 2): (1, 0.0)}
