"""Intermediate tables hold only columns that their job uses."""

import os

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from costwise.jobs import batch, models, reports


def written_by(spark, monkeypatch, job) -> list:
    """Folder and columns of all that a job writes."""
    written = []
    write = DataFrameWriter.parquet

    def spy(self, path, *args, **kwargs):
        written.append((path, self._df.columns))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert written
    return written


@pytest.mark.parametrize("job", [
    batch.enrich_usage, batch.isolation_forest, reports.cost_time_features, reports.account_rolling_costs,
    models.random_split, models.stratified_split], ids=lambda job: job.__name__)
def test_no_free_text_is_written(spark, monkeypatch, job):
    for _, columns in written_by(spark, monkeypatch, job):
        assert not {"conversation_text", "tokens_5min_norm", "received_at"} & set(columns)
