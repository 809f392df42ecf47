"""One lasting usage store that separate runs keep up to date.

All that a run needs lies in the store's folder: the conversations, how far
the stream of deliveries was read, and a log of what each run inserted.  A run
adds conversations that are not stored yet and never changes stored ones, so a
repeated or resumed run adds only what is missing.  One run writes at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.plans.csv_load import load_csv_lines
from costwise.session import freeze
from costwise.sources.store import (USAGE_TABLE_SCHEMA, StoredTable, assign_ids, max_id,
                                    new_conversations, read_if_written)
from costwise.streaming.ingest import ORDER, first_valid_rows


class UsageStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.table = StoredTable(spark, None, f"{root}/conversations", USAGE_TABLE_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def runs(self) -> DataFrame:
        """Source and number of inserted rows of every finished run."""
        return read_if_written(self.spark, f"{self.root}/runs", "source string, inserted bigint")

    def start_with(self, rows: DataFrame) -> None:
        """Take over the rows of an earlier table, unless the store has rows."""
        if self.read().isEmpty():
            self.table.append(rows, "start")

    def _logged(self, source: str, before: int) -> int:
        inserted = self.read().count() - before
        (self.spark.createDataFrame([(source, inserted)], "source string, inserted bigint")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/runs"))
        return inserted

    def load_csv(self, lines: DataFrame, loaded_at: dt.datetime) -> int:
        """Add new conversations of accepted CSV files; returns how many."""
        before = self.read().count()
        load_csv_lines(lines, self.table, "csv", loaded_at)
        return self._logged("csv", before)

    def load_deliveries(self, stream: DataFrame) -> int:
        """Add new conversations of deliveries that arrived since the last run; returns how many."""
        before = self.read().count()
        (stream.writeStream.foreachBatch(self._add_deliveries)
         .option("checkpointLocation", f"{self.root}/deliveries")
         .trigger(availableNow=True).start().awaitTermination())
        return self._logged("deliveries", before)

    def _add_deliveries(self, batch: DataFrame, epoch: int) -> None:
        first, stored = freeze(first_valid_rows(batch)), self.read()
        new = freeze(assign_ids(new_conversations(first, stored), ORDER, max_id(stored)))
        self.table.append(new.withColumn("ingested_at", F.col("received_at")), "deliveries")
