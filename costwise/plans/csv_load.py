"""Load raw CSV usage lines into the stored usage table.

Fields bind by header name and cast strictly; one failing field rejects its
whole file (reported with file, line and column).  From accepted files each
conversation is appended once, by its first line in (source_file, line_no)
order, unless the table already holds it; ids continue after the stored
maximum without gaps.  A second run appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwise.functions.times import ntz_literal
from costwise.session import freeze
from costwise.sources.csv import USAGE_FIELDS, cast_usage_lines
from costwise.sources.store import (StoredTable, assign_ids, first_per_key, max_id,
                                    new_conversations)

ORDER = ["source_file", "line_no"]


@dataclass
class CsvLoadResult:
    appended: DataFrame
    files: DataFrame
    rejections: DataFrame


def rejected_files(typed: DataFrame) -> DataFrame:
    """Per faulty file: its first failing line and the column that failed."""
    return (typed.where(F.col("error").isNotNull())
            .groupBy("source_file")
            .agg(F.min(F.struct("line_no", "error")).alias("_f"))
            .select("source_file", F.col("_f.line_no").alias("line_no"),
                    F.col("_f.error").alias("column")))


def load_csv_lines(lines: DataFrame, table: StoredTable, load_id: str, loaded_at) -> CsvLoadResult:
    """Append new conversations from accepted files; report per file."""
    typed = freeze(cast_usage_lines(lines))
    rejections = freeze(rejected_files(typed))
    accepted = typed.join(rejections.select("source_file"), "source_file", "left_anti")
    first = first_per_key(accepted.select(*ORDER, *USAGE_FIELDS), "convo_id", ORDER)
    stored = table.read()
    new = new_conversations(first, stored)
    new = freeze(assign_ids(new, ORDER, max_id(stored)))
    table.append(new.withColumn("ingested_at", ntz_literal(loaded_at)), load_id)
    inserted = new.groupBy("source_file").agg(F.count(F.lit(1)).alias("inserted"))
    files = (typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines_read"))
             .join(inserted, "source_file", "left")
             .join(rejections.withColumnRenamed("line_no", "failed_line")
                   .withColumnRenamed("column", "failed_column"), "source_file", "left")
             .select("source_file",
                     F.when(F.col("failed_line").isNull(), "accepted").otherwise("rejected").alias("status"),
                     "lines_read",
                     F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                     (F.col("lines_read") - F.coalesce("inserted", F.lit(0))).cast("bigint").alias("skipped"),
                     "failed_line", "failed_column")
             .orderBy("source_file"))
    out_cols = ["id", *USAGE_FIELDS, *ORDER]
    return CsvLoadResult(appended=new.select(*out_cols), files=files, rejections=rejections)
