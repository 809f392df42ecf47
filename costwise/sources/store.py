"""Stored usage tables: creation when absent, previews, SQL over registered
tables, in-place replacement, and idempotent appends of new conversations.

A stored table here is a base snapshot (read-only to this library) plus the
loads this library appends, each load written to its own sub-folder.  Spark
commits a write's files together, and a load leaves out conversations that are
stored, so a restarted or repeated job adds exactly what is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwise.functions.tiers import NORM_COLUMNS
from costwise.operators.ordering import positions

# The fourteen columns of the stored usage table, in order.
USAGE_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("convo_id", T.StringType()),
    T.StructField("msg_count_5min", T.LongType()),
    T.StructField("tokens_5min", T.LongType()),
    T.StructField("avg_tokens_per_msg", T.DoubleType()),
    T.StructField("model_tier", T.LongType()),
    T.StructField("user_tier", T.LongType()),
    T.StructField("total_cost_usd", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in NORM_COLUMNS],
    T.StructField("ingested_at", T.TimestampNTZType()),
])
USAGE_COLUMNS = [f.name for f in USAGE_TABLE_SCHEMA.fields]
MEASURES = ["msg_count_5min", "tokens_5min", "avg_tokens_per_msg", "model_tier",
            "user_tier", "total_cost_usd"]


def ensure_usage_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register the stored usage table at ``location``, creating it empty when
    absent; an existing table is never altered or truncated."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in USAGE_TABLE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """Up to ``rows`` rows of a table, unchanged."""
    return df.limit(rows)


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Register ``tables`` as temporary views and return the SQL text's result."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The parquet table at ``path``, or no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return read_if_written(spark, f"{root}/versions", "version long, folder string")


def _newest_version(spark: SparkSession, root: str) -> tuple[int, str]:
    newest = _versions(spark, root).orderBy(F.desc("version")).first()
    if newest is None:
        raise FileNotFoundError(f"no complete table at {root}")
    return newest["version"], f"{root}/{newest['folder']}"


def read_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the replaceable table at ``root``."""
    return spark.read.parquet(_newest_version(spark, root)[1])


def write_version(rows: DataFrame, root: str, version: int = 1) -> DataFrame:
    """Write ``rows`` as a version of the table at ``root``, then name it in the
    list of versions.

    Adding the name is the last and only step that readers notice, so a write
    that stops anywhere before it leaves the version before complete in place.
    """
    spark, folder = rows.sparkSession, f"data-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{root}/{folder}")
    (spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1)
     .write.mode("append").parquet(f"{root}/versions"))
    return read_version(spark, root)


def save_table(rows: DataFrame, root: str) -> DataFrame:
    """Make ``rows`` the table at ``root``, whether or not there is one already."""
    last = _versions(rows.sparkSession, root).agg(F.max("version")).first()[0]
    return write_version(rows, root, (last or 0) + 1)


def replace_table(spark: SparkSession, root: str, transform=None) -> DataFrame:
    """Replace the table at ``root`` with ``transform`` of its own rows, schema included."""
    version, folder = _newest_version(spark, root)
    current = spark.read.parquet(folder)
    return write_version(transform(current) if transform else current, root, version + 1)


class StoredTable:
    """A base snapshot plus loads appended under ``append_dir/load=<id>``."""

    def __init__(self, spark: SparkSession, base: DataFrame | None, append_dir: str,
                 schema: T.StructType):
        self.spark = spark
        self.base = base
        self.append_dir = append_dir
        self.schema = schema

    def appended(self) -> DataFrame:
        return read_if_written(self.spark, self.append_dir, self._append_schema())

    def _append_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("load", T.StringType())])

    def read(self) -> DataFrame:
        """Base and appended rows, with the table's columns."""
        cols = [f.name for f in self.schema.fields]
        out = self.appended().select(*cols)
        if self.base is not None:
            base = self.base.select(*[F.col(c) if c in self.base.columns
                                      else F.lit(None).cast(self.schema[c].dataType).alias(c)
                                      for c in cols])
            out = base.unionByName(out)
        return out

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Add rows to a load.  Rows it already holds are never replaced: a caller
        leaves out what is stored, so repeating a load adds only what is missing."""
        cols = [f.name for f in self.schema.fields]
        rows.select(*cols).write.mode("append").parquet(f"{self.append_dir}/load={load_id}")


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The first row of each ``key`` in ``order``.

    ``min`` over a struct that leads with the order columns is a partial
    aggregation, so a key repeated on a third of all rows is reduced on the
    map side instead of landing whole in one task.
    """
    others = [c for c in rows.columns if c not in order and c != key]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_w")
    return rows.groupBy(key).agg(packed).select(key, "_w.*")


def new_conversations(candidates: DataFrame, known_keys: DataFrame, key: str = "convo_id") -> DataFrame:
    """Candidates whose key is not among ``known_keys``.

    The store is much larger than a load, and an anti-join can only
    broadcast its right side, so the store is probed the other way round:
    a semi-join keeps the stored keys that a candidate carries (the
    candidates' keys are the side AQE can broadcast, so the store's key
    column is scanned, not shuffled), and the candidates then drop the few
    keys found.
    """
    candidate_keys = candidates.select(key).distinct()
    found = known_keys.select(key).join(candidate_keys, key, "left_semi").distinct()
    return candidates.join(found, key, "left_anti")


def assign_ids(rows: DataFrame, order: Sequence[str], start_after: int | None,
               id_col: str = "id") -> DataFrame:
    """Ids continuing after ``start_after`` without gaps, increasing in ``order``."""
    offset = (start_after or 0) + 1
    ranked = positions(rows, list(order), pos_col="_pos")
    return ranked.withColumn(id_col, (F.col("_pos") + F.lit(offset)).cast("bigint")).drop("_pos")


def max_id(df: DataFrame, id_col: str = "id") -> int | None:
    return df.agg(F.max(id_col)).first()[0]
