"""Batch validation: required columns, non-negative tokens and cost, non-null keys.

Each check has a report form (a DataFrame of violation counts, one
aggregation pass) and a gate that raises ``ValueError`` at the first failing
check, in the order columns, tokens, cost, key.  Nulls, NaN, duplicate keys,
unknown tiers and negative message counts all pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwise.functions.tiers import REQUIRED_COLUMNS


class ValidationError(ValueError):
    """A usage batch failed validation."""


def column_report(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: column_name, position (1-based), present."""
    present = set(df.columns)
    rows = [(c, i + 1, c in present) for i, c in enumerate(required)]
    schema = T.StructType([
        T.StructField("column_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("present", T.BooleanType(), False),
    ])
    return df.sparkSession.createDataFrame(rows, schema)


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    missing = missing_columns(df, required)
    if missing:
        raise ValidationError(f"columns: {len(missing)} of {len(required)} absent ({', '.join(missing)})")


def _count_if(cond: F.Column) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def violation_counts(by: Sequence[str] = ()) -> list[F.Column]:
    return [
        _count_if(F.col("tokens_5min") < 0).alias("negative_tokens"),
        _count_if(F.col("total_cost_usd") < 0).alias("negative_cost"),
        _count_if(F.col("convo_id").isNull()).alias("null_keys"),
    ]


def non_negative_report(df: DataFrame) -> DataFrame:
    """negative_tokens, negative_cost and the first failing check (or null)."""
    counts = df.agg(*violation_counts()[:2])
    return counts.withColumn(
        "first_failure",
        F.when(F.col("negative_tokens") > 0, F.lit("negative_tokens"))
        .when(F.col("negative_cost") > 0, F.lit("negative_cost")))


def key_report(df: DataFrame) -> DataFrame:
    """null_keys and whether the batch passes (no null convo_id)."""
    return df.agg(_count_if(F.col("convo_id").isNull()).alias("null_keys")).withColumn(
        "passed", F.col("null_keys") == 0)


def batch_report(df: DataFrame, batch_col: str = "batch_id",
                 required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per batch: rows, each violation count, missing columns and the first failure.

    Checks run in the order missing_columns, negative_tokens, negative_cost,
    null_key.  Counts of a check whose column is absent are 0.
    """
    missing = missing_columns(df, required)
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, column, cond in [
        ("negative_tokens", "tokens_5min", lambda c: c < 0),
        ("negative_cost", "total_cost_usd", lambda c: c < 0),
        ("null_keys", "convo_id", lambda c: c.isNull()),
    ]:
        if column in present:
            aggs.append(_count_if(cond(F.col(column))).alias(name))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(name))
    report = df.groupBy(batch_col).agg(*aggs)
    missing_arr = F.array(*[F.lit(m) for m in missing]).cast(T.ArrayType(T.StringType()))
    return report.withColumn("missing_columns", missing_arr).withColumn(
        "first_failure",
        F.when(F.size("missing_columns") > 0, F.lit("missing_columns"))
        .when(F.col("negative_tokens") > 0, F.lit("negative_tokens"))
        .when(F.col("negative_cost") > 0, F.lit("negative_cost"))
        .when(F.col("null_keys") > 0, F.lit("null_key")),
    ).select(batch_col, "rows", "negative_tokens", "negative_cost", "null_keys",
             "missing_columns", "first_failure")


def validate(df: DataFrame) -> None:
    """Raise ``ValidationError`` at the first failing check of a whole batch."""
    require_columns(df)
    row = df.agg(*violation_counts()).first()
    for check, violations in row.asDict().items():
        if violations:
            raise ValidationError(f"{check}: {violations} rows")
