"""Table profiling: missing values, descriptive statistics, tier breakdown and
the structured cost summary the findings read.

Statistics take optional ``by`` columns; the summary of every account is one
grouped plan, not one job per account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwise.functions.numeric import (EXACT_SUM_TYPE, exact_sum, is_missing,
                                        nan_to_null, round_even)
from costwise.operators.outliers import iqr_bounds, outside
from costwise.operators.quantiles import exact_quantiles

COST = "total_cost_usd"

TIER_ROW = T.StructType([
    T.StructField("user_tier", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("avg_cost", T.DoubleType()),
    T.StructField("total_cost", T.DoubleType()),
])


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, missing (null, or NaN for doubles),
    rows and columns of the table."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
        for i, f in enumerate(fields)])).alias("_c")
    return wide.select("__rows", stack).select(
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.missing").cast("bigint").alias("missing"),
        F.col("__rows").cast("bigint").alias("rows"),
        F.lit(len(fields)).cast("int").alias("columns"))


def numeric_profile_columns(df: DataFrame) -> list[str]:
    """bigint, int and double columns, and booleans read as 0/1, in table order."""
    keep = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType,
            T.FloatType, T.BooleanType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, keep)]


def basic_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per numeric column.

    The columns are unpivoted into (column_name, value) on the way into partial
    aggregations, so each pass covers them all and no value is written.
    """
    columns = list(columns or numeric_profile_columns(df))
    longform = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 nan_to_null(F.col(c).cast("double")).alias("value"))
        for c in columns])).alias("_c")).select("_c.*").where(F.col("value").isNotNull())
    moments = longform.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = exact_quantiles(longform, "value", [0.25, 0.5, 0.75], by=["column_name"],
                                names=["p25", "p50", "p75"], write_values=False)
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(moments, "column_name", "left").join(quartiles, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "p25", "p50", "p75", "max")
            .orderBy(order[F.col("column_name")]))


def tier_distribution(df: DataFrame, by: Sequence[str] = (), tier: str = "user_tier") -> DataFrame:
    """Per non-null tier: count of non-null costs, their mean and sum (0 if none)."""
    by = list(by)
    cost = nan_to_null(F.col(COST))
    total = F.coalesce(exact_sum(COST), F.lit(0).cast(EXACT_SUM_TYPE)).cast("double")
    return (df.where(F.col(tier).isNotNull())
            .groupBy(*by, tier)
            .agg(F.count(cost).alias("count"), total.alias("total_cost"))
            .select(*by, F.col(tier).cast("bigint").alias(tier), "count",
                    F.try_divide(F.col("total_cost"), F.when(F.col("count") > 0, F.col("count")))
                    .alias("avg_cost"), "total_cost")
            .select(*by, tier, "count", "avg_cost", "total_cost")
            .orderBy(*by, tier))


def structured_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """total_rows; avg/max/min cost to 4 decimals; IQR outlier count and fences
    (fences to 4 decimals); the tier breakdown sorted by user_tier.

    With no ``by`` the whole table is one group and an empty table still
    gives one row (total_rows 0, nulls and an empty breakdown).
    """
    by = list(by)
    whole = not by
    if whole:
        df = df.withColumn("_g", F.lit(0))
        by = ["_g"]
    cost = nan_to_null(F.col(COST))
    mean = exact_sum(COST).cast("double") / F.count(cost)
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        round_even(mean, 4).alias("avg_cost"),
        round_even(F.max(cost), 4).alias("max_cost"),
        round_even(F.min(cost), 4).alias("min_cost"))
    bounds = iqr_bounds(df, COST, by).select(*by, "lower", "upper")
    # The whole table's fences are one row: broadcast them, never shuffle
    # every row to one constant key.
    fences = F.broadcast(bounds) if whole else bounds
    counted = (df.select(*by, COST).join(fences, by)
               .groupBy(*by).agg(F.count_if(outside(COST)).alias("outlier_count")))
    tier_list = tier_distribution(df, by).groupBy(*by).agg(F.sort_array(F.collect_list(
        F.struct("user_tier", "count", "avg_cost", "total_cost"))).alias("tier_distribution"))
    out = (stats.join(counted, by, "left").join(bounds, by, "left")
           .join(tier_list, by, "left"))
    if whole:
        one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
        out = one.join(out, "_g", "left")
        by = []
    empty = F.array().cast(T.ArrayType(TIER_ROW))
    return out.select(
        *by, F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        "avg_cost", "max_cost", "min_cost",
        F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"),
        round_even("lower", 4).alias("cost_iqr_lower"),
        round_even("upper", 4).alias("cost_iqr_upper"),
        F.coalesce(F.col("tier_distribution"), empty).cast(T.ArrayType(TIER_ROW))
        .alias("tier_distribution"))
