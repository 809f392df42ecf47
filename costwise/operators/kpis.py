"""Cost KPIs, tier and date filters, anomaly feed, premium share and top-k lists.

Money totals are exact decimal sums rounded half-to-even, so a rounding tie
never depends on the order partitions are added.  KPI requests are answered
from a pre-aggregated cube of the stored rows, so many saved requests cost
one scan of the fact table, not one scan each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwise.functions.numeric import (EXACT_SUM_TYPE, exact_sum, nan_to_null,
                                        round_even, shortest_number)
from costwise.functions.tiers import MODEL_TIER_CODES, USER_TIER_CODES
from costwise.functions.times import ntz_literal
from costwise.session import freeze

COST = "total_cost_usd"

BREAKDOWN_ROW = T.StructType([
    T.StructField("model_tier", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
])


def _flag_count(column: str, df: DataFrame) -> F.Column:
    if column in df.columns:
        return F.count_if(F.coalesce(F.col(column), F.lit(False)))
    return F.lit(0).cast("bigint")


def overall_kpis(df: DataFrame, by: Sequence[str] = (), anomalies: bool = False) -> DataFrame:
    """total_cost_usd (2 dp), average_cost_per_conversation (4 dp),
    total_conversations, high_cost_conversations and, with ``anomalies``,
    anomaly_count (isolation flag only); per ``by`` group or overall."""
    by = list(by)
    cost = nan_to_null(F.col(COST))
    total = F.coalesce(exact_sum(COST), F.lit(0).cast(EXACT_SUM_TYPE))
    aggs = [
        round_even(total, 2).alias("total_cost_usd"),
        round_even(exact_sum(COST).cast("double") / F.count(cost), 4)
        .alias("average_cost_per_conversation"),
        F.count(F.lit(1)).alias("total_conversations"),
        _flag_count("high_cost_flag", df).alias("high_cost_conversations"),
    ]
    if anomalies:
        aggs.append(_flag_count("iso_anomaly_flag", df).alias("anomaly_count"))
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def tier_code_literal(name: str | int | None, codes: dict[str, int]) -> int | None | bool:
    """Resolve a tier filter: None means no filter, False matches nothing.

    Names are lower-cased but not trimmed; an integer selects that code.
    Any other text, digits and the empty string included, matches nothing.
    """
    if name is None:
        return None
    if isinstance(name, int) and not isinstance(name, bool):
        return name
    return codes.get(str(name).lower(), False)


def filter_tiers(df: DataFrame, user_tier: str | int | None = None,
                 model_tier: str | int | None = None) -> DataFrame:
    """Keep rows whose user_tier and model_tier match the named tiers (ANDed)."""
    for column, name, codes in (("user_tier", user_tier, USER_TIER_CODES),
                                ("model_tier", model_tier, MODEL_TIER_CODES)):
        code = tier_code_literal(name, codes)
        if code is None:
            continue
        df = df.where(F.lit(False)) if code is False else df.where(F.col(column) == code)
    return df


def timestamp_text(column: str) -> F.Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff' as the clock shows it; naive times pass no time zone."""
    text = F.col(column).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def _leading_date(bound: str) -> dt.date | None:
    """The calendar date a text bound starts with, if it starts with one."""
    try:
        return dt.date.fromisoformat(bound[:10]) if len(bound) >= 10 else None
    except ValueError:
        return None


def filter_dates(df: DataFrame, start_date: str | None = None, end_date: str | None = None,
                 column: str = "ingestion_timestamp") -> DataFrame:
    """Keep rows whose time, written 'YYYY-MM-DD HH:MM:SS.ffffff', lies within
    the inclusive text bounds; empty or missing bounds are ignored.  A bare
    end date therefore excludes that day.

    Text order implies date order on the leading 'YYYY-MM-DD': a time whose
    text is at least ``start_date`` falls on or after its leading date, and
    one at most ``end_date`` falls before the following day.  Those typed
    bounds are added as well, so the scan can skip files and row groups; the
    exact text comparison still decides every row.
    """
    ts = F.col(column)
    if start_date:
        day = _leading_date(start_date)
        if day is not None:
            df = df.where(ts >= ntz_literal(day))
        df = df.where(timestamp_text(column) >= F.lit(start_date))
    if end_date:
        day = _leading_date(end_date)
        if day is not None:
            after = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
            df = df.where(ts < ntz_literal(after))
        df = df.where(timestamp_text(column) <= F.lit(end_date))
    return df


def _code_expr(name_col: str, codes: dict[str, int]) -> F.Column:
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return mapping[F.lower(F.col(name_col))].cast("bigint")


def kpi_cube(metrics: DataFrame) -> DataFrame:
    """Partial KPI aggregates per (user_tier, model_tier, ingestion time text)."""
    cost = nan_to_null(F.col(COST))
    return metrics.groupBy(
        "user_tier", "model_tier", timestamp_text("ingestion_timestamp").alias("ts_text"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(cost).alias("cost_rows"),
        exact_sum(COST).alias("cost_sum"),
        _flag_count("high_cost_flag", metrics).alias("high_cost"),
        _flag_count("iso_anomaly_flag", metrics).alias("iso"),
    )


def offered_by_tiers(cube: DataFrame) -> DataFrame:
    """Each row under its own tiers and under "any" (``_u``, ``_m``), so that requests find theirs by an equi-join."""
    def choices(column: str) -> F.Column:
        return F.array(F.struct(F.lit(True).alias("any"), F.lit(0).cast("bigint").alias("code")),
                       F.struct(F.lit(False).alias("any"), F.col(column).cast("bigint").alias("code")))

    return cube.withColumn("_u", F.explode(choices("user_tier"))).withColumn("_m", F.explode(choices("model_tier")))


def asked_tiers() -> list[F.Column]:
    """The tiers that a request names, in the form of ``offered_by_tiers``, as ``_ru`` and ``_rm``."""
    def choice(column: str, codes: dict[str, int]) -> F.Column:
        free = F.col(column).isNull()
        return F.struct(free.alias("any"), F.when(free, 0).otherwise(_code_expr(column, codes)).cast("bigint").alias("code"))

    return [choice("user_tier", USER_TIER_CODES).alias("_ru"), choice("model_tier", MODEL_TIER_CODES).alias("_rm")]


def same_tiers() -> list[F.Column]:
    """Join condition between ``asked_tiers`` and ``offered_by_tiers``."""
    return [F.col(f"{a}.{part}") == F.col(f"{b}.{part}") for a, b in (("_ru", "_u"), ("_rm", "_m")) for part in ("any", "code")]


def filtered_kpi_report(metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each KPI request (request_id, user_tier, model_tier, start_date,
    end_date): filtered KPIs, anomaly_count and the per-model-tier breakdown."""
    # The cube is small and written once, so the stored rows are scanned once.
    cube = offered_by_tiers(freeze(kpi_cube(metrics))).drop("user_tier")
    req = requests.select(
        "request_id", *asked_tiers(),
        F.when(F.length("start_date") > 0, F.col("start_date")).alias("_start"),
        F.when(F.length("end_date") > 0, F.col("end_date")).alias("_end"),
    )
    in_dates = ((F.col("_start").isNull() | (F.col("ts_text") >= F.col("_start")))
                & (F.col("_end").isNull() | (F.col("ts_text") <= F.col("_end"))))
    matched = req.join(cube, same_tiers()).where(in_dates)
    totals = matched.groupBy("request_id").agg(
        F.sum("rows").alias("total_conversations"),
        F.sum("cost_rows").alias("_cost_rows"),
        F.sum("cost_sum").alias("_cost_sum"),
        F.sum("high_cost").alias("high_cost_conversations"),
        F.sum("iso").alias("anomaly_count"),
    )
    per_tier = (matched.where(F.col("model_tier").isNotNull())
                .groupBy("request_id", "model_tier")
                .agg(F.sum("cost_rows").alias("count"), F.sum("cost_sum").alias("_sum"))
                .select("request_id", F.struct(
                    F.col("model_tier").cast("bigint").alias("model_tier"),
                    F.col("count").cast("bigint").alias("count"),
                    F.try_divide(F.col("_sum").cast("double"),
                                 F.when(F.col("count") > 0, F.col("count"))).alias("avg"),
                    F.coalesce(F.col("_sum"), F.lit(0).cast(EXACT_SUM_TYPE)).cast("double").alias("total"),
                ).alias("t"))
                .groupBy("request_id").agg(F.sort_array(F.collect_list("t")).alias("model_tier_breakdown")))
    empty = F.array().cast(T.ArrayType(BREAKDOWN_ROW))
    zero = F.lit(0).cast("bigint")
    return (requests.select("request_id")
            .join(totals, "request_id", "left")
            .join(per_tier, "request_id", "left")
            .select(
                "request_id",
                round_even(F.coalesce(F.col("_cost_sum"), F.lit(0).cast(EXACT_SUM_TYPE)), 2)
                .alias("total_cost_usd"),
                round_even(F.try_divide(F.col("_cost_sum").cast("double"),
                                        F.when(F.col("_cost_rows") > 0, F.col("_cost_rows"))), 4)
                .alias("average_cost_per_conversation"),
                F.coalesce(F.col("total_conversations"), zero).cast("bigint").alias("total_conversations"),
                F.coalesce(F.col("high_cost_conversations"), zero).cast("bigint").alias("high_cost_conversations"),
                F.coalesce(F.col("anomaly_count"), zero).cast("bigint").alias("anomaly_count"),
                F.coalesce(F.col("model_tier_breakdown"), empty).cast(T.ArrayType(BREAKDOWN_ROW))
                .alias("model_tier_breakdown"),
            ))


def anomalous(df: DataFrame) -> F.Column:
    """Flagged by either detector; a null flag counts as false."""
    iso = F.coalesce(F.col("iso_anomaly_flag"), F.lit(False)) if "iso_anomaly_flag" in df.columns else F.lit(False)
    z = F.coalesce(F.col("z_anomaly_flag"), F.lit(False)) if "z_anomaly_flag" in df.columns else F.lit(False)
    return iso | z


def anomaly_feed(df: DataFrame, limit: int = 20,
                 order: Sequence[str] = ("convo_id", "ingestion_timestamp")) -> DataFrame:
    """The first ``limit`` anomalous rows in ``order`` with total_anomalies,
    the count of anomalous rows in the whole table, on every row."""
    flagged = df.where(anomalous(df))
    total = flagged.count()
    top = flagged.orderBy(*[F.col(c).asc() for c in order]).limit(limit)
    return top.withColumn("total_anomalies", F.lit(total).cast("bigint"))


def _cost_order() -> list[F.Column]:
    return [F.col(COST).desc_nulls_last(), F.col("convo_id").asc(),
            F.col("ingestion_timestamp").asc()]


def cost_summary(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` costliest rows ranked 1..k, with the premium model's share of
    total cost (percent, 2 dp; 0 unless the total is positive) and a sentence."""
    shares = df.agg(
        exact_sum(COST).alias("_total"),
        exact_sum(F.when(F.col("model_tier") == 3, F.col(COST))).alias("_premium"),
    ).first()
    total, premium = shares["_total"], shares["_premium"]
    positive = total is not None and total > 0
    top = df.select("convo_id", COST, "ingestion_timestamp").orderBy(*_cost_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_cost_order())))
    if positive:
        pct = round_even(F.lit(float(premium or 0)) * 100.0 / F.lit(float(total)), 2)
        words = shortest_number(F.col("premium_share_pct"))
    else:
        pct = F.lit(0.0)
        words = F.lit("0")
    return ranked.withColumn("premium_share_pct", pct.cast("double")).select(
        F.col("rank").cast("int").alias("rank"), "convo_id", COST, "premium_share_pct",
        F.concat(F.lit("Premium model usage accounts for "), words,
                 F.lit("% of total cost.")).alias("summary"))


def top_costly(df: DataFrame, by: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` costliest rows of each group, ranked 1..k (null costs last).

    ``row_number() <= k`` lets Spark insert a partial per-partition limit
    before the shuffle, so a hot group sends only ``k`` rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*_cost_order())
    return (df.select(*by, "convo_id", COST, "ingestion_timestamp")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int").alias("rank"), "convo_id", COST))
