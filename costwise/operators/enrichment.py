"""Row enrichment: missing-value fill, ingestion stamp, unit costs, tier codes,
high-cost and z-score flags.

Statistics are fitted first (``cost_statistics``) and applied second
(``apply_cost_statistics``), so the same thresholds can be reused for later
batches.  Every statistic takes optional ``by`` columns: none means the
whole input is one batch; ``["batch_id"]`` gives each delivery batch its own
thresholds; ``["account_id"]`` judges each account against itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwise.functions.numeric import numeric_columns, ratio, zero_filled
from costwise.functions.times import ntz_literal
from costwise.operators.quantiles import exact_quantiles
from costwise.session import freeze

COST = "total_cost_usd"
TOKENS = "tokens_5min"
MESSAGES = "msg_count_5min"
TIER_COLUMNS = ("model_tier", "user_tier")

# Rows whose absolute z-score exceeds this are z-score anomalies.
Z_LIMIT = 3.0
# Rows strictly above this cost percentile are high-cost.
HIGH_COST_QUANTILE = 0.95

STATISTIC_COLUMNS = ["rows", "cost_p95", "tokens_mean", "tokens_std", "cost_mean",
                     "cost_std", "model_tiers", "user_tiers"]


def fill_missing(df: DataFrame) -> DataFrame:
    """Null and NaN become 0 in every numeric column; other columns are unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    filled = {c: zero_filled(c, types[c]) for c in numeric_columns(df)}
    return df.withColumns(filled)


def stamp_ingestion(df: DataFrame, at: dt.datetime | None = None,
                    column: str = "ingestion_timestamp") -> DataFrame:
    """Add one ingestion time for the whole batch, fixed once per run."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return df.withColumn(column, ntz_literal(at))


def unit_costs(df: DataFrame) -> DataFrame:
    """cost / (tokens + 1) and cost / (messages + 1); null on a zero divisor."""
    return df.withColumns({
        "cost_per_token": ratio(COST, F.col(TOKENS) + 1),
        "cost_per_message": ratio(COST, F.col(MESSAGES) + 1),
    })


def _deviation(column: str) -> F.Column:
    """Population deviation; exactly 0 for equal values, whatever partial sums round to."""
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.stddev_pop(column))


def cost_statistics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit thresholds per group: row count, 95th cost percentile, population
    mean and deviation of tokens and cost, sorted distinct tiers.

    Values are used as given; callers fill missing values first when the
    statistics must see them as zero.
    """
    by = list(by)
    moments = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(TOKENS).alias("tokens_mean"),
        _deviation(TOKENS).alias("tokens_std"),
        F.avg(COST).alias("cost_mean"),
        _deviation(COST).alias("cost_std"),
        F.sort_array(F.collect_set("model_tier")).alias("model_tiers"),
        F.sort_array(F.collect_set("user_tier")).alias("user_tiers"),
    ]
    grouped = df.groupBy(*by).agg(*moments) if by else df.agg(*moments)
    p95 = exact_quantiles(df, COST, [HIGH_COST_QUANTILE], by=by, names=["cost_p95"])
    if by:
        # One row per group, read by every later step: materialise it once.
        stats = freeze(grouped.join(p95, by, "left"))
    else:
        stats = _attach_row(grouped, p95)
    return stats.select(*by, *STATISTIC_COLUMNS)


def _attach_row(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``left`` as literals."""
    row = one_row.first()
    values = row.asDict() if row is not None else {c: None for c in one_row.columns}
    types = {f.name: f.dataType for f in one_row.schema.fields}
    return left.withColumns({k: F.lit(v).cast(types[k]) for k, v in values.items()})


def attach_statistics(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give every row its group's statistics.

    With no ``by`` the single statistics row is read once and inlined as
    constants; otherwise it is an equi-join on the group keys, which AQE
    turns into a broadcast when the statistics are small and splits when
    one group is hot.
    """
    by = list(by)
    if not by:
        return _attach_row(df, stats)
    return df.join(stats, by, "left")


def z_score(x: str, mean: str, std: str) -> F.Column:
    """(x - mean) / std, null when the deviation is 0 or missing."""
    return F.try_divide(F.col(x).cast("double") - F.col(mean),
                        F.when(F.col(std) != 0, F.col(std)))


def apply_cost_statistics(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag rows against fitted statistics.

    Adds high_cost_flag (cost strictly above the fitted 95th percentile),
    z_score_tokens, z_score_cost, z_anomaly_flag (either |z| > 3, false when
    both are null) and model/user tier codes (0-based position in the fitted
    sorted tier list, -1 when absent).
    """
    return judge_costs(attach_statistics(df, stats, by)).drop("rows", "cost_p95")


def judge_costs(joined: DataFrame) -> DataFrame:
    """The flags, z-scores and tier codes of ``apply_cost_statistics`` for rows that
    carry their statistics; all statistics but ``rows`` and ``cost_p95`` are dropped."""
    zt = z_score(TOKENS, "tokens_mean", "tokens_std")
    zc = z_score(COST, "cost_mean", "cost_std")
    out = joined.withColumns({
        "high_cost_flag": F.coalesce(F.col(COST) > F.col("cost_p95"), F.lit(False)),
        "z_score_tokens": zt,
        "z_score_cost": zc,
    }).withColumns({
        "z_anomaly_flag": F.coalesce(F.abs("z_score_tokens") > Z_LIMIT, F.lit(False))
        | F.coalesce(F.abs("z_score_cost") > Z_LIMIT, F.lit(False)),
        "model_tier_encoded": tier_code("model_tier", "model_tiers"),
        "user_tier_encoded": tier_code("user_tier", "user_tiers"),
    })
    return out.drop(*[c for c in STATISTIC_COLUMNS if c not in ("rows", "cost_p95")])


def tier_code(tier: str, dictionary: str) -> F.Column:
    """0-based position of ``tier`` in a sorted dictionary array; -1 if absent or null."""
    pos = F.array_position(F.col(dictionary), F.col(tier))
    return F.coalesce(pos - 1, F.lit(-1)).cast("int")


def encode_tiers(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tier codes from the tiers present: sorted distinct non-null values, 0-based.

    A null tier gets -1.  Tiers 1 and 3 alone give codes 0 and 1; an unknown
    tier 0 takes code 0 and shifts the rest.
    """
    by = list(by)
    dicts = [F.sort_array(F.collect_set(c)).alias(f"{c}s") for c in TIER_COLUMNS]
    stats = df.groupBy(*by).agg(*dicts) if by else df.agg(*dicts)
    joined = attach_statistics(df, stats, by)
    return joined.withColumns({
        f"{c}_encoded": tier_code(c, f"{c}s") for c in TIER_COLUMNS
    }).drop(*[f"{c}s" for c in TIER_COLUMNS])


def enrich_usage(df: DataFrame, by: Sequence[str] = (), isolation: bool = True,
                 key_columns: Sequence[str] = ("batch_id", "line_no"),
                 seed: int = 42) -> DataFrame:
    """Fill, derive unit costs, flag high cost and z-score anomalies, encode
    tiers and (optionally) flag isolation anomalies, with statistics of each
    ``by`` group (the whole input when ``by`` is empty).

    Adds cost_per_token, cost_per_message, high_cost_flag, model_tier_encoded,
    user_tier_encoded, z_score_tokens, z_score_cost, z_anomaly_flag and, with
    ``isolation``, iso_score and iso_anomaly_flag.
    """
    from costwise.operators.isolation import isolation_flags

    filled = unit_costs(fill_missing(df))
    stats = cost_statistics(filled, by)
    out = apply_cost_statistics(filled, stats, by)
    if isolation:
        out = isolation_flags(out, key_columns=key_columns, by=by, seed=seed)
    return out
