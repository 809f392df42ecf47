"""Exact and approximate quantiles, for a whole table or per group.

Exact quantiles interpolate linearly between order statistics: for
probability ``p`` over ``n`` values the position is ``h = p (n - 1)`` and the
result is ``v[floor h] + (h - floor h) (v[ceil h] - v[floor h])``.  Spark's
``percentile`` aggregate gives the same numbers but keeps every distinct value
of a group in one buffer.  Here each wanted rank has a bracket of values that
holds it, at first its whole group.  Rounds of partially aggregated histograms
narrow the brackets until few values are left in each, and only those are
sorted; a group holding a third of the table is counted by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costwise.functions.numeric import nan_to_null
from costwise.operators.ordering import null_safe_join
from costwise.session import freeze

# Spark's percentile_approx has a rank error of n / accuracy.
DEFAULT_APPROX_ACCURACY = 10_000


def quantile_name(p: float, prefix: str = "p") -> str:
    text = f"{p * 100:g}".replace(".", "_")
    return f"{prefix}{text}"


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None,
                    count_col: str | None = None, write_values: bool = True) -> DataFrame:
    """One row per group with the exact linear-interpolation quantiles.

    Null and NaN values are skipped.  With no ``by`` there is always one row
    (null quantiles for no values); otherwise only groups with values appear.
    ``count_col`` receives the number of values.

    The values are written once, alone with their group; without
    ``write_values`` each pass takes them from ``df`` anew, which suits values
    that are cheap to derive from a stored table.  Groups without a name (null
    keys) count as groups of their own.
    """
    by = list(by)
    names = list(names) if names else [quantile_name(p) for p in probs]
    v = nan_to_null(F.col(value) if isinstance(value, str) else value)
    values = df.select(*by, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    key = by or ["_g"]
    if not by:
        values = values.withColumn("_g", F.lit(0))
    found = _order_statistics(freeze(values) if write_values else values, list(probs), key)
    out = _interpolate(found, list(probs), names, key, count_col)
    if not by:
        one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
        out = one.join(out, "_g", "left").drop("_g")
        if count_col:
            out = out.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint"))
    return out


# Values that a bracket may still hold when they are sorted in one task, and
# the equal parts into which wider ones are cut.
BRACKET_ROWS = 50_000
BRACKET_PARTS = 1024


def _rank(p: float, side: str) -> Column:
    h = F.lit(float(p)) * (F.col("_n") - 1)
    return (F.floor(h) if side == "lo" else F.ceil(h)).cast("bigint")


def _inside(values: DataFrame, brackets: DataFrame, key: list[str]) -> DataFrame:
    """Values next to each bracket of their group that holds them."""
    # A whole table has at most two brackets for each probability.
    joined = (values.join(F.broadcast(brackets), key) if key == ["_g"]
              else null_safe_join(values, brackets, key))
    return joined.where(F.col("_v").between(F.col("_lo"), F.col("_hi")))


def _narrowed(values: DataFrame, brackets: DataFrame, key: list[str]) -> DataFrame:
    """Cut brackets into parts, count these and keep the ones that hold a wanted rank.

    A part is an equal share of the bracket's width and, so that far outliers
    don't leave all other values in one share, a step on a logarithmic scale.
    Both grow with the value, so the parts are in the order of their values.
    """
    width = F.col("_hi") - F.col("_lo")
    part = F.struct(F.floor((F.col("_v") - F.col("_lo")) / width * BRACKET_PARTS).alias("share"),
                    F.floor(F.signum("_v") * F.log1p(F.abs("_v")) * 16).alias("step"))
    bracket = [*key, "_n", "_lo", "_hi"]
    parts = (_inside(values, brackets, key).groupBy(*bracket, part.alias("_part"))
             .agg(F.first("_wanted").alias("_wanted"), F.count("*").alias("_c"),
                  F.min("_v").alias("_from"), F.max("_v").alias("_to")))
    upto = F.sum("_c").over(Window.partitionBy(*bracket).orderBy("_part"))
    return (parts.withColumn("_before", upto - F.col("_c"))
            .select(*key, "_n", "_c", "_before", "_from", "_to", F.explode("_wanted").alias("_w"))
            .where((F.col("_w.rank") >= F.col("_before")) & (F.col("_w.rank") < F.col("_before") + F.col("_c")))
            .groupBy(*key, "_n", F.col("_from").alias("_lo"), F.col("_to").alias("_hi"), "_c")
            .agg(F.collect_list(F.struct(F.col("_w.at").alias("at"), (F.col("_w.rank") - F.col("_before")).alias("rank")))
                 .alias("_wanted")))


def _order_statistics(values: DataFrame, probs: list[float], key: list[str]) -> DataFrame:
    """Per group: _n and the order statistics _s{i}_lo, _s{i}_hi for each probability."""
    names = [(i, p, side) for i, p in enumerate(probs) for side in ("lo", "hi")]
    wanted = F.array(*[F.struct(F.lit(at).alias("at"), _rank(p, side).alias("rank"))
                       for at, (_, p, side) in enumerate(names)])
    columns = [*key, "_n", "_lo", "_hi", "_c", "_wanted"]
    brackets = freeze(values.groupBy(*key).agg(F.count("*").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
                      .withColumn("_c", F.col("_n")).withColumn("_wanted", wanted).select(columns))
    wide = (F.col("_lo") < F.col("_hi")) & (F.col("_c") > BRACKET_ROWS)
    while not brackets.where(wide).isEmpty():
        brackets = freeze(brackets.where(~wide).unionByName(_narrowed(values, brackets.where(wide), key)))
    # Brackets of one repeated value need no sort, however many rows hold it.
    equal = (brackets.where("_lo = _hi").select(*key, "_n", F.explode("_wanted").alias("_w"), F.col("_lo").alias("_x")))
    rest = (_inside(values, brackets.where("_lo < _hi"), key).groupBy(*key, "_n", "_lo", "_hi")
            .agg(F.first("_wanted").alias("_wanted"), F.sort_array(F.collect_list("_v")).alias("_sorted"))
            .select(*key, "_n", "_sorted", F.explode("_wanted").alias("_w"))
            .select(*key, "_n", "_w", F.get("_sorted", F.col("_w.rank").cast("int")).alias("_x")))
    return equal.unionByName(rest).groupBy(*key, "_n").agg(*[
        F.max(F.when(F.col("_w.at") == at, F.col("_x"))).alias(f"_s{i}_{side}")
        for at, (i, _, side) in enumerate(names)])


def _interpolate(found: DataFrame, probs: list[float], names: list[str], key: list[str],
                 count_col: str | None) -> DataFrame:
    cols = [F.col(k) for k in key]
    for i, (p, name) in enumerate(zip(probs, names)):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        frac = h - F.floor(h)
        lo, hi = F.col(f"_s{i}_lo"), F.col(f"_s{i}_hi")
        cols.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    if count_col:
        cols.append(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_col))
    return found.select(*cols)


def approx_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                     by: Sequence[str] = (), names: Sequence[str] | None = None,
                     accuracy: int = DEFAULT_APPROX_ACCURACY) -> DataFrame:
    """Quantiles within a rank error of ``n / accuracy``, each an input value.

    One pass with partial aggregation of mergeable sketches; suited where
    exact order statistics are too costly.
    """
    by = list(by)
    names = list(names) if names else [quantile_name(p) for p in probs]
    v = nan_to_null(F.col(value) if isinstance(value, str) else value).cast("double")
    est = F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_q")
    grouped = df.groupBy(*by).agg(est) if by else df.agg(est)
    return grouped.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
