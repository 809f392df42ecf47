"""Isolation forest anomaly scores (Liu, Ting and Zhou, ICDM 2008).

MLlib has no isolation forest, so it is assembled from DataFrame steps:

1. **Sample.**  A bounded, repeatable, uniform pool of at most
   ``trees * sample_size`` rows per group, chosen by a seeded hash of the key
   columns so it does not depend on partitioning: a hash-threshold sample at
   rate 0.9 * pool / n, with no sort and no top-k merge in one place.
2. **Fit.**  Each tree draws ``psi = min(sample_size, n)`` pool rows without
   replacement and splits on a random feature at a uniform point between the
   node's minimum and maximum, down to depth ``ceil(log2 psi)``.  With no
   group keys the bounded pool is fitted in the Spark driver; with group keys
   ``applyInPandas`` fits one forest per group on the executors.
3. **Score.**  Trees are flat arrays (a complete binary layout), so scoring is
   vectorised numpy over Arrow batches.  The one forest of a whole table is
   broadcast; per-group forests are co-grouped with chunks of the group's
   distinct feature values, so a hot group is scored by many tasks.
4. **Flag.**  ``iso_score = 2^(-mean path / c(psi))``; rows strictly above the
   exact 95th percentile of their group's scores are flagged.
"""

from __future__ import annotations

import io
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwise.functions.numeric import zero_filled
from costwise.session import freeze
from costwise.operators.ordering import null_safe_join
from costwise.operators.quantiles import exact_quantiles

FEATURES = ("tokens_5min", "total_cost_usd", "avg_tokens_per_msg")
EULER_GAMMA = 0.5772156649
# Rows scored at a time when a group's rows are split for scoring.
CHUNK_ROWS = 1 << 18


def average_path(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a BST of m nodes."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1) + EULER_GAMMA) - 2.0 * (m - 1) / m


def _average_paths(m: np.ndarray) -> np.ndarray:
    m = m.astype(np.float64)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1) + EULER_GAMMA) - 2.0 * (m[big] - 1) / m[big]
    return out


def fit_forest(pool: np.ndarray, n: int, trees: int = 100, sample_size: int = 256,
               seed: int = 42) -> dict:
    """Fit a forest on ``pool`` (rows x features) drawn from ``n`` rows.

    All trees grow together, one level at a time, with array operations.
    Returns flat arrays: ``feature`` (trees x slots, -1 marks a leaf),
    ``threshold`` and ``path`` (leaf depth plus c(leaf size)), plus ``depth``
    and ``psi``.
    """
    rng = np.random.default_rng(seed)
    n_feat = pool.shape[1] if pool.ndim == 2 else 0
    psi = int(min(sample_size, n, len(pool)))
    depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    slots = (1 << (depth + 1)) - 1
    feature = np.full((trees, slots), -1, dtype=np.int64)
    threshold = np.zeros((trees, slots), dtype=np.float64)
    if psi == 0:
        return {"feature": feature, "threshold": threshold,
                "path": np.zeros((trees, slots)), "depth": depth, "psi": psi}
    picks = np.stack([rng.choice(len(pool), size=psi, replace=False) for _ in range(trees)])
    points = pool[picks]                                   # trees x psi x features
    base = (np.arange(trees) * slots)[:, None]
    node = np.zeros((trees, psi), dtype=np.int64)
    active = np.ones((trees, psi), dtype=bool)
    for d in range(depth):
        flat = base + node
        key = flat[active]
        vals = points[active]
        count = np.bincount(key, minlength=trees * slots)
        lo = np.full((trees * slots, n_feat), np.inf)
        hi = np.full((trees * slots, n_feat), -np.inf)
        for f in range(n_feat):
            np.minimum.at(lo[:, f], key, vals[:, f])
            np.maximum.at(hi[:, f], key, vals[:, f])
        level = np.arange((1 << d) - 1, (1 << (d + 1)) - 1)
        cand = (base + level[None, :]).ravel()
        usable = hi[cand] > lo[cand]
        split = (count[cand] >= 2) & usable.any(axis=1)
        choice = np.argmax(rng.random((len(cand), n_feat)) * usable, axis=1)
        u = rng.random(len(cand))
        span_lo = lo[cand, choice]
        with np.errstate(invalid="ignore"):
            # Empty nodes have infinite bounds; they never split.
            cut = span_lo + u * (hi[cand, choice] - span_lo)
        feature.reshape(-1)[cand[split]] = choice[split]
        threshold.reshape(-1)[cand[split]] = cut[split]
        f_here = feature.reshape(-1)[flat]
        moving = active & (f_here >= 0)
        x = np.take_along_axis(points, np.maximum(f_here, 0)[..., None], axis=2)[..., 0]
        left = x < threshold.reshape(-1)[flat]
        node = np.where(moving, np.where(left, 2 * node + 1, 2 * node + 2), node)
        active = moving
    sizes = np.bincount((base + node).ravel(), minlength=trees * slots).reshape(trees, slots)
    level_of = np.floor(np.log2(np.arange(slots) + 1))
    path = level_of[None, :] + _average_paths(sizes)
    return {"feature": feature, "threshold": threshold, "path": path,
            "depth": depth, "psi": psi}


def forest_bytes(forest: dict) -> bytes:
    """A fitted forest as one compact binary value (npz)."""
    buf = io.BytesIO()
    np.savez(buf, feature=forest["feature"].astype(np.int8), threshold=forest["threshold"],
             path=forest["path"], meta=np.array([forest["depth"], forest["psi"]]))
    return buf.getvalue()


def forest_from_bytes(blob: bytes) -> dict:
    with np.load(io.BytesIO(blob)) as z:
        meta = z["meta"]
        return {"feature": z["feature"].astype(np.int64), "threshold": z["threshold"],
                "path": z["path"], "depth": int(meta[0]), "psi": int(meta[1])}


def score_rows(forest: dict, x: np.ndarray) -> np.ndarray:
    """Anomaly score in (0, 1] for each row of ``x`` (rows x features)."""
    m = len(x)
    if m == 0:
        return np.zeros(0)
    feature, threshold, path = forest["feature"], forest["threshold"], forest["path"]
    trees = feature.shape[0]
    rows = np.arange(m)
    total = np.zeros(m)
    for t in range(trees):
        node = np.zeros(m, dtype=np.int64)
        f_t, thr_t = feature[t], threshold[t]
        for _ in range(forest["depth"]):
            f = f_t[node]
            inner = f >= 0
            value = x[rows, np.maximum(f, 0)]
            step = np.where(value < thr_t[node], 2 * node + 1, 2 * node + 2)
            node = np.where(inner, step, node)
        total += path[t][node]
    c = average_path(forest["psi"])
    if c == 0:
        return np.ones(m)
    return np.power(2.0, -(total / trees) / c)


def _features(df: DataFrame, features: Sequence[str]) -> dict:
    types = {f.name: f.dataType for f in df.schema.fields}
    return {f"_f{i}": zero_filled(c, types[c]).cast("double") for i, c in enumerate(features)}


def _pool_order(key_columns: Sequence[str], seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in key_columns])


def _in_pool(n: F.Column, pool_size: int) -> F.Column:
    """Seeded hash-threshold sample at rate 0.9 * pool_size / n, every row
    when the group is no larger than the pool.  One filtering pass and no
    sort; the sample exceeds pool_size only in a many-sigma event, and is
    trimmed to it after collection."""
    rate = F.least(F.lit(1.0), F.lit(0.9 * pool_size) / n)
    unit = F.pmod(F.col("_h"), F.lit(1 << 30)).cast("double") / float(1 << 30)
    return (n <= pool_size) | (unit < rate)


def isolation_scores(df: DataFrame, key_columns: Sequence[str], by: Sequence[str] = (),
                     features: Sequence[str] = FEATURES, trees: int = 100,
                     sample_size: int = 256, seed: int = 42,
                     score_col: str = "iso_score") -> DataFrame:
    """Add ``score_col``, the isolation score of each row within its group.

    Null or NaN features count as 0.  ``key_columns`` identify rows for the
    seeded sample (copies of a row may share a key).
    """
    by = list(by)
    feats = _features(df, features)
    fcols = list(feats)
    pool_size = trees * sample_size
    base = df.withColumns(feats).withColumn("_h", _pool_order(key_columns, seed))
    if not by:
        n = base.count()
        pool = (base.where(_in_pool(F.lit(n), pool_size)).select("_h", *fcols).toPandas()
                .sort_values(["_h", *fcols]).head(pool_size))
        forest = fit_forest(pool[fcols].to_numpy(dtype=np.float64), n, trees, sample_size, seed)
        shared = df.sparkSession.sparkContext.broadcast(forest)

        @F.pandas_udf(T.DoubleType())
        def score(*cols: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
            return pd.Series(score_rows(shared.value, x))

        return base.withColumn(score_col, score(*[F.col(c) for c in fcols])).drop("_h", *fcols)
    return _grouped_scores(base, by, fcols, trees, sample_size, seed, pool_size, score_col)


def _grouped_scores(base: DataFrame, by: list[str], fcols: list[str], trees: int,
                    sample_size: int, seed: int, pool_size: int, score_col: str) -> DataFrame:
    """Score each group's distinct feature values by the group's own forest.

    Only keys and features go through Python.  A group's values are dealt to
    chunks of at most about ``CHUNK_ROWS``, so many tasks score a hot group, and
    no task holds more than one forest.
    """
    base = base.withColumn("_key", F.to_json(F.struct(*by)))  # a text, so that null keys are a group too
    points = freeze(base.select("_key", "_h", *fcols))
    sizes = freeze(points.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_chunks", F.ceil(F.col("_n") / CHUNK_ROWS).cast("int")))

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_h", *fcols]).head(pool_size)
        forest = fit_forest(pdf[fcols].to_numpy(dtype=np.float64), int(pdf["_n"].iloc[0]), trees, sample_size, seed)
        return pd.DataFrame({"_key": pdf["_key"].iloc[:1], "forest": [forest_bytes(forest)]})

    # A group far larger than the pool still sends only about pool_size rows
    # to its fitting task.
    forests = freeze(points.join(sizes, "_key").where(_in_pool(F.col("_n"), pool_size))
                     .groupBy("_key").applyInPandas(fit_group, "_key string, forest binary"))

    chunk = F.pmod(F.xxhash64(*fcols), F.col("_chunks")).cast("int")
    asked = points.select("_key", *fcols).distinct().join(sizes, "_key").select("_key", chunk.alias("_chunk"), *fcols)
    judges = forests.join(sizes, "_key").select(
        "_key", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"), "forest")

    def score_chunk(part: pd.DataFrame, judge: pd.DataFrame) -> pd.DataFrame:
        part = part[["_key", *fcols]]
        if part.empty:
            return part.assign(**{score_col: 0.0})
        forest = forest_from_bytes(judge["forest"].iloc[0])
        return part.assign(**{score_col: score_rows(forest, part.iloc[:, 1:].to_numpy(dtype=np.float64))})

    schema = ", ".join(["_key string", *[f"{c} double" for c in fcols], f"`{score_col}` double"])
    keys = ["_key", "_chunk"]
    scores = asked.groupBy(*keys).cogroup(judges.groupBy(*keys)).applyInPandas(score_chunk, schema)
    return base.join(scores, ["_key", *fcols], "left").drop("_h", "_key", *fcols)


def isolation_flags(df: DataFrame, key_columns: Sequence[str], by: Sequence[str] = (),
                    contamination: float = 0.05, seed: int = 42,
                    score_col: str = "iso_score", flag_col: str = "iso_anomaly_flag",
                    **kwargs) -> DataFrame:
    """Add the isolation score and flag rows strictly above the group's
    ``1 - contamination`` score percentile."""
    by = list(by)
    scored = freeze(isolation_scores(df, key_columns, by=by, seed=seed,
                                     score_col=score_col, **kwargs))
    cut = exact_quantiles(scored, score_col, [1 - contamination], by=by, names=["_cut"])
    if by:
        joined = null_safe_join(scored, freeze(cut), by, "left")
    else:
        value = cut.first()["_cut"]
        joined = scored.withColumn("_cut", F.lit(value).cast("double"))
    return joined.withColumn(
        flag_col, F.coalesce(F.col(score_col) > F.col("_cut"), F.lit(False))).drop("_cut")
