"""Text quality from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random index vector, derived from its hash.  A
frequent token's word vector is the sum of the index vectors of its neighbours
in the training texts.  A document is pooled to the mean of its word vectors
and to what its mean index vector tells about repetition; a two-layer network
reads that, and a temperature fitted on held-back rows calibrates its
probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwise.llm.samples import labelled_texts
from costwise.llm.shipping import ship
from costwise.session import freeze

#: Runs of letters, of digits and of anything else but white space.
_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
_DIMENSIONS = 64


def _index_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and sign of each hash's only non-zero entry."""
    return hashes & (_DIMENSIONS - 1), np.where(hashes >> 16 & 1, 1.0, -1.0)


def _counts(text: str | None) -> Counter:
    return Counter(_TOKEN.findall(text or ""))


@dataclass(frozen=True)
class QualityNetwork:
    """``words`` maps frequent tokens to rows of ``vectors``; the last row is for all others."""

    words: dict[str, int]
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def pooled(self, text: str | None) -> np.ndarray:
        """Mean word vector, share of rare tokens, repetition and length of a whole text."""
        counts = _counts(text)
        total = max(1, counts.total())
        weight = np.fromiter(counts.values(), float, len(counts)) / total
        hashes = np.fromiter((crc32(t.encode("utf-8", "replace")) for t in counts), np.int64, len(counts))
        place, sign = _index_of(hashes)
        mean_index = np.bincount(place, sign * weight, _DIMENSIONS)
        rare = len(self.vectors) - 1
        rows = np.fromiter((self.words.get(t, rare) for t in counts), np.int64, len(counts))
        other = [weight[rows == rare].sum(), np.sqrt((mean_index ** 2).sum()), np.log1p(total)]
        return np.concatenate([weight @ self.vectors[rows], other])

    def scaled(self, pooled: np.ndarray) -> np.ndarray:
        """Network inputs; what lies far outside the training texts is pulled in."""
        return np.clip((pooled - self.center) / self.scale, -5, 5)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, offset, outer, bias = self.layers
        hidden = np.maximum(self.scaled(pooled) @ inner + offset, 0)
        return hidden @ outer + bias

    def score(self, text: str | None) -> float:
        """Calibrated probability of label 1."""
        margin = float(self.logits(self.pooled(text))) / self.temperature
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _word_vectors(sample: DataFrame, size: int, reach: int = 2) -> tuple[dict[str, int], np.ndarray]:
    """Unit vectors of the ``size`` most frequent tokens, from neighbours up to ``reach`` away."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(_TOKEN.findall(text or ""))
            yield pd.DataFrame({"token": list(found), "n": list(found.values())})

    frequent = (sample.select("text").mapInPandas(count, "token string, n long")
                .groupBy("token").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "token").limit(size).collect())
    words = {r["token"]: row for row, r in enumerate(frequent)}
    shared = ship(sample.sparkSession, words)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = shared(), np.zeros((len(shared()), _DIMENSIONS))
        for batch in batches:
            for text in batch["text"]:
                tokens = _TOKEN.findall(text or "")
                rows = np.array([known.get(t, -1) for t in tokens], np.int64)
                place, sign = _index_of(np.array([crc32(t.encode("utf-8", "replace")) for t in tokens], np.int64))
                for gap in range(1, reach + 1):
                    for own, near in ((slice(gap, None), slice(None, -gap)), (slice(None, -gap), slice(gap, None))):
                        at = rows[own] >= 0
                        np.add.at(total, (rows[own][at], place[near][at]), sign[near][at])
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        yield pd.DataFrame({"row": used, "vector": pd.Series(list(total[used]), dtype=object)})

    sums = F.array(*[F.sum(F.col("vector")[d]) for d in range(_DIMENSIONS)])
    vectors = np.zeros((len(words) + 1, _DIMENSIONS))
    for r in (sample.select("text").mapInPandas(neighbours, "row long, vector array<double>")
              .groupBy("row").agg(sums.alias("vector")).collect()):
        vectors[r["row"]] = r["vector"]
    return words, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _train(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, seed: int) -> tuple:
    """Two layers fitted by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            inner, offset, outer, bias = params
            active = np.maximum(x[batch] @ inner + offset, 0)
            slope = (1 / (1 + np.exp(-np.clip(active @ outer + bias, -30, 30))) - y[batch]) / len(batch)
            back = np.outer(slope, outer) * (active > 0)
            grads = [x[batch].T @ back + 1e-4 * inner, back.sum(axis=0), active.T @ slope + 1e-4 * outer,
                     slope.sum(keepdims=True)]
            step += 1
            for k, g in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g ** 2
                rate = 0.003 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                params[k] = params[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return params[0], params[1], params[2], float(params[3][0])


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which held-back labels are likeliest."""
    choices = np.geomspace(0.25, 8, 60)
    losses = [np.logaddexp(0, np.where(y == 1, -logits, logits) / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, vocabulary: int = 4_096,
                hidden: int = 32, epochs: int = 40, seed: int = 7) -> QualityNetwork:
    """Fit on about ``max_rows`` of the documents that ``labels`` marks by ``quality`` (0 or 1).

    Rows without a label teach nothing; without any labels every score is 0.5.
    A fifth of the rows is held back to fit the temperature.
    """
    sample = freeze(labelled_texts(docs, labels, "quality", max_rows))
    words, vectors = _word_vectors(sample, vocabulary)
    width = _DIMENSIONS + 3
    blank = QualityNetwork(words, vectors, np.zeros(width), np.ones(width),
                           (np.zeros((width, 1)), np.zeros(1), np.zeros(1), 0.0))
    shared = ship(sample.sparkSession, blank)
    pool = F.pandas_udf(lambda texts: pd.Series([shared().pooled(t) for t in texts], dtype=object), "array<double>")
    rows = sample.select("doc_id", "label", pool("text").alias("x")).orderBy("doc_id").collect()
    if not rows:
        return blank
    x, y = np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows], float)
    held = np.arange(len(x)) % 5 == 4
    center, scale = x[~held].mean(axis=0), np.maximum(x[~held].std(axis=0), 0.02)
    fitted = replace(blank, center=center, scale=scale)
    fitted = replace(fitted, layers=_train(fitted.scaled(x[~held]), y[~held], hidden, epochs, seed))
    return replace(fitted, temperature=_temperature(fitted.logits(x[held]), y[held]) if held.any() else 1.0)


def score_quality(docs: DataFrame, network: QualityNetwork, column: str = "score") -> DataFrame:
    """Add the calibrated probability that the whole ``text`` is of good quality.

    Null and empty texts are scored as texts without tokens.  A column of the
    same name is replaced; other columns and repeated rows stay.
    """
    shared = ship(docs.sparkSession, network)
    score = F.pandas_udf(lambda texts: pd.Series([shared().score(t) for t in texts], dtype=float), "double")
    return docs.withColumn(column, score.asNondeterministic()("text"))
