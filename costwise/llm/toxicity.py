"""Toxicity scores from a factorization machine over hashed terms.

A term is a distinct word of a document or the first letters of one, so that
inflected forms share what is learned.  Beside a weight for each term, the
machine has a small vector for each; the product of two vectors is the weight
of the pair, such as an insult next to the mention of a group.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwise.llm.samples import labelled_texts
from costwise.llm.shipping import ship
from costwise.session import freeze

_STEM_BYTES = 4
#: ASCII letters in lower case and everything beyond ASCII are parts of words.
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                 for b in range(256))


def hashed_terms(text: str | None) -> set[int]:
    """32-bit hashes of the distinct words and word beginnings of a whole text."""
    words = set((text or "").encode("utf-8", "replace").translate(_LETTERS).split())
    stems = {w[:_STEM_BYTES] for w in words}
    return {*map(crc32, words), *(crc32(s, 1) for s in stems)}


@dataclass(frozen=True)
class FactorizationMachine:
    """``terms`` maps a term's hash to its row in ``weights`` and ``factors``."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability of label 1."""
        known = self.terms.get
        rows = [row for t in hashed_terms(text) if (row := known(t)) is not None]
        vectors = self.factors[rows]
        pairs = 0.5 * float((vectors.sum(axis=0) ** 2).sum() - (vectors ** 2).sum())
        margin = self.bias + float(self.weights[rows].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _chosen_terms(sample: DataFrame, size: int, least: float, frequent: int) -> list[int]:
    """The terms that depend most on the label by the chi-squared statistic, and the
    most frequent ones, which may tell it only together with another."""
    total, positive = sample.agg(F.count("*"), F.sum("label")).first()
    if not positive or positive == total:
        return []
    n, p = F.col("n").cast("double"), F.lit(positive / total)
    chi2 = (F.col("hits") - n * p) ** 2 / (n * p * (1 - p)) * (total / (total - n + 1))
    counts = (sample.select(F.explode("terms").alias("term"), "label")
              .groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("hits")))
    known = freeze(counts.where((F.col("n") >= 3) & (n < total)).withColumn("chi2", chi2))
    telling = known.where(F.col("chi2") >= least).orderBy(F.desc("chi2"), "term").limit(size)
    common = known.orderBy(F.desc("n"), "term").limit(frequent)
    return list(dict.fromkeys(r["term"] for r in telling.select("term").collect() + common.select("term").collect()))


def _train(rows: list[np.ndarray], labels: np.ndarray, size: int, factors: int,
           epochs: int, seed: int) -> tuple[float, np.ndarray, np.ndarray]:
    """AdaGrad on the logistic loss, both classes weighted alike."""
    rng = np.random.default_rng(seed)
    w, v = np.zeros(size), rng.normal(0, 0.01, (size, factors))
    gw, gv, bias, gb = np.full(size, 1e-6), np.full((size, factors), 1e-6), 0.0, 1e-6
    share = labels.mean()
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            sizes = np.array([len(rows[i]) for i in batch])
            terms, doc = np.concatenate([rows[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            sums = np.zeros((len(batch), factors))
            np.add.at(sums, doc, v[terms])
            squares = np.bincount(doc, (v[terms] ** 2).sum(axis=1), len(batch))
            margin = bias + np.bincount(doc, w[terms], len(batch)) + 0.5 * ((sums ** 2).sum(axis=1) - squares)
            slope = balance[batch] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
            dw = np.bincount(terms, slope[doc], size) + 1e-5 * w
            dv = np.zeros_like(v)
            np.add.at(dv, terms, slope[doc, None] * (sums[doc] - v[terms]))
            dv += 1e-5 * v
            gw, gv, gb = gw + dw ** 2, gv + dv ** 2, gb + slope.sum() ** 2
            w, v = w - 0.1 * dw / np.sqrt(gw), v - 0.02 * dv / np.sqrt(gv)
            bias -= 0.1 * slope.sum() / np.sqrt(gb)
    return float(bias), w, v


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 4_096,
                 factors: int = 4, min_chi2: float = 20.0, frequent_terms: int = 512,
                 epochs: int = 12, seed: int = 7) -> FactorizationMachine:
    """Fit on about ``max_rows`` of the documents that ``labels`` marks as ``toxic`` (0 or 1).

    Rows without a label teach nothing.  If all labels are alike, or there are
    none, every text gets the share of label 1 as its score (0 without labels).
    """
    hashes = F.pandas_udf(
        lambda texts: pd.Series([list(hashed_terms(t)) for t in texts], dtype=object), "array<long>")
    sample = freeze(labelled_texts(docs, labels, "toxic", max_rows)
                    .select("doc_id", "label", hashes("text").alias("terms")))
    chosen = {term: row for row, term in enumerate(_chosen_terms(sample, max_terms, min_chi2, frequent_terms))}
    if not chosen:
        share = float(np.clip(sample.agg(F.avg("label")).first()[0] or 0.0, 1e-9, 1 - 1e-9))
        return FactorizationMachine({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, factors)))
    kept = F.array_intersect("terms", F.lit(list(chosen)).cast("array<bigint>"))
    rows = sample.select("label", kept.alias("terms")).orderBy("doc_id").collect()
    coded = [np.array([chosen[t] for t in r["terms"]], np.int64) for r in rows]
    target = np.array([r["label"] for r in rows], float)
    return FactorizationMachine(chosen, *_train(coded, target, len(chosen), factors, epochs, seed))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, column: str = "score") -> DataFrame:
    """Add the probability that the whole ``text`` is toxic.

    Null and empty texts are scored as texts without any term.  A column of
    the same name is replaced; other columns and repeated rows stay.
    """
    shared = ship(docs.sparkSession, machine)
    score = F.pandas_udf(lambda texts: pd.Series([shared().score(t) for t in texts], dtype=float), "double")
    return docs.withColumn(column, score.asNondeterministic()("text"))
