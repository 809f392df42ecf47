"""Hard negatives for contrastive training, by exact integer scores.

Scores are inner products of whole-number vectors.  A float32 product of large
numbers would round them, so the components are taken modulo several small
primes: each of those products stays exact, and the Chinese remainder theorem
puts the signed scores together again.  An anchor's negatives are the best rows
of another label within a window below the score of each of its positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costwise.llm.shipping import ship
from costwise.session import freeze

#: Integers up to here are exact in float32.
_EXACT = 1 << 24
#: Columns per float32 product, rows and anchors scored at a time, and bytes of anchors per pass.
_COLUMNS = 1_024
_ROWS = 2_048
_ANCHORS = 512
_PASS_BYTES = 16 << 20


def _primes_below(limit: int) -> Iterator[int]:
    for n in range(limit, 1, -1):
        if all(n % d for d in range(2, int(n ** 0.5) + 1)):
            yield n


@dataclass(frozen=True)
class ResidueSystem:
    """Primes whose product exceeds twice the largest possible score."""

    primes: tuple[int, ...]

    @classmethod
    def covering(cls, width: int, largest: int) -> "ResidueSystem":
        """For vectors of ``width`` whole numbers of at most ``largest``, sign aside.

        Residues lie around zero, so products over ``n`` columns stay exact while
        the primes are below twice the root of 2**24 / n.
        """
        primes, reach, needed = [], 1, 2 * width * largest * largest + 1
        for prime in _primes_below(int(2 * (_EXACT / max(1, min(width, _COLUMNS))) ** 0.5)):
            if reach >= needed:
                break
            primes.append(prime)
            reach *= prime
        if reach >= 1 << 62:
            raise ValueError(f"scores of {width} components up to {largest} exceed 64-bit integers")
        return cls(tuple(primes))

    def residues(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Float32 residues around zero, one matrix for each prime."""
        return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in self.primes]

    def products(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Exact inner products of all rows of two sets of residues.

        Mixed-radix digits are found prime by prime: what is known so far is
        taken off, and the rest is divided by the primes used, modulo the next.
        """
        total, radix = np.zeros((len(left[0]), len(right[0])), np.int64), 1
        for prime, a, b in zip(self.primes, left, right):
            product = sum((a[:, at:at + _COLUMNS] @ b[:, at:at + _COLUMNS].T).astype(np.int64)
                          for at in range(0, a.shape[1], _COLUMNS))
            total += (product - total) % prime * pow(radix, -1, prime) % prime * radix
            radix *= prime
        return np.where(total > radix // 2, total - radix, total)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component, as a double, times ``scale`` and rounded down; null for a vector with a component that is no number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.int64).reshape(len(vectors), len(vectors.iloc[0]) if len(vectors) else 0)


class _Searches:
    """Searches that tasks hold in memory: for rows of the same or another label
    than an anchor's, with scores from ``low`` to ``high``."""

    def __init__(self, rows: pd.DataFrame, system: ResidueSystem, same_label: bool):
        rows = rows.sort_values("anchor_id", ignore_index=True)
        anchors = rows.drop_duplicates("anchor_id")
        self.system, self.same_label = system, same_label
        self.ids, self.labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        self.residues = system.residues(_matrix(anchors["vector"]))
        self.anchor = np.searchsorted(self.ids, rows["anchor_id"])
        self.names, self.low, self.high = (rows[c].to_numpy() for c in ("search_id", "low", "high"))

    def _hits(self, rows: pd.DataFrame, low: np.ndarray) -> Iterator[pd.DataFrame]:
        """Rows within each search's bounds."""
        ids, labels, residues = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), self.system.residues(_matrix(rows["vector"]))
        for first in range(0, len(self.ids), _ANCHORS):
            some = slice(*np.searchsorted(self.anchor, [first, first + _ANCHORS]))
            own, anchor = self.anchor[some] - first, self.anchor[some]
            scores = self.system.products([r[first:first + _ANCHORS] for r in self.residues], residues)[own]
            fits = (scores >= low[some, None]) & (scores <= self.high[some, None])
            fits &= ((self.labels[anchor, None] == labels) == self.same_label) & (self.ids[anchor, None] != ids)
            search, row = np.nonzero(fits)
            yield pd.DataFrame({"search": search + some.start, "score": scores[search, row], "found_id": ids[row]})

    def best(self, batches: Iterator[pd.DataFrame], keep: int) -> pd.DataFrame:
        """A task's first ``keep`` rows of each search, by score, then id."""
        best, low = pd.DataFrame({"search": [], "score": [], "found_id": []}, dtype="int64"), self.low.copy()
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                best = pd.concat([best, *self._hits(batch[start:start + _ROWS], low)], ignore_index=True)
                best = best.sort_values(["search", "score", "found_id"], ascending=[True, False, True])
                place = best.groupby("search").cumcount()
                last = best[place == keep - 1]
                low[last["search"]] = last["score"]
                best = best[place < keep]
        return pd.DataFrame({"anchor_id": self.ids[self.anchor[best["search"]]], "search_id": self.names[best["search"]],
                             "found_id": best["found_id"].to_numpy(), "score": best["score"].to_numpy()})


def _first_rows(rows: DataFrame, searches: DataFrame, system: ResidueSystem, width: int, keep: int,
                same_label: bool) -> DataFrame:
    """``anchor_id``, ``search_id``, ``found_id``, ``score`` and ``rank`` of each search's first ``keep`` rows.

    Searches are read in passes of bounded size; each pass goes over all rows once.
    """
    passes = 1 + searches.count() * 8 * (width + 8) // _PASS_BYTES
    part, found = F.pmod(F.xxhash64("anchor_id"), F.lit(passes)), []
    for number in range(passes):
        shared = ship(rows.sparkSession, _Searches(searches.where(part == number).toPandas(), system, same_label))
        found.append(rows.mapInPandas(lambda batches, shared=shared: iter([shared().best(batches, keep)]),
                                      "anchor_id long, search_id long, found_id long, score long"))
    order = Window.partitionBy("anchor_id", "search_id").orderBy(F.desc("score"), "found_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` have ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` marks the
    rows to search for.  An anchor's positives are its best other rows of the
    same label; for each, the best rows of other labels follow whose score is
    from ``low_percent`` to ``high_percent`` of the positive's.  Scores are inner
    products of components times ``scale``, rounded down; ties go to the smaller
    ``vec_id``.  Rows without an id or a label, and vectors that are null, hold
    something that is no number or have another length than most, take no part.
    Of rows that repeat a ``vec_id``, one counts.  An empty table gives no rows.
    """
    whole = rows.select("vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("vector"), is_anchor.alias("is_anchor"))
    whole = whole.where("vec_id is not null and label is not null and vector is not null")
    lengths = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = lengths["width"] if lengths else 0
    kept = freeze(whole.where(F.size("vector") == width).groupBy("vec_id")
                  .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    largest = kept.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0
    system = ResidueSystem.covering(width, largest)
    anchors = kept.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    anyone = anchors.select("*", F.col("anchor_id").alias("search_id"), F.lit(-1 << 62).alias("low"), F.lit(1 << 62).alias("high"))
    best = freeze(_first_rows(kept, anyone, system, width, positives, True)
                  .select("anchor_id", F.col("found_id").alias("search_id"), F.col("score").alias("positive_score")))
    within = (anchors.join(best, "anchor_id")
              .withColumn("low", F.expr(f"cast(ceil(positive_score * {low_percent} / 100BD) as long)"))
              .withColumn("high", F.expr(f"cast(floor(positive_score * {high_percent} / 100BD) as long)")))
    found = _first_rows(kept, within.drop("positive_score"), system, width, negatives, False)
    return (found.join(best, ["anchor_id", "search_id"])
            .select("anchor_id", F.col("search_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
