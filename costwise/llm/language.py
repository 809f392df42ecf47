"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, word
ends included) of a language by rank.  A document gets a profile of its own
and the language whose profile is least "out of place": the sum, over the
document's n-grams, of the distance between the two ranks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costwise.llm.samples import bounded_rows
from costwise.llm.shipping import ship

UNKNOWN = "und"
_WORD_END = 1
_CHUNK = 1 << 20


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def _symbols(text: str, letters: np.ndarray) -> np.ndarray:
    """Code points of the lower-cased letters, one word end between words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters[points]
    if not letter.any():
        return np.empty(0, np.int64)
    after = np.concatenate([[False], letter[:-1]])
    kept = np.where(letter, points, _WORD_END)[letter | after].astype(np.int64)
    return np.concatenate([[_WORD_END], kept, [_WORD_END]])


def ngram_counts(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text, ascending, and their counts; ``letters`` is ``letter_table()``.

    An n-gram is a number: 21 bits for each of its symbols.  Long texts are
    counted in chunks, so memory doesn't grow with their length.
    """
    symbols = _symbols(text or "", letters)
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(symbols), _CHUNK):
        part = symbols[at:at + _CHUNK + 2]
        single, pair = part[:_CHUNK], (part[:-1] << 21 | part[1:])[:_CHUNK]
        triple = (part[:-2] << 42 | part[1:-1] << 21 | part[2:])[part[1:-1] != _WORD_END]
        pair = pair[pair != (_WORD_END << 21 | _WORD_END)]
        found, n = np.unique(np.concatenate([single[single != _WORD_END], pair, triple]),
                             return_counts=True)
        if len(grams):
            found, where = np.unique(np.concatenate([grams, found]), return_inverse=True)
            n = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
        grams, counts = found, n
    return grams, counts


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of n-grams by language; ``size`` stands for "not in the profile"."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    letters: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how clearly it is the nearest (0 to 1)."""
        grams, counts = ngram_counts(text, self.letters)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-counts, kind="stable")[:self.size]]
        place = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[place] == own, self.ranks[:, place], self.size)
        distance = np.where(ranks == self.size, self.size,
                            np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        likeness = 1 - distance / (self.size * len(own))
        best = int(np.argmax(likeness))
        total = float(likeness.sum())
        return self.languages[best], float(likeness[best]) / total if total > 0 else 0.0


def fit_profiles(docs: DataFrame, size: int = 400, rows_per_language: int = 5_000) -> LanguageProfiles:
    """Learn a profile of ``size`` n-grams for each ``lang`` of ``docs``.

    At most about ``rows_per_language`` documents of a language are read.
    Rows without a text or language teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = bounded_rows(known, rows_per_language, by="lang").select("lang", "text")

    letters = letter_table()
    shared = ship(docs.sparkSession, letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = ngram_counts("\n".join(texts), shared())
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    totals = (sample.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (totals.withColumn("rank", F.row_number().over(order) - 1)
           .where(F.col("rank") < size).select("lang", "gram", "rank").collect())
    languages = sorted({r["lang"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], np.int64))
    ranks = np.full((len(languages), len(grams)), size, np.int64)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["rank"]
    return LanguageProfiles(languages, grams, ranks, size, letters)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for the whole ``text``.

    Texts that are null, empty or without a letter get ``und`` and 0.  Ties go
    to the first language by name.  Columns of the two names are replaced;
    other columns and repeated rows stay as they are.
    """
    shared = ship(docs.sparkSession, profiles)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared().predict(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("lang_pred", predict.asNondeterministic()("text"))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
