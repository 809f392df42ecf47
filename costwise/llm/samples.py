"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the key's text leaves remainder ``fold``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def bounded_rows(rows: DataFrame, limit: int, key: str = "doc_id",
                 by: str | None = None) -> DataFrame:
    """About ``limit`` rows (for each value of ``by``, if given), all of them
    when there are no more.

    A hash of the key decides, so the choice needs no sort, doesn't depend on
    partitions and is the same when a lost task runs again.
    """
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_BUCKETS))
    if by is None:
        share = limit / max(rows.count(), 1)
        return rows if share >= 1 else rows.where(draw < int(share * _BUCKETS))
    keep = F.lit(False)
    for value, count in rows.groupBy(by).count().collect():
        keep = keep | ((F.col(by) == value) & (draw < int(limit / count * _BUCKETS)))
    return rows.where(keep)


def rows_of_each_kind(rows: DataFrame, limit: int, kinds: list[Column], key: str = "doc_id") -> DataFrame:
    """About ``limit`` rows of each kind, all where there are no more; ``kinds`` are conditions that may overlap."""
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_BUCKETS))
    counts = rows.agg(*[F.count_if(kind).alias(f"kind{n}") for n, kind in enumerate(kinds)]).first()
    shares = [min(_BUCKETS, limit * _BUCKETS // max(count, 1)) for count in counts]
    return rows.where(reduce(Column.__or__, [(draw < share) & kind for share, kind in zip(shares, kinds)]))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``limit`` labelled documents.

    The label sample is bounded, so it can be broadcast and the documents'
    texts aren't shuffled.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = bounded_rows(known, limit).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
