"""Texts that are misspelt versions of known ones, found without comparing all pairs.

A known text is cut into one part more than edits are allowed, so at least one
part is unharmed in every misspelling and stands there near its old place.
Texts meet on such a part.  Where too many known texts share one, such as a
common prefix, what is left of both texts is cut again in the same way, so a
popular part leads to no long list of comparisons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costwise.session import freeze


def _start(part: int, parts: int) -> Column:
    """Where a part of a known text of ``size`` characters begins, from 0."""
    return F.floor(F.col("size") * part / parts).cast("int")


def _taken(rows: DataFrame, places: list[Column]) -> DataFrame:
    """One row for each non-null place: its part goes into ``key`` and out of ``rest``."""
    piece = F.substr("rest", F.col("at.start") + 1, F.col("at.length"))
    left = F.concat(F.substr("rest", F.lit(1), F.col("at.start")), F.substr("rest", F.col("at.start") + F.col("at.length") + 1))
    return (rows.withColumn("at", F.explode(F.array_compact(F.array(*places))))
            .withColumns({"key": F.xxhash64("key", "size", "at.part", piece), "rest": left,
                          "size": F.col("size") - F.col("at.length")}).drop("at"))


def _place(part: int, parts: int, shift: Column | int) -> Column:
    start = _start(part, parts)
    return F.struct(F.lit(part).alias("part"), (start + shift).alias("start"), (_start(part + 1, parts) - start).alias("length"))


def _known_parts(known: DataFrame, max_edits: int) -> DataFrame:
    return _taken(known, [_place(n, max_edits + 1, 0) for n in range(max_edits + 1)])


def _possible_parts(texts: DataFrame, max_edits: int) -> DataFrame:
    """Where each part of a known text of ``size`` characters may stand in ``rest``.

    Some unharmed part has at most as many edits before it as parts, and at most
    the other allowed edits behind it; that bounds how far it can have moved.
    """
    longer = F.length("rest") - F.col("size")
    places = []
    for part in range(max_edits + 1):
        for shift in range(-part, part + 1):
            place = _place(part, max_edits + 1, shift)
            inside = (place["start"] >= 0) & (place["start"] + place["length"] <= F.length("rest"))
            places.append(F.when((F.abs(longer - shift) <= max_edits - part) & inside, place))
    return _taken(texts, places)


def closest_spelling(texts: DataFrame, known: DataFrame, max_edits: int = 2, most_sharing: int = 100) -> DataFrame:
    """``text``, ``distance`` and ``name`` for every distinct text within ``max_edits`` of a known one.

    ``texts`` has a column ``text``, ``known`` has ``text`` and ``name``.  The
    distance is the least number of inserted, deleted and replaced characters
    (code points); of the names at the least distance the first is given.  Null
    texts take no part.  ``most_sharing`` is how many known texts may share a
    part before it is extended; it doesn't change the result.
    """
    def start(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("key", F.lit(0).cast("long")).withColumn("rest", F.col("text"))
                .withColumn("size", F.length("text")))

    known = start(known.where("text is not null").groupBy("text").agg(F.min("name").alias("name")))
    sizes = freeze(known.select("size").distinct())
    near_sizes = F.explode(F.sequence(F.col("size") - max_edits, F.col("size") + max_edits))
    texts = (start(texts.where("text is not null").select("text").distinct())
             .withColumn("size", near_sizes).join(sizes, "size", "left_semi"))
    found = []
    while True:
        parts, places = _known_parts(known, max_edits), _possible_parts(texts, max_edits)
        popular = freeze(parts.where(F.col("size") > max_edits).groupBy("key").agg(F.count("*").alias("n"))
                         .where(F.col("n") > most_sharing).select("key"))
        last = popular.isEmpty()
        if not last:
            parts, places = freeze(parts), freeze(places)
            known, texts = parts.join(popular, "key", "left_semi"), places.join(popular, "key", "left_semi")
            parts = parts.join(popular, "key", "left_anti")
        met = places.select("key", "text").join(parts.select("key", F.col("text").alias("known_text"), "name"), "key")
        found.append(met.select("text", F.levenshtein("text", "known_text", max_edits).alias("distance"), "name")
                     .where("distance >= 0"))
        if last:
            break
    nearest = reduce(DataFrame.union, found).groupBy("text").agg(F.min(F.struct("distance", "name")).alias("m"))
    return nearest.select("text", "m.*")
