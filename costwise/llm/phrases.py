"""Collocations: phrases whose words occur together more than by themselves.

Counting every phrase of a corpus costs far more than it has frequent ones.  A
first pass therefore keeps only hashes of phrases, in one Misra-Gries summary
per hash partition; its capacity exceeds the partition's phrases divided by the
wanted frequency, so no frequent phrase can be missing.  The second pass counts
exactly what the summaries let through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from costwise.llm.misra_gries import FrequentKeys
from costwise.llm.shipping import ship
from costwise.session import freeze

#: A-Z become a-z, tabs become spaces, and what ends a piece of text becomes a line feed.
_CHARS = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
_SPACE, _BREAK = 32, 10
_BLOCK = 1 << 19
_FLUSH = 3 << 20
#: Keys or phrases packed into a row, so that a batch of ten thousand rows stays small.
_PER_ROW = 128
_PACKED = ["part", "lang", "phrases", "counts"]
_SPACES = re.compile(b"  +")
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: One random number for each byte value; words are hashed by weighted sums of them.
_BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
#: Bytes of text per summary, and bits of the filter that all summaries fill.
_TEXT_PER_SUMMARY = 16 << 20
_FILTER_BITS = 1 << 26


def _powers(size: int, inverse: bool) -> np.ndarray:
    """Powers of an odd number, or of its inverse, modulo 2**64."""
    base = 0x5851F42D4C957F2D
    return np.cumprod(np.full(size, pow(base, -1, 1 << 64) if inverse else base, np.uint64))


class PhraseReader:
    """Finds the phrases of up to ``longest`` words in texts, as hashes with their places."""

    def __init__(self, longest: int):
        self.longest = longest
        self._up, self._down = _powers(_BLOCK, False), _powers(_BLOCK, True)

    def blocks(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """The texts, prepared and joined into blocks that end where a piece ends."""
        held, size = [], 0
        for n, text in enumerate(texts, 1):
            held.append(text or b"")
            size += len(held[-1])
            if size >= _BLOCK or n == len(texts):
                yield from self._cut(b"\n".join(held).translate(_CHARS))
                held, size = [], 0

    @staticmethod
    def _cut(joined: bytes) -> Iterator[bytes]:
        start = 0
        while start < len(joined):
            end = start + _BLOCK
            if end < len(joined):
                end = joined.rfind(b"\n", start, end) + 1 or joined.find(b"\n", end) + 1 or len(joined)
            yield joined[start:end]
            start = end

    def phrases(self, block: bytes, seed: int) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Where words start and end; then, for each length, hashes and first words of all phrases."""
        if len(block) > len(self._up):
            self._up, self._down = _powers(len(block), False), _powers(len(block), True)
        chars = np.frombuffer(block, np.uint8)
        edges = np.flatnonzero(np.diff((chars == _SPACE) | (chars == _BREAK), prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[chars] * self._up[:len(chars)])])
        words = (sums[ends] - sums[starts]) * self._down[starts]
        words ^= words >> np.uint64(32)
        piece = np.cumsum(chars == _BREAK, dtype=np.int32)[starts]
        found, hashes = [], np.full(len(words), seed, np.uint64)
        for size in range(1, self.longest + 1):
            last = words[size - 1:]
            hashes = (hashes[:len(last)] ^ last) * _STEP
            hashes ^= hashes >> np.uint64(29)
            at = np.flatnonzero(piece[:len(last)] == piece[size - 1:])
            found.append((hashes[at], at))
        return starts, ends, found


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, list]]:
    """Languages with a number for each and their texts, batch by batch."""
    for batch in batches:
        for lang, texts in batch.groupby("lang", sort=False)["text"]:
            yield lang, xxh64_intdigest(lang.encode()), texts.tolist()


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _tally(held: list[np.ndarray], parts: int) -> pd.DataFrame:
    """Counts of gathered hashes, packed by hash partition, and each partition's total ahead of them.

    Empties ``held``.  The partition goes ahead of half the hash, so one sort in place does for both.
    """
    hashes = np.concatenate(held)
    held.clear()
    part = hashes % np.uint64(parts)
    part <<= np.uint64(32)
    hashes >>= np.uint64(32)
    hashes |= part
    del part
    hashes.sort()
    first = _firsts(hashes)
    counts = np.diff(first, append=len(hashes)).astype(np.uint32)
    hashes = hashes[first]
    keys = hashes.astype(np.uint32)
    ends = np.searchsorted(hashes, np.arange(1, parts + 1, dtype=np.uint64) << np.uint64(32))
    rows = []
    for n, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
        rows.append((n, int(counts[start:end].sum()), None, None))
        rows += [(n, 0, keys[at:min(at + _PER_ROW, end)].tobytes(), counts[at:min(at + _PER_ROW, end)].tobytes())
                 for at in range(start, end, _PER_ROW)]
    return pd.DataFrame(rows, columns=["part", "mass", "keys", "counts"])


def _summarise(batches: Iterator[pd.DataFrame], threshold: int, bits: int) -> Iterator[pd.DataFrame]:
    """One summary per hash partition, as the bits of a filter that its frequent keys set.

    A partition's totals come first, so the summary's capacity is known before it fills.
    """
    part, mass, summary = None, 0, None

    def done() -> pd.DataFrame:
        chosen = np.zeros(bits, bool)
        if summary:
            chosen[summary.at_least(threshold) % bits] = True
        return pd.DataFrame({"part": [part], "filter": [np.packbits(chosen).tobytes()]})

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.part != part:
                if part is not None:
                    yield done()
                part, mass, summary = row.part, 0, None
            if row.keys is None:
                mass += row.mass
                continue
            summary = summary or FrequentKeys(mass // threshold + 1)
            summary.add(np.frombuffer(row.keys, np.uint32), np.frombuffer(row.counts, np.uint32))
    if part is not None:
        yield done()


def _frequent_filter(texts: DataFrame, longest: int, threshold: int) -> tuple[np.ndarray, int]:
    """A bit table with a row per hash partition that lets every frequent phrase through.

    Its size is fixed; the more frequent phrases there are, the more others pass as well.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // _TEXT_PER_SUMMARY
    bits = max(8, _FILTER_BITS // parts // 8 * 8)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, held, waiting = PhraseReader(longest), [], 0
        for _, seed, rows in _by_language(batches):
            for block in reader.blocks(rows):
                held += [hashes for hashes, _ in reader.phrases(block, seed)[2]]
                waiting += sum(map(len, held[-longest:]))
                if waiting > _FLUSH:
                    yield _tally(held, parts)
                    waiting = 0
        if waiting:
            yield _tally(held, parts)

    rows = (texts.mapInPandas(tally, "part int, mass long, keys binary, counts binary")
            .repartition("part").sortWithinPartitions("part", F.col("keys").isNotNull())
            .mapInPandas(lambda batches: _summarise(batches, threshold, bits), "part int, filter binary").collect())
    table = np.zeros((parts, bits // 8), np.uint8)
    for row in rows:
        table[row["part"]] = np.frombuffer(row["filter"], np.uint8)
    return table, bits


def _passing(hashes: np.ndarray, table: np.ndarray, bits: int) -> np.ndarray:
    """Which hashes the filter lets through."""
    part = (hashes % np.uint64(len(table))).astype(np.int64)
    bit = ((hashes >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)
    return (table[part, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)


class _Counts:
    """Exact counts of the phrases that pass the filter, with the blocks of text they stand in.

    Within the blocks held at a time, phrases are told apart by 64-bit hashes.
    """

    def __init__(self, table: np.ndarray, bits: int):
        self.table, self.bits, self.words = table, bits, Counter()
        self._clear()

    def _clear(self) -> None:
        self.blocks: list[tuple[str, bytes]] = []
        self.found: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, lang: str, seed: int, block: bytes, reader: PhraseReader) -> None:
        starts, ends, phrases = reader.phrases(block, seed)
        self.words[lang] += len(starts)
        for size, (hashes, at) in enumerate(phrases, 1):
            chosen = np.flatnonzero(_passing(hashes, self.table, self.bits))
            hashes, first, counts = np.unique(hashes[chosen], return_index=True, return_counts=True)
            first = at[chosen[first]]
            place = [np.full(len(first), len(self.blocks)), starts[first], ends[first + size - 1], counts]
            self.found.append((hashes, *(column.astype(np.int32) for column in place)))
            self.size += len(first)
        self.blocks.append((lang, block))

    def packed(self) -> pd.DataFrame:
        """What was gathered, as joined phrases of one language and hash partition with their counts; starts anew."""
        rows = []
        if self.size:
            hashes, block, start, end, counts = (np.concatenate(column) for column in zip(*self.found))
            self.found = []
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = _firsts(hashes)
            counts, at = np.add.reduceat(counts[order].astype(np.int64), first), order[first]
            part = (hashes[first] % np.uint64(len(self.table))).astype(np.int64)
            names = sorted({lang for lang, _ in self.blocks})
            group = part * len(names) + np.array([names.index(lang) for lang, _ in self.blocks])[block[at]]
            order = np.argsort(group)
            edges = [*_firsts(group[order]).tolist(), len(order)]
            for first, last in zip(edges, edges[1:]):
                for some in (order[n:min(n + _PER_ROW, last)] for n in range(first, last, _PER_ROW)):
                    places = zip(block[at[some]].tolist(), start[at[some]].tolist(), end[at[some]].tolist())
                    joined = b"\n".join([self.blocks[b][1][s:e] for b, s, e in places])
                    rows.append((int(part[some[0]]), names[group[some[0]] % len(names)], _SPACES.sub(b" ", joined), counts[some].tobytes()))
        self._clear()
        return pd.DataFrame(rows, columns=_PACKED)

    def totals(self) -> pd.DataFrame:
        """Number of all words of each language, as the count of the empty phrase."""
        return pd.DataFrame([(0, lang, b"", np.int64(n).tobytes()) for lang, n in self.words.items()], columns=_PACKED)


def _add_up(batches: Iterator[pd.DataFrame], threshold: int) -> Iterator[pd.DataFrame]:
    """Sum packed counts, one hash partition after the other, and unpack those that reach the threshold."""
    part, totals = None, Counter()

    def frequent() -> pd.DataFrame:
        rows = [(*key, n) for key, n in totals.items() if n >= threshold or not key[1]]
        return pd.DataFrame(rows, columns=["lang", "phrase", "n"])

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.part != part:
                yield frequent()
                part, totals = row.part, Counter()
            for phrase, n in zip(row.phrases.split(b"\n"), np.frombuffer(row.counts, np.int64).tolist()):
                totals[row.lang, phrase] += n
    yield frequent()


def count_frequent_phrases(docs: DataFrame, longest: int = 3, threshold: int = 10) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of all phrases of 1 to ``longest`` words that
    occur at least ``threshold`` times in the whole texts of a language.

    Words are split at spaces and tabs, phrases don't reach across punctuation
    or line ends, and A-Z count as a-z.  Overlapping occurrences all count.  The
    empty phrase, of size 0, has the number of all words of the language.  A null
    language is ``und``; null and empty texts have no words; repeated rows count again.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    table, bits = _frequent_filter(texts, longest, threshold)
    shared = ship(docs.sparkSession, table)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, counts = PhraseReader(longest), _Counts(shared(), bits)
        for lang, seed, rows in _by_language(batches):
            for block in reader.blocks(rows):
                counts.add(lang, seed, block, reader)
                if counts.size > _FLUSH // 2:
                    yield counts.packed()
        yield counts.packed()
        yield counts.totals()

    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return (texts.mapInPandas(count, "part int, lang string, phrases binary, counts binary")
            .repartition("part").sortWithinPartitions("part")
            .mapInPandas(lambda batches: _add_up(batches, threshold), "lang string, phrase binary, n long")
            .withColumn("phrase", F.col("phrase").cast("string"))
            .select("lang", size.alias("size"), "phrase", "n"))


def _words(phrase: str, start: int | str, size: int | str) -> Column:
    """Part of a phrase: ``size`` words from the one at ``start`` (from 1)."""
    return F.expr(f"array_join(slice(split({phrase}, ' '), {start}, {size}), ' ')")


def mine_collocations(docs: DataFrame, longest: int = 3, threshold: int = 10, share: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` collocations of each language, with the counts their scores come from.

    A phrase of two or more words and count ``a`` is cut in two where that scores
    lowest: ``floor(1000000 * a * a / (l * r))`` for parts that occur ``l`` and
    ``r`` times; of equal cuts the first counts.  A phrase is left out if a
    longer one that contains it has at least ``share`` percent of its count.
    Ranks go by score, then count, then the phrase itself in byte order; ``n``
    is the number of all words of the language.  Without a frequent phrase the
    result is empty.
    """
    return rank_collocations(freeze(count_frequent_phrases(docs, longest, threshold)), longest, share, top)


def rank_collocations(counts: DataFrame, longest: int, share: int, top: int) -> DataFrame:
    """The collocations among phrases counted by ``count_frequent_phrases``."""
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    parts = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    sides = (cuts.withColumn("left", _words("phrase", 1, "k")).withColumn("right", _words("phrase", "k + 1", "size - k"))
             .join(parts.select("lang", F.col("part").alias("left"), F.col("of_part").alias("l")), ["lang", "left"])
             .join(parts.select("lang", F.col("part").alias("right"), F.col("of_part").alias("r")), ["lang", "right"]))
    whole = "cast({} as decimal(15, 0))"
    score = F.expr(f"(1000000 * {whole.format('a')} * {whole.format('a')}) div ({whole.format('l')} * {whole.format('r')})")
    scored = (sides.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    return _ranked(scored, _contained(phrases, longest, share), counts, top)


def _contained(phrases: DataFrame, longest: int, share: int) -> DataFrame:
    """Phrases inside a longer one that has at least ``share`` percent of their count."""
    inner = [phrases.where(f"size > {size}")
             .select("lang", F.explode(F.sequence(F.lit(1), F.col("size") - size + 1)).alias("at"), "phrase", "a")
             .select("lang", _words("phrase", "at", size).alias("phrase"), F.col("a").alias("longer"))
             for size in range(2, longest)]
    if not inner:
        return phrases.select("lang", "phrase").limit(0)
    most = reduce(DataFrame.union, inner).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(most, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("a") * share).select("lang", "phrase")


def _ranked(scored: DataFrame, contained: DataFrame, counts: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    words = counts.where("size = 0").select("lang", F.col("n"))
    return (scored.join(contained, ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(words), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"),
                    F.col("cut.r").alias("r"), "n", F.col("cut.score").cast("long").alias("score")))
