"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint's bits are the majority bits of its text's hashed word shingles,
so similar texts differ in few bits.  Two fingerprints within ``d`` bits also
lie within ``d`` of each other as seen from any third one.  A table of each
fingerprint's Hamming distances to fixed pivots therefore rules most pairs out
by comparing small numbers; only what survives is verified bit by bit.

Distances to pivots give no key to join on, as most fingerprints are about 32
bits from any pivot.  Which fingerprints meet is decided by blocks of equal
bits: of seven blocks at most four can differ, so a linked pair agrees in three.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from costwise.llm.components import connected_components
from costwise.session import freeze

_HASH_SEED = 42
_CHUNK = 1 << 17
#: 24 fixed pseudo-random reference fingerprints.
_PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 24, dtype=np.uint64)


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a whole text, its words split at ASCII white space.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; one without words has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], _HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int, column: str = "simhash") -> DataFrame:
    """Add the SimHash of the whole ``text`` as a (signed) long; replaces a column of that name."""

    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(column, F.pandas_udf(compute, "long").asNondeterministic()("text"))


def _block_masks(max_bits: int) -> list[int]:
    """Masks of three blocks of bits, one for each way to choose them among enough blocks
    that any two fingerprints within ``max_bits`` agree in three."""
    blocks = np.array_split(np.arange(64), max_bits + 3)
    masks = [sum(1 << int(bit) for bit in block) for block in blocks]
    return [sum(chosen) for chosen in combinations(masks, 3)]


class _Bucket:
    """Links the fingerprints that share a key, as they stream in sorted order."""

    def __init__(self, codes: np.ndarray, nodes: np.ndarray, max_bits: int):
        table = np.bitwise_count(codes[:, None] ^ _PIVOTS[None, :]).astype(np.int8)
        order = np.argsort(table[:, 0], kind="stable")
        self.codes, self.nodes, self.table = codes[order], nodes[order], table[order]
        self.max_bits, self.root = max_bits, np.arange(len(codes))

    def _find(self, at: int) -> int:
        while self.root[at] != at:
            self.root[at] = self.root[self.root[at]]
            at = self.root[at]
        return at

    def _linked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs survive the pivot table and the count of differing bits."""
        far = np.abs(self.table[left] - self.table[right]).max(axis=1) > self.max_bits
        near = np.flatnonzero(~far)
        return near[np.bitwise_count(self.codes[left[near]] ^ self.codes[right[near]]) <= self.max_bits]

    def edges(self) -> Iterator[tuple[int, int]]:
        """A node and the least node of its component, for all but the least ones."""
        left = np.arange(len(self.codes) - 1)
        for gap in range(1, len(self.codes)):
            left = left[left + gap < len(self.codes)]
            # Sorted by the first pivot's distance: once that differs by too much, it stays so.
            left = left[self.table[left + gap, 0] - self.table[left, 0] <= self.max_bits]
            if not len(left):
                break
            apart = left[self.root[left] != self.root[left + gap]]
            for k in self._linked(apart, apart + gap) if len(apart) else ():
                a, b = self._find(int(apart[k])), self._find(int(apart[k]) + gap)
                self.root[max(a, b)] = min(a, b)
            if len(apart):
                while (self.root != self.root[self.root]).any():
                    self.root = self.root[self.root]
                if (self.root == self.root[0]).all():
                    break
        least = np.full(len(self.codes), np.iinfo(np.int64).max)
        np.minimum.at(least, self.root, self.nodes)
        ends = least[self.root]
        return zip(self.nodes[ends != self.nodes].tolist(), ends[ends != self.nodes].tolist())


def near_links(classes: DataFrame, max_bits: int, most_together: int = 10_000) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``classes`` has one row per distinct ``simhash`` and its ``node``.  Within a
    bucket, linked nodes are joined to the least of them instead of in pairs.
    A bucket of more than about ``most_together`` fingerprints is dealt into
    chunks of that size, and every two chunks meet in a cell of their own, so
    none is compared in one task as a whole; the links are the same.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in _block_masks(max_bits)])
    keyed = (classes.select("simhash", "node", F.posexplode(masks).alias("mask", "bits"))
             .select("mask", F.col("simhash").bitwiseAND(F.col("bits")).alias("key"), "simhash", "node"))
    crowded = freeze(keyed.groupBy("mask", "key").agg(F.ceil(F.count("*") / most_together).cast("int").alias("chunks"))
                     .where("chunks > 1"))
    own = F.pmod(F.xxhash64("simhash"), "chunks").cast("int")
    cells = (keyed.join(crowded, ["mask", "key"], "left").fillna(1, "chunks")
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumn("cell", F.least("own", "other") * F.col("chunks") + F.greatest("own", "other"))
             .select("mask", "key", "cell", "simhash", "node"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            place = rows[["mask", "key", "cell"]].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]).any(axis=1)]))
            yield _bucket_edges(rows[:starts[-1]], starts[:-1], max_bits)
            rest = rows[starts[-1]:]
        if rest is not None:
            yield _bucket_edges(rest, np.array([0]), max_bits)

    return (cells.repartition("mask", "key", "cell").sortWithinPartitions("mask", "key", "cell")
            .mapInPandas(link, "a long, b long"))


def _bucket_edges(rows: pd.DataFrame, starts: np.ndarray, max_bits: int) -> pd.DataFrame:
    codes, nodes = rows["simhash"].to_numpy().view(np.uint64), rows["node"].to_numpy()
    ends = np.append(starts[1:], len(rows))
    found: list[tuple[int, int]] = []
    for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
        found += _Bucket(codes[start:end], nodes[start:end], max_bits).edges()
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; a component's id is the least ``doc_id`` reachable over links.  Null
    and empty texts have the fingerprint zero and are linked like any others.
    Copies share a fingerprint and are linked once, not in pairs.  Repeated
    rows stay repeated.
    """
    coded = freeze(fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "simhash"))
    classes = freeze(coded.groupBy("simhash").agg(F.min("doc_id").alias("node")))
    linked = connected_components(freeze(near_links(classes, max_bits)))
    named = (classes.join(linked, "node", "left")
             .select("simhash", F.coalesce("component", "node").alias("component_id")))
    return coded.join(named, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the least ``doc_id``.

    Repeated rows with that id all stay, and so do rows without an id.
    """
    dropped = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
