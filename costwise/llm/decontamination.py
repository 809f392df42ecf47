"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items.  A document's
words stream through it once; at each word it knows the longest run ending
there that some item holds.  Where that run reaches the window length, or
spells a whole shorter item, the words are part of the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costwise.llm.shipping import ship, ship_each
from costwise.session import freeze

#: ASCII letters in lower case, digits and everything beyond ASCII are parts of words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else
                    b + 32 if chr(b).isupper() else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def _word_bytes(text: str | None) -> bytes:
    """UTF-8 of the text, as long as before, with a space for what is in no word."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES)


class WordAutomaton:
    """Suffix automaton over the words of ``(item_id, text)`` pairs."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: By state: items whose windows end there; lengths and ids of items shorter than a window.
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        coded = [(name, [self.words.setdefault(w, len(self.words) + 1) for w in words])
                 for name, text in items if (words := _word_bytes(text).split())]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self._mark_windows()
        for name, codes in coded:
            self._register(name, codes)
        self._mark_short()
        self.shortest = min((min(window, len(codes)) for _, codes in coded), default=window)

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """A copy of ``target`` for the runs that are no longer than ``state``'s and ``code``."""
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        self.link[target] = copy
        return copy

    def _extend(self, last: int, code: int) -> int:
        target = self.next[last].get(code)
        if target is not None:
            whole = self.length[target] == self.length[last] + 1
            return target if whole else self._split(last, code, target)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][code]
            whole = self.length[target] == self.length[state] + 1
            self.link[new] = target if whole else self._split(state, code, target)
        return new

    def _mark_windows(self) -> None:
        """For each state of a window's length or more, the state of its last ``window`` words."""
        self.ending = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            if self.length[state] >= self.window:
                above = self.link[state]
                self.ending[state] = state if self.length[above] < self.window else self.ending[above]

    def _register(self, name: str, codes: list[int]) -> None:
        state = 0
        for at, code in enumerate(codes, 1):
            state = self.next[state][code]
            if at >= self.window:
                self.items.setdefault(self.ending[state], set()).add(name)
        if len(codes) < self.window:
            self.short.setdefault(state, {}).setdefault(len(codes), set()).add(name)

    def _mark_short(self) -> None:
        """For each state, the nearest one on its chain of suffixes that ends a short item."""
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            above = self.link[state]
            self.nearest[state] = state if state in self.short else self.nearest[above] if above >= 0 else -1

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of words inside windows (merged, end exclusive), and the items they come from."""
        code = self.words.get
        codes = np.array([code(w, 0) for w in words], np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], codes != 0, [0]])))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for start, end in edges.reshape(-1, 2).tolist():  # runs of words that items use
            if end - start >= self.shortest:
                self._scan_run(codes[start:end].tolist(), start, spans, found)
        return _merged(spans), found

    def _scan_run(self, codes: list[int], start: int, spans: list, found: set[str]) -> None:
        state = matched = 0
        for end, code in enumerate(codes, start + 1):
            while state and code not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state][code]
            matched += 1
            if matched >= self.window:
                spans.append((end - matched, end))
                found |= self.items[self.ending[state]]
            short = self.nearest[state]
            while short >= 0:
                for size, names in self.short[short].items():
                    if size <= matched:
                        spans.append((end - size, end))
                        found |= names
                short = self.nearest[self.link[short]]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _automata(benchmark: DataFrame, window: int, block_words: int) -> Iterator[WordAutomaton]:
    """Automata that hold the benchmark together, about ``block_words`` words each."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = 1 + words // block_words
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = items.where(part == block).collect()
        yield WordAutomaton([tuple(r) for r in rows], window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_words: int = 100_000) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (ranges of word positions, end exclusive)
    and ``hit_items`` (sorted item ids) for the benchmark text in whole documents.

    A window is ``window`` consecutive words of an item, or a whole shorter
    item.  A null or empty text has no words and no hits, an item without
    words never occurs, items that share a window are all named, and an empty
    benchmark hits nothing.  Columns of the three names are replaced.  A
    benchmark beyond ``block_words`` is matched block by block, one written
    pass over the documents each, so an automaton's size is bounded.
    """
    out = (docs.withColumn("n_words", F.lit(0).cast("long"))
           .withColumn("hit_spans", F.expr("cast(array() as array<struct<start: int, end: int>>)"))
           .withColumn("hit_items", F.expr("cast(array() as array<string>)")))
    for n, automaton in enumerate(_automata(benchmark, window, block_words)):
        out = _match(freeze(out) if n else out, ship(docs.sparkSession, automaton))
    return out


def _match(docs: DataFrame, shared) -> DataFrame:
    """Add what one automaton finds to the columns of hits."""

    @F.pandas_udf("n_words long, spans array<struct<start: int, end: int>>, items array<string>")
    def match(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = _word_bytes(text).split()
            spans, items = shared().scan(words)
            rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    found = docs.withColumn("n_words", match.asNondeterministic()("text"))
    return (found.withColumn("hit_spans", F.array_union("hit_spans", F.col("n_words.spans")))
            .withColumn("hit_items", F.array_sort(F.array_union("hit_items", F.col("n_words.items"))))
            .withColumn("n_words", F.col("n_words.n_words")))


def covered_words() -> Column:
    """Number of word positions inside any of ``hit_spans``."""
    return F.aggregate(
        F.array_sort("hit_spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
            F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: a["n"])


def hits_digest() -> Column:
    """Lowercase SHA-256 of the comma-joined ``hit_items``."""
    return F.sha2(F.array_join("hit_items", ","), 256)


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the given ranges and what stands between them."""
    raw = text.encode("utf-8", "replace")
    words = [m.span() for m in _WORD.finditer(_word_bytes(text))]
    out, at = [], 0
    for first, last in spans:
        out.append(raw[at:words[first][0]])
        at = words[last - 1][1]
    return b"".join([*out, raw[at:]]).decode()


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                         max_coverage: float = 0.8, block_words: int = 100_000) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    Documents of which more than ``max_coverage`` of the words are benchmark
    text are left out; texts without a hit, null ones too, stay as they are.
    Cutting joins what stood around a passage; if that spells a window again,
    it is cut as well.  ``n_chars``, if there is one, follows the new text.
    ``block_words`` bounds an automaton's size and does not change the result.
    """
    names = docs.columns
    automata = ship_each(docs.sparkSession, _automata(benchmark, window, block_words))

    @F.pandas_udf("text string, keep boolean")
    def cut(texts: pd.Series) -> pd.DataFrame:
        return _cut(texts.tolist(), automata, max_coverage)

    rest = (docs.withColumn("text", cut.asNondeterministic()("text")).where("text.keep")
            .withColumn("text", F.col("text.text")))
    if "n_chars" in names:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(names)


def _cut(texts: list[str | None], automata: Callable[[], Iterator[WordAutomaton]], max_coverage: float) -> pd.DataFrame:
    """Texts without what any automaton finds, and whether they stay.

    All automata see the same text before anything is cut from it, so passages
    that overlap or add up are judged and cut as one.
    """
    keep = [True] * len(texts)
    rest, uncut = list(range(len(texts))), True
    while rest:
        hits: dict[int, list[tuple[int, int]]] = {}
        for automaton in automata():
            for at in rest:
                spans, _ = automaton.scan(_word_bytes(texts[at]).split())
                if spans:
                    hits.setdefault(at, []).extend(spans)
        for at, found in hits.items():
            spans = _merged(found)
            if uncut:
                keep[at] = sum(b - a for a, b in spans) <= max_coverage * len(_word_bytes(texts[at]).split())
            if keep[at]:
                texts[at] = _without(texts[at], spans)
        rest, uncut = [at for at in hits if keep[at]], False
    return pd.DataFrame({"text": texts, "keep": keep})
