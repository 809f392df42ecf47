"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks give the base spans.  Beside them, generous
generators propose overlapping spans, such as all neighbouring groups of a run
of numbers that have no more digits than a card number.  Boosted trees judge a proposal by its format and context;
they learn from the base spans what personal data looks like, and so also find
it where a strict pattern swallows too much, as in a phone number followed by a
card number.  All steps over texts are built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costwise.llm.boosting import BoostedTrees, boost
from costwise.llm.samples import rows_of_each_kind

KINDS = ("email", "ip", "card", "phone")
_EMAIL, _IP, _CARD, _PHONE = range(4)

# Possessive quantifiers and the conditions on where a match may start only
# save time on long runs of one kind of character; they exclude no match.
_EMAIL_PATTERN = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOOSE_EMAIL = r"(?:(?<![\p{L}\p{N}._%+-])|\G)[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
#: Digits with signs and spaces between them; every number below lies in one such run.
_NUMBER_RUN = r"\+?+[0-9](?:[ ().+-]*+[0-9]){3,}+"
_IP_PATTERN = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

_FEATURES = ("kind", "digits", "groups", "dots", "luhn", "octets", "plus", "before", "after")
#: Part of a run of numbers between spaces, with a digit in it.
_GROUP = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
#: No kind of number that may have spaces has more digits, nor so more groups.
_MOST_DIGITS = 19


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, though lambdas inside refer to it for each of their items."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """What whole numbers come to before each item of an array, from 0.

    An array that grows is copied at each step, so runs of 64 items are added up
    first, then their totals.
    """
    def ahead(some: Column) -> Column:
        return F.aggregate(some, F.array(F.lit(0)), lambda out, v: F.concat(out, F.array(merge(F.element_at(out, -1), v))))

    def joined(runs: Column) -> Column:
        before = F.slice(ahead(F.transform(runs, lambda r: F.element_at(r, -1))), 1, F.size(runs))
        return F.flatten(F.zip_with(runs, before, lambda r, b: F.transform(F.slice(r, 1, F.size(r) - 1), lambda v: merge(b, v))))

    return _bound(values, lambda v: _bound(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / 64).cast("int")), lambda n: ahead(F.slice(v, n * 64 + 1, F.lit(64)))), joined))


def _located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with their start and the characters around them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    around = _bound(F.split(text, pattern, -1), lambda gaps: F.zip_with(
        gaps, F.slice(gaps, 2, F.greatest(F.size(gaps), F.lit(1))), lambda g, h: F.struct(
            F.length(g).alias("skip"), F.substring(g, -1, 1).alias("before"), F.substring(h, 1, 1).alias("after"))))
    matches = F.filter(F.zip_with(found, around, lambda m, g: F.struct(m.alias("value"), g.alias("gap"))),
                       lambda m: m["value"].isNotNull())
    return _bound(matches, lambda ms: F.zip_with(
        ms, _running(F.transform(ms, lambda m: m["gap"]["skip"] + F.length(m["value"])), lambda a, b: a + b),
        lambda m, at: F.struct((at + m["gap"]["skip"]).alias("start"), m["value"].alias("value"),
                               m["gap"]["before"].alias("before"), m["gap"]["after"].alias("after"))))


def _candidate(kind: Column | int, start: Column, value: Column, before: Column, after: Column, base: bool) -> Column:
    kind = F.lit(kind) if isinstance(kind, int) else kind
    return F.struct(kind.alias("kind"), start.alias("start"), value.alias("value"), before.alias("before"),
                    after.alias("after"), F.lit(base).alias("strict"))


def _side(char: Column) -> Column:
    """0 for white space or the text's end, 1 for a letter or digit, 2 for another sign."""
    return F.when(char.rlike(r"^[\p{L}\p{N}]"), 1).when(char.rlike(r"^\S"), 2).otherwise(0)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def weighed(digit: Column, at: Column) -> Column:
        doubled = digit.cast("int") * (1 + at % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _octets(value: Column) -> Column:
    """Whether there are four dotted numbers of at most 255."""
    parts = F.split(value, r"\.")
    return (F.size(parts) == 4) & F.forall(parts, lambda p: p.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _numbers(run: Column) -> Column:
    """Strict matches in a run of numbers, and neighbouring groups of it that one number may consist of as proposals."""
    def shifted(pattern: str, kind: int) -> Column:
        return F.transform(_located(run["value"], pattern), lambda m: _candidate(
            kind, run["start"] + m["start"], m["value"], m["before"], m["after"], True))

    joined = _bound(_located(run["value"], _GROUP), lambda groups: F.flatten(F.transform(groups, lambda g, i: F.transform(
        F.slice(groups, i + 1, _MOST_DIGITS), lambda last: F.struct(
            g["start"].alias("start"),
            F.substr(run["value"], g["start"] + 1, last["start"] + F.length(last["value"]) - g["start"]).alias("value"))))))
    joined = F.filter(joined, lambda p: ~p["value"].contains(" ") | p["value"].rlike(
        rf"^(?:[^0-9]*+[0-9]){{1,{_MOST_DIGITS}}}+[^0-9]*+$"))
    kind = F.when
    proposals = F.transform(joined, lambda p: _candidate(
        kind(p["value"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), _IP).when(p["value"].startswith("+"), _PHONE).otherwise(_CARD),
        run["start"] + p["start"], p["value"], run["before"], run["after"], False))
    return F.concat(shifted(_IP_PATTERN, _IP), shifted(_CARD_PATTERN, _CARD), shifted(_PHONE_PATTERN, _PHONE), proposals)


def _candidates(text: Column) -> Column:
    """All strict matches and proposals of a text, not yet checked."""
    def emails(pattern: str, strict: bool) -> Column:
        return F.transform(_located(text, pattern), lambda m: _candidate(
            _EMAIL, m["start"], m["value"], m["before"], m["after"], strict))

    numbers = F.flatten(F.transform(_located(text, _NUMBER_RUN), _numbers))
    return F.concat(emails(_EMAIL_PATTERN, True), emails(_LOOSE_EMAIL, False), numbers)


def _described(candidates: Column) -> Column:
    """Candidates with their features; ``base`` marks strict matches that pass their kind's check."""
    with_digits = F.transform(candidates, lambda c: F.struct(c.alias("c"), F.regexp_replace(c["value"], "[^0-9]", "").alias("digits")))

    def describe(x: Column) -> Column:
        c, digits = x["c"], F.length(x["digits"])
        groups = F.when(c["kind"] == _EMAIL, F.size(F.split(c["value"], r"[.@]"))).otherwise(F.size(F.split(c["value"], "[^0-9]+")))
        return F.struct(
            c["start"].alias("start"), (c["start"] + F.length(c["value"])).alias("end"), c["strict"].alias("strict"),
            c["kind"].alias("kind"), F.least(digits, F.lit(20)).alias("digits"), F.least(groups, F.lit(8)).alias("groups"),
            F.least(F.size(F.split(c["value"], r"\.")) - 1, F.lit(4)).alias("dots"),
            F.when((c["kind"] == _CARD) & digits.between(14, 19), _luhn(x["digits"]).cast("int")).otherwise(0).alias("luhn"),
            F.when(c["kind"] == _IP, _octets(c["value"]).cast("int")).otherwise(0).alias("octets"),
            c["value"].startswith("+").cast("int").alias("plus"),
            _side(c["before"]).alias("before"), _side(c["after"]).alias("after"))

    def checked(x: Column) -> Column:
        passes = (F.when(x["kind"] == _IP, x["octets"] == 1).when(x["kind"] == _CARD, x["luhn"] == 1)
                  .when(x["kind"] == _PHONE, x["digits"].between(10, 15)).otherwise(True))
        return F.struct((x["strict"] & passes).alias("base"), x.alias("x"))

    return F.transform(F.transform(with_digits, describe), checked)


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees and, for each kind, the log-odds from which a proposal is taken."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def accepts(self, x: Column) -> Column:
        limit = F.element_at(F.array(*map(F.lit, self.thresholds)), x["kind"] + 1)
        return self.trees.log_odds([x[f] for f in _FEATURES]) >= limit


def _proposals(text: Column) -> Column:
    """Features of every proposal in a text, and whether a base span of its kind lies exactly there (``hit``)."""
    def placed(f: Column) -> Column:
        x = f["x"]
        return F.struct(*[x[c].alias(c) for c in ("kind", "start", "end")], (~f["base"]).alias("proposed"), x.alias("x"))

    # In this order a base span comes right before the proposal at its place.
    ordered = F.sort_array(F.transform(F.filter(_described(_candidates(text)), lambda f: f["base"] | ~f["x"]["strict"]), placed))

    def judged(f: Column, last: Column) -> Column:
        hit = f["proposed"] & ~last["proposed"]
        for c in ("kind", "start", "end"):
            hit = hit & (f[c] == last[c])
        return F.struct(f["proposed"].alias("proposed"), *[f["x"][c].alias(c) for c in _FEATURES], hit.alias("hit"))

    with_last = _bound(ordered, lambda fs: F.zip_with(
        fs, F.concat(F.slice(fs, 1, 1), F.slice(fs, F.lit(1), F.greatest(F.size(fs) - 1, F.lit(0)))), judged))
    return F.filter(with_last, lambda f: f["proposed"])


def fit_judge(docs: DataFrame, rows_per_kind: int | None = None, precision: float = 0.9) -> SpanJudge:
    """Learn which proposals coincide with base spans, from all documents.

    A caller who wants a quicker, rougher judge can have it learn from about
    ``rows_per_kind`` documents that match each strict pattern and as many with
    any digit or ``@``.
    Equal feature rows are counted in Spark, and the trees are grown from the
    counts.  A kind's threshold is the lowest score down to which at least
    ``precision`` of the proposals with each score are base spans; without such
    a score the kind takes no proposals.
    """
    docs = docs.where(F.col("text").rlike("[0-9@]"))
    if rows_per_kind is not None:
        patterns = (_EMAIL_PATTERN, _IP_PATTERN, _CARD_PATTERN.replace("++", "{13,18}+"), _PHONE_PATTERN, "[0-9@]")
        docs = rows_of_each_kind(docs.select("doc_id", "text"), rows_per_kind, [F.col("text").rlike(pattern) for pattern in patterns])
    rows = (docs.select(F.explode(_proposals(F.col("text"))).alias("f")).select("f.*")
            .groupBy(*_FEATURES).agg(F.count("*").alias("n"), F.count_if("hit").alias("hits"))
            .orderBy(*_FEATURES).collect())
    x = np.array([[r[f] for f in _FEATURES] for r in rows], float).reshape(-1, len(_FEATURES))
    n, hits = np.array([r["n"] for r in rows], float), np.array([r["hits"] for r in rows], float)
    trees = boost(x, n, hits)
    scores, thresholds = trees.predict(x), []
    for kind in range(len(KINDS)):
        lowest = float("inf")
        for score in np.unique(scores[x[:, 0] == kind])[::-1]:
            alike = (x[:, 0] == kind) & (scores == score)
            if hits[alike].sum() < precision * n[alike].sum():
                break
            lowest = float(score) - 1e-9
        thresholds.append(lowest)
    return SpanJudge(trees, tuple(thresholds))


def find_personal_data(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """Add ``base_spans`` and ``all_spans`` of the whole ``text``.

    A span is ``start``, ``kind`` (position in ``KINDS``) and ``end`` in code
    points, end exclusive; the arrays are in that order and without repeats.
    All base spans are also in ``all_spans``.  Null and empty texts have none.
    Columns of the two names are replaced; other columns and rows stay.
    """
    def span(f: Column) -> Column:
        return F.struct(f["x"]["start"].alias("start"), f["x"]["kind"].alias("kind"), f["x"]["end"].alias("end"))

    def spans(keep) -> Column:
        return F.array_sort(F.array_distinct(F.transform(F.filter("__found", keep), span)))

    found = F.when(F.col("text").rlike("[0-9@]"), _described(_candidates(F.col("text"))))
    return (docs.withColumn("__found", F.coalesce(found, F.slice(_described(_candidates(F.lit(""))), 1, 1)))
            .withColumn("base_spans", spans(lambda f: f["base"]))
            .withColumn("all_spans", spans(lambda f: f["base"] | (~f["x"]["strict"] & judge.accepts(f["x"]))))
            .drop("__found"))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def between(span: Column, at: Column) -> Column:
        kept = F.concat(F.substr(text, at + 1, span["start"] - at), F.element_at(names, span["kind"] + 1))
        return F.when(span["start"] >= at, kept).otherwise("")

    ends = F.transform(spans, lambda s: s["end"])
    done = F.concat(F.array_join(F.zip_with(spans, _running(ends, F.greatest), between), ""),
                    F.substr(text, F.array_max(ends) + 1))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def redact_personal_data(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """``docs`` with personal data in ``text`` redacted; ``n_chars``, if there is one, follows."""
    out = find_personal_data(docs, judge).withColumn("text", redact(F.col("text"), F.col("all_spans")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
