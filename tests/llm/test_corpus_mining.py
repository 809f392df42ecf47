"""Collocations, exact copies and hard negatives against brute force."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costwise.llm import exact_copies, hard_negatives, misra_gries, phrases, radix_trie


def _collocations(docs, threshold, top):
    """Collocations by counting every phrase."""
    counts, words = {}, Counter()
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    out = []
    for lang, own in counts.items():
        ranked = []
        for phrase, a in own.items():
            if len(phrase) < 2 or a < threshold:
                continue
            inside = any(100 * b >= 50 * a and phrase in (longer[:2], longer[1:]) for longer, b in own.items()
                         if len(longer) == 3 > len(phrase) and b >= threshold)
            if not inside:
                score, k = min((1000000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        out += [(lang, n, p.decode(), -a, l, r, words[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_collocations_equal_counting_everything(spark, monkeypatch):
    # Small blocks and summaries, so that texts are cut and counters are dropped.
    monkeypatch.setattr(phrases, "_TEXT_PER_SUMMARY", 2_000)
    monkeypatch.setattr(phrases, "_FLUSH", 300)
    monkeypatch.setattr(phrases, "_BLOCK", 128)
    rng = random.Random(4)
    vocabulary = [*"abcdefgh", "É", "ß\x1fx", "long" * 60, "#"] + [f"w{n}" for n in range(400)]
    weights = [9] * 12 + [0.3] * 400
    text = lambda n: "".join(rng.choices(vocabulary, weights)[0] + rng.choices([" ", "\t ", ".", ", ", "\r\n", " X Yz "], [9, 1, 1, 1, 1, 1])[0] for _ in range(n))
    docs = [(rng.choice(["en", "de", None, "und"]), text(rng.randrange(120))) for _ in range(150)]
    docs += [("en", None), ("fr", ""), ("en", "a b c " * 300), ("en", "a b c " * 300), ("fr", " . ,")]
    table = spark.createDataFrame([(lang, t, 1) for lang, t in docs], "lang string, text string, n long")
    found = phrases.mine_collocations(table.repartition(3), threshold=6, top=40)
    got = sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    want = _collocations(docs, 6, 40)
    assert got == want and len(want) > 60 and any(len(w[2].split()) == 3 for w in want)
    assert phrases.mine_collocations(table.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r = 4_000_000_001, 4_000_000_007, 7_000_000_001
    rows = [("en", 0, None, 10**12), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)]
    counts = spark.createDataFrame(rows, "lang string, size int, phrase string, n long")
    assert phrases.rank_collocations(counts, 3, 50, 10).first()["score"] == 1000000 * a * a // (l * r)


@given(st.lists(st.lists(st.integers(0, 30), max_size=40), max_size=12), st.integers(1, 8))
def test_merged_summaries_miss_no_frequent_key(parts, threshold):
    true = Counter(k for part in parts for k in part)
    summary = misra_gries.FrequentKeys(sum(map(len, parts)) // threshold + 1)
    for part in parts:
        keys, counts = np.unique(np.array(part, np.uint32), return_counts=True)
        summary.add(keys, counts)
    assert {k for k, n in true.items() if n >= threshold} <= set(summary.at_least(threshold).tolist())
    assert len(summary.keys) <= summary.capacity and summary.cut < threshold


@settings(deadline=None)
@given(st.lists(st.binary(max_size=6) | st.text("ab", max_size=9).map(str.encode), max_size=40))
def test_a_trie_holds_each_string_once(strings):
    trie = radix_trie.RadixTrie()
    for n, text in enumerate(strings):
        end = trie.end_of(text)
        end.owner = end.owner or radix_trie.Owner(n)
        end.owner.add(n, 1, False)
    spilled = list(trie.spill())
    found = spilled + list(trie.drain())
    assert {t: (o.best, o.rows) for t, o in found} == {t: (strings.index(t), strings.count(t)) for t in strings}
    assert len(found) == len(set(strings)) and trie.size == 0
    assert len({t[:1] for t, _ in spilled}) <= 1


@pytest.mark.parametrize("largest", [False, True])
def test_copies_equal_grouping_by_text(spark, largest):
    rng = random.Random(6)
    texts = [None, "", " ", "Text", "text", "é", "é", "long " * 5000, "long " * 5000 + "x", *(f"t{n}" for n in range(20))]
    rows = [(n, rng.choice(texts[:9] if n % 3 else texts), "kept") for n in range(400)] + [(2**60 + 1, "t1", ""), (None, "t1", ""), (None, "alone", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    stays = {t: (max if largest else min)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(i, stays[t or ""], len(groups[t or ""]), i == stays[t or ""], sha256((t or "").encode()).hexdigest()) for i, t, _ in rows]
    found = exact_copies.exact_copies(docs, largest, trie_bytes=20_000).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    left = exact_copies.drop_exact_copies(docs, largest)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == sorted(i for i in stays.values() if i is not None)
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width,largest", [(1, 1), (128, 300), (3000, 40_000), (7, 100_000_000)])
def test_scores_from_residues_are_exact(width, largest):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-largest, largest + 1, (n, width)) for n in (5, 9))
    a[0], b[0], b[1] = largest, largest, -largest
    system = hard_negatives.ResidueSystem.covering(width, largest)
    assert (system.products(system.residues(a), system.residues(b)) == a @ b.T).all()


def test_scores_that_no_long_holds_are_refused():
    with pytest.raises(ValueError):
        hard_negatives.ResidueSystem.covering(8, 1 << 31)


def _negatives(rows):
    """Hard negatives by scoring every pair."""
    whole = [(i, label, [int(256 * float(x) // 1) for x in v]) for i, v, label in rows]
    out = []
    for anchor, own, vector in whole:
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, label, v in whole if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == own][:5]:
            fits = [(i, -s) for s, i, label in scored if label != own and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(anchor, positive, n, i, -score, s) for n, (i, s) in enumerate(fits[:3], 1)]
    return sorted(out)


def test_negatives_equal_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_PASS_BYTES", 1_000)
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 3)
    monkeypatch.setattr(hard_negatives, "_ROWS", 16)
    rng = np.random.default_rng(2)
    centers = rng.normal(0, 0.3, (4, 6))
    rows = [(n, (centers[n % 4] + rng.normal(0, 0.3, 6)).astype(np.float32).tolist(), int(rng.integers(0, 3))) for n in range(120)]
    rows += [(n + 200, rows[n][1], rows[n][2]) for n in range(40)]  # equal vectors tie
    odd = [(1000, None, 1), (1005, [0.1] * 6, None), (1010, [0.1, None] + [0.2] * 4, 1), (1015, [float("nan")] * 6, 1),
           (1020, [float("inf")] * 6, 1), (1025, [0.5] * 3, 1), (None, [0.1] * 6, 1)]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<float>, label int, score int")
    found = hard_negatives.mine_hard_negatives(table.repartition(4), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
