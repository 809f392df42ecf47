"""SimHash groups, components, fingerprints and benchmark overlap against brute force."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from costwise.llm import components, decontamination, digests, simhash


def _groups(pairs, nodes):
    """Least reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_simhash_is_the_majority_of_shingle_hashes():
    text = "The cat\tSAT on the mat the cat sat on\x0bthe mat"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text, 4) == want
    assert simhash.simhash("One two", 4) == xxh64_intdigest(b"one two", 42)
    assert simhash.simhash(None, 4) == simhash.simhash(" \n", 4) == 0


@pytest.mark.parametrize("most_together", [10, 10_000])
def test_links_connect_all_fingerprints_within_the_limit(spark, most_together):
    rng = random.Random(3)
    codes = {0}
    for _ in range(60):  # clusters around random centres, dense and chained
        center = rng.getrandbits(64)
        for _ in range(25):
            center ^= sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 5])))
            codes.add(center)
    codes = sorted(codes)
    pairs = [(a, b) for a in range(len(codes)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 4]
    signed = np.array(codes, np.uint64).view(np.int64)
    classes = spark.createDataFrame(pd.DataFrame({"simhash": signed, "node": np.arange(len(codes))}))
    found = components.connected_components(simhash.near_links(classes, 4, most_together)).collect()
    got = dict.fromkeys(range(len(codes))) | {n: n for n in range(len(codes))} | {r.node: r.component for r in found}
    assert len(pairs) > 500 and got == _groups(pairs, range(len(codes)))


def test_components_of_chains_loops_and_nothing(spark):
    chain = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 51: 50}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(texts):
    docs = texts("a b c d e f", None, "A b c d  e f", "", "something else entirely here")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [0, 1, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def _overlap(text, items, window):
    """Hit word positions and items by comparing every window."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hits, names = set(), set()
    for name, item in items:
        own = item.split()
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for k in range(len(words) - size + 1):
                if words[k:k + size] == own[i:i + size]:
                    hits.update(range(k, k + size))
                    names.add(name)
    return len(words), len(hits), sorted(names)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("block_words", [15, 100_000])
def test_overlap_equals_comparing_every_window(spark, seed, block_words):
    rng = random.Random(seed)
    words = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(str(n), words(rng.choice([0, 3, 4, 6, 9, 14]))) for n in range(6)]
    docs = [(n, words(rng.randrange(60)).upper() + ".") for n in range(12)]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"), window=5, block_words=block_words)
    for r in found.withColumn("n", decontamination.covered_words()).collect():
        assert (r.n_words, r.n, r.hit_items) == _overlap(dict(docs)[r.doc_id], items, 5)


def test_passages_are_cut_and_clean_texts_stay(spark, texts):
    items = spark.createDataFrame([(1, "one two three four five six"), (2, None)], "item_id long, text string")
    docs = texts("Clean, text.", None, "", "ä before One, two three four FIVE six. After", "one two three four five six")
    rest = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, items, window=5, max_coverage=0.9).collect()}
    assert rest == {0: "Clean, text.", 1: None, 2: "", 3: "ä before . After"}
    assert decontamination.find_contamination(docs, items.limit(0)).where(F.size("hit_spans") > 0).count() == 0


def test_removal_does_not_depend_on_the_size_of_blocks(spark, texts):
    rng = random.Random(8)
    items = [(n, " ".join(rng.choice("abc") for _ in range(rng.choice([5, 7, 9])))) for n in range(8)]
    items += [(20, "k l m n o p q r"), (21, "o p q r s t"), (22, "u v w x y z"), (23, "1 2 3 4 5 6")]
    docs = texts(*[" ".join(rng.choice("abcd") for _ in range(40)) for _ in range(60)], "- k l m n o p q r s t -",
                 "- u v w x y z 1 2 3 4 5 6 -", "u v 1 2 3 k l m n o p q r 4 5 6 w x y z - - - - - - - - - - - -", None)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, blocks = ({r.doc_id: r.text for r in decontamination.remove_contamination(
        docs, benchmark, window=5, max_coverage=0.8, block_words=size).collect()} for size in (100_000, 8))
    assert blocks == whole and 10 < len(whole) < 63
    assert 61 not in whole and whole[62].split() == ["-"] * 12


def test_digests_compare_alike_texts_as_near(texts):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh ") for _ in range(2000))
    docs = texts(text, text, text[:1500] + text[:500], "".join(rng.choice("stuvwxyz ") for _ in range(2000)), None, "")
    codes = [r[0] for r in docs.orderBy("doc_id").select(digests.fingerprint("text")).collect()]
    near = lambda a, b: digests.digest_likeness(pd.Series([codes[a]]), pd.Series([codes[b]]))[0]
    assert codes[0] == codes[1] and codes[4] == codes[5] and near(0, 1) == 1
    assert near(0, 1) > near(0, 2) > near(0, 3) and 0 <= near(0, 4) < 0.5
