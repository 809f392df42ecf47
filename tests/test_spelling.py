"""The misspelling join against comparing every pair."""

import random

import pytest

from costwise.jobs import reviews
from costwise.operators.spelling import closest_spelling


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def _misspelt(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "👍"]) + text[at + rng.randrange(2):]
    return text


@pytest.mark.parametrize("most_sharing", [2, 100])
@pytest.mark.parametrize("max_edits", [1, 2])
def test_closest_spelling_equals_comparing_all_pairs(spark, most_sharing, max_edits):
    rng = random.Random(most_sharing + max_edits)
    known = ["".join(rng.choice("abé") for _ in range(rng.randrange(13))) for _ in range(80)]
    known += ["shared-prefix-" + "".join(rng.choice("0123") for _ in range(6)) for _ in range(60)]
    texts = [_misspelt(rng, rng.choice(known), rng.randrange(5)) for _ in range(300)]
    names = [(text, f"{n % 7}{text}") for n, text in enumerate(known)]
    want = {}
    for text in set(texts):
        near = min((_distance(text, k), name) for k, name in names)
        if near[0] <= max_edits:
            want[text] = near
    found = closest_spelling(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"),
                             spark.createDataFrame([*names, (None, "x")], "text string, name string"), max_edits, most_sharing).collect()
    assert len(found) == len(want) > 100 and {r.text: (r.distance, r.name) for r in found} == want


def test_nothing_known_or_nothing_to_compare(spark):
    some, none = spark.createDataFrame([("abcdefgh", "n")], "text string, name string"), "text string, name string"
    assert closest_spelling(some, spark.createDataFrame([], none)).count() == 0
    assert closest_spelling(spark.createDataFrame([], none), some).count() == 0


def test_misspelt_ids_are_matched_and_stored_ones_are_not(spark, tmp_path):
    # Invented ids: other case and spaces, two edits, three edits, stored as is, too short, missing.
    delivered = [" C-0123456789ab ", "c-0123456789", "c-012345678", "c-0123456789ab", "c-0123", None]
    ids = {"stored_usage": ["c-0123456789ab", "c-0123456789aX", "c-012"], "usage_events": delivered,
           "usage_deliveries": delivered[:1], "usage_csv": delivered[:2]}
    for name, values in ids.items():
        spark.createDataFrame([(v,) for v in values], "convo_id string").write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.convo_id: r[1:] for r in reviews.misspelt_convo_ids(spark, str(tmp_path)).collect()}
    assert found == {delivered[0]: ("c-0123456789ab", 0, 3), delivered[1]: ("c-0123456789aX", 2, 2)}
