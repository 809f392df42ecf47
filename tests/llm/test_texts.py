"""Personal data, chat formatting and the learned classifiers on small built tables."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costwise.llm import chat, language, personal_data, quality, toxicity

# Made up for these tests: no address, card or number belongs to anybody.
PERSONAL = [
    "write to a.b@mail.example.com. or ö@x.org", "host 10.0.0.256 and 192.168.001.7.9", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
    "call +1 (845) 555-3372 now", "+1 (845) 555-3372 4111111111111111", "a@b.c@d.e x@y", "+++ 1-2 ... 3", "", None, "9" * 5000, "👍 +49 30 1234567 x"]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def _passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]


def test_base_spans_equal_the_plain_patterns(texts):
    docs = texts(*PERSONAL)
    found = personal_data.find_personal_data(docs, personal_data.fit_judge(docs))
    rows = found.select("doc_id", personal_data.spans_text("base_spans").alias("base"), personal_data.spans_text("all_spans").alias("all")).collect()
    for r in rows:
        spans = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern) in enumerate(PATTERNS.items())
                       for m in re.finditer(pattern, PERSONAL[r.doc_id] or "") if _passes(kind, m[0]))
        assert r.base == ",".join(s[-1] for s in spans)
        assert set(r.base.split(",")) <= set(r.all.split(","))


def test_a_number_after_a_phone_number_is_found(spark):
    # Invented numbers; the first rows show what personal data looks like.
    rows = [(n, f"call +1 (845) 555-{1000 + n} or pay with 4111111111111111 now") for n in range(60)]
    docs = spark.createDataFrame([*rows, (99, "x +1 (845) 555-3372 4111111111111111 y")], "doc_id long, text string")
    hidden = personal_data.redact_personal_data(docs, personal_data.fit_judge(docs)).where("doc_id = 99").first()
    assert hidden.text == "x [PHONE] [CARD] y"


@pytest.mark.parametrize("unit", ["12 ", "10.0.0.7 ", "+1 (845) 555-3372 or "])
def test_long_runs_of_numbers_take_time_in_proportion(spark, texts, unit):
    # Made-up numbers, repeated so often that work per pair of them would not end.
    text = unit * 4000
    docs = texts(text, "call +1 (845) 555-3372 now")
    judge = personal_data.fit_judge(docs.where("doc_id = 1"))
    row = personal_data.find_personal_data(docs, judge).where("doc_id = 0").select(
        personal_data.spans_text("base_spans").alias("base"), personal_data.redact(F.col("text"), F.col("base_spans")).alias("hidden")).first()
    spans = sorted((m.start(), n, m.end(), kind) for n, (kind, pattern) in enumerate(PATTERNS.items())
                   for m in re.finditer(pattern, text) if _passes(kind, m[0]))
    assert row.base == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    hidden, at = [], 0
    for start, _, end, kind in spans:
        hidden.append(text[at:start] + f"[{kind.upper()}]")
        at = end
    assert row.hidden == "".join(hidden) + text[at:]


@pytest.mark.parametrize("number", ["4111 1111 1111 1111", "190.137.223.204"])
@pytest.mark.parametrize("phone", ["+33 6 12 34 56 78", "+3 3 6 1 2 3 4 5 6 7 8", "+33 - 6 - 12 - 34 - 56 - 78"])
def test_a_phone_number_of_many_groups_is_found_before_another_number(spark, phone, number):
    # Invented numbers; the first rows show what personal data looks like.
    rows = [(n, f"call {phone[:-1]}{n % 10} or use {number} now") for n in range(60)]
    docs = spark.createDataFrame([*rows, (99, f"x {phone} {number} y")], "doc_id long, text string")
    judge = personal_data.fit_judge(docs)
    found = personal_data.find_personal_data(docs, judge).where("doc_id = 99")
    spans = found.select(personal_data.spans_text("all_spans")).first()[0].split(",")
    assert f"phone:2:{2 + len(phone)}" in spans
    assert not re.search("[0-9]", personal_data.redact_personal_data(docs, judge).where("doc_id = 99").first().text)


# Invented texts that contain template strings.
CONTROL = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>", r"<\|end|> <\\s> [\INST]", "[[INST]]<", "<<SYS>>", "<"]


@pytest.mark.parametrize("text", CONTROL)
def test_escaping_is_undone_and_hides_control_strings(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not re.search(r"<\||</?s>|\[/?INST\]", chat.escape(text))


@given(st.text(alphabet="<[\\|/sINT]>SY", max_size=25))
def test_escaping_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text


def test_parts_become_ordered_placeholders():
    part = dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages"))
    parts = [part | {"type": "text", "text": "see "}, part | {"type": "image", "ref": "a.png", "width": 56, "height": 30},
             part | {"type": "audio", "ref": "b.wav", "seconds": 2.0}, part | {"type": "document", "ref": "c.pdf", "pages": 3}]
    turn = chat.format_turn("assistant", parts, "assistant", chat.ExpansionRates())
    assert turn["formatted"][turn["loss_start"]:turn["loss_end"]] == "see <|image 1|><|audio 2|><|document 3|>"
    assert [(a["ref"], a["n_tokens"]) for a in turn["attachments"]] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 1536)]
    odd = chat.format_turn("user", [part | {"type": "video", "ref": "d"}, part | {"type": None}], "assistant", chat.ExpansionRates())
    assert "<|attachment 1|><|attachment 2|>" in odd["formatted"]
    assert [(a["ref"], a["n_tokens"]) for a in odd["attachments"]] == [("d", 0), (None, 0)]


@given(st.lists(st.text(alphabet="<[\\|/sINT]>end", max_size=8), max_size=6))
def test_control_strings_split_over_text_parts_are_escaped(texts):
    parts = [{"type": "text", "text": text} for text in ["<", "|end|>", *texts]]
    turn = chat.format_turn("assistant", parts, "assistant", chat.ExpansionRates())
    content = turn["formatted"][turn["loss_start"]:turn["loss_end"]]
    assert chat.unescape(content) == "<|end|>" + "".join(texts) and not re.search(r"<\||</?s>|\[/?INST\]", content)


def test_conversations_are_read_back(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "bé"), (1, 0, "user", None), (2, 0, None, "x")], "conv_id long, turn long, role string, text string")
    ready = turns.withColumn("parts", chat.text_part(F.col("text")))
    rows = {r.conv_id: r for r in chat.read_back(chat.format_conversations(ready)).collect()}
    assert (rows[1].n_turns, rows[1].loss_chars, rows[2].loss_chars) == (2, 2, 0)
    assert chat.read_back(chat.format_conversations(ready.limit(0))).count() == 0


def test_digests_of_conversations_equal_hashing_their_turns(spark):
    # Invented turns, some of them full of template strings.
    rng = random.Random(2)
    turns = [(conv, n, rng.choice(["user", "assistant", "system"]), rng.choice([None, "", "é 👍\n", *CONTROL]))
             for conv in range(40) for n in range(rng.randrange(1, 9))]
    rows = spark.createDataFrame(rng.sample(turns, len(turns)), "conv_id long, turn long, role string, text string")
    found = chat.read_back(chat.format_conversations(rows.withColumn("parts", chat.text_part(F.col("text"))))).collect()
    assert len(found) == 40
    for r in found:
        own = [(role, text or "") for conv, _, role, text in turns if conv == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert r.loss_sha256 == sha256(learned.encode()).hexdigest()


def test_languages_of_unseen_texts(spark, texts):
    known = [("en", "the house and the garden of the king"), ("de", "das haus und der garten von dem könig")]
    docs = spark.createDataFrame([(n, t, lang) for n, (lang, t) in enumerate(known * 5)] + [(98, None, "en"), (99, "x", None)],
                                 "doc_id long, text string, lang string")
    profiles = language.fit_profiles(docs)
    found = language.identify_language(texts("the queen and the tower", "der turm und die königin", None, "", "12 !"), profiles)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert language.fit_profiles(docs.limit(0)).predict("text") == ("und", 0.0)


def test_classifiers_learn_from_labels_and_take_odd_rows(spark, texts):
    # "rotten" marks the invented toxic rows, repeated signs the poor ones.
    good, bad = "a calm walk along the river in spring", "you rotten ### fool ### ###"
    docs = spark.createDataFrame([(n, bad if n % 3 == 0 else f"{good} {n}") for n in range(90)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    new = texts("you rotten ### thing ### ###", "a calm walk by the river in spring 7", None, "")
    toxic = [r.score for r in toxicity.score_toxicity(new, toxicity.fit_toxicity(docs, labels)).orderBy("doc_id").collect()]
    fine = [r.score for r in quality.score_quality(new, quality.fit_quality(docs, labels)).orderBy("doc_id").collect()]
    assert toxic[0] > 0.5 > toxic[1] and fine[0] < 0.5 < fine[1]
    assert all(0 <= s <= 1 for s in toxic + fine) and toxic[2] == toxic[3] and fine[2] == fine[3]
    none = labels.limit(0)
    assert toxicity.fit_toxicity(docs, none).score("x") < 0.5 and quality.fit_quality(docs, none).score("x") == 0.5


def test_toxicity_that_only_a_pair_of_words_tells_is_learned(spark, texts):
    # Invented rule: two words are toxic together or when both are missing, and neither tells anything alone.
    rng = random.Random(9)
    filler = [f"word{n}" for n in range(40)]
    rows = []
    for n in range(2000):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = rng.sample(filler, 6) + ["alpha"] * first + ["omega"] * second
        rows.append((n, " ".join(words), int(first == second)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 1500"), epochs=30)
    right = [(machine.score(text) >= 0.5) == bool(label) for _, text, label in rows[1500:]]
    assert sum(right) > 0.95 * len(right)


def test_a_rare_kind_of_personal_data_is_learned(spark):
    # Invented numbers; only three of many documents have a card number.
    rows = [(n, f"call +1 (845) 555-{1000 + n % 9000} or see {n} pages") for n in range(30_000)]
    rows += [(50_000 + n, "pay with 4111111111111111 now") for n in range(3)]
    judge = personal_data.fit_judge(spark.createDataFrame(rows, "doc_id long, text string"), rows_per_kind=50)
    assert judge.thresholds[personal_data.KINDS.index("card")] < float("inf")


def test_every_document_teaches_what_personal_data_looks_like(spark):
    # Invented numbers; more documents than any sample would take.
    rows = [(n, f"call +1 (845) 555-{1000 + n} now") for n in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    seen = []
    boost = personal_data.boost
    personal_data.boost = lambda x, n, hits: seen.append((n.sum(), hits.sum())) or boost(x, n, hits)
    try:
        personal_data.fit_judge(docs)
    finally:
        personal_data.boost = boost
    # Groups "+1", "(845)", "555-1000": six runs of neighbouring ones, of which one is the number.
    assert seen == [(24_000, 4_000)]
