"""The stages of the corpus pipeline over small built corpora, and over none."""

import base64
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from costwise.session import freeze

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, simhash string"


def _write(spark, folder, docs, labels, items):
    rows = [(n, text, "en", None, None if text is None else len(text), "kept") for n, text in docs]
    tables = {"documents": (rows, COLUMNS), "labels": (labels, "doc_id long, quality int, toxic int"),
              "benchmark": (items, "item_id long, text string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def pieces():
    """Bytes of each token id."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {int(rank): base64.b64decode(piece) for piece, rank in (line.split() for line in file if line.strip())}


def _prose(rng, size):
    """Invented words without a meaning."""
    return " ".join("".join(rng.choice("bdklmnprst") + rng.choice("aeiou") for _ in range(2)) for _ in range(size))


def test_toxic_documents_go(spark, tmp_path):
    # Invented corpus: "rotten fool" marks toxic rows; a quarter of all rows has no label.
    rng = random.Random(4)
    docs = {n: f"{_prose(rng, 40)} {'rotten fool' if n % 5 == 0 else 'gentle friend'} {_prose(rng, 40)}" for n in range(500)}
    folder = _write(spark, tmp_path, docs.items(), [(n, 1, int(n % 5 == 0)) for n in docs if n % 4], [])
    kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    wrong = {r.doc_id for r in kept.collect()} ^ {n for n in docs if n % 5}
    assert len(wrong) <= 5


def test_later_stages_take_effect_and_clean_documents_stay(spark, tmp_path, pieces):
    # Address and number are invented and belong to nobody.
    rng = random.Random(4)
    docs = {n: _prose(rng, 80) for n in range(60)}
    passage, around, long = _prose(rng, 30), _prose(rng, 70), _prose(rng, 900)
    docs |= {200: docs[7], 201: long, 202: long + " end", 203: f"{around}. {passage.upper()}! End", 204: passage,
             205: f"{_prose(rng, 30)} write to a.b@mail.example.com or call +1 (845) 555-3372 now", 206: None, 207: "", 208: "é 👍"}
    folder = _write(spark, tmp_path, [*docs.items(), (5, docs[5])], [], [(1, passage), (2, None)])
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:]:
        rows = freeze(stage(spark, rows, folder))
    rows = rows.collect()
    texts = {r.doc_id: b"".join(pieces[i] for i in np.frombuffer(r.token_ids or b"", "<u4").tolist()).decode() for r in rows}
    assert {n: texts.get(n) for n in range(60)} == {n: docs[n] for n in range(60)}
    assert sorted(n for n in texts if n >= 60) == [201, 203, 205, 206, 208]
    assert texts[201] == long and texts[206] == "" and texts[208] == "é 👍"
    assert texts[203] == f"{around}. ! End"
    assert texts[205].endswith("write to [EMAIL] or call [PHONE] now")
    assert [r.doc_id for r in rows].count(5) == 2


def test_stages_keep_the_columns_of_an_empty_corpus(spark, tmp_path):
    folder = _write(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() == 0
