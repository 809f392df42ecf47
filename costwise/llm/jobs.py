"""Jobs over the text tables of a data folder, one per question.

Each reads whole tables, applies one operator and returns a row per document
(or conversation) with digests of its result, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwise.llm import (byte_bpe, chat, decontamination, exact_copies, hard_negatives, language, personal_data,
                          phrases, quality, simhash, token_counts, toxicity)
from costwise.llm.samples import in_fold
from costwise.session import read_table


def _tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = language.identify_language(docs.select("doc_id", "text"), language.fit_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return (found.withColumn("n_hit", decontamination.covered_words())
            .select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                    decontamination.hits_digest().alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, by strict patterns and in all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_judge(docs))
    counts = [personal_data.count_kind("base_spans", k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text("base_spans"), 256).alias("base_sha256"),
                        personal_data.spans_text("all_spans").alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    machine = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (toxicity.score_toxicity(docs, machine)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Format text-only conversations and read the training text back."""
    return chat.read_back(chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text")))))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoder = byte_bpe.load_byte_bpe(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.encoding_digests(docs, encoder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    network = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (quality.score_quality(docs, network)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 collocations of two or three words in each language."""
    return phrases.mine_collocations(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each distinct text stays: the latest, the one with the largest ``doc_id``."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"), keep_largest=True)


def label_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding against all rows."""
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)
