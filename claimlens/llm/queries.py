"""The text-preparation operators over the tables of a data folder, one digest row per input row."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (byte_bpe, decontamination, exact_dedup, html_text, language_model, licenses, pii, quality,
                           simhash, spelling, token_alignment, toxicity)
from claimlens.llm.tables import labelled_texts, stored


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    groups = exact_dedup.duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(docs, _table(spark, sf_dir, "benchmark"), window=10, name="found")
    return found.select(
        "doc_id", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints on four-word shingles, and the groups that links of at most four bits form."""
    groups = simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"), shingle=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         "component_id")


def encoded_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the byte-level BPE tokens of ``docs`` and of the texts they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_documents(docs, ranks, decode=True).select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and the text they decode to, as digests."""
    return encoded_digests(_table(spark, sf_dir, "documents"))


def _fold(id_col: str, folds: int):
    """The part of the table a document belongs to, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from labelled documents, without the fifth that is held out."""
    labels = _table(spark, sf_dir, "labels").filter(_fold("doc_id", 5) != 0)
    return toxicity.learn(stored(labelled_texts(docs, labels, "toxic", rows=20_000), "labelled-texts"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out for measuring."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity_model(spark, docs, sf_dir)
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"),
                         toxicity.toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good the text of each document is; a third of the labels is held out for measuring."""
    docs = _table(spark, sf_dir, "documents")
    labels = _table(spark, sf_dir, "labels").filter(_fold("doc_id", 3) != 1)
    model = quality.learn(labelled_texts(docs, labels, "quality", rows=6_000))
    scored = docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"),
                         quality.quality(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card numbers and phone numbers."""
    docs = _table(spark, sf_dir, "documents")
    found = docs.select("doc_id", pii.personal_data(docs["text"], pii.learn(docs)).alias("spans"))
    known = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, pii.KINDS), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licence notices each document holds, and where its fixed phrases stand."""
    return licenses.license_scan(_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_text(_table(spark, sf_dir, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def tokenizer_links(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which tokens of a byte-level BPE cover the bytes of which tokens of a SentencePiece model, per document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                                              f"{folder}/piece_bpe_32k.model")
    return aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          "groups_sha256")


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document's text is under a model of the corpus; a seventh of the documents is held out."""
    scored = language_model.score_documents(_table(spark, sf_dir, "documents"), _fold("doc_id", 7) != 2)
    return scored.select(F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def with_dropped_letters(doc_id: int | None, word: str) -> str:
    """One word in 97, chosen by document, loses a letter: misspellings at a known rate, to measure grouping with."""
    key = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    at = key % len(word)
    return word if key % 97 else word[:at] + word[at + 1:]


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of all documents, with the more frequent spelling that each is a variant of."""
    words = spelling.word_counts(_table(spark, sf_dir, "documents"), change=with_dropped_letters)
    return spelling.spelling_groups(words)
