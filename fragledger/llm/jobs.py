"""Whole-table jobs: each reads its tables from a folder and applies one operator to them."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.llm import (archive, audit, chat, decontaminate, language, licenses, manifest, neardup,
                            quality, repetition, scoring, tokens)
from fragledger.sources.tables import read_table

# Texts of fewer words, or with more than half of them under repeated 3-word windows, fail.
FEWEST_WORDS = 50
# Documents that score less are predicted to be of bad quality.
LEAST_QUALITY = 0.3


def byte_bpe_file() -> str:
    """The rank file of the 50k byte-level vocabulary, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document, and whether the document is kept."""
    found = repetition.repetition(read_table(spark, folder, "documents"))
    failed = ((F.col("n_words") < FEWEST_WORDS)
              | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"),
        "dup_line_share", "dup_ngram_share")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and of how many items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"),
                                        read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def byte_bpe_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids, and of the bytes they decode to, per document."""
    vocabulary = vocabulary or byte_bpe_file()
    encoded = tokens.encode(read_table(spark, folder, "documents"), vocabulary)
    return tokens.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests what is read back from the formatted text."""
    read = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat.read_trained(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, then looks all their URLs up and describes the records found."""
    pages = read_table(spark, folder, "pages")
    found = archive.lookup(archive.write_archive(pages), pages)
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and signatures found in every document."""
    return licenses.license_scan(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document is in."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def held_out() -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def quality_model(documents: DataFrame, labels: DataFrame) -> tuple:
    """A model of ``labels.quality`` from all labelled documents that are not held out."""
    return quality.train(documents.where(~held_out()), labels.where(~held_out()), label="quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, by a model learned from labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = quality_model(documents, read_table(spark, folder, "labels"))
    return quality.quality_scores(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model learned from those not held out."""
    documents = read_table(spark, folder, "documents")
    field = language.train(documents.where(~held_out()))
    return language.identify(documents, field).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source in every order, and their fair shares."""
    return audit.filter_audit(audit.document_failures(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """Proves every document against the manifest of all, after the texts of a fifth of them were
    lower-cased as a drill; those whose text changed by it are not verified."""
    documents = read_table(spark, folder, "documents")
    leaf = lambda text: manifest.leaf_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    drill = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = documents.select("doc_id", "source", leaf(F.col("text")).alias("leaf"),
                            F.when(drill, leaf(lowered)).alias("tampered"))
    proven = manifest.manifest(rows).withColumn(
        "folded_root", manifest.folded(F.coalesce("tampered", "leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def language_model_scores(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How probable every document's text is by a model that learned from four fifths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    documents = documents.withColumn("held_out", F.coalesce(held, F.lit(False)))
    return scoring.text_scores(documents, documents.where("NOT held_out"), vocabulary or byte_bpe_file())
