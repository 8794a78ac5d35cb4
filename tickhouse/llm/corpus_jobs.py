"""The corpus jobs over a folder of tables: each reads whole tables and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.llm import (
    decontamination, language_model, near_vectors, passages, pieces, quality, repeats, repetition, search, secret_scan, simhash, token_files,
)
from tickhouse.llm.groups import saved
from tickhouse.plans.workspace import new_folder
from tickhouse.sources.tables import read_table

OWN = ["doc_id"]


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_as_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids and decoded text, as digests."""
    docs = read_table(spark, tables_dir, "documents")
    return pieces.piece_digests(pieces.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), keep=OWN))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contamination_digests(decontamination.find_contamination(docs, benchmark, keep=OWN))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets by kind and place."""
    return secret_scan.secret_digests(secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"), keep=OWN))


def tokens_on_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of the corpus, and each document's place in them as read back."""
    path = new_folder(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2, path=path)
    return token_files.read_token_files(spark, path)


def find_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and its group."""
    return near_vectors.link_vectors(read_table(spark, tables_dir, "embeddings"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; two thirds of the ids may serve for training."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality.train_quality(docs, labels.where(~quality.held_out()))
    return quality.score_quality(docs, model, keep=OWN).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    prints = saved(simhash.add_fingerprints(read_table(spark, tables_dir, "documents"), keep=OWN), "document-fingerprints")
    return simhash.group_documents(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def cut_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings."""
    return repeats.repeat_digests(repeats.remove_repeated_strings(read_table(spark, tables_dir, "documents")))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return passages.passage_digests(passages.remove_repeated_passages(read_table(spark, tables_dir, "documents")))


def score_by_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's log10 probability, learnt from nine tenths of the ids."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", quality.held_out(10, 0))
    return language_model.score_texts(docs)


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return search.rank_documents(docs, benchmark)


def judge_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it may stay."""
    return repetition.judge_repetition(read_table(spark, tables_dir, "documents"), keep=OWN).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "repeated_run_share", "top_run_share", "repeated_line_share",
    )
