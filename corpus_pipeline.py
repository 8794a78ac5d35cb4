"""The corpus pipeline: from raw documents to piece ids for training.

Each stage takes the documents that the one before it kept, as written to
storage, and returns those it keeps, their other columns as they are. A null or
empty text is judged like any other; rows that are equal in all columns count as
near-duplicates, and an empty table stays one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.llm import decontamination, pieces, quality, secret_scan, simhash
from tickhouse.llm.corpus_jobs import tokenizer_path
from tickhouse.llm.groups import saved
from tickhouse.sources.tables import read_table


def aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str], list[Column]]:
    """``docs`` under column names that no operator uses, what each column is called now, and the way back.

    An operator's own columns thus never meet one of the documents' columns.
    """
    names = {name: f"own_{name}" for name in docs.columns}
    return docs.withColumnsRenamed(names), names, [F.col(new).alias(old) for old, new in names.items()]


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier takes for bad ones."""
    labels = read_table(spark, tables_dir, "labels").where(~quality.held_out())
    model = quality.train_quality(docs, labels)
    held, names, back = aside(docs)
    held = held.withColumns({column: F.col(names[column]) for column in model.metadata})
    return quality.score_quality(held, model, text=names["text"]).where("score >= 0.5").select(back)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    held, names, back = aside(docs)
    found = decontamination.find_contamination(held, read_table(spark, tables_dir, "benchmark"), text=names["text"])
    return found.where("not contaminated").select(back)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by their kind and correct the character counts."""
    held, names, back = aside(docs)
    text, n_chars = (F.col(names[column]) for column in ("text", "n_chars"))
    clean = secret_scan.redact_secrets(held.withColumn("length_before", F.length(text)), text=names["text"])
    change = F.coalesce(F.length(text) - F.col("length_before"), F.lit(0))
    return clean.withColumn(names["n_chars"], n_chars + change).select(back)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's piece ids; a column of that name gives way to them."""
    held, names, back = aside(docs.drop("piece_ids"))
    return pieces.encode_pieces(held, tokenizer_path("piece_bpe_32k.model"), text=names["text"]).select(*back, "piece_ids")


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each result written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
