"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir), works on everything the stage before
it kept, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import contamination, near_duplicates, pieces, secret_spans, toxicity
from cartwise.llm.common import read, staged
from cartwise.llm.jobs import default_piece_model


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, does not reject."""
    model = toxicity.fit_toxicity(toxicity.toxicity_labels(docs, read(spark, data_dir, "labels")))
    score = max(docs.columns, key=len) + "_toxicity"  # a name that no column of the documents has
    return toxicity.score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Rows that share an id stand or fall together; of equal ones, one stays.
    """
    copies = near_duplicates.near_duplicate_components(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item.

    Shorter items have no such window and reject nothing: their few words also stand in clean documents.
    """
    items = read(spark, data_dir, "benchmark").where(F.size(contamination.word_hashes("text")) >= 10)
    found = contamination.benchmark_overlap(docs, items, window=10)
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    clean = secret_spans.redact_secrets(docs, secret_spans.fit_field(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every remaining document."""
    return pieces.encode_texts(docs.select("doc_id", "text"), pieces.load_pieces(default_piece_model())).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", hide_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
