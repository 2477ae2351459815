"""Corpus jobs: each reads the stored tables of a data folder and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (contamination, hard_negatives as negatives, language, metric_tree, near_duplicates, pieces,
                          prefix_trie, quality, secret_spans, toxicity, url_rules, warc_bundles)
from cartwise.llm.common import doc_bucket, read
from cartwise.session import new_work_dir


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth whose labels were not used.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    training = toxicity.toxicity_labels(docs, read(spark, data_dir, "labels"), doc_bucket("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(training))
    return scored.select("doc_id", (doc_bucket("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 90 % alike."""
    docs = read(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_components(docs, 3, near_duplicates.Similarity(90, 100))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in ten-word windows of benchmark items."""
    found = contamination.benchmark_overlap(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


#: (verdict, host, start of the path)
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the URL rules and its aliases."""
    return url_rules.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every crawled page in WARC bundles and list what the archives hold."""
    index = warc_bundles.write_bundles(read(spark, data_dir, "pages"), out_dir or new_work_dir(spark, "warc"))
    return warc_bundles.read_bundles(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = doc_bucket("doc_id", 4) == 2
    profiles = language.fit_profiles(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_spans.secret_spans(docs, secret_spans.fit_field(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "tagged")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def default_piece_model() -> str:
    """The merge model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    table = pieces.load_pieces(model_path or default_piece_model())
    return pieces.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), table).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding, in steps of 1/256."""
    stored = read(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double"))
                              .otherwise(F.floor(x.cast("double") * 256).cast("double"))).alias("vector"))
    return metric_tree.top_inner_products(stored, stored.where("vec_id % 50 = 0"), k=5)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives for every hundredth embedding, scored in steps of 1/256.

    The label of every seventh embedding is moved on by one, which stands for label noise.
    """
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    stored = read(spark, data_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.when(finite(x), F.floor(x.cast("double") * 256))).alias("vector"))
    return negatives.mine_hard_negatives(stored, F.col("vec_id") % 100 == 0)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefixes that conversations share when each continues the one that opens its block of twenty ids.

    The first zero to three turns come from that opening conversation, the rest are its own.
    """
    turns = read(spark, data_dir, "conversations")
    conv_id = F.col("conv_id")
    forks = turns.select("conv_id", (conv_id - conv_id % 20).alias("base_id"), doc_bucket("conv_id", 4).alias("head")).distinct()
    return prefix_trie.prefix_trie(turns, forks)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    held_out = doc_bucket("doc_id", 5) == 0
    model = quality.co_train(docs.where(~held_out), read(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))
