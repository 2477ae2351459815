"""Benchmark passages in training documents, found by winnowed fingerprints.

A window is ten consecutive words of a benchmark item. Its fingerprint is the
smallest hash among its five-word grams, so neighbouring windows mostly share
one, and equal windows always do. Documents and items are joined on the
fingerprints; around each hit the full windows are compared. Any shared span of
at least one window is therefore found. All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import staged

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once inside an expression; the optimizer never repeats it per element."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: str) -> Column:
    words = F.regexp_extract_all(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _starts(size: Column, width: int) -> Column:
    """Start positions of all spans of ``width`` in an array of ``size``."""
    return F.when(size >= width, F.sequence(F.lit(0), size - width)).otherwise(F.array().cast("array<int>"))


def _window_hash(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(F.slice(words, start + 1, F.lit(width)))


def fingerprints(words: Column, width: int, window: int) -> Column:
    """The fingerprint of each span of ``width`` words, by start position.

    Full windows take the smallest of their grams; shorter ones, which only
    short items have, are their own fingerprint.
    """
    if width < window or window < GRAM:
        return F.transform(_starts(F.size(words), width), lambda i: _window_hash(words, i, width))
    grams = F.transform(_starts(F.size(words), GRAM),
                        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(GRAM)]))
    span = window - GRAM + 1
    return let(grams, lambda g: F.transform(_starts(F.size(g), span), lambda i: F.least(*[F.get(g, i + j) for j in range(span)])
                                            if span > 1 else F.get(g, i)))


def _windows(words: Column, width: int, window: int, wanted: Column | None = None) -> Column:
    """Spans of ``width`` words as (start, width, fingerprint, hash); only with a wanted fingerprint, if given."""
    def spans(prints: Column) -> Column:
        at = F.transform(prints, lambda p, i: F.struct(i.alias("start"), p.alias("print")))
        if wanted is not None:
            at = F.filter(at, lambda s: F.array_contains(wanted, s["print"]))
        return F.transform(at, lambda s: F.struct(s["start"].alias("start"), F.lit(width).alias("width"), s["print"].alias("print"),
                                                  _window_hash(words, s["start"], width).alias("hash")))
    return let(fingerprints(words, width, window), spans)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id",
                      text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Count the words of each document that stand in a benchmark window.

    Returns one row per input row: doc_id, n_words, n_hit, item_ids (sorted as
    strings). An item of fewer than ``window`` words is one window; texts that
    are null or hold no word match nothing. Repeated rows give equal rows.
    """
    items = staged(benchmark.select(F.col(item_id).cast("string").alias("item"), word_hashes(text).alias("words"))
                   .where(F.size("words") > 0), "benchmark-words")
    short = [r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect()]
    widths = [window, *sorted(short)]  # at most ``window`` different widths
    known = staged(items.select("item", F.explode(F.flatten(F.array(*[
        F.when(F.lit(width == window) | (F.size("words") == width), _windows(F.col("words"), width, window))
        .otherwise(F.array().cast("array<struct<start:int,width:int,print:bigint,hash:bigint>>")) for width in widths]))).alias("w"))
        .select("item", "w.width", "w.print", "w.hash").distinct(), "benchmark-windows")

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.xxhash64(F.col(doc_id), F.col(text)).alias("row"))
    prints = let(word_hashes("text"), lambda w: F.array_distinct(F.flatten(F.array(*[fingerprints(w, n, window) for n in widths]))))
    met = staged(named.select("row", F.explode(prints).alias("print")).join(known.select("print").distinct(), "print")
                 .groupBy("row").agg(F.collect_set("print").alias("prints")), "benchmark-hits")
    near = let(word_hashes("text"), lambda w: F.flatten(F.array(*[_windows(w, n, window, F.col("prints")) for n in widths])))
    hits = (named.join(met, "row").select("row", F.explode(near).alias("w"))
            .select("row", "w.start", "w.width", "w.hash").join(known.select("item", "width", "hash"), ["width", "hash"])
            .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "width"))).alias("spans"),
                                F.sort_array(F.collect_set("item")).alias("item_ids")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(F.greatest(s["end"], x["start"] + x["width"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), x["start"] + x["width"] - F.greatest(s["end"], x["start"]))).alias("n")),
        lambda s: s["n"])
    return (named.select("doc_id", "row", F.size(word_hashes("text")).cast("long").alias("n_words"))
            .join(hits.select("row", covered.alias("n_hit"), "item_ids"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
