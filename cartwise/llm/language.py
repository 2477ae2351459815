"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranking of its most frequent one- to three-letter
grams. A document is ranked alike and gets the language whose profile puts its
grams at the nearest ranks (the out-of-place distance).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.common import append_columns
from cartwise.session import ship_package

UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Grams (packed code points; zero marks a word's edge) of a text's letters, and their counts."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if len(codes) < 3:
        return codes[:0], codes[:0]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != 0]
    return np.unique(np.concatenate([codes[codes != 0], pairs, triples]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` most frequent grams, ties by code."""
    if len(counts) > depth:
        enough = counts >= np.partition(counts, -depth)[-depth]
        grams, counts = grams[enough], counts[enough]
    return grams[np.lexsort((grams, -counts))[:depth]]


class Profiles:
    """The rank profiles of the learned languages."""

    def __init__(self, ranks: dict[str, list[int]], depth: int):
        self.depth, self.languages = depth, sorted(ranks)
        self.tables = []
        for language in self.languages:
            grams = np.array(ranks[language], np.int64)
            order = np.argsort(grams)
            self.tables.append((grams[order], order))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing shared) to 1 (same ranking)."""
        grams = ranked(*gram_counts(text), self.depth)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        place, distances = np.arange(len(grams)), []
        for known, rank in self.tables:
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            distances.append(np.where(known[at] == grams, np.abs(rank[at] - place), self.depth).sum())
        best = int(np.argmin(distances))
        return self.languages[best], 1 - float(distances[best]) / (self.depth * len(grams))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, texts = (batch.column(k).to_pylist() for k in range(2))
        for language in sorted(set(languages)):
            found = [gram_counts(t) for l, t in zip(languages, texts) if l == language]
            grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(grams), pa.string()), "gram": grams, "n": counts})


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", depth: int = 400, max_rows: int = 20_000) -> Profiles:
    """Rank the grams of each language over a hash sample of about ``max_rows`` labelled texts.

    Rows without text or language are left out. A language with few texts keeps them all.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count().collect()
    share = F.lit(0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], int(1e6 * min(1, max_rows / len(sizes) / row["count"]))).otherwise(share)
    counts = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
              .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth).orderBy("lang", "rank").collect()
    ranks: dict[str, list[int]] = {}
    for row in top:
        ranks.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranks, depth)


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter is ``und`` with score 0.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [profiles.predict(t) for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return append_columns(docs, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], compute)
