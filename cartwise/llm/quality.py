"""Document quality by co-training on text and page metadata.

Two classifiers see different views of a document: one its wording, the other
its metadata. In each round either one labels the unlabelled documents it is
surest about, for the other to learn from. In the end both scores are
calibrated on labelled documents and combined.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.common import append_columns
from cartwise.llm.logistic import fit_logistic, predict_logistic

SIGNS = re.compile(r"[^\w\s.,]")
METADATA_CELLS = 32


def text_features(text: str | None) -> list[float]:
    """Repetition, capitals, signs and word lengths of a whole text."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, size = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    signs = Counter(SIGNS.findall(text))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [len(counts) / n, max(counts.values(), default=0) / n, repeats / n, sum(w.isupper() and len(w) > 1 for w in words) / n,
            sum(signs.values()) / n, max(signs.values(), default=0) / n, sum(map(str.isdigit, text)) / size, size / n / 10,
            1 - len(set(lines)) / len(lines), text.count("\n") / n, float(np.log1p(len(words))) / 10, text.count(".") / n]


def metadata_features(lang: str | None, source: str | None, n_chars: int | None) -> list[float]:
    """Length and hashed language and source of a page."""
    cells = [0.0] * METADATA_CELLS
    for value in (f"lang={lang}", f"source={source}"):
        cells[zlib.crc32(value.encode("utf-8", "surrogatepass")) % METADATA_CELLS] += 1.0
    return [float(np.log1p(max(0, n_chars or 0))) / 10, *cells]


@dataclass
class QualityModel:
    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, texts: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = np.column_stack([texts @ self.text[:-1] + self.text[-1], metadata @ self.metadata[:-1] + self.metadata[-1]])
        return predict_logistic(np.clip(views, -20, 20), self.combined)


def with_features(docs: DataFrame) -> DataFrame:
    """Append both views' features; needs the columns text, lang, source and n_chars."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column = lambda c: batch.column(batch.schema.get_field_index(c)).to_pylist()
        return [pa.array([text_features(t) for t in column("text")], pa.list_(pa.float64())),
                pa.array([metadata_features(*row) for row in zip(column("lang"), column("source"), column("n_chars"))], pa.list_(pa.float64()))]

    views = [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("text_view", "metadata_view")]
    return append_columns(docs, views, compute)


def co_train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, rounds: int = 5, share: float = 0.05) -> QualityModel | None:
    """Fit on hash samples of about ``max_rows`` labelled and as many unlabelled documents.

    Each round, each view passes on its surest ``share`` of the unlabelled ones.
    Without both good and bad labels there is nothing to learn, and no model.
    """
    docs = docs.drop("quality")  # the labels' column of that name counts
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in docs.select("doc_id").join(known, "doc_id", "left").groupBy("quality").count().collect()}
    labelled, rest = sum(n for q, n in counts.items() if q is not None), counts.get(None, 0)
    if not (counts.get(0) and counts.get(1)):
        return None
    part = lambda n: int(1_000_000 * min(1.0, max_rows / max(1, n)))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = docs.where(spot < max(part(labelled), part(rest))).join(known, "doc_id", "left") \
        .where(spot < F.when(F.col("quality").isNull(), part(rest)).otherwise(part(labelled)))
    rows = with_features(sample).select("quality", "text_view", "metadata_view").collect()
    y = np.array([-1 if r["quality"] is None else r["quality"] for r in rows])
    views = [np.array([r[c] for r in rows]) for c in ("text_view", "metadata_view")]
    taught = [y.copy(), y.copy()]
    for _ in range(rounds):
        for own, other in ((0, 1), (1, 0)):
            have = taught[own] >= 0
            scores = predict_logistic(views[own], fit_logistic(views[own][have], taught[own][have].astype(float)))
            open_rows = np.flatnonzero(taught[other] < 0)
            sure = open_rows[np.argsort(-np.abs(scores[open_rows] - 0.5), kind="stable")[:int(share * len(open_rows))]]
            sure = sure[np.abs(scores[sure] - 0.5) > 0.45]
            taught[other][sure] = scores[sure] > 0.5
    fitted = [fit_logistic(v[t >= 0], t[t >= 0].astype(float)) for v, t in zip(views, taught)]
    both = np.column_stack([np.clip(v[y >= 0] @ w[:-1] + w[-1], -20, 20) for v, w in zip(views, fitted)])
    return QualityModel(*fitted, fit_logistic(both, y[y >= 0].astype(float)))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Append ``quality_score``, the chance (0 to 1) that a document is good; 0.5 without a model.

    Null and empty texts are scored by their metadata and a wordless text view.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column = lambda c: batch.column(batch.schema.get_field_index(c)).to_pylist()
        if model is None or not batch.num_rows:
            return [pa.array([0.5] * batch.num_rows, pa.float64())]
        texts = np.array([text_features(t) for t in column("text")])
        metadata = np.array([metadata_features(*row) for row in zip(column("lang"), column("source"), column("n_chars"))])
        return [pa.array(model.score(texts, metadata))]

    return append_columns(docs, [T.StructField("quality_score", T.DoubleType())], compute)
