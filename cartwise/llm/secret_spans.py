"""Credentials in texts: fixed patterns, extended by a linear-chain random field.

The patterns find assignments, access keys and long hex strings. The field tags
the tokens that could be credentials (eight or more characters that hold a
digit, mix upper and lower case or follow a word such as "auth"; every other
token is outside) as begin, inside or outside of a secret, from their shape, the words and signs around them and the kind of file. It
learns from texts that the patterns have marked and adds spans they miss, such
as a key that no known word introduces.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.common import append_columns
from cartwise.session import ship_package

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
SIGNS = "A-Za-z0-9+/_.=-"
#: A digit, a capital after a small letter, or two capitals before one.
MIXED = r"[^\W\d]*[+/_.=-]*[A-Za-z+/_.=-]*\d|[A-Z+/_.=-]*[a-z][a-z+/_.=-]*[A-Z]|[+/_.=-]*[A-Z][+/_.=-]*[A-Z][A-Z+/_.=-]*[a-z]"
TOKEN = re.compile(rf"(?<![{SIGNS}])(?={MIXED})[{SIGNS}]{{8,}}")
CUE = "pass|secret|token|key|auth|bearer|cred"
CUED = re.compile(rf"""(?:{CUE})\w{{0,16}}+["'\s]{{0,4}}+[:=]?+["'\s]{{0,4}}+(?<=["'\s:=])(?=([{SIGNS}]{{8,}}))""", re.I)
BEFORE = re.compile(r"""(\w*)["'\s]*([:=]?)[\s"']*$""")
OUTSIDE, BEGIN, INSIDE = range(3)

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the fixed patterns, by start, then kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


def candidates(text: str) -> list[tuple[int, int]]:
    """The tokens that could be credentials, by their shape or the word before them."""
    found = {m.start(): m.end() for m in TOKEN.finditer(text)}
    for m in CUED.finditer(text):
        found.setdefault(m.start(1), m.end(1))
    tokens: list[tuple[int, int]] = []
    for start, end in sorted(found.items()):
        if not tokens or start >= tokens[-1][1]:
            tokens.append((start, end))
    return tokens


def chains(text: str) -> list[list[tuple[int, int, list[str]]]]:
    """Runs of neighbouring candidate tokens as (start, end, features)."""
    tokens = candidates(text)
    if not tokens:
        return []
    many = f"file:{min(3, int(math.log10(len(tokens)) + 1))}:{'=' in text}"
    runs: list[list[tuple[int, int, list[str]]]] = []
    for k, (start, end) in enumerate(tokens):
        features = _shape(text[start:end]) + _surroundings(text, start, end) + [many]
        if k and not text[tokens[k - 1][1]:start].strip(" \"'"):
            runs[-1].append((start, end, features))
        else:
            runs.append([(start, end, features)])
    return runs


def _shape(token: str) -> list[str]:
    digits = sum(c.isdigit() for c in token)
    kinds = "".join(sign for sign, held in (("a", any(c.islower() for c in token)), ("A", any(c.isupper() for c in token)),
                                            (".", "." in token), ("-", "-" in token or "_" in token), ("/", "/" in token)) if held)
    counts = Counter(token).values()
    entropy = -sum(c / len(token) * math.log2(c / len(token)) for c in counts)
    hexadecimal = all(c in "0123456789abcdef" for c in token)
    return [f"length:{min(6, len(token) // 8)}", f"kinds:{kinds}", f"digits:{round(4 * digits / len(token))}",
            f"entropy:{round(entropy)}", f"hex:{hexadecimal}:{min(4, len(token) // 8)}"]


def _surroundings(text: str, start: int, end: int) -> list[str]:
    word, sign = BEFORE.search(text[max(0, start - 24):start]).groups()
    cue = bool(re.search(CUE, word, re.I))
    return [f"cue:{cue}:{sign}", f"quoted:{text[start - 1:start] in ('\"', chr(39)) and text[end:end + 1] in ('\"', chr(39))}"]


class TaggingField:
    """A linear-chain conditional random field over candidate tokens."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -1e4  # a secret begins before it goes on

    def _emissions(self, chain: list[tuple[int, int, list[str]]]) -> np.ndarray:
        nothing = np.zeros(3)
        scores = np.array([sum((self.weights.get(f, nothing) for f in features), nothing) for _, _, features in chain])
        scores[0, INSIDE] = -1e4
        return scores

    def tag(self, chain: list[tuple[int, int, list[str]]]) -> list[int]:
        """The best tag sequence (Viterbi)."""
        scores = self._emissions(chain)
        best, back = scores[0], []
        for row in scores[1:]:
            step = best[:, None] + self.moves
            back.append(step.argmax(0))
            best = step.max(0) + row
        tags = [int(best.argmax())]
        for row in reversed(back):
            tags.append(int(row[tags[-1]]))
        return tags[::-1]

    def fit(self, examples: list[tuple[list[tuple[int, int, list[str]]], list[int]]], passes: int = 10, rate: float = 0.2) -> None:
        """Stochastic gradient ascent on the conditional likelihood."""
        for k in range(passes):
            step = rate / (1 + k)
            for chain, tags in examples:
                marginals, moves = self._expected(self._emissions(chain))
                for (_, _, features), tag, expected in zip(chain, tags, marginals):
                    change = -step * expected
                    change[tag] += step
                    for feature in features:
                        self.weights[feature] = self.weights.get(feature, 0.0) + change
                for a, b in zip(tags, tags[1:]):
                    moves[a, b] -= 1
                self.moves -= step * moves

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        forward, backward = scores.copy(), np.zeros_like(scores)
        for k in range(1, len(scores)):
            forward[k] += np.logaddexp.reduce(forward[k - 1][:, None] + self.moves, axis=0)
        for k in range(len(scores) - 2, -1, -1):
            backward[k] = np.logaddexp.reduce(self.moves + scores[k + 1] + backward[k + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        moves = np.zeros((3, 3))
        for k in range(1, len(scores)):
            moves += np.exp(forward[k - 1][:, None] + self.moves + scores[k] + backward[k] - total)
        return np.exp(forward + backward - total), moves


def fit_field(docs: DataFrame, text: str = "text", max_rows: int = 5_000) -> TaggingField:
    """Learn the field from the pattern-marked texts of about ``max_rows`` documents.

    The documents are a hash sample of the whole table, half of them with a
    pattern match if there are as many; of their token chains, the ``max_rows`` most
    frequent ones are learned from. Every text is tagged all the same. Without any match the field tags nothing.
    """
    ship_package(docs.sparkSession)
    held = docs.select(F.col(text).alias("text")).where("text is not null")
    marked = F.col("text").rlike(r"[0-9a-f]{32}|AKIA[A-Z0-9]{12}|(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]")
    counts = held.groupBy(marked.alias("marked")).count().collect()
    shares = {r["marked"]: min(1.0, max_rows / 2 / r["count"]) for r in counts}
    spot = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = held.where(spot < F.when(marked, int(shares.get(True, 0) * 1_000_000)).otherwise(int(shares.get(False, 0) * 1_000_000)))

    def examples(batches):
        for batch in batches:
            rows = []
            for value in batch.column(0).to_pylist():
                spans = pattern_spans(value)
                for chain in chains(value):
                    tags: list[int] = []
                    for start, end, _ in chain:
                        secret = any(s < end and start < e for s, e, _ in spans)
                        tags.append(OUTSIDE if not secret else INSIDE if tags and tags[-1] != OUTSIDE else BEGIN)
                    rows.append({"features": [f for _, _, f in chain], "tags": tags})
            yield pa.RecordBatch.from_arrays([pa.array([r["features"] for r in rows], pa.list_(pa.list_(pa.string()))),
                                              pa.array([r["tags"] for r in rows], pa.list_(pa.int32()))], ["features", "tags"])

    seen = sample.mapInArrow(examples, "features array<array<string>>, tags array<int>").groupBy("features", "tags").count() \
        .orderBy(F.desc("count"), F.xxhash64("features")).limit(max_rows).collect()
    field = TaggingField()
    if any(BEGIN in r["tags"] for r in seen):
        field.fit([([(0, 0, f) for f in r["features"]], list(r["tags"])) for r in seen])
    return field


def _uncovered(text: str, start: int, end: int, spans: list[Span]) -> list[tuple[int, int]]:
    """What the spans leave of a token: all of it, or the parts that could be credentials by themselves."""
    parts, at = [], start
    for first, last, _ in spans:
        if first < end and at < last:
            parts.append((at, first))
            at = last
    return [(a, b) for a, b in [*parts, (at, end)] if a < b and ((a, b) == (start, end) or TOKEN.fullmatch(text[a:b]))]


def find_spans(text: str | None, field: TaggingField) -> list[Span]:
    """All secret spans of a text: the patterns' and the field's further ones."""
    if not text:
        return []
    found = pattern_spans(text)
    added: list[Span] = []
    for chain in chains(text) if field.weights else []:
        joined = False  # whether the token before was added up to its end
        for (start, end, _), tag in zip(chain, field.tag(chain)):
            for first, last in _uncovered(text, start, end, found) if tag != OUTSIDE else []:
                if tag == INSIDE and first == start and joined:
                    added[-1] = (added[-1][0], last, "tagged")
                else:
                    added.append((first, last, "tagged"))
            joined = bool(added) and added[-1][1] == end
    return sorted(found + added, key=_order)


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("kind", T.StringType())]))


def secret_spans(docs: DataFrame, field: TaggingField, text: str = "text") -> DataFrame:
    """Append ``secrets``: the (start, end, kind) spans of each whole text, in code points.

    Null and empty texts have none. Repeated rows give equal spans.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return [pa.array([[{"start": s, "end": e, "kind": k} for s, e, k in find_spans(t, field)] for t in texts], kind)]

    return append_columns(docs, [T.StructField("secrets", SPANS)], compute)


def redact_secrets(docs: DataFrame, field: TaggingField, text: str = "text", mark: str = "<secret>") -> DataFrame:
    """Replace every secret span of the text column by ``mark``; overlapping spans become one."""
    def redacted(value: str | None) -> str | None:
        parts, at = [], 0
        for start, end, _ in find_spans(value, field):
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if at else value

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([redacted(t) for t in batch.column(batch.schema.get_field_index(text)).to_pylist()], pa.string())]

    return append_columns(docs, [T.StructField(text, T.StringType())], compute).select(*docs.columns)
