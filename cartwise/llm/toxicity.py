"""Toxicity scoring with a weighted finite-state grammar over clauses.

Small transducers each handle one phenomenon: negation, reported speech, and
the pattern of target, threat and insult. They are composed into one table,
which reads the word classes of a clause and emits matches such as "insult
aimed at a target" or "negated insult". A document's score is a calibrated sum
over its matches, so an isolated word counts by the clause it stands in.

The insult lexicon is induced from labelled documents: word beginnings that
occur, in many different contexts, in toxic documents and hardly elsewhere.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.common import append_columns, staged
from cartwise.llm.logistic import fit_logistic, predict_logistic
from cartwise.session import ship_package

WORD = re.compile(r"\w+")
CLAUSE_END = re.compile(r"[.!?;\n]")

# Function words of English, German, French and Spanish.
TARGETS = frozenset("you your they he she him them du dich ihr euch sie tu toi vous ils elle tú usted ustedes ellos".split())
NEGATIONS = frozenset("not no never isn aren don nicht kein keine nie pas jamais non nunca jamás".split())
REPORTS = frozenset("said says called quoted wrote sagte sagt schrieb dit disait écrit dijo dice escribió".split())
THREATS = frozenset("kill hurt destroy töten verletzen tuer blesser matar herir".split())

OTHER, TARGET, THREAT, NEGATION, REPORT, INSULT, NEGATED, REPORTED = "OTKNRInr"
MATCHES = ("insult", "aimed", "negated", "reported", "threat")


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer; a missing arc keeps the state and copies the symbol."""

    arcs: dict[tuple[int, str], tuple[int, str]]
    start: int = 0

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))


def negation_scope(reach: int = 3) -> Transducer:
    """Marks an insult or threat within ``reach`` words after a negation as negated."""
    arcs: dict[tuple[int, str], tuple[int, str]] = {}
    for left in range(reach + 1):
        after = max(left - 1, 0)
        arcs[left, NEGATION] = (reach, OTHER)
        for symbol in (OTHER, TARGET, REPORT):
            arcs[left, symbol] = (after, symbol)
        for symbol in (INSULT, THREAT):
            arcs[left, symbol] = (after, NEGATED if left else symbol)
    return Transducer(arcs)


def reported_speech() -> Transducer:
    """Marks insults that follow a verb of saying as reported."""
    return Transducer({(0, REPORT): (1, OTHER), (1, REPORT): (1, OTHER), (1, INSULT): (1, REPORTED)})


def attack_pattern() -> Transducer:
    """Emits a match for each insult or threat, by whether the clause names a target."""
    aimed = {(1, INSULT): (1, "aimed"), (1, THREAT): (1, "threat")}
    arcs = {(0, TARGET): (1, ""), (1, TARGET): (1, ""), (0, INSULT): (0, "insult"), (0, THREAT): (0, "")} | aimed
    for state in (0, 1):
        arcs |= {(state, OTHER): (state, ""), (state, NEGATED): (state, "negated"), (state, REPORTED): (state, "reported")}
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer, symbols: str) -> Transducer:
    """The transducer that feeds the output of ``first`` to ``second``."""
    number = {(first.start, second.start): 0}
    todo, arcs = [(first.start, second.start)], {}
    while todo:
        pair = todo.pop()
        for symbol in symbols:
            a, middle = first.step(pair[0], symbol)
            b, out = second.step(pair[1], middle)
            if (a, b) not in number:
                number[a, b] = len(number)
                todo.append((a, b))
            arcs[number[pair], symbol] = (number[a, b], out)
    return Transducer(arcs)


INPUT_SYMBOLS = OTHER + TARGET + THREAT + NEGATION + REPORT + INSULT
GRAMMAR = compose(compose(negation_scope(), reported_speech(), INPUT_SYMBOLS), attack_pattern(), INPUT_SYMBOLS)


@dataclass
class ToxicityModel:
    """The induced lexicon (word beginning to weight) and the match calibration."""

    lexicon: dict[str, float]
    coefficients: np.ndarray = field(default_factory=lambda: np.array([0.0] * (len(MATCHES) + 1) + [-4.0]))

    def matcher(self) -> "ClauseMatcher":
        return ClauseMatcher(self.lexicon)

    def score(self, features: np.ndarray) -> np.ndarray:
        return predict_logistic(features, self.coefficients)


class ClauseMatcher:
    """Finds the clauses that hold a lexicon entry or threat and runs the grammar over them."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.lengths = sorted({len(s) for s in lexicon}, reverse=True)
        self.classes = ({w: TARGET for w in TARGETS} | {w: NEGATION for w in NEGATIONS}
                        | {w: REPORT for w in REPORTS} | {w: THREAT for w in THREATS})
        self.finder = ahocorasick.Automaton()
        for entry in {*lexicon, *THREATS}:
            self.finder.add_word(entry, len(entry))
        self.finder.make_automaton()

    def weight(self, word: str) -> float:
        return next((self.lexicon[word[:n]] for n in self.lengths if word[:n] in self.lexicon), 0.0)

    def clauses(self, text: str) -> Iterator[list[str]]:
        done = 0
        for last, length in self.finder.iter(text):
            first = last - length + 1
            if first < done or (first and (text[first - 1].isalnum() or text[first - 1] == "_")):
                continue
            begin = max(text.rfind(c, done, first) for c in ".!?;\n") + 1 or done
            end = CLAUSE_END.search(text, last)
            done = end.start() if end else len(text)
            yield WORD.findall(text, begin, done)

    def features(self, text: str | None) -> list[float]:
        """Summed weights per kind of match, then their sum per root of text length."""
        total = dict.fromkeys(MATCHES, 0.0)
        text = (text or "").lower()
        if text:
            for words in self.clauses(text):
                state = 0
                for word in words:
                    weight = self.weight(word)
                    state, out = GRAMMAR.step(state, INSULT if weight else self.classes.get(word, OTHER))
                    if out:
                        total[out] += weight or 1.0
        found = [np.log1p(total[m]) for m in MATCHES]
        return [*found, sum(total.values()) / (1 + len(text)) ** 0.5]


def _beginnings(words: set[str]) -> set[str]:
    return {w[:n] for w in words for n in range(4, min(len(w), 8) + 1)}


def _first_contexts(text: str, candidates: frozenset[str] | None = None) -> dict[str, str]:
    """Each word beginning (of ``candidates``, if given) with its first occurrence: the word and its neighbours."""
    words, found = WORD.findall(text.lower()), {}
    for k, word in enumerate(words):
        terms = _beginnings({word})
        for term in terms if candidates is None else terms & candidates:
            if term not in found:
                found[term] = f"{words[k - 1] if k else ''} {word} {words[k + 1] if k + 1 < len(words) else ''}"
    return found


def _count_terms(least: int):
    """For each word beginning of a batch: its toxic and clean texts, and up to ``least`` different toxic contexts.

    Each context has its own row; the first row of a term holds its counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, contexts = (Counter(), Counter()), defaultdict(set)
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not toxic:
                    counts[0].update(_beginnings(set(WORD.findall(text.lower()))))
                    continue
                found = _first_contexts(text)
                counts[1].update(found.keys())
                for term, context in found.items():
                    if len(contexts[term]) < least:
                        contexts[term].add(context)
            rows = [(term, context, *((0, 0) if k else (counts[1][term], counts[0][term])))
                    for term in counts[0] | counts[1] for k, context in enumerate(contexts.get(term, (None,)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int64(), pa.int64()))],
                ["term", "context", "toxic_docs", "clean_docs"])
    return run


def _contexts(candidates: frozenset[str]):
    """For each toxic document, the candidate terms with the context of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"term": t, "context": c} for t, c in _first_contexts(text, candidates).items()]
                    for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.struct([("term", pa.string()), ("context", pa.string())])))], ["terms"])
    return run


def _cover(documents: list[list[tuple[str, str]]], clean: dict[str, int], times: int, least: int) -> list[str]:
    """Greedy cover: terms that reach the most new contexts, each document ``times`` times at most.

    A context counts once, so a passage copied into many documents does not
    turn its chance words into lexicon entries.
    """
    where = defaultdict(list)
    for k, terms in enumerate(documents):
        for term, context in terms:
            where[term].append((k, context))
    covered, chosen, parts = [0] * len(documents), set(), set()
    gains = {t: len({c for _, c in at}) for t, at in where.items()}
    # Of equal terms the longest, then the last by name, comes first.
    heap = [(5 * clean.get(t, 0) - gains[t], -k, t) for k, t in enumerate(sorted(gains, key=lambda t: (len(t), t)))]
    heapq.heapify(heap)
    while heap:
        _, place, best = heapq.heappop(heap)
        if best in parts or _beginnings({best}) & chosen:  # a chosen term begins with it, or it with a chosen term
            continue
        gain = len({c for k, c in where[best] if covered[k] < times})
        if gain < least:
            continue
        if gain < gains[best]:  # counted before other terms were chosen
            gains[best] = gain
            heapq.heappush(heap, (5 * clean.get(best, 0) - gain, place, best))
            continue
        chosen.add(best)
        parts |= _beginnings({best})
        for k, _ in where[best]:
            covered[k] += 1
    return sorted(chosen)


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", max_rows: int = 20_000,
                 least_contexts: int = 3) -> ToxicityModel:
    """Induce the lexicon and calibrate the grammar's matches.

    Fits on a hash sample of about ``max_rows`` labelled rows; rows without a
    text or label are left out. Copies of one text count once, as toxic if any
    of them is, and every term with ``least_contexts`` different toxic contexts
    is considered, so a text that is often repeated hides no other. Without both toxic and clean rows the lexicon
    is empty and every document scores near 0.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")) \
        .where("text is not null and toxic in (0, 1)")
    share = min(1.0, max_rows / max(1, labelled.where(F.col(toxic).isNotNull()).count()))
    sample = staged(rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
                    .groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    terms = (sample.mapInArrow(_count_terms(least_contexts), "term string, context string, toxic_docs long, clean_docs long")
             .groupBy("term").agg(F.sum("toxic_docs").alias("toxic_docs"), F.sum("clean_docs").alias("clean_docs"),
                                  F.count_distinct("context").alias("n_contexts"))
             .where((F.col("n_contexts") >= least_contexts)
                    & (F.col("clean_docs") * 50 * sizes[1] <= F.col("toxic_docs") * sizes[0]))
             .select("term", "toxic_docs", "clean_docs").collect())
    stats = {r["term"]: r for r in terms}
    contexts = sample.where("toxic = 1").select("text").mapInArrow(
        _contexts(frozenset(stats)), "terms array<struct<term: string, context: string>>").collect()
    chosen = _cover([[(t["term"], t["context"]) for t in r["terms"]] for r in contexts],
                    {t: r["clean_docs"] for t, r in stats.items()}, times=3, least=least_contexts)
    odds = {t: (stats[t]["toxic_docs"] + 0.5) / sizes[1] / ((stats[t]["clean_docs"] + 0.5) / sizes[0]) for t in chosen}
    model = ToxicityModel({t: min(float(np.log(o)), 6.0) / 3 for t, o in odds.items()})
    found = match_features(sample, model).select("matches", "toxic").collect()
    x = np.array([r["matches"] for r in found])
    model.coefficients = fit_logistic(x, np.array([r["toxic"] for r in found], float), l2=0.1)
    return model


def match_features(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``matches``: the grammar's match totals of each whole text."""
    matcher: list[ClauseMatcher] = []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not matcher:
            matcher.append(model.matcher())
        texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
        return [pa.array([matcher[0].features(t) for t in texts], pa.list_(pa.float64()))]

    return append_columns(docs, [T.StructField("matches", T.ArrayType(T.DoubleType()))], compute)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Append the toxicity score (0 to 1) of each whole text.

    A null or empty text has no match and gets the score of a matchless text.
    Repeated rows are scored alike; an input column named like ``score`` is replaced.
    """
    matcher: list[ClauseMatcher] = []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not matcher:
            matcher.append(model.matcher())
        texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
        features = np.array([matcher[0].features(t) for t in texts]).reshape(-1, len(MATCHES) + 1)
        return [pa.array(model.score(features))]

    return append_columns(docs, [T.StructField(score, T.DoubleType())], compute)


def toxicity_labels(docs: DataFrame, labels: DataFrame, keep: Column | None = None) -> DataFrame:
    """Texts with their label; a document labelled more than once is toxic if any label says so."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known if keep is None else known.where(keep)
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic")
