"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech or
plain word. One small transducer per concern reads the symbols of a clause;
their composition reads them once and names what the clause does with its
insults and threats: aim them at someone, deny them, report them. Each of
these weighs the clause, and nothing but weighed clauses makes up a text's
score. Insults are word beginnings that labelled texts teach, and so is what
the sum of the clauses means for a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.tables import bounded_sample, keep

STEMS = (4, 5, 6)  # letters of a learned word beginning
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")

# Function words of the grammar in English, German, French and Spanish.
THREATS = ("kill", "murder", "destroy", "hurt", "töte", "umbringen", "tuer", "matar")
TARGETS = ("you", "your", "they", "them", "he", "she", "du", "dich", "ihr", "sie", "tu", "toi", "vous", "ils", "tú", "usted", "ellos")
NEGATIONS = ("not", "never", "no", "nicht", "kein", "nie", "pas", "jamais", "nunca", "jamás")
REPORTS = ("said", "says", "wrote", "claimed", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")
SYMBOLS = {word: symbol for symbol, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for word in words}


class Transducer:
    """States from 0 on; moves[state, symbol] is the next state (else it stays);
    final[state] is what the clause counts as when it ends there."""

    def __init__(self, moves: dict[tuple[int, str], int], final: list[tuple[str, ...]]):
        self.moves, self.final = moves, final

    def __matmul__(self, other: "Transducer") -> "Transducer":
        """Both at once: states are pairs, results are joined."""
        width = len(other.final)
        symbols = {s for _, s in [*self.moves, *other.moves]}
        moves = {(a * width + b, s): self.moves.get((a, s), a) * width + other.moves.get((b, s), b)
                 for a, b, s in product(range(len(self.final)), range(width), symbols)}
        return Transducer(moves, [a + b for a in self.final for b in other.final])

    def read(self, symbols: list[str]) -> tuple[str, ...]:
        state = 0
        for symbol in symbols:
            state = self.moves.get((state, symbol), state)
        return self.final[state]


def once(symbol: str) -> Transducer:
    """Notes that ``symbol`` occurs."""
    return Transducer({(0, symbol): 1}, [(), (symbol,)])


def after(symbol: str, name: str, reach: int | None = None) -> Transducer:
    """Notes an insult or threat that follows ``symbol``, at most ``reach`` plain words later."""
    last = 2 if reach is None else reach + 2
    moves = {(0, symbol): 1, **{(k, s): last for k in range(1, last) for s in ("insult", "threat")}}
    if reach is not None:
        moves |= {(k, "word"): k + 1 if k <= reach - 1 else 0 for k in range(1, last)}
        moves |= {(k, symbol): 1 for k in range(1, last)}
    return Transducer(moves, [()] * last + [(name,)])


# "not a fool", "never was a fool" deny; "she wrote that he is a fool" reports.
GRAMMAR = once("threat") @ once("target") @ after("negation", "denied", reach=3) @ after("report", "reported")
# What a clause counts for; a threat counts only if it is aimed at someone.
AIMED, DENIED, REPORTED, THREAT = 1.5, 0.2, 0.4, 4.0


def clause_weight(symbols: list[str], insults: float) -> float:
    """The clause's insults (their summed log odds) and threats, weighed by its path through the grammar."""
    kinds = GRAMMAR.read(symbols)
    aimed = "target" in kinds
    value = insults + THREAT * ("threat" in kinds and aimed)
    return value * (AIMED if aimed else 1) * (DENIED if "denied" in kinds else 1) * (REPORTED if "reported" in kinds else 1)


class Scorer:
    """Sums the weighed clauses of a text and turns them into a score."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.sought = ahocorasick.Automaton()
        for word in {*stems, *THREATS}:
            self.sought.add_word(word, len(word))
        self.sought.make_automaton()
        self.weights = np.zeros(4)

    def stem(self, word: str) -> str | None:
        return next((word[:n] for n in STEMS if word[:n] in self.stems), None)

    def counts(self, text: str | None) -> np.ndarray:
        """On a log scale the sum of all clauses, their heaviest and the text's length; and a constant."""
        lower = (text or "").lower()
        done, total, heaviest = 0, 0.0, 0.0
        for end, length in self.sought.iter(lower) if len(self.sought) else ():
            start = end + 1 - length
            if start < done or start and lower[start - 1].isalpha():
                continue
            # The clause around the match; the search goes on after it.
            low = max(lower.rfind(c, done, start) for c in ".!?;:\n") + 1 or done
            stop = CLAUSE_END.search(lower, end + 1)
            done = stop.end() if stop else len(lower)
            symbols, insults = [], 0.0
            for word in WORD.findall(lower, low, done):
                stem = self.stem(word)
                insults += self.stems[stem] if stem else 0
                symbols.append("insult" if stem else SYMBOLS.get(word, "word"))
            weight = clause_weight(symbols, insults)
            total, heaviest = total + weight, max(heaviest, weight)
        return np.array([np.log1p(total), np.log1p(heaviest), np.log1p(len(lower)), 1.0])

    def __call__(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.counts(text) @ self.weights, -30, 30))))


def learn_stems(sample: DataFrame, least_odds: float = 2.0, most_stems: int = 5000) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log odds: at most ``most_stems``,
    those in most toxic texts. ``sample``: text, toxic (0 or 1)."""
    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                stems = sorted({w[:n] for w in set(WORD.findall((text or "").lower())) for n in STEMS})
                yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([toxic] * len(stems), pa.int32())], names=["stem", "toxic"])

    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    by_stem = sample.mapInArrow(beginnings, "stem string, toxic int").groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    odds = F.log((F.col("t") + 0.1) / (toxic + 1)) - F.log((F.col("c") + 0.1) / (clean + 1))
    marked = by_stem.where(F.col("t") >= max(3, 0.01 * toxic)).withColumn("odds", odds).where(F.col("odds") > least_odds)
    found = {r.stem: r.odds for r in marked.orderBy(F.desc("t"), "stem").limit(most_stems).collect()}
    # The shortest beginning that tells speaks for the longer ones.
    return {s: odds for s, odds in found.items() if not any(s[:n] in found for n in STEMS if n < len(s))}


def logistic(rows: np.ndarray, label: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic fit by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        share = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (label - share) - ridge * weights
        curve = (rows * (share * (1 - share))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", texts_per_label: int = 6000) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``, learned from ``labels`` (same id column).

    At most ``texts_per_label`` labelled texts of either label are learned
    from, chosen by hash. Null and empty texts match nothing and get the score
    of a text without matches; null labels are skipped. Other columns are not read.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("string").alias("text"), F.col(label).cast("int").alias("toxic"))
    chosen = bounded_sample(known, "toxic", "text", texts_per_label)
    learned = docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen.withColumnRenamed("text", "id")), "id").select("text", "toxic")  # two labels: a bounded number of ids
    sample = keep(learned, "toxicity_sample")
    scorer = Scorer(learn_stems(sample))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scorer.counts(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("toxic")], names=["counts", "toxic"])

    rows = sample.mapInArrow(counted, "counts array<double>, toxic int").collect()
    if rows:
        scorer.weights = logistic(np.array([r.counts for r in rows]), np.array([r.toxic for r in rows], np.float64))
    shared = docs.sparkSession.sparkContext.broadcast((scorer.stems, scorer.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, weights = shared.value
        weighted = Scorer(stems)
        weighted.weights = weights
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([weighted(t.as_py()) for t in batch.column(1)], pa.float64())], names=["doc_id", "score"])

    return docs.select(doc_id, text).mapInArrow(score, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")
