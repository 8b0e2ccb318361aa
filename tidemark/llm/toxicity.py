"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts and digits that stand for
letters become the letters they imitate. An Aho-Corasick automaton then finds word
beginnings of the lexicon, so inflected and compound forms count too. Hits inside an
exception phrase are dropped. The sum of weights and its density over the words give
the score.

The lexicon, its weights, the exception phrases and the scale are learned from a
bounded sample of labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from tidemark.llm.language import held_out
from tidemark.llm.texts import hash_sample, map_texts, slices

# Cyrillic and Greek letters that look like Latin ones, then digits and signs that stand for letters.
LOOKALIKES = dict(zip("аеорсухікјѕԁһαενορτυ", "aeopcyxikjsdhaevoptu")) | dict(zip("013457@$", "oieastas"))
_FOLD = str.maketrans(LOOKALIKES)
_WORD = re.compile(r"[^\W_]+")
STEM_LENGTHS = range(4, 13)


def fold(text: str) -> str:
    """Words in lower case without look-alikes, each between single spaces."""
    return f" {' '.join(_WORD.findall(text.lower().translate(_FOLD)))} "


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases in which they are harmless, and the scale of the score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    scale: tuple[float, float, float] = (-3.0, 1.0, 0.5)

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase), None))
        found.make_automaton()
        return found if len(found) else None


def hits_in(folded: str, automaton: ahocorasick.Automaton | None) -> list[tuple[int, float]]:
    """Start and weight of each lexicon hit that no exception phrase covers."""
    if automaton is None:
        return []
    hits, allowed = {}, []
    for end, (size, weight) in automaton.iter(folded):
        if weight is None:
            allowed.append((end - size, end))
        else:
            start = end + 1 - size
            hits[start] = max(weight, hits.get(start, 0.0))
    return [(s, w) for s, w in hits.items() if not any(a <= s < b for a, b in allowed)]


def _features(total: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(100 * total / np.maximum(words, 1))], axis=1)


def _measure(docs: DataFrame, lexicon: Lexicon, text_col: str, keep: list[str] | None) -> DataFrame:
    """Add the summed weight of all hits and the number of words."""

    def prepare():
        automaton = lexicon.automaton()

        def one(text: str | None) -> tuple[float, int]:
            folded = fold(text or "")
            return sum(w for _, w in hits_in(folded, automaton)), folded.count(" ") - 1

        return lambda texts: list(zip(*map(one, texts)))

    return map_texts(docs, [StructField("_weight", DoubleType()), StructField("_words", LongType())], prepare, text_col, keep)


def _count_stems(labelled: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Number of toxic and of clean documents with each word beginning."""

    def run(batches):
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for part in slices(batches, text_col):
            for text, label in zip(part.column(text_col).to_pylist(), part.column(label_col).to_pylist(), strict=True):
                words = set(fold(text or "").split())
                counts[label].update({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)})
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([counts[y][s] for s in stems], pa.int64()) for y in (1, 0))],
            names=["stem", "toxic", "clean"],
        )

    counted = labelled.select(text_col, label_col).mapInArrow(run, "stem string, toxic long, clean long")
    return counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _learn_exceptions(labelled: DataFrame, lexicon: Lexicon, text_col: str, label_col: str, support: int) -> list[str]:
    """Two-word phrases around hits that clean documents hold at least as often as chance would have it."""

    def run(batches):
        automaton, counts = lexicon.automaton(), (Counter(), Counter())
        for part in slices(batches, text_col):
            for text, label in zip(part.column(text_col).to_pylist(), part.column(label_col).to_pylist(), strict=True):
                folded, phrases = fold(text or ""), set()
                for start, _ in hits_in(folded, automaton):
                    before = folded[folded.rfind(" ", 0, max(0, start - 1)) + 1 : start]
                    word, _, after = folded[start : start + 200].partition(" ")
                    phrases |= {before + word, f"{word} {after.partition(' ')[0]}"}
                counts[label].update(p for p in phrases if " " in p.strip())
        phrases = list(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array([p.strip() for p in phrases], pa.string()), *(pa.array([counts[y][p] for p in phrases], pa.int64()) for y in (1, 0))],
            names=["phrase", "toxic", "clean"],
        )

    counted = labelled.select(text_col, label_col).mapInArrow(run, "phrase string, toxic long, clean long")
    summed = counted.groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = summed.where((F.col("clean") >= support) & (F.col("toxic") * 10 < F.col("clean")))
    return [r.phrase for r in rows.orderBy(F.desc("clean"), "phrase").limit(1000).collect()]


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_terms: int = 2000) -> Lexicon:
    """Learn a lexicon from rows labelled 0 or 1; its size is at most ``max_terms``.

    A word beginning enters if enough toxic documents hold it and it is at least 20
    times as frequent in them; of nested ones, the shortest that does so is kept.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull()).select(text_col, F.col(label_col).cast("int").alias(label_col))
    rows = rows.dropDuplicates([text_col])  # else a much copied document makes a lexicon of its own words
    sizes = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    support = 5 + toxic // 500
    odds = F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.1) / (clean + 1))
    strong = _count_stems(rows, text_col, label_col).where(F.col("toxic") >= support).withColumn("odds", odds).where(F.col("odds") > float(np.log(20)))
    found = {r.stem: float(r.odds) for r in strong.orderBy(F.length("stem"), F.desc("odds"), "stem").limit(20 * max_terms).collect()}
    shortest = {s: w for s, w in found.items() if not any(s[:n] in found for n in range(STEM_LENGTHS[0], len(s)))}
    lexicon = Lexicon(dict(sorted(shortest.items(), key=lambda x: (-x[1], x[0]))[:max_terms]))
    lexicon.exceptions = _learn_exceptions(rows, lexicon, text_col, label_col, support)
    measured = _measure(rows, lexicon, text_col, [label_col]).toPandas()  # three numbers a row of the bounded sample
    x, y = _features(measured["_weight"].to_numpy(), measured["_words"].to_numpy()), measured[label_col].to_numpy()
    scale, ridge = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2]) * len(y) / 100
    for _ in range(25):  # Newton's method for a logistic regression
        p = 1 / (1 + np.exp(-(x @ scale)))
        scale += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ scale)
    lexicon.scale = tuple(map(float, scale))
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity`` from 0 to 1; null, empty and hit-free texts get the low score of a text without hits."""
    a, b, c = lexicon.scale
    weight, words = F.col("_weight"), F.greatest("_words", F.lit(1))
    power = F.lit(a) + F.lit(b) * F.log1p(weight) + F.lit(c) * F.log1p(F.lit(100) * weight / words)
    return _measure(docs, lexicon, text_col, keep).withColumn("toxicity", 1 / (1 + F.exp(-power))).drop("_weight", "_words")


def document_toxicity(spark: SparkSession, sf_dir: str, max_documents: int = 12_000) -> DataFrame:
    """Toxicity of every document, learned from about ``max_documents`` labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    usable = labels.where(~held_out("doc_id", 3, 1) & F.col("toxic").isNotNull())
    lexicon = learn(docs.join(hash_sample(usable, "doc_id", max_documents), "doc_id"))
    return score(docs, lexicon, keep=["doc_id"]).select(
        "doc_id",
        held_out("doc_id", 3, 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )
