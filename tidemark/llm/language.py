"""Language identification with spans of mixed-language text.

Every word gets a score per language from its character sequences. The script of
the word narrows the candidates first: a language that is not written in it cannot
win the word. A Viterbi pass with a penalty for switching then labels spans, so that
single borrowed words do not break a span but whole passages in another language do.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tidemark.llm.texts import hash_sample, map_texts, slices

UNDETERMINED = "und"

# First code point of a range of letters, and the script that it belongs to.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
_STARTS, _SCRIPTS = [r[0] for r in SCRIPT_RANGES], [r[1] for r in SCRIPT_RANGES]
_WORD = re.compile(r"[^\W\d_]+")
_WORDS_KEPT = 400_000


def script_of(letter: str) -> str:
    """The script of one letter, by its range."""
    return _SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1]


def _has_letter(words: list[str]) -> bool:
    """Whether any word has one; signs like ½ and ² count as word characters, but aren't letters."""
    return words[0].isalpha() or any(any(map(str.isalpha, w)) for w in words)


def _grams(word: str) -> list[str]:
    padded = f"^{word}$"
    return [padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Log-probabilities of character sequences per language, and each one's scripts."""

    def __init__(self, languages: list[str], grams: dict[str, np.ndarray], floor: np.ndarray, scripts: dict[str, np.ndarray]):
        self.languages, self.grams, self.floor, self.scripts = languages, grams, floor, scripts

        self._rows = {g: i for i, g in enumerate(grams)}
        self._table = np.vstack([*grams.values(), floor])
        nowhere = np.zeros(len(languages), bool)
        self._script_rows = {s: i for i, s in enumerate(scripts)}
        self._written_in = np.vstack([*scripts.values(), nowhere])

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of lower-case words in each language, against their mean."""
        grams = [_grams(w) for w in words]
        sizes = np.fromiter(map(len, grams), np.int64, len(words))
        rows, unseen = self._rows, len(self._rows)
        found = self._table[np.fromiter((rows.get(g, unseen) for g in chain.from_iterable(grams)), np.int64, sizes.sum())]
        scores = np.add.reduceat(found, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
        scores *= np.sqrt(np.minimum([len(w) for w in words], 8))[:, None]
        scores -= scores.mean(axis=1, keepdims=True)
        known = self._written_in[[self._script_rows.get(script_of(w[0]), len(self._script_rows)) for w in words]]
        scores = np.where(known, scores, scores.min(axis=1, keepdims=True) - 4.0)
        return np.where(known.any(axis=1, keepdims=True), scores, 0.0)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_grams: int = 60_000) -> LanguageModel:
    """Count character sequences per language over ``labelled`` and keep the ``max_grams`` most frequent."""

    def count(batches):
        totals: Counter = Counter()
        for part in slices(batches, text_col):
            for text, lang in zip(part.column(text_col).to_pylist(), part.column(lang_col).to_pylist(), strict=True):
                words = Counter(_WORD.findall((text or "").lower()))
                for word, n in words.items():
                    totals[(lang, "script", script_of(word[0]))] += n
                    for g in _grams(word):
                        totals[(lang, "gram", g)] += n
        rows = list(totals.items())
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[i] for k, _ in rows], pa.string()) for i in range(3)] + [pa.array([n for _, n in rows], pa.int64())],
            names=["lang", "kind", "item", "n"],
        )

    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, lang_col)
    counted = rows.mapInArrow(count, "lang string, kind string, item string, n long")
    counts = counted.groupBy("kind", "item", "lang").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "kind", "item", "lang").limit(max_grams).collect()
    languages = sorted({r.lang for r in found})
    at = {lang: i for i, lang in enumerate(languages)}
    tables: dict[str, dict[str, np.ndarray]] = {"gram": {}, "script": {}}
    for r in found:
        tables[r.kind].setdefault(r.item, np.zeros(len(languages)))[at[r.lang]] = r.n
    totals = np.sum([np.zeros(len(languages)), *tables["gram"].values()], axis=0) + 1.0
    letters = np.sum([np.zeros(len(languages)), *tables["script"].values()], axis=0) + 1.0
    grams = {g: np.log((n + 0.5) / totals) for g, n in tables["gram"].items()}
    scripts = {s: n / letters > 0.01 for s, n in tables["script"].items() if (n / letters > 0.01).any()}
    return LanguageModel(languages, grams, np.log(0.5 / totals), scripts)


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word when every change of language costs ``penalty``."""
    best = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, best : best + 1], axis=0)
    gains = np.vstack([np.zeros(scores.shape[1]), gains])
    # No passage gains half a penalty by leaving the best language, so no path with changes can win.
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), best)
    total, back = scores[0].copy(), np.zeros(scores.shape, np.int32)
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(total.argmax())
        change = total[top] - penalty > total
        back[i] = np.where(change, top, stay)
        total = np.where(change, total[top] - penalty, total) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


SPAN = StructType([StructField("lang", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])


def identify(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    penalty: float = 12.0,
    with_spans: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to each row.

    ``lang_pred`` is the language of most letters and ``score`` their share; a null
    text or one without letters is ``und`` with score 0 and no spans. Spans give the
    language and the code points from the first to behind the last word. Repeated
    rows get equal results.
    """
    model_sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by max_grams
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    if with_spans:
        fields.append(StructField("lang_spans", ArrayType(SPAN)))

    def prepare():
        m = model_sent.value
        known: dict[str, int] = {}
        table = np.zeros((1024, max(1, len(m.languages))))

        def learn_words(texts: list[list[str]]) -> None:
            nonlocal table
            if len(known) > _WORDS_KEPT:
                known.clear()
            if new := list(set().union(*texts).difference(known)):
                start, stop = len(known), len(known) + len(new)
                while stop > len(table):
                    table = np.vstack([table, np.zeros_like(table)])
                table[start:stop] = m.word_scores(new)
                known.update(zip(new, range(start, stop)))

        def rows_of(words: list[str]) -> np.ndarray:
            return table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

        def one(text: str | None, words: list[str]):
            if not words or not m.languages or not _has_letter(words):
                return UNDETERMINED, 0.0, []
            path = label_words(rows_of(words), penalty)
            spans = []
            if (path == path[0]).all():
                lang, share = int(path[0]), 1.0
            else:
                letters = np.bincount(path, weights=np.fromiter(map(len, words), np.int64, len(words)))
                lang, share = int(letters.argmax()), float(letters.max() / letters.sum())
            if with_spans:
                places = [w.span() for w in _WORD.finditer(text.replace("İ", "I"))]
                cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
                spans = [(m.languages[path[a]], places[a][0], places[b - 1][1]) for a, b in zip(cuts, cuts[1:])]
            return m.languages[lang], share, [dict(zip(("lang", "start", "end"), s)) for s in spans]

        def work(texts: list[str | None]) -> list:
            words = [_WORD.findall((t or "").replace("İ", "I").lower()) for t in texts]
            if m.languages:
                learn_words(words)
            return list(zip(*map(one, texts, words)))[: len(fields)]

        return work

    return map_texts(docs, fields, prepare, text_col, keep)


def held_out(id_col: str, parts: int, part: int):
    """True for the rows that a model must not learn from, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def train_on_documents(docs: DataFrame, max_documents: int = 10_000) -> LanguageModel:
    """Learn from about ``max_documents`` labelled documents that are not held out."""
    usable = docs.where(~held_out("doc_id", 5, 0) & F.col("lang").isNotNull())
    return train(hash_sample(usable.select("doc_id", "lang", "text"), "doc_id", max_documents))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with the share of letters in it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), train_on_documents(docs), with_spans=False, keep=["doc_id"])
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
