"""Find benchmark items in documents, also with changed numbers and names.

Items and documents are reduced to templates: numbers, names and units become typed
placeholders, other words lower case. Windows of template words are matched by their
hashes. Each occurrence then has to fill its slots consistently: each value of the item
must always stand for the same value in it. That keeps questions with new figures, also
several versions of one question in a text, and drops texts that only share a pattern.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tidemark.llm.texts import map_texts, mix

_TOKEN = re.compile(r"""\d+(?:[.,]\d+)*|[^\W\d_]+|[.!?\n:()\[\]{}“„‘«‹]|["'](?<!\w.)(?=\w)""")
_MARKS = frozenset(".!?\n:()[]{}“„‘«‹\"'")
"""Signs behind which a sentence may start; of straight quotes only the opening ones are read."""
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year "
    "years dollar dollars euro euros cent cents percent meter meters metre metres kilometer kilometers kilometre kilometres".split()
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORD, NUMBER, NAME, UNIT, MARK = range(5)
_WORDS_KEPT = 500_000
MAX_WINDOWS = 2_000_000
"""Benchmark windows sent to every task at once; a larger benchmark is matched in parts."""


class Templates:
    """Turns texts into template codes; remembers the codes of words."""

    def __init__(self):
        self._known: dict[str, int] = {}
        self._table = np.zeros((1024, 2), np.uint64)  # hash of the lower-case word, kind

    def _rows(self, tokens: list[str]) -> np.ndarray:
        if len(self._known) > _WORDS_KEPT:
            self._known.clear()
        for t in set(tokens).difference(self._known):
            if len(self._known) == len(self._table):
                self._table = np.vstack([self._table, np.zeros_like(self._table)])
            low = t.lower()
            kind = MARK if t in _MARKS else NUMBER if t[0].isdigit() else UNIT if low in UNITS else NAME if t[0] != low[0] else WORD
            code = int.from_bytes(hashlib.blake2b(low.encode(), digest_size=8).digest(), "little")
            self._table[len(self._known)] = code, kind
            self._known[t] = len(self._known)
        return self._table[np.fromiter(map(self._known.__getitem__, tokens), np.int64, len(tokens))]

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template code, hash of the word itself and whether it fills a slot, for each word."""
        tokens = _TOKEN.findall(text)
        rows = self._rows(tokens)
        kinds = rows[:, 1].astype(np.int8)
        starts = np.ones(len(kinds), bool)
        starts[1:] = kinds[:-1] == MARK
        kinds[(kinds == NAME) & starts] = WORD  # any word is capital at the start of a sentence
        real = kinds != MARK
        kinds, values = kinds[real], rows[real, 0]
        slots = kinds != WORD
        return np.where(slots, kinds.astype(np.uint64), values), values, slots


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` codes."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        total = total * _FACTOR + codes[i : len(codes) - size + 1 + i]
    return mix(total)


class Items:
    """Template windows of benchmark items, by hash."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        templates, self.places = Templates(), defaultdict(list)
        self.size, self.count, self.filled = size, {}, {}
        joined: dict[int, list[str]] = defaultdict(list)
        for item, text in items:
            joined[item].append(text)
        for item, texts in joined.items():
            codes, values, slots = templates("\n".join(texts))
            width = min(size, len(codes))
            if not width:
                continue
            hashes = windows(codes, width)
            self.count[item], self.filled[item] = len(hashes), (values, codes)
            for at, (h, literal) in enumerate(zip(hashes.tolist(), windows(values, width).tolist())):
                # A window mostly of slots fits any list of names or figures, so its own words have to be there.
                wordy = (~slots[at : at + width]).sum() * 2 > width
                if wordy:
                    self.places[(width, False, h)].append((item, at))
                # The text around a short item decides whether its first word looks like a name.
                if not wordy or len(hashes) == 1:
                    self.places[(width, True, literal)].append((item, at))
        by_kind: dict[tuple[int, bool], list[int]] = defaultdict(list)
        for width, literal, h in self.places:
            by_kind[(width, literal)].append(h)
        self.hashes = {kind: np.sort(np.array(found, np.uint64)) for kind, found in sorted(by_kind.items())}


def _occurrences(places: np.ndarray, words: int) -> list[np.ndarray]:
    """Matched windows, given as (start in the item, start in the text), dealt to the places where an item of ``words`` words occurs.

    The windows of one occurrence lie at nearly the same distance from the item's; words
    put in or left out shift it a little. Of several matches of one window the nearest counts.
    """
    shifts = places[:, 1] - places[:, 0]
    order = np.argsort(shifts, kind="stable")
    places, shifts = places[order], shifts[order]
    used, found = np.zeros(len(places), bool), []
    each, first, counts = np.unique(shifts, return_index=True, return_counts=True)
    for i in np.argsort(-counts, kind="stable").tolist():
        if used[first[i]]:
            continue
        low, high = np.searchsorted(shifts, (each[i] - words // 3, each[i] + words // 3 + 1))
        own = low + np.flatnonzero(~used[low:high])
        used[own] = True
        own = own[np.argsort(np.abs(shifts[own] - each[i]), kind="stable")]
        found.append(places[own[np.unique(places[own, 0], return_index=True)[1]]])
    return found


def match(text: str, templates: Templates, items: Items) -> list[tuple[int, float, float]]:
    """(item, share of its windows found, share of its slots with the item's own value) of the best consistent occurrence."""
    codes, values, slots = templates(text)
    found: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for (width, literal), known in items.hashes.items():
        hashes = windows(values if literal else codes, width)
        near = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        for at in np.flatnonzero(near).tolist():
            for item, start in items.places[(width, literal, int(hashes[at]))]:
                found[item].add((start, at))

    def complete(item: int, places: np.ndarray) -> np.ndarray:
        """Add windows with the item's template beside those found: new figures in lists, which match nothing by themselves."""
        missing = np.setdiff1d(np.arange(items.count[item]), places[:, 0])
        own_codes = items.filled[item][1]
        within = np.arange(len(own_codes) - items.count[item] + 1)
        found = places
        for step in (-1, 0):  # the window found before a missing one, then the one behind it
            near = found[np.clip(np.searchsorted(found[:, 0], missing) + step, 0, len(found) - 1)]
            at = missing + near[:, 1] - near[:, 0]
            inside = (at >= 0) & (at + len(within) <= len(codes))
            start, at = missing[inside], at[inside]
            same = (codes[at[:, None] + within] == own_codes[start[:, None] + within]).all(axis=1)
            places = np.vstack([places, np.column_stack([start[same], at[same]])])
            missing = np.setdiff1d(missing, start[same])
        return places

    def judge(item: int, places: np.ndarray) -> tuple[float, float] | None:
        own_values = items.filled[item][0]
        within = np.arange(len(own_values) - items.count[item] + 1)
        at = places[:, 1:] + within
        filled = slots[at]
        pairs = Counter(zip(own_values[places[:, :1] + within][filled].tolist(), values[at][filled].tolist()))
        total, best = sum(pairs.values()), {}
        for (own, _), n in pairs.items():
            best[own] = max(n, best.get(own, 0))
        if total and sum(best.values()) < 0.8 * total:
            return None  # one value of the item stands for several here
        same = sum(n for (own, other), n in pairs.items() if own == other)
        return len(np.unique(places[:, 0])) / items.count[item], same / total if total else 1.0

    result = []
    for item, hits in found.items():
        places, best = np.array(sorted(hits)), None
        # All windows together find an item whose parts are spread over the text.
        for group in (places, *(complete(item, o) for o in _occurrences(places, len(items.filled[item][0])))):
            if (judged := judge(item, group)) and (best is None or judged > best):
                best = judged
            if best == (1.0, 1.0):
                break
        if best:
            result.append((item, *best))
    return result


LEAK = StructType([StructField("item_id", LongType()), StructField("coverage", DoubleType()), StructField("kept_values", DoubleType())])


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 8,
    least: float = 0.5,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``leaks``: the benchmark items of which a text holds at least ``least`` of the windows.

    The best occurrence of an item counts. Each has ``item_id``, ``coverage`` and ``kept_values``, the share of slots with the
    item's own value: below 1 the question was given new figures or names. Items shorter
    than ``size`` words have to occur whole, and those mostly of names or figures verbatim. Null and empty texts match nothing, nor do
    null items; items with one id count as parts of one.
    """
    usable = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
    usable = usable.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).dropDuplicates()
    letters = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(letters // (2 * MAX_WINDOWS)) + 1  # a word and the space behind it take two letters at least
    result, names = docs if keep is None else docs.select(*{text_col: 0, **dict.fromkeys(keep, 0)}), []
    for part in range(parts):
        own = usable.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).orderBy("item", "text").collect()
        sent = docs.sparkSession.sparkContext.broadcast([(r.item, r.text) for r in own])

        def prepare(sent=sent):
            templates, items = Templates(), Items(sent.value, size)
            names = LEAK.fieldNames()
            return lambda texts: [[[dict(zip(names, hit)) for hit in match(t, templates, items) if hit[1] >= least] if t else [] for t in texts]]

        names.append(f"_leaks_{part}")
        result = map_texts(result, [StructField(names[-1], ArrayType(LEAK))], prepare, text_col)
    result = result.withColumn("leaks", F.concat(*names)).drop(*names)
    return result if keep is None else result.select(*keep, "leaks")


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and how much of it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["doc_id"])
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
