"""Balanced sampling of sources, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing


def _targets(totals: dict, weights: tuple, share: float, most: float) -> dict:
    """Hand out the words by weight, again and again, until no source has more than it may."""
    names = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(totals.values())
    while left > 1e-6:
        room = [s for s in names if target[s] < most * totals[s] - 1e-9]
        if not room:
            break
        given = {s: left * weight[s] / sum(weight[r] for r in room) for s in room}
        left = 0.0
        for s, words in given.items():
            target[s] += words
            left += max(0.0, target[s] - most * totals[s])
            target[s] = min(target[s], most * totals[s])
    return target


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    sizes = {"hot": 9000, "b": 700, "é": 600, None: 500, "tiny": 3, "none": 4, "c": 900}
    found = [(i, s, 0 if s == "none" else int(rng.lognormvariate(4, 1.2)) + 1, "x", 7) for s, n in sizes.items() for i in range(n)]
    return found + [(1, "b", None, None, None), (None, "b", 40, None, None), (5, "c", 70, "x", 7), (5, "c", 70, "x", 7)]


def _mix(spark, rows, **kwargs):
    df = spark.createDataFrame(rows, "doc_id long, source string, words int, grp string, place int").repartition(4)
    return mixing.mix_sources(df, F.col("words"), weights=(3, 1, 2), share=1.5, keep=["doc_id", "source", "grp", "place"], **kwargs)


def test_sources_come_near_their_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "RUN", 64)
    monkeypatch.setattr(mixing, "MERGED", 16)
    found = _mix(spark, rows).collect()
    assert len(found) == len(rows)
    totals = {}
    for row in rows:
        totals[row[1]] = totals.get(row[1], 0) + (row[2] or 0)
    targets = _targets(totals, (3, 1, 2), 1.5, 2)
    for source, total in totals.items():
        mine = [r for r in found if r.source == source]
        assert {r.source_size for r in mine} == {total}
        assert all(r.target == pytest.approx(targets[source]) for r in mine)
        taken = sum(r.size * r.copies for r in mine)
        assert abs(taken - targets[source]) <= (0.002 * total if len(mine) > 100 else max(r.size for r in mine))
        # The number of documents is balanced too.
        if total and len(mine) > 100:
            expected = len(mine) * targets[source] / total
            assert abs(sum(r.copies for r in mine) - expected) <= 0.1 * len(mine)
    assert all(0 <= r.copies <= 2 for r in found)


def test_equal_input_gives_equal_results_and_seeds_differ(spark, rows):
    first, again, other = (sorted(map(tuple, _mix(spark, rows[:9500], seed=s).collect()), key=repr) for s in (1, 1, 2))
    assert first == again != other


def test_each_document_keeps_its_chance():
    sizes, chances = [5000, 900, 700, 300, 120, 80, 40, 10, 9, 3] * 3, [0.3] * 30
    taken = [0.0] * 30
    for seed in range(4000):
        for i, p in enumerate(mixing.settle_most(sizes, chances, random.Random(seed))):
            taken[i] += p / 4000
    assert all(abs(t - 0.3) < 0.04 for t in taken)
    moved = mixing.settle_most(sizes, chances, random.Random(1))
    assert sum(0 < p < 1 for p in moved) <= 2
    assert sum(moved) == pytest.approx(sum(chances))
    assert sum(p * s for p, s in zip(moved, sizes)) == pytest.approx(sum(p * s for p, s in zip(chances, sizes)))


def test_empty_table(spark, rows):
    df = spark.createDataFrame(rows[:1], "doc_id long, source string, words int, grp string, place int")
    assert mixing.mix_sources(df.where("false"), F.col("words")).collect() == []
