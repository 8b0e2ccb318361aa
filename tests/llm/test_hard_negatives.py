"""Hard negatives against a comparison of all rows, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives

SCHEMA = "id long, label long, vector array<double>, leaf int, anchor string"


def _expected(rows: list[tuple]) -> list[tuple]:
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    found = []
    for a, label, v, *_ in rows:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, r[2])), r[0], r[1]) for r in rows if r[0] != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            found += [(a, positive, i + 1, s[1], -score, -s[0]) for i, s in enumerate(fit)]
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6)) * 60
    vectors = np.floor(centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 6)) * 12)
    vectors[200:420] = vectors[200]  # a large group of equal vectors
    found = [(i, int(i % 7 % 3), v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None, 2.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6]
    found += [(1000 + 10 * i, 1, v, None, None) for i, v in enumerate(odd)]
    return found + [(None, 1, [1.0] * 6, 1, "x"), (2000, None, [1.0] * 6, 1, "x"), found[20], found[21]]


@pytest.mark.parametrize("leaf_rows", [40, 4096])
def test_equal_to_a_comparison_of_all_rows(spark, rows, monkeypatch, leaf_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 32)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(df, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(rows))


def test_subtrees_out_of_reach_are_left_out():
    rng = np.random.default_rng(1)
    centres = np.eye(8) * 100
    rows = np.repeat(centres, 50, axis=0) + rng.normal(size=(400, 8))
    tree = hard_negatives.grow_tree(rows, 60 * hard_negatives.LEAF_ROWS)
    for node in tree:
        node.nearest, node.farthest = (np.full((len(node.points),) * 2, v) for v in (np.inf, -np.inf))
    for number, i, _, gaps in hard_negatives._walk(tree, rows):
        tree[number].nearest[:, i] = np.minimum(tree[number].nearest[:, i], gaps.min(axis=0))
        tree[number].farthest[:, i] = np.maximum(tree[number].farthest[:, i], gaps.max(axis=0))
    homes = hard_negatives._leaves_of(tree, rows)
    anchors = centres[:1]
    reached = {leaf for leaf, _ in hard_negatives.leaves_in_reach(tree, anchors, np.array([[0.0]]), np.array([[20.0]]))}
    assert set(homes[:50]) <= reached and len(reached) < len(set(homes)) / 2


def test_empty_table(spark, rows):
    df = spark.createDataFrame(rows[:1], SCHEMA)
    assert hard_negatives.hard_negatives(df.where("false"), F.col("id") == 0).collect() == []
    assert hard_negatives.hard_negatives(df, F.col("id") == 0).collect() == []
