"""The dataset manifest against a tree built in plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, tree int, place int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple, text: str | None) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the digests before and after each leaf's ancestors."""
    proofs, level = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 3):
            run = [d for d, _ in level[i : i + 3]]
            for j, (_, leaves) in enumerate(level[i : i + 3]):
                for leaf in leaves:
                    proofs[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
            above.append((_hash(*run), [leaf for _, leaves in level[i : i + 3] for leaf in leaves]))
        level = above
    return level[0][0], proofs


def _expected(rows: list[tuple]) -> list[tuple]:
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(row, row[4]), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        sources[name].sort(key=lambda leaf: leaf[:3])
        trees.append(_tree([leaf[2] for leaf in sources[name]]))
    root, above = _tree([t[0] for t in trees])
    found = []
    for name, (subroot, proofs), top in zip(names, trees, above):
        for (*_, leaf, row), proof in zip(sources[name], proofs):
            folded = _leaf(row, row[5])
            for before, after in proof + top:
                folded = _hash(before, folded, after)
            text = "".join(b + a for b, a in proof + top)
            found.append((row[0], leaf, subroot, root, _hash(text), folded, folded == root))
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 1}, {"a": 82, "é": 7, None: 5, "b": 1}, {"hot": 6600, "b": 244, "": 81, "c": 9, "d": 2}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            n += 1
            text = None if i % 11 == 5 else "" if i % 11 == 6 else f"línea {i}\n" * (i % 4 + 1)
            rows.append((n * 7 % 10007, source, None if i % 5 == 0 else "en", i, text, text and text.replace("\n", "") if i % 2 else text, 1, 2))
    rows += [rows[0], rows[0], (None, *rows[0][1:])]
    found = manifest.checked_documents(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_expected(rows), key=repr)


def test_long_texts_clashing_names_and_empty_tables(spark):
    rows = [(i, "s", "en", 1, "long " * 200_000 + str(i), None, 5, 6) for i in range(4)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("root", F.lit("old"))
    found = manifest.manifest(docs, manifest.field_digest(F.col("text")), keep=["doc_id", "tree", "place", "root"])
    assert found.columns == ["doc_id", "tree", "place", "leaf", "subroot", "root", "proof"]
    rows = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(rows) == 4 and all(r.tree == 5 and r.folded == r.root == r.subroot for r in rows)
    assert manifest.checked_documents(docs.where("false")).collect() == []
