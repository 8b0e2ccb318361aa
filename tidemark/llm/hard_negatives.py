"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

For each anchor row the best rows of its own label are its positives. The negatives of a
pair are the best rows of other labels within a window of scores below the positive's, so
they are hard but unlikely to be positives with a wrong label.

The search is exact. All vectors are extended by one component to the same length, which
turns an inner product into a distance and a window of scores into a ring around the
anchor. A tree splits the space: each node has several split points, every row belongs to
the nearest one, and for each pair of split points the node stores the least and largest
distance from the one to the rows of the other. A subtree is left out if for some split
point these distances and the ring can't meet. Rows of the leaves that remain are compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import hash_sample, written

SAMPLE_ROWS = 8192
"""Rows from which split points are taken; they change the speed, never the result."""
SPLITS, LEAF_ROWS, ANCHOR_ROWS = 16, 4096, 1024
_SLACK = 1e-6
"""Rounding errors of distances, in parts of the vectors' length."""


@dataclass
class Node:
    """Split points and what lies at each: another node (its number) or a leaf (-1 - its number)."""

    points: np.ndarray
    below: list[int] = field(default_factory=list)
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _split_points(rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` different rows at most, each far from those before it."""
    chosen, gap = [0], _distances(rows, rows[:1])[:, 0]
    while len(chosen) < n and gap.max() > 1e-6 * (1 + np.abs(rows).max()):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def grow_tree(sample: np.ndarray, rows: int) -> list[Node]:
    """Split points for ``rows`` rows like those of ``sample``, down to leaves of about ``LEAF_ROWS``.

    A tree has fewer nodes than the sample has rows, whatever the number of rows.
    """
    tree: list[Node] = []
    leaves = 0

    def grow(part: np.ndarray) -> int:
        nonlocal leaves
        expected = rows * len(part) / len(sample)
        points = _split_points(part, min(SPLITS, int(np.ceil(expected / LEAF_ROWS)))) if len(part) >= 2 * SPLITS else part[:1]
        if len(points) < 2 and tree:
            leaves += 1
            return -leaves
        node = Node(points)
        number = len(tree)
        tree.append(node)
        home = _distances(part, points).argmin(axis=1)
        if len(points) < 2:
            leaves += 1
            node.below = [-leaves]
        else:
            node.below = [grow(part[home == i]) for i in range(len(points))]
        return number

    grow(sample)
    return tree


def _walk(tree: list[Node], rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each node and split point, the places of its rows and their distances to all the node's points."""
    waiting = [(0, np.arange(len(rows)))]
    while waiting:
        number, at = waiting.pop()
        gaps = _distances(rows[at], tree[number].points)
        home = gaps.argmin(axis=1)
        for i, below in enumerate(tree[number].below):
            mine = home == i
            if mine.any():
                yield number, i, at[mine], gaps[mine]
                if below >= 0:
                    waiting.append((below, at[mine]))


def _leaves_of(tree: list[Node], rows: np.ndarray) -> np.ndarray:
    found = np.zeros(len(rows), np.int64)
    for number, i, at, _ in _walk(tree, rows):
        if tree[number].below[i] < 0:
            found[at] = -1 - tree[number].below[i]
    return found


def leaves_in_reach(tree: list[Node], anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf that may hold rows in one of an anchor's rings, with the places of these anchors.

    ``inner`` and ``outer`` hold the bounds of several rings for each anchor.
    """
    waiting = [(0, np.arange(len(anchors)))]
    while waiting:
        number, at = waiting.pop()
        node = tree[number]
        if node.nearest is None:
            continue
        gaps = _distances(anchors[at], node.points)[:, :, None]
        least = np.maximum(gaps - node.farthest, node.nearest - gaps).max(axis=1)
        most = (gaps + node.farthest).min(axis=1)
        meets = ((least[:, :, None] <= outer[at][:, None, :]) & (most[:, :, None] >= inner[at][:, None, :])).any(axis=2)
        for i, below in enumerate(node.below):
            some = at[meets[:, i]]
            if len(some):
                if below < 0:
                    yield -1 - below, some
                else:
                    waiting.append((below, some))


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(lists), size))
    rows[np.arange(size) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return rows


def _level(rows: np.ndarray, longest: float) -> np.ndarray:
    """Extend all rows to the length ``longest``."""
    return np.column_stack([rows, np.sqrt(np.maximum(longest**2 - (rows * rows).sum(axis=1), 0))])


def _pack(rows: DataFrame, size: int, limit: int, apart: bool) -> DataFrame:
    """Rows of one leaf (or of near leaves, if not ``apart``) as matrices of at most ``limit`` rows."""

    def pack(batches):
        number, held = TaskContext.get().partitionId() << 32, []

        def block():
            nonlocal number, held
            whole = pa.Table.from_batches(held).combine_chunks()
            ids, labels, leaf = (whole.column(c).to_numpy() for c in ("id", "label", "leaf"))
            data = _matrix(whole.column("v").chunk(0), size)
            number, held = number + 1, []
            return pa.RecordBatch.from_pydict(
                {"block": [number], "leaf": [leaf[0]], "ids": [ids.tobytes()], "labels": [labels.tobytes()], "leaves": [leaf.tobytes()], "vectors": [data.tobytes()]}
            )

        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            cuts = np.flatnonzero(np.diff(leaf)) + 1 if apart else []
            for start, end in zip([0, *cuts], [*cuts, len(leaf)]):
                if apart and held and held[0].column("leaf")[0].as_py() != leaf[start]:
                    yield block()
                while start < end:
                    stop = min(end, start + limit - sum(h.num_rows for h in held))
                    held.append(batch.slice(start, stop - start))
                    start = stop
                    if sum(h.num_rows for h in held) == limit:
                        yield block()
        if held:
            yield block()

    ordered = rows.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id").select("leaf", "id", "label", "v")
    return ordered.mapInArrow(pack, "block long, leaf long, ids binary, labels binary, leaves binary, vectors binary")


class _Index:
    """The rows of a table in the leaves of a tree."""

    def __init__(self, rows: DataFrame):
        squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
        count, size, square = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(squares)).first()
        self.size, longest = max(1, size or 1), float(np.sqrt(square or 0))
        self.longest, size = longest, self.size
        sample = [r.v for r in hash_sample(rows, "id", SAMPLE_ROWS).select("v").limit(2 * SAMPLE_ROWS).collect()]
        tree = grow_tree(_level(_matrix(pa.array(sample or [[0.0]], pa.list_(pa.float64())), size), longest), max(1, count))

        def place(batches):
            for b in batches:
                leaf = _leaves_of(tree, _level(_matrix(b.column("v"), size), longest))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf)], names=[*b.schema.names, "leaf"])

        placed = rows.mapInArrow(place, "id long, label long, anchor boolean, v array<double>, leaf long")
        self.rows = written(placed, "tree_rows")
        self.blocks = written(_pack(self.rows, size, LEAF_ROWS, True), "tree_leaves")

        def reach(batches):
            for b in batches:
                for data in b.column("vectors"):
                    block = _level(np.frombuffer(data.as_py()).reshape(-1, size), longest)
                    for number, i, _, gaps in _walk(tree, block):
                        n = gaps.shape[1]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(n, number)), pa.array(np.arange(n)), pa.array(np.full(n, i)), pa.array(gaps.min(axis=0)), pa.array(gaps.max(axis=0))],
                            names=["node", "point", "child", "nearest", "farthest"],
                        )

        found = self.blocks.select("vectors").mapInArrow(reach, "node long, point long, child long, nearest double, farthest double")
        # A row per node and pair of its split points, so never more than SPLITS times the sample.
        for r in found.groupBy("node", "point", "child").agg(F.min("nearest").alias("low"), F.max("farthest").alias("high")).collect():
            node = tree[r.node]
            if node.nearest is None:
                node.nearest, node.farthest = (np.full((len(node.points),) * 2, v) for v in (np.inf, -np.inf))
            node.nearest[r.point, r.child], node.farthest[r.point, r.child] = r.low, r.high
        self.tree = tree


_FOUND = "a_block long, a_row long, anchor_id long, slot long, id long, score double"


def _attach(anchors: DataFrame, values: DataFrame, name: str, slots: int) -> DataFrame:
    """Put ``value`` of each anchor and slot into the matrix ``name`` of its block; others are -infinity."""
    kept = [f for f in anchors.schema if f.name != name]
    names = [f.name for f in kept]

    def attach(_, left, right):
        rows = len(left.column("a_ids")[0].as_py()) // 8
        matrix = np.full((rows, slots), -np.inf)
        matrix[right.column("a_row").to_numpy(), right.column("slot").to_numpy()] = right.column("value").to_numpy()
        return left.select(names).append_column(name, pa.array([matrix.tobytes()], pa.binary()))

    schema = anchors.select(*names).withColumn(name, F.lit(None).cast("binary")).schema
    return anchors.groupBy("a_block").cogroup(values.groupBy("a_block")).applyInArrow(attach, schema)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("a_block", "a_row", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(index: _Index, anchors: DataFrame, k: int, slots: int, window: tuple[int, int] | None) -> DataFrame:
    """The ``k`` best rows for each anchor and slot.

    Without ``window``, rows of the anchor's label; with it, rows of other labels that score
    between these percentages of the slot's base.
    """
    tree, size, longest = index.tree, index.size, index.longest

    def values(row: dict) -> tuple[np.ndarray, ...]:
        vectors = np.frombuffer(row["a_vectors"]).reshape(-1, size)
        blank = np.full((len(vectors), slots), -np.inf)
        bases, floors = (np.frombuffer(row[c]).reshape(-1, slots) if row[c] else blank for c in ("bases", "floors"))
        return vectors, bases, floors

    def reachable(home: bool):
        def run(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    vectors, bases, floors = values(row)
                    if home:
                        leaves = np.frombuffer(row["a_leaves"], np.int64)
                        found = [(leaf, np.flatnonzero(leaves == leaf)) for leaf in np.unique(leaves)]
                    else:
                        low, high = (floors, np.full_like(floors, np.inf)) if window is None else (np.maximum(floors, bases * window[0] / 100), bases * window[1] / 100)
                        used = low <= high if window is None else (low <= high) & np.isfinite(bases)
                        squares = (vectors * vectors).sum(axis=1)[:, None] + longest**2
                        slack = _SLACK * np.sqrt(squares)
                        inner = np.where(used, np.sqrt(np.maximum(squares - 2 * high, 0)) - slack, np.inf)
                        outer = np.where(used, np.sqrt(np.maximum(squares - 2 * low, 0)) + slack, -np.inf)
                        found = list(leaves_in_reach(tree, np.column_stack([vectors, np.zeros(len(vectors))]), inner, outer))
                    if found:
                        yield pa.RecordBatch.from_pydict(
                            {"a_block": [row["a_block"]] * len(found), "leaf": [int(f[0]) for f in found], "a_rows": [f[1].astype(np.int64).tobytes() for f in found]}
                        )

        return run

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                at = np.frombuffer(row["a_rows"], np.int64)
                vectors, bases, floors = (m[at] for m in values(row))
                a_ids, a_labels = (np.frombuffer(row[c], np.int64)[at] for c in ("a_ids", "a_labels"))
                ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
                scores = vectors @ np.frombuffer(row["vectors"]).reshape(-1, size).T
                fits = (a_labels[:, None] == labels) == (window is None)
                fits &= a_ids[:, None] != ids
                for slot in range(slots):
                    mine = fits & (scores >= floors[:, slot, None])
                    if window is not None:
                        base = bases[:, slot, None]
                        mine &= (100 * scores >= window[0] * base) & (100 * scores <= window[1] * base) & np.isfinite(base)
                    left = np.where(mine, scores, -np.inf)
                    if len(ids) > k:
                        mine &= left >= np.partition(left, len(ids) - k, axis=1)[:, len(ids) - k, None]
                    who, what = np.nonzero(mine)
                    # Of many equal scores, only the smallest ids can be among the best k.
                    order = np.lexsort((ids[what], -scores[who, what], who))
                    who, what = who[order], what[order]
                    best = np.arange(len(who)) - np.searchsorted(who, who) < k
                    who, what = who[best], what[best]
                    yield pa.RecordBatch.from_pydict(
                        {"a_block": np.full(len(who), row["a_block"]), "a_row": at[who], "anchor_id": a_ids[who], "slot": np.full(len(who), slot), "id": ids[what], "score": scores[who, what]}
                    )

    def run(asked: DataFrame, home: bool) -> DataFrame:
        pairs = asked.mapInArrow(reachable(home), "a_block long, leaf long, a_rows binary")
        pairs = pairs.join(index.blocks.select("leaf", "block"), "leaf").select("a_block", "a_rows", "block")
        joined = pairs.join(index.blocks.select("block", "ids", "labels", "vectors"), "block").join(asked, "a_block")
        return _best(joined.mapInArrow(compare, _FOUND), k)

    # The anchor's own leaf gives a first k-th score, which narrows its rings.
    floors = run(anchors, True).where(F.col("rank") == k).select("a_block", "a_row", "slot", F.col("score").alias("value"))
    return run(written(_attach(anchors, floors, "floors", slots), "anchor_floors"), False)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "id",
    label_col: str = "label",
    vector_col: str = "vector",
) -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores are inner products; higher ones come
    first, ties by smaller id. A negative has another label than the anchor and a score
    between the percentages ``window`` of the positive's. ``anchor`` tells which rows are
    anchors; ids and labels are whole numbers.

    Rows whose id, label or vector is null, or whose vector holds nulls, NaN or infinity,
    take no part. Rows with one id are separate candidates, but never for an anchor of that
    id; a repeated anchor gets its results each time. Fewer rows than asked for are all
    returned, an empty table gives an empty result. Scores are exact for whole numbers up to
    2^53 / 100.
    """
    value = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"), value.alias("v"))
    index = _Index(usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite))

    packed = _pack(index.rows.where("anchor"), index.size, ANCHOR_ROWS, False)
    anchors = written(packed.select(
        F.col("block").alias("a_block"), F.col("ids").alias("a_ids"), F.col("labels").alias("a_labels"), F.col("leaves").alias("a_leaves"), F.col("vectors").alias("a_vectors"),
        F.lit(None).cast("binary").alias("bases"), F.lit(None).cast("binary").alias("floors"),
    ), "anchor_blocks")
    found = _search(index, anchors, positives, 1, None)
    found = written(found.select("a_block", "a_row", (F.col("rank") - 1).cast("long").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    asked = written(_attach(anchors, found.select("a_block", "a_row", "slot", F.col("positive_score").alias("value")), "bases", positives), "anchor_bases")
    worst = _search(index, asked, negatives, positives, window)
    result = worst.join(found, ["a_block", "a_row", "slot"])
    return result.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = embeddings.where(finite).select("vec_id", "label", steps.alias("steps"))
    found = hard_negatives(rows, F.col("vec_id") % 50 == 0, id_col="vec_id", vector_col="steps")
    scores = [F.col(c).cast("long").alias(c) for c in ("positive_score", "negative_score")]
    return found.select("anchor_id", "positive_id", "rank", "negative_id", *scores)
