"""Mix the sources of a corpus to target weights by balanced sampling.

Each source gets a share of all words by its weight, so each of its documents is expected
so many times: whole copies are taken for certain, and the fraction left is the chance of
one more. The cube method settles these chances. It moves the chances of three documents at
a time along the direction that leaves both the expected words and the expected number of
documents as they are, until one of the three is settled; the direction's sign is drawn so
that every document keeps its chance. Runs of documents are settled side by side, each
leaves at most two open, and these meet in the next round. What is open in the end is
settled together with a few documents held back for it, so that the words come out right.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.places import numbered
from tidemark.llm.texts import written

WORDS = r"[^\x20\x09-\x0D]+"
RUN, MERGED = 4096, 1024
"""Documents settled in one go, and runs whose open documents meet in the next round."""
HELD_BACK = 256
"""Most documents of a source (a quarter of a small one) that are settled last."""
_EDGE = 1e-9


def settle_most(sizes: Sequence[int], chances: Sequence[float], rng: random.Random) -> list[float]:
    """Chances after the flight: all 0 or 1 but two at most, with equal sums of chances and of expected sizes."""
    chances = list(chances)
    waiting = sorted((i for i, p in enumerate(chances) if 0 < p < 1), key=lambda i: (sizes[i], -i))
    trio = [waiting.pop() for _ in range(min(3, len(waiting)))]
    while len(trio) == 3:
        a, b, c = (sizes[i] for i in trio)
        move = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        reach = []
        for sign in (1, -1):
            room = [((1 - chances[i]) if sign * m > 0 else chances[i]) / abs(m) for i, m in zip(trio, move) if m]
            reach.append(min(room))
        forth = rng.random() * (reach[0] + reach[1]) < reach[1]
        step = reach[0] if forth else -reach[1]
        still = []
        for i, m in zip(trio, move):
            p = chances[i] + step * m
            chances[i] = 0.0 if p < _EDGE else 1.0 if p > 1 - _EDGE else p
            if 0 < chances[i] < 1:
                still.append(i)
        trio = still
        while len(trio) < 3 and waiting:
            trio.append(waiting.pop())
    return chances


def settle_rest(sizes: Sequence[int], chances: Sequence[float], rng: random.Random) -> list[float]:
    """Settle every chance so that the sizes taken come as near their expected sum as the small ones allow.

    Goes from large to small and takes each with the chance that the words still wanted
    have among the words still to come, unless only one choice can lead to the goal.
    """
    chances = list(chances)
    open_ones = sorted((i for i, p in enumerate(chances) if 0 < p < 1), key=lambda i: (-sizes[i], i))
    goal, left = sum(chances[i] * sizes[i] for i in open_ones), sum(sizes[i] for i in open_ones)
    for i in open_ones:
        size, drawn = sizes[i], rng.random()
        left -= size
        over, short = max(0.0, size - goal), max(0.0, goal - left)
        take = over < short if over or short else drawn * (left + size) < goal
        chances[i] = float(take)
        goal -= size * take
    return chances


def _settle(rows: DataFrame, run: Column, seed: int, last: bool = False) -> DataFrame:
    """Settle the rows of each source and run; rows with ``held`` wait for the last time."""
    schema = rows.schema

    def work(key, table):
        order = table.sort_by([("place", "ascending")])
        sizes, chances, held = (order.column(c).to_pylist() for c in ("size", "chance", "held"))
        rng = random.Random(f"{seed} {key[0].as_py()!r} {key[1].as_py()} {last}")
        flying = [0.0 if h else p for p, h in zip(chances, held)]
        moved = settle_most(sizes, flying, rng)
        chances = [p if h else m for p, h, m in zip(chances, held, moved)]
        if last:
            chances = settle_rest(sizes, chances, rng)
        return order.set_column(order.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))

    names = schema.names
    grouped = rows.withColumn("run", run).groupBy("grp", "run")
    return grouped.applyInArrow(lambda key, table: work(key, table.select(names)), schema)


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``grp``, ``total`` and ``target`` for each source with its ``total`` size.

    The targets share ``share`` times all sizes by weight. None exceeds ``most`` times its
    source; what such a source can't take goes to the others by weight. Weights repeat over
    the sources by name, null last.
    """
    placed = numbered(totals, F.lit(0), [F.col("grp").isNull(), F.col("grp")], F.struct("grp", "total"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    sources = written(placed.select("value.*", weight.alias("weight"), (F.col("value.total") * float(most)).alias("cap")), "mix_sources")
    everything, all_weights = sources.agg(F.sum("total"), F.sum("weight")).first()
    level, full = share * (everything or 0) / (all_weights or 1), -1
    while True:
        capped = F.col("cap") <= F.col("weight") * level
        taken, open_weight, n = sources.agg(F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if n == full or not open_weight:
            break
        level, full = (share * everything - (taken or 0)) / open_weight, n
    return sources.select("grp", "total", F.least(F.col("cap"), F.col("weight") * level).alias("target"))


def mix_sources(
    rows: DataFrame,
    size: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: Sequence[float] = (1,),
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 1,
    keep: list[str] | None = None,
) -> DataFrame:
    """How many ``copies`` of each row the mix takes, with ``size``, ``source_size`` and ``target``.

    See ``source_targets`` for ``weights``, ``share`` and ``most``. A row is taken whole, at
    most ``most`` times (rounded up). The columns in ``keep`` (only the id, if not given) pass
    through, except those named like a new one. Equal input gives equal results.

    A null source is a source of its own, a null size counts as 0, and repeated rows are
    drawn one by one. Rows of size 0 never count towards a target. An empty table gives an
    empty result.
    """
    new = ("size", "source_size", "target", "copies")
    kept = [c for c in ([id_col] if keep is None else keep) if c not in new]
    named = rows.select(F.col(source_col).alias("grp"), F.col(id_col).alias("id"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.struct(F.lit(0).alias("_"), *kept).alias("row"))
    named = written(named, "mix_sizes")
    targets = source_targets(named.groupBy("grp").agg(F.sum("size").alias("total")), weights, share, most)
    targets = targets.withColumnRenamed("grp", "t")

    # In an order without meaning, so that every run is a fair sample of its source.
    placed = numbered(named, F.col("grp"), [F.xxhash64(F.lit(seed), "id", "size"), F.col("id"), F.col("size")], F.struct("size", "row"))
    expected = placed.join(targets, F.col("grp").eqNullSafe(F.col("t"))).withColumn("times", F.when(F.col("total") > 0, F.col("target") / F.col("total")).otherwise(0.0))
    whole = F.floor(F.col("times") + _EDGE)
    chance = F.col("times") - whole
    held = F.col("place") < F.least(F.lit(HELD_BACK), F.ceil(F.col("members") / 4))
    state = expected.select(
        "grp", "place", "members", "value", "total", "target", whole.alias("whole"), F.col("value.size").alias("size"),
        F.when(chance > _EDGE, chance).otherwise(0.0).alias("chance"), held.alias("held"),
    )
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    largest = state.agg(F.max("members")).first()[0] or 0
    settled, length = [], RUN
    while True:
        state = written(_settle(state, F.floor(F.col("place") / length), seed), "mix_round")
        settled.append(state.where(~is_open))
        state = state.where(is_open)
        if largest <= length * MERGED:
            break
        length *= MERGED
    settled.append(written(_settle(state, F.lit(0), seed, last=True), "mix_round"))
    result = settled[0]
    for part in settled[1:]:
        result = result.unionAll(part)
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return result.select(*[F.col("value.row")[c].alias(c) for c in kept], "size", F.col("total").alias("source_size"), "target", copies.alias("copies"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the documents to one and a half times their words, sources weighing 3, 1 and 2 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = mix_sources(docs, F.regexp_count("text", F.lit(WORDS)), weights=(3, 1, 2), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
