"""Exact search for the largest inner products.

Vectors are processed in blocks by descending length. A rotation from a singular value
decomposition puts most of their length into the first components, so a short partial
product plus the Cauchy-Schwarz bound of the rest rules most candidates out; only the
others get their full product. Whole blocks are skipped when even their longest vector
can't reach a query's current k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import hash_sample, written

_BLOCK = "block long, longest double, ids binary, vectors binary"
QUERY_ROWS, CANDIDATE_ROWS, LEADING = 1024, 4096, 24
SAMPLE_ROWS = 5000
"""Rows from which the rotation is computed; it changes the speed, never the result."""


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors of doubles, without vectors that are null or hold nulls, NaN or infinity."""
    value = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v")).where(F.col("id").isNotNull() & finite)


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    sample = [r.v for r in hash_sample(vectors, "id", SAMPLE_ROWS).limit(2 * SAMPLE_ROWS).collect()]
    rows = np.zeros((max(1, len(sample)), size))
    for row, v in zip(rows, sample):
        row[: len(v)] = v
    return np.linalg.svd(rows, full_matrices=True)[2].T


def _blocks(vectors: DataFrame, size: int, rows: int) -> DataFrame:
    """Pack rows into matrices by descending length; shorter vectors are filled up with zeros."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    ordered = vectors.withColumn("length", length).repartitionByRange(F.desc("length"), F.col("id")).sortWithinPartitions(F.desc("length"), "id")

    def pack(batches):
        number, held, left = TaskContext.get().partitionId() << 32, [], 0

        def block():
            nonlocal number, held, left
            ids, matrix = np.concatenate([h[0] for h in held]), np.vstack([h[1] for h in held])
            number, held, left = number + 1, [], 0
            longest = float(np.linalg.norm(matrix[0]))
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([longest]), pa.array([ids.tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())],
                names=["block", "longest", "ids", "vectors"],
            )

        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                lists = part.column("v")
                sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
                matrix = np.zeros((len(part), size))
                matrix[np.arange(size) < sizes[:, None]] = flat
                if left + len(part) > rows:
                    yield block()
                held.append((part.column("id").to_numpy(), matrix))
                left += len(part)
        if held:
            yield block()

    return ordered.select("id", "v").mapInArrow(pack, _BLOCK)


def _compare(k: int, rotation: np.ndarray):
    """Function for mapInArrow: the k best candidates of each query in each pair of blocks."""

    def matrix(data: bytes) -> np.ndarray:
        return np.frombuffer(data).reshape(-1, len(rotation))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                q, c = matrix(r["q_vectors"]), matrix(r["vectors"])
                q_ids, c_ids = np.frombuffer(r["q_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                least = np.frombuffer(r["least"]) if r.get("least") else np.full(len(q), -np.inf)
                lead = min(LEADING, len(rotation))
                q_turned, c_turned = q @ rotation, c @ rotation
                rest = np.outer(np.linalg.norm(q_turned[:, lead:], axis=1), np.linalg.norm(c_turned[:, lead:], axis=1))
                bound = q_turned[:, :lead] @ c_turned[:, :lead].T + rest
                slack = 1e-9 * np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)) + 1e-9
                may = (bound + slack >= least[:, None]) & (q_ids[:, None] != c_ids)
                some = np.flatnonzero(may.any(axis=0))
                if not len(some):
                    continue
                scores = np.where(may[:, some], q @ c[some].T, -np.inf)
                if len(some) > k:
                    floor = np.partition(scores, len(some) - k, axis=1)[:, len(some) - k]
                    scores[scores < np.maximum(floor, least)[:, None]] = -np.inf
                at, found = np.nonzero(scores > -np.inf)
                # Of many equal scores, only the smallest ids can be among the best k.
                order = np.lexsort((c_ids[some[found]], -scores[at, found], at))
                at, found = at[order], found[order]
                best = np.arange(len(at)) - np.searchsorted(at, at) < k
                at, found = at[best], found[best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[at]), pa.array(c_ids[some[found]]), pa.array(scores[at, found]), pa.array(np.full(len(at), r["q_block"])), pa.array(at)],
                    names=["query_id", "id", "score", "q_block", "q_row"],
                )

    return run


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, without itself.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller
    id. Fewer candidates than ``k`` are all returned. Vectors that are null or hold
    nulls, NaN or infinity take no part. Rows with one id are separate candidates, but
    none of them is a candidate for a query of that id. Each row of ``queries`` gets its
    own ``k`` results, also if its id or the whole row is repeated. Products are exact for
    whole numbers up to 2^53.
    """
    found, asked = _usable(candidates, id_col, vector_col), _usable(queries, id_col, vector_col)
    size = found.agg(F.max(F.size("v"))).first()[0] or 1
    size = max(size, asked.agg(F.max(F.size("v"))).first()[0] or 1)
    compare = _compare(k, _rotation(found, size))
    blocks = written(_blocks(found, size, CANDIDATE_ROWS), "vector_blocks")
    asked_blocks = written(_blocks(asked, size, QUERY_ROWS), "query_blocks").select(
        F.col("block").alias("q_block"), F.col("longest").alias("q_longest"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")
    )
    # Ids of queries may repeat, so a query is known by its block and its row in it.
    by_query = Window.partitionBy("q_block", "q_row").orderBy(F.desc("score"), "id")
    pairs = "query_id long, id long, score double, q_block long, q_row long"

    # The longest vectors give each query a first k-th score; nothing below it can be a result.
    first = blocks.orderBy(F.desc("longest"), "block").limit(1)
    seeds = asked_blocks.join(F.broadcast(first)).mapInArrow(compare, pairs)  # one block, CANDIDATE_ROWS rows
    least = seeds.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") == k).select("q_block", "q_row", "score")

    def attach(key, left, right):
        values = np.full(len(left.column("q_ids")[0].as_py()) // 8, -np.inf)
        values[right.column("q_row").to_numpy()] = right.column("score").to_numpy()
        return pa.table({"q_block": [key[0].as_py()], "least": pa.array([values.tobytes()], pa.binary()), "lowest": [float(values.min())]})

    limits = asked_blocks.select("q_block", "q_ids").groupBy("q_block").cogroup(least.groupBy("q_block")).applyInArrow(
        attach, "q_block long, least binary, lowest double"
    )
    asked_blocks = written(asked_blocks.join(limits, "q_block"), "query_limits")
    # Numbers of blocks only: pairs that may hold a result, before any vector moves.
    within = F.col("longest") * F.col("q_longest") * (1 + 1e-9) >= F.col("lowest")
    plan = blocks.select("block", "longest").join(asked_blocks.select("q_block", "q_longest", "lowest"), within).select("block", "q_block")
    joined = plan.join(blocks, "block").join(asked_blocks, "q_block")
    best = joined.select("q_block", "q_ids", "q_vectors", "least", "ids", "vectors").mapInArrow(compare, pairs)
    ranked = best.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, in steps of 1/64."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    in_steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    steps = table.where(finite).select("vec_id", in_steps.alias("steps"))
    best = top_inner_products(steps.where(F.col("vec_id") % 20 == 0), steps, k, "vec_id", "steps")
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
