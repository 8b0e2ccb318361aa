"""Join of texts whose sets of word shingles are similar.

Two sets with a Jaccard similarity of at least 3/4 share at least 3/4 of the larger one,
so they share a token among the first quarter of each, in any common order. Tokens are
ordered from rare to frequent. A document whose first quarter would still meet many
others takes a longer prefix and in return asks for as many more shared prefix tokens.
How many a pair has to share follows from both sizes. Only pairs that pass are compared
in full.

Copies with equal sets count as one node throughout. Most pairs of a large group never
need a comparison: each member is first compared with one other, and after that only
members that are still apart. Where many of them share a token, pairs are not listed at
all: the sets come together in blocks, and each block gives just the links that join
components, fewer than it has sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.texts import RollingHash, mix, slices, text_bytes, written

WORDS = 5
SHARE = (3, 4)
"""Least Jaccard similarity of a link, as a fraction."""
MOST_MATCHES = 4
ASKED_PART = 6
"""A pair is asked for this part of the prefix tokens that it could be asked for.

Asking for more rules out more pairs but looks at more frequent tokens. The result is the same."""
FREQUENT = 64
"""Sets that share a token of more sets than this are compared in blocks instead of by pairs."""
BLOCK_TOKENS = 1 << 19
"""Tokens of the sets in one block; a single larger set makes its block larger."""
CELL_BITS, CHUNK = 20, 8192
PLACE_BITS = 24
POSTINGS_HELD = 1_000_000
NO_ID = (1 << 63) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; shorter texts have one of all their words."""
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = RollingHash(data).ranges(starts, ends)
    edges = np.searchsorted(starts, bounds)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i in range(WORDS if len(runs) else 0):
        runs = mix(runs + words[i : len(words) - WORDS + 1 + i])
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a : b - WORDS + 1]))
        else:
            total = np.zeros(min(1, b - a), np.uint64)
            for w in words[a:b]:
                total = mix(total + w)
            sets.append(total)
    return sets


def set_key(hashes: np.ndarray) -> int:
    """One number for a whole set, whatever its order."""
    return int(mix(np.array([mix(hashes + np.uint64(7)).sum(dtype=np.uint64)]))[0].astype(np.int64))


def _summarise(texts: DataFrame) -> DataFrame:
    """A row per document with its set's key and size, and per task the counts of token cells."""

    def run(batches):
        cells = np.zeros(1 << CELL_BITS, np.uint32)
        names = ["id", "n", "key", "chunk", "counts"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"))
            if any(len(s) for s in sets):
                cells += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells)).astype(np.uint32)
            rows = [part.column("id"), [len(s) for s in sets], [set_key(s) if len(s) else None for s in sets], [None] * len(sets), [None] * len(sets)]
            yield pa.RecordBatch.from_arrays([pa.array(r, t) if isinstance(r, list) else r for r, t in zip(rows, types)], names=names)
        parts = cells.reshape(-1, CHUNK)
        used = np.flatnonzero(parts.any(axis=1)).tolist()
        empty = [None] * len(used)
        rows = [empty, empty, empty, used, [parts[i].tobytes() for i in used]]
        yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], names=names)

    return texts.mapInArrow(run, "id long, n long, key long, chunk int, counts binary")


def _cell_counts(summary: DataFrame) -> np.ndarray:
    """How many sets hold a token of each cell: a table of fixed size, added up by chunk."""

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([v.astype(np.float32).tobytes() for v in total.values()], pa.binary())], names=["chunk", "counts"]
        )

    cells = np.zeros((1 << CELL_BITS) // CHUNK * CHUNK, np.float32).reshape(-1, CHUNK)
    rows = summary.where(F.col("chunk").isNotNull()).select("chunk", "counts").repartition("chunk")
    for r in rows.mapInArrow(add, "chunk int, counts binary").collect():
        cells[r.chunk] = np.frombuffer(r.counts, np.float32)
    return cells.ravel()


def choose_prefix(hashes: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix tokens of a set and how many of them a partner has to share.

    Each further match asked for adds one token to the prefix and rules out most of the
    candidates that share frequent tokens by chance.
    """
    n = len(hashes)
    common = -(-n * SHARE[0] // SHARE[1])  # what a partner shares at least
    order = np.lexsort((hashes, frequency))
    shortest, most = n - common, min(MOST_MATCHES, common)
    load = np.cumsum(frequency[order[: shortest + most]])
    cost = [load[shortest + m - 1] / 4.0 ** (m - 1) + 8.0 * m for m in range(1, most + 1)]
    matches = int(np.argmin(cost)) + 1
    return hashes[order[: shortest + matches]], matches


def _close_sizes(a: str, b: str):
    """Whether two sets of these sizes can be similar enough at all."""
    return F.least(a, b) * SHARE[1] >= F.greatest(a, b) * SHARE[0]


def _least_shared(both: str, size: str, matches: str) -> str:
    """Prefix tokens that a set shares with another one at least, if they share ``both`` in all.

    Behind its prefix a set has only so many tokens left to share.
    """
    return f"{both} - ceil({SHARE[0]} * {size} / {SHARE[1]}) + {matches}"


def _postings(texts: DataFrame, cells: np.ndarray, buckets: int) -> DataFrame:
    """Prefix tokens of each distinct set, packed by bucket of the token."""
    sent = texts.sparkSession.sparkContext.broadcast(np.maximum(cells - np.median(cells), 0).astype(np.float32))  # 4 MB, fixed

    def run(batches):
        cells, seen, held, size = sent.value, set(), [], 0

        def flush():
            tokens, keys, sizes, places = (np.concatenate([h[i] for h in held]) for i in range(4))
            bucket = ((tokens >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts)).tolist()
            columns = [[x[order[cuts[b] : cuts[b + 1]]].tobytes() for b in full] for x in (tokens.astype(np.uint32), keys, sizes, places)]
            arrays = [pa.array(full, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)]
            return pa.RecordBatch.from_arrays(arrays, names=["bucket", "tokens", "keys", "sizes", "places"])

        for part in slices(batches, "text"):
            for hashes in shingle_sets(part.column("text")):
                if not len(hashes) or (key := set_key(hashes)) in seen:
                    continue
                if len(seen) < 1_000_000:  # only saves work; equal sets are merged later anyway
                    seen.add(key)
                prefix, matches = choose_prefix(hashes, cells[(hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)])
                mark = len(hashes) * 8 + matches
                held.append((prefix, np.full(len(prefix), key, np.int64), np.full(len(prefix), mark, np.int64), np.arange(len(prefix), dtype=np.int32)))
                size += len(prefix)
            if size >= POSTINGS_HELD:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return texts.select("text").mapInArrow(run, "bucket int, tokens binary, keys binary, sizes binary, places binary")


def _shared_tokens(postings: DataFrame) -> DataFrame:
    """Postings of the tokens that at least two different sets have in their prefixes."""

    def run(key, table):
        packed = (("tokens", np.uint32), ("keys", np.int64), ("sizes", np.int64), ("places", np.int32))
        tokens, keys, sizes, places = (np.concatenate([np.frombuffer(x, t) for x in table.column(c).to_pylist()]) for c, t in packed)
        order = np.lexsort((keys, tokens))
        tokens, keys, sizes, places = tokens[order], keys[order], sizes[order], places[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1])
        tokens, keys, sizes, places = tokens[new], keys[new], sizes[new], places[new]
        same = tokens[1:] == tokens[:-1]
        shared = np.zeros(len(tokens), bool)
        shared[1:] |= same
        shared[:-1] |= same
        token = (np.int64(key[0].as_py()) << np.int64(32)) + tokens[shared].astype(np.int64)
        sizes, matches = np.divmod(sizes[shared], 8)
        return pa.table({"token": token, "key": keys[shared], "size": sizes, "matches": matches.astype(np.int16), "place": places[shared]})

    return postings.groupBy("bucket").applyInArrow(run, "token long, key long, size long, matches short, place int")


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that share enough of their prefix tokens.

    ``met`` has a row for each token that two sets share, with both sides' columns of the
    postings. The closer two sizes are, the more tokens similar sets share. So a pair looks
    only at the rarer part of both prefixes, and still has to share several tokens there.
    """
    both = f"ceil({SHARE[0]} * (size_a + size_b) / {sum(SHARE)})"
    most = f"least({', '.join(_least_shared(both, f'size_{x}', f'matches_{x}') for x in 'ab')})"
    asked = f"greatest(least(matches_a, matches_b), ceil({most} / {ASKED_PART}))"
    met = met.where(_close_sizes("size_a", "size_b"))
    met = met.where(f"place_a < size_a - {both} + {asked} and place_b < size_b - {both} + {asked}")
    pairs = met.groupBy(F.col("key_a").alias("a"), F.col("key_b").alias("b")).agg(F.count("*").alias("n"), F.first(F.expr(asked)).alias("asked"))
    return pairs.where("n >= asked").select("a", "b")


def _with_first_holder(postings: DataFrame) -> DataFrame:
    """Each set beside the one with the smallest key that has the same token."""
    fields = ("key", "size", "matches", "place")
    met = postings.withColumn("first", F.min(F.struct(*fields)).over(Window.partitionBy("token")))
    return met.select(*(F.col(f"first.{c}").alias(f"{c}_a") for c in fields), *(F.col(c).alias(f"{c}_b") for c in fields)).where("key_a < key_b")


def _still_apart(postings: DataFrame) -> DataFrame:
    """All pairs of sets with the same token and different components."""
    left, right = (postings.select("token", *(F.col(c).alias(f"{c}_{side}") for c in postings.columns if c != "token")) for side in "ab")
    return left.join(right, "token").where("key_a < key_b and component_a <> component_b")


def _neighbourhoods(postings: DataFrame) -> DataFrame:
    """Groups of sets such that any two that share a token are together in at least one.

    A group per token would hold the members of a large group once for each token they
    share. So tokens that occur together take the name of the smallest one near them.
    """
    named = postings.withColumn("near", F.min("token").over(Window.partitionBy("key")))
    named = named.withColumn("near", F.min("near").over(Window.partitionBy("token")))
    return named.select("near", "key", "component", "size").distinct()


def joining_links(sets: list[np.ndarray], components: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Positions of similar sets, just enough of them to join all components that links join.

    With two different ``blocks``, only sets of different blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(token, kind="stable")]
    begins = np.cumsum(holders) - holders
    _, label = np.unique(components, return_inverse=True)
    across, links = blocks.min() != blocks.max(), []
    # One side of a pair to be joined is outside the largest component.
    for i in np.flatnonzero(label != np.bincount(label).argmax()).tolist():
        own = token[ends[i] - sizes[i] : ends[i]]
        counts = holders[own]
        places = np.arange(counts.sum()) + np.repeat(begins[own] - np.cumsum(counts) + counts, counts)
        both = np.bincount(holder[places], minlength=len(sets))
        similar = (both * sum(SHARE) >= SHARE[0] * (sizes + sizes[i])) & (label != label[i])
        if across:
            similar &= blocks != blocks[i]
        for j in np.flatnonzero(similar).tolist():
            if label[j] != label[i]:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def _links_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join the components of each neighbourhood, found block against block."""

    def run(table):
        keys = table.column("key").to_numpy()
        found = joining_links([_tokens(x) for x in table.column("hashes").to_pylist()], table.column("component").to_numpy(), table.column("block").to_numpy())
        return pa.table({side: pa.array([keys[pair[i]] for pair in found], pa.int64()) for i, side in enumerate("ab")})

    totals = members.groupBy("near").agg(F.ceil(F.sum("size") / BLOCK_TOKENS).alias("blocks"))
    dealt = members.join(totals, "near").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    dealt = dealt.join(sets, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return dealt.select("near", "low", "high", "key", "component", "block", "hashes").groupBy("near", "low", "high").applyInArrow(run, "a long, b long")


def _place(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ mix(ids.view(np.uint64))) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _sets_of(texts: DataFrame, keys: DataFrame, owners: DataFrame) -> DataFrame:
    """Shingles of the sets with these keys; ``owners`` names a row that has each.

    A bitmap of fixed size says which rows can be wanted, so the others never leave
    their task. With very many keys it lets more through, and the joins drop them.
    """

    def places(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_place(batch.column("key").to_numpy(), batch.column("id").to_numpy()))], names=["place"])

    wanted = keys.distinct().join(owners, "key")
    words = wanted.select("key", "id").mapInArrow(places, "place long").groupBy(F.expr("shiftright(place, 5)").alias("w"))
    found = words.agg(F.expr("bit_or(shiftleft(1L, cast(place % 32 as int)))").alias("b")).toPandas()  # 2^PLACE_BITS / 32 rows at most
    bitmap = np.zeros(1 << (PLACE_BITS - 5), np.int64)
    bitmap[found["w"].to_numpy(np.int64)] = found["b"].to_numpy(np.int64)
    sent = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        bitmap, seen = sent.value, set()
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"))
            keys = np.array([set_key(s) if len(s) else 0 for s in sets], np.int64)
            place = _place(keys, part.column("id").to_numpy())
            rows = {}
            for i in np.flatnonzero(bitmap[place >> 5] >> (place & 31) & 1).tolist():
                if len(sets[i]) and int(keys[i]) not in seen:
                    seen.add(int(keys[i]))
                    # 48 bits tell the tokens of two texts apart.
                    rows[int(keys[i])] = np.ascontiguousarray(sets[i].view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), pa.array(list(rows.values()), pa.binary())], names=["key", "hashes"])

    return written(texts.mapInArrow(run, "key long, hashes binary"), "wanted_sets")


def _tokens(packed: bytes) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    full = np.zeros((len(parts), 8), np.uint8)
    full[:, 2:] = parts
    return full.view(np.uint64).ravel()


def _keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("key"))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar enough."""

    def run(batches):
        for batch in batches:
            rows = []
            for a, b, x, y in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "x", "y"))):
                x, y = _tokens(x), _tokens(y)
                both = len(np.intersect1d(x, y, assume_unique=True))
                if both * SHARE[1] >= SHARE[0] * (len(x) + len(y) - both):
                    rows.append((a, b))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], names=["a", "b"])

    one = sets.select(F.col("key").alias("a"), F.col("hashes").alias("x"))
    other = sets.select(F.col("key").alias("b"), F.col("hashes").alias("y"))
    return pairs.select("a", "b").join(one, "a").join(other, "b").mapInArrow(run, "a long, b long")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sets and link components of all texts.

    Returns a row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the
    smallest id that links reach. Null, empty and blank texts have no shingles and are
    linked with nothing. Rows may share an id; a row without an id has the component of
    its partners, or null.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with_ids = texts.withColumn("id", F.coalesce("id", F.lit(NO_ID)))
    summary = written(_summarise(texts), "shingle_sets")
    rows = summary.where(F.col("chunk").isNull()).select("id", "n", "key")
    total = rows.agg(F.sum("n")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 4, int(total // 1_000_000) + 1)
    shared = written(_shared_tokens(_postings(texts, _cell_counts(summary), buckets)), "shared_tokens")
    owners = rows.where("key is not null").groupBy("key").agg(F.min(F.coalesce("id", F.lit(NO_ID))).alias("id"))

    first = written(_candidates(_with_first_holder(shared)), "first_pairs")
    links = written(_links(first, _sets_of(with_ids, _keys(first), owners)), "first_links")
    groups = written(connected_components(links), "first_components")

    # Members that are still apart: every pair of them that shares enough prefix tokens.
    grouped = shared.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    by_token = Window.partitionBy("token")
    around = {"low": F.min("component"), "high": F.max("component"), "holders": F.count("*")}
    apart = grouped.withColumns({name: value.over(by_token) for name, value in around.items()}).where("low <> high")
    apart = written(apart.drop("low", "high"), "tokens_apart")
    members = written(_neighbourhoods(apart.where(F.col("holders") > FREQUENT)), "neighbourhoods")
    pairs = _candidates(_still_apart(apart.where(F.col("holders") <= FREQUENT).drop("holders")))
    pairs = written(pairs.join(first, ["a", "b"], "left_anti"), "further_pairs")
    sets = _sets_of(with_ids, _keys(pairs).unionAll(members.select("key")), owners)
    further = written(_links(pairs, sets).unionAll(_links_in_blocks(members, sets)), "further_links")
    groups = connected_components(links.unionAll(further))

    keyed = rows.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = keyed.where("key is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return keyed.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
