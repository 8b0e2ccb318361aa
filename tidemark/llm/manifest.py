"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of each group (a source, a shard) are the leaves of a tree in which every three
consecutive nodes have one parent; the roots of the groups form the same kind of tree,
whose root stands for the dataset. A proof holds the digests beside the way from a leaf to
the root, so anybody who knows the root can check one row without the others.

Each node is labelled with the interval of leaves it covers. The ancestors of a leaf are
the nodes whose intervals contain its place, and its siblings on a level are the nodes
that fill the rest of the parent's interval. To find them with few and even joins, the
levels are cut into bands of ``BAND``: the nodes of one band above a run of 3^BAND
neighbours travel together, and proofs are handed down from band to band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.places import numbered
from tidemark.llm.texts import written

FAN_OUT, BAND = 3, 3
_RUN = FAN_OUT**BAND
_NODE = "array<struct<lo:long,hi:long,digest:string>>"
_PROOF = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of texts laid end to end."""
    return F.sha2(F.concat(*values), 256)


def field_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs if the leaf was changed."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def proof_text(proof: Column) -> Column:
    """All digests of a proof laid end to end, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _parents(nodes: Column) -> Column:
    """The next level: a parent for each three nodes, covering their joined intervals."""

    def parent(i: Column) -> Column:
        run = F.slice(nodes, i * FAN_OUT + 1, FAN_OUT)
        children = F.array_join(F.transform(run, lambda n: n["digest"]), "")
        return F.struct(run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"), F.sha2(children, 256).alias("digest"))

    count = F.ceil(F.size(nodes) / FAN_OUT).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), parent)


def _run_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """For each run of neighbours on one level, its nodes on the levels of this band.

    ``height`` is how many levels lie below. A tree that has its root already keeps it.
    """
    runs = nodes.groupBy("tree", F.floor(F.col("place") / _RUN).alias("run")).agg(
        F.first("members").alias("members"), F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).cast(_NODE).alias("level_0")
    )
    for level in range(BAND):
        below = F.col(f"level_{level}")
        # A level with more than one node in the whole tree has another one above it.
        goes_on = F.col("members") > FAN_OUT ** (height + level)
        runs = runs.withColumn(f"level_{level + 1}", F.when(goes_on, _parents(below)).otherwise(F.lit(None).cast(_NODE)))
    levels = [F.col(f"level_{i}") for i in range(BAND + 1)]
    return runs.select("tree", "run", "members", F.filter(F.array(*levels), lambda n: n.isNotNull()).alias("levels"))


def _steps(levels: Column, lo: Column) -> Column:
    """The digests beside the way up from the node that starts at leaf ``lo``, level by level."""

    def step(i: Column) -> Column:
        parent = F.get(F.filter(F.get(levels, i + 1), lambda n: (n["lo"] <= lo) & (lo < n["hi"])), F.lit(0))
        family = F.filter(F.get(levels, i), lambda n: (n["lo"] >= parent["lo"]) & (n["hi"] <= parent["hi"]))
        before = F.transform(F.filter(family, lambda n: n["hi"] <= lo), lambda n: n["digest"])
        after = F.transform(F.filter(family, lambda n: n["lo"] > lo), lambda n: n["digest"])
        return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))

    above = F.transform(F.sequence(F.lit(0), F.greatest(F.size(levels) - 2, F.lit(0))), step)
    return F.when(F.size(levels) > 1, above).otherwise(F.array().cast(_PROOF)).cast(_PROOF)


def _same_run(run: DataFrame, tree: str, number: Column) -> Column:
    return F.col(tree).eqNullSafe(run["tree"]) & (number == run["run"])


def _proofs(leaves: DataFrame, top: bool = False) -> DataFrame:
    """``tree``, ``place``, ``value``, ``subroot``, ``root`` and ``proof`` of leaves with ``digest`` and ``members``."""
    largest = leaves.agg(F.max("members")).first()[0] or 0
    nodes = leaves.select("tree", "place", "members", F.col("place").alias("lo"), (F.col("place") + 1).alias("hi"), "digest")
    bands, height = [], 0
    while True:
        runs = written(_run_nodes(nodes, height), "manifest_nodes")
        bands.append(runs)
        height += BAND
        if largest <= FAN_OUT**height:
            break
        last = F.element_at(F.element_at("levels", -1), 1)
        nodes = runs.select("tree", F.col("run").alias("place"), "members", last["lo"].alias("lo"), last["hi"].alias("hi"), last["digest"].alias("digest"))

    roots = bands[-1].select("tree", F.element_at(F.element_at("levels", -1), 1)["digest"].alias("digest"))
    if top:
        above = roots.select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PROOF).alias("above"))
    else:
        order = numbered(roots, F.lit(0), [F.col("tree")], F.struct("tree", "digest"))
        order = order.select(F.col("grp").alias("tree"), "place", "members", F.col("value.digest").alias("digest"), "value")
        above = _proofs(order, top=True).select("value.tree", F.col("value.digest").alias("subroot"), "root", F.col("proof").alias("above"))
    above = above.withColumn("run", F.lit(0).cast("long"))

    # Hand the proofs down: each run gets what lies above it, then passes it on to the runs below.
    for band in reversed(bands[1:]):
        known = band.join(above.withColumnRenamed("tree", "t").withColumnRenamed("run", "r"), F.col("tree").eqNullSafe(F.col("t")) & (F.col("run") == F.col("r")))
        children = known.select("tree", "run", "levels", "subroot", "root", "above", F.posexplode(F.col("levels")[0]).alias("i", "node"))
        above = children.select(
            "tree", (F.col("run") * _RUN + F.col("i")).alias("run"), "subroot", "root", F.concat(_steps(F.col("levels"), F.col("node.lo")), "above").alias("above")
        )
    above = above.select(F.col("tree").alias("t"), F.col("run").alias("r"), "subroot", "root", "above")
    known = written(bands[0].join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("run") == F.col("r"))).drop("t", "r", "members"), "manifest_runs")
    known = known.select(F.col("tree").alias("t"), F.col("run").alias("r"), "levels", "subroot", "root", "above")
    joined = leaves.join(known, F.col("tree").eqNullSafe(F.col("t")) & (F.floor(F.col("place") / _RUN) == F.col("r")))
    return joined.select("tree", "place", "value", "subroot", "root", F.concat(_steps(F.col("levels"), F.col("place")), "above").alias("proof"))


def manifest(rows: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Each row's ``leaf``, ``subroot`` (of its group), ``root`` (of all rows) and ``proof``.

    ``leaf`` is the digest of a row, such as ``field_digest`` of its columns. Leaves ascend by
    ``id_col`` in each group, groups by name; nulls come first in both. The columns in ``keep``
    (all, if not given) pass through, except those named like a new one. ``proof`` holds, per
    level from the leaf up, the digests before and after the own one; see ``fold``.

    Repeated rows are leaves of their own, and rows that share an id are ordered by their
    digests. Fields may be null or empty and texts of any length: only digests are
    exchanged. An empty table gives an empty result.
    """
    new = ("leaf", "subroot", "root", "proof")
    kept = [c for c in (rows.columns if keep is None else keep) if c not in new]
    named = rows.select(F.col(group_col).alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), F.struct(F.lit(0).alias("_"), *kept).alias("row"))
    named = written(named, "manifest_leaves")
    leaves = numbered(named, F.col("tree"), [F.col("id"), F.col("digest")], F.struct("digest", "row"))
    leaves = leaves.select(F.col("grp").alias("tree"), "place", "members", F.col("value.digest").alias("digest"), "value")
    proved = _proofs(leaves)
    return proved.select(*[F.col("value.row")[c].alias(c) for c in kept], F.col("value.digest").alias("leaf"), "subroot", "root", "proof")


def checked_documents(docs: DataFrame, received_col: str = "received") -> DataFrame:
    """Manifest of documents, with each proof tried on the text that was received.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, the root that
    follows from the received text, ``folded_root``, and whether it is the right one,
    ``verified``.
    """

    def leaf(text: str) -> Column:
        return field_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    digests = docs.select("doc_id", "source", leaf("text").alias("digest"), leaf(received_col).alias("received"))
    found = manifest(digests, F.col("digest"), keep=["doc_id", "received"])
    proof = F.sha2(proof_text(F.col("proof")), 256)
    found = found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), fold(F.col("received"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
