"""A Merkle manifest of a table: one root for all rows, and a proof for every row.

Rows form one hash tree per group, and the groups' roots form a last tree.  A
tree is built by time-forward processing: every node has a label, its level and
place, and sends its digest to its parent through a priority queue ordered by
label, so a parent finds its children's digests together at the front.  A
reversed sweep then hands every node the proof of its way to the root, down to
the leaves.

The queue is external: a task holds the nodes of one block, three levels of a
tree, and Spark's sorted shuffle carries the digests from block to block.  So no
task grows with the table, however much of it one group holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import stored

FANOUT = 8
LEVELS = 3  # levels of a tree in one block
BLOCK = FANOUT ** LEVELS
STEPS = "array<struct<before: string, after: string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, each preceded by its length in bytes; ``-`` stands for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest leads to with a proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's on."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def climb(digests: Sequence[str], first: int, size: int) -> tuple[dict, tuple, str]:
    """The inner nodes of one block, the label of its top node and that node's digest.

    ``digests`` are those of the nodes from place ``first`` on, of ``size`` nodes
    that the tree has on this level.  A label is (level within the block, place);
    each inner node is given with its children's digests.
    """
    inner = {}
    queue = [((0, first + i), digest) for i, digest in enumerate(digests)]
    while True:
        level, place = label = queue[0][0]
        if level == LEVELS or size == 1:
            return inner, label, queue[0][1]
        # All digests of this level have arrived: they come out in order and go on to the parents.
        while queue[0][0][0] == level:
            parent, run = (level + 1, queue[0][0][1] // FANOUT), []
            while queue and queue[0][0][0] == level and queue[0][0][1] // FANOUT == parent[1]:
                run.append(heapq.heappop(queue)[1])
            inner[parent] = run
            heapq.heappush(queue, (parent, sha256("".join(run).encode()).hexdigest()))
        size = -(-size // FANOUT)


def descend(inner: dict, top: tuple, proof: list) -> list[list]:
    """The proof of each leaf of a block, in order, from the proof of its top node."""
    queue, leaves = [((-top[0], -top[1]), proof)], []
    while queue:
        (level, place), proof = heapq.heappop(queue)
        run = inner.get((-level, -place))
        if run is None:
            leaves.append(proof)
            continue
        for i in range(len(run)):
            step = {"before": "".join(run[:i]), "after": "".join(run[i + 1:])}
            heapq.heappush(queue, ((level + 1, place * FANOUT - i), [step, *proof]))
    return leaves[::-1]


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, counted from 0 in the given order, and the tree's ``size``.

    Rows are sorted over all tasks together; only one count per task and tree is added up.
    """
    keys = [tree, *order]
    ordered = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_at", 33)
    counts = ordered.groupBy(tree, task.alias("_task")).agg(F.count("*").alias("n"), F.min("_at").alias("_first"))
    one = Window.partitionBy(tree)
    starts = counts.select(tree, "_task", (F.sum("n").over(one.orderBy("_task")) - F.col("n") - F.col("_first")).alias("_shift"),
                           F.sum("n").over(one).alias("size"))
    return (ordered.withColumn("_task", task).join(starts, [tree, "_task"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift"))


def _lift(key: tuple, nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    size = nodes.column("size")[0].as_py()
    _, _, digest = climb(nodes.column("digest").to_pylist(), nodes.column("place")[0].as_py(), size)
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // BLOCK)], "digest": [digest]})


def _lower(key: tuple, nodes: pa.Table, tops: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    inner, top, _ = climb(nodes.column("digest").to_pylist(), nodes.column("place")[0].as_py(), nodes.column("size")[0].as_py())
    made = [descend(inner, top, tops.column("proof")[0].as_py()), tops.column("subroot").to_pylist() * nodes.num_rows]
    return (nodes.drop_columns(["size", "digest"]).append_column("subroot", pa.array(made[1], pa.string()))
            .append_column("proof", pa.array(made[0], _STEPS)))


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def levels(leaves: DataFrame) -> list[DataFrame]:
    """``tree, place, size, digest`` of the leaves, of the top nodes of their blocks, and so on up to one root a tree."""
    found = [leaves]
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        lifted = found[-1].groupBy("tree", _block()).applyInArrow(_lift, "tree string, place long, size long, digest string")
        found.append(stored(lifted, "nodes"))
        size = -(-size // BLOCK)
    return found


def proofs(nodes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``subroot`` and ``proof``, handed down from ``roots`` (``tree, place, subroot, proof``)."""
    found = roots
    for below in reversed(nodes if len(nodes) == 1 else nodes[:-1]):
        schema = T.StructType([f for f in below.schema if f.name not in ("size", "digest")]).add("subroot", "string")
        schema = T.StructType([*schema, *T.StructType.fromDDL(f"proof {STEPS}")])
        found = below.groupBy("tree", _block()).cogroup(found.groupBy("tree", "place")).applyInArrow(_lower, schema)
    return found


def manifest(rows: DataFrame, group: str, order: str) -> tuple[DataFrame, str | None]:
    """``rows`` with ``subroot`` and ``proof``, and the root of them all.

    ``rows`` have a digest each in ``leaf``.  Rows of one ``group`` form a tree in
    ascending ``order``; the groups' roots, ordered bytewise with null first, form
    the last tree.  Every 8 neighbours have one parent, whose digest is the
    SHA-256 of theirs; the last run may be shorter, even a single one.  A proof
    lists, from the leaf up, the digests before and after the row's own.  Repeated
    rows are leaves each; rows with equal or null ``order`` follow their digests,
    nulls first.  An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))  # null before all others
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "proof")])
    leaves = rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("order"), F.col("leaf").alias("digest"), whole.alias("row"))
    trees = levels(stored(numbered(leaves, "tree", ["order", "digest"]).drop("order"), "leaves"))
    members = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    last = levels(stored(numbered(members, "tree", ["member"]), "groups"))
    root = last[-1].first()
    top = last[-1].select("tree", "place", F.lit("").alias("subroot"), F.array().cast(STEPS).alias("proof"))
    tops = proofs(last, top).drop("subroot").join(last[0].select("member", F.col("digest").alias("subroot")), "member")
    tops = stored(tops.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "proof"), "proofs")
    return proofs(trees, tops).select("row.*", "subroot", "proof"), root["digest"] if root else None
