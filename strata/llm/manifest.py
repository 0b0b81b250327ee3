"""Merkle manifest of a dataset: one root digest vouches for every row, and a short proof for each of them.

Rows are leaves. The leaves of one tree, in order, are joined eight at a time until one node is left, its
subroot; the subroots, ordered by tree, are joined alike to the root. A row's proof is its siblings on
the way up, so that a claimed leaf can be folded to a root without any other row.

A tree is worked on in superblocks of 8 to the power of ``levels`` neighbours. Going up, each superblock sends its top
node only. Coming down, the nodes of a superblock are cogrouped with what lies outside of it, the
siblings above its top node. That is all they need, so one call finishes the superblock's own levels,
joins the proofs and folds them. No task holds more than a superblock, however large a tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

#: Children of a node.
FANOUT = 8
_NODE = "tree string, block long, place long, digest string, total long"
_PATH = "tree string, place long, siblings array<string>, counts array<int>, subroot string"
_RESULT = "id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, so that no two rows look alike; NULL is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels_up(digests: list[str], total: int, most: int) -> list[list[str]]:
    """The nodes of a superblock level by level, itself first; ``total`` nodes are in its whole tree."""
    out = [digests]
    while total > 1 and len(out) <= most:
        below = out[-1]
        out.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
        total = -(-total // FANOUT)
    return out


def proof_of(levels: list[list[str]], place: int) -> tuple[list[str], list[int]]:
    """Siblings on the way up from ``place``, and for each level how many siblings it has, times 8, plus those on the left."""
    siblings: list[str] = []
    counts = []
    for nodes in levels[:-1]:
        first = place // FANOUT * FANOUT
        run = nodes[first:first + FANOUT]
        siblings += run[:place - first] + run[place - first + 1:]
        counts.append((len(run) - 1) * FANOUT + place - first)
        place //= FANOUT
    return siblings, counts


def fold(leaf: str, siblings: list[str], counts: list[int]) -> str:
    """The root that a leaf and its proof lead to."""
    at = 0
    for count in counts:
        n, left = divmod(count, FANOUT)
        leaf = digest("".join([*siblings[at:at + left], leaf, *siblings[at + left:at + n]]))
        at += n
    return leaf


def _placed(nodes: DataFrame, order: list[str], size: int) -> DataFrame:
    """``nodes`` with their ``place`` and ``block`` in their ``tree``, and its ``total``; no task sorts a whole tree."""
    spread = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()).checkpoint())
    runs = spread.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    shifts = runs.select("tree", "part", F.sum("n").over(whole).alias("total"),
                         (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    placed = spread.join(shifts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
    return placed.withColumn("block", F.expr(f"place div {size}")).drop("row", "part", "shift")


def _top(group: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The top node of a superblock, as a node of the next."""
    group = group.sort_values("place")
    total, block = int(group.total.iloc[0]), int(group.block.iloc[0])
    return pd.DataFrame({"tree": [group.tree.iloc[0]], "block": [block // FANOUT ** levels], "place": [block],
                         "digest": [levels_up(group.digest.tolist(), total, levels)[-1][0]], "total": [-(-total // FANOUT ** levels)]})


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, the top nodes of their superblocks, and so on until each tree has one node."""
    out = [nodes]
    while len(out) == 1 or not out[-1].filter("total > 1").isEmpty():
        out.append(out[-1].select("tree", "block", "place", "digest", "total").groupBy("tree", "block").applyInPandas(lambda group: _top(group, levels), _NODE).checkpoint())
    return out


def _proofs(nodes: pd.DataFrame, outside: pd.DataFrame, levels: int) -> tuple[pd.DataFrame, list[tuple[list[str], list[int]]]]:
    """The nodes of a superblock in order and their proofs: siblings inside, then those outside."""
    nodes = nodes.sort_values("place")
    inside = levels_up(nodes.digest.tolist(), int(nodes.total.iloc[0]), levels)
    siblings, counts = outside.siblings.iloc[0].tolist(), outside.counts.iloc[0].tolist()
    own = (proof_of(inside, i) for i in range(len(nodes)))
    return nodes, [(s + siblings, c + counts) for s, c in own]


def _paths(nodes: pd.DataFrame, outside: pd.DataFrame, levels: int) -> pd.DataFrame:
    """What lies outside of the superblocks that the nodes are the top of."""
    nodes, proofs = _proofs(nodes, outside, levels)
    return pd.DataFrame({"tree": nodes.tree, "place": nodes.place, "siblings": [s for s, _ in proofs], "counts": [c for _, c in proofs],
                         "subroot": outside.subroot.iloc[0]})


def _folded(leaves: pd.DataFrame, outside: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Proof digests of a superblock's leaves, and the roots that their claimed leaves fold to."""
    leaves, proofs = _proofs(leaves, outside, levels)
    return pd.DataFrame({"id": leaves.id.astype("Int64"), "leaf": leaves.digest, "subroot": outside.subroot.iloc[0],
                         "proof_sha256": [digest("".join(s)) for s, _ in proofs],
                         "folded_root": [fold(leaf, *proof) for leaf, proof in zip(leaves.claimed, proofs, strict=True)]})


def _descend(steps: list[DataFrame], outside: DataFrame, last: Callable, schema: str, levels: int) -> DataFrame:
    """Carries what lies outside of whole trees down to ``steps[0]``, which ``last`` finishes."""
    for nodes in steps[-2:0:-1]:
        outside = nodes.groupBy("tree", "block").cogroup(outside.groupBy("tree", "place")).applyInPandas(lambda inside, outside: _paths(inside, outside, levels), _PATH)
    return steps[0].groupBy("tree", "block").cogroup(outside.groupBy("tree", "place")).applyInPandas(lambda inside, outside: last(inside, outside, levels), schema)


def verify_rows(rows: DataFrame, levels: int = 4) -> DataFrame:
    """``(id, leaf, subroot, root, proof_sha256, folded_root, verified)``, one row for each row of ``rows``.

    ``rows`` has ``id`` (a whole number), ``tree`` (text), ``leaf`` and ``claimed``: the recorded digest of
    a row, and its digest as it is now. Trees are ordered by name, and rows without one are the first
    tree. Leaves are ordered by id, NULL first, and then by digest, so repeated rows and ids have a
    defined place too. ``levels`` sets how much a task holds, never the result. A table without rows has no root and gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    # A mark before each name keeps NULL apart from an empty name, and first in order.
    leaves = rows.select(F.col("id").cast("long").alias("id"), F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")).alias("tree"),
                         F.col("leaf").alias("digest"), "claimed")
    steps = _climb(_placed(leaves.checkpoint(), ["id", "digest", "claimed"], FANOUT ** levels), levels)
    trees = _placed(steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], FANOUT ** levels)
    tree_steps = _climb(trees, levels)
    root = tree_steps[-1].first()
    nothing = F.array().cast("array<string>").alias("siblings"), F.array().cast("array<int>").alias("counts")
    known = _descend(tree_steps, tree_steps[-1].select("tree", "place", *nothing, F.lit("").alias("subroot")), _paths, _PATH, levels)
    outside = (known.drop("tree", "subroot").join(trees.select("place", F.col("name").alias("tree"), F.col("digest").alias("subroot")), "place")
               .withColumn("place", F.lit(0).cast("long")))
    root_digest = F.lit(root.digest if root else None).cast("string")
    return (_descend(steps, outside, _folded, _RESULT, levels)
            .select("id", "leaf", "subroot", root_digest.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root_digest).alias("verified")))
