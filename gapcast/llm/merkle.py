"""Merkle manifest of a dataset: one digest that vouches for every document.

The documents of each language are the leaves of a tree, in the order of their ids;
every eight neighbouring nodes are hashed into their parent, and the roots of the
languages are joined the same way into one root.  The tree is cut into aligned subtrees
of 4,096 leaves.  Spark builds each in one small task, then the subtrees over their
roots, until one root is left; proofs are read on the way back down.  A task never holds
more than one subtree, however many documents a language has.

A subtree lies in van Emde Boas order: its upper half of levels first, then each tree
below it, all cut in halves again.  A path from a leaf to the root so crosses few
stretches of memory, whatever the size of a cache line.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcast.llm.text import staged

FANOUT = 8
HEIGHT = 4
SUBTREE_LEAVES = FANOUT**HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SUBTREE = "tree string, block long, size long, nodes binary, node string"
SUBTREE_COLUMNS = ["tree", "block", "size", "nodes", "node"]
SUBTREE_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
PROOF = "proof array<struct<before: string, after: string>>, subroot string, root string"


def digest_of(values: Sequence[Column]) -> Column:
    """SHA-256 of ``values`` in lowercase hex.

    A value is written as its UTF-8 byte count, a colon and its text, a null as ``-``,
    so no two different rows give the same bytes.
    """
    written = [
        F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")))
        for v in values
    ]
    return F.sha2(F.concat(*written), 256)


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a complete tree lie in van Emde Boas order, one array per level."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top, bottom = addresses(levels // 2), addresses(levels - levels // 2)
    starts = sum(map(len, top)) + sum(map(len, bottom)) * np.arange(FANOUT ** len(top))
    return top + [(starts[:, None] + level).ravel() for level in bottom]


def height_of(size: int) -> int:
    """Levels above the leaves in a subtree of a tree that has ``size`` nodes on this level."""
    return next((h for h in range(HEIGHT) if FANOUT**h >= size), HEIGHT)


def build_subtree(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes over ``leaves`` (64 hex bytes each) in van Emde Boas order; unused places are empty."""
    places = addresses(height + 1)
    nodes = np.zeros(sum(map(len, places)), "S64")
    nodes[places[height][: len(leaves)]] = row = leaves
    for level in reversed(places[:height]):
        runs = (row[at : at + FANOUT].tobytes() for at in range(0, len(row), FANOUT))
        row = np.array([sha256(run).hexdigest() for run in runs], "S64")
        nodes[level[: len(row)]] = row
    return nodes


def siblings(nodes: np.ndarray, height: int, leaves: int) -> tuple[list[tuple[str, str]], np.ndarray]:
    """The siblings before and after each node below the root, and for each leaf the
    nodes on its path, as positions in that list, from the leaf upwards."""
    steps, paths, count = [], np.empty((leaves, height), np.int64), leaves
    for up, level in enumerate(reversed(addresses(height + 1)[1:])):
        paths[:, up] = len(steps) + np.arange(leaves) // FANOUT**up
        for at in range(0, count, FANOUT):
            run = nodes[level[at : min(at + FANOUT, count)]].tobytes().decode()
            steps += [(run[:cut], run[cut + 64 :]) for cut in range(0, len(run), 64)]
        count = -(-count // FANOUT)
    return steps, paths


def ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``rank`` (from 0, by ``order``) and ``size``, both within its ``tree``.

    Rows are sorted in ranges, so a tree may spread over any number of partitions; only
    the row counts of the ranges are added up.
    """
    keys = ["tree", *order]
    placed = staged(
        nodes.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}),
        "ranked",
    )
    tree = Window.partitionBy("tree")
    runs = (
        placed.groupBy("tree", "part")
        .agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
        .select(
            F.col("tree").alias("of"),
            F.col("part").alias("run"),
            (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
            F.sum("n").over(tree).alias("size"),
        )
    )
    return (
        placed.join(runs, (F.col("part") == F.col("run")) & F.col("tree").eqNullSafe(F.col("of")))
        .withColumn("rank", F.col("place") + F.col("shift"))
        .drop("part", "place", "of", "run", "shift")
    )


def block_of(rank: str) -> Column:
    return F.floor(F.col(rank) / SUBTREE_LEAVES).alias("block")


def subtrees(nodes: DataFrame) -> list[DataFrame]:
    """The stored subtrees over ``nodes`` (tree, rank, size, node), lowest first.

    The last table has one subtree per tree, with the tree's root as ``node``.
    """

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        size = rows["size"][0].as_py()
        built = build_subtree(np.array(rows["node"].to_pylist(), "S64"), height_of(size))
        above = -(-size // SUBTREE_LEAVES)
        found = [key[0].as_py(), key[1].as_py(), above, built.tobytes(), built[0].decode()]
        return pa.table([pa.array([v], t) for v, t in zip(found, SUBTREE_TYPES)], SUBTREE_COLUMNS)

    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while not levels or largest > 1:
        grouped = nodes.select("tree", "rank", "size", "node").groupBy("tree", block_of("rank"))
        levels.append(staged(grouped.applyInArrow(build, SUBTREE), "subtrees"))
        nodes = levels[-1].withColumnRenamed("block", "rank")
        largest = -(-largest // SUBTREE_LEAVES)
    return levels


def paths_down(levels: list[DataFrame], above: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` with their siblings up to the root of all.

    ``above`` has, for each tree, what holds for its root: ``of, proof, subroot, root``.
    """

    def extend(key: tuple, rows: pa.Table, subtree: pa.Table) -> pa.Table:
        parent = subtree.to_pylist()[0]
        tree = np.frombuffer(parent["nodes"], "S64")
        # A complete subtree of h levels above the leaves has (8^(h+1) - 1) / 7 nodes.
        height = next(h for h in range(HEIGHT + 1) if FANOUT ** (h + 1) > len(tree) * (FANOUT - 1))
        rows = rows.sort_by("rank")
        steps, paths = siblings(tree, height, len(rows))
        rest = [(s["before"], s["after"]) for s in parent["proof"]]
        tail = np.tile(np.arange(len(steps), len(steps) + len(rest)), (len(rows), 1))
        paths = np.hstack([paths, tail]).astype(np.int64)
        before, after = zip(*steps, *rest) if steps or rest else ((), ())
        sides = [pa.array(side, pa.string()) for side in (before, after)]
        taken = pa.StructArray.from_arrays(sides, ["before", "after"]).take(pa.array(paths.ravel()))
        ends = pa.array(np.arange(len(rows) + 1) * paths.shape[1], pa.int32())
        rows = rows.drop_columns(["block"]).append_column("proof", pa.ListArray.from_arrays(ends, taken))
        for name in ("subroot", "root"):
            rows = rows.append_column(name, pa.array([parent[name]] * len(rows), pa.string()))
        return rows

    top = levels[-1].join(above, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
    inner = [level.select("tree", F.col("block").alias("rank"), "nodes") for level in reversed(levels[:-1])]
    for below in [*inner, nodes]:
        below = below.withColumn("block", block_of("rank"))
        kept = ", ".join(f"`{n}` {t}" for n, t in below.drop("block").dtypes)
        parents = top.select("tree", "block", "nodes", "proof", "subroot", "root")
        top = (
            below.groupBy("tree", "block")
            .cogroup(parents.groupBy("tree", "block"))
            .applyInArrow(extend, f"{kept}, {PROOF}")
            .withColumn("block", F.col("rank"))
        )
    return top.drop("block")


def prove_documents(docs: DataFrame, received: str | None = None) -> DataFrame:
    """The manifest of ``docs`` and the proof of every row.

    Returns ``doc_id, leaf, subroot, root, proof, folded_root, verified``.  The leaf
    covers ``doc_id, source, lang, n_chars, text``; ``proof`` lists the siblings before
    and after the row's node on each level, from the leaf up.  ``received`` names a
    column with the text as it arrived elsewhere: ``folded_root`` is the root that this
    text leads to, and ``verified`` says whether it is the manifest's.  Without it, the
    row's own text is folded.

    Nulls, also in doc_id and lang, have their own place: first in the order.  Rows that
    repeat a doc_id are leaves of their own, ordered by their digests.  An empty table
    has no rows and no root.  Other columns are not read.
    """
    arrived = F.col(f"`{received}`") if received else F.col("text")
    leaves = docs.select(
        "doc_id",
        F.col("lang").alias("tree"),
        digest_of([F.col(c) for c in FIELDS]).alias("node"),
        digest_of([F.col(c) for c in FIELDS[:-1]] + [arrived]).alias("claim"),
    )
    leaves = staged(ranked(staged(leaves, "leaves"), "doc_id", "node"), "places")
    languages = subtrees(leaves)
    roots = languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "node")
    roots = staged(ranked(roots, "lang"), "roots")
    joined = subtrees(roots)
    none = F.array().cast("array<struct<before: string, after: string>>")
    summit = joined[-1].select(
        F.col("tree").alias("of"), none.alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root")
    )
    above = paths_down(joined, summit, roots).select(F.col("lang").alias("of"), "proof", F.col("node").alias("subroot"), "root")
    return (
        paths_down(languages, above, leaves)
        .withColumn("folded_root", folded(F.col("claim"), F.col("proof")))
        .select(
            "doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in ``proof``, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
