"""A Merkle manifest of a dataset: proofs that a document belongs to it unchanged.

Every document is a leaf. The leaves of a language, in order of ``doc_id``,
form a tree whose nodes have up to eight children; the roots of the languages
form one more tree, whose root stands for the whole dataset.

A tree is stored in blocks. A block is an aligned subtree of ``HEIGHT`` levels
of children, and the blocks' roots are the leaves of the next layer of blocks.
Inside a block the nodes lie in van Emde Boas order: the levels are split at
half height into a top tree and the trees below it, which lie one after the
other, each split again in the same way. A path from leaf to root then touches
few stretches of memory whatever the page size, and a node's place follows
from its level and number alone.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import documents, numbered, stage

FAN = 8
HEIGHT = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

BLOCKS = "tree string, block long, blocks long, leaves long, height int, digest string, nodes binary"
# For each level from the leaf up: the digests beside a node, to its left and to its right.
PATH = "array<struct<before:string,after:string>>"


def nodes_in(levels: int) -> int:
    """Nodes of a full tree with that many levels."""
    return (FAN**levels - 1) // (FAN - 1)


def address(depth: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``number`` of the level ``depth`` (0: the root) lie in a stored tree of ``levels``."""
    if levels == 1:
        return np.zeros_like(number)
    top = levels // 2
    if depth < top:
        return address(depth, number, top)
    below = levels - top
    subtree, within = np.divmod(number, FAN ** (depth - top))
    return nodes_in(top) + subtree * nodes_in(below) + address(depth - top, within, below)


def runs(digests: list[bytes]) -> list[list[bytes]]:
    """Consecutive nodes that share a parent."""
    return [digests[i : i + FAN] for i in range(0, len(digests), FAN)]


def build_block(leaves: list[bytes], height: int) -> np.ndarray:
    """The stored nodes of a subtree; the root is the first one."""
    nodes = np.zeros(nodes_in(height + 1), "S64")
    level = leaves
    for depth in range(height, -1, -1):
        nodes[address(depth, np.arange(len(level)), height + 1)] = level
        level = [sha256(b"".join(run)).hexdigest().encode() for run in runs(level)]
    return nodes


def block_siblings(nodes: np.ndarray, leaves: int, height: int) -> list[list[tuple[bytes, bytes]]]:
    """For each level from the leaves up, what stands to the left and to the right of every node in its run."""
    found = []
    for depth in range(height, 0, -1):
        level = nodes[address(depth, np.arange(leaves), height + 1)].tolist()
        found.append([(b"".join(run[:i]), b"".join(run[i + 1 :])) for run in runs(level) for i in range(len(run))])
        leaves = -(-leaves // FAN)
    return found


def build_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``nodes`` (``tree``, ``at``, ``total``, ``digest``), layer by layer.

    Returns the stored layers of blocks, the lowest first, and the trees'
    roots (``tree``, ``digest``). Each layer has a row for 4,096 of the one before.
    """

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        total = rows["total"][0].as_py()
        height = next((h for h in range(HEIGHT) if FAN**h >= total), HEIGHT)
        stored = build_block([d.encode() for d in rows["digest"].to_pylist()], height)
        block = {
            "tree": rows["tree"][0].as_py(), "block": rows["block"][0].as_py(), "blocks": -(-total // FAN**HEIGHT),
            "leaves": len(rows), "height": height, "digest": stored[0].decode(), "nodes": stored.tobytes(),
        }
        return pa.Table.from_pylist([block], schema)

    schema = pa.schema(
        [("tree", pa.string()), ("block", pa.int64()), ("blocks", pa.int64()), ("leaves", pa.int64()),
         ("height", pa.int32()), ("digest", pa.string()), ("nodes", pa.binary())]
    )
    layers, roots = [], None
    while True:
        keyed = nodes.select("tree", "at", "total", "digest", F.floor(F.col("at") / FAN**HEIGHT).alias("block"))
        layer = stage(keyed.groupBy("tree", "block").applyInArrow(build, BLOCKS), "merkle-layer")
        layers.append(layer)
        finished = layer.where("blocks = 1").select("tree", "digest")
        roots = finished if roots is None else roots.union(finished)
        nodes = layer.where("blocks > 1").select("tree", F.col("block").alias("at"), F.col("blocks").alias("total"), "digest")
        if nodes.isEmpty():
            return layers, roots


def with_paths(nodes: DataFrame, layers: list[DataFrame], crown: DataFrame) -> DataFrame:
    """Add to each of ``nodes`` (``tree``, ``at``) its ``path`` and its tree's ``subroot``.

    ``crown`` has for each ``tree`` the ``path`` above its root, and the
    ``subroot``. A task holds one block and its leaves at a time.
    """

    def join(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        stored = np.frombuffer(block["nodes"], "S64")
        levels = block_siblings(stored, block["leaves"], block["height"])
        above = [(p["before"].encode(), p["after"].encode()) for p in block["path"]]
        at = (rows["at"].to_numpy() % FAN**HEIGHT).tolist()
        steps = [step for i in at for step in (*(level[i // FAN**k] for k, level in enumerate(levels)), *above)]
        sides = [pa.array([s[i] for s in steps], pa.binary()).cast(pa.string()) for i in (0, 1)]
        ends = pa.array(np.arange(len(at) + 1) * (len(levels) + len(above)), pa.int32())
        path = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))
        rows = rows.drop_columns("block").append_column("subroot", pa.array([block["subroot"]] * len(at), pa.string()))
        return rows.append_column("path", path)

    blocks = layers[0].where("blocks = 1").join(crown, "tree")
    if len(layers) > 1:
        inner = layers[0].where("blocks > 1")
        above = with_paths(inner.select("tree", F.col("block").alias("at")), layers[1:], crown)
        blocks = blocks.unionByName(inner.join(above.withColumnRenamed("at", "block"), ["tree", "block"]))
    keyed = nodes.withColumn("block", F.floor(F.col("at") / FAN**HEIGHT))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields]
    schema = ", ".join([*fields, "subroot string", f"path {PATH}"])
    return keyed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(join, schema)


def leaf_digest(**changed: Column) -> Column:
    """A document's leaf; ``changed`` replaces columns, to find the leaf that an altered document would have."""

    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and add each one's proof.

    ``leaves`` has ``doc_id``, ``lang`` and ``leaf``; further columns stay.
    Added are ``subroot`` (its language's root), ``root`` and ``path``, by
    which :func:`fold` leads from the leaf to the root. Rows without an id
    come first in their language, and rows with the same id are ordered by
    leaf. No rows give no rows.
    """
    # A prefix tells the null language, which comes first, from one named "".
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")))
    # Kept, since finding the ranges reads all rows once more and the leaves come from whole texts.
    rows = numbered(stage(named.withColumnRenamed("leaf", "digest"), "merkle-leaves"), "tree", "doc_id", "digest")
    layers, subroots = build_trees(rows)

    tops = numbered(subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", "name")
    top_layers, root = build_trees(tops)
    nothing = F.array().cast(PATH).alias("path")
    crown = with_paths(tops.drop("total"), top_layers, root.select("tree", nothing, F.col("digest").alias("subroot")))
    # The top tree's own root is the dataset's.
    crown = crown.select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"))

    found = root.first()
    proven = with_paths(rows.drop("total"), layers, crown).withColumn("root", F.lit(found and found["digest"]).cast("string"))
    return proven.withColumnRenamed("digest", "leaf").drop("tree", "at")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest over all digests of a path, from the leaf's siblings up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, after lower-casing about a third of the texts behind the manifest's back.

    The altered documents fail the check, unless their text had no capital letter.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = leaf_digest()
    leaves = documents(spark, folder).select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(altered, leaf_digest(text=lower)).otherwise(leaf).alias("found_leaf")
    )
    folded = prove(leaves).withColumn("folded_root", fold(F.col("found_leaf"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
