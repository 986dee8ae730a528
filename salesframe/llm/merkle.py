"""Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves of one tree per language; the roots of those trees are the
leaves of the dataset's tree.  Two neighbours make a node, and a last one without
neighbour makes a node alone, until one is left.

Leaves are dealt into superblocks of 4,096 neighbours.  One pass reduces each
superblock to its top, and the tops are reduced in the same way until a tree has
one node.  On the way back every superblock is cogrouped with the outer nodes
that its top needs: one task reduces it again, joins the proofs and folds them.
No task ever holds more than a superblock and a few outer nodes.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.common import read_corpus, written
from salesframe.session import ship_package

# Levels of a tree that one task reduces.
LEVELS = 12
BLOCK = 1 << LEVELS

LEFT, RIGHT, ALONE = "<", ">", "-"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reduced(nodes: list[str], whole: bool) -> list[list[str]]:
    """The nodes and all levels above them: up to their root if they are a whole
    tree, else LEVELS levels, as their top has neighbours elsewhere."""
    levels = [nodes]
    while len(levels[-1]) > 1 or (not whole and len(levels) <= LEVELS):
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def proofs(levels: list[list[str]], outer: str, outer_sides: str) -> tuple[list[str], list[str]]:
    """Per node of the lowest level its siblings up to the root, joined, and the
    side on which each level has its sibling.  ``outer`` is the top's own proof."""
    found, sides = [outer], [outer_sides]
    for level in reversed(levels[:-1]):
        found = [(level[i ^ 1] if i ^ 1 < len(level) else "") + found[i >> 1] for i in range(len(level))]
        sides = [((LEFT if i & 1 else RIGHT) if i ^ 1 < len(level) else ALONE) + sides[i >> 1] for i in range(len(level))]
    return found, sides


def folded(leaf: str, proof: str, sides: str) -> str:
    """The root that a leaf and its proof give."""
    at = 0
    for side in sides:
        sibling = "" if side == ALONE else proof[at:at + 64]
        at += len(sibling)
        leaf = digest(sibling, leaf) if side == LEFT else digest(leaf, sibling)
    return leaf


def value_text(column: Column) -> Column:
    """A value so framed that joined values cannot be mistaken for others: its bytes,
    a colon and the value, or a dash for null."""
    value = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def row_hash(*columns: Column) -> Column:
    return F.sha2(F.concat(*map(value_text, columns)), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``position`` (from 0, within its tree) and ``total`` to nodes, without
    bringing a tree into one task: rows are sorted by ranges and counted by part."""
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = nodes.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
    place = F.monotonically_increasing_id()
    parts = written(parts.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")), "sorted-nodes")
    counts = parts.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    starts = counts.select("tree", "part", (before - F.col("first")).alias("start"), F.sum("rows").over(tree).alias("total"))
    return parts.join(starts, ["tree", "part"]).withColumn("position", F.col("start") + F.col("place")) \
        .drop("part", "place", "start")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("position", LEVELS))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce trees (tree, position, total, node) to one node each; also the layers on the way."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        total = int(block["total"].iloc[0])
        levels = reduced(block.sort_values("position")["node"].tolist(), total <= BLOCK)
        return pd.DataFrame({"tree": block["tree"].iloc[:1].tolist(), "position": block["block"].iloc[:1].tolist(),
                             "total": [-(-total // BLOCK)], "node": levels[-1]})

    layers = []
    while True:
        layers.append(nodes)
        nodes = written(_blocks(nodes.select("tree", "position", "total", "node")).groupBy("tree", "block")
                        .applyInPandas(top, "tree string, position bigint, total bigint, node string"), "tree-tops")
        if (nodes.agg(F.max("total")).first()[0] or 1) == 1:
            return layers, nodes


OUTER = ["proof", "sides", "subroot", "root"]


def _descend(layer: DataFrame, outer: DataFrame) -> DataFrame:
    """Join the proofs of a layer's nodes from those of the superblocks' tops.

    ``outer`` has tree, position (that of the top) and OUTER.  A column
    ``claimed`` of the layer is folded with the proof of its node.
    """
    kept = [c for c in layer.columns if c not in ("tree", "position", "total", "node")]

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        levels = reduced(block["node"].tolist(), bool(block["total"].iloc[0] <= BLOCK))
        found, sides = proofs(levels, above["proof"].iloc[0], above["sides"].iloc[0])
        out = block[["tree", "position", "node", *kept]].assign(
            proof=found, sides=sides, subroot=above["subroot"].iloc[0], root=above["root"].iloc[0])
        if "claimed" in kept:
            out["folded_root"] = list(map(folded, block["claimed"], found, sides))
        return out

    types = {f.name: f.dataType.simpleString() for f in layer.schema.fields}
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in ("tree", "position", "node", *kept)), *(f"{c} string" for c in OUTER),
                        *(["folded_root string"] if "claimed" in kept else [])])
    tops = outer.select("tree", F.col("position").alias("block"), *OUTER)
    return _blocks(layer).groupBy("tree", "block").cogroup(tops.groupBy("tree", "block")).applyInPandas(finish, schema)


def merkle_proofs(rows: DataFrame, tree: Column, order: Column, leaf: Column, claimed: Column) -> DataFrame:
    """Per row of ``rows``: its id, leaf, subroot, root, proof, sides and folded_root.

    ``order`` is the row's id, by which the leaves of a tree are sorted (null
    first, equal ids by leaf).  Trees are sorted by name, a null one first.  The
    folded root is what the ``claimed`` hash gives with the proof of the leaf: the
    root if they are equal.  proof holds 64 characters per sibling from the leaf
    upwards; sides tells per level whether the sibling stands before (<) or after
    (>) or is missing (-).  Repeated rows are leaves of their own; an empty table
    gives an empty result.
    """
    ship_package(rows.sparkSession)
    # A name starts with "=", so that no name sorts before null and both differ from ''.
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    leaves = written(rows.select(name.alias("tree"), order.alias("id"), leaf.alias("node"), claimed.alias("claimed")), "leaves")
    layers, subroots = _climb(_numbered(leaves, "id", "node"))
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    top_layers, root = _climb(written(_numbered(trees, "name"), "trees"))
    none = F.lit("")
    outer = root.select("tree", "position", none.alias("proof"), none.alias("sides"), none.alias("subroot"), F.col("node").alias("root"))
    for layer in reversed(top_layers):
        outer = _descend(layer, outer)
    outer = outer.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("position"), "proof", "sides",
                         F.col("node").alias("subroot"), "root")
    for layer in reversed(layers):
        outer = _descend(layer, written(outer, "outer-nodes"))
    return outer.select("id", F.col("node").alias("leaf"), "subroot", "root", "proof", "sides", "folded_root")


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which every seventh
    document or so (by the checksum of its id) has one character more in n_chars."""
    documents = read_corpus(spark, source_dir, "documents")
    touched = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))

    def leaf(n_chars: Column) -> Column:
        return row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    n_chars = F.col("n_chars")
    claimed = F.when(touched, leaf(n_chars + 1))
    found = merkle_proofs(documents.select("doc_id", "source", "lang", "n_chars", "text"), F.col("lang"), F.col("doc_id"),
                          leaf(n_chars), F.coalesce(claimed, leaf(n_chars)))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
