"""Merkle manifest of a dataset: one hash that stands for all documents, with proofs of each.

Every document is a leaf. The leaves of a source, by doc_id, are hashed in runs of ``FAN``, the
results again, and so on until one hash is left; the sources' hashes form a tree of their own
with the manifest's root. A document's proof is the other hashes of each run on its way up.

Leaves are dealt out in blocks that fill whole subtrees. A block first works out which hashes
its leaves' proofs need that do not follow from the leaves themselves (an octopus multiproof:
each of them once, however many leaves share it), fetches these few from the stored tree,
derives all others, and then writes out the proof of every single leaf. No task holds
more of a tree than that, whatever a source's size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.llm.runtime import ship, stored

ship(__name__)

FAN = 16
BLOCK_LEVELS = 3  # a block is a subtree of this height
BLOCK = FAN ** BLOCK_LEVELS
PROOF = "array<struct<before:string,after:string>>"
NODES = "tree string, level int, place long, hash string, leaves long"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def level_sizes(leaves: int) -> list[int]:
    """Numbers of nodes from the leaves up to the root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FAN))
    return sizes


def missing(places: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """(level, place) of all nodes that proofs of the given leaves need and that do not follow
    from these leaves, each once."""
    out = []
    for level, size in enumerate(level_sizes(leaves)[:-1]):
        parents = np.unique(places // FAN)
        run = (parents[:, None] * FAN + np.arange(FAN)).ravel()
        out += [(level, int(p)) for p in np.setdiff1d(run[run < size], places)]
        places = parents
    return out


def ways_up(known: dict[tuple[int, int], str], places: list[int], leaves: int) -> tuple[dict, str]:
    """({place: steps}, root) for leaves whose hashes and missing nodes are ``known``. The steps
    of a way up are the joined hashes before and after the node in each of its runs."""
    sizes = level_sizes(leaves)
    levels, runs = [places], []
    for level, size in enumerate(sizes[:-1]):
        own = {}
        for parent in dict.fromkeys(p // FAN for p in levels[-1]):
            own[parent] = "".join(known[level, p] for p in range(parent * FAN, min(parent * FAN + FAN, size)))
            known[level + 1, parent] = digest(own[parent])
        runs.append(own)
        levels.append(list(own))
    steps = {0: ()}
    for own, nodes in zip(reversed(runs), reversed(levels[:-1])):
        above, steps = steps, {}
        for place in nodes:
            run, at = own[place // FAN], place % FAN * 64
            steps[place] = ({"before": run[:at], "after": run[at + 64:]}, *above[place // FAN])
    return steps, known[len(sizes) - 1, 0]


def placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with each row's ``place`` in its ``tree`` by ``order``, and the tree's number
    of ``leaves``. Rows are counted by sorted partition, so no task sorts a whole tree."""
    rows = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("at", 33).alias("part")
    counts = rows.groupBy("tree", part).agg(F.min("at").alias("low"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    counts = stored(counts.select("tree", "part", (before - F.col("low")).alias("shift"),
                                  F.sum("n").over(tree).alias("leaves")), "offsets")
    return (rows.withColumn("part", part).join(counts, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """(tree, level, place, hash, leaves) of all nodes on or above the level of blocks, and the
    roots of smaller trees, for the placed ``leaves``."""

    def block_top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        hashes, n = table["hash"].to_pylist(), table["leaves"][0].as_py()
        level = min(BLOCK_LEVELS, len(level_sizes(n)) - 1)
        for _ in range(level):
            hashes = [digest("".join(hashes[i:i + FAN])) for i in range(0, len(hashes), FAN)]
        return pa.table({"tree": table["tree"][:1], "level": pa.array([level], pa.int32()),
                         "place": [table["place"][0].as_py() // FAN ** level], "hash": hashes, "leaves": [n]})

    nodes = stored(leaves.select("tree", "place", "hash", "leaves", F.expr(f"place div {BLOCK}").alias("block"))
                   .groupBy("tree", "block").applyInArrow(block_top, NODES), "block-tops")
    found, level = nodes, BLOCK_LEVELS
    while not (lower := nodes.where(F.col("leaves") > FAN ** level)).isEmpty():
        level += 1
        run = F.array_sort(F.collect_list(F.struct("place", "hash")))
        nodes = stored(lower.groupBy("tree", "leaves", F.expr(f"place div {FAN}").alias("up"))
                       .agg(F.sha2(F.array_join(run["hash"], ""), 256).alias("hash"))
                       .select("tree", F.lit(level).alias("level"), F.col("up").alias("place"), "hash", "leaves"),
                       "nodes")
        found = found.union(nodes)
    return found


def with_proofs(leaves: DataFrame, nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """``leaves`` with their tree's ``top`` hash, the ``root`` and the ``proof`` that leads there.
    ``above`` (tree, root, proof) says how the tops themselves lead to a common root."""

    @F.arrow_udf("array<struct<level:int,place:long>>")
    def needed(block: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array([[{"level": level, "place": place} for level, place in missing(
            np.arange(b * BLOCK, min(b * BLOCK + BLOCK, size)), size)]
            for b, size in zip(block.to_pylist(), n.to_pylist())],
            pa.list_(pa.struct([("level", pa.int32()), ("place", pa.int64())])))

    leaves = leaves.withColumn("block", F.expr(f"place div {BLOCK}"))
    blocks = stored(leaves.groupBy("tree", "block").agg(F.first("leaves").alias("leaves")), "blocks")
    fetched = (blocks.select("tree", "block", F.inline(needed("block", "leaves")))
               .join(nodes.select("tree", "level", "place", "hash"), ["tree", "level", "place"])
               .groupBy("tree", "block").agg(F.collect_list(F.struct("level", "place", "hash")).alias("known")))
    if above is None:
        above = blocks.select("tree").distinct().select(
            "tree", F.lit(None).cast("string").alias("root"), F.array().cast(PROOF).alias("proof"))
    help_for = blocks.select("tree", "block").join(fetched, ["tree", "block"], "left").join(above, "tree")

    def expand(table: pa.Table, helped: pa.Table) -> pa.Table:
        given = helped.to_pylist()[0]
        places = table["place"].to_pylist()
        known = {(k["level"], k["place"]): k["hash"] for k in given["known"] or ()}
        known |= {(0, place): leaf for place, leaf in zip(places, table["hash"].to_pylist())}
        steps, top = ways_up(known, places, table["leaves"][0].as_py())
        n, text = table.num_rows, pa.string()
        table = table.append_column("top", pa.array([top] * n, text))
        table = table.append_column("root", pa.array([given["root"] or top] * n, text))
        of = pa.list_(pa.struct([("before", text), ("after", text)]))
        return table.append_column("proof", pa.array([[*steps[p], *given["proof"]] for p in places], of))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return (leaves.groupBy("tree", "block").cogroup(help_for.groupBy("tree", "block"))
            .applyInArrow(expand, f"{schema}, top string, root string, proof {PROOF}"))


def leaf_hash(*columns: Column) -> Column:
    """The hash of a row: each value as text after its length in bytes, so that no two different
    rows give the same input; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def manifest(leaves: DataFrame, tree: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, which leads from the row's ``leaf``
    hash to the root (see ``folded``).

    Rows of one ``tree`` value are ordered by ``key``, null first, and rows that repeat a key by
    their hash; trees are ordered by their value, null first. Repeated rows are leaves of their
    own. Other columns are kept. Without rows there is no root, and no row.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit(""))
    rows = leaves.select(named.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("hash"),
                         F.struct("*").alias("row"))
    rows = placed(rows, "key", "hash")
    nodes = tree_nodes(rows)
    tops = nodes.where(F.col("leaves") <= F.pow(F.lit(FAN), "level")).select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "hash")
    tops = placed(tops, "key")
    above = stored(with_proofs(tops, tree_nodes(tops)).select(F.col("key").alias("tree"), "root", "proof"), "tops")
    return with_proofs(rows, nodes, above).select("row.*", F.col("top").alias("subroot"), "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof. It equals the manifest's root
    exactly if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))
