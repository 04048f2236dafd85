"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.players import normalize_steam_id
from fragledger.session import Workspace


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b): root is the smallest node that a chain of
    links connects it with. Links with a NULL end are ignored.

    Every turn puts the nodes in a new random order, and each node merges with all that have the
    same first node within two links of them. A star of any size is then one node after one turn,
    and a chain shrinks to a fraction of its length. Turns work on the links between merged nodes
    alone, with grouped minima and joins, so no task holds a whole component.
    """
    work = Workspace(links.sparkSession, "components")

    def undirected(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    links = work.store(links.select(*undirected("a", "b")).where("a != b").distinct(), "links")
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = roots.withColumn("merged", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        order = lambda c: F.xxhash64(F.lit(turn), c)
        ends = links.select("a", "b").union(links.select("b", "a"))
        first = ends.groupBy("a").agg(F.min_by("b", order("b")).alias("first"))
        first = first.select(F.col("a").alias("b"), F.when(order("a") < order("first"), F.col("a"))
                             .otherwise(F.col("first")).alias("first"))
        into = work.store(ends.join(first, "b").groupBy("a")
                          .agg(F.min_by("first", order("first")).alias("into")), "into")
        roots = (roots.join(into.withColumnRenamed("a", "merged"), "merged", "left")
                 .select("node", F.coalesce("into", "merged").alias("merged")))
        links = work.store(links.join(into.withColumnRenamed("into", "x"), "a")
                           .join(into.select(F.col("a").alias("b"), F.col("into").alias("y")), "b")
                           .select(*undirected("x", "y")).where("a != b").distinct(), "links")
    roots = work.store(roots, "roots")
    smallest = roots.groupBy("merged").agg(F.min("node").alias("root"))
    found = work.store(roots.join(smallest, "merged").select("node", "root"), "found")
    work.drop(but=[found])
    return found


def linked_accounts(vanity: DataFrame) -> DataFrame:
    """(steam_id, group_id, accounts): accounts that held a common profile URL, directly or
    through a chain of others, share the smallest id of their group.

    Each holder of a URL is linked with its smallest holder only, so a URL held by very many
    accounts gives as many links as it has holders, not all pairs of them.
    """
    work = Workspace(vanity.sparkSession, "accounts")
    held = work.store(vanity.select(normalize_steam_id("steam_id").alias("steam_id"), "url")
                      .where("steam_id IS NOT NULL").distinct(), "held")
    first = held.where("url IS NOT NULL").groupBy("url").agg(F.min("steam_id").alias("a"))
    roots = connected_components(held.join(first, "url").select("a", F.col("steam_id").alias("b")))
    groups = (held.select("steam_id").distinct()
              .join(roots.withColumnRenamed("node", "steam_id"), "steam_id", "left")
              .select("steam_id", F.coalesce("root", "steam_id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "group_id").select("steam_id", "group_id", "accounts")
