"""Regular squads: groups of players who often play on the same side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.operators.teams import log_sides
from fragledger.session import Workspace

MIN_MATCHES = 10
MIN_PLAYERS = 3


def regular_squads(typed: DataFrame, min_matches: int = MIN_MATCHES, min_players: int = MIN_PLAYERS) -> DataFrame:
    """(players, matches) of every group of ``min_players`` or more that shared a side in at least
    ``min_matches`` logs, unless somebody else was there every time. Bots, and players who are on
    both sides of a log, are left out.

    Groups grow by one player at a time, and at once take in everybody who was on all sides that
    the group shared. So a large squad is found in few turns, without its countless subsets.
    Players join in a fixed order, those with fewest matches first, and a group that takes in
    somebody who should have come earlier is dropped: the group is then found from that player.
    Each group is thus built once, and players whom many have played with come last, where few
    groups are left to grow. Turns are grouped counts and joins, in which numbers stand for players,
    in their order, and for groups, so that rows stay small however long ids and groups are.
    """
    work = Workspace(typed.sparkSession, "squads")
    sides = work.store(log_sides(typed, bots=False).select("id", F.posexplode(F.array("red", "blue")).alias("side", "steam_id"))
                       .select("id", "side", F.explode("steam_id").alias("steam_id")), "sides")
    regulars = sides.groupBy("steam_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_matches)
    players = work.store(regulars.orderBy("n", "steam_id")
                         .select("steam_id", F.monotonically_increasing_id().alias("player")), "players")
    # Equal sides are worked on as one, with the number of their matches.
    sides = (sides.join(players, "steam_id").groupBy("id", "side")
             .agg(F.sort_array(F.collect_list("player")).alias("others"))
             .where(F.size("others") >= min_players).groupBy("others").agg(F.count(F.lit(1)).alias("times")))
    grown = work.store(sides.select(F.lit(0).cast("bigint").alias("squad"),
                                    F.lit(None).cast("bigint").alias("last"), "others", "times"), "grown")
    found = []

    def after(last: Column):
        return lambda p: last.isNull() | (p > last)

    while not grown.isEmpty():
        by = ["squad", "next"]
        tried = grown.select("squad", "others", "times", F.explode(F.filter("others", after(F.col("last")))).alias("next"))
        often = tried.groupBy(by).agg(F.sum("times").alias("matches")).where(F.col("matches") >= min_matches)
        tried = work.store(tried.join(often, by), "tried")
        always = (tried.select(*by, "matches", "times", F.explode("others").alias("other"))
                  .groupBy(*by, "matches", "other").agg(F.sum("times").alias("together")).where("together = matches")
                  .groupBy(*by, "matches").agg(F.sort_array(F.collect_list("other")).alias("joined")))
        squads = always.where("joined[0] = next").withColumn("members", F.col("joined"))
        if found:
            before = found[-1].select(F.col("number").alias("squad"), F.col("members").alias("before"))
            squads = squads.join(before, "squad").withColumn("members", F.concat("before", "joined")).drop("before")
        squads = work.store(squads.withColumn("number", F.monotonically_increasing_id()), "squads")
        found.append(squads)
        grown = work.store(tried.join(squads.select(*by, "joined", "number"), by).select(
            F.col("number").alias("squad"), F.col("next").alias("last"),
            F.array_except("others", "joined").alias("others"), "times")
            .where(F.exists("others", after(F.col("last")))), "grown")
    if not found:
        return typed.sparkSession.createDataFrame([], "players array<string>, matches bigint")
    squads = reduce(DataFrame.union, [s.select("members", "matches") for s in found]).where(F.size("members") >= min_players)
    result = work.store(squads.select("members", "matches", F.explode("members").alias("player")).join(players, "player")
                        .groupBy("members", "matches").agg(F.sort_array(F.collect_list("steam_id")).alias("players"))
                        .select("players", "matches"), "result")
    work.drop(but=[result])
    return result
