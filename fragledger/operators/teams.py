"""Who played on which side, what charges achieved, and how strong players are."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.players import normalize_steam_id
from fragledger.operators.parse import accepted
from fragledger.session import Workspace

CHARGE_SECONDS = 10


def log_sides(typed: DataFrame, bots: bool = True) -> DataFrame:
    """(id, red, blue, red_wins, blue_wins) of each accepted log: the normalized ids of each
    side's players. Ids on both sides are on neither."""
    players = F.arrays_zip(F.col("player_ids").alias("steam_id"), F.col("player_teams").alias("team"))

    def side(team: str) -> Column:
        own = F.filter(players, lambda p: (p["team"] == team) & p["steam_id"].isNotNull()
                       & (F.lit(bots) | ~p["steam_id"].startswith("BOT")))
        return F.array_distinct(F.transform(own, lambda p: p["steam_id"]))

    both = accepted(typed).select("id", side("Red").alias("red"), side("Blue").alias("blue"), "red_wins", "blue_wins")
    return both.select("id", F.array_except("red", "blue").alias("red"), F.array_except("blue", "red").alias("blue"),
                       "red_wins", "blue_wins")


def charge_impact(events: DataFrame, typed: DataFrame, seconds: int = CHARGE_SECONDS) -> DataFrame:
    """(path, line, id, at, steam_id, kills, losses) per charge in the text-log ``events``: the
    kills of its player's side, and those of the other side, from the charge to ``seconds``
    later, both included. NULL if the player has no side in the log's document.

    Kills are counted by second and dealt into slices of time as long as that span, so a charge
    meets those of two slices only, however long the log.
    """
    second = F.unix_seconds(F.col("at").cast("timestamp"))
    own = events.where(F.col("event").isin("CHARGE", "KILL") & F.col("at").isNotNull()).join(
        log_sides(typed).select("id", "red", "blue"), "id", "left").withColumn("second", second)

    def side(player: Column) -> Column:
        return F.when(F.array_contains("red", player), "Red").when(F.array_contains("blue", player), "Blue")

    killer = normalize_steam_id("get(split(detail, ' -> ', 2), 0)")
    victim = normalize_steam_id("substring_index(get(split(detail, ' -> ', 2), 1), ' | ', 1)")
    kills = (own.where("event = 'KILL'").select("path", "second", side(killer).alias("by"), side(victim).alias("of"))
             .where("by != of").groupBy("path", "second", "by").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("slice", F.expr(f"second div {seconds}")))
    player = normalize_steam_id("substring_index(detail, ' | ', 1)")
    charges = own.where("event = 'CHARGE'").select("path", "line", "id", "at", "second", player.alias("steam_id"), "red", "blue")
    charges = charges.withColumn("side", side(F.col("steam_id"))).drop("red", "blue")
    slices = charges.where("side IS NOT NULL").select(
        "path", "line", "second", "side", F.explode(F.expr(f"array(second div {seconds}, second div {seconds} + 1)")).alias("slice"))
    met = (slices.alias("c").join(kills.alias("k"), ["path", "slice"])
           .where(F.col("k.second").between(F.col("c.second"), F.col("c.second") + seconds))
           .groupBy("path", "line").agg(F.sum(F.when(F.col("by") == F.col("side"), F.col("n"))).alias("kills"),
                                        F.sum(F.when(F.col("by") != F.col("side"), F.col("n"))).alias("losses")))
    counted = lambda c: F.when(F.col("side").isNotNull(), F.coalesce(c, F.lit(0))).alias(c)
    return charges.join(met, ["path", "line"], "left").select(
        "path", "line", "id", "at", "steam_id", counted("kills"), counted("losses"))


def player_ratings(typed: DataFrame, tolerance: float = 0.004, most_turns: int = 200) -> DataFrame:
    """(steam_id, matches, wins, rating) of everyone who played in a decided match.

    A side's strength is the sum of its players' strengths s, and the difference of two sides
    gives the odds of the result. All s together minimise the sum of ln(1 + exp(losing - winning
    side)) over the matches plus half the sum of s²; the rating is 1500 + 400 s / ln 10.

    Each turn moves along two directions, the slope scaled by a bound of its curvature and the last
    move, to the lowest point of the plane they span, as conjugate gradients do. A turn is two grouped
    sums over who played which match. That is stored twice, by match and by player, each with the
    state of its side, so only the sums are shuffled; numbers stand for players, and six sums reach
    the driver. The half square of s makes the length of the slope a bound for the error of every s,
    so the search stops once it is below ``tolerance``.
    """
    spark = typed.sparkSession
    work = Workspace(spark, "ratings")
    decided = log_sides(typed, bots=False).where("red_wins + blue_wins = 1")
    sign = F.when(F.col("red_wins") == 1, 1.0).otherwise(-1.0)
    played = work.store(decided.select("id", F.explode(F.concat(
        F.transform("red", lambda p: F.struct(p.alias("steam_id"), sign.alias("won"))),
        F.transform("blue", lambda p: F.struct(p.alias("steam_id"), (-sign).alias("won"))))).alias("p"))
        .select("id", "p.*"), "played")
    counts = work.store(played.groupBy("steam_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum((F.col("won") > 0).cast("bigint")).alias("wins"))
        .withColumn("player", F.monotonically_increasing_id()), "counts")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    careers = work.store_by(played.join(counts, "steam_id").select("player", "id", "won").repartition(parts, "player"),
                            "careers", "player", order="id")
    sides = work.store_by(careers.repartition(parts, "id").groupBy("id").agg(
        F.collect_list(F.struct("player", "won")).alias("played")), "sides", "id")
    # Of players: strength s and last move q. Of matches: the lead of the winners in s and in q.
    players = work.store_by(counts.select("player", "matches", F.lit(0.0).alias("s"), F.lit(0.0).alias("q"))
                            .repartition(parts, "player"), "players", "player")
    matches = sides.select("id", F.lit(0.0).alias("lead"), F.lit(0.0).alias("moved"))
    missed = 1 / (1 + F.exp("lead"))  # the chance that was given to the losers
    short = lambda x: x.cast("float").cast("double")  # half of its bytes are zeros, which shuffles compress
    for _ in range(most_turns):
        slopes = (sides.join(matches, "id").select(short(missed).alias("missed"), F.inline("played"))
                  .groupBy("player").agg(F.sum(-F.col("won") * F.col("missed")).alias("slope")))
        slope = F.col("slope") + F.col("s")
        now = work.store_by(players.join(slopes, "player").select(
            "player", "matches", "s", "q", slope.alias("slope"), short(-slope / (1 + F.col("matches") / 4)).alias("d")),
            "players", "player")
        ahead = careers.join(now.select("player", "d").hint("shuffle_hash"), "player").groupBy("id").agg(
            F.sum(F.col("won") * F.col("d")).alias("step"))
        then = work.store_by(matches.join(ahead, "id"), "matches", "id")
        by_player = now.agg(*[F.sum(F.expr(e)) for e in ("slope * slope", "slope * d", "slope * q", "d * d", "d * q", "q * q")]).first()
        if by_player[0] is None or math.sqrt(by_player[0]) < tolerance:
            break
        weight = missed * (1 - missed)
        by_match = then.agg(*[F.sum(weight * F.expr(e)) for e in ("step * step", "step * moved", "moved * moved")]).first()
        dd, dq, qq = (a + b for a, b in zip(by_player[3:], by_match))
        a, b = np.linalg.lstsq([[dd, dq], [dq, qq]], [-by_player[1], -by_player[2]], rcond=None)[0].tolist()
        moved = a * F.col("d") + b * F.col("q")
        players = now.select("player", "matches", (F.col("s") + moved).alias("s"), moved.alias("q"))
        moved = a * F.col("step") + b * F.col("moved")
        matches = then.select("id", (F.col("lead") + moved).alias("lead"), moved.alias("moved"))
    else:
        raise RuntimeError(f"no ratings within {tolerance} after {most_turns} turns")
    found = work.store(counts.join(now.select("player", "s"), "player").select(
        "steam_id", "matches", "wins", (1500 + 400 / math.log(10) * F.col("s")).alias("rating")), "ratings")
    work.drop(but=[found])
    return found
