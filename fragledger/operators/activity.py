"""When players play: sessions, players who come back, and the spread of matches on each map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.operators.parse import ACCEPTED_DOCS_SQL, MEDIC_ROW_SQL, accepted

SESSION_GAP = 3600
# Matches are ordered within slices of this many seconds, so that no task sorts all of a player's.
SLICE = 7 * 24 * 3600
# log2 of the hashes kept of a month's players: up to 512 KB, for a standard error of 0.4%.
PLAYERS_LOG_SIZE = 16
# Size of the quantile summaries: ranks are within 0.3% in 99 of 100 cases.
QUANTILE_SIZE = 1000


def log_players(typed: DataFrame, *columns: str | Column) -> DataFrame:
    """(steam_id, ...columns): every player of every accepted log once, without bots."""
    return (accepted(typed).select(F.explode(F.array_distinct("player_ids")).alias("steam_id"), *columns)
            .where("NOT startswith(steam_id, 'BOT')"))


def player_sessions(typed: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """(steam_id, started, ended, matches, play_time) of every playing session, in epoch seconds.

    A match belongs to the session before it if it starts at most ``gap`` seconds after the
    latest end so far. Logs without a date or length are left out.

    Each slice of a player's time is put in order by itself. It only needs to know the latest
    end and the last session's start of the slices before it, which are few: one for each week.
    """
    played = log_players(typed.where("total_length >= 0"), F.try_subtract("date", "total_length").alias("started"),
                         F.col("date").alias("ended"), "total_length").where("started IS NOT NULL")
    played = played.withColumn("slice", F.expr(f"started div {SLICE}"))
    earlier = Window.partitionBy("steam_id").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    slices = played.groupBy("steam_id", "slice").agg(F.max("ended").alias("latest"))
    slices = slices.select("steam_id", "slice", F.max("latest").over(earlier).alias("before"))
    inside = Window.partitionBy("steam_id", "slice").orderBy("started", "ended")
    latest = F.greatest("before", F.max("ended").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    exact = lambda c: c.cast("decimal(20,0)")
    marked = played.join(slices, ["steam_id", "slice"]).withColumn("latest", latest)
    opens = F.col("latest").isNull() | (exact(F.col("started")) - exact(F.col("latest")) > gap)
    marked = marked.withColumn("opened", F.when(opens, F.col("started")))
    first = F.max("opened").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = marked.withColumn("first", first).groupBy("steam_id", "slice", "first").agg(
        F.max("ended").alias("ended"), F.count(F.lit(1)).alias("matches"), F.sum("total_length").alias("play_time"))
    parts = parts.withColumn("started", F.coalesce("first", F.max("first").over(earlier)))
    return parts.groupBy("steam_id", "started").agg(
        F.max("ended").alias("ended"), F.sum("matches").alias("matches"), F.sum("play_time").alias("play_time"))


def month_of(time: str) -> Column:
    return F.trunc(time, "month")


def month_players(typed: DataFrame) -> DataFrame:
    """(month, players): a sketch of the players active in each month of the archive."""
    return log_players(typed, month_of("time").alias("month")).groupBy("month").agg(
        F.theta_sketch_agg("steam_id", PLAYERS_LOG_SIZE).alias("players"))


def merge_month_players(stored: DataFrame, typed: DataFrame) -> DataFrame:
    """The stored sketches with the players of newly archived logs added."""
    return stored.unionByName(month_players(typed)).groupBy("month").agg(
        F.theta_union_agg("players", PLAYERS_LOG_SIZE).alias("players"))


def player_retention(sketches: DataFrame) -> DataFrame:
    """(month, later_month, players): about how many players of each month were active in each
    month from then on. The month itself is among them, with all its players."""
    last = sketches.agg(F.max("month")).first()[0]
    months = F.sequence(F.col("month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    later = sketches.select(F.col("month").alias("later_month"), F.col("players").alias("others"))
    both = F.theta_sketch_estimate(F.theta_intersection("players", "others"))
    return (sketches.withColumn("later_month", F.explode(months)).join(later, "later_month")
            .select("month", "later_month", both.cast("double").alias("players")))


def map_month_values(typed: DataFrame) -> DataFrame:
    """(map, month, measure, summary): quantile summaries of match lengths and of the healing of
    each charge carrier, for every clean map and month of the archive."""
    measures = F.expr(f"""inline(concat(
        array(named_struct('measure', 'length', 'value', total_length)),
        transform(filter(players, p -> {MEDIC_ROW_SQL}), p -> named_struct('measure', 'heals', 'value', p.heal))))""")
    return (accepted(typed).where("clean_map != ''")
            .select(F.col("clean_map").alias("map"), month_of("time").alias("month"), measures)
            .where("value IS NOT NULL").groupBy("map", "month", "measure")
            .agg(F.kll_sketch_agg_bigint("value", QUANTILE_SIZE).alias("summary")))


def merge_map_month_values(stored: DataFrame, typed: DataFrame) -> DataFrame:
    """The stored summaries with the values of newly archived logs added."""
    return stored.unionByName(map_month_values(typed)).groupBy("map", "month", "measure").agg(
        F.kll_merge_agg_bigint("summary", QUANTILE_SIZE).alias("summary"))


def map_month_quantiles(summaries: DataFrame) -> DataFrame:
    """(map, month, measure, n, p10, p50, p90) from stored summaries; n is exact."""
    return summaries.select(
        "map", "month", "measure", F.kll_sketch_get_n_bigint("summary").alias("n"),
        *[F.kll_sketch_get_quantile_bigint("summary", F.lit(q / 100)).cast("double").alias(f"p{q}")
          for q in (10, 50, 90)])


# Reference SQL (DuckDB): one sorted scan of each player's matches.
PLAYER_SESSIONS_SQL = ACCEPTED_DOCS_SQL + f"""
, played AS (
    SELECT DISTINCT p.steam_id, a.id, CAST(json_extract_string(a.doc, '$.info.date') AS BIGINT) AS ended,
           a.total_length AS length
    FROM accepted a JOIN players p ON p.id = a.id
    WHERE json_type(a.doc, '$.info.date') IN ('UBIGINT', 'BIGINT') AND a.total_length >= 0
      AND p.steam_id IS NOT NULL AND NOT starts_with(p.steam_id, 'BOT')),
marked AS (
    SELECT *, coalesce(ended - length > {SESSION_GAP} + max(ended) OVER (
        PARTITION BY steam_id ORDER BY ended - length, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM played),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY steam_id ORDER BY ended - length, id
                                            ROWS UNBOUNDED PRECEDING) AS session
    FROM marked)
SELECT steam_id, min(ended - length) AS started, max(ended) AS ended, count(*) AS matches,
       CAST(sum(length) AS BIGINT) AS play_time
FROM numbered GROUP BY steam_id, session
"""
