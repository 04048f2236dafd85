"""All-time statistics: per-player charge totals, name usage, per-map totals and the
derived leaderboard tables.

Every stored counter is a sum, so each table is one ``groupBy().agg()``: Spark adds the
partial aggregate before the shuffle, so a player or map with a large share of all matches
is pre-summed on each task and never arrives at one reducer as raw rows. Ratios are
derived after summing, never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.functions.scoring import dpx
from fragledger.operators.parse import accepted
from fragledger.operators.ranking import value_ranks
from fragledger.session import cut_lineage
from fragledger.operators.parse import ACCEPTED_DOCS_SQL
from fragledger.operators.views import (LOG_MAP_STATS_CTE, LOG_MEDIC_STATS_CTE,
                                        LOG_PLAYER_NAMES_CTE, log_class_stats, log_map_stats,
                                        log_medic_stats)
from fragledger.schema import (CLASS_COLUMNS, MAP_STATS_COLUMNS,
                               MIN_LEADERBOARD_DROPS, MIN_MEDIC_NAME_COUNT,
                               RANKED_MEDIC_STATS_COLUMNS)


def with_ratios(sums: DataFrame) -> DataFrame:
    """Add dpu, dps and dpg (drops per uber, per second, per game) to summed counters."""
    return sums.select(
        "steam_id", "games", "heals", "drops", "ubers", "medic_time",
        dpx(F.col("drops"), F.col("ubers")).alias("dpu"),
        dpx(F.col("drops"), F.col("medic_time")).alias("dps"),
        dpx(F.col("drops"), F.col("games")).alias("dpg"))


def medic_sums(rows: DataFrame) -> DataFrame:
    """Per-player sums of log_medic_stats rows, without ratios."""
    return rows.groupBy(F.col("steamid").alias("steam_id")).agg(
        F.count(F.lit(1)).alias("games"), F.sum("heals").alias("heals"),
        F.sum("drops").alias("drops"), F.sum("ubers").alias("ubers"),
        F.sum("length").alias("medic_time"))


def medic_stats(typed: DataFrame, corrected: bool = False) -> DataFrame:
    """Per player: games, heals, drops, ubers, medic_time (sum of match length), dpu, dps,
    dpg. Bots included. ``corrected`` counts only rows under the 15-drop cap."""
    return with_ratios(medic_sums(log_medic_stats(typed, corrected=corrected)))


def player_name_uses(typed: DataFrame) -> DataFrame:
    """(id, steam_id, name, length) with each (log, player, name) once and no NULLs."""
    pairs = F.array_distinct(F.transform(
        F.filter("names", lambda n: n["steam_id"].isNotNull() & n["name"].isNotNull()),
        lambda n: F.struct(n["steam_id"].alias("steam_id"), n["name"].alias("name"))))
    length = F.col("total_length").try_cast("int")
    rows = (accepted(typed).where(length.isNotNull())
            .select("id", length.alias("length"), F.explode(pairs).alias("n")))
    return rows.select("id", "n.steam_id", "n.name", "length")


def player_names(typed: DataFrame) -> DataFrame:
    """Per (steam_id, name): count of logs and use_time, the sum of their lengths."""
    return (player_name_uses(typed).groupBy("steam_id", "name")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum(F.col("length").cast("bigint")).alias("use_time")))


def map_totals(rows: DataFrame, swap_midfights: bool = True) -> DataFrame:
    """Sum log_map_stats rows per clean map, dropping '' and NULL maps.

    As the archive has always stored them, the two midfight columns are swapped
    (midfight_blue holds Red's midfights); ``swap_midfights=False`` stores them unswapped.
    """
    blue_src, red_src = ("midfight_red", "midfight_blue") if swap_midfights else (
        "midfight_blue", "midfight_red")
    named = rows.where(F.col("map").isNotNull() & (F.col("map") != ""))
    out = named.groupBy("map").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("red_wins").alias("red_wins"), F.sum("blue_wins").alias("blue_wins"),
        F.sum("red_score").alias("red_score"), F.sum("blue_score").alias("blue_score"),
        F.sum(blue_src).alias("midfight_blue"), F.sum(red_src).alias("midfight_red"),
        *[F.sum(c).alias(c) for c in CLASS_COLUMNS],
        F.sum("length").alias("play_time"))
    return out.select(*MAP_STATS_COLUMNS)


def map_stats(typed: DataFrame, corrected: bool = False) -> DataFrame:
    """Per clean map: count, wins, scores, midfights, 27 class totals and play_time.

    ``corrected`` unswaps the midfight columns and scores stopwatch maps by the corrected
    round-length rule.
    """
    return map_totals(log_map_stats(typed, corrected=corrected), swap_midfights=not corrected)


def player_class_stats(typed: DataFrame) -> DataFrame:
    """Per player and class: matches, kills, deaths, damage and play_time.

    A log counts once per player and class, however many elements it has. Both the elements and
    one mark for each log go through the same grouped sum.
    """
    rows = accepted(typed).select(F.expr("""inline(concat(
        transform(class_stats, c -> named_struct(
            'steam_id', c.steam_id, 'class', c.type, 'matches', 0L, 'kills', c.kills,
            'deaths', c.deaths, 'damage', c.dmg, 'play_time', c.total_time)),
        transform(array_distinct(transform(class_stats, c -> named_struct(
                      'steam_id', c.steam_id, 'type', c.type))),
                  c -> named_struct(
            'steam_id', c.steam_id, 'class', c.type, 'matches', 1L, 'kills', 0L,
            'deaths', 0L, 'damage', 0L, 'play_time', 0L))))"""))
    sums = ("matches", "kills", "deaths", "damage", "play_time")
    return rows.where("steam_id IS NOT NULL").groupBy("steam_id", "class").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums])


def medic_partners(typed: DataFrame) -> DataFrame:
    """(medic_a, medic_b, matches): how often two charge carriers were on opposite teams.

    Pairs are built inside each log, whose carriers are few, and counted once per log.
    """
    entries = F.arrays_zip("players", "player_teams")

    def side(team: str):
        carried = F.filter(entries, lambda e: (e["player_teams"] == team)
                           & e["players"]["steam_id"].isNotNull()
                           & ((e["players"]["drops"] > 0) | (e["players"]["ubers"] > 0)))
        return F.array_distinct(F.transform(carried, lambda e: e["players"]["steam_id"]))

    pairs = F.expr("""inline(array_distinct(flatten(transform(red, r ->
        transform(filter(blue, b -> b != r),
                  b -> named_struct('medic_a', least(r, b), 'medic_b', greatest(r, b)))))))""")
    return (accepted(typed).select(side("Red").alias("red"), side("Blue").alias("blue"))
            .select(pairs).groupBy("medic_a", "medic_b").agg(F.count(F.lit(1)).alias("matches")))


def global_stats(medic: DataFrame) -> DataFrame:
    """One row: the sums of drops, ubers, games (player-games) and medic_time."""
    return medic.agg(F.sum("drops").alias("drops"), F.sum("ubers").alias("ubers"),
                     F.sum("games").alias("games"), F.sum("medic_time").alias("medic_time"))


def user_names(names: DataFrame) -> DataFrame:
    """Each player's most used name; ties on count go to the greatest name by code point.

    A grouped ``max(struct(count, name))`` picks it in one partial-plus-final aggregate.
    """
    top = F.max(F.struct("count", "name")).alias("top")
    return names.groupBy("steam_id").agg(top).select("steam_id", F.col("top.name").alias("name"))


def medic_names(names: DataFrame, medic: DataFrame, min_count: int = MIN_MEDIC_NAME_COUNT) -> DataFrame:
    """player_names rows with count > min_count whose player appears in medic_stats."""
    return (names.where(F.col("count") > min_count)
            .join(medic.select("steam_id"), "steam_id", "left_semi")
            .select("steam_id", "name", "count", "use_time"))


def ranked_medic_stats(medic: DataFrame, display: DataFrame,
                       min_drops: int = MIN_LEADERBOARD_DROPS) -> DataFrame:
    """The leaderboard: named, non-bot players with drops > min_drops, ranked descending by
    drops, dpu, dps and dpg (ties share a rank and leave gaps)."""
    kept = cut_lineage(medic.join(display, "steam_id")
                       .where(~F.col("steam_id").startswith("BOT") & (F.col("drops") > min_drops)))
    # The kept rows are written once; each measure's ranks are computed from them per
    # distinct value and joined back on that value.
    board = kept
    for metric in ("drops", "dpu", "dps", "dpg"):
        ranks = value_ranks(kept, metric, f"{metric}_rank").withColumnRenamed(metric, "_value")
        board = board.join(ranks, board[metric].eqNullSafe(ranks["_value"])).drop("_value")
    return board.select(*RANKED_MEDIC_STATS_COLUMNS)


def approx_distinct_players(typed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct normalized player ids across accepted logs (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    ids = accepted(typed).select(F.explode("player_ids").alias("steam_id"))
    return ids.agg(F.approx_count_distinct("steam_id", rsd).cast("double").alias("players"))


def approx_distinct_players_per_map(typed: DataFrame, rsd: float = 0.0125) -> DataFrame:
    """Per clean map of map_stats, the estimated number of distinct player ids credited to
    it. Estimated per task and merged, so a map with a large share of all logs costs one
    sketch per task, not its raw ids."""
    rows = (accepted(typed)
            .where(F.col("clean_map").isNotNull() & (F.col("clean_map") != ""))
            .select(F.col("clean_map").alias("map"), F.explode_outer("player_ids").alias("steam_id")))
    return rows.groupBy("map").agg(
        F.approx_count_distinct("steam_id", rsd).cast("double").alias("players"))


# Reference SQL (DuckDB) over a view named match_logs: blocks of common table expressions
# following operators.parse.ACCEPTED_DOCS_SQL and the views' blocks.
MEDIC_STATS_CTE = """
, ms AS (
    SELECT steamid AS steam_id, count(*) AS games, sum(heals) AS heals, sum(drops) AS drops,
           sum(ubers) AS ubers, sum(length) AS medic_time,
           CASE WHEN sum(ubers) = 0 THEN 0.0 ELSE sum(drops) / sum(ubers) END AS dpu,
           CASE WHEN sum(length) = 0 THEN 0.0 ELSE sum(drops) / sum(length) END AS dps,
           sum(drops) / count(*) AS dpg
    FROM lms GROUP BY steamid)
"""

PLAYER_NAMES_CTE = """
, pn AS (
    SELECT steam_id, name, count(*) AS count, sum(length) AS use_time
    FROM (SELECT DISTINCT id, steam_id, name, length FROM lpn
          WHERE steam_id IS NOT NULL AND name IS NOT NULL AND length IS NOT NULL)
    GROUP BY steam_id, name)
"""

USER_NAMES_CTE = """
, un AS (
    SELECT steam_id, name FROM (
        SELECT steam_id, name,
               row_number() OVER (PARTITION BY steam_id ORDER BY count DESC, name DESC) AS rn
        FROM pn) WHERE rn = 1)
"""

_MEDICS = ACCEPTED_DOCS_SQL + LOG_MEDIC_STATS_CTE + MEDIC_STATS_CTE
_NAMES = LOG_PLAYER_NAMES_CTE + PLAYER_NAMES_CTE

MEDIC_STATS_SQL = _MEDICS + "SELECT * FROM ms\n"
PLAYER_NAMES_SQL = ACCEPTED_DOCS_SQL + _NAMES + "SELECT * FROM pn\n"
USER_NAMES_SQL = ACCEPTED_DOCS_SQL + _NAMES + USER_NAMES_CTE + "SELECT * FROM un\n"
GLOBAL_STATS_SQL = _MEDICS + """
SELECT sum(drops) AS drops, sum(ubers) AS ubers, sum(games) AS games,
       sum(medic_time) AS medic_time
FROM ms
"""
MEDIC_NAMES_SQL = _MEDICS + _NAMES + """
SELECT steam_id, name, count, use_time FROM pn
WHERE count > 10 AND steam_id IN (SELECT steam_id FROM ms)
"""
RANKED_MEDIC_STATS_SQL = _MEDICS + _NAMES + USER_NAMES_CTE + """
, kept AS (
    SELECT ms.*, un.name FROM ms JOIN un USING (steam_id)
    WHERE NOT starts_with(ms.steam_id, 'BOT') AND ms.drops > 100)
SELECT steam_id, name, games, ubers, drops, medic_time, dps, dpu, dpg,
       rank() OVER (ORDER BY drops DESC) AS drops_rank,
       rank() OVER (ORDER BY dpu DESC) AS dpu_rank,
       rank() OVER (ORDER BY dps DESC) AS dps_rank,
       rank() OVER (ORDER BY dpg DESC) AS dpg_rank
FROM kept
"""


def player_map_stats(typed: DataFrame) -> DataFrame:
    """Per player and clean map ('' and NULL maps left out): matches, the number of logs
    the player appears in there (once per log, whatever the number of keys), and the sums
    of their drops, ubers and heals (missing counters as 0). Summed per task before the
    shuffle, so a hot player or map arrives pre-aggregated."""
    rows = (accepted(typed)
            .where(F.col("clean_map").isNotNull() & (F.col("clean_map") != ""))
            .select("id", F.col("clean_map").alias("map"), F.explode("players").alias("p"))
            .where(F.col("p.steam_id").isNotNull()))
    per_log = rows.groupBy("p.steam_id", "map", "id").agg(
        F.sum(F.coalesce("p.drops", F.lit(0))).alias("drops"),
        F.sum(F.coalesce("p.ubers", F.lit(0))).alias("ubers"),
        F.sum(F.coalesce("p.heal", F.lit(0))).alias("heals"))
    return per_log.groupBy("steam_id", "map").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("drops").alias("drops"),
        F.sum("ubers").alias("ubers"), F.sum("heals").alias("heals"))


def medic_activity_by_month(typed: DataFrame) -> DataFrame:
    """Per player and calendar month (UTC) of the archived fetch: medic games, drops and
    ubers, counted from the same medic rows as medic_stats."""
    rows = (accepted(typed)
            .select(F.date_trunc("month", F.col("time").cast("timestamp")).cast("date")
                    .alias("month"),
                    F.explode(F.filter("players",
                                       lambda p: (p["drops"] > 0)
                                       | ((p["ubers"] > 0) & (p["drops"] < 15)))).alias("p")))
    return rows.groupBy(F.col("p.steam_id").alias("steam_id"), "month").agg(
        F.count(F.lit(1)).alias("games"), F.sum("p.drops").alias("drops"),
        F.sum("p.ubers").alias("ubers"))


def class_stats_by_map(typed: DataFrame) -> DataFrame:
    """Per clean map (NULL left out): the charge-carrier rows of log_class_stats summed:
    carriers (rows), heals, ubers, and the win flags of their matches."""
    rows = log_class_stats(typed).where(F.col("map").isNotNull())
    return rows.groupBy("map").agg(
        F.count(F.lit(1)).alias("carriers"), F.sum("heals").alias("heals"),
        F.sum("ubers").alias("ubers"), F.sum("red_wins").alias("red_wins"),
        F.sum("blue_wins").alias("blue_wins"))


def quarantine_summary(typed: DataFrame) -> DataFrame:
    """Per reject reason and week of the fetch (the Monday, UTC): refused documents."""
    refused = typed.where(F.col("reason").isNotNull())
    week = F.date_trunc("week", F.col("time").cast("timestamp")).cast("date")
    return refused.groupBy("reason", week.alias("week")).agg(
        F.count(F.lit(1)).alias("documents"))


def name_history(typed: DataFrame) -> DataFrame:
    """Per player and name: the first and last fetch time of an accepted log using it, and
    the number of such logs (each log once, whatever the number of raw keys)."""
    pairs = F.array_distinct(F.transform(
        F.filter("names", lambda n: n["steam_id"].isNotNull() & n["name"].isNotNull()),
        lambda n: F.struct(n["steam_id"].alias("steam_id"), n["name"].alias("name"))))
    rows = accepted(typed).select("id", "time", F.explode(pairs).alias("n"))
    return rows.groupBy("n.steam_id", "n.name").agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        F.count(F.lit(1)).alias("logs"))


def map_win_rates(maps: DataFrame) -> DataFrame:
    """Per clean map of map_stats: the share of matches won by Red, by Blue, and drawn."""
    n = F.col("count").cast("double")
    return maps.select(
        "map", "count",
        (F.col("red_wins") / n).alias("red_win_rate"),
        (F.col("blue_wins") / n).alias("blue_win_rate"),
        ((F.col("count") - F.col("red_wins") - F.col("blue_wins")) / n).alias("draw_rate"))

_SUMS = ", ".join(f"sum({c}) AS {c}" for c in CLASS_COLUMNS)

MAP_STATS_SQL = ACCEPTED_DOCS_SQL + LOG_MAP_STATS_CTE + f"""
SELECT map, count(*) AS count, sum(red_wins) AS red_wins, sum(blue_wins) AS blue_wins,
       sum(red_score) AS red_score, sum(blue_score) AS blue_score,
       sum(midfight_red) AS midfight_blue, sum(midfight_blue) AS midfight_red,
       {_SUMS}, sum(length) AS play_time
FROM lmap WHERE map IS NOT NULL AND map <> '' GROUP BY map
"""

MAP_STATS_CORRECTED_SQL = ACCEPTED_DOCS_SQL + LOG_MAP_STATS_CTE + f"""
SELECT map, count(*) AS count, sum(red_wins_c) AS red_wins, sum(blue_wins_c) AS blue_wins,
       sum(red_score_c) AS red_score, sum(blue_score_c) AS blue_score,
       sum(midfight_blue) AS midfight_blue, sum(midfight_red) AS midfight_red,
       {_SUMS}, sum(length) AS play_time
FROM lmap WHERE map IS NOT NULL AND map <> '' GROUP BY map
"""

LOG_MEDIC_STATS_CORRECTED_CTE = """
, lms AS (
    SELECT p.id, p.steam_id AS steamid, p.drops, p.heal AS heals, p.ubers,
           a.total_length AS length
    FROM players p JOIN accepted a ON a.id = p.id
    WHERE coalesce((p.drops > 0 OR p.ubers > 0) AND p.drops < 15, false))
"""
LOG_MEDIC_STATS_CORRECTED_SQL = (ACCEPTED_DOCS_SQL + LOG_MEDIC_STATS_CORRECTED_CTE
                                 + "SELECT * FROM lms\n")
MEDIC_STATS_CORRECTED_SQL = (ACCEPTED_DOCS_SQL + LOG_MEDIC_STATS_CORRECTED_CTE + MEDIC_STATS_CTE
                             + "SELECT * FROM ms\n")

PLAYER_MAP_STATS_SQL = ACCEPTED_DOCS_SQL + """
, per_log AS (
    SELECT p.steam_id, a.clean_map AS map, p.id, sum(coalesce(p.drops, 0)) AS drops,
           sum(coalesce(p.ubers, 0)) AS ubers, sum(coalesce(p.heal, 0)) AS heals
    FROM players p JOIN accepted a ON a.id = p.id
    WHERE a.clean_map IS NOT NULL AND a.clean_map <> '' AND p.steam_id IS NOT NULL
    GROUP BY p.steam_id, a.clean_map, p.id)
SELECT steam_id, map, count(*) AS matches, sum(drops) AS drops, sum(ubers) AS ubers,
       sum(heals) AS heals
FROM per_log GROUP BY steam_id, map
"""

MEDIC_ACTIVITY_BY_MONTH_SQL = ACCEPTED_DOCS_SQL + """
SELECT m.steam_id, CAST(date_trunc('month', a.time) AS DATE) AS month, count(*) AS games,
       sum(m.drops) AS drops, sum(m.ubers) AS ubers
FROM medic_rows m JOIN accepted a ON a.id = m.id
GROUP BY m.steam_id, CAST(date_trunc('month', a.time) AS DATE)
"""

QUARANTINE_SUMMARY_SQL = ACCEPTED_DOCS_SQL + """
SELECT reason, CAST(date_trunc('week', time) AS DATE) AS week, count(*) AS documents
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2
"""

NAME_HISTORY_SQL = ACCEPTED_DOCS_SQL + LOG_PLAYER_NAMES_CTE + """
SELECT l.steam_id, l.name, min(a.time) AS first_seen, max(a.time) AS last_seen,
       count(DISTINCT l.id) AS logs
FROM lpn l JOIN accepted a ON a.id = l.id
WHERE l.steam_id IS NOT NULL AND l.name IS NOT NULL
GROUP BY l.steam_id, l.name
"""

CLASS_STATS_BY_MAP_SQL = ACCEPTED_DOCS_SQL + """
SELECT a.clean_map AS map, count(*) AS carriers, sum(p.heal) AS heals, sum(p.ubers) AS ubers,
       sum(CAST(a.red_score > a.blue_score AS BIGINT)) AS red_wins,
       sum(CAST(a.red_score < a.blue_score AS BIGINT)) AS blue_wins
FROM players p JOIN accepted a ON a.id = p.id
WHERE coalesce(p.drops > 0 OR p.ubers > 0, false) AND a.clean_map IS NOT NULL
GROUP BY a.clean_map
"""

MAP_WIN_RATES_SQL = ACCEPTED_DOCS_SQL + LOG_MAP_STATS_CTE + """
, ms_maps AS (
    SELECT map, count(*) AS count, sum(red_wins) AS red_wins, sum(blue_wins) AS blue_wins
    FROM lmap WHERE map IS NOT NULL AND map <> '' GROUP BY map)
SELECT map, count, red_wins / count AS red_win_rate, blue_wins / count AS blue_win_rate,
       (count - red_wins - blue_wins) / count AS draw_rate
FROM ms_maps
"""

# The same statistics with each id's latest fetch archived instead of its first.
_LATEST_DOCS_SQL = ACCEPTED_DOCS_SQL.replace("ORDER BY time, json)", "ORDER BY time DESC, json DESC)")
REBUILD_STATS_AFTER_EDITS_SQL = (_LATEST_DOCS_SQL + LOG_MEDIC_STATS_CTE + MEDIC_STATS_CTE
                                 + "SELECT * FROM ms\n")

SEARCH_MEDIC_NAMES_SQL = MEDIC_NAMES_SQL.replace(
    "SELECT steam_id, name, count, use_time FROM pn\nWHERE count > 10",
    ", mn AS (SELECT steam_id, name, count, use_time FROM pn\nWHERE count > 10", 1).rstrip() + """)
SELECT * FROM mn
WHERE contains(lower(name), lower((SELECT text FROM name_searches WHERE trim(text) <> ''
                                   ORDER BY search_id LIMIT 1)))
"""


def map_stats_by_month(typed: DataFrame) -> DataFrame:
    """Per clean map and calendar month (UTC) of the archived fetch: the map_stats
    counters, midfight columns swapped as stored there."""
    rows = log_map_stats(typed).join(
        accepted(typed).select("id", F.date_trunc("month", F.col("time").cast("timestamp"))
                               .cast("date").alias("month")), "id")
    named = rows.where(F.col("map").isNotNull() & (F.col("map") != ""))
    out = named.groupBy("map", "month").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("red_wins").alias("red_wins"), F.sum("blue_wins").alias("blue_wins"),
        F.sum("red_score").alias("red_score"), F.sum("blue_score").alias("blue_score"),
        F.sum("midfight_red").alias("midfight_blue"), F.sum("midfight_blue").alias("midfight_red"),
        *[F.sum(c).alias(c) for c in CLASS_COLUMNS],
        F.sum("length").alias("play_time"))
    return out.select("map", "month", *MAP_STATS_COLUMNS[1:])


MAP_STATS_BY_MONTH_SQL = ACCEPTED_DOCS_SQL + LOG_MAP_STATS_CTE + f"""
SELECT l.map, CAST(date_trunc('month', a.time) AS DATE) AS month, count(*) AS count,
       sum(red_wins) AS red_wins, sum(blue_wins) AS blue_wins, sum(l.red_score) AS red_score,
       sum(l.blue_score) AS blue_score, sum(midfight_red) AS midfight_blue,
       sum(midfight_blue) AS midfight_red, {_SUMS}, sum(length) AS play_time
FROM lmap l JOIN accepted a ON a.id = l.id
WHERE l.map IS NOT NULL AND l.map <> ''
GROUP BY l.map, CAST(date_trunc('month', a.time) AS DATE)
"""
