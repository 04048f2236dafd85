"""Per-match views over the typed documents.

Each view is a projection or an ``explode`` of arrays already held by a typed document, so
none of them shuffles. Inputs are typed documents (see ``operators.parse``); the views
read accepted documents only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.functions.maps import is_stopwatch_map
from fragledger.operators.parse import ACCEPTED_DOCS_SQL, accepted
from fragledger.schema import CLASS_COLUMNS, CLASS_PREFIX, CLASSES


def _medic_condition(corrected: bool):
    if corrected:
        # The 15-drop cap applied to both branches, as intended.
        return lambda p: ((p["drops"] > 0) | (p["ubers"] > 0)) & (p["drops"] < 15)
    # As the archive has always counted: AND binds tighter than OR, so the cap only
    # guards the ubers branch and never removes a large drops value.
    return lambda p: (p["drops"] > 0) | ((p["ubers"] > 0) & (p["drops"] < 15))


def log_medic_stats(typed: DataFrame, corrected: bool = False) -> DataFrame:
    """One row per player who carried a charge in an accepted log:
    (id, steamid, drops, heals, ubers, length). Bots are included; class is not
    consulted."""
    rows = accepted(typed).select(
        "id", "total_length",
        F.explode(F.filter("players", _medic_condition(corrected))).alias("p"))
    return rows.select(
        "id", F.col("p.steam_id").alias("steamid"), F.col("p.drops").alias("drops"),
        F.col("p.heal").alias("heals"), F.col("p.ubers").alias("ubers"),
        F.col("total_length").alias("length"))


def log_player_names(typed: DataFrame) -> DataFrame:
    """One row per names entry of each accepted log: (id, steam_id, name, length)."""
    rows = accepted(typed).select("id", "total_length", F.explode("names").alias("n"))
    return rows.select(
        "id", F.col("n.steam_id").alias("steam_id"), F.col("n.name").alias("name"),
        F.col("total_length").try_cast("int").alias("length"))


def normalize_player_ids(typed: DataFrame) -> DataFrame:
    """(id, raw_key, steam_id) for every players key of every accepted log."""
    rows = accepted(typed).select("id", F.explode("players").alias("p"))
    return rows.select("id", F.col("p.key").alias("raw_key"), F.col("p.steam_id").alias("steam_id"))


def log_player_lists(typed: DataFrame) -> DataFrame:
    """(id, players): normalized ids of each accepted log in key order, duplicates kept."""
    return accepted(typed).select("id", F.col("player_ids").alias("players"))


def log_medic_lists(typed: DataFrame) -> DataFrame:
    """(id, medics): raw keys of players with drops > 0 or ubers > 0, in key order."""
    return accepted(typed).select("id", F.col("medic_keys").alias("medics"))


def log_medic_lists_corrected(typed: DataFrame) -> DataFrame:
    """(id, medics): normalized ids of the players in :func:`log_medic_lists`, in key order."""
    carried = F.filter("players", lambda p: (p["drops"] > 0) | (p["ubers"] > 0))
    return accepted(typed).select("id", F.transform(carried, lambda p: p["steam_id"]).alias("medics"))


def raw_player_keys(typed: DataFrame) -> DataFrame:
    """(id, steam_id, raw_key): per accepted log and distinct normalized id, the first key
    in key order that normalizes to it."""
    firsts = F.filter(
        F.transform("players", lambda p, i: F.struct(p["steam_id"].alias("steam_id"),
                                                     p["key"].alias("raw_key"),
                                                     i.alias("i"))),
        lambda s: s["steam_id"].isNotNull())
    rows = accepted(typed).select(
        "id", F.explode(F.filter(
            firsts, lambda s: ~F.exists(
                firsts, lambda o: (o["steam_id"] == s["steam_id"]) & (o["i"] < s["i"])))
        ).alias("k"))
    return rows.select("id", "k.steam_id", "k.raw_key")


def clean_map_names(typed: DataFrame) -> DataFrame:
    """(map, clean_map) per distinct non-NULL raw map name of the accepted logs."""
    return (accepted(typed).where(F.col("map").isNotNull())
            .select("map", "clean_map").distinct())


def stopwatch_maps(typed: DataFrame) -> DataFrame:
    """(map, is_stopwatch) per distinct raw map name, NULL included."""
    return (accepted(typed).select("map").distinct()
            .select("map", is_stopwatch_map("map").alias("is_stopwatch")))


def stopwatch_winners(typed: DataFrame, corrected: bool = False) -> DataFrame:
    """(id, winner) under stopwatch rules for every accepted log, stopwatch map or not."""
    col = "winner_corrected" if corrected else "winner"
    return accepted(typed).select("id", F.col(col).alias("winner"))


def match_scores(typed: DataFrame) -> DataFrame:
    """(id, red_score, blue_score, red_wins, blue_wins) of each accepted log."""
    return accepted(typed).select("id", "red_score", "blue_score", "red_wins", "blue_wins")


def midfight_wins(typed: DataFrame) -> DataFrame:
    """(id, midfight_red, midfight_blue): top-level rounds first captured by each team."""
    return accepted(typed).select("id", "midfight_red", "midfight_blue")


def class_totals(typed: DataFrame) -> DataFrame:
    """(id, class, kills, deaths, damage) for every accepted log and each of the nine
    classes."""
    per_class = F.array(*[
        F.struct(F.lit(c).alias("class"),
                 F.col(f"{CLASS_PREFIX[c]}_kills").alias("kills"),
                 F.col(f"{CLASS_PREFIX[c]}_deaths").alias("deaths"),
                 F.col(f"{CLASS_PREFIX[c]}_damage").alias("damage"))
        for c in CLASSES])
    return (accepted(typed).select("id", F.inline(per_class)))


def log_class_stats(typed: DataFrame) -> DataFrame:
    """One row per charge-carrying player of each accepted log:
    (id, map, red_wins, blue_wins, heals, ubers, length), with the clean map and win flags
    from the recorded scores (NULL when either is missing)."""
    red, blue = F.col("raw_red_score"), F.col("raw_blue_score")
    rows = accepted(typed).select(
        "id", F.col("clean_map").alias("map"),
        (red > blue).cast("bigint").alias("red_wins"),
        (red < blue).cast("bigint").alias("blue_wins"),
        F.explode(F.filter("players", lambda p: (p["drops"] > 0) | (p["ubers"] > 0))).alias("p"),
        F.col("total_length").alias("length"))
    return rows.select("id", "map", "red_wins", "blue_wins", F.col("p.heal").alias("heals"),
                       F.col("p.ubers").alias("ubers"), "length")


def log_map_stats(typed: DataFrame, corrected: bool = False) -> DataFrame:
    """One wide row per accepted log: id, map (clean), scores, wins, midfights, the 27
    class totals and length. ``corrected`` takes scores and wins from the corrected
    stopwatch rule."""
    sfx = "_corrected" if corrected else ""
    return accepted(typed).select(
        "id", F.col("clean_map").alias("map"),
        F.col(f"red_score{sfx}").alias("red_score"), F.col(f"blue_score{sfx}").alias("blue_score"),
        F.col(f"red_wins{sfx}").alias("red_wins"), F.col(f"blue_wins{sfx}").alias("blue_wins"),
        "midfight_red", "midfight_blue", *CLASS_COLUMNS,
        F.col("total_length").alias("length"))


# Reference SQL (DuckDB): blocks of common table expressions that follow
# operators.parse.ACCEPTED_DOCS_SQL, and the queries built from them.
LOG_MEDIC_STATS_CTE = """
, lms AS (
    SELECT p.id, p.steam_id AS steamid, p.drops, p.heal AS heals, p.ubers,
           a.total_length AS length
    FROM medic_rows p JOIN accepted a ON a.id = p.id)
"""

LOG_PLAYER_NAMES_CTE = """
, name_entries AS (
    SELECT a.id, n.key, n.value, a.total_length
    FROM accepted a, json_each(a.doc, '$.names') n
    WHERE json_type(a.doc, '$.names') = 'OBJECT')
, lpn AS (
    SELECT id,
           CASE WHEN starts_with(key, 'STEAM') THEN
                CASE WHEN TRY_CAST(substr(key, 9, 1) AS BIGINT) IS NOT NULL
                      AND TRY_CAST(substr(key, 11) AS BIGINT) IS NOT NULL
                     THEN '[U:1:' || CAST(TRY_CAST(substr(key, 9, 1) AS BIGINT)
                                          + 2 * TRY_CAST(substr(key, 11) AS BIGINT) AS VARCHAR) || ']'
                END
                ELSE key END AS steam_id,
           CASE WHEN json_type(value) = 'NULL' THEN NULL
                ELSE json_extract_string(value, '$') END AS name,
           TRY_CAST(total_length AS INTEGER) AS length
    FROM name_entries)
"""

LOG_MEDIC_STATS_SQL = ACCEPTED_DOCS_SQL + LOG_MEDIC_STATS_CTE + "SELECT * FROM lms\n"
LOG_PLAYER_NAMES_SQL = ACCEPTED_DOCS_SQL + LOG_PLAYER_NAMES_CTE + "SELECT * FROM lpn\n"

_NORMALIZED_KEY = """CASE WHEN starts_with(key, 'STEAM') THEN
                CASE WHEN TRY_CAST(substr(key, 9, 1) AS BIGINT) IS NOT NULL
                      AND TRY_CAST(substr(key, 11) AS BIGINT) IS NOT NULL
                     THEN '[U:1:' || CAST(TRY_CAST(substr(key, 9, 1) AS BIGINT)
                                          + 2 * TRY_CAST(substr(key, 11) AS BIGINT) AS VARCHAR) || ']'
                END
                ELSE key END"""

# Stopwatch measures of each accepted log, from the first two rounds' events.
_EVENT_TYPE = '[{"type":"VARCHAR","team":"VARCHAR","point":"BIGINT","time":"BIGINT"}]'
STOPWATCH_CTE = f"""
, round_src AS (
    SELECT id, doc,
           CASE WHEN json_type(doc, '$.rounds') IS NOT NULL THEN json_extract(doc, '$.rounds')
                ELSE json_extract(doc, '$.info.rounds') END AS r
    FROM accepted),
round_events AS (
    SELECT id,
           coalesce(json_transform(json_extract(r, '$[0].events'), '{_EVENT_TYPE}'), []) AS e0,
           coalesce(json_transform(json_extract(r, '$[1].events'), '{_EVENT_TYPE}'), []) AS e1,
           json_extract_string(r, '$[1].winner') AS w1
    FROM round_src),
sw_measures AS (
    SELECT id, w1,
           coalesce(list_max(list_transform(list_filter(e0, lambda x: x.type = 'pointcap'),
                                            lambda x: x.point)), 0) AS c1,
           coalesce(list_max(list_transform(list_filter(e0, lambda x: x.type = 'pointcap'),
                                            lambda x: x.time)), 0) AS t1,
           coalesce(list_max(list_transform(list_filter(e1, lambda x: x.type = 'pointcap'
                     OR (x.type = 'round_win' AND x.team = 'Blue')), lambda x: x.point)), 0) AS c2r,
           coalesce(list_max(list_transform(list_filter(e1, lambda x: x.type = 'pointcap'
                     OR (x.type = 'round_win' AND x.team = 'Blue')), lambda x: x.time)), 0) AS t2r,
           coalesce(list_min(list_transform(e1, lambda x: x.time)), 0) AS lo,
           coalesce(list_max(list_transform(e1, lambda x: x.time)), 0) AS hi1,
           coalesce(list_max(list_transform(e0, lambda x: x.time)), 0) AS hi0
    FROM round_events),
sw_adjusted AS (
    SELECT id, c1, t1,
           CASE WHEN w1 = 'Blue' AND c2r < c1 THEN c2r + 1 ELSE c2r END AS c2,
           CASE WHEN lo > t1 THEN t2r - hi1 ELSE t2r END AS t2,
           CASE WHEN lo > t1 THEN t2r - hi0 ELSE t2r END AS t2c
    FROM sw_measures),
winners AS (
    SELECT id,
           CASE WHEN c1 > c2 OR (c1 = c2 AND t1 < t2) THEN 'Blue' ELSE 'Red' END AS winner,
           CASE WHEN c1 > c2 OR (c1 = c2 AND t1 < t2c) THEN 'Blue' ELSE 'Red' END
               AS winner_corrected
    FROM sw_adjusted)
"""

STOPWATCH_MAP_EXPR = ("coalesce(map LIKE 'pl_%' OR map LIKE 'cp_steel%' OR map LIKE 'cp_gravelpit%' "
                      "OR map LIKE 'cp_dustbowl%' OR map LIKE 'cp_egypt%' "
                      "OR map LIKE 'cp_degrootkeep%' OR map LIKE 'cp_gorge%' "
                      "OR map LIKE 'cp_junction%' OR map LIKE 'cp_mossrock%' "
                      "OR map LIKE 'cp_manor%' OR map LIKE 'cp_snowplow%' OR map LIKE 'cp_alloy%', "
                      "false)")

SCORES_CTE = f"""
, scores AS (
    SELECT a.id,
           {STOPWATCH_MAP_EXPR} AND coalesce(json_extract_string(a.doc, '$.info.AD_scoring'),
                                             'false') <> 'true' AS by_winner,
           w.winner, w.winner_corrected,
           coalesce(a.red_score, 0) AS rec_red, coalesce(a.blue_score, 0) AS rec_blue
    FROM accepted a JOIN winners w ON w.id = a.id),
scored AS (
    SELECT id,
           CASE WHEN by_winner THEN CAST(winner = 'Red' AS BIGINT) ELSE rec_red END AS red_score,
           CASE WHEN by_winner THEN CAST(winner = 'Blue' AS BIGINT) ELSE rec_blue END AS blue_score,
           CASE WHEN by_winner THEN CAST(winner_corrected = 'Red' AS BIGINT) ELSE rec_red END
               AS red_score_c,
           CASE WHEN by_winner THEN CAST(winner_corrected = 'Blue' AS BIGINT) ELSE rec_blue END
               AS blue_score_c
    FROM scores)
"""

MIDFIGHTS_CTE = """
, firstcaps AS (
    SELECT a.id, json_extract_string(r.value, '$.firstcap') AS cap
    FROM accepted a, json_each(a.doc, '$.rounds') r
    WHERE json_type(a.doc, '$.rounds') = 'ARRAY'),
midfights AS (
    SELECT a.id,
           count(f.cap) FILTER (WHERE f.cap = 'Red') AS midfight_red,
           count(f.cap) FILTER (WHERE f.cap = 'Blue') AS midfight_blue
    FROM accepted a LEFT JOIN firstcaps f ON f.id = a.id GROUP BY a.id)
"""

CLASS_NAMES_CTE = """
, classes(class, prefix) AS (VALUES ('scout', 'scout'), ('soldier', 'soldier'), ('pyro', 'pyro'),
    ('demoman', 'demoman'), ('heavyweapons', 'heavy'), ('engineer', 'engineer'),
    ('medic', 'medic'), ('sniper', 'sniper'), ('spy', 'spy'))
, class_rows AS (
    SELECT a.id, json_extract_string(c.value, '$.type') AS class,
           json_extract_string(c.value, '$.kills') AS k, json_extract_string(c.value, '$.deaths') AS d,
           json_extract_string(c.value, '$.dmg') AS g
    FROM accepted a, json_each(a.doc, '$.players') p, json_each(p.value, '$.class_stats') c
    WHERE json_type(a.doc, '$.players') = 'OBJECT'
      AND json_type(p.value, '$.class_stats') = 'ARRAY' AND json_type(c.value) = 'OBJECT')
, class_sums AS (
    SELECT a.id, cl.class, cl.prefix,
           coalesce(sum(CASE WHEN length(r.k) < 3 THEN TRY_CAST(r.k AS BIGINT) END), 0) AS kills,
           coalesce(sum(CASE WHEN length(r.d) < 3 THEN TRY_CAST(r.d AS BIGINT) END), 0) AS deaths,
           coalesce(sum(CASE WHEN length(r.g) < 5 THEN TRY_CAST(r.g AS BIGINT) END), 0) AS damage
    FROM accepted a CROSS JOIN classes cl
    LEFT JOIN class_rows r ON r.id = a.id AND r.class = cl.class
    GROUP BY a.id, cl.class, cl.prefix)
"""

_CLASS_PIVOT = ",\n".join(
    f"       sum(CASE WHEN cs.prefix = '{CLASS_PREFIX[c]}' THEN cs.{m} END) AS {CLASS_PREFIX[c]}_{col}"
    for m, col in (("kills", "kills"), ("deaths", "deaths"), ("damage", "damage")) for c in CLASSES)

LOG_MAP_STATS_CTE = (STOPWATCH_CTE + SCORES_CTE + MIDFIGHTS_CTE + CLASS_NAMES_CTE + f"""
, lmap AS (
    SELECT a.id, a.clean_map AS map, s.red_score, s.blue_score,
           CAST(s.red_score > s.blue_score AS BIGINT) AS red_wins,
           CAST(s.blue_score > s.red_score AS BIGINT) AS blue_wins,
           s.red_score_c, s.blue_score_c,
           CAST(s.red_score_c > s.blue_score_c AS BIGINT) AS red_wins_c,
           CAST(s.blue_score_c > s.red_score_c AS BIGINT) AS blue_wins_c,
           m.midfight_red, m.midfight_blue,
{_CLASS_PIVOT},
           a.total_length AS length
    FROM accepted a JOIN scored s ON s.id = a.id JOIN midfights m ON m.id = a.id
    JOIN class_sums cs ON cs.id = a.id
    GROUP BY a.id, a.clean_map, s.red_score, s.blue_score, s.red_score_c, s.blue_score_c,
             m.midfight_red, m.midfight_blue, a.total_length)
""")

_CLASS_COLS = ", ".join(CLASS_COLUMNS)

NORMALIZE_PLAYER_IDS_SQL = ACCEPTED_DOCS_SQL + """
SELECT p.id, p.key AS raw_key, p.steam_id FROM players p JOIN accepted a ON a.id = p.id
"""

LOG_PLAYER_LISTS_SQL = ACCEPTED_DOCS_SQL + """
SELECT a.id,
       coalesce(list(p.steam_id ORDER BY strlen(p.key), p.key) FILTER (WHERE p.key IS NOT NULL),
                []) AS players
FROM accepted a LEFT JOIN players p ON p.id = a.id GROUP BY a.id
"""

LOG_MEDIC_LISTS_SQL = ACCEPTED_DOCS_SQL + """
SELECT a.id,
       coalesce(list(p.key ORDER BY strlen(p.key), p.key) FILTER (WHERE p.key IS NOT NULL), [])
           AS medics
FROM accepted a
LEFT JOIN (SELECT * FROM players WHERE coalesce(drops > 0 OR ubers > 0, false)) p ON p.id = a.id
GROUP BY a.id
"""

RAW_PLAYER_KEYS_SQL = ACCEPTED_DOCS_SQL + """
SELECT p.id, p.steam_id, arg_min(p.key, (strlen(p.key), p.key)) AS raw_key
FROM players p JOIN accepted a ON a.id = p.id
WHERE p.steam_id IS NOT NULL GROUP BY p.id, p.steam_id
"""

CLEAN_MAP_NAMES_SQL = ACCEPTED_DOCS_SQL + """
SELECT DISTINCT map, clean_map FROM accepted WHERE map IS NOT NULL
"""

STOPWATCH_MAPS_SQL = ACCEPTED_DOCS_SQL + f"""
SELECT DISTINCT map, {STOPWATCH_MAP_EXPR} AS is_stopwatch FROM accepted
"""

STOPWATCH_WINNERS_SQL = ACCEPTED_DOCS_SQL + STOPWATCH_CTE + "SELECT id, winner FROM winners\n"
STOPWATCH_WINNERS_CORRECTED_SQL = (ACCEPTED_DOCS_SQL + STOPWATCH_CTE
                                   + "SELECT id, winner_corrected AS winner FROM winners\n")

MATCH_SCORES_SQL = ACCEPTED_DOCS_SQL + STOPWATCH_CTE + SCORES_CTE + """
SELECT id, red_score, blue_score, CAST(red_score > blue_score AS BIGINT) AS red_wins,
       CAST(blue_score > red_score AS BIGINT) AS blue_wins
FROM scored
"""

MIDFIGHT_WINS_SQL = ACCEPTED_DOCS_SQL + MIDFIGHTS_CTE + "SELECT * FROM midfights\n"

CLASS_TOTALS_SQL = (ACCEPTED_DOCS_SQL + CLASS_NAMES_CTE
                    + "SELECT id, class, kills, deaths, damage FROM class_sums\n")

LOG_CLASS_STATS_SQL = ACCEPTED_DOCS_SQL + """
SELECT a.id, a.clean_map AS map, CAST(a.red_score > a.blue_score AS BIGINT) AS red_wins,
       CAST(a.red_score < a.blue_score AS BIGINT) AS blue_wins, p.heal AS heals, p.ubers,
       a.total_length AS length
FROM players p JOIN accepted a ON a.id = p.id
WHERE coalesce(p.drops > 0 OR p.ubers > 0, false)
"""

LOG_MAP_STATS_SQL = ACCEPTED_DOCS_SQL + LOG_MAP_STATS_CTE + f"""
SELECT id, map, red_score, blue_score, red_wins, blue_wins, midfight_red, midfight_blue,
       {_CLASS_COLS}, length
FROM lmap
"""
