"""Validate and type each archived match document once.

The archive keeps documents as raw JSON text. ``type_documents`` parses each one a single
time into a VARIANT value (keeping the last of repeated keys, as the archive's JSON store
does) and extracts, in one projection with no shuffle:

* the scalar fields every job reads (success, map, length, scoring mode, team scores);
* the players as an array of small structs in the store's key order (shorter keys first,
  then by UTF-8 bytes), the names, the medic keys and the normalized player list;
* the per-match measures derived from the rounds and class statistics (stopwatch winners,
  midfights, 27 class totals), so later jobs never re-read the rounds;
* ``reason``: NULL for an accepted document, else the first rule it breaks.

Every later job reads this typed table, never the JSON again, except the two lookups that
accept an arbitrary player field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.maps import clean_map_name, is_stopwatch_map
from fragledger.functions.players import normalize_steam_id_sql
from fragledger.functions.text import json_object
from fragledger.functions.scoring import (stopwatch_decision_sql, stopwatch_measures_sql,
                                          team_scores, win_flags)
from fragledger.schema import CLASS_PREFIX, CLASSES
from fragledger.session import configure

# What is read of a document; the rest, such as chat, may be of any size.
DOCUMENT_FIELDS = ("success", "info", "teams", "players", "names", "rounds")

_INTEGRAL_DECIMAL = r"^DECIMAL\(\d+,0\)$"


def _present(x: Column) -> Column:
    """The path exists and holds a non-null JSON value."""
    return x.isNotNull() & ~F.is_variant_null(x)


def _int_value(x: Column) -> Column:
    """Integer value of a variant that holds an integral JSON number, else NULL.

    Strings such as ``"3"`` and fractions such as ``1.5`` give NULL: the archive stores
    counters as numbers and refuses other shapes.
    """
    typ = F.schema_of_variant(x)
    integral = (typ == "BIGINT") | typ.rlike(_INTEGRAL_DECIMAL)
    return F.when(integral, F.try_variant_get(x, "$", "bigint"))


def _bad_int(x: Column) -> Column:
    """True when a value is present but not an integral number."""
    return _present(x) & _int_value(x).isNull()


def _text(x: Column) -> Column:
    """JSON text of a variant: a string's content, other values their JSON text, JSON null
    as NULL."""
    return F.try_variant_get(x, "$", "string")


def _keys(path: str) -> Column:
    """A map with the keys of the object at ``path`` of ``v``, NULL for other values. Its own values
    mean nothing: read as arrays, most become NULL at once, where VARIANT would copy each."""
    return F.try_variant_get(F.col("v"), path, "map<string,array<boolean>>")


def _not_object(path: str) -> Column:
    return _keys(path).isNull() & _present(F.try_variant_get(F.col("v"), path, "variant"))


# Shape of a rounds array, cast in one step; event point and time are read as integers.
ROUNDS_TYPE = ("array<struct<winner:string,firstcap:string,"
               "events:array<struct<type:string,team:string,point:bigint,time:bigint>>>>")

# The document has rounds of its own, of whatever shape. Only odd ones are looked up again.
_HAS_ROUNDS_SQL = "(_own_rounds IS NOT NULL OR try_variant_get(v, '$.rounds', 'variant') IS NOT NULL)"

# Shape the players object is cast to in one step. Counters stay VARIANT so their JSON type
# can be checked; class statistics are read as text, a number's literal or a string's content.
# An entry or field of another shape becomes NULL on its own, leaving the rest intact.
PLAYERS_TYPE = ("map<string,struct<team:string,drops:variant,ubers:variant,heal:variant,"
                "class_stats:array<struct<type:string,kills:string,deaths:string,dmg:string,"
                "total_time:variant>>>>")

# The typing step is written as SQL expressions: each column is one expression handed to
# the JVM whole, rather than thousands of small calls from Python.


def int_sql(x: str) -> str:
    return (f"CASE WHEN schema_of_variant({x}) = 'BIGINT' "
            f"OR schema_of_variant({x}) LIKE 'DECIMAL(%,0)' "
            f"THEN try_variant_get({x}, '$', 'bigint') END")


def _present_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL AND NOT is_variant_null({x}) THEN 1 ELSE 0 END"


def _capped_sql(text: str, max_len: int) -> str:
    # A class statistic counts only when its JSON text is shorter than max_len characters:
    # a guard against implausible values (kills of 100 or more, damage of 10000 or more).
    return f"CASE WHEN length({text}) < {max_len} THEN try_cast({text} AS BIGINT) END"


_PLAYER_ENTRY_SQL = (
    "named_struct("
    "'klen', octet_length(e.key), 'key', e.key, "
    f"'steam_id', {normalize_steam_id_sql('e.key')}, "
    f"'drops', {int_sql('e.value.drops')}, "
    f"'ubers', {int_sql('e.value.ubers')}, "
    f"'heal', {int_sql('e.value.heal')}, "
    f"'n_present', {_present_sql('e.value.drops')} + {_present_sql('e.value.ubers')} "
    f"+ {_present_sql('e.value.heal')}, "
    "'team', e.value.team, "
    "'class_stats', transform(e.value.class_stats, c -> named_struct("
    f"'type', c.type, 'kills', {_capped_sql('c.kills', 3)}, "
    f"'deaths', {_capped_sql('c.deaths', 3)}, 'dmg', {_capped_sql('c.dmg', 5)}, "
    f"'total_time', {int_sql('c.total_time')})))")

PLAYERS_SQL = (f"sort_array(coalesce(transform(map_entries("
               f"try_variant_get(v, '$.players', '{PLAYERS_TYPE}')), e -> {_PLAYER_ENTRY_SQL}), "
               f"array()))")

NAMES_SQL = ("sort_array(coalesce(transform(map_entries("
             "try_variant_get(v, '$.names', 'map<string,string>')), e -> named_struct("
             "'klen', octet_length(e.key), 'key', e.key, "
             f"'steam_id', {normalize_steam_id_sql('e.key')}, 'name', e.value)), array()))")

# drops > 0 OR (ubers > 0 AND drops < 15); a missing drops makes both false.
MEDIC_ROW_SQL = "p.drops > 0 OR (p.ubers > 0 AND p.drops < 15)"

_BAD_COUNTER_SQL = ("exists(_players, p -> p.n_present > "
                    "(CASE WHEN p.drops IS NOT NULL THEN 1 ELSE 0 END) "
                    "+ (CASE WHEN p.ubers IS NOT NULL THEN 1 ELSE 0 END) "
                    "+ (CASE WHEN p.heal IS NOT NULL THEN 1 ELSE 0 END))")


def _class_total_sql(cls: str, field: str) -> str:
    return (f"coalesce(aggregate(_class_{CLASS_PREFIX[cls]}, 0L, "
            f"(acc, c) -> acc + coalesce(c.{field}, 0L)), 0L)")


def type_documents(archived: DataFrame) -> DataFrame:
    """Parse ``(id, json, time)`` rows into the typed document table.

    Columns: id, time, json, reason, success, map, clean_map, total_length, date, ad_scoring,
    raw_red_score, raw_blue_score, n_players, n_names, has_rounds, players, names,
    medic_keys, player_ids, player_teams, class_stats, is_stopwatch, winner, winner_corrected, red_score, blue_score,
    red_wins, blue_wins, red_score_corrected, blue_score_corrected, red_wins_corrected,
    blue_wins_corrected, midfight_red, midfight_blue and the 27 ``<class>_<measure>``
    totals.
    """
    configure(archived.sparkSession)
    doc = json_object(F.col("json"), DOCUMENT_FIELDS)
    stage1 = archived.select("id", "time", "json", doc.alias("v"))
    own_rounds = f"try_variant_get(v, '$.rounds', '{ROUNDS_TYPE}')"
    stage1 = stage1.select("*", F.expr(own_rounds).alias("_own_rounds"))
    stage1 = stage1.select("*", F.expr(
        f"CASE WHEN {_HAS_ROUNDS_SQL} THEN _own_rounds "
        f"ELSE try_variant_get(v, '$.info.rounds', '{ROUNDS_TYPE}') END").alias("_rounds"))

    v = F.col("v")
    length_v = F.try_variant_get(v, "$.info.total_length", "variant")
    date_v = F.try_variant_get(v, "$.info.date", "variant")
    red_v = F.try_variant_get(v, "$.teams.Red.score", "variant")
    blue_v = F.try_variant_get(v, "$.teams.Blue.score", "variant")
    firstcaps = "transform(coalesce(_own_rounds, array()), r -> r.firstcap)"

    stage2 = stage1.select(
        "id", "time", "json",
        v.isNull().alias("_not_json"),
        (_not_object("$.players") | _not_object("$.teams") | _not_object("$.info")
         | _bad_int(length_v) | _bad_int(red_v) | _bad_int(blue_v)).alias("_bad_top"),
        _text(F.try_variant_get(v, "$.success", "variant")).alias("success"),
        _text(F.try_variant_get(v, "$.info.map", "variant")).alias("map"),
        _int_value(length_v).alias("total_length"),
        _int_value(date_v).alias("date"),
        _text(F.try_variant_get(v, "$.info.AD_scoring", "variant")).alias("ad_scoring"),
        _int_value(red_v).alias("raw_red_score"),
        _int_value(blue_v).alias("raw_blue_score"),
        F.coalesce(F.size(_keys("$.players")), F.lit(0)).alias("n_players"),
        F.coalesce(F.size(_keys("$.names")), F.lit(0)).alias("n_names"),
        F.when(v.isNotNull(), F.expr(_HAS_ROUNDS_SQL)).alias("has_rounds"),
        F.expr(PLAYERS_SQL).alias("_players"),
        F.expr(NAMES_SQL).alias("names"),
        F.expr(stopwatch_measures_sql("get(_rounds, 0).events", "get(_rounds, 1).events"))
        .alias("_sw"),
        F.expr("get(_rounds, 1).winner").alias("_r1_winner"),
        F.expr(f"CAST(size(filter({firstcaps}, x -> x = 'Red')) AS BIGINT)").alias("midfight_red"),
        F.expr(f"CAST(size(filter({firstcaps}, x -> x = 'Blue')) AS BIGINT)").alias("midfight_blue"),
    )

    # Shared pieces, computed once: the medic rows and every player's class statistics.
    stage3 = stage2.select(
        "*",
        F.expr(f"filter(_players, p -> {MEDIC_ROW_SQL})").alias("_medics"),
        F.expr("flatten(transform(_players, p -> transform(coalesce(p.class_stats, array()), "
               "c -> named_struct('steam_id', p.steam_id, 'type', c.type, 'kills', c.kills, "
               "'deaths', c.deaths, 'dmg', c.dmg, 'total_time', c.total_time))))")
        .alias("_stats"))
    stage4 = stage3.select(
        "*", *[F.expr(f"filter(_stats, c -> c.type = '{cls}')").alias(f"_class_{CLASS_PREFIX[cls]}")
               for cls in CLASSES])

    reason = (
        F.when(F.col("_not_json"), "not_json")
        .when(F.col("_bad_top") | F.expr(_BAD_COUNTER_SQL), "bad_shape")
        .when(F.expr("exists(_medics, p -> startswith(p.key, 'STEAM') AND p.steam_id IS NULL)"),
              "bad_steam_id")
        .when(F.expr("exists(_medics, p -> p.heal IS NULL OR p.ubers IS NULL) "
                     "OR (size(_medics) > 0 AND total_length IS NULL)"), "missing_counter")
        .when(F.expr("size(array_distinct(transform(_medics, p -> p.steam_id))) < size(_medics)"),
              "duplicate_medic")
        .when((F.coalesce(clean_map_name("map"), F.lit("")) != "")
              & F.col("total_length").isNull(), "missing_length")
    )
    class_cols = [F.expr(_class_total_sql(c, field)).alias(f"{CLASS_PREFIX[c]}_{m}")
                  for m, field in (("kills", "kills"), ("deaths", "deaths"), ("damage", "dmg"))
                  for c in CLASSES]

    stage5 = stage4.select(
        "id", "time", "json", reason.alias("reason"),
        "success", "map", clean_map_name("map").alias("clean_map"), "total_length",
        "date", "ad_scoring", "raw_red_score", "raw_blue_score", "n_players", "n_names", "has_rounds",
        F.expr("transform(_players, p -> named_struct('klen', p.klen, 'key', p.key, "
               "'steam_id', p.steam_id, 'drops', p.drops, 'ubers', p.ubers, 'heal', p.heal))")
        .alias("players"),
        "names",
        F.expr("transform(filter(_players, p -> p.drops > 0 OR p.ubers > 0), p -> p.key)")
        .alias("medic_keys"),
        F.expr("transform(_players, p -> p.steam_id)").alias("player_ids"),
        F.expr("transform(_players, p -> p.team)").alias("player_teams"),
        F.filter("_stats", lambda c: c["type"].isin(CLASSES)).alias("class_stats"),
        is_stopwatch_map("map").alias("is_stopwatch"),
        F.expr(stopwatch_decision_sql("_sw", "_r1_winner")).alias("winner"),
        F.expr(stopwatch_decision_sql("_sw", "_r1_winner", corrected=True))
        .alias("winner_corrected"),
        "midfight_red", "midfight_blue",
        *class_cols,
    )

    red, blue = team_scores(F.col("is_stopwatch"), F.col("ad_scoring"), F.col("winner"),
                            F.col("raw_red_score"), F.col("raw_blue_score"))
    red_c, blue_c = team_scores(F.col("is_stopwatch"), F.col("ad_scoring"),
                                F.col("winner_corrected"), F.col("raw_red_score"),
                                F.col("raw_blue_score"))
    out = stage5.withColumns({"red_score": red, "blue_score": blue,
                              "red_score_corrected": red_c, "blue_score_corrected": blue_c})
    rw, bw = win_flags(F.col("red_score"), F.col("blue_score"))
    rwc, bwc = win_flags(F.col("red_score_corrected"), F.col("blue_score_corrected"))
    return out.withColumns({"red_wins": rw, "blue_wins": bw,
                            "red_wins_corrected": rwc, "blue_wins_corrected": bwc})


def accepted(typed: DataFrame) -> DataFrame:
    """Documents the archive accepts (``{"success":false}`` included)."""
    return typed.where(F.col("reason").isNull())


def rejected(typed: DataFrame) -> DataFrame:
    """(id, time, reason) of each refused document."""
    return typed.where(F.col("reason").isNotNull()).select("id", "time", "reason")


def parsed_summary(typed: DataFrame) -> DataFrame:
    """The typed scalar view of accepted documents: id, success, map, total_length,
    ad_scoring, red_score, blue_score (as recorded), players and names (key counts) and
    has_rounds."""
    return accepted(typed).select(
        "id", "success", "map", "total_length", "ad_scoring",
        F.col("raw_red_score").alias("red_score"), F.col("raw_blue_score").alias("blue_score"),
        F.col("n_players").alias("players"), F.col("n_names").alias("names"), "has_rounds")


# Reference SQL (DuckDB) for the archive's validation, over a view named match_logs. It
# states the rules with DuckDB's own JSON functions, independently of the code above, and
# is the prefix of the reference SQL of every query over accepted documents.
ACCEPTED_DOCS_SQL = r"""
WITH ordered AS (
    SELECT id, json, time,
           row_number() OVER (PARTITION BY id ORDER BY time, json) AS rn
    FROM match_logs),
valid AS (
    SELECT id, json, time,
           CASE WHEN json_valid(json) THEN json_type(json) = 'OBJECT' ELSE false END AS is_obj
    FROM ordered WHERE rn = 1),
archived AS (
    -- doc is NULL unless the body is a JSON object, so JSON functions applied to it are safe
    -- in whatever order the planner evaluates them.
    SELECT id, json, time, is_obj, CASE WHEN is_obj THEN json END AS doc FROM valid),
doc_fields AS (
    SELECT id, time, json, doc, is_obj,
           CASE WHEN is_obj THEN json_type(json, '$.players') END AS t_players,
           CASE WHEN is_obj THEN json_type(json, '$.teams') END AS t_teams,
           CASE WHEN is_obj THEN json_type(json, '$.info') END AS t_info,
           CASE WHEN is_obj THEN json_type(json, '$.info.total_length') END AS t_len,
           CASE WHEN is_obj THEN json_extract_string(json, '$.info.total_length') END AS s_len,
           CASE WHEN is_obj THEN json_type(json, '$.teams.Red.score') END AS t_red,
           CASE WHEN is_obj THEN json_extract_string(json, '$.teams.Red.score') END AS s_red,
           CASE WHEN is_obj THEN json_type(json, '$.teams.Blue.score') END AS t_blue,
           CASE WHEN is_obj THEN json_extract_string(json, '$.teams.Blue.score') END AS s_blue,
           CASE WHEN is_obj THEN json_extract_string(json, '$.info.map') END AS map
    FROM archived),
doc_typed AS (
    SELECT *,
           CASE WHEN t_len IN ('UBIGINT', 'BIGINT') THEN CAST(s_len AS BIGINT) END AS total_length,
           CASE WHEN t_red IN ('UBIGINT', 'BIGINT') THEN CAST(s_red AS BIGINT) END AS red_score,
           CASE WHEN t_blue IN ('UBIGINT', 'BIGINT') THEN CAST(s_blue AS BIGINT) END AS blue_score,
           (coalesce(t_players NOT IN ('OBJECT', 'NULL'), false)
            OR coalesce(t_teams NOT IN ('OBJECT', 'NULL'), false)
            OR coalesce(t_info NOT IN ('OBJECT', 'NULL'), false)
            OR coalesce(t_len NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)
            OR coalesce(t_red NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)
            OR coalesce(t_blue NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)) AS bad_top,
           regexp_replace(map, '(_(a|b|beta|u|r|v|rc|final|comptf|ugc)?[0-9]*[a-z]?\z)|([0-9]+[a-z]?\z)', '') AS clean_map
    FROM doc_fields),
entries AS (
    SELECT d.id, p.key,
           json_type(p.value, '$.drops') AS t_drops, json_extract_string(p.value, '$.drops') AS s_drops,
           json_type(p.value, '$.ubers') AS t_ubers, json_extract_string(p.value, '$.ubers') AS s_ubers,
           json_type(p.value, '$.heal') AS t_heal, json_extract_string(p.value, '$.heal') AS s_heal
    FROM doc_typed d, json_each(d.doc, '$.players') p
    WHERE d.t_players = 'OBJECT'),
players AS (
    SELECT id, key,
           CASE WHEN starts_with(key, 'STEAM') THEN
                CASE WHEN TRY_CAST(substr(key, 9, 1) AS BIGINT) IS NOT NULL
                      AND TRY_CAST(substr(key, 11) AS BIGINT) IS NOT NULL
                     THEN '[U:1:' || CAST(TRY_CAST(substr(key, 9, 1) AS BIGINT)
                                          + 2 * TRY_CAST(substr(key, 11) AS BIGINT) AS VARCHAR) || ']'
                END
                ELSE key END AS steam_id,
           CASE WHEN t_drops IN ('UBIGINT', 'BIGINT') THEN CAST(s_drops AS BIGINT) END AS drops,
           CASE WHEN t_ubers IN ('UBIGINT', 'BIGINT') THEN CAST(s_ubers AS BIGINT) END AS ubers,
           CASE WHEN t_heal IN ('UBIGINT', 'BIGINT') THEN CAST(s_heal AS BIGINT) END AS heal,
           (coalesce(t_drops NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)
            OR coalesce(t_ubers NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)
            OR coalesce(t_heal NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)) AS bad
    FROM entries),
medic_rows AS (
    SELECT * FROM players WHERE coalesce(drops > 0 OR (ubers > 0 AND drops < 15), false)),
per_doc AS (
    SELECT d.id,
           coalesce(bool_or(p.bad), false) AS any_bad
    FROM doc_typed d LEFT JOIN players p ON p.id = d.id GROUP BY d.id),
per_doc_medic AS (
    SELECT id, count(*) AS n_medics, count(DISTINCT steam_id) AS n_ids,
           bool_or(starts_with(key, 'STEAM') AND steam_id IS NULL) AS bad_id,
           bool_or(heal IS NULL OR ubers IS NULL) AS missing
    FROM medic_rows GROUP BY id),
checked AS (
    SELECT d.*,
           CASE WHEN NOT d.is_obj THEN 'not_json'
                WHEN d.bad_top OR pd.any_bad THEN 'bad_shape'
                WHEN coalesce(m.bad_id, false) THEN 'bad_steam_id'
                WHEN coalesce(m.missing, false)
                     OR (coalesce(m.n_medics, 0) > 0 AND d.total_length IS NULL) THEN 'missing_counter'
                WHEN coalesce(m.n_medics, 0) > coalesce(m.n_ids, 0) THEN 'duplicate_medic'
                WHEN coalesce(d.clean_map, '') <> '' AND d.total_length IS NULL THEN 'missing_length'
           END AS reason
    FROM doc_typed d JOIN per_doc pd ON pd.id = d.id LEFT JOIN per_doc_medic m ON m.id = d.id),
accepted AS (SELECT * FROM checked WHERE reason IS NULL)
"""

REJECT_MATCH_LOGS_SQL = ACCEPTED_DOCS_SQL + """
SELECT id, time, reason FROM checked WHERE reason IS NOT NULL
"""

PARSE_MATCH_LOGS_SQL = ACCEPTED_DOCS_SQL + """
SELECT id, json_extract_string(doc, '$.success') AS success, map, total_length,
       json_extract_string(doc, '$.info.AD_scoring') AS ad_scoring, red_score, blue_score,
       CAST(CASE WHEN json_type(doc, '$.players') = 'OBJECT'
                 THEN len(json_keys(doc, '$.players')) ELSE 0 END AS INTEGER) AS players,
       CAST(CASE WHEN json_type(doc, '$.names') = 'OBJECT'
                 THEN len(json_keys(doc, '$.names')) ELSE 0 END AS INTEGER) AS names,
       json_type(doc, '$.rounds') IS NOT NULL AS has_rounds
FROM accepted
"""
