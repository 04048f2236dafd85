"""The archive's documents as linked tables: matches, players, rounds, round events and chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.functions.players import normalize_steam_id_sql
from fragledger.functions.text import json_fields, json_object
from fragledger.operators.parse import ACCEPTED_DOCS_SQL, DOCUMENT_FIELDS, accepted, int_sql
from fragledger.operators.views import SCORES_CTE, STOPWATCH_CTE

MATCH_COLUMNS = ("id", "time", "success", "map", "clean_map", "total_length", "date", "red_score", "blue_score",
                 "red_wins", "blue_wins")


def _field(of: str, name: str, kind: str = "variant") -> str:
    return f"try_variant_get({of}, '$.{name}', '{kind}')"


def _number(of: str, name: str) -> str:
    return int_sql(_field(of, name))


_PLAYERS = f"""transform(map_entries({_field('v', 'players', 'map<string,variant>')}), e -> named_struct(
    'raw_key', e.key, 'steam_id', {normalize_steam_id_sql('e.key')},
    'team', CASE WHEN schema_of_variant({_field('e.value', 'team')}) = 'STRING' THEN {_field('e.value', 'team', 'string')} END,
    'kills', {_number('e.value', 'kills')}, 'deaths', {_number('e.value', 'deaths')}, 'damage', {_number('e.value', 'dmg')}))"""

_EVENTS = f"""transform({_field('r', 'events', 'array<variant>')}, e -> named_struct(
    'type', {_field('e', 'type', 'string')}, 'time', {_number('e', 'time')}, 'team', {_field('e', 'team', 'string')},
    'point', {_number('e', 'point')}))"""

_ROUNDS = f"""transform(CASE WHEN {_field('v', 'rounds')} IS NOT NULL THEN {_field('v', 'rounds', 'array<variant>')}
                             ELSE {_field('v', 'info.rounds', 'array<variant>')} END, r -> named_struct(
    'start_time', {_number('r', 'start_time')}, 'length', {_number('r', 'length')}, 'winner', {_field('r', 'winner', 'string')},
    'firstcap', {_field('r', 'firstcap', 'string')}, 'events', {_EVENTS}))"""

_RESULT = """CASE WHEN team IS NULL OR team NOT IN ('Red', 'Blue') THEN NULL
    WHEN red_wins = 0 AND blue_wins = 0 THEN 'drawn'
    WHEN (team = 'Red' AND red_wins = 1) OR (team = 'Blue' AND blue_wins = 1) THEN 'won'
    WHEN red_wins = 1 OR blue_wins = 1 THEN 'lost' END"""


def unfolded(typed: DataFrame, archived: DataFrame) -> DataFrame:
    """Each accepted log's fields, with its players, rounds and chat as arrays of typed rows. Fields
    of another type than expected are NULL."""
    logs = accepted(typed).select(*MATCH_COLUMNS).join(archived.select("id", "json"), "id")
    return (logs.select(*MATCH_COLUMNS, json_object(F.col("json"), DOCUMENT_FIELDS).alias("v"),
                        json_fields(F.col("json"), "chat array<string>")["chat"].alias("chat"))
            .select(*MATCH_COLUMNS, F.expr(_PLAYERS).alias("players"), F.expr(_ROUNDS).alias("rounds"), "chat"))


def match_tables(logs: DataFrame) -> dict[str, DataFrame]:
    """The five tables of :func:`unfolded` documents. Rows have the match's id; rounds, events and
    chat also their place, counted from 0."""
    rounds = logs.select("id", F.posexplode("rounds").alias("round", "r"))
    chat = logs.select("id", F.posexplode("chat").alias("place", "line")).withColumn(
        "line", json_fields(F.col("line"), "steamid string, name string, msg string"))
    return {
        "matches": logs.select(*MATCH_COLUMNS),
        "players": logs.select("id", "red_wins", "blue_wins", F.inline("players")).select(
            "id", "raw_key", "steam_id", "team", F.expr(_RESULT).alias("result"), "kills", "deaths", "damage"),
        "rounds": rounds.select("id", "round", "r.start_time", "r.length", "r.winner", "r.firstcap"),
        "round_events": rounds.select("id", "round", F.posexplode("r.events").alias("event", "e")).select(
            "id", "round", "event", "e.*"),
        "chat": chat.select("id", "place", "line.steamid", "line.name", "line.msg"),
    }


# Reference SQL (DuckDB) of the player table.
MATCH_PLAYERS_SQL = ACCEPTED_DOCS_SQL + STOPWATCH_CTE + SCORES_CTE + """
, fields AS (
    SELECT a.id, e.key, CASE WHEN json_type(e.value, '$.team') = 'VARCHAR' THEN json_extract_string(e.value, '$.team') END AS team,
           CASE WHEN json_type(e.value, '$.kills') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e.value->>'$.kills' AS BIGINT) END AS kills,
           CASE WHEN json_type(e.value, '$.deaths') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e.value->>'$.deaths' AS BIGINT) END AS deaths,
           CASE WHEN json_type(e.value, '$.dmg') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e.value->>'$.dmg' AS BIGINT) END AS damage
    FROM accepted a, json_each(a.doc, '$.players') e WHERE a.t_players = 'OBJECT')
SELECT f.id, f.key AS raw_key, p.steam_id, f.team,
       CASE WHEN f.team IS NULL OR f.team NOT IN ('Red', 'Blue') THEN NULL WHEN s.red_score = s.blue_score THEN 'drawn'
            WHEN (f.team = 'Red') = (s.red_score > s.blue_score) THEN 'won' ELSE 'lost' END AS result,
       f.kills, f.deaths, f.damage
FROM fields f JOIN players p ON p.id = f.id AND p.key = f.key JOIN scored s ON s.id = f.id
"""
