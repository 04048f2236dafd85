"""Membership lookups, filters, leaderboard reads, profiles and profile URL resolution."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.functions.players import normalize_steam_id
from fragledger.functions.text import json_object
from fragledger.operators.parse import ACCEPTED_DOCS_SQL, accepted
from fragledger.operators.stats import (MAP_STATS_SQL, MEDIC_STATS_CTE, PLAYER_NAMES_CTE,
                                        USER_NAMES_CTE)
from fragledger.operators.views import (LOG_MEDIC_STATS_CTE, LOG_PLAYER_NAMES_CTE,
                                        log_medic_lists_corrected)
from fragledger.schema import MEDIC_METRICS, MEDIC_STATS_COLUMNS

_FIELD = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _field_path(name: str) -> str:
    if not _FIELD.match(name):
        raise ValueError(f"not a player field name: {name!r}")
    return f"$.{name}"


def _all_in(arr: str, values: Iterable[str]) -> Column:
    values = list(values)
    if not values:
        raise ValueError("the id list must not be empty")
    return F.forall(F.array(*[F.lit(v) for v in values]), lambda x: F.array_contains(arr, x))


def logs_with_players(typed: DataFrame, ids: Iterable[str]) -> DataFrame:
    """Ids of accepted logs whose normalized player list contains every id given."""
    return accepted(typed).where(_all_in("player_ids", ids)).select("id")


def logs_with_medics(typed: DataFrame, ids: Iterable[str]) -> DataFrame:
    """Ids of accepted logs in which every raw key given carried a charge."""
    return accepted(typed).where(_all_in("medic_keys", ids)).select("id")


# Counters that the typed copy of the archive holds; for others the documents are read.
TYPED_COUNTERS = ("drops", "ubers", "heal")


def _player_entry(json_col: Column, raw_key: Column) -> Column:
    players = F.try_variant_get(json_object(json_col, ("players",)), "$.players", "map<string,variant>")
    return F.element_at(players, raw_key)


def _numeric_type(x: Column) -> Column:
    typ = F.schema_of_variant(x)
    return (typ == "BIGINT") | typ.startswith("DECIMAL") | (typ == "DOUBLE") | (typ == "FLOAT")


def _with_documents(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Attach the archived JSON to the few rows a lookup selected. The semi-join on the
    selected ids is pushed below the archive's one-per-id reduction, so only those
    documents are read back and parsed."""
    docs = documents.select("id", "json").join(rows.select("id"), "id", "left_semi")
    return rows.join(docs, "id")


def player_stat_history(typed: DataFrame, documents: DataFrame, player: str,
                        stat: str = "drops") -> DataFrame:
    """(id, raw_key, value): the player's ``stat`` in each accepted log they played.

    The typed normalized-id lists pick the logs. Charge counters come from the typed copy;
    for any other field of a players entry, the chosen logs' archived documents (``documents``:
    id, json) are parsed again.
    """
    path = _field_path(stat)
    if stat in TYPED_COUNTERS:
        own = F.get(F.filter("players", lambda p: p["steam_id"] == player), 0)
        return (accepted(typed).where(F.array_contains("player_ids", player))
                .select("id", own["key"].alias("raw_key"), own[stat].alias("value")))
    rows = (accepted(typed)
            .where(F.array_contains("player_ids", player))
            .select("id", F.get(F.filter("players", lambda p: p["steam_id"] == player), 0)["key"]
                    .alias("raw_key")))
    rows = _with_documents(rows, documents)
    x = F.try_variant_get(_player_entry(F.col("json"), F.col("raw_key")), path, "variant")
    typ = F.schema_of_variant(x)
    integral = (typ == "BIGINT") | typ.rlike(r"^DECIMAL\(\d+,0\)$")
    return rows.select("id", "raw_key",
                       F.when(integral, F.try_variant_get(x, "$", "bigint")).alias("value"))


def logs_with_player_entry(typed: DataFrame, key: str, stats: Mapping[str, int] | None = None,
                           documents: DataFrame | None = None) -> DataFrame:
    """Ids of accepted logs with ``key`` in players whose entry holds each given number.
    Tests of other fields than the charge counters read the archived documents (``documents``:
    id, json) of matching logs."""
    stats = dict(stats or {})
    if stats and documents is None:
        raise ValueError("field tests need the archived documents")
    typed_stats = {field: stats.pop(field) for field in TYPED_COUNTERS if field in stats}

    def entry_fits(p: Column) -> Column:
        return reduce(lambda fits, item: fits & (p[item[0]] == F.lit(item[1])), typed_stats.items(), p["key"] == key)

    rows = accepted(typed).where(F.exists("players", entry_fits)).select("id")
    if stats:
        rows = _with_documents(rows, documents)
        entry = _player_entry(F.col("json"), F.lit(key))
        for field, value in stats.items():
            x = F.try_variant_get(entry, _field_path(field), "variant")
            rows = rows.where(_numeric_type(x)
                              & (F.try_variant_get(x, "$", "decimal(38,9)") == F.lit(value)))
    return rows.select("id")


def filter_logs(typed: DataFrame, ids: Iterable[int] | None = None, success: str | None = None,
                map_name: str | None = None) -> DataFrame:
    """(id, success, map) of accepted logs meeting every filter given; the map filter and
    the output compare the clean map name."""
    rows = accepted(typed)
    if ids is not None:
        rows = rows.where(F.col("id").isin(list(ids)))
    if success is not None:
        rows = rows.where(F.col("success") == success)
    if map_name is not None:
        rows = rows.where(F.col("clean_map") == map_name)
    return rows.select("id", "success", F.col("clean_map").alias("map"))


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first k rows in ``order`` with their 1-based ``position``.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of at most
    k rows per partition, so no task ever holds more than k rows of the table.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    top = df.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), *columns)


def top_medics(medic: DataFrame, metric: str = "drops", k: int = 10) -> DataFrame:
    """The k players with the highest ``metric``, ties by steam_id."""
    if metric not in MEDIC_METRICS:
        raise ValueError(f"metric must be one of {MEDIC_METRICS}")
    return top_k(medic, [F.col(metric).desc(), F.col("steam_id").asc()], k, MEDIC_STATS_COLUMNS)


def top_maps(maps: DataFrame, k: int = 10) -> DataFrame:
    """The k most played clean maps."""
    return top_k(maps, [F.col("count").desc(), F.col("map").asc()], k,
                 ["map", "count", "play_time", "red_wins", "blue_wins"])


def top_names(names: DataFrame, k: int = 10) -> DataFrame:
    """The k most used (player, name) pairs."""
    return top_k(names, [F.col("count").desc(), F.col("steam_id").asc(), F.col("name").asc()], k,
                 ["steam_id", "name", "count", "use_time"])


def lookup_player_stats(medic: DataFrame, display: DataFrame, ids: Iterable[str] | DataFrame
                        ) -> DataFrame:
    """medic_stats rows of the given players with their display name.

    ``ids`` is a list (pushed to the scan as an IN filter) or a one-column DataFrame of
    ids (semi-joined, so repeats never repeat rows).
    """
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("steam_id"))
        rows = medic.join(keys, "steam_id", "left_semi")
    else:
        rows = medic.where(F.col("steam_id").isin(list(dict.fromkeys(ids))))
    return rows.join(display, "steam_id", "left").select(*MEDIC_STATS_COLUMNS, "name")


def lookup_rows(table: DataFrame, keys: Iterable, *columns: str) -> DataFrame:
    """Rows of ``table`` whose ``columns`` equal one of ``keys`` exactly: single values, or
    tuples for several columns. Repeated keys don't repeat rows; keys with a NULL match none."""
    rows = {key if isinstance(key, tuple) else (key,) for key in keys}
    wanted = table.sparkSession.createDataFrame(
        sorted(row for row in rows if None not in row), table.select(*columns).schema)
    return table.join(wanted, list(columns), "left_semi").select(*table.columns)


def current_vanity_urls(vanity: DataFrame) -> DataFrame:
    """(steam_id, url, time): each player's latest claimed URL, ties to the greatest url.
    Ids are normalized first, so both key formats of a player count as one."""
    latest = F.max(F.struct("time", "url")).alias("cur")
    return (vanity.select(normalize_steam_id("steam_id").alias("steam_id"), "url", "time")
            .where(F.col("steam_id").isNotNull())
            .groupBy("steam_id").agg(latest)
            .select("steam_id", F.col("cur.url").alias("url"), F.col("cur.time").alias("time")))


def resolve_vanity_urls(requests: DataFrame, vanity: DataFrame) -> DataFrame:
    """(request_id, url, steam_id): the player whose current URL equals the request URL
    exactly. When several players hold it, the latest claim wins, then the smallest id."""
    current = current_vanity_urls(vanity)
    owner = F.min(F.struct((-F.unix_micros(F.col("time").cast("timestamp"))).alias("t"),
                           F.col("steam_id"))).alias("o")
    owners = current.groupBy("url").agg(owner).select("url", F.col("o.steam_id").alias("steam_id"))
    return (requests.select("request_id", "url")
            .join(owners, "url", "left")
            .select("request_id", "url", "steam_id"))


def profile_medic_matches(resolved: DataFrame, typed: DataFrame) -> DataFrame:
    """(request_id, id, steam_id, map): for each resolved profile request, the accepted logs in
    which its player carried a charge, under whichever key."""
    asked = resolved.where("steam_id IS NOT NULL").select("request_id", "steam_id")
    carriers = log_medic_lists_corrected(typed).select(
        "id", F.explode(F.array_distinct("medics")).alias("steam_id"))
    maps = accepted(typed).select("id", F.col("clean_map").alias("map"))
    return (carriers.join(asked, "steam_id").join(maps, "id")
            .select("request_id", "id", "steam_id", "map"))


def player_profile(names: DataFrame, display: DataFrame, medic: DataFrame,
                   vanity: DataFrame) -> DataFrame:
    """One row per player in player_names or medic_stats: display name, names used,
    charge totals and current vanity URL."""
    used = names.groupBy("steam_id").agg(F.count(F.lit(1)).alias("names_used"))
    players = used.join(medic.select("steam_id", "games", "drops", "ubers", "medic_time"),
                        "steam_id", "full")
    current = current_vanity_urls(vanity).select("steam_id", F.col("url").alias("vanity_url"))
    return (players.join(display, "steam_id", "left")
            .join(current, "steam_id", "left")
            .select("steam_id", "name",
                    F.coalesce("names_used", F.lit(0).cast("bigint")).alias("names_used"),
                    "games", "drops", "ubers", "medic_time", "vanity_url"))


# Reference SQL (DuckDB) over views named profile_requests and vanity_urls.
RESOLVE_VANITY_URLS_SQL = """
WITH claims AS (
    SELECT CASE WHEN starts_with(steam_id, 'STEAM') THEN
                CASE WHEN TRY_CAST(substr(steam_id, 9, 1) AS BIGINT) IS NOT NULL
                      AND TRY_CAST(substr(steam_id, 11) AS BIGINT) IS NOT NULL
                     THEN '[U:1:' || CAST(TRY_CAST(substr(steam_id, 9, 1) AS BIGINT)
                                          + 2 * TRY_CAST(substr(steam_id, 11) AS BIGINT) AS VARCHAR) || ']'
                END
                ELSE steam_id END AS steam_id, url, time
    FROM vanity_urls),
current_urls AS (
    SELECT steam_id, url, time FROM (
        SELECT steam_id, url, time,
               row_number() OVER (PARTITION BY steam_id ORDER BY time DESC, url DESC) AS rn
        FROM claims WHERE steam_id IS NOT NULL) WHERE rn = 1),
owners AS (
    SELECT url, steam_id FROM (
        SELECT url, steam_id,
               row_number() OVER (PARTITION BY url ORDER BY time DESC, steam_id ASC) AS rn
        FROM current_urls) WHERE rn = 1)
SELECT r.request_id, r.url, o.steam_id
FROM profile_requests r LEFT JOIN owners o ON o.url = r.url
"""

# Reference SQL (DuckDB) over a view named match_logs (and vanity_urls where read), built on
# the statistics blocks of operators.stats.
_MEDICS = ACCEPTED_DOCS_SQL + LOG_MEDIC_STATS_CTE + MEDIC_STATS_CTE
_NAMES = LOG_PLAYER_NAMES_CTE + PLAYER_NAMES_CTE

TOP_MEDICS_SQL = _MEDICS + """
SELECT CAST(row_number() OVER (ORDER BY drops DESC, steam_id) AS INTEGER) AS position, *
FROM ms ORDER BY drops DESC, steam_id LIMIT 10
"""

TOP_NAMES_SQL = ACCEPTED_DOCS_SQL + _NAMES + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, steam_id, name) AS INTEGER) AS position,
       steam_id, name, count, use_time
FROM pn ORDER BY count DESC, steam_id, name LIMIT 10
"""

TOP_MAPS_SQL = MAP_STATS_SQL.replace("SELECT map, count(*) AS count", ", mstats AS (SELECT map, count(*) AS count", 1).rstrip() + """)
SELECT CAST(row_number() OVER (ORDER BY count DESC, map) AS INTEGER) AS position, map, count,
       play_time, red_wins, blue_wins
FROM mstats ORDER BY count DESC, map LIMIT 10
"""

LOOKUP_PLAYER_STATS_SQL = _MEDICS + _NAMES + USER_NAMES_CTE + """
, claimed AS (
    SELECT DISTINCT CASE WHEN starts_with(steam_id, 'STEAM') THEN
                CASE WHEN TRY_CAST(substr(steam_id, 9, 1) AS BIGINT) IS NOT NULL
                      AND TRY_CAST(substr(steam_id, 11) AS BIGINT) IS NOT NULL
                     THEN '[U:1:' || CAST(TRY_CAST(substr(steam_id, 9, 1) AS BIGINT)
                                          + 2 * TRY_CAST(substr(steam_id, 11) AS BIGINT) AS VARCHAR) || ']'
                END
                ELSE steam_id END AS steam_id
    FROM vanity_urls)
SELECT ms.*, un.name FROM ms LEFT JOIN un USING (steam_id)
WHERE ms.steam_id IN (SELECT steam_id FROM claimed)
"""

PLAYER_PROFILE_SQL = _MEDICS + _NAMES + USER_NAMES_CTE + RESOLVE_VANITY_URLS_SQL.split(
    "SELECT r.request_id", 1)[0].replace("WITH claims AS (", ", claims AS (", 1) + """
, ids AS (SELECT steam_id FROM pn UNION SELECT steam_id FROM ms)
SELECT ids.steam_id, un.name,
       (SELECT count(*) FROM pn WHERE pn.steam_id = ids.steam_id) AS names_used,
       ms.games, ms.drops, ms.ubers, ms.medic_time, cu.url AS vanity_url
FROM ids LEFT JOIN un USING (steam_id) LEFT JOIN ms USING (steam_id)
LEFT JOIN current_urls cu USING (steam_id)
"""

# Membership lookups with the parameters their jobs derive: the most frequent players,
# charge carriers, raw keys and clean map (ties to the smallest value).
_FREQUENT_PLAYERS = """
, frequent_players AS (
    SELECT steam_id, count(DISTINCT p.id) AS n FROM players p JOIN accepted a ON a.id = p.id
    WHERE p.steam_id IS NOT NULL GROUP BY steam_id)
"""

LOGS_WITH_PLAYERS_SQL = ACCEPTED_DOCS_SQL + _FREQUENT_PLAYERS + """
, wanted_ids AS (SELECT steam_id FROM frequent_players ORDER BY n DESC, steam_id LIMIT 2)
SELECT a.id FROM accepted a
WHERE (SELECT count(*) FROM wanted_ids w
       WHERE w.steam_id IN (SELECT p.steam_id FROM players p WHERE p.id = a.id))
      = (SELECT count(*) FROM wanted_ids)
"""

PLAYER_STAT_HISTORY_SQL = ACCEPTED_DOCS_SQL + _FREQUENT_PLAYERS + """
, wanted_id AS (SELECT steam_id FROM frequent_players ORDER BY n DESC, steam_id LIMIT 1)
, firsts AS (
    SELECT p.id, arg_min(p.key, (strlen(p.key), p.key)) AS raw_key
    FROM players p JOIN accepted a ON a.id = p.id
    WHERE p.steam_id = (SELECT steam_id FROM wanted_id) GROUP BY p.id)
SELECT f.id, f.raw_key, p.drops AS value
FROM firsts f JOIN players p ON p.id = f.id AND p.key = f.raw_key
"""

LOGS_WITH_MEDICS_SQL = ACCEPTED_DOCS_SQL + """
, carriers AS (
    SELECT p.id, p.key FROM players p JOIN accepted a ON a.id = p.id
    WHERE coalesce(p.drops > 0 OR p.ubers > 0, false))
, wanted_key AS (SELECT key FROM carriers GROUP BY key ORDER BY count(*) DESC, key LIMIT 1)
SELECT DISTINCT id FROM carriers WHERE key = (SELECT key FROM wanted_key)
"""

LOGS_WITH_PLAYER_ENTRY_SQL = ACCEPTED_DOCS_SQL + """
, keyed AS (SELECT p.id, p.key FROM players p JOIN accepted a ON a.id = p.id)
, wanted_key AS (SELECT key FROM keyed GROUP BY key ORDER BY count(*) DESC, key LIMIT 1)
SELECT DISTINCT id FROM keyed WHERE key = (SELECT key FROM wanted_key)
"""

FILTER_LOGS_SQL = ACCEPTED_DOCS_SQL + """
, top_map AS (
    SELECT clean_map FROM accepted WHERE clean_map IS NOT NULL AND clean_map <> ''
    GROUP BY clean_map ORDER BY count(*) DESC, clean_map LIMIT 1)
SELECT id, json_extract_string(doc, '$.success') AS success, clean_map AS map
FROM accepted
WHERE json_extract_string(doc, '$.success') = 'true' AND clean_map = (SELECT clean_map FROM top_map)
"""
