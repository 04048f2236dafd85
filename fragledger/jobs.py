"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs over match documents share one typed copy of the archive per session and folder:
the first job to need it reduces the fetches to one document per id, validates and types
them, and checkpoints the result to the shared checkpoint folder; later jobs read that
copy instead of parsing JSON again.

Parameters a job needs but its inputs do not give (a player to look up, a leaderboard
size, a merge mark) have defaults derived from the tables themselves, so every job runs
over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.operators import (activity, components, corrections, lookups, merge, parse, search, squads, stats,
                                  teams, unfold, views)
from fragledger.plans import ingest
from fragledger.session import Workspace, busy_partitions, configure, cut_lineage, new_run_dir
from fragledger.sources import archives, listings, match_logs, vanity
from fragledger.sources.tables import read_table, stream_path, table_version
from fragledger.streaming import maintain, overdue
from fragledger.streaming.store import TableStore

# Ids that a merge sends to every task to pick their documents: 8 MB.
MOST_BROADCAST_IDS = 1_000_000

_TYPED: dict[tuple, DataFrame] = {}


def typed_logs(spark: SparkSession, folder: str, latest: bool = False) -> DataFrame:
    """The typed archive of ``folder``'s match_logs, stored once per session and again
    whenever the table's files change.

    ``latest=False`` archives each id's first fetch; ``latest=True`` its latest fetch.
    """
    configure(spark)
    key = (spark.sparkContext.applicationId, latest, folder,
           table_version(spark, folder, "match_logs"))
    if key not in _TYPED:
        logs = match_logs.read_match_logs(spark, folder)
        archived = match_logs.latest_fetches(logs) if latest else match_logs.first_fetches(logs)
        # The raw JSON stays in the archive; the typed copy holds only typed columns.
        with busy_partitions(spark):
            _TYPED[key] = cut_lineage(parse.type_documents(archived).drop("json"))
    return _TYPED[key]


def store_table(spark: SparkSession, name: str, df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` (to ``path``, or to a fresh folder under the
    shared store) and return the stored table, so later jobs read it instead of
    recomputing."""
    path = path or os.path.join(new_run_dir(spark, name), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Archive and validation ---------------------------------------------------------------

def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return match_logs.first_fetches(match_logs.read_match_logs(spark, folder))


def archived_logs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write and return the archive: one stored document per match id, its first fetch."""
    return store_table(spark, "archive", _archive(spark, folder), store)


def parse_match_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scalar fields of every accepted document."""
    return parse.parsed_summary(typed_logs(spark, folder))


def reject_match_logs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write and return the quarantine: refused documents with the first reason that
    applies."""
    return store_table(spark, "quarantine", parse.rejected(typed_logs(spark, folder)), store)


def edited_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Ids fetched with more than one distinct body."""
    return match_logs.edited_logs(match_logs.read_match_logs(spark, folder))


def last_archived_id(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's high-water mark."""
    return match_logs.last_archived_id(read_table(spark, folder, "match_logs").select("id"))


def match_tables(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write the archive as linked tables (matches, players, rounds, round_events and chat, each a
    folder of ``store`` or of a fresh one) and return the player table. Documents are parsed once."""
    store = store or new_run_dir(spark, "match-tables")
    work = Workspace(spark, "unfolded")
    logs = work.store(unfold.unfolded(typed_logs(spark, folder), _archive(spark, folder)), "logs")
    written = {name: store_table(spark, name, table, os.path.join(store, name))
               for name, table in unfold.match_tables(logs).items()}
    work.drop()
    return written["players"]


# Per-match views -----------------------------------------------------------------------

def log_medic_stats(spark: SparkSession, folder: str) -> DataFrame:
    return views.log_medic_stats(typed_logs(spark, folder))


def log_medic_stats_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return views.log_medic_stats(typed_logs(spark, folder), corrected=True)


def log_player_names(spark: SparkSession, folder: str) -> DataFrame:
    return views.log_player_names(typed_logs(spark, folder))


def normalize_player_ids(spark: SparkSession, folder: str) -> DataFrame:
    return views.normalize_player_ids(typed_logs(spark, folder))


def log_player_lists(spark: SparkSession, folder: str) -> DataFrame:
    return views.log_player_lists(typed_logs(spark, folder))


def log_medic_lists(spark: SparkSession, folder: str) -> DataFrame:
    return views.log_medic_lists(typed_logs(spark, folder))


def log_medic_lists_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted log, the normalized ids of players who carried a charge."""
    return views.log_medic_lists_corrected(typed_logs(spark, folder))


def raw_player_keys(spark: SparkSession, folder: str) -> DataFrame:
    return views.raw_player_keys(typed_logs(spark, folder))


def clean_map_names(spark: SparkSession, folder: str) -> DataFrame:
    return views.clean_map_names(typed_logs(spark, folder))


def stopwatch_maps(spark: SparkSession, folder: str) -> DataFrame:
    return views.stopwatch_maps(typed_logs(spark, folder))


def stopwatch_winners(spark: SparkSession, folder: str) -> DataFrame:
    return views.stopwatch_winners(typed_logs(spark, folder))


def stopwatch_winners_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return views.stopwatch_winners(typed_logs(spark, folder), corrected=True)


def match_scores(spark: SparkSession, folder: str) -> DataFrame:
    return views.match_scores(typed_logs(spark, folder))


def midfight_wins(spark: SparkSession, folder: str) -> DataFrame:
    return views.midfight_wins(typed_logs(spark, folder))


def class_totals(spark: SparkSession, folder: str) -> DataFrame:
    return views.class_totals(typed_logs(spark, folder))


def log_class_stats(spark: SparkSession, folder: str) -> DataFrame:
    return views.log_class_stats(typed_logs(spark, folder))


def log_map_stats(spark: SparkSession, folder: str) -> DataFrame:
    return views.log_map_stats(typed_logs(spark, folder))


# All-time statistics -------------------------------------------------------------------

def _medic(spark: SparkSession, folder: str) -> DataFrame:
    return stats.medic_stats(typed_logs(spark, folder))


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return stats.player_names(typed_logs(spark, folder))


def _display(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_names(_names(spark, folder))


def medic_stats(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write and return all-time medic statistics per player, the state later merges
    add to."""
    return store_table(spark, "medic_stats", _medic(spark, folder), store)


def medic_stats_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Medic statistics with the 15-drop cap applied to both branches of the medic rule."""
    return stats.medic_stats(typed_logs(spark, folder), corrected=True)


def player_names(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write and return all-time name use per player."""
    return store_table(spark, "player_names", _names(spark, folder), store)


def map_stats(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write and return all-time totals per clean map."""
    return store_table(spark, "map_stats", stats.map_stats(typed_logs(spark, folder)), store)


def map_stats_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return stats.map_stats(typed_logs(spark, folder), corrected=True)


def global_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.global_stats(_medic(spark, folder))


def user_names(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write and return each player's display name."""
    return store_table(spark, "user_names", _display(spark, folder), store)


def medic_names(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write and return the frequently used names of medics, for name search."""
    return store_table(spark, "medic_names",
                       stats.medic_names(_names(spark, folder), _medic(spark, folder)), store)


def ranked_medic_stats(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write and return the medic leaderboard."""
    board = stats.ranked_medic_stats(_medic(spark, folder), _display(spark, folder))
    return store_table(spark, "ranked_medic_stats", board, store)


def _commit_totals(table_store: TableStore, typed: DataFrame, **more: DataFrame) -> None:
    """Commit new versions of the medic, map and name totals over ``typed``, and of the tables in
    ``more``, in one step."""
    number = table_store.next_number()
    tables = {"medic_stats": stats.medic_stats(typed), "map_stats": stats.map_stats(typed),
              "player_names": stats.player_names(typed), **more}
    table_store.commit(number, {name: table_store.write(name, number, table)
                                for name, table in tables.items()}, {})


def rebuild_stats_after_edits(spark: SparkSession, folder: str, store: str | None = None
                              ) -> DataFrame:
    """Recount with each match in its latest fetched version, so edited logs replace
    rather than add: new versions of the medic, map and name totals are committed to the table
    store ``store`` (or a fresh one) and the medic statistics returned."""
    table_store = TableStore(spark, store or new_run_dir(spark, "rebuild"))
    _commit_totals(table_store, typed_logs(spark, folder, latest=True))
    return table_store.read("medic_stats")


def reuploaded_matches(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Find matches uploaded again under another id. Medic, map and name totals that count each
    match once are committed to the table store ``store`` (or a fresh one)."""
    typed = typed_logs(spark, folder)
    found = cut_lineage(corrections.reuploaded_matches(typed, match_logs.read_match_logs(spark, folder)),
                        "reuploads")
    copies = found.where("id != original_id")
    _commit_totals(TableStore(spark, store or new_run_dir(spark, "each-match-once")),
                   typed.join(copies, "id", "left_anti"))
    return found


def repair_archive(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """List the unusable archived documents and when a usable one was fetched, if ever. The
    repaired archive and its medic, map and name totals are committed to the table store
    ``store`` (or a fresh one)."""
    typed, logs = typed_logs(spark, folder), match_logs.read_match_logs(spark, folder)
    fixed = corrections.repairs(typed, logs)
    repaired = (match_logs.first_fetches(logs).join(fixed, "id", "left_anti")
                .unionByName(fixed.select("id", "json", "time")))
    _commit_totals(TableStore(spark, store or new_run_dir(spark, "repair")),
                   typed.join(fixed, "id", "left_anti").unionByName(fixed.drop("json")),
                   repaired_archive=repaired)
    return (corrections.unusable(typed)
            .join(fixed.select("id", F.col("time").alias("repaired_time")), "id", "left"))


def player_class_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and class: matches, kills, deaths, damage and time played."""
    return stats.player_class_stats(typed_logs(spark, folder))


def medic_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of medics, the matches they played on opposite teams."""
    return stats.medic_partners(typed_logs(spark, folder))


def player_map_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and clean map: matches played and charge totals."""
    return stats.player_map_stats(typed_logs(spark, folder))


def medic_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and month of the fetch: medic games, drops and ubers."""
    return stats.medic_activity_by_month(typed_logs(spark, folder))


def class_stats_by_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean map: charge carriers, heals, ubers and win flags from log_class_stats."""
    return stats.class_stats_by_map(typed_logs(spark, folder))


def map_stats_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean map and month of the fetch: the per-map counters."""
    return stats.map_stats_by_month(typed_logs(spark, folder))


def name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and name: first and last fetch time of a log using it, and log count."""
    return stats.name_history(typed_logs(spark, folder))


def map_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean map: shares of matches won by Red, by Blue and drawn."""
    return stats.map_win_rates(stats.map_stats(typed_logs(spark, folder)))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per reject reason and week of the fetch: refused documents."""
    return stats.quarantine_summary(typed_logs(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_distinct_players(typed_logs(spark, folder))


def approx_distinct_players_per_map(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_distinct_players_per_map(typed_logs(spark, folder))


# Parameters derived from the data ------------------------------------------------------

def _most_frequent(values: DataFrame, col: str, k: int) -> list:
    """The k most frequent values of ``col`` (ties by value), computed as a grouped count
    and a top-k; only k values reach the driver."""
    counted = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counted.orderBy(F.col("n").desc(), F.col(col)).limit(k).collect()]


def _frequent_players(spark: SparkSession, folder: str, k: int) -> list[str]:
    ids = parse.accepted(typed_logs(spark, folder)).select(
        F.explode(F.array_distinct("player_ids")).alias("steam_id"))
    return _most_frequent(ids, "steam_id", k)


def _median_accepted_id(spark: SparkSession, folder: str) -> int:
    row = parse.accepted(typed_logs(spark, folder)).agg(
        F.percentile_approx("id", 0.5).alias("m")).first()
    return int(row["m"] or 0)


def _first_search_text(spark: SparkSession, folder: str) -> str | None:
    searches = read_table(spark, folder, "name_searches")
    row = (searches.where(F.trim(F.col("text")) != "")
           .orderBy("search_id").select("text").limit(1).collect())
    return row[0]["text"] if row else None


def _archive_id_range(spark: SparkSession, folder: str) -> tuple[int, int]:
    row = read_table(spark, folder, "log_archives").select(
        archives.archive_id("path").alias("id")).agg(F.min("id"), F.max("id")).first()
    return (int(row[0]), int(row[1])) if row[0] is not None else (0, 0)


# Lookups and search --------------------------------------------------------------------

def logs_with_players(spark: SparkSession, folder: str) -> DataFrame:
    """Logs in which the two most active players both took part."""
    return lookups.logs_with_players(typed_logs(spark, folder), _frequent_players(spark, folder, 2))


def player_stat_history(spark: SparkSession, folder: str) -> DataFrame:
    """Drops of the most active player in every log they played."""
    player = _frequent_players(spark, folder, 1)
    return lookups.player_stat_history(typed_logs(spark, folder), _archive(spark, folder),
                                       player[0] if player else "", "drops")


def logs_with_medics(spark: SparkSession, folder: str) -> DataFrame:
    """Logs in which the most frequent charge carrier (by raw key) carried a charge."""
    keys = parse.accepted(typed_logs(spark, folder)).select(F.explode("medic_keys").alias("k"))
    top = _most_frequent(keys, "k", 1)
    return lookups.logs_with_medics(typed_logs(spark, folder), top or [""])


def logs_with_player_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Logs holding the most frequent raw players key."""
    keys = parse.accepted(typed_logs(spark, folder)).select(F.explode("players.key").alias("k"))
    top = _most_frequent(keys, "k", 1)
    return lookups.logs_with_player_entry(typed_logs(spark, folder), top[0] if top else "")


def filter_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Successful logs of the most played clean map."""
    typed = typed_logs(spark, folder)
    top = _most_frequent(parse.accepted(typed).where(F.col("clean_map") != ""), "clean_map", 1)
    return lookups.filter_logs(typed, success="true", map_name=top[0] if top else None)


def search_names(spark: SparkSession, folder: str) -> DataFrame:
    """Substring search of all players' names for the first stored search text."""
    return search.search_names(_names(spark, folder), _first_search_text(spark, folder))


def similar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trigram search of all players' names for the first stored search text."""
    return search.similar_names(_names(spark, folder), _first_search_text(spark, folder))


def search_medic_names(spark: SparkSession, folder: str) -> DataFrame:
    """Substring search of the medic name table for the first stored search text."""
    names = stats.medic_names(_names(spark, folder), _medic(spark, folder))
    return search.search_names(names, _first_search_text(spark, folder))


def similar_medic_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trigram search of the medic name table for the first stored search text."""
    names = stats.medic_names(_names(spark, folder), _medic(spark, folder))
    return search.similar_names(names, _first_search_text(spark, folder))


def batch_name_search(spark: SparkSession, folder: str) -> DataFrame:
    return search.batch_name_search(read_table(spark, folder, "name_searches"),
                                    _names(spark, folder))


def batch_similar_names(spark: SparkSession, folder: str) -> DataFrame:
    return search.batch_similar_names(read_table(spark, folder, "name_searches"),
                                      _names(spark, folder))


def top_medics(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.top_medics(_medic(spark, folder), "drops", 10)


def top_maps(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.top_maps(stats.map_stats(typed_logs(spark, folder)), 10)


def top_names(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.top_names(_names(spark, folder), 10)


def lookup_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every player who has claimed a vanity URL."""
    claimed = vanity.read_vanity_urls(spark, folder).select(
        lookups.normalize_steam_id("steam_id").alias("steam_id"))
    return lookups.lookup_player_stats(_medic(spark, folder), _display(spark, folder), claimed)


def lookup_maps(spark: SparkSession, folder: str, maps: list[str] | None = None) -> DataFrame:
    """All-time totals of the given maps; by default the ten most played."""
    totals = stats.map_stats(typed_logs(spark, folder))
    maps = [r["map"] for r in lookups.top_maps(totals, 10).collect()] if maps is None else maps
    return lookups.lookup_rows(totals, maps, "map")


def lookup_player_names(spark: SparkSession, folder: str,
                        pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """How often and how long players used names, for given (player, name) pairs; by default
    the ten most used."""
    names = _names(spark, folder)
    if pairs is None:
        pairs = [(r["steam_id"], r["name"]) for r in lookups.top_names(names, 10).collect()]
    return lookups.lookup_rows(names, pairs, "steam_id", "name")


def lookup_ranked_medics(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Leaderboard rows of the given players with their ranks among all medics; by default
    of the ten medics with most drops."""
    medic = _medic(spark, folder)
    if ids is None:
        ids = [r["steam_id"] for r in medic.orderBy(F.desc("drops"), "steam_id").limit(10).collect()]
    return lookups.lookup_rows(stats.ranked_medic_stats(medic, _display(spark, folder)), ids, "steam_id")


def player_profile(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.player_profile(_names(spark, folder), _display(spark, folder),
                                  _medic(spark, folder), vanity.read_vanity_urls(spark, folder))


def resolve_vanity_urls(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.resolve_vanity_urls(vanity.read_profile_requests(spark, folder),
                                       vanity.read_vanity_urls(spark, folder))


def profile_medic_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every profile request, the logs in which that player carried a charge."""
    return lookups.profile_medic_matches(resolve_vanity_urls(spark, folder), typed_logs(spark, folder))


# Listings and ingest planning -----------------------------------------------------------

def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listings.read_listing(read_table(spark, folder, "listings").select("response_id", "body"))


def listing_errors(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_errors(read_table(spark, folder, "listings"))


def settled_log_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.settled_log_ids(read_table(spark, folder, "listings"))


def pending_log_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.pending_log_ids(read_table(spark, folder, "listings"),
                                  match_logs.read_match_logs(spark, folder).select("id", "time"))


def pending_log_ids_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.pending_log_ids(read_table(spark, folder, "listings"),
                                  match_logs.read_match_logs(spark, folder).select("id", "time"),
                                  corrected=True)


def archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.archive_gaps(read_table(spark, folder, "listings"),
                               match_logs.read_match_logs(spark, folder).select("id"))


def append_new_logs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fetches at or after the median fetch time, appended to an archive holding the
    fetches before it; returns the rows appended. The archive lives in ``store`` (or a
    fresh folder); appending the same batch again adds nothing."""
    logs = match_logs.read_match_logs(spark, folder)
    cutoff = logs.agg(F.percentile_approx("time", 0.5)).first()[0]
    archive = TableStore(spark, store or new_run_dir(spark, "append"))
    maintain.append_to_archive(archive, logs.where(F.col("time") < F.lit(cutoff)),
                               f"before {cutoff}")
    return maintain.append_to_archive(archive, logs.where(F.col("time") >= F.lit(cutoff)),
                                      f"from {cutoff}")


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan for the whole id range named by the landed zip files."""
    lo, hi = _archive_id_range(spark, folder)
    return ingest.backfill_plan(spark, read_table(spark, folder, "log_archives"), lo, hi)


def missing_log_text(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.missing_log_text(match_logs.read_match_logs(spark, folder),
                                   read_table(spark, folder, "log_archives"))


# Zipped text logs ----------------------------------------------------------------------

def extract_log_archives(spark: SparkSession, folder: str) -> DataFrame:
    return archives.extract_log_archives(read_table(spark, folder, "log_archives"))


def text_log_events(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write and return the timed events of all zipped text logs, one row per line."""
    return store_table(spark, "text_log_events",
                       archives.text_log_events(extract_log_archives(spark, folder)), store)


def log_text_paths(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Extract every landed zip once, write the members under their shard folders in
    ``target`` (or a fresh folder) and return where each member went."""
    target = target or os.path.join(new_run_dir(spark, "texts"), "texts")
    archives.write_sharded(extract_log_archives(spark, folder), target)
    written = archives.read_sharded(spark, target)
    shard = F.concat_ws("/", "shard_parent", "shard_leaf")
    return written.select("path", "member", "id", shard.alias("shard"),
                          F.concat_ws("/", shard, F.col("member")).alias("log_path"))


def backfill_log_archives(spark: SparkSession, folder: str, lo: int | None = None,
                          hi: int | None = None, target: str | None = None) -> DataFrame:
    """Re-extract the text logs of ids lo..hi (default: every id the zips name) into the
    sharded layout under ``target`` and report what was written.

    Whole leaf folders are rewritten (every landed zip of each leaf the range touches), so
    a rerun replaces files instead of adding copies.
    """
    if lo is None or hi is None:
        lo, hi = _archive_id_range(spark, folder)
    target = target or os.path.join(new_run_dir(spark, "texts"), "texts")
    zips = read_table(spark, folder, "log_archives")
    leaf_lo, leaf_hi = lo - lo % 1000, hi - hi % 1000 + 999
    ids = archives.archive_id("path")
    touched = zips.where(ids.between(leaf_lo, leaf_hi))
    members = cut_lineage(archives.extract_log_archives(touched))
    archives.write_sharded(members, target)
    in_range = members.where(F.col("id").between(lo, hi))
    return in_range.select(
        "id", "member",
        F.when(F.col("error").isNull(),
               F.concat(archives.shard("id"), F.lit("/"), F.col("member"))).alias("log_path"),
        F.when(F.col("error").isNull(), F.length("content").cast("bigint")).alias("bytes"),
        "error")


def charge_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Kills and losses of each charge's side in the ten seconds after it."""
    return teams.charge_impact(text_log_events(spark, folder), typed_logs(spark, folder))


def player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's strength from the results of all decided matches."""
    return teams.player_ratings(typed_logs(spark, folder))


def regular_squads(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of three or more players who often play on the same side."""
    return squads.regular_squads(typed_logs(spark, folder))


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's matches as sessions of play without a long break."""
    return activity.player_sessions(typed_logs(spark, folder))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts tied together by profile URLs that more than one of them has held."""
    return components.linked_accounts(vanity.read_vanity_urls(spark, folder))


# Incremental ---------------------------------------------------------------------------

def _fetches_of(spark: SparkSession, folder: str, counted: DataFrame) -> DataFrame:
    """All fetches of ids that are not among those ``counted``.

    The new ids are found from the id column alone. Up to ``MOST_BROADCAST_IDS`` of them then
    pick their documents where these are read, so that no other document is moved; more are
    joined, within the range of ids that they span.
    """
    ids = read_table(spark, folder, "match_logs").select("id").distinct().join(counted, "id", "left_anti")
    ids = cut_lineage(ids, "new-ids")
    low, high, n = ids.agg(F.min("id"), F.max("id"), F.count(F.lit(1))).first()
    fetches = match_logs.read_match_logs(spark, folder).where(F.col("id").between(low, high))
    return fetches.join(F.broadcast(ids) if n <= MOST_BROADCAST_IDS else ids, "id", "left_semi")


def _merge_job(spark: SparkSession, folder: str, name: str, compute, merge_into,
               store: str | None) -> DataFrame:
    """Keep ``name`` in a table store beside the ids of the logs it counts.

    A new store starts from the statistics of the logs up to the median accepted id; each run
    then types and merges the archived logs whose id is not among those counted, however late
    they came. A rerun with nothing new changes nothing, so no log is counted twice.
    """
    configure(spark)
    table_store = TableStore(spark, store or new_run_dir(spark, name))
    ids = f"{name}_merged_ids"
    counted = table_store.read(ids, "id bigint")
    typed = None
    if counted is None or table_store.read(name) is None:
        typed, number = typed_logs(spark, folder), table_store.next_number()
        early = typed.where(F.col("id") <= _median_accepted_id(spark, folder))
        table_store.commit(number, {name: table_store.write(name, number, compute(early))},
                           {ids: [table_store.write(ids, number, early.select("id"))]})
        counted = table_store.read(ids, "id bigint")
    if typed is None:
        fetched = _fetches_of(spark, folder, counted)
        new = parse.type_documents(match_logs.first_fetches(fetched)).drop("json")
        new = cut_lineage(new, f"{name}-new")
    else:
        new = typed.join(counted, "id", "left_anti")
    if not new.isEmpty():
        number = table_store.next_number()
        merged = table_store.write(name, number, merge_into(table_store.read(name), new))
        folders = table_store.last_commit()["appended"][ids]
        table_store.commit(number, {name: merged},
                           {ids: folders + [table_store.write(ids, number, new.select("id"))]})
    return table_store.read(name)


def merge_medic_stats(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fold newly archived logs into stored medic statistics (additive upsert per player)."""
    return _merge_job(spark, folder, "medic_stats", stats.medic_stats, merge.merge_medic_stats,
                      store)


def merge_player_names(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fold newly archived logs into stored name counts (additive upsert per pair)."""
    return _merge_job(spark, folder, "player_names", stats.player_names,
                      merge.merge_player_names, store)


def merge_map_stats(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fold newly archived logs into stored per-map totals (additive upsert per map)."""
    return _merge_job(spark, folder, "map_stats", stats.map_stats, merge.merge_map_stats, store)


def player_retention(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """About how many players of each month still play in each later month. The store keeps a
    sketch of each month's players, to which new logs are added."""
    return activity.player_retention(_merge_job(
        spark, folder, "month_players", activity.month_players, activity.merge_month_players, store))


def map_month_quantiles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The spread of match length and healing per clean map and month. The store keeps summaries,
    to which new logs are added."""
    return activity.map_month_quantiles(_merge_job(
        spark, folder, "map_month_values", activity.map_month_values, activity.merge_map_month_values, store))


# Continuous maintenance ------------------------------------------------------------------

def _stream_maintain(spark: SparkSession, folder: str, name: str, edits: bool = False):
    run = new_run_dir(spark, name)
    return maintain.maintain_stats(spark, stream_path(folder, "match_logs"), os.path.join(run, "store"),
                                   os.path.join(run, "checkpoint"), edits=edits)


def maintain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fetched documents into a fresh store; return the stored medic_stats."""
    return _stream_maintain(spark, folder, "maintain").table("medic_stats")


def maintain_stats_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fetched documents into a fresh store in which a match's newer version replaces
    the older one; return the stored medic_stats."""
    return _stream_maintain(spark, folder, "edits", edits=True).table("medic_stats")


def stream_map_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_maintain(spark, folder, "map-stream").table("map_stats")


def stream_player_names(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_maintain(spark, folder, "name-stream").table("player_names")


def stream_pending_ids(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "pending-stream")
    planner = maintain.stream_pending_ids(
        spark, stream_path(folder, "listings"), match_logs.read_match_logs(spark, folder).select("id", "time"),
        os.path.join(run, "store"), os.path.join(run, "checkpoint"))
    pending = planner.store.read("pending", "response_id bigint, id bigint")
    return pending if pending is not None else spark.createDataFrame(
        [], "response_id bigint, id bigint")


def stream_extract_archives(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "extract-stream")
    extractor = maintain.stream_extract_archives(
        spark, stream_path(folder, "log_archives"), os.path.join(run, "store"), os.path.join(run, "checkpoint"))
    return extractor.result()


def stream_overdue_text_logs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archived matches whose text log did not land within a day, from the streams of fetched
    documents and landed zips. What the streams have read is kept under ``root`` (or a fresh folder)."""
    watch = overdue.OverdueWatch(spark, root or new_run_dir(spark, "overdue"))
    watch.run(maintain.file_stream(spark, stream_path(folder, "match_logs"), maintain.MATCH_LOG_SCHEMA),
              maintain.file_stream(spark, stream_path(folder, "log_archives"), maintain.ARCHIVE_FILE_SCHEMA))
    return watch.report()


def refresh_views(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the derived tables from stored totals: display names first, then the
    leaderboard, medic names and global totals, committed together."""
    store = TableStore(spark, store_root or os.path.join(new_run_dir(spark, "views"), "store"))
    last = store.last_commit()
    number = 0 if last is None else last["number"] + 1
    medic = store.read("medic_stats")
    names = store.read("player_names")
    tables = dict((last or {}).get("tables", {}))
    if medic is None or names is None:
        tables["medic_stats"] = store.write("medic_stats", number, _medic(spark, folder))
        tables["player_names"] = store.write("player_names", number, _names(spark, folder))
        medic = spark.read.parquet(tables["medic_stats"])
        names = spark.read.parquet(tables["player_names"])
    tables["user_names"] = store.write("user_names", number, stats.user_names(names))
    display = spark.read.parquet(tables["user_names"])
    tables["ranked_medic_stats"] = store.write("ranked_medic_stats", number,
                                               stats.ranked_medic_stats(medic, display))
    tables["medic_names"] = store.write("medic_names", number, stats.medic_names(names, medic))
    tables["global_stats"] = store.write("global_stats", number, stats.global_stats(medic))
    store.commit(number, tables, dict((last or {}).get("appended", {})))
    return store.read("ranked_medic_stats")


def archive_cycle(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """One archive pass over landed fetches: plan pending ids from the listing, archive one
    document per id, quarantine refused ones, update the stored totals and extract the
    zipped text logs into the sharded layout.

    Returns (id, time, accepted, reason, has_text) per archived id.
    """
    root = store_root or os.path.join(new_run_dir(spark, "cycle"), "store")
    logs = match_logs.read_match_logs(spark, folder)
    listing = read_table(spark, folder, "listings")
    zips = read_table(spark, folder, "log_archives")
    ingest.pending_log_ids(listing, logs.select("id", "time")).write.mode("overwrite").parquet(
        os.path.join(root, "plan", "pending"))
    maintainer = maintain.StatsMaintainer(spark, os.path.join(root, "archive"))
    last = maintainer.store.last_commit()
    maintainer.apply(logs, 0 if last is None else last.get("batch_id", -1) + 1)
    # Unzipped once, for the text layout and the error report.
    members = cut_lineage(archives.extract_log_archives(zips), "members")
    archives.write_sharded(members, os.path.join(root, "texts"))
    members.where(F.col("error").isNotNull()).select("path", "id", "error").write.mode(
        "overwrite").parquet(os.path.join(root, "archive_errors"))
    typed = maintainer.table("typed")
    status = ingest.archive_text_status(zips).select("id", "has_text")
    return (typed.select("id", "time", F.col("reason").isNull().alias("accepted"), "reason")
            .join(status, "id", "left")
            .select("id", "time", "accepted", "reason",
                    F.coalesce("has_text", F.lit(False)).alias("has_text")))
