"""Additive upserts: fold the statistics of newly archived logs into stored totals.

Every stored counter is a sum, so a merge is the union of the stored rows and the new
rows' partial totals, grouped again by key. Ratios are recomputed from the merged sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.operators import stats, views
from fragledger.schema import MAP_STATS_COLUMNS, MAP_STATS_COUNTERS, MEDIC_STATS_SUMS


def merge_medic_sums(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge two per-player sum tables and recompute the ratios."""
    cols = ["steam_id", *MEDIC_STATS_SUMS]
    both = state.select(*cols).unionByName(delta.select(*cols))
    summed = both.groupBy("steam_id").agg(*[F.sum(c).alias(c) for c in MEDIC_STATS_SUMS])
    return stats.with_ratios(summed)


def merge_medic_stats(state: DataFrame, new_logs: DataFrame) -> DataFrame:
    """Stored medic_stats plus the medic rows of newly archived typed logs."""
    return merge_medic_sums(state, stats.medic_sums(views.log_medic_stats(new_logs)))


def merge_name_counts(state: DataFrame, delta: DataFrame) -> DataFrame:
    cols = ["steam_id", "name", "count", "use_time"]
    both = state.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy("steam_id", "name").agg(F.sum("count").alias("count"),
                                                F.sum("use_time").alias("use_time"))


def merge_player_names(state: DataFrame, new_logs: DataFrame) -> DataFrame:
    """Stored player_names plus the name counts of newly archived typed logs."""
    return merge_name_counts(state, stats.player_names(new_logs))


def merge_map_totals(state: DataFrame, delta: DataFrame) -> DataFrame:
    both = state.select(*MAP_STATS_COLUMNS).unionByName(delta.select(*MAP_STATS_COLUMNS))
    return (both.groupBy("map").agg(*[F.sum(c).alias(c) for c in MAP_STATS_COUNTERS])
            .select(*MAP_STATS_COLUMNS))


def merge_map_stats(state: DataFrame, new_logs: DataFrame) -> DataFrame:
    """Stored map_stats plus the per-map totals of newly archived typed logs; the stored
    midfight swap is kept, not applied twice."""
    return merge_map_totals(state, stats.map_stats(new_logs))
