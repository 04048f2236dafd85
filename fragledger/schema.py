"""Constants of the game and the column layouts of the stored tables."""

from __future__ import annotations

# The nine player classes, in the game's own order.
CLASSES = ["scout", "soldier", "pyro", "demoman", "heavyweapons", "engineer", "medic", "sniper",
           "spy"]

# Column prefix per class in the per-map tables; heavyweapons is written "heavy".
CLASS_PREFIX = {c: ("heavy" if c == "heavyweapons" else c) for c in CLASSES}

# The two teams.
TEAMS = ["Red", "Blue"]

CLASS_COLUMNS = ([f"{CLASS_PREFIX[c]}_kills" for c in CLASSES]
                 + [f"{CLASS_PREFIX[c]}_deaths" for c in CLASSES]
                 + [f"{CLASS_PREFIX[c]}_damage" for c in CLASSES])

LOG_MAP_STATS_COLUMNS = (["id", "map", "red_score", "blue_score", "red_wins", "blue_wins",
                          "midfight_red", "midfight_blue"] + CLASS_COLUMNS + ["length"])

# Counters of the per-map totals, in stored order after "map".
MAP_STATS_COUNTERS = (["count", "red_wins", "blue_wins", "red_score", "blue_score",
                       "midfight_blue", "midfight_red"] + CLASS_COLUMNS + ["play_time"])
MAP_STATS_COLUMNS = ["map"] + MAP_STATS_COUNTERS

MEDIC_STATS_COLUMNS = ["steam_id", "games", "heals", "drops", "ubers", "medic_time", "dpu", "dps",
                       "dpg"]
MEDIC_STATS_SUMS = ["games", "heals", "drops", "ubers", "medic_time"]

PLAYER_NAMES_COLUMNS = ["steam_id", "name", "count", "use_time"]

RANKED_MEDIC_STATS_COLUMNS = ["steam_id", "name", "games", "ubers", "drops", "medic_time", "dps",
                              "dpu", "dpg", "drops_rank", "dpu_rank", "dps_rank", "dpg_rank"]

# Measures a medic leaderboard can be ordered by.
MEDIC_METRICS = ["drops", "games", "ubers", "medic_time", "dpu", "dps", "dpg"]

# Reasons a document is refused, in the order they are tested.
REJECT_REASONS = ["not_json", "bad_shape", "bad_steam_id", "missing_counter", "duplicate_medic",
                  "missing_length"]

# Default thresholds of the derived tables.
MIN_LEADERBOARD_DROPS = 100
MIN_MEDIC_NAME_COUNT = 10
SETTLE_SECONDS = 3600
TRIGRAM_THRESHOLD = 0.3

# Folder sharding of extracted text logs: ids per leaf folder and per parent folder.
SHARD_LEAF = 1_000
SHARD_PARENT = 1_000_000
