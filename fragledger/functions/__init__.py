"""Column expressions: each is a native Spark expression evaluated inside whole-stage code
generation, with no Python on the row path."""

from fragledger.functions.players import normalize_steam_id, normalize_steam_id_sql
from fragledger.functions.maps import clean_map_name, is_stopwatch_map
from fragledger.functions.scoring import (dpx, stopwatch_decision_sql, stopwatch_measures_sql,
                                          stopwatch_winner, team_scores, win_flags)
from fragledger.functions.text import trigram_set, trigram_similarity

__all__ = ["normalize_steam_id", "normalize_steam_id_sql", "clean_map_name", "is_stopwatch_map",
           "dpx", "stopwatch_measures_sql", "stopwatch_decision_sql", "stopwatch_winner",
           "team_scores", "win_flags", "trigram_set", "trigram_similarity"]
