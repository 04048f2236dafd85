"""Match scoring: the stopwatch winner, team scores, win flags and drop ratios.

The stopwatch rule reads the events of a match's first two rounds, each an array of
``struct<type, team, point: bigint, time: bigint>``, with higher-order functions, so it
stays a native expression per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stopwatch_measures_sql(r0_events: str, r1_events: str) -> str:
    """SQL struct of the measures the stopwatch rule compares, from two event arrays.

    c1, t1: highest point and latest time over round 0's point captures. c2, t2: the same
    over round 1's captures and Blue's round win. lo, hi: earliest and latest time of any
    round 1 event; hi0: latest time of any round 0 event. Every one defaults to 0.
    """
    e0 = f"coalesce({r0_events}, array())"
    e1 = f"coalesce({r1_events}, array())"
    caps0 = f"filter({e0}, e -> e.type = 'pointcap')"
    caps1 = (f"filter({e1}, e -> e.type = 'pointcap' "
             f"OR (e.type = 'round_win' AND e.team = 'Blue'))")

    def agg(fn, arr, field):
        return f"coalesce({fn}(transform({arr}, e -> e.{field})), 0L)"
    return ("named_struct("
            f"'c1', {agg('array_max', caps0, 'point')}, 't1', {agg('array_max', caps0, 'time')}, "
            f"'c2', {agg('array_max', caps1, 'point')}, 't2', {agg('array_max', caps1, 'time')}, "
            f"'lo', {agg('array_min', e1, 'time')}, 'hi', {agg('array_max', e1, 'time')}, "
            f"'hi0', {agg('array_max', e0, 'time')})")


def stopwatch_decision_sql(measures: str, r1_winner: str, corrected: bool = False) -> str:
    """SQL for the winner from :func:`stopwatch_measures_sql` and round 1's winner.

    When round 1 was won by Blue with fewer captures, one more capture is credited (the
    last one is not logged). When round 1's first event comes after t1 the clock kept
    running, so a round length is taken off t2: by default the latest time of round 1 (as
    the archive has always scored it); with ``corrected`` the latest time of round 0. Blue
    wins on more captures, or equal captures in less time; otherwise Red; never a draw.
    """
    m = measures
    hi = f"{m}.hi0" if corrected else f"{m}.hi"
    c2 = f"(CASE WHEN {r1_winner} = 'Blue' AND {m}.c2 < {m}.c1 THEN {m}.c2 + 1 ELSE {m}.c2 END)"
    t2 = f"(CASE WHEN {m}.lo > {m}.t1 THEN {m}.t2 - {hi} ELSE {m}.t2 END)"
    return (f"CASE WHEN {m}.c1 > {c2} OR ({m}.c1 = {c2} AND {m}.t1 < {t2}) "
            f"THEN 'Blue' ELSE 'Red' END")


def stopwatch_winner(r0_events: str, r1_events: str, r1_winner: str,
                     corrected: bool = False) -> Column:
    """Winner of an attack/defend match from the event arrays of its first two rounds and
    round 1's recorded winner (column names or SQL expressions)."""
    measures = stopwatch_measures_sql(r0_events, r1_events)
    return F.expr(stopwatch_decision_sql(f"({measures})", r1_winner, corrected))


def team_scores(is_stopwatch: Column, ad_scoring: Column, winner: Column, red_score: Column,
                blue_score: Column) -> tuple[Column, Column]:
    """(red, blue) scores: on a stopwatch map without attack/defend scoring, 1 for the
    winner and 0 for the other; otherwise the recorded score, 0 when absent."""
    by_winner = is_stopwatch & (F.coalesce(ad_scoring, F.lit("false")) != "true")
    red = F.when(by_winner, (winner == "Red").cast("bigint")).otherwise(
        F.coalesce(red_score, F.lit(0).cast("bigint")))
    blue = F.when(by_winner, (winner == "Blue").cast("bigint")).otherwise(
        F.coalesce(blue_score, F.lit(0).cast("bigint")))
    return red, blue


def win_flags(red: Column, blue: Column) -> tuple[Column, Column]:
    """(red_wins, blue_wins): 1 for the strictly higher score; a draw gives 0 and 0."""
    return (red > blue).cast("bigint"), (blue > red).cast("bigint")


def dpx(drops: Column, x: Column) -> Column:
    """Drops per x as a double, 0 when x is 0."""
    return F.when(x == 0, F.lit(0.0)).otherwise(drops.cast("double") / x.cast("double"))
