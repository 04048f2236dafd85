"""Map names: version suffix removal and the stopwatch (attack/defend) format test."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# One trailing version suffix: "_", an optional release tag, digits and at most one
# lowercase letter; or digits and at most one lowercase letter. Anchored at the very end
# of the text (\z), so a trailing space or newline blocks the removal.
VERSION_SUFFIX = r"(_(a|b|beta|u|r|v|rc|final|comptf|ugc)?[0-9]*[a-z]?\z)|([0-9]+[a-z]?\z)"

# LIKE patterns of maps played in stopwatch format ("_" matches any one character).
STOPWATCH_PATTERNS = ["pl_%", "cp_steel%", "cp_gravelpit%", "cp_dustbowl%", "cp_egypt%",
                      "cp_degrootkeep%", "cp_gorge%", "cp_junction%", "cp_mossrock%", "cp_manor%",
                      "cp_snowplow%", "cp_alloy%"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_map_name(map_name) -> Column:
    """Strip one version suffix, leftmost start first; case-sensitive, NULL stays NULL."""
    return F.regexp_replace(_col(map_name), VERSION_SUFFIX, "")


def is_stopwatch_map(map_name) -> Column:
    """True when the raw map name matches a stopwatch pattern; NULL gives false."""
    m = _col(map_name)
    return F.coalesce(reduce(lambda a, b: a | b, [m.like(p) for p in STOPWATCH_PATTERNS]),
                      F.lit(False))
