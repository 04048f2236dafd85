"""Player key handling: the three raw key formats and the normalized player id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_steam_id_sql(key: str) -> str:
    """SQL for :func:`normalize_steam_id` of the SQL expression ``key``."""
    n = (f"try_add(try_cast(substring({key}, 9, 1) AS BIGINT), "
         f"try_multiply(2L, try_cast(substring({key}, 11) AS BIGINT)))")
    return (f"CASE WHEN startswith({key}, 'STEAM') THEN "
            f"(CASE WHEN {n} IS NOT NULL THEN concat('[U:1:', CAST({n} AS STRING), ']') END) "
            f"ELSE {key} END")


def normalize_steam_id(key: str) -> Column:
    """Normalize a raw player key (a column name or SQL expression) to ``[U:1:N]``.

    A key starting with ``STEAM`` (``STEAM_u:X:Y``) becomes ``[U:1:<X + 2Y>]`` where X is the
    integer at character 9 and Y the integer formed by the text from character 11. When
    either part is not an integer the result is NULL. Any other key (``[U:1:N]``, ``BOT``)
    and NULL pass through unchanged.
    """
    return F.expr(normalize_steam_id_sql(key))
