"""Listing responses of recent uploads.

A response is usable when its body is a JSON object whose ``success`` is true. Its
entries are the elements of ``logs`` in listed order (newest first), each with an integer
``id`` and a ``date`` in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.functions.text import json_object
from fragledger.session import configure


def _parsed(responses: DataFrame) -> DataFrame:
    configure(responses.sparkSession)
    return responses.select("*", json_object(F.col("body")).alias("_v"))


def _usable(v) -> F.Column:
    return F.try_variant_get(v, "$.success", "variant").isNotNull() & (
        F.schema_of_variant(F.try_variant_get(v, "$.success", "variant")) == "BOOLEAN") & (
        F.try_variant_get(v, "$.success", "boolean"))


def listing_errors(responses: DataFrame) -> DataFrame:
    """(response_id, fetched_at, reason) of unusable responses: 'not_json' when the body
    is not a JSON object, else 'not_success'."""
    p = _parsed(responses)
    reason = (F.when(F.col("_v").isNull(), "not_json")
              .when(~F.coalesce(_usable(F.col("_v")), F.lit(False)), "not_success"))
    return (p.select("response_id", "fetched_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def read_listing(responses: DataFrame, outer: bool = False) -> DataFrame:
    """(response_id, pos, id, date): entries of usable responses in listed order; extra
    columns of ``responses`` (such as fetched_at) are carried along when present.
    ``outer=True`` keeps a usable response with no entries as one row of NULLs."""
    p = _parsed(responses).where(F.coalesce(_usable(F.col("_v")), F.lit(False)))
    entries = F.try_variant_get(F.col("_v"), "$.logs", "array<variant>")
    extra = [c for c in responses.columns if c not in ("response_id", "body")]
    rows = p.select("response_id", *extra, (F.posexplode_outer if outer else F.posexplode)(entries).alias("pos", "e"))
    return rows.select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(F.col("e"), "$.id", "bigint").alias("id"),
        F.timestamp_seconds(F.try_variant_get(F.col("e"), "$.date", "bigint")).alias("date"),
        *extra)


# Reference SQL (DuckDB) over a view named listings.
USABLE_LISTINGS_CTE = """
WITH checked AS (
    SELECT response_id, fetched_at, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM listings),
usable AS (
    SELECT response_id, fetched_at, body FROM checked
    WHERE is_obj AND json_type(body, '$.success') = 'BOOLEAN'
      AND json_extract_string(body, '$.success') = 'true'),
entries AS (
    SELECT u.response_id, u.fetched_at, CAST(r.i AS INTEGER) AS pos,
           CAST(json_extract_string(u.body, '$.logs[' || r.i || '].id') AS BIGINT) AS id,
           make_timestamp(CAST(json_extract_string(u.body, '$.logs[' || r.i || '].date') AS BIGINT)
                          * 1000000) AS date
    FROM usable u, range(CAST(coalesce(json_array_length(u.body, '$.logs'), 0) AS BIGINT)) r(i))
"""

READ_LISTING_SQL = USABLE_LISTINGS_CTE + "SELECT response_id, pos, id, date FROM entries\n"

LISTING_ERRORS_SQL = USABLE_LISTINGS_CTE + """
SELECT response_id, fetched_at, CASE WHEN NOT is_obj THEN 'not_json' ELSE 'not_success' END AS reason
FROM checked WHERE response_id NOT IN (SELECT response_id FROM usable)
"""
