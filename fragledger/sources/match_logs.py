"""Fetched match documents and the archive derived from them.

A match id may be fetched many times: identical re-deliveries, late copies and edited
bodies. The archive keeps one document per id. Reducing to one row per id is a grouped
``min``/``max`` of ``struct(time, json)``, which Spark computes with a partial aggregate
before the shuffle, so repeated fetches collapse map-side and no id group is sorted or
buffered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.sources.tables import read_table


def read_match_logs(spark: SparkSession, folder: str) -> DataFrame:
    """All fetches as landed: (id, json, time)."""
    return read_table(spark, folder, "match_logs").select("id", "json", "time")


def read_logs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load landed match documents from ``path``.

    ``fmt="parquet"`` reads (id, json, time) rows. ``fmt="text"`` reads one document per
    file named ``<id>.json`` (or ``log_<id>.json``), other files left out; the id taken from the file name and
    the ingest time from the file's modification time.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("id", "json", "time")
    raw = spark.read.option("wholetext", "true").text(path)
    name = F.col("_metadata.file_name")
    return raw.select(
        F.regexp_extract(name, r"(\d+)\.json$", 1).try_cast("bigint").alias("id"),
        F.col("value").alias("json"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("time")).where(
        "id IS NOT NULL")


def first_fetches(logs: DataFrame) -> DataFrame:
    """One row per id: its earliest fetch, ties to the smallest json by binary order.

    Failure bodies, HTML and truncated bodies are kept as they are; nothing is parsed.
    """
    first = F.min(F.struct("time", "json")).alias("f")
    return (logs.groupBy("id").agg(first)
            .select("id", F.col("f.json").alias("json"), F.col("f.time").alias("time")))


def latest_fetches(logs: DataFrame) -> DataFrame:
    """One row per id: its latest fetch, ties to the greatest json by binary order."""
    last = F.max(F.struct("time", "json")).alias("f")
    return (logs.groupBy("id").agg(last)
            .select("id", F.col("f.json").alias("json"), F.col("f.time").alias("time")))


def edited_logs(logs: DataFrame) -> DataFrame:
    """Ids fetched with at least two distinct bodies: id, copies, versions, first_time,
    last_time.

    Bodies are compared through a 128-bit digest pair, so the distinct count never
    shuffles or buffers the documents themselves.
    """
    digest = F.struct(F.xxhash64("json"), F.md5("json"))
    return (logs.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(digest).alias("versions"),
                 F.min("time").alias("first_time"),
                 F.max("time").alias("last_time"))
            .where(F.col("versions") >= 2))


def last_archived_id(logs: DataFrame) -> DataFrame:
    """High-water mark: the greatest id, or 0 for an empty archive."""
    return logs.agg(F.coalesce(F.max("id"), F.lit(0).cast("bigint")).alias("last_id"))


# Reference SQL (DuckDB) over a view named match_logs.
ARCHIVED_LOGS_SQL = """
SELECT id, json, time FROM (
    SELECT id, json, time, row_number() OVER (PARTITION BY id ORDER BY time, json) AS rn
    FROM match_logs) WHERE rn = 1
"""

EDITED_LOGS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT json) AS versions, min(time) AS first_time,
       max(time) AS last_time
FROM match_logs GROUP BY id HAVING count(DISTINCT json) >= 2
"""

LAST_ARCHIVED_ID_SQL = "SELECT coalesce(max(id), 0) AS last_id FROM match_logs"
