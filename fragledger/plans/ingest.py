"""Planning queries over the archive, listing responses and landed zip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fragledger.schema import SETTLE_SECONDS
from fragledger.sources.archives import ARCHIVE_NAME, archive_id, list_log_archives, shard
from fragledger.sources.listings import USABLE_LISTINGS_CTE, read_listing
from fragledger.sources.match_logs import first_fetches

# Ids per generated chunk when expanding id ranges, so no row ever holds a huge array.
RANGE_CHUNK = 1 << 16


def _utc(ts: Column) -> Column:
    """A timestamp without time zone read as UTC, as microseconds since the epoch."""
    return F.unix_micros(F.to_utc_timestamp(ts.cast("timestamp"), "UTC"))


def expand_ranges(df: DataFrame, lo: str, hi: str, out: str = "id") -> DataFrame:
    """One row per integer in [lo, hi] of each row (none when lo > hi), generated in
    bounded chunks so a wide range becomes many small rows rather than one huge array."""
    chunk_starts = F.sequence(F.col(lo), F.col(hi), F.lit(RANGE_CHUNK).cast("bigint"))
    # Chunks are spread over tasks before expansion, so one wide range is generated by
    # many tasks instead of the one that held its row.
    chunks = (df.where(F.col(lo) <= F.col(hi))
              .select("*", F.explode(chunk_starts).alias("_c"))
              .hint("rebalance", "_c"))
    ids = F.sequence(F.col("_c"), F.least(F.col("_c") + (RANGE_CHUNK - 1), F.col(hi)))
    return chunks.select("*", F.explode(ids).alias(out)).drop("_c")


def settled_log_ids(responses: DataFrame, min_age_seconds: int = SETTLE_SECONDS) -> DataFrame:
    """(response_id, fetched_at, settled_id): per usable response, the first listed entry
    strictly more than ``min_age_seconds`` older than the fetch; NULL when none is."""
    entries = read_listing(responses.select("response_id", "fetched_at", "body"), outer=True)
    old = _utc(F.col("date")) < _utc(F.col("fetched_at")) - F.lit(min_age_seconds * 1_000_000)
    first = F.min(F.when(old, F.struct("pos", "id"))).alias("first")
    return (entries.groupBy("response_id", "fetched_at").agg(first)
            .select("response_id", "fetched_at", F.col("first.id").alias("settled_id")))


def archive_marks(responses: DataFrame, logs: DataFrame) -> DataFrame:
    """(response_id, mark): per response, the greatest archived id fetched strictly before
    the response's fetched_at, or 0.

    Fetches and responses are put in order of time within each day, where a running maximum
    is carried along; the maximum of all earlier days is added from one row for each day.
    """
    fetches = logs.groupBy("time").agg(F.max("id").alias("id"))
    points = (fetches.select("time", "id", F.lit(None).cast("bigint").alias("response_id"))
              .union(responses.select("fetched_at", F.lit(None).cast("bigint"), "response_id"))
              .withColumn("day", F.to_date("time")))
    # A response comes before the fetches of its own instant.
    in_day = (Window.partitionBy("day").orderBy("time", F.col("response_id").isNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    so_far = (points.withColumn("same_day", F.max("id").over(in_day))
              .where(F.col("response_id").isNotNull()))
    days = points.groupBy("day").agg(F.max("id").alias("id")).select(
        "day", F.max("id").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier"))
    mark = F.coalesce(F.greatest("same_day", "earlier"), F.lit(0).cast("bigint"))
    return so_far.join(days, "day").select("response_id", mark.alias("mark"))


def pending_log_ids(responses: DataFrame, logs: DataFrame, corrected: bool = False) -> DataFrame:
    """(response_id, id): ids a fetch run at each response would request, from the mark
    plus one through the settled id plus one (the archive has always fetched one id past
    the settled one); ``corrected`` stops at the settled id."""
    settled = settled_log_ids(responses).where(F.col("settled_id").isNotNull())
    marks = archive_marks(responses.select("response_id", "fetched_at"), logs)
    hi = F.col("settled_id") + (0 if corrected else 1)
    bounds = settled.join(marks, "response_id").select(
        "response_id", (F.col("mark") + 1).alias("lo"), hi.alias("hi"))
    return expand_ranges(bounds, "lo", "hi").select("response_id", "id")


def archive_gaps(responses: DataFrame, logs: DataFrame) -> DataFrame:
    """(id, first_listed, times_listed) of listed ids with no fetch at all."""
    entries = read_listing(responses.select("response_id", "fetched_at", "body"))
    missing = entries.join(logs.select("id"), "id", "left_anti")
    return (missing.groupBy("id")
            .agg(F.min("fetched_at").alias("first_listed"),
                 F.count_distinct("response_id").alias("times_listed")))


def append_new_logs(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` to append: the first fetch of each id not yet in ``archive``."""
    return first_fetches(batch).join(archive.select("id"), "id", "left_anti")


def backfill_plan(spark: SparkSession, archives: DataFrame, lo: int, hi: int) -> DataFrame:
    """(id, zip_name, shard, has_archive) for every id in [lo, hi]."""
    if lo > hi:
        raise ValueError("lo must not exceed hi")
    parts = max(1, min(10_000, (hi - lo + 1) // 1_000_000 + 1))
    ids = spark.range(lo, hi + 1, 1, parts).select(F.col("id").cast("bigint").alias("id"))
    landed = (archives.select(F.regexp_extract("path", "/(" + ARCHIVE_NAME + ")", 1)
                              .alias("zip_name"))
              .where(F.col("zip_name") != "").distinct()
              .select("zip_name", F.lit(True).alias("has_archive")))
    plan = ids.select("id", F.concat(F.lit("log_"), F.col("id").cast("string"),
                                     F.lit(".log.zip")).alias("zip_name"),
                      shard("id").alias("shard"))
    return (plan.join(landed, "zip_name", "left")
            .select("id", "zip_name", "shard",
                    F.coalesce("has_archive", F.lit(False)).alias("has_archive")))


def archive_text_status(archives: DataFrame) -> DataFrame:
    """(id, has_archive, has_readable, has_text) per id named by an archive path: whether
    any archive names it, any of those reads as a zip, and any readable one holds the
    member ``log_<id>.log``."""
    listing = list_log_archives(archives).where(F.col("id").isNotNull())
    member = F.concat(F.lit("log_"), F.col("id").cast("string"), F.lit(".log"))
    return listing.groupBy("id").agg(
        F.lit(True).alias("has_archive"),
        F.max(F.col("readable").cast("int")).cast("boolean").alias("has_readable"),
        F.max((F.col("readable") & F.coalesce(F.array_contains("members", member), F.lit(False)))
              .cast("int")).cast("boolean").alias("has_text"))


def missing_log_text(logs: DataFrame, archives: DataFrame) -> DataFrame:
    """(id, reason) of archived ids without a readable archive holding ``log_<id>.log``:
    'no_archive', 'bad_archive' (none readable) or 'no_member'."""
    ids = first_fetches(logs).select("id")
    status = archive_text_status(archives)
    reason = (F.when(F.col("has_archive").isNull(), "no_archive")
              .when(~F.col("has_readable"), "bad_archive")
              .otherwise("no_member"))
    return (ids.join(status, "id", "left")
            .where(~F.coalesce(F.col("has_text"), F.lit(False)))
            .select("id", reason.alias("reason")))


__all__ = ["archive_gaps", "append_new_logs", "archive_id", "archive_marks", "archive_text_status",
           "backfill_plan", "expand_ranges", "missing_log_text", "pending_log_ids",
           "settled_log_ids"]


# Reference SQL (DuckDB) over views named listings, match_logs and log_archives.
SETTLED_CTE = """
, settled AS (
    SELECT u.response_id, u.fetched_at,
           (SELECT e.id FROM entries e
            WHERE e.response_id = u.response_id
              AND epoch_us(e.date) < epoch_us(u.fetched_at) - 3600000000
            ORDER BY e.pos LIMIT 1) AS settled_id
    FROM usable u)
"""

SETTLED_LOG_IDS_SQL = USABLE_LISTINGS_CTE + SETTLED_CTE + "SELECT * FROM settled\n"

_PENDING = USABLE_LISTINGS_CTE + SETTLED_CTE + """
, marks AS (
    SELECT s.response_id, s.settled_id,
           coalesce((SELECT max(m.id) FROM match_logs m WHERE m.time < s.fetched_at), 0) AS mark
    FROM settled s WHERE s.settled_id IS NOT NULL)
SELECT response_id, g.id
FROM marks, LATERAL (SELECT unnest(generate_series(mark + 1, settled_id + {extra})) AS id) g
"""
PENDING_LOG_IDS_SQL = _PENDING.format(extra=1)
PENDING_LOG_IDS_CORRECTED_SQL = _PENDING.format(extra=0)

ARCHIVE_GAPS_SQL = USABLE_LISTINGS_CTE + """
SELECT id, min(fetched_at) AS first_listed, count(DISTINCT response_id) AS times_listed
FROM entries WHERE id NOT IN (SELECT id FROM match_logs)
GROUP BY id
"""

BACKFILL_PLAN_SQL = r"""
WITH named AS (
    SELECT TRY_CAST(regexp_extract(path, 'log_(\d+)\.log\.zip$', 1) AS BIGINT) AS id,
           regexp_extract(path, '/(log_\d+\.log\.zip)$', 1) AS zip_name
    FROM log_archives),
bounds AS (SELECT min(id) AS lo, max(id) AS hi FROM named),
ids AS (SELECT unnest(generate_series(lo, hi)) AS id FROM bounds)
SELECT id, 'log_' || CAST(id AS VARCHAR) || '.log.zip' AS zip_name,
       lpad(CAST(id - id % 1000000 AS VARCHAR), 7, '0') || '/'
           || lpad(CAST(id - id % 1000 AS VARCHAR), 7, '0') AS shard,
       ('log_' || CAST(id AS VARCHAR) || '.log.zip') IN (SELECT zip_name FROM named) AS has_archive
FROM ids
"""
