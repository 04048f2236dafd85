"""Watch for archived matches whose text log has not arrived in time.

Two streams keep what matters of each landed row: when a match was fetched, and when a usable
text log of it landed. Spark's file sink writes every row once, also after a restart. The
report is made from these two small tables, so it depends on neither the batches nor on which
stream is ahead, and a text log that comes late is added to the match's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fragledger.sources.archives import archive_id, holds_text_log
from fragledger.streaming.maintain import ARCHIVE_FILE_SCHEMA, MATCH_LOG_SCHEMA, file_stream

WAIT_HOURS = 24
FETCHED = "id bigint, time timestamp_ntz"
LANDED = "id bigint, modified_at timestamp_ntz, usable boolean"


def overdue_text_logs(fetched: DataFrame, landed: DataFrame, hours: int = WAIT_HOURS) -> DataFrame:
    """(id, due, arrived_at) of every match without a usable text log ``hours`` after its first
    fetch, as of the latest time in both tables; arrived_at is NULL until one lands."""
    now = fetched.select("time").union(landed.select("modified_at")).agg(F.max("time")).first()[0]
    due = F.min("time") + F.expr(f"INTERVAL {hours} HOURS")
    matches = fetched.groupBy("id").agg(due.alias("due")).where(F.col("due") < F.lit(now).cast("timestamp_ntz"))
    arrived = landed.where("usable").groupBy("id").agg(F.min("modified_at").alias("arrived_at"))
    return matches.join(arrived, "id", "left").where("arrived_at IS NULL OR arrived_at > due")


class OverdueWatch:
    """The two streams, and the report over what they have written under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def follow(self, rows: DataFrame, name: str, trigger: str | None) -> StreamingQuery:
        """Append ``rows`` to the table ``name``: all that there are, or, with a ``trigger`` such as
        ``"300 seconds"``, those of every interval until the query is stopped."""
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
        query = writer.start(f"{self.root}/{name}")
        if trigger is None:
            query.awaitTermination()
        return query

    def run(self, logs: DataFrame, archives: DataFrame, trigger: str | None = None) -> list[StreamingQuery]:
        """Follow the streams of fetched documents and of landed zips."""
        landed = archives.withColumn("id", archive_id("path")).where("id IS NOT NULL OR modified_at IS NOT NULL")
        return [self.follow(logs.select("id", "time"), "fetched", trigger),
                self.follow(landed.select("id", "modified_at", holds_text_log("id", "content").alias("usable")),
                            "landed", trigger)]

    def report(self) -> DataFrame:
        """:func:`overdue_text_logs` as of all rows that have come so far."""
        return overdue_text_logs(*(self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
                                   for name, schema in (("fetched", FETCHED), ("landed", LANDED))))


def watch_text_logs(spark: SparkSession, source: str, root: str, logs: str = "match_logs*", archives: str = "log_archives*",
                    trigger: str | None = None, max_files_per_trigger: int | None = None) -> OverdueWatch:
    """Follow the Parquet files landing in ``source`` whose names match ``logs`` and ``archives``."""
    watch = OverdueWatch(spark, root)
    watch.queries = watch.run(file_stream(spark, source, MATCH_LOG_SCHEMA, logs, max_files_per_trigger),
                              file_stream(spark, source, ARCHIVE_FILE_SCHEMA, archives, max_files_per_trigger), trigger)
    return watch
