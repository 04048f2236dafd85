"""Continuous maintenance of the archive and its statistics with Structured Streaming.

Fetched documents arrive as files. Each micro-batch, inside ``foreachBatch``:

1. keeps one row per id (the earliest fetch) and drops ids already archived;
2. types and validates the new documents once, storing the typed rows;
3. appends the new rows to the archive and the refused ones to a quarantine table;
4. adds what the accepted ones change in the medic, map and name totals;
5. commits all of it in one step, tagged with the streaming batch id.

A batch replayed after a failure finds its batch id already committed and does nothing;
a batch that failed before its commit rewrites its own uncommitted folders. So a restart
neither loses nor repeats a batch, however the stream is split.

Totals are stored as changes: a batch writes the sums of its own documents only, and a total is
the sum of all changes to its key. Every ``MOST_CHANGES`` batches they are added up into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.operators import parse, stats
from fragledger.plans import ingest
from fragledger.schema import MAP_STATS_COLUMNS, MAP_STATS_COUNTERS, MEDIC_STATS_SUMS
from fragledger.session import cut_lineage
from fragledger.sources import archives as zips
from fragledger.sources.listings import listing_errors
from fragledger.sources.match_logs import first_fetches, latest_fetches
from fragledger.streaming.store import TableStore

MATCH_LOG_SCHEMA = "id bigint, json string, time timestamp_ntz"
LISTING_SCHEMA = "response_id bigint, fetched_at timestamp_ntz, body string"
ARCHIVE_FILE_SCHEMA = "path string, modified_at timestamp_ntz, length bigint, content binary"
MOST_CHANGES = 16
# Of each total: how it is computed, its keys, and its sums, the number of matches first.
TOTALS = {
    "medic_stats": (stats.medic_stats, ["steam_id"], MEDIC_STATS_SUMS),
    "map_stats": (stats.map_stats, ["map"], MAP_STATS_COUNTERS),
    "player_names": (stats.player_names, ["steam_id", "name"], ["count", "use_time"]),
}


class StatsMaintainer:
    """Applies micro-batches of fetched documents to a :class:`TableStore`."""

    APPENDED = ("archive", "rejects", "typed", *(f"{name}_changes" for name in TOTALS))

    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.store = TableStore(spark, store_root)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of (id, json, time) fetches into the store."""
        last = self.store.last_commit()
        if last is not None and last.get("batch_id", -1) >= batch_id:
            return
        number = 0 if last is None else last["number"] + 1
        appended = {t: list((last or {}).get("appended", {}).get(t, [])) for t in self.APPENDED}
        self.fold(batch, number, appended)
        self.store.commit(number, {}, appended, {"batch_id": batch_id})

    def within(self, table: str, schema: str | None, batch: DataFrame) -> DataFrame | None:
        """The rows of ``table`` that can hold an id of the batch. Ids rise with upload time, so
        the batch's id range prunes the scan to few row groups."""
        stored = self.store.read(table, schema)
        low, high = batch.agg(F.min("id"), F.max("id")).first()
        return None if stored is None or low is None else stored.where(F.col("id").between(low, high))

    def fold(self, batch: DataFrame, number: int, appended: dict[str, list[str]]) -> None:
        """Write the tables of one batch and note their folders."""
        new = first_fetches(batch)
        seen = self.within("archive", MATCH_LOG_SCHEMA, batch)
        if seen is not None:
            new = new.join(seen.select("id"), "id", "left_anti")
        appended["archive"].append(self.store.write("archive", number, new))
        archived = self.spark.read.schema(MATCH_LOG_SCHEMA).parquet(appended["archive"][-1])
        appended["typed"].append(
            self.store.write("typed", number, parse.type_documents(archived).drop("json")))
        typed = self.spark.read.parquet(appended["typed"][-1])
        appended["rejects"].append(self.store.write("rejects", number, parse.rejected(typed)))
        self.change_totals(number, appended, typed)

    def change_totals(self, number: int, appended: dict[str, list[str]], new: DataFrame,
                      old: DataFrame | None = None) -> None:
        """Write what the typed documents ``new`` add to each total, less those of ``old``."""
        for name, (compute, keys, sums) in TOTALS.items():
            change = compute(new).select(*keys, *sums)
            if old is not None:
                change = change.union(compute(old).select(*keys, *[-F.col(c) for c in sums]))
            folders = appended[f"{name}_changes"]
            if len(folders) >= MOST_CHANGES:
                change, folders[:] = change.unionByName(self.spark.read.parquet(*folders)), []
            change = change.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
            folders.append(self.store.write(f"{name}_changes", number, change))

    def table(self, name: str) -> DataFrame | None:
        """A stored table, or a total as the sum of its changes. Keys that no match counts for
        any more have no row."""
        if name not in TOTALS:
            return self.store.read(name)
        changes = self.store.read(f"{name}_changes")
        if changes is None:
            return None
        _, keys, sums = TOTALS[name]
        total = changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).where(F.col(sums[0]) > 0)
        if name == "medic_stats":
            return stats.with_ratios(total)
        return total.select(*MAP_STATS_COLUMNS) if name == "map_stats" else total


class EditsMaintainer(StatsMaintainer):
    """Keeps the totals of every match's current version: its latest fetch so far, ties to the
    greatest json by binary order. A newer version takes the place of the older one, whose part
    in the totals is subtracted; a refused version counts nowhere."""

    def fold(self, batch: DataFrame, number: int, appended: dict[str, list[str]]) -> None:
        latest = latest_fetches(batch)
        version = F.struct("time", "json")
        known = self.within("typed", None, batch)
        old = None
        if known is not None:
            latest = cut_lineage(latest, "latest")
            old = (known.join(latest.select("id"), "id", "left_semi").groupBy("id")
                   .agg(F.max_by(F.struct(*known.columns), version).alias("old")).select("old.*"))
            old = cut_lineage(old, "current")
            before = old.select("id", version.alias("before"))
            latest = (latest.join(before, "id", "left").where(F.col("before").isNull() | (version > F.col("before")))
                      .drop("before"))
        appended["typed"].append(self.store.write("typed", number, parse.type_documents(latest)))
        new = self.spark.read.parquet(appended["typed"][-1])
        appended["rejects"].append(self.store.write("rejects", number, parse.rejected(new)))
        self.change_totals(number, appended, new, None if old is None else old.join(new.select("id"), "id", "left_semi"))


def append_to_archive(store: TableStore, batch: DataFrame, batch_key: str) -> DataFrame:
    """Append a batch of fetches to the archive table of ``store``: the first fetch of each
    id not yet archived. The commit records ``batch_key``, so appending the same batch
    again adds nothing. Returns the rows this call appended."""
    spark = batch.sparkSession
    last = store.last_commit()
    keys = list((last or {}).get("batch_keys", []))
    empty = spark.createDataFrame([], MATCH_LOG_SCHEMA)
    if batch_key in keys:
        return empty
    number = 0 if last is None else last["number"] + 1
    folders = list((last or {}).get("appended", {}).get("archive", []))
    archive = store.read("archive", MATCH_LOG_SCHEMA)
    new = first_fetches(batch) if archive is None else ingest.append_new_logs(archive, batch)
    folders.append(store.write("archive", number, new))
    store.commit(number, dict((last or {}).get("tables", {})), {"archive": folders},
                 {"batch_keys": keys + [batch_key]})
    return spark.read.schema(MATCH_LOG_SCHEMA).parquet(folders[-1])


def run_stream(stream: DataFrame, handler, checkpoint: str, trigger: str | None = None):
    """Run ``handler(batch_df, batch_id)`` over ``stream``. With ``trigger=None`` the query
    processes everything available and stops; otherwise it runs every ``trigger``
    (for example ``"300 seconds"``) until stopped. Returns the streaming query, on which to wait for its end or its error."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    query = writer.start()
    if trigger is None:
        query.awaitTermination()
    return query


def file_stream(spark: SparkSession, source: str, schema: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in the folder ``source``, oldest first;
    ``pattern`` keeps only file names matching a glob."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def maintain_stats(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                   pattern: str | None = None, max_files_per_trigger: int | None = None,
                   trigger: str | None = None, edits: bool = False) -> StatsMaintainer:
    """Stream landed match-log Parquet files in ``source`` into the store at ``store_root``.
    With ``edits`` the latest version of each match counts, else the first."""
    maintainer = (EditsMaintainer if edits else StatsMaintainer)(spark, store_root)
    stream = file_stream(spark, source, MATCH_LOG_SCHEMA, pattern, max_files_per_trigger)
    maintainer.query = run_stream(stream, maintainer.apply, checkpoint, trigger)
    return maintainer


class PendingIdPlanner:
    """Per batch of listing responses: pending fetch ids and unusable responses."""

    def __init__(self, spark: SparkSession, store_root: str, logs: DataFrame):
        self.spark = spark
        self.store = TableStore(spark, store_root)
        self.logs = logs

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last = self.store.last_commit()
        if last is not None and last.get("batch_id", -1) >= batch_id:
            return
        number = 0 if last is None else last["number"] + 1
        appended = {t: list((last or {}).get("appended", {}).get(t, []))
                    for t in ("pending", "listing_errors")}
        appended["pending"].append(
            self.store.write("pending", number, ingest.pending_log_ids(batch, self.logs)))
        appended["listing_errors"].append(
            self.store.write("listing_errors", number, listing_errors(batch)))
        self.store.commit(number, {}, appended, {"batch_id": batch_id})


def stream_pending_ids(spark: SparkSession, source: str, logs: DataFrame, store_root: str,
                       checkpoint: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None,
                       trigger: str | None = None) -> PendingIdPlanner:
    """Stream landed listing-response files in ``source``; ``logs`` is the archive."""
    planner = PendingIdPlanner(spark, store_root, logs)
    stream = file_stream(spark, source, LISTING_SCHEMA, pattern, max_files_per_trigger)
    planner.query = run_stream(stream, planner.apply, checkpoint, trigger)
    return planner


class ArchiveExtractor:
    """Per batch of landed zip files: members into the sharded layout, errors reported."""

    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.store = TableStore(spark, store_root)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last = self.store.last_commit()
        if last is not None and last.get("batch_id", -1) >= batch_id:
            return
        number = 0 if last is None else last["number"] + 1
        appended = {t: list((last or {}).get("appended", {}).get(t, []))
                    for t in ("texts", "archive_errors")}
        members = cut_lineage(zips.extract_log_archives(batch), "members")  # unzipped once
        folder = self.store.folder("texts", number)
        zips.write_sharded(members, folder)
        appended["texts"].append(folder)
        appended["archive_errors"].append(self.store.write(
            "archive_errors", number,
            members.where(F.col("error").isNotNull()).select("path", "id", "error")))
        self.store.commit(number, {}, appended, {"batch_id": batch_id})

    def result(self) -> DataFrame:
        """(path, member, id, log_path, error) over all committed batches."""
        texts = self.store.read("texts", "id bigint, member string, path string, "
                                         "shard_parent string, shard_leaf string")
        errors = self.store.read("archive_errors", "path string, id bigint, error string")
        out = []
        if texts is not None:
            out.append(texts.select(
                "path", "member", "id",
                F.concat_ws("/", "shard_parent", "shard_leaf", "member").alias("log_path"),
                F.lit(None).cast("string").alias("error")))
        if errors is not None:
            out.append(errors.select("path", F.lit(None).cast("string").alias("member"), "id",
                                     F.lit(None).cast("string").alias("log_path"), "error"))
        if not out:
            return self.spark.createDataFrame(
                [], "path string, member string, id bigint, log_path string, error string")
        result = out[0]
        for extra in out[1:]:
            result = result.unionByName(extra)
        return result


def stream_extract_archives(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                            pattern: str | None = None, max_files_per_trigger: int | None = None,
                            trigger: str | None = None) -> ArchiveExtractor:
    """Stream landed zip-file tables in ``source`` into the sharded text layout."""
    extractor = ArchiveExtractor(spark, store_root)
    stream = file_stream(spark, source, ARCHIVE_FILE_SCHEMA, pattern, max_files_per_trigger)
    extractor.query = run_stream(stream, extractor.apply, checkpoint, trigger)
    return extractor
