"""Zipped text logs: unpacking, the id-sharded layout and the table of extracted members.

Unzipping is the one step Spark has no built-in for, so it runs in ``mapInArrow`` with the
standard ``zipfile`` module: each task unpacks the archives of its own partition, one at a
time, and an unreadable archive becomes an error row instead of a failed task. Everything
around it (id parsing, shard paths, joins, writes) is native Spark.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fragledger.schema import SHARD_LEAF, SHARD_PARENT

# The unzip functions run in Python workers; shipping them by value means executors need
# only the standard library and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_NAME = r"log_(\d+)\.log\.zip$"

# An event line of a text log: time, event and, if any, details.
EVENT_LINE = r"(?s)\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2} \| ([A-Z_]+)( \| .*)?\z"
TIME_CHARS, BAR_CHARS = 19, 3

MEMBER_SCHEMA = "path string, id bigint, member string, content binary, error string"
LISTING_SCHEMA = "path string, id bigint, readable boolean, members array<string>, error string"


def archive_id(path) -> Column:
    """The id in a path ending ``log_<id>.log.zip``, else NULL."""
    p = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract(p, ARCHIVE_NAME, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def _members(content: bytes | None) -> tuple[list[tuple[str, bytes]], str | None]:
    """(members with their content, error). An archive is readable if every member is; damage
    can surface as almost any exception, so each one makes the archive an error, not the job."""
    if content is None:
        return [], "no content"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [(i.filename, archive.read(i)) for i in archive.infolist() if not i.is_dir()], None
    except Exception as exc:
        return [], f"{type(exc).__name__}: {exc}"


def _archives(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for path, log_id, content in zip(*(batch.column(c).to_pylist() for c in ("path", "id", "content"))):
            yield path, log_id, *_members(content)


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("id", pa.int64()), ("member", pa.string()),
                        ("content", pa.binary()), ("error", pa.string())])
    for path, log_id, members, error in _archives(batches):
        rows = [(path, log_id, name, data, None) for name, data in members]
        if error is not None:
            rows = [(path, log_id, None, None, error)]
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("id", pa.int64()), ("readable", pa.bool_()),
                        ("members", pa.list_(pa.string())), ("error", pa.string())])
    for path, log_id, members, error in _archives(batches):
        names = None if error else [name for name, _ in members]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (
            path, log_id, error is None, names, error)))], schema)


def extract_log_archives(archives: DataFrame) -> DataFrame:
    """(path, id, member, content, error): one row per member of each readable archive;
    one error row (member and content NULL) per unreadable archive."""
    src = archives.select("path", archive_id("path").alias("id"), "content")
    return src.mapInArrow(_unzip, MEMBER_SCHEMA)


def list_log_archives(archives: DataFrame) -> DataFrame:
    """(path, id, readable, members, error) per archive. Members are read to check them, but
    only their names are returned."""
    src = archives.select("path", archive_id("path").alias("id"), "content")
    return src.mapInArrow(_list_members, LISTING_SCHEMA)


@F.arrow_udf(BooleanType())
def holds_text_log(log_id: pa.Array, content: pa.Array) -> pa.Array:
    """Whether the zip ``content`` is readable and has the text log of ``log_id`` in it."""
    found = []
    for own, data in zip(log_id, content):
        members, error = _members(data.as_py())
        found.append(error is None and f"log_{own.as_py()}.log" in (name for name, _ in members))
    return pa.array(found, pa.bool_())


def text_log_events(members: DataFrame) -> DataFrame:
    """(path, id, line, at, event, detail): every line of the extracted text logs, numbered from
    1. Lines that are no event have their whole text as ``detail``, and neither time nor event.
    Other members of the zips are left out."""
    own = F.regexp_replace(F.regexp_extract("path", ARCHIVE_NAME, 0), r"\.zip$", "")
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = (members.where((F.col("member") == own) & (F.length("content") > 0))
             .select("path", "id", F.posexplode(F.split(F.regexp_replace(text, r"\n\z", ""), "\n", -1))
                     .alias("line", "text")))
    at = F.when(F.col("text").rlike(EVENT_LINE),
                F.substring("text", 1, TIME_CHARS).try_cast("timestamp_ntz"))
    event = F.when(F.col("at").isNotNull(), F.regexp_extract("text", EVENT_LINE, 1))
    end = F.length("event") + TIME_CHARS + BAR_CHARS
    detail = F.when(F.col("event").isNull(), F.col("text")).when(
        F.length("text") > end, F.substr("text", end + BAR_CHARS + 1))
    return (lines.withColumn("at", at).withColumn("event", event)
            .select("path", "id", (F.col("line") + 1).cast("bigint").alias("line"), "at", "event",
                    detail.alias("detail")))


def shard(id_col) -> Column:
    """Two-level folder of an id: ``A/B`` with A the id rounded down to the million and B
    to the thousand, each zero-padded to at least 7 digits."""
    parent, leaf = shard_parts(id_col)
    return F.concat(parent, F.lit("/"), leaf)


def shard_parts(id_col) -> tuple[Column, Column]:
    """(A, B) parts of :func:`shard`."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    i = i.cast("bigint")
    parent = F.format_string("%07d", i - F.pmod(i, F.lit(SHARD_PARENT).cast("bigint")))
    leaf = F.format_string("%07d", i - F.pmod(i, F.lit(SHARD_LEAF).cast("bigint")))
    return parent, leaf


def log_text_paths(members: DataFrame) -> DataFrame:
    """(path, member, id, shard, log_path) for each extracted member with a known id."""
    ok = members.where(F.col("error").isNull() & F.col("id").isNotNull())
    sh = shard("id")
    return ok.select("path", "member", "id", sh.alias("shard"),
                     F.concat(sh, F.lit("/"), F.col("member")).alias("log_path"))


def write_sharded(members: DataFrame, root: str) -> None:
    """Write extracted members under ``root/shard_parent=A/shard_leaf=B/``.

    Only the shard folders present in ``members`` are replaced (dynamic partition
    overwrite), so rewriting a set of whole leaf folders never duplicates a member and
    never touches other folders. Rows are rebalanced by folder: each folder is written by
    one task, except that adaptive execution splits a folder holding an outsized share.
    """
    ok = members.where(F.col("error").isNull() & F.col("id").isNotNull())
    parent, leaf = shard_parts("id")
    (ok.select("id", "member", "path", "content",
               parent.alias("shard_parent"), leaf.alias("shard_leaf"))
     .hint("rebalance", "shard_parent", "shard_leaf")
     .sortWithinPartitions("id", "member")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard_parent", "shard_leaf").parquet(root))


def read_sharded(spark, root: str) -> DataFrame:
    """Read the sharded member table; shard columns keep their zero padding."""
    schema = ("id bigint, member string, path string, content binary, "
              "shard_parent string, shard_leaf string")
    return spark.read.schema(schema).parquet(root)
