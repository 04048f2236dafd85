"""Web archives with a two-level capture index.

Pages become WARC records, one gzip member each. A page whose payload equals an earlier one's
becomes a revisit record that refers to it. The index lists every capture under its URL key,
the host's labels in reverse order followed by the rest, so a site's captures lie together.
Sorted lines are compressed in blocks, and a sparse directory holds each block's first key and
place. A lookup binary-searches the directory, reads only the blocks that can hold its keys,
and then only the byte ranges of the records found.
"""

from __future__ import annotations

import gzip
import json
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.llm.files import create, open_file
from fragledger.llm.runtime import bounded_batches, shared_folder, ship, stored

ship(__name__)

SMALLEST_REVISIT = 100
BLOCK_LINES = 1000
# Neighbouring records are read together up to this many bytes.
READ_AHEAD = 4 << 20

CAPTURE = "key string, file string, offset long, length long"
BLOCK = "shard string, first string, last string, offset long, length long"
RECORD = ("key string, record_id string, record_type string, refers_to string, url string, "
          "payload_bytes long, payload_digest string, payload binary")


# Archived bytes that one task looks up and reads.
TASK_BYTES = 32 << 20


@dataclass
class Archive:
    """Where an archive's index is, one row per shard with its first and last key, and into how
    many tasks reading all of the archive should be split."""
    shards: DataFrame
    tasks: int


def url_key(url: Column) -> Column:
    """``http://www.Example.com/a?b`` becomes ``com,example,www)/a?b``. Null becomes empty."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise(url)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    labels = F.reverse(F.split(F.lower(host), r"\."))
    return F.concat(F.array_join(labels, ","), F.lit(")"), F.substr(rest, F.char_length(host) + 1))


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (id, url, html) with each payload's digest, and ``refers_to``: for payloads of
    at least ``SMALLEST_REVISIT`` bytes that several pages share, the smallest of their ids, on
    all pages but that one."""
    marked = pages.select("id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    large = marked.where(F.octet_length("html") >= SMALLEST_REVISIT).select("id", "digest")
    firsts = stored(large.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last"))
                    .where("refers_to != last").select("digest", "refers_to"), "first-captures")
    revisits = stored(large.join(firsts, "digest").where("id != refers_to").distinct(), "revisits")
    return marked.join(revisits, ["id", "digest"], "left")


def record(page: dict, date: str) -> bytes:
    """A page as a compressed WARC record. A revisit has the headers, but no payload."""
    payload = (page["html"] or "").encode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = page["refers_to"] is not None
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{page['id']}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{page['digest']}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe=':/?#[]@!$&()*+,;=~-._')}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict:
    """The fields of a compressed record; a revisit's payload is null."""
    content = gzip.decompress(member)
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    name = lambda field: fields[field][len("<urn:page:"):-1] if field in fields else None
    response = fields["WARC-Type"] == "response"
    return {"record_id": name("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": name("WARC-Refers-To"),
            "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
            "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": payload if response else None}


def arrow(rows: list[dict], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(columns.items())))


TEXT, LONG = pa.string(), pa.int64()
CAPTURE_TYPES = {"key": TEXT, "file": TEXT, "offset": LONG, "length": LONG}
BLOCK_TYPES = {"shard": TEXT, "first": TEXT, "last": TEXT, "offset": LONG, "length": LONG}
RECORD_TYPES = {"key": TEXT, "record_id": TEXT, "record_type": TEXT, "refers_to": TEXT, "url": TEXT,
                "payload_bytes": LONG, "payload_digest": TEXT, "payload": pa.binary()}


def write_archive(pages: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url",
                  html: str = "html", date: str | None = None) -> Archive:
    """Write a record for every row of ``pages``, and the index, under ``folder``.

    The default folder is a new one in the session's shared storage. A null payload is an empty
    one; a null URL has the key ``)``. Repeated rows each have a record. Other columns are not
    archived. An empty table gives an archive without captures.
    """
    spark = pages.sparkSession
    bounded_batches(spark)
    folder = folder or shared_folder(spark, "archive")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_revisits(pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html")))

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, offset = None, None, 0
        for batch in batches:
            if stream is None:
                path, stream = create(folder, "records")
            found = []
            for page in batch.to_pylist():
                member = record(page, date)
                stream.write(member)
                found.append({"key": page["key"], "file": path, "offset": offset, "length": len(member)})
                offset += len(member)
            yield arrow(found, CAPTURE_TYPES)
        if stream is not None:
            stream.close()

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, offset, lines, blocks = None, None, 0, [], []

        def flush() -> None:
            nonlocal offset, lines
            member = gzip.compress("\n".join(map(json.dumps, lines)).encode(), 6, mtime=0)
            stream.write(member)
            blocks.append((lines[0][0], lines[-1][0], offset, len(member)))
            offset, lines = offset + len(member), []

        for batch in batches:
            if stream is None and batch.num_rows:
                path, stream = create(folder, "index")
            for line in zip(*(batch.column(name).to_pylist() for name in CAPTURE_TYPES)):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    flush()
        if stream is not None:
            if lines:
                flush()
            directory = gzip.compress(json.dumps([(b[0], b[2], b[3]) for b in blocks]).encode(), mtime=0)
            stream.write(directory + struct.pack("<q", len(directory)))
            stream.close()
            yield arrow([{"shard": path, "first": blocks[0][0], "last": blocks[-1][1],
                          "offset": offset, "length": len(directory)}], BLOCK_TYPES)

    captures = stored(rows.withColumn("key", url_key(F.col("url"))).mapInArrow(write_records, CAPTURE), "captures")
    order = ["key", "file", "offset"]
    size = captures.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    shards = captures.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(write_blocks, BLOCK)
    return Archive(stored(shards, "shards"), tasks)


def find(blocks: list, key: str) -> range:
    """The blocks that may hold a key: from the last that begins before it to the last that
    begins with it at most. ``blocks`` is a sorted directory of (first key, offset, length)."""
    first = lambda block: block[0]
    return range(max(0, bisect_left(blocks, key, key=first) - 1), bisect_right(blocks, key, key=first))


def lookup(archive: Archive, urls: DataFrame, url: str = "url") -> DataFrame:
    """The records of all captures of ``urls``, in the columns of ``RECORD``.

    Each URL counts once, however often it is asked for; URLs without a capture have no row. A
    null URL finds the pages archived without one. The list of shards, one row for each
    partition of the index, is the only thing that every task holds.
    """
    spark = urls.sparkSession
    bounded_batches(spark)
    shards = sorted((r["first"], r["last"], r["shard"]) for r in archive.shards.collect())
    firsts, lasts = [s[0] for s in shards], [s[1] for s in shards]

    def choose_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield arrow([{"shard": shards[i][2], "key": key} for key in batch.column("key").to_pylist()
                         for i in range(bisect_left(lasts, key), bisect_right(firsts, key))],
                        {"shard": TEXT, "key": TEXT})

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, file, blocks, held, lines, keys = None, None, [], None, [], []
        for batch in batches:
            for name, key in zip(batch.column("shard").to_pylist(), batch.column("key").to_pylist()):
                if name != shard:
                    shard, file, held = name, open_file(name), None
                    end = file.size() - 8
                    size, = struct.unpack("<q", file.read_at(8, end))
                    blocks = json.loads(gzip.decompress(file.read_at(size, end - size)))
                for i in find(blocks, key):
                    if i != held:
                        _, offset, length = blocks[i]
                        text = gzip.decompress(file.read_at(length, offset)).decode()
                        lines, held = [json.loads(line) for line in text.split("\n")], i
                        keys = [line[0] for line in lines]
                    found = lines[bisect_left(keys, key):bisect_right(keys, key)]
                    if found:
                        yield arrow([dict(zip(CAPTURE_TYPES, line)) for line in found], CAPTURE_TYPES)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, held, begin = None, None, b"", 0
        for batch in batches:
            rows, size_of_rows = [], 0
            for capture in batch.to_pylist():
                if capture["file"] != path:
                    path, file, held = capture["file"], open_file(capture["file"]), b""
                low, size = capture["offset"], capture["length"]
                if not begin <= low <= low + size <= begin + len(held):
                    begin, held = low, file.read_at(max(size, READ_AHEAD), low)
                rows.append({"key": capture["key"]} | parse_record(held[low - begin:low - begin + size]))
                size_of_rows += rows[-1]["payload_bytes"]
                if size_of_rows > READ_AHEAD:
                    yield arrow(rows, RECORD_TYPES)
                    rows, size_of_rows = [], 0
            yield arrow(rows, RECORD_TYPES)

    keys = urls.select(url_key(F.col(url)).alias("key")).distinct()
    placed = keys.mapInArrow(choose_shards, "shard string, key string")
    captures = (placed.repartitionByRange(archive.tasks, "shard", "key").sortWithinPartitions("shard", "key")
                .mapInArrow(search_blocks, CAPTURE))
    return (captures.repartitionByRange(archive.tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read_records, RECORD))
