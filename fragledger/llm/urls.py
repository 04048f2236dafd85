"""URL filter: rules in a sorted array of digests, probed by vectorised binary search.

A rule is a host and the beginning of a path. It fits that host and its subdomains. Rules are
stored in the order of their 64-bit xxhash, in Arrow files that tasks map into memory, so lists
far larger than a worker's memory can be searched. For every URL only those of its host
suffixes and path beginnings are probed whose shape some rule has. A digest that matches is
confirmed against the stored rule text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.llm.files import create, memory_map
from fragledger.llm.runtime import bounded_batches, shared_folder, ship, stored

ship(__name__)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES_PER_FILE = 2_000_000
STORED = pa.schema([("digest", pa.uint64()), ("rule", pa.large_string()), ("verdict", pa.large_string())])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path; both empty without a ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def build_rules(rules: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rules (host, path, verdict) as sorted digest arrays; returns one row per file with
    its path and the shapes, (host labels, path characters), of its rules.

    A null path is an empty one; rules without a host are left out. Of equal rules with
    different verdicts, ``block`` wins.
    """
    spark = rules.sparkSession
    bounded_batches(spark)
    folder = folder or shared_folder(spark, "url-rules")
    host = F.translate("host", UPPER, LOWER)
    single = (rules.where("host != ''").select(
        F.concat(host, F.coalesce("path", F.lit(""))).alias("rule"), "verdict",
        F.struct(F.size(F.split("host", r"\.")).alias("labels"),
                 F.char_length(F.coalesce("path", F.lit(""))).alias("characters")).alias("shape"))
        .groupBy("rule").agg(F.max("verdict").alias("verdict"), F.first("shape").alias("shape"))
        .withColumn("digest", F.xxhash64("rule")))
    single = stored(single, "rules")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
        if tables:
            table = pa.concat_tables(tables)
            digest = table["digest"].to_numpy().view(np.uint64)
            order = np.argsort(digest)
            path, stream = create(folder, "rules")
            columns = [pa.array(digest[order])] + [
                table[name].take(pa.array(order)).combine_chunks().cast(pa.large_string())
                for name in ("rule", "verdict")]
            with stream, pa.ipc.new_file(stream, STORED) as file:
                file.write_batch(pa.record_batch([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c
                                                  for c in columns], schema=STORED))
            shapes = {(s["labels"], s["characters"]) for s in table["shape"].to_pylist()}
            yield pa.RecordBatch.from_pylist(
                [{"file": path, "shapes": [{"labels": a, "characters": b} for a, b in sorted(shapes)]}],
                pa.schema([("file", pa.string()), ("shapes", pa.list_(pa.struct(
                    [("labels", pa.int32()), ("characters", pa.int32())])))]))

    files = max(1, -(-single.count() // RULES_PER_FILE))
    return stored(single.repartition(files, "digest").mapInArrow(
        write, "file string, shapes array<struct<labels:int,characters:int>>"), "rule-files")


def probe(digests: np.ndarray, rules: pa.Array, wanted: np.ndarray, texts: list[str]) -> np.ndarray:
    """Place of each wanted rule in the sorted digests, or -1. Equal digests of different rules
    are told apart by the rule's text."""
    out = np.full(len(wanted), -1)
    low = np.searchsorted(digests, wanted)
    for i in np.flatnonzero(low < len(digests)):
        at = low[i]
        while at < len(digests) and digests[at] == wanted[i]:
            if rules[at].as_py() == texts[i]:
                out[i] = at
                break
            at += 1
    return out


def judge(urls: DataFrame, rule_files: DataFrame, key: str = "page_id", url: str = "url",
          default: str = "allow") -> DataFrame:
    """(key, host, path, rule, verdict) per row of ``urls``: the longest rule that fits and its
    verdict, or null and ``default``. Of rules equally long, the one with the longer host wins.

    Null URLs and those without a ``://`` fit no rule. Repeated rows are each judged; other
    columns are ignored.
    """
    bounded_batches(urls.sparkSession)
    listed = rule_files.collect()
    files = [r["file"] for r in listed]
    shapes = sorted({(s["labels"], s["characters"]) for r in listed for s in r["shapes"]})

    @F.arrow_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = [pa.ipc.open_file(memory_map(path)).get_batch(0) for path in files]
        for hosts, paths in batches:
            owner, texts, hosts_of = [], [], []
            for i, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist())):
                labels = host.split(".") if host else []
                for n, characters in shapes:
                    if n <= len(labels) and characters <= len(path):
                        suffix = ".".join(labels[-n:])
                        owner.append(i)
                        hosts_of.append(len(suffix))
                        texts.append(suffix + path[:characters])
            wanted = np.array([xxhash.xxh64_intdigest(t.encode(), 42) for t in texts], np.uint64)
            best: dict[int, tuple] = {}
            for table in tables:
                rules, verdicts = table.column("rule"), table.column("verdict")
                places = probe(table.column("digest").to_numpy(), rules, wanted, texts)
                for j in np.flatnonzero(places >= 0).tolist():
                    found = (len(texts[j]), hosts_of[j], texts[j], verdicts[int(places[j])].as_py())
                    best[owner[j]] = max(best.get(owner[j], found), found)
            chosen = [best.get(i, (0, 0, None, default)) for i in range(len(hosts))]
            yield pa.StructArray.from_arrays([pa.array([c[2] for c in chosen], pa.string()),
                                              pa.array([c[3] for c in chosen], pa.string())],
                                             ["rule", "verdict"])

    host, path = host_and_path(F.col(url))
    parts = urls.select(F.col(key), host.alias("host"), path.alias("path"))
    return (parts.withColumn("judged", judged("host", "path"))
            .select(key, "host", "path", "judged.rule", "judged.verdict"))
