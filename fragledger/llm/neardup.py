"""Near-duplicate documents by DartMinHash signatures, banded joins and exact verification.

A document is a weighted set of word shingles. Every shingle has its own hashed sequence of
darts, thrown at the plane of weight and rank; a dart hits the document if it lands under the
shingle's weight. Each dart belongs to one coordinate of the signature, and a coordinate keeps
its earliest hit. Two signatures then agree in a coordinate with the probability of the
documents' weighted Jaccard similarity, and only darts early enough to matter are thrown, so
a long document costs about one hash a shingle, not one for every coordinate.

Documents whose signatures agree in a whole band are candidates. In each band's bucket every
document is compared with one leader, never with all others, and then once more with another
if the bucket's documents are still apart. Documents of buckets that are apart even then go
through an exact join on their rarest shingles, which finds every link that the leaders
missed. Links are verified on the full shingle sets, and connected documents form a class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.llm.runtime import bounded_batches, ship, stored
from fragledger.llm.textbytes import ALNUM, BASE, LOWER, hashes, mix, pieces, spans, windows
from fragledger.operators.components import connected_components
from fragledger.session import Workspace

ship(__name__)

SHINGLE = 5
BANDS, ROWS = 42, 6  # a pair of similarity 0.8 shares no band with probability 3e-6
SIMILARITY = 0.8
DARTS_PER_CELL = 4.0
# Shingles are counted in CELLS cells, dealt over SLICES rows. Sizes of sets are told apart in
# steps of STEP.
CELLS, SLICES = 1 << 20, 256
STEP = 1.05


def shingle_sets(column: pa.Array, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingles, counts, offsets): each text's distinct hashed ``n``-word shingles, and how
    often it has them. A text of fewer words, but not none, is one shingle."""
    sets, counts = [], []
    for data, offsets in pieces(column):
        data = LOWER[data]
        starts, ends, first = spans(data, offsets, ALNUM)
        words = hashes(data, starts, ends)
        grams = windows(words, n)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            own = grams[low:high - n + 1] if high - low >= n else windows(words[low:high],
                                                                          max(1, high - low))
            found, times = np.unique(own, return_counts=True)
            sets.append(found)
            counts.append(times)
    ends = np.cumsum([0, *map(len, sets)])
    if not sets:
        return np.empty(0, np.uint64), np.empty(0, np.int64), ends
    return np.concatenate(sets), np.concatenate(counts), ends


def uniform(h: np.ndarray) -> np.ndarray:
    """Hashes as numbers over 0 and up to 1."""
    return ((h >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def throw_darts(items: np.ndarray, weights: np.ndarray, sets: np.ndarray, reach: np.ndarray,
                size: int, best: np.ndarray) -> None:
    """Lower ``best[set, coordinate]`` to the earliest dart that hits, of ranks up to ``reach``.

    The plane above a shingle is cut into cells with ``DARTS_PER_CELL`` darts each on average:
    layers of weight (0-1, 1-2, 2-4, ...) by stretches of rank that double in length. Darts of
    a cell depend on the shingle and the cell alone, so all documents see the same ones. An
    entry of ``best`` has the dart's rank in its upper half and the dart's name in its lower.
    """
    step = DARTS_PER_CELL / size
    layer, low_weight = 0, 0.0
    while (high := weights > low_weight).any():
        thick = max(1.0, low_weight)
        stretch, low_rank, long = 0, 0.0, step
        while (at := np.flatnonzero(high & (reach[sets] > low_rank))).size:
            streams = int(thick) << stretch
            cell = np.repeat(at, streams)
            name = (np.tile(np.arange(streams, dtype=np.uint64), len(at))
                    + np.uint64(((layer << 8) + stretch) << 40))
            seed = mix(items[cell] ^ mix(name + BASE))
            rank = np.full(len(cell), low_rank)
            last = np.minimum(reach[sets[cell]], low_rank + long)
            while len(cell):
                seed = seed + BASE
                dart = mix(seed)
                rank = rank - np.log(uniform(dart)) * (long / DARTS_PER_CELL)
                alive = rank <= last
                cell, seed, rank, last, dart = (x[alive] for x in (cell, seed, rank, last, dart))
                place = mix(dart + BASE)
                height = low_weight + thick * uniform(mix(place))
                hit = height <= weights[cell]
                coordinate = (place[hit] >> np.uint64(33)).astype(np.int64) % size
                early = rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64)
                np.minimum.at(best, (sets[cell[hit]] * size + coordinate),
                              (early << np.uint64(32)) | (dart[hit] & np.uint64(0xFFFFFFFF)))
            low_rank, long, stretch = low_rank + long, long * 2, stretch + 1
        low_weight, layer = low_weight + thick, layer + 1


def signatures(items: np.ndarray, weights: np.ndarray, offsets: np.ndarray,
               size: int = BANDS * ROWS) -> np.ndarray:
    """Signature of each weighted set, ``size`` 32-bit values; empty sets have zeros.

    Darts are first thrown up to the rank by which every coordinate is likely hit; sets with a
    coordinate left open throw on up to twice that rank.
    """
    n = len(offsets) - 1
    sets = np.repeat(np.arange(n), np.diff(offsets))
    total = np.bincount(sets, weights, n)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    best = np.full(n * size, none)
    reach = np.where(total > 0, (np.log(size) + 4) / np.maximum(total, 1e-300), 0)
    open_sets = total > 0
    while open_sets.any():
        mine = open_sets[sets]
        throw_darts(items[mine], weights[mine], sets[mine], reach, size, best)
        open_sets = (best.reshape(n, size) == none).any(axis=1) & (total > 0)
        reach = reach * 2
    best[best == none] = 0
    return (best & np.uint64(0xFFFFFFFF)).reshape(n, size)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.zeros((len(signature), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys * BASE + signature[:, row::rows])
    return keys


def lists(values: np.ndarray, ends: np.ndarray, of: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, of))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets are at least as similar as asked."""
    shared = F.size(F.array_intersect("left", "right"))
    alike = shared >= similarity * (F.size("left") + F.size("right") - shared)
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .where(alike).select("a", "b").distinct())


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``sets`` fall into each of ``CELLS`` cells."""
    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            total += np.bincount(values.view(np.uint32) % CELLS, minlength=CELLS)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()),
                 lists(total, np.arange(SLICES + 1) * (CELLS // SLICES), pa.int64())], ["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return pa.table({"slice": table["slice"][:1],
                         "counts": lists(counts.sum(axis=0), np.array([0, counts.shape[1]]), pa.int64())})

    schema = "slice int, counts array<bigint>"
    total = np.zeros((SLICES, CELLS // SLICES), np.int64)
    for row in sets.select("shingles").mapInArrow(count, schema).groupBy("slice").applyInArrow(
            add, schema).collect():
        total[row["slice"]] = row["counts"]
    return total.ravel()


def prefixes(column: pa.Array, counts: np.ndarray, similarity: float) -> tuple[pa.Array, pa.Array]:
    """(as the smaller, as the larger): the keys by which a set meets similar ones in either role,
    each with the number of its shingles from that place on.

    All sets order their shingles alike, the rarest first. A pair's first shared shingle then
    stands so early in both that enough shingles follow to make them similar. A key is a
    shingle with the smaller set's step of size; the larger set has one for each step that is
    in reach from that place, so frequent shingles, which stand late, meet few sets or none.
    """
    ratio = similarity / (1 + similarity)
    sides = [([], [], [0]), ([], [], [0])]

    def step(size: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(size, 1)) / np.log(STEP) + 1e-9).astype(np.int64)

    values, ends = column.flatten().to_numpy(zero_copy_only=False).view(np.uint32), column.offsets.to_numpy()
    for low, high in zip((ends[:-1] - ends[0]).tolist(), (ends[1:] - ends[0]).tolist()):
        own, n = values[low:high], high - low
        own = own[np.lexsort((own, counts[own % CELLS]))].astype(np.uint64)
        rest = n - np.arange(n)
        small = np.flatnonzero(rest >= 2 * ratio * n - 1e-6)
        most = np.minimum(rest / ratio - n, n) + 1e-6
        large = np.flatnonzero(most >= similarity * n - 1e-6)
        first, last = step(np.array([np.ceil(similarity * n - 1e-6)]))[0], step(most[large])
        times = np.maximum(last - first + 1, 0)
        place = np.repeat(large, times)
        steps = first + np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times)
        for (keys, left, stops), at, size in ((sides[0], small, step(np.full(len(small), n))),
                                              (sides[1], place, steps)):
            keys.append(mix(own[at] ^ mix(size.astype(np.uint64) + BASE)))
            left.append(rest[at])
            stops.append(stops[-1] + len(at))
    return tuple(pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)),
         pa.array(np.concatenate([np.empty(0, np.int64), *left]).astype(np.int32))], ["key", "rest"]))
        for keys, left, stops in sides)


def missed_links(work: Workspace, apart: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All links (a, b) between nodes of ``apart`` (node, root) that have different roots.

    Most nodes under a frequent key usually have one root already, the key's main root. Only
    the other nodes are joined with all, so a large group costs no pairs within itself.
    """
    own = work.store(sets.join(apart, "node"), "apart-sets")
    counts = own.sparkSession.sparkContext.broadcast(shingle_counts(own))
    side = "array<struct<key:bigint,rest:int>>"

    @F.arrow_udf(f"struct<smaller:{side},larger:{side}>")
    def placed(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(prefixes(column, counts.value, similarity), ["smaller", "larger"])

    placed_sets = work.store(own.select("node", "root", F.size("shingles").alias("size"),
                                        placed("shingles").alias("p")), "prefixes")
    members = apart.groupBy("root").count()
    keyed = placed_sets.join(members, "root").select("node", "root", "size", "count", "p")
    both = [keyed.select("node", "root", "size", "count", F.explode(f"p.{name}").alias("at"))
            .select("node", "root", "size", "count", "at.*") for name in ("smaller", "larger")]
    ends = both[0].select("key", "root", "count").union(both[1].select("key", "root", "count"))
    split = work.store(ends.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max_by("root", "count").alias("main"))
        .where("low != high").select("key", "main"), "split-keys")
    smaller, larger = (work.store(side.join(split, "key").drop("count"), "side") for side in both)
    alike = F.expr("s.key = l.key AND s.root != l.root AND (s.size < l.size OR s.size = l.size AND s.node < l.node)")
    needed = similarity / (1 + similarity) * (F.col("s.size") + F.col("l.size")) - 1e-6
    pairs = [left.alias("s").join(right.alias("l"), alike & (F.least("s.rest", "l.rest") >= needed))
             .select(F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b"))
             for left, right in ((smaller.where("root != main"), larger),
                                 (smaller.where("root = main"), larger.where("root != main")))]
    pairs = work.store(pairs[0].union(pairs[1]).distinct(), "pairs")
    return work.store(verified(pairs, sets, similarity), "missed")


def regrouped(roots: DataFrame, links: DataFrame) -> DataFrame:
    """(node, root) after ``links`` joined groups of ``roots``; only the links between groups
    are worked on. Nodes that were in no group before are added."""
    old = roots.select("node", "root")
    ends = [old.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab"]
    between = (links.join(ends[0], "a", "left").join(ends[1], "b", "left")
               .select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))
    merged = connected_components(between)
    now = old.join(merged.select(F.col("node").alias("root"), F.col("root").alias("into")), "root", "left")
    now = now.select("node", F.coalesce("into", "root").alias("root"))
    return now.union(merged.join(old, "node", "left_anti"))


def linked(members: DataFrame, buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(node, root) of all nodes that have a link.

    First each bucket's nodes are compared with its smallest one, then those of buckets that
    still span several groups with the one that has most links. All pairs that are left in
    such buckets are then searched for links at once. Tables written on the way are deleted.
    """
    work = Workspace(members.sparkSession, "links")
    pairs = work.store(members.join(buckets, "bucket").where("node != leader")
                       .select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
    links = work.store(verified(pairs, sets, similarity), "verified")
    roots = connected_components(links)
    for leading in (True, False):
        degree = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").count()
        placed = work.store(members.join(roots, "node", "left").join(degree, "node", "left")
                            .select("bucket", "node", F.coalesce("root", "node").alias("root"),
                                    F.coalesce("count", F.lit(0)).alias("links")), "placed")
        split = work.store(placed.groupBy("bucket").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.max_by("node", "links").alias("leader"),
            F.max_by("root", "links").alias("leader_root"))
            .where("low != high").select("bucket", "leader", "leader_root"), "split")
        if split.isEmpty():
            break
        if leading:
            again = (placed.join(split, "bucket").where("root != leader_root")
                     .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")))
            again = work.store(again.distinct().join(pairs, ["a", "b"], "left_anti"), "pairs")
            more = work.store(verified(again, sets, similarity), "verified")
        else:
            apart = work.store(placed.join(split, "bucket", "left_semi").select("node", "root").distinct(), "apart")
            more = missed_links(work, apart, sets, similarity)
        if not more.isEmpty():
            roots = work.store(regrouped(roots, more), "roots")
        links = links.union(more)
    found = stored(roots, "roots")
    work.drop()
    return found


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY, shingle: int = SHINGLE, bands: int = BANDS,
                    rows: int = ROWS, by_count: bool = False) -> DataFrame:
    """(key, class_id) per row of ``documents``; class_id is the smallest key in its class.

    Documents are linked if their ``shingle``-word sets have a Jaccard similarity of at least
    ``similarity``; with ``by_count`` a shingle weighs as often as it occurs, else 1. Equal texts
    always share a class, blank ones too. Null texts and texts without words are near no other
    text. A row with a null text or key is a class of its own, named by its key. Rows that
    repeat a key are one document with several texts. Other columns are ignored.
    """
    bounded_batches(documents.sparkSession)

    def weighed(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        items, counts, ends = shingle_sets(column, shingle)
        return items, counts if by_count else np.ones(len(items)), ends

    @F.arrow_udf("array<bigint>")
    def banded(column: pa.Array) -> pa.Array:
        items, weights, ends = weighed(column)
        keys = band_keys(signatures(items, weights, ends, bands * rows), bands, rows)
        own = np.diff(ends) > 0
        return lists(keys[own].ravel().view(np.int64), np.append(0, np.cumsum(own)) * bands, pa.int64())

    @F.arrow_udf("array<int>")
    def expanded(column: pa.Array) -> pa.Array:
        items, weights, ends = weighed(column)
        times = weights.astype(np.int64)  # a shingle that weighs n is n different elements
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        values = (mix(np.repeat(items, times) + nth.astype(np.uint64)) >> np.uint64(32))
        return lists(values.astype(np.uint32).view(np.int32),
                     np.append(0, np.cumsum(times))[ends], pa.int32())

    source = documents.select(F.col(key).alias("node"), F.col(text).alias("text"))
    known = source.where("node IS NOT NULL AND text IS NOT NULL")
    digest = F.unhex(F.sha2("text", 256))
    work = Workspace(documents.sparkSession, "near-duplicates")
    signed = stored(known.select("node", digest.alias("digest"), banded("text").alias("bands")), "signed")
    texts = stored(signed.groupBy("digest").agg(F.min(F.struct("node", "bands")).alias("t"))
                   .select("digest", "t.*"), "texts")
    placed = texts.select("node", F.explode("bands").alias("bucket"))
    buckets = work.store(placed.groupBy("bucket").agg(F.min("node").alias("leader"),
                                                      F.max("node").alias("last"))
                         .where("leader != last").drop("last"), "buckets")
    members = work.store(placed.join(buckets, "bucket", "left_semi"), "members")
    wanted = members.select("node").distinct()
    sets = work.store(known.join(wanted, "node", "left_semi").distinct()
                      .select("node", expanded("text").alias("shingles")), "shingle-sets")
    roots = linked(members, buckets, sets, similarity)
    work.drop()
    copies = texts.select("digest", F.col("node").alias("first"))
    classes = (signed.select("node", "digest").join(copies, "digest")
               .join(roots.withColumnRenamed("node", "first"), "first", "left")
               .groupBy("node").agg(F.min(F.coalesce("root", "first")).alias("class_id")))
    return (source.select("node").join(classes, "node", "left")
            .select(F.col("node").alias(key), F.coalesce("class_id", "node").alias("class_id")))
