"""Benchmark decontamination: where documents repeat passages of benchmark items.

Every run of ``size`` consecutive item words is a window. A document contains a window only
if it contains the window's rarest word, so documents are joined with the windows on that one
word, counted over all documents. Position bounds drop candidates that would not fit into the
document, and comparing the words settles the rest. All steps are built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.llm.runtime import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Windows or words broadcast at once. Longer lists are joined block by block, so that no
# document's words are ever shuffled.
BLOCK = 200_000


def words(text: Column) -> Column:
    """The words of a text: digits, letters and characters beyond ASCII. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS, -1), "")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def blocks(table: DataFrame, column: str) -> list[DataFrame]:
    """A stored table in parts of about ``BLOCK`` rows, marked for broadcasting."""
    n = max(1, ceil(table.count() / BLOCK))
    return [F.broadcast(table.where(F.pmod(F.xxhash64(column), F.lit(n)) == i)) for i in range(n)]


def item_windows(benchmark: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """(window, items): the distinct windows of all items, each with the items that have it.
    An item of fewer words, but not none, is one window."""
    tokens = benchmark.select(F.col(item).cast("string").alias("item"),
                              words(lower_ascii(F.col(text))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return (tokens.where(F.size("words") > 0)
            .select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), size).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def rarest_words(documents: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    """``windows`` with the key and the place of each window's rarest word in ``documents``.
    The counts cover every document; ties go to the longer word."""
    used = stored(windows.select(F.explode("window").alias("word"))
                  .select(F.lower("word").alias("key")).distinct(), "item-words")
    spoken = (documents.select(F.explode(words(F.col(text))).alias("word"))
              .select(F.lower("word").alias("key")))
    counts = reduce(DataFrame.unionAll, [spoken.join(part, "key").groupBy("key").count()
                                         for part in blocks(used, "key")])
    placed = (windows.select("id", F.posexplode("window").alias("place", "word"))
              .withColumn("key", F.lower("word")).join(counts, "key", "left"))
    rank = F.struct(F.coalesce("count", F.lit(0)), -F.char_length("word"), "place", "key")
    rarest = placed.groupBy("id").agg(F.min(rank).alias("rarest"))
    return windows.join(rarest.select("id", "rarest.place", "rarest.key"), "id")


def contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                  text: str = "text", item: str = "item_id", item_text: str = "text",
                  size: int = 10) -> DataFrame:
    """(key, n_words, n_hit, items) per row of ``documents``.

    ``n_hit`` counts the document's words inside any occurrence of a window, ``items`` lists
    the items with an occurring window, sorted as strings. Letters A-Z match in either case.
    Null and blank texts have no words and no hits; rows that repeat a key share the hits of
    all their texts; a null key has none. Other columns are ignored. An empty benchmark hits
    nothing, and an empty table of documents gives an empty result.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    windows = stored(item_windows(benchmark, item, item_text, size)
                     .withColumn("id", F.monotonically_increasing_id()), "item-windows")
    keyed = stored(rarest_words(source, windows, "text")
                   .select("place", F.col("key").alias("rarest"), "items",
                           F.size("window").alias("length"),
                           F.array_join("window", " ").alias("passage")), "keyed-windows")
    tokens = source.select("key", words(F.col("text")).alias("words"))
    placed = (tokens.select("key", "words", F.posexplode("words").alias("at", "word"))
              .withColumn("word", F.lower("word")))
    start, length = F.col("at") - F.col("place"), F.col("length")
    fits = (start >= 0) & (start + length <= F.size("words"))
    same = lower_ascii(F.array_join(F.slice("words", start + 1, length), " ")) == F.col("passage")
    found = reduce(DataFrame.unionAll, [
        placed.join(part, F.col("word") == F.col("rarest")).where(F.when(fits, same))
        .select("key", start.alias("start"), (start + length).alias("end"), "items")
        for part in blocks(keyed, "passage")])

    def cover(state: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], state["end"]))
        return F.struct((state["n"] + fresh).alias("n"),
                        F.greatest(state["end"], span["end"]).alias("end"))

    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    per_key = found.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.collect_set("items").alias("items")).select(
        "key", F.aggregate("spans", none, cover, lambda s: s["n"]).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return (tokens.select("key", F.size("words").cast("long").alias("n_words"))
            .join(per_key, "key", "left")
            .select(F.col("key").alias(key), "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
