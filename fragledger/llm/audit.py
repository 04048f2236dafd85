"""How quality filters interact: what each removes in every order, and its fair share overall.

Documents are counted by the set of filters that they fail. From these counts follows, for each
coalition of filters, how many documents it removes together. The difference between two
coalitions is what one filter removes at its step of an order, so no order is ever run.

A filter's fair share is its Shapley value: the weights of a linear model of the coalitions'
removals, fitted by least squares under the Shapley kernel with the constraint that the shares
add up to what all filters remove. Its normal equations are solved in rationals once, as their
left side is the same for all data; the solution is a row of whole numbers for each filter.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.llm.runtime import bounded_batches, ship, stored
from fragledger.llm.textbytes import BASE, NOT_SPACE, count_in, hashes, later, mix, owner, pieces, spans

ship(__name__)

FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT, MOST_CAPITAL_PERCENT = 50, 2
CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
SYMBOL = np.array([chr(b) in "#$%&*|" for b in range(256)])
CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])  # first bytes of UTF-8 characters


def shapley_rows(n: int) -> list[list[int]]:
    """For each of ``n`` players, the factor of each coalition's value (by bit mask) in the
    player's Shapley value times n!."""
    coalitions = range(1 << n)
    everyone = (1 << n) - 1

    def kernel(s: int) -> Fraction:
        size = s.bit_count()
        return Fraction(n - 1, comb(n, size) * size * (n - size)) if 0 < size < n else Fraction(0)

    def has(i: int, s: int) -> int:
        return s >> i & 1

    # Unknowns: the n shares and the multiplier of the constraint. The right sides are linear in
    # the coalitions' values, so each is kept as a row of factors.
    rows = [[sum(kernel(s) * has(i, s) * has(j, s) for s in coalitions) for j in range(n)] + [Fraction(1)]
            + [kernel(s) * has(i, s) for s in coalitions] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == everyone) for s in coalitions])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def text_failures(column: pa.Array) -> np.ndarray:
    """Bit mask of the filters that each text fails: 1 few words, 2 few different words,
    4 many capitals, 8 symbols."""
    out = [np.empty(0, np.int64)]
    for data, offsets in pieces(column):
        starts, ends, first = spans(data, offsets, NOT_SPACE)
        words, text = np.diff(first), owner(first, len(starts))
        again = later(mix(hashes(data, starts, ends) + mix(text.astype(np.uint64) + BASE)))
        distinct = words - np.bincount(text[again], minlength=len(words))
        capitals = count_in(CAPITAL[data], offsets)
        out.append((words < FEWEST_WORDS) + 2 * (100 * distinct < LEAST_DISTINCT_PERCENT * words)
                   + 4 * (100 * capitals > MOST_CAPITAL_PERCENT * count_in(CHARACTER[data], offsets))
                   + 8 * (count_in(SYMBOL[data], offsets) > 0))
    return np.concatenate(out)


def document_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic) per row of ``documents`` (doc_id, text, source).

    ``failed`` is a bit mask: that of ``text_failures``, and 16 if a smaller doc_id has the same
    text. A null text is empty; a null source gives the part ''. Rows without a doc_id are never
    copies. ``good`` and ``toxic`` are 1 if any label of the document says so. Other columns are
    ignored.
    """
    bounded_batches(documents.sparkSession)

    @F.arrow_udf("int")
    def failures(column: pa.Array) -> pa.Array:
        return pa.array(text_failures(column), pa.int32())

    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                                   F.unhex(F.sha2(text, 256)).alias("digest"),
                                   failures(text).alias("failed")), "failures")
    firsts = (rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("first", F.lit(True)))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (rows.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
            .select("part", (F.col("failed") + F.when(copied, 16).otherwise(0)).alias("failed"),
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))


def filter_audit(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley): one row per part, order of the filters and step of the order.

    ``failures`` (part, failed, good, toxic) has a bit mask ``failed`` with one bit for each
    letter of ``filters``. ``shapley`` is the filter's share in all removals times the number of
    orders, which is the sum of what it removes over all of them. Without rows there is no part,
    and no row.
    """
    n, everyone = len(filters), (1 << len(filters)) - 1
    counts = failures.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("all"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    def removals(column: str):
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(column)).otherwise(0))
                         for s in range(1 << n)]).alias(column)

    parts = counts.groupBy("part").agg(F.sum("all").alias("total"), *map(removals, ("all", "good", "toxic")))
    shares = F.array(*[sum((F.get("all", F.lit(s)) * factor for s, factor in enumerate(row) if factor),
                           F.lit(0).cast("long")) for row in shapley_rows(n)])
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            own = 1 << i
            steps.append(f"named_struct('filter_order', '{''.join(filters[j] for j in order)}', 'step', {step}, "
                         f"'i', {i}, 'own', {own}, 'before', {before}, 'after', {before | own})")
            before |= own
    rows = parts.withColumn("shares", shares).select("*", F.inline(F.expr(f"array({', '.join(steps)})")))
    lost = lambda column: F.get(column, "after") - F.get(column, "before")
    return rows.select(
        "part", "filter_order", "step", (F.col("total") - F.get("all", "after")).alias("kept"),
        lost("all").alias("removed"), (F.get("all", "own") - lost("all")).alias("redundant"),
        (F.get("all", F.lit(everyone)) - F.get("all", everyone - F.col("own"))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        F.get("shares", "i").alias("shapley"))
