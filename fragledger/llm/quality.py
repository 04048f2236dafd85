"""Quality classifier: averaged subword embeddings with a softmax output.

A text is the bag of its words and of its character n-grams, each hashed to one of
``BUCKETS`` learned vectors. Two vectors of their own stand for words that begin a phrase the
text already had, and for words said twice in a row; both are common in machine-made filler.
The average vector goes through a softmax over the two labels.
Vectors and output weights are learned together by stochastic gradient descent in numpy, on a
bounded sample of labelled texts. For scoring, the output layer is folded into the vectors,
which leaves one number for each bucket: texts of any length are scored at the cost of hashing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.llm.runtime import bounded_batches, ship, stored
from fragledger.llm.textbytes import (BASE, NOT_SPACE, gram_hashes, hashes, later, mix, owner,
                                      pieces, spans, sum_by, windows)

ship(__name__)

BUCKETS = 1 << 15
OWN = 2  # buckets that hold no hashed feature
GRAMS = (2, 3, 4)
PHRASE = 3
# Labelled texts that a model is fitted on at most; where there are more, a fixed random sample.
MOST_EXAMPLES = 2500


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(buckets, offsets) for each kind of feature: words and n-grams of each length, and, in
    two buckets of their own, words that begin a phrase the text already had and words that
    equal the one before."""
    starts, ends, first = spans(data, offsets, NOT_SPACE)
    words = hashes(data, starts, ends)
    text = owner(first, len(words))
    phrases = windows(words, PHRASE)
    inside = np.flatnonzero(text[:len(phrases)] == text[len(words) - len(phrases):])
    again = inside[later(mix(phrases[inside] + text[inside].astype(np.uint64) * BASE))]
    double = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
    bucket = lambda h: (h % h.dtype.type(BUCKETS - OWN)).astype(np.int64) + OWN
    kinds = [(bucket(words), first),
             (np.zeros(len(again), np.int64), np.searchsorted(again, first)),
             (np.ones(len(double), np.int64), np.searchsorted(double, first))]
    for n in GRAMS:
        grams = gram_hashes(data, n)
        whole = np.ones(len(grams), bool)  # n-grams that lie in one text
        for k in range(1, n):
            at = offsets[1:-1] - k
            whole[at[(at >= 0) & (at < len(grams))]] = False
        at = np.flatnonzero(whole)
        kinds.append((bucket(grams[at]), np.searchsorted(at, offsets)))
    return kinds


class Model:
    """Bucket vectors, output weights and biases of the two labels."""

    def __init__(self, width: int = 12, seed: int = 7):
        random = np.random.default_rng(seed)
        self.vectors = random.uniform(-1, 1, (BUCKETS, width)) / width
        self.output = np.zeros((width, 2))
        self.bias = np.zeros(2)

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 8,
            rate: float = 2.0, seed: int = 7) -> "Model":
        """Learn from (buckets, weights that sum to 1, label) of each text."""
        random = np.random.default_rng(seed)
        steps, done = epochs * len(examples), 0
        for _ in range(epochs):
            for i in random.permutation(len(examples)):
                buckets, weights, label = examples[i]
                mean = weights @ self.vectors[buckets]
                logits = mean @ self.output + self.bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[label] -= 1
                step = rate * (1 - done / steps)
                back = self.output @ error
                self.output -= step * np.outer(mean, error)
                self.bias -= 0.1 * step * error
                self.vectors[buckets] -= step * len(buckets) ** 0.5 * weights[:, None] * back
                done += 1
        return self

    def folded(self) -> tuple[np.ndarray, float]:
        """Each bucket's part in the log-odds of label 1, and the constant part."""
        return ((self.vectors @ self.output) @ [-1.0, 1.0]).astype(np.float32), self.bias[1] - self.bias[0]


def bag(column: pa.Array) -> pa.Array:
    """The distinct buckets of each text, and the weight of each in the text's average."""
    rows = []
    for data, offsets in pieces(column):
        kinds = features(data, offsets)
        for i in range(len(offsets) - 1):
            total = np.zeros(BUCKETS)
            for buckets, ends in kinds:
                np.add.at(total, buckets[ends[i]:ends[i + 1]], 1)
            found = np.flatnonzero(total)
            rows.append({"buckets": found, "weights": total[found] / max(1, total.sum())})
    return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())),
                                     ("weights", pa.list_(pa.float32()))]))


def score(column: pa.Array, folded: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text."""
    out = [np.empty(0)]
    for data, offsets in pieces(column):
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for buckets, ends in features(data, offsets):
            total += sum_by(folded[buckets], ends)
            count += np.diff(ends)
        out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias))))
    return np.concatenate(out)


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "label", most: int = MOST_EXAMPLES) -> tuple[np.ndarray, float]:
    """A folded model learned from the texts of ``documents`` that ``labels`` marks 0 or 1.

    At most ``most`` labelled keys are drawn, by their hash, before any text is read; of rows
    that repeat a key, one counts. Null texts are left out. Without texts of both labels, every
    text scores the smoothed share of label 1 among those there are.
    """
    bounded_batches(documents.sparkSession)

    @F.arrow_udf("buckets array<int>, weights array<float>")
    def bags(column: pa.Array) -> pa.Array:
        return bag(column)

    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(
        F.col(key).alias("key")).agg(F.max(label).alias("label"))
    drawn = stored(marked.orderBy(F.xxhash64("key"), "key").limit(most), "examples")
    rows = (documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
            .join(F.broadcast(drawn), "key").dropDuplicates(["key"]).orderBy("key"))
    table = rows.select("label", bags("text").alias("bag")).toArrow()
    labels = table["label"].to_pylist()
    examples = []
    for chunk in table["bag"].chunks:
        buckets, weights = chunk.field("buckets"), chunk.field("weights")
        examples += [(b.values.to_numpy(), w.values.to_numpy()) for b, w in zip(buckets, weights)]
    if len(set(labels)) < 2:
        ones = sum(labels) + 1
        return np.zeros(BUCKETS, np.float32), float(np.log(ones / (len(labels) + 2 - ones)))
    return Model().fit([(b, w, y) for (b, w), y in zip(examples, labels) if len(b)]).folded()


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """How likely label 1 is for a text, from 0 to 1. Null and empty texts have no features and
    score by the model's constant part."""
    folded, bias = model

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(score(column, folded, bias))

    return scored(text)


def quality_scores(documents: DataFrame, model: tuple[np.ndarray, float], key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(key, score) per row of ``documents``, see ``quality_score``. Repeated rows are each
    scored; other columns are ignored."""
    bounded_batches(documents.sparkSession)
    return documents.select(F.col(key), quality_score(F.col(text), model).alias("score"))
