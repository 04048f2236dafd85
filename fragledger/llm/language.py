"""Language identification word by word with a linear-chain conditional random field.

Every word gets a score for each language from its features: the word itself (the lexicon),
its first and last letters, and its letter trigrams, all hashed. Learned transition scores say
how likely one language follows another. Forward-backward turns both into each word's
probabilities, so a text that switches languages is labelled part by part. A text's language is
the one with the largest share of its words.

Texts are cut into chains of ``CHAIN`` words, which bounds memory and lets numpy work on
thousands of chains at once; every word of the text is in one. Scores and shares are added up
as whole numbers, so a text gets the same result whatever other texts are worked on with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.llm.runtime import bounded_batches, ship
from fragledger.llm.textbytes import (ALNUM, LOWER, count_in, gram_hashes, hashes, pieces, spans,
                                      text_bytes)

ship(__name__)

CHAIN = 64
BUCKETS = 1 << 16
AFFIXES = (2, 3)
GRAM = 3
UNDETERMINED = "und"
# The training sample: about so many texts of each language, and excerpts of each text.
TEXTS, EXCERPTS = 250, 4
# Weights of a learned field and shares of words are counted in these units.
WEIGHT_UNIT, SHARE_UNIT = 2.0 ** -16, 2.0 ** -36
# Bytes, and words times languages, that are worked on at once.
BYTE_BLOCK, SCORE_BLOCK = 1 << 16, 1 << 22
ASCII_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])


@dataclass
class Field:
    """Languages, feature weights (bucket by language, in ``WEIGHT_UNIT``) and transition scores
    (from by to)."""
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Buckets of each word's whole-word and affix features, one column for each feature.
    A word shorter than an affix is its own affix."""
    columns = [hashes(data, starts, ends).astype(np.uint32)]
    for n in AFFIXES:
        grams = gram_hashes(data, n)
        for factor, at in ((5, starts), (7, ends - n)):
            affix = columns[0].copy()
            long = np.flatnonzero(ends - starts >= n)
            affix[long] = grams[at[long]]
            columns.append(affix * np.uint32(factor) + np.uint32(n))
    return np.stack(columns, axis=1) % BUCKETS


def gram_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """(buckets, from, to): hashed trigrams at every byte, and those inside each word."""
    grams = gram_hashes(data, GRAM) % BUCKETS
    stop = np.minimum(np.maximum(ends - GRAM + 1, starts), len(grams))
    return grams, np.minimum(starts, len(grams)), stop


def totals_before(grams: np.ndarray, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums of the weights of all ``grams`` before each of the ascending ``places``."""
    out = np.zeros((len(places), weights.shape[1]), np.result_type(weights, np.int64))
    total = out[:0].sum(axis=0)
    for low in range(0, len(grams) + 1, BYTE_BLOCK):
        block = weights[grams[low:low + BYTE_BLOCK]]
        sums = np.zeros((len(block) + 1, weights.shape[1]), out.dtype)
        np.cumsum(block, axis=0, out=sums[1:])
        i, j = np.searchsorted(places, [low, low + BYTE_BLOCK])
        out[i:j] = total + sums[places[i:j] - low]
        total = total + sums[-1]
    return out


def emissions(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's score for each language, in the unit of ``weights``."""
    grams, low, high = gram_spans(data, starts, ends)
    out = totals_before(grams, high, weights) - totals_before(grams, low, weights)
    for column in word_features(data, starts, ends).T:
        out += weights[column]
    return out


def times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product, each row rounded alike whatever the number of rows."""
    out = left[:, :1] * right[0]
    for i in range(1, len(right)):
        out += left[:, i:i + 1] * right[i]
    return out


def marginals(scores: np.ndarray, transitions: np.ndarray, begins: np.ndarray,
              lengths: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(probabilities of each word, expected transitions) by forward-backward over all chains.
    The transitions are only counted on demand.

    Chain i has the ``lengths[i]`` words from ``begins[i]`` on. Chains advance together, the
    longest first, so those that have ended drop off the end.
    """
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward = np.zeros_like(local)
    longest = int(lengths[0]) if len(lengths) else 0
    running = [int(np.searchsorted(-lengths, -t, "left")) for t in range(longest + 1)]
    state = None
    for t in range(longest):
        at = begins[:running[t]] + t
        state = local[at] if t == 0 else times(state[:running[t]], move) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    out, expected = forward.copy(), np.zeros_like(move)
    back = np.ones((len(begins), local.shape[1]))
    for t in range(longest - 2, -1, -1):
        n = running[t + 1]
        at = begins[:n] + t
        ahead = local[at + 1] * back[:n]
        back[:n] = times(ahead, move.T)
        back[:n] /= back[:n].sum(axis=1, keepdims=True)
        both = forward[at] * back[:n]
        out[at] = both / both.sum(axis=1, keepdims=True)
        if count_moves:
            total = ((forward[at] @ move) * ahead).sum(axis=1, keepdims=True)
            expected += forward[at].T @ (ahead / total) * move
    return out, expected


def running_chains(first: np.ndarray, chain: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """(begins, lengths) of chains that cover the words of every text."""
    sizes = np.diff(first)
    per_text = -(-sizes // chain)
    nth = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begins = np.repeat(first[:-1], per_text) + nth * chain
    return begins, np.minimum(np.repeat(first[1:], per_text) - begins, chain)


def fit(excerpts: list[tuple[str, str]], rounds: int = 60, batch: int = 300, rate: float = 0.5,
        seed: int = 3) -> Field:
    """A field learned from (language, excerpt) pairs.

    Half of the training chains are made code-switched by joining halves of two excerpts, so
    that transitions between languages are learned too. Steps follow the gradient of the
    chains' log-likelihood, scaled per weight by its past gradients.
    """
    languages = sorted({language for language, _ in excerpts})
    k, random = len(languages), np.random.default_rng(seed)
    number = {language: i for i, language in enumerate(languages)}
    weights, transitions = np.zeros((BUCKETS, k)), np.zeros((k, k))
    past, past_moves = np.full((BUCKETS, k), 1e-3), np.full((k, k), 1.0)
    cut = [(number[language], text.split(" ")) for language, text in excerpts]
    for _ in range(rounds if k > 1 else 0):
        texts, labels = [], []
        for i, j in random.integers(0, len(cut), (batch, 2)):
            (a, left), (b, right) = cut[i], cut[j]
            if random.random() < 0.5:
                left, right = left[:len(left) // 2], right[len(right) // 2:]
            else:
                right = []
            texts.append(" ".join(left + right))
            labels += [a] * len(left) + [b] * len(right)
        data, offsets = text_bytes(pa.array(texts))
        starts, ends, first = spans(data, offsets, ALNUM)
        labels = np.array(labels)
        begins, lengths = first[:-1], np.diff(first)
        found, expected = marginals(emissions(data, starts, ends, weights), transitions,
                                    begins[lengths > 0], lengths[lengths > 0], True)
        error = found
        error[np.arange(len(labels)), labels] -= 1
        inner = np.ones(len(labels), bool)
        inner[begins[lengths > 0]] = False
        follows = np.flatnonzero(inner)
        np.subtract.at(expected, (labels[follows - 1], labels[follows]), 1)
        grams, low, high = gram_spans(data, starts, ends)
        word = np.repeat(np.arange(len(starts)), high - low)
        place = np.arange(len(word)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        columns = word_features(data, starts, ends)
        buckets = np.concatenate([grams[low[word] + place], columns.T.ravel()])
        words = np.concatenate([word, np.tile(np.arange(len(starts)), columns.shape[1])])
        slope = np.stack([np.bincount(buckets, error[words, i], BUCKETS) for i in range(k)], 1) / batch
        past += slope ** 2
        weights -= rate * slope / np.sqrt(past)
        expected /= batch
        past_moves += expected ** 2
        transitions -= rate * expected / np.sqrt(past_moves)
    return Field(languages, np.rint(weights / WEIGHT_UNIT).astype(np.int32), transitions)


def excerpt(column: pa.Array) -> pa.Array:
    """Up to ``EXCERPTS`` runs of ``CHAIN`` lower-cased words, spread evenly over each text."""
    out = []
    for data, offsets in pieces(column):
        data = LOWER[data]
        starts, ends, first = spans(data, offsets, ALNUM)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            begins = sorted({low + (high - low) * i // EXCERPTS for i in range(EXCERPTS)})
            out.append([b" ".join(data[starts[w]:ends[w]].tobytes()
                                  for w in range(b, min(b + CHAIN, high))).decode()
                        for b in begins if b < high])
    return pa.array(out, pa.list_(pa.string()))


def train(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Field:
    """A field learned from excerpts of about ``TEXTS`` texts of each value of ``lang``. Rows
    without text or language are left out."""
    bounded_batches(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                            F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return Field([], np.zeros((BUCKETS, 0), np.int32), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], TEXTS / r["count"])])

    @F.arrow_udf("array<string>")
    def excerpts(column: pa.Array) -> pa.Array:
        return excerpt(column)

    chance = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    sample = (rows.where(chance < F.element_at(share, F.col("lang"))).limit(2 * TEXTS * len(counts))
              .select("lang", F.explode(excerpts("text")).alias("excerpt")))
    pairs = sorted((r["lang"], r["excerpt"]) for r in sample.collect())
    return fit(pairs)


def word_shares(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
                field: Field) -> np.ndarray:
    """The share of each text's words in each language, worked out for some chains at a time."""
    k = len(field.languages)
    begins, lengths = running_chains(first)
    text = np.searchsorted(first, begins, "right") - 1
    sums = np.zeros((len(first) - 1, k), np.int64)
    step = max(1, SCORE_BLOCK // (CHAIN * k))
    for i in range(0, len(begins), step):
        own, long = begins[i:i + step], lengths[i:i + step]
        low, high = own[0], own[-1] + long[-1]
        base = starts[low]
        scores = emissions(data[base:ends[high - 1]], starts[low:high] - base, ends[low:high] - base,
                           field.weights) * WEIGHT_UNIT
        found, _ = marginals(scores, field.transitions, own - low, long)
        counted = np.rint(found / SHARE_UNIT).astype(np.int64)
        np.add.at(sums, text[i:i + step], np.add.reduceat(counted, own - low, axis=0))
    return sums * SHARE_UNIT / np.maximum(np.diff(first), 1)[:, None]


def predict(column: pa.Array, field: Field) -> tuple[list[str], np.ndarray]:
    """(language, share of the words in it) of each text."""
    names, shares = [], [np.empty(0)]
    for data, offsets in pieces(column):
        lettered = count_in(ASCII_LETTER[data], offsets) > 0
        for i in np.flatnonzero(~lettered):
            own = data[offsets[i]:offsets[i + 1]].tobytes().decode()
            lettered[i] = regex.search(r"\p{L}", own) is not None
        data = LOWER[data]
        starts, ends, first = spans(data, offsets, ALNUM)
        share = word_shares(data, starts, ends, first, field)
        best = share.argmax(axis=1)
        names += [field.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)]
        shares.append(np.where(lettered, share.max(axis=1), 0.0))
    return names, np.concatenate(shares)


def language_of(text: Column, field: Field) -> Column:
    """struct<lang_pred, score>: the language of most of a text's words, and the share of the
    words in it. Texts that are null or have no letter are ``und`` with score 0, as are all
    texts if the field knows no language."""
    if not field.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang_pred string, score double")
    def predicted(column: pa.Array) -> pa.Array:
        names, shares = predict(column, field)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares)],
                                          ["lang_pred", "score"])

    return predicted(text)


def identify(documents: DataFrame, field: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) per row of ``documents``, see ``language_of``. Repeated rows are
    each labelled; other columns are ignored."""
    bounded_batches(documents.sparkSession)
    return documents.select(F.col(key), language_of(F.col(text), field).alias("p")).select(key, "p.*")
