"""Repetition rules: how much of a text lies inside word n-grams and lines that repeat in it.

Word n-grams of several lengths are hashed over the whole text, and the characters under any
n-gram that occurred before are measured, so overlapping repeats count once and the first
occurrence never counts. A text whose share is over the limit of any length is repetitive, as
is one with too much of its text in repeated lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.llm.runtime import bounded_batches, ship
from fragledger.llm.textbytes import (BASE, NOT_SPACE, count_in, hashes, later, mix, owner,
                                      pieces, repeated, spans, windows)

ship(__name__)

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NOT_NEWLINE = np.arange(256) != 10
# Largest share of a text's word characters under n-grams seen before, by n-gram length.
MOST_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of word characters in lines that repeat an earlier line.
MOST_IN_LINES = 0.20
SHORT_WINDOW = 3

RESULT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("dup_line_share", pa.float64()), ("dup_ngram_share", pa.list_(pa.float64())),
])


def covered(words: np.ndarray, first: np.ndarray, text: np.ndarray, n: int,
            which=later) -> np.ndarray:
    """Which words lie in an ``n``-word window that ``which`` picks among those of their text:
    ``later`` the ones that occurred before, ``repeated`` also their first occurrence."""
    grams = windows(words, n)
    whole = np.flatnonzero(np.arange(len(grams)) + n <= first[1:][text[:len(grams)]])
    salted = mix(grams[whole] + text[whole].astype(np.uint64) * BASE)
    hit = whole[which(salted)]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, hit, 1)
    np.add.at(edge, hit + n, -1)
    return np.cumsum(edge[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of ``RESULT`` for a run of texts."""
    n_texts = len(offsets) - 1
    starts, ends, first = spans(data, offsets, NOT_SPACE)
    text = owner(first, len(starts))
    trailing = np.flatnonzero((data & 0xC0) == 0x80)  # bytes that do not begin a character
    chars = (ends - starts) - (np.searchsorted(trailing, ends) - np.searchsorted(trailing, starts))
    total = np.bincount(text, chars, n_texts)
    words = hashes(data, starts, ends)

    line_start, line_end, line_first = spans(data, offsets, NOT_NEWLINE)
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_text = owner(line_first, len(line_start))[has_word]
    line_start, line_end = line_start[has_word], line_end[has_word]
    lines = mix(hashes(data, line_start, line_end) + line_text.astype(np.uint64) * BASE)
    again = later(lines)
    in_line = np.append(0, np.cumsum(chars))
    line_chars = in_line[np.searchsorted(starts, line_end)] - in_line[np.searchsorted(starts, line_start)]

    share = lambda part: part / np.maximum(total, 1)
    under = [share(np.bincount(text, chars * covered(words, first, text, n), n_texts))
             for n in MOST_REPEATED]
    return {
        "n_words": np.diff(first), "word_chars": total.astype(np.int64),
        "n_symbols": count_in(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_text[again], minlength=n_texts),
        "n_repeat_words": np.bincount(text[covered(words, first, text, SHORT_WINDOW, repeated)],
                                      minlength=n_texts),
        "dup_line_share": share(np.bincount(line_text[again], line_chars[again], n_texts)),
        "dup_ngram_share": np.stack(under, axis=1),
    }


def measure_column(column: pa.Array) -> pa.Array:
    parts = []
    for data, offsets in pieces(column):
        found = measure(data, offsets)
        shares = found.pop("dup_ngram_share")
        lists = pa.ListArray.from_arrays(
            np.arange(len(shares) + 1, dtype=np.int32) * shares.shape[1], shares.ravel())
        arrays = [pa.array(found[f.name]).cast(f.type) if f.name in found else lists
                  for f in RESULT]
        parts.append(pa.StructArray.from_arrays(arrays, fields=list(RESULT)))
    return pa.concat_arrays(parts) if parts else pa.array([], RESULT)


def repetition(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, dup_line_share,
    dup_ngram_share, repetitive) per row of ``documents``.

    ``dup_ngram_share`` lists the share of word characters under repeated n-grams for each
    length of ``MOST_REPEATED``; ``repetitive`` says whether any share is over its limit.
    A null or blank text has no words, shares of 0 and is not repetitive. Repeated rows are
    each measured; other columns are ignored; an empty table gives an empty result.
    """
    bounded_batches(documents.sparkSession)

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, dup_line_share double, dup_ngram_share array<double>")
    def measured(column: pa.Array) -> pa.Array:
        return measure_column(column)

    over = F.col("m.dup_line_share") > MOST_IN_LINES
    for i, limit in enumerate(MOST_REPEATED.values()):
        over = over | (F.col("m.dup_ngram_share")[i] > limit)
    return (documents.select(F.col(key), measured(F.col(text)).alias("m"))
            .select(key, "m.*", over.alias("repetitive")))
