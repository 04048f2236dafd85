"""Words, lines and n-grams of many texts at once, as numpy arrays over their UTF-8 bytes.

An Arrow string column already holds its texts end to end in one buffer. The functions here
find spans in that buffer and hash them with vectorised arithmetic; no text becomes a Python
string. Hashes are 64-bit, so different spans practically never share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fragledger.llm.runtime import ship

ship(__name__)

# Bytes of a word after A-Z were lower-cased: digits, a-z and everything beyond ASCII.
ALNUM = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
# Bytes of a word that white space (space, \t, \n, \v, \f, \r) ends.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

HASH_BLOCK = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int, known: list[np.ndarray] = [np.ones(1, np.uint64)] * 2) -> list[np.ndarray]:
    """Powers 0 to at least n - 1 of BASE and of its inverse, kept between calls."""
    if len(known[0]) < n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            out = np.full(n, base, np.uint64)
            out[0] = 1
            known[i] = np.cumprod(out, dtype=np.uint64)
    return known


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; text i is ``bytes[offsets[i]:offsets[i + 1]]``.
    A null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text_bytes`` of a column in runs of whole texts, each run of at most ``most`` bytes
    or one longer text, so that working arrays stay small."""
    data, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1
        high = max(low + 1, min(high, len(column)))
        yield data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def spans(data: np.ndarray, offsets: np.ndarray,
          inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): the runs of bytes that the table ``inside`` marks, none of
    them across two texts; the runs of text i are ``first[i]`` up to ``first[i + 1]``."""
    flag = inside[data]
    begin, end = flag.copy(), flag.copy()
    begin[1:] &= ~flag[:-1]
    end[:-1] &= ~flag[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begin[cuts] = flag[cuts]
    end[cuts - 1] = flag[cuts - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``; spans come in order of their start and
    do not nest. Works through the bytes in blocks."""
    out = np.empty(len(starts), np.uint64)
    up, down = powers(HASH_BLOCK + 1)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + HASH_BLOCK, "right")))
        part = data[base:ends[j - 1]]
        if len(part) >= len(up):
            up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:len(part)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64) * BASE)
        i = j
    return out


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes; entry i covers words i to i + n - 1."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out *= BASE
        out += words[k:k + size]
    return mix(out)


def owner(first: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` spans the text it is in, given ``spans``'s third result."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]


def count_in(flag: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    return np.diff(np.searchsorted(np.flatnonzero(flag), offsets))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the hashes occur more than once.

    A table of counts by the upper bits rules most single ones out before any sorting.
    """
    flag = np.zeros(len(keys), bool)
    if len(keys) < 2:
        return flag
    bits = int(len(keys)).bit_length() + 2
    slot = (keys >> np.uint64(64 - bits)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot, minlength=1 << bits)[slot] > 1)
    held = keys[maybe]
    order = np.sort(held)
    twice = order[1:][order[1:] == order[:-1]]
    if len(twice):
        at = np.minimum(np.searchsorted(twice, held), len(twice) - 1)
        flag[maybe[twice[at] == held]] = True
    return flag


def later(keys: np.ndarray) -> np.ndarray:
    """Which of the hashes equal an earlier one."""
    flag = repeated(keys)
    at = np.flatnonzero(flag)
    flag[at[np.unique(keys[at], return_index=True)[1]]] = False
    return flag


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes that begin at each place; the last n - 1 places have none."""
    size = max(0, len(data) - n + 1)
    out = np.zeros(size, np.uint32)
    for k in range(n):
        out *= np.uint32(0x01000193)
        out ^= data[k:k + size]
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x2C1B3C6D)
    out ^= out >> np.uint32(12)
    return out


def sum_by(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; run i is ``values[ends[i]:ends[i + 1]]``, maybe empty."""
    full = np.flatnonzero(np.diff(ends))
    out = np.zeros((len(ends) - 1, *values.shape[1:]), np.float64)
    if len(full):
        out[full] = np.add.reduceat(values[:ends[-1]], ends[full], axis=0)
    return out
