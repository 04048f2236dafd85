"""Log-probabilities of texts by a small causal self-attention model on subword ids.

A text is a row of words, each spelled by its byte-level BPE ids, and one end. Every position
looks back at those before it: its id has a learned query, theirs have keys and values, and a
learned factor for their distance says how much each counts. The sum of values goes with the last
two ids through one hidden layer to a softmax over the most frequent ids; the others share one
outcome, and split it by their counts. The model begins with excerpts of some texts; then every
task learns from all of its texts, and the tasks' models are averaged.

A word can also be drawn whole: the model mixes its spelling with the word's share of the whole
corpus, for which all training texts are counted. Frequent words are looked up in a table that
every task has; counts of rarer ones are joined to the texts that have them.

Long texts are scored in overlapping windows of ``WINDOW`` ids, of which the first part is only
looked back at, so each id is scored once, with at least ``WINDOW - STEP`` ids before it.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.llm.runtime import bounded_batches, ship, stored
from fragledger.llm.textbytes import LOWER, NOT_SPACE, hashes, pieces, spans, sum_by
from fragledger.llm.tokens import SPLIT, read_ranks

ship(__name__)

WINDOW, STEP = 40, 24
SIDE = 32  # outcomes are dealt over so many groups of as many members
OUTPUTS = SIDE * SIDE  # ids with an outcome of their own, and the two below
OTHER, END = OUTPUTS - 2, OUTPUTS - 1
START, PAD = OUTPUTS, OUTPUTS + 1
QUERY, HIDDEN = 8, 32
LONGEST_SPELLED = 64  # longer words are spelled in parts of so many characters
REMEMBERED = 1 << 19  # words whose ids a task remembers
FREQUENT = 1 << 20  # words in the table that every task has
MOST_COUNTED = 1 << 21  # words that a task counts before it hands their counts on
WHOLE = 0.1  # share of words that are drawn whole
END_WORD = np.uint64(0)
SCORED = "n_tokens long, known long, base double, rare array<struct<word:long,times:int>>, score double"
SCORED_ARROW = pa.struct([("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("rare", pa.list_(
    pa.struct([("word", pa.int64()), ("times", pa.int32())]))), ("score", pa.float64())])
SAMPLE_TEXTS, SAMPLE_WORDS = 1500, 600  # texts that the attention model begins with, and words of each
WINDOWS_AT_ONCE = 256
LEARNED_AT_ONCE, LATER_RATE = 512, 0.002  # windows of a step over all texts, and its rate
AVERAGED_BY = 16  # tasks that add up the models of all others


class Speller:
    """Byte-level BPE ids of words. Every word is spelled with a space before it."""

    def __init__(self, ranks: list[bytes]):
        self.ranks, self.encoding = ranks, None
        # Words spelled before: their hashes in order, and where their ids are.
        self.words, self.ids = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.begins = self.sizes = np.empty(0, np.int64)

    def __getstate__(self) -> dict:
        return vars(Speller(self.ranks))

    def look_up(self, words: np.ndarray, read: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, ...]:
        """(ids, begins, sizes): word i, given by its hash, has ``sizes[i]`` ids from ``begins[i]``
        on. ``read`` gives the words at some places; only new ones are spelled."""
        place = np.searchsorted(self.words, words)
        known = np.append(self.words, ~words[-1:])[place] == words
        new = np.flatnonzero(~known)
        more, cuts = self.spell(read(new))
        ids, begins, sizes = np.concatenate([self.ids, more]), np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        begins[known], sizes[known] = self.begins[place[known]], self.sizes[place[known]]
        begins[new], sizes[new] = len(self.ids) + cuts[:-1], np.diff(cuts)
        if len(self.words) + len(new) <= REMEMBERED and cuts[-1] <= 8 * REMEMBERED:
            all_words = np.concatenate([self.words, words[new]])
            order = np.argsort(all_words)
            self.words, self.ids = all_words[order], ids
            self.begins = np.concatenate([self.begins, begins[new]])[order]
            self.sizes = np.concatenate([self.sizes, sizes[new]])[order]
        return ids, begins, sizes

    def spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): the ids of word i are ``ids[ends[i]:ends[i + 1]]``."""
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, special_tokens={},
                                              mergeable_ranks={t: i for i, t in enumerate(self.ranks)})
        encode = self.encoding.encode_ordinary
        spelled = [encode(" " + w) if len(w) < LONGEST_SPELLED else
                   [i for at in range(0, len(w), LONGEST_SPELLED) for i in encode(" " * (not at) + w[at:at + LONGEST_SPELLED])]
                   for w in words]
        ends = np.cumsum([0, *map(len, spelled)])
        return np.fromiter((i for ids in spelled for i in ids), np.int32, ends[-1]), ends


def look_back() -> np.ndarray:
    """The distance from each scored position of a window to every one before it, else -1."""
    distance = np.arange(WINDOW - STEP, WINDOW)[:, None] - np.arange(WINDOW)
    return np.where(distance >= 0, distance, -1)


DISTANCE = look_back()


class Windows:
    """Windows that score every id of all texts once; text i is ``ids[ends[i]:ends[i + 1]]``."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray):
        count = -(-np.diff(ends) // STEP)
        text = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        self.ids, self.low, self.high = ids, ends[:-1][text], ends[1:][text]
        self.begin = self.low + nth * STEP

    def __len__(self) -> int:
        return len(self.begin)

    def __getitem__(self, chosen: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(inputs, targets, places) of some windows. The input at a position is the id before
        it, or ``START``; before that and after a text there is ``PAD``. ``places`` are those of
        the targets in ``ids``, or -1."""
        low, high = self.low[chosen, None], self.high[chosen, None]
        at = self.begin[chosen, None] + np.arange(-(WINDOW - STEP) - 1, STEP)  # one more, for ``before``
        inputs = self.ids[np.clip(at - 1, 0, len(self.ids) - 1)]
        inputs[at <= low] = PAD
        inputs[at == low] = START
        inputs[at >= high] = PAD
        places = at[:, -STEP:]
        places = np.where(places < high, places, -1)
        return inputs, self.ids[places], places


@dataclass
class Attention:
    """Tables by id (``query``, ``key``, ``value``, ``last``, ``before``), the factor of each
    distance (as a logarithm), and the output weights of groups and of their members. The last
    row of output weights is the bias."""
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    last: np.ndarray
    before: np.ndarray
    near: np.ndarray
    group: np.ndarray
    member: np.ndarray

    @classmethod
    def begin(cls, counts: np.ndarray, seed: int = 5) -> "Attention":
        """Random tables; every outcome is as likely as its count says."""
        random = np.random.default_rng(seed)
        table = lambda *shape, size=0.3: (random.normal(size=shape) * size).astype(np.float32)
        likely = np.log(counts + 0.5).reshape(SIDE, SIDE)
        group, member = table(HIDDEN + 1, SIDE, size=0.1), table(SIDE, HIDDEN + 1, SIDE, size=0.1)
        group[-1], member[:, -1] = np.log(np.exp(likely).sum(axis=1) / np.exp(likely).sum()), likely
        member[:, -1] -= np.log(np.exp(likely).sum(axis=1, keepdims=True))
        return cls(table(PAD + 1, QUERY), table(PAD + 1, QUERY), table(PAD + 1, HIDDEN), table(PAD + 1, HIDDEN),
                   table(PAD + 1, HIDDEN), (-0.05 * np.arange(WINDOW)).astype(np.float32), group, member)

    def looked_up(self) -> tuple[np.ndarray, np.ndarray]:
        """The factor of each place in a window, and the values with ones that add up weights."""
        value = np.hstack([self.value, np.ones((PAD + 1, 1), np.float32)])
        value[PAD] = 0
        return np.where(DISTANCE >= 0, np.exp(self.near[DISTANCE]), 0).astype(np.float32), value

    def hidden(self, inputs: np.ndarray, tables: tuple | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(layer, weights, sums): the hidden layer at each scored position, with a one at its
        end, and how much each position before it counts, before division by the sums."""
        own, seen, n = inputs[:, -STEP:], inputs[:, 1:], len(inputs) * STEP
        factor, value = tables or self.looked_up()
        weights = self.query[own] @ self.key[seen].transpose(0, 2, 1)
        np.exp(weights, out=weights)
        weights *= factor
        total = (weights @ value[seen]).reshape(n, HIDDEN + 1)
        sums = np.maximum(total[:, -1:], 1e-30)
        total[:, :-1] /= sums
        total[:, :-1] += self.last[own].reshape(n, HIDDEN)
        total[:, :-1] += self.before[inputs[:, -STEP - 1:-1]].reshape(n, HIDDEN)
        np.maximum(total, 0, out=total)
        total[:, -1] = 1
        return total, weights, sums

    def outcomes(self, layer: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """(rows, weights, logits, targets): the choice of a group for all rows, then that of a
        member for the rows of each target group."""
        groups, members = targets // SIDE, targets % SIDE
        yield slice(None), self.group, layer @ self.group, groups
        order = np.argsort(groups.astype(np.int16), kind="stable")
        cuts = np.searchsorted(groups[order], np.arange(SIDE + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[i]:cuts[i + 1]]
            yield rows, self.member[i], layer[rows] @ self.member[i], members[rows]

    def log_probabilities(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of each id's probability, given those before it in its text."""
        windows = Windows(ids, ends)
        out, ones, tables = np.empty(len(ids), np.float32), np.ones(SIDE, np.float32), self.looked_up()
        for i in range(0, len(windows), WINDOWS_AT_ONCE):
            inputs, targets, places = windows[i:i + WINDOWS_AT_ONCE]
            found = np.zeros(targets.size, np.float32)
            for rows, _, logits, chosen in self.outcomes(self.hidden(inputs, tables)[0], targets.ravel()):
                found[rows] += logits[np.arange(len(logits)), chosen] - np.log(np.exp(logits) @ ones)
            own = places.ravel() >= 0
            out[places.ravel()[own]] = found[own]
        return out

    def slopes(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean loss in every table."""
        layer, weights, sums = self.hidden(inputs)
        own, seen = inputs[:, -STEP:], inputs[:, 1:]
        share = scored.reshape(-1, 1) / max(1, scored.sum())
        back, slopes = np.zeros_like(layer), []
        for rows, table, error, chosen in self.outcomes(layer, targets.ravel()):
            error = np.exp(error - error.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(error)), chosen] -= 1
            error *= share[rows]
            back[rows] += error @ table.T
            slopes.append(layer[rows].T @ error)
        member = np.zeros_like(self.member)
        member[np.unique(targets // SIDE)] = slopes[1:]
        back = (back * (layer > 0))[:, :-1].reshape(*own.shape, HIDDEN)
        weights = weights * (seen != PAD)[:, None, :] / sums.reshape(*own.shape, 1)
        value, key, query = self.value[seen], self.key[seen], self.query[own]
        pull = back @ value.transpose(0, 2, 1)
        pull = weights * (pull - (weights * pull).sum(axis=2, keepdims=True))

        def by_id(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
            order = np.argsort(ids, axis=None, kind="stable")
            first = np.searchsorted(ids.ravel()[order], np.arange(PAD + 2))
            return sum_by(rows.reshape(-1, rows.shape[-1])[order], first)

        near = np.bincount(DISTANCE.ravel() + 1, pull.sum(axis=0).ravel(), WINDOW + 1)[1:]
        return [by_id(own, pull @ key), by_id(seen, pull.transpose(0, 2, 1) @ query),
                by_id(seen, weights.transpose(0, 2, 1) @ back), by_id(own, back),
                by_id(inputs[:, -STEP - 1:-1], back), near, slopes[0], member]

    def fit(self, ids: np.ndarray, ends: np.ndarray, steps: int = 500, batch: int = 128,
            rate: float = 0.02, seed: int = 5) -> "Attention":
        """Learn from texts by Adam with a falling rate."""
        random, windows, learner = np.random.default_rng(seed), Windows(ids, ends), Learner(self)
        for step in range(steps if len(windows) else 0):
            learner.step(windows[random.integers(0, len(windows), batch)], rate * (1 - step / steps))
        return self

    def tables(self) -> list[np.ndarray]:
        return [self.query, self.key, self.value, self.last, self.before, self.near, self.group, self.member]


class Learner:
    """Steps of Adam that change a model in place."""

    def __init__(self, model: Attention):
        self.model, self.steps = model, 0
        self.means, self.squares = ([np.zeros_like(t) for t in model.tables()] for _ in range(2))

    def step(self, windows: tuple[np.ndarray, np.ndarray, np.ndarray], rate: float) -> None:
        inputs, targets, places = windows
        self.steps += 1
        slopes = self.model.slopes(inputs, targets, places >= 0)
        for table, mean, square, slope in zip(self.model.tables(), self.means, self.squares, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            table -= rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)

    def learn(self, ids: np.ndarray, ends: np.ndarray, rate: float = LATER_RATE) -> None:
        """Learn once from every id of some texts, in mixed order."""
        windows = Windows(ids, ends)
        order = np.random.default_rng(len(ids)).permutation(len(windows))
        for i in range(0, len(order), LEARNED_AT_ONCE):
            chosen = order[i:i + LEARNED_AT_ONCE]
            self.step(windows[chosen], rate * len(chosen) / LEARNED_AT_ONCE)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(words, starts, ends, first): hashes and spans of the words of lower-cased texts."""
    starts, ends, first = spans(data, offsets, NOT_SPACE)
    return hashes(data, starts, ends), starts, ends, first


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): how often a task's texts have each word; the end of a text is ``END_WORD``.
    Counts are added up before they leave the task, some million words at a time."""
    words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    for batch in batches:
        found = [np.full(batch.num_rows, END_WORD)]
        found += [words_of(LOWER[data], offsets)[0] for data, offsets in pieces(batch.column(0))]
        more, n = np.unique(np.concatenate(found), return_counts=True)
        both = np.concatenate([words, more])
        words, inverse = np.unique(both, return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([counts, n]), len(words)).astype(np.int64)
        if len(words) > MOST_COUNTED:
            yield rows()
            words, counts = words[:0], counts[:0]
    if len(words):
        yield rows()


@dataclass
class Model:
    """All that scores a text: the speller, the attention model with the outcome of each id and
    each id's share of ``OTHER`` (as a logarithm), and the frequent words with their counts."""
    speller: Speller
    attention: Attention
    outcome: np.ndarray
    share: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    total: int

    def sequences(self, words: np.ndarray, read: Callable, which: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(outcomes, extra, begins, ends): every text's ids with its end, the log share of ids
        under ``OTHER``, where each word begins, and where each text does. The texts' words are
        ``words[which]``."""
        ids, at, sizes = self.speller.look_up(words, read)
        long = sizes[which]
        before = np.concatenate([[0], np.cumsum(long)])
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        begins = before[:-1] + text
        inside = np.arange(before[-1]) - np.repeat(before[:-1], long)
        to, source = np.repeat(begins, long) + inside, np.repeat(at[which], long) + inside
        ends = before[first] + np.arange(len(first))
        outcomes, extra = np.full(ends[-1], END, np.int16), np.zeros(ends[-1], np.float32)
        ids = ids[source]
        outcomes[to], extra[to] = self.outcome[ids], self.share[ids]
        return outcomes, extra, begins, ends

    def learned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(ids, tables): the attention model after all texts of a task, its tables in one row and
        times the number of ids that it has learned from."""
        learner, learned = Learner(copy.deepcopy(self.attention)), 0
        for batch in batches:
            for data, offsets in pieces(batch.column(0), 1 << 23):
                data = LOWER[data]
                words, starts, stops, first = words_of(data, offsets)
                found, at, which = np.unique(words, return_index=True, return_inverse=True)
                read = lambda new: [data[a:b].tobytes().decode() for a, b in zip(starts[at[new]], stops[at[new]])]
                outcomes, _, _, ends = self.sequences(found, read, which, first)
                learner.learn(outcomes, ends)
                learned += len(outcomes)
        if learned:
            yield weighted(learned, learned * np.concatenate([t.ravel() for t in learner.model.tables()], dtype=float))

    def score(self, column: pa.Array) -> pa.Array:
        """What ``SCORED`` names, for each text."""
        parts = []
        for data, offsets in pieces(column, 1 << 23):
            data = LOWER[data]
            words, starts, stops, first = words_of(data, offsets)
            texts = len(offsets) - 1
            found, at, which = np.unique(words, return_index=True, return_inverse=True)
            read = lambda new: [data[a:b].tobytes().decode() for a, b in zip(starts[at[new]], stops[at[new]])]
            outcomes, extra, begins, ends = self.sequences(found, read, which, first)
            logs = self.attention.log_probabilities(outcomes, ends) + extra
            # Tokens are the words of a text and then its end.
            token = np.sort(np.concatenate([begins, ends[1:] - 1]))
            spelled = np.add.reduceat(logs.astype(np.float64), token) if len(token) else np.empty(0)
            cuts = first + np.arange(texts + 1)
            is_end = np.zeros(len(token), bool)
            is_end[cuts[1:] - 1] = True
            place = np.minimum(np.searchsorted(self.words, np.append(found, END_WORD)), len(self.words) - 1)
            frequent = self.words[place] == np.append(found, END_WORD)
            count = np.where(frequent, self.counts[place], 0)
            kind = np.full(len(token), len(found))
            kind[~is_end] = which
            with np.errstate(divide="ignore"):
                whole = np.log(WHOLE * count / max(1, self.total))
            score = sum_by(np.logaddexp(spelled + np.log(1 - WHOLE), whole[kind]), cuts) / np.log(10)
            base = sum_by(np.where(frequent, np.log10(count + 0.5), 0)[kind], cuts)
            known = sum_by((count > 0).astype(np.int64)[kind], cuts).astype(np.int64)
            rare = np.flatnonzero(~frequent[kind])
            text = np.searchsorted(cuts, rare, "right") - 1
            pair, times = np.unique(text * (len(found) + 1) + kind[rare], return_counts=True)
            own, word = np.divmod(pair, len(found) + 1)
            rare = pa.StructArray.from_arrays([pa.array(found[word].view(np.int64)), pa.array(times, pa.int32())],
                                              ["word", "times"])
            rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(texts + 1)), pa.int32()), rare)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(cuts)), pa.array(known), pa.array(base), rare, pa.array(score)],
                ["n_tokens", "known", "base", "rare", "score"]))
        return pa.concat_arrays(parts) if parts else pa.array([], SCORED_ARROW)


def weighted(ids: int, tables: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([ids]), pa.array([tables.tobytes()], pa.binary())], ["ids", "tables"])


def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sums of a task's rows of ``Model.learned``."""
    ids, tables = 0, 0
    for batch in batches:
        for n, row in zip(batch["ids"], batch["tables"]):
            ids, tables = ids + n.as_py(), tables + np.frombuffer(row.as_py())
    if ids:
        yield weighted(ids, tables)


def learn_from_all(model: Model, documents: DataFrame, text: str) -> None:
    """Every text of ``documents`` goes once into the attention model: each task goes on from the
    same model with its own texts, and the results are averaged by the ids behind them."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    learned = documents.select(text).mapInArrow(lambda batches: shared.value.learned(batches), "ids long, tables binary")
    rows = learned.repartition(AVERAGED_BY).mapInArrow(added_up, "ids long, tables binary").collect()
    if rows:
        mean = sum(np.frombuffer(r["tables"]) for r in rows) / sum(r["ids"] for r in rows)
        tables = model.attention.tables()
        for table, part in zip(tables, np.split(mean, np.cumsum([t.size for t in tables])[:-1])):
            table[...] = part.reshape(table.shape)


def id_counts(documents: DataFrame, speller: Speller, text: str) -> np.ndarray:
    """How often the words of all texts have each id."""
    shared = documents.sparkSession.sparkContext.broadcast(speller)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, total = shared.value, np.zeros(len(shared.value.ranks), np.int64)
        for batch in batches:
            for data, offsets in pieces(batch.column(0)):
                data = LOWER[data]
                words, starts, stops, _ = words_of(data, offsets)
                found, at, times = np.unique(words, return_index=True, return_counts=True)
                ids, begins, sizes = speller.look_up(
                    found, lambda new: [data[a:b].tobytes().decode() for a, b in zip(starts[at[new]], stops[at[new]])])
                inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                total += np.bincount(ids[np.repeat(begins, sizes) + inside], np.repeat(times, sizes), len(total)).astype(np.int64)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["id", "n"])

    rows = documents.select(text).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(speller.ranks), np.int64)
    total[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return total


def excerpts(column: pa.Array) -> pa.Array:
    """A run of up to ``SAMPLE_WORDS`` lower-cased words from anywhere in each text, and whether
    it reaches the text's end."""
    rows = []
    for data, offsets in pieces(column):
        data = LOWER[data]
        words, starts, stops, first = words_of(data, offsets)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            spare = max(0, high - low - SAMPLE_WORDS)
            low += int(words[low:high].sum()) % (spare + 1) if high > low else 0
            last = min(high, low + SAMPLE_WORDS)
            rows.append({"words": [data[a:b].tobytes().decode() for a, b in zip(starts[low:last], stops[low:last])],
                         "whole": last == high})
    return pa.array(rows, pa.struct([("words", pa.list_(pa.string())), ("whole", pa.bool_())]))


def step(n: Column) -> Column:
    """Counts in steps of about six percent."""
    return F.floor(F.log(n) * 16)


def frequent_from(counts: DataFrame) -> int:
    """The lowest step of counts so that ``FREQUENT`` words at most are on it or above."""
    steps = counts.where("word != 0").groupBy(step(F.col("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    lowest, words = 1 << 20, 0
    for row in steps:
        words += row["count"]
        if words > FREQUENT:
            break
        lowest = row["step"]
    return lowest


def train(documents: DataFrame, counts: DataFrame, vocabulary: str, text: str = "text") -> Model:
    """A model of the texts in ``documents``, whose words ``counts`` (word, n) has counted.

    The attention model begins with excerpts of about ``SAMPLE_TEXTS`` texts, drawn by hash from
    all of them, and then learns from every text. ``vocabulary`` is the path of a ``.tiktoken``
    rank file.
    """
    bounded_batches(documents.sparkSession)
    frequent = counts.where("word != 0").where(step(F.col("n")) >= frequent_from(counts)).select("word", "n").toArrow()
    words = frequent["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    total = counts.agg(F.sum("n")).first()[0] or 0
    texts = (counts.where("word = 0").agg(F.sum("n")).first()[0]) or 0
    drawn = F.pmod(F.xxhash64(*documents.columns), F.lit(1_000_000)) < 1_000_000 * SAMPLE_TEXTS / max(1, texts)

    @F.arrow_udf("words array<string>, whole boolean")
    def excerpt(column: pa.Array) -> pa.Array:
        return excerpts(column)

    rows = documents.where(drawn).limit(2 * SAMPLE_TEXTS).select(excerpt(text).alias("e")).select("e.*").collect()
    speller = Speller(read_ranks(vocabulary))
    ids, ends = [np.empty(0, np.int64)], [0]
    for row in sorted(rows, key=lambda r: (r["words"], r["whole"])):
        own = speller.spell(row["words"])[0]
        ids.append(np.append(own, -1) if row["whole"] else own)
        ends.append(ends[-1] + len(ids[-1]))
    ids = np.concatenate(ids)
    seen = id_counts(documents, speller, text)
    own = np.argsort(-seen, kind="stable")[:OTHER]
    outcome = np.full(len(seen) + 1, OTHER, np.int16)
    outcome[own], outcome[-1] = np.arange(len(own)), END
    share = seen + 0.5
    share[own] = 0
    share = np.log(share / share.sum(), out=np.zeros(len(share)), where=share > 0)
    sample = outcome[ids].astype(np.int64)
    counted = np.bincount(outcome[:-1], seen, OUTPUTS)
    counted[END] = texts
    attention = Attention.begin(counted).fit(sample, np.array(ends))
    model = Model(speller, attention, outcome, share.astype(np.float32),
                  np.append(END_WORD, words[order]), np.append(texts, frequent["n"].to_numpy()[order]), total)
    learn_from_all(model, documents, text)
    return model


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often all texts have each word, by its hash; their ends count as one word.
    A null text has an end only."""
    bounded_batches(documents.sparkSession)
    found = documents.select(text).mapInArrow(counted, "word long, n long")
    return stored(found.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def text_scores(documents: DataFrame, training: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of a text by a model of the texts in ``training``.
    ``base_score`` is that of its words by their smoothed counts there alone; ``n_known`` of its
    tokens, the words and one end, occur there. A null or empty text is just an end. Repeated
    rows are each scored. Without training texts every word is unknown.
    """
    bounded_batches(documents.sparkSession)
    counts = word_counts(training, text)
    model = documents.sparkSession.sparkContext.broadcast(train(training, counts, vocabulary, text))

    @F.arrow_udf(SCORED)
    def scored(column: pa.Array) -> pa.Array:
        return model.value.score(column)

    others = [c for c in documents.columns if c != text]
    rows = stored(documents.select(F.struct(*others).alias("row"), scored(text).alias("s"))
                  .select(F.monotonically_increasing_id().alias("at"), "row", "s.*"), "scored")
    rare = (rows.select("at", F.inline("rare")).join(counts, "word", "left").groupBy("at").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_base")))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    smoothed = F.log10(F.lit(totals["total"] + 0.5 * (totals["distinct"] + 1)))
    none = F.lit(0)
    return rows.join(rare, "at", "left").select(
        "row.*", "n_tokens", (F.col("known") + F.coalesce("more_known", none)).alias("n_known"),
        F.lit(totals["total"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", none) - F.col("n_tokens") * smoothed).alias("base_score"), "score")
