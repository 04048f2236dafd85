"""Log-probabilities of texts against plain counts, and the attention model against plain loops."""

import copy
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fragledger.llm import jobs, scoring


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0D]+", lowered) + [None]


def small_model(seed=1):
    rng = np.random.default_rng(seed)
    return scoring.Attention.begin(rng.integers(0, 50, scoring.OUTPUTS)), rng


def test_each_id_is_scored_once_from_the_ids_before_it():
    model, rng = small_model()
    ids, ends = rng.integers(0, scoring.OUTPUTS, 250), np.array([0, 0, 1, 33, 130, 250])
    found = model.log_probabilities(ids, ends)
    for low, high in zip(ends[:-1], ends[1:]):
        seen = [scoring.PAD, scoring.START, *ids[low:high]]
        for i in range(high - low):
            start = i // scoring.STEP * scoring.STEP - (scoring.WINDOW - scoring.STEP)
            back = [(i - j, seen[j + 1]) for j in range(max(0, start), i + 1)]
            weight = np.array([math.exp(model.query[seen[i + 1]] @ model.key[k] + model.near[d]) for d, k in back])
            hidden = weight / weight.sum() @ model.value[[k for _, k in back]]
            hidden = np.append(np.maximum(hidden + model.last[seen[i + 1]] + model.before[seen[i]], 0), 1)
            group, member = divmod(ids[low + i], scoring.SIDE)
            want = sum(x[c] - math.log(np.exp(x).sum()) for x, c in (
                (hidden @ model.group, group), (hidden @ model.member[group], member)))
            assert abs(found[low + i] - want) < 1e-4


def test_slopes_equal_small_differences():
    model, rng = small_model()
    ids, ends = rng.integers(0, scoring.OUTPUTS, 150), np.array([0, 70, 150])
    for name in vars(model):
        setattr(model, name, getattr(model, name).astype(float))
    slopes = model.slopes(*(lambda i, t, p: (i, t, p >= 0))(*scoring.Windows(ids, ends)[:]))
    for (name, table), slope in zip(vars(model).items(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept, losses = table[at], []
        for change in (0.01, -0.01):
            table[at] = kept + change
            losses.append(-model.log_probabilities(ids, ends).astype(float).mean())
        table[at] = kept
        assert abs((losses[0] - losses[1]) / 0.02 - slope[at]) < 0.05 * abs(slope[at]) + 1e-5, name


@pytest.mark.parametrize("frequent", [5, scoring.FREQUENT])
def test_scores_and_word_counts(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "FREQUENT", frequent)
    monkeypatch.setattr(scoring, "MOST_COUNTED", 50)
    rng = random.Random(6)
    make = lambda n: " ".join(rng.choice("abc") + rng.choice(["the", "sun", "Überall", "x%"]) + str(rng.randrange(5))
                              for _ in range(n))
    texts = [None, "", " \n", "One", "one ONE", "w" * 100_000, "漢字 \x0b é", make(5000)] + [make(60) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(9, texts[9]), (None, "one")]
    spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, score string").write.parquet(
        str(tmp_path / "documents.parquet"))
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    total = sum(counts.values())
    found = jobs.language_model_scores(spark, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(i) for i, _ in rows)
    by_id = dict(rows)
    for r in found:
        own = tokens(by_id[r["doc_id"]])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held(r["doc_id"]), len(own), sum(counts[t] > 0 for t in own), total)
        assert abs(r["base_score"] - base) < 1e-6 * len(own) and r["score"] < 0
    again = [r["score"] for r in found if r["doc_id"] == 9]
    assert len(again) == 2 and abs(again[0] - again[1]) < 1e-3


def test_model_beats_word_counts_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = jobs.language_model_scores(spark, folder).where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert found["sum(score)"] > found["sum(base_score)"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert scoring.text_scores(empty, some, jobs.byte_bpe_file()).count() == 0
    row = scoring.text_scores(some, empty, jobs.byte_bpe_file()).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert abs(row["base_score"]) < 1e-9 and row["score"] < 0


def test_model_learns_from_texts_outside_the_first_excerpts(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SAMPLE_TEXTS", 0)
    texts = spark.createDataFrame(
        [(i, "morning sunshine over quiet mountains " * 40) for i in range(400)], "doc_id long, text string")
    started = []
    learn = scoring.learn_from_all
    monkeypatch.setattr(scoring, "learn_from_all", lambda model, *rest: (
        started.append(copy.deepcopy(model)), learn(model, *rest)))
    model = scoring.train(texts, scoring.word_counts(texts), jobs.byte_bpe_file())
    ids, ends = model.speller.spell("morning sunshine over quiet mountains".split())
    assert (model.outcome[ids] < scoring.OTHER).all()
    row, ends = model.outcome[ids].astype(int), np.array([0, len(ids)])
    before, after = (m.attention.log_probabilities(row, ends).sum() for m in (started[0], model))
    assert after > before + 0.1
