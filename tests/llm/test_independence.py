"""A text's scores depend on that text alone, not on those that are worked on with it."""

import random

import numpy as np
import pyarrow as pa

from fragledger.llm import language, quality

rng = random.Random(8)
LETTERS = "abcdeéß漢 \n"
TEXTS = ["", "a", "b", " ", "é", "ab", "a a a", "x y", "same words same words same words"] + [
    "".join(rng.choices(LETTERS, k=rng.choice([1, 2, 3, 5, 40, 900]))) for _ in range(150)]


def in_batches(score):
    """Results of ``score`` by text, for each text alone and for shuffled batches."""
    yield {t: score([t])[0] for t in TEXTS}
    for size in (7, 40, 159):
        order = rng.sample(TEXTS, len(TEXTS))
        batches = [order[i:i + size] for i in range(0, len(order), size)]
        yield {t: r for batch in batches for t, r in zip(batch, score(batch))}


def test_quality_scores_are_independent():
    weights = np.random.default_rng(1).normal(size=quality.BUCKETS).astype(np.float32)
    alone, *batched = in_batches(lambda b: quality.score(pa.array(b), weights, 0.1).tolist())
    assert all(found == alone for found in batched)
    assert len(set(alone.values())) > 100


def test_languages_are_independent(monkeypatch):
    random_field = np.random.default_rng(2)
    field = language.Field(["aa", "bb", "cc"], random_field.integers(-40_000, 40_000, (language.BUCKETS, 3), np.int32),
                           random_field.normal(size=(3, 3)))
    alone, *batched = in_batches(lambda b: list(zip(*language.predict(pa.array(b), field))))
    monkeypatch.setattr(language, "SCORE_BLOCK", 3 * language.CHAIN)
    monkeypatch.setattr(language, "BYTE_BLOCK", 5)
    assert all(found == alone for found in [*batched, *in_batches(
        lambda b: list(zip(*language.predict(pa.array(b), field))))])
    assert {name for name, _ in alone.values()} == {"aa", "bb", "cc", "und"}
