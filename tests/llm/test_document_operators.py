"""Document operators against brute-force versions on small made-up texts, odd rows included."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fragledger.llm import decontaminate, language, licenses, neardup, quality, repetition

WORDS = [a + b for a in "ba ce di fo gu".split() for b in "lan mer nis tor vex".split()]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentence(seed, n, vocabulary=WORDS):
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


def table(spark, texts):
    """Texts with ids, and an extra column named like a result."""
    return spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score double")


ODD = [None, "", " \n\t", "!!!", "É", "one", "a b", "Ünï cødé " * 3, "x" * 300_000, "same same"]


@pytest.fixture(scope="module")
def texts():
    plain = [sentence(i, n) for i, n in enumerate([3, 12, 60, 200, 200, 4000])]
    changed = plain[4].split()
    changed[100] = "changed"
    return ODD + plain + plain[3:4] * 3 + [" ".join(changed), (plain[2] + "\n") * 4, "same same"]


def test_repetition_counts_match_brute_force(spark, texts):
    rows = {r["doc_id"]: r for r in repetition.repetition(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = re.findall("[^\x20\x09-\x0D]+", text or "")
        grams = Counter(tuple(found[k:k + 3]) for k in range(len(found) - 2))
        under = {k + j for k in range(len(found) - 2) if grams[tuple(found[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(under))
    assert rows[len(texts) - 2]["repetitive"] and not rows[12]["repetitive"]


def test_near_duplicates_match_all_pairs(spark, texts):
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(table(spark, texts)).collect()}
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            same = texts[i] is not None and texts[i] == texts[j]
            if same or both and both >= 0.8 * len(sets[i] | sets[j]):
                parent = [min(parent[i], parent[j]) if p in (parent[i], parent[j]) else p for p in parent]
    assert found == dict(enumerate(parent))


def test_copies_linked_only_through_their_original_share_a_class(spark):
    original = sentence(1, 400).split()
    copies = []
    for seed in range(40):  # each close to the original, but not to one another
        changed = original.copy()
        for at in random.Random(seed).sample(range(0, 400, 10), 8):
            changed[at] = f"new{seed}"
        copies.append(" ".join(changed))
    documents = table(spark, copies + [" ".join(original)])
    assert {r["class_id"] for r in neardup.near_duplicates(documents).collect()} == {0}


def test_close_pairs_among_many_pages_of_one_template_are_found(spark):
    """Pages of a template are 0.78 alike, and pairs that also share some own words 0.81."""
    template, pages, pairs = sentence(7, 200), 600, 60
    texts = []
    for i in range(pages):
        pair = i // 2 if i < 2 * pairs else i + pages
        texts.append(" ".join([template, *(f"both{pair}x{k}" for k in range(4)),
                               *(f"own{i}x{k}" for k in range(24))]))
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: i // 2 * 2 if i < 2 * pairs else i for i in range(pages)}


def test_all_similar_sets_meet_under_a_key():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**32, 120).astype(np.uint32)
    sets = [np.unique(np.concatenate([rng.choice(common, rng.integers(80, 120), replace=False),
                                      rng.integers(0, 2**32, rng.integers(0, 15)).astype(np.uint32)]))
            for _ in range(300)]
    values = np.concatenate(sets)
    column = neardup.lists(values.view(np.int32), np.cumsum([0, *map(len, sets)]), neardup.pa.int32())
    counts = np.bincount(values % neardup.CELLS, minlength=neardup.CELLS)
    smaller, larger = ([{at["key"] for at in keys} for keys in side.to_pylist()]
                       for side in neardup.prefixes(column, counts, 0.8))
    similar = 0
    for i, left in enumerate(sets):
        for j, right in enumerate(sets):
            both = len(np.intersect1d(left, right)) if i != j and len(left) <= len(right) else 0
            if both and both >= 0.8 * (len(left) + len(right) - both):
                similar += 1
                assert smaller[i] & larger[j]
    assert similar > 100


@pytest.mark.parametrize("weighted", [False, True])
def test_signatures_estimate_weighted_similarity(weighted):
    rng = np.random.default_rng(5)
    items = rng.integers(0, 2**63, 900).astype(np.uint64)
    weights = rng.integers(1, 9, 900).astype(float) if weighted else np.ones(900)
    left, right = np.arange(0, 600), np.arange(200, 900)
    both = np.concatenate([left, right])
    found = neardup.signatures(items[both], weights[both], np.array([0, 600, 1300]), 4000)
    assert abs((found[0] == found[1]).mean() - weights[200:600].sum() / weights.sum()) < 0.03


def test_license_phrases_and_signatures(spark):
    texts = ODD + ["Licensed under the Apache License, Version 2.0. All rights reserved.",
                   "CC-BY cc by-nc 4.0", "SPDX-License-Identifier: MIT", "accby all rights  reserved"]
    rows = licenses.license_scan(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == [len(words(t)) for t in texts]
    assert all(r["labels"] == [] and r["score"] == 0 and r["first_word"] is None for r in rows[:len(ODD)])
    apache, commons, tag, plain = rows[len(ODD):]
    assert apache["labels"] == ["apache-2.0", "reserved"] and apache["first_word"] == 8
    assert (commons["n_phrases"], commons["first_word"], commons["last_word"]) == (2, 0, 2)
    assert "cc-by-nc-4.0" in commons["labels"] and "cc-by-4.0" not in commons["labels"]
    assert tag["labels"] == ["mit"] and plain["phrase_labels"] == ["reserved"]


@pytest.mark.parametrize("text, labels", [
    ("GNU Lesser General\nPublic License", {"gpl", "lgpl"}),
    ("Licensed under the Apache License,\n    Version 2.0", {"apache-2.0"}),
    ("# under the Mozilla\n# Public License,\r\n#\tv. 2.0", {"mpl-2.0"}),
    (" * Creative\n * Commons Attribution-\n * ShareAlike 4.0", {"cc-by-sa-4.0"}),
    ("// Permission is hereby\n// granted, free  of charge", {"permission-granted"}),
    ("Apache * License", set()),
])
def test_wrapped_license_notices_keep_their_labels(text, labels):
    found = licenses.scan(licenses.pa.array([text]), licenses.signature_rules(),
                          licenses.phrase_rules(licenses.PHRASES))
    assert set(found[0].as_py()["labels"]) == labels


def test_contamination_matches_brute_force(spark, texts):
    items = [None, "", "ONE", texts[12][:200], texts[15][500:1500], texts[15][700:900], "ünï CØDÉ ünï"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.contamination(table(spark, texts), benchmark).collect()
    windows = {}
    for item, text in enumerate(items):
        w = words(text)
        for i in range(max(1, len(w) - 9)) if w else []:
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    for r in rows:
        w, hit, found = words(texts[r["doc_id"]]), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[i:i + size])):
                    found |= owners
                    hit |= set(range(i, i + size))
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(found))


def test_quality_model_separates_held_out_texts(spark):
    good = [sentence(i, 40) for i in range(60)]
    bad = [sentence(i, 40).replace(" ", "&& ") for i in range(100, 160)]
    known = table(spark, good[:40] + bad[:40] + [None])
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)] + [(80, 1), (81, 0), (None, 0)],
                                   "doc_id long, label int")
    model = quality.train(known, labels)
    rows = quality.quality_scores(table(spark, good[40:] + bad[40:] + ODD), model).orderBy("doc_id").collect()
    assert all(r["score"] > 0.5 for r in rows[:20]) and all(r["score"] < 0.5 for r in rows[20:40])
    assert all(0 <= r["score"] <= 1 for r in rows)
    only_good = quality.train(known, labels.where("label = 1"))
    assert quality.quality_scores(table(spark, ["any"]), only_good).first()["score"] > 0.9


def test_language_of_texts_and_of_their_parts(spark):
    vocabularies = {"aa": ["bano", "lema", "tiro", "suna"], "bb": ["krsch", "pflüt", "zwerk", "grumf"]}
    rows = [(i, sentence(i, 30, vocabularies[lang]), lang) for i in range(60) for lang in vocabularies]
    documents = spark.createDataFrame(rows + [(99, "no language", None), (98, None, "aa")],
                                      "doc_id long, text string, lang string")
    field = language.train(documents)
    mixed = sentence(1, 30, vocabularies["aa"]) + " " + sentence(2, 10, vocabularies["bb"])
    found = language.identify(table(spark, [None, "", "123 !", "bano lema", "PFLÜT krsch", mixed]), field)
    found = [(r["lang_pred"], r["score"]) for r in found.orderBy("doc_id").collect()]
    assert [f[0] for f in found] == ["und", "und", "und", "aa", "bb", "aa"]
    assert abs(found[5][1] - 0.75) < 0.05
    none = language.train(documents.where("lang IS NULL"))
    assert language.identify(table(spark, ["any"]), none).first()["lang_pred"] == "und"


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    paths = np.stack(np.meshgrid(*[range(3)] * 4, indexing="ij"), -1).reshape(-1, 4)
    weight = np.exp([sum(scores[t, p[t]] for t in range(4)) + sum(moves[p[t], p[t + 1]] for t in range(3))
                     for p in paths])
    want = [[weight[paths[:, t] == k].sum() / weight.sum() for k in range(3)] for t in range(4)]
    found, _ = language.marginals(scores, moves, np.array([0]), np.array([4]))
    assert np.allclose(found, want)


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (repetition.repetition(empty), neardup.near_duplicates(empty), licenses.license_scan(empty),
                  decontaminate.contamination(empty, benchmark)):
        assert found.count() == 0
    assert decontaminate.contamination(table(spark, ["x"]), benchmark).first()["n_hit"] == 0
