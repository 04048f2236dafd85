"""Stages of the document pipeline on small made-up texts."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"
# Made-up languages, each with syllables of its own.
SYLLABLES = {"aa": "ba ke lo mi", "bb": "sch tz pf urg", "cc": "eau oux ille gne", "dd": "zhy vrk qo wix"}


def speech(lang, seed, n):
    rng = random.Random(f"{lang}{seed}")
    return ["".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n)]


@pytest.mark.parametrize("langs", [["aa", "bb"], ["aa", "bb", "cc", "dd"]])
def test_texts_mixed_evenly_from_all_languages_go(spark, langs):
    clean = [(i, " ".join(speech(langs[i % len(langs)], i, 80)), langs[i % len(langs)])
             for i in range(80)]
    mixed = [(i, " ".join(w for lang in langs for w in speech(lang, i, 40)), None)
             for i in range(100, 110)]
    documents = spark.createDataFrame(clean + mixed + [(200, "123 !", None)], SCHEMA)
    kept = corpus_pipeline.keep_known_language(spark, documents, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(80))


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    a, b, c = (" ".join(speech("aa", seed, 60)) for seed in "abc")
    rows = [(1, a, "aa"), (5, a, "aa"), (5, b, "aa"), (7, b, "aa"), (7, b, "aa"), (None, b, "aa"),
            (None, c, "aa"), (None, c, "aa")]
    kept = corpus_pipeline.keep_one_of_each_class(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, a), (5, b), (None, c)}
    assert kept.count() == 3


def test_benchmark_passages_go_from_rows_without_id_too(spark, tmp_path):
    item, other = (" ".join(speech("aa", seed, 40)) for seed in "xy")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    documents = spark.createDataFrame([(None, item, "aa"), (None, other, "aa"), (3, item, "aa")], SCHEMA)
    kept = corpus_pipeline.drop_contaminated(spark, documents, str(tmp_path))
    assert [r["text"] for r in kept.collect()] == [other]


def test_texts_stay_if_no_language_is_known(spark):
    documents = spark.createDataFrame([(1, "été", None), (2, "12 !", None), (3, None, None)], SCHEMA)
    kept = corpus_pipeline.keep_known_language(spark, documents, "")
    assert [r["doc_id"] for r in kept.collect()] == [1]
