"""Name search against brute force over every (search, name) pair."""

import re

import duckdb
import pytest

from fragledger import jobs
from tests.conftest import data_dir


def trigrams(text):
    grams = set()
    for word in re.findall(r"[^\W_]+", text.lower()):
        padded = "  " + word + " "
        grams.update(padded[i:i + 3] for i in range(len(padded) - 2))
    return grams


def similarity(a, b):
    ga, gb = trigrams(a), trigrams(b)
    if not ga or not gb:
        return 0.0
    return len(ga & gb) / len(ga | gb)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    folder = data_dir(request.param)
    names = jobs.player_names(spark, folder).cache()
    con = duckdb.connect()
    searches = con.execute(f"select search_id, text from '{folder}/name_searches.parquet'").fetchall()
    return spark, folder, names, [tuple(r) for r in names.collect()], searches


def test_batch_name_search_is_exact(tables):
    spark, folder, names, name_rows, searches = tables
    want = sorted((sid, s, n, c) for sid, text in searches if text is not None
                  for s, n, c, _u in name_rows if text.lower() in n.lower())
    got = sorted(tuple(r) for r in jobs.batch_name_search(spark, folder).collect())
    assert got == want


def test_batch_similar_names_is_exact(tables):
    spark, folder, names, name_rows, searches = tables
    want = sorted((sid, s, n, round(similarity(text, n), 9)) for sid, text in searches
                  if text is not None for s, n, _c, _u in name_rows
                  if similarity(text, n) >= 0.3)
    got = sorted((a, b, c, round(d, 9)) for a, b, c, d in
                 jobs.batch_similar_names(spark, folder).collect())
    assert got == want
