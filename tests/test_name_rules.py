"""Map-name cleaning, stopwatch patterns and key normalization on generated strings,
against the plain-Python model."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fragledger.functions import clean_map_name, is_stopwatch_map, normalize_steam_id
from tests.model import clean_map, is_stopwatch, normalize

PIECES = ["_", "a", "b", "beta", "u", "r", "v", "rc", "final", "comptf", "ugc", "cp", "pl", "koth",
          "steel", "gorge", "x", "Q", "0", "1", "9", "12", " ", "\n", "é", "-"]
KEY_PIECES = ["STEAM", "_", "0", "1", ":", "5", "10", "x", "[U:1:", "]", "BOT", " ", "-", "ID_LAN"]

maps = st.lists(st.sampled_from(PIECES), min_size=0, max_size=8).map("".join)
keys = st.lists(st.sampled_from(KEY_PIECES), min_size=0, max_size=7).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(maps, min_size=200, max_size=200), st.lists(keys, min_size=200, max_size=200))
def test_name_rules_match_the_model(spark, names, raw_keys):
    df = spark.createDataFrame([(m, k) for m, k in zip(names, raw_keys)], "m string, k string")
    rows = df.select("m", "k", clean_map_name("m").alias("c"), is_stopwatch_map("m").alias("s"),
                     normalize_steam_id("k").alias("n")).collect()
    for r in rows:
        assert r.c == clean_map(r.m), r.m
        assert r.s == is_stopwatch(r.m), r.m
        assert r.n == normalize(r.k), r.k
