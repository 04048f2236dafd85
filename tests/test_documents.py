"""Hand-built documents: key normalization, map names, stopwatch winners, validation and a
four-log corpus whose totals are worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from fragledger.functions import clean_map_name, is_stopwatch_map, normalize_steam_id
from fragledger.operators import parse, stats, views
from fragledger.sources.match_logs import first_fetches

# Four made-up match documents, one per line.
CORPUS = [
    '{"success":true,"info":{"map":"cp_process_final","total_length":1800},"teams":{"Red":{"score":3},"Blue":{"score":2}},"names":{"[U:1:11]":"ana","[U:1:20]":"bo"},"players":{"[U:1:11]":{"drops":2,"ubers":8,"heal":20000,"class_stats":[{"type":"medic","kills":1,"deaths":9,"dmg":400}]},"[U:1:20]":{"drops":0,"ubers":0,"heal":0,"class_stats":[{"type":"scout","kills":25,"deaths":12,"dmg":7000},{"type":"heavyweapons","kills":100,"deaths":3,"dmg":10000}]}},"rounds":[{"firstcap":"Red"},{"firstcap":"Red"},{"firstcap":"Blue"}]}',
    '{"success":true,"info":{"map":"cp_process_rc2","total_length":1200},"teams":{"Red":{"score":1},"Blue":{"score":1}},"names":{"STEAM_0:1:5":"Ana2"},"players":{"STEAM_0:1:5":{"drops":20,"ubers":0,"heal":5000,"class_stats":[{"type":"medic","kills":0,"deaths":4,"dmg":100}]}},"rounds":[{"firstcap":"Red"}]}',
    '{"success":true,"info":{"map":"pl_upward","total_length":900,"rounds":[{"firstcap":"Blue","events":[{"type":"pointcap","point":2,"time":200}]},{"winner":"Red","events":[{"type":"pointcap","point":1,"time":120},{"type":"pointcap","point":2,"time":260}]}]},"teams":{"Red":{"score":4},"Blue":{"score":0}},"names":{"[U:1:11]":"ana"},"players":{"[U:1:11]":{"drops":0,"ubers":4,"heal":9000}}}',
    '{"success":false}',
]


def _logs(spark, bodies, start=1):
    rows = [(start + i, b, None) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "id bigint, json string, time timestamp_ntz")
    return df.withColumn("time", F.lit("2025-09-01 00:00:00").cast("timestamp_ntz"))


def _typed(spark, bodies):
    return parse.type_documents(_logs(spark, bodies))


def test_normalize_steam_id(spark):
    df = spark.createDataFrame([("STEAM_0:1:5",), ("STEAM_1:0:10",), ("[U:1:11]",), ("BOT",),
                                (None,), ("STEAM_ID_LAN",), ("STEAM_0:x:5",)], "k string")
    got = [r[0] for r in df.select(normalize_steam_id("k")).collect()]
    assert got == ["[U:1:11]", "[U:1:20]", "[U:1:11]", "BOT", None, None, None]


def test_clean_map_name(spark):
    cases = {"cp_process_final": "cp_process", "koth_product_rcx": "koth_product",
             "cp_granary_pro_rc8": "cp_granary_pro", "cp_process_f12": "cp_process_f",
             "koth_bagel_b1_v2": "koth_bagel_b1", "cp_orange3": "cp_orange",
             "ctf_2fort": "ctf_2fort", "123": "", "cp_x_rc3 ": "cp_x_rc3 ", "cp_x_rc3\n": "cp_x_rc3\n",
             "CP_X_RC3": "CP_X_RC", "cp_x_FINAL": "cp_x_FINAL", "cp_beta_b2": "cp_beta"}
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r[0]: r[1] for r in df.select("m", clean_map_name("m")).collect()}
    assert got == cases


def test_stopwatch_maps(spark):
    cases = {"pl_upward": True, "plr_hightower": True, "cp_steel_f12": True, "pl": False,
             "PL_upward": False, "cp_process": False, "cpXgorge": True, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r[0]: r[1] for r in df.select("m", is_stopwatch_map("m")).collect()}
    assert got == cases


def _sw(r0, r1, winner, location="rounds", corrected=False):
    def events(caps):
        return [{"type": "pointcap", "point": p, "time": t} for p, t in caps]
    rounds = []
    if r0 is not None:
        rounds = [{"events": events(r0)}, {"winner": winner, "events": events(r1)}]
    doc = {"success": True, "info": {"map": "pl_x", "total_length": 100}}
    if location == "rounds":
        doc["rounds"] = rounds
    else:
        doc["info"]["rounds"] = rounds
    return json.dumps(doc)


STOPWATCH_CASES = [
    ([(1, 100), (2, 200), (3, 300)], [(1, 150)], "Red", "Blue", "Blue"),
    ([(1, 100)], [(1, 50), (2, 90)], "Blue", "Red", "Red"),
    ([(1, 100), (2, 200)], [(1, 120), (2, 260)], "Red", "Blue", "Blue"),
    ([(1, 100), (2, 200)], [(1, 80), (2, 150)], "Blue", "Red", "Red"),
    ([(1, 100)], [(1, 100)], "Red", "Red", "Red"),
    ([(1, 100), (2, 200)], [(1, 400), (2, 900)], "Red", "Red", "Blue"),
    (None, None, None, "Red", "Red"),
]


@pytest.mark.parametrize("r0,r1,w,expect,expect_corrected", STOPWATCH_CASES)
def test_stopwatch_winner(spark, r0, r1, w, expect, expect_corrected):
    typed = _typed(spark, [_sw(r0, r1, w)])
    row = typed.select("winner", "winner_corrected").first()
    assert (row.winner, row.winner_corrected) == (expect, expect_corrected)


def test_stopwatch_unlogged_last_capture(spark):
    doc = {"success": True, "info": {"map": "pl_x", "total_length": 100},
           "rounds": [{"events": [{"type": "pointcap", "point": 1, "time": 100},
                                  {"type": "pointcap", "point": 2, "time": 200}]},
                      {"winner": "Blue", "events": [{"type": "pointcap", "point": 1, "time": 90},
                                                    {"type": "round_win", "team": "Blue",
                                                     "time": 150}]}]}
    assert _typed(spark, [json.dumps(doc)]).first().winner == "Red"


def test_info_rounds_fallback_and_empty_top_level(spark):
    r0, r1 = [(1, 100), (2, 200)], [(1, 120), (2, 260)]
    info_only = _sw(r0, r1, "Red", location="info")
    doc = json.loads(info_only)
    doc["rounds"] = []
    both = json.dumps(doc)
    got = [r.winner for r in _typed(spark, [info_only, both]).orderBy("id").collect()]
    assert got == ["Blue", "Red"]


def test_rejections(spark):
    bodies = [
        "<html><body>502</body></html>",
        '{"success":true,"players":[]}',
        '{"success":true,"info":{"total_length":10},"players":{"[U:1:1]":{"drops":1,"heal":5}}}',
        '{"success":true,"info":{"map":"cp_x_rc1"},"players":{}}',
        '{"success":false}',
        '{"success":true,"info":{"total_length":10},"players":{"STEAM_ID_LAN":{"drops":1,"ubers":1,"heal":1}}}',
        '{"success":true,"info":{"total_length":10},"players":{"[U:1:11]":{"drops":1,"ubers":1,"heal":1},"STEAM_0:1:5":{"drops":2,"ubers":0,"heal":1}}}',
        '{"success":true,"info":{"total_length":10},"players":{"[U:1:1]":{"drops":"3","ubers":1,"heal":1}}}',
        '{"success":true,"info":{"total_length":10.5}}',
        '{"success":true,"info":{"total_length":10},"teams":{"Red":{"score":"2"}}}',
        '{"success":true,"info":{"map":"123"},"players":{}}',
        '{"success":true,"info":{"total_length":10',
        '{"success":true,"info":{"total_length":10},"players":{"BOT":{"ubers":3,"heal":1}}}',
        '[1, 2]',
    ]
    reasons = {r.id: r.reason for r in parse.rejected(_typed(spark, bodies)).collect()}
    assert reasons == {1: "not_json", 2: "bad_shape", 3: "missing_counter", 4: "missing_length",
                       6: "bad_steam_id", 7: "duplicate_medic", 8: "bad_shape", 9: "bad_shape",
                       10: "bad_shape", 12: "not_json", 14: "not_json"}


def test_medic_rows_follow_operator_precedence(spark):
    doc = {"success": True, "info": {"total_length": 60}, "players": {
        "a": {"drops": 20, "ubers": 0, "heal": 1}, "bb": {"drops": 0, "ubers": 1, "heal": 1},
        "ccc": {"drops": 0, "ubers": 0, "heal": 1}, "dddd": {"ubers": 3, "heal": 1}}}
    typed = _typed(spark, [json.dumps(doc)])
    assert sorted(r.steamid for r in views.log_medic_stats(typed).collect()) == ["a", "bb"]
    assert sorted(r.steamid for r in views.log_medic_stats(typed, corrected=True).collect()) == ["bb"]
    assert typed.first().medic_keys == ["a", "bb", "dddd"]


def test_key_order_and_raw_keys(spark):
    doc = {"success": True, "info": {"total_length": 60}, "players": {
        "[U:1:11]": {"drops": 0}, "STEAM_0:1:5": {"drops": 0}, "BOT": {"drops": 0},
        "[U:1:2]": {"drops": 0}}}
    typed = _typed(spark, [json.dumps(doc)])
    assert typed.first().player_ids == ["BOT", "[U:1:2]", "[U:1:11]", "[U:1:11]"]
    keys = {r.steam_id: r.raw_key for r in views.raw_player_keys(typed).collect()}
    assert keys == {"BOT": "BOT", "[U:1:2]": "[U:1:2]", "[U:1:11]": "[U:1:11]"}


def test_golden_corpus(spark):
    typed = _typed(spark, CORPUS)
    medic = {r.steam_id: r for r in stats.medic_stats(typed).collect()}
    m = medic["[U:1:11]"]
    assert (m.games, m.heals, m.drops, m.ubers, m.medic_time) == (3, 34000, 22, 12, 3900)
    assert m.dpu == pytest.approx(22 / 12) and m.dpg == pytest.approx(22 / 3)
    names = {(r.steam_id, r.name): (r["count"], r.use_time)
             for r in stats.player_names(typed).collect()}
    assert names == {("[U:1:11]", "ana"): (2, 2700), ("[U:1:11]", "Ana2"): (1, 1200),
                     ("[U:1:20]", "bo"): (1, 1800)}
    users = {r.steam_id: r.name for r in stats.user_names(stats.player_names(typed)).collect()}
    assert users == {"[U:1:11]": "ana", "[U:1:20]": "bo"}
    g = stats.global_stats(stats.medic_stats(typed)).first()
    assert (g.drops, g.ubers, g.games, g.medic_time) == (22, 12, 3, 3900)
    maps = {r.map: r for r in stats.map_stats(typed).collect()}
    cp = maps["cp_process"]
    assert (cp["count"], cp.red_wins, cp.blue_wins, cp.red_score, cp.blue_score) == (2, 1, 0, 4, 3)
    assert (cp.midfight_blue, cp.midfight_red) == (3, 1)
    assert (cp.scout_kills, cp.scout_deaths, cp.scout_damage) == (25, 12, 7000)
    assert (cp.heavy_kills, cp.heavy_deaths, cp.heavy_damage) == (0, 3, 0)
    assert (cp.medic_kills, cp.medic_deaths, cp.medic_damage) == (1, 13, 500)
    assert cp.play_time == 3000
    pl = maps["pl_upward"]
    assert (pl["count"], pl.red_wins, pl.blue_wins, pl.red_score, pl.blue_score) == (1, 0, 1, 0, 1)
    assert (pl.midfight_blue, pl.midfight_red, pl.play_time) == (0, 0, 900)
    failure = views.log_map_stats(typed).where("id = 4").first()
    assert failure.map is None and failure.length is None
    assert failure.red_score == 0 and failure.scout_kills == 0
    ranked = stats.ranked_medic_stats(stats.medic_stats(typed),
                                      stats.user_names(stats.player_names(typed)))
    assert ranked.count() == 0
    assert stats.medic_names(stats.player_names(typed), stats.medic_stats(typed)).count() == 0


def test_class_stat_guards(spark):
    doc = {"success": True, "info": {"total_length": 60}, "players": {"a": {"class_stats": [
        {"type": "scout", "kills": 99, "deaths": "5", "dmg": 9999},
        {"type": "scout", "kills": 100, "deaths": None, "dmg": 10000},
        {"type": "scout", "kills": -9, "dmg": "12"},
        {"type": "scout", "kills": -10}]}}}
    row = _typed(spark, [json.dumps(doc)]).first()
    assert (row.scout_kills, row.scout_deaths, row.scout_damage) == (90, 5, 10011)


def test_first_fetch_wins(spark):
    rows = [(7, "b", "2025-09-02 00:00:00"), (7, "a", "2025-09-02 00:00:00"),
            (7, "0", "2025-09-03 00:00:00"), (8, "x", "2025-09-01 00:00:00")]
    df = spark.createDataFrame(rows, "id bigint, json string, t string").select(
        "id", "json", F.col("t").cast("timestamp_ntz").alias("time"))
    got = {r.id: r.json for r in first_fetches(df).collect()}
    assert got == {7: "a", 8: "x"}


def test_odd_shapes_degrade_per_element(spark):
    # A made-up document with entries and fields of unexpected shapes.
    doc = {"info": {"total_length": 60, "map": "pl_x"},
           "players": {"a": 5, "b": {"drops": 0, "ubers": 0, "heal": 1, "class_stats": "oops"},
                       "c": {"drops": 0, "class_stats": [5, {"type": "scout", "kills": "7"}]}},
           "names": {"a": None, "b": 5, "c": {"x": 1}},
           "rounds": [{"events": [{"type": "pointcap", "point": "2", "time": "100"}]},
                      {"events": "bad", "winner": 7}]}
    typed = _typed(spark, [json.dumps(doc)])
    row = typed.first()
    assert row.reason is None
    assert row.player_ids == ["a", "b", "c"]
    assert row.scout_kills == 7
    assert {n.key: n.name for n in row.names} == {"a": None, "b": "5", "c": '{"x":1}'}
    assert row.winner == "Blue"
    assert row.n_players == 3


def test_checks_of_shape_copy_no_document(spark):
    logs = spark.createDataFrame([], "id long, json string, time timestamp_ntz")
    plan = parse.type_documents(logs)._jdf.queryExecution().analyzed().toString()
    assert "try_variant_get" in plan and "MapType(StringType,VariantType" not in plan
