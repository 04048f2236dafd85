"""The linked tables of a few documents, written by hand."""

import datetime
import json

from fragledger import jobs

TIME = datetime.datetime(2026, 1, 5)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_documents_become_linked_tables(spark, tmp_path):
    # Documents made up for this test, with fields of odd types among them.
    event = {"type": "pointcap", "time": 7, "team": "Red", "point": "2"}
    documents = {
        1: {"info": {"total_length": 60, "date": 900, "rounds": [{"winner": "Blue"}]}, "teams": {"Red": {"score": 2}, "Blue": {"score": 1}},
            "players": {"STEAM_0:1:4": {"team": "Red", "kills": 3, "deaths": "1"}, "[U:1:5]": {"team": "Blue", "dmg": 2**70},
                        "BOT": {"team": ["Red"]}, "[U:1:6]": {"team": "red", "kills": None}, "x": 7},
            "rounds": [{"winner": None, "firstcap": "Red", "length": 9, "events": [event, 4]}, "odd", {"start_time": 5, "events": {}}],
            "chat": [{"steamid": "[U:1:5]", "name": "a", "msg": "gg \"wp\"\n"}, "plain", None, {"msg": "x" * 21_000_000}]},
        2: {"info": {"rounds": [{"winner": "Blue", "events": [event]}]}, "players": {"[U:1:5]": {"team": "Red"}}, "chat": {}},
        3: {"rounds": [], "info": {"rounds": [{"winner": "Blue"}]}},
        4: {"players": []},  # refused
    }
    logs = spark.createDataFrame([(i, json.dumps(d), TIME) for i, d in documents.items()], "id long, json string, time timestamp_ntz")
    logs.write.parquet(str(tmp_path / "match_logs.parquet"))
    players = jobs.match_tables(spark, str(tmp_path), str(tmp_path / "tables"))
    none = (None, None, None)
    assert rows(players) == sorted([
        (1, "STEAM_0:1:4", "[U:1:9]", "Red", "won", 3, None, None), (1, "[U:1:5]", "[U:1:5]", "Blue", "lost", *none),
        (1, "BOT", "BOT", None, None, *none), (1, "[U:1:6]", "[U:1:6]", "red", None, *none), (1, "x", "x", None, None, *none),
        (2, "[U:1:5]", "[U:1:5]", "Red", "drawn", *none)], key=repr)
    table = lambda name: rows(spark.read.parquet(str(tmp_path / "tables" / name)))
    assert [(r[0], r[5], r[6]) for r in table("matches")] == [(1, 60, 900), (2, None, None), (3, None, None)]
    assert table("rounds") == sorted([(1, 0, None, 9, None, "Red"), (1, 1, None, None, None, None), (1, 2, 5, None, None, None),
                                      (2, 0, None, None, "Blue", None)], key=repr)
    assert table("round_events") == sorted([(1, 0, 0, "pointcap", 7, "Red", None), (1, 0, 1, None, None, None, None),
                                            (2, 0, 0, "pointcap", 7, "Red", None)], key=repr)
    assert table("chat") == sorted([(1, 0, "[U:1:5]", "a", "gg \"wp\"\n"), (1, 1, *none), (1, 2, *none),
                                    (1, 3, None, None, "x" * 21_000_000)], key=repr)
