"""Randomly shaped documents, typed by Spark and by the plain-Python model, field by field.

The documents are made up for the test: random keys in every format, counters of every
JSON type, missing and null fields, entries that are not objects, rounds in either place.
"""

import json
import random

from pyspark.sql import functions as F

from fragledger.operators import parse
from tests.model import CLASSES, PREFIX, Archive, normalize

KEYS = ["[U:1:5]", "STEAM_0:1:2", "STEAM_1:0:2", "BOT", "STEAM_ID_LAN", "[U:1:9]", "STEAM_0:0:x",
        "[U:1:10]"]
MAPS = ["pl_x_rc1", "cp_steel_b2", "koth_a_final", "", "123", "ctf_y ", None, 7, "cp_gorge"]


def _scalar(rng):
    return rng.choice([0, 1, 3, 14, 15, 20, -2, "3", 2.5, 4.0, None, True, "x", 10**20])


def _maybe(rng, d, key, value):
    roll = rng.random()
    if roll < 0.7:
        d[key] = value
    elif roll < 0.8:
        d[key] = None


def _entry(rng):
    if rng.random() < 0.05:
        return rng.choice([5, "x", [1]])
    e = {}
    for f in ("drops", "ubers", "heal"):
        _maybe(rng, e, f, rng.choice([0, 0, 1, 2, 16, 20]) if rng.random() < 0.8 else _scalar(rng))
    if rng.random() < 0.8:
        stats = []
        for _ in range(rng.randint(0, 3)):
            if rng.random() < 0.05:
                stats.append(5)
                continue
            s = {"type": rng.choice(CLASSES + ["unknown", 3])}
            for f in ("kills", "deaths", "dmg"):
                _maybe(rng, s, f, rng.choice([0, 9, 99, 100, -9, -10, 9999, 10000, "5", "ab", 1.5]))
            stats.append(s)
        e["class_stats"] = stats if rng.random() < 0.95 else "oops"
    return e


def _events(rng):
    ev = []
    for _ in range(rng.randint(0, 4)):
        e = {"type": rng.choice(["pointcap", "round_win", "other"]),
             "time": rng.choice([10, 100, 250, 900, "300", None])}
        if rng.random() < 0.7:
            e["point"] = rng.choice([1, 2, 3, "2", None])
        if rng.random() < 0.5:
            e["team"] = rng.choice(["Red", "Blue", None])
        ev.append(e)
    return ev


def _document(rng):
    doc = {"success": rng.choice([True, False, "true", None])}
    info = {}
    _maybe(rng, info, "map", rng.choice(MAPS))
    _maybe(rng, info, "total_length", rng.choice([600, 1200, 1500]) if rng.random() < 0.9
           else _scalar(rng))
    _maybe(rng, info, "AD_scoring", rng.choice([True, False, "true", "false"]))
    rounds = [{"firstcap": rng.choice(["Red", "Blue", None]), "winner": rng.choice(["Red", "Blue", None]),
               "events": _events(rng)} for _ in range(rng.randint(0, 3))]
    where = rng.random()
    if where < 0.4:
        doc["rounds"] = rounds
    elif where < 0.7:
        info["rounds"] = rounds
    doc["info"] = info if rng.random() < 0.97 else "broken"
    doc["teams"] = {"Red": {"score": rng.choice([0, 1, 2, "2", None])},
                    "Blue": {"score": rng.choice([0, 1, 2, 3])}} if rng.random() < 0.95 else []
    players = {k: _entry(rng) for k in rng.sample(KEYS, rng.randint(0, 5))}
    doc["players"] = players if rng.random() < 0.97 else []
    doc["names"] = {k: rng.choice(["ana", "Ana", " bo ", "🔥", None, 5]) for k in
                    rng.sample(KEYS, rng.randint(0, 4))}
    return json.dumps(doc)


def test_random_documents_match_the_model(spark):
    rng = random.Random(20260110)
    bodies = [_document(rng) for _ in range(400)]
    rows = [(i, b, None) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "id bigint, json string, time timestamp_ntz").withColumn(
        "time", F.lit("2025-09-01 00:00:00").cast("timestamp_ntz"))
    typed = {r.id: r for r in parse.type_documents(df).collect()}
    model = Archive([(i, b, "2025-09-01") for i, b in enumerate(bodies)])
    assert {i: r.reason for i, r in typed.items() if r.reason} == model.reasons
    maps = model.log_map_stats()
    assert len(model.docs) > 50
    for i, doc in model.docs.items():
        row = typed[i]
        players = doc.get("players") or {}
        keys = sorted(players, key=lambda k: (len(k.encode()), k.encode()))
        assert [p.key for p in row.players] == keys
        assert row.player_ids == [normalize(k) for k in keys]
        m = maps[i]
        assert (row.red_score, row.blue_score, row.red_wins, row.blue_wins) == (
            m["red_score"], m["blue_score"], m["red_wins"], m["blue_wins"]), i
        assert (row.midfight_red, row.midfight_blue) == (m["midfight_red"], m["midfight_blue"])
        for c in CLASSES:
            for measure in ("kills", "deaths", "damage"):
                col = f"{PREFIX[c]}_{measure}"
                assert row[col] == m[col], (i, col)
    medic = {(r[0], r[1]) for r in model.log_medic_stats()}
    got = {(i, p.steam_id) for i, r in typed.items() if r.reason is None for p in r.players
           if (p.drops or 0) > 0 or ((p.ubers or 0) > 0 and p.drops is not None and p.drops < 15)}
    assert got == medic
