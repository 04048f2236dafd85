"""Charge impact against a nested loop, and player ratings against Newton's method."""

import datetime
import json
import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from fragledger.operators import lookups, parse, teams
from fragledger.session import Workspace, cut_lineage
from tests.model import normalize

START = datetime.datetime(2026, 1, 5, 18, 0, 0)


def typed(spark, documents):
    """Typed copies of {id: (red players, blue players, red score, blue score)}."""
    rows = []
    for i, (red, blue, r, b) in documents.items():
        players = [(p, "Red") for p in red] + [(p, "Blue") for p in blue]
        rows.append((i, json.dumps({"success": True, "info": {"map": "cp_x", "total_length": 9},
                                    "teams": {"Red": {"score": r}, "Blue": {"score": b}},
                                    "players": {p: {"team": t} for p, t in players}}), START))
    return parse.type_documents(spark.createDataFrame(rows, "id long, json string, time timestamp_ntz"))


def test_kills_around_charges_equal_a_nested_loop(spark):
    rng = random.Random(4)
    docs = {1: (["[U:1:1]", "STEAM_0:0:1"], ["[U:1:3]", "BOT"], 1, 0), 2: (["[U:1:1]"], ["[U:1:3]"], 1, 0)}
    side = {(1, "[U:1:1]"): 1, (1, "[U:1:2]"): 1, (1, "[U:1:3]"): 2, (1, "BOT"): 2, (2, "[U:1:1]"): 1, (2, "[U:1:3]"): 2}
    names = ["[U:1:1]", "[U:1:2]", "STEAM_0:0:1", "[U:1:3]", "STEAM_1:1:1", "BOT", "[U:1:9]"]
    rows = []
    for line in range(1, 400):
        log = rng.choice([1, 2, 3])
        at = START + datetime.timedelta(seconds=rng.randrange(0, 120))
        rest = rng.choice(["", " | medigun"])
        detail = rng.choice(names) + rest if line % 4 == 0 else f"{rng.choice(names)} -> {rng.choice(names)}{rest}"
        rows.append((f"p{log}{line % 2}", log, line, at, "CHARGE" if line % 4 == 0 else "KILL", detail))
    rows += [("p10", 1, 900, START, "CHARGE", None), ("p10", 1, 901, None, None, "text"), ("p10", 1, 902, START, "KILL", "odd")]
    events = spark.createDataFrame(rows, "path string, id long, line long, at timestamp_ntz, event string, detail string")
    want = {}
    for path, log, line, at, event, detail in rows:
        if event != "CHARGE":
            continue
        player = normalize(detail.split(" | ")[0]) if detail else None
        own, counts = side.get((log, player)), [0, 0]
        for path2, log2, _, at2, event2, detail2 in rows:
            if event2 == "KILL" and path2 == path and " -> " in detail2 and 0 <= (at2 - at).total_seconds() <= 10:
                a, b = (side.get((log2, normalize(x))) for x in detail2.split(" | ")[0].split(" -> "))
                if a and b and a != b:
                    counts[a != own] += 1
        want[path, line] = (log, at, player, *(counts if own else (None, None)))
    found = {(r["path"], r["line"]): tuple(r)[2:] for r in teams.charge_impact(events, typed(spark, docs)).collect()}
    assert found == want
    assert any(w[3] for w in want.values()) and any(w[4] for w in want.values())


def exact_ratings(matches):
    ids = sorted({p for winners, losers in matches for p in winners + losers})
    x, s = np.zeros((len(matches), len(ids))), np.zeros(len(ids))
    for row, (winners, losers) in zip(x, matches):
        row[[ids.index(p) for p in winners]] = 1
        row[[ids.index(p) for p in losers]] = -1
    for _ in range(20):
        missed = 1 / (1 + np.exp(x @ s))
        s -= np.linalg.solve(np.eye(len(ids)) + (x.T * (missed * (1 - missed))) @ x, s - x.T @ missed)
    return dict(zip(ids, 1500 + 400 * s / math.log(10)))


def test_ratings_are_exact_within_a_thousandth(spark):
    rng, documents, matches = random.Random(9), {}, []
    played, won = defaultdict(int), defaultdict(int)
    for i in range(150):
        chosen = rng.sample([f"[U:1:{n}]" for n in range(14)], 8)
        red, blue = chosen[:4], chosen[4:]
        score = (rng.randrange(3), rng.randrange(3))
        documents[i] = ([*red, "BOT", "[U:1:99]"], [*blue, "STEAM_0:1:49"], *score)  # 99 is on both sides
        if score[0] != score[1]:
            matches.append((red, blue) if score[0] > score[1] else (blue, red))
            for p in chosen:
                played[p] += 1
            for p in matches[-1][0]:
                won[p] += 1
    found = {r["steam_id"]: r for r in teams.player_ratings(typed(spark, documents)).collect()}
    exact = exact_ratings(matches)
    assert {p: (r["matches"], r["wins"]) for p, r in found.items()} == {p: (played[p], won[p]) for p in exact}
    assert all(abs(found[p]["rating"] / exact[p] - 1) < 0.001 for p in exact)


def test_no_decided_match_gives_no_ratings(spark):
    assert teams.player_ratings(typed(spark, {1: (["[U:1:1]"], ["[U:1:2]"], 1, 1)})).count() == 0


def test_lookups_read_documents_with_very_long_texts(spark):
    body = json.dumps({"players": {"[U:1:5]": {"drops": 3, "kills": 7}}, "info": {"total_length": 60}, "names": {},
                       "chat": [{"msg": "x" * 21_000_000}]}).replace('"kills"', '"ubers": 1, "heal": 0, "kills"')
    documents = spark.createDataFrame([(1, body, START)], "id long, json string, time timestamp_ntz")
    logs = cut_lineage(parse.type_documents(documents).drop("json"))
    for field, value in (("drops", 3), ("kills", 7)):
        assert [tuple(r) for r in lookups.player_stat_history(logs, documents, "[U:1:5]", field).collect()] == [(1, "[U:1:5]", value)]
        for asked, ids in ((value, [1]), (value + 1, [])):
            found = lookups.logs_with_player_entry(logs, "[U:1:5]", {field: asked}, documents)
            assert [r["id"] for r in found.collect()] == ids


def test_tables_stored_by_a_key_are_joined_and_summed_where_they_are(spark):
    work = Workspace(spark, "by-key")
    rows = spark.range(100).select("id", (F.col("id") % 7).alias("player"))
    stored = work.store_by(rows, "rows", "player", order="id")
    players = work.store_by(rows.groupBy("player").count(), "players", "player")
    summed = stored.join(players.hint("merge"), "player").groupBy("player").agg(F.sum("count").alias("n"))
    assert "Exchange" not in summed._jdf.queryExecution().executedPlan().toString()
    assert {r["player"]: r["n"] for r in summed.collect()} == {p: len(range(p, 100, 7)) ** 2 for p in range(7)}
    assert not spark.catalog.listTables()
    work.drop()
