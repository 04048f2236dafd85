"""Sessions, squads, returning players and quantiles against plain counts over small match logs."""

import datetime
import itertools
import json
import random
from collections import Counter, defaultdict

import pytest

from fragledger import jobs
from fragledger.operators import activity, parse, squads
from fragledger.session import Workspace, cut_lineage
from tests.conftest import data_dir
from tests.model import normalize


def typed(spark, logs):
    """Typed copies of (time, date, length, red players, blue players)."""
    rows = []
    for i, (time, date, length, red, blue) in enumerate(logs):
        players = {p: {"team": team} for team, side in (("Red", red), ("Blue", blue)) for p in side}
        rows.append((i, json.dumps({"info": {"date": date, "total_length": length}, "players": players}), time))
    return cut_lineage(parse.type_documents(spark.createDataFrame(rows, "id long, json string, time timestamp_ntz")))


@pytest.mark.parametrize("slice_seconds", [700, 7 * 24 * 3600])
def test_sessions_equal_a_sorted_scan(spark, monkeypatch, slice_seconds):
    monkeypatch.setattr(activity, "SLICE", slice_seconds)
    rng, names = random.Random(3), ["[U:1:1]", "STEAM_0:1:0", "[U:1:2]", "STEAM_0:0:1", "BOT", "STEAM_ID_LAN"]
    now = datetime.datetime(2026, 1, 1)
    logs = [(now, rng.choice([rng.randrange(-9000, 90000), rng.randrange(0, 90000, 600), 2**62]),
             rng.choice([0, 5, 600, 9000]), rng.sample(names, 3), []) for _ in range(90)]
    logs += [(now, None, 5, names, []), (now, "900", 5, names, []), (now, 900, None, names, []), (now, 900, -5, names, [])]
    want, played = [], defaultdict(list)
    for _, date, length, players, _ in logs:
        if isinstance(date, int) and length is not None and length >= 0:
            for p in {normalize(p) for p in players} - {None, "BOT"}:
                played[p].append((date - length, date, length))
    for player, matches in played.items():
        own = []
        for start, end, length in sorted(matches):
            if own and start <= own[-1][1] + 500:
                own[-1] = [own[-1][0], max(own[-1][1], end), own[-1][2] + 1, own[-1][3] + length]
            else:
                own.append([start, end, 1, length])
        want += [(player, *s) for s in own]
    found = activity.player_sessions(typed(spark, logs), gap=500).collect()
    assert sorted(tuple(r) for r in found) == sorted(want)
    assert any(s[3] > 3 for s in want) and len(want) > 10


def closed_groups(sides, least):
    """All groups of three or more on at least ``least`` sides, but those that have a constant companion."""
    shared = Counter(g for side in sides for n in range(3, len(side) + 1) for g in itertools.combinations(sorted(side), n))
    often = {g: n for g, n in shared.items() if n >= least}
    return {g: n for g, n in often.items() if not any(len(o) == len(g) + 1 and m == n and set(g) < set(o) for o, m in often.items())}


@pytest.mark.parametrize("seed", [1, 2])
def test_squads_equal_all_subsets(spark, seed):
    rng, sides, logs = random.Random(seed), [], []
    people = [f"[U:1:{n}]" for n in range(9)]
    for _ in range(60):
        chosen = rng.sample(people, rng.randrange(0, 9))
        if rng.random() < 0.5:
            chosen = people[:5] + [p for p in chosen if p not in people[:5]]
        cut = rng.choice([5, len(chosen) // 2])
        sides += [chosen[:cut], chosen[cut:]]
        logs.append((datetime.datetime(2026, 1, 1), 0, 0, [*chosen[:cut], "BOT", "[U:1:99]"], [*chosen[cut:], "STEAM_0:1:49"]))
    found = {tuple(r["players"]): r["matches"] for r in squads.regular_squads(typed(spark, logs), 4).collect()}
    assert found == closed_groups(sides, 4)
    assert len(found) > 5


def test_a_large_squad_is_one_row(spark):
    squad = sorted(f"[U:1:{n}]" for n in range(40))
    logs = [(datetime.datetime(2026, 1, 1), 0, 0, squad, ["[U:1:77]"])] * 10
    assert [tuple(r) for r in squads.regular_squads(typed(spark, logs)).collect()] == [(squad, 10)]
    assert squads.regular_squads(typed(spark, logs[:9])).count() == 0


def test_rows_of_growing_squads_hold_no_texts(spark, monkeypatch):
    stored, store = [], Workspace.store

    def noted(self, df, name):
        stored.append((name, df.schema.simpleString()))
        return store(self, df, name)

    monkeypatch.setattr(Workspace, "store", noted)
    a, b, c, d = (f"[U:1:{n}]" for n in range(4))
    logs = [(datetime.datetime(2026, 1, 1), 0, 0, side, []) for side in [[a, b, c, d]] * 10 + [[c, b, a]] * 2]
    found = squads.regular_squads(typed(spark, logs)).collect()
    assert sorted(tuple(r) for r in found) == [([a, b, c], 12), ([a, b, c, d], 10)]
    turns = [schema for name, schema in stored if name in ("grown", "tried", "squads")]
    assert len(turns) > 3 and not [schema for schema in turns if "string" in schema]


def test_returning_players_are_within_two_percent(spark):
    rng, active = random.Random(5), defaultdict(set)
    logs = []
    for month, low in ((1, 0), (2, 20_000), (4, 60_000), (5, 200_000)):
        for _ in range(40):
            players = [rng.randrange(low, low + 150_000) for _ in range(2500)]
            active[datetime.date(2026, month, 1)].update(players)
            logs.append((datetime.datetime(2026, month, rng.randrange(1, 28)), 0, 0, [f"[U:1:{p}]" for p in players], ["BOT"]))
    logs.append((datetime.datetime(2026, 3, 1), 0, 0, ["BOT"], []))  # a month without players has no rows
    logs = typed(spark, logs)
    half = activity.month_players(logs.where("id % 2 = 0"))
    for sketches in (activity.month_players(logs), activity.merge_month_players(half, logs.where("id % 3 > 0 OR id % 2 = 1"))):
        found = {(r["month"], r["later_month"]): r["players"] for r in activity.player_retention(sketches).collect()}
        assert set(found) == {(a, b) for a in active for b in active if a <= b}
        for (a, b), players in found.items():
            assert abs(players - len(active[a] & active[b])) <= 0.02 * len(active[a] | active[b])


def test_quantiles_are_within_one_percent_of_ranks(spark):
    rng = random.Random(8)
    rows = [(i, json.dumps({"info": {"map": "cp_x", "total_length": rng.choice([60, int(rng.lognormvariate(7, 1))])},
                            "players": {}}), datetime.datetime(2026, 1 + i % 2, 1)) for i in range(20_000)]
    lengths = defaultdict(list)
    for _, body, time in rows:
        lengths[time.date()].append(json.loads(body)["info"]["total_length"])
    logs = cut_lineage(parse.type_documents(spark.createDataFrame(rows, "id long, json string, time timestamp_ntz")))
    merged = activity.map_month_values(logs.where("id < 100"))
    for low, high in ((100, 9000), (9000, 20_000)):
        merged = activity.merge_map_month_values(merged, logs.where(f"id >= {low} AND id < {high}"))
    for summaries in (activity.map_month_values(logs), merged):
        found = activity.map_month_quantiles(summaries).collect()
        assert len(found) == 2
        for row in found:
            values = lengths[row["month"]]
            assert (row["measure"], row["n"]) == ("length", len(values))
            for q in (10, 50, 90):
                given = row[f"p{q}"]
                assert sum(v <= given for v in values) >= (q - 1) / 100 * len(values)
                assert sum(v >= given for v in values) >= (99 - q) / 100 * len(values)


def test_stored_summaries_take_new_logs_once(spark, tmp_path):
    folder, store = data_dir("odd"), str(tmp_path / "store")
    for job in (jobs.player_retention, jobs.map_month_quantiles):
        first, again = (sorted(map(tuple, job(spark, folder, store).collect())) for _ in range(2))
        assert first == again and first
