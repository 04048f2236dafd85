"""Per-player-per-map totals, monthly medic activity, per-map carrier totals and the
quarantine summary against brute force over the plain-Python model."""

import datetime
from collections import defaultdict

import duckdb
import pytest

from fragledger import jobs
from tests.conftest import data_dir
from tests.model import Archive, as_int, clean_map, is_medic, normalize, text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    con = duckdb.connect()
    rows = con.execute(f"select id, json, time from '{folder}/match_logs.parquet'").fetchall()
    return spark, folder, Archive(rows)


def _players(doc):
    p = doc.get("players")
    return p if isinstance(p, dict) else {}


def test_player_map_stats(case):
    spark, folder, model = case
    per_log = defaultdict(lambda: [0, 0, 0])
    for i, doc in model.docs.items():
        m = clean_map(text(model.info(i).get("map")))
        if not m:
            continue
        for k, v in _players(doc).items():
            sid = normalize(k)
            if sid is None:
                continue
            acc = per_log[(sid, m, i)]
            for j, f in enumerate(("drops", "ubers", "heal")):
                acc[j] += (as_int(v.get(f)) or 0) if isinstance(v, dict) else 0
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (sid, m, _i), (d, u, h) in per_log.items():
        w = want[(sid, m)]
        w[0] += 1
        w[1] += d
        w[2] += u
        w[3] += h
    got = {(r.steam_id, r.map): [r.matches, r.drops, r.ubers, r.heals]
           for r in jobs.player_map_stats(spark, folder).collect()}
    assert got == dict(want)


def test_medic_activity_by_month(case):
    spark, folder, model = case
    want = defaultdict(lambda: [0, 0, 0])
    for i, doc in model.docs.items():
        t = model.archived[i][1]
        month = datetime.date(t.year, t.month, 1)
        for k, v in _players(doc).items():
            if is_medic(v):
                w = want[(normalize(k), month)]
                w[0] += 1
                w[1] += as_int(v.get("drops"))
                w[2] += as_int(v.get("ubers"))
    got = {(r.steam_id, r.month): [r.games, r.drops, r.ubers]
           for r in jobs.medic_activity_by_month(spark, folder).collect()}
    assert got == dict(want)


def test_class_stats_by_map(case):
    spark, folder, model = case
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for i, doc in model.docs.items():
        m = clean_map(text(model.info(i).get("map")))
        if m is None:
            continue
        teams = doc.get("teams") if isinstance(doc.get("teams"), dict) else {}
        red = as_int((teams.get("Red") or {}).get("score")) if isinstance(teams.get("Red"), dict) else None
        blue = as_int((teams.get("Blue") or {}).get("score")) if isinstance(teams.get("Blue"), dict) else None
        for v in _players(doc).values():
            if not isinstance(v, dict):
                continue
            d, u = as_int(v.get("drops")), as_int(v.get("ubers"))
            if (d is not None and d > 0) or (u is not None and u > 0):
                w = want[m]
                w[0] += 1
                w[1] += as_int(v.get("heal")) or 0
                w[2] += u or 0
                if red is not None and blue is not None:
                    w[3] += int(red > blue)
                    w[4] += int(red < blue)
    got = {r.map: [r.carriers, r.heals or 0, r.ubers or 0, r.red_wins or 0, r.blue_wins or 0]
           for r in jobs.class_stats_by_map(spark, folder).collect()}
    assert got == dict(want)


def test_quarantine_summary(case):
    spark, folder, model = case
    want = defaultdict(int)
    for i, reason in model.reasons.items():
        t = model.archived[i][1]
        monday = (t - datetime.timedelta(days=t.weekday())).date()
        want[(reason, monday)] += 1
    got = {(r.reason, r.week): r.documents for r in jobs.quarantine_summary(spark, folder).collect()}
    assert got == dict(want)


def test_name_history(case):
    spark, folder, model = case
    want = {}
    for i, doc in model.docs.items():
        names = doc.get("names") if isinstance(doc.get("names"), dict) else {}
        t = model.archived[i][1]
        for sid, name in {(normalize(k), text(v)) for k, v in names.items()}:
            if sid is None or name is None:
                continue
            first, last, n = want.get((sid, name), (t, t, 0))
            want[(sid, name)] = (min(first, t), max(last, t), n + 1)
    got = {(r.steam_id, r.name): (r.first_seen, r.last_seen, r.logs)
           for r in jobs.name_history(spark, folder).collect()}
    assert got == want


def test_map_win_rates(case):
    spark, folder, model = case
    for r in jobs.map_win_rates(spark, folder).collect():
        m = model.map_stats()[r.map]
        assert r.red_win_rate == pytest.approx(m["red_wins"] / m["count"])
        assert r.red_win_rate + r.blue_win_rate + r.draw_rate == pytest.approx(1.0)
