"""The typed archive, its views and all-time totals against the plain-Python model, on the
scale-0.01 tables and on the small table with nulls, repeats and odd rows."""

import math

import duckdb
import pytest

from fragledger import jobs
from tests.conftest import data_dir
from tests.model import CLASSES, PREFIX, Archive

FOLDERS = ["sf0.01", "odd"]


def _rows(folder):
    con = duckdb.connect()
    path = data_dir(folder) + "/match_logs.parquet"
    return con.execute(f"select id, json, time from '{path}'").fetchall()


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = data_dir(request.param)
    return spark, folder, Archive(_rows(request.param))


def _close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b))


def test_archive_and_rejects(case):
    spark, folder, model = case
    got = {r.id: (r.json, r.time) for r in jobs.archived_logs(spark, folder).collect()}
    assert got == model.archived
    rejects = {r.id: r.reason for r in jobs.reject_match_logs(spark, folder).collect()}
    assert rejects == model.reasons
    accepted = {r.id for r in jobs.parse_match_logs(spark, folder).collect()}
    assert accepted == set(model.docs)
    assert not accepted & set(rejects)


def test_log_medic_stats(case):
    spark, folder, model = case
    got = sorted(tuple(r) for r in jobs.log_medic_stats(spark, folder).collect())
    assert got == sorted(model.log_medic_stats())
    got_c = sorted(tuple(r) for r in jobs.log_medic_stats_corrected(spark, folder).collect())
    assert got_c == sorted(model.log_medic_stats(corrected=True))


def test_medic_stats(case):
    spark, folder, model = case
    want = model.medic_stats()
    got = {r.steam_id: tuple(r)[1:] for r in jobs.medic_stats(spark, folder).collect()}
    assert set(got) == set(want)
    for sid, row in got.items():
        assert all(_close(a, b) for a, b in zip(row, want[sid])), sid


def test_player_names_and_user_names(case):
    spark, folder, model = case
    got = {(r.steam_id, r.name): (r["count"], r.use_time)
           for r in jobs.player_names(spark, folder).collect()}
    assert got == model.player_names()
    users = {r.steam_id: r.name for r in jobs.user_names(spark, folder).collect()}
    assert users == model.user_names()
    lpn = sorted(jobs.log_player_names(spark, folder).collect(), key=lambda r: (r.id, str(r)))
    assert sorted(map(tuple, lpn), key=str) == sorted(model.log_player_names(), key=str)


def test_log_map_stats(case):
    spark, folder, model = case
    want = model.log_map_stats()
    got = {r.id: r.asDict() for r in jobs.log_map_stats(spark, folder).collect()}
    assert set(got) == set(want)
    for i, row in got.items():
        expect = want[i]
        for k, v in expect.items():
            assert row[k] == v, (i, k, row[k], v)


@pytest.mark.parametrize("corrected", [False, True])
def test_map_stats(case, corrected):
    spark, folder, model = case
    want = model.map_stats(corrected)
    job = jobs.map_stats_corrected if corrected else jobs.map_stats
    got = {r.map: r.asDict() for r in job(spark, folder).collect()}
    assert set(got) == set(want)
    for m, row in got.items():
        for k, v in want[m].items():
            assert row[k] == v, (m, k, row[k], v)
        assert row["red_wins"] + row["blue_wins"] <= row["count"]


def test_class_totals_cover_every_class(case):
    spark, folder, model = case
    rows = jobs.class_totals(spark, folder).collect()
    assert len(rows) == 9 * len(model.docs)
    maps = model.log_map_stats()
    for r in rows[:500]:
        p = PREFIX[r["class"]]
        assert (r.kills, r.deaths, r.damage) == (
            maps[r.id][f"{p}_kills"], maps[r.id][f"{p}_deaths"], maps[r.id][f"{p}_damage"])
    assert {r["class"] for r in rows} == set(CLASSES)


def test_global_stats_counts_player_games(case):
    spark, folder, model = case
    g = jobs.global_stats(spark, folder).first()
    assert g.games == len(model.log_medic_stats())
    assert g.drops == sum(r[2] for r in model.log_medic_stats())


def test_rebuild_uses_latest_fetch(spark):
    folder = data_dir("odd")
    model = Archive(_rows("odd"), latest=True)
    want = model.medic_stats()
    got = {r.steam_id: tuple(r)[1:] for r in jobs.rebuild_stats_after_edits(spark, folder).collect()}
    assert set(got) == set(want)
    for sid, row in got.items():
        assert all(_close(a, b) for a, b in zip(row, want[sid]))
