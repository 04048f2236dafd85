"""Reuploaded and repaired matches, class records, opposing medics, profile matches and text-log
events against brute force in plain Python."""

import datetime
import io
import json
import os
import re
import zipfile
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from fragledger import jobs
from fragledger.functions.text import json_object
from fragledger.operators.corrections import first_usable, same_json
from fragledger.streaming.store import TableStore
from tests.conftest import data_dir
from tests.model import (CLASSES, Archive, carried_charge, clean_map, field, is_int, normalize, parse,
                         text, to_int_text)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    rows = duckdb.sql(f"select id, json, time from '{folder}/match_logs.parquet'").fetchall()
    return spark, folder, rows, Archive(rows)


def stored_totals(spark, store, rows):
    """The medic totals a job stored, and those of the model over ``rows``."""
    got = {r.steam_id: (r.games, r.heals, r.drops, r.ubers, r.medic_time)
           for r in TableStore(spark, store).read("medic_stats").collect()}
    want = defaultdict(lambda: [0] * 5)
    for r in Archive(rows).log_medic_stats():
        row = dict(zip(("id", "steamid", "drops", "heals", "ubers", "length"), r))
        for i, value in enumerate((1, row["heals"], row["drops"], row["ubers"], row["length"])):
            want[row["steamid"]][i] += value
    return got, {k: tuple(v) for k, v in want.items()}


def test_reuploaded_matches(case, scratch_dir):
    spark, folder, rows, model = case
    same = defaultdict(list)
    for i in model.docs:
        if model.players(i):
            same[json.dumps(model.players(i), sort_keys=True)].append(i)
    want = {i: (min(ids), len(ids)) for ids in same.values() for i in ids}
    store = os.path.join(scratch_dir, f"each-{os.path.basename(folder)}")
    found = jobs.reuploaded_matches(spark, folder, store).collect()
    assert len(found) == len(want)
    assert {r.id: (r.original_id, r.uploads) for r in found} == want
    got, totals = stored_totals(spark, store, [r for r in rows if want.get(r[0], (r[0],))[0] == r[0]])
    assert got == totals


def test_repair_archive(case, scratch_dir):
    spark, folder, rows, model = case

    def fault(body):
        doc, reason = parse(body)
        return reason or ("failure" if text(doc.get("success")) == "false" else None)

    want, repaired = {}, []
    for i, (body, time) in model.archived.items():
        if (reason := fault(body)) is not None:
            usable = [(t, j.encode()) for k, j, t in rows if k == i and fault(j) is None]
            want[i] = (reason, min(usable)[0] if usable else None)
            if usable:
                body, time = min(usable)[1].decode(), min(usable)[0]
        repaired.append((i, body, time))
    store = os.path.join(scratch_dir, f"repair-{os.path.basename(folder)}")
    found = jobs.repair_archive(spark, folder, store).collect()
    assert len(found) == len(want)
    assert {r.id: (r.reason, r.repaired_time) for r in found} == want
    archive = TableStore(spark, store).read("repaired_archive").collect()
    assert sorted((r.id, r.json, r.time) for r in archive) == sorted(repaired)
    got, totals = stored_totals(spark, store, repaired)
    assert got == totals


def test_first_usable_fetch_is_found_without_typing_documents_again(spark):
    start = datetime.datetime(2026, 1, 5)
    # Fetches made up for the test, the first one deliberately no JSON.
    rows = [(1, "<html>", start), (1, '{"success":true,"n":2}', start + datetime.timedelta(hours=2)),
            (1, '{"success":true,"n":1}', start + datetime.timedelta(hours=1)), (2, '{"success":false}', start)]
    found = first_usable(spark.createDataFrame(rows, "id long, json string, time timestamp_ntz"))
    assert [tuple(r) for r in found.collect()] == [(1, rows[2][1], rows[2][2])]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "variant" in line]


def test_player_class_stats(case):
    spark, folder, _, model = case
    want = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for i in model.docs:
        for key, player in model.players(i).items():
            elements = field(player, "class_stats")
            for c in elements if isinstance(elements, list) else []:
                if text(field(c, "type")) not in CLASSES or normalize(key) is None:
                    continue
                row = want[normalize(key), text(c["type"])]
                row[0].add(i)
                for at, (name, size) in enumerate((("kills", 3), ("deaths", 3), ("dmg", 5)), 1):
                    if len(text(c.get(name)) or "") < size:
                        row[at] += to_int_text(c.get(name)) or 0
                row[4] += int(c["total_time"]) if is_int(c.get("total_time")) else 0
    found = jobs.player_class_stats(spark, folder).collect()
    assert {(r.steam_id, r["class"]): (r.matches, r.kills, r.deaths, r.damage, r.play_time)
            for r in found} == {k: (len(v[0]), *v[1:]) for k, v in want.items()}


def test_medic_partners(case):
    spark, folder, _, model = case
    want = Counter()
    for i in model.docs:
        sides = {team: {normalize(k) for k, v in model.players(i).items()
                        if carried_charge(v) and v.get("team") == team} - {None} for team in ("Red", "Blue")}
        want.update({(min(r, b), max(r, b)) for r in sides["Red"] for b in sides["Blue"] if r != b})
    found = jobs.medic_partners(spark, folder).collect()
    assert {(r.medic_a, r.medic_b): r.matches for r in found} == dict(want) and len(found) == len(want)


def test_profile_medic_matches(case):
    spark, folder, _, model = case
    logs = defaultdict(set)
    for i in model.docs:
        for key, player in model.players(i).items():
            if carried_charge(player):
                logs[normalize(key)].add((i, clean_map(text(model.info(i).get("map")))))
    asked = jobs.resolve_vanity_urls(spark, folder).where("steam_id IS NOT NULL").collect()
    want = sorted(((r.request_id, i, r.steam_id, m) for r in asked for i, m in logs[r.steam_id]), key=repr)
    assert sorted(map(tuple, jobs.profile_medic_matches(spark, folder).collect()), key=repr) == want


def events(path, content):
    name = re.search(r"log_\d+\.log(?=\.zip$)", path)
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            texts = {i.filename: archive.read(i).decode() for i in archive.infolist()}
    except Exception:
        return
    lines = texts.get(name and name[0], "").split("\n")
    for n, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1):
        found = re.fullmatch(r"([0-9-]{10}T[0-9:]{8}) \| ([A-Z_]+)(?: \| (.*))?", line, re.S)
        try:
            at = datetime.datetime.strptime(found[1], "%Y-%m-%dT%H:%M:%S")
            yield path, n, at, found[2], found[3]
        except (TypeError, ValueError):
            yield path, n, None, None, line


def test_text_log_events(case):
    spark, folder, _, _ = case
    zips = duckdb.sql(f"select path, content from '{folder}/log_archives.parquet'").fetchall()
    want = sorted((e for z in zips for e in events(*z)), key=repr)
    found = jobs.text_log_events(spark, folder).select("path", "line", "at", "event", "detail").collect()
    assert want and sorted(map(tuple, found), key=repr) == want


def test_event_lines(spark):
    from fragledger.sources.archives import text_log_events
    # Made-up lines: events with and without details, odd times, and plain text.
    lines = ["2026-01-05T18:00:09 | KILL | [U:1:5] -> BOT | pipe", "2026-01-05T18:00:09 | END",
             "2026-01-05T18:00:09 | END | ", "2026-02-30T18:00:09 | END", "", "x | END", "2026-01-05T18:00:09 | end"]
    members = spark.createDataFrame(
        [("/log_7.log.zip", 7, "log_7.log", "\n".join(lines).encode()), ("/log_7.log.zip", 7, "b", b"x"),
         ("/log_8.log.zip", 8, "log_8.log", b""), ("/log_9.log.zip", 9, "log_9.log", b"\n")],
        "path string, id long, member string, content binary")
    found = [(r.id, r.line, r.event, r.detail) for r in text_log_events(members).orderBy("id", "line").collect()]
    assert found == [(7, 1, "KILL", "[U:1:5] -> BOT | pipe"), (7, 2, "END", None), (7, 3, "END", ""),
                     (7, 4, None, lines[3]), (7, 5, None, ""), (7, 6, None, "x | END"), (7, 7, None, lines[6]),
                     (9, 1, None, "")]


def test_equal_json_values_have_equal_texts(spark):
    equal = ['{"a": 10, "b": [1.5, "x.0,\\u0041"], "c": 1e10}',
             '{"c": 10000000000, "b": [15e-1, "x.0,A"], "a": 10.0}']
    other = ['{"a": 10, "b": ["x.0,A", 1.5], "c": 1e10}', '{"a": "10", "b": [1.5, "x.0,A"], "c": 1e10}',
             '{"a": 10, "b": [1.5, "x,A"], "c": 1e10}']
    table = spark.createDataFrame([(x,) for x in equal + other], "json string")
    texts = [r[0] for r in table.select(same_json(json_object(F.col("json")))).collect()]
    assert texts[0] == texts[1] and len(set(texts)) == 4
