"""Inputs that once stopped or distorted whole jobs."""

import io
import json
import zipfile

from fragledger.operators import lookups, parse
from fragledger.sources import archives
from fragledger.streaming.store import TableStore

DOCUMENT = {"success": True, "info": {"map": "cp_a", "total_length": 60}, "players": {}, "names": {}}


def test_documents_of_any_size_are_accepted(spark):
    deep = "[" * 1100 + "]" * 1100
    bodies = [json.dumps(DOCUMENT | {"chat": [{"msg": "x" * 21_000_000}]}),
              json.dumps(DOCUMENT)[:-1] + f', "chat": {deep}}}', json.dumps(DOCUMENT)[:-2]]
    rows = spark.createDataFrame(list(enumerate(bodies)), "id long, json string").selectExpr(
        "id", "json", "TIMESTAMP_NTZ'2026-01-01 00:00:00' AS time")
    found = {r["id"]: r["reason"] for r in parse.type_documents(rows).select("id", "reason").collect()}
    assert found == {0: None, 1: None, 2: "not_json"}


def test_damaged_zips_are_error_rows_everywhere(spark):
    # Made up: an archive, and copies with a damaged stream, checksum and version.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("log_1.log", "line\n" * 500)
    whole = buffer.getvalue()
    directory = whole.rindex(b"PK\x01\x02")
    stream, checksum, version = bytearray(whole), bytearray(whole), bytearray(whole)
    stream[40:48] = b"\xff" * 8
    checksum[directory + 16] ^= 1
    version[directory + 6] = 99
    zips = spark.createDataFrame([(f"log_{i}.log.zip", content) for i, content in
                                  enumerate([whole, bytes(stream), bytes(checksum), bytes(version)])],
                                 "path string, content binary")
    extracted = archives.extract_log_archives(zips).collect()
    assert [r["error"] is None for r in sorted(extracted, key=lambda r: r["id"])] == [True, False, False, False]
    listed = archives.list_log_archives(zips).collect()
    assert {r["id"] for r in listed if r["readable"]} == {0}


def test_commits_keep_the_tables_of_other_jobs(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/shared-store")
    for number, name in enumerate(["medic_stats", "ranked_medic_stats", "map_stats"]):
        store.commit(number, {name: store.write(name, number, spark.range(number + 1))}, {}, {f"by_{name}": number})
    assert [store.read(t).count() for t in ("medic_stats", "ranked_medic_stats", "map_stats")] == [1, 2, 3]
    assert store.last_commit()["by_medic_stats"] == 0


def test_lookup_rows_match_whole_keys(spark):
    names = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "steam_id string, name string")
    pairs = [("a", "x"), ("a", "x"), ("b", "y"), ("b", None)]
    assert lookups.lookup_rows(names, pairs, "steam_id", "name").collect() == [("a", "x")]
    assert lookups.lookup_rows(names, [], "steam_id").count() == 0
