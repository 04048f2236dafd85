"""Zip extraction, the sharded layout, backfills and missing text logs, on made-up zips."""

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from fragledger.plans import ingest
from fragledger.sources import archives


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def zips(spark):
    # Made-up landed files: good, corrupt, empty, two members, wrong member, odd names.
    rows = [
        ("/land/log_2123456.log.zip", _zip([("log_2123456.log", b"L 1\nL 2\n")])),
        ("/land/log_2.log.zip", b"<html>502 Bad Gateway</html>"),
        ("/land/log_1002.log.zip", _zip([("log_1002.log", b"x"), ("extra.txt", b"yy")])),
        ("/land/log_3000.log.zip", _zip([])),
        ("/land/log_4000.log.zip", _zip([("other.log", b"z")])),
        ("/land/notes.zip", _zip([("a.log", b"a")])),
        ("/land/log_5000.log.zip", b""),
    ]
    return spark.createDataFrame(rows, "path string, content binary").select(
        "path", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("modified_at"),
        F.length("content").cast("bigint").alias("length"), "content")


def test_extract_log_archives(zips):
    rows = archives.extract_log_archives(zips).collect()
    members = {(r.path, r.member): (r.id, r.content, r.error) for r in rows}
    assert members[("/land/log_2123456.log.zip", "log_2123456.log")] == (2123456, b"L 1\nL 2\n", None)
    assert members[("/land/log_1002.log.zip", "extra.txt")][1] == b"yy"
    assert members[("/land/notes.zip", "a.log")][0] is None
    errors = {r.path: r for r in rows if r.error is not None}
    assert set(errors) == {"/land/log_2.log.zip", "/land/log_5000.log.zip"}
    assert all(r.member is None and r.content is None and r.error for r in errors.values())
    assert not any(r.path == "/land/log_3000.log.zip" for r in rows)


def test_log_text_paths(zips):
    rows = archives.log_text_paths(archives.extract_log_archives(zips)).collect()
    paths = {(r.id, r.member): (r.shard, r.log_path) for r in rows}
    assert paths[(2123456, "log_2123456.log")] == ("2000000/2123000", "2000000/2123000/log_2123456.log")
    assert paths[(1002, "log_1002.log")][0] == "0000000/0001000"
    assert all(r.id is not None for r in rows)


def test_backfill_plan(spark, zips):
    rows = {r.id: r for r in ingest.backfill_plan(spark, zips, 1, 3).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[2].zip_name == "log_2.log.zip" and rows[2].has_archive
    assert rows[2].shard == "0000000/0000000" and not rows[1].has_archive


def test_missing_log_text(spark, zips):
    logs = spark.createDataFrame(
        [(i, "{}", None) for i in (2, 1002, 3000, 4000, 7, 2123456, 5000)],
        "id bigint, json string, time timestamp_ntz")
    got = {r.id: r.reason for r in ingest.missing_log_text(logs, zips).collect()}
    assert got == {2: "bad_archive", 3000: "no_member", 4000: "no_member", 7: "no_archive",
                   5000: "bad_archive"}


def test_write_sharded_rerun_replaces(spark, zips):
    root = os.path.join(tempfile.mkdtemp(prefix="texts-"), "texts")
    members = archives.extract_log_archives(zips)
    archives.write_sharded(members, root)
    first = archives.read_sharded(spark, root)
    n = first.count()
    archives.write_sharded(members, root)
    again = archives.read_sharded(spark, root)
    assert again.count() == n
    row = again.where("id = 2123456").first()
    assert (row.shard_parent, row.shard_leaf) == ("2000000", "2123000")
    assert os.path.isdir(os.path.join(root, "shard_parent=2000000", "shard_leaf=2123000"))


def test_log_text_paths_job_matches_extraction(spark):
    from fragledger import jobs
    from tests.conftest import data_dir
    folder = data_dir("odd")
    written = {tuple(r) for r in jobs.log_text_paths(spark, folder).collect()}
    direct = {tuple(r) for r in archives.log_text_paths(jobs.extract_log_archives(spark, folder)).collect()}
    assert written == direct and written


def test_stream_extraction_reports_members_and_errors(spark):
    from fragledger import jobs
    from tests.conftest import data_dir
    folder = data_dir("odd")
    streamed = jobs.stream_extract_archives(spark, folder).collect()
    direct = archives.extract_log_archives(jobs.read_table(spark, folder, "log_archives")).collect()
    assert {(r.path, r.member, r.error is None) for r in streamed} == {
        (r.path, r.member, r.error is None) for r in direct}
