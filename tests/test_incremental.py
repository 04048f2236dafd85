"""Merges equal recomputation; streaming equals batch, across splits, replays and restarts."""

import os
import shutil
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from fragledger import jobs
from fragledger.operators import merge, stats
from fragledger.streaming import maintain
from tests.conftest import data_dir


def _as_set(df, key):
    return {tuple(r[c] for c in key): tuple(round(v, 9) if isinstance(v, float) else v
                                           for v in r) for r in df.collect()}


@pytest.fixture(scope="module")
def typed(spark):
    return jobs.typed_logs(spark, data_dir("odd"))


def test_merges_equal_full_recompute(spark, typed):
    ids = sorted(r.id for r in typed.select("id").collect())
    full_medic = _as_set(stats.medic_stats(typed), ["steam_id"])
    full_names = _as_set(stats.player_names(typed), ["steam_id", "name"])
    full_maps = _as_set(stats.map_stats(typed), ["map"])
    for mark in [ids[0] - 1, ids[len(ids) // 3], ids[-1]]:
        old, new = typed.where(F.col("id") <= mark), typed.where(F.col("id") > mark)
        assert _as_set(merge.merge_medic_stats(stats.medic_stats(old), new),
                       ["steam_id"]) == full_medic
        assert _as_set(merge.merge_player_names(stats.player_names(old), new),
                       ["steam_id", "name"]) == full_names
        assert _as_set(merge.merge_map_stats(stats.map_stats(old), new), ["map"]) == full_maps


def _land(folder, parts):
    """Write match_logs split into time-ordered files, oldest first."""
    con = duckdb.connect()
    src = data_dir("odd") + "/match_logs.parquet"
    cuts = con.execute(f"select quantile_disc(time, [0.33, 0.66]) from '{src}'").fetchone()[0]
    bounds = [None, *cuts, None]
    paths = []
    for i in range(3):
        cond = []
        if bounds[i] is not None:
            cond.append(f"time >= TIMESTAMP '{bounds[i]}'")
        if bounds[i + 1] is not None:
            cond.append(f"time < TIMESTAMP '{bounds[i + 1]}'")
        where = " and ".join(cond)
        path = os.path.join(folder, f"part-{i}.parquet")
        con.execute(f"copy (select id, json, time from '{src}' where {where}) to '{path}' "
                    "(format parquet)")
        paths.append(path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return paths[:parts]


def _expected(spark):
    folder = data_dir("odd")
    return (_as_set(jobs.medic_stats(spark, folder), ["steam_id"]),
            _as_set(jobs.map_stats(spark, folder), ["map"]),
            _as_set(jobs.player_names(spark, folder), ["steam_id", "name"]),
            _as_set(jobs.archived_logs(spark, folder), ["id"]))


def _check(spark, m):
    medic, maps, names, archive = _expected(spark)
    assert _as_set(m.table("medic_stats"), ["steam_id"]) == medic
    assert _as_set(m.table("map_stats"), ["map"]) == maps
    assert _as_set(m.table("player_names"), ["steam_id", "name"]) == names
    assert _as_set(m.table("archive"), ["id"]) == archive


def test_stream_in_batches_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(landing, 3)
    m = maintain.maintain_stats(spark, landing, os.path.join(root, "store"),
                                os.path.join(root, "ckpt"), max_files_per_trigger=1)
    assert m.store.last_commit()["number"] == 2
    _check(spark, m)


def test_stream_restart_resumes(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    staging = os.path.join(root, "staging")
    landing = os.path.join(root, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    paths = _land(staging, 3)
    for p in paths[:2]:
        shutil.copy2(p, landing)
    store, ckpt = os.path.join(root, "store"), os.path.join(root, "ckpt")
    maintain.maintain_stats(spark, landing, store, ckpt, max_files_per_trigger=1)
    shutil.copy2(paths[2], landing)
    os.utime(os.path.join(landing, "part-2.parquet"), (time.time(), time.time()))
    m = maintain.maintain_stats(spark, landing, store, ckpt, max_files_per_trigger=1)
    _check(spark, m)


def test_replayed_and_failed_batches(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    staging = os.path.join(root, "staging")
    os.makedirs(staging)
    paths = _land(staging, 3)
    m = maintain.StatsMaintainer(spark, os.path.join(root, "store"))
    batches = [spark.read.parquet(p) for p in paths]
    m.apply(batches[0], 0)
    # A failure after the data is written but before the commit: the batch runs again.
    real_commit = m.store.commit
    calls = []

    def failing_commit(*args, **kwargs):
        calls.append(1)
        raise RuntimeError("made-up failure before commit")
    m.store.commit = failing_commit
    with pytest.raises(RuntimeError):
        m.apply(batches[1], 1)
    m.store.commit = real_commit
    m.apply(batches[1], 1)
    m.apply(batches[1], 1)  # a replay of a committed batch changes nothing
    m.apply(batches[2], 2)
    assert calls == [1]
    _check(spark, m)


def test_append_is_idempotent(spark):
    from fragledger.streaming.store import TableStore
    folder = data_dir("odd")
    logs = jobs.archived_logs(spark, folder)
    cutoff = sorted(r.time for r in logs.select("time").collect())[len(logs.collect()) // 2]
    raw = spark.read.parquet(folder + "/match_logs.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="append-"))
    maintain.append_to_archive(store, raw.where(F.col("time") < F.lit(cutoff)), "a")
    added = maintain.append_to_archive(store, raw.where(F.col("time") >= F.lit(cutoff)), "b")
    assert maintain.append_to_archive(store, raw.where(F.col("time") >= F.lit(cutoff)), "b").count() == 0
    earlier = {r.id for r in raw.where(F.col("time") < F.lit(cutoff)).select("id").collect()}
    assert not {r.id for r in added.collect()} & earlier
    assert _as_set(store.read("archive"), ["id"]) == _as_set(logs, ["id"])


def test_merge_jobs_rerun_changes_nothing(spark):
    folder = data_dir("odd")
    store = tempfile.mkdtemp(prefix="merge-")
    first = _as_set(jobs.merge_medic_stats(spark, folder, store), ["steam_id"])
    again = _as_set(jobs.merge_medic_stats(spark, folder, store), ["steam_id"])
    full = _as_set(jobs.medic_stats(spark, folder), ["steam_id"])
    assert first == again == full
    maps_store = tempfile.mkdtemp(prefix="merge-maps-")
    assert _as_set(jobs.merge_map_stats(spark, folder, maps_store), ["map"]) == _as_set(
        jobs.map_stats(spark, folder), ["map"])
    names_store = tempfile.mkdtemp(prefix="merge-names-")
    jobs.merge_player_names(spark, folder, names_store)
    assert _as_set(jobs.merge_player_names(spark, folder, names_store),
                   ["steam_id", "name"]) == _as_set(jobs.player_names(spark, folder),
                                                    ["steam_id", "name"])


@pytest.fixture(scope="module")
def tables_of_many_files(spark, tmp_path_factory):
    """The tables of ``odd`` that streams read, each a folder of three files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("match_logs", "listings", "log_archives"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    "maintain_stats", "maintain_stats_after_edits", "stream_map_stats", "stream_player_names",
    "stream_pending_ids", "stream_extract_archives", "stream_overdue_text_logs"])
def test_streams_read_tables_of_many_files(spark, tables_of_many_files, job):
    rows = getattr(jobs, job)(spark, tables_of_many_files)
    assert sorted(map(str, rows.collect())) == sorted(map(str, getattr(jobs, job)(spark, data_dir("odd")).collect())) != []
