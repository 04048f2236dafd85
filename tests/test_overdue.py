"""Overdue text logs against a plain loop, with files landing in several batches and restarts."""

import datetime
import io
import random
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fragledger.streaming.overdue import watch_text_logs

START = datetime.datetime(2026, 1, 5)
DAY = datetime.timedelta(days=1)


def zipped(member):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr(zipfile.ZipInfo(member), "text")
    return out.getvalue()


def land(spark, rows, schema, path):
    """Write ``rows`` as the single file ``path``."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), path)


def overdue(fetches, zips):
    """{id: (due, first arrival)} of all matches without a text log in time."""
    first, landed = {}, defaultdict(list)
    for i, _, time in fetches:
        first[i] = min(time, first.get(i, time))
    for path, at, _, content in zips:
        i = int(path.split("_")[1].split(".")[0])
        if content == zipped(f"log_{i}.log"):
            landed[i].append(at)
    now = max([f[2] for f in fetches] + [z[1] for z in zips])
    return {i: (t + DAY, min(landed[i], default=None)) for i, t in first.items()
            if t + DAY < now and not any(at <= t + DAY for at in landed[i])}


@pytest.mark.parametrize("batches", [1, 4])
def test_report_depends_on_neither_batches_nor_restarts(spark, tmp_path, batches):
    rng, source = random.Random(6), tmp_path / "landing"
    hours = lambda n: START + datetime.timedelta(hours=n)
    fetches = [(rng.randrange(40), rng.choice(["{}", None, "<html>"]), hours(rng.randrange(90))) for _ in range(70)]
    fetches = sorted([*fetches, (50, "{}", hours(20))], key=lambda r: r[2])
    zips = []
    for i in range(45):
        # Some zips are made up as unreadable, empty or with another log in them.
        for content in rng.sample([zipped(f"log_{i}.log"), zipped("log_x.log"), b"<html>", b"", None], 2):
            zips.append((f"/in/log_{i}.log.zip", hours(rng.randrange(90)), 0, content))
    zips.append(("/in/log_50.log.zip", hours(20) + DAY, 0, zipped("log_50.log")))  # just in time
    zips.sort(key=lambda r: r[1])
    for n in range(batches):
        until = hours(90 * (n + 1) / batches)
        since = hours(90 * n / batches)
        for name, rows, at, schema in (("match_logs", fetches, 2, "id long, json string, time timestamp_ntz"),
                                       ("log_archives", zips, 1, "path string, modified_at timestamp_ntz, length long, content binary")):
            new = [r for r in rows if since <= r[at] < until or (n == batches - 1 and r[at] >= until)]
            land(spark, new, schema, source / f"{name}-{n}.parquet")
        for _ in range(2):  # started again with nothing new
            watch = watch_text_logs(spark, str(source), str(tmp_path / "kept"))
        seen = [f for f in fetches if f[2] < until or n == batches - 1], [z for z in zips if z[1] < until or n == batches - 1]
        report = watch.report().collect()
        assert {r["id"]: (r["due"], r["arrived_at"]) for r in report} == overdue(*seen)
        assert len(report) == len({r["id"] for r in report})
    assert any(r["arrived_at"] for r in report) and any(r["arrived_at"] is None for r in report)


def test_empty_tables_give_an_empty_report(spark, tmp_path):
    for name, schema in (("match_logs", "id long, json string, time timestamp_ntz"),
                         ("log_archives", "path string, modified_at timestamp_ntz, length long, content binary")):
        land(spark, [], schema, tmp_path / "landing" / f"{name}.parquet")
    assert watch_text_logs(spark, str(tmp_path / "landing"), str(tmp_path / "kept")).report().count() == 0
