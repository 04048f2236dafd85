"""Plan shape: per-match views never shuffle, Python runs only to unzip, filters reach the
scan, and aggregates are partial before their shuffle."""

import os
import tempfile

import pytest

from fragledger import jobs
from fragledger.sources import match_logs
from tests.conftest import data_dir

VIEWS = ["log_medic_stats", "log_player_names", "normalize_player_ids", "log_player_lists",
         "log_medic_lists", "raw_player_keys", "stopwatch_winners", "match_scores",
         "midfight_wins", "class_totals", "log_class_stats", "log_map_stats"]

NATIVE = VIEWS + ["medic_stats", "player_names", "map_stats", "user_names", "medic_names",
                  "read_listing", "settled_log_ids", "pending_log_ids", "archive_gaps",
                  "batch_name_search", "batch_similar_names", "resolve_vanity_urls"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", VIEWS)
def test_views_do_not_shuffle(spark, name):
    assert "Exchange" not in _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("name", NATIVE)
def test_no_python_outside_unzipping(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan


def test_unzipping_is_the_python_step(spark):
    assert "MapInArrow" in _plan(jobs.extract_log_archives(spark, data_dir("sf0.001")))


def test_aggregates_are_partial_before_shuffle(spark):
    from fragledger.operators import stats
    plan = _plan(stats.map_stats(jobs.typed_logs(spark, data_dir("sf0.001"))))
    assert plan.count("HashAggregate") >= 2


def test_filters_and_columns_reach_the_scan(spark):
    logs = match_logs.read_match_logs(spark, data_dir("sf0.001"))
    plan = logs.where("id > 5").select("id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,5)]" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


def test_read_landed_json_files(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    # Made-up landed documents, one per file named by id.
    for i, body in ((7, '{"success":true}'), (8, "<html>not json</html>")):
        with open(os.path.join(folder, f"log_{i}.json"), "w") as fh:
            fh.write(body)
    rows = {r.id: r.json for r in match_logs.read_logs(spark, folder, fmt="text").collect()}
    assert rows == {7: '{"success":true}', 8: "<html>not json</html>"}
