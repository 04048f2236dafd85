"""Totals that follow edited matches equal a recount after every batch, in any order."""

import pytest
from pyspark.sql import functions as F

from fragledger import jobs
from fragledger.operators import parse, stats
from fragledger.session import cut_lineage
from fragledger.sources.match_logs import latest_fetches
from fragledger.streaming import maintain
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed, most", [(1, 16), (2, 1)])
def test_each_batch_leaves_the_totals_of_current_versions(spark, tmp_path, monkeypatch, seed, most):
    monkeypatch.setattr(maintain, "MOST_CHANGES", most)
    fetches = spark.read.parquet(data_dir("odd") + "/match_logs.parquet").select("id", "json", "time")
    edited = fetches.groupBy("id").agg(F.countDistinct("json").alias("n")).where("n > 1 OR id % 7 = 0").select("id")
    fetches = cut_lineage(fetches.join(edited, "id", "left_semi").withColumn(
        "batch", F.pmod(F.xxhash64(F.lit(seed), "id", "time", "json"), F.lit(3))))
    kept = maintain.EditsMaintainer(spark, str(tmp_path / "store"))
    for i, last in enumerate((0, 1, 2)):
        batch = fetches.where(F.col("batch") == last).drop("batch")
        kept.apply(batch, i)
        kept.apply(batch, i)  # a replay changes nothing
        arrived = fetches.where(F.col("batch") <= last).drop("batch")
        typed = cut_lineage(parse.type_documents(latest_fetches(arrived)).drop("json"))
        for name, compute in (("medic_stats", stats.medic_stats), ("map_stats", stats.map_stats),
                              ("player_names", stats.player_names)):
            assert rows(kept.table(name)) == rows(compute(typed)), (name, i)
    kept.apply(fetches.drop("batch"), 3)  # all rows again, late
    assert rows(kept.table("medic_stats")) == rows(stats.medic_stats(typed))


def test_stream_equals_a_rebuild(spark):
    folder = data_dir("odd")
    assert rows(jobs.maintain_stats_after_edits(spark, folder)) == rows(jobs.rebuild_stats_after_edits(spark, folder))
