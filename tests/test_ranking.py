"""Distributed ranking against SQL RANK over one window, with ties, a hot value and NULLs."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fragledger.operators.ranking import rank_desc


def test_rank_matches_sql_rank(spark):
    rng = random.Random(7)
    # Made-up values: a third of the rows share one value, the rest are spread with ties.
    values = [5.0] * 300 + [float(rng.randint(0, 200)) for _ in range(600)] + [None] * 20
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, m double")
    got = {r.id: r.r for r in rank_desc(df, "m", "r", num_partitions=7).collect()}
    want = {r.id: r.r for r in df.select(
        "id", F.rank().over(Window.orderBy(F.col("m").desc_nulls_last())).alias("r")).collect()}
    assert got == want


def test_rank_of_empty_table(spark):
    df = spark.createDataFrame([], "id int, m double")
    assert rank_desc(df, "m", "r").count() == 0
