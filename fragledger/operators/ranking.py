"""Ranking over a whole table without funnelling it through one task.

``rank() OVER (ORDER BY m DESC)`` with no partition moves every row to a single task.
Here a rank is computed for each distinct value instead: rows are counted per value (a
partial aggregate, so a value shared by a third of all rows becomes one row per task), the
distinct values are range-partitioned, each value's rank is 1 plus the rows with greater
values in its own range plus the rows of all earlier ranges, and the ranks are joined back
to the rows on the value. The per-range totals are one number per partition, so the table
that carries them is bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragledger.session import cut_lineage


def value_ranks(df: DataFrame, metric: str, out: str,
                num_partitions: int | None = None) -> DataFrame:
    """(metric, out): for each distinct value of ``metric``, 1 plus the number of rows of
    ``df`` with a strictly greater value. NULLs order last, as in a descending SQL sort."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_rows"))
    order = F.col(metric).desc_nulls_last()
    # Range borders are sampled, so the ranges are stored: planned twice, they could differ.
    ranged = cut_lineage(counts.repartitionByRange(n, order)
                         .withColumn("_range", F.spark_partition_id()), "ranges")
    greater_here = Window.partitionBy("_range").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_rows").over(greater_here), F.lit(0)))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
               .select("_range",
                       F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_offset")))
    return (local.join(F.broadcast(offsets), "_range")
            .select(metric, (F.col("_before") + F.col("_offset") + 1).cast("bigint").alias(out)))


def rank_desc(df: DataFrame, metric: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1 plus the number of rows with a strictly greater ``metric``.

    Ties share a rank and leave gaps, as SQL ``RANK`` does.
    """
    ranks = value_ranks(df, metric, out, num_partitions).withColumnRenamed(metric, "_value")
    joined = df.join(ranks, df[metric].eqNullSafe(ranks["_value"]))
    return joined.drop("_value")
