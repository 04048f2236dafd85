"""What every operator here needs from a session: shared storage and bounded Arrow batches."""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Rows and bytes handed to a Python worker at once; a single longer text still travels whole.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def ship(module: str) -> None:
    """Send a module's functions to executors by value, so they need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def bounded_batches(spark: SparkSession) -> None:
    """Keep the batches that Python workers receive small, whatever the length of the texts."""
    for key, value in BATCH_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path, for one run, under the folder that the driver and all executors share.

    ``spark.checkpoint.dir`` names that folder. The warehouse stands in for it only on a
    local master, where every task runs on the same machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from files that outlive lost executors, and the planner knows the
    table's size when it picks a join.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
