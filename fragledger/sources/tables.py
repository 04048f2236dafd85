"""Loading the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_version(spark: SparkSession, folder: str, name: str) -> tuple:
    """Names, sizes and change times of a table's files, which tell whether it has changed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stream_path(folder: str, name: str) -> str:
    """Where a stream finds the table's files. Spark streams from a folder or from a pattern; as a
    pattern, the table can be one file or a folder of many."""
    return os.path.join(folder, f"{{{name}.parquet}}")
