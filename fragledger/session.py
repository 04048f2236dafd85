"""Session settings and the shared storage locations the jobs write to."""

from __future__ import annotations

import os
import uuid

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Variant parsing must keep the last of repeated JSON keys,
# as the archive's JSON store does; timestamps are read and written as UTC.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "fragledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings the library needs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def busy_partitions(spark: SparkSession) -> Iterator[None]:
    """For steps that take long over few bytes: shuffled partitions are merged up to a few MB only,
    so that all cores have an equal share of the work."""
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "4m")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def store_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the cluster's checkpoint folder.

    ``spark.checkpoint.dir`` names a folder every executor can reach. When a session has
    none, the warehouse folder is used instead, but only on a local master: on a cluster it
    may be each machine's own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared store for one run of a job."""
    return os.path.join(store_root(spark), "fragledger", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared store and read it back.

    The plan runs once; later stages read the written table (with column pruning and
    filter pushdown) instead of recomputing it, and no longer depend on executors that
    may be lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Workspace:
    """Tables that one run writes to the shared store and deletes when it needs them no more."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self.tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back."""
        path = f"{self.root}/{len(self.tables)}-{name}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((table, path))
        return table

    def store_by(self, df: DataFrame, name: str, key: str, order: str | None = None) -> DataFrame:
        """Write ``df`` once, dealt by ``key`` into as many buckets as a shuffle has partitions, and
        read it back. Joins and sums by ``key`` then find its rows where they are. Within a bucket,
        rows are in the order of ``order``."""
        path, table = f"{self.root}/{len(self.tables)}-{name}", f"{name}_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.write.bucketBy(buckets, key).option("path", path)
        (writer.sortBy(order) if order else writer).saveAsTable(table)
        stored = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay
        self.tables.append((stored, path))
        return stored

    def drop(self, *tables: DataFrame, but: Iterable[DataFrame] = ()) -> None:
        """Delete the given tables of this run, or all but some. Nothing may read them later."""
        for table, path in self.tables:
            chosen = any(table is t for t in tables) if tables else not any(table is t for t in but)
            if chosen:
                where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
