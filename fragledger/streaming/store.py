"""A folder of tables replaced whole and committed together.

Each write goes to a new folder ``<root>/<table>/v=<n>``. A commit is one small JSON file
``<root>/_commits/<n>.json`` naming the version of every table it covers, written under a
temporary name and renamed into place, so readers never see a half-written table and
several tables change in one step. Append-only tables (the archive) keep one folder per
commit and are read as the union of committed folders.

Paths go through Hadoop's FileSystem, so the root may be any cluster file system.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # Commit log -----------------------------------------------------------------------

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def last_commit(self) -> dict | None:
        """The latest commit record, or None for an empty store."""
        path = self._Path(self._commit_dir())
        if not self._fs.exists(path):
            return None
        numbers = [int(s.getPath().getName()[:-5]) for s in self._fs.listStatus(path)
                   if s.getPath().getName().endswith(".json")]
        if not numbers:
            return None
        return self._read_json(f"{self._commit_dir()}/{max(numbers)}.json")

    def commit(self, number: int, tables: dict[str, str], appended: dict[str, list[str]],
               extra: dict | None = None) -> None:
        """Record commit ``number``: the new folder of each replaced table and the full list of
        committed folders of each appended table. Whatever the last commit recorded besides
        stays, so jobs that share a store keep each other's tables and marks."""
        last = self.last_commit() or {}
        record = {**last, "number": number, "tables": {**last.get("tables", {}), **tables},
                  "appended": {**last.get("appended", {}), **appended}, **(extra or {})}
        final = self._Path(f"{self._commit_dir()}/{number}.json")
        tmp = self._Path(f"{self._commit_dir()}/.{number}.json.tmp")
        self._fs.mkdirs(self._Path(self._commit_dir()))
        out = self._fs.create(tmp, True)
        out.write(bytearray(json.dumps(record).encode("utf-8")))
        out.close()
        if self._fs.exists(final):
            self._fs.delete(final, False)
        self._fs.rename(tmp, final)

    def _read_json(self, path: str) -> dict:
        stream = self._fs.open(self._Path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return json.loads("\n".join(lines))

    def next_number(self) -> int:
        last = self.last_commit()
        return 0 if last is None else last["number"] + 1

    # Tables ---------------------------------------------------------------------------

    def folder(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/v={number}"

    def write(self, table: str, number: int, df: DataFrame) -> str:
        """Write ``df`` as the uncommitted version ``number`` of ``table``; a rerun of the
        same number replaces it."""
        path = self.folder(table, number)
        df.write.mode("overwrite").parquet(path)
        return path

    def read(self, table: str, schema: str | None = None) -> DataFrame | None:
        """The committed contents of ``table``, or None when never committed."""
        record = self.last_commit()
        if record is None:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if table in record["tables"]:
            return reader.parquet(record["tables"][table])
        if table in record["appended"]:
            folders = record["appended"][table]
            if not folders:
                return None
            return reader.parquet(*folders)
        return None
