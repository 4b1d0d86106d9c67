"""Stored tables: whole-table replacement that is atomic and safe to rerun.

Each write goes to a fresh version folder ``<root>/<layer>/<name>/v<time>-<tag>``.
Spark's file committer moves the part files into place and writes ``_SUCCESS``
only when the whole job commits, so a job stopped part way leaves a version
without ``_SUCCESS``, which readers ignore. The current table is the newest
committed version, which makes every replacement atomic for readers.

Superseded versions are left in place: they are the rollback history, and
removing them is a retention decision for whoever owns the storage.

A version can carry a fingerprint of its inputs; ``fresh`` finds the newest
committed version built from exactly those inputs so that several reports can
share one stored fact instead of rebuilding it.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartstar.session import warehouse_root

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside a folder; none if it doesn't exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def fingerprint_paths(spark: SparkSession, paths: list[str]) -> str:
    """A short fingerprint of input files: path, length and modification time
    of every file under each path (footers and data are not read)."""
    parts = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
        parts.append(path + "|" + "|".join(sorted(entries)))
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


class TableStore:
    """Versioned stored tables under one root folder, grouped in layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_sources(cls, spark: SparkSession, source_dir: str) -> "TableStore":
        """The store of tables built from one source folder, inside the
        session's warehouse root."""
        tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{warehouse_root(spark)}/{tag}")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current_path(self, layer: str, name: str, fingerprint: str | None = None) -> str | None:
        """Path of the newest committed version (with that fingerprint, if
        given). Versions are tried newest first, so the commit marker of
        older versions is only looked up when newer ones never committed."""
        base = self.table_dir(layer, name)
        versions = sorted((v for v in folders(self.spark, base) if v.startswith("v")), reverse=True)
        for version in versions:
            if fingerprint is not None and not version.endswith("-" + fingerprint):
                continue
            if _exists(self.spark, f"{base}/{version}/{SUCCESS}"):
                return f"{base}/{version}"
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)

    def fresh(self, layer: str, name: str, fingerprint: str) -> DataFrame | None:
        """The newest committed version built from inputs with this fingerprint."""
        path = self.current_path(layer, name, fingerprint)
        return None if path is None else self.spark.read.parquet(path)

    def replace(self, df: DataFrame, layer: str, name: str, fingerprint: str = "adhoc",
                partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new whole table and return the stored copy.

        The returned DataFrame reads the committed files, which also cuts the
        lineage of whatever computed ``df``.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{fingerprint}"
        path = f"{self.table_dir(layer, name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class DayGenerations:
    """A day-partitioned table written in generations, for incremental merges.

    Each write adds a generation folder ``<root>/g<sequence>-<tag>`` holding
    only the days it rewrites, one ``_day=<n>`` folder per day, committed by
    Spark's ``_SUCCESS`` marker. A day's current rows are its folder in the
    newest committed generation that holds it. Rewriting some days therefore
    never touches files written before, a stopped write stays invisible, and
    a batch costs what its days hold rather than the whole table. Rows keep
    their ``day`` column; the ``_day`` folder level only locates them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _glob(self, pattern: str) -> list[str]:
        fs, jpath = _fs(self.spark, f"{self.root}/{pattern}")
        found = fs.globStatus(jpath)
        return [] if found is None else [status.getPath().toString() for status in found]

    def current_paths(self, days: list[int] | None = None) -> list[str]:
        committed = {path.rsplit("/", 1)[0] for path in self._glob(f"g*/{SUCCESS}")}
        newest: dict[int, tuple[str, str]] = {}
        for path in self._glob("g*/_day=*"):
            generation, folder = path.rsplit("/", 1)
            if generation not in committed:
                continue
            day = int(folder.split("=", 1)[1])
            name = generation.rsplit("/", 1)[1]
            if day not in newest or name > newest[day][0]:
                newest[day] = (name, path)
        wanted = newest if days is None else {d: newest[d] for d in days if d in newest}
        return [path for _, path in sorted(wanted.values())]

    def read(self, days: list[int] | None = None) -> DataFrame | None:
        """Current rows of the given days (all days when None); None if none exist."""
        paths = self.current_paths(days)
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def write(self, df: DataFrame, sequence: int) -> None:
        """Add a generation holding ``df``'s days. Small days share a task, and a large one is split over several."""
        path = f"{self.root}/g{sequence:012d}-{uuid.uuid4().hex[:8]}"
        (df.withColumn("_day", F.col("day")).hint("rebalance", F.col("_day"))
         .write.mode("errorifexists").partitionBy("_day").parquet(path))
