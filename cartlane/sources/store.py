"""Atomic, rerunnable table publishing on plain Parquet folders.

A table is a folder. Every write goes to a fresh version folder and becomes
visible only when a small commit record is written after the data job has
succeeded, so a stop part way leaves no partial table, and a rerun simply
commits a newer version. Appends are recorded per batch id: a batch that is
already committed is skipped, and an interrupted batch is written again
under a new attempt. Superseded versions stay on disk until an operator removes
them, or until :meth:`TableStore.remove_old_versions` is asked to.

Layout::

    <root>/<table>/data/<version>/part-*.parquet
    <root>/_log/<version>-<table>/part-*.json   (one file per commit, one record per table)

Tables committed together (for example the four star tables) share one log
file, so readers see all of them change at once or none.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

_COMMIT_SCHEMA = ("version string, table_name string, kind string, batch string, "
                  "path string, row_count bigint")


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Pending:
    """A written but not yet committed table version."""
    name: str
    version: str
    path: str
    row_count: int


class TableStore:
    """Versioned tables below ``root``.

    Commit records of all tables live in one log folder, so the state of the
    whole store is read with a single small job and then kept in memory
    (this instance adds its own commits to it).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = None
        self._written: set[str] = set()

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read_log(self) -> list[dict]:
        if self._log is None:
            self._log = []
            if path_exists(self.spark, f"{self.root}/_log"):
                df = (self.spark.read.schema(_COMMIT_SCHEMA)
                      .option("recursiveFileLookup", "true").json(f"{self.root}/_log"))
                self._log = [r.asDict() for r in df.collect()]
        return self._log

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another process has committed."""
        self._log = None

    def commits(self, name: str) -> list[dict]:
        """Committed records of one table, oldest first."""
        return sorted((c for c in self._read_log() if c["table_name"] == name),
                      key=lambda c: c["version"])

    def _commit(self, name: str, version: str, kind: str, batch: str | None,
                path: str, row_count: int) -> None:
        self._commit_many([(version, name, kind, batch, path, row_count)])

    def _commit_many(self, records: list[tuple]) -> None:
        """Write the records as one log file: they become visible together."""
        if not records:
            return
        first = records[0]
        safe = first[1].replace("/", "__")
        (self.spark.createDataFrame(records, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_log/{first[0]}-{safe}"))
        log = self._read_log()
        for record in records:
            log.append(dict(zip(["version", "table_name", "kind", "batch", "path", "row_count"],
                                record)))

    def _write(self, name: str, df: DataFrame, partition_by=None) -> tuple[str, str, int]:
        """Write a new version; the row count is observed during the write itself."""
        version = _new_version()
        path = f"{self._table(name)}/data/{version}"
        self._written.add(path)
        observation = Observation(f"rows-{version}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = counted.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = observation.get.get("rows")
        if rows is None:
            rows = self.spark.read.schema(df.schema).parquet(path).count()
        return version, path, int(rows)

    def publish(self, name: str, df: DataFrame, partition_by=None) -> int:
        """Replace the table with ``df``; returns the rows written."""
        version, path, rows = self._write(name, df, partition_by)
        self._commit(name, version, "replace", None, path, rows)
        return rows

    def stage(self, name: str, df: DataFrame, partition_by=None) -> "Pending":
        """Write ``df`` as a new version without making it visible.

        Readers keep seeing the previous version until :meth:`commit`; an
        uncommitted version is never read.
        """
        version, path, rows = self._write(name, df, partition_by)
        return Pending(name, version, path, rows)

    def read_pending(self, pending: "Pending", schema=None) -> DataFrame:
        """Read a staged version (for checks before it is committed)."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(pending.path)

    def commit(self, *pending: "Pending", appended: tuple["Pending", ...] = (),
               batch: tuple[str, str] | None = None) -> None:
        """Make staged versions visible, all at once (one log record file).

        ``batch`` names a record and a batch id: it becomes known as loaded in the
        same moment, and ``appended`` versions are added to their tables under it.
        """
        records = [(p.version, p.name, "replace", None, p.path, p.row_count) for p in pending]
        if batch:
            records += [(p.version, p.name, "append", batch[1], p.path, p.row_count) for p in appended]
            records.append((_new_version(), batch[0], "append", batch[1], "", 0))
        self._commit_many(records)

    def append(self, name: str, df: DataFrame, batch: str) -> bool:
        """Append ``df`` as batch ``batch`` unless that batch is already committed.

        Returns True when the batch was written now.
        """
        if batch in self.loaded_batches(name):
            return False
        version, path, rows = self._write(name, df)
        self._commit(name, version, "append", batch, path, rows)
        return True

    def mark(self, name: str, value: str) -> None:
        """Record a small named value (for example an input fingerprint) in the log."""
        self._commit(name, _new_version(), "mark", value, "", 0)

    def marked(self, name: str) -> str | None:
        """The latest value recorded by :meth:`mark`, or None."""
        marks = [c for c in self.commits(name) if c["kind"] == "mark"]
        return marks[-1]["batch"] if marks else None

    def _live(self, name: str) -> list[dict]:
        live: list[dict] = []
        seen: set[str] = set()
        for c in self.commits(name):
            if c["kind"] == "mark":
                continue
            if c["kind"] == "replace":
                live, seen = [c], set()
            elif c["batch"] not in seen:
                live.append(c)
                seen.add(c["batch"])
        return live

    def loaded_batches(self, name: str) -> set[str]:
        """Batch ids appended since the last replace."""
        return {c["batch"] for c in self._live(name) if c["kind"] == "append"}

    def exists(self, name: str) -> bool:
        return bool(self._live(name))

    def paths(self, name: str) -> list[str]:
        return [c["path"] for c in self._live(name)]

    def row_count(self, name: str) -> int:
        return sum(c["row_count"] for c in self._live(name))

    def read(self, name: str, schema=None) -> DataFrame:
        """The table as committed; raises when it has never been committed."""
        paths = self.paths(name)
        if not paths:
            if schema is not None:
                return self.spark.createDataFrame([], schema)
            raise FileNotFoundError(f"table {name} has no committed version in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def remove_old_versions(self, *names: str) -> list[str]:
        """Remove all versions of these tables but the committed ones, unfinished writes included.

        Only folders that this object has written are removed. Those of earlier runs are
        returned: they are left to an operator.
        """
        left = []
        for name in names:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._table(name)}/data")
            files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
            current = {path.rsplit("/", 1)[1] for path in self.paths(name)}
            for version in files.listStatus(folder) if files.exists(folder) else []:
                path = f"{self._table(name)}/data/{version.getPath().getName()}"
                if version.getPath().getName() in current:
                    continue
                if path in self._written:
                    files.delete(version.getPath(), True)
                else:
                    left.append(path)
        return left

    def summary(self, names) -> DataFrame:
        """``(table_name, row_count)`` for the given tables."""
        return self.spark.createDataFrame(
            [(n, self.row_count(n)) for n in names], "table_name string, row_count bigint")
