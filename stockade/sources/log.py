"""The versions of a set of tables, kept in one log beside the committed rows.

Each commit adds one entry, ``<target>/_log/<version>``, that names its run.  The entry is created only if it does not
exist yet, so of two runs that started from the same version one fails and can start again from the newer one.  The
file system must create files exclusively, as HDFS and local disks do.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CommitConflict(RuntimeError):
    """Another run committed after this one had read the tables."""


class TableLog:
    """The commits of ``target`` up to the version at which the log was opened, or those made before the run ``before``."""

    def __init__(self, spark: SparkSession, target: str, before: str | None = None):
        self.spark, self.target = spark, target.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.target}/_log")
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.commits: list[dict] = []
        if self._files.exists(self._path):
            names = sorted(f.getPath().getName() for f in self._files.listStatus(self._path))
            rows = spark.read.text([f"{self.target}/_log/{name}" for name in names]) if names else None
            entries = [json.loads(r["value"]) for r in rows.collect()] if names else []
            # A version without content belongs to a run that is just committing; this run will then fail to add its own.
            self.commits = sorted(entries, key=lambda entry: entry["version"])
        if before and self.has(before):
            self.commits = self.commits[:[entry["run_id"] for entry in self.commits].index(before)]

    @property
    def version(self) -> int:
        return self.commits[-1]["version"] if self.commits else 0

    def has(self, run_id: str) -> bool:
        return any(entry["run_id"] == run_id for entry in self.commits)

    def add(self, run_id: str, written: list[tuple[str, str]]) -> None:
        """Make the run's rows the next version, or raise ``CommitConflict``."""
        version = self.version + 1
        entry = {"version": version, "run_id": run_id, "tables": dict(written)}
        place = self.spark._jvm.org.apache.hadoop.fs.Path(self._path, f"{version:012d}")
        try:
            out = self._files.create(place, False)
        except Exception as exc:
            if self._files.exists(place):
                raise CommitConflict(f"another run committed version {version} of {self.target}") from exc
            raise
        out.write(bytearray((json.dumps(entry) + "\n").encode()))
        out.close()
        self.commits.append(entry)

    def table(self, name: str, first: DataFrame | None) -> DataFrame | None:
        """The table after all commits: the last replacement, or ``first``, and what was appended since.

        Columns that appended rows lack are NULL; columns that the table lacks are left out.
        """
        current = first
        for entry in self.commits:
            kind = entry["tables"].get(name)
            if kind is None:
                continue
            rows = self.spark.read.parquet(f"{self.target}/{entry['run_id']}/{name}" + ("__appended" if kind == "appended" else ""))
            if current is None:
                current = rows
            else:
                missing = F.lit(None)
                rows = rows.select(*[(F.col(f.name) if f.name in rows.columns else missing).cast(f.dataType).alias(f.name) for f in current.schema])
                current = rows if kind == "replaced" else current.union(rows)
        return current
