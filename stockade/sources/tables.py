"""Typed access to a folder of operational tables.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of part
files).  It is always read with its declared schema, so a missing or renamed
column in a file is a loud error rather than a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockade import schemas
from stockade.sources.log import TableLog


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy, cached DataFrames for the tables of one folder.

    ``Tables(spark, root).m_user`` reads ``m_user`` once per instance; the
    DataFrame is a plan, not data, so nothing is loaded until an action runs.
    With ``target``, tables are read as the latest commit there left them, and
    a commit to it fails if another run committed in between.  With ``before``
    too, they are read as that run found them.
    """

    def __init__(self, spark: SparkSession, root: str, target: str | None = None,
                 overrides: dict[str, DataFrame] | None = None, before: str | None = None):
        self.spark = spark
        self.root = root
        self.log = TableLog(spark, target, before) if target else None
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            first = read_table(self.spark, self.root, name)
            self._cache[name] = self.log.table(name, first) if self.log else first
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this view in which ``name`` is replaced by ``df``."""
        merged = dict(self._cache)
        merged[name] = df
        view = Tables(self.spark, self.root, overrides=merged)
        view.log = self.log
        return view
