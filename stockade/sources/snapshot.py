"""Backups: every table copied unchanged under one backup id, with a manifest.

Row counts are observed while each copy is written (``DataFrame.observe``),
so a backup reads every table exactly once.  The manifest is written as
IN_PROGRESS before the copies and as COMPLETED after all of them, so a run
that fails part-way never leaves a COMPLETED manifest.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockade import DEFAULT_AS_OF, schemas
from stockade.operators.audit import recorded_report
from stockade.session import checkpoint_dir
from stockade.sources.commit import committed
from stockade.sources.tables import Tables

MANIFEST_SCHEMA = StructType([StructField("backup_id", StringType()), StructField("table_name", StringType()),
                              StructField("row_count", LongType()), StructField("status", StringType())])


def backup_id_for(as_of: datetime) -> str:
    return "BACKUP_" + as_of.strftime("%Y%m%d_%H%M%S")


def snapshot_tables(tables: Tables, target: str, as_of: datetime = DEFAULT_AS_OF,
                    names: list[str] | None = None) -> DataFrame:
    """Copy every table to ``<target>/<backup_id>/<table>`` and return the manifest rows."""
    spark = tables.spark
    bid = backup_id_for(as_of)
    base = f"{target.rstrip('/')}/{bid}"
    names = names or [n for n in schemas.TABLES if n != "alert_requests"]  # requests are no state to restore
    pending = spark.createDataFrame([(bid, n, None, "IN_PROGRESS") for n in names], MANIFEST_SCHEMA)
    pending.coalesce(1).write.mode("overwrite").json(f"{base}/_manifest")
    rows = []
    for name in names:
        obs = Observation(f"rows_{name}")
        tables[name].observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{base}/{name}")
        rows.append((bid, name, int(obs.get["n"]), "COMPLETED"))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").json(f"{base}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{base}/_manifest")


def run_snapshot_tables(spark: SparkSession, root: str, target: str | None = None,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Back up the folder's tables and record it in the audit trail, under ``<target>/runs``.

    Without a target, the backup goes under the session's checkpoint folder.
    """
    if target is None:
        shared = checkpoint_dir(spark)
        if not shared:
            raise ValueError("no target given and no spark.checkpoint.dir to put the backup in")
        target = f"{shared.rstrip('/')}/backups/{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    t = Tables(spark, root)
    manifest = snapshot_tables(t, target, as_of)
    return committed(recorded_report(manifest, "CREATE_BACKUP", None, as_of), t, "snapshot_tables",
                     f"{target.rstrip('/')}/runs")
