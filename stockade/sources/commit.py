"""Writing an ``Outcome`` as one versioned commit.

Parquet has no multi-table transaction, so every output of a run goes to
``<target>/<run_id>/`` and a ``_manifest`` folder is written last.  A run
whose manifest exists is complete; rerunning it changes nothing, so a job
restarted after a lost driver neither doubles nor skips rows.  Audit rows
are numbered after the largest audit_id already in the trail.  Where the
tables were read through a log of commits, the run becomes its next version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.functions import add_position
from stockade.outcome import Outcome
from stockade.session import ensure_checkpoint_dir
from stockade.sources.tables import Tables


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished write is at ``path``; a storage error is raised, not taken for an absent file."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def number_audit_rows(rows: DataFrame, audit: DataFrame) -> DataFrame:
    base = audit.agg(F.coalesce(F.max("audit_id"), F.lit(0))).first()[0]
    numbered = add_position(rows, [F.col("_order").asc()], "audit_id", start=int(base) + 1)
    return numbered.drop("_order")


def commit_outcome(outcome: Outcome, tables: Tables, target: str, run_id: str) -> bool:
    """Write every output of ``outcome``; returns False when the run was already committed."""
    spark = tables.spark
    base = f"{target.rstrip('/')}/{run_id}"
    manifest = f"{base}/_manifest"
    if tables.log.has(run_id) if tables.log else _exists(spark, manifest):
        return False
    written = []
    for name, df in outcome.replaced.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        written.append((name, "replaced"))
    for name, df in outcome.appended.items():
        if name == "security_audit_logs" and "_order" in df.columns:
            df = number_audit_rows(df, tables.security_audit_logs)
        df.write.mode("overwrite").parquet(f"{base}/{name}__appended")
        written.append((name, "appended"))
    if outcome.rejects is not None:
        outcome.rejects.write.mode("overwrite").parquet(f"{base}/_rejects")
        written.append(("_rejects", "rejects"))
    outcome.result.write.mode("overwrite").parquet(f"{base}/_result")
    spark.createDataFrame(written, "table string, kind string").coalesce(1).write.mode("overwrite").json(manifest)
    if tables.log:
        tables.log.add(run_id, written)
    return True


def committed(outcome: Outcome, tables: Tables, job: str, target: str | None = None, run_id: str | None = None) -> DataFrame:
    """Commit what a job changes and return its result rows as written.

    Without a target the commit goes under the session's shared checkpoint folder, where no later run reads it.  A
    ``run_id`` that is already committed is not applied again; without one, every call is a new run.
    """
    spark = tables.spark
    target = target or f"{ensure_checkpoint_dir(spark)}/commits/{job}"
    run_id = run_id or uuid.uuid4().hex
    commit_outcome(outcome, tables, target, run_id)
    return spark.read.schema(outcome.result.schema).parquet(f"{target.rstrip('/')}/{run_id}/_result")
