"""Folding the log of configuration writes into current settings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import ts_lit
from stockade.operators.audit import audit_rows, json_object
from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import committed

EPOCH = datetime(1970, 1, 1)


def upsert_config(t_config: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Per exact key: last value (by updated_at, ties to the greater value), last non-NULL description."""
    order = F.struct("updated_at", "config_value")
    current = t_config.groupBy("config_key").agg(
        F.max(order).alias("_last"),
        F.max_by("description", F.when(F.col("description").isNotNull(), order)).alias("description"),
        F.count(F.lit(1)).alias("writes"))
    result = current.select("config_key", F.col("_last.config_value").alias("config_value"), "description",
                            F.col("_last.updated_at").alias("updated_at"), "writes")
    log = audit_rows(t_config, action_type="CONFIG_UPDATE", table_name="t_config", record_id=None,
                     at=F.col("updated_at"), order=F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), F.col("updated_at")),
                     new_values=json_object(key=F.col("config_key"), value=F.col("config_value")))
    return Outcome(result=result, replaced={"t_config_current": result}, appended={"security_audit_logs": log})


def run_upsert_config(spark: SparkSession, root: str, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(upsert_config(t.t_config), t, "upsert_config", target, run_id)


UPSERT_CONFIG_SQL = """
SELECT config_key, arg_max(config_value, (updated_at, config_value)) AS config_value,
       arg_max(description, (updated_at, config_value)) FILTER (WHERE description IS NOT NULL) AS description,
       max(updated_at) AS updated_at, count(*) AS writes
FROM t_config GROUP BY config_key
"""
