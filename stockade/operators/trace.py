"""Optional step-by-step trace rows for the requests an ingest job handles.

For every request: START, PARAMS and VALIDATION, then INSERT, AUDIT and END
when it is accepted, or ERROR with its reason when it is rejected.  The rows
are generated per request with ``inline`` over an array of structs, so
tracing adds a projection, not a join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import ts_lit
from stockade.operators.accounts import ingest_users
from stockade.sources import Tables


def step_trace(decisions: DataFrame, params: DataFrame, procedure: str, key: str,
               as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Trace rows from a job's per-request decisions (key, accepted, reason) and its parameters (key, text)."""
    joined = decisions.join(params, key, "left")

    def step(n: int, name: str, message, var_name, var_value):
        return F.struct(F.lit(n).alias("step_no"), F.lit(name).alias("step_name"), message.alias("message"),
                        var_name.alias("variable_name"), var_value.alias("variable_value"))

    none = F.lit(None).cast("string")
    ok = F.array(
        step(1, "START", F.lit("start"), none, none),
        step(2, "PARAMS", F.lit("parameters"), F.lit("request"), F.col("params")),
        step(3, "VALIDATION", F.lit("validation passed"), none, none),
        step(4, "INSERT", F.lit("row inserted"), F.lit(key), F.col(key).cast("string")),
        step(5, "AUDIT", F.lit("audit written"), none, none),
        step(6, "END", F.lit("end"), none, none))
    failed = F.array(
        step(1, "START", F.lit("start"), none, none),
        step(2, "PARAMS", F.lit("parameters"), F.lit("request"), F.col("params")),
        step(3, "VALIDATION", F.concat(F.lit("validation failed: "), F.col("reason")), F.lit("reason"),
             F.col("reason")),
        step(4, "ERROR", F.concat(F.lit("ERROR: "), F.col("reason")), F.lit(key), F.col(key).cast("string")))
    return joined.select(F.col(key).alias("request_key"), F.lit(procedure).alias("procedure_name"),
                         F.inline(F.when(F.col("accepted"), ok).otherwise(failed)),
                         ts_lit(as_of).alias("created_at"))


def run_step_trace(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Trace of the account load: every m_user row as a create request."""
    users = Tables(spark, root).m_user
    decisions = ingest_users(users, as_of).result
    params = users.select("id", F.to_json(F.struct("name", "status")).alias("params"))
    return step_trace(decisions, params, "create_user", "id", as_of)
