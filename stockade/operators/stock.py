"""Stock-master loads and the low-stock alert sweep."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import add_position, first_reason, ts_lit
from stockade.functions.rules import is_empty
from stockade.operators.audit import audit_rows, json_object
from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import committed

LOW_STOCK_THRESHOLD = 10


def ingest_materials(requests: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Create materials in material_id order into an empty master: code and name required,
    quantity > 0, and a code not taken by an earlier accepted request."""
    static = first_reason(
        (is_empty(F.col("material_code")) | is_empty(F.col("material_name")), "MISSING_FIELD"),
        (F.col("current_stock").isNull() | (F.col("current_stock") <= 0), "BAD_QUANTITY"))
    checked = requests.withColumn("_static", static)
    firsts = checked.where(F.col("_static").isNull()).groupBy("material_code").agg(
        F.min("material_id").alias("_first"))
    decided = checked.join(firsts, "material_code", "left").withColumn(
        "reason", F.coalesce("_static", F.when(F.col("material_id") != F.col("_first"), F.lit("CODE_TAKEN"))))
    result = decided.select("material_id", F.col("reason").isNull().alias("accepted"), "reason")
    good = decided.where(F.col("reason").isNull())
    rows = good.select("material_id", "material_code", "material_name", "category",
                       F.col("current_stock").alias("quantity"), "unit",
                       F.col("security_level_id").alias("security_level"),
                       F.col("location_code").alias("location"), ts_lit(as_of).alias("created_at"))
    audit = audit_rows(good, action_type="CREATE_MATERIAL", table_name="logistics_materials",
                       record_id=F.col("material_id"), at=as_of, order=F.col("material_id"),
                       new_values=json_object(material_code=F.col("material_code"),
                                              quantity=F.col("current_stock")))
    return Outcome(result=result, appended={"materials": rows, "security_audit_logs": audit})


def run_ingest_materials(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(ingest_materials(t.logistics_materials, as_of), t, "ingest_materials", target, run_id)


INGEST_MATERIALS_SQL = """
WITH c AS (SELECT material_id, material_code, CASE
    WHEN coalesce(material_code, '') = '' OR coalesce(material_name, '') = '' THEN 'MISSING_FIELD'
    WHEN current_stock IS NULL OR current_stock <= 0 THEN 'BAD_QUANTITY' END AS r FROM logistics_materials),
 f AS (SELECT material_code, min(material_id) AS first_id FROM c WHERE r IS NULL GROUP BY 1)
SELECT material_id, coalesce(r, CASE WHEN material_id <> first_id THEN 'CODE_TAKEN' END) IS NULL AS accepted,
       coalesce(r, CASE WHEN material_id <> first_id THEN 'CODE_TAKEN' END) AS reason
FROM c LEFT JOIN f USING (material_code)
"""


def insert_missing(changes: DataFrame, materials: DataFrame) -> Outcome:
    """Insert the first new CREATE per code whose code the master lacks; rerunning inserts nothing.

    Inserted rows are numbered by seq after the largest material_id.
    """
    new = changes.where((F.col("action") == "CREATE") & F.col("material_code").isNotNull())
    unseen = new.join(materials.select("material_code"), "material_code", "left_anti")
    first = unseen.groupBy("material_code").agg(F.min_by(F.struct(*unseen.columns), "seq").alias("r")).select("r.*")
    last_id = int(materials.agg(F.coalesce(F.max("material_id"), F.lit(0))).first()[0])
    numbered = add_position(first, [F.col("seq").asc()], "material_id", start=last_id + 1)
    stamped = numbered.withColumn("created_at", F.col("requested_at")).withColumn("last_updated", F.col("requested_at"))
    rows = stamped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in materials.schema])
    return Outcome(result=numbered.select("material_code", "seq"), appended={"logistics_materials": rows})


def run_insert_missing(spark: SparkSession, root: str, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(insert_missing(t.material_changes, t.logistics_materials), t, "insert_missing", target, run_id)


INSERT_MISSING_SQL = """
SELECT material_code, min(seq) AS seq FROM material_changes
WHERE action = 'CREATE' AND material_code IS NOT NULL
  AND material_code NOT IN (SELECT material_code FROM logistics_materials WHERE material_code IS NOT NULL)
GROUP BY material_code
"""


def low_stock_message(name, stock, unit):
    """Alert text naming the material, its stock and unit; never NULL."""
    return F.concat_ws(" ", F.lit("Low stock:"), F.coalesce(name, F.lit("(unnamed)")), F.lit("has"),
                       F.coalesce(stock.cast("string"), F.lit("?")), F.coalesce(unit, F.lit("units")), F.lit("left"))


def low_stock_alerts(materials: DataFrame, threshold: int = LOW_STOCK_THRESHOLD,
                     as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """A HIGH-priority LOW_STOCK alert for every material at or below ``threshold`` (NULL stock never)."""
    low = materials.where(F.col("current_stock") <= F.lit(threshold))
    result = low.select("material_id", F.lit("LOW_STOCK").alias("alert_type"), F.lit("HIGH").alias("priority"),
                        F.lit("ACTIVE").alias("status"), ts_lit(as_of).alias("created_at"),
                        low_stock_message(F.col("material_name"), F.col("current_stock"), F.col("unit"))
                        .alias("message"))
    audit = audit_rows(low, action_type="CREATE_INVENTORY_ALERT", table_name="inventory_alerts",
                       record_id=F.col("material_id"), at=as_of, order=F.col("material_id"),
                       new_values=json_object(material_name=F.col("material_name"), alert_type=F.lit("LOW_STOCK")))
    return Outcome(result=result, appended={"inventory_alerts": result, "security_audit_logs": audit})


def run_low_stock_alerts(spark: SparkSession, root: str, threshold: int = LOW_STOCK_THRESHOLD,
                         as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(low_stock_alerts(t.logistics_materials, threshold, as_of), t, "low_stock_alerts", target, run_id)


LOW_STOCK_ALERTS_SQL = """
SELECT material_id, 'LOW_STOCK' AS alert_type, 'HIGH' AS priority, 'ACTIVE' AS status,
       TIMESTAMP '2026-12-31 23:59:59' AS created_at
FROM logistics_materials WHERE current_stock <= 10
"""
