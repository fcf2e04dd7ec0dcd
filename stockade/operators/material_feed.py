"""Replaying the stock-master change feed in seq order.

Whether a change is valid depends on earlier changes of the same code: CREATE
needs the code absent, UPDATE and DELETE need it present, and DELETE removes
the lowest id holding it unless an order refers to that row.  No row-by-row
replay is needed, since the number of DELETEs before a change says what holds
its code:

* While that number is below the number of rows that held the code at first,
  the next of these rows holds it.  An order's reference to a row keeps it, so
  the first referenced one holds the code for good.
* After that the code is held from the first CREATE after each DELETE up to the next one.

Running counts give the number of DELETEs, and the rest are grouped minima and
joins, so a code that most changes are about is spread over many tasks.

New rows take material_id = largest existing id + rank among accepted
CREATEs by seq.  An order may already point at such a future id; the created
row then holds its code for good, which later CREATEs' ranks depend on.  Only if
there are such orders are the decisions repeated until the kept rows stay the same.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import add_position, first_reason
from stockade.functions.scan import previous_value_by_key, running_sum_by_key
from stockade.operators.audit import audit_rows, json_object
from stockade.outcome import Outcome
from stockade.session import ensure_checkpoint_dir
from stockade.sources import Tables
from stockade.sources.commit import committed

ACTIONS = ["CREATE", "UPDATE", "DELETE"]
FIELDS = ["material_name", "category", "unit", "current_stock", "min_stock_level", "max_stock_level",
          "security_level_id", "location_code", "supplier_info"]


def check_changes(changes: DataFrame, levels: DataFrame) -> DataFrame:
    """The changes with ``static_reason`` (why one is wrong whatever happened before) and ``missing`` (a needed field is NULL)."""
    known = levels.select(F.col("level_id").alias("security_level_id"), F.lit(True).alias("_lvl"))
    static = first_reason((F.col("_lvl").isNull(), "BAD_LEVEL"),
                          (~F.col("action").isin(*ACTIONS) | F.col("action").isNull(), "BAD_ACTION"))
    missing = (F.col("material_code").isNull() | F.col("material_name").isNull() | F.col("category").isNull()
               | F.col("unit").isNull())
    return (changes.join(F.broadcast(known), "security_level_id", "left")
            .withColumn("static_reason", static).withColumn("missing", missing).drop("_lvl"))


def holders_before(changes: DataFrame, holders: DataFrame) -> DataFrame:
    """What holds each change's code just before it, if every created row can be deleted.

    ``changes``: at (their order, unique), seq, material_code, action, static_reason, missing.  ``holders``: material_code,
    material_id, referenced.  Adds ``holder_id`` (a row of ``holders``), ``holder_create`` (seq of the CREATE that made
    the holder) and ``kept`` (an order refers to the holder).  Both are NULL where the code is absent.
    """
    valid = F.col("static_reason").isNull()
    deletes = changes.withColumn("_delete", F.when(valid & (F.col("action") == "DELETE"), 1).otherwise(0))
    counted = running_sum_by_key(deletes, "material_code", ["at"], "_delete", "deletes", inclusive=False).drop("_delete")
    placed = running_sum_by_key(holders.where(F.col("material_code").isNotNull()).withColumn("_one", F.lit(1)),
                                "material_code", ["material_id"], "_one", "place")
    first_kept = placed.where("referenced").groupBy("material_code").agg(F.min("place").alias("kept_place"))
    at_first = (counted.join(first_kept, "material_code", "left")
                .withColumn("place", F.least(F.col("deletes") + 1, F.col("kept_place")))
                .join(placed.select("material_code", "place", F.col("material_id").alias("holder_id")),
                      ["material_code", "place"], "left"))
    at_first = at_first.withColumn("kept", F.coalesce(F.col("place") == F.col("kept_place"), F.lit(False))).drop(
        "place", "kept_place").checkpoint()
    created = at_first.where(F.col("holder_id").isNull() & valid & (F.col("action") == "CREATE") & ~F.col("missing")).groupBy(
        "material_code", "deletes").agg(F.min(F.struct("at", "seq")).alias("_made"))
    return (at_first.join(created, ["material_code", "deletes"], "left")
            .withColumn("holder_create", F.when(F.col("_made.at") < F.col("at"), F.col("_made.seq")))
            .drop("deletes", "_made"))


def _with_reasons(standing: DataFrame) -> DataFrame:
    action, present = F.col("action"), F.col("holder_id").isNotNull() | F.col("holder_create").isNotNull()
    return standing.withColumn(
        "reason", F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
        .when((action != "CREATE") & ~present, "CODE_NOT_FOUND")
        .when((action != "DELETE") & F.col("missing"), "MISSING_FIELD")
        .when((action == "CREATE") & present, "CODE_EXISTS")
        .when((action == "DELETE") & F.col("kept"), "REFERENCED"))


def decide_changes(changes: DataFrame, materials: DataFrame, orders: DataFrame, last_id: int = 0) -> DataFrame:
    """The changes, as ``holders_before`` takes them, with reason (NULL if accepted) and material_id (of accepted ones).

    New rows are numbered after ``last_id`` and the largest id of ``materials``.
    """
    referenced = orders.where(F.col("material_id").isNotNull()).select("material_id").distinct()
    holders = materials.select("material_code", "material_id").join(
        referenced.withColumn("referenced", F.lit(True)), "material_id", "left").select(
        "material_code", "material_id", F.coalesce("referenced", F.lit(False)).alias("referenced"))
    base_id = max(last_id, int(materials.agg(F.coalesce(F.max("material_id"), F.lit(0))).first()[0]))
    standing = holders_before(changes, holders).checkpoint()
    decided = _with_reasons(standing)
    future = referenced.where(F.col("material_id") > base_id).withColumnRenamed("material_id", "new_id")
    any_future = not future.isEmpty()
    kept_creates = None
    # Every pass settles at least the first created row whose references were not known, so this ends.
    while True:
        creates = decided.where(F.col("reason").isNull() & (F.col("action") == "CREATE")).select("seq", "at", "material_code")
        ids = add_position(creates, [F.col("at").asc()], "new_id", start=base_id + 1)
        if not any_future:
            break
        now = ids.join(future, "new_id", "left_semi").groupBy("material_code").agg(
            F.min(F.struct("at", "seq")).alias("_keeps")).checkpoint()
        if now.isEmpty() if kept_creates is None else now.exceptAll(kept_creates).union(kept_creates.exceptAll(now)).isEmpty():
            break
        kept_creates = now
        after = F.coalesce(F.col("_keeps.at") < F.col("at"), F.lit(False))
        decided = _with_reasons(standing.join(now, "material_code", "left").withColumn(
            "holder_create", F.when(after, F.col("_keeps.seq")).otherwise(F.col("holder_create"))).withColumn(
            "kept", F.col("kept") | after).drop("_keeps"))
    made = F.when(F.col("action") == "CREATE", F.col("seq")).otherwise(F.col("holder_create"))
    return (decided.withColumn("_made", F.when(F.col("reason").isNull(), made))
            .join(ids.select(F.col("seq").alias("_made"), "new_id"), "_made", "left")
            .withColumn("material_id", F.when(F.col("reason").isNull(), F.coalesce("holder_id", "new_id")))
            .drop("_made", "new_id"))


def apply_material_changes(tables: Tables, as_of: datetime = DEFAULT_AS_OF,
                           changes: DataFrame | None = None, materials: DataFrame | None = None,
                           last_id: int = 0) -> Outcome:
    """Apply the changes in seq order.  ``last_id`` is the largest id ever given, where its row may be deleted by now."""
    spark = tables.spark
    ensure_checkpoint_dir(spark)
    changes = tables.material_changes if changes is None else changes
    materials = tables.logistics_materials if materials is None else materials
    prepared = check_changes(changes, tables.security_levels).checkpoint()
    decided = decide_changes(prepared.select(F.col("seq").alias("at"), "seq", "material_code", "action", "static_reason", "missing"),
                             materials, tables.transportation_orders, last_id)
    result = decided.select("seq", F.col("reason").isNull().alias("accepted"), "reason", "material_id").checkpoint()
    return _outcome(result, prepared, materials, as_of)


def _outcome(result: DataFrame, changes: DataFrame, materials: DataFrame, as_of: datetime) -> Outcome:
    acc = result.where("accepted").join(changes, "seq")
    creates = acc.where(F.col("action") == "CREATE").select(
        "material_id", "material_code", *FIELDS, F.col("requested_at").alias("last_updated"),
        F.col("requested_at").alias("created_at"))
    rows = materials.unionByName(creates)
    deleted = acc.where(F.col("action") == "DELETE").select("material_id")
    updates = acc.where(F.col("action") == "UPDATE")
    last_upd = updates.groupBy("material_id").agg(
        F.max_by(F.struct(*FIELDS, F.col("requested_at").alias("last_updated")), "seq").alias("_u"))
    next_materials = rows.join(deleted, "material_id", "left_anti").join(last_upd, "material_id", "left")
    for c in FIELDS + ["last_updated"]:
        next_materials = next_materials.withColumn(c, F.when(F.col("_u").isNotNull(), F.col(f"_u.{c}"))
                                                   .otherwise(F.col(c)))
    next_materials = next_materials.drop("_u")
    # The old row of an UPDATE is the previous accepted update of that row, else the row as it started.
    upd = updates.withColumn("_row", F.to_json(F.struct(*FIELDS)))
    upd = previous_value_by_key(upd, "material_id", ["seq"], "_row", "_prev")
    start_rows = rows.select("material_id", F.to_json(F.struct(*FIELDS)).alias("_start"))
    upd = upd.join(start_rows, "material_id", "left").withColumn("old_row", F.coalesce("_prev", "_start"))
    audit = audit_rows(acc.join(upd.select("seq", "old_row"), "seq", "left"),
                       action_type=F.concat(F.col("action"), F.lit("_MATERIAL")), table_name="logistics_materials",
                       record_id=F.col("material_id"), at=F.col("requested_at"), order=F.col("seq"),
                       user_id=F.col("user_id"), old_values=F.col("old_row"),
                       new_values=json_object(material_code=F.col("material_code"),
                                              material_name=F.col("material_name")))
    rejects = result.where(~F.col("accepted")).select(F.lit("apply_material_changes").alias("source"),
                                                      F.col("seq").alias("key"), "reason",
                                                      F.lit(None).cast("string").alias("payload"))
    return Outcome(result=result, replaced={"logistics_materials": next_materials},
                   appended={"security_audit_logs": audit}, rejects=rejects)


def run_apply_material_changes(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(apply_material_changes(t, as_of), t, "apply_material_changes", target, run_id)
