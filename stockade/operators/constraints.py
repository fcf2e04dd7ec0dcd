"""Declared table constraints checked as data rules, and quarantine splits.

The source schema's NOT NULL, length, UNIQUE, CHECK and foreign-key rules
are written down as data (``TABLE_RULES``) and evaluated by one generic
plan: row-local rules become an array of optional (rule, column) pairs that
is exploded; UNIQUE is a count per value joined back; a foreign key is an
anti-join against the referenced keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import committed


@dataclass(frozen=True)
class TableRules:
    key: str
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    check_range: dict[str, tuple[int, int]] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)


# The declared rules of the source schema, per table.
TABLE_RULES: dict[str, TableRules] = {
    "m_user": TableRules(
        key="id", not_null=("name",), max_length={"name": 100, "status": 20, "email": 100},
        unique=("email",), check_range={"security_level": (1, 3)}),
    "logistics_materials": TableRules(
        key="material_id", not_null=("material_code", "material_name", "category", "unit"),
        max_length={"material_code": 50, "material_name": 200, "category": 100, "unit": 20, "location_code": 50},
        unique=("material_code",), foreign_keys={"security_level_id": ("security_levels", "level_id")}),
    "transportation_orders": TableRules(
        key="order_id",
        not_null=("order_number", "origin_location", "destination_location", "quantity", "required_date"),
        max_length={"order_number": 50, "origin_location": 100, "destination_location": 100, "status": 50,
                    "security_clearance": 50},
        unique=("order_number",), check_range={"priority_level": (1, 5)},
        foreign_keys={"material_id": ("logistics_materials", "material_id")}),
    "emergency_incidents": TableRules(
        key="incident_id", not_null=("incident_code", "incident_type", "location", "description"),
        max_length={"incident_code": 50, "incident_type": 100, "location": 200, "response_team": 100, "status": 50},
        unique=("incident_code",), check_range={"severity_level": (1, 5)}),
    "security_audit_logs": TableRules(
        key="audit_id", not_null=("action_type",),
        max_length={"action_type": 50, "table_name": 50, "session_id": 100, "security_level": 50}),
    "security_levels": TableRules(
        key="level_id", not_null=("level_name", "clearance_required"),
        max_length={"level_name": 50, "clearance_required": 100}, unique=("level_name",)),
    "debug_log": TableRules(
        key="id", not_null=("procedure_name",),
        max_length={"procedure_name": 100, "step_name": 100, "variable_name": 100}),
    "t_config": TableRules(key="config_key", not_null=("config_key", "config_value"),
                           max_length={"config_key": 100}),
}

VIOLATION_SCHEMA = "rule string, column_name string"


def violations(df: DataFrame, rules: TableRules, tables: Tables | None = None) -> DataFrame:
    """(key, rule, column_name) for every broken rule; rows breaking nothing give no row."""
    key = rules.key
    checks = []
    for c in rules.not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("NOT_NULL").alias("rule"), F.lit(c).alias("column_name"))))
    for c, limit in rules.max_length.items():
        checks.append(F.when(F.char_length(c) > limit,
                             F.struct(F.lit("TOO_LONG").alias("rule"), F.lit(c).alias("column_name"))))
    for c, (lo, hi) in rules.check_range.items():
        checks.append(F.when(~F.col(c).between(lo, hi),
                             F.struct(F.lit("CHECK").alias("rule"), F.lit(c).alias("column_name"))))
    parts = []
    if checks:
        row_local = df.select(F.col(key).alias("key"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull()))
                              .alias("v")).select("key", "v.rule", "v.column_name")
        parts.append(row_local)
    for c in rules.unique:
        repeated = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        parts.append(df.join(repeated.select(c), c, "left_semi").select(
            F.col(key).alias("key"), F.lit("UNIQUE").alias("rule"), F.lit(c).alias("column_name")))
    for c, (ref_table, ref_col) in rules.foreign_keys.items():
        if tables is None:
            continue
        ref = tables[ref_table].select(F.col(ref_col).alias(c)).distinct()
        parts.append(df.where(F.col(c).isNotNull()).join(ref, c, "left_anti").select(
            F.col(key).alias("key"), F.lit("FOREIGN_KEY").alias("rule"), F.lit(c).alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(table: str, tables: Tables) -> Outcome:
    """Split a table into clean rows and quarantined rows with their broken rules."""
    rules = TABLE_RULES[table]
    df = tables[table]
    found = violations(df, rules, tables).withColumnRenamed("key", rules.key)
    result = found.select(rules.key, "rule", "column_name")
    bad_keys = found.groupBy(rules.key).agg(F.collect_set(F.struct("rule", "column_name")).alias("broken_rules"))
    clean = df.join(bad_keys.select(rules.key), rules.key, "left_anti")
    held = df.join(bad_keys, rules.key, "inner")
    return Outcome(result=result, replaced={f"{table}_clean": clean, f"{table}_quarantine": held})


def run_quarantine_users(spark: SparkSession, root: str, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(quarantine("m_user", t), t, "quarantine_users", target, run_id)


def run_quarantine_materials(spark: SparkSession, root: str, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(quarantine("logistics_materials", t), t, "quarantine_materials", target, run_id)


def run_quarantine_orders(spark: SparkSession, root: str, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(quarantine("transportation_orders", t), t, "quarantine_orders", target, run_id)


def run_quarantine_incidents(spark: SparkSession, root: str, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(quarantine("emergency_incidents", t), t, "quarantine_incidents", target, run_id)


def constraint_violations(tables: Tables) -> DataFrame:
    """Every broken declared rule of every table as (table_name, row_key, rule, column_name).

    Keys are shown as text because t_config is keyed by its setting name.
    Primary keys are checked too: a repeated key (a redelivered audit row)
    breaks PRIMARY_KEY; the configuration log repeats keys by design and is
    not checked for it.
    """
    out = None
    for name, rules in TABLE_RULES.items():
        df = tables[name]
        part = violations(df, rules, tables)
        if name != "t_config":
            dup = df.groupBy(rules.key).agg(F.count(F.lit(1)).alias("_n")).where(
                (F.col("_n") > 1) | F.col(rules.key).isNull())
            part = part.unionByName(dup.select(F.col(rules.key).alias("key"), F.lit("PRIMARY_KEY").alias("rule"),
                                               F.lit(rules.key).alias("column_name")))
        part = part.select(F.lit(name).alias("table_name"), F.col("key").cast("string").alias("row_key"),
                           "rule", "column_name")
        out = part if out is None else out.unionByName(part)
    return out


def run_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return constraint_violations(Tables(spark, root))


def _rules_sql(table: str) -> str:
    r = TABLE_RULES[table]
    parts = [f"SELECT {r.key}, 'NOT_NULL' AS rule, '{c}' AS column_name FROM {table} WHERE {c} IS NULL"
             for c in r.not_null]
    parts += [f"SELECT {r.key}, 'TOO_LONG', '{c}' FROM {table} WHERE length({c}) > {n}" for c, n in r.max_length.items()]
    parts += [f"SELECT {r.key}, 'UNIQUE', '{c}' FROM {table} WHERE {c} IN "
              f"(SELECT {c} FROM {table} GROUP BY {c} HAVING count(*) > 1)" for c in r.unique]
    parts += [f"SELECT {r.key}, 'CHECK', '{c}' FROM {table} WHERE {c} NOT BETWEEN {lo} AND {hi}"
              for c, (lo, hi) in r.check_range.items()]
    parts += [f"SELECT {r.key}, 'FOREIGN_KEY', '{c}' FROM {table} WHERE {c} IS NOT NULL AND {c} NOT IN "
              f"(SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL)" for c, (rt, rc) in r.foreign_keys.items()]
    return "\nUNION ALL ".join(parts)


# DuckDB statements of the four quarantine checks, generated from the same rule table.
QUARANTINE_USERS_SQL = _rules_sql("m_user")
QUARANTINE_MATERIALS_SQL = _rules_sql("logistics_materials")
QUARANTINE_ORDERS_SQL = _rules_sql("transportation_orders")
QUARANTINE_INCIDENTS_SQL = _rules_sql("emergency_incidents")
