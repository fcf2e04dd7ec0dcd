"""The change feed against a sequential model of the same rules."""

import random

from stockade.operators.material_feed import apply_material_changes, check_changes, decide_changes
from stockade.sources import Tables


def model(changes, materials, levels, referenced):
    holders = {}
    for mid, code in sorted(materials):
        holders.setdefault(code, []).append(mid)
    next_id = max(m for m, _ in materials)
    out = {}
    for c in sorted(changes, key=lambda c: c["seq"]):
        code, act = c["material_code"], c["action"]
        missing = any(c[k] is None for k in ("material_code", "material_name", "category", "unit"))
        q = holders.get(code, []) if code is not None else []
        if c["security_level_id"] is None or c["security_level_id"] not in levels:
            r = "BAD_LEVEL"
        elif act not in ("CREATE", "UPDATE", "DELETE"):
            r = "BAD_ACTION"
        elif act in ("UPDATE", "DELETE") and not q:
            r = "CODE_NOT_FOUND"
        elif act in ("CREATE", "UPDATE") and missing:
            r = "MISSING_FIELD"
        elif act == "CREATE" and q:
            r = "CODE_EXISTS"
        elif act == "DELETE" and q[0] in referenced:
            r = "REFERENCED"
        else:
            r = None
        mid = None
        if r is None:
            if act == "CREATE":
                next_id += 1
                holders[code] = [next_id]
                mid = next_id
            elif act == "UPDATE":
                mid = q[0]
            else:
                mid = q[0]
                holders[code] = q[1:]
        out[c["seq"]] = (r is None, r, mid)
    return out


def test_feed_matches_model(spark, odd):
    t = Tables(spark, odd)
    got = {r.seq: (r.accepted, r.reason, r.material_id) for r in apply_material_changes(t).result.collect()}
    changes = [r.asDict() for r in t.material_changes.collect()]
    mats = [(r.material_id, r.material_code) for r in t.logistics_materials.collect()]
    levels = {r.level_id for r in t.security_levels.collect()}
    refs = {r.material_id for r in t.transportation_orders.collect() if r.material_id is not None}
    assert got == model(changes, mats, levels, refs)


def test_feed_matches_model_sf001(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.seq: (r.accepted, r.reason, r.material_id) for r in apply_material_changes(t).result.collect()}
    changes = [r.asDict() for r in t.material_changes.collect()]
    mats = [(r.material_id, r.material_code) for r in t.logistics_materials.collect()]
    levels = {r.level_id for r in t.security_levels.collect()}
    refs = {r.material_id for r in t.transportation_orders.collect() if r.material_id is not None}
    assert got == model(changes, mats, levels, refs)


def test_references_to_future_rows_and_repeated_codes_match_model(spark):
    """Made-up changes of few codes, held by several rows at first, where orders also refer to rows not yet created."""
    rng = random.Random(5)
    for _ in range(4):
        materials = [(i, rng.choice("abcd")) for i in range(1, 8)]
        refs = {rng.randint(1, 30) for _ in range(4)}
        changes = [{"seq": s, "at": s, "material_code": rng.choice(["a", "b", "c", "d", "e", None]),
                    "action": rng.choice(["CREATE", "UPDATE", "DELETE", "DELETE"]), "material_name": rng.choice(["n", "n", "n", None]),
                    "category": "c", "unit": "u", "security_level_id": 1} for s in range(1, 120)]
        fields = "seq long, at long, material_code string, action string, material_name string, category string, unit string, security_level_id int"
        checked = check_changes(spark.createDataFrame(changes, fields), spark.createDataFrame([(1,)], "level_id int"))
        decided = decide_changes(checked, spark.createDataFrame(materials, "material_id long, material_code string"),
                                 spark.createDataFrame([(r,) for r in refs], "material_id long"))
        got = {r.seq: (r.reason is None, r.reason, r.material_id) for r in decided.collect()}
        assert got == model(changes, materials, {1}, refs)
