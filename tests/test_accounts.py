"""Account loads against small sequential models of the same rules."""

import json

import pytest

from stockade.operators import accounts as ac


def staff_model(rows):
    """Sequential reference: (id, username, email, full_name) in id order."""
    users, mails, out, next_id = set(), set(), {}, 1
    for rid, u, e, f in sorted(rows):
        if not u or not e or not f:
            out[rid] = (False, "MISSING_FIELD", None)
        elif u in users:
            out[rid] = (False, "USERNAME_TAKEN", None)
        elif e in mails:
            out[rid] = (False, "EMAIL_TAKEN", None)
        else:
            users.add(u)
            mails.add(e)
            out[rid] = (True, None, next_id)
            next_id += 1
    return out


def _staff_frame(spark, rows):
    return spark.createDataFrame(
        [(i, u, e, f, "ops", None) for i, u, e, f in rows],
        "id long, name string, email string, full_name string, department string, security_level int")


def test_staff_keys_do_not_reserve_each_other(spark):
    rows = [(1, "a", "x", "A"), (2, "b", "x", "B"), (3, "b", "y", "B"), (4, "c", "y", "C"), (5, "c", "z", "C"),
            (6, "", "w", "D"), (7, "d", None, "D"), (8, "a ", "x ", "E"), (9, "A", "q", "F")]
    got = {r.id: (r.accepted, r.reason, r.staff_id) for r in ac.ingest_staff(_staff_frame(spark, rows)).result.collect()}
    assert got == staff_model(rows)
    assert got[1][0] and not got[2][0] and got[3][0]


def test_staff_reason_uses_final_holders(spark):
    # Row 4 shares its email with accepted row 1 and its username with row 3,
    # which is only accepted in a later round: the username rule comes first.
    rows = [(1, "a", "x", "A"), (2, "b", "x", "B"), (3, "b", "y", "B"), (4, "b", "x", "B")]
    got = {r.id: (r.accepted, r.reason, r.staff_id) for r in ac.ingest_staff(_staff_frame(spark, rows)).result.collect()}
    assert got == staff_model(rows)


def test_staff_matches_model_on_odd_rows(spark, odd):
    from stockade.sources import Tables
    users = Tables(spark, odd).m_user
    rows = [(r.id, r.name, r.email, r.full_name) for r in users.select("id", "name", "email", "full_name").collect()]
    got = {r.id: (r.accepted, r.reason, r.staff_id) for r in ac.ingest_staff(users).result.collect()}
    assert got == staff_model(rows)


def test_audited_insert_keeps_json_nulls(spark):
    df = spark.createDataFrame([(1, "x", None, "a@b"), (2, '"q"', "active", None)],
                               "id long, name string, status string, email string")
    got = {r.record_id: json.loads(r.new_values) for r in ac.ingest_users_audited(df).result.collect()}
    assert got[1] == {"name": "x", "status": None, "email": "a@b"}
    assert got[2] == {"name": '"q"', "status": "active", "email": None}


def test_json_text_inside_a_string_is_no_account(spark):
    # Made-up request arrays.
    arrays = [r'["{\"name\": \"a\", \"status\": \"x\"}", {"name": "b"}, " {\'name\': \'c\'}", "\u007b\"name\": \"d\"}", 5, null]',
              r'[{"name": "\"e\"", "status": "inactive"}, "f"]']
    audit = spark.createDataFrame([(i, "BATCH_REQUEST", a) for i, a in enumerate(arrays)],
                                  "audit_id long, action_type string, new_values string")
    got = {(r.audit_id, r.pos): (r.name, r.status, r.reason) for r in ac.ingest_users_json(audit).result.collect()}
    missing = (None, "active", "NULL_NAME")
    assert got == {(0, 0): missing, (0, 1): ("b", "active", None), (0, 2): missing, (0, 3): missing, (0, 4): missing,
                   (0, 5): missing, (1, 0): ('"e"', "inactive", None), (1, 1): missing}
