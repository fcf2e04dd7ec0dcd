"""Account validation, bulk loads and account changes.

Loads that process requests "in order" are expressed without a sequential
loop: a request's fate depends only on its own fields and on the earlier
accepted requests sharing a key, so "first valid request per key" becomes a
``min`` per key, and changes replayed in order become ``max_by`` per account.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import add_position, first_reason, is_blank, ts_lit
from stockade.functions.rules import is_empty
from stockade.functions.scan import previous_value_by_key
from stockade.operators.audit import BATCH_USER_NAME, audit_rows, json_object
from stockade.outcome import Outcome
from stockade.session import ensure_checkpoint_dir
from stockade.sources import Tables
from stockade.sources.commit import committed

# Account statuses the account table accepts.
USER_STATUSES = ["active", "inactive", "suspended"]
NAME_LIMIT = 100


def _bad_status(col) -> F.Column:
    return col.isNotNull() & ~col.isin(*USER_STATUSES)


def validate_users(users: DataFrame) -> DataFrame:
    """First broken rule per account: NAME_REQUIRED, NAME_TOO_LONG, BAD_STATUS, NAME_TAKEN."""
    counts = users.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("_holders"))
    rows = users.select("id", "name", "status").join(counts, "name", "left")
    reason = first_reason(
        (is_blank(F.col("name")), "NAME_REQUIRED"),
        (F.char_length("name") > NAME_LIMIT, "NAME_TOO_LONG"),
        (_bad_status(F.col("status")), "BAD_STATUS"),
        (F.col("_holders") > 1, "NAME_TAKEN"))
    return rows.select("id", reason.alias("reason")).select("id", F.col("reason").isNull().alias("valid"), "reason")


def run_validate_users(spark: SparkSession, root: str) -> DataFrame:
    return validate_users(Tables(spark, root).m_user)


VALIDATE_USERS_SQL = """
SELECT id, reason IS NULL AS valid, reason FROM (
  SELECT id, CASE
    WHEN name IS NULL OR trim(name, ' ') = '' THEN 'NAME_REQUIRED'
    WHEN length(name) > 100 THEN 'NAME_TOO_LONG'
    WHEN status IS NOT NULL AND status NOT IN ('active', 'inactive', 'suspended') THEN 'BAD_STATUS'
    WHEN count(*) OVER (PARTITION BY name) > 1 THEN 'NAME_TAKEN' END AS reason
  FROM m_user) t
"""


def ingest_users(requests: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Create accounts from (id, name, status) requests in id order into an empty table.

    The first statically valid request per exact name is accepted and later
    ones are NAME_TAKEN: that is ``min(id)`` per name over the valid rows.
    """
    static = first_reason(
        (is_blank(F.col("name")), "NAME_REQUIRED"),
        (F.char_length("name") > NAME_LIMIT, "NAME_TOO_LONG"),
        (_bad_status(F.col("status")), "BAD_STATUS"))
    checked = requests.select("id", "name", "status", static.alias("_static"))
    firsts = checked.where(F.col("_static").isNull()).groupBy("name").agg(F.min("id").alias("_first"))
    decided = checked.join(firsts, "name", "left").withColumn(
        "reason", F.coalesce(F.col("_static"), F.when(F.col("id") != F.col("_first"), F.lit("NAME_TAKEN"))))
    result = decided.select("id", F.col("reason").isNull().alias("accepted"), "reason")
    accounts = decided.where(F.col("reason").isNull()).select(
        "id", "name", "status", ts_lit(as_of).alias("last_login_at"), ts_lit(as_of).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"))
    rejects = decided.where(F.col("reason").isNotNull()).select(
        F.lit("ingest_users").alias("source"), F.col("id").alias("key"), "reason",
        json_object(name=F.col("name"), status=F.col("status")).alias("payload"))
    return Outcome(result=result, appended={"m_user": accounts}, rejects=rejects)


def run_ingest_users(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(ingest_users(t.m_user, as_of), t, "ingest_users", target, run_id)


INGEST_USERS_SQL = """
WITH c AS (SELECT id, name, CASE
    WHEN name IS NULL OR trim(name, ' ') = '' THEN 'NAME_REQUIRED'
    WHEN length(name) > 100 THEN 'NAME_TOO_LONG'
    WHEN status IS NOT NULL AND status NOT IN ('active', 'inactive', 'suspended') THEN 'BAD_STATUS' END AS r
  FROM m_user),
 f AS (SELECT name, min(id) AS first_id FROM c WHERE r IS NULL GROUP BY name)
SELECT id, coalesce(r, CASE WHEN id <> first_id THEN 'NAME_TAKEN' END) IS NULL AS accepted,
       coalesce(r, CASE WHEN id <> first_id THEN 'NAME_TAKEN' END) AS reason
FROM c LEFT JOIN f USING (name)
"""


def ingest_users_audited(requests: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                         operator: str = BATCH_USER_NAME) -> Outcome:
    """Insert every request unvalidated; one INSERT audit record each with name, status and email."""
    new_values = json_object(name=F.col("name"), status=F.col("status"), email=F.col("email"))
    result = requests.select(
        F.col("id").alias("record_id"), F.lit("INSERT").alias("operation_type"), F.lit("m_user").alias("table_name"),
        F.lit(operator).alias("user_name"), new_values.alias("new_values"))
    accounts = requests.select("id", "name", "status", ts_lit(as_of).alias("last_login_at"),
                               ts_lit(as_of).alias("created_at"))
    audit = audit_rows(requests, action_type="INSERT", table_name="m_user", record_id=F.col("id"), at=as_of,
                       order=F.col("id"), new_values=new_values)
    return Outcome(result=result, appended={"m_user": accounts, "security_audit_logs": audit})


def run_ingest_users_audited(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(ingest_users_audited(t.m_user, as_of), t, "ingest_users_audited", target, run_id)


def ingest_users_json(audit: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Expand BATCH_REQUEST arrays into accounts; constraint failures go to the error log."""
    batches = audit.where(F.col("action_type") == "BATCH_REQUEST").select("audit_id", "new_values") \
        .dropDuplicates(["audit_id"])
    # Inside brackets of its own, a whole array is one element; text after it breaks the outer array.
    whole = F.json_array_length(F.concat(F.lit("["), "new_values", F.lit("]"))) == 1
    valid = F.json_array_length("new_values").isNotNull() & F.coalesce(whole, F.lit(False))
    bad = batches.where(~valid).select(
        "audit_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("status"), F.lit(False).alias("accepted"),
        F.lit("BAD_JSON").alias("reason"), F.lit(None).cast("string").alias("element"))
    # A string element that holds JSON text is no object. Only arrays with a string that may start with a brace are
    # read by position, which parses the whole array again for each element.
    texts = F.when(F.col("new_values").rlike(r'"\s*[\\{]'), F.col("new_values"))
    # Checkpointed, or the checks of an array would run again for each of its elements.
    ensure_checkpoint_dir(audit.sparkSession)
    elems = batches.where(valid).select("audit_id", "new_values", texts.alias("texts")).checkpoint().select(
        "audit_id", "texts", F.posexplode(F.from_json("new_values", "array<string>")).alias("pos", "element"))

    def field(key: str) -> Column:
        by_position = F.expr(f"get_json_object(texts, concat('$[', pos, '].{key}'))")
        return F.when(F.col("texts").isNull(), F.get_json_object("element", f"$.{key}")).otherwise(by_position)

    name = field("name")
    status = F.coalesce(field("status"), F.lit("active"))
    parsed = elems.select("audit_id", F.col("pos").cast("int"), name.alias("name"), status.alias("status"),
                          "element")
    reason = first_reason((F.col("name").isNull(), "NULL_NAME"),
                          (F.char_length("name") > NAME_LIMIT, "NAME_TOO_LONG"),
                          (F.char_length("status") > 20, "STATUS_TOO_LONG"))
    rows = parsed.select("audit_id", "pos", "name", "status", reason.isNull().alias("accepted"),
                         reason.alias("reason"), "element").unionByName(bad).checkpoint()
    result = rows.drop("element")
    good = rows.where("accepted")
    accounts = good.select("name", "status", ts_lit(as_of).alias("last_login_at"), ts_lit(as_of).alias("created_at"))
    inserted = audit_rows(good, action_type="BATCH_INSERT", table_name="m_user", record_id=None, at=as_of,
                          order=F.struct("audit_id", "pos"), new_values=F.col("element"))
    errors = rows.where(~F.col("accepted")).select(
        F.lit("ingest_users_json").alias("source"), F.col("audit_id").alias("key"), "pos",
        F.col("reason").alias("message"), ts_lit(as_of).alias("created_at"))
    per_batch = rows.groupBy("audit_id").agg(F.count_if("accepted").alias("created"),
                                             F.count_if(~F.col("accepted")).alias("errors"))
    return Outcome(result=result, appended={"m_user": accounts, "security_audit_logs": inserted,
                                            "t_error": errors, "batch_counts": per_batch})


def run_ingest_users_json(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(ingest_users_json(t.security_audit_logs, as_of), t, "ingest_users_json", target, run_id)


INGEST_USERS_JSON_SQL = """
WITH b AS (SELECT DISTINCT audit_id, new_values FROM security_audit_logs WHERE action_type = 'BATCH_REQUEST'),
 ok AS (SELECT * FROM b WHERE try(json_array_length(new_values)) IS NOT NULL),
 e AS (SELECT audit_id, CAST(u.i - 1 AS INTEGER) AS pos, json_extract(new_values, '$[' || (u.i - 1) || ']') AS el
       FROM ok, unnest(range(1, CAST(json_array_length(new_values) AS BIGINT) + 1)) AS u(i)),
 p AS (SELECT audit_id, pos,
              CASE WHEN json_type(el) = 'OBJECT' THEN el ->> 'name' END AS name,
              coalesce(CASE WHEN json_type(el) = 'OBJECT' THEN el ->> 'status' END, 'active') AS status
       FROM e)
SELECT audit_id, pos, name, status,
       CASE WHEN name IS NULL THEN 'NULL_NAME' WHEN length(name) > 100 THEN 'NAME_TOO_LONG'
            WHEN length(status) > 20 THEN 'STATUS_TOO_LONG' END IS NULL AS accepted,
       CASE WHEN name IS NULL THEN 'NULL_NAME' WHEN length(name) > 100 THEN 'NAME_TOO_LONG'
            WHEN length(status) > 20 THEN 'STATUS_TOO_LONG' END AS reason
FROM p
UNION ALL
SELECT audit_id, NULL, NULL, NULL, false, 'BAD_JSON' FROM b WHERE try(json_array_length(new_values)) IS NULL
"""


def ingest_cleared_users(users: DataFrame, levels: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Register users under a clearance label; unknown labels are rejected."""
    names = levels.select(F.col("level_id").cast("long").alias("_lvl"), F.col("level_name").alias("clearance"))
    rows = users.withColumn("_lvl", F.col("security_level").cast("long")).join(F.broadcast(names), "_lvl", "left")
    reason = first_reason((F.col("clearance").isNull(), "BAD_CLEARANCE"),
                          (F.col("name").isNull(), "NAME_REQUIRED"),
                          (F.char_length("name") > NAME_LIMIT, "NAME_TOO_LONG"))
    decided = rows.select("id", "name", "clearance", "_lvl", reason.alias("reason"))
    result = decided.select("id", F.col("reason").isNull().alias("accepted"), "reason", "clearance")
    good = decided.where(F.col("reason").isNull())
    accounts = good.select("id", "name", F.lit("active").alias("status"), ts_lit(as_of).alias("created_at"))
    audit = audit_rows(good, action_type="CREATE_USER", table_name="m_user", record_id=F.col("id"), at=as_of,
                       order=F.col("id"), security_level=F.col("clearance"),
                       new_values=json_object(username=F.col("name"), security_clearance=F.col("clearance"),
                                              rank=F.col("_lvl")))
    return Outcome(result=result, appended={"m_user": accounts, "security_audit_logs": audit})


def run_ingest_cleared_users(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(ingest_cleared_users(t.m_user, t.security_levels, as_of), t, "ingest_cleared_users", target, run_id)


INGEST_CLEARED_USERS_SQL = """
SELECT id, r IS NULL AS accepted, r AS reason, clearance FROM (
  SELECT u.id, l.level_name AS clearance,
         CASE WHEN l.level_name IS NULL THEN 'BAD_CLEARANCE' WHEN u.name IS NULL THEN 'NAME_REQUIRED'
              WHEN length(u.name) > 100 THEN 'NAME_TOO_LONG' END AS r
  FROM m_user u LEFT JOIN security_levels l ON l.level_id = u.security_level) t
"""


def ingest_staff(requests: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Load staff whose username and email must each be unique.

    A request is accepted when no earlier *accepted* request holds its
    username or its email.  Each round accepts every undecided request that
    is the first undecided holder of both its keys (no earlier request can
    still block it) and rejects the undecided requests sharing a key with
    those; the first undecided request always qualifies, so every round makes
    progress.  Rounds work on the shrinking undecided set and are
    checkpointed so the plan stays short.  The reason of a rejected request
    is fixed at the end from the final accepted holders.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    req = requests.select("id", F.col("name").alias("username"), "email", "full_name", "department",
                          F.coalesce(F.col("security_level"), F.lit(1)).alias("level"))
    missing = is_empty(F.col("username")) | is_empty(F.col("email")) | is_empty(F.col("full_name"))
    undecided = req.where(~missing).select("id", "username", "email").checkpoint()
    accepted = None
    while not undecided.isEmpty():
        by_user = undecided.groupBy("username").agg(F.min("id").alias("_u"))
        by_mail = undecided.groupBy("email").agg(F.min("id").alias("_e"))
        marked = (undecided.join(by_user, "username").join(by_mail, "email")
                  .withColumn("_win", (F.col("id") == F.col("_u")) & (F.col("id") == F.col("_e"))))
        winners = marked.where("_win").select("id", "username", "email").checkpoint()
        won_user = winners.select("username", F.lit(True).alias("_wu"))
        won_mail = winners.select("email", F.lit(True).alias("_we"))
        undecided = (marked.where(~F.col("_win")).select("id", "username", "email")
                     .join(won_user, "username", "left_anti").join(won_mail, "email", "left_anti").checkpoint())
        accepted = winners if accepted is None else accepted.unionByName(winners).checkpoint()
    if accepted is None:
        accepted = undecided.limit(0)
    holders_u = accepted.select("username", F.col("id").alias("_hu"))
    acc_ids = accepted.select("id", F.lit(True).alias("_acc"))
    decided = (req.join(acc_ids, "id", "left").join(holders_u, "username", "left")
               .withColumn("reason", F.when(missing, F.lit("MISSING_FIELD"))
                           .when(F.col("_acc"), F.lit(None))
                           .when(F.col("_hu") < F.col("id"), F.lit("USERNAME_TAKEN"))
                           .otherwise(F.lit("EMAIL_TAKEN"))))
    numbered = add_position(decided.where(F.col("reason").isNull()).select("id"), [F.col("id").asc()], "staff_id")
    result = decided.join(numbered, "id", "left").select(
        "id", F.col("reason").isNull().alias("accepted"), "reason", "staff_id")
    staff = decided.join(numbered, "id", "inner").select(
        "staff_id", "username", "email", "full_name", "department", F.col("level").alias("security_level"),
        ts_lit(as_of).alias("created_at"), F.lit(False).alias("deleted"))
    audit = audit_rows(staff, action_type="CREATE_USER", table_name="users", record_id=F.col("staff_id"), at=as_of,
                       order=F.col("staff_id"), user_id=F.col("staff_id"),
                       new_values=json_object(username=F.col("username"), email=F.col("email")))
    rejects = decided.where(F.col("reason").isNotNull()).select(
        F.lit("ingest_staff").alias("source"), F.col("id").alias("key"), "reason",
        json_object(username=F.col("username"), email=F.col("email")).alias("payload"))
    return Outcome(result=result, appended={"users": staff, "security_audit_logs": audit}, rejects=rejects)


def run_ingest_staff(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(ingest_staff(t.m_user, as_of), t, "ingest_staff", target, run_id)


# ---------------------------------------------------------------- account changes

def status_requests(audit: DataFrame) -> DataFrame:
    """Status-change requests: UPDATE_USER_STATUS rows about m_user, once per audit_id."""
    return (audit.where((F.col("action_type") == "UPDATE_USER_STATUS") & (F.col("table_name") == "m_user"))
            .select("audit_id", F.col("record_id").alias("user_id"),
                    F.get_json_object("new_values", "$.status").alias("new_status"), "timestamp")
            .dropDuplicates(["audit_id"]))


def change_user_status(audit: DataFrame, users: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Apply status changes in audit_id order; record old and new status of each accepted one.

    old_status is the previous accepted change of the same user, found with a
    keyed scan that splits a heavily changed account across tasks.
    """
    reqs = status_requests(audit)
    known = users.select(F.col("id").alias("user_id"), F.col("status").alias("_stored"))
    known_ids = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_hit"))
    joined = reqs.join(known_ids, "user_id", "left").join(known, "user_id", "left")
    reason = first_reason((F.col("_hit").isNull(), "UNKNOWN_USER"), (_bad_status(F.col("new_status")), "BAD_STATUS"))
    decided = joined.withColumn("reason", reason)
    good = decided.where(F.col("reason").isNull()).withColumn("_st", F.struct(F.col("new_status").alias("s")))
    with_prev = previous_value_by_key(good, "user_id", ["audit_id"], "_st", "_prev")
    olds = with_prev.select("audit_id", F.when(F.col("_prev").isNotNull(), F.col("_prev.s"))
                            .otherwise(F.col("_stored")).alias("old_status"))
    result = decided.join(olds, "audit_id", "left").select(
        "audit_id", "user_id", F.col("reason").isNull().alias("accepted"), "reason", "old_status", "new_status")
    last = good.groupBy("user_id").agg(F.max_by("new_status", "audit_id").alias("_new"))
    next_users = users.join(last.select(F.col("user_id").alias("id"), "_new", F.lit(True).alias("_chg")), "id",
                            "left").withColumn("status", F.when(F.col("_chg"), F.col("_new")).otherwise(F.col("status"))
                                               ).drop("_new", "_chg")
    accepted = result.where("accepted")
    audit_out = audit_rows(accepted, action_type="UPDATE", table_name="m_user", record_id=F.col("user_id"), at=as_of,
                           order=F.col("audit_id"), old_values=json_object(status=F.col("old_status")),
                           new_values=json_object(status=F.col("new_status")))
    return Outcome(result=result, replaced={"m_user": next_users}, appended={"security_audit_logs": audit_out})


def run_change_user_status(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(change_user_status(t.security_audit_logs, t.m_user, as_of), t, "change_user_status", target, run_id)


CHANGE_USER_STATUS_SQL = """
WITH r AS (SELECT DISTINCT audit_id, record_id AS user_id, CASE WHEN json_valid(new_values) THEN json_extract_string(new_values, '$.status') END AS new_status
           FROM security_audit_logs WHERE action_type = 'UPDATE_USER_STATUS' AND table_name = 'm_user'),
 d AS (SELECT r.*, u.status AS stored, CASE WHEN u.id IS NULL THEN 'UNKNOWN_USER'
         WHEN new_status IS NOT NULL AND new_status NOT IN ('active', 'inactive', 'suspended') THEN 'BAD_STATUS'
         END AS reason
       FROM r LEFT JOIN m_user u ON u.id = r.user_id),
 g AS (SELECT audit_id, CASE WHEN lag(audit_id) OVER w IS NULL THEN stored ELSE lag(new_status) OVER w END AS old_status
       FROM d WHERE reason IS NULL WINDOW w AS (PARTITION BY user_id ORDER BY audit_id))
SELECT d.audit_id, d.user_id, d.reason IS NULL AS accepted, d.reason, g.old_status, d.new_status
FROM d LEFT JOIN g USING (audit_id)
"""


def bulk_change_status(users: DataFrame, old_status: str = "inactive", new_status: str = "suspended",
                       as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Rewrite live accounts with status exactly ``old_status``; one BULK_UPDATE audit row, even for 0."""
    hit = F.col("deleted_at").isNull() & (F.col("status") == F.lit(old_status))
    next_users = users.withColumn("status", F.when(hit, F.lit(new_status)).otherwise(F.col("status")))
    result = users.agg(F.count_if(hit).alias("updated_count")).select(
        F.lit(old_status).alias("old_status"), F.lit(new_status).alias("new_status"), "updated_count")
    audit = audit_rows(result, action_type="BULK_UPDATE", table_name="m_user", record_id=None, at=as_of,
                       order=F.lit(0), new_values=json_object(old_status=F.col("old_status"),
                                                              new_status=F.col("new_status"),
                                                              count=F.col("updated_count")))
    return Outcome(result=result, replaced={"m_user": next_users}, appended={"security_audit_logs": audit})


def run_bulk_change_status(spark: SparkSession, root: str, old_status: str = "inactive",
                           new_status: str = "suspended", target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(bulk_change_status(t.m_user, old_status, new_status), t, "bulk_change_status", target, run_id)


BULK_CHANGE_STATUS_SQL = """
SELECT 'inactive' AS old_status, 'suspended' AS new_status,
       count(*) FILTER (WHERE deleted_at IS NULL AND status = 'inactive') AS updated_count FROM m_user
"""


def soft_delete_requests(audit: DataFrame) -> DataFrame:
    return (audit.where((F.col("action_type") == "SOFT_DELETE") & (F.col("table_name") == "m_user")
                        & F.col("timestamp").isNotNull())
            .select("audit_id", F.col("record_id").alias("user_id"), "timestamp").dropDuplicates(["audit_id"]))


def soft_delete_users(audit: DataFrame, users: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Stamp deleted_at with each accepted request's time; the largest audit_id decides per user."""
    reqs = soft_delete_requests(audit)
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_hit"))
    decided = reqs.join(known, "user_id", "left").withColumn("accepted", F.coalesce("_hit", F.lit(False)))
    result = decided.select("audit_id", "user_id", "accepted",
                            F.when(F.col("accepted"), F.col("timestamp")).alias("deleted_at"))
    last = decided.where("accepted").groupBy("user_id").agg(F.max_by("timestamp", "audit_id").alias("_del"))
    next_users = users.join(last.withColumnRenamed("user_id", "id"), "id", "left").withColumn(
        "deleted_at", F.coalesce(F.col("_del"), F.col("deleted_at"))).drop("_del")
    audit_out = audit_rows(result.where("accepted"), action_type="SOFT_DELETE", table_name="m_user",
                           record_id=F.col("user_id"), at=as_of, order=F.col("audit_id"),
                           new_values=json_object(deleted_at=F.col("deleted_at")))
    return Outcome(result=result, replaced={"m_user": next_users}, appended={"security_audit_logs": audit_out})


def run_soft_delete_users(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(soft_delete_users(t.security_audit_logs, t.m_user, as_of), t, "soft_delete_users", target, run_id)


SOFT_DELETE_USERS_SQL = """
SELECT r.audit_id, r.user_id, u.id IS NOT NULL AS accepted, CASE WHEN u.id IS NOT NULL THEN r.timestamp END AS deleted_at
FROM (SELECT DISTINCT audit_id, record_id AS user_id, timestamp FROM security_audit_logs
      WHERE action_type = 'SOFT_DELETE' AND table_name = 'm_user' AND timestamp IS NOT NULL) r
LEFT JOIN m_user u ON u.id = r.user_id
"""


def cap_clearance(users: DataFrame, cap: int = 1) -> Outcome:
    """Lower every access level above ``cap`` to ``cap``; NULL and lower levels stay."""
    new_level = F.when(F.col("security_level") > F.lit(cap), F.lit(cap)).otherwise(F.col("security_level"))
    result = users.select("id", F.col("security_level").alias("old_level"), new_level.cast("int").alias("new_level"))
    return Outcome(result=result, replaced={"m_user": users.withColumn("security_level", new_level.cast("int"))})


def run_cap_clearance(spark: SparkSession, root: str, cap: int = 1, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(cap_clearance(t.m_user, cap), t, "cap_clearance", target, run_id)


CAP_CLEARANCE_SQL = """
SELECT id, security_level AS old_level, CASE WHEN security_level > 1 THEN 1 ELSE security_level END AS new_level
FROM m_user
"""


def touch_inactive_users(users: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Set last_login_at = as_of for every account with status exactly 'inactive'.

    This overwrites real login times, as the maintenance routine it models does.
    """
    hit = F.col("status") == "inactive"
    next_users = users.withColumn("last_login_at", F.when(hit, ts_lit(as_of)).otherwise(F.col("last_login_at")))
    result = users.agg(F.count_if(hit).alias("touched"), F.count(F.lit(1)).alias("total_users"))
    return Outcome(result=result, replaced={"m_user": next_users})


def run_touch_inactive_users(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(touch_inactive_users(t.m_user, as_of), t, "touch_inactive_users", target, run_id)


TOUCH_INACTIVE_USERS_SQL = """
SELECT count(*) FILTER (WHERE status = 'inactive') AS touched, count(*) AS total_users FROM m_user
"""


def replay_account_changes(audit: DataFrame, users: DataFrame) -> Outcome:
    """Rebuild status and deletion state from status changes and soft deletes in audit_id order.

    Every accepted request of an account is independent of the others, so the
    replay is one aggregate per account: the last accepted status change and
    the last accepted soft delete by audit_id, and the number accepted.
    """
    status = status_requests(audit).where(~_bad_status(F.col("new_status"))).select(
        "audit_id", "user_id", F.struct(F.col("new_status").alias("v")).alias("_st"),
        F.lit(None).cast("timestamp_ntz").alias("_del"))
    deletes = soft_delete_requests(audit).select(
        "audit_id", "user_id", F.lit(None).cast("struct<v:string>").alias("_st"), F.col("timestamp").alias("_del"))
    known = users.select(F.col("id").alias("user_id"))
    reqs = status.unionByName(deletes).join(known, "user_id", "left_semi")
    per_user = reqs.groupBy("user_id").agg(
        F.max_by("_st", F.when(F.col("_st").isNotNull(), F.col("audit_id"))).alias("_st"),
        F.max_by("_del", F.when(F.col("_del").isNotNull(), F.col("audit_id"))).alias("_del"),
        F.count(F.lit(1)).alias("changes"))
    joined = users.join(per_user.withColumnRenamed("user_id", "id"), "id", "inner")
    result = joined.select("id", F.when(F.col("_st").isNotNull(), F.col("_st.v")).otherwise(F.col("status")).alias("status"),
                           F.coalesce("_del", "deleted_at").alias("deleted_at"), "changes")
    changed = result.select("id", F.col("status").alias("_s"), F.col("deleted_at").alias("_d"), F.lit(True).alias("_c"))
    next_users = users.join(changed, "id", "left").withColumn(
        "status", F.when(F.col("_c"), F.col("_s")).otherwise(F.col("status"))).withColumn(
        "deleted_at", F.when(F.col("_c"), F.col("_d")).otherwise(F.col("deleted_at"))).drop("_s", "_d", "_c")
    return Outcome(result=result, replaced={"m_user": next_users})


def run_replay_account_changes(spark: SparkSession, root: str, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(replay_account_changes(t.security_audit_logs, t.m_user), t, "replay_account_changes", target, run_id)


REPLAY_ACCOUNT_CHANGES_SQL = """
WITH r AS (
  SELECT DISTINCT audit_id, record_id AS user_id, action_type,
         CASE WHEN json_valid(new_values) THEN json_extract_string(new_values, '$.status') END AS s, timestamp
  FROM security_audit_logs WHERE table_name = 'm_user'
    AND (action_type = 'UPDATE_USER_STATUS' OR (action_type = 'SOFT_DELETE' AND timestamp IS NOT NULL))),
 a AS (SELECT r.* FROM r JOIN m_user u ON u.id = r.user_id
       WHERE action_type = 'SOFT_DELETE' OR s IS NULL OR s IN ('active', 'inactive', 'suspended')),
 g AS (SELECT user_id, count(*) AS changes,
              max(audit_id) FILTER (WHERE action_type = 'UPDATE_USER_STATUS') AS last_s,
              max(audit_id) FILTER (WHERE action_type = 'SOFT_DELETE') AS last_d FROM a GROUP BY user_id)
SELECT u.id, CASE WHEN g.last_s IS NULL THEN u.status ELSE (SELECT s FROM a WHERE a.audit_id = g.last_s) END AS status,
       CASE WHEN g.last_d IS NULL THEN u.deleted_at ELSE (SELECT timestamp FROM a WHERE a.audit_id = g.last_d) END
         AS deleted_at, g.changes
FROM g JOIN m_user u ON u.id = g.user_id
"""
