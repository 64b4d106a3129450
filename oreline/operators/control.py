"""Change control for the stored event table: the change calendar, statement
application with whole-statement refusal, and the statement audit trail.

Statements apply in (submitted_at NULLs first, statement_id) order, each
checked against the table left by earlier accepted statements. Their only
dependence on earlier statements is whether an event id exists, and only
accepted INSERTs and DELETEs change that. After an INSERT that can only fail
because its id exists, the id exists either way; after a DELETE it does not,
unless it has samples, and then nothing changes. So a long chain of statements
on one id is decided at once, without waiting for one link after the other.
Only a statement that may still fail through another of its ids leaves the id
open, and the next round settles it. Each round is one pass of windows
partitioned by event id, and is checkpointed into the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oreline.functions.columns import (
    ALLOWED_DETAILS,
    ALLOWED_OPERATION,
    DENIED_DETAILS,
    DENIED_OPERATION,
    EVENT_TABLE_NAME,
    gate_reason,
    too_long,
)
from oreline.operators.ids import dense_ids
from oreline.operators.ingest import with_holiday_flag
from oreline.operators.quality import flag_known, spread_keys
from oreline.schemas import AUDIT_COLUMNS, EVENT_COLUMNS
from oreline.session import cut_lineage
from oreline.sources.tables import may_have_id, unique_events

EFFECT_OPS = ["INSERT", "DELETE"]
REASONS = ["GATE_CLOSED", "REPEATED_ID", "DUPLICATE_KEY", "NOT_NULL", "UNKNOWN_REFERENCE",
           "NEGATIVE_QUANTITY", "TOO_LONG", "HAS_SAMPLES"]


def statements(changes: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per statement: submission, user, op, distinct rows and gate verdict.

    A statement's rows share submission time, user and op; should a feed
    disagree, the earliest non-NULL value stands for the statement.
    """
    rows = changes.distinct()
    per = (rows.groupBy("statement_id")
           .agg(F.min("submitted_at").alias("submitted_at"),
                F.min("username").alias("username"),
                F.min("op").alias("op"),
                F.count(F.lit(1)).alias("rows")))
    per = with_holiday_flag(per, "submitted_at", holidays)
    return per.withColumn("gate", gate_reason(F.col("submitted_at"), F.col("is_holiday"))).drop("is_holiday")


def calendar_gate(changes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Whether the change calendar allows each statement, and why not."""
    st = statements(changes.select("statement_id", "submitted_at", "username", "op"), holidays)
    return st.select("statement_id", "submitted_at", F.col("gate").isNull().alias("allowed"),
                     F.col("gate").alias("reason"))


def _change_rows(changes: DataFrame, events: DataFrame, samples: DataFrame, sites: DataFrame,
                 equipment: DataFrame, crew: DataFrame) -> DataFrame:
    """Distinct change rows with their stateless row checks and base facts."""
    rows = changes.distinct()
    rows = flag_known(rows, "site_id", sites, "site_id", "site_known")
    rows = flag_known(rows, "equip_id", equipment, "equip_id", "equip_known")
    rows = flag_known(rows, "crew_id", crew, "crew_id", "crew_known")
    # Most stored ids are named by no statement. A bit set leaves them out before the shuffle, which few others pass.
    named = changes.select("event_id").where(F.col("event_id").isNotNull()).distinct()

    def likely(table: DataFrame, exists: bool) -> DataFrame:
        found = may_have_id(table.select("event_id"), named, "likely").where("likely")
        return found.select("event_id", F.lit(exists).alias("base_exists"), F.lit(not exists).alias("has_samples"))

    stored = likely(events, True).unionByName(likely(samples, False)).join(named.hint("shuffle_hash"), "event_id", "left_semi")
    stored = spread_keys("extraction_event", stored, ["event_id"])
    facts = stored.groupBy("event_id").agg(F.max("base_exists").alias("base_exists"), F.max("has_samples").alias("has_samples"))
    rows = (rows.join(facts, "event_id", "left")
            .withColumn("base_exists", F.coalesce("base_exists", F.lit(False)))
            .withColumn("has_samples", F.coalesce("has_samples", F.lit(False))))
    nulls = F.col("site_id").isNull() | F.col("equip_id").isNull() | F.col("crew_id").isNull()
    unknown = ((F.col("site_id").isNotNull() & ~F.col("site_known"))
               | (F.col("equip_id").isNotNull() & ~F.col("equip_known"))
               | (F.col("crew_id").isNotNull() & ~F.col("crew_known")))
    return rows.select(
        "statement_id", "op", *[c for c in EVENT_COLUMNS],
        "base_exists", "has_samples",
        nulls.alias("bad_null"), unknown.alias("bad_ref"),
        F.coalesce(F.col("quantity_tonnes") < 0, F.lit(False)).alias("bad_neg"),
        (too_long("material_type", 50) | too_long("recorded_by", 100)).alias("bad_len"))


def _order_window(before: bool = True) -> Window:
    w = Window.partitionBy("event_id").orderBy(F.col("submitted_at").asc_nulls_first(), F.col("statement_id"))
    return w.rowsBetween(Window.unboundedPreceding, -1) if before else w


def _exists_before(rows: DataFrame, accepted_col: str) -> DataFrame:
    """Existence of each row's id just before its statement, given accepted effects."""
    effect = F.when(F.col(accepted_col) & F.col("op").isin(*EFFECT_OPS), F.col("op"))
    last = F.last(effect, ignorenulls=True).over(_order_window())
    return rows.withColumn("_last", last).withColumn(
        "exists_before",
        F.when(F.col("_last") == "INSERT", F.lit(True)).when(F.col("_last") == "DELETE", F.lit(False))
        .otherwise(F.col("base_exists"))).drop("_last")


def _judge_rows(cand: DataFrame) -> DataFrame:
    """Candidate rows with ``passes``: whether the row keeps the rules of its op.

    INSERTs of an existing id break them, as do UPDATEs of one with bad values and
    DELETEs of one with samples. ``passes`` is NULL while earlier statements leave
    it open whether the id exists.
    """
    op = F.col("op")
    can_break = (op == "INSERT") | ((op == "UPDATE") & F.col("row_bad")) | ((op == "DELETE") & F.col("has_samples"))
    order = Window.partitionBy("event_id").orderBy(F.col("submitted_at").asc_nulls_first(), "statement_id")
    cand = cut_lineage(cand.withColumn("place", F.row_number().over(order))
                       .withColumn("passes", F.when(~can_break, F.lit(True))))
    per_statement = [F.count(F.when(F.col("passes").isNull(), 1)).alias("open_rows"),
                     F.count(F.when(~F.col("passes"), 1)).alias("breaks")]
    while cand.groupBy("statement_id").agg(*per_statement).where("open_rows > 0 AND breaks = 0").limit(1).count():
        cur = cand.join(cand.groupBy("statement_id").agg(*per_statement), "statement_id")
        others_pass = F.col("open_rows") == F.when(F.col("passes").isNull(), 1).otherwise(0)
        applies = F.col("breaks") == 0
        inserts, deletes = applies & (op == "INSERT"), applies & (op == "DELETE") & ~F.col("has_samples")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        sure = F.last(F.when((inserts | deletes) & others_pass, F.struct("place", inserts.alias("exists"))), ignorenulls=True).over(before)
        cur = (cur.withColumn("sure", sure)
               .withColumn("maybe_in", F.max(F.when(inserts & ~others_pass, F.col("place"))).over(before))
               .withColumn("maybe_out", F.max(F.when(deletes & ~others_pass, F.col("place"))).over(before)))
        exists = F.coalesce("sure.exists", "base_exists")
        doubt = F.coalesce(F.when(exists, F.col("maybe_out")).otherwise(F.col("maybe_in")), F.lit(0))
        settled = F.when(doubt <= F.coalesce("sure.place", F.lit(0)), ~exists)
        cand = cut_lineage(cur.select(*[c for c in cand.columns if c != "passes"], F.coalesce("passes", settled).alias("passes")))
    return cand


def resolve_statements(changes: DataFrame, events: DataFrame, samples: DataFrame, sites: DataFrame,
                       equipment: DataFrame, crew: DataFrame, holidays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(statements with ``accepted`` and ``reason``, change rows with ``exists_before``)."""
    st = statements(changes, holidays)
    rows = cut_lineage(_change_rows(changes, events, samples, sites, equipment, crew))
    repeated = (rows.groupBy("statement_id", "event_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("statement_id").distinct().withColumn("repeated", F.lit(True)))
    st = st.join(repeated, "statement_id", "left").withColumn("repeated", F.coalesce("repeated", F.lit(False)))
    row_bad = F.col("bad_null") | F.col("bad_ref") | F.col("bad_neg") | F.col("bad_len")
    static_bad = (rows.where((F.col("op") == "INSERT") & row_bad).select("statement_id").distinct()
                  .withColumn("static_bad", F.lit(True)))
    st = st.join(static_bad, "statement_id", "left")
    static_refused = (F.col("gate").isNotNull() | F.col("repeated") | F.coalesce("static_bad", F.lit(False))
                      | ~F.coalesce(F.col("op").isin("INSERT", "UPDATE", "DELETE"), F.lit(False)))
    st = cut_lineage(st.withColumn("accepted", F.when(static_refused, F.lit(False))))
    cand = rows.join(st.where(F.col("accepted").isNull()).select("statement_id", "submitted_at"), "statement_id")
    judged = _judge_rows(cand.select("statement_id", "submitted_at", "op", "event_id", "base_exists", "has_samples",
                                     row_bad.alias("row_bad")))
    verdict = judged.groupBy("statement_id").agg(F.min(F.coalesce("passes", F.lit(True))).alias("now"))
    st = cut_lineage(st.join(verdict, "statement_id", "left")
                     .withColumn("accepted", F.coalesce("accepted", "now")).drop("now"))
    # Final pass over all rows: existence before each statement, then reasons.
    all_rows = rows.join(st.select("statement_id", "submitted_at", "accepted"), "statement_id", "left")
    all_rows = cut_lineage(_exists_before(all_rows.withColumn("_acc", F.coalesce("accepted", F.lit(False))), "_acc"))
    relevant = (F.col("op") == "INSERT") | ((F.col("op") == "UPDATE") & F.col("exists_before"))
    per = (all_rows.groupBy("statement_id")
           .agg(F.max(((F.col("op") == "INSERT") & F.col("exists_before")).cast("int")).alias("dup"),
                F.max((relevant & F.col("bad_null")).cast("int")).alias("nn"),
                F.max((relevant & F.col("bad_ref")).cast("int")).alias("ref"),
                F.max((relevant & F.col("bad_neg")).cast("int")).alias("neg"),
                F.max((relevant & F.col("bad_len")).cast("int")).alias("len"),
                F.max(((F.col("op") == "DELETE") & F.col("exists_before") & F.col("has_samples")).cast("int"))
                .alias("smp"),
                F.countDistinct(F.when(F.col("op") == "INSERT", F.col("event_id"))
                                .when(F.col("exists_before"), F.col("event_id"))).alias("touched")))
    reason = (F.when(F.col("gate").isNotNull(), F.lit("GATE_CLOSED"))
              .when(F.col("repeated"), F.lit("REPEATED_ID"))
              .when(F.col("dup") == 1, F.lit("DUPLICATE_KEY"))
              .when(F.col("nn") == 1, F.lit("NOT_NULL"))
              .when(F.col("ref") == 1, F.lit("UNKNOWN_REFERENCE"))
              .when(F.col("neg") == 1, F.lit("NEGATIVE_QUANTITY"))
              .when(F.col("len") == 1, F.lit("TOO_LONG"))
              .when(F.col("smp") == 1, F.lit("HAS_SAMPLES")))
    st = (st.join(per, "statement_id", "left")
          .withColumn("reason", F.when(~F.col("accepted"), reason))
          .select("statement_id", "submitted_at", "username", "op", "rows", "gate", "accepted", "reason",
                  F.coalesce("touched", F.lit(0)).cast("bigint").alias("touched")))
    return st, all_rows


def _events_by_change(events: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored events, once each, in two parts: those with an id in ``changed``, and all others.

    Most events are stored once and never changed. They are told by their ids alone, so that whole rows are neither
    shuffled nor sorted for them.
    """
    events = events.select(*EVENT_COLUMNS)
    place = F.row_number().over(Window.partitionBy("event_id").orderBy("event_id"))
    ids = spread_keys("extraction_event", events.select("event_id"), ["event_id"])
    repeated = ids.withColumn("place", place).where("place = 2").select("event_id")
    marked = may_have_id(events, changed.unionByName(repeated), "suspect")
    suspects = unique_events(marked.where("suspect").drop("suspect"))
    others = marked.where("NOT suspect").drop("suspect").unionByName(suspects.join(changed, "event_id", "left_anti"))
    return suspects.join(changed, "event_id", "left_semi"), others


def applied_events(events: DataFrame, rows: DataFrame) -> DataFrame:
    """The event table after the accepted statements (rows carry ``accepted`` and
    ``exists_before``): the last effective accepted change per id wins."""
    effective = rows.where(F.col("accepted") & ((F.col("op") == "INSERT") | F.col("exists_before")))
    last = Window.partitionBy("event_id").orderBy(F.col("submitted_at").desc_nulls_last(),
                                                  F.col("statement_id").desc())
    final = (effective.withColumn("_k", F.row_number().over(last)).where(F.col("_k") == 1)
             .select(*EVENT_COLUMNS, F.col("op").alias("_op")))
    _, kept = _events_by_change(events, final.select("event_id"))
    changed = final.where(F.col("_op") != "DELETE").select(*EVENT_COLUMNS)
    return kept.unionByName(changed)


def event_versions(events: DataFrame, rows: DataFrame) -> DataFrame:
    """Every version an event has had: the stored one, then one per accepted
    statement that inserted or updated it (rows carry ``accepted`` and
    ``exists_before``). A version is valid from its statement's submission to that
    of the next statement that replaced or deleted it; those still valid are the
    event table after all statements. Events that no statement changed skip the
    windows.
    """
    effective = rows.where(F.col("accepted") & ((F.col("op") == "INSERT") | F.col("exists_before")))
    effective = effective.select(*EVENT_COLUMNS, "op", F.col("submitted_at").alias("valid_from"), "statement_id")
    first = [F.lit("STORED").alias("op"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("bigint").alias("statement_id")]
    changed, others = _events_by_change(events, effective.select("event_id").distinct())
    history = changed.select("*", *first).unionByName(effective)
    order = Window.partitionBy("event_id").orderBy(F.col("valid_from").asc_nulls_first(), F.col("statement_id").asc_nulls_first())
    image = F.col("op") != "DELETE"
    history = (history.withColumn("version", F.count(F.when(image, 1)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("valid_to", F.lead("valid_from").over(order)).where(image))
    untouched = others.select("*", *first, F.lit(1).cast("bigint").alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return history.unionByName(untouched).select("event_id", "version", "valid_from", "valid_to", "statement_id",
                                                 *[c for c in EVENT_COLUMNS if c != "event_id"])


def audit_entries(entries: DataFrame, time_col: str, tie_col: str, first_audit_id: int,
                  username: str | None = None, as_of=None) -> DataFrame:
    """Stamp audit entries of any table with dense ids, a time and a user.

    ``entries`` carries operation, table_name, row_id, status and details.
    With ``as_of`` every entry is stamped with that clock, otherwise
    ``audit_time`` is taken as given; ``username`` overrides the entries' user
    (default when they have none: the session user). Ids follow
    (``time_col`` NULLs first, ``tie_col``).
    """
    from oreline.functions.columns import as_of_literal

    if as_of is not None:
        entries = entries.withColumn("audit_time", as_of_literal(as_of))
    if username is not None or "username" not in entries.columns:
        entries = entries.withColumn("username", F.lit(username) if username is not None else F.current_user())
    order = [F.col(time_col).asc_nulls_first(), F.col(tie_col).asc()]
    numbered = dense_ids(entries, order, first_audit_id, "audit_id")
    return numbered.select(*AUDIT_COLUMNS, *[c for c in entries.columns if c not in AUDIT_COLUMNS])


def statement_audit(resolved: DataFrame, first_audit_id: int = 4000) -> DataFrame:
    """Audit entries: DENIED for closed-calendar statements, ALLOWED with the
    number of rows touched for applied ones; constraint refusals get none."""
    denied = F.col("gate").isNotNull()
    entries = resolved.where(denied | F.col("accepted")).select(
        "statement_id", "submitted_at",
        F.col("submitted_at").alias("audit_time"), "username",
        F.when(denied, F.lit(DENIED_OPERATION)).otherwise(F.lit(ALLOWED_OPERATION)).alias("operation"),
        F.lit(EVENT_TABLE_NAME).alias("table_name"),
        F.when(denied, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("rows="), F.col("touched").cast("string"))).alias("row_id"),
        F.when(denied, F.lit("DENIED")).otherwise(F.lit("ALLOWED")).alias("status"),
        F.when(denied, F.lit(DENIED_DETAILS)).otherwise(F.lit(ALLOWED_DETAILS)).alias("details"))
    stamped = audit_entries(entries, "submitted_at", "statement_id", first_audit_id)
    return stamped.select(*AUDIT_COLUMNS, "statement_id")


def refused_statements(resolved: DataFrame) -> DataFrame:
    return resolved.where(~F.col("accepted")).select("statement_id", "submitted_at", "op", "reason",
                                                     F.col("rows").cast("bigint"))


def recent_audit(audit: DataFrame, limit: int = 50) -> DataFrame:
    """The newest audit entries (NULL times first), a top-k report."""
    return (audit.select(*AUDIT_COLUMNS)
            .orderBy(F.col("audit_time").desc_nulls_first(), F.col("audit_id").desc())
            .limit(limit))
