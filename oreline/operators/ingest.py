"""Ingest of extraction calls and manual site alerts.

Each request row stands for one call: a bad call is rejected alone, with the
first failure in this order -- negative (unrounded) tonnes, the change
calendar, then the stored-table constraints. Accepted calls get dense new
event ids in (submitted_at, request_seq) order and are scored against their
site's mean at arrival: stored events, earlier accepted calls and the call
itself, with event_time on or after ``date(submitted_at) - 7``.

That arrival mean has a moving lower bound, so it is split exactly in three:

* stored events and calls of earlier submission days: each contributes to a
  contiguous range of submission days, so per-(site, day) +/- deltas and one
  running sum over days give every day's total (linear, no pair expansion);
* calls of the same submission day: running sums by the hour and within it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.functions.columns import (
    ALLOWED_DETAILS,
    ALLOWED_OPERATION,
    DENIED_DETAILS,
    DENIED_OPERATION,
    EVENT_TABLE_NAME,
    VOLUME_DEVIATION,
    blank_to_null,
    breaks_30pct,
    day_start,
    deviation_details,
    gate_reason,
    too_long,
)
from oreline.operators.anomalies import running_sums_by_hour
from oreline.operators.ids import dense_ids, next_id
from oreline.operators.quality import flag_known
from oreline.schemas import EVENT_COLUMNS, TONNES
from oreline.sources.tables import holiday_days, unique_events

WINDOW_DAYS = 7


def with_holiday_flag(df: DataFrame, ts: str, holidays: DataFrame, flag: str = "is_holiday") -> DataFrame:
    """Mark rows whose ``ts`` date is a public holiday (holidays: a few rows a year)."""
    h = holiday_days(holidays).withColumn(flag, F.lit(True))
    return (df.withColumn("_day", F.to_date(ts))
            .join(h, F.col("_day") == F.col("holiday_date"), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
            .drop("_day", "holiday_date"))


def judge_requests(requests: DataFrame, sites: DataFrame, equipment: DataFrame, crew: DataFrame,
                   holidays: DataFrame) -> DataFrame:
    """One row per distinct request_seq with its conformed event values,
    ``reason`` (NEGATIVE_QUANTITY, GATE_CLOSED, CONSTRAINT or NULL) and ``gate``."""
    reqs = requests.dropDuplicates(["request_seq"])
    reqs = with_holiday_flag(reqs, "submitted_at", holidays)
    reqs = flag_known(reqs, "site_id", sites, "site_id", "site_known")
    reqs = flag_known(reqs, "equip_id", equipment, "equip_id", "equip_known")
    reqs = flag_known(reqs, "crew_id", crew, "crew_id", "crew_known")
    raw_qty = F.col("quantity_tonnes")
    qty = raw_qty.try_cast(TONNES)
    material, recorder = blank_to_null("material_type"), blank_to_null("recorded_by")
    constraint = (~F.col("site_known") | ~F.col("equip_known") | ~F.col("crew_known")
                  | (raw_qty.isNotNull() & qty.isNull())
                  | too_long(material, 50) | too_long(recorder, 100))
    gate = gate_reason(F.col("submitted_at"), F.col("is_holiday"))
    reason = (F.when(F.coalesce(raw_qty < 0, F.lit(False)), F.lit("NEGATIVE_QUANTITY"))
              .when(gate.isNotNull(), F.lit("GATE_CLOSED"))
              .when(constraint, F.lit("CONSTRAINT")))
    return reqs.select(
        "request_seq", "submitted_at", "site_id", "equip_id", "crew_id",
        F.date_trunc("second", "event_time").cast(T.TimestampNTZType()).alias("event_time"),
        qty.alias("quantity_tonnes"), material.alias("material_type"), recorder.alias("recorded_by"),
        reason.alias("reason"))


def arrival_flags(accepted: DataFrame, stored: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``flagged`` for accepted calls (with event_id, submitted_at, site_id,
    event_time, quantity_tonnes) against the arrival-time site mean."""
    calls = accepted.withColumn("sub_day", F.to_date("submitted_at"))
    # Stored events count on every submission day up to date(event) + days; those
    # dated before the earliest submission day - days reach no call and are not read.
    first_day = calls.agg(F.min("sub_day").alias("d")).first()["d"]
    st = stored.select("event_id", "site_id", "event_time", "quantity_tonnes") \
        .where(F.col("event_time").isNotNull() & F.col("quantity_tonnes").isNotNull())
    if first_day is not None:
        st = st.where(F.col("event_time") >= day_start(first_day - dt.timedelta(days=days)))
    total = T.DecimalType(22, 3)
    st = (unique_events(st).groupBy("site_id", F.to_date("event_time").alias("event_day"))
          .agg(F.sum("quantity_tonnes").cast(total).alias("ds"), F.count(F.lit(1)).alias("dn")))
    stored_end = st.select("site_id", F.date_add("event_day", days + 1).alias("day"), (-F.col("ds")).alias("ds"), (-F.col("dn")).alias("dn"))
    stored_base = st.groupBy("site_id").agg(F.sum("ds").cast(total).alias("ds"), F.sum("dn").alias("dn"))
    stored_base = stored_base.select("site_id", F.lit(dt.date(1900, 1, 1)).alias("day"), "ds", "dn")
    # Calls count on later submission days up to date(event) + days.
    counted = calls.where(F.col("event_time").isNotNull() & F.col("quantity_tonnes").isNotNull())
    first = F.date_add("sub_day", 1)
    last_plus = F.date_add(F.to_date("event_time"), days + 1)
    live = counted.where(first < last_plus)
    call_start = live.select("site_id", first.alias("day"), F.col("quantity_tonnes").alias("ds"),
                             F.lit(1).alias("dn"))
    call_end = live.select("site_id", last_plus.alias("day"), (-F.col("quantity_tonnes")).alias("ds"),
                           F.lit(-1).alias("dn"))
    deltas = (stored_base.unionByName(stored_end).unionByName(call_start).unionByName(call_end)
              .groupBy("site_id", "day").agg(F.sum("ds").alias("ds"), F.sum("dn").alias("dn"))
              .withColumn("kind", F.lit(0)))
    keys = calls.select("site_id", F.col("sub_day").alias("day")).distinct() \
        .withColumn("ds", F.lit(None).cast(deltas.schema["ds"].dataType)) \
        .withColumn("dn", F.lit(None).cast("bigint")).withColumn("kind", F.lit(1))
    upto = (Window.partitionBy("site_id").orderBy("day", "kind")
            .rowsBetween(Window.unboundedPreceding, 0))
    totals = (deltas.unionByName(keys)
              .withColumn("bs", F.coalesce(F.sum("ds").over(upto), F.lit(0)))
              .withColumn("bn", F.coalesce(F.sum("dn").over(upto), F.lit(0)))
              .where(F.col("kind") == 1)
              .select("site_id", F.col("day").alias("sub_day"), "bs", "bn"))
    # Same submission day: running sum in call order, the call itself included.
    threshold = F.date_sub("sub_day", days)
    in_window = F.coalesce(F.to_date("event_time") >= threshold, F.lit(False)) & F.col("quantity_tonnes").isNotNull()
    counted_in = calls.withColumn("v", F.when(in_window, F.col("quantity_tonnes"))).withColumn("c", F.when(in_window, 1))
    out = (running_sums_by_hour(counted_in, ["site_id", "sub_day"], "submitted_at", "request_seq", ["v", "c"])
           .join(totals, ["site_id", "sub_day"], "left"))
    S = F.coalesce(F.col("bs"), F.lit(0)) + F.col("v_run")
    N = F.coalesce(F.col("bn"), F.lit(0)) + F.col("c_run")
    out = out.withColumn("S", S).withColumn("N", N)
    return out.withColumn("flagged", breaks_30pct(F.col("quantity_tonnes"), F.col("S"), F.col("N"))) \
        .withColumn("details", deviation_details(F.abs(F.col("quantity_tonnes") * F.col("N") - F.col("S")),
                                                 F.col("S")))


def number_and_score(judged: DataFrame, events: DataFrame, first_event_id: int) -> DataFrame:
    """Accepted calls with dense new event ids, ``flagged`` and anomaly ``details``."""
    accepted = judged.where(F.col("reason").isNull())
    numbered = dense_ids(accepted, [F.col("submitted_at").asc_nulls_first(), F.col("request_seq").asc()],
                         first_event_id, "event_id")
    scored = arrival_flags(numbered, events)
    return scored.select("event_id", "site_id", "equip_id", "crew_id", "event_time", "quantity_tonnes",
                         "material_type", F.lit(None).cast("bigint").alias("sample_id"), "recorded_by",
                         "request_seq", "submitted_at", "flagged", "details")


def call_results(judged: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per call: status, first failing reason, new event id and flag."""
    rejected = (judged.where(F.col("reason").isNotNull())
                .select("request_seq", F.lit("REJECTED").alias("status"), "reason",
                        F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("boolean").alias("flagged")))
    accepted = scored.select("request_seq", F.lit("ACCEPTED").alias("status"),
                             F.lit(None).cast("string").alias("reason"), "event_id", "flagged")
    return rejected.unionByName(accepted)


def record_extractions(requests: DataFrame, events: DataFrame, sites: DataFrame, equipment: DataFrame,
                       crew: DataFrame, holidays: DataFrame, first_event_id: int | None = None) -> dict[str, DataFrame]:
    """Judge, number and score extraction calls.

    Returns ``result`` (request_seq, status, reason, event_id, flagged),
    ``events`` (accepted calls as new event rows with flag and details),
    ``rejects`` (requests with reasons) and ``judged`` (every distinct call).
    """
    judged = judge_requests(requests, sites, equipment, crew, holidays)
    if first_event_id is None:
        first_event_id = next_id(requests.sparkSession, events, "event_id", 1000)
    scored = number_and_score(judged, events, first_event_id)
    return {
        "result": call_results(judged, scored),
        "events": scored,
        "rejects": judged.where(F.col("reason").isNotNull()),
        "judged": judged,
    }


def event_rows(new_events: DataFrame) -> DataFrame:
    """The stored event columns of accepted calls, with their event_date partition."""
    return new_events.select(*EVENT_COLUMNS, F.to_date("event_time").alias("event_date"))


def call_anomalies(new_events: DataFrame) -> DataFrame:
    """Anomaly log rows (without ids) for flagged calls, logged at submission."""
    return (new_events.where(F.col("flagged"))
            .select("event_id", F.date_trunc("second", "submitted_at").cast(T.TimestampNTZType()).alias("log_time"),
                    F.lit(VOLUME_DEVIATION).alias("anomaly_type"), "details"))


def request_audit(judged: DataFrame, username: str = "svc_ingest", first_audit_id: int = 4000) -> DataFrame:
    """One audit entry per call that reached the calendar: DENIED when the gate
    was closed, ALLOWED with rows=1 when the event was stored."""
    reached = judged.where(F.col("reason").isNull() | (F.col("reason") == "GATE_CLOSED"))
    denied = F.col("reason") == "GATE_CLOSED"
    entries = reached.select(
        "request_seq", "submitted_at",
        F.date_trunc("second", "submitted_at").cast(T.TimestampNTZType()).alias("audit_time"),
        F.lit(username).alias("username"),
        F.when(denied, F.lit(DENIED_OPERATION)).otherwise(F.lit(ALLOWED_OPERATION)).alias("operation"),
        F.lit(EVENT_TABLE_NAME).alias("table_name"),
        F.when(denied, F.lit(None).cast("string")).otherwise(F.lit("rows=1")).alias("row_id"),
        F.when(denied, F.lit("DENIED")).otherwise(F.lit("ALLOWED")).alias("status"),
        F.when(denied, F.lit(DENIED_DETAILS)).otherwise(F.lit(ALLOWED_DETAILS)).alias("details"))
    numbered = dense_ids(entries, [F.col("submitted_at").asc_nulls_first(), F.col("request_seq").asc()],
                         first_audit_id, "audit_id")
    return numbered.select("request_seq", "audit_id", "audit_time", "username", "operation", "table_name",
                           "row_id", "status", "details")


def alert_details(site_id: Column, message: Column) -> Column:
    """'Site <id>: <message>'; a NULL site or a NULL or empty message adds nothing."""
    return F.concat(F.lit("Site "), F.coalesce(site_id.cast("string"), F.lit("")), F.lit(": "),
                    F.coalesce(blank_to_null(message), F.lit("")))


def judge_alerts(alerts: DataFrame) -> DataFrame:
    """Alert requests with their log details and a reason when they cannot be stored."""
    details = alert_details(F.col("site_id"), F.col("message"))
    reason = (F.when(too_long(details, 4000), F.lit("DETAILS_TOO_LONG"))
              .when(too_long(F.col("alert_type"), 50), F.lit("TYPE_TOO_LONG")))
    return alerts.withColumn("details", details).withColumn("reason", reason)


def site_alerts(alerts: DataFrame, first_log_id: int) -> tuple[DataFrame, DataFrame]:
    """(log rows, rejected requests): accepted alerts as anomaly log rows with
    dense new log ids in (submitted_at, request_seq) order and a NULL event."""
    judged = judge_alerts(alerts)
    ok = judged.where(F.col("reason").isNull())
    numbered = dense_ids(ok, [F.col("submitted_at").asc_nulls_first(), F.col("request_seq").asc()],
                         first_log_id, "log_id")
    rows = numbered.select("log_id", F.lit(None).cast("bigint").alias("event_id"),
                           F.col("submitted_at").cast(T.TimestampNTZType()).alias("log_time"),
                           F.col("alert_type").alias("anomaly_type"), "details", "request_seq")
    return rows, judged.where(F.col("reason").isNotNull())
