"""Steps that change the tables of a store. Jobs combine them and publish the result as one version.

Each step handles a request or statement once: what was handled before is kept in the store and skipped. So a job that
runs again on the same feeds changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.operators import anomalies, control, ingest, quality
from oreline.operators import forecast as fc
from oreline.operators import production as prod
from oreline.operators.ids import next_id
from oreline.schemas import ANOMALY_LOG, AUDIT_COLUMNS, AUDIT_LOG, EVENT_COLUMNS, FIRST_IDS, SAMPLE_COLUMNS
from oreline.sources.store import Store, stage
from oreline.sources.tables import may_have_id, unique_events

REQUEST_RESULT = "request_seq bigint, status string, reason string, event_id bigint, flagged boolean"
STATEMENT_RESULT = "statement_id bigint, accepted boolean, reason string"


def dates_of(df: DataFrame, *columns: str) -> list[dt.date | None]:
    """The distinct dates of some time columns: as many values as there are days, whatever the number of rows."""
    return [r["d"] for r in df.select(F.explode(F.array(*[F.to_date(c) for c in columns])).alias("d")).distinct().collect()]


def record_requests(store: Store, username: str = "svc_ingest") -> DataFrame | None:
    """Judge, number, score and store all extraction calls not handled before.

    Adds to the tables ``extraction_event``, ``rejected_request`` (as the calls came, with the reason), ``audit_log``,
    ``anomaly_log`` and ``request_result``. Returns the new events' ids, or None if there were no new calls.
    """
    spark = store.spark
    requests = store.extraction_request.dropDuplicates(["request_seq"])
    new = requests.join(store.read_or_empty("request_result", REQUEST_RESULT), "request_seq", "left_anti")
    judged = stage(ingest.judge_requests(new, store.mine_site, store.equipment, store.crew, store.public_holidays), "judged-requests")
    if judged.isEmpty():
        return None
    events = store.extraction_event
    scored = stage(ingest.number_and_score(judged, events, next_id(spark, events, "event_id", FIRST_IDS["extraction_event"])), "recorded-calls")
    refused = judged.where(F.col("reason").isNotNull()).select("request_seq", "reason")
    audit, log = store.read_or_empty("audit_log", AUDIT_LOG), store.read_or_empty("anomaly_log", ANOMALY_LOG)
    first_audit = next_id(spark, audit, "audit_id", FIRST_IDS["audit_log"])
    first_log = next_id(spark, log, "log_id", FIRST_IDS["anomaly_log"])
    store.append("extraction_event", scored.select(*EVENT_COLUMNS))
    store.append("rejected_request", new.join(refused, "request_seq"))
    store.append("audit_log", ingest.request_audit(judged, username, first_audit).select(*AUDIT_COLUMNS))
    store.append("anomaly_log", anomalies.with_log_ids(ingest.call_anomalies(scored), first_log))
    store.append("request_result", ingest.call_results(judged, scored))
    return scored.select("event_id")


def judge_statements(store: Store, statements: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Verdicts on all change statements (or the given ones) not handled before, their rows, and the ids of the events
    that they change. Nothing is applied yet. None if there are no new statements.
    """
    handled = store.read_or_empty("statement_result", STATEMENT_RESULT)
    new = (store.event_change if statements is None else statements).join(handled, "statement_id", "left_anti")
    if new.isEmpty():
        return None
    found, rows = control.resolve_statements(new, store.extraction_event, store.lab_sample, store.mine_site, store.equipment, store.crew, store.public_holidays)
    effective = rows.where(F.col("accepted") & ((F.col("op") == "INSERT") | F.col("exists_before")))
    return found, rows, stage(effective.select("event_id").distinct(), "changed-events")


def named_events(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored events whose id is in ``ids``; few others are shuffled."""
    likely = may_have_id(events.select(*EVENT_COLUMNS), ids, "likely").where("likely").drop("likely")
    return likely.join(ids, "event_id", "left_semi")


def apply_statements(store: Store, statements: DataFrame | None = None) -> DataFrame | None:
    """Apply all change statements (or the given ones) not handled before to the stored events.

    Rewrites only days that lose or gain an event. Adds to ``audit_log``, ``refused_statement`` and
    ``statement_result``. Returns the ids of changed events, or None if there were no new statements.
    """
    judged = judge_statements(store, statements)
    if judged is None:
        return None
    found, rows, ids = judged
    before = named_events(store.extraction_event, ids).select("event_time")
    after = rows.where("accepted AND (op = 'INSERT' OR exists_before AND op != 'DELETE')").select("event_time")
    days = dates_of(before.unionByName(after), "event_time")
    first_audit = next_id(store.spark, store.read_or_empty("audit_log", AUDIT_LOG), "audit_id", FIRST_IDS["audit_log"])
    if days:
        day = F.coalesce(F.to_date("event_time").cast("string"), F.lit("None"))
        result = control.applied_events(store.read("extraction_event", days), rows)
        store.replace_days("extraction_event", result.where(day.isin([str(d) for d in days])), "event_time", days)
    store.append("audit_log", control.statement_audit(found, first_audit).select(*AUDIT_COLUMNS))
    store.append("refused_statement", control.refused_statements(found))
    store.append("statement_result", found.select("statement_id", "accepted", "reason"))
    return ids


def differing_events(before: DataFrame, after: DataFrame, ids: DataFrame) -> DataFrame:
    """Events that differ between two states of the event table, given the ids of all that may: ``old`` and ``new``
    hold the values, or null where that state lacks the event."""
    def images(events: DataFrame, name: str) -> DataFrame:
        return unique_events(named_events(events, ids)).select("event_id", F.struct(*[c for c in EVENT_COLUMNS if c != "event_id"]).alias(name))

    both = images(before, "old").join(images(after, "new"), "event_id", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new")))


def changed_dates(differing: DataFrame) -> list[dt.date]:
    """The dates on which differing events lie in either state."""
    times = differing.select(F.col("old.event_time").alias("x"), F.col("new.event_time").alias("y"))
    return [d for d in dates_of(times, "x", "y") if d is not None]


def summarise_dates(store: Store, days: list[dt.date], as_of) -> None:
    """Replace the daily summary of the given dates, for all sites, by one made from the stored events."""
    if not days:
        return
    events = store.read("extraction_event", days).where(F.to_date("event_time").isin(days))
    fresh = prod.summarise_days(events, store.lab_sample, as_of, min(days), max(days))
    store.replace_days("production_daily", fresh, "report_date", days)


def publish_forecasts(store: Store, as_of) -> None:
    """Make new forecasts from the stored summary and put them in place of future ones, where they differ."""
    daily = store.production_daily
    new = stage(fc.forecast_7day(daily, as_of), "new-forecasts")
    store.update("forecast_7day", fc.publish_forecast(store.forecast_7day, new, daily, as_of), "forecast_date")


def load_masters(store: Store, ruled: dict[str, DataFrame]) -> None:
    """Store the master rows that break no rule, with empty text as NULL, and set the others aside whole."""
    for name, df in ruled.items():
        store.replace_all(name, quality.conformed_master(df.where(F.size("rules") == 0).drop("rules"), name))
        store.replace_all(f"{name}_set_aside", df.where(F.size("rules") > 0))


def load_events(store: Store) -> None:
    """Store the events that break no rule, once each and by day, and set the others aside with their rules."""
    checked = quality.event_history_rules(store.extraction_event, store.mine_site, store.equipment, store.crew)
    checked = stage(checked.dropDuplicates(["event_id"]), "checked-events")
    store.replace_all("extraction_event", checked.where(F.size("rules") == 0).select(*EVENT_COLUMNS), "event_time")
    store.replace_all("extraction_event_set_aside", checked.where(F.size("rules") > 0))


def load_samples(store: Store) -> None:
    """Store the samples of stored events that break no rule, once each, and set the others aside with the reason."""
    judged = stage(prod.judge_lab_samples(store.lab_sample, store.extraction_event), "judged-samples")
    store.replace_all("lab_sample", judged.where("reason IS NULL").select(*SAMPLE_COLUMNS))
    store.replace_all("lab_sample_set_aside", judged.where("reason IS NOT NULL").select(*SAMPLE_COLUMNS, "reason"))


def day_figures(summary: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Summary and forecast rows side by side: one row per day and site of either."""
    left = summary.select(F.col("report_date").alias("day"), "site_id", "total_tonnes", "avg_grade")
    right = forecasts.select(F.col("forecast_date").alias("day"), "site_id", "predicted_tonnes")
    return left.join(right, ["day", "site_id"], "full").select("day", "site_id", "total_tonnes", "avg_grade", "predicted_tonnes")
