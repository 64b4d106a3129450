"""Named jobs over a folder of stored tables.

Every function takes ``(spark, source_dir)`` plus keyword parameters with the
defaults the dashboards use, reads only the tables it needs and returns a
lazy DataFrame (write-path jobs return their written output read back).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.functions.columns import parse_day, today_of
from oreline.operators import anomalies, control, ids, ingest, insights, quality, reports
from oreline.operators import forecast as fc
from oreline.operators import production as prod
from oreline.operators.ids import next_id
from oreline.plans import changes
from oreline.schemas import DEFAULT_AS_OF, EVENT_COLUMNS, FIRST_IDS, SAMPLE_COLUMNS
from oreline.session import run_folder
from oreline.sources.store import Store, stage, write_and_read, write_by_date, write_parquet
from oreline.sources.tables import Tables, table_path
from oreline.streaming import jobs as sj


# ---- dashboards -------------------------------------------------------------

def site_7day_avg(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.site_7day_avg(t.mine_site, t.extraction_event, as_of)


def production_trend(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.production_trend(Tables(spark, source_dir).production_daily, as_of)


def production_by_site(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.production_by_site(Tables(spark, source_dir).production_daily, as_of)


def forecast_vs_actual(spark: SparkSession, source_dir: str, site_id: int = 1) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.forecast_vs_actual(t.forecast_7day, t.production_daily, site_id)


def forecast_vs_actual_all_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.forecast_vs_actual_all_sites(t.forecast_7day, t.production_daily)


def top_crews(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.top_crews(t.extraction_event, t.crew, as_of)


def equipment_utilization(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.equipment_utilization(t.extraction_event, t.equipment, as_of)


def anomaly_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.anomaly_summary(Tables(spark, source_dir).anomaly_log, as_of)


def forecast_accuracy_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.forecast_accuracy_by_site(t.forecast_7day, t.production_daily)


def site_scorecard(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.site_scorecard(t.mine_site, t.production_daily, t.extraction_event,
                                  t.anomaly_log, t.forecast_7day, as_of)


def approx_tonnage_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.approx_tonnage_quantiles(Tables(spark, source_dir).extraction_event, as_of)


def approx_distinct_operators(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_operators(Tables(spark, source_dir).extraction_event)


# ---- production summaries -----------------------------------------------------

def daily_production(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     report_date=None, write: bool = True, store: str | None = None) -> DataFrame:
    """One day's summary (default yesterday); with ``write`` that day is replaced
    in the stored summary (sites without events cleared)."""
    t = Tables(spark, source_dir)
    if not write:
        return prod.daily_production(t.extraction_event, t.lab_sample, as_of, report_date)
    day = parse_day(report_date) if report_date is not None else today_of(as_of) - dt.timedelta(days=1)
    return _replace_days(spark, source_dir, store, as_of, day, day, "daily_production")


def _store(spark: SparkSession, source_dir: str, store: str | None, name: str) -> Store:
    """The store in the given folder, or a new one that begins with the source tables."""
    return Store(spark, store or run_folder(spark, name), source_dir)


def _replace_days(spark: SparkSession, source_dir: str, store: str | None, as_of, first: dt.date, last: dt.date, name: str) -> DataFrame:
    """Summarise [first, last] anew in place of the stored rows of these days; returns the new rows."""
    t = _store(spark, source_dir, store, name)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    changes.summarise_dates(t, days, as_of)
    t.publish()
    return t.read("production_daily", days).where(F.col("report_date").isin(days))


def daily_production_events_once(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                 report_date=None) -> DataFrame:
    t = Tables(spark, source_dir)
    return prod.daily_production(t.extraction_event, t.lab_sample, as_of, report_date,
                                 count_events_once=True)


def backfill_production(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, write: bool = True,
                        store: str | None = None) -> DataFrame:
    """The last 31 days' summary; with ``write`` those dates are replaced in the
    stored summary (dates without events cleared, others kept)."""
    t = Tables(spark, source_dir)
    if not write:
        return prod.backfill_production(t.extraction_event, t.lab_sample, as_of)
    today = today_of(as_of)
    return _replace_days(spark, source_dir, store, as_of, today - dt.timedelta(days=30), today, "backfill_production")


def rebuild_production_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             write: bool = True) -> DataFrame:
    """The whole summary recomputed; with ``write`` it is stored as a new table."""
    t = Tables(spark, source_dir)
    out = prod.rebuild_production_daily(t.extraction_event, t.lab_sample, as_of)
    return write_and_read(out, f"{run_folder(spark, 'rebuild_production_daily')}/production_daily") if write else out


def refresh_grades(spark: SparkSession, source_dir: str, write: bool = True, store: str | None = None) -> DataFrame:
    """Stored summary with grades of touched site-days recomputed; with ``write``
    only the days whose grades changed are written."""
    t = Tables(spark, source_dir)
    if not write:
        return prod.refresh_grades(t.production_daily, t.lab_sample, t.extraction_event)
    t = _store(spark, source_dir, store, "refresh_grades")
    grades = stage(prod.touched_grades(t.lab_sample, t.extraction_event), "touched-grades")
    t.update("production_daily", prod.with_grades(t.production_daily, grades), "report_date")
    t.publish()
    return t.production_daily


def reconcile_production_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return prod.reconcile_production_daily(t.production_daily, t.extraction_event, t.lab_sample, as_of)


def replace_daily_slice(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, from_date="2025-11-01",
                        to_date="2025-11-20", write: bool = True, store: str | None = None) -> DataFrame:
    """The stored summary with a date range replaced by fresh rows. With ``write``
    only the files of these dates change, and readers see the old or the new
    version whole; a re-run writes the same rows."""
    first, last = parse_day(from_date), parse_day(to_date)
    if write:
        t = _store(spark, source_dir, store, "replace_daily_slice")
        changes.summarise_dates(t, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)], as_of)
        t.publish()
        return t.production_daily
    t = Tables(spark, source_dir)
    fresh = prod.summarise_days(t.extraction_event, t.lab_sample, as_of, first, last)
    return prod.replace_daily_slice(t.production_daily, fresh, from_date, to_date)


# ---- forecasts ----------------------------------------------------------------

def forecast_7day(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.forecast_7day(Tables(spark, source_dir).production_daily, as_of)


def publish_forecast(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, write: bool = True,
                     store: str | None = None) -> DataFrame:
    """Stored forecasts with future dates of sites with history replaced; with
    ``write`` only the dates whose forecasts changed are written."""
    t = Tables(spark, source_dir)
    if not write:
        return fc.publish_forecast(t.forecast_7day, fc.forecast_7day(t.production_daily, as_of), t.production_daily, as_of)
    t = _store(spark, source_dir, store, "publish_forecast")
    changes.publish_forecasts(t, as_of)
    t.publish()
    return t.forecast_7day


def forecast_backtest(spark: SparkSession, source_dir: str, from_date="2025-10-01",
                      to_date="2025-11-15") -> DataFrame:
    return fc.forecast_backtest(Tables(spark, source_dir).production_daily, from_date, to_date)


# ---- loading and data quality ---------------------------------------------------

def _stored_tables(t: Tables) -> dict[str, DataFrame]:
    names = ["mine_site", "equipment", "crew", "public_holidays", "extraction_event", "lab_sample",
             "anomaly_log", "production_daily", "forecast_7day"]
    return {n: t.read(n) for n in names}


def conform_extraction_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.conform_extraction_requests(Tables(spark, source_dir).extraction_request)


def validate_extraction_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return quality.validate_extraction_requests(t.extraction_request, t.mine_site, t.equipment, t.crew)


def validate_extraction_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_extraction_events(Tables(spark, source_dir).extraction_event)


def validate_lab_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_lab_samples(Tables(spark, source_dir).lab_sample)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_keys(_stored_tables(Tables(spark, source_dir)))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_stored_tables(Tables(spark, source_dir)))


def blocked_event_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return quality.blocked_event_deletes(t.event_change, t.lab_sample)


def dedupe_extraction_events(spark: SparkSession, source_dir: str, write: bool = True) -> DataFrame:
    out = quality.dedupe_extraction_events(Tables(spark, source_dir).extraction_event)
    return stage(out, "extraction_event_unique") if write else out


def dedupe_lab_samples(spark: SparkSession, source_dir: str, write: bool = True) -> DataFrame:
    out = quality.dedupe_lab_samples(Tables(spark, source_dir).lab_sample)
    return stage(out, "lab_sample_unique") if write else out


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return quality.data_quality_report(t.extraction_request, _stored_tables(t))


def _master_rules(t: Tables) -> dict[str, DataFrame]:
    return quality.master_rules(t.mine_site, t.equipment, t.crew, t.public_holidays)


def load_master_data(spark: SparkSession, source_dir: str, write: bool = True, store: str | None = None) -> DataFrame:
    """Rule breaks of the master tables; with ``write``, rows that break none are
    stored and the others set aside whole."""
    ruled = _master_rules(Tables(spark, source_dir))
    if write:
        t = _store(spark, source_dir, store, "master_data")
        changes.load_masters(t, ruled)
        t.publish()
    return quality.master_data_violations(ruled)


def load_extraction_history(spark: SparkSession, source_dir: str, write: bool = True, store: str | None = None) -> DataFrame:
    """Clean stored events once each; with ``write`` they are stored by day, and
    breaking rows are set aside with their rules."""
    if not write:
        t = Tables(spark, source_dir)
        return quality.load_extraction_history(t.extraction_event, t.mine_site, t.equipment, t.crew)[0]
    t = _store(spark, source_dir, store, "extraction_history")
    changes.load_events(t)
    t.publish()
    return t.extraction_event.withColumn("event_date", F.to_date("event_time"))


def initial_load(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Set a store up from raw tables: master data, events and samples, each without the rows that break rules or
    belong to rows set aside before, then 31 daily summaries and the forecasts that follow from them. Returns summary
    and forecast figures per day and site; every site in them is a loaded one."""
    t = _store(spark, source_dir, store, "initial_load")
    changes.load_masters(t, quality.set_aside_equipment(_master_rules(Tables(spark, source_dir))))
    changes.load_events(t)
    changes.load_samples(t)
    t.replace_all("production_daily", prod.backfill_production(t.extraction_event, t.lab_sample, as_of), "report_date")
    t.replace_all("forecast_7day", fc.forecast_7day(t.production_daily, as_of), "forecast_date")
    t.publish()
    return changes.day_figures(t.production_daily, t.forecast_7day)


# ---- anomalies ------------------------------------------------------------------

def volume_anomalies(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     write: bool = True) -> DataFrame:
    """Flag stored events against the current seven-day mean; with ``write`` the
    flags are appended as anomaly log rows with new log ids."""
    t = Tables(spark, source_dir)
    flagged = anomalies.volume_anomalies(t.extraction_event, as_of)
    if not write:
        return flagged
    staged = stage(flagged, "volume_anomalies")
    first = next_id(spark, t.anomaly_log, "log_id", FIRST_IDS["anomaly_log"])
    write_parquet(anomalies.with_log_ids(staged, first), run_folder(spark, "anomaly_log_append"))
    return staged


def volume_anomalies_on_arrival(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return anomalies.volume_anomalies_on_arrival(Tables(spark, source_dir).extraction_event, as_of)


def volume_anomalies_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.volume_anomalies_replay(Tables(spark, source_dir).extraction_event)


# ---- ids, ingest and alerts ------------------------------------------------------

def assign_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return ids.assign_event_ids(t.extraction_request, t.extraction_event)


def _record(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, source_dir)
    return ingest.record_extractions(t.extraction_request, t.extraction_event, t.mine_site, t.equipment,
                                     t.crew, t.public_holidays)


def record_extractions(spark: SparkSession, source_dir: str, username: str = "svc_ingest", write: bool = True,
                       store: str | None = None) -> DataFrame:
    """Judge and store extraction calls: new events, rejected calls, one audit entry per call that reached the
    calendar and a log row per flagged event. Calls handled before keep their result and are not stored again."""
    if not write:
        return _record(spark, source_dir)["result"]
    t = _store(spark, source_dir, store, "record_extractions")
    changes.record_requests(t, username)
    t.publish()
    return t.read_or_empty("request_result", changes.REQUEST_RESULT).join(t.extraction_request, "request_seq", "left_semi")


def request_audit(spark: SparkSession, source_dir: str, username: str = "svc_ingest") -> DataFrame:
    t = Tables(spark, source_dir)
    judged = ingest.judge_requests(t.extraction_request, t.mine_site, t.equipment, t.crew, t.public_holidays)
    return ingest.request_audit(judged, username)


def site_alerts(spark: SparkSession, source_dir: str, write: bool = True) -> DataFrame:
    """Manual alerts as anomaly log rows; with ``write`` the rows and the
    rejected requests are stored under a new run folder."""
    t = Tables(spark, source_dir)
    first = next_id(spark, t.anomaly_log, "log_id", FIRST_IDS["anomaly_log"])
    rows, rejected = ingest.site_alerts(t.alert_request, first)
    if not write:
        return rows
    folder = run_folder(spark, "site_alerts")
    write_parquet(rejected, f"{folder}/rejected_alerts")
    return write_and_read(rows, f"{folder}/anomaly_log")


def load_lab_samples(spark: SparkSession, source_dir: str, write: bool = True) -> DataFrame:
    """Judge lab samples; with ``write`` store accepted and rejected samples and
    the summary with refreshed grades of the touched site-days."""
    t = Tables(spark, source_dir)
    judged = prod.judge_lab_samples(t.lab_sample, t.extraction_event)
    result = judged.select("sample_id", "status", "reason", "event_date", "site_id")
    if not write:
        return result
    folder = run_folder(spark, "load_lab_samples")
    staged = write_and_read(judged, f"{folder}/judged")
    accepted = staged.where(F.col("status") == "ACCEPTED").select(*SAMPLE_COLUMNS)
    write_parquet(accepted, f"{folder}/lab_sample")
    write_parquet(staged.where(F.col("status") == "REJECTED"), f"{folder}/rejected_samples")
    write_parquet(prod.refresh_grades(t.production_daily, accepted, t.extraction_event),
                  f"{folder}/production_daily")
    return staged.select(*result.columns)


# ---- change control -----------------------------------------------------------

def _resolve(spark: SparkSession, source_dir: str):
    t = Tables(spark, source_dir)
    st, rows = control.resolve_statements(t.event_change, t.extraction_event, t.lab_sample, t.mine_site,
                                          t.equipment, t.crew, t.public_holidays)
    return t, st, rows


def calendar_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return control.calendar_gate(t.event_change, t.public_holidays)


def apply_event_changes(spark: SparkSession, source_dir: str, write: bool = True, store: str | None = None) -> DataFrame:
    """The event table after all change statements; with ``write`` only the changed days of the stored table are
    rewritten, and the audit entries and refused statements are kept."""
    if not write:
        t, _, rows = _resolve(spark, source_dir)
        return control.applied_events(t.extraction_event, rows)
    t = _store(spark, source_dir, store, "apply_event_changes")
    changes.apply_statements(t)
    t.publish()
    return t.events.select(*EVENT_COLUMNS)


def back_out_user(spark: SparkSession, source_dir: str, username: str = "ops_admin", as_of=DEFAULT_AS_OF,
                  store: str | None = None) -> DataFrame:
    """Undo one user's change statements as if they had never been submitted, and keep everyone else's.

    All statements are judged once with and once without the user's; a statement may fare differently in the two. The
    events without them are stored; with them, only events that a statement changes are worked out. The dates on which
    the two results differ are summarised anew. Returns the events that differ: restored, removed or reverted.
    """
    t = _store(spark, source_dir, store, "back_out_user")
    source = Store(spark, run_folder(spark, "all_statements"), source_dir)
    mine = t.event_change.where(F.lower("username") == username.lower()).select("statement_id").distinct()
    judged = changes.judge_statements(source)
    kept = changes.apply_statements(t, t.event_change.join(mine, "statement_id", "left_anti"))
    touched = ([judged[2]] if judged else []) + ([kept] if kept is not None else [])
    ids = reduce(DataFrame.unionByName, touched).distinct() if touched else t.extraction_event.select("event_id").where("false")
    with_all = changes.named_events(source.extraction_event, ids)
    if judged:
        with_all = control.applied_events(with_all, judged[1])
    differing = stage(changes.differing_events(with_all, t.extraction_event, ids), "backed-out-events")
    changes.summarise_dates(t, changes.changed_dates(differing), as_of)
    t.publish()
    outcome = F.when(F.col("old").isNull(), "RESTORED").when(F.col("new").isNull(), "REMOVED").otherwise("REVERTED")
    return differing.select("event_id", outcome.alias("outcome"), "new.*")


def event_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full history of every stored event, with the statements that made each version."""
    t, _, rows = _resolve(spark, source_dir)
    return control.event_versions(t.extraction_event, rows)


def statement_audit(spark: SparkSession, source_dir: str, write: bool = True) -> DataFrame:
    """Audit entries of the change statements; with ``write`` appended to an audit folder."""
    _, st, _ = _resolve(spark, source_dir)
    out = control.statement_audit(st)
    return write_and_read(out, f"{run_folder(spark, 'statement_audit')}/audit_log") if write else out


def refused_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    _, st, _ = _resolve(spark, source_dir)
    return control.refused_statements(st)


def recent_audit(spark: SparkSession, source_dir: str, limit: int = 50) -> DataFrame:
    _, st, _ = _resolve(spark, source_dir)
    return control.recent_audit(control.statement_audit(st), limit)


# ---- nightly run ----------------------------------------------------------------

def nightly_cycle(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, write: bool = True,
                  store: str | None = None) -> DataFrame:
    """Rebuild yesterday's summary, then forecast and publish; with ``write`` both
    become one new version of the stored tables."""
    if not write:
        t = Tables(spark, source_dir)
        return fc.nightly_cycle(t.extraction_event, t.lab_sample, t.production_daily, t.forecast_7day, as_of)[1]
    t = _store(spark, source_dir, store, "nightly_cycle")
    changes.summarise_dates(t, [today_of(as_of) - dt.timedelta(days=1)], as_of)
    changes.publish_forecasts(t, as_of)
    t.publish()
    return t.forecast_7day


def run_operations(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, username: str = "svc_ingest",
                   store: str | None = None) -> DataFrame:
    """Take all waiting requests and change statements through to summaries and forecasts.

    Requests are recorded and statements applied, each date whose events differ afterwards is summarised anew, and
    forecasts are made from that summary. All of it becomes one new version of the stored tables. A second run with
    the same feeds and clock changes nothing. Returns summary and forecast figures per day and site.
    """
    t = _store(spark, source_dir, store, "run_operations")
    before = t.extraction_event
    touched = [ids for ids in (changes.record_requests(t, username), changes.apply_statements(t)) if ids is not None]
    if touched:
        ids = reduce(DataFrame.unionByName, touched).distinct()
        changes.summarise_dates(t, changes.changed_dates(changes.differing_events(before, t.extraction_event, ids)), as_of)
    changes.publish_forecasts(t, as_of)
    t.publish()
    return changes.day_figures(t.production_daily, t.forecast_7day)


# ---- continuous forms -------------------------------------------------------------

def stream_anomaly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sj.run_anomaly_summary(spark, table_path(source_dir, "anomaly_log"), run_folder(spark, "stream_anomaly_summary"))


def stream_site_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sj.run_site_alerts(spark, table_path(source_dir, "alert_request"), source_dir,
                              run_folder(spark, "stream_site_alerts"))


def stream_extractions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sj.run_extractions(spark, table_path(source_dir, "extraction_request"), source_dir,
                              run_folder(spark, "stream_extractions"))


def stream_grade_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return sj.run_grade_refresh(spark, table_path(source_dir, "lab_sample"), source_dir,
                                run_folder(spark, "stream_grade_refresh"))


def stream_daily_production(spark: SparkSession, source_dir: str) -> DataFrame:
    return sj.run_daily_production(spark, table_path(source_dir, "extraction_event"),
                                   table_path(source_dir, "lab_sample"), run_folder(spark, "stream_daily_production"))


def stream_event_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return sj.run_event_changes(spark, table_path(source_dir, "event_change"), source_dir,
                                run_folder(spark, "stream_event_changes"))


def stream_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return sj.run_volume_anomalies(spark, table_path(source_dir, "extraction_event"),
                                   run_folder(spark, "stream_volume_anomalies"))


def nightly_cycle_replay(spark: SparkSession, source_dir: str, from_date="2025-11-01", to_date="2025-11-15",
                         write: bool = True) -> DataFrame:
    """The nightly cycle for each night of a range; with ``write`` the final
    summary and forecast tables are stored."""
    t = Tables(spark, source_dir)
    summary, forecasts = fc.nightly_cycle_replay(t.extraction_event, t.lab_sample, t.production_daily,
                                                 t.forecast_7day, from_date, to_date)
    if not write:
        return forecasts
    folder = run_folder(spark, "nightly_cycle_replay")
    write_parquet(summary, f"{folder}/production_daily")
    return write_and_read(forecasts, f"{folder}/forecast_7day")


def learned_site_forecast(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.learned_site_forecast(Tables(spark, source_dir).production_daily, as_of)


def material_mix_by_site(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.material_mix_by_site(Tables(spark, source_dir).extraction_event, as_of)


def equipment_misassignment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.equipment_misassignment(t.extraction_event, t.equipment)


def grade_by_material(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.grade_by_material(t.extraction_event, t.lab_sample, as_of)


def idle_equipment_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return reports.idle_equipment_report(t.extraction_event, t.equipment, as_of)


# ---- tables side by side ------------------------------------------------------------

def alert_impact(spark: SparkSession, source_dir: str, hours: int = 24) -> DataFrame:
    """Which site alerts cost production: the site's tonnes before and after each."""
    t = Tables(spark, source_dir)
    return insights.alert_impact(t.alert_request, t.extraction_event, hours)


def production_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production figures at every level of detail, down from the grand total."""
    t = Tables(spark, source_dir)
    return insights.production_cube(t.extraction_event, t.mine_site, t.equipment)


def metal_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly tonnes and the dry metal in them, per site and material."""
    t = Tables(spark, source_dir)
    return insights.metal_account(t.extraction_event, t.lab_sample)


def late_sample_report(spark: SparkSession, source_dir: str, late_days: int = 3) -> DataFrame:
    """How many samples each lab delivers late, and which summary days changed for it."""
    t = Tables(spark, source_dir)
    return insights.late_sample_report(t.lab_sample, t.extraction_event, t.production_daily, late_days)


def crew_shift_tonnage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly tonnes per crew and shift."""
    t = Tables(spark, source_dir)
    return insights.crew_shift_tonnage(t.extraction_event, t.crew)


def site_incidents(spark: SparkSession, source_dir: str, gap_hours: int = 6) -> DataFrame:
    """Bursts of anomaly and alert log rows per site, each to be looked into once."""
    t = Tables(spark, source_dir)
    return insights.site_incidents(t.anomaly_log, t.extraction_event, gap_hours)


def month_end_restatement(spark: SparkSession, source_dir: str, close_days: int = 5) -> DataFrame:
    """How each month's figures have changed since the month was closed."""
    return insights.month_end_restatement(event_versions(spark, source_dir), Tables(spark, source_dir).lab_sample, close_days)


def lab_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labs that read higher or lower than others for the same events."""
    return insights.lab_agreement(Tables(spark, source_dir).lab_sample)


def equipment_stoppages(spark: SparkSession, source_dir: str, factor: float = 8) -> DataFrame:
    """Unusually long standstills of each machine, with the site alerts that fell into them."""
    t = Tables(spark, source_dir)
    return insights.equipment_stoppages(t.extraction_event, t.equipment, t.alert_request, factor)


def grade_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated assay grades for all events, most of which no lab has sampled."""
    t = Tables(spark, source_dir)
    return insights.grade_estimates(t.extraction_event, t.lab_sample)
