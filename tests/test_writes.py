"""Jobs that store results: side outputs agree, re-runs write the same tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from oreline.plans import expected_sql, queries
from oreline.sources.store import Store
from oreline.sources.tables import Tables
from tests.compare import assert_same, duck, rows_of


def contents(folder) -> dict:
    """Every file of a store with its time of writing."""
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()}


def test_daily_production_rerun_writes_the_same_table(spark, data_dir, tmp_path):
    folder, store = str(data_dir / "sf0.01"), str(tmp_path / "store")
    queries.daily_production(spark, folder, store=store)
    first = rows_of(Tables(spark, store).production_daily)
    queries.daily_production(spark, folder, store=store)
    second = Tables(spark, store).production_daily
    assert_same(first, rows_of(second))
    day = second.where(F.col("report_date") == "2025-11-14").count()
    assert day == queries.daily_production(spark, folder, write=False).count()


def test_record_extractions_side_outputs_agree(spark, data_dir, tmp_path):
    folder, store = str(data_dir / "sf0.01"), str(tmp_path / "store")
    result = queries.record_extractions(spark, folder, store=store)
    before, out = Tables(spark, folder), Tables(spark, store)
    accepted = result.where(F.col("status") == "ACCEPTED")
    assert out.extraction_event.count() == before.extraction_event.count() + accepted.count()
    gate = result.where(F.col("reason") == "GATE_CLOSED").count()
    assert out.audit_log.count() == accepted.count() + gate
    logs = out.anomaly_log
    assert logs.count() == before.anomaly_log.count() + accepted.where(F.col("flagged")).count()
    assert logs.select("log_id").distinct().count() == logs.count()
    assert out.rejected_request.count() == result.where(F.col("status") == "REJECTED").count()


def test_recording_the_same_requests_again_adds_nothing(spark, data_dir, tmp_path):
    folder, store = str(data_dir / "sf0.001"), str(tmp_path / "store")
    first = rows_of(queries.record_extractions(spark, folder, store=store))
    files = contents(store)
    assert_same(rows_of(queries.record_extractions(spark, folder, store=store)), first)
    assert contents(store) == files


@pytest.mark.parametrize("name", ["refresh_grades", "publish_forecast", "replace_daily_slice"])
def test_stored_result_equals_the_plain_one_and_other_days_keep_their_files(spark, data_dir, tmp_path, name):
    folder, store = str(data_dir / "sf0.01"), str(tmp_path / "store")
    job = getattr(queries, name)
    stored = rows_of(job(spark, folder, store=store))
    assert_same(stored, rows_of(job(spark, folder, write=False)))
    files = contents(store)
    assert_same(rows_of(job(spark, folder, store=store)), stored)
    assert files.items() <= contents(store).items()
    if name != "replace_daily_slice":
        assert contents(store) == files


def test_history_load_accounts_for_every_event(spark, data_dir):
    folder = str(data_dir / "odd")
    loaded = {r.event_id for r in queries.load_extraction_history(spark, folder).select("event_id").collect()}
    rules = {r.event_id for r in queries.validate_extraction_events(spark, folder).select("event_id").collect()}
    orphans = {int(r.child_key) for r in queries.check_foreign_keys(spark, folder)
               .where(F.col("child_table") == "extraction_event").select("child_key").collect()}
    every = {r.event_id for r in spark.read.parquet(f"{folder}/extraction_event.parquet").select("event_id").collect()}
    assert loaded | rules | orphans == every
    assert not loaded & (rules | orphans)


def test_apply_event_changes_stores_audit_and_refusals(spark, data_dir, tmp_path):
    folder, store = str(data_dir / "sf0.01"), str(tmp_path / "store")
    result = queries.apply_event_changes(spark, folder, store=store)
    assert_same(rows_of(result), rows_of(queries.apply_event_changes(spark, folder, write=False)))
    out = Tables(spark, store)
    gate = queries.calendar_gate(spark, folder)
    statements = gate.count()
    denied = gate.where(~F.col("allowed")).count()
    constraint = out.refused_statement.where(F.col("reason") != "GATE_CLOSED").count()
    assert out.audit_log.count() == statements - constraint
    assert out.audit_log.where(F.col("status") == "DENIED").count() == denied
    files = contents(store)
    queries.apply_event_changes(spark, folder, store=store)
    assert contents(store) == files


@pytest.mark.parametrize("folder_name, sites_aside", [("odd", 0), ("sf0.001", 1)])
def test_initial_load_sets_whole_rows_aside(spark, data_dir, tmp_path, folder_name, sites_aside):
    folder, store = str(data_dir / folder_name), str(tmp_path / "store")
    result = queries.initial_load(spark, folder, store=store)
    assert_same(rows_of(result), duck(data_dir / folder_name, expected_sql("initial_load")))
    raw, out = Tables(spark, folder), Tables(spark, store)
    sites = {r.site_id for r in out.mine_site.collect()}
    assert {r.site_id for r in result.select("site_id").distinct().collect()} <= sites
    assert {r.site_id for r in out.equipment.select("site_id").distinct().collect()} <= sites
    for name in ["mine_site", "equipment", "crew", "public_holidays"]:
        aside = out.read(f"{name}_set_aside")
        assert out.read(name).count() + aside.count() == raw.read(name).count()
        assert aside.where(F.size("rules") == 0).count() == 0 and aside.columns == [*raw.read(name).columns, "rules"]
    assert out.mine_site_set_aside.count() == sites_aside
    assert (out.equipment_set_aside.where(F.array_contains("rules", "SITE_SET_ASIDE")).count() > 0) == (sites_aside > 0)
    for name, key in [("extraction_event", "event_id"), ("lab_sample", "sample_id")]:
        loaded, aside = ({r[0] for r in t.select(key).collect()} for t in (out.read(name), out.read(f"{name}_set_aside")))
        assert loaded | aside == {r[0] for r in raw.read(name).select(key).collect()} and not loaded & aside


def test_backing_out_a_user_rewrites_the_events_once(spark, data_dir, monkeypatch):
    written = []
    replace = Store.replace_days
    monkeypatch.setattr(Store, "replace_days", lambda self, name, *args: (written.append(name), replace(self, name, *args))[1])
    assert queries.back_out_user(spark, f"{data_dir}/sf0.01").count() > 0
    assert written.count("extraction_event") == 1
