"""Hand-built cases for the rules that are easy to get wrong."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.functions.columns import deviation_details, round_ratio_half_up
from oreline.operators import anomalies, control, forecast, ids, ingest, production, reports
from oreline.schemas import EXTRACTION_EVENT, FORECAST_7DAY, PRODUCTION_DAILY

TS = dt.datetime
DAY = dt.date


def events(spark, rows):
    """rows: (event_id, site_id, event_time, tonnes); other columns filled in."""
    full = [(i, s, 100 + s, 201, t, None if q is None else D(str(q)), "iron ore", None, "op1")
            for i, s, t, q in rows]
    return spark.createDataFrame(full, EXTRACTION_EVENT)


def samples(spark, rows):
    schema = "sample_id bigint, event_id bigint, assay_grade decimal(6,4), moisture_pct decimal(5,2), " \
             "received_time timestamp_ntz, lab_technician string"
    return spark.createDataFrame([(s, e, None if g is None else D(str(g)), None, None, "lab-1") for s, e, g in rows],
                                 schema)


def daily(spark, rows):
    return spark.createDataFrame([(d, s, None if t is None else D(str(t)), D("0"), TS(2025, 1, 1)) for d, s, t in rows],
                                 PRODUCTION_DAILY)


def test_seven_day_mean_bounds_and_empty_sites(spark):
    ev = events(spark, [(1, 1, TS(2025, 11, 7, 23, 59, 59), 10), (2, 1, TS(2025, 11, 8), 20),
                        (3, 1, TS(2025, 11, 26), 40), (3, 1, TS(2025, 11, 26), 40),
                        (4, 2, TS(2025, 11, 10), None)])
    sites = spark.createDataFrame([(1,), (2,), (3,)], "site_id bigint")
    got = {r.site_id: (r.events, r.avg_tonnes) for r in reports.site_7day_avg(sites, ev).collect()}
    assert got == {1: (2, 30.0), 2: (0, 0.0), 3: (0, 0.0)}


def test_arrival_scoring_thresholds_and_messages(spark):
    day = TS(2025, 11, 12, 8)
    ev = events(spark, [(1, 1, day, 70), (2, 1, day, 130),
                        (10, 2, day, 100), (11, 2, day, 100), (12, 2, day, 200),
                        (20, 3, day, 10), (21, 3, day, 10), (22, 3, day, 10), (23, 3, day, 130),
                        (30, 4, day, 100), (31, 4, TS(2025, 10, 1), 140)])
    got = {r.event_id: r.details for r in anomalies.volume_anomalies_on_arrival(ev).collect()}
    assert 2 not in got                      # exactly 30% is not flagged
    assert got[12] == "Deviation  50.00% from 7-day avg"
    assert got[23] == "Deviation ######% from 7-day avg"
    assert 1 not in got and 10 not in got    # a site's first in-window event
    assert got[31] == "Deviation  40.00% from 7-day avg"  # back-dated: compared, not counted


def test_daily_summary_pairs_grades_and_rounding(spark):
    ev = events(spark, [(1, 1, TS(2025, 11, 14, 9), 100), (2, 1, TS(2025, 11, 14, 10), 50),
                        (3, 2, TS(2025, 11, 14, 11), 10), (4, 2, TS(2025, 11, 14, 12), 10)])
    sm = samples(spark, [(1, 1, 2), (2, 1, 4), (3, 3, "1.0001"), (4, 4, "1.0002"), (5, 4, -1), (5, 4, -1)])
    rows = {r.site_id: r for r in production.daily_production(ev, sm).collect()}
    assert (rows[1].total_tonnes, rows[1].avg_grade) == (D("250.000"), D("3.0000"))
    assert rows[2].avg_grade == D("1.0002")
    once = {r.site_id: r for r in production.daily_production(ev, sm, count_events_once=True).collect()}
    assert once[1].total_tonnes == D("150.000") and once[1].avg_grade == D("3.0000")


def test_replacing_a_slice_clears_days_without_events(spark):
    stored = daily(spark, [(DAY(2025, 11, 14), 1, 5), (DAY(2025, 11, 14), 2, 7), (DAY(2025, 11, 10), 1, 3)])
    fresh = daily(spark, [(DAY(2025, 11, 14), 1, 9)])
    got = sorted((r.report_date, r.site_id, r.total_tonnes) for r in
                 production.replace_daily_slice(stored, fresh, "2025-11-14", "2025-11-14").collect())
    assert got == [(DAY(2025, 11, 10), 1, D("3.000")), (DAY(2025, 11, 14), 1, D("9.000"))]


def test_refresh_never_adds_rows(spark):
    stored = daily(spark, [(DAY(2025, 11, 14), 1, 5)])
    ev = events(spark, [(1, 1, TS(2025, 11, 14, 9), 100), (2, 2, TS(2025, 11, 14, 9), 100)])
    sm = samples(spark, [(1, 1, 2), (2, 2, 4), (3, 99, 5)])
    got = production.refresh_grades(stored, sm, ev).collect()
    assert [(r.site_id, r.avg_grade, r.total_tonnes) for r in got] == [(1, D("2.0000"), D("5.000"))]


def test_forecast_weights_history_and_nulls(spark):
    rows = [(DAY(2025, 11, 10), 1, 300), (DAY(2025, 11, 5), 1, 200), (DAY(2025, 11, 1), 1, 100)]
    rows += [(DAY(2025, 10, 1) + dt.timedelta(days=k), 2, 100) for k in range(14)] + [(DAY(2025, 9, 1), 2, 9999)]
    rows += [(DAY(2025, 11, 10), 3, 100), (DAY(2025, 11, 9), 3, None)]
    got = forecast.forecast_7day(daily(spark, rows)).collect()
    by_site = {}
    for r in got:
        by_site.setdefault(r.site_id, set()).add((r.predicted_tonnes))
    assert by_site == {1: {D("233.333")}, 2: {D("100.000")}, 3: {None}}
    dates = sorted({r.forecast_date for r in got})
    assert dates[0] == DAY(2025, 11, 16) and dates[-1] == DAY(2025, 11, 22)


def test_publish_keeps_sites_without_history(spark):
    stored = spark.createDataFrame([(DAY(2025, 11, 20), 9, D("1"), TS(2025, 11, 1)),
                                    (DAY(2025, 11, 20), 1, D("2"), TS(2025, 11, 1)),
                                    (DAY(2025, 11, 10), 1, D("3"), TS(2025, 11, 1))], FORECAST_7DAY)
    hist = daily(spark, [(DAY(2025, 11, 10), 1, 50)])
    out = forecast.publish_forecast(stored, forecast.forecast_7day(hist), hist).collect()
    keys = {(r.forecast_date, r.site_id): r.predicted_tonnes for r in out}
    assert keys[(DAY(2025, 11, 20), 9)] == D("1.000") and keys[(DAY(2025, 11, 10), 1)] == D("3.000")
    assert keys[(DAY(2025, 11, 20), 1)] == D("50.000") and len(keys) == 9


def test_calendar_gate_reasons(spark):
    changes = spark.createDataFrame(
        [(1, TS(2025, 11, 14, 10), "u", "UPDATE", 1), (2, TS(2025, 11, 15, 10), "u", "UPDATE", 1),
         (3, TS(2025, 11, 16, 10), "u", "UPDATE", 1), (4, None, "u", "UPDATE", 1)],
        "statement_id bigint, submitted_at timestamp_ntz, username string, op string, event_id bigint")
    holidays = spark.createDataFrame([(DAY(2025, 11, 16), "made-up holiday")], "holiday_date date, description string")
    got = {r.statement_id: (r.allowed, r.reason) for r in control.calendar_gate(changes, holidays).collect()}
    assert got == {1: (False, "WEEKDAY"), 2: (True, None), 3: (False, "HOLIDAY"), 4: (False, "NO_TIME")}


def test_utilisation_capacity_cases(spark):
    ev = events(spark, [(1, 1, TS(2025, 11, 1), 1800), (2, 2, TS(2025, 11, 1), 45), (3, 3, TS(2025, 11, 1), 5)])
    equipment = spark.createDataFrame([(101, "a", 120), (102, "b", None), (103, "c", 0)],
                                      "equip_id bigint, equip_name string, capacity_tonnes int") \
        .withColumn("capacity_tonnes", F.col("capacity_tonnes").cast("decimal(12,3)"))
    got = {r.equip_id: r.est_util_pct for r in reports.equipment_utilization(ev, equipment).collect()}
    assert got == {101: D("50.00"), 102: D("150.00"), 103: None}


def test_top_crews_null_total_first(spark):
    rows = [(i, 1, TS(2025, 11, 10), q) for i, q in enumerate([5, 10, 20, 30, 40], start=1)]
    ev = events(spark, rows).withColumn("crew_id", F.col("event_id") + 200)
    ev = ev.unionByName(events(spark, [(99, 1, TS(2025, 11, 10), None)]).withColumn("crew_id", F.lit(299).cast("bigint")))
    crew = spark.createDataFrame([(200 + i, f"crew {i}") for i in [1, 2, 3, 4, 5, 99]], "crew_id bigint, crew_name string")
    got = [r.crew_id for r in reports.top_crews(ev, crew).collect()]
    assert got == [299, 205, 204, 203, 202]


def test_site_alert_details_and_rejects(spark):
    alerts = spark.createDataFrame(
        [(1, TS(2025, 11, 1), 2, "EQUIPMENT_FAULT", None), (2, TS(2025, 11, 2), None, "x", "m"),
         (3, TS(2025, 11, 3), 2, "T" * 51, "m"), (4, TS(2025, 11, 4), 2, "x", "é" * 2100)],
        "request_seq bigint, submitted_at timestamp_ntz, site_id bigint, alert_type string, message string")
    rows, rejected = ingest.site_alerts(alerts, 9000)
    got = {r.request_seq: (r.log_id, r.details) for r in rows.collect()}
    assert got == {1: (9000, "Site 2: "), 2: (9001, "Site : m")}
    assert sorted(r.request_seq for r in rejected.collect()) == [3, 4]


def test_negative_tonnes_beat_the_calendar(spark):
    schema = ("request_seq bigint, submitted_at timestamp_ntz, site_id bigint, equip_id bigint, crew_id bigint, "
              "event_time timestamp_ntz, quantity_tonnes decimal(18,6), material_type string, recorded_by string")
    reqs = spark.createDataFrame(
        [(1, TS(2025, 11, 10, 9), 1, 101, 201, TS(2025, 11, 10), D("-0.0004"), "", "op"),
         (2, TS(2025, 11, 15, 9), 1, 101, 201, None, None, "gold ore", ""),
         (3, TS(2025, 11, 15, 9, 30), 1, 101, 999, TS(2025, 11, 15), D("1"), None, None)], schema)
    sites = spark.createDataFrame([(1,)], "site_id bigint")
    equipment = spark.createDataFrame([(101,)], "equip_id bigint")
    crew = spark.createDataFrame([(201,)], "crew_id bigint")
    holidays = spark.createDataFrame([], "holiday_date date, description string")
    out = ingest.record_extractions(reqs, events(spark, []), sites, equipment, crew, holidays, first_event_id=1000)
    got = {r.request_seq: (r.status, r.reason, r.event_id, r.flagged) for r in out["result"].collect()}
    assert got == {1: ("REJECTED", "NEGATIVE_QUANTITY", None, None), 2: ("ACCEPTED", None, 1000, False),
                   3: ("REJECTED", "CONSTRAINT", None, None)}
    audit = {r.request_seq: r.status for r in ingest.request_audit(out["judged"]).collect()}
    assert audit == {2: "ALLOWED"}


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(D("1"), 8), (D("5"), 2), (D("-5"), 2), (D("2.0003"), 2)],
                               "n decimal(10,4), d bigint")
    got = [r.v for r in df.select(round_ratio_half_up(F.col("n"), F.col("d"), 2, T.DecimalType(10, 2)).alias("v")).collect()]
    assert got == [D("0.13"), D("2.50"), D("-2.50"), D("1.00")]
    msg = spark.createDataFrame([(D("45.100"), D("100.000"))], "g decimal(12,3), s decimal(12,3)")
    assert msg.select(deviation_details(F.col("g"), F.col("s"))).first()[0] == "Deviation  45.10% from 7-day avg"


def test_dense_ids_equal_a_global_row_number(spark):
    rng = random.Random(7)
    rows = [(i, TS(2025, 11, 1) + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz")
    got = ids.dense_ids(df, [F.col("ts"), F.col("k")], 10, "id")
    expected = {k: 10 + n for n, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.k: r.id for r in got.collect()} == expected


def test_dense_ids_of_rows_that_share_a_time(spark):
    df = spark.range(0, 1000, 1, 4).select(F.col("id").alias("k"), F.lit(TS(2025, 11, 1)).alias("ts"))
    got = ids.dense_ids(df, [F.col("ts"), F.col("k").desc()], 5, "id")
    assert {r.k: r.id for r in got.collect()} == {k: 5 + 999 - k for k in range(1000)}


@pytest.mark.parametrize("seed", [1, 2])
def test_arrival_window_totals_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        rows.append((rng.randrange(1, 100000), rng.choice([1, 1, 1, 2, 3]),
                     DAY(2025, 11, 1) + dt.timedelta(days=rng.randrange(0, 40)), D(rng.randrange(1, 500))))
    uniq = {r[0]: r for r in rows}.values()
    df = spark.createDataFrame(list(uniq), "event_id bigint, site_id bigint, day date, quantity_tonnes decimal(12,3)")
    got = {r.event_id: (r.S, r.N) for r in anomalies.arrival_window_totals(df).collect()}
    for e in uniq:
        xs = [x for x in uniq if x[1] == e[1] and x[0] <= e[0] and x[2] >= e[2] - dt.timedelta(days=7)]
        assert got[e[0]] == (sum(x[3] for x in xs), len(xs))


def test_arrival_window_totals_mostly_in_order(spark):
    rng = random.Random(11)
    rows, day = [], DAY(2025, 10, 1)
    for i in range(1, 600):
        if rng.random() < 0.3:
            day += dt.timedelta(days=1)
        late = rng.random() < 0.05
        d = day - dt.timedelta(days=rng.randrange(1, 20)) if late else day
        rows.append((i * 3, rng.choice([1, 1, 2]), d, D(rng.randrange(1, 300))))
    df = spark.createDataFrame(rows, "event_id bigint, site_id bigint, day date, quantity_tonnes decimal(12,3)")
    got = {r.event_id: (r.S, r.N) for r in anomalies.arrival_window_totals(df, block=64).collect()}
    for e in rows:
        xs = [x for x in rows if x[1] == e[1] and x[0] <= e[0] and x[2] >= e[2] - dt.timedelta(days=7)]
        assert got[e[0]] == (sum(x[3] for x in xs), len(xs))


def test_late_events_are_summed_by_day_before_they_are_compared(spark, monkeypatch):
    compared = []
    totals = anomalies.earlier_run_totals
    monkeypatch.setattr(anomalies, "earlier_run_totals", lambda runs, days: compared.append(runs.count()) or totals(runs, days))
    # six sources hand in the same forty days one after the other, so that five sixths of the events are late
    rows = [(i, 1, DAY(2025, 10, 1) + dt.timedelta(days=i % 1200 // 30), D(i % 97)) for i in range(7200)]
    df = spark.createDataFrame(rows, "event_id bigint, site_id bigint, day date, quantity_tonnes decimal(12,3)")
    got = {r.event_id: (r.S, r.N) for r in anomalies.arrival_window_totals(df).collect()}
    for e in rows[::173]:
        xs = [x for x in rows if x[0] <= e[0] and x[2] >= e[2] - dt.timedelta(days=7)]
        assert got[e[0]] == (sum(x[3] for x in xs), len(xs))
    assert compared[0] < len(rows) / 10


def test_conform_table_rounds_cuts_and_fills(spark):
    from oreline.operators.quality import conform_table
    from oreline.schemas import EXTRACTION_EVENT

    raw = spark.createDataFrame(
        [(1, "5", D("1.0005"), TS(2025, 11, 1, 8, 0, 1, 999999), ""),
         (2, "x", D("123456789012.5"), None, "op")],
        "event_id bigint, site_id string, quantity_tonnes decimal(18,4), event_time timestamp_ntz, recorded_by string")
    got = {r.event_id: r for r in conform_table(raw, EXTRACTION_EVENT, TS(2025, 11, 15, 12)).collect()}
    assert got[1].quantity_tonnes == D("1.001") and got[1].event_time == TS(2025, 11, 1, 8, 0, 1)
    assert got[1].recorded_by is None and got[1].site_id == 5 and got[1].conform_errors == []
    assert got[2].conform_errors == ["site_id", "quantity_tonnes"] and got[2].event_time is None
    no_time = conform_table(raw.drop("event_time"), EXTRACTION_EVENT, TS(2025, 11, 15, 12)).first()
    assert no_time.event_time == TS(2025, 11, 15, 12)


def test_audit_entries_stamp_ids_time_and_user(spark):
    entries = spark.createDataFrame(
        [(2, TS(2025, 11, 2), "DML", "MINE_SITE", "rows=1", "ALLOWED", "ok"),
         (1, TS(2025, 11, 1), "DML", "CREW", "rows=2", "ALLOWED", "ok"),
         (3, None, "BATCH_CHECK", "CREW", None, "DENIED", "no")],
        "k bigint, audit_time timestamp_ntz, operation string, table_name string, row_id string, "
        "status string, details string")
    got = control.audit_entries(entries, "audit_time", "k", 4000, username="made-up user").collect()
    assert sorted((r.k, r.audit_id) for r in got) == [(1, 4001), (2, 4002), (3, 4000)]
    assert {r.username for r in got} == {"made-up user"}
    clock = control.audit_entries(entries, "audit_time", "k", 1, as_of=TS(2025, 11, 15, 12)).collect()
    assert {r.audit_time for r in clock} == {TS(2025, 11, 15, 12)} and all(r.username for r in clock)
