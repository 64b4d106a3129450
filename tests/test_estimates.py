"""Jobs whose results are estimates: tolerance against exact answers, model against a direct fit."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from oreline.operators import forecast, insights
from oreline.plans import queries
from tests.compare import duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    got = {r.site_id: r for r in queries.approx_tonnage_quantiles(spark, str(folder)).collect()}
    values = duck(folder, """SELECT site_id, quantity_tonnes FROM (SELECT DISTINCT * FROM extraction_event)
                             WHERE event_time >= TIMESTAMP '2025-10-16 00:00:00' AND quantity_tonnes IS NOT NULL""")
    per_site = {}
    for site, q in values:
        per_site.setdefault(site, []).append(q)
    assert set(got) == set(per_site)
    for site, qs in per_site.items():
        qs.sort()
        n = len(qs)
        assert got[site].events == n
        slack = max(1, math.floor(0.01 * n))
        for value, p in [(got[site].p50, 0.5), (got[site].p95, 0.95)]:
            ranks = [i + 1 for i, v in enumerate(qs) if v == value]
            target = math.ceil(p * n)
            assert ranks and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_operators_within_tolerance(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    got = {(r.site_id, r.event_date): r.operators for r in queries.approx_distinct_operators(spark, str(folder)).collect()}
    exact = {(s, d): n for s, d, n in duck(folder, """SELECT site_id, CAST(event_time AS DATE), count(DISTINCT recorded_by)
                                                      FROM extraction_event WHERE event_time IS NOT NULL GROUP BY 1, 2""")}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.05 * n)


def test_learned_forecast_matches_a_direct_fit_and_beats_zero(spark, data_dir):
    folder = data_dir / "sf0.01"
    as_of = dt.datetime(2025, 11, 1, 12)
    got = queries.learned_site_forecast(spark, str(folder), as_of=as_of).collect()
    rows = duck(folder, """SELECT site_id, report_date, total_tonnes FROM production_daily
                           WHERE total_tonnes IS NOT NULL AND report_date <= DATE '2025-11-01'""")
    by_site = {}
    for site, day, total in rows:
        by_site.setdefault(site, []).append(((day - dt.date(2025, 11, 1)).days, float(total)))
    for r in got:
        x, y = map(np.array, zip(*by_site[r.site_id]))
        slope = np.polyfit(x, y, 1)[0]
        assert r.trend_per_day == pytest.approx(slope, rel=1e-6, abs=1e-6)
    actual = {(s, d): float(t) for s, d, t in duck(folder, """SELECT site_id, report_date, total_tonnes FROM production_daily
                 WHERE report_date BETWEEN DATE '2025-11-02' AND DATE '2025-11-08' AND total_tonnes IS NOT NULL""")}
    errors = [abs(float(r.predicted_tonnes) - actual[(r.site_id, r.forecast_date)])
              for r in got if (r.site_id, r.forecast_date) in actual]
    baseline = [abs(actual[(r.site_id, r.forecast_date)]) for r in got if (r.site_id, r.forecast_date) in actual]
    assert errors and np.mean(errors) < np.mean(baseline)


def test_sites_with_few_totals_are_forecast_by_their_mean(spark):
    rows = [(1, dt.date(2025, 11, 10), 40), (2, dt.date(2025, 11, 10), 10), (2, dt.date(2025, 11, 12), 30)]
    daily = spark.createDataFrame(rows, "site_id bigint, report_date date, total_tonnes int")
    got = forecast.learned_site_forecast(daily, dt.datetime(2025, 11, 15, 12)).collect()
    assert len(got) == 14
    assert {(r.site_id, float(r.predicted_tonnes)) for r in got} == {(1, 40.0), (2, 20.0)}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_grade_estimates_beat_the_mean(spark, data_dir, folder_name):
    rows = queries.grade_estimates(spark, str(data_dir / folder_name)).collect()
    assert len({r.event_id for r in rows}) == len(rows) and all(0 <= r.estimated_grade <= 100 for r in rows)
    assayed = [(r.assayed_grade, r.estimated_grade) for r in rows if r.assayed_grade is not None]
    mean = sum(a for a, _ in assayed) / len(assayed)
    assert sum((a - e) ** 2 for a, e in assayed) < 0.8 * sum((a - mean) ** 2 for a, _ in assayed)


def test_grade_estimate_ignores_its_own_samples(spark):
    events = spark.createDataFrame([(i, i % 3 or None, 7, "Tin" if i % 2 else None) for i in range(1, 9)],
                                   "event_id bigint, site_id bigint, equip_id bigint, material_type string")

    def estimates(own):
        samples = spark.createDataFrame([(1, 1, own), (2, 2, 3.3), (3, 5, 4.7), (4, 5, 400.0), (5, 99, 1.0)], "sample_id bigint, event_id bigint, assay_grade double")
        return {r.event_id: r.estimated_grade for r in insights.grade_estimates(events, samples.withColumn("assay_grade", F.col("assay_grade").cast("decimal(9,4)"))).collect()}

    low, high = estimates(0.1), estimates(99.7)
    assert low[1] == high[1] and low[3] < high[3] and None not in low.values()
    alone = spark.createDataFrame([(1, 1, None)], "sample_id bigint, event_id bigint, assay_grade decimal(9,4)")
    assert {r.estimated_grade for r in insights.grade_estimates(events, alone).collect()} == {None}
