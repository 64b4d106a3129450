"""Dashboard questions over the stored summary, events, forecasts and logs.

Look-back windows start at midnight ``today - n`` and have no upper bound, so
rows dated after the clock count. Aggregations group on ids first and join the
(small) master tables afterwards, so the fact side shuffles only
partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.functions.columns import (
    VOLUME_DEVIATION,
    as_of_literal,
    date_literal,
    day_start,
    round_ratio_half_up,
    today_of,
)
from oreline.schemas import DEFAULT_AS_OF
from oreline.sources.tables import unique_events


def _since(days: int, as_of) -> dt.date:
    return today_of(as_of) - dt.timedelta(days=days)


def production_trend(daily: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Tonnes per (day, site) from the stored summary since ``today - days``."""
    start = date_literal(_since(days, as_of))
    return (daily.where(F.col("report_date") >= start)
            .groupBy("report_date", "site_id")
            .agg(F.sum("total_tonnes").cast(T.DecimalType(24, 3)).alias("total"))
            .orderBy(F.col("report_date").asc_nulls_last(), F.col("site_id").asc_nulls_last()))


def production_by_site(daily: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Stored tonnes per site since ``today - days``, largest first (NULL first)."""
    start = date_literal(_since(days, as_of))
    return (daily.where(F.col("report_date") >= start)
            .groupBy("site_id")
            .agg(F.sum("total_tonnes").cast(T.DecimalType(24, 3)).alias("total_30d"))
            .orderBy(F.col("total_30d").desc_nulls_first(), F.col("site_id").asc_nulls_last()))


def forecast_vs_actual_all_sites(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Each stored forecast beside the stored total of the same site and day."""
    actual = daily.select("site_id", F.col("report_date").alias("forecast_date"),
                          F.col("total_tonnes").alias("actual"))
    return (forecast.select("site_id", "forecast_date", "predicted_tonnes")
            .join(actual, ["site_id", "forecast_date"], "left")
            .select("site_id", "forecast_date",
                    F.col("predicted_tonnes").cast(T.DecimalType(14, 3)),
                    F.col("actual").cast(T.DecimalType(14, 3))))


def forecast_vs_actual(forecast: DataFrame, daily: DataFrame, site_id: int = 1) -> DataFrame:
    """One site's stored forecasts beside its stored actuals, by date."""
    site = F.lit(site_id).cast("bigint")
    both = forecast_vs_actual_all_sites(forecast.where(F.col("site_id") == site),
                                        daily.where(F.col("site_id") == site))
    return (both.select("forecast_date", "predicted_tonnes", "actual")
            .orderBy(F.col("forecast_date").asc_nulls_last()))


def top_crews(events: DataFrame, crew: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14,
              limit: int = 5) -> DataFrame:
    """The crews with the most tonnes since ``today - days``; all-NULL totals rank first."""
    start = day_start(_since(days, as_of))
    per_crew = (unique_events(events.select("event_id", "crew_id", "event_time", "quantity_tonnes")
                              .where(F.col("event_time") >= start))
                .groupBy("crew_id")
                .agg(F.sum("quantity_tonnes").cast(T.DecimalType(22, 3)).alias("total")))
    names = crew.select("crew_id", "crew_name")
    return (per_crew.join(names, "crew_id", "inner")
            .select("crew_id", "crew_name", "total")
            .orderBy(F.col("total").desc_nulls_first(), F.col("crew_id").asc())
            .limit(limit))


def equipment_utilization(events: DataFrame, equipment: DataFrame, as_of=DEFAULT_AS_OF,
                          days: int = 30) -> DataFrame:
    """Tonnes per machine over the window against ``capacity * days``, in percent.

    A NULL capacity counts as 1 t/day; a zero capacity gives NULL instead of
    failing. Idle machines (no events in the window) have no row.
    """
    start = day_start(_since(days, as_of))
    per_machine = (unique_events(events.select("event_id", "equip_id", "event_time", "quantity_tonnes")
                                 .where(F.col("event_time") >= start))
                   .groupBy("equip_id")
                   .agg(F.sum("quantity_tonnes").cast(T.DecimalType(22, 3)).alias("total_30d")))
    machines = equipment.select("equip_id", "equip_name", "capacity_tonnes")
    capacity = F.coalesce(F.col("capacity_tonnes"), F.lit(1).cast(T.DecimalType(12, 3)))
    pct = round_ratio_half_up(F.col("total_30d") * F.lit(100), capacity * F.lit(days), 2,
                              T.DecimalType(20, 2))
    return (per_machine.join(machines, "equip_id", "inner")
            .select("equip_id", "equip_name", "total_30d",
                    F.col("capacity_tonnes").cast(T.DecimalType(12, 3)),
                    pct.alias("est_util_pct"))
            .orderBy(F.col("est_util_pct").desc_nulls_first(), F.col("equip_id").asc()))


def anomaly_summary(anomaly_log: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Log rows per type since ``as_of - days`` (time of day kept)."""
    start = as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (anomaly_log.where(F.col("log_time") >= start)
            .groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("cnt")))


def forecast_accuracy_by_site(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean absolute error, bias and mean absolute percentage error per site."""
    pairs = (forecast.where(F.col("predicted_tonnes").isNotNull())
             .select("site_id", "forecast_date", "predicted_tonnes")
             .join(daily.where(F.col("total_tonnes").isNotNull())
                   .select("site_id", F.col("report_date").alias("forecast_date"), "total_tonnes"),
                   ["site_id", "forecast_date"], "inner"))
    err = F.col("predicted_tonnes") - F.col("total_tonnes")
    pct = F.when(F.col("total_tonnes") > 0,
                 F.abs(err).cast("double") / F.col("total_tonnes").cast("double") * F.lit(100.0))
    return (pairs.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.abs(err).cast("double")).alias("mean_abs_error"),
                 F.avg(err.cast("double")).alias("bias"),
                 F.avg(pct).alias("mean_abs_pct_error")))


def site_7day_avg(sites: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Mean tonnes per event of each site since midnight ``today - days``.

    No upper bound, NULL tonnes skipped, 0 when the site has no such events.
    """
    per_site = site_window_totals(events, as_of, days)
    return (sites.select("site_id").distinct()
            .join(per_site, "site_id", "left")
            .select("site_id",
                    F.coalesce(F.col("events"), F.lit(0).cast("bigint")).alias("events"),
                    F.coalesce(F.col("tonnes_sum"), F.lit(0).cast(T.DecimalType(22, 3))).alias("tonnes_sum"))
            .withColumn("avg_tonnes",
                        F.when(F.col("events") > 0,
                               F.col("tonnes_sum").cast("double") / F.col("events").cast("double"))
                        .otherwise(F.lit(0.0))))


def site_window_totals(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """(site_id, events, tonnes_sum) over non-NULL tonnes since midnight ``today - days``."""
    start = day_start(_since(days, as_of))
    recent = unique_events(events.select("event_id", "site_id", "event_time", "quantity_tonnes")
                           .where((F.col("event_time") >= start) & F.col("quantity_tonnes").isNotNull()))
    return (recent.groupBy("site_id")
            .agg(F.count("quantity_tonnes").alias("events"),
                 F.sum("quantity_tonnes").cast(T.DecimalType(22, 3)).alias("tonnes_sum")))


def site_scorecard(sites: DataFrame, daily: DataFrame, events: DataFrame, anomaly_log: DataFrame,
                   forecast: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per site: 30-day stored tonnes, 7-day mean, recent anomalies, tomorrow's forecast."""
    today = today_of(as_of)
    totals = (daily.where(F.col("report_date") >= date_literal(today - dt.timedelta(days=30)))
              .groupBy("site_id")
              .agg(F.sum("total_tonnes").cast(T.DecimalType(24, 3)).alias("total_30d")))
    means = site_7day_avg(sites, events, as_of).select("site_id", F.col("avg_tonnes").alias("avg_7d"))
    log_start = as_of_literal(as_of) - F.expr("INTERVAL 30 DAYS")
    flagged = (anomaly_log.where((F.col("anomaly_type") == F.lit(VOLUME_DEVIATION))
                                 & (F.col("log_time") >= log_start) & F.col("event_id").isNotNull())
               .select("event_id"))
    event_site = (events.select("event_id", "site_id")
                  .join(flagged.select("event_id").distinct(), "event_id", "left_semi").distinct())
    anomalies = (flagged.join(event_site, "event_id", "inner")
                 .groupBy("site_id").agg(F.count(F.lit(1)).alias("anomalies_30d")))
    tomorrow = (forecast.where(F.col("forecast_date") == date_literal(today + dt.timedelta(days=1)))
                .select("site_id", F.col("predicted_tonnes").cast(T.DecimalType(14, 3)).alias("next_forecast")))
    return (sites.select("site_id", "site_name")
            .join(totals, "site_id", "left")
            .join(means, "site_id", "left")
            .join(anomalies, "site_id", "left")
            .join(tomorrow, "site_id", "left")
            .select("site_id", "site_name", "total_30d",
                    F.coalesce(F.col("avg_7d"), F.lit(0.0)).alias("avg_7d"),
                    F.coalesce(F.col("anomalies_30d"), F.lit(0).cast("bigint")).alias("anomalies_30d"),
                    "next_forecast"))


def approx_tonnage_quantiles(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of tonnes per event per site.

    ``percentile_approx`` merges mergeable quantile summaries map-side, so a
    busy site never gathers its rows in one task; rank error is about
    ``events / accuracy``.
    """
    start = day_start(_since(days, as_of))
    recent = unique_events(events.select("event_id", "site_id", "event_time", "quantity_tonnes")
                           .where((F.col("event_time") >= start) & F.col("quantity_tonnes").isNotNull()))
    q = F.percentile_approx("quantity_tonnes", [0.5, 0.95], accuracy)
    return (recent.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
            .select("site_id", "events",
                    F.col("q")[0].cast(T.DecimalType(12, 3)).alias("p50"),
                    F.col("q")[1].cast(T.DecimalType(12, 3)).alias("p95")))


def approx_distinct_operators(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct recorders per (site, day), HyperLogLog++ sketches.

    A 1% relative standard error keeps the 5% tolerance at five standard
    errors (sketch buffers of about 12 KB per site-day, merged map-side).
    Repeated event rows cannot change a distinct count, so no de-duplication
    shuffle is needed.
    """
    return (events.where(F.col("event_time").isNotNull())
            .groupBy("site_id", F.to_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("recorded_by", rsd).cast("bigint").alias("operators")))


def folded_material(c: F.Column) -> F.Column:
    """Material name compared loosely: lower case, runs of blanks (whitespace or
    no-break space) collapsed to one, trimmed; NULL or blank stays NULL."""
    folded = F.trim(F.regexp_replace(F.lower(c), "[\\s\\u00A0]+", " "))
    return F.when(folded == F.lit(""), F.lit(None).cast("string")).otherwise(folded)


def material_mix_by_site(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Tonnes per site and (folded) material since ``today - days``, with the
    material's share of the site's tonnes in percent."""
    from pyspark.sql import Window

    start = day_start(_since(days, as_of))
    recent = unique_events(events.select("event_id", "site_id", "event_time", "quantity_tonnes", "material_type")
                           .where(F.col("event_time") >= start))
    mix = (recent.groupBy("site_id", folded_material(F.col("material_type")).alias("material"))
           .agg(F.count(F.lit(1)).alias("events"),
                F.sum("quantity_tonnes").cast(T.DecimalType(22, 3)).alias("tonnes")))
    site_total = F.sum("tonnes").over(Window.partitionBy("site_id"))
    share = round_ratio_half_up(F.col("tonnes") * F.lit(100), site_total, 2, T.DecimalType(5, 2))
    return mix.withColumn("share_pct", share)


def equipment_misassignment(events: DataFrame, equipment: DataFrame) -> DataFrame:
    """Events recorded at one site with a machine registered to another, per
    (event site, machine): event count, tonnes and the machine's own site."""
    machines = equipment.select("equip_id", F.col("site_id").alias("equip_site")).distinct()
    ev = unique_events(events.select("event_id", "site_id", "equip_id", "quantity_tonnes"))
    return (ev.join(machines, "equip_id", "inner")
            .where(F.col("site_id") != F.col("equip_site"))
            .groupBy("site_id", "equip_id", "equip_site")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("quantity_tonnes").cast(T.DecimalType(22, 3)).alias("tonnes")))


def grade_by_material(events: DataFrame, samples: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Mean assay grade per site and folded material since ``today - days``.

    Samples count as in the daily summary (grade NULL or within 0..100, each
    sample once) and are reduced per event before joining the events; the mean
    is over samples, rounded half up to 4 places, NULL when no sample has a grade.
    """
    from oreline.operators.production import event_grades

    start = day_start(_since(days, as_of))
    recent = unique_events(events.select("event_id", "site_id", "event_time", "material_type")
                           .where(F.col("event_time") >= start))
    joined = recent.join(event_grades(samples), "event_id", "left")
    agg = (joined.groupBy("site_id", folded_material(F.col("material_type")).alias("material"))
           .agg(F.count(F.lit(1)).alias("events"),
                F.coalesce(F.sum("samples"), F.lit(0)).cast("bigint").alias("samples"),
                F.sum("grade_sum").alias("gs"), F.coalesce(F.sum("grade_n"), F.lit(0)).alias("gn")))
    return agg.select("site_id", "material", "events", "samples",
                      F.when(F.col("gn") > 0, round_ratio_half_up(F.col("gs"), F.col("gn"), 4, T.DecimalType(6, 4)))
                      .alias("avg_grade"))


def idle_equipment_report(events: DataFrame, equipment: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Machines without events since midnight ``today - days``, with their stored
    status and last event time (NULL when they never had one). Events are
    reduced to one latest time per machine (map-side) before the join."""
    start = day_start(_since(days, as_of))
    last = (events.where(F.col("event_time").isNotNull())
            .groupBy("equip_id").agg(F.max("event_time").alias("last_event_time")))
    return (equipment.select("equip_id", "equip_name", "site_id", "status")
            .join(last, "equip_id", "left")
            .where(F.col("last_event_time").isNull() | (F.col("last_event_time") < start))
            .withColumn("idle_days", F.datediff(date_literal(today_of(as_of)), F.to_date("last_event_time"))))
