"""Questions that set tables side by side: alerts and output, samples and summaries, levels of detail, incidents.

Facts are reduced to small keyed sums before they meet other tables, and running sums over time are taken in two
steps, by hour and within the hour, so that a busy site spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.functions.columns import VOLUME_DEVIATION
from oreline.operators.production import mean_grade
from oreline.operators.reports import folded_material
from oreline.sources.tables import unique_events, unique_samples

SUM = T.DecimalType(22, 3)


def month_of(time: str) -> F.Column:
    return F.trunc(F.to_date(time), "month")


def week_of(time: str) -> F.Column:
    """The Monday on or before a time's date."""
    return F.date_sub(F.to_date(time), F.weekday(F.to_date(time)))


def alert_impact(alerts: DataFrame, events: DataFrame, hours: int = 24) -> DataFrame:
    """Tonnes of an alert's site in the hours before and after it.

    Each alert asks for the site's running total at three times, so overlapping
    alerts cost no more than others and no event is paired with an alert.
    """
    asked = alerts.where("site_id IS NOT NULL").select("request_seq", "site_id", "alert_type", "submitted_at")
    key = F.struct(*asked.columns)
    times = F.array(*[F.struct(F.lit(i).alias("end"), (F.col("submitted_at") + F.expr(f"INTERVAL '{i * hours}' HOUR")).alias("at")) for i in (-1, 0, 1)])
    marks = asked.select("site_id", key.alias("alert"), F.inline(times), F.lit(0).cast(SUM).alias("tonnes"))
    counted = unique_events(events.select("event_id", "site_id", "event_time", "quantity_tonnes")
                            .where("event_time IS NOT NULL AND quantity_tonnes IS NOT NULL"))
    moved = counted.select("site_id", F.lit(None).cast(marks.schema["alert"].dataType).alias("alert"), F.lit(2).alias("end"),
                           F.col("event_time").alias("at"), F.col("quantity_tonnes").cast(SUM).alias("tonnes"))
    line = marks.unionByName(moved).withColumn("hour", F.date_trunc("hour", "at"))
    before = Window.partitionBy("site_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    past = line.groupBy("site_id", "hour").agg(F.sum("tonnes").alias("moved")).select(
        "site_id", "hour", F.coalesce(F.sum("moved").over(before), F.lit(0)).alias("past"))
    within = Window.partitionBy("site_id", "hour").orderBy("at", "end").rowsBetween(Window.unboundedPreceding, 0)  # marks come before events
    totals = line.withColumn("so_far", F.sum("tonnes").over(within)).where("end < 2").join(past, ["site_id", "hour"])
    total = F.col("past") + F.col("so_far")
    per_alert = totals.groupBy("alert").agg(*[F.max(F.when(F.col("end") == i, total)).alias(n) for i, n in ((-1, "x"), (0, "y"), (1, "z"))])
    found = per_alert.select("alert.*", (F.col("y") - F.col("x")).cast(SUM).alias("tonnes_before"), (F.col("z") - F.col("y")).cast(SUM).alias("tonnes_after"))
    gain = (F.col("tonnes_after") - F.col("tonnes_before")).cast("double")
    return found.withColumn("change_pct", F.when(F.col("tonnes_before") != 0, gain / F.col("tonnes_before").cast("double") * 100))


def production_cube(events: DataFrame, sites: DataFrame, equipment: DataFrame) -> DataFrame:
    """Events, tonnes and crews for every combination of month, location, machine type and material, and all subtotals.

    Events are first summed per combination and crew, so that only these sums are repeated for the 16 levels.
    """
    ev = unique_events(events.select("event_id", "site_id", "equip_id", "crew_id", "event_time", "quantity_tonnes", "material_type"))
    ids = ev.groupBy(month_of("event_time").alias("month"), "site_id", "equip_id", folded_material(F.col("material_type")).alias("material"), "crew_id")
    sums = ids.agg(F.count("*").alias("events"), F.sum("quantity_tonnes").alias("tonnes"))
    named = sums.join(sites.select("site_id", "location"), "site_id", "left").join(equipment.select("equip_id", "equip_type"), "equip_id", "left")
    dimensions = ["month", "location", "equip_type", "material"]
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    cube = named.groupBy(*dimensions, "crew_id").agg(F.sum("events").alias("events"), F.sum("tonnes").alias("tonnes")).cube(*dimensions)
    return cube.agg(level.alias("level"), F.sum("events").alias("events"), F.sum("tonnes").cast(SUM).alias("total_tonnes"),
                    F.countDistinct("crew_id").alias("crews")).select("level", *dimensions, "events", "total_tonnes", "crews")


def metal_account(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Tonnes extracted and assayed, and dry metal contained, per month, site and material.

    Samples are averaged per event first, so a second sample never counts tonnes twice.
    """
    complete = unique_samples(samples.select("sample_id", "event_id", "assay_grade", "moisture_pct").where(
        F.col("assay_grade").between(0, 100) & F.col("moisture_pct").between(0, 100)))
    means = complete.groupBy("event_id").agg(F.avg(F.col("assay_grade").cast("double")).alias("g"), F.avg(F.col("moisture_pct").cast("double")).alias("m"))
    ev = unique_events(events.select("event_id", "site_id", "event_time", "quantity_tonnes", "material_type")
                       .where("event_time IS NOT NULL AND quantity_tonnes IS NOT NULL")).join(means, "event_id", "left")
    metal = F.col("quantity_tonnes").cast("double") * (1 - F.col("m") / 100) * F.col("g") / 100
    return ev.groupBy(month_of("event_time").alias("month"), "site_id", folded_material(F.col("material_type")).alias("material")).agg(
        F.sum("quantity_tonnes").cast(SUM).alias("total_tonnes"),
        F.coalesce(F.sum(F.when(F.col("g").isNotNull(), F.col("quantity_tonnes"))), F.lit(0)).cast(SUM).alias("assayed_tonnes"),
        F.coalesce(F.sum(metal), F.lit(0.0)).alias("metal_tonnes"))


def late_sample_report(samples: DataFrame, events: DataFrame, daily: DataFrame, late_days: int = 3) -> DataFrame:
    """Samples received long after their event, per lab and week, and the stored summary days whose grade they changed."""
    s = unique_samples(samples.select("sample_id", "event_id", "assay_grade", "received_time", "lab_technician").where("received_time IS NOT NULL"))
    ev = unique_events(events.select("event_id", "site_id", "event_time").where("event_time IS NOT NULL"))
    late = s.join(ev, "event_id").where(F.col("received_time") > F.col("event_time") + F.expr(f"INTERVAL '{late_days * 24}' HOUR"))
    per_day = late.groupBy(folded_material(F.col("lab_technician")).alias("lab"), week_of("received_time").alias("week_start"),
                           F.to_date("event_time").alias("report_date"), "site_id").agg(
        F.count("*").alias("late"), F.max(F.coalesce(F.col("assay_grade").between(0, 100), F.lit(False))).alias("counts"))
    stored = daily.select("report_date", "site_id", F.lit(True).alias("stored")).distinct()
    changed = F.when(F.col("counts") & F.col("stored"), F.col("report_date"))
    return per_day.join(stored, ["report_date", "site_id"], "left").groupBy("lab", "week_start").agg(
        F.sum("late").alias("late_samples"), F.count(changed).alias("changed_rows"), F.sort_array(F.collect_set(changed)).alias("changed_days"))


def crew_shift_tonnage(events: DataFrame, crew: DataFrame) -> DataFrame:
    """Tonnes per week and crew, with the crew's shift name in one spelling."""
    ev = unique_events(events.select("event_id", "crew_id", "event_time", "quantity_tonnes").where("event_time IS NOT NULL"))
    weekly = ev.groupBy(week_of("event_time").alias("week_start"), "crew_id").agg(F.sum("quantity_tonnes").cast(SUM).alias("total_tonnes"))
    names = crew.select("crew_id", "crew_name", folded_material(F.col("shift")).alias("shift"))
    return weekly.join(names, "crew_id").select("week_start", "crew_id", "crew_name", "shift", "total_tonnes")


def site_incidents(log: DataFrame, events: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Log rows of a site that follow each other within some hours, as one incident.

    A row's site is its event's, or the one its details begin with; rows without either are a site of their own.
    """
    named = log.select("event_id").where("event_id IS NOT NULL").distinct()
    sites = unique_events(events.select("event_id", "site_id").join(named, "event_id", "left_semi"))
    alert_site = F.regexp_extract("details", r"^Site (-?[0-9]+): ", 1).try_cast("bigint")
    rows = log.join(sites, "event_id", "left").select(F.coalesce("site_id", alert_site).alias("site_id"), "log_time", F.upper("anomaly_type").alias("type"))
    quiet = F.session_window("log_time", f"{gap_hours} hours 1 microsecond")  # a gap of exactly so many hours does not end an incident
    found = rows.groupBy("site_id", quiet).agg(
        F.min("log_time").alias("started_at"), F.max("log_time").alias("ended_at"), F.count("*").alias("entries"),
        F.count(F.when(F.col("type") == VOLUME_DEVIATION, 1)).alias("deviations"), F.sort_array(F.collect_set("type")).alias("anomaly_types"))
    return found.drop("session_window")


def month_end_restatement(versions: DataFrame, samples: DataFrame, close_days: int = 5) -> DataFrame:
    """Each month's tonnes and grade as known when it was closed, and as known now, per site.

    Takes all versions of the events: those valid at closing make the reported figures, those still valid the
    current ones. Samples that came after closing count for the current grade only.
    """
    closing = F.date_add(F.add_months("month", 1), close_days).cast("timestamp_ntz")
    v = versions.where("event_time IS NOT NULL").withColumn("month", month_of("event_time")).withColumn("closing", closing)
    then = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("closing"))) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("closing")))
    v = v.withColumn("then", then).withColumn("now", F.col("valid_to").isNull()).where("then OR now")
    graded = unique_samples(samples.select("sample_id", "event_id", "assay_grade", "received_time").where(F.col("assay_grade").between(0, 100)))
    in_time = F.col("then") & F.coalesce(F.col("received_time") <= F.col("closing"), F.lit(False))
    grades = v.select("event_id", "month", "site_id", "closing", "then", "now").join(graded, "event_id").groupBy("month", "site_id").agg(*[
        f(F.when(kind, F.col("assay_grade"))).alias(n) for kind, f, n in
        ((in_time, F.sum, "gs"), (in_time, F.count, "gn"), (F.col("now"), F.sum, "hs"), (F.col("now"), F.count, "hn"))])
    tonnes = v.groupBy("month", "site_id").agg(*[
        F.coalesce(F.sum(F.when(F.col(kind), F.col("quantity_tonnes"))), F.lit(0)).cast(SUM).alias(n) for kind, n in
        (("then", "reported_tonnes"), ("now", "current_tonnes"))])
    return tonnes.join(grades, (tonnes["month"] == grades["month"]) & tonnes["site_id"].eqNullSafe(grades["site_id"]), "left").select(
        tonnes["month"], tonnes["site_id"], "reported_tonnes", "current_tonnes",
        mean_grade(F.col("gs"), F.coalesce("gn", F.lit(0))).alias("reported_grade"), mean_grade(F.col("hs"), F.coalesce("hn", F.lit(0))).alias("current_grade"))


def lab_agreement(samples: DataFrame) -> DataFrame:
    """How far each lab's grades lie from those of other labs for the same events."""
    lab = folded_material(F.col("lab_technician"))
    known = unique_samples(samples.select("sample_id", "event_id", "assay_grade", "lab_technician")
                           .where(F.col("assay_grade").between(0, 100))).withColumn("lab", lab).where("lab IS NOT NULL")
    per_lab = known.groupBy("event_id", "lab").agg(F.avg(F.col("assay_grade").cast("double")).alias("grade"))
    shared = per_lab.groupBy("event_id").agg(F.sum("grade").alias("total"), F.count("*").alias("labs")).where("labs > 1")
    apart = per_lab.join(shared, "event_id").select("lab", (F.col("grade") - (F.col("total") - F.col("grade")) / (F.col("labs") - 1)).alias("d"))
    return apart.groupBy("lab").agg(F.count("*").alias("shared_events"), F.avg("d").alias("mean_difference"),
                                    F.when(F.count("*") > 1, F.stddev_samp("d") / F.sqrt(F.count("*"))).alias("std_error"))


def equipment_stoppages(events: DataFrame, equipment: DataFrame, alerts: DataFrame, factor: float = 8) -> DataFrame:
    """Times in which a machine stood still far longer than between its usual events, with its site's alerts meanwhile.

    A stoppage meets alerts by site and day, not all alerts of its site.
    """
    ev = unique_events(events.select("event_id", "equip_id", "event_time").where("event_time IS NOT NULL"))
    following = F.lead("event_time").over(Window.partitionBy("equip_id").orderBy("event_time"))
    gaps = ev.select("equip_id", F.col("event_time").alias("stopped_at"), following.alias("resumed_at")).where("resumed_at IS NOT NULL")
    gaps = gaps.withColumn("gap", F.timestamp_diff("MICROSECOND", "stopped_at", "resumed_at"))
    usual = gaps.groupBy("equip_id").agg(F.median("gap").alias("usual"))
    long = gaps.join(usual, "equip_id").where(F.col("gap") > F.col("usual") * factor)
    long = long.join(equipment.select("equip_id", "site_id"), "equip_id", "left").select(
        "equip_id", "stopped_at", "resumed_at", (F.col("gap") / 3.6e9).alias("hours"), "site_id")
    days = F.sequence(F.to_date("stopped_at"), F.to_date("resumed_at"))
    asked = alerts.select("site_id", F.to_date("submitted_at").alias("day"), "submitted_at", "alert_type")
    met = long.select("equip_id", "stopped_at", "resumed_at", "site_id", F.explode(days).alias("day")).join(asked, ["site_id", "day"]).where(
        "stopped_at <= submitted_at AND submitted_at < resumed_at")
    seen = met.groupBy("equip_id", "stopped_at", "resumed_at").agg(F.count("*").alias("alerts"), F.sort_array(F.collect_set(F.upper("alert_type"))).alias("alert_types"))
    return long.join(seen, ["equip_id", "stopped_at", "resumed_at"], "left").select(
        *long.columns, F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"), F.coalesce("alert_types", F.array().cast("array<string>")).alias("alert_types"))


def grade_estimates(events: DataFrame, samples: DataFrame, weight: int = 5) -> DataFrame:
    """An estimated assay grade for every event, and the measured one where there is one.

    The estimate is the mean grade of other assayed events of the same material, site and machine. Means of few events
    lean on that of the next wider group, which counts as ``weight`` events. An event's own grade is taken out of all
    means, so that estimates and assays can be compared. Sums are decimals, which leaves no trace of it.
    """
    kind = T.DecimalType(38, 9)
    measured = unique_samples(samples.select("sample_id", "event_id", "assay_grade").where(F.col("assay_grade").between(0, 100)))
    measured = measured.groupBy("event_id").agg(F.avg(F.col("assay_grade").cast("double")).alias("assayed_grade"))
    ev = unique_events(events.select("event_id", "site_id", "equip_id", "material_type"))
    ev = ev.select("event_id", F.coalesce(folded_material(F.col("material_type")), F.lit("")).alias("material"),
                   *[F.coalesce(c, F.lit(-1)).alias(c) for c in ("site_id", "equip_id")]).join(measured, "event_id", "left")
    ev = ev.withColumn("own", F.col("assayed_grade").cast(kind))
    own, counts = F.coalesce("own", F.lit(0).cast(kind)), F.when(F.col("own").isNotNull(), 1).otherwise(0)
    total = measured.join(ev.select("event_id"), "event_id", "left_semi").agg(F.sum(F.col("assayed_grade").cast(kind)).alias("s"), F.count("*").alias("n")).first()
    left = F.lit(total["n"]) - counts
    ev = ev.withColumn("estimate", F.when(left > 0, (F.lit(total["s"] or 0).cast(kind) - own).cast("double") / left))
    for key in (["material"], ["material", "site_id"], ["material", "site_id", "equip_id"]):
        sums = ev.groupBy(*key).agg(F.sum("own").alias("s"), F.count("own").alias("n"))
        ev = ev.join(sums, key)
        nearer = ((F.coalesce("s", F.lit(0)) - own).cast("double") + F.col("estimate") * weight) / (F.col("n") - counts + weight)
        ev = ev.withColumn("estimate", nearer).drop("s", "n")
    return ev.select("event_id", "assayed_grade", F.col("estimate").alias("estimated_grade"))
