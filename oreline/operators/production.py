"""Daily production summaries: total tonnes and mean assay grade per site-day.

Samples are first reduced to one row per event (valid sample count, grade sum
and grade count), so the join to the event table is one-to-one and never fans
out; the (day, site) aggregate then runs with map-side partial aggregation,
which keeps a busy site from landing in one task.

By default an event's tonnes count once per valid sample (an event without
samples counts once), the rule of the original report; ``count_events_once``
counts every event once. The mean grade is the same either way: it is taken
over samples, never over per-event means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.functions.columns import (
    as_of_literal,
    date_literal,
    day_start,
    parse_day,
    round_ratio_half_up,
    today_of,
)
from oreline.schemas import DAILY_COLUMNS, DEFAULT_AS_OF, GRADE
from oreline.sources.tables import unique_events, unique_samples


def valid_grade(grade: F.Column) -> F.Column:
    """A sample counts when its grade is NULL or within 0..100."""
    return grade.isNull() | grade.between(F.lit(0), F.lit(100))


def event_grades(samples: DataFrame) -> DataFrame:
    """Per event: number of counted samples and the sum and count of their grades."""
    s = unique_samples(samples.select("sample_id", "event_id", "assay_grade")
                       .where(valid_grade(F.col("assay_grade"))))
    return (s.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.sum("assay_grade").alias("grade_sum"),
                 F.count("assay_grade").alias("grade_n")))


def mean_grade(grade_sum: F.Column, grade_n: F.Column) -> F.Column:
    """Mean grade rounded half up to 4 places; 0 when no sample has a grade."""
    return F.when(grade_n > 0, round_ratio_half_up(grade_sum, grade_n, 4, GRADE)) \
        .otherwise(F.lit(0).cast(GRADE))


def summarise_days(events: DataFrame, samples: DataFrame, as_of=DEFAULT_AS_OF,
                   start: dt.date | None = None, end: dt.date | None = None,
                   count_events_once: bool = False) -> DataFrame:
    """Summary rows for every (date of event_time, site) with events in [start, end].

    Either bound may be None (open). Events with a NULL time belong to no day.
    """
    ev = events.select("event_id", "site_id", "event_time", "quantity_tonnes") \
        .where(F.col("event_time").isNotNull())
    if start is not None:
        ev = ev.where(F.col("event_time") >= day_start(start))
    if end is not None:
        ev = ev.where(F.col("event_time") < day_start(end + dt.timedelta(days=1)))
    ev = unique_events(ev)
    if start is not None or end is not None:
        # only samples of the range's events matter: filter them before aggregating
        samples = samples.join(ev.select("event_id"), "event_id", "left_semi")
    joined = ev.join(event_grades(samples), "event_id", "left")
    weight = F.lit(1) if count_events_once else F.greatest(F.coalesce(F.col("samples"), F.lit(0)), F.lit(1))
    tonnes = F.col("quantity_tonnes") * weight
    out = (joined.groupBy(F.to_date("event_time").alias("report_date"), "site_id")
           .agg(F.sum(tonnes).alias("t"), F.sum("grade_sum").alias("gs"),
                F.sum("grade_n").alias("gn")))
    return out.select(
        "report_date", "site_id",
        F.coalesce(F.col("t"), F.lit(0)).cast(T.DecimalType(14, 3)).alias("total_tonnes"),
        mean_grade(F.col("gs"), F.coalesce(F.col("gn"), F.lit(0))).alias("avg_grade"),
        as_of_literal(as_of).alias("created_at"))


def daily_production(events: DataFrame, samples: DataFrame, as_of=DEFAULT_AS_OF,
                     report_date: dt.date | str | None = None,
                     count_events_once: bool = False) -> DataFrame:
    """Summary rows of one day (default: yesterday)."""
    day = parse_day(report_date) if report_date is not None else today_of(as_of) - dt.timedelta(days=1)
    return summarise_days(events, samples, as_of, day, day, count_events_once)


def backfill_production(events: DataFrame, samples: DataFrame, as_of=DEFAULT_AS_OF,
                        days: int = 30) -> DataFrame:
    """Summary rows for ``today - days`` through ``today``: one scan, one aggregate."""
    today = today_of(as_of)
    return summarise_days(events, samples, as_of, today - dt.timedelta(days=days), today)


def rebuild_production_daily(events: DataFrame, samples: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Summary rows for every date that has events, future dates included."""
    return summarise_days(events, samples, as_of)


def replace_daily_slice(stored: DataFrame, fresh: DataFrame, from_date, to_date) -> DataFrame:
    """The summary table with [from_date, to_date] replaced by ``fresh``.

    Stored rows inside the range go, even where ``fresh`` has nothing for that
    date or site, so an empty result clears the slice; rows outside stay.
    """
    lo, hi = date_literal(from_date), date_literal(to_date)
    keep = stored.where(~F.col("report_date").between(lo, hi) | F.col("report_date").isNull())
    new = fresh.where(F.col("report_date").between(lo, hi))
    return keep.select(*DAILY_COLUMNS).unionByName(new.select(*DAILY_COLUMNS))


def touched_grades(samples: DataFrame, events: DataFrame) -> DataFrame:
    """New mean grade of every site-day that the samples touch.

    The day is the event's day, not the sample's receipt; samples of unknown
    events or of events without a time touch nothing.
    """
    ev = unique_events(events.select("event_id", "site_id", "event_time")
                       .where(F.col("event_time").isNotNull()))
    per_day = (event_grades(samples).join(ev, "event_id", "inner")
               .groupBy(F.to_date("event_time").alias("report_date"), "site_id")
               .agg(F.sum("grade_sum").alias("gs"), F.sum("grade_n").alias("gn")))
    return per_day.select("report_date", "site_id", mean_grade(F.col("gs"), F.col("gn")).alias("new_grade"))


def refresh_grades(daily: DataFrame, samples: DataFrame, events: DataFrame) -> DataFrame:
    """Stored summary with avg_grade recomputed on touched rows; no row is added."""
    return with_grades(daily, touched_grades(samples, events))


def with_grades(daily: DataFrame, new: DataFrame) -> DataFrame:
    """Summary rows with the ``new_grade`` of their site-day, where it has one."""
    return (daily.join(new, ["report_date", "site_id"], "left")
            .select("report_date", "site_id", "total_tonnes",
                    F.coalesce(F.col("new_grade"), F.col("avg_grade")).cast(GRADE).alias("avg_grade"),
                    "created_at"))


def reconcile_production_daily(stored: DataFrame, events: DataFrame, samples: DataFrame,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored summary rows that disagree with a fresh rebuild, and rows missing on a side."""
    fresh = rebuild_production_daily(events, samples, as_of).select(
        "report_date", "site_id", F.col("total_tonnes").alias("fresh_total"),
        F.col("avg_grade").alias("fresh_grade"), F.lit(True).alias("in_fresh"))
    old = stored.select("report_date", "site_id", F.col("total_tonnes").alias("stored_total"),
                        F.col("avg_grade").alias("stored_grade"), F.lit(True).alias("in_stored"))
    both = old.join(fresh, ["report_date", "site_id"], "full_outer")
    differs = (~F.col("stored_total").eqNullSafe(F.col("fresh_total"))
               | ~F.col("stored_grade").eqNullSafe(F.col("fresh_grade")))
    status = (F.when(F.col("in_stored").isNull(), F.lit("MISSING"))
              .when(F.col("in_fresh").isNull(), F.lit("EXTRA"))
              .when(differs, F.lit("CHANGED")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("report_date", "site_id", "status",
                    F.col("stored_total").cast(T.DecimalType(14, 3)),
                    F.col("fresh_total").cast(T.DecimalType(14, 3)),
                    F.col("stored_grade").cast(GRADE), F.col("fresh_grade").cast(GRADE)))


def judge_lab_samples(samples: DataFrame, events: DataFrame) -> DataFrame:
    """One row per distinct sample with status, first failing reason, and the
    event's day and site for accepted samples."""
    s = unique_samples(samples)
    ev = unique_events(events.select("event_id", "site_id", "event_time")) \
        .select("event_id", F.col("site_id").alias("ev_site"), F.to_date("event_time").alias("ev_date"),
                F.lit(True).alias("known"))
    s = s.join(ev, "event_id", "left")
    grade = F.col("assay_grade")
    reason = (F.when(F.col("known").isNull(), F.lit("UNKNOWN_EVENT"))
              .when(F.coalesce((grade < 0) | (grade > 100), F.lit(False)), F.lit("GRADE_RANGE"))
              .when(F.coalesce(F.octet_length("lab_technician") > 100, F.lit(False)), F.lit("TOO_LONG")))
    ok = reason.isNull()
    return s.select("sample_id", "event_id", "assay_grade", "moisture_pct", "received_time", "lab_technician",
                    F.when(ok, F.lit("ACCEPTED")).otherwise(F.lit("REJECTED")).alias("status"),
                    reason.alias("reason"),
                    F.when(ok, F.col("ev_date")).alias("event_date"),
                    F.when(ok, F.col("ev_site")).alias("site_id"))
