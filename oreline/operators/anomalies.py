"""Volume anomalies: an event deviating more than 30% from its site's mean
tonnes per event since midnight seven days before the clock.

The rule is tested without division, from the exact window sum S and count n
(``S > 0 and 10 * |q * n - S| > 3 * S``), so exactly 30% is never flagged.

Three clocks are offered:

* ``volume_anomalies``: every stored event against the site's current mean.
* ``volume_anomalies_on_arrival``: one clock, but each event's mean holds only
  events stored before it (by event_id) and itself, as the check saw it at
  insert time. The running sum is computed in two levels -- per block of ids,
  then within the block -- so a site holding a third of all events still
  spreads over many tasks.
* ``volume_anomalies_replay``: the clock is each event's own time. Previous
  days come from a range frame over per-(site, day) totals; the same day from
  running sums by the hour and within the hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.functions.columns import (
    VOLUME_DEVIATION,
    as_of_literal,
    breaks_30pct,
    day_start,
    deviation_details,
    deviation_pct,
    today_of,
)
from oreline.operators.reports import site_window_totals
from oreline.schemas import DEFAULT_AS_OF
from oreline.sources.store import stage
from oreline.sources.tables import unique_events

OUTPUT = ["event_id", "site_id", "quantity_tonnes", "mean_tonnes", "deviation_pct",
          "anomaly_type", "details", "log_time"]

# Width of an id block for two-level running sums (ids are unique, so a block
# never holds more rows than this).
ID_BLOCK = 1 << 16

# Rows of a site, in the order of their ids, that are compared one by one.
RUN = 64
SUMS = T.DecimalType(22, 3)


def scored(df: DataFrame, s: str, n: str, log_time: Column) -> DataFrame:
    """Keep events breaking the rule against (S, n) and add the log columns."""
    q, S, N = F.col("quantity_tonnes"), F.col(s), F.col(n)
    return (df.where(breaks_30pct(q, S, N))
            .select("event_id", "site_id", F.col("quantity_tonnes").cast(T.DecimalType(12, 3)),
                    (S.cast("double") / N.cast("double")).alias("mean_tonnes"),
                    deviation_pct(q, S, N).alias("deviation_pct"),
                    F.lit(VOLUME_DEVIATION).alias("anomaly_type"),
                    deviation_details(F.abs(q * N - S), S).alias("details"),
                    log_time.cast(T.TimestampNTZType()).alias("log_time")))


def volume_anomalies(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Every stored event checked against its site's current window mean."""
    means = site_window_totals(events, as_of, days)
    ev = unique_events(events.select("event_id", "site_id", "quantity_tonnes")
                       .where(F.col("quantity_tonnes").isNotNull()))
    return scored(ev.join(means, "site_id", "inner"), "tonnes_sum", "events", as_of_literal(as_of))


def running_totals(df: DataFrame, part: str, order: str, value: Column, counted: Column,
                   block: int = ID_BLOCK) -> DataFrame:
    """Inclusive running sum and count of ``value`` where ``counted``, per ``part``
    in ascending unique ``order``; two levels so no partition exceeds a block."""
    v = df.withColumn("_v", F.when(counted, value)).withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    blocks = v.groupBy(part, "_blk").agg(F.sum("_v").alias("_bs"), F.count("_v").alias("_bn"))
    before = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(part, "_blk",
                            F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_os"),
                            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"))
    within = Window.partitionBy(part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (v.join(offsets, [part, "_blk"], "inner")
            .withColumn("run_sum", F.col("_os") + F.coalesce(F.sum("_v").over(within), F.lit(0)))
            .withColumn("run_n", F.col("_on") + F.count("_v").over(within))
            .drop("_v", "_blk", "_os", "_on"))


def running_sums_by_hour(df: DataFrame, part: list[str], time: str, tie: str, values: list[str]) -> DataFrame:
    """Inclusive running sums ``<v>_run`` of some columns per ``part``, in the order of a time and a tie-breaker.

    Hours are summed first, then each hour within itself, so that a busy site's day spreads over tasks.
    """
    hour = df.withColumn("_hour", F.date_trunc("hour", time))
    before = Window.partitionBy(*part).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    past = hour.groupBy(*part, "_hour").agg(*[F.sum(v).alias(f"_h_{v}") for v in values]).select(
        *part, "_hour", *[F.coalesce(F.sum(f"_h_{v}").over(before), F.lit(0)).alias(f"_p_{v}") for v in values])
    within = Window.partitionBy(*part, "_hour").orderBy(time, tie).rowsBetween(Window.unboundedPreceding, 0)
    sums = hour.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_w_{v}") for v in values])
    return sums.join(past, [*part, "_hour"]).select(*df.columns, *[(F.col(f"_p_{v}") + F.col(f"_w_{v}")).alias(f"{v}_run") for v in values])


def volume_anomalies_on_arrival(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7,
                                block: int = ID_BLOCK) -> DataFrame:
    """Insert-time scoring at one clock: each mean covers in-window events with
    ids up to the event's own. Back-dated events are compared, not counted."""
    start = day_start(today_of(as_of) - dt.timedelta(days=days))
    ev = unique_events(events.select("event_id", "site_id", "event_time", "quantity_tonnes")
                       .where(F.col("quantity_tonnes").isNotNull()))
    in_window = F.coalesce(F.col("event_time") >= start, F.lit(False))
    run = running_totals(ev, "site_id", "event_id", F.col("quantity_tonnes"), in_window, block)
    return scored(run, "run_sum", "run_n", as_of_literal(as_of))


def volume_anomalies_replay(events: DataFrame, days: int = 7) -> DataFrame:
    """Insert-time scoring with the clock at each event's own time."""
    ev = unique_events(events.select("event_id", "site_id", "event_time", "quantity_tonnes")
                       .where(F.col("event_time").isNotNull() & F.col("quantity_tonnes").isNotNull()))
    ev = ev.withColumn("day", F.to_date("event_time"))
    per_day = (ev.groupBy("site_id", "day")
               .agg(F.sum("quantity_tonnes").alias("ds"), F.count(F.lit(1)).alias("dn"))
               .withColumn("dk", F.unix_date("day")))
    prior = Window.partitionBy("site_id").orderBy("dk").rangeBetween(-days, -1)
    per_day = per_day.select("site_id", "day",
                             F.coalesce(F.sum("ds").over(prior), F.lit(0)).alias("ps"),
                             F.coalesce(F.sum("dn").over(prior), F.lit(0)).alias("pn"))
    run = (running_sums_by_hour(ev.withColumn("one", F.lit(1)), ["site_id", "day"], "event_time", "event_id", ["quantity_tonnes", "one"])
           .join(per_day, ["site_id", "day"], "inner")
           .withColumn("S", F.col("ps") + F.col("quantity_tonnes_run"))
           .withColumn("N", F.col("pn") + F.col("one_run")))
    return scored(run, "S", "N", F.col("event_time"))


def with_log_ids(flagged: DataFrame, first_id: int) -> DataFrame:
    """Anomaly log rows with dense new log ids in (log_time, event_id) order."""
    from oreline.operators.ids import dense_ids

    rows = flagged.select("event_id", "log_time", "anomaly_type", "details")
    return dense_ids(rows, [F.col("log_time").asc_nulls_first(), F.col("event_id").asc()], first_id, "log_id") \
        .select("log_id", "event_id", "log_time", "anomaly_type", "details")


def arrival_window_totals(ev: DataFrame, days: int = 7, block: int = ID_BLOCK) -> DataFrame:
    """For each row e of ``ev`` (event_id, site_id, day, quantity_tonnes, all
    non-NULL, ids unique): S and N over rows x of the same site with
    x.event_id <= e.event_id and x.day >= e.day - days.

    A site's rows are numbered in the order of their ids and cut into runs of
    ``RUN`` rows. Within its run a row looks at each row before it; the runs
    before are summed by day first and then go through ``earlier_run_totals``.
    So only a small part of the rows is compared beyond its run, whether they
    arrive in the order of their dates or not. Numbers are given in two levels
    (blocks of ids), so a busy site spreads over many tasks.
    """
    x = ev.withColumn("_blk", F.floor(F.col("event_id") / F.lit(block)))
    before_blocks = Window.partitionBy("site_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = x.groupBy("site_id", "_blk").agg(F.count(F.lit(1)).alias("_n")).select(
        "site_id", "_blk", F.coalesce(F.sum("_n").over(before_blocks), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("site_id", "_blk").orderBy("event_id"))
    x = (x.withColumn("_place", place).join(blocks, ["site_id", "_blk"])
         .select(*ev.columns, F.floor((F.col("_before") + F.col("_place") - 1) / F.lit(RUN)).alias("run")))
    x = stage(x, "arrival-runs")
    up_to_row = Window.partitionBy("site_id", "run").orderBy("event_id").rowsBetween(Window.unboundedPreceding, 0)
    since = F.date_sub("day", days)
    reached = F.filter(F.collect_list(F.struct("day", "quantity_tonnes")).over(up_to_row), lambda r: r["day"] >= since)
    within = (x.withColumn("_reached", reached)
              .withColumn("_s", F.aggregate("_reached", F.lit(0).cast(SUMS), lambda total, r: (total + r["quantity_tonnes"]).cast(SUMS)))
              .withColumn("_n", F.size("_reached")).drop("_reached"))
    runs = x.groupBy("site_id", "run", "day").agg(F.sum("quantity_tonnes").alias("ds"), F.count(F.lit(1)).alias("dn"))
    return (within.join(earlier_run_totals(runs, days), ["site_id", "run", "day"], "left")
            .select(*ev.columns, (F.col("_s") + F.coalesce("es", F.lit(0))).alias("S"), (F.col("_n") + F.coalesce("en", F.lit(0))).alias("N")))


def earlier_run_totals(runs: DataFrame, days: int = 7) -> DataFrame:
    """For each row of ``runs`` (site_id, run, day, tonnes ds, events dn): es and en,
    the sums over the site's earlier runs of rows dated on or after day - days.

    Run and day are independent, so this is a two-dimensional dominance sum. It
    is computed exactly over the binary digits of the run: for every pair x < e
    there is exactly one bit level L at which their runs first differ, x having
    0 and e having 1 there. At each level, the "0" half of every block of runs
    is summed per day and the "1" half asks for a suffix sum over days. Nothing
    forms pairs, and no window is larger than twice the number of days.
    """
    runs = stage(runs, "run-totals")
    levels = max(1, int(runs.agg(F.max("run")).first()[0] or 0).bit_length())
    x = (runs.withColumn("L", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
         .withColumn("node", F.expr("shiftright(run, L + 1)"))
         .withColumn("later", F.expr("(shiftright(run, L) & 1) = 1")))
    node = ["site_id", "L", "node"]
    earlier = x.where(~F.col("later")).groupBy(*node, "day").agg(F.sum("ds").alias("ds"), F.sum("dn").alias("dn"))
    asked = x.where("later").select(*node, "run", F.col("day").alias("of_day"), F.date_sub("day", days).alias("day"))
    marks = asked.select(*node, "day").distinct()
    upto = Window.partitionBy(*node).orderBy(F.col("day").desc(), F.col("mark")).rowsBetween(Window.unboundedPreceding, 0)
    suffix = (earlier.withColumn("mark", F.lit(False)).unionByName(marks.withColumn("mark", F.lit(True)), allowMissingColumns=True)
              .select(*node, "day", "mark", F.sum("ds").over(upto).alias("es"), F.sum("dn").over(upto).alias("en")).where("mark").drop("mark"))
    return (asked.join(suffix, [*node, "day"]).groupBy("site_id", "run", F.col("of_day").alias("day"))
            .agg(F.sum("es").alias("es"), F.sum("en").alias("en")))
