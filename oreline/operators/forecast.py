"""Seven-day forecasts from the stored daily summary.

The forecast of a site is the linearly weighted mean of its newest n <= 14
summary rows (newest weighs n, oldest 1), rounded half up to 3 places and
repeated for the next seven days; one NULL total makes it NULL. The summary
grows with sites and days, not with events, and every window here is
partitioned by site over at most a few hundred rows per site.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.functions.columns import as_of_literal, date_literal, parse_day, round_ratio_half_up, today_of
from oreline.schemas import DAILY_TONNES, DEFAULT_AS_OF, FORECAST_COLUMNS

HISTORY = 14
HORIZON = 7


def weighted_value(wsum: F.Column, n: F.Column, non_null: F.Column) -> F.Column:
    """sum(w * total) / (n(n+1)/2), half up to 3 places; NULL if a total is NULL."""
    divisor = n * (n + F.lit(1)) / F.lit(2)
    return F.when(non_null == n, round_ratio_half_up(wsum, divisor.cast("bigint"), 3, DAILY_TONNES))


def site_forecast_values(daily: DataFrame, history: int = HISTORY) -> DataFrame:
    """(site_id, predicted_tonnes) from each site's newest ``history`` rows."""
    newest = Window.partitionBy("site_id").orderBy(F.col("report_date").desc())
    ranked = (daily.select("site_id", "report_date", "total_tonnes")
              .withColumn("i", F.row_number().over(newest))
              .where(F.col("i") <= history))
    per_site = Window.partitionBy("site_id")
    ranked = ranked.withColumn("n", F.count(F.lit(1)).over(per_site))
    weighted = F.col("total_tonnes") * (F.col("n") - F.col("i") + F.lit(1))
    agg = ranked.groupBy("site_id").agg(F.sum(weighted).alias("wsum"),
                                        F.first("n").alias("n"),
                                        F.count("total_tonnes").alias("non_null"))
    return agg.select("site_id", weighted_value(F.col("wsum"), F.col("n"), F.col("non_null"))
                      .alias("predicted_tonnes"))


def horizon_rows(values: DataFrame, issue_day: dt.date, generated_at, horizon: int = HORIZON) -> DataFrame:
    """Repeat each site's value for issue_day + 1 .. issue_day + horizon."""
    start = date_literal(issue_day)
    return (values.withColumn("d", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select(F.date_add(start, F.col("d")).alias("forecast_date"), "site_id",
                    F.col("predicted_tonnes").cast(DAILY_TONNES),
                    as_of_literal(generated_at).alias("prediction_generated_at")))


def forecast_7day(daily: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seven forecast rows for every site with at least one summary row."""
    return horizon_rows(site_forecast_values(daily), today_of(as_of), as_of)


def publish_forecast(stored: DataFrame, new_rows: DataFrame, daily: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored forecasts with future dates of sites with history replaced by ``new_rows``."""
    today = date_literal(today_of(as_of))
    with_history = daily.select("site_id").distinct().withColumn("has_history", F.lit(True))
    kept = (stored.join(with_history, "site_id", "left")
            .where(F.col("has_history").isNull() | (F.col("forecast_date") <= today)
                   | F.col("forecast_date").isNull())
            .select(*FORECAST_COLUMNS))
    return kept.unionByName(new_rows.select(*FORECAST_COLUMNS))


def _issue_positions(daily: DataFrame, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """For each site and issue date d in range: j = number of summary rows dated before d.

    Issue-date markers are merged into each site's rows and a running count is
    taken, markers sorting before rows of the same date.
    """
    sites = daily.select("site_id").distinct()
    days = (sites.withColumn("issue_date", F.explode(F.sequence(date_literal(from_day), date_literal(to_day))))
            .select("site_id", F.col("issue_date").alias("d"), F.lit(0).alias("kind")))
    rows = daily.select("site_id", F.col("report_date").alias("d"), F.lit(1).alias("kind"))
    w = (Window.partitionBy("site_id").orderBy("d", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = days.unionByName(rows).withColumn("j", F.sum("kind").over(w))
    return merged.where(F.col("kind") == 0).select("site_id", F.col("d").alias("issue_date"), "j")


def _values_by_position(daily: DataFrame, history: int = HISTORY) -> DataFrame:
    """Forecast value of each site for every history length j (rows 1..j by date).

    Row p (ascending by date) belongs to the windows j = p .. p + history - 1;
    in window j it weighs p - j + n with n = min(history, j).
    """
    w = Window.partitionBy("site_id").orderBy("report_date")
    pos = daily.select("site_id", "report_date", "total_tonnes").withColumn("p", F.row_number().over(w))
    total_rows = daily.groupBy("site_id").agg(F.count(F.lit(1)).alias("m"))
    spread = (pos.join(total_rows, "site_id")
              .withColumn("j", F.explode(F.sequence(F.col("p"),
                                                    F.least(F.col("p") + F.lit(history - 1), F.col("m"))))))
    n = F.least(F.col("j"), F.lit(history))
    spread = spread.withColumn("n", n)
    weighted = F.col("total_tonnes") * (F.col("p") - F.col("j") + F.col("n"))
    agg = spread.groupBy("site_id", "j").agg(F.sum(weighted).alias("wsum"), F.first("n").alias("n"),
                                             F.count("total_tonnes").alias("non_null"))
    return agg.select("site_id", "j", weighted_value(F.col("wsum"), F.col("n"), F.col("non_null"))
                      .alias("predicted_tonnes"))


def forecast_backtest(daily: DataFrame, from_date="2025-10-01", to_date="2025-11-15",
                      history: int = HISTORY, horizon: int = HORIZON) -> DataFrame:
    """The forecast as issued on each day of a range, beside the stored actuals.

    On issue date d a site's forecast uses its newest ``history`` rows dated
    before d. Each summary row is spread over the ``history`` windows it can
    belong to, so the work is linear in the summary, not in range x history.
    """
    lo, hi = parse_day(from_date), parse_day(to_date)
    positions = _issue_positions(daily, lo, hi).where(F.col("j") >= 1)
    values = _values_by_position(daily, history)
    issued = positions.join(values, ["site_id", "j"], "inner")
    rows = (issued.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select("issue_date", "site_id", F.date_add("issue_date", F.col("k")).alias("forecast_date"),
                    F.col("predicted_tonnes").cast(DAILY_TONNES)))
    actual = daily.select("site_id", F.col("report_date").alias("forecast_date"),
                          F.col("total_tonnes").cast(DAILY_TONNES).alias("actual"))
    return (rows.join(actual, ["site_id", "forecast_date"], "left")
            .select("issue_date", "site_id", "forecast_date", "predicted_tonnes", "actual"))


def nightly_cycle(events: DataFrame, samples: DataFrame, daily: DataFrame, stored_forecast: DataFrame,
                  as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(summary, forecasts) after one night: yesterday's summary rebuilt (sites
    without events cleared), then every site with history forecast and published."""
    from oreline.operators.production import daily_production, replace_daily_slice

    yesterday = today_of(as_of) - dt.timedelta(days=1)
    summary = replace_daily_slice(daily, daily_production(events, samples, as_of, yesterday),
                                  yesterday, yesterday)
    return summary, publish_forecast(stored_forecast, forecast_7day(summary, as_of), summary, as_of)


def nightly_cycle_replay(events: DataFrame, samples: DataFrame, daily: DataFrame, stored_forecast: DataFrame,
                         from_date="2025-11-01", to_date="2025-11-15", run_hour: int = 6,
                         history: int = HISTORY, horizon: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """(summary, forecasts) after running the nightly cycle for every night of a range.

    Night d (clock d 06:00) replaces summary day d - 1 by a fresh summary and
    republishes forecasts after d. Rather than looping over nights, each
    night's newest-``history`` rows are assembled from three bounded sets per
    site: the newest stored rows (those dated d or later survive night d),
    the fresh rows of the range (each eligible for the nights whose window it
    can reach) and the newest stored rows before the range. The final table
    follows from the last night with history before each forecast date.
    """
    from oreline.operators.production import summarise_days

    lo, hi = parse_day(from_date), parse_day(to_date)
    first_fresh, last_fresh = lo - dt.timedelta(days=1), hi - dt.timedelta(days=1)
    fresh = summarise_days(events, samples, dt.datetime.combine(lo, dt.time(run_hour)), first_fresh, last_fresh)
    night = F.concat(F.date_add("report_date", 1).cast("string"), F.lit(f" {run_hour:02d}:00:00"))
    fresh = fresh.withColumn("created_at", F.to_timestamp(night).cast(T.TimestampNTZType()))
    fresh_rows = fresh.select("site_id", "report_date", "total_tonnes")
    # Nights for every site that has stored or fresh rows.
    nights = (daily.select("site_id").unionByName(fresh_rows.select("site_id")).distinct()
              .withColumn("night", F.explode(F.sequence(date_literal(lo), date_literal(hi)))))
    newest = Window.partitionBy("site_id").orderBy(F.col("report_date").desc())
    top_stored = (daily.select("site_id", "report_date", "total_tonnes")
                  .withColumn("r", F.row_number().over(newest)).where(F.col("r") <= history).drop("r"))
    piece_a = (top_stored.join(nights, "site_id")
               .where(F.col("report_date") >= F.col("night")))
    old_stored = (daily.where(F.col("report_date") < date_literal(first_fresh))
                  .select("site_id", "report_date", "total_tonnes")
                  .withColumn("r", F.row_number().over(newest)).where(F.col("r") <= history).drop("r"))
    piece_c = old_stored.join(nights, "site_id")
    # Fresh row p reaches nights after its date up to the date of fresh row p + history.
    asc = Window.partitionBy("site_id").orderBy("report_date")
    fr = fresh_rows.withColumn("until", F.lead("report_date", history).over(asc))
    last_night = F.least(F.coalesce(F.col("until"), date_literal(hi)), date_literal(hi))
    piece_b = (fr.withColumn("night", F.explode(F.sequence(F.date_add("report_date", 1), last_night)))
               .where(F.col("night") > F.col("report_date"))
               .select("site_id", "report_date", "total_tonnes", "night"))
    cand = piece_a.unionByName(piece_c).unionByName(piece_b)
    per_night = Window.partitionBy("site_id", "night").orderBy(F.col("report_date").desc())
    ranked = cand.withColumn("i", F.row_number().over(per_night)).where(F.col("i") <= history)
    ranked = ranked.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("site_id", "night")))
    weighted = F.col("total_tonnes") * (F.col("n") - F.col("i") + F.lit(1))
    values = (ranked.groupBy("site_id", "night")
              .agg(F.sum(weighted).alias("wsum"), F.first("n").alias("n"), F.count("total_tonnes").alias("nn"))
              .select("site_id", "night", weighted_value(F.col("wsum"), F.col("n"), F.col("nn")).alias("v")))
    # For each forecast date: the last night with history before it.
    new_rows = values.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon)))) \
        .withColumn("forecast_date", F.date_add("night", F.col("k")))
    dates = (new_rows.select("site_id", "forecast_date")
             .unionByName(stored_forecast.select("site_id", "forecast_date")).distinct()
             .select("site_id", F.col("forecast_date").alias("d"), F.lit(1).alias("kind")))
    marks = values.select("site_id", F.col("night").alias("d"), F.lit(0).alias("kind"))
    order = (Window.partitionBy("site_id").orderBy("d", F.col("kind").desc())
             .rowsBetween(Window.unboundedPreceding, 0))
    last_before = (dates.unionByName(marks)
                   .withColumn("last_night", F.max(F.when(F.col("kind") == 0, F.col("d"))).over(order))
                   .where(F.col("kind") == 1)
                   .select("site_id", F.col("d").alias("forecast_date"), "last_night"))
    generated = F.to_timestamp(F.concat(F.col("night").cast("string"), F.lit(f" {run_hour:02d}:00:00"))) \
        .cast(T.TimestampNTZType())
    replaced = (new_rows.join(last_before, ["site_id", "forecast_date"])
                .where(F.col("night") == F.col("last_night"))
                .select("forecast_date", "site_id", F.col("v").cast(DAILY_TONNES).alias("predicted_tonnes"),
                        generated.alias("prediction_generated_at")))
    kept = (stored_forecast.join(last_before, ["site_id", "forecast_date"], "left")
            .where(F.col("last_night").isNull()).select(*FORECAST_COLUMNS))
    from oreline.operators.production import replace_daily_slice

    summary = replace_daily_slice(daily, fresh, first_fresh, last_fresh)
    return summary, kept.unionByName(replaced)


def learned_site_forecast(daily: DataFrame, as_of=DEFAULT_AS_OF, horizon: int = HORIZON) -> DataFrame:
    """Seven-day forecast per site from a model fitted to its stored history.

    The model is a least-squares linear trend over the day number plus a
    weekday effect (the mean residual of that weekday), fitted with grouped
    sums only -- one pass per site group, any number of sites. Predictions are
    floored at zero; a site with only one or two totals is given their mean.
    """
    today = today_of(as_of)
    base = date_literal(today)
    hist = (daily.where(F.col("total_tonnes").isNotNull() & (F.col("report_date") <= base))
            .select("site_id", F.datediff("report_date", base).cast("double").alias("x"),
                    F.col("total_tonnes").cast("double").alias("y"), F.weekday("report_date").alias("wd")))
    fit = (hist.groupBy("site_id")
           .agg(F.count(F.lit(1)).alias("m"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy")))
    denom = F.col("m") * F.col("sxx") - F.col("sx") * F.col("sx")
    enough = F.col("m") >= 3
    slope = F.when(enough & (denom != 0), (F.col("m") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("m"))
    resid = (hist.join(fit.select("site_id", "slope", "intercept"), "site_id")
             .withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")))
             .groupBy("site_id", "wd").agg(F.avg("r").alias("effect")))
    future = (fit.select("site_id", "slope", "intercept", "m")
              .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
              .withColumn("forecast_date", F.date_add(base, F.col("k")))
              .withColumn("wd", F.weekday("forecast_date")))
    pred = F.greatest(F.col("intercept") + F.col("slope") * F.col("k").cast("double")
                      + F.when(enough, F.coalesce(F.col("effect"), F.lit(0.0))).otherwise(F.lit(0.0)), F.lit(0.0))
    return (future.join(resid, ["site_id", "wd"], "left")
            .select("site_id", "forecast_date", F.round(pred, 3).cast(DAILY_TONNES).alias("predicted_tonnes"),
                    F.col("slope").alias("trend_per_day"), F.col("m").alias("training_rows"),
                    as_of_literal(as_of).alias("prediction_generated_at")))
