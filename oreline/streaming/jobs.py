"""The continuous forms of the batch jobs.

Each ``run_*`` reads one or two tables as file streams (in file order), keeps
its state as per-batch tables under ``state_root`` and returns the final
result once the available input has been consumed. Calling it again with the
same ``state_root`` resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.functions.columns import VOLUME_DEVIATION, breaks_30pct, deviation_details, deviation_pct
from oreline.operators import control, ingest, production
from oreline.operators.anomalies import arrival_window_totals, with_log_ids
from oreline.operators.ids import next_id
from oreline.schemas import EVENT_COLUMNS, FIRST_IDS
from oreline.sources.store import stage
from oreline.sources.tables import Tables, read_stream_path, unique_events
from oreline.streaming.state import BatchState, run_available


def _stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    return read_stream_path(spark, path, max_files)


# ---- anomaly log counts ------------------------------------------------------------

def run_anomaly_summary(spark: SparkSession, stream_path: str, state_root: str,
                        max_files: int | None = None) -> DataFrame:
    """Daily counts per anomaly type, kept in the stream's state store (no
    watermark, so late rows update old dates); each batch stores its updates."""
    state = BatchState(spark, state_root)
    counts = (_stream(spark, stream_path, max_files)
              .groupBy(F.to_date("log_time").alias("log_date"), "anomaly_type")
              .agg(F.count(F.lit(1)).alias("cnt")))
    schema = T.StructType([T.StructField("log_date", T.DateType()), T.StructField("anomaly_type", T.StringType()),
                           T.StructField("cnt", T.LongType(), False)])

    def process(df: DataFrame, batch_id: int) -> None:
        state.put("counts", df, batch_id)

    run_available(counts, process, f"{state_root}/checkpoint", output_mode="update")
    return state.latest("counts", ["log_date", "anomaly_type"], schema)


# ---- site alerts -------------------------------------------------------------------

def run_site_alerts(spark: SparkSession, stream_path: str, tables_dir: str, state_root: str,
                    max_files: int | None = None) -> DataFrame:
    """Alert requests appended to the anomaly log once each, ids dense above the
    largest log id stored before the stream began."""
    t = Tables(spark, tables_dir)
    state = BatchState(spark, state_root)
    first = state.first_id("log_id", lambda: next_id(spark, t.anomaly_log, "log_id", FIRST_IDS["anomaly_log"]))
    # repeated requests are dropped by the stream's own de-duplication state
    stream = _stream(spark, stream_path, max_files).dropDuplicates(["request_seq"])
    rows_schema = T.StructType([T.StructField("log_id", T.LongType()), T.StructField("event_id", T.LongType()),
                                T.StructField("log_time", T.TimestampNTZType()),
                                T.StructField("anomaly_type", T.StringType()), T.StructField("details", T.StringType()),
                                T.StructField("request_seq", T.LongType())])

    def process(df: DataFrame, batch_id: int) -> None:
        done = state.count_before("anomaly_log", batch_id)
        rows, rejected = ingest.site_alerts(df, first + done)
        state.put("rejected", rejected, batch_id)
        state.put_counted("anomaly_log", rows, batch_id)

    run_available(stream, process, f"{state_root}/checkpoint")
    return state.get("anomaly_log", rows_schema)


# ---- extraction calls ----------------------------------------------------------------

def run_extractions(spark: SparkSession, stream_path: str, tables_dir: str, state_root: str,
                    username: str = "svc_ingest", max_files: int | None = None) -> DataFrame:
    """Extraction calls judged, stored, audited and scored per micro-batch.

    Calls of earlier batches count as stored events for later ones; event,
    audit and log ids continue densely across batches.
    """
    t = Tables(spark, tables_dir)
    state = BatchState(spark, state_root)
    base = t.extraction_event
    first_event = state.first_id("event_id", lambda: next_id(spark, base, "event_id", FIRST_IDS["extraction_event"]))
    first_log = state.first_id("log_id", lambda: next_id(spark, t.anomaly_log, "log_id", FIRST_IDS["anomaly_log"]))
    masters = (t.mine_site, t.equipment, t.crew, t.public_holidays)
    stream = _stream(spark, stream_path, max_files).dropDuplicates(["request_seq"])
    result_schema = T.StructType([T.StructField("request_seq", T.LongType()), T.StructField("status", T.StringType()),
                                  T.StructField("reason", T.StringType()), T.StructField("event_id", T.LongType()),
                                  T.StructField("flagged", T.BooleanType())])
    event_schema = base.schema

    def process(df: DataFrame, batch_id: int) -> None:
        new = df
        earlier = state.get("events", event_schema, before=batch_id)
        stored_count = state.count_before("events", batch_id)
        state.put("judged", ingest.judge_requests(new, *masters), batch_id)
        judged = state.get("judged", only=batch_id)
        scored = ingest.number_and_score(judged, base.select(*EVENT_COLUMNS).unionByName(earlier),
                                         first_event + stored_count)
        state.put("calls", scored, batch_id)
        calls = state.get("calls", only=batch_id)
        state.put_counted("events", calls.select(*EVENT_COLUMNS), batch_id)
        state.put("result", ingest.call_results(judged, calls), batch_id)
        state.put("rejected", judged.where(F.col("reason").isNotNull()), batch_id)
        audits_before = state.count_before("audit_log", batch_id)
        state.put_counted("audit_log", ingest.request_audit(judged, username, 4000 + audits_before), batch_id)
        logs_before = state.count_before("anomaly_log", batch_id)
        state.put_counted("anomaly_log", with_log_ids(ingest.call_anomalies(calls), first_log + logs_before),
                          batch_id)

    run_available(stream, process, f"{state_root}/checkpoint")
    return state.get("result", result_schema)


# ---- lab samples and grades ----------------------------------------------------------

#: Event ids in one block of the event days that a stream looks samples up in.
ID_BLOCK = 1 << 18


def run_grade_refresh(spark: SparkSession, stream_path: str, tables_dir: str, state_root: str,
                      max_files: int | None = None) -> DataFrame:
    """Stored daily grades kept current as samples arrive.

    Each batch adds its samples' grades to the totals of their site-days, and no
    sample is read twice. The day and site of every event are written once per run,
    in blocks of ids; a batch reads only the blocks that its samples name.
    """
    t = Tables(spark, tables_dir)
    state = BatchState(spark, state_root)
    daily = t.production_daily
    block = F.floor(F.col("event_id") / ID_BLOCK)
    days = stage(unique_events(t.extraction_event.select("event_id", "site_id", "event_time"))
                 .select("event_id", "site_id", F.to_date("event_time").alias("report_date"), block.alias("block"))
                 .repartitionByRange("block", "event_id"), "event-days", ["block"])
    stream = _stream(spark, stream_path, max_files).dropDuplicates(["sample_id"])
    sample_schema = T.StructType([T.StructField("sample_id", T.LongType()), T.StructField("event_id", T.LongType()),
                                  T.StructField("assay_grade", T.DecimalType(6, 4))])
    totals_schema = T.StructType([T.StructField("report_date", T.DateType()), T.StructField("site_id", T.LongType()),
                                  T.StructField("gs", T.DecimalType(28, 4)), T.StructField("gn", T.LongType())])

    def process(df: DataFrame, batch_id: int) -> None:
        state.put("samples", df.select(*sample_schema.names), batch_id)
        new = state.get("samples", sample_schema, only=batch_id)
        blocks = [r[0] for r in new.where("event_id IS NOT NULL").select(block).distinct().collect()]  # few: one for many ids
        found = new.join(days.where(F.col("block").isin(blocks)), "event_id", "left")
        state.put("rejected", found.where("block IS NULL").select(*sample_schema.names), batch_id)
        counted = found.where(F.col("report_date").isNotNull() & production.valid_grade(F.col("assay_grade")))
        state.put("grade_totals", counted.groupBy("report_date", "site_id").agg(
            F.sum("assay_grade").cast(T.DecimalType(28, 4)).alias("gs"), F.count("assay_grade").alias("gn")), batch_id)

    run_available(stream, process, f"{state_root}/checkpoint")
    totals = state.get("grade_totals", totals_schema).groupBy("report_date", "site_id").agg(F.sum("gs").alias("gs"), F.sum("gn").alias("gn"))
    return production.with_grades(daily, totals.select("report_date", "site_id", production.mean_grade(F.col("gs"), F.col("gn")).alias("new_grade")))


# ---- daily production from two streams -----------------------------------------------

def run_daily_production(spark: SparkSession, events_path: str, samples_path: str, state_root: str,
                         max_files: int | None = None) -> DataFrame:
    """Daily totals and grades maintained from the event and sample streams.

    Both streams are projected to one shape and unioned; each batch stores its
    new events and samples and recomputes only the site-days they touch, from
    all rows seen so far, so late or early samples and back-dated events count.
    """
    state = BatchState(spark, state_root)
    ev = _stream(spark, events_path, max_files).select(
        F.lit("E").alias("kind"), "event_id", "site_id", "event_time", "quantity_tonnes",
        F.lit(None).cast("bigint").alias("sample_id"), F.lit(None).cast("decimal(6,4)").alias("assay_grade"))
    sm = _stream(spark, samples_path, max_files).select(
        F.lit("S").alias("kind"), "event_id", F.lit(None).cast("bigint").alias("site_id"),
        F.lit(None).cast("timestamp_ntz").alias("event_time"), F.lit(None).cast("decimal(12,3)").alias("quantity_tonnes"),
        "sample_id", "assay_grade")
    ev_schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("site_id", T.LongType()),
                              T.StructField("event_time", T.TimestampNTZType()),
                              T.StructField("quantity_tonnes", T.DecimalType(12, 3)),
                              T.StructField("report_date", T.DateType())])
    ev_cols = ["event_id", "site_id", "event_time", "quantity_tonnes"]
    sm_schema = T.StructType([T.StructField("sample_id", T.LongType()), T.StructField("event_id", T.LongType()),
                              T.StructField("assay_grade", T.DecimalType(6, 4))])
    out_schema = T.StructType([T.StructField("report_date", T.DateType()), T.StructField("site_id", T.LongType()),
                               T.StructField("total_tonnes", T.DecimalType(14, 3)),
                               T.StructField("avg_grade", T.DecimalType(6, 4)),
                               T.StructField("created_at", T.TimestampNTZType())])

    def process(df: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        new_ev = (df.where(F.col("kind") == "E").select(*ev_cols)
                  .withColumn("report_date", F.to_date("event_time")))
        new_sm = df.where(F.col("kind") == "S").select(*sm_schema.names)
        state.put("events", new_ev, batch_id, partition_by=["report_date"])
        state.put("samples", new_sm, batch_id)
        all_ev = state.get("events", ev_schema, upto=batch_id).where(F.col("report_date").isNotNull())
        all_sm = state.get("samples", sm_schema, upto=batch_id)
        batch_ev = state.get("events", ev_schema, only=batch_id).where(F.col("report_date").isNotNull())
        keyed = all_ev.select("event_id", "report_date", "site_id")
        touched = (batch_ev.select("report_date", "site_id")
                   .unionByName(state.get("samples", sm_schema, only=batch_id)
                                .select("event_id").join(keyed, "event_id", "inner")
                                .select("report_date", "site_id"))
                   .distinct())
        # the semi join on the date partition column lets dynamic pruning skip untouched dates
        affected = all_ev.join(touched, ["report_date", "site_id"], "left_semi").select(*ev_cols)
        affected_samples = all_sm.join(affected.select("event_id"), "event_id", "left_semi")
        state.put("summary", production.summarise_days(affected, affected_samples, now), batch_id)

    feed = ev.unionByName(sm).dropDuplicates(["kind", "event_id", "sample_id"])
    run_available(feed, process, f"{state_root}/checkpoint")
    return state.latest("summary", ["report_date", "site_id"], out_schema)


# ---- event changes -------------------------------------------------------------------

def run_event_changes(spark: SparkSession, stream_path: str, tables_dir: str, state_root: str,
                      max_files: int | None = None) -> DataFrame:
    """Change statements gated, checked, applied and audited once each.

    The event table is the stored table plus a log of per-batch effects (the
    final image of every changed id, or its deletion); each batch is resolved
    against that view and writes only the ids it changed.
    """
    t = Tables(spark, tables_dir)
    state = BatchState(spark, state_root)
    base = unique_events(t.extraction_event.select(*EVENT_COLUMNS))
    effect_schema = T.StructType(list(base.schema.fields) + [T.StructField("deleted", T.BooleanType())])
    seen_schema = T.StructType([T.StructField("statement_id", T.LongType())])

    def current(before: int | None) -> DataFrame:
        eff = state.latest("effects", ["event_id"], effect_schema, before=before)
        kept = base.join(eff.select("event_id"), "event_id", "left_anti")
        return kept.unionByName(eff.where(~F.col("deleted")).select(*EVENT_COLUMNS))

    def process(df: DataFrame, batch_id: int) -> None:
        seen = state.get("statements", seen_schema, before=batch_id)
        new = df.join(seen, "statement_id", "left_anti")
        table = current(batch_id)
        st, rows = control.resolve_statements(new, table, t.lab_sample, t.mine_site, t.equipment, t.crew,
                                              t.public_holidays)
        changed = rows.where(F.col("accepted") & ((F.col("op") == "INSERT") | F.col("exists_before")))
        last = Window.partitionBy("event_id").orderBy(F.col("submitted_at").desc_nulls_last(),
                                                      F.col("statement_id").desc())
        effects = (changed.withColumn("_k", F.row_number().over(last)).where(F.col("_k") == 1)
                   .select(*EVENT_COLUMNS, (F.col("op") == "DELETE").alias("deleted")))
        state.put("effects", effects, batch_id)
        audits_before = state.count_before("audit_log", batch_id)
        state.put_counted("audit_log", control.statement_audit(st, 4000 + audits_before), batch_id)
        state.put("refused", control.refused_statements(st), batch_id)
        state.put("statements", st.select("statement_id"), batch_id)

    run_available(_stream(spark, stream_path, max_files), process, f"{state_root}/checkpoint")
    return current(None)


# ---- volume anomalies on the event stream --------------------------------------------

def run_volume_anomalies(spark: SparkSession, stream_path: str, state_root: str, days: int = 7,
                         max_files: int | None = None) -> DataFrame:
    """Stored events scored as they arrive, each against its site's mean over
    events with no larger id and event_time on or after date(event) - days.

    Only ids decide which events are earlier, so an event that is read late also
    corrects its successors: those of its site with larger ids are read again and
    scored anew, and the newest score of an event counts. Where events arrive by
    rising id there are none. Per-(site, day) totals of earlier batches stand for
    all other events (see ``arrival_window_totals`` for those within a batch).
    """
    state = BatchState(spark, state_root)
    flags_schema = T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("site_id", T.LongType()),
        T.StructField("quantity_tonnes", T.DecimalType(12, 3)), T.StructField("mean_tonnes", T.DoubleType()),
        T.StructField("deviation_pct", T.DoubleType()), T.StructField("anomaly_type", T.StringType()),
        T.StructField("details", T.StringType()), T.StructField("log_time", T.TimestampNTZType()),
        T.StructField("flagged", T.BooleanType())])
    totals_schema = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("day", T.DateType()),
                                  T.StructField("ds", T.DecimalType(22, 3)), T.StructField("dn", T.LongType())])
    events_schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("site_id", T.LongType()),
                                  T.StructField("event_time", T.TimestampNTZType()),
                                  T.StructField("quantity_tonnes", T.DecimalType(12, 3)), T.StructField("day", T.DateType())])

    def day_totals(events: DataFrame) -> DataFrame:
        return events.groupBy("site_id", "day").agg(F.sum("quantity_tonnes").cast(T.DecimalType(22, 3)).alias("ds"),
                                                    F.count(F.lit(1)).alias("dn"))

    def process(df: DataFrame, batch_id: int) -> None:
        ev = (df.where(F.col("quantity_tonnes").isNotNull() & F.col("event_time").isNotNull())
              .select("event_id", "site_id", "event_time", "quantity_tonnes", F.to_date("event_time").alias("day")))
        state.put("batch_events", ev, batch_id)
        new = state.get("batch_events", events_schema, only=batch_id)
        lowest = new.agg(F.min("event_id")).first()[0]
        firsts = new.groupBy("site_id").agg(F.min("event_id").alias("first_id"))
        successors = (state.get("batch_events", events_schema, before=batch_id).where(F.col("event_id") > F.lit(lowest))
                      .join(firsts, "site_id").where("event_id > first_id").select(*events_schema.names))
        state.put("rescored", successors, batch_id)
        successors = state.get("rescored", events_schema, only=batch_id)
        ev = new.withColumn("again", F.lit(False)).unionByName(successors.withColumn("again", F.lit(True)))
        within = arrival_window_totals(ev, days)
        taken_out = day_totals(successors).select("site_id", "day", (-F.col("ds")).cast(T.DecimalType(22, 3)).alias("ds"), (-F.col("dn")).alias("dn"))
        prior = (state.get("day_totals", totals_schema, before=batch_id).unionByName(taken_out)
                 .groupBy("site_id", "day").agg(F.sum("ds").alias("ds"), F.sum("dn").alias("dn"))
                 .withColumn("kind", F.lit(0)))
        keys = (ev.select("site_id", F.date_sub("day", days).alias("day")).distinct()
                .withColumn("ds", F.lit(None).cast("decimal(22,3)")).withColumn("dn", F.lit(None).cast("bigint"))
                .withColumn("kind", F.lit(1)))
        upto = (Window.partitionBy("site_id").orderBy(F.col("day").desc(), F.col("kind"))
                .rowsBetween(Window.unboundedPreceding, 0))
        suffix = (prior.unionByName(keys).withColumn("ps", F.sum("ds").over(upto))
                  .withColumn("pn", F.sum("dn").over(upto)).where(F.col("kind") == 1)
                  .select("site_id", F.col("day").alias("t"), "ps", "pn"))
        scored = (within.withColumn("t", F.date_sub("day", days)).join(suffix, ["site_id", "t"], "left")
                  .withColumn("S", F.col("S") + F.coalesce(F.col("ps"), F.lit(0)))
                  .withColumn("N", F.col("N") + F.coalesce(F.col("pn"), F.lit(0))))
        q, S, N = F.col("quantity_tonnes"), F.col("S"), F.col("N")
        breaks = breaks_30pct(q, S, N)
        flagged = scored.where(breaks | F.col("again")).select(
            "event_id", "site_id", q.cast(T.DecimalType(12, 3)).alias("quantity_tonnes"),
            (S.cast("double") / N.cast("double")).alias("mean_tonnes"),
            F.when(breaks, deviation_pct(q, S, N)).alias("deviation_pct"), F.lit(VOLUME_DEVIATION).alias("anomaly_type"),
            F.when(breaks, deviation_details(F.abs(q * N - S), S)).alias("details"), F.col("event_time").alias("log_time"),
            breaks.alias("flagged"))
        state.put("flags", flagged, batch_id)
        state.put("day_totals", day_totals(new), batch_id)

    stream = _stream(spark, stream_path, max_files).dropDuplicates(["event_id"])
    run_available(stream, process, f"{state_root}/checkpoint")
    return state.latest("flags", ["event_id"], flags_schema).where("flagged").drop("flagged")
